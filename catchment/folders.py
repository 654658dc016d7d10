"""File and directory utilities for any Hadoop-compatible file system.

The library only ever deletes a :class:`UniqueFolder` that it named and created in the same run.
Any other data at a target path is renamed to a backup, which the user is responsible for cleaning up.
"""

import logging
import time
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession

_log = logging.getLogger(__name__)


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, including the file system scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_child_names(spark: SparkSession, path: str) -> list[str]:
    """Return the names of a directory's immediate children, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Move ``source`` to ``target``, which must not exist."""
    fs, target_path = _get_fs_and_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(f"{target} already exists")
    if not fs.rename(_get_fs_and_path(spark, source)[1], target_path):
        raise OSError(f"could not rename {source} to {target}")


def read_text_file(spark: SparkSession, path: str) -> str:
    """Return the contents of a small text file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_note(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file atomically, so readers never see a partial write."""
    staging_path = f"{path}.{uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, staging_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    rename(spark, staging_path, path)


def raise_if_exists(spark: SparkSession, path: str) -> None:
    """Raise :class:`FileExistsError` if ``path`` exists."""
    if exists(spark, path):
        raise FileExistsError(
            f"{path} already exists; choose another folder or ask to replace it"
        )


def backup_if_exists(spark: SparkSession, path: str) -> None:
    """Rename ``path`` to ``<path>.replaced-<time>`` if it exists."""
    if exists(spark, path):
        timestamp = time.strftime("%Y%m%dT%H%M%SZ", time.gmtime())
        backup_path = (
            f"{qualify_path(spark, path)}.replaced-{timestamp}-{uuid4().hex[:8]}"
        )
        rename(spark, path, backup_path)
        _log.warning("The earlier content of %s is kept in %s", path, backup_path)


class UniqueFolder:
    """A new directory named ``prefix`` plus a random suffix, so it cannot collide with existing data."""

    def __init__(self, spark: SparkSession, prefix: str):
        self._spark = spark
        self.path = f"{prefix}-{uuid4().hex}"

    def create(self) -> None:
        """Create the empty directory. Writing to :attr:`path` also creates it."""
        fs, hadoop_path = _get_fs_and_path(self._spark, self.path)
        fs.mkdirs(hadoop_path)

    def remove(self) -> None:
        """Delete the directory immediately."""
        fs, hadoop_path = _get_fs_and_path(self._spark, self.path)
        fs.delete(hadoop_path, True)

    def remove_at_exit(self) -> None:
        """Register the directory for deletion when the application exits. It must already exist."""
        fs, hadoop_path = _get_fs_and_path(self._spark, self.path)
        fs.deleteOnExit(hadoop_path)


@contextmanager
def publishing(
    spark: SparkSession, path: str, *, replace: bool = False
) -> Iterator[str]:
    """Yield a staging directory to write to, and rename it to ``path`` if the block succeeds.

    Raises before entering the block if ``path`` exists, unless ``replace`` is set. If the block fails,
    the staged data is deleted and any existing output is left unchanged.
    """
    if not replace:
        raise_if_exists(spark, path)
    staging_dir = UniqueFolder(spark, f"{qualify_path(spark, path)}.draft")
    try:
        yield staging_dir.path
    except BaseException:
        staging_dir.remove()
        raise
    if replace:
        backup_if_exists(spark, path)
    rename(spark, staging_dir.path, path)
