"""CSV-backed tables in the session catalog. Hive support is not required.

The tables are external. Each load writes a new directory and then switches the table location to it, so readers
never see a partial load and a failed load leaves the table unchanged. Directories of earlier loads are not deleted.
"""

import json
import re
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from catchment.folders import UniqueFolder, qualify_path
from catchment.plans.lineage import is_local_mode
from catchment.sources.layouts import RecordLayout
from catchment.sources.text import scan_lenient

_TABLE_NAME = re.compile(r"\w+(\.\w+){0,2}", re.ASCII)

# Quote every field and disable trimming in the table's data files so that any string round-trips unchanged.
_CSV_OPTIONS = {
    "escape": '"',
    "quoteall": "true",
    "ignoreleadingwhitespace": "false",
    "ignoretrailingwhitespace": "false",
}


def get_shared_warehouse_dir(spark: SparkSession) -> str:
    """Return the warehouse directory. On a cluster, reject Spark's default because it is local to one machine."""
    warehouse_dir = spark.conf.get("spark.sql.warehouse.dir")
    if (
        not is_local_mode(spark)
        and warehouse_dir == f"file:{Path.cwd()}/spark-warehouse"
    ):
        raise ValueError(
            "name a storage folder, or set spark.sql.warehouse.dir to one that all executors share"
        )
    return warehouse_dir


class TextTable:
    """A catalog table with the schema of ``layout``, stored under ``storage`` (default: the warehouse directory)."""

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        layout: RecordLayout,
        storage: str | None = None,
    ):
        if not _TABLE_NAME.fullmatch(name):
            raise ValueError(f"not a table name: {name!r}")
        self._spark = spark
        self._layout = layout
        self._name = ".".join(f"`{part}`" for part in name.split("."))
        self._prefix = qualify_path(
            spark, f"{storage or get_shared_warehouse_dir(spark)}/{name}"
        )

    def create_if_missing(self) -> None:
        """Create an empty table unless one with this name already exists."""
        if not self._spark.catalog.tableExists(self._name):
            location = UniqueFolder(self._spark, self._prefix)
            location.create()
            schema = StructType.fromDDL(self._layout.schema)
            self._spark.catalog.createTable(
                self._name, location.path, "csv", schema, **_CSV_OPTIONS
            )

    def recreate(self) -> None:
        """Drop the table if it exists and create an empty one."""
        self._spark.sql(f"DROP TABLE IF EXISTS {self._name}")
        self.create_if_missing()

    def load(self, path: str, *, skip_blank: bool = False) -> None:
        """Overwrite the table with the text files at ``path``. Malformed fields become null."""
        self._require_own_format()
        location = UniqueFolder(self._spark, self._prefix)
        df = scan_lenient(self._spark, path, self._layout, skip_blank=skip_blank)
        df.write.options(**_CSV_OPTIONS).csv(location.path)
        self._spark.sql(
            f"ALTER TABLE {self._name} SET LOCATION {{folder}}", folder=location.path
        )
        self._spark.catalog.refreshTable(self._name)

    def read(self) -> DataFrame:
        """Return the current contents of the table."""
        return self._spark.table(self._name)

    def _require_own_format(self) -> None:
        metadata = json.loads(
            self._spark.sql(f"DESCRIBE EXTENDED {self._name} AS JSON").first()[0]
        )
        expected_schema = StructType.fromDDL(self._layout.schema)
        options = {
            key.lower(): value
            for key, value in metadata.get("storage_properties", {}).items()
        }
        if (
            self.read().schema != expected_schema
            or not _CSV_OPTIONS.items() <= options.items()
        ):
            raise ValueError(
                f"{self._name} is not a text table of ({self._layout.schema}); recreate it first"
            )
