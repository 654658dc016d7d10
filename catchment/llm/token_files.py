"""Binary token id files that give training jobs random access to individual documents.

Each document's ids are stored as one zstandard frame. Short frames compress poorly on their own, so all frames
share a dictionary trained on serialized id arrays. An output folder contains:

- ``frames/*.bin``: the concatenated frames, in ascending ``doc_id`` order across the files;
- ``index/``: a Parquet table with each document's ``file``, byte ``offset`` and ``length``, its ``n_tokens``, and
  ``start``, its global token offset;
- ``dictionary.zstd``: the compression dictionary;
- ``manifest.json``: the SHA-256 of the dictionary and of the tokenizer, the dtype of the ids, and totals.

Tasks write the frames through Arrow's file systems, so the folder must be on one that Arrow supports: a shared
mount, HDFS, S3, GCS or Azure. Each task attempt writes its own file, and only the attempt that Spark commits is
recorded in the index. Files not referenced by the index are orphans left by lost executors.
"""

import hashlib
import json
import zlib
from collections.abc import Iterable, Iterator
from itertools import accumulate, chain, groupby, pairwise
from operator import itemgetter
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyarrow.fs import FileSystem, LocalFileSystem, SubTreeFileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    lit,
    octet_length,
    percentile_approx,
    pmod,
    xxhash64,
)

from catchment import folders
from catchment.functions.arrays import array_literal
from catchment.llm.batches import (
    SLICE_BYTES,
    select_id_and_text,
    map_texts,
    chunk_by_size,
    slice_batches,
)
from catchment.llm.encoding import Encoding
from catchment.plans.lineage import materialized
from catchment.settings import SHUFFLE_PARTITIONS

INDEX_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, file string, offset bigint, length bigint"

# The dictionary targets short documents, so it is trained only on texts of at most this many bytes.
_SHORT_TEXT_BYTES = 8192

# Maps Hadoop URI schemes to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def write_tokens(
    docs: DataFrame,
    path: str,
    encoding: Encoding,
    *,
    files: int | None = None,
    dictionary_bytes: int = 64 << 10,
    sample_documents: int = 2000,
    level: int = 3,
    replace: bool = False,
) -> None:
    """Tokenize the full text of every document and atomically write the output folder ``path``.

    The dictionary is trained on the short texts in a sample of at most ``sample_documents`` documents. Only
    compressed frames are shuffled, into at most ``files`` files (by default, one per shuffle partition).

    A null or empty text is stored as just the EOS id. Every row is stored: rows with a null ``doc_id`` come first,
    and rows with the same id are adjacent. Other columns are ignored, and an empty table produces a folder with an
    empty index.
    """
    spark = docs.sparkSession
    with folders.publishing(spark, path, replace=replace) as staging_path:
        num_docs, bounds = _compute_id_range_bounds(
            docs, files or SHUFFLE_PARTITIONS.of(spark)
        )
        dictionary = _train_dictionary(
            _sample_short_documents(docs, num_docs, sample_documents),
            encoding,
            dictionary_bytes,
        )
        fs = _open_filesystem(staging_path)
        fs.create_dir("frames")
        frames_df = _encode_and_compress(
            docs, encoding, dictionary, level, bounds
        ).repartitionById(len(bounds) + 1, "part")
        with materialized(
            _write_frames(
                frames_df.sortWithinPartitions("doc_id", "frame"), staging_path
            )
        ) as index:
            tokens_per_partition = dict(
                index.rows.groupBy("part").sum("n_tokens").collect()
            )
            partition_offsets = accumulate(
                (
                    tokens_per_partition.get(partition_id, 0)
                    for partition_id in range(len(bounds))
                ),
                initial=0,
            )
            global_start = array_literal(partition_offsets, "bigint")[
                col("part")
            ] + col("start")
            index.rows.withColumn("start", global_start).drop("part").write.parquet(
                f"{staging_path}/index"
            )
        manifest = {
            "dictionary_sha256": hashlib.sha256(dictionary).hexdigest(),
            "tokenizer_sha256": hashlib.sha256(
                encoding.tokenizer_json.encode()
            ).hexdigest(),
            "dtype": encoding.dtype,
            "end_id": encoding.end_id,
            "documents": num_docs,
            "tokens": sum(tokens_per_partition.values()),
        }
        for file_name, content in {
            "dictionary.zstd": dictionary,
            "manifest.json": json.dumps(manifest).encode(),
        }.items():
            with fs.open_output_stream(file_name, compression=None) as stream:
                stream.write(content)


def read_tokens(
    spark: SparkSession,
    path: str,
    where: Column | str = "true",
    *,
    as_bytes: bool = False,
) -> DataFrame:
    """Read ``doc_id``, ``start``, ``n_tokens`` and ``ids`` for the documents whose index rows match ``where``.

    Only the matching documents' frames are fetched. ``ids`` is an array or, with ``as_bytes``, a byte string of
    little-endian unsigned 32-bit integers. A checksum mismatch in the dictionary or a frame raises an error.
    """
    reader = TokenReader(folders.qualify_path(spark, path))

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in chunk_by_size(batch["n_tokens"].to_numpy(), SLICE_BYTES):
                chunk = batch[row_slice]
                id_arrays = list(reader.read(chunk.to_pylist()))
                if as_bytes:
                    ids_column = pa.array(
                        [ids.astype("<u4").tobytes() for ids in id_arrays], pa.binary()
                    )
                else:
                    ids_column = pa.array(
                        [ids.astype(np.int32) for ids in id_arrays],
                        pa.list_(pa.int32()),
                    )
                columns = [
                    chunk["doc_id"],
                    chunk["start"],
                    [len(ids) for ids in id_arrays],
                    ids_column,
                ]
                yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])

    index = spark.read.schema(INDEX_SCHEMA).parquet(f"{path}/index").where(where)
    ids_type = "binary" if as_bytes else "array<int>"
    return index.mapInArrow(
        read_partition, f"doc_id bigint, start bigint, n_tokens bigint, ids {ids_type}"
    )


class TokenReader:
    """Random-access reader for the token folder at ``address``, an absolute path or URI. Needs no Spark session."""

    def __init__(self, address: str):
        self._address = address
        fs = _open_filesystem(address)
        with fs.open_input_file("manifest.json") as manifest_file, fs.open_input_file(
            "dictionary.zstd"
        ) as dictionary_file:
            self.manifest = json.loads(manifest_file.read())
            self._dictionary = dictionary_file.read()
        if (
            hashlib.sha256(self._dictionary).hexdigest()
            != self.manifest["dictionary_sha256"]
        ):
            raise ValueError(
                f"the dictionary in {address} is not the one that its frames were compressed with"
            )

    def read(self, index_rows: Iterable[dict]) -> Iterator[np.ndarray]:
        """Yield the token ids for each index row. Contiguous frames are fetched in a single read."""
        fs = _open_filesystem(self._address)
        decompressor = zstandard.ZstdDecompressor(
            dict_data=zstandard.ZstdCompressionDict(self._dictionary)
        )
        for file_name, rows in groupby(index_rows, itemgetter("file")):
            offsets, lengths = np.array(
                [(row["offset"], row["length"]) for row in rows]
            ).T
            run_boundaries = np.flatnonzero(np.diff(offsets) != lengths[:-1]) + 1
            with fs.open_input_file(f"frames/{file_name}") as file:
                for run_offset, run_lengths in zip(
                    offsets[[0, *run_boundaries]], np.split(lengths, run_boundaries)
                ):
                    frames = file.read_at(run_lengths.sum(), run_offset)
                    for start, stop in pairwise(
                        accumulate(run_lengths.tolist(), initial=0)
                    ):
                        yield np.frombuffer(
                            decompressor.decompress(frames[start:stop]),
                            self.manifest["dtype"],
                        )


def _open_filesystem(address: str) -> FileSystem:
    if (local_path := address.removeprefix("file:")).startswith("/"):
        return SubTreeFileSystem(local_path, LocalFileSystem())
    scheme, _, rest = address.partition(":")
    fs, path = FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(rest, safe='/:@')}"
    )
    return SubTreeFileSystem(path, fs)


def _compute_id_range_bounds(
    docs: DataFrame, num_ranges: int
) -> tuple[int, np.ndarray]:
    """Return the document count and the id bounds of ``num_ranges`` roughly equal-sized ranges. Reads no text."""
    fractions = array_literal((i / num_ranges for i in range(num_ranges)), "double")
    quantiles = percentile_approx(
        col("doc_id").cast("bigint"), fractions, max(10_000, 10 * num_ranges)
    )
    num_docs, lower_bounds = docs.agg(count("*"), quantiles).first()
    return num_docs, np.array(lower_bounds[1:] if lower_bounds else [], np.int64)


def _sample_short_documents(
    docs: DataFrame, num_docs: int, sample_size: int
) -> DataFrame:
    """Sample by id hash from the ``num_docs`` documents, and return at most ``sample_size`` short ones."""
    hash_bucket = pmod(xxhash64("doc_id"), lit(max(num_docs, 1)))
    sampled = docs.select("doc_id", "text").where(
        (hash_bucket < sample_size) & (octet_length("text") <= _SHORT_TEXT_BYTES)
    )
    return sampled.orderBy(hash_bucket, "text").limit(sample_size)


def _train_dictionary(
    sample: DataFrame, encoding: Encoding, dictionary_bytes: int
) -> bytes:
    serialized_ids = sorted(
        {
            bytes(row.ids)
            for row in map_texts(sample, encoding.serializer, "ids binary").collect()
        }
    )
    try:
        return zstandard.train_dictionary(dictionary_bytes, serialized_ids).as_bytes()
    except zstandard.ZstdError:
        # Not enough training data, so fall back to using the raw samples as the dictionary.
        return b"".join(serialized_ids)[:dictionary_bytes]


def _encode_and_compress(
    docs: DataFrame,
    encoding: Encoding,
    dictionary: bytes,
    level: int,
    bounds: np.ndarray,
) -> DataFrame:
    """Tokenize and compress each document into a ``frame``, and assign its id range partition as ``part``."""

    def compress_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        serialize = encoding.serializer()
        compressor = zstandard.ZstdCompressor(
            level,
            zstandard.ZstdCompressionDict(dictionary),
            write_checksum=True,
            write_dict_id=False,
        )
        for batch in slice_batches(batches, "text"):
            (serialized_ids,) = serialize(batch["text"])
            frames = [compressor.compress(ids) for ids in serialized_ids]
            n_tokens = [
                len(ids) // np.dtype(encoding.dtype).itemsize for ids in serialized_ids
            ]
            # Salt hot ids that span several ranges so their rows are spread across those partitions.
            doc_ids = batch["doc_id"].fill_null(0).to_numpy()
            first_partition, last_partition = (
                np.searchsorted(bounds, doc_ids, side) for side in ("left", "right")
            )
            salt = np.array([zlib.crc32(frame) for frame in frames]) % (
                last_partition - first_partition + 1
            )
            partition_ids = np.where(
                batch["doc_id"].is_valid(), first_partition + salt, 0
            ).astype(np.int32)
            yield pa.record_batch(
                {
                    "part": partition_ids,
                    "doc_id": batch["doc_id"],
                    "n_tokens": n_tokens,
                    "frame": frames,
                }
            )

    return select_id_and_text(docs).mapInArrow(
        compress_partition, "part int, doc_id bigint, n_tokens bigint, frame binary"
    )


def _write_frames(frames_df: DataFrame, address: str) -> DataFrame:
    """Write each partition's frames to one file and return the index rows, with ``start`` relative to that file."""

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        context = TaskContext.get()
        file_name = f"{context.partitionId():07d}-{context.taskAttemptId()}.bin"
        token_offset = 0
        with _open_filesystem(address).open_output_stream(
            f"frames/{file_name}", compression=None
        ) as file:
            for batch in slice_batches(chain([first_batch], batches), "frame"):
                n_tokens = batch["n_tokens"].to_numpy()
                lengths = pc.binary_length(batch["frame"]).to_numpy().astype(np.int64)
                index_columns = {
                    "part": batch["part"],
                    "doc_id": batch["doc_id"],
                    "start": token_offset + np.cumsum(n_tokens) - n_tokens,
                    "n_tokens": n_tokens,
                    "file": [file_name] * len(batch),
                    "offset": file.tell() + np.cumsum(lengths) - lengths,
                    "length": lengths,
                }
                file.write(b"".join(batch["frame"].to_pylist()))
                token_offset += n_tokens.sum()
                yield pa.record_batch(index_columns)

    return frames_df.mapInArrow(write_partition, f"part int, {INDEX_SCHEMA}")
