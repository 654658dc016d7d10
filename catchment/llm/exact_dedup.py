"""Exact deduplication backed by a cuckoo filter index that supports inserts and deletes.

Texts are duplicates if they match after collapsing each run of ASCII whitespace to one space. Null counts as empty.

The index is an ordinary table with one row per distinct text. It is partitioned by digest into shards of a few
megabytes. Each shard has a cuckoo filter of its SHA-256 digests, and each row records its slot in that filter.
A filter miss means the text is new. A hit is verified against the digest and content stored in that bucket.

Each task pre-aggregates its documents in a local filter, so a text with a billion copies shuffles one row per task.
When no index needs to be saved, the filters first process digests only, and texts are then verified for the hits.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    col,
    count,
    expr,
    lit,
    octet_length,
    pmod,
    regexp_replace,
    sha2,
    unhex,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from catchment.llm.batches import slice_batches
from catchment.llm.columns import text_or_empty
from catchment.llm.cuckoo import CuckooFilter
from catchment.llm.selection import deduplicate_by_group
from catchment.operators.joins import lookup_join
from catchment.plans.lineage import CountedFrame, materialize, materialize_and_release
from catchment.settings import BROADCAST_ROWS, SHUFFLE_PARTITIONS

_INDEX_SCHEMA = pa.schema(
    {
        "digest": pa.binary(),
        "content": pa.binary(),
        "keep_id": pa.int64(),
        "group_size": pa.int64(),
        "shards": pa.int64(),
        "buckets": pa.int64(),
        "slot": pa.int64(),
    }
)

_GROUP_COLUMNS = ["digest", "keep_id", "group_size"]

# Shards are hash-partitioned across tasks, so many shards per task are needed to avoid skew.
_SHARDS_PER_TASK = 32

# Average memory per shard, memory limit for a task's local filter, and per-entry overhead excluding content.
_SHARD_BYTES = 8 << 20
_TASK_BYTES = 16 << 20
_ENTRY_BYTES = 400

# Matches any run of whitespace except a single space, which needs no replacement.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"

# Change types, in the order they are applied within a shard.
_RESTORE, _INSERT, _DELETE = range(3)


def find_duplicates(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` (of the normalised text).

    Documents are grouped by their full text, and the smallest id in each group is kept. Every input row produces one
    output row and counts towards ``group_size``. All rows in a group that share the kept id are marked ``kept``. A
    null id is kept only if its group has no other id. Other columns are ignored. On a digest collision, the job
    fails rather than merging different texts.
    """
    hashed = (
        _normalise_and_hash(docs, _text_hash())
        .withColumn("bytes", octet_length("content"))
        .drop("content")
    )
    digests = materialize(hashed, bytes=F.sum("bytes"))
    duplicate_groups = materialize(
        _build_digest_only_index(digests)
        .where("group_size > 1")
        .select(*_GROUP_COLUMNS)
    )
    grouped = materialize_and_release(
        [digests, duplicate_groups],
        lookup_join(digests.rows.drop("bytes"), duplicate_groups, "digest", "left"),
    ).rows
    candidates = _prefilter_by_hash(docs, grouped.where("group_size > 1"))
    _verify(candidates, digests.count * _ENTRY_BYTES + (digests.metrics["bytes"] or 0))
    return _select_dedup_results(
        grouped.withColumn("keep_id", coalesce("keep_id", "doc_id")).fillna(
            {"group_size": 1}
        )
    )


def drop_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate ``docs``, keeping one row with all its columns per :func:`find_duplicates` group."""
    return deduplicate_by_group(docs, find_duplicates(docs), "keep_id")


def insert_documents(docs: DataFrame, index: DataFrame | None = None) -> DataFrame:
    """Return ``index``, or a new index, with ``docs`` upserted. Each row increments its group's size."""
    changes = _preaggregate_groups(_normalise_and_hash(docs))
    size = _estimate_filter_bytes(docs, "text")
    if index is not None:
        changes = changes.unionByName(_with_action(index, _RESTORE))
        size = size + _estimate_filter_bytes(index, "content")
    return materialize(_apply_index_changes(changes, size)).rows


def delete_digests(index: DataFrame, digests: DataFrame) -> DataFrame:
    """Return ``index`` without the texts whose ``text_sha256`` is in ``digests``, so their next copy counts as new.

    Null, duplicate and unknown digests are ignored.
    """
    valid_digests = digests.where(col("text_sha256").rlike(r"^\p{XDigit}{64}\z"))
    deletes = _with_action(
        valid_digests.select(unhex("text_sha256").alias("digest")).distinct(), _DELETE
    )
    changes = _with_action(index, _RESTORE).unionByName(
        deletes, allowMissingColumns=True
    )
    return materialize(
        _apply_index_changes(changes, _estimate_filter_bytes(index, "content"))
    ).rows


def lookup_documents(docs: DataFrame, index: DataFrame) -> DataFrame:
    """Look up ``docs`` in ``index``, returning the :func:`find_duplicates` columns. Unindexed texts have group size 0."""
    digests = materialize(_normalise_and_hash(docs).drop("content")).rows
    grouped = lookup_join(
        digests,
        CountedFrame(index.select(*_GROUP_COLUMNS), index.count()),
        "digest",
        "left",
    )
    return _select_dedup_results(grouped.fillna({"group_size": 0}))


def _normalise_and_hash(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    content = (
        regexp_replace(text_or_empty(), _IRREGULAR_WHITESPACE_PATTERN, " ")
        .cast("binary")
        .alias("content")
    )
    normalised = docs.select(col("doc_id").cast("bigint"), content, *extra_columns)
    return normalised.withColumn("digest", unhex(sha2("content", 256)))


def _text_hash() -> Column:
    """Return a hash of the raw text, used as a lookup key because it is much cheaper to compute than the digest."""
    return xxhash64(text_or_empty()).alias("text_hash")


def _build_digest_only_index(digests: CountedFrame) -> DataFrame:
    """Build an index of ``digests`` with empty ``content``."""
    size = digests.count * _ENTRY_BYTES
    # Set the partition count explicitly: Spark coalesces by compressed size, giving each task too many narrow rows.
    num_partitions = min(
        size // _TASK_BYTES + 1, SHUFFLE_PARTITIONS.of(digests.rows.sparkSession)
    )
    return _apply_index_changes(
        _preaggregate_groups(
            digests.rows.select("doc_id", "digest", lit(b"").alias("content"))
        ),
        size,
        num_partitions,
    )


def _prefilter_by_hash(docs: DataFrame, target_hashes: DataFrame) -> DataFrame:
    """Return documents whose ``text_hash`` is in ``target_hashes``, plus some false positives. No text is shuffled.

    Each hash sets one bit in a bitmap stored as 64 bits per row, which stays within the broadcast row limit
    regardless of the number of hashes. The false positive rate equals the fraction of bits set.
    """
    bucket = pmod("text_hash", lit(max(1, BROADCAST_ROWS.of(docs.sparkSession))))
    bit_mask = expr("shiftleft(1L, int(shiftrightunsigned(text_hash, 58)))")
    bitmap = target_hashes.groupBy(bucket.alias("place")).agg(
        bit_or(bit_mask).alias("flags")
    )
    is_bit_set = (bucket == col("place")) & (bit_mask.bitwiseAND(col("flags")) != 0)
    return docs.select("doc_id", "text", _text_hash()).join(
        broadcast(bitmap), is_bit_set, "semi"
    )


def _verify(docs: DataFrame, size: int) -> None:
    """Check for digest collisions by indexing ``docs`` with their content. Fails if different texts share a digest."""
    _apply_index_changes(_preaggregate_groups(_normalise_and_hash(docs)), size).count()


def _select_dedup_results(grouped: DataFrame) -> DataFrame:
    kept_expr = "group_size > 0 AND doc_id <=> keep_id AS kept"
    return grouped.selectExpr(
        "doc_id",
        "keep_id",
        "group_size",
        kept_expr,
        "lower(hex(digest)) AS text_sha256",
    )


def _estimate_filter_bytes(df: DataFrame, content: str) -> int:
    """Estimate an upper bound on the filter memory needed for ``df``, in bytes."""
    row_count, content_bytes = df.agg(count("*"), F.sum(octet_length(content))).first()
    return row_count * _ENTRY_BYTES + (content_bytes or 0)


def _with_action(df: DataFrame, action: int) -> DataFrame:
    return df.withColumn("action", lit(action))


@dataclass
class _DuplicateGroup:
    """A group of documents with the same normalised text."""

    content: bytes
    keep_id: int | None
    size: int


def _upsert_group(
    cuckoo_filter: CuckooFilter[_DuplicateGroup],
    digest: bytes,
    incoming: _DuplicateGroup,
) -> bool:
    """Insert ``incoming`` or merge it into the existing group for ``digest``. Return True if it was inserted."""
    existing = cuckoo_filter.get(digest)
    if existing is None:
        cuckoo_filter.insert(digest, incoming)
        return True
    if existing.content != incoming.content:
        raise ValueError(
            f"documents {existing.keep_id} and {incoming.keep_id} differ, but have the same digest"
        )
    existing.size += incoming.size
    existing.keep_id = min(
        (
            doc_id
            for doc_id in (existing.keep_id, incoming.keep_id)
            if doc_id is not None
        ),
        default=None,
    )
    return False


def _to_record_batch(
    entries: Iterable[tuple[int, bytes, _DuplicateGroup]],
    shards: int = 0,
    buckets: int = 0,
) -> pa.RecordBatch:
    rows = [
        (digest, group.content, group.keep_id, group.size, shards, buckets, slot)
        for slot, digest, group in entries
    ]
    return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(_INDEX_SCHEMA)))


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return (
        row for batch in slice_batches(batches, "content") for row in batch.to_pylist()
    )


def _preaggregate_groups(normalised: DataFrame) -> DataFrame:
    """Aggregate duplicates within each partition, flushing the smallest groups when the memory limit is exceeded."""

    def combine_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        cuckoo_filter, used_bytes = CuckooFilter(), 0
        for row in _iter_rows(batches):
            if _upsert_group(
                cuckoo_filter,
                row["digest"],
                _DuplicateGroup(row["content"], row["doc_id"], 1),
            ):
                used_bytes += _ENTRY_BYTES + len(row["content"])
            if used_bytes > _TASK_BYTES:
                retained = sorted(cuckoo_filter, key=lambda entry: -entry[2].size)
                evicted = []
                while used_bytes > _TASK_BYTES // 2:
                    _, digest, group = entry = retained.pop()
                    cuckoo_filter.delete(digest)
                    used_bytes -= _ENTRY_BYTES + len(group.content)
                    evicted.append(entry)
                yield _to_record_batch(evicted)
        yield _to_record_batch(cuckoo_filter)

    return _with_action(
        normalised.mapInArrow(combine_partition, from_arrow_schema(_INDEX_SCHEMA)),
        _INSERT,
    )


def _apply_index_changes(
    changes: DataFrame, size: int, num_partitions: int | None = None
) -> DataFrame:
    """Apply each change to its shard and return the index. The shard count grows with ``size`` in powers of two."""
    min_shards = max(
        size // _SHARD_BYTES,
        _SHARDS_PER_TASK * SHUFFLE_PARTITIONS.of(changes.sparkSession),
    )
    shards = 1 << min_shards.bit_length()

    def apply_changes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, shard_rows in groupby(_iter_rows(batches), itemgetter("shard")):
            cuckoo_filter = None
            for row in shard_rows:
                can_reuse_slot = row["shards"] == shards
                cuckoo_filter = cuckoo_filter or (
                    CuckooFilter(row["buckets"]) if can_reuse_slot else CuckooFilter()
                )
                group = _DuplicateGroup(
                    row["content"], row["keep_id"], row["group_size"]
                )
                if can_reuse_slot:
                    cuckoo_filter.restore(row["slot"], row["digest"], group)
                elif row["action"] == _DELETE:
                    cuckoo_filter.delete(row["digest"])
                else:
                    _upsert_group(cuckoo_filter, row["digest"], group)
            yield _to_record_batch(cuckoo_filter, shards, cuckoo_filter.buckets)

    sharded = changes.withColumn("shard", pmod(xxhash64("digest"), lit(shards)))
    partitioned = (
        sharded.repartition(num_partitions, "shard")
        if num_partitions
        else sharded.repartition("shard")
    )
    sorted_changes = partitioned.sortWithinPartitions("shard", "action")
    return sorted_changes.mapInArrow(apply_changes, from_arrow_schema(_INDEX_SCHEMA))
