"""Near-duplicate detection with SimHash (Charikar, 2002; Manku, Jain and Das Sarma, 2007).

Fingerprints are deduplicated before the search. Their bits are split into radius + 1 bands, so any two fingerprints
within the Hamming radius match on at least one band and share the bucket for that band's value. Oversized buckets
are split recursively in the same way, using the bits on which their members differ. This loses no edges, and scales
to both large corpora and large clusters of near duplicates. Fingerprints within a bucket are compared using bit
slicing, and the resulting edges are merged into connected components by graph contraction.
"""

from collections.abc import Iterable, Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, count, expr
from xxhash import xxh64_intdigest

from catchment.llm.batches import map_texts, chunk_by_size
from catchment.llm.bit_slices import BITS, pack_bits, find_spanning_edges, unpack_bits
from catchment.llm.selection import deduplicate_by_group
from catchment.operators.graph.components import compute_component_labels
from catchment.operators.joins import lookup_join
from catchment.plans.lineage import (
    CountedFrame,
    MaterializedFrame,
    union_materialized,
    materialize,
    materialized,
    materialize_and_release,
)

SHINGLE_WORDS = 3
HAMMING_RADIUS = 3
MAX_BUCKET_SIZE = 2048

_HASH_SEED = 42
_HASH_BATCH_SIZE = 1 << 15
_FINGERPRINT_BATCH_SIZE = 1 << 16


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the unsigned fingerprint of a UTF-8 text: the bits set in over half of its shingles' XXH64 hashes.

    ASCII letters are lowercased, each shingle's words are joined by spaces, and repeated shingles count every time.
    A text shorter than a shingle is treated as a single shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shifted_words = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, zip(*shifted_words)), repeat(_HASH_SEED)),
        np.uint64,
    )
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), _HASH_BATCH_SIZE):
        bit_counts += unpack_bits(hashes[start : start + _HASH_BATCH_SIZE]).sum(
            axis=0, dtype=np.uint16
        )
    return pack_bits(2 * bit_counts > len(hashes)).item()


def compute_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return ``doc_id`` and ``fingerprint``, the :func:`simhash` of the full text reinterpreted as a signed bigint."""

    def fingerprint_batch(texts: pa.StringArray) -> list[np.ndarray]:
        fingerprints = [
            simhash(text, shingle_words) for text in texts.cast(pa.binary()).to_pylist()
        ]
        return [np.array(fingerprints, np.uint64).view(np.int64)]

    return map_texts(docs, lambda: fingerprint_batch, "fingerprint bigint")


def find_near_duplicates(
    docs: DataFrame, *, shingle_words: int = SHINGLE_WORDS, radius: int = HAMMING_RADIUS
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Two fingerprints are connected if they differ in at most ``radius`` bits. A bit on which the shingles tie is 0.
    Null and empty texts have fingerprint 0 and are matched like any other. Every input row produces one output row,
    including duplicates. ``component_id`` is null only if all ids in the component are null. Other columns are
    ignored, and no text is shuffled.
    """
    return group_fingerprints(
        materialize(compute_fingerprints(docs, shingle_words)).rows, radius
    )


def drop_near_duplicates(
    docs: DataFrame, *, shingle_words: int = SHINGLE_WORDS, radius: int = HAMMING_RADIUS
) -> DataFrame:
    """Keep the row with the smallest id in each :func:`find_near_duplicates` group, preserving all columns."""
    groups = find_near_duplicates(docs, shingle_words=shingle_words, radius=radius)
    return deduplicate_by_group(docs, groups, "component_id")


def group_fingerprints(
    fingerprints: DataFrame,
    radius: int = HAMMING_RADIUS,
    max_bucket_size: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Add ``component_id`` to a materialized table of ``doc_id`` and ``fingerprint``.

    Buckets with more than ``max_bucket_size`` distinct fingerprints are split further, without affecting the result.
    """
    if not 0 <= radius < BITS:
        raise ValueError(f"radius must be from 0 to {BITS - 1}")
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    edge_frames = _build_similarity_edges(distinct.rows, radius, max_bucket_size)
    labels = compute_component_labels(union_materialized(edge_frames).rows)
    joined = lookup_join(
        distinct.rows.withColumnRenamed("fingerprint", "id"), labels, "id", "left"
    )
    labeled = materialize_and_release([distinct, labels, *edge_frames], joined)

    members = labeled.rows.where("name IS NOT NULL")
    min_doc_ids = materialize(
        members.groupBy("name").agg(F.min("first_id").alias("component_id"))
    )
    connected = lookup_join(members, min_doc_ids, "name").select("id", "component_id")
    singletons = labeled.rows.where("name IS NULL").select("id", "first_id")
    components = CountedFrame(
        connected.union(singletons).withColumnRenamed("id", "fingerprint"),
        labeled.count,
    )
    return lookup_join(fingerprints, components, "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def _build_similarity_edges(
    fingerprints: DataFrame, radius: int, max_bucket_size: int
) -> list[MaterializedFrame]:
    """Build ``src``/``dst`` edge tables that give the same connected components as all pairs within ``radius``."""
    root_bucket = fingerprints.selectExpr(
        "fingerprint", "0L AS bucket", f"{_initial_band_masks_sql(radius)} AS parts"
    )
    members = _split(root_bucket)
    level_frames = []
    edge_frames = []
    while True:
        varying_bits = expr("bit_or(fingerprint) ^ bit_and(fingerprint) AS varying")
        bucket_stats = members.groupBy("bucket").agg(
            count("*").alias("size"), varying_bits
        )
        splittable = bucket_stats.where(
            f"size > {max_bucket_size} AND bit_count(varying) > {radius}"
        )
        with materialized(
            splittable.selectExpr(
                "bucket", f"{_band_masks_sql('varying', radius)} AS parts"
            )
        ) as oversized:
            edge_frames.append(
                materialize(
                    _find_edges_within_buckets(
                        lookup_join(members, oversized, "bucket", "anti"), radius
                    )
                )
            )
            if not oversized.count:
                break
            level_frames = [
                materialize_and_release(
                    level_frames, _split(lookup_join(members, oversized, "bucket"))
                )
            ]
        members = level_frames[0].rows
    for frame in level_frames:
        frame.discard()
    return edge_frames


def _initial_band_masks_sql(radius: int) -> str:
    """Return SQL for the masks that distribute all bits round-robin across radius + 1 bands."""
    masks = pack_bits(
        np.arange(BITS) % (radius + 1) == np.arange(radius + 1)[:, None]
    ).view(np.int64)
    return f"array({', '.join(f'{mask}L' for mask in masks)})"


def _band_masks_sql(mask: str, radius: int) -> str:
    """Return SQL for the masks that distribute the set bits of ``mask`` round-robin across radius + 1 bands."""
    set_bits = f"filter(sequence(0, {BITS - 1}), bit -> bit_get({mask}, bit) = 1)"
    band_bits = f"filter({set_bits}, (bit, turn) -> turn % {radius + 1} = part)"
    return f"transform(sequence(0, {radius}), part -> aggregate({band_bits}, 0L, (own, bit) -> own | shiftleft(1L, bit)))"


def _split(members: DataFrame) -> DataFrame:
    """Assign each ``fingerprint`` to one child ``bucket`` per band mask in its current bucket's ``parts``."""
    exploded = members.selectExpr("fingerprint", "bucket", "explode(parts) AS mask")
    return exploded.selectExpr(
        "xxhash64(bucket, mask, fingerprint & mask) AS bucket", "fingerprint"
    )


def _find_edges_within_buckets(members: DataFrame, radius: int) -> DataFrame:
    """Find the similarity edges within each ``bucket``. All buckets must be of bounded size."""

    def find_partition_edges(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bucket_sizes = batch["members"].value_lengths().to_numpy()
            for chunk in chunk_by_size(bucket_sizes, _FINGERPRINT_BATCH_SIZE):
                fingerprints = (
                    batch["members"][chunk].flatten().to_numpy().view(np.uint64)
                )
                endpoints = find_spanning_edges(
                    fingerprints, bucket_sizes[chunk], radius
                )
                yield pa.record_batch(
                    [endpoint.view(np.int64) for endpoint in endpoints], ["src", "dst"]
                )

    buckets = members.groupBy("bucket").agg(
        collect_list("fingerprint").alias("members")
    )
    return (
        buckets.where("size(members) > 1")
        .select("members")
        .mapInArrow(find_partition_edges, "src bigint, dst bigint")
    )
