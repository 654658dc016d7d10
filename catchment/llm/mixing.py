"""Resample data sources to target mixture weights using Spark built-in functions.

Sizes are measured in words. A source's sampling rate is its target divided by its size. Each document is emitted
floor(rate) times, plus one extra copy with probability equal to the fractional part, based on a hash of its ID.
A null ``source`` is always treated as a separate source.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    explode,
    explode_outer,
    expr,
    least,
    lit,
    pmod,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)

from catchment.functions.arrays import array_literal
from catchment.llm.columns import pack_row, unpack_row, text_or_empty, word_count
from catchment.operators.joins import lookup_join
from catchment.operators.ordering import add_row_number
from catchment.plans.lineage import CountedFrame, materialize

_HASH_RANGE = 1 << 53


def compute_source_sizes(docs: DataFrame) -> DataFrame:
    """Return the total word count of each ``source`` as ``source_size``. Null texts count as zero words."""
    return docs.groupBy("source").agg(
        F.sum(word_count(text_or_empty())).alias("source_size")
    )


def with_weights(sizes: DataFrame, weights: DataFrame) -> DataFrame:
    """Left join each source's ``weight`` from a ``source``/``weight`` table, summing duplicate entries."""
    total_weights = weights.groupBy(col("source").alias("weighted")).agg(
        F.sum("weight").alias("weight")
    )
    return sizes.join(
        total_weights, col("source").eqNullSafe(col("weighted")), "left"
    ).drop("weighted")


def with_cyclic_weights(sizes: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign ``weight`` round-robin from ``cycle`` to the sources, sorted in code point order with nulls last."""
    numbered_df = add_row_number(sizes, [asc_nulls_last("source")])
    cycle_index = ((col("position") - 1) % len(cycle)).cast("int")
    return numbered_df.withColumn(
        "weight", array_literal(cycle, "double")[cycle_index]
    ).drop("position")


def plan_mix(
    weighted_sources: DataFrame, *, budget: float = 1.0, max_repeats: float = 4.0
) -> CountedFrame:
    """Return each source's ``source_size``, ``target`` and ``rate``, given its ``source_size`` and ``weight``.

    A total of ``budget`` times the combined source size is allocated by weight. Each target is capped at
    ``max_repeats`` times its source size. The excess is redistributed to the other sources by weight, or left
    unallocated once all are capped. Sources with no words, or with a null or zero weight, get a target of zero.
    Sources are never collected to the driver, so this scales to a very large number of them.
    """
    sources = materialize(
        weighted_sources.selectExpr(
            "source", "source_size", "double(coalesce(weight, 0)) AS weight"
        ),
        size=F.sum("source_size"),
        least=F.min("weight"),
    )
    if min(budget, max_repeats, sources.metrics["least"] or 0) < 0:
        raise ValueError("budget, max_repeats and weights must not be negative")
    cap = col("source_size") * float(max_repeats)
    words_per_weight = _solve_words_per_weight(
        sources.rows, cap, budget * (sources.metrics["size"] or 0)
    )
    target = least(cap, col("weight") * words_per_weight)
    rate = coalesce(try_divide(target, "source_size"), lit(0.0))
    return CountedFrame(
        sources.rows.withColumns({"target": target, "rate": rate}).drop("weight"),
        sources.count,
    )


def _solve_words_per_weight(
    sources: DataFrame, cap: Column, word_budget: float
) -> float:
    """Solve for words per unit weight by water-filling, until sources below ``cap`` use the remaining budget."""
    estimate = 0.0
    while True:
        is_capped = cap <= col("weight") * estimate
        capped_words, uncapped_weight = sources.agg(
            F.sum(when(is_capped, cap)), F.sum(when(~is_capped, col("weight")))
        ).first()
        if (
            not uncapped_weight
            or (next_estimate := (word_budget - (capped_words or 0)) / uncapped_weight)
            <= estimate
        ):
            return estimate
        estimate = next_estimate


def apply_mix(
    docs: DataFrame, plan: CountedFrame, *, seed: int = 0, keep_unused: bool = False
) -> DataFrame:
    """Resample ``docs`` according to ``plan``, numbering each row's copies from 0 in ``copy``.

    Each row also gets its source's ``source_size`` and ``target``. Existing columns with these three names are
    overwritten. With ``keep_unused``, unsampled documents appear once with a null ``copy``. A small plan is
    broadcast, and a large one is joined with its skewed source keys split into slices.

    Sampling of the extra copy depends only on ``seed`` and ``doc_id``, so reruns are deterministic and duplicate
    rows get the same result. If the ID is null, the text is hashed instead. Null and empty texts are sampled like
    any other but contribute no words. Sources missing from the plan are not sampled.
    """
    sources = CountedFrame(
        plan.rows.select(
            struct("source").alias("key"), "source_size", "target", "rate"
        ),
        plan.count,
    )
    fallback_key = when(col("doc_id").isNull(), col("text"))
    draw = (
        pmod(
            xxhash64(lit(seed), col("doc_id").cast("bigint"), fallback_key),
            lit(_HASH_RANGE),
        )
        / _HASH_RANGE
    )
    joined_df = lookup_join(
        pack_row(docs, key=struct("source"), draw=draw), sources, "key", "left"
    )
    num_copies = expr("int(floor(rate)) + int(draw < rate - floor(rate))")
    explode_fn = explode_outer if keep_unused else explode
    sampled_df = joined_df.withColumn(
        "copy", explode_fn(when(num_copies > 0, sequence(lit(0), num_copies - 1)))
    )
    return unpack_row(
        sampled_df,
        source_size=col("source_size"),
        target=col("target"),
        copy=col("copy"),
    )
