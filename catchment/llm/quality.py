"""Quality filtering using Spark built-in functions: heuristic rules, then a hashed n-gram likelihood ratio.

Unigrams and bigrams are hashed into buckets. One multinomial distribution over the buckets is fitted on trusted
documents and another on the full raw corpus (Xie et al., 2023). A document's score is the mean of
log(trusted probability / raw probability) over its n-grams, and a fixed threshold determines whether it is kept.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    arrays_zip,
    char_length,
    coalesce,
    col,
    concat_ws,
    count_if,
    crc32,
    explode,
    flatten,
    greatest,
    lit,
    log,
    regexp_count,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    xxhash64,
)

from catchment.functions.arrays import array_literal
from catchment.llm.columns import (
    WORD_PATTERN,
    bind_once,
    pack_row,
    unpack_row,
    text_or_empty,
    words,
)
from catchment.operators.joins import lookup_join
from catchment.plans.lineage import materialize

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Reject a document if its typical n-gram is over 20% less likely in trusted text than in the raw corpus.
MIN_LOG_RATIO = math.log(0.8)

_SYMBOL_PATTERN = "[#*$%&|<>]"

# Number of low bits in a 64-bit key that store a word's position. The remaining bits store a hash.
_POSITION_BITS = 31

# A prime that makes the bigram hash order-sensitive and is small enough to avoid overflow.
_BIGRAM_HASH_MULTIPLIER = 1_000_003

# A token is a run of ASCII punctuation, or a run of other characters within a word.
_TOKEN_PATTERN = r"[^\s\p{Punct}]+|\p{Punct}+"


@dataclass(frozen=True)
class QualityModel:
    """The natural log of the ratio of trusted to raw probability for each hash bucket."""

    log_ratios: tuple[float, ...]


def mark_trusted(docs: DataFrame, trusted_ids: DataFrame) -> DataFrame:
    """Return each document's ``text`` and a ``trusted`` flag, true if its non-null ``doc_id`` is in ``trusted_ids``."""
    trusted_lookup = materialize(
        trusted_ids.select("doc_id", lit(True).alias("trusted")).distinct()
    )
    return lookup_join(
        docs.select("doc_id", "text"), trusted_lookup, "doc_id", "left"
    ).selectExpr("text", "trusted IS NOT NULL AS trusted")


def fit_quality_model(
    labeled_df: DataFrame, *, buckets: int = 1 << 15, smoothing: float = 10.0
) -> QualityModel:
    """Fit both multinomials in one pass: raw on every ``text``, and trusted on the rows where ``trusted`` is true.

    Each trusted bucket gets ``smoothing`` pseudocounts and each raw bucket a proportional amount, so sparse buckets
    have a ratio near 1. If there are no trusted tokens, all ratios are 1 and only the heuristic rules reject
    documents. Each task shuffles at most one row per bucket.
    """
    if buckets < 1 or smoothing <= 0:
        raise ValueError("buckets and smoothing must be positive")
    pairs_df = labeled_df.select(
        "trusted", explode(_hash_token_pairs(text_or_empty())).alias("pair")
    )
    ngrams_df = pairs_df.select(
        "trusted",
        explode(array(*_get_ngram_buckets(col("pair"), buckets))).alias("bucket"),
    )
    counts = materialize(
        ngrams_df.groupBy("bucket").agg(
            F.count("*").alias("raw"), count_if("trusted").alias("trusted")
        ),
        raw=F.sum("raw"),
        trusted=F.sum("trusted"),
    )
    log_ratio_by_bucket = {}
    if counts.metrics["trusted"]:
        expected = col("raw") * (counts.metrics["trusted"] / counts.metrics["raw"])
        log_ratio = log((col("trusted") + smoothing) / (expected + smoothing))
        log_ratio_by_bucket = dict(
            counts.rows.select("bucket", F.round(log_ratio, 6)).collect()
        )
    counts.discard()
    return QualityModel(
        tuple(log_ratio_by_bucket.get(bucket, 0.0) for bucket in range(buckets))
    )


def score_quality(
    docs: DataFrame, model: QualityModel, *, min_log_ratio: float = MIN_LOG_RATIO
) -> DataFrame:
    """Add quality metrics and a filter decision for each full text, without a shuffle. The new columns are:

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (characters among ``#*$%&|<>``);
    - ``n_dup_lines``: lines that contain a word and duplicate an earlier line;
    - ``n_repeat_words``: words covered by a word trigram that occurs more than once in the text;
    - ``base_failed``: true if there are fewer than 50 words, or more than half of them are repeated;
    - ``log_ratio``: the quality score;
    - ``kept``: true if the base rules pass and the score is at least ``min_log_ratio`` (inclusive).

    Null or empty texts get zero for every metric and are rejected. Scoring depends only on the text, so duplicate
    rows get the same result and other columns may be null. Existing columns with these names are overwritten.
    """
    metrics_struct = bind_once(
        words(text_or_empty()),
        lambda doc_words: _compute_quality_metrics(text_or_empty(), doc_words, model),
    )
    # Use a generator (explode) so the metrics are evaluated once per row, regardless of downstream filters.
    metrics_df = pack_row(docs, measures=explode(array(metrics_struct)))
    metrics = {
        name: col("measures")[name]
        for name in metrics_df.schema["measures"].dataType.names
    }
    base_failed = (metrics["n_words"] < MIN_WORDS) | (
        100 * metrics["n_repeat_words"] > MAX_REPEAT_PERCENT * metrics["n_words"]
    )
    return unpack_row(
        metrics_df,
        **metrics,
        base_failed=base_failed,
        kept=~base_failed & (metrics["log_ratio"] >= min_log_ratio),
    )


def _compute_quality_metrics(
    text: Column, doc_words: Column, model: QualityModel
) -> Column:
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    counts = {
        "n_words": size(doc_words),
        "word_chars": char_length(concat_ws("", doc_words)),
        "n_symbols": regexp_count(text, lit(_SYMBOL_PATTERN)),
        "n_dup_lines": bind_once(
            lines, lambda arr: size(arr) - size(array_distinct(arr))
        ),
        "n_repeat_words": _count_repeated_words(doc_words),
    }
    count_cols = (count.cast("bigint").alias(name) for name, count in counts.items())
    return struct(*count_cols, _mean_log_ratio(text, model).alias("log_ratio"))


def _count_repeated_words(doc_words: Column) -> Column:
    """Count the words covered by repeated trigrams, sorting to find duplicates in O(n log n) rather than O(n^2).

    Trigrams are first sorted by hash, which is cheap. Only those that share a hash are then compared by their words.
    """

    def trigram_at(pos: Column) -> Column:
        return struct(
            concat_ws(" ", *(doc_words[pos + offset] for offset in range(3))).alias(
                "words"
            ),
            pos.alias("at"),
        )

    def build_trigram_keys(hashes: Column) -> Column:
        def pack_key(word_hash: Column, pos: Column) -> Column:
            trigram_hash = word_hash.bitwiseXOR(
                shiftright(hashes[pos + 1], 15)
            ).bitwiseXOR(shiftright(hashes[pos + 2], 31))
            return shiftleft(trigram_hash, _POSITION_BITS).bitwiseOR(pos)

        return transform(
            F.slice(hashes, 1, greatest(size(hashes) - 2, lit(0))), pack_key
        )

    trigram_keys = bind_once(
        transform(doc_words, lambda word: xxhash64(word)), build_trigram_keys
    )
    candidates = _find_adjacent_duplicates(
        trigram_keys, lambda a, b: shiftright(a.bitwiseXOR(b), _POSITION_BITS) == 0
    )
    positions = transform(
        array_distinct(candidates),
        lambda key: key.bitwiseAND(2**_POSITION_BITS - 1).cast("int"),
    )
    duplicates = _find_adjacent_duplicates(
        transform(positions, trigram_at), lambda a, b: a["words"] == b["words"]
    )
    return size(
        array_distinct(
            flatten(
                transform(
                    duplicates,
                    lambda trigram: sequence(trigram["at"], trigram["at"] + 2),
                )
            )
        )
    )


def _find_adjacent_duplicates(
    values: Column, is_duplicate: Callable[[Column, Column], Column]
) -> Column:
    """Sort the values and return those that match a neighbor under ``is_duplicate``, once per matching neighbor."""
    pairs = F.filter(
        _zip_with_next(sort_array(values)),
        lambda pair: is_duplicate(pair["own"], pair["next"]),
    )
    return flatten(transform(pairs, lambda pair: array(pair["own"], pair["next"])))


def _zip_with_next(values: Column) -> Column:
    """Pair each element (``own``) with its successor (``next``), which is null for the last element."""
    return bind_once(
        values,
        lambda arr: arrays_zip(
            arr.alias("own"), F.slice(arr, 2, size(arr)).alias("next")
        ),
    )


def _hash_token_pairs(text: Column) -> Column:
    """Return the CRC32 hash of each token, paired with the hash of the next token."""
    return _zip_with_next(
        transform(
            regexp_extract_all(text, lit(_TOKEN_PATTERN), 0), lambda token: crc32(token)
        )
    )


def _get_ngram_buckets(pair: Column, buckets: int) -> list[Column]:
    """Return the hash buckets of the unigram and bigram that start at a token."""
    hashes = pair["own"], pair["own"] * _BIGRAM_HASH_MULTIPLIER + coalesce(
        pair["next"], lit(1)
    )
    return [(ngram_hash % buckets).cast("int") for ngram_hash in hashes]


def _mean_log_ratio(text: Column, model: QualityModel) -> Column:
    def compute_mean(pairs: Column, log_ratios: Column) -> Column:
        def accumulate(acc: Column, pair: Column) -> Column:
            unigram_bucket, bigram_bucket = _get_ngram_buckets(
                pair, len(model.log_ratios)
            )
            return acc + log_ratios[unigram_bucket] + log_ratios[bigram_bucket]

        return aggregate(pairs, lit(0.0), accumulate) / greatest(
            2.0 * size(pairs), lit(1.0)
        )

    lookup_table = array_literal(model.log_ratios, "double")
    return bind_once(
        _hash_token_pairs(text),
        lambda pairs: bind_once(
            lookup_table, lambda log_ratios: compute_mean(pairs, log_ratios)
        ),
    )
