"""Compression-based language identification: predict the language whose PPM model encodes a text in the fewest bits."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from catchment.llm import ppm
from catchment.llm.batches import map_texts, slice_batches, apply_text_udf
from catchment.llm.columns import pack_row, unpack_row, text_or_empty
from catchment.plans.lineage import materialized

UNDETERMINED = "und"

# More distinct labels than this suggests that the column does not contain languages.
MAX_LANGUAGES = 10_000

# Before the exact byte limit is applied, each language is downsampled to twice its budget plus this many documents.
_OVERSAMPLE_DOCUMENTS = 64

_HASH_RANGE = 1 << 53

_PREDICTION_SCHEMA = "lang_pred string, score double, bits_per_byte double"


@dataclass(frozen=True)
class LanguageModel:
    """One PPM context tree per language, with ``languages`` sorted in ascending order."""

    languages: tuple[str, ...]
    trees: tuple[ppm.ContextTree, ...]
    order: int

    def predict(self, texts: pa.StringArray) -> list:
        """Return each text's most likely language, its posterior probability, and its bits per byte."""
        if not self.languages:
            return [
                [UNDETERMINED] * len(texts),
                np.zeros(len(texts)),
                pa.nulls(len(texts), pa.float64()),
            ]
        bits = ppm.compute_code_lengths(
            texts.cast(pa.binary()).to_pylist(), self.trees, self.order
        )
        min_bits = bits.min(axis=1)
        has_no_letters = ~pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        return [
            pa.array(self.languages)
            .take(pa.array(bits.argmin(axis=1), mask=has_no_letters))
            .fill_null(UNDETERMINED),
            np.where(
                has_no_letters, 0, 1 / np.exp2(min_bits[:, None] - bits).sum(axis=1)
            ),
            pa.array(
                min_bits / np.maximum(pc.binary_length(texts).to_numpy(), 1),
                mask=has_no_letters,
            ),
        ]


def fit_language_model(
    labelled: DataFrame, *, order: int = 4, sample_bytes: int = 8 << 20
) -> LanguageModel:
    """Fit a model with contexts of up to ``order`` bytes on the ``text`` and ``lang`` columns.

    Training uses at most ``sample_bytes`` of text, which bounds the model size. This budget is split equally between
    languages, and each is filled with distinct texts in hash order. Rows with a null ``lang`` or a null or empty
    text are ignored. If no rows remain, the model has no languages.
    """
    if not 0 <= order <= ppm.MAX_ORDER:
        raise ValueError(f"order must be from 0 to {ppm.MAX_ORDER}")

    def count_partition_ngrams(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            for lang in batch["lang"].unique():
                texts = batch["text"].filter(pc.equal(batch["lang"], lang)).to_pylist()
                for ngrams, counts in ppm.count_ngrams(texts, order):
                    yield pa.record_batch(
                        {
                            "lang": pa.repeat(lang, len(ngrams)),
                            "gram": ngrams,
                            "n": counts,
                        }
                    )

    valid_docs = labelled.where(
        col("lang").isNotNull() & (text_or_empty() != "")
    ).select("lang", "text")
    language_stats = valid_docs.groupBy("lang").agg(
        count("*").alias("documents"),
        F.sum(octet_length("text")).alias("bytes"),
        F.min(_uniform_text_hash()).alias("lowest"),
    )
    with materialized(language_stats) as languages:
        if languages.count > min(MAX_LANGUAGES, sample_bytes):
            raise ValueError(f"{languages.count} languages are too many to learn")
        sample = _sample_per_language(
            valid_docs.join(broadcast(languages.rows), "lang"),
            sample_bytes // max(languages.count, 1),
        )
        partial_counts = sample.mapInArrow(
            count_partition_ngrams, "lang string, gram bigint, n bigint"
        )
        ngram_counts = (
            partial_counts.groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow()
        )

    labels = sorted(ngram_counts["lang"].unique().to_pylist())
    tables = (ngram_counts.filter(pc.field("lang") == label) for label in labels)
    trees = [
        ppm.ContextTree(table["gram"].to_numpy(), table["n"].to_numpy(), order)
        for table in tables
    ]
    return LanguageModel(tuple(labels), tuple(trees), order)


def _uniform_text_hash() -> Column:
    return pmod(xxhash64("text"), lit(_HASH_RANGE)) / _HASH_RANGE


def _sample_per_language(docs_with_stats: DataFrame, byte_budget: int) -> DataFrame:
    """Sample at most ``byte_budget`` bytes of ``text`` per ``lang``.

    Requires the per-language columns ``documents``, ``bytes`` and ``lowest`` (the minimum text hash). The sampling
    threshold is relative to ``lowest`` so that a language with only copies of a few texts is not dropped.
    """
    downsampled = docs_with_stats.where(
        _uniform_text_hash() - col("lowest")
        < expr(f"{2 * byte_budget} / bytes + {_OVERSAMPLE_DOCUMENTS} / documents")
    )
    preceding_rows = (
        Window.partitionBy("lang")
        .orderBy(_uniform_text_hash(), "text")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    remaining_bytes = byte_budget - coalesce(
        F.sum(octet_length("text")).over(preceding_rows), lit(0)
    )
    within_budget = (
        downsampled.select("lang", "text")
        .distinct()
        .withColumn("room", remaining_bytes)
        .where("room > 0")
    )
    return within_budget.selectExpr(
        "lang", "substring(binary(text), 1, int(room)) AS text"
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score`` and ``bits_per_byte`` for each full text, without a shuffle.

    ``score`` is the posterior probability of ``lang_pred`` under a uniform prior over the model's languages. Ties go
    to the first language by name. If a text is null or has no letters, or the model has no languages, the result is
    ``und`` with score 0 and null ``bits_per_byte``. Returns one row per input row, including duplicates and rows
    with a null ``doc_id``. Predictions depend only on ``text``.
    """
    return map_texts(docs, lambda: model.predict, _PREDICTION_SCHEMA)


def is_recognised(min_score: float = 0.5, max_bits_per_byte: float = 8.0) -> Column:
    """Return a predicate for :func:`identify_languages` rows whose language is likely and compresses the text."""
    return coalesce(
        (col("score") >= min_score) & (col("bits_per_byte") <= max_bits_per_byte),
        lit(False),
    )


def filter_by_language(
    docs: DataFrame, model: LanguageModel, condition: Column | None = None
) -> DataFrame:
    """Return the rows of ``docs`` whose prediction satisfies ``condition``, by default :func:`is_recognised`.

    ``condition`` can reference the columns of :func:`identify_languages`, and rows where it is null are dropped. All
    input columns are preserved. Each row is evaluated on its own text, even if ids are null or duplicated. The input
    is scanned once and nothing is shuffled, regardless of how many rows are dropped.
    """
    predictions = pack_row(
        docs,
        doc_id=col("doc_id"),
        prediction=apply_text_udf(model.predict, _PREDICTION_SCHEMA),
    )
    flattened = predictions.select("row", "doc_id", "prediction.*")
    return unpack_row(
        flattened.where(is_recognised() if condition is None else condition)
    )
