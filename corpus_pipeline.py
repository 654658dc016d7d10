"""Pipeline that turns raw documents into a tokenized training mix.

Run with ``spark-submit corpus_pipeline.py DATA_DIR OUTPUT``. Each stage consumes the previous stage's full output
and writes its own to shared storage as Parquet, so losing an executor never forces an earlier stage to rerun.

Every stage except the last preserves its input columns, including any extra ones. All stages accept empty
input. Texts are never truncated, regardless of length.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import char_length, col, size, when

from catchment.folders import publishing
from catchment.llm import boilerplate, language, mixing, pieces, simhash
from catchment.llm.batches import configure_arrow_batch_size
from catchment.llm.columns import WORD_PATTERN, pack_row, unpack_row
from catchment.llm.queries import (
    SENTENCEPIECE_MODEL_FILE,
    is_held_out,
    plan_default_mix,
)
from catchment.llm.vocabulary import resolve_tokenizer_path
from catchment.plans.lineage import materialize_and_release
from catchment.session import get_job_session
from catchment.sources.tables import load_table


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents that match a language learned from the labelled documents.

    Null texts and texts without letters are dropped. Documents with a null ``lang`` are classified like any
    other, and ``lang`` is not modified.
    """
    configure_arrow_batch_size(spark)
    return language.filter_by_language(
        docs, language.fit_language_model(docs.where(~is_held_out()))
    )


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines shared by five or more sources, and drop documents left with no words as a result.

    Each line is retained in the first document that contains it, so one copy of a widely mirrored text survives.
    ``n_chars`` is recomputed for modified texts. Null and empty texts pass through, and a null source counts as
    one source.
    """
    cleaned = boilerplate.remove_boilerplate(
        _select_operator_inputs(docs), keep_first=True
    )
    is_unchanged = size("removed_lines") == 0
    n_chars = when(is_unchanged, col("row.n_chars")).otherwise(char_length("text"))
    return unpack_row(
        cleaned.where(is_unchanged | col("text").rlike(WORD_PATTERN)),
        text=col("text"),
        n_chars=n_chars,
    )


def keep_one_near_duplicate(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate with SimHash, keeping the row with the smallest ID per group. Null and empty texts form one group."""
    configure_arrow_batch_size(spark)
    return simhash.drop_near_duplicates(docs, shingle_words=3, radius=3)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source, including null, to its target weight. Repeated documents keep their ID."""
    return unpack_row(
        mixing.apply_mix(_select_operator_inputs(docs), plan_default_mix(docs))
    )


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, with SentencePiece. A null text has no token IDs.

    Returns ``doc_id``, ``ids``, ``n_tokens`` and ``decoded_sha256``, the digest of the text decoded from ``ids``.
    """
    configure_arrow_batch_size(spark)
    return pieces.encode_documents(
        docs, resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE), decode=True
    ).selectExpr(
        "doc_id",
        "ids",
        "bigint(size(ids)) AS n_tokens",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def _select_operator_inputs(docs: DataFrame) -> DataFrame:
    """Select the operator's input columns, and pack the original row into a struct to avoid name collisions."""
    return pack_row(docs, doc_id=col("doc_id"), text=col("text"), source=col("source"))


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_shared_lines),
    ("simhash_near_dedup", keep_one_near_duplicate),
    ("source_mixing", mix_sources),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``<sf_dir>/documents.parquet``. A stage's table is freed once the next is written."""
    docs = load_table(spark, sf_dir, "documents")
    checkpoints = []
    for _, stage in STAGES:
        checkpoints = [materialize_and_release(checkpoints, stage(spark, docs, sf_dir))]
        docs = checkpoints[0].rows
    return docs


def main() -> None:
    """Run the pipeline and write the result as Parquet."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into the token ids of a training mix."
    )
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the result")
    args = parser.parse_args()
    spark = get_job_session("corpus-pipeline")
    with publishing(spark, args.output) as staging_dir:
        run(spark, args.data_dir).write.parquet(staging_dir)


if __name__ == "__main__":
    main()
