"""Predefined queries that take ``(spark, data_dir)`` and apply each operator to the ``documents`` table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, crc32, lit, octet_length

from catchment.llm import (
    boilerplate,
    exact_dedup,
    language,
    licenses,
    mixing,
    pieces,
    quality,
    sharding,
    simhash,
)
from catchment.llm.columns import text_or_empty, word_count
from catchment.llm.token_files import Encoding, read_tokens, write_tokens
from catchment.llm.vocabulary import resolve_tokenizer_path
from catchment.plans.lineage import CountedFrame, create_scratch_folder
from catchment.sources.tables import load_table

SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 2
NUM_SHARDS = 40

SOURCE_WEIGHTS = (5, 2, 1)
MIX_BUDGET = 1.5
MAX_REPEATS = 2


def plan_default_mix(docs: DataFrame) -> CountedFrame:
    """Plan a mix with cyclic source weights 5, 2 and 1, a budget of 150% of all words and at most two repeats."""
    weighted_sources = mixing.with_cyclic_weights(
        mixing.compute_source_sizes(docs), SOURCE_WEIGHTS
    )
    return mixing.plan_mix(weighted_sources, budget=MIX_BUDGET, max_repeats=MAX_REPEATS)


def is_held_out() -> Column:
    """Return a predicate for the third of the documents held out from language model training."""
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licenses, its highest notice coverage and the span of every matched notice."""
    return licenses.scan_licenses(load_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "licenses",
        "coalesce(array_max(matches.coverage), 0) AS coverage",
        "matches",
    )


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token count, with SHA-256 digests of the ids and the decoded text."""
    docs = load_table(spark, data_dir, "documents")
    return pieces.encode_documents(
        docs, resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE), decode=True
    ).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(replace(replace(to_json(ids), '['), ']'), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to compressed token files, then read back each one's token offset, count and checksum."""
    path = create_scratch_folder(spark, "tokens").path
    encoding = Encoding.load(
        resolve_tokenizer_path(WORD_TOKENIZER_FILE), EOS_TOKEN_ID, by_word=True
    )
    write_tokens(load_table(spark, data_dir, "documents"), path, encoding)
    return read_tokens(spark, path, as_bytes=True).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the ``held_out`` documents."""
    docs = load_table(spark, data_dir, "documents")
    predictions = language.identify_languages(
        docs, language.fit_language_model(docs.where(~is_held_out()))
    )
    held_out = is_held_out().alias("held_out")
    kept = language.is_recognised().alias("kept")
    return predictions.select(
        "doc_id", held_out, "lang_pred", "score", "bits_per_byte", kept
    )


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle all documents into 40 shards balanced by row count, then read back each one's shard and slot."""
    sharded = sharding.shard_table(
        spark, f"{data_dir}/documents.parquet", sharding.ShuffleConfig(NUM_SHARDS)
    )
    return sharding.write_shards(
        sharded, create_scratch_folder(spark, "shards").path
    ).select(
        "doc_id",
        (octet_length(text_or_empty()).cast("bigint") + 16).alias("size"),
        crc32(text_or_empty()).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and keep flag, using good, non-toxic documents as the trusted set."""
    docs = load_table(spark, data_dir, "documents").select("doc_id", "text")
    trusted = load_table(spark, data_dir, "labels").where(
        "quality = 1 AND NOT toxic <=> 1"
    )
    scored = quality.score_quality(
        docs, quality.fit_quality_model(quality.mark_trusted(docs, trusted))
    )
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return scored.select("doc_id", *count_columns, "base_failed", "kept", "log_ratio")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the default mix, including repeats."""
    docs = load_table(spark, data_dir, "documents")
    docs_with_size = docs.select(
        "doc_id", "source", "text", word_count(text_or_empty()).alias("size")
    )
    return (
        mixing.apply_mix(docs_with_size, plan_default_mix(docs), keep_unused=True)
        .groupBy("doc_id", "source", "size", "source_size", "target")
        .agg(count("copy").alias("copies"))
        .selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "size * copies AS taken",
            "source",
            "copies",
        )
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hexadecimal and the smallest id in its near-duplicate group."""
    return simhash.find_near_duplicates(
        load_table(spark, data_dir, "documents")
    ).selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and whether deduplication keeps the document."""
    return exact_dedup.find_duplicates(load_table(spark, data_dir, "documents"))


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines shared by five or more sources, and return each cleaned text with its removed line count."""
    return boilerplate.remove_boilerplate(
        load_table(spark, data_dir, "documents")
    ).selectExpr(
        "doc_id", "text", "n_lines", "bigint(size(removed_lines)) AS n_removed_lines"
    )
