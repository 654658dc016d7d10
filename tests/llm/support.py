"""Helpers for building small test corpora, including edge-case rows that every operator must handle."""

import random
import re
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

# Synthetic edge cases: whitespace variants, non-Latin scripts, control characters and reserved tokenizer strings.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    " \t\x0b\x0c\r\n ",
    "one",
    "One  two",
    "  leading and trailing  ",
    "no\u00a0break\u2028nor\x85here\x1cat all",
    "ÉCOLE École İstanbul ΟΔΟΣ straße e\u0301 \u0301",
    "漢字かな交じり文 😀😀 𝔘𝔫𝔦",
    "nul\x00byte \ufeffmark \ufffd",
    "<s> </s> <unk> <0x41> <|endoftext|> a<|startoftext|>b ▁under▁▁line",
    "12345 67.89 ### $$$ <>|&*%",
    " " * 40 + "x" + "a" * 301,
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "row key id name cell n file bucket digest content size site line number rate draw target _slice".split()


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(
    seed: int, num_words: int, syllables: str = "ka lo mi ren tu sha vo el"
) -> str:
    """Generate seeded random text whose words have one to four syllables."""
    rng = random.Random(seed)
    syllable_pool = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_pool, k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def make_documents_table(rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow documents table from tuples of ``doc_id``, ``text`` and optionally ``lang`` and ``source``."""
    records = [
        dict(
            zip(DOCUMENT_SCHEMA.names, row),
            n_chars=None if row[1] is None else len(row[1]),
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, DOCUMENT_SCHEMA)


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    """Build a documents DataFrame from the same tuples as :func:`make_documents_table`."""
    return spark.createDataFrame(make_documents_table(rows)).coalesce(partitions)


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    """Add columns to ``docs`` whose names or types could break an operator."""
    extra_columns = {name: lit(name) for name in CONFLICTING_COLUMNS}
    return docs.withColumns(
        {**extra_columns, "a.b c": lit(1), "tags": create_map(lit("k"), lit(1))}
    )


def write_documents_dataset(data_dir: Path, rows: Iterable[tuple]) -> str:
    """Write the documents to ``data_dir``, label every third one as high quality, and return the path."""
    table = make_documents_table(rows)
    pq.write_table(table, data_dir / "documents.parquet")
    labelled_ids = table["doc_id"][::3]
    label_columns = {
        "quality": pa.repeat(1, len(labelled_ids)),
        "toxic": pa.repeat(0, len(labelled_ids)),
    }
    pq.write_table(
        pa.table({"doc_id": labelled_ids, **label_columns}), data_dir / "labels.parquet"
    )
    return str(data_dir)


def read_documents(data_dir: str) -> list[dict]:
    """Read the documents in ``data_dir``, sorted by ascending ``doc_id``."""
    return pq.read_table(f"{data_dir}/documents.parquet").sort_by("doc_id").to_pylist()


def collect_by_doc_id(df: DataFrame) -> dict:
    """Collect rows into a dict keyed by ``doc_id``, asserting that the key is unique."""
    rows = df.collect()
    assert len({row.doc_id for row in rows}) == len(rows)
    return {row.doc_id: row for row in rows}


def assert_no_python_udfs(df: DataFrame) -> None:
    """Assert that the physical plan uses only built-in Spark functions."""
    assert not re.search(
        "Python|Pandas|InArrow", df._jdf.queryExecution().executedPlan().toString()
    )
