"""Remove boilerplate lines that occur on many sites, using only Spark's built-in functions.

Distinct sites per line hash are estimated with a HyperLogLog sketch. Each task sketches its own rows and the
aggregation merges the sketches, so a line on every page shuffles only one small row per task. Lines whose estimate is
clearly above or below the threshold are classified directly. Only borderline lines get an exact distinct count.

Text is split on line feeds, and lines are trimmed before comparison. A blank line is never boilerplate.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_set,
    count_distinct,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    md5,
    posexplode_outer,
    regexp_extract,
    sequence,
    size,
    sort_array,
    split,
    struct,
    to_json,
    transform,
    unhex,
    when,
    xxhash64,
)

from catchment.llm.columns import bind_once, pack_row, unpack_row
from catchment.operators.joins import lookup_join
from catchment.plans.lineage import (
    CountedFrame,
    MaterializedFrame,
    materialize,
    materialized,
    materialize_and_release,
)

MIN_SITES = 5

# A sketch has 2**12 registers, for a standard error of 1.6%.
LG_REGISTERS = 12

# Estimates within this many standard errors of the threshold, plus one site, are recounted exactly.
_SKETCH_ERROR_MARGIN = 6

# Matches from the first to the last non-whitespace character of a line.
_TRIMMED_LINE_PATTERN = r"(?s)[^\x20\x09-\x0D](?:.*[^\x20\x09-\x0D])?"


def remove_boilerplate(
    docs: DataFrame,
    *,
    site: Column | str = "source",
    min_sites: int = MIN_SITES,
    lg_registers: int = LG_REGISTERS,
    keep_first: bool = False,
) -> DataFrame:
    """Remove from ``text`` every line that occurs on at least ``min_sites`` distinct sites.

    Adds ``n_lines``, the line count before removal, and ``removed_lines``, the sorted zero-based numbers of the
    removed lines. Existing columns with these names are replaced. All other lines are left unchanged.

    By default every occurrence is removed, so a text mirrored in full on enough sites disappears from the corpus.
    With ``keep_first``, each line is kept in the document with the smallest id (nulls first), which preserves one
    copy. If different texts share that id, the text hash breaks the tie.

    Returns one row per input row, including rows with a null ``doc_id``. Null text stays null and, like empty text,
    has no lines. All null sites count as one site. Repeats within a document or site, including duplicate rows, do
    not increase a line's site count. Only hashes are shuffled, unless so many lines are removed that the final join
    has to shuffle the texts too.
    """
    # Rows that share this join key have the same lines.
    doc_key = struct("doc_id", xxhash64("text").alias("text_hash"))
    with materialized(_explode_line_hashes(docs, doc_key, site)) as lines:
        boilerplate = find_boilerplate_lines(lines.rows, min_sites, lg_registers)
        matches = lookup_join(lines.rows.drop("site"), boilerplate, "line_hash")
        if keep_first:
            boilerplate = materialize_and_release(
                boilerplate,
                matches.groupBy("line_hash").agg(F.min("key").alias("first")),
            )
            matches = lookup_join(
                lines.rows.drop("site"), boilerplate, "line_hash"
            ).where("key != first")
        removed_by_doc = matches.groupBy("key").agg(
            sort_array(collect_set("number")).alias("removed")
        )
        removals = materialize_and_release(
            boilerplate, removed_by_doc, lines=F.sum(size("removed"))
        )

    # Size the lookup side by its total line count, since each array element costs about as much as a narrow row.
    joined = lookup_join(
        pack_row(docs, key=doc_key),
        CountedFrame(removals.rows, removals.metrics["lines"] or 0),
        "key",
        "left",
    )
    text = col("row.text")
    removed = col("removed")
    return unpack_row(
        joined,
        text=when(removed.isNull(), text).otherwise(
            bind_once(
                split(text, "\n"), lambda doc_lines: _drop_lines(doc_lines, removed)
            )
        ),
        n_lines=when(text != "", size(split(text, "\n"))).otherwise(0).cast("bigint"),
        removed_lines=coalesce(removed, array()),
    )


def find_boilerplate_lines(
    occurrences: DataFrame, min_sites: int = MIN_SITES, lg_registers: int = LG_REGISTERS
) -> MaterializedFrame:
    """Return each ``line_hash`` with at least ``min_sites`` distinct ``site`` values, which must be non-empty strings."""
    if min_sites < 1:
        raise ValueError("min_sites must be positive")
    margin = 1 + min_sites * _SKETCH_ERROR_MARGIN * 1.04 / math.sqrt(1 << lg_registers)
    estimate = hll_sketch_estimate(hll_sketch_agg("site", lg_registers)).alias(
        "estimate"
    )
    is_borderline = col("estimate") < min_sites + margin
    candidates = materialize(
        occurrences.groupBy("line_hash")
        .agg(estimate)
        .where(col("estimate") >= min_sites - margin),
        near=count_if(is_borderline),
    )
    borderline = CountedFrame(
        candidates.rows.where(is_borderline).select("line_hash"),
        candidates.metrics["near"],
    )
    confirmed = (
        lookup_join(occurrences.select("line_hash", "site"), borderline, "line_hash")
        .groupBy("line_hash")
        .agg(count_distinct("site").alias("sites"))
        .where(col("sites") >= min_sites)
    )
    return materialize_and_release(
        candidates,
        candidates.rows.where(~is_borderline)
        .select("line_hash")
        .union(confirmed.select("line_hash")),
    )


def _explode_line_hashes(
    docs: DataFrame, doc_key: Column, site: Column | str
) -> DataFrame:
    """Return one row per non-blank line: the document's ``key`` and ``site``, the line ``number`` and a 128-bit hash."""
    # Sketches ignore null and empty strings, so encode the site as JSON to have them counted.
    encoded_site = to_json(array(site)).alias("site")
    split_docs = docs.select(
        doc_key.alias("key"), encoded_site, split("text", "\n").alias("lines")
    )
    trimmed_line = regexp_extract("line", _TRIMMED_LINE_PATTERN, 0)
    return (
        split_docs.select(
            "key", "site", posexplode_outer("lines").alias("number", "line")
        )
        .where(trimmed_line != "")
        .select("key", "site", "number", unhex(md5(trimmed_line)).alias("line_hash"))
    )


def _drop_lines(lines: Column, removed_indices: Column) -> Column:
    retained_indices = array_except(sequence(lit(0), size(lines) - 1), removed_indices)
    return array_join(transform(retained_indices, lambda i: lines[i]), "\n")
