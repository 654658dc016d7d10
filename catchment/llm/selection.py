"""Filter documents using the results of a deduplication operator."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, count, count_if, min_by, struct, to_json

from catchment.llm.columns import pack_row, unpack_row
from catchment.operators.joins import lookup_join
from catchment.plans.lineage import CountedFrame, materialize


def deduplicate_by_group(
    docs: DataFrame, groups: DataFrame, representative_col: str
) -> DataFrame:
    """Keep one row of ``docs`` per group, given each ``doc_id`` and its ``representative_col`` in ``groups``.

    Rows that share an id are treated as one document, and the row whose text sorts first is kept. Null counts as
    one id. Only dropped or repeated ids are joined, so the texts are not shuffled when there are few duplicates.
    """
    join_key = struct(col("doc_id").cast("bigint").alias("doc_id"))
    is_representative = bool_or(
        col("doc_id").eqNullSafe(col(representative_col))
    ).alias("stays")
    id_stats = groups.groupBy(join_key.alias("key")).agg(
        is_representative, count("*").alias("copies")
    )
    duplicate_ids = materialize(
        id_stats.where("copies > 1 OR NOT stays").drop("copies"),
        repeated=count_if("stays"),
    )

    packed = pack_row(docs, key=join_key)
    deduplicated = lookup_join(packed, duplicate_ids, "key", "anti")
    if duplicate_ids.metrics["repeated"]:
        repeated_rows = lookup_join(
            packed,
            CountedFrame(
                duplicate_ids.rows.where("stays"), duplicate_ids.metrics["repeated"]
            ),
            "key",
        )
        min_row = min_by("row", struct("row.text", to_json("row"))).alias("row")
        deduplicated = deduplicated.unionByName(
            repeated_rows.groupBy("key").agg(min_row)
        )
    return unpack_row(deduplicated)
