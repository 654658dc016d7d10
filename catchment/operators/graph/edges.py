"""Edge table transformations and message passing along edges."""

from contextlib import AbstractContextManager

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, greatest, least

from catchment.operators.joins import lookup_join
from catchment.plans.lineage import CountedFrame, is_broadcastable, materialized
from catchment.plans.skew import HotKeys, find_hot_keys


def drop_incomplete_edges(raw_edges: DataFrame) -> DataFrame:
    """Return ``src`` and ``dst`` where both are non-null. Graph operators require this unless documented otherwise."""
    return raw_edges.where("src IS NOT NULL AND dst IS NOT NULL").select("src", "dst")


def reverse_edges(edges: DataFrame) -> DataFrame:
    """Swap the ``src`` and ``dst`` of each edge."""
    return edges.selectExpr("dst AS src", "src AS dst")


def add_reverse_edges(edges: DataFrame) -> DataFrame:
    """Return each edge and its reverse in a single scan, preserving other columns."""
    other_cols = [column for column in edges.columns if column not in ("src", "dst")]
    return edges.select(
        expr("inline(array(struct(src, dst), struct(dst AS src, src AS dst)))"),
        *other_cols,
    )


def to_undirected_edges(edges: DataFrame) -> DataFrame:
    """Return the simple undirected graph: deduplicated edges without self-loops, with the lower id as ``src``."""
    return (
        edges.where("src != dst")
        .selectExpr("least(src, dst) AS src", "greatest(src, dst) AS dst")
        .distinct()
    )


def symmetrize(edges: DataFrame) -> DataFrame:
    """Return the :func:`to_undirected_edges` pairs as ``low_id`` and ``high_id``, with edge counts per direction."""
    return (
        edges.where("src != dst")
        .groupBy(
            least("src", "dst").alias("low_id"), greatest("src", "dst").alias("high_id")
        )
        .agg(
            expr("count_if(src < dst) AS forward_edges"),
            expr("count_if(src > dst) AS backward_edges"),
        )
    )


def materialize_neighbour_table(
    edges: DataFrame,
) -> AbstractContextManager[CountedFrame]:
    """Materialize the :func:`to_undirected_edges` pairs in both directions for the duration of a ``with`` block.

    ``weight`` is each pair's edge count. The table is unsorted: an :class:`EdgeIndex` partitions it once if needed.
    """
    weighted_edges = symmetrize(edges).selectExpr(
        "low_id AS src", "high_id AS dst", "forward_edges + backward_edges AS weight"
    )
    return materialized(add_reverse_edges(weighted_edges))


def get_listed_and_self_loop_ids(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the ``id`` of every vertex row and self-loop, with duplicates. This covers all isolated vertices."""
    return vertices.select("id").union(edges.where("src = dst").select("src"))


def get_all_vertex_ids(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the ``id`` of every vertex row and edge endpoint, with duplicates."""
    return vertices.select("id").union(
        edges.selectExpr("explode(array(src, dst)) AS id")
    )


def join_endpoint_labels(
    edges: DataFrame, labels: CountedFrame, label_col: str
) -> DataFrame:
    """Add ``src_<label_col>`` and ``dst_<label_col>`` from a table with one row per ``id``; null if unmatched."""
    labelled_edges = edges
    for endpoint in ("src", "dst"):
        lookup = CountedFrame(
            labels.rows.selectExpr(
                f"id AS {endpoint}", f"{label_col} AS {endpoint}_{label_col}"
            ),
            labels.count,
        )
        labelled_edges = lookup_join(
            labelled_edges, lookup, endpoint, "left", keys_like=edges
        )
    return labelled_edges.select(*edges.columns, f"src_{label_col}", f"dst_{label_col}")


class EdgeIndex:
    """Context manager that lets iterative algorithms join edges repeatedly while shuffling them at most once.

    Small sender tables are broadcast against a plain scan, so the edges should be cheap to scan. The first
    time the senders are too large to broadcast, the edges are partitioned and sorted by source, with hot keys
    salted, and cached. From then on only the senders are shuffled or broadcast.
    """

    def __init__(self, edges: DataFrame):
        self._edges = edges
        self._hot: HotKeys | None = None

    def __enter__(self) -> "EdgeIndex":
        return self

    def __exit__(self, *_) -> None:
        if self._is_laid_out():
            self._edges.unpersist()

    def follow(self, senders: DataFrame, max_rows: int) -> DataFrame:
        """Send each row of ``senders`` along the out-edges of its ``id``.

        Returns one row per such edge, with the receiver as ``id``, the ``sender``, and the other columns of
        both tables. ``max_rows`` is an upper bound on the size of ``senders``, measured in narrow rows.
        """
        senders = senders.withColumnRenamed("id", "src")
        if is_broadcastable(senders.sparkSession, max_rows):
            messages = self._edges.join(broadcast(senders), "src")
        else:
            self._lay_out()
            replicated_senders = (
                self._hot.replicate(senders, "_slice") if self._hot else senders
            )
            messages = self._edges.join(replicated_senders.hint("merge"), self._keys())
        return messages.drop("_slice").withColumnsRenamed(
            {"src": "sender", "dst": "id"}
        )

    def _is_laid_out(self) -> bool:
        return self._hot is not None

    def _keys(self) -> list[str]:
        return ["src", "_slice"] if self._hot else ["src"]

    def _lay_out(self) -> None:
        if not self._is_laid_out():
            self._hot = find_hot_keys(self._edges, "src")
            edges = (
                self._hot.scatter(self._edges, "_slice") if self._hot else self._edges
            )
            self._edges = (
                edges.repartition(*self._keys())
                .sortWithinPartitions(*self._keys())
                .persist()
            )
