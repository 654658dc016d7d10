"""PageRank: score vertices by their incoming edges, weighted by the score of each source."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from catchment.operators.graph.degrees import compute_directed_degrees
from catchment.operators.graph.edges import EdgeIndex
from catchment.plans.lineage import materialize, materialize_and_release


def compute_pagerank(
    vertices: DataFrame, edges: DataFrame, rounds: int = 10, damping: float = 0.85
) -> DataFrame:
    """Return each vertex's ``id`` and ``score`` after ``rounds`` iterations from uniform scores that sum to 1.

    Duplicate edges and self-loops all count. The score of dangling vertices (no out-edges) is redistributed evenly.
    Each round takes one shuffle of partial sums, and measures the dangling mass while materializing its result.
    """
    # Iterate on scores scaled by the vertex count, since that count is known only after the first pass.
    dangling_mass = expr("coalesce(sum(if(degree = 0, weight, 0)), 0)")
    state = materialize(
        compute_directed_degrees(vertices, edges, "src").withColumn("weight", lit(1.0)),
        stranded=dangling_mass,
    )
    num_vertices = max(state.count, 1)
    with EdgeIndex(edges) as index:
        for _ in range(rounds):
            base_score = (
                1 - damping + damping * state.metrics["stranded"] / num_vertices
            )
            contributions = state.rows.where("degree > 0").selectExpr(
                "id", "weight / degree AS share"
            )
            messages = index.follow(contributions, state.count).select("id", "share")
            updated_scores = (
                state.rows.selectExpr("id", "degree", "0D AS share")
                .unionByName(messages, allowMissingColumns=True)
                .groupBy("id")
                .agg(
                    expr("max(degree) AS degree"),
                    (F.sum("share") * damping + base_score).alias("weight"),
                )
            )
            state = materialize_and_release(
                state, updated_scores, stranded=dangling_mass
            )
    return state.rows.select("id", (col("weight") / num_vertices).alias("score"))
