"""Brute-force reference DuckDB SQL for the cluster assignment and evaluation queries."""

from catchment.queries.dataset_sql import CENTROIDS, FILE_POINTS, POINTS
from catchment.queries.kmeans_sql import (
    DISTANCE,
    SQUARED_DISTANCE,
    max_shift,
    nearest_centroid_cte,
    lloyd_step_ctes,
)

_INITIAL_ASSIGNMENT_CTES = (
    f"{POINTS}, {CENTROIDS}, {nearest_centroid_cte('given', 'c0')}"
)
_FITTED_ASSIGNMENT_CTES = f"{POINTS}, {CENTROIDS}, {lloyd_step_ctes(5)}, {nearest_centroid_cte('fitted', 'c5')}"
_SUM_ASSIGNMENT_CTE = nearest_centroid_cte("summed", "c0", SQUARED_DISTANCE, -1)

NEAREST_INITIAL_CENTROID = f"""
WITH {_INITIAL_ASSIGNMENT_CTES} SELECT point_id, cid, d AS distance FROM points LEFT JOIN given USING (point_id)"""

NEAREST_FITTED_CENTROID = f"""
WITH {_FITTED_ASSIGNMENT_CTES} SELECT point_id, cid, d AS distance FROM points LEFT JOIN fitted USING (point_id)"""

CENTROID_CANDIDATES = f"""
WITH {POINTS}, {CENTROIDS}
SELECT point_id, p.x, p.y, coalesce(
    list(struct_pack(distance := {DISTANCE}, x := c.x, y := c.y) ORDER BY cid) FILTER (cid IS NOT NULL), []
) AS candidates
FROM pts p LEFT JOIN c0 c ON true GROUP BY ALL"""

NEAREST_POINTS = f"""
WITH {POINTS}, {CENTROIDS}
SELECT cid, (row_number() OVER (PARTITION BY cid ORDER BY {DISTANCE}, point_id))::INT AS position,
    point_id, {DISTANCE} AS distance
FROM pts p, c0 c QUALIFY position <= 10"""

DISTANCE_FROM_ORIGIN = (
    f"WITH {POINTS} SELECT point_id, sqrt(x * x + y * y) AS distance FROM pts"
)

SQUARED_DISTANCE_FROM_MEAN = f"""
WITH {POINTS} SELECT point_id, (x - avg(x) OVER ()) ^ 2 + (y - avg(y) OVER ()) ^ 2 AS squared_distance FROM pts"""

CLUSTER_MEANS = f"WITH {_INITIAL_ASSIGNMENT_CTES} SELECT cid, avg(x) AS x, avg(y) AS y, count(*) AS n FROM given GROUP BY cid"

SUMS_PER_FILE = f"""
WITH {FILE_POINTS}, {CENTROIDS}, {_SUM_ASSIGNMENT_CTE}
SELECT file_id, cid, sum(x) AS sum_x, sum(y) AS sum_y, count(*) AS n FROM summed GROUP BY ALL"""

MEANS_OVER_FILES = f"""
WITH {FILE_POINTS}, {CENTROIDS}, {_SUM_ASSIGNMENT_CTE}
SELECT cid, avg(x) AS x, avg(y) AS y, count(*) AS n FROM summed GROUP BY cid"""

SUMS_PER_BATCH = f"""
WITH {POINTS}, {CENTROIDS}, {_SUM_ASSIGNMENT_CTE}
SELECT batch_no, cid, sum(x) AS sum_x, sum(y) AS sum_y, count(*) AS n FROM summed GROUP BY ALL"""

MEANS_OVER_BATCHES = f"""
WITH {POINTS}, {CENTROIDS}, {_SUM_ASSIGNMENT_CTE}
SELECT cid, avg(x) AS x, avg(y) AS y, count(*) AS n, max(batch_no) AS last_batch_no FROM summed GROUP BY cid"""


def _reassigned_count_sql(step: int) -> str:
    if step == 1:
        return "NULL::BIGINT"
    return f"(SELECT count(*) FROM a{step} new JOIN a{step - 1} old USING (point_id) WHERE new.cid <> old.cid)"


COST_PER_STEP = f"WITH {POINTS}, {CENTROIDS}, {lloyd_step_ctes(5)} " + " UNION ALL ".join(
    f"""SELECT {step} AS step, sum(d * d) AS sse, {_reassigned_count_sql(step)} AS reassigned,
        count(DISTINCT cid) AS clusters, {max_shift(step)} AS max_shift
    FROM a{step} HAVING count(*) > 0"""
    for step in range(1, 6)
)

COST_BY_K = " UNION ALL ".join(
    f"""(WITH {POINTS},
    c0 AS (SELECT * FROM centroids WHERE isfinite(x) AND isfinite(y) ORDER BY cid LIMIT {k}),
    {lloyd_step_ctes(5)}, {nearest_centroid_cte("fitted", "c5")}
    SELECT {k} AS k, (SELECT count(*) FROM c5) AS clusters, sum(d * d) AS sse FROM fitted HAVING count(*) > 0)"""
    for k in (10, 25, 50, 75, 100)
)

CLUSTER_SPREAD = f"""
WITH {_FITTED_ASSIGNMENT_CTES}
SELECT cid, count(*) AS n, sum(d * d) AS sse, avg(d) AS mean_distance, max(d) AS radius,
    min(x) AS min_x, max(x) AS max_x, min(y) AS min_y, max(y) AS max_y
FROM fitted GROUP BY cid"""

CLUSTER_SILHOUETTES = f"""
WITH {_FITTED_ASSIGNMENT_CTES},
shapes AS (
    SELECT cid, avg(x) AS x, avg(y) AS y, var_pop(x) + var_pop(y) AS variance, count(*) AS n
    FROM fitted GROUP BY cid),
sides AS (
    SELECT point_id, p.cid,
        min(({SQUARED_DISTANCE} + variance) * n / (n - 1)) FILTER (p.cid = c.cid AND n > 1) AS a,
        min({SQUARED_DISTANCE} + variance) FILTER (p.cid <> c.cid) AS b
    FROM fitted p, shapes c GROUP BY ALL)
SELECT cid, count(*) AS n, avg(coalesce((b - a) / nullif(greatest(a, b), 0), 0)) AS silhouette
FROM sides GROUP BY cid"""

CLUSTER_OUTLIERS = f"""
WITH {_FITTED_ASSIGNMENT_CTES}
SELECT point_id, cid, d AS distance, d / spread AS score
FROM (SELECT *, sqrt(avg(d * d) OVER (PARTITION BY cid)) AS spread FROM fitted)
WHERE spread > 0 AND d > 3 * spread"""

NEIGHBOUR_PAIRS = f"""
WITH {_FITTED_ASSIGNMENT_CTES},
seconds AS (
    SELECT point_id, p.cid, d, min(struct_pack(d := {DISTANCE}, cid := c.cid)) AS runner_up
    FROM fitted p JOIN c5 c ON p.cid <> c.cid GROUP BY ALL)
SELECT cid, runner_up.cid AS runner_up_cid, count(*) AS n, avg(runner_up.d - d) AS mean_margin
FROM seconds GROUP BY ALL"""

CLUSTER_MIGRATION = f"""
WITH {_FITTED_ASSIGNMENT_CTES}
SELECT a1.cid AS from_cid, fitted.cid AS to_cid, count(*) AS n,
    count(*) / sum(count(*)) OVER (PARTITION BY a1.cid) AS share
FROM a1 JOIN fitted USING (point_id) GROUP BY a1.cid, fitted.cid"""
