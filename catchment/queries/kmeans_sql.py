"""Brute-force DuckDB reference SQL for the k-means queries, with every iteration unrolled."""

from catchment.queries.dataset_sql import CENTROIDS, FILE_CENTROIDS, FILE_POINTS, POINTS

SQUARED_DISTANCE = "((p.x - c.x) * (p.x - c.x) + (p.y - c.y) * (p.y - c.y))"
DISTANCE = f"sqrt({SQUARED_DISTANCE})"


def nearest_centroid_cte(
    name: str, centroids: str, metric: str = DISTANCE, sign: int = 1, on: str = "true"
) -> str:
    """Build the CTE ``name``, which adds the nearest centroid's ``cid`` and distance ``d`` to each row of ``pts``.

    Distance is given by the SQL expression ``metric``. Ties go to the smallest ``sign * cid``.
    """
    return f"""{name} AS MATERIALIZED (
        SELECT * EXCLUDE (best), best.d AS d, {sign} * best.cid AS cid
        FROM (SELECT p.*, min(struct_pack(d := {metric}, cid := {sign} * c.cid)) AS best
              FROM pts p JOIN {centroids} c ON {on} GROUP BY ALL))"""


def lloyd_step_ctes(num_steps: int) -> str:
    """Build two CTEs for each iteration ``s``: the assignments ``a<s>`` and the updated centroids ``c<s>``."""
    return ",\n".join(
        f"""{nearest_centroid_cte(f"a{step}", f"c{step - 1}")},
        c{step} AS MATERIALIZED (SELECT cid, avg(x) AS x, avg(y) AS y, count(*) AS n FROM a{step} GROUP BY cid)"""
        for step in range(1, num_steps + 1)
    )


def max_shift(step: int) -> str:
    """Build a scalar subquery for the maximum distance any centroid moves in the given iteration."""
    return f"(SELECT max({DISTANCE}) FROM c{step} p JOIN c{step - 1} c USING (cid))"


_SINGLE_STEP = f"""{nearest_centroid_cte("a", "c0", sign=-1)}
SELECT cid, avg(a.x) AS x, avg(a.y) AS y, count(*) AS n,
    row_number() OVER (ORDER BY c0.x DESC, c0.y DESC) AS position
FROM a JOIN c0 USING (cid) GROUP BY cid, c0.x, c0.y"""

_SINGLE_STEP_KEEPING_EMPTY = f"""merged AS (SELECT max(cid) AS cid, x, y FROM c0 GROUP BY x, y),
{nearest_centroid_cte("a", "merged", SQUARED_DISTANCE, -1)}
SELECT cid, coalesce(avg(a.x), 'NaN') AS x, coalesce(avg(a.y), 'NaN') AS y, count(a.x) AS n,
    row_number() OVER (ORDER BY merged.x DESC, merged.y DESC) AS position
FROM merged LEFT JOIN a USING (cid) GROUP BY cid, merged.x, merged.y"""

ONE_STEP = f"WITH {POINTS}, {CENTROIDS}, {_SINGLE_STEP}"
ONE_STEP_FROM_FILES = f"WITH {FILE_POINTS}, {FILE_CENTROIDS}, {_SINGLE_STEP}"
ONE_STEP_KEEPING_EMPTY = f"WITH {POINTS}, {CENTROIDS}, {_SINGLE_STEP_KEEPING_EMPTY}"
ONE_STEP_KEEPING_EMPTY_FROM_FILES = (
    f"WITH {FILE_POINTS}, {FILE_CENTROIDS}, {_SINGLE_STEP_KEEPING_EMPTY}"
)
FIVE_STEPS = f"WITH {POINTS}, {CENTROIDS}, {lloyd_step_ctes(5)} SELECT * FROM c5"
FIVE_STEPS_FROM_FILES = (
    f"WITH {FILE_POINTS}, {FILE_CENTROIDS}, {lloyd_step_ctes(5)} SELECT * FROM c5"
)

POINTS_PER_FILE_CENTROID = f"""
WITH {POINTS}, {FILE_CENTROIDS}, {nearest_centroid_cte("a", "c0")}
SELECT cid, c0.x, c0.y, count(point_id) AS n FROM c0 LEFT JOIN a USING (cid) GROUP BY ALL"""

_ALL_STEPS = " UNION ALL ".join(
    f"SELECT *, {step} AS steps_run, {max_shift(step)} <= 0.01 AS converged FROM c{step}"
    for step in range(1, 21)
)
STEPS_UNTIL_CONVERGED = f"""
WITH {POINTS}, {CENTROIDS}, {lloyd_step_ctes(20)}, history AS MATERIALIZED ({_ALL_STEPS})
SELECT * FROM history WHERE steps_run = (SELECT min(steps_run) FROM history WHERE converged OR steps_run = 20)"""

_PER_BATCH_STEPS = ",\n".join(
    f"""{nearest_centroid_cte(f"a{step}", f"m{step - 1}", on="p.batch_no = c.batch_no")},
    m{step} AS MATERIALIZED (
        SELECT batch_no, cid, avg(x) AS x, avg(y) AS y, count(*) AS n FROM a{step} GROUP BY batch_no, cid)"""
    for step in range(1, 6)
)
FIT_PER_BATCH = f"""
WITH {POINTS}, {CENTROIDS}, m0 AS (SELECT * FROM (SELECT DISTINCT batch_no FROM pts), c0), {_PER_BATCH_STEPS}
SELECT *, sqrt((x - lag(x) OVER w) ^ 2 + (y - lag(y) OVER w) ^ 2) AS drift
FROM m5 WINDOW w AS (PARTITION BY cid ORDER BY batch_no)"""

_RESEED_STEPS = ",\n".join(
    f"""{nearest_centroid_cte(f"a{step}", f"r{step - 1}")},
    r{step} AS MATERIALIZED (
        SELECT cid, coalesce(mean.x, spot.x, old.x) AS x, coalesce(mean.y, spot.y, old.y) AS y,
            coalesce(mean.n, 0) AS n, old.empty_steps + (mean.n IS NULL)::INT AS empty_steps
        FROM r{step - 1} old
        LEFT JOIN (SELECT cid, avg(x) AS x, avg(y) AS y, count(*) AS n FROM a{step} GROUP BY cid) mean USING (cid)
        LEFT JOIN (SELECT cid, row_number() OVER (ORDER BY cid) AS place
                   FROM r{step - 1} ANTI JOIN a{step} USING (cid)) USING (cid)
        LEFT JOIN (SELECT x, y, row_number() OVER (ORDER BY d DESC, x, y) AS place
                   FROM (SELECT DISTINCT d, x, y FROM a{step})) spot USING (place))"""
    for step in range(1, 6)
)
FIT_WITH_RESEEDING = f"""
WITH {POINTS}, {CENTROIDS}, r0 AS (SELECT *, 0 AS empty_steps FROM c0), {_RESEED_STEPS} SELECT * FROM r5"""

_VECTOR_STEPS = ",\n".join(f"""v{step} AS MATERIALIZED (
        SELECT cid, axis, avg(value) AS value, count(*) AS n
        FROM elements JOIN (
            SELECT vec_id, arg_min(cid, (d, cid)) AS cid
            FROM (SELECT vec_id, cid, sqrt(sum((e.value - c.value) ^ 2 ORDER BY axis)) AS d
                  FROM elements e JOIN v{step - 1} c USING (axis) GROUP BY ALL)
            GROUP BY vec_id) USING (vec_id)
        GROUP BY cid, axis)""" for step in range(1, 6))
FIVE_STEPS_ON_VECTORS = f"""
WITH usable AS (
    SELECT vec_id, embedding FROM embeddings
    WHERE len(embedding) = 64 AND len([v FOR v IN embedding IF isfinite(v)]) = 64),
elements AS MATERIALIZED (
    SELECT vec_id, unnest(range(64)) AS axis, unnest(embedding)::DOUBLE AS value FROM usable),
v0 AS (
    SELECT vec_id AS cid, axis, value FROM elements
    WHERE vec_id IN (SELECT vec_id FROM usable ORDER BY vec_id LIMIT 10)),
{_VECTOR_STEPS}
SELECT cid, list(value ORDER BY axis) AS centre, n FROM v5 GROUP BY cid, n"""

_MIXTURE_STEPS = ",\n".join(f"""s{step} AS MATERIALIZED (
        SELECT cid, x, y, height / sum(height) OVER (PARTITION BY point_id) AS share
        FROM (SELECT *, exp(log_height - max(log_height) OVER (PARTITION BY point_id)) AS height
              FROM (SELECT point_id, cid, p.x, p.y, ln(weight / variance) - {SQUARED_DISTANCE} / (2 * variance) AS log_height
                    FROM pts p, g{step - 1} c))),
    g{step} AS MATERIALIZED (
        SELECT cid, c.x, c.y, greatest(sum(share * {SQUARED_DISTANCE}) / total / 2, 1e-6) AS variance,
            total / sum(total) OVER () AS weight
        FROM s{step} p JOIN (
            SELECT cid, sum(share) AS total, sum(share * x) / sum(share) AS x, sum(share * y) / sum(share) AS y
            FROM s{step} GROUP BY cid HAVING total >= 0.001) c USING (cid)
        GROUP BY cid, c.x, c.y, total)""" for step in range(1, 6))
GAUSSIAN_MIXTURE = f"""
WITH {POINTS}, {CENTROIDS}, g0 AS (SELECT *, 1e0 AS variance, 1 / count(*) OVER () AS weight FROM c0),
{_MIXTURE_STEPS} SELECT * FROM g5"""

DENSITY_PEAKS = f"""
WITH {POINTS},
cells AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY n DESC, i, j) AS place
    FROM (SELECT floor(x / 2) AS i, floor(y / 2) AS j, avg(x) AS x, avg(y) AS y, count(*) AS n
          FROM pts GROUP BY i, j))
SELECT row_number() OVER (ORDER BY place) - 1 AS cid, x, y, n
FROM cells own
WHERE NOT EXISTS (
    SELECT 1 FROM cells other
    WHERE abs(other.i - own.i) <= 1 AND abs(other.j - own.j) <= 1 AND other.place < own.place)
ORDER BY cid LIMIT 100"""
