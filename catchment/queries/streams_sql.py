"""DuckDB batch queries that compute the expected final results of the streaming queries."""

from catchment.queries.dataset_sql import CENTROIDS, FILE_POINTS, POINTS, READINGS
from catchment.queries.kmeans_sql import DISTANCE, nearest_centroid_cte

IN_DEGREES_WITH_LAST_SEEN = """
SELECT dst AS node, count(*) AS cnt, max(seen_at) AS last_seen_at
FROM graph_edges WHERE dst IS NOT NULL GROUP BY dst"""

DAILY_TOP_NODES = """
SELECT day, (row_number() OVER (PARTITION BY day ORDER BY cnt DESC, node))::INT AS position, node, cnt
FROM (SELECT make_timestamp(epoch_us(seen_at))::DATE AS day, dst AS node, count(*) AS cnt
      FROM graph_edges WHERE dst IS NOT NULL AND seen_at IS NOT NULL GROUP BY ALL)
QUALIFY position <= 10"""

DISTINCT_EDGES = """
SELECT src, dst, min(batch_no) AS first_batch_no
FROM graph_edges WHERE src IS NOT NULL AND dst IS NOT NULL GROUP BY ALL"""

HOURLY_AVERAGES = f"""
WITH {READINGS}
SELECT key_id, to_timestamp(floor(epoch(seen_at) / 3600) * 3600) AS hour_start, count(*) AS n, avg(val) AS mean
FROM usable WHERE seen_at IS NOT NULL GROUP BY ALL"""

LABELLED_POINT_LINES = f"""
WITH {FILE_POINTS}, {CENTROIDS}, {nearest_centroid_cte("given", "c0")}
SELECT pts.file_id, pts.line_no, pts.x, pts.y, cid FROM pts LEFT JOIN given USING (point_id)"""

ONLINE_CENTROIDS = f"""
WITH RECURSIVE {POINTS}, {CENTROIDS},
queued AS MATERIALIZED (SELECT *, dense_rank() OVER (ORDER BY batch_no) AS turn FROM pts),
models(turn, cid, x, y, n, sum_x, sum_y) AS (
    SELECT 0::BIGINT, cid, x, y, 0::BIGINT, 0e0, 0e0 FROM c0
    UNION ALL
    SELECT turn + 1, cid,
        coalesce((sum_x + more_x) / (n + more), x), coalesce((sum_y + more_y) / (n + more), y),
        n + coalesce(more, 0), sum_x + coalesce(more_x, 0), sum_y + coalesce(more_y, 0)
    FROM models LEFT JOIN (
        SELECT cid, count(*) AS more, sum(x) AS more_x, sum(y) AS more_y
        FROM (SELECT point_id, p.x, p.y, arg_min(cid, ({DISTANCE}, cid)) AS cid
              FROM queued p JOIN models c ON p.turn = c.turn + 1 GROUP BY point_id, p.x, p.y)
        GROUP BY cid) USING (cid)
    WHERE turn < (SELECT max(turn) FROM queued))
SELECT cid, x, y, n FROM models QUALIFY turn = max(turn) OVER ()"""
