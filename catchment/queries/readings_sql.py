"""DuckDB reference SQL for the readings queries."""

from catchment.queries.dataset_sql import READING_FIELDS, READINGS

MEANS_FROM_FILES = f"""
WITH {READING_FIELDS}
SELECT key_id, avg(val) AS mean FROM reading_fields WHERE key_id IS NOT NULL AND val IS NOT NULL GROUP BY key_id"""

MEANS = f"WITH {READINGS} SELECT key_id, avg(val) AS mean FROM usable GROUP BY key_id"

MEANS_IN_KEY_ORDER = (
    f"SELECT *, row_number() OVER (ORDER BY key_id) AS position FROM ({MEANS})"
)

VALUE_COUNTS = "SELECT key_id, count(val) AS cnt FROM readings GROUP BY key_id"

VALUE_CHUNKS = f"""
WITH {READINGS}
SELECT key_id, piece, list(val ORDER BY val) AS vals
FROM (SELECT *, (row_number() OVER (PARTITION BY key_id ORDER BY val) - 1) // 1000 AS piece FROM usable)
GROUP BY ALL"""

MEANS_OVER_DELIVERIES = f"""
WITH {READINGS}
SELECT key_id, count(*) AS n, avg(val) AS mean, max(batch_no) AS last_batch_no FROM usable GROUP BY key_id"""

OUTLIER_READINGS = f"""
WITH {READINGS},
shifted AS (SELECT *, val - min(val) OVER (PARTITION BY key_id) AS excess FROM usable),
centred AS (SELECT *, excess - avg(excess) OVER (PARTITION BY key_id) AS gap FROM shifted)
SELECT key_id, val, seen_at, batch_no, avg(val) OVER own AS mean,
    gap / nullif(sqrt(avg(gap * gap) OVER own), 0) AS score
FROM centred WINDOW own AS (PARTITION BY key_id) QUALIFY abs(score) > 3"""
