"""Reference SQL (DuckDB dialect) for the history, quality and loading-count jobs."""

from skillpulse.plans.demand_reports_sql import CURRENT_ROWS, DEMAND, STAGED, TAGS

CURRENT = CURRENT_ROWS + """,
cur AS (SELECT * FROM cur_paged UNION ALL SELECT * FROM cur_flat)"""

SCAN_SNAPSHOTS_SQL = "SELECT * FROM paged_snapshots"

LOAD_DICTIONARY_SQL = "SELECT technology, keyword, tech_group FROM tech_keywords"

POSTING_LIFETIMES_SQL = "WITH " + CURRENT + """
SELECT source, source_job_id, min(snapshot_date) AS first_seen, max(snapshot_date) AS last_seen,
       count(DISTINCT snapshot_date)::INTEGER AS days_listed,
       ((max(snapshot_date) - min(snapshot_date)) + 1 - count(DISTINCT snapshot_date))::INTEGER AS missing_days
FROM cur GROUP BY source, source_job_id"""

DAILY_POSTING_CHURN_SQL = "WITH " + CURRENT + """,
listed AS (SELECT DISTINCT source, source_job_id, snapshot_date FROM cur),
feed_days AS (SELECT DISTINCT source, snapshot_date FROM listed),
prev AS (
  SELECT d.source, d.snapshot_date,
         (SELECT max(e.snapshot_date) FROM feed_days e
          WHERE e.source = d.source AND e.snapshot_date < d.snapshot_date) AS p
  FROM feed_days d)
SELECT pr.source, pr.snapshot_date,
  (SELECT count(*) FROM listed l WHERE l.source = pr.source AND l.snapshot_date = pr.snapshot_date)::BIGINT
      AS listed,
  (SELECT count(*) FROM listed l WHERE l.source = pr.source AND l.snapshot_date = pr.snapshot_date
     AND NOT EXISTS (SELECT 1 FROM listed o WHERE o.source = l.source AND o.source_job_id = l.source_job_id
                     AND o.snapshot_date < l.snapshot_date))::BIGINT AS appeared,
  (SELECT count(*) FROM listed l WHERE l.source = pr.source AND l.snapshot_date = pr.snapshot_date
     AND pr.p IS NOT NULL
     AND NOT EXISTS (SELECT 1 FROM listed o WHERE o.source = l.source AND o.source_job_id = l.source_job_id
                     AND o.snapshot_date = pr.p)
     AND EXISTS (SELECT 1 FROM listed o WHERE o.source = l.source AND o.source_job_id = l.source_job_id
                 AND o.snapshot_date < pr.p))::BIGINT AS returned,
  (SELECT count(*) FROM listed o WHERE o.source = pr.source AND pr.p IS NOT NULL AND o.snapshot_date = pr.p
     AND NOT EXISTS (SELECT 1 FROM listed l WHERE l.source = o.source AND l.source_job_id = o.source_job_id
                     AND l.snapshot_date = pr.snapshot_date))::BIGINT AS dropped
FROM prev pr"""

CHECK_RAW_CONSTRAINTS_SQL = """
WITH t AS (
  SELECT 'paged_snapshots' AS table_name, * FROM paged_snapshots
  UNION ALL SELECT 'flat_snapshots', * FROM flat_snapshots)
SELECT table_name, 'unique_key' AS check_name, (SELECT count(*) FROM (
    SELECT 1 FROM t x WHERE x.table_name = n.table_name
    GROUP BY source_job_id, snapshot_date HAVING count(*) > 1))::BIGINT AS violations
FROM (SELECT DISTINCT table_name FROM t) n
UNION ALL
SELECT table_name, 'unique_raw_id', (SELECT count(*) FROM (
    SELECT 1 FROM t x WHERE x.table_name = n.table_name GROUP BY raw_id HAVING count(*) > 1))::BIGINT
FROM (SELECT DISTINCT table_name FROM t) n
UNION ALL SELECT table_name, 'not_null_source', count(*) FILTER (WHERE source IS NULL) FROM t GROUP BY 1
UNION ALL SELECT table_name, 'not_null_source_job_id', count(*) FILTER (WHERE source_job_id IS NULL)
  FROM t GROUP BY 1
UNION ALL SELECT table_name, 'not_null_snapshot_date', count(*) FILTER (WHERE snapshot_date IS NULL)
  FROM t GROUP BY 1
UNION ALL SELECT table_name, 'not_null_loaded_at', count(*) FILTER (WHERE loaded_at IS NULL) FROM t GROUP BY 1
UNION ALL SELECT table_name, 'not_null_payload', count(*) FILTER (WHERE payload IS NULL) FROM t GROUP BY 1"""

WITH_ATTRIBUTION_SQL = """
SELECT r.raw_id, r.source, r.source_job_id, r.snapshot_date, s.name, s.homepage, s.attribution_required,
       'Data from ' || s.name || ' (' || s.homepage || ')' AS attribution
FROM (SELECT * FROM paged_snapshots UNION ALL SELECT * FROM flat_snapshots) r
JOIN feed_sources s ON s.source = r.source"""

RUN_MODEL_TESTS_SQL = "WITH " + DEMAND + """,
checks AS (
  SELECT 'stg_paged' AS model, 'source_job_id' AS column_name,
         count(*) FILTER (WHERE source_job_id IS NULL) AS failures FROM stg_paged
  UNION ALL SELECT 'stg_paged', 'snapshot_date', count(*) FILTER (WHERE snapshot_date IS NULL) FROM stg_paged
  UNION ALL SELECT 'stg_paged', 'title', count(*) FILTER (WHERE title IS NULL) FROM stg_paged
  UNION ALL SELECT 'stg_flat', 'source_job_id', count(*) FILTER (WHERE source_job_id IS NULL) FROM stg_flat
  UNION ALL SELECT 'stg_flat', 'snapshot_date', count(*) FILTER (WHERE snapshot_date IS NULL) FROM stg_flat
  UNION ALL SELECT 'stg_flat', 'title', count(*) FILTER (WHERE title IS NULL) FROM stg_flat
  UNION ALL SELECT 'tags', 'source_job_id', count(*) FILTER (WHERE source_job_id IS NULL) FROM tags
  UNION ALL SELECT 'tags', 'snapshot_date', count(*) FILTER (WHERE snapshot_date IS NULL) FROM tags
  UNION ALL SELECT 'tags', 'category', count(*) FILTER (WHERE category IS NULL) FROM tags
  UNION ALL SELECT 'demand', 'snapshot_date', count(*) FILTER (WHERE snapshot_date IS NULL) FROM demand
  UNION ALL SELECT 'demand', 'technology', count(*) FILTER (WHERE technology IS NULL) FROM demand
  UNION ALL SELECT 'demand', 'tech_group', count(*) FILTER (WHERE tech_group IS NULL) FROM demand
  UNION ALL SELECT 'demand', 'job_count', count(*) FILTER (WHERE job_count IS NULL) FROM demand)
SELECT model, column_name, failures::BIGINT AS failures, failures = 0 AS passed FROM checks"""

BUILD_TECH_DEMAND_SQL = "WITH " + DEMAND + "\nSELECT * FROM demand"

__all__ = ["STAGED", "TAGS"]
