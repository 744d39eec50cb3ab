"""Reference SQL (DuckDB dialect) for the tag, demand and report jobs.

Each constant states in plain SQL what the job of the same name returns, over views named
like the tables. Tests run both and compare. The SQL uses the direct forms (ILIKE,
NOT EXISTS, UNION ALL, a row_number per key) so that it checks the Spark plans, which
are written differently, independently.
"""

CURRENT_ROWS = """
cur_paged AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY source, source_job_id, snapshot_date
                                 ORDER BY loaded_at DESC, raw_id DESC) AS rn
    FROM paged_snapshots) WHERE rn = 1),
cur_flat AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY source, source_job_id, snapshot_date
                                 ORDER BY loaded_at DESC, raw_id DESC) AS rn
    FROM flat_snapshots) WHERE rn = 1)"""

STAGED = CURRENT_ROWS + """,
stg_paged AS (
  SELECT source_job_id, snapshot_date, loaded_at,
         payload->>'title' AS title,
         payload->>'company_name' AS company_name,
         payload->>'company_slug' AS company_slug,
         payload->>'employment_type' AS employment_type,
         payload->>'salary_period' AS salary_period,
         TRY_CAST(payload->>'min_salary' AS DECIMAL(38, 6)) AS min_salary,
         TRY_CAST(payload->>'max_salary' AS DECIMAL(38, 6)) AS max_salary,
         payload->>'currency' AS currency,
         CASE WHEN json_type(payload, '$.categories') = 'ARRAY'
              THEN json_extract_string(payload, '$.categories[*]') ELSE [] END AS categories,
         CASE WHEN json_type(payload, '$.seniority') = 'ARRAY'
              THEN json_extract_string(payload, '$.seniority[*]') ELSE [] END AS seniority,
         CASE WHEN json_type(payload, '$.location_restrictions') = 'ARRAY'
              THEN json_extract_string(payload, '$.location_restrictions[*]') ELSE [] END
              AS location_restrictions,
         payload->>'excerpt' AS excerpt,
         payload->>'application_link' AS application_link,
         TRY_CAST(payload->>'pub_date' AS TIMESTAMPTZ) AS pub_date
  FROM cur_paged),
stg_flat AS (
  SELECT source_job_id, snapshot_date, loaded_at,
         payload->>'position' AS title,
         payload->>'company' AS company_name,
         payload->>'slug' AS company_slug,
         CASE WHEN json_type(payload, '$.tags') = 'ARRAY'
              THEN json_extract_string(payload, '$.tags[*]') ELSE [] END AS categories,
         TRY_CAST(payload->>'salary_min' AS DECIMAL(38, 6)) AS min_salary,
         TRY_CAST(payload->>'salary_max' AS DECIMAL(38, 6)) AS max_salary,
         payload->>'location' AS location,
         payload->>'url' AS application_link,
         TRY_CAST(payload->>'date' AS TIMESTAMPTZ) AS pub_date
  FROM cur_flat)"""

TAGS = STAGED + """,
stacked AS (
  SELECT source_job_id, snapshot_date, categories FROM stg_paged
  UNION ALL
  SELECT source_job_id, snapshot_date, categories FROM stg_flat),
exploded AS (
  SELECT source_job_id, snapshot_date, unnest(categories) AS category FROM stacked),
cleaned AS (
  SELECT source_job_id, snapshot_date, trim(category, ' ') AS category FROM exploded
  WHERE trim(category, ' ') IS NOT NULL AND trim(category, ' ') <> ''),
tags AS (SELECT DISTINCT source_job_id, snapshot_date, category FROM cleaned)"""

# The table tag_credits (category, technology, keyword, tech_group) is given: for each distinct
# tag, its dictionary rows, or 'other' with a null keyword. The tests fill it in plain Python.
DEMAND = TAGS + """,
credited AS (SELECT * FROM tags JOIN tag_credits USING (category)),
demand AS (
  SELECT snapshot_date, technology, tech_group, count(DISTINCT source_job_id)::BIGINT AS job_count
  FROM credited GROUP BY ALL),
latest AS (SELECT * FROM demand WHERE snapshot_date = (SELECT max(snapshot_date) FROM demand))"""

CURRENT_SNAPSHOTS_SQL = "WITH " + CURRENT_ROWS + """
SELECT raw_id, source, source_job_id, snapshot_date, loaded_at, run_id, payload FROM cur_paged
UNION ALL
SELECT raw_id, source, source_job_id, snapshot_date, loaded_at, run_id, payload FROM cur_flat"""

STAGE_PAGED_SQL = "WITH " + STAGED + "\nSELECT * FROM stg_paged"
STAGE_FLAT_SQL = "WITH " + STAGED + "\nSELECT * FROM stg_flat"
UNION_FEEDS_SQL = "WITH " + TAGS + "\nSELECT * FROM stacked"
EXPLODE_TAGS_SQL = "WITH " + TAGS + "\nSELECT * FROM exploded"
DROP_BLANK_TAGS_SQL = "WITH " + TAGS + "\nSELECT * FROM cleaned"
JOB_TAGS_SQL = "WITH " + TAGS + "\nSELECT * FROM tags"
MATCH_KEYWORDS_SQL = "WITH " + DEMAND + """
SELECT snapshot_date, source_job_id, category, technology, keyword, tech_group FROM credited WHERE keyword IS NOT NULL"""
UNMATCHED_TAGS_SQL = "WITH " + DEMAND + """
SELECT snapshot_date, source_job_id, category, technology, tech_group FROM credited WHERE keyword IS NULL"""
ALL_MENTIONS_SQL = "WITH " + DEMAND + "\nSELECT snapshot_date, technology, tech_group, source_job_id FROM credited"
TECH_DEMAND_SQL = "WITH " + DEMAND + "\nSELECT * FROM demand"
DEMAND_HISTORY_SQL = "WITH " + DEMAND + "\nSELECT * FROM demand ORDER BY snapshot_date DESC, job_count DESC"
LATEST_SNAPSHOT_SQL = "WITH " + DEMAND + "\nSELECT * FROM latest"
LATEST_RANKING_SQL = ("WITH " + DEMAND
                      + "\nSELECT technology, tech_group, job_count FROM latest ORDER BY job_count DESC")
CLASSIFIED_ONLY_SQL = "WITH " + DEMAND + "\nSELECT * FROM latest WHERE technology <> 'other'"

TOP_TECHNOLOGIES_SQL = "WITH " + DEMAND + """
SELECT row_number() OVER (ORDER BY job_count DESC, technology, tech_group)::INTEGER AS rank,
       technology, tech_group, job_count
FROM latest WHERE technology <> 'other'
ORDER BY job_count DESC, technology, tech_group LIMIT 20"""

TOP_TECHNOLOGIES_BY_GROUP_SQL = "WITH " + DEMAND + """
SELECT tech_group, rank, technology, job_count FROM (
  SELECT tech_group, technology, job_count,
         row_number() OVER (PARTITION BY tech_group ORDER BY job_count DESC, technology)::INTEGER AS rank
  FROM latest WHERE technology <> 'other') WHERE rank <= 3"""

DEMAND_KPIS_SQL = "WITH " + DEMAND + """
SELECT count(*) FILTER (WHERE technology <> 'other')::BIGINT AS technologies,
       coalesce(sum(job_count), 0)::BIGINT AS mentions,
       coalesce(sum(job_count) FILTER (WHERE technology = 'other'), 0)::BIGINT AS other_mentions,
       CASE WHEN coalesce(sum(job_count), 0) = 0 THEN 0
            ELSE round_even(100.0 * coalesce(sum(job_count) FILTER (WHERE technology = 'other'), 0)
                            / sum(job_count), 0) END::INTEGER AS other_pct
FROM latest"""

DEMAND_BY_GROUP_SQL = "WITH " + DEMAND + """
SELECT tech_group, sum(job_count)::BIGINT AS job_count,
       sum(job_count) / sum(sum(job_count)) OVER () AS share
FROM latest WHERE technology <> 'other' GROUP BY tech_group ORDER BY job_count DESC"""

DICTIONARY_COVERAGE_SQL = "WITH " + DEMAND + """
SELECT 'classified' AS kind,
       coalesce(sum(job_count) FILTER (WHERE technology <> 'other'), 0)::BIGINT AS mentions FROM latest
UNION ALL
SELECT 'unclassified', coalesce(sum(job_count) FILTER (WHERE technology = 'other'), 0)::BIGINT FROM latest"""

KPI_HISTORY_SQL = "WITH " + DEMAND + """
SELECT snapshot_date,
       count(*) FILTER (WHERE technology <> 'other')::BIGINT AS technologies,
       sum(job_count)::BIGINT AS mentions,
       coalesce(sum(job_count) FILTER (WHERE technology = 'other'), 0)::BIGINT AS other_mentions,
       (sum(job_count) - coalesce(sum(job_count) FILTER (WHERE technology = 'other'), 0))::BIGINT
           AS classified_mentions,
       round_even(100.0 * coalesce(sum(job_count) FILTER (WHERE technology = 'other'), 0)
                  / sum(job_count), 0)::INTEGER AS other_pct
FROM demand GROUP BY snapshot_date"""

GROUP_SHARE_HISTORY_SQL = "WITH " + DEMAND + """
SELECT snapshot_date, tech_group, sum(job_count)::BIGINT AS job_count,
       sum(job_count) / sum(sum(job_count)) OVER (PARTITION BY snapshot_date) AS share
FROM demand WHERE technology <> 'other' GROUP BY snapshot_date, tech_group"""

DAILY_TECH_RANK_SQL = "WITH " + DEMAND + """
SELECT d.snapshot_date, d.technology, d.tech_group, d.job_count,
       (1 + (SELECT count(*) FROM demand e WHERE e.snapshot_date = d.snapshot_date
             AND e.technology <> 'other' AND e.job_count > d.job_count))::INTEGER AS rank,
       (SELECT count(*) FROM demand e WHERE e.snapshot_date = d.snapshot_date
             AND e.technology <> 'other')::INTEGER AS technologies_that_day
FROM demand d WHERE d.technology <> 'other'"""

DEMAND_CHANGE_SQL = "WITH " + DEMAND + """,
days AS (SELECT DISTINCT snapshot_date FROM demand),
pairs AS (
  SELECT d.snapshot_date, (SELECT max(p.snapshot_date) FROM days p WHERE p.snapshot_date < d.snapshot_date)
         AS prev_date FROM days d),
keys AS (
  SELECT pr.snapshot_date, pr.prev_date, x.technology, x.tech_group
  FROM pairs pr JOIN demand x ON x.snapshot_date IN (pr.snapshot_date, pr.prev_date)
  WHERE pr.prev_date IS NOT NULL
  GROUP BY ALL)
SELECT k.snapshot_date, k.prev_date, k.technology, k.tech_group,
       coalesce(c.job_count, 0)::BIGINT AS job_count, coalesce(p.job_count, 0)::BIGINT AS prev_job_count,
       (coalesce(c.job_count, 0) - coalesce(p.job_count, 0))::BIGINT AS change
FROM keys k
LEFT JOIN demand c ON c.snapshot_date = k.snapshot_date AND c.technology = k.technology
                  AND c.tech_group = k.tech_group
LEFT JOIN demand p ON p.snapshot_date = k.prev_date AND p.technology = k.technology
                  AND p.tech_group = k.tech_group"""

WEEKLY_TECH_DEMAND_SQL = "WITH " + DEMAND + """
SELECT date_trunc('week', snapshot_date)::DATE AS week_start, technology, tech_group,
       count(DISTINCT source_job_id)::BIGINT AS job_count,
       count(DISTINCT snapshot_date)::INTEGER AS days_present
FROM credited GROUP BY ALL"""

DEMAND_BY_SOURCE_SQL = "WITH " + STAGED + """,
feed_tags AS (
  SELECT DISTINCT source, source_job_id, snapshot_date, category FROM (
    SELECT 'summitboard' AS source, source_job_id, snapshot_date, trim(unnest(categories), ' ') AS category
    FROM stg_paged
    UNION ALL
    SELECT 'tidelist', source_job_id, snapshot_date, trim(unnest(categories), ' ') FROM stg_flat)
  WHERE category IS NOT NULL AND category <> '')
SELECT snapshot_date, source, technology, tech_group, count(DISTINCT source_job_id)::BIGINT AS job_count
FROM feed_tags JOIN tag_credits USING (category) GROUP BY ALL"""

TECH_DEMAND_SHARE_SQL = "WITH " + DEMAND + """,
tagged AS (SELECT snapshot_date, count(DISTINCT source_job_id)::BIGINT AS tagged_postings
           FROM tags GROUP BY snapshot_date)
SELECT d.snapshot_date, d.technology, d.tech_group, d.job_count, t.tagged_postings,
       d.job_count / t.tagged_postings AS share
FROM demand d JOIN tagged t USING (snapshot_date)"""
