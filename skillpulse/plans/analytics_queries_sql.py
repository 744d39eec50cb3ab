"""Reference SQL (DuckDB dialect) for the posting and dictionary analyses with exact results."""

from skillpulse.plans.demand_reports_sql import DEMAND, STAGED

BOTH = STAGED + """,
both_feeds AS (
  SELECT 'summitboard' AS source, source_job_id, snapshot_date, company_name, title, min_salary, max_salary,
         pub_date FROM stg_paged
  UNION ALL
  SELECT 'tidelist', source_job_id, snapshot_date, company_name, title, min_salary, max_salary, pub_date
  FROM stg_flat)"""

COMPANY = BOTH + """,
company AS (
  SELECT snapshot_date, company_name, count(DISTINCT source_job_id)::BIGINT AS job_count,
         count(DISTINCT source_job_id) FILTER (WHERE source = 'summitboard')::BIGINT AS paged_count,
         count(DISTINCT source_job_id) FILTER (WHERE source = 'tidelist')::BIGINT AS flat_count
  FROM both_feeds WHERE company_name IS NOT NULL GROUP BY snapshot_date, company_name)"""

COMPANY_DEMAND_SQL = "WITH " + COMPANY + "\nSELECT * FROM company"

TOP_COMPANIES_SQL = "WITH " + COMPANY + """
SELECT row_number() OVER (ORDER BY job_count DESC, company_name)::INTEGER AS rank, company_name, job_count
FROM company WHERE snapshot_date = (SELECT max(snapshot_date) FROM company)
ORDER BY job_count DESC, company_name LIMIT 10"""

SALARIED = DEMAND + """,
both_feeds AS (
  SELECT 'summitboard' AS source, source_job_id, snapshot_date, min_salary, max_salary FROM stg_paged
  UNION ALL SELECT 'tidelist', source_job_id, snapshot_date, min_salary, max_salary FROM stg_flat),
salaried AS (
  SELECT DISTINCT m.technology, m.tech_group, m.source_job_id, b.source,
         b.min_salary::DOUBLE AS min_salary, b.max_salary::DOUBLE AS max_salary
  FROM credited m JOIN both_feeds b ON b.source_job_id = m.source_job_id AND b.snapshot_date = m.snapshot_date
  WHERE m.snapshot_date = (SELECT max(snapshot_date) FROM demand) AND b.min_salary IS NOT NULL)"""

SALARY_BY_TECHNOLOGY_SQL = "WITH " + SALARIED + """
SELECT technology, tech_group, count(*)::BIGINT AS salaried_postings, min(min_salary) AS min_low,
       max(max_salary) AS max_high, avg(min_salary) AS avg_min, avg(max_salary) AS avg_max
FROM salaried GROUP BY technology, tech_group"""

SALARY_DISCLOSURE_RATE_SQL = "WITH " + BOTH + """
SELECT source, snapshot_date, count(*)::BIGINT AS postings,
       count(*) FILTER (WHERE min_salary IS NOT NULL OR max_salary IS NOT NULL)::BIGINT AS with_salary,
       (count(*) FILTER (WHERE min_salary IS NOT NULL OR max_salary IS NOT NULL))::DOUBLE / count(*) AS rate
FROM both_feeds GROUP BY source, snapshot_date"""

LOCATION_DEMAND_SQL = "WITH " + STAGED + """
SELECT snapshot_date, location, count(DISTINCT source_job_id)::BIGINT AS job_count FROM (
  SELECT source_job_id, snapshot_date, unnest(location_restrictions) AS location FROM stg_paged)
GROUP BY snapshot_date, location"""

EMPLOYMENT_MIX_SQL = "WITH " + STAGED + """
SELECT snapshot_date, employment_type, count(DISTINCT source_job_id)::BIGINT AS job_count
FROM stg_paged GROUP BY snapshot_date, employment_type"""

POSTING_AGE_SQL = "WITH " + BOTH + """
SELECT source, snapshot_date, count(*)::BIGINT AS postings,
       avg(snapshot_date - CAST(pub_date AT TIME ZONE 'UTC' AS DATE))::DOUBLE AS avg_age_days,
       max(snapshot_date - CAST(pub_date AT TIME ZONE 'UTC' AS DATE))::INTEGER AS max_age_days
FROM both_feeds WHERE pub_date IS NOT NULL GROUP BY source, snapshot_date"""

EXPIRED_STILL_LISTED_SQL = "WITH " + STAGED.split(",\nstg_paged AS")[0] + """
SELECT source_job_id, snapshot_date, TRY_CAST(payload->>'expiry_date' AS TIMESTAMPTZ) AS expiry_date,
       (snapshot_date - CAST(TRY_CAST(payload->>'expiry_date' AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS DATE))::INTEGER
           AS days_past
FROM cur_paged
WHERE TRY_CAST(payload->>'expiry_date' AS TIMESTAMPTZ) < CAST(snapshot_date AS TIMESTAMP) AT TIME ZONE 'UTC'"""

COMPANY_TECH_DEMAND_SQL = "WITH " + DEMAND + """,
companies AS (
  SELECT source_job_id, snapshot_date, company_name FROM stg_paged WHERE company_name IS NOT NULL
  UNION SELECT source_job_id, snapshot_date, company_name FROM stg_flat WHERE company_name IS NOT NULL)
SELECT c.company_name AS company, m.technology, m.tech_group,
       count(DISTINCT m.source_job_id)::BIGINT AS job_count,
       min(m.snapshot_date) AS first_seen, max(m.snapshot_date) AS last_seen
FROM credited m JOIN companies c ON c.source_job_id = m.source_job_id AND c.snapshot_date = m.snapshot_date
GROUP BY ALL"""

UNMATCHED_TAG_FREQUENCY_SQL = "WITH " + DEMAND + """
SELECT category, count(DISTINCT source_job_id)::BIGINT AS postings, count(DISTINCT snapshot_date)::BIGINT AS days,
       min(snapshot_date) AS first_seen, max(snapshot_date) AS last_seen
FROM (SELECT * FROM credited WHERE keyword IS NULL) GROUP BY category ORDER BY postings DESC, category"""

KEYWORD_OVERLAPS_SQL = "WITH " + DEMAND + """
SELECT category, list_sort(list(DISTINCT technology)) AS technologies,
       count(DISTINCT technology)::INTEGER AS n_technologies, count(DISTINCT source_job_id)::BIGINT AS postings
FROM (SELECT * FROM credited WHERE keyword IS NOT NULL) GROUP BY category HAVING count(DISTINCT technology) >= 2"""

UNUSED_KEYWORDS_SQL = "WITH " + DEMAND + """
SELECT k.technology, k.keyword, k.tech_group FROM tech_keywords k
WHERE NOT EXISTS (SELECT 1 FROM tags t WHERE t.category ILIKE '%' || k.keyword || '%')"""

TAG_VARIANTS_SQL = "WITH " + DEMAND + """,
normal AS (
  SELECT category, source_job_id,
         trim(regexp_replace(replace(replace(lower(category), '-', ' '), '_', ' '), '\\s+', ' ', 'g'))
             AS normal_form
  FROM tags)
SELECT normal_form, list_sort(list(DISTINCT category)) AS variants, count(DISTINCT source_job_id)::BIGINT AS postings
FROM normal WHERE normal_form <> '' GROUP BY normal_form HAVING count(DISTINCT category) >= 2"""

TECH_COOCCURRENCE_SQL = "WITH " + DEMAND + """,
techs AS (SELECT DISTINCT snapshot_date, source_job_id, technology FROM credited WHERE technology <> 'other')
SELECT a.snapshot_date, a.technology AS tech_a, b.technology AS tech_b,
       count(DISTINCT a.source_job_id)::BIGINT AS job_count
FROM techs a JOIN techs b ON a.snapshot_date = b.snapshot_date AND a.source_job_id = b.source_job_id
 AND a.technology < b.technology
GROUP BY ALL"""

HEAVY_HITTER_TAGS_SQL = "WITH " + DEMAND + """
SELECT row_number() OVER (ORDER BY postings DESC, category)::INTEGER AS rank, category, postings FROM (
  SELECT category, count(DISTINCT source_job_id)::BIGINT AS postings FROM tags GROUP BY category)
ORDER BY postings DESC, category LIMIT 20"""

SALARY_BY_PERIOD_SQL = "WITH " + DEMAND + """,
both_feeds AS (
  SELECT 'summitboard' AS source, source_job_id, snapshot_date, min_salary, max_salary, salary_period, currency
  FROM stg_paged
  UNION ALL SELECT 'tidelist', source_job_id, snapshot_date, min_salary, max_salary, NULL, NULL FROM stg_flat),
salaried AS (
  SELECT DISTINCT m.technology, m.tech_group, m.source_job_id, b.source, b.salary_period, b.currency,
         b.min_salary::DOUBLE AS min_salary, b.max_salary::DOUBLE AS max_salary
  FROM credited m JOIN both_feeds b ON b.source_job_id = m.source_job_id AND b.snapshot_date = m.snapshot_date
  WHERE m.snapshot_date = (SELECT max(snapshot_date) FROM demand) AND b.min_salary IS NOT NULL)
SELECT technology, tech_group, salary_period, currency, count(*)::BIGINT AS salaried_postings,
       min(min_salary) AS min_low, max(max_salary) AS max_high, avg(min_salary) AS avg_min, avg(max_salary) AS avg_max
FROM salaried GROUP BY ALL"""

NEW_POSTING_DEMAND_SQL = "WITH " + DEMAND + """,
listed AS (SELECT source_job_id, snapshot_date FROM stg_paged UNION ALL SELECT source_job_id, snapshot_date FROM stg_flat),
firsts AS (SELECT source_job_id, min(snapshot_date) AS first_day FROM listed GROUP BY source_job_id)
SELECT m.snapshot_date, m.technology, m.tech_group, count(DISTINCT m.source_job_id)::BIGINT AS new_job_count
FROM credited m JOIN firsts f ON f.source_job_id = m.source_job_id AND f.first_day = m.snapshot_date
GROUP BY ALL"""
