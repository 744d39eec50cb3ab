"""Reference SQL (DuckDB dialect) for the feed readers and the flat-feed load counts.

JSON columns (record, element) compare as parsed JSON.
"""

PAGE_DOCS = """
docs AS (
  SELECT page_id, fetch_id, snapshot_date, page_offset,
         CASE WHEN json_valid(body) THEN body::JSON END AS doc FROM board_pages),
arrays AS (
  SELECT *, CASE WHEN json_type(doc) = 'OBJECT' AND json_type(doc, '$.jobs') = 'ARRAY'
                 THEN json_extract(doc, '$.jobs[*]') END AS arr FROM docs)"""

DUMP_DOCS = """
docs AS (
  SELECT dump_id, snapshot_date, landed_at, CASE WHEN json_valid(body) THEN body::JSON END AS doc
  FROM board_dumps),
arrays AS (
  SELECT *, CASE WHEN json_type(doc) = 'ARRAY' THEN json_extract(doc, '$[*]') END AS arr FROM docs),
elements AS (
  SELECT dump_id, snapshot_date, landed_at, (generate_subscripts(arr, 1) - 1)::INTEGER AS element_index,
         unnest(arr) AS e
  FROM arrays WHERE arr IS NOT NULL),
records AS (
  SELECT * FROM elements WHERE json_type(e) = 'OBJECT' AND list_contains(json_keys(e), 'id'))"""

READ_PAGED_FEED_SQL = "WITH " + PAGE_DOCS + """
SELECT page_id, fetch_id, snapshot_date, page_offset, (generate_subscripts(arr, 1) - 1)::INTEGER AS element_index,
       unnest(arr)::VARCHAR AS record
FROM arrays WHERE arr IS NOT NULL"""

READ_FLAT_FEED_SQL = "WITH " + DUMP_DOCS + """
SELECT dump_id, snapshot_date, element_index, e::VARCHAR AS element FROM elements"""

DROP_FEED_METADATA_SQL = "WITH " + DUMP_DOCS + """
SELECT dump_id, snapshot_date, element_index, e::VARCHAR AS element FROM records"""

LIMIT_FEED_SQL = DROP_FEED_METADATA_SQL
