"""Reference SQL (DuckDB dialect) for the media jobs in :mod:`postweave.plans.media` that need no
picture decoding."""

from postweave.plans._sql import reference_sql

# Collected media posts (default parameters) with the stored response of their picture URL.
FETCHED_CTE = "WITH collected AS (" + reference_sql("collect_posts") + """
), media AS (
  SELECT * FROM media_objects QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at) = 1
), fetched AS (
  SELECT c.*, c.content AS url,
    CASE WHEN NOT (lower(c.content) LIKE 'http://%' OR lower(c.content) LIKE 'https://%') THEN 'refused'
         WHEN m.url IS NULL THEN 'unreachable'
         WHEN m.status IS NULL THEN 'timeout'
         WHEN m.status <> 200 THEN 'http_' || CAST(m.status AS VARCHAR)
         WHEN coalesce(octet_length(m.body), 0) = 0 THEN 'empty' END AS error,
    m.body AS body
  FROM collected c LEFT JOIN media m ON m.url = c.content
  WHERE c.type = 'extMedia'
)
"""

FETCH_MEDIA = FETCHED_CTE + """
SELECT link, id, url, CASE WHEN error IS NULL THEN body END AS bytes, error FROM fetched
"""

MEDIA_FETCH_REPORT = """
WITH media AS (
  SELECT * FROM media_objects QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at) = 1
)
SELECT CASE WHEN contains(url, '://') THEN lower(regexp_extract(url, '://([^/?#:]*)', 1)) END AS host,
       CASE WHEN status IS NULL THEN 'timeout'
            WHEN status = 200 AND coalesce(octet_length(body), 0) > 0 THEN 'ok'
            WHEN status = 200 THEN 'empty'
            ELSE 'http_' || CAST(status AS VARCHAR) END AS outcome,
       count(*) AS urls, CAST(sum(coalesce(octet_length(body), 0)) AS BIGINT) AS bytes
FROM media GROUP BY ALL
"""

TRAINING_KEY_COLLISIONS = FETCHED_CTE + """
, keyed AS (
  SELECT regexp_replace(community, '^r/', '') || '/' || regexp_replace(title, '[^A-Za-z0-9_. -]', '_', 'g') AS key, id
  FROM fetched WHERE error IS NULL)
SELECT key, count(*) AS n, list_sort(list(id)) AS ids FROM keyed GROUP BY key HAVING count(*) >= 2
"""

BUILD_TRAINING_SET = FETCHED_CTE + """
, keyed AS (
  SELECT regexp_replace(community, '^r/', '') AS folder, id, link, upvotes,
         regexp_replace(community, '^r/', '') || '/' || id || '-'
           || substr(regexp_replace(title, '[^A-Za-z0-9_. -]', '_', 'g'), 1, 100) AS key
  FROM fetched WHERE error IS NULL)
SELECT folder, id, key, 'images/' || key || '|' AS line FROM keyed
QUALIFY row_number() OVER (PARTITION BY key ORDER BY upvotes DESC NULLS LAST, link) = 1
"""
