"""Reference SQL (DuckDB dialect) for the landed post-file jobs in :mod:`postweave.plans.landing`."""

# Every landed line with its status and, for well-formed lines, its list of post objects.
CLASSIFIED_LINES_CTE = """
WITH l AS (
  SELECT file_name, line_no, value,
         trim(value, ' ' || chr(9) || chr(10) || chr(13)) AS t
  FROM post_lines
), p AS (
  SELECT *, CASE WHEN t <> '' AND json_valid(t) THEN t::JSON END AS j FROM l
), e AS (
  SELECT *, json_type(j) = 'ARRAY' AS is_array,
         CASE json_type(j) WHEN 'OBJECT' THEN [j] WHEN 'ARRAY' THEN json_extract(j, '$[*]') END AS elems
  FROM p
), c AS (
  SELECT *,
    CASE WHEN t = '' THEN 'blank'
         WHEN elems IS NULL THEN 'malformed'
         WHEN coalesce(list_bool_and(list_transform(elems, lambda x:
                json_type(x) = 'OBJECT'
                AND coalesce(json_type(x, '$.date_iso'), 'NULL') IN ('BIGINT', 'UBIGINT', 'NULL')
                AND coalesce(json_type(x, '$.upvotes'), 'NULL') IN ('BIGINT', 'UBIGINT', 'NULL')
                AND coalesce(json_type(x, '$.num_comments'), 'NULL') IN ('BIGINT', 'UBIGINT', 'NULL')
                AND coalesce(TRY_CAST(json_extract_string(x, '$.date_iso') AS BIGINT) IS NOT NULL
                             OR json_type(x, '$.date_iso') IS NULL OR json_type(x, '$.date_iso') = 'NULL', false)
                AND coalesce(TRY_CAST(json_extract_string(x, '$.upvotes') AS BIGINT) IS NOT NULL
                             OR json_type(x, '$.upvotes') IS NULL OR json_type(x, '$.upvotes') = 'NULL', false)
                AND coalesce(TRY_CAST(json_extract_string(x, '$.num_comments') AS BIGINT) IS NOT NULL
                             OR json_type(x, '$.num_comments') IS NULL OR json_type(x, '$.num_comments') = 'NULL', false)
                AND coalesce(json_type(x, '$.id'), 'NULL') IN ('VARCHAR', 'NULL')
                AND coalesce(json_type(x, '$.title'), 'NULL') IN ('VARCHAR', 'NULL')
                AND coalesce(json_type(x, '$.community'), 'NULL') IN ('VARCHAR', 'NULL')
                AND coalesce(json_type(x, '$.author'), 'NULL') IN ('VARCHAR', 'NULL')
                AND coalesce(json_type(x, '$.link'), 'NULL') IN ('VARCHAR', 'NULL')
                AND coalesce(json_type(x, '$.type'), 'NULL') IN ('VARCHAR', 'NULL')
                AND coalesce(json_type(x, '$.content'), 'NULL') IN ('VARCHAR', 'NULL'))), true)
           THEN 'ok' ELSE 'malformed' END AS status
  FROM e
)
"""

POSTS_FROM_LINES = """
, posts AS (
  SELECT file_name, line_no, CAST(i - 1 AS BIGINT) AS element, elems[i] AS x
  FROM (SELECT *, generate_subscripts(elems, 1) AS i FROM c WHERE status = 'ok')
), typed AS (
  SELECT file_name, line_no, element,
         CAST(json_extract_string(x, '$.date_iso') AS BIGINT) AS date_iso,
         json_extract_string(x, '$.author') AS author,
         json_extract_string(x, '$.type') AS type,
         json_extract_string(x, '$.title') AS title,
         json_extract_string(x, '$.community') AS community,
         json_extract_string(x, '$.content') AS content,
         json_extract_string(x, '$.link') AS link,
         CAST(json_extract_string(x, '$.num_comments') AS BIGINT) AS num_comments,
         CAST(json_extract_string(x, '$.upvotes') AS BIGINT) AS upvotes,
         json_extract_string(x, '$.id') AS id
  FROM posts
)
"""

READ_POST_LINES = CLASSIFIED_LINES_CTE + POSTS_FROM_LINES + "SELECT * FROM typed"

QUARANTINE_POST_LINES = CLASSIFIED_LINES_CTE + """
SELECT file_name, line_no, value, status AS reason FROM c WHERE status <> 'ok'
"""

LANDING_FILE_AUDIT = CLASSIFIED_LINES_CTE + """
SELECT file_name, count(*) AS lines,
       CAST(coalesce(sum(CASE WHEN status = 'ok' THEN len(elems) ELSE 0 END), 0) AS BIGINT) AS posts,
       count(*) FILTER (WHERE status = 'blank') AS blank,
       count(*) FILTER (WHERE status = 'malformed') AS malformed,
       count(*) FILTER (WHERE is_array) AS array_lines,
       count(*) - count(DISTINCT value) AS repeated_lines
FROM c GROUP BY file_name
"""

LOAD_POSTS = CLASSIFIED_LINES_CTE + POSTS_FROM_LINES + """
SELECT date_iso, author, type, title, community, content, link, num_comments, upvotes, id
FROM typed WHERE type IN ('self', 'link', 'extMedia')
"""
