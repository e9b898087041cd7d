"""Reference SQL (DuckDB dialect) for the submission reports, one constant per report.

Each statement runs over views named like the landed tables and states what the matching report
in :mod:`postweave.plans.reports` returns; the tests compare the two.
"""

# Kept posts: latest snapshot per submission, classified, without rejected rows.
KEPT_POSTS_CTE = """
WITH latest AS (
  SELECT * FROM submissions
  QUALIFY row_number() OVER (PARTITION BY submission_id ORDER BY crawled_at DESC) = 1
), typed AS (
  SELECT *,
    CASE
      WHEN is_self AND selftext IS NOT NULL THEN 'self'
      WHEN is_self THEN 'question'
      WHEN url IS NOT NULL AND preview.images[1].source.url IS NOT NULL THEN 'extMedia'
      WHEN url IS NOT NULL AND media IS NOT NULL THEN 'extMedia'
      WHEN url IS NOT NULL AND (contains(url, 'imgur') OR contains(url, '.jpg') OR contains(url, '.png')) THEN 'extMedia'
      WHEN url IS NOT NULL THEN 'link'
      ELSE 'none' END AS type,
    CASE
      WHEN is_self AND selftext IS NOT NULL THEN selftext
      WHEN is_self THEN title
      WHEN url IS NOT NULL AND preview.images[1].source.url IS NOT NULL THEN preview.images[1].source.url
      WHEN url IS NOT NULL THEN url
      END AS content,
    CAST(trunc(created) AS BIGINT) AS date_iso
  FROM latest
), kept AS (
  SELECT submission_id, date_iso, author.name AS author, type, title,
         community_name_prefixed AS community, content, permalink AS link, num_comments,
         ups AS upvotes, md5(title || CAST(date_iso AS VARCHAR) || '.0') AS id,
         CAST(TIMESTAMP '1970-01-01' + to_seconds(date_iso) AS DATE) AS day
  FROM typed
  WHERE NOT pinned AND type <> 'none' AND author IS NOT NULL AND author.name IS NOT NULL
    AND title IS NOT NULL AND created IS NOT NULL
)
"""

COMMUNITY_DAILY_ACTIVITY = KEPT_POSTS_CTE + """
SELECT community, day, count(*) AS posts, count(DISTINCT author) AS authors,
       coalesce(sum(upvotes), 0) AS upvotes, coalesce(sum(num_comments), 0) AS comments
FROM kept GROUP BY community, day
"""

POST_TYPE_MIX = KEPT_POSTS_CTE + """
SELECT community, type, count(*) AS posts,
       count(*) / sum(count(*)) OVER (PARTITION BY community) AS share
FROM kept GROUP BY community, type
"""

TOP_AUTHORS = KEPT_POSTS_CTE + """
SELECT community, rank, author, posts, upvotes FROM (
  SELECT community, author, count(*) AS posts, coalesce(sum(upvotes), 0) AS upvotes,
         row_number() OVER (PARTITION BY community
                            ORDER BY coalesce(sum(upvotes), 0) DESC, count(*) DESC, author) AS rank
  FROM kept GROUP BY community, author)
WHERE rank <= 10
"""

AUTHOR_ACTIVITY = KEPT_POSTS_CTE + """
SELECT author, count(*) AS posts, count(DISTINCT community) AS communities,
       coalesce(sum(upvotes), 0) AS upvotes, min(date_iso) AS first_post, max(date_iso) AS last_post
FROM kept GROUP BY author
"""

CONTENT_HOSTS = KEPT_POSTS_CTE + """
SELECT community, host, count(*) AS posts,
       count(*) / sum(count(*)) OVER (PARTITION BY community) AS share
FROM (SELECT community,
             CASE WHEN contains(content, '://')
                  THEN lower(regexp_extract(content, '://([^/?#:]*)', 1)) END AS host
      FROM kept WHERE type IN ('link', 'extMedia'))
GROUP BY community, host
"""

TOP_POSTS_PER_DAY = KEPT_POSTS_CTE + """
SELECT community, day, rank, link, id, title, upvotes FROM (
  SELECT *, row_number() OVER (PARTITION BY community, day
                               ORDER BY upvotes DESC NULLS LAST, link) AS rank
  FROM kept)
WHERE rank <= 3
"""

ROLLING_WEEKLY_ACTIVITY = KEPT_POSTS_CTE + """
, daily AS (SELECT community, day, count(*) AS posts FROM kept GROUP BY community, day),
spans AS (SELECT community, min(day) AS first, max(day) AS last FROM daily GROUP BY community),
calendar AS (
  SELECT community, CAST(unnest(generate_series(first, last, INTERVAL 1 DAY)) AS DATE) AS day
  FROM spans)
SELECT c.community, c.day, coalesce(d.posts, 0) AS posts,
       sum(coalesce(d.posts, 0)) OVER (PARTITION BY c.community ORDER BY c.day
                                       ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS posts_7d
FROM calendar c LEFT JOIN daily d USING (community, day)
"""

HOURLY_PATTERN = KEPT_POSTS_CTE + """
SELECT community, CAST(floor((date_iso % 86400 + 86400) % 86400 / 3600) AS INTEGER) AS hour,
       count(*) AS posts, avg(upvotes) AS mean_upvotes
FROM kept GROUP BY ALL
"""

DAILY_NEW_AUTHORS = KEPT_POSTS_CTE + """
, posts AS (SELECT day, count(*) AS posts FROM kept GROUP BY day),
firsts AS (SELECT author, min(day) AS first FROM kept GROUP BY author),
news AS (SELECT first AS day, count(*) AS new_authors FROM firsts GROUP BY first)
SELECT p.day, p.posts, coalesce(n.new_authors, 0) AS new_authors,
       (SELECT count(*) FROM firsts f WHERE f.first <= p.day) AS total_authors
FROM posts p LEFT JOIN news n USING (day)
"""

UPVOTE_GROWTH = """
WITH snaps AS (
  SELECT DISTINCT submission_id, crawled_at, ups FROM submissions WHERE ups IS NOT NULL
)
SELECT submission_id, min(crawled_at) AS first_crawl, max(crawled_at) AS last_crawl,
       arg_min(ups, crawled_at) AS first_ups, arg_max(ups, crawled_at) AS last_ups,
       count(DISTINCT crawled_at) AS snapshots,
       (arg_max(ups, crawled_at) - arg_min(ups, crawled_at))
         / ((epoch_us(max(crawled_at)) - epoch_us(min(crawled_at))) / 3.6e9) AS ups_per_hour
FROM snaps GROUP BY submission_id HAVING count(DISTINCT crawled_at) >= 2
"""

REJECT_REPORT = KEPT_POSTS_CTE.replace("), kept AS (", "), unused AS (") + """
, classified AS (
  SELECT community_name_prefixed AS community,
    CASE WHEN pinned THEN 'pinned' WHEN type = 'none' THEN 'empty'
         WHEN author IS NULL OR author.name IS NULL THEN 'no_author'
         WHEN title IS NULL THEN 'no_title' WHEN created IS NULL THEN 'no_time'
         ELSE 'kept' END AS reason
  FROM typed)
SELECT community, reason, count(*) AS n,
       count(*) / sum(count(*)) OVER (PARTITION BY community) AS share
FROM classified GROUP BY community, reason
"""

CROSSPOST_COLLISIONS = """
WITH latest AS (
  SELECT * FROM submissions
  QUALIFY row_number() OVER (PARTITION BY submission_id ORDER BY crawled_at DESC) = 1
), ids AS (
  SELECT submission_id, community_name_prefixed AS community,
         md5(title || CAST(CAST(trunc(created) AS BIGINT) AS VARCHAR) || '.0') AS id
  FROM latest)
SELECT id, count(DISTINCT submission_id) AS n, list_sort(list(DISTINCT community)) AS communities,
       list_sort(list(DISTINCT submission_id)) AS submission_ids
FROM ids WHERE id IS NOT NULL GROUP BY id HAVING count(DISTINCT submission_id) >= 2
"""

APPROX_DISTINCT_AUTHORS = """
SELECT community_name_prefixed AS community, count(*) AS rows,
       count(DISTINCT author.name) AS authors
FROM submissions WHERE author.name IS NOT NULL GROUP BY community_name_prefixed
"""

COMMUNITY_OVERLAP = KEPT_POSTS_CTE + """
, ca AS (SELECT DISTINCT community, author FROM kept),
sizes AS (SELECT community, count(*) AS n FROM ca GROUP BY community),
pairs AS (
  SELECT x.community AS a, y.community AS b, count(*) AS shared
  FROM ca x JOIN ca y ON x.author = y.author AND x.community < y.community
  GROUP BY x.community, y.community)
SELECT a, b, shared, shared / (sa.n + sb.n - shared) AS jaccard
FROM pairs JOIN sizes sa ON sa.community = a JOIN sizes sb ON sb.community = b
"""

COMMUNITY_COVERAGE = KEPT_POSTS_CTE + """
, seen AS (SELECT lower(community_name_prefixed) AS k, count(DISTINCT submission_id) AS n
           FROM submissions GROUP BY 1),
kept_n AS (SELECT lower(community) AS k, count(*) AS n FROM kept GROUP BY 1),
ranked AS (
  SELECT * FROM typed
  WHERE lower(community_name_prefixed) IN (SELECT lower(name_prefixed) FROM communities)
  QUALIFY row_number() OVER (PARTITION BY lower(community_name_prefixed)
                             ORDER BY ups DESC NULLS LAST, permalink, submission_id) <= 200),
collected AS (
  SELECT lower(community_name_prefixed) AS k, count(*) AS n FROM ranked
  WHERE NOT pinned AND type <> 'none' AND author IS NOT NULL AND author.name IS NOT NULL
    AND title IS NOT NULL AND created IS NOT NULL GROUP BY 1)
SELECT c.community_id, c.name_prefixed, coalesce(s.n, 0) AS submissions,
       coalesce(k.n, 0) AS kept, coalesce(o.n, 0) AS collected
FROM communities c
LEFT JOIN seen s ON s.k = lower(c.name_prefixed)
LEFT JOIN kept_n k ON k.k = lower(c.name_prefixed)
LEFT JOIN collected o ON o.k = lower(c.name_prefixed)
"""

SUBMISSION_QUALITY = """
WITH latest AS (
  SELECT * FROM submissions
  QUALIFY row_number() OVER (PARTITION BY submission_id ORDER BY crawled_at DESC) = 1
), per_value AS (
  SELECT community_name_prefixed AS v, count(*) AS rows, count(DISTINCT submission_id) AS submissions,
         count(*) - count(DISTINCT (submission_id, crawled_at)) AS duplicate_rows
  FROM submissions GROUP BY 1
), flags AS (
  SELECT community_name_prefixed AS v,
         count(*) FILTER (WHERE author IS NULL OR author.name IS NULL) AS null_author,
         count(*) FILTER (WHERE title IS NULL) AS null_title,
         count(*) FILTER (WHERE title IS NOT NULL
                          AND regexp_replace(title, '^\\s+|\\s+$', '', 'g') = '') AS empty_title,
         count(*) FILTER (WHERE created IS NULL) AS null_created,
         count(*) FILTER (WHERE ups IS NULL) AS null_ups,
         count(*) FILTER (WHERE pinned) AS pinned
  FROM latest GROUP BY 1
), vals AS (SELECT * FROM per_value LEFT JOIN flags USING (v))
SELECT c.community_id, c.name_prefixed AS community,
       coalesce(sum(rows), 0)::BIGINT AS rows, coalesce(sum(submissions), 0)::BIGINT AS submissions,
       coalesce(sum(duplicate_rows), 0)::BIGINT AS duplicate_rows,
       coalesce(sum(null_author), 0)::BIGINT AS null_author, coalesce(sum(null_title), 0)::BIGINT AS null_title,
       coalesce(sum(empty_title), 0)::BIGINT AS empty_title, coalesce(sum(null_created), 0)::BIGINT AS null_created,
       coalesce(sum(null_ups), 0)::BIGINT AS null_ups, coalesce(sum(pinned), 0)::BIGINT AS pinned
FROM communities c LEFT JOIN vals ON lower(v) = lower(c.name_prefixed)
GROUP BY c.community_id, c.name_prefixed
UNION ALL
SELECT NULL, v, rows, submissions, duplicate_rows, coalesce(null_author, 0), coalesce(null_title, 0),
       coalesce(empty_title, 0), coalesce(null_created, 0), coalesce(null_ups, 0), coalesce(pinned, 0)
FROM vals WHERE lower(v) NOT IN (SELECT lower(name_prefixed) FROM communities)
"""

TITLE_TERMS = KEPT_POSTS_CTE + """
, terms AS (
  SELECT DISTINCT submission_id, community, t AS term
  FROM (SELECT submission_id, community,
               unnest(regexp_extract_all(lower(title), '[\\p{L}\\p{Nd}]+')) AS t FROM kept)
  WHERE length(t) >= 3)
SELECT community, rank, term, posts FROM (
  SELECT community, term, count(*) AS posts,
         row_number() OVER (PARTITION BY community ORDER BY count(*) DESC, term) AS rank
  FROM terms GROUP BY community, term)
WHERE rank <= 20
"""

APPROX_TOP_TERMS = KEPT_POSTS_CTE + """
, terms AS (
  SELECT DISTINCT submission_id, t AS term
  FROM (SELECT submission_id, unnest(regexp_extract_all(lower(title), '[\\p{L}\\p{Nd}]+')) AS t
        FROM kept)
  WHERE length(t) >= 3)
SELECT term, count(*) AS posts FROM terms GROUP BY term ORDER BY posts DESC, term LIMIT 50
"""
