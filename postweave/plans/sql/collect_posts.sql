-- Top 200 latest snapshots per listed community by upvotes, then without rejected rows, as posts.
WITH latest AS (
  SELECT * FROM submissions
  QUALIFY row_number() OVER (PARTITION BY submission_id ORDER BY crawled_at DESC) = 1
), ranked AS (
  SELECT * FROM latest
  WHERE lower(community_name_prefixed) IN (SELECT lower(name_prefixed) FROM communities)
  QUALIFY row_number() OVER (PARTITION BY lower(community_name_prefixed)
                             ORDER BY ups DESC NULLS LAST, permalink, submission_id) <= 200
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
  FROM ranked
)
SELECT date_iso, author.name AS author, type, title, community_name_prefixed AS community, content,
       permalink AS link, num_comments, ups AS upvotes,
       md5(title || CAST(date_iso AS VARCHAR) || '.0') AS id
FROM typed
WHERE NOT pinned AND type <> 'none' AND author IS NOT NULL AND author.name IS NOT NULL
  AND title IS NOT NULL AND created IS NOT NULL
