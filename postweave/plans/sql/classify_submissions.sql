-- Type, content, reject reason, post id and whole-second time of every latest snapshot.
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
)
SELECT submission_id, community_name_prefixed AS community, type, content,
  CASE WHEN pinned THEN 'pinned' WHEN type = 'none' THEN 'empty'
       WHEN author IS NULL OR author.name IS NULL THEN 'no_author'
       WHEN title IS NULL THEN 'no_title' WHEN created IS NULL THEN 'no_time' END AS reject_reason,
  md5(title || CAST(date_iso AS VARCHAR) || '.0') AS id,
  date_iso
FROM typed
