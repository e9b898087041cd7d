-- Latest snapshot of every landed submission, all columns unchanged.
SELECT submission_id, crawled_at, community_name_prefixed, title, author, ups, created, permalink,
       num_comments, pinned, is_self, selftext, url, preview, media
FROM submissions
QUALIFY row_number() OVER (PARTITION BY submission_id ORDER BY crawled_at DESC) = 1
