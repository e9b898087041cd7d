"""Reference SQL (DuckDB dialect) for the exports in :mod:`postweave.plans.exports`."""

from postweave.plans._sql import reference_sql

EXPORT_DELIMITED = ("SELECT community, type, title, upvotes, num_comments, content, author, "
                    "date_iso AS date FROM (" + reference_sql("collect_posts") + ")")

POST_DIGEST = (
    "SELECT link, coalesce(title, 'null') || ', upvotes: ' || coalesce(CAST(upvotes AS VARCHAR), 'null')"
    " || ', date: ' || coalesce(strftime(TIMESTAMP '1970-01-01' + to_seconds(date_iso), '%Y-%m-%d %H:%M:%S'), 'null')"
    " || ', link: ' || coalesce(link, 'null') || ', content: ' || coalesce(content, 'null') AS summary"
    " FROM (" + reference_sql("collect_posts") + ")")
