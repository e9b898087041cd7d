"""Scalar column functions for posts, keys and formatting.

Each takes and returns :class:`~pyspark.sql.Column` so it can be used in ``select``/``where`` of
batch and streaming DataFrames alike.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Substrings that mark a URL as an image link, matched case-sensitively anywhere in the URL.
IMAGE_URL_MARKERS = ("imgur", ".jpg", ".png")

# Characters allowed in a stored file name; every other code point becomes one underscore.
UNSAFE_FILENAME_CHARS = r"[^A-Za-z0-9_. -]"

# JSON white space, removed around landed lines and messages before parsing.
JSON_WHITESPACE = " \t\n\r"

SUMMARY_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_seconds(created) -> Column:
    """Creation time truncated to whole seconds (toward zero); null when missing or out of range."""
    return _col(created).try_cast("long")


def post_id(title, created) -> Column:
    """Post id: lowercase hex MD5 of the UTF-8 title followed by the whole-second time and ``.0``.

    The time is written as an integer before ``.0`` is appended, so 1530000000.0 hashes as
    ``1530000000.0`` rather than Spark's ``1.53E9``. Null when title or time is null.
    """
    seconds = epoch_seconds(created).cast("string")
    return F.md5(F.concat(_col(title), seconds, F.lit(".0")))


def preview_url(preview) -> Column:
    """Source URL of the first preview image; null for a missing preview, empty list or source."""
    first = F.get(_col(preview).getField("images"), 0)
    return first.getField("source").getField("url")


def is_image_url(url) -> Column:
    """True if any image marker occurs anywhere in the URL (case-sensitive)."""
    u = _col(url)
    test = u.contains(IMAGE_URL_MARKERS[0])
    for marker in IMAGE_URL_MARKERS[1:]:
        test = test | u.contains(marker)
    return test


def safe_filename(text) -> Column:
    """Replaces every code point other than ASCII letters, digits, ``_``, ``-``, ``.`` and space."""
    return F.regexp_replace(_col(text), UNSAFE_FILENAME_CHARS, "_")


def bare_community(community) -> Column:
    """Community name without its ``r/`` prefix."""
    c = _col(community)
    return F.when(c.startswith("r/"), F.substring(c, 3, 1 << 30)).otherwise(c)


def media_key(community, post_id_col, title, layout: str = "id") -> Column:
    """Storage key of a post's picture.

    ``layout="id"`` (default): ``<bare community>/<id>-<first 100 chars of safe title>``, unique per
    post. ``layout="title"``: ``<bare community>/<safe title>``, where equal titles collide.
    ``layout="batch"``: ``images/<id>.jpg`` whatever the picture format.
    """
    if layout == "batch":
        return F.concat(F.lit("images/"), _col(post_id_col), F.lit(".jpg"))
    folder = bare_community(community)
    safe = safe_filename(title)
    if layout == "title":
        return F.concat(folder, F.lit("/"), safe)
    if layout == "id":
        return F.concat(folder, F.lit("/"), _col(post_id_col), F.lit("-"), F.substring(safe, 1, 100))
    raise ValueError(f"unknown key layout {layout!r}")


def post_to_json(*cols) -> Column:
    """One JSON object holding the given columns, a null value written as null."""
    return F.to_json(F.struct(*[_col(c) for c in cols]), {"ignoreNullFields": "false"})


def representable(epoch) -> Column:
    """True for epoch seconds within years 1 to 9999, less a day at both ends for windows and time zones."""
    return _col(epoch).between(F.lit(-62135510400), F.lit(253402214399))


def moment(epoch) -> Column:
    """Epoch seconds as a timestamp; null where none can hold them."""
    return F.timestamp_seconds(F.when(representable(epoch), _col(epoch)))


def utc_text(epoch, fmt: str = SUMMARY_TIME_FORMAT) -> Column:
    """Epoch seconds as UTC wall-clock text, whatever the session time zone; null beyond timestamps."""
    epoch_ntz = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.date_format(F.timestamp_add("SECOND", F.when(representable(epoch), _col(epoch)), epoch_ntz), fmt)


def post_summary(title, upvotes, date_iso, link, content) -> Column:
    """One readable digest line: ``<title>, upvotes: <n>, date: <UTC time>, link: <l>, content: <c>``.

    A null part is written as ``null``.
    """
    def text(c):
        return F.coalesce(_col(c).cast("string"), F.lit("null"))

    return F.concat(text(title), F.lit(", upvotes: "), text(upvotes),
                    F.lit(", date: "), F.coalesce(utc_text(date_iso), F.lit("null")),
                    F.lit(", link: "), text(link), F.lit(", content: "), text(content))


def day_of(epoch) -> Column:
    """UTC calendar day of epoch seconds, whatever the session time zone; null beyond timestamps."""
    seconds = F.when(representable(epoch), _col(epoch))
    return F.date_add(F.lit("1970-01-01").cast("date"), F.floor(seconds / 86400).cast("int"))


def hour_of(epoch) -> Column:
    """UTC hour of day (0 to 23) of epoch seconds."""
    return F.floor(F.pmod(_col(epoch), F.lit(86400)) / 3600).cast("int")


def url_host(url) -> Column:
    """Lower-cased host: the text after ``://`` up to the next ``/``, ``?``, ``#`` or ``:``.

    Null when the URL has no ``://``.
    """
    u = _col(url)
    host = F.regexp_extract(u, r"://([^/?#:]*)", 1)
    return F.when(u.contains("://"), F.lower(host))


def blank_trimmed(value) -> Column:
    """The value with JSON white space removed at both ends."""
    return F.trim(_col(value), F.lit(JSON_WHITESPACE))
