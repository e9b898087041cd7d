"""Title terms: lower-cased (full Unicode case mapping), maximal runs of letters and digits."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A term is a maximal run of Unicode letters and decimal digits of at least this many characters.
TERM_PATTERN = r"[\p{L}\p{Nd}]+"
MIN_TERM_LENGTH = 3


def title_terms(title, min_length: int = MIN_TERM_LENGTH) -> Column:
    """Distinct terms of a title as an array (empty for a null title)."""
    t = F.col(title) if isinstance(title, str) else title
    runs = F.regexp_extract_all(F.lower(F.coalesce(t, F.lit(""))), F.lit(TERM_PATTERN), 0)
    return F.array_distinct(F.filter(runs, lambda r: F.length(r) >= min_length))
