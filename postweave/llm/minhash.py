"""One-permutation MinHash fingerprints of texts, with column expressions alone.

Every shingle of five words is hashed once; the top bits of the hash choose one of ``BINS`` bins and the
smallest hash of a bin stands for it. An empty bin borrows from the filled bin that a hash of both bin
numbers picks, which is the same in every text with the same filled bins (optimal densification); the borrowed hash is mixed with
the bin number, so that few shingles do not agree by chance in many bins at once. A bin keeps its lowest four bits, one hexadecimal digit, so unequal bins agree by chance once in 16; the
likeness of two fingerprints is corrected for that.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from postweave.llm.quality import bind, window_hashes, words_of
from postweave.llm.staging import shuffle_width

BIN_BITS = 7
BINS = 1 << BIN_BITS
SHINGLE_WORDS = 5
CHANCE = 1 / 16


def _bin(value: Column) -> Column:
    return F.shiftrightunsigned(value, 64 - BIN_BITS)


def _shingles(text: Column) -> Column:
    """Hashes of all shingles; a text with fewer words is one shingle, one without words has none."""
    return bind(words_of(text), lambda words: F.when(
        F.size(words) >= SHINGLE_WORDS, window_hashes(words, SHINGLE_WORDS)).when(
        F.size(words) > 0, F.array(F.xxhash64(F.array_join(words, " ")))).otherwise(
        F.array().cast("array<bigint>")))


def fingerprint(text: Column) -> Column:
    """``BINS`` hexadecimal digits; a text without words gives zeros."""
    smallest = bind(F.sort_array(_shingles(text)), lambda hashes: F.filter(
        hashes, lambda h, i: (i == 0) | (_bin(h) != _bin(F.get(hashes, i - 1)))))

    def digits(found: Column) -> Column:
        def digit(values: Column, bins: Column, number: Column) -> Column:
            own = F.get(values, (F.array_position(bins, number) - 1).cast("int"))
            lent = F.array_min(F.transform(values, lambda v: F.struct(F.xxhash64(number, _bin(v)), v.alias("v")))).v
            return F.lower(F.hex(F.coalesce(own, F.xxhash64(lent, number), F.lit(0)).bitwiseAND(F.lit(15))))

        numbers = F.sequence(F.lit(0).cast("long"), F.lit(BINS - 1).cast("long"))
        return bind(F.transform(found, _bin), lambda bins: F.array_join(
            F.transform(numbers, lambda number: digit(found, bins, number)), ""))

    return F.when(F.length(F.trim(text)) > 0, bind(smallest, digits)).otherwise("0" * BINS)


def likeness(left: Column, right: Column) -> Column:
    """Estimated share of common shingles, 0 to 1, from the share of equal digits less those by chance."""
    same = F.aggregate(F.sequence(F.lit(1), F.lit(BINS)), F.lit(0), lambda n, i: n + F.when(
        F.substr(left, i, F.lit(1)) == F.substr(right, i, F.lit(1)), 1).otherwise(0))
    return F.greatest(F.lit(0.0), (same / BINS - CHANCE) / (1 - CHANCE))


def with_next(docs: DataFrame, id_col: str, carried: list[str]) -> DataFrame:
    """``docs`` with ``next_<column>`` of the following row by ascending numeric id; the last row gets
    the first one's.

    Rows are dealt into ranges of ids whose lower bounds are ids that occur. The row at a bound is also
    put at the end of the range before, so every range finds its last follower by itself.
    """
    count = shuffle_width(docs.sparkSession) * 2
    bounds, low = docs.agg(F.percentile_approx(id_col, [i / count for i in range(1, count)], 20 * count),
                           F.min(id_col)).first()
    bounds = sorted({b for b in bounds or [] if b > low})
    key = F.col(id_col)
    held = F.size(F.filter(F.array(*map(F.lit, bounds)), lambda b: b <= key)) if bounds else F.lit(0)
    guest = F.when(key == low, len(bounds)).when(key.isin(bounds), F.col("_range") - 1) if bounds else \
        F.when(key == low, 0)
    places = F.explode(F.filter(F.array(
        F.struct(F.col("_range").alias("at"), F.lit(False).alias("guest")),
        F.struct(guest.alias("at"), F.lit(True).alias("guest"))), lambda p: p.at.isNotNull()))
    order = Window.partitionBy("_at").orderBy("_guest", key, *[F.xxhash64(c) for c in carried])
    dealt = (docs.withColumn("_range", F.coalesce(held, F.lit(0))).withColumn("_p", places)
             .withColumn("_at", F.col("_p.at")).withColumn("_guest", F.col("_p.guest")).drop("_range", "_p"))
    return dealt.withColumns({f"next_{c}": F.lead(c).over(order) for c in carried}).where(~F.col("_guest")).drop(
        "_at", "_guest")


def fingerprint_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprints of each text and of an edited copy, and their likeness.

    In the copy, the last quarter of the characters (rounded down) gives way to the first as many of the
    next document. Columns: doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited,
    near_next. A null text is empty; equal texts have equal fingerprints.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    paired = with_next(rows.withColumn("fingerprint", fingerprint(F.col("text"))), "doc_id", ["text", "fingerprint"])
    size, cut = F.length("text"), F.floor(F.length("text") / 4).cast("int")
    edited = F.concat(F.substr("text", F.lit(1), size - cut), F.substr("next_text", F.lit(1), cut))
    shown = paired.select("doc_id", size.cast("long").alias("n_chars"), "fingerprint", "next_fingerprint",
                          edited.alias("edited"))
    shown = shown.withColumn("edited_fingerprint", fingerprint(F.col("edited")))
    return shown.select(
        "doc_id", "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"), "fingerprint",
        "edited_fingerprint", likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"))
