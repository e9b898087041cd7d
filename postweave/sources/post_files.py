"""Landed JSON-lines post files: strict parsing into typed posts, with malformed lines set aside.

A line is trimmed of JSON white space. A blank line gives nothing. A line holding one JSON object
gives one post (element 0); a line holding a JSON array of objects gives one post per element. The
three integer fields must be JSON integers that fit 64 bits (or null), the seven text fields JSON
strings (or null); missing fields are null and unknown fields are ignored. Anything else makes the
whole line malformed. Parsing uses Spark's VARIANT type, so value types are checked in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from postweave.functions import blank_trimmed
from postweave.schemas import POST_FIELDS, POST_INT_FIELDS

BLANK, MALFORMED, OK = "blank", "malformed", "ok"


def _kind(v: Column) -> Column:
    return F.split_part(F.schema_of_variant(v), F.lit("<"), F.lit(1))


def _field_ok(element: Column, field: str) -> Column:
    kind = F.schema_of_variant(F.variant_get(element, f"$.{field}", "variant"))
    allowed = ["BIGINT", "VOID"] if field in POST_INT_FIELDS else ["STRING", "VOID"]
    return kind.isNull() | kind.isin(*allowed)


def _element_ok(element: Column) -> Column:
    test = _kind(element) == "OBJECT"
    for field in POST_FIELDS:
        test = test & _field_ok(element, field)
    return test


def classify_lines(lines: DataFrame) -> DataFrame:
    """Adds ``line_status`` (blank, malformed, ok), ``is_array`` and ``elements`` (array<variant>)."""
    trimmed = blank_trimmed(F.col("value"))
    # The parser stops after the first JSON value, so the text is read as an element of an array
    # that ends in its hash: anything but one whole value breaks or moves the ending.
    seal = F.md5(trimmed)
    pair = F.try_variant_get(
        F.try_parse_json(F.concat(F.lit("["), trimmed, F.lit(',"'), seal, F.lit('"]'))), "$", "array<variant>")
    alone = (F.size(pair) == 2) & (F.try_variant_get(F.get(pair, F.lit(1)), "$", "string") == seal)
    parsed = F.when(alone, F.get(pair, F.lit(0)))
    staged = lines.withColumn("__v", parsed).withColumn("__kind", _kind(F.col("__v")))
    elements = (F.when(F.col("__kind") == "OBJECT", F.array(F.col("__v")))
                .when(F.col("__kind") == "ARRAY",
                      F.try_variant_get(F.col("__v"), "$", "array<variant>")))
    staged = staged.withColumn("elements", elements)
    status = (F.when(trimmed == "", F.lit(BLANK))
              .when(F.col("elements").isNull(), F.lit(MALFORMED))
              .when(~F.forall("elements", _element_ok), F.lit(MALFORMED))
              .otherwise(F.lit(OK)))
    return (staged.withColumn("line_status", status)
            .withColumn("is_array", F.coalesce(F.col("__kind") == "ARRAY", F.lit(False)))
            .drop("__v", "__kind"))


def _post_values(element: Column) -> list[Column]:
    return [F.variant_get(element, f"$.{name}", "bigint" if name in POST_INT_FIELDS else "string")
            .alias(name) for name in POST_FIELDS]


def posts_from_lines(classified: DataFrame, keep=("file_name", "line_no")) -> DataFrame:
    """One row per post of the well-formed lines: ``keep`` columns, ``element`` and the ten fields."""
    good = classified.where(F.col("line_status") == OK)
    exploded = good.select(*keep, F.posexplode("elements").alias("element", "__e"))
    return exploded.select(*keep, F.col("element").cast("long").alias("element"),
                           *_post_values(F.col("__e")))


def quarantined_lines(classified: DataFrame) -> DataFrame:
    """Lines that give no post, with ``reason`` blank or malformed (an empty array is neither)."""
    return (classified.where(F.col("line_status") != OK)
            .select("file_name", "line_no", "value", F.col("line_status").alias("reason")))


class MalformedLineError(ValueError):
    """A landed line that cannot be read as posts, raised in strict mode."""


def fail_on_malformed(classified: DataFrame) -> DataFrame:
    """Strict mode: raises :class:`MalformedLineError` naming a malformed line, if there is one.

    The check is one scan that stops at the first malformed line it meets; it runs before the
    posts are returned, so a strict load never writes anything from a bad file set.
    """
    place = F.concat_ws(":", *[c for c in ("file_name", "line_no") if c in classified.columns])
    bad = classified.where(F.col("line_status") == MALFORMED).select(place.alias("place"), "value").first()
    if bad is not None:
        raise MalformedLineError(f"malformed post line {bad['place']}: {bad['value'][:80]!r}")
    return classified


def read_posts(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Typed posts of landed lines (``file_name, line_no, element`` and the ten post fields).

    Lines without numbers give posts without ``line_no``.
    """
    classified = classify_lines(lines)
    if strict:
        classified = fail_on_malformed(classified)
    return posts_from_lines(classified, keep=[c for c in ("file_name", "line_no") if c in lines.columns])


def read_jsonl_files(spark, path: str, whole_files: bool = False, line_numbers: bool = True) -> DataFrame:
    """Landed post files read straight from storage as ``file_name, line_no, value`` rows.

    Without ``line_numbers`` there is no ``line_no`` and the files are read in one pass. Numbers are 1-based
    within each file and exact. They take a second pass, because files are read in splits by many tasks:
    each split's line count and first row id form a small table, cumulative counts give each split's offset
    within its file, and the offsets are joined back, so the line data itself is not shuffled. ``whole_files``
    instead reads each file in one task (fewer jobs for many small files).
    """
    if whole_files:
        files = spark.read.text(path, wholetext=True) \
                     .select(F.input_file_name().alias("file_name"), "value")
        body = F.regexp_replace("value", r"\n\z", "")
        lines = files.select("file_name", F.posexplode(F.split(body, "\n")).alias("i", "value"))
        return lines.select("file_name", (F.col("i") + 1).cast("long").alias("line_no"), "value")
    text = spark.read.text(path)
    if not line_numbers:
        return text.select(F.input_file_name().alias("file_name"), "value")
    lines = text.select(
        F.input_file_name().alias("file_name"), F.input_file_block_start().alias("__split"),
        F.monotonically_increasing_id().alias("__row"), "value")
    splits = lines.groupBy("file_name", "__split").agg(F.count(F.lit(1)).alias("__n"),
                                                      F.min("__row").alias("__first"))
    before = Window.partitionBy("file_name").orderBy("__split") \
                   .rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("__offset", F.coalesce(F.sum("__n").over(before), F.lit(0)))
    numbered = lines.join(splits.select("file_name", "__split", "__first", "__offset"),
                          ["file_name", "__split"])
    line_no = F.col("__offset") + F.col("__row") - F.col("__first") + 1
    return numbered.select("file_name", line_no.cast("long").alias("line_no"), "value")


def read_posts_jsonl(spark, path: str, strict: bool = False, line_numbers: bool = True) -> DataFrame:
    """Typed posts of the JSON-lines post files at ``path`` (see :func:`read_posts`)."""
    return read_posts(read_jsonl_files(spark, path, line_numbers=line_numbers), strict=strict)
