"""Lenient parsing of topic messages into posts, the same code for batch and streaming frames.

A message is kept when its value is a JSON object (single-quoted names and strings accepted).
Text fields take a JSON string or the text of a number; integer fields take a whole number within
64 bits written as a number (``5``, ``5.0``) or as a string holding one (``"5"``); a missing or
null integer is 0. A message whose integer field is anything else is dropped as ``bad_number``;
empty values are ``empty``; null, arrays and unparseable text are ``malformed``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DecimalType, StringType, StructField, StructType

from postweave.functions import blank_trimmed
from postweave.schemas import POST_FIELDS, POST_INT_FIELDS

# Every field is read as text first; integer fields are read again as exact decimals, because the text
# of a number with a decimal point has gone through a double.
_END = StructField("__end", StringType())
_TEXT_SCHEMA = ArrayType(StructType([StructField(name, StringType()) for name in POST_FIELDS] + [_END]))
_EXACT_SCHEMA = StructType([StructField("v", StructType([StructField(name, DecimalType(38, 18)) for name in POST_INT_FIELDS]))])
_JSON_OPTIONS = {"mode": "PERMISSIVE", "allowSingleQuotes": "true"}
_LONG_MIN, _LONG_MAX = -(1 << 63), (1 << 63) - 1


def _whole_number(text: Column, exact: Column) -> tuple[Column, Column]:
    """(valid, value) for an integer field given as text and, where it could be read, as a decimal."""
    number = F.coalesce(exact, text.try_cast("decimal(38,18)"))
    valid = text.isNull() | (number.isNotNull() & (number == F.floor(number)) &
                             number.between(F.lit(_LONG_MIN), F.lit(_LONG_MAX)))
    return valid, F.coalesce(F.when(valid, number.try_cast("long")), F.lit(0).cast("long"))


def parse_messages(messages: DataFrame, value_col: str = "value") -> DataFrame:
    """Adds ``reject_reason`` (null for kept messages), ``date_iso_present`` and the ten post fields.

    Works on batch and streaming frames; every step is a native expression.
    """
    # The value is read as the first of two array elements; the second holds its hash. Only a value that is
    # exactly one object leaves both in place: text after it breaks the array, adds an element or ends it early.
    value, seal = F.col(value_col), F.md5(value_col)
    pair = F.from_json(F.concat(F.lit("["), value, F.lit(',{"__end":"'), seal, F.lit('"}]')), _TEXT_SCHEMA, _JSON_OPTIONS)
    exact = F.from_json(F.concat(F.lit('{"v":'), value, F.lit("}")), _EXACT_SCHEMA, _JSON_OPTIONS)
    staged = (messages.withColumn("__s", pair).withColumn("__p", F.get("__s", F.lit(0))).withColumn("__n", exact))
    is_object = F.coalesce(F.col("__p").isNotNull() & (F.size("__s") == 2)
                           & (F.get("__s", F.lit(1))["__end"] == seal), F.lit(False))
    numbers_ok = F.lit(True)
    values = []
    for name in POST_FIELDS:
        text = F.col(f"__p.{name}")
        if name in POST_INT_FIELDS:
            valid, value = _whole_number(text, F.col(f"__n.v.{name}"))
            numbers_ok = numbers_ok & valid
            values.append(value.alias(name))
        else:
            values.append(text.alias(name))
    reason = (F.when(F.coalesce(blank_trimmed(F.col(value_col)), F.lit("")) == "", F.lit("empty"))
              .when(~is_object, F.lit("malformed"))
              .when(~numbers_ok, F.lit("bad_number")))
    keep = [c for c in messages.columns]
    return staged.select(*keep, reason.alias("reject_reason"),
                         F.col("__p.date_iso").isNotNull().alias("date_iso_present"), *values)


def kept_messages(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reject_reason").isNull())


def rejected_messages(parsed: DataFrame) -> DataFrame:
    return (parsed.where(F.col("reject_reason").isNotNull())
            .select("message_id", "publish_time", "value", F.col("reject_reason").alias("reason")))


def message_posts(parsed: DataFrame, extra=()) -> DataFrame:
    """Kept messages as the ten post columns, after any ``extra`` columns."""
    return kept_messages(parsed).select(*extra, *POST_FIELDS)


def read_post_stream(spark, source: str, fmt: str = "text", options: dict | None = None
                     ) -> DataFrame:
    """An unbounded stream of messages: ``message_id``, ``publish_time`` and ``value``.

    ``fmt="text"`` reads new files under the folder ``source`` (one message per line, without id and
    time); ``fmt="kafka"`` subscribes to the topic ``source`` (pass ``kafka.bootstrap.servers`` in
    ``options``), decodes the value as UTF-8 and numbers messages by partition (upper 16 bits) and offset.
    """
    reader = spark.readStream.format(fmt).options(**(options or {}))
    if fmt == "kafka":
        return reader.option("subscribe", source).load().select(
            F.shiftleft(F.col("partition").cast("long"), 48).bitwiseOR(F.col("offset")).alias("message_id"),
            F.col("timestamp").alias("publish_time"), F.col("value").cast("string").alias("value"))
    return reader.load(source).select(F.lit(None).cast("long").alias("message_id"),
                                      F.lit(None).cast("timestamp").alias("publish_time"), "value")


def to_table_rows(parsed: DataFrame) -> DataFrame:
    """Kept messages conformed to the posts table schema (ten columns, integers 0 when missing)."""
    from postweave.schemas import POST
    return message_posts(parsed).to(POST)


def parse_post_messages(messages: DataFrame) -> DataFrame:
    """Messages (``value``) to posts: parsed leniently, unparseable ones dropped."""
    return to_table_rows(parse_messages(messages))
