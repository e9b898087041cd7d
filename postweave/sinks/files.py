"""File and table sinks for posts and labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from postweave.functions import bare_community

def write_jsonl(df: DataFrame, path: str, partition_by_community: bool = False,
                mode: str = "append") -> None:
    """JSON lines with every field present (nulls written as ``null``), UTF-8.

    With ``partition_by_community`` each bare community name gets one folder (``folder=<name>``)
    holding one file; the ``community`` field itself stays in every record.
    """
    writer_df = df
    if partition_by_community:
        # One task per community folder, so each folder gets one file; callers pass bounded
        # per-community output (the collector's top k).
        writer_df = df.withColumn("folder", F.coalesce(bare_community(F.col("community")),
                                                       F.lit("__null__"))).repartition("folder")
    writer = writer_df.write.mode(mode).option("ignoreNullFields", "false")
    if partition_by_community:
        writer = writer.partitionBy("folder")
    writer.json(path)


def read_jsonl(spark, path: str, schema: StructType) -> DataFrame:
    """Reads JSON lines written by :func:`write_jsonl` with an explicit schema."""
    return spark.read.schema(schema).option("mode", "FAILFAST").json(path)


def json_array_per_group(df: DataFrame, group_col: str, order_cols, value_cols) -> DataFrame:
    """One row per group: a JSON array of the group's rows, ordered by ``order_cols``.

    Groups are bounded by the caller (for posts, by the collector's per-community limit).
    """
    sort_key = F.struct(*[c.alias(f"__k{i}") for i, c in enumerate(order_cols)],
                        F.struct(*value_cols).alias("__row"))
    gathered = df.groupBy(group_col).agg(F.array_sort(F.collect_list(sort_key)).alias("__rows"))
    return gathered.select(
        F.col(group_col),
        F.to_json(F.transform("__rows", lambda r: r["__row"]),
                  {"ignoreNullFields": "false"}).alias("posts_json"))


def write_json_array(posts: DataFrame, path: str, order_cols, mode: str = "overwrite") -> None:
    """One file set per community (``folder=<bare name>``) holding one JSON array line of its posts,
    replacing an earlier run's files."""
    from postweave.schemas import POST_FIELDS
    arrays = json_array_per_group(posts, "community", order_cols, [F.col(c) for c in POST_FIELDS])
    write_text_per_group(arrays.withColumn("folder", bare_community("community")), path, "folder",
                         "posts_json", mode=mode)


def write_text_per_group(df: DataFrame, path: str, group_col: str, text_col: str,
                         mode: str = "overwrite") -> None:
    """One text file per group value (``folder=<value>``), each line one ``text_col`` value.

    In overwrite mode only the folders of the groups being written are replaced (dynamic
    partition overwrite); other folders under ``path`` are left alone.
    """
    (df.select(F.col(group_col).alias("folder"), F.col(text_col).alias("value"))
       .repartition("folder").write.mode(mode).option("partitionOverwriteMode", "dynamic")
       .partitionBy("folder").text(path))


def write_delimited(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Pipe-delimited UTF-8 text with one header line per file.

    Values holding a pipe, quote or line break are quoted and inner quotes doubled, so reading the
    file back with :func:`read_delimited` gives the same values; surrounding white space is kept.
    """
    (df.write.mode(mode)
       .option("sep", "|").option("header", "true").option("quote", '"').option("escape", '"')
       .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
       .option("nullValue", "").option("emptyValue", '""').option("lineSep", "\n")
       .csv(path))


# Marks a quoted empty field while reading, so it stays distinct from an unquoted (null) one.
_EMPTY_MARK = "\u0000empty\u0000"


def read_delimited(spark, path: str, schema: StructType) -> DataFrame:
    """Reads pipe-delimited text written by :func:`write_delimited`.

    An unquoted empty field reads as null and a quoted one (``""``) as the empty string.
    """
    raw = (spark.read.schema(schema)
           .option("sep", "|").option("header", "true").option("quote", '"').option("escape", '"')
           .option("multiLine", "true").option("ignoreLeadingWhiteSpace", "false")
           .option("ignoreTrailingWhiteSpace", "false").option("nullValue", "")
           .option("emptyValue", _EMPTY_MARK).option("mode", "FAILFAST")
           .csv(path))
    return raw.select(*[
        F.when(F.col(f.name) == _EMPTY_MARK, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
        if f.dataType.typeName() == "string" else F.col(f.name) for f in schema.fields])


def append_table(df: DataFrame, target: str, schema: StructType | None = None,
                 fmt: str = "parquet") -> None:
    """Creates the table if needed, then appends; no deduplication.

    ``target`` is a folder path (contains ``/``) or a catalog table name. With ``schema`` the
    rows are first conformed to it (columns by name, types cast).
    """
    if schema is not None:
        df = df.to(schema)
    writer = df.write.mode("append").format(fmt)
    if "/" in target or ":" in target:
        writer.save(target)
    else:
        writer.saveAsTable(target)


def write_manifest(df: DataFrame, path: str, root: str, key_col: str = "key",
                   mode: str = "append") -> None:
    """Training manifest: one ``<root>/<key>|`` line per stored picture, the label left empty."""
    (df.select(F.concat(F.lit(root.rstrip("/") + "/"), F.col(key_col), F.lit("|")).alias("value"))
       .write.mode(mode).text(path))
