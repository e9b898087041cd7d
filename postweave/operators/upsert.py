"""A posts table keyed by id: batches are appended, and the best row of each id is picked on reading.

The row kept for an id has the greatest upvotes, then greatest num_comments, then smallest community,
then smallest link (nulls last in each); the remaining fields break ties. It is a maximum under a total
order, so merging the input in any split into batches, or a batch twice, gives the same table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from postweave.schemas import POST, POST_FIELDS
from postweave.sinks.batches import batch_folder, read_batches


def best_order() -> list:
    return [F.col("upvotes").desc_nulls_last(), F.col("num_comments").desc_nulls_last(),
            F.col("community").asc_nulls_last(), F.col("link").asc_nulls_last(),
            F.col("date_iso").asc_nulls_last(), F.col("author").asc_nulls_last(),
            F.col("type").asc_nulls_last(), F.col("title").asc_nulls_last(),
            F.col("content").asc_nulls_last()]


def best_per_id(posts: DataFrame) -> DataFrame:
    """One row per non-null id: the best row under :func:`best_order`.

    The ``rank = 1`` filter is planned with a map-side group limit, so an id repeated many times
    ships one row per input partition to the shuffle.
    """
    window = Window.partitionBy("id").orderBy(*best_order())
    return (posts.where(F.col("id").isNotNull())
            .withColumn("__best", F.row_number().over(window))
            .where(F.col("__best") == 1).drop("__best"))


def merge_posts(posts: DataFrame, path: str) -> None:
    """Merges ``posts`` into the keyed table at ``path`` by appending the best row of each id."""
    best_per_id(posts.select(*POST_FIELDS)).write.parquet(batch_folder(path, f"merge-{uuid.uuid4().hex}", 0))


def read_keyed(spark: SparkSession, path: str) -> DataFrame:
    """The keyed table at ``path``: one row per post id."""
    return best_per_id(read_batches(spark, path, POST))


def compact_posts(spark: SparkSession, path: str, target: str) -> None:
    """Writes the keyed table at ``path`` to the new table ``target`` without its outdated rows."""
    merge_posts(read_batches(spark, path, POST), target)
