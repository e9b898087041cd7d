"""Landed forum submissions: a layout partitioned by community, and scans that read only what they need."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postweave.schemas import SUBMISSIONS

# Partition folders of the landing layout: the community in lower case.
COMMUNITY_KEY = "community_key"


def land_submissions(submissions: DataFrame, path: str, mode: str = "append") -> None:
    """Adds crawled submissions to ``path``, one partition folder per community.

    Rows are gathered by community before writing, so that a crawl adds few files; large communities are
    split over several tasks.
    """
    keyed = submissions.withColumn(COMMUNITY_KEY, F.lower("community_name_prefixed"))
    keyed.hint("rebalance", COMMUNITY_KEY).write.mode(mode).partitionBy(COMMUNITY_KEY).parquet(path)


def scan_submissions(spark: SparkSession, path: str, communities: Sequence[str] | None = None,
                     fmt: str = "parquet") -> DataFrame:
    """Submissions landed at ``path`` (Parquet or JSON lines), optionally only the given
    communities (``r/<name>`` values, compared ignoring case).

    Of a folder written by :func:`land_submissions`, only the files of these communities are read.
    """
    df = spark.read.schema(SUBMISSIONS).format(fmt).load(path)
    if communities is not None:
        names = sorted({c.lower() for c in communities})
        key = F.col(COMMUNITY_KEY) if COMMUNITY_KEY in df.columns else F.lower("community_name_prefixed")
        df = df.where(key.isin(names))
    return df.select(SUBMISSIONS.names)
