"""Exact top-k per group that stays safe when one group holds a large share of all rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# Spark plans a partial (map-side) per-group limit before the shuffle when k is at most this.
_DEFAULT_GROUP_LIMIT_THRESHOLD = 1000


def _group_limit_threshold(df: DataFrame) -> int:
    value = df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold",
                                     str(_DEFAULT_GROUP_LIMIT_THRESHOLD))
    return int(value)


def top_k_per_group(df: DataFrame, group_cols: Sequence[str | Column], order_cols: Sequence[Column],
                    k: int, rank_col: str = "rank", salt_buckets: int = 64) -> DataFrame:
    """Rows ranked 1..k within each group by ``order_cols`` (a total order), with their rank.

    For k within Spark's window-group-limit threshold the plan keeps a partial top-k on the map
    side (``WindowGroupLimit`` before the exchange), so a hot group ships at most k rows per input
    partition. For larger k a salted first pass does the same explicitly: each group is split into
    ``salt_buckets`` sub-groups, the top k of each sub-group survive, and a second window ranks the
    survivors. Either way the result is exact.
    """
    if k <= 0:
        return df.withColumn(rank_col, F.lit(None).cast("long")).limit(0)
    groups = [F.col(c) if isinstance(c, str) else c for c in group_cols]
    window = Window.partitionBy(*groups).orderBy(*order_cols)
    if k > _group_limit_threshold(df):
        salt = F.pmod(F.xxhash64(*df.columns), F.lit(salt_buckets))
        salted = Window.partitionBy(*groups, salt).orderBy(*order_cols)
        df = (df.withColumn("__pre_rank", F.row_number().over(salted))
                .where(F.col("__pre_rank") <= k).drop("__pre_rank"))
    return (df.withColumn(rank_col, F.row_number().over(window).cast("long"))
              .where(F.col(rank_col) <= k))
