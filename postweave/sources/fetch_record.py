"""Downloads that survive a failed run: a table of responses that later runs don't request again.

URLs are requested in waves, each appended to the record as a whole. When a task fails for good, the waves
before it stay, and the next run asks only for URLs without an answer. Timeouts are not recorded, so they are
tried again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postweave.sources.media import RESPONSE, allowed_url, fetch_urls, http_fetcher, stage

WAVE_URLS = 100_000


def recorded_responses(spark: SparkSession, record: str) -> DataFrame:
    """Answers recorded so far, one per URL; the record is created if it doesn't exist."""
    spark.createDataFrame([], RESPONSE).write.mode("append").parquet(record)
    return spark.read.schema(RESPONSE).parquet(record).dropDuplicates(["url"])


def fetch_recorded(urls: DataFrame, record: str, fetcher_factory: Callable[[], Callable] = http_fetcher,
                   wave_urls: int = WAVE_URLS, partitions: int | None = None, rate: float | None = None,
                   lanes: int = 1) -> DataFrame:
    """``(url, status, body)`` of each distinct http(s) URL, requested only if ``record`` has no answer.

    ``record`` is a folder of responses that this function appends to. The other arguments are those of
    :func:`postweave.sources.media.fetch_urls`, which every wave of about ``wave_urls`` URLs goes through.
    """
    spark = urls.sparkSession
    wanted = stage(spark, urls.select("url").where(allowed_url("url")).distinct(), "wanted-urls")
    missing = stage(spark, wanted.join(recorded_responses(spark, record), "url", "left_anti"), "missing-urls")
    waves = -(-missing.count() // wave_urls)
    for wave in range(waves):
        own = missing.where(F.pmod(F.xxhash64("url"), F.lit(waves)) == wave)
        replies = fetch_urls(own, fetcher_factory, partitions, rate, lanes)
        replies.where(F.col("status").isNotNull()).write.mode("append").parquet(record)
    answers = recorded_responses(spark, record).join(wanted, "url", "left_semi")
    silent = wanted.join(answers.select("url"), "url", "left_anti")
    return answers.unionByName(silent, allowMissingColumns=True)
