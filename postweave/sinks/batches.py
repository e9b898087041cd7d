"""Outputs that grow by micro-batch and stay right after restarts and with new checkpoints.

A batch's rows go to ``<target>/ingest_query=<query>/ingest_batch=<id>``. Spark keeps the query id in the
checkpoint, so a replayed batch replaces exactly what its failed attempt wrote, and a query with another
checkpoint adds rows of its own.
"""

from __future__ import annotations

import os
import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType
from pyspark.sql.window import Window

QUERY_COL, BATCH_COL = "ingest_query", "ingest_batch"
_BATCH_FIELDS = [StructField(QUERY_COL, StringType()), StructField(BATCH_COL, LongType())]


def start(writer, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Starts a streaming write; without a trigger it ends once the present input is processed."""
    return (writer.option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def query_id(spark: SparkSession) -> str:
    """Id of the streaming query whose micro-batch is being written."""
    return spark.sparkContext.getLocalProperty("sql.streaming.queryId") or "none"


def batch_folder(target: str, query: str, batch_id: int) -> str:
    return os.path.join(target, f"{QUERY_COL}={query}", f"{BATCH_COL}={batch_id}")


def write_batch(df: DataFrame, target: str, batch_id: int) -> None:
    """Writes one micro-batch's rows to a folder or to a catalog table (``database.table``).

    A missing table is created, partitioned by query and batch.
    """
    spark = df.sparkSession
    query = query_id(spark)
    if "/" in target or ":" in target:
        df.write.mode("overwrite").parquet(batch_folder(target, query, batch_id))
        return
    if not spark.catalog.tableExists(target):
        (df.withColumn(QUERY_COL, F.lit(query)).withColumn(BATCH_COL, F.lit(batch_id).cast("long"))
         .write.format("parquet").partitionBy(QUERY_COL, BATCH_COL).saveAsTable(target))
        return
    view = f"ingest_batch_rows_{uuid.uuid4().hex}"
    df.createOrReplaceTempView(view)
    try:
        spark.sql(f"INSERT OVERWRITE TABLE {target} "
                  f"PARTITION ({QUERY_COL} = '{query}', {BATCH_COL} = {int(batch_id)}) "
                  f"SELECT {', '.join(f'`{c}`' for c in df.columns)} FROM {view}")
    finally:
        spark.catalog.dropTempView(view)


def append_batches(rows: DataFrame, target: str, checkpoint: str, trigger: dict | None = None
                   ) -> StreamingQuery:
    """Continuously appends a stream of rows through :func:`write_batch`."""
    writer = rows.writeStream.foreachBatch(lambda batch, batch_id: write_batch(batch, target, batch_id))
    return start(writer, checkpoint, trigger)


def read_batches(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Rows of every batch under ``path``, without the query and batch columns."""
    return (spark.read.schema(StructType([*schema.fields, *_BATCH_FIELDS])).parquet(path)
            .drop(QUERY_COL, BATCH_COL))


class PublishedTable:
    """The current result of a streaming aggregate, published after every micro-batch.

    With ``keys`` a batch holds only the groups it changed, and readers take each group's latest row. Every
    ``full_every`` batches the whole result is written too, so readers need no earlier changes.
    Without, a batch holds the whole result. A query with a new checkpoint counts from the start, so
    readers follow the query that committed last.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType, keys: list[str] | None = None,
                 full_every: int = 50):
        self.spark, self.path, self.schema, self.keys = spark, path.rstrip("/"), schema, keys
        self.full_every, self.full_path = full_every, os.path.join(self.path, "_full")
        self.log_path = os.path.join(self.path, "_commits")
        self.log_schema = StructType([*_BATCH_FIELDS, StructField("committed_at", LongType()),
                                      StructField("full", BooleanType())])

    def commit(self, rows: DataFrame, batch_id: int) -> None:
        """Writes a batch's rows, then makes them visible to readers."""
        query = query_id(rows.sparkSession)
        write_batch(rows, self.path, batch_id)
        self._log(query, batch_id, False)
        if self.keys and (batch_id + 1) % self.full_every == 0:
            self.read(batch_id).write.mode("overwrite").parquet(batch_folder(self.full_path, query, batch_id))
            self._log(query, batch_id, True)

    def _log(self, query: str, batch_id: int, full: bool) -> None:
        line = (query, batch_id, time.time_ns(), full)
        self.spark.createDataFrame([line], self.log_schema).write.mode("append").json(self.log_path)

    def _commits(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(self.log_schema).json(self.log_path)
        except AnalysisException as error:
            if error.getCondition() == "PATH_NOT_FOUND":
                return None
            raise

    def last_commit(self) -> Row | None:
        log = self._commits()
        return None if log is None else log.orderBy(F.desc("committed_at")).first()

    def read(self, batch_id: int | None = None) -> DataFrame:
        """The result as of the last committed batch, or as of ``batch_id`` of the same query."""
        last = self.last_commit()
        if last is None:
            return self.spark.createDataFrame([], self.schema)
        batch_id = last[BATCH_COL] if batch_id is None else batch_id
        if not self.keys:
            return self.spark.read.schema(self.schema).parquet(batch_folder(self.path, last[QUERY_COL], batch_id))
        rows = self.spark.read.schema(StructType([*self.schema.fields, _BATCH_FIELDS[1]]))
        query = f"{QUERY_COL}={last[QUERY_COL]}"
        changes = rows.parquet(os.path.join(self.path, query)).where(F.col(BATCH_COL) <= batch_id)
        # A batch that is written again makes no use of the full result of its first attempt.
        full = (self._commits().where((F.col(QUERY_COL) == last[QUERY_COL]) & F.col("full") & (F.col(BATCH_COL) < batch_id))
                .agg(F.max(BATCH_COL)).first()[0])
        if full is not None:
            whole = rows.parquet(os.path.join(self.full_path, query)).where(F.col(BATCH_COL) == full)
            changes = changes.where(F.col(BATCH_COL) > full).unionByName(whole)
        latest = Window.partitionBy(*self.keys).orderBy(F.desc(BATCH_COL))
        return (changes.withColumn("__age", F.row_number().over(latest))
                .where("__age = 1").drop("__age", BATCH_COL))
