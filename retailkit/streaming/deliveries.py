"""Daily deliveries read as a stream: repeated deliveries dropped, counted rows landed once.

``DeliveryStream`` reads delivered lines as a file stream and lands, in each
micro-batch, the rows that may belong to the first delivery of their batch:
the rows whose ``arrived_at`` equals the earliest arrival of that batch seen
so far, including this micro-batch.  Every micro-batch is plain Spark work
(``foreachBatch``): the earliest arrivals are an aggregate per batch and a
join, so a delivery that holds a third of all rows is still spread over
every task, and nothing about it is buffered in one place.

Landing is exactly once across stops and replays.  A micro-batch writes its
rows to a fresh ``attempt=<id>`` folder and then appends one commit file to
``_commits`` (``epoch, attempt, batch_id, first_arrived_at``); the append is
the commit.  A replayed micro-batch whose epoch is already committed is
skipped, and the rows of an attempt that never committed are never read.

Readers keep, for each batch, only the rows at its earliest committed
arrival.  So a delivery split over several micro-batches lands whole, a
repeated delivery adds nothing, and an earlier delivery that lands after a
later one replaces it.  From those rows the stream keeps two tables:
per-customer activity, and daily revenue of the on-time rows.  A day is
emitted once it has closed (the latest arrival landed is past the end of
that day plus the allowance), and late rows go to their own table.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import any_null, contains_marker, money_sum
from ..operators.joins import join_small
from ..schema import ARRIVING_SCHEMA, LINE_COLUMNS
from ..session import path_exists

LATENESS_DAYS = 3
COMMIT_SCHEMA = "epoch long, attempt string, batch_id long, first_arrived_at timestamp_ntz"
# Landed rows: the delivered columns and the attempt folder they were written to.
LANDED_SCHEMA = T.StructType([*ARRIVING_SCHEMA.fields, T.StructField("attempt", T.StringType())])


def closes_at(invoice_ts: Column, lateness_days: int = LATENESS_DAYS) -> Column:
    """End of the invoice's calendar day plus the lateness allowance."""
    return F.date_add(F.to_date(invoice_ts), 1 + lateness_days).cast("timestamp_ntz")


def counted_rows(first_rows: DataFrame, lateness_days: int = LATENESS_DAYS) -> DataFrame:
    """Complete, non-cancelled rows with ``late`` (arrived after their day closed)."""
    kept = first_rows.where(~any_null(LINE_COLUMNS) & ~contains_marker("invoice", "C"))
    return kept.withColumn("late", F.col("arrived_at") > closes_at(F.col("invoice_ts"), lateness_days))


def customer_activity(counted: DataFrame) -> DataFrame:
    """Per customer: latest invoice time, distinct invoices and spend; late rows count too."""
    return counted.groupBy("customer_id").agg(
        F.max("invoice_ts").alias("last_purchase_ts"),
        F.count_distinct("invoice").alias("frequency"),
        money_sum("quantity", "price").alias("monetary"),
    )


def daily_revenue(counted: DataFrame) -> DataFrame:
    """Per invoice day of the on-time rows: revenue, distinct invoices and lines."""
    on_time = counted.where(~F.col("late"))
    return on_time.groupBy(F.to_date("invoice_ts").alias("day")).agg(
        money_sum("quantity", "price").alias("revenue"),
        F.count_distinct("invoice").alias("invoices"),
        F.count("*").alias("lines"),
    )


class DeliveryStream:
    """A restartable stream of deliveries into a landed table of first-delivery rows.

    Layout under ``root``: ``rows`` (landed rows in ``attempt=<id>``
    folders), ``_commits`` (one file per committed micro-batch),
    ``_checkpoint`` (the stream's source offsets) and ``days`` (daily revenue
    rows appended as each day closes, with ``emitted_at``).
    """

    def __init__(self, spark: SparkSession, root: str, lateness_days: int = LATENESS_DAYS):
        self.spark = spark
        self.root = root
        self.lateness_days = lateness_days
        self.rows_path = os.path.join(root, "rows")
        self.commits_path = os.path.join(root, "_commits")
        self.checkpoint = os.path.join(root, "_checkpoint")
        self.days_path = os.path.join(root, "days")

    def source(self, folder: str, glob: str = "*.parquet", max_files: int | None = None) -> DataFrame:
        reader = (
            self.spark.readStream.schema(ARRIVING_SCHEMA)
            .option("pathGlobFilter", glob)
            .option("recursiveFileLookup", "true")
        )
        if max_files:
            reader = reader.option("maxFilesPerTrigger", max_files)
        return reader.parquet(folder)

    def _commits(self) -> DataFrame:
        if not path_exists(self.spark, self.commits_path):
            return self.spark.createDataFrame([], COMMIT_SCHEMA)
        return self.spark.read.schema(COMMIT_SCHEMA).parquet(self.commits_path)

    def _earliest(self) -> DataFrame:
        """``batch_id, first_arrived_at``: the earliest committed arrival of every batch."""
        return (
            self._commits()
            .where(F.col("batch_id").isNotNull())
            .groupBy("batch_id")
            .agg(F.min("first_arrived_at").alias("first_arrived_at"))
        )

    def land(self, batch: DataFrame, epoch: int) -> None:
        """Land one micro-batch: the rows at the earliest arrival of their batch so far."""
        if self._commits().where(F.col("epoch") == epoch).limit(1).collect():
            return
        now = batch.groupBy("batch_id").agg(F.min("arrived_at").alias("_now"))
        known = self._earliest().withColumnRenamed("first_arrived_at", "_known")
        firsts = join_small(now, known, "batch_id", "left").select(
            F.col("batch_id").alias("_b"), F.least("_now", "_known").alias("_first")
        )
        cond = (F.col("batch_id") == F.col("_b")) & (F.col("arrived_at") == F.col("_first"))
        kept = join_small(batch, firsts, cond, "inner").select(*ARRIVING_SCHEMA.fieldNames())
        attempt = uuid.uuid4().hex
        kept.withColumn("attempt", F.lit(attempt)).write.mode("append").partitionBy("attempt").parquet(self.rows_path)
        # The commit: this epoch's attempt and the earliest arrival of every
        # batch it saw (one marker row when it saw none).
        marker = self.spark.createDataFrame([(None, None)], "_b long, _first timestamp_ntz")
        (
            firsts.unionByName(marker)
            .select(
                F.lit(epoch).cast("long").alias("epoch"),
                F.lit(attempt).alias("attempt"),
                F.col("_b").alias("batch_id"),
                F.col("_first").alias("first_arrived_at"),
            )
            .coalesce(1)
            .write.mode("append")
            .parquet(self.commits_path)
        )

    def run(self, folder: str, glob: str = "*.parquet", max_files: int | None = None, timeout: float = 3600) -> None:
        """Process every delivery file available now, then emit the days that closed."""
        query = (
            self.source(folder, glob, max_files)
            .writeStream.foreachBatch(self.land)
            .option("checkpointLocation", self.checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        try:
            if not query.awaitTermination(timeout):
                raise TimeoutError(f"stream did not finish within {timeout} s")
        finally:
            if query.isActive:
                query.stop()
        self.emit_closed_days()

    def first_rows(self) -> DataFrame:
        """Every committed row of the first delivery of its batch."""
        if not path_exists(self.spark, self.rows_path):
            return self.spark.createDataFrame([], ARRIVING_SCHEMA)
        attempts = self._commits().select("attempt").distinct()
        landed = self.spark.read.schema(LANDED_SCHEMA).parquet(self.rows_path)
        rows = join_small(landed, attempts, "attempt", "left_semi")
        earliest = self._earliest().withColumnRenamed("batch_id", "_b")
        cond = (F.col("batch_id") == F.col("_b")) & (F.col("arrived_at") == F.col("first_arrived_at"))
        return join_small(rows, earliest, cond, "left_semi").select(*ARRIVING_SCHEMA.fieldNames())

    def counted(self) -> DataFrame:
        """Every counted row landed so far, with ``late``."""
        return counted_rows(self.first_rows(), self.lateness_days)

    def late_rows(self) -> DataFrame:
        """The side table of rows that arrived after their day closed."""
        return self.counted().where(F.col("late"))

    def _emitted(self) -> DataFrame:
        schema = "day date, revenue double, invoices long, lines long, emitted_at timestamp_ntz"
        if not path_exists(self.spark, self.days_path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self.days_path)

    def emit_closed_days(self) -> int:
        """Append the days that have closed and were not emitted yet; returns how many."""
        counted = self.counted()
        latest = counted.agg(F.max("arrived_at")).first()[0]
        if latest is None:
            return 0
        closed = daily_revenue(counted).where(closes_at(F.col("day"), self.lateness_days) < F.lit(latest))
        new = closed.join(self._emitted().select("day"), "day", "left_anti")
        rows = new.count()
        if rows:
            now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
            new.withColumn("emitted_at", F.lit(now).cast("timestamp_ntz")).coalesce(1).write.mode("append").parquet(
                self.days_path
            )
        return rows

    def days(self, include_open: bool = True) -> DataFrame:
        """Daily revenue: the emitted days, and with ``include_open`` the days still open at the end of input."""
        emitted = self._emitted().drop("emitted_at")
        if not include_open:
            return emitted
        open_days = daily_revenue(self.counted()).join(emitted.select("day"), "day", "left_anti")
        return emitted.unionByName(open_days)

    def customers(self) -> DataFrame:
        """Per-customer activity over everything landed."""
        return customer_activity(self.counted())
