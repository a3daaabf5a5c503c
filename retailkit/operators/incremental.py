"""Applying daily deliveries to tables exactly once, surviving stops and repeats.

Two incremental jobs share one protocol on plain Parquet folders:

* every apply writes its rows to a fresh ``attempt=<id>`` partition and only
  appends, so an interrupted apply leaves files that nothing reads;
* a small ledger (``_ledger``, one row per applied delivery) is appended
  after the rows are written; that append is the commit.  Readers take, for
  each batch, the committed delivery with the earliest ``arrived_at``.

A batch whose earliest delivery is already committed is skipped; a repeated
delivery adds nothing; an earlier delivery of a batch that arrives after a
later one replaces it.  So the result does not depend on the order or the
grouping in which deliveries are applied, and rerunning after a stop
applies exactly the deliveries that were not committed.

``LineTable`` keeps the merged line table.  ``CustomerTable`` keeps per-customer
purchase summaries: it stores per-(customer, invoice) contributions of each
delivery and upserts the customers a delivery touched into a new version,
so a day's work grows with the delivery, not with the history.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import any_null, contains_marker, exact_money
from ..schema import LINE_COLUMNS, LINE_SCHEMA
from ..session import path_exists
from .deliveries import deliveries
from .joins import join_small

LEDGER_SCHEMA = "batch_id long, arrived_at timestamp_ntz, attempt string, committed_at timestamp_ntz"
# The rows of the initial line table are recorded under this batch id.
BASE_BATCH = -1
# Deliveries in one input that may be applied at once; the chosen
# (batch, arrival) pairs come to the driver, a few per day.
MAX_DELIVERIES = 1_000_000


class _Ledger:
    """Committed deliveries of one table folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.path = os.path.join(root, "_ledger")

    def read(self) -> DataFrame:
        if not path_exists(self.spark, self.path):
            return self.spark.createDataFrame([], LEDGER_SCHEMA)
        return self.spark.read.schema(LEDGER_SCHEMA).parquet(self.path)

    def effective(self) -> DataFrame:
        """Per batch, the committed delivery with the earliest arrival (ties: smallest attempt)."""
        order = Window.partitionBy("batch_id").orderBy(
            F.col("arrived_at").asc_nulls_first(), F.col("attempt").asc()
        )
        return (
            self.read()
            .withColumn("_n", F.row_number().over(order))
            .where(F.col("_n") == 1)
            .drop("_n")
        )

    def applied(self) -> DataFrame:
        """``batch_id, arrived_at``: the earliest committed arrival of every batch."""
        return self.effective().select("batch_id", "arrived_at")

    def has_base(self) -> bool:
        """Whether the initial line table is committed."""
        return bool(self.read().where(F.col("batch_id") == BASE_BATCH).limit(1).collect())

    def commit(self, entries: list[tuple[int, dt.datetime | None]], attempt: str) -> None:
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        rows = [(b, a, attempt, now) for b, a in entries]
        self.spark.createDataFrame(rows, LEDGER_SCHEMA).coalesce(1).write.mode("append").parquet(self.path)


def plan_deliveries(arriving: DataFrame, applied: DataFrame) -> list[tuple[int, dt.datetime]]:
    """``(batch_id, arrived_at)`` of the deliveries of ``arriving`` that should be applied.

    For each batch: its earliest delivery in ``arriving``, unless ``applied``
    (``batch_id, arrived_at`` from the ledger) already holds a delivery of
    that batch that arrived no later.  The comparison with the ledger is a
    join, so the ledger's history never comes to the driver; only the chosen
    deliveries do.
    """
    per = deliveries(arriving).groupBy("batch_id").agg(F.min("arrived_at").alias("arrived_at"))
    done = applied.select(
        F.col("batch_id").alias("_b"), F.col("arrived_at").alias("_done"), F.lit(True).alias("_known")
    )
    todo = per.join(done, F.col("batch_id") == F.col("_b"), "left").where(
        F.col("_known").isNull() | (F.col("_done").isNotNull() & (F.col("arrived_at") < F.col("_done")))
    )
    rows = todo.select("batch_id", "arrived_at").limit(MAX_DELIVERIES + 1).collect()
    if len(rows) > MAX_DELIVERIES:
        raise ValueError(f"more than {MAX_DELIVERIES} batches in one input; apply it in parts")
    return sorted((r["batch_id"], r["arrived_at"]) for r in rows)


def _select_deliveries(arriving: DataFrame, chosen: list[tuple[int, dt.datetime]]) -> DataFrame:
    spark = arriving.sparkSession
    keys = spark.createDataFrame(chosen, "_b long, _a timestamp_ntz")
    cond = (F.col("batch_id") == F.col("_b")) & (F.col("arrived_at") == F.col("_a"))
    return join_small(arriving, keys, cond, "inner").drop("_b", "_a")


def _committed_rows(rows: DataFrame, attempts: DataFrame) -> DataFrame:
    """Rows whose (attempt, batch) is the committed delivery of their batch.

    ``attempts`` has one row per batch (``attempt``, ``_b``), so the join
    never multiplies rows.  The ledger grows by one row per delivered batch,
    so it is broadcast only while its row count is under the limit.
    """
    a = attempts.withColumnRenamed("attempt", "_attempt")
    cond = (F.col("attempt") == F.col("_attempt")) & F.col("batch_id").eqNullSafe(F.col("_b"))
    return join_small(rows, a, cond, "left_semi")


def _new_attempt() -> str:
    return uuid.uuid4().hex


# Stored merged lines: the batch, the eight line columns and the attempt folder.
LINE_TABLE_SCHEMA = T.StructType(
    [T.StructField("batch_id", T.LongType()), *LINE_SCHEMA.fields, T.StructField("attempt", T.StringType())]
)


class LineTable:
    """The merged invoice line table: the initial lines plus the first delivery of each batch."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.rows_path = os.path.join(root, "lines")
        self.ledger = _Ledger(spark, root)

    def load_base(self, lines: DataFrame) -> bool:
        """Write the initial line table once; returns False when it is already committed."""
        if self.ledger.has_base():
            return False
        attempt = _new_attempt()
        rows = lines.select(F.lit(None).cast("long").alias("batch_id"), *LINE_COLUMNS)
        self._write(rows, attempt)
        self.ledger.commit([(BASE_BATCH, None)], attempt)
        return True

    def apply(self, arriving: DataFrame) -> list[tuple[int, dt.datetime]]:
        """Append the deliveries of ``arriving`` not yet applied; returns what was applied."""
        chosen = plan_deliveries(arriving, self.ledger.applied())
        if not chosen:
            return []
        attempt = _new_attempt()
        rows = _select_deliveries(arriving, chosen).select("batch_id", *LINE_COLUMNS)
        self._write(rows, attempt)
        self.ledger.commit(chosen, attempt)
        return chosen

    def _write(self, rows: DataFrame, attempt: str) -> None:
        rows.withColumn("attempt", F.lit(attempt)).write.mode("append").partitionBy("attempt").parquet(
            self.rows_path
        )

    def read(self) -> DataFrame:
        """The committed merged table: ``batch_id`` then the eight line columns."""
        attempts = self.ledger.effective().select(
            "attempt", F.when(F.col("batch_id") == BASE_BATCH, None).otherwise(F.col("batch_id")).alias("_b")
        )
        rows = self.spark.read.schema(LINE_TABLE_SCHEMA).parquet(self.rows_path)
        return _committed_rows(rows, attempts).select("batch_id", *LINE_COLUMNS)


CONTRIB_SCHEMA = (
    "customer_id long, invoice string, first_ts timestamp_ntz, last_ts timestamp_ntz, "
    "spend decimal(38,8), batch_id long"
)
# Stored customer rows: the summary columns and the version folder they were written to.
CUSTOMER_TABLE_SCHEMA = (
    "customer_id long, first_purchase_ts timestamp_ntz, last_purchase_ts timestamp_ntz, frequency long, "
    "monetary double, last_batch_id long, version long"
)
CUSTOMER_COLUMNS = (
    "customer_id",
    "first_purchase_ts",
    "last_purchase_ts",
    "frequency",
    "monetary",
    "last_batch_id",
)


def invoice_contributions(lines: DataFrame) -> DataFrame:
    """Per (customer, invoice): first and last time and exact spend of the counted lines.

    Counted lines have no null in any of the eight columns and no capital
    ``C`` in the invoice.  ``lines`` must carry ``batch_id``.
    """
    kept = lines.where(~any_null(LINE_COLUMNS) & ~contains_marker("invoice", "C"))
    return kept.groupBy("customer_id", "invoice", "batch_id").agg(
        F.min("invoice_ts").alias("first_ts"),
        F.max("invoice_ts").alias("last_ts"),
        F.sum(exact_money("quantity", "price")).cast("decimal(38,8)").alias("spend"),
    )


def summarize_customers(contrib: DataFrame) -> DataFrame:
    """Customer rows from invoice contributions: invoice-level first, so a large customer stays spread."""
    per_invoice = contrib.groupBy("customer_id", "invoice").agg(
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.sum("spend").alias("spend"),
        F.max("batch_id").alias("batch_id"),
    )
    return per_invoice.groupBy("customer_id").agg(
        F.min("first_ts").alias("first_purchase_ts"),
        F.max("last_ts").alias("last_purchase_ts"),
        F.count("*").alias("frequency"),
        F.sum("spend").cast("double").alias("monetary"),
        F.max("batch_id").alias("last_batch_id"),
    )


class CustomerTable:
    """Per-customer purchase summaries kept current by upserting each delivery.

    Layout under ``root``: ``contrib`` (invoice contributions per attempt),
    ``_ledger`` (committed deliveries), ``customers`` (one ``version`` per
    upsert, holding only the customers it changed) and ``_versions`` (the
    committed versions and the attempts each one covers).
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.contrib_path = os.path.join(root, "contrib")
        self.customers_path = os.path.join(root, "customers")
        self.versions_path = os.path.join(root, "_versions")
        self.ledger = _Ledger(spark, root)

    # -- contributions

    def _write_contrib(self, lines: DataFrame, attempt: str) -> None:
        invoice_contributions(lines).withColumn("attempt", F.lit(attempt)).write.mode(
            "append"
        ).partitionBy("attempt").parquet(self.contrib_path)

    def _effective_contrib(self) -> DataFrame:
        attempts = self.ledger.effective().select(
            "attempt", F.when(F.col("batch_id") == BASE_BATCH, None).otherwise(F.col("batch_id")).alias("_b")
        )
        return _committed_rows(self._all_contrib(), attempts)

    def _all_contrib(self) -> DataFrame:
        return self.spark.read.schema(CONTRIB_SCHEMA + ", attempt string").parquet(self.contrib_path)

    # -- versions

    def _versions(self) -> DataFrame:
        schema = "version long, attempt string"
        if not path_exists(self.spark, self.versions_path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self.versions_path)

    def _uncovered_attempts(self) -> list[str]:
        effective = {r["attempt"] for r in self.ledger.effective().select("attempt").collect()}
        covered = {r["attempt"] for r in self._versions().select("attempt").collect()}
        return sorted(effective - covered)

    def _upsert(self) -> int:
        """Rewrite the customers touched by committed but not yet covered attempts."""
        pending = self._uncovered_attempts()
        if not pending:
            return 0
        # Customers of every delivery of the batches involved, so that those of
        # a delivery replaced by an earlier one are recomputed too.
        batches = [
            r["batch_id"]
            for r in self.ledger.read().where(F.col("attempt").isin(pending)).select("batch_id").distinct().collect()
        ]
        in_batches = F.lit(False)
        if BASE_BATCH in batches:
            in_batches = F.col("batch_id").isNull()
        others = [b for b in batches if b != BASE_BATCH]
        if others:
            in_batches = in_batches | F.col("batch_id").isin(others)
        touched = self._all_contrib().where(in_batches).select("customer_id").distinct()
        affected = self._effective_contrib().join(touched, "customer_id", "left_semi")
        versions = [r["version"] for r in self._versions().select(F.max("version").alias("version")).collect()]
        version = (versions[0] if versions and versions[0] is not None else 0) + 1
        # A customer whose every line was replaced gets an empty row, which removes them.
        touched.join(summarize_customers(affected), "customer_id", "left").withColumn("version", F.lit(version).cast("long")).write.mode(
            "append"
        ).partitionBy("version").parquet(self.customers_path)
        rows = [(version, a) for a in pending]
        self.spark.createDataFrame(rows, "version long, attempt string").coalesce(1).write.mode("append").parquet(
            self.versions_path
        )
        return version

    # -- public

    def load_base(self, lines: DataFrame) -> bool:
        """Load the initial line table once; returns False when it is already committed."""
        if not self.ledger.has_base():
            attempt = _new_attempt()
            self._write_contrib(lines.withColumn("batch_id", F.lit(None).cast("long")), attempt)
            self.ledger.commit([(BASE_BATCH, None)], attempt)
            self._upsert()
            return True
        self._upsert()
        return False

    def apply(self, arriving: DataFrame) -> list[tuple[int, dt.datetime]]:
        """Apply the deliveries not yet applied and upsert the customers they touch.

        An upsert interrupted after the ledger commit is finished first, so a
        restart never loses a committed delivery.
        """
        self._upsert()
        chosen = plan_deliveries(arriving, self.ledger.applied())
        if chosen:
            attempt = _new_attempt()
            self._write_contrib(_select_deliveries(arriving, chosen), attempt)
            self.ledger.commit(chosen, attempt)
            self._upsert()
        return chosen

    def read(self) -> DataFrame:
        """The current customer table: for each customer its row in the latest committed version."""
        committed = self._versions().select("version").distinct()
        rows = join_small(self.spark.read.schema(CUSTOMER_TABLE_SCHEMA).parquet(self.customers_path), committed, "version")
        latest = rows.groupBy("customer_id").agg(
            F.max_by(F.struct(*[c for c in CUSTOMER_COLUMNS if c != "customer_id"]), "version").alias("r")
        )
        return latest.where("r.frequency is not null").select("customer_id", *[F.col(f"r.{c}").alias(c) for c in CUSTOMER_COLUMNS[1:]])
