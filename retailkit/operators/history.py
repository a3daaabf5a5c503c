"""Customers over time: segment histories and retention by cohort."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import elapsed_days, exact_money
from ..session import materialize
from .grouped import segment_groups


def metrics_over_time(lines: DataFrame, times: Sequence[dt.datetime]) -> DataFrame:
    """``step, customer_id, recency, frequency, monetary`` at each of the sorted ``times``.

    ``step`` is the place of the time in ``times``, from 0; only lines before
    a time count for it.  Lines are read once whatever the number of times:
    they are reduced to what each customer added between two times, and
    running totals then give the state at every time.  An invoice counts from
    the first time after its earliest line.
    """
    step = F.lit(0)
    for time in times:
        step = step + (F.col("invoice_ts") >= F.lit(time).cast("timestamp_ntz")).cast("int")
    invoices = lines.withColumn("step", step).where(F.col("step") < len(times))
    invoices = invoices.groupBy("customer_id", "invoice", "step").agg(
        F.max("invoice_ts").alias("last"), F.sum(exact_money("quantity", "price")).alias("spend")
    )
    first = F.min("step").over(Window.partitionBy("customer_id", "invoice"))
    added = invoices.withColumn("new", (F.col("step") == first).cast("long")).groupBy("customer_id", "step")
    added = added.agg(F.max("last").alias("last"), F.sum("new").alias("new"), F.sum("spend").alias("spend"))
    mine = Window.partitionBy("customer_id").orderBy("step")
    until = F.coalesce(F.lead("step").over(mine), F.lit(len(times))) - 1
    states = added.select(
        "customer_id",
        F.max("last").over(mine).alias("last"),
        F.sum("new").over(mine).alias("frequency"),
        F.sum("spend").over(mine).cast("double").alias("monetary"),
        F.sequence("step", until).alias("steps"),
    )
    as_of = F.get(F.array(*[F.lit(t).cast("timestamp_ntz") for t in times]), F.col("step"))
    return (
        states.where(F.col("monetary") > 0)
        .select(F.explode("steps").alias("step"), "customer_id", "last", "frequency", "monetary")
        .select("step", "customer_id", elapsed_days("last", as_of).alias("recency"), "frequency", "monetary")
    )


def segment_history(lines: DataFrame, rules: DataFrame, times: Sequence[dt.datetime]) -> tuple[DataFrame, DataFrame]:
    """Periods in which each customer stayed in one segment, and the analysis times left out.

    A time is left out if its quintile edges are not all different or it has
    no customers; its neighbours then follow each other.  A period ends at
    the first time at which the customer has another segment or none;
    ``valid_to`` is null if it lasts to the end.
    """
    times = sorted(times)
    spark = lines.sparkSession
    scored, _ = segment_groups(materialize(metrics_over_time(lines, times)), rules, ["step"])
    scored = materialize(scored.select("step", "customer_id", "segment"))
    used = sorted(r.step for r in scored.select("step").distinct().collect())  # one row per time at most
    left_out = [(t,) for i, t in enumerate(times) if i not in used]
    after = dict(zip(used, [times[i].date() for i in used[1:]] + [None]))
    calendar = [(i, n, times[i].date(), after[i]) for n, i in enumerate(used)]
    calendar = F.broadcast(spark.createDataFrame(calendar, "step int, place int, day date, next_day date"))
    turn = F.row_number().over(Window.partitionBy("customer_id", "segment").orderBy("place"))
    runs = scored.join(calendar, "step").withColumn("run", F.col("place") - turn)
    periods = runs.groupBy("customer_id", "segment", "run").agg(
        F.min("day").alias("valid_from"),
        F.max(F.struct("place", "next_day")).getField("next_day").alias("valid_to"),
        F.count("*").cast("int").alias("analysis_times"),
    )
    return periods.drop("run"), spark.createDataFrame(left_out, "as_of timestamp_ntz")


def cohort_retention(lines: DataFrame) -> DataFrame:
    """Active customers and revenue of each cohort in each month since its first purchase.

    ``lines`` are reduced to one row per customer and month first.  Months up
    to the latest one with any line are all present, with zeros where a
    cohort bought nothing.
    """
    month = F.trunc(F.to_date("invoice_ts"), "month")
    active = lines.groupBy("customer_id", month.alias("month")).agg(F.sum(exact_money("quantity", "price")).alias("revenue"))
    cohort = F.min("month").over(Window.partitionBy("customer_id")).alias("cohort_month")
    by_month = active.select("month", "revenue", cohort).groupBy("cohort_month", "month").agg(
        F.count("*").alias("active_customers"), F.sum("revenue").cast("double").alias("revenue")
    )
    by_month = materialize(by_month)  # at most one row per pair of months
    number = lambda later: F.months_between(later, "cohort_month").cast("int")
    sizes = by_month.where(F.col("month") == F.col("cohort_month")).select("cohort_month", F.col("active_customers").alias("cohort_size"))
    months = F.explode(F.sequence(F.lit(0), number("latest"))).alias("month_number")
    grid = sizes.join(by_month.agg(F.max("month").alias("latest"))).select("cohort_month", "cohort_size", months)
    found = by_month.select("cohort_month", number("month").alias("month_number"), "active_customers", "revenue")
    shown = F.coalesce("active_customers", F.lit(0))
    return grid.join(found, ["cohort_month", "month_number"], "left").select(
        "cohort_month", "month_number", "cohort_size", shown.alias("active_customers"),
        (shown / F.col("cohort_size")).alias("retention"), F.coalesce("revenue", F.lit(0.0)).alias("revenue"),
    )
