"""Cancelled units taken off the purchases they reverse.

A cancellation takes units back from the latest purchase of the same
customer, product and price first, then from the one before.  That is how a
stack works: a purchase puts its units on top, a cancellation takes units off
the top.  So no matching is needed, only heights.  Each event changes the
height of its stack, which never falls below zero, and a purchase keeps the
units that lie below the lowest height reached after it.

Heights are running sums and minima.  They are taken within one day of a
stack first and then over its days, so a stack with most of the lines is
still spread over many tasks.

Most stacks have no cancellation, and their purchases stay whole.  A bitmap
of the stacks with one keeps the others out of the shuffles.  Cancellations
are few, so they are stored once, and the lines are then read for purchases
only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import contains_marker
from ..schema import LINE_COLUMNS
from ..session import materialize

STACK = ("customer_id", "stock_code", "price")
#: Order of events: at one time purchases come first, and the one taken back first comes last.
TURN = ("invoice_ts", "reversal", "invoice", "quantity", "description", "country")
#: Bits of the bitmap per cancellation, and bits at most (128 MB); fewer bits let more lines through, and lose none.
BITS, MOST_BITS = 16, 1 << 30


def with_reversals(purchases: DataFrame, reversals: DataFrame, named: Column) -> DataFrame:
    """Add ``concerned``: true for all ``named`` purchases of stacks with one of the ``reversals``, and for few others."""
    bits = min(BITS * reversals.count() + 1, MOST_BITS)
    place = F.pmod(F.xxhash64(*STACK), F.lit(bits))
    block, bit = F.bitmap_bucket_number(place), F.bitmap_bit_position(place)
    marks = materialize(reversals.groupBy(block.alias("block")).agg(F.bitmap_construct_agg(bit).alias("marks")))
    byte = F.conv(F.hex(F.substring("marks", (F.floor(bit / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    marked = F.coalesce(F.getbit(byte, (bit % 8).cast("int")) == 1, F.lit(False))
    joined = purchases.join(F.broadcast(marks), block == F.col("block"), "left")
    return joined.select(*purchases.columns, (named & marked).alias("concerned"))


def stack_heights(events: DataFrame) -> DataFrame:
    """Add ``below`` (units under each event), ``lowest`` (least height from it on) and ``missing`` units.

    ``events`` holds the line columns and ``reversal``; the quantities of reversals are negative.

    A height that starts at ``h`` and never falls below zero is at least
    ``max(0, h + m)``, where ``m`` is the lowest plain running sum from there
    on.  So one row per stack and day tells all that its other days need.
    """
    day = [*STACK, "day"]
    first, last, here = Window.unboundedPreceding, -1, Window.currentRow
    turns = Window.partitionBy(*day).orderBy(*TURN)
    within = (
        events.withColumn("day", F.to_date("invoice_ts"))
        # Joining on the day implies this for one of the two uses below; said here, both share one shuffle.
        .where(F.col("day").isNotNull())
        .withColumn("turn", F.row_number().over(turns))
        .withColumn("closing", F.lead("reversal").over(turns).isNull())
        .withColumn("inside", F.sum("quantity").over(turns.rowsBetween(first, here)))
        .withColumn("least_inside", F.min("inside").over(turns.rowsBetween(first, last)))
    )
    earlier = Window.partitionBy(*STACK).orderBy("day").rowsBetween(first, last)
    later = Window.partitionBy(*STACK).orderBy(F.desc("day")).rowsBetween(first, last)
    days = (
        within.where("closing")
        .select(*day, F.col("inside").alias("total"), F.least("inside", "least_inside").alias("least"))
        .withColumn("base", F.coalesce(F.sum("total").over(earlier), F.lit(0)))
        # The plain running sum may fall below zero; its lowest value so far is what the stack was short of.
        .withColumn("start", F.col("base") - F.least(F.lit(0), F.min(F.col("base") + F.col("least")).over(earlier)))
        .withColumn("least_later", F.min(F.greatest(F.lit(0), F.col("start") + F.col("least"))).over(later))
    )
    rest = Window.partitionBy(*day).orderBy(F.desc("turn")).rowsBetween(first, here)
    after = F.col("below") + F.col("quantity")
    return (
        within.withColumn("least_on", F.min("inside").over(rest))
        .join(days.select(*day, "start", "least_later"), day)
        .withColumn("below", F.col("inside") - F.col("quantity") + F.greatest("start", -F.col("least_inside")))
        .withColumn("missing", F.greatest(F.lit(0), -after))
        .withColumn("height", F.greatest(F.lit(0), after))
        .withColumn("lowest", F.least("least_later", F.greatest(F.lit(0), F.col("height") + F.col("least_on") - F.col("inside"))))
    )


def net_purchases(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Purchases with ``cancelled_quantity`` and ``net_quantity``, and cancellations with ``unmatched_quantity``.

    Purchases have a positive quantity and no capital C in the invoice;
    cancellations have both the C and a negative quantity, and act on
    purchases dated at or before them.  Repeated lines are separate
    purchases.  A line without customer, product, price or time is never
    matched: such a purchase stays whole, such a cancellation is unmatched.
    """
    cancelled = contains_marker("invoice", "C")
    named = F.lit(True)
    for column in (*STACK, "invoice_ts"):
        named = named & F.col(column).isNotNull()

    reversals = materialize(lines.where(cancelled & (F.col("quantity") < 0)).select(*LINE_COLUMNS))
    purchases = with_reversals(lines.where(~cancelled & (F.col("quantity") > 0)).select(*LINE_COLUMNS), reversals.where(named), named)
    events = purchases.where("concerned").select(*LINE_COLUMNS, F.lit(False).alias("reversal")).union(
        reversals.where(named).select(*LINE_COLUMNS, F.lit(True))
    )
    kept = F.greatest(F.lit(0), F.col("lowest") - F.col("below"))
    matched = materialize(
        stack_heights(events).select(*LINE_COLUMNS, "reversal", F.when(F.col("reversal"), F.col("missing")).otherwise(kept).alias("left_over"))
    )
    bought = matched.where(~F.col("reversal")).select(*LINE_COLUMNS, "left_over").union(
        purchases.where(~F.col("concerned")).select(*LINE_COLUMNS, "quantity")
    )
    unmatched = matched.where(F.col("reversal") & (F.col("left_over") > 0)).select(*LINE_COLUMNS, "left_over").union(
        reversals.where(~named).select(*LINE_COLUMNS, -F.col("quantity"))
    )
    return (
        bought.select(*LINE_COLUMNS, (F.col("quantity") - F.col("left_over")).alias("cancelled_quantity"), F.col("left_over").alias("net_quantity")),
        unmatched.select(*LINE_COLUMNS, F.col("left_over").alias("unmatched_quantity")),
    )
