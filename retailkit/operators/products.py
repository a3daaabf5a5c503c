"""Products: which are bought together, and one clean description for each."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import contains_marker, exact_money
from ..session import materialize

#: White space inside product texts: spaces, tabs, line breaks and no-break spaces.
BLANKS = r"[ \t\n\x0B\f\r\x{85}\x{A0}\x{2028}\x{2029}]+"
#: Stock codes of goods; postage, fees and manual lines have other codes.
GOODS = r"^[0-9]{5}"


def sold_lines(lines: DataFrame) -> DataFrame:
    """Lines with a positive quantity that are no cancellation; customer and description may be missing."""
    return lines.where(~contains_marker("invoice", "C") & (F.col("quantity") > 0))


def baskets(lines: DataFrame) -> DataFrame:
    """``invoice, codes``: the distinct goods of each invoice."""
    goods = sold_lines(lines).where(F.col("stock_code").rlike(GOODS) & F.col("invoice").isNotNull())
    return goods.groupBy("invoice").agg(F.collect_set("stock_code").alias("codes"))


def product_affinity(lines: DataFrame, min_support: float = 0.01) -> DataFrame:
    """Pairs of products in at least ``min_support`` of all baskets, and in more of them than chance would have it.

    A pair is no more frequent than its rarer product, so products below the
    support are dropped before any pair is formed.  What is left has at most
    the average basket's size divided by ``min_support`` products, whatever
    the number of lines; that bounds the pairs a basket can give.
    """
    held = materialize(baskets(lines))
    n = held.count()
    wide = lambda c: F.col(c).cast("decimal(38,0)")
    enough = lambda c: F.col(c) >= F.lit(n * min_support - 1e-9 * n)
    sold = held.select(F.explode("codes").alias("code")).groupBy("code").agg(F.count("*").alias("sold")).where(enough("sold"))
    sold = materialize(sold)
    usual = F.broadcast(sold.agg(F.collect_set("code").alias("usual")))
    codes = F.array_sort(F.array_intersect("codes", "usual")).alias("codes")
    firsts = held.join(usual).select(codes).where(F.size("codes") > 1).select("codes", F.posexplode("codes").alias("at", "product_a"))
    pairs = firsts.select("product_a", F.explode(F.slice("codes", F.col("at") + 2, F.size("codes"))).alias("product_b"))
    both = pairs.groupBy("product_a", "product_b").agg(F.count("*").alias("baskets_both")).where(enough("baskets_both"))
    a = sold.select(F.col("code").alias("product_a"), F.col("sold").alias("baskets_a"))
    b = sold.select(F.col("code").alias("product_b"), F.col("sold").alias("baskets_b"))
    return (
        both.join(a, "product_a")
        .join(b, "product_b")
        .where(wide("baskets_both") * n > wide("baskets_a") * wide("baskets_b"))
        .select(
            "product_a", "product_b", "baskets_a", "baskets_b", "baskets_both",
            (F.col("baskets_both") / F.lit(n)).alias("support"),
            (F.col("baskets_both") / F.col("baskets_a")).alias("confidence_ab"),
            (F.col("baskets_both") / F.col("baskets_b")).alias("confidence_ba"),
            (F.col("baskets_both") * float(n) / (F.col("baskets_a").cast("double") * F.col("baskets_b"))).alias("lift"),
        )
    )


def clean_text(text: Column) -> Column:
    """Upper case, with one space for each run of white space and none at the ends; accents stay."""
    return F.upper(F.trim(F.regexp_replace(text, BLANKS, " ")))


def product_catalogue(lines: DataFrame) -> DataFrame:
    """One row per clean stock code with its most usual clean description and its sales.

    ``spellings`` counts the descriptions as typed.  Ties between descriptions
    go to the smallest by code point; missing and empty ones do not compete.
    Lines are counted per code and typed description first, so the texts are
    cleaned once per spelling and a code with most of the lines needs no task
    of its own.
    """
    typed = sold_lines(lines).groupBy("stock_code", "description").agg(
        F.count("*").alias("lines"), F.sum("quantity").alias("quantity"), F.sum(exact_money("quantity", "price")).alias("revenue")
    )
    sums = [F.sum(c).alias(c) for c in ("lines", "quantity", "revenue")]
    # Codes that differ in case or spaces may share a spelling, which then counts once.
    typed = typed.groupBy(clean_text(F.col("stock_code")).alias("stock_code"), "description").agg(*sums)
    clean = typed.groupBy("stock_code", clean_text(F.col("description")).alias("clean")).agg(F.count("description").alias("spellings"), *sums)
    best = F.min(F.when(F.col("clean") != "", F.struct(-F.col("lines"), "clean")))
    return clean.groupBy("stock_code").agg(best.alias("best"), F.sum("spellings").alias("spellings"), *sums).select(
        "stock_code", F.col("best.clean").alias("description"), "spellings", "lines", "quantity", F.col("revenue").cast("double").alias("revenue")
    )
