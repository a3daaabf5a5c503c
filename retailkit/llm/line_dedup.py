"""Removal of lines that many documents share, such as navigation, licences and footers.

Lines are exploded with their positions.  A line's key is the line without
white space at its ends and with A-Z in lower case.  Keys of some length that
enough documents hold lose all their lines but those of the document with the
largest id, and each text is put together again from the positions that stay.

Keys are told apart by two 64-bit hashes, so only hashes and positions are
shuffled to count them.  Documents are first counted per key and id, so a line
that a third of all documents share is counted by many tasks.

A null or empty text is one empty line.  Rows with the same id count as one
document, and null ids as one more, smaller than all others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailkit.llm.common import documents, stored

#: Code points that a key needs to be dropped, and documents that must hold it.
LENGTH, DOCUMENTS = 40, 5
SPACES = " \t\n\x0b\x0c\r"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: The same result for tables that fit one machine, as DuckDB SQL.
KEPT_LINES_SQL = """
WITH lines AS (
    SELECT doc_id, unnest(string_split(coalesce(text, ''), chr(10))) AS line,
           generate_subscripts(string_split(coalesce(text, ''), chr(10)), 1) AS place
    FROM documents
), keyed AS (
    SELECT *, translate(trim(line, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines
), repeated AS (
    SELECT key, max(doc_id) AS keeper FROM keyed
    WHERE length(key) >= 40 GROUP BY key HAVING count(DISTINCT doc_id) >= 5
), marked AS (
    SELECT doc_id, place, line, keeper IS NOT NULL AND doc_id <> keeper AS dropped
    FROM keyed LEFT JOIN repeated USING (key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '')) AS kept_sha256
FROM marked GROUP BY doc_id
"""


def line_key(line: Column) -> Column:
    return F.translate(F.trim(line, F.lit(SPACES)), CAPITALS, SMALL)


def text_lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def at_positions(lines: Column, gone: Column) -> Column:
    """``lines`` without those at the positions ``gone``, joined again, in time linear in their number."""

    def rest(held: Column) -> Column:
        stay = F.array_except(F.sequence(F.lit(0), F.size(held) - 1), gone)
        return F.transform(stay, lambda i: F.get(held, i))

    # The one-element array has the text split once, not once per position.
    return F.array_join(F.get(F.transform(F.array(lines), rest), F.lit(0)), "\n")


def without_repeated_lines(docs: DataFrame, length: int = LENGTH, least: int = DOCUMENTS) -> DataFrame:
    """``doc_id, text, n_lines, n_dropped`` of ``docs(doc_id, text)``, the text without its dropped lines."""
    doc = F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("doc")
    docs = docs.select("doc_id", "text", doc)
    lines = docs.select("doc", F.posexplode(text_lines(F.col("text"))).alias("at", "line"))
    keys = lines.where(F.char_length("line") >= length).select("doc", "at", line_key(F.col("line")).alias("key"))
    hashes = F.struct(F.xxhash64("key").alias("a"), F.xxhash64(F.lit(1), "key").alias("b")).alias("key")
    keys = stored(keys.where(F.char_length("key") >= length).select("doc", "at", hashes), "line-keys")

    holders = F.count_distinct("doc.doc_id") + F.max(F.col("doc.doc_id").isNull().cast("int"))
    held = keys.groupBy("key").agg(holders.alias("n"), F.max("doc.doc_id").alias("keeper"))
    repeated = stored(held.where(F.col("n") >= least).select("key", "keeper"), "repeated-lines")

    gone = keys.join(repeated, "key").where(~F.col("doc.doc_id").eqNullSafe(F.col("keeper")))
    gone = gone.groupBy("doc").agg(F.collect_set("at").alias("gone"))
    kept = F.when(F.col("gone").isNull(), F.coalesce("text", F.lit(""))).otherwise(at_positions(text_lines(F.col("text")), F.col("gone")))
    return docs.join(gone, "doc", "left").select(
        "doc_id",
        kept.alias("text"),
        F.size(text_lines(F.col("text"))).cast("long").alias("n_lines"),
        F.coalesce(F.size("gone"), F.lit(0)).cast("long").alias("n_dropped"),
    )


def document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines found and dropped in every document, with a digest of the text that stays."""
    kept = without_repeated_lines(documents(spark, folder))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
