"""Benchmark items that occur inside documents, by size-partitioned MinHash containment.

An item of ``m`` distinct five-word shingles is contained in a document that
holds at least 80% of them.  Such a document misses at most ``m / 5``, so
among the item's ``m / 5 + 1`` smallest shingle hashes at least one occurs in
it.  Items that may miss equally many shingles form a size class, and that
number plus one is the length of their sketches.  Documents of any length are
searched for the hashes of the sketches alone, which loses nothing.  Only the
documents found this way are read again and checked on all shingles.

Words are runs of letters and digits, in lower case; in scripts written
without spaces each letter is a word.  An item of one to four words is a
single shingle of all its words, and documents are then also probed with word
runs of that length; texts without words match nothing.  A document id and an item id give at most one row, with the highest
containment among the texts that carry them; null ids count as one id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailkit.llm.common import documents, stored

WORDS, CONTAINED = 5, 0.8
#: A letter of a script that is written without spaces between words.
UNSPACED = r"([\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}])"


def with_words(df: DataFrame) -> DataFrame:
    """Replace ``text`` by ``words``, the hashes of its words."""
    spaced = F.regexp_replace(F.lower("text"), UNSPACED, " $1 ")
    words = F.filter(F.split(spaced, r"[^\p{L}\p{N}]+"), lambda w: w != "")
    return df.withColumn("words", F.transform(words, lambda w: F.xxhash64(w))).drop("text")


def shingles(length: int) -> Column:
    """Hashes of all runs of ``length`` in ``words``."""
    last = F.size("words") - length
    runs = F.transform(F.sequence(F.lit(0), F.greatest(last, F.lit(0))), lambda i: F.xxhash64(*[F.get("words", i + k) for k in range(length)]))
    return F.when(last >= 0, runs).otherwise(F.array().cast("array<long>"))


def matches(docs: DataFrame, items: DataFrame, threshold: float = CONTAINED) -> DataFrame:
    """``doc`` (``doc_id``, ``text_hash``), ``item_key`` and ``containment`` of each text that holds at least ``threshold`` of an item."""
    item = F.struct("item_id", F.xxhash64("text").alias("text_hash")).alias("item_key")
    sets, whole = with_words(items.where("text is not null").select(item, "text").distinct()), shingles(WORDS)
    for length in range(1, WORDS):
        whole = F.when(F.size("words") == length, shingles(length)).otherwise(whole)
    sets = sets.select("item_key", F.size("words").alias("length"), F.array_sort(F.array_distinct(whole)).alias("item"))
    sets = stored(sets, "benchmark-items")
    short = sorted(r.length for r in sets.where(F.col("length").between(1, WORDS - 1)).select("length").distinct().collect())
    missing = F.floor(F.size("item") * F.lit(1 - threshold) + 1e-9).alias("size_class")
    members = sets.select("item_key", F.size("item").alias("n"), missing, F.posexplode("item").alias("at", "shingle"))
    members = stored(members.select("item_key", "n", "shingle", (F.col("at") <= F.col("size_class")).alias("sketched")), "benchmark-shingles")
    sketches = members.where("sketched")

    doc = F.struct("doc_id", F.xxhash64("text").alias("text_hash"))
    texts = docs.where("text is not null").select(doc.alias("doc"), "text")

    def holding(texts: DataFrame, wanted: DataFrame) -> DataFrame:
        probes = with_words(texts).select("doc", F.explode(F.concat(*[shingles(n) for n in [WORDS, *short]])).alias("shingle"))
        return probes.join(wanted.select("shingle").distinct(), "shingle").distinct()

    candidates = holding(texts, sketches).join(sketches, "shingle").select("doc", "item_key", "n").distinct()
    candidates = stored(candidates, "benchmark-candidates")
    hits = holding(texts.join(candidates.select("doc").distinct(), "doc", "left_semi"), members)
    checked = candidates.join(members.select("item_key", "shingle"), "item_key").join(hits, ["doc", "shingle"])
    shares = checked.groupBy("doc", "item_key", "n").agg((F.count("*") / F.col("n")).alias("containment"))
    return shares.where(F.col("containment") >= threshold).select("doc", "item_key", "containment")


def contained_items(docs: DataFrame, items: DataFrame, threshold: float = CONTAINED) -> DataFrame:
    """Pairs of ``docs(doc_id, text)`` and ``items(item_id, text)`` with their containment, where at least ``threshold``."""
    found = matches(docs, items, threshold).select("doc.doc_id", "item_key.item_id", "containment")
    return found.groupBy("doc_id", "item_id").agg(F.max("containment").alias("containment"))


def without_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Rows of ``docs(doc_id, text, ...)`` whose own text contains no item, whatever rows share their id."""
    leaks = stored(matches(docs, items).select("doc.*").distinct(), "contaminated")
    return docs.join(leaks, docs.doc_id.eqNullSafe(leaks.doc_id) & (F.xxhash64(docs.text) == leaks.text_hash), "left_anti")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """:func:`contained_items` of every document and benchmark item."""
    return contained_items(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))
