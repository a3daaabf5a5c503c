"""SimHash near-duplicates, found with BK-trees.

Documents whose 64-bit fingerprints differ in at most three bits are linked,
and linked documents form a component.  The bits are cut into five blocks.
Three differing bits leave at least two blocks equal, so fingerprints are
dealt to shards by each pair of blocks and every link appears in some shard.
Each shard builds a BK-tree, whose children are keyed by their Hamming
distance to the parent, and follows only edges within the radius.  Equal
fingerprints are merged before that, and a shard reports a spanning set of
its links, so large groups of copies stay linear.

A text without words has fingerprint zero and is linked like any other.
A null id never names a component; repeated rows each get their own result.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailkit.llm.common import documents, stored

RADIUS, WORDS, SEED = 3, 3, 42
BLOCKS = ((0, 13), (13, 13), (26, 13), (39, 13), (52, 12))


def simhash(text: str | None, words: int = WORDS) -> int:
    """Unsigned fingerprint of a text's word shingles."""
    parts = (text or "").encode().lower().split()
    if not parts:
        return 0
    n = max(1, len(parts) - words + 1)
    hashes = np.fromiter(
        (xxhash.xxh64_intdigest(b" ".join(parts[i : i + words]), SEED) for i in range(n)), dtype="<u8", count=n
    )
    ones = np.zeros(64, dtype=np.int64)
    for i in range(0, n, 8192):
        ones += np.unpackbits(hashes[i : i + 8192].view(np.uint8), bitorder="little").reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprint(text: Column, words: int = WORDS) -> Column:
    """Fingerprint of ``text`` as a signed 64-bit integer."""

    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([simhash(t, words) for t in texts], dtype=np.uint64).view(np.int64))

    return fingerprints(text)


class BKTree:
    """Integers by Hamming distance: ``add`` returns the values already held within ``radius``."""

    def __init__(self, radius: int):
        self.radius, self.root = radius, None

    def add(self, value: int) -> list[int]:
        if self.root is None:
            self.root = (value, {})
            return []
        near, todo = [], [self.root]
        while todo:
            held, children = todo.pop()
            d = (held ^ value).bit_count()
            if d <= self.radius:
                near.append(held)
            todo += [child for edge, child in children.items() if abs(edge - d) <= self.radius]
        node = self.root
        while (d := (node[0] ^ value).bit_count()) in node[1]:
            node = node[1][d]
        node[1][d] = (value, {})
        return near


def links(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Pairs ``(a, b)`` of distinct fingerprints that join all those within ``radius`` (at most 3) bits."""
    if radius > 3:
        raise ValueError("five blocks find links of at most three bits")

    def block(k: int) -> Column:
        start, width = BLOCKS[k]
        return F.shiftrightunsigned("fp", start).bitwiseAND(F.lit((1 << width) - 1))

    keys = [
        (F.lit(n << 26) + F.shiftleft(block(i), 13) + block(j)).cast("long")
        for n, (i, j) in enumerate(combinations(range(len(BLOCKS)), 2))
    ]
    shards = prints.select("fp", F.explode(F.array(*keys)).alias("shard")).repartition("shard").sortWithinPartitions("shard", "fp")

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shard, tree, parent = None, None, {}

        def find(x: int) -> int:
            while parent[x] != x:
                parent[x] = x = parent[parent[x]]
            return x

        for batch in batches:
            found = []
            values = batch["fp"].to_numpy().view(np.uint64).tolist()
            for key, value in zip(batch["shard"].tolist(), values):
                if key != shard:
                    shard, tree, parent = key, BKTree(radius), {}
                parent[value] = value
                for other in tree.add(value):
                    if (a := find(other)) != (b := find(value)):
                        parent[b] = a
                        found.append((value, other))
            yield pd.DataFrame(np.array(found, dtype=np.uint64).reshape(-1, 2).view(np.int64), columns=["a", "b"])

    return shards.mapInPandas(search, "a long, b long")


def components(edges: DataFrame) -> DataFrame:
    """Smallest reachable ``root`` of every ``node`` in ``edges(a, b)``.

    Alternates two steps until nothing changes: each node's larger
    neighbours, then its smaller ones, are tied to the smallest neighbour.
    Each pass is stored, so lineage stays short.
    """
    big, small = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    edges, seen = stored(edges.select(big, small).where("a <> b").distinct(), "links"), None
    while True:
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == seen:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        seen = state
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b").distinct()
        larger = stored(larger, "links")
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        tied = larger.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = stored(tied.union(least.select("a", F.col("m").alias("b"))).distinct(), "links")


def grouped(prints: DataFrame, radius: int) -> DataFrame:
    """``prints``, one row per ``fp``, with the ``root`` fingerprint of each one's component."""
    roots = components(links(prints, radius))
    return prints.join(roots, prints.fp == roots.node, "left").drop("node").withColumn("root", F.coalesce("root", "fp"))


def near_duplicates(docs: DataFrame, words: int = WORDS, radius: int = RADIUS) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` (smallest id in its component) of ``docs(doc_id, text)``."""
    rows = stored(docs.select("doc_id", fingerprint(F.col("text"), words).alias("fp")), "fingerprints")
    prints = stored(rows.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "fingerprints")
    member = grouped(prints, radius)
    smallest = member.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = member.select("fp", "root").join(smallest, "root").select("fp", "component_id")
    return rows.join(named, "fp").select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id"
    )


def without_near_duplicates(docs: DataFrame, words: int = WORDS, radius: int = RADIUS) -> DataFrame:
    """One row of ``docs(doc_id, text, ...)`` per component: that with the smallest id, or any if none has an id.

    Rows are told apart by id and text, since ids may be null or repeated.
    """
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), fingerprint(F.col("text"), words).alias("fp"))
    rows = stored(rows.groupBy("doc_id", "text_hash", "fp").agg(F.count("*").alias("copies")), "fingerprints")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash", "copies")).alias("first")
    prints = stored(rows.groupBy("fp").agg(first), "fingerprints")
    firsts = stored(grouped(prints, radius).groupBy("root").agg(F.min("first").alias("first")).select("first.*"), "kept")

    def same(a: DataFrame, b: DataFrame, text_hash: Column) -> Column:
        return a.doc_id.eqNullSafe(b.doc_id) & (text_hash == b.text_hash)

    extra = stored(rows.join(firsts, same(rows, firsts, rows.text_hash), "left_anti").select("doc_id", "text_hash"), "duplicates")
    kept = docs.join(extra, same(docs, extra, F.xxhash64(docs.text)), "left_anti")
    repeated = stored(firsts.where("copies > 1").select("doc_id", "text_hash"), "repeated")
    if repeated.isEmpty():
        return kept
    match = same(kept, repeated, F.xxhash64(kept.text))
    once = kept.join(repeated, match, "left_semi").dropDuplicates(["doc_id", "text"])
    return kept.join(repeated, match, "left_anti").union(once)


def document_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """:func:`near_duplicates` of every document."""
    return near_duplicates(documents(spark, folder))
