"""Hashed maximum-entropy language model with a class-factored softmax.

A word's class is a number of base-16 digits, taken from a hash of the word.
Its probability is that of its class given the words before it, times that of
the word within the class given the same words.  The first is a softmax over
each digit.  The second is a softmax over the words of the class, computed as
the choices on the way through a Huffman tree of them, so that it costs no more
for a large class.  Digits and choices alike have hashed features for the
previous word, the previous two together, and the word before the previous one
alone, and start from the counts.  Contexts begin anew with each text.

The model grows with the corpus.  Digits are added as the vocabulary grows, so
a class keeps to some ten thousand words.  The trees have a leaf for about
every word, up to two million in all.  Words whose hashes share a leaf divide it
by their smoothed counts.  Contexts are dealt over shards of
about a million tokens by their previous word, and every shard has feature weights
of its own, trained by gradient steps and used in the task that holds it.  A
previous word too frequent for one shard gets several.

A null or empty text consists of the end token.  Without training texts the
counts are zero and every softmax is even.
"""

from __future__ import annotations

import math
import pickle
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import filterfalse, repeat

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailkit.llm.common import documents, fold, stored

#: Gradient steps that a small shard takes; larger ones take more.
STEPS = 32
#: Values of a class digit, feature cells of a digit's softmax in one shard, tokens per gradient step at most, and step size.
DIGIT, CELLS, BATCH, RATE = 16, 1 << 14, 1 << 15, 0.15
#: Bits that number the feature cells of the choices within classes in one shard, and their step size.
CHOICE_BITS, CHOICE_RATE = 20, 0.15
#: Leaves of all classes at most; tasks hold some 20 bytes for each.
LEAVES = 1 << 21
#: Tokens per shard, words per class at which a digit is added, and tasks that shards are dealt over at most.
SHARD, CROWDED, TASKS = 1 << 20, 1 << 16, 10_000
#: Tokens and texts that are dealt together.
DEALT, TEXTS = 1 << 20, 1 << 16
#: Scoring tasks hold the counts of words that make up at least one in so many tokens, so there are at most as many.
FREQUENT = 500_000
#: Sums the columns of a digit's softmax as a product, which is faster than a sum over short rows.
EACH = np.ones(DIGIT, np.float32)
#: Odd factors that mix the bits of feature keys.
MIX = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F], np.uint32)
END = "\n"
END_HASH = zlib.crc32(END.encode())
#: A token's leaf, those of the two words before it (shortened), and its text.
TOKEN = np.dtype([("word", "<u4"), ("one", "<u4"), ("two", "<u2"), ("text", "<u2")])


def tokens(text: str | None) -> list[bytes]:
    """Lower-cased (A-Z) words and the end token, in UTF-8."""
    return [*(text or "").encode().lower().split(), END.encode()]


def cell(key: np.ndarray) -> np.ndarray:
    """Feature cell of an integer key."""
    return (key.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(50)


def squeezed(some: np.ndarray) -> bytes:
    """Packed tokens, compressed: first the first bytes of all tokens, then the second, and so on."""
    return zstandard.compress(some.view("u1").reshape(len(some), -1).T.tobytes(), 1)


def unsqueezed(block: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(block), "u1").reshape(TOKEN.itemsize, -1)
    return np.ascontiguousarray(planes.T).view(TOKEN).ravel()


def huffman(mass: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Way up from each node, twice the parent plus the side, and log odds of side 1 at each; leaves are the first nodes.

    Nodes no heavier than the lightest two together are joined at once.
    """
    count, new = len(mass), len(mass)
    up, odds = np.full(2 * count - 1, -1, np.int64), np.zeros(2 * count - 1)
    nodes = np.argsort(mass, kind="stable")
    mass = mass[nodes]
    while len(nodes) > 1:
        joined = max(np.searchsorted(mass, mass[0] + mass[1], "right") // 2, 1)
        pairs, made = mass[: 2 * joined].reshape(-1, 2), np.arange(new, new + joined)
        up[nodes[: 2 * joined]] = (2 * made[:, None] + [0, 1]).ravel()
        odds[made] = np.log(pairs[:, 1] / pairs[:, 0])
        mass, nodes = np.concatenate([mass[2 * joined :], pairs.sum(axis=1)]), np.concatenate([nodes[2 * joined :], made])
        order = np.argsort(mass, kind="stable")
        mass, nodes, new = mass[order], nodes[order], new + joined
    return up, odds


@dataclass
class Vocabulary:
    """Leaves of all classes.

    The class of a leaf is its number's remainder by ``classes``.  In a class
    numbers rise as ``mass`` falls: the training tokens of a leaf, and half a
    token for each of its words and for an unseen one.  ``number`` leads from a
    word's hash to its leaf.  ``up`` and ``odds`` are the classes' trees as in
    :func:`huffman`, with the leaves of all classes as the first nodes, and
    ``depth`` counts the choices between a leaf and its root.
    """

    levels: int
    number: np.ndarray
    mass: np.ndarray
    up: np.ndarray
    odds: np.ndarray
    depth: np.ndarray


def vocabulary(counts: DataFrame, distinct: int) -> Vocabulary:
    """Leaves and trees for the words of ``counts(word, c)``."""
    levels, size = 1, 1
    while distinct > CROWDED * DIGIT**levels:
        levels += 1
    classes = DIGIT**levels
    while size * classes < min(distinct, LEAVES):
        size *= 2

    def packed(leaves: pd.DataFrame) -> pd.DataFrame:
        mass = np.full(size, 0.5, "<f4")
        mass[leaves["leaf"] // classes] = leaves["mass"]
        return pd.DataFrame({"k": leaves["leaf"][:1] % classes, "mass": [mass.tobytes()]})

    leaf = (F.crc32(F.col("word").cast("binary")) % (size * classes)).alias("leaf")
    leaves = counts.groupBy(leaf).agg((F.sum("c") + 0.5 * (F.count("*") + 1)).alias("mass"))
    found = {r.k: r.mass for r in leaves.groupBy(F.col("leaf") % classes).applyInPandas(packed, "k long, mass binary").collect()}

    number, mass = np.empty((size, classes), np.int32), np.full((size, classes), 0.5, np.float32)
    up, odds = np.empty((2 * size - 1, classes), np.int32), np.empty((2 * size - 1, classes), np.float32)
    for k in range(classes):
        if k in found:
            mass[:, k] = np.frombuffer(found[k], "<f4")
        order = np.argsort(-mass[:, k], kind="stable")
        number[order, k] = np.arange(size) * classes + k
        mass[:, k] = mass[order, k]
        way, odds[:, k] = huffman(mass[:, k].astype(float))
        # Node j of class k is node j * classes + k of all.
        up[:, k] = np.where(way < 0, -1, 2 * ((way >> 1) * classes + k) + (way & 1))
    up, depth = up.ravel(), np.zeros(mass.size, np.uint8)
    on, way = np.arange(mass.size), up[: mass.size]
    while (way >= 0).any():
        on, way = on[way >= 0], way[way >= 0]
        depth[on] += 1
        way = up[way >> 1]
    return Vocabulary(levels, number.ravel(), mass.ravel(), up, odds.ravel(), depth)


def deal(texts: DataFrame, number: np.ndarray, parts: np.ndarray) -> DataFrame:
    """Tokens of ``texts(row, text, held_out)`` with their contexts, packed by shard.

    ``number`` leads from hashes to leaves.  ``parts[k]`` is the number of
    shards for previous words whose leaf leaves the remainder ``k``.  Texts are numbered from ``first``, the ``row`` of the
    first one packed together.
    """
    shared = texts.sparkSession.sparkContext.broadcast((number, parts, np.concatenate([[0], np.cumsum(parts)[:-1]])))

    def packed(first: int, words: list[bytes], lengths: list[int], held: list[bool]) -> pd.DataFrame:
        number, parts, offsets = shared.value
        word = number[np.fromiter(map(zlib.crc32, words), np.uint32, len(words)) % len(number)]
        end = number[END_HASH % len(number)]
        starts = np.concatenate([[0], np.cumsum(lengths)[:-1]])
        one = np.roll(word, 1)
        one[starts] = end
        two = np.roll(one, 1)
        two[starts] = end
        out = np.empty(len(word), TOKEN)
        out["word"], out["one"], out["two"] = word, one // len(parts), two & 0xFFFF
        out["text"] = np.repeat(np.arange(len(lengths)), lengths)
        group = one % len(parts)
        shard = offsets[group] + (np.arange(len(word)) >> 10) % parts[group]
        key = shard * 2 + np.repeat(held, lengths)
        order = np.argsort(key.astype(np.min_scalar_type(key.max())), kind="stable")
        out, key = out.take(order), key[order]
        cuts = np.flatnonzero(np.diff(key)) + 1
        keys = key[np.concatenate([[0], cuts])]
        blocks = [squeezed(b) for b in np.split(out, cuts)]
        return pd.DataFrame({"shard": keys // 2, "held_out": keys % 2 == 1, "first": first, "tokens": blocks})

    def dealt(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first, words, lengths, held = 0, [], [], []
        for batch in batches:
            for row, text, out in zip(batch["row"], batch["text"], batch["held_out"]):
                if lengths and (len(words) >= DEALT or len(lengths) == TEXTS or row != first + len(lengths)):
                    yield packed(first, words, lengths, held)
                    words, lengths, held = [], [], []
                if not lengths:
                    first = row
                found = tokens(text)
                words += found
                lengths.append(len(found))
                held.append(out)
        if lengths:
            yield packed(first, words, lengths, held)

    return texts.select("row", "text", "held_out").mapInPandas(dealt, "shard long, held_out boolean, first long, tokens binary")


class DigitSoftmax:
    """Softmax over one digit of the class, given the earlier digits and the context."""

    def __init__(self, level: int, mass: np.ndarray):
        """The shares of ``mass``, that of every class, are where the weights start."""
        self.level = level
        known = mass.reshape(-1, DIGIT ** (level + 1)).sum(axis=0).reshape(DIGIT, -1).T
        self.base = np.log(known / known.sum(axis=1, keepdims=True)).astype(np.float32)
        self.weights = np.zeros((CELLS, DIGIT), np.float32)
        self.size = np.full((CELLS, DIGIT), 1e-2, np.float32)

    def odds(self, some: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Natural log odds of every digit, the true digits, and the feature cells."""
        word, one, two = (some[name].astype(np.uint64) for name in ("word", "one", "two"))
        earlier, digit = word % np.uint64(DIGIT**self.level), (word >> np.uint64(4 * self.level)) % np.uint64(DIGIT)
        pair = (one << np.uint64(16)) | two
        salt = earlier << np.uint64(32)
        cells = np.stack([cell((salt | one) * 3 + 1), cell((salt | pair) * 3 + 2), cell((salt | two) * 3 + 3)]).astype(np.int64)
        z = self.base.take(earlier.astype(np.int64), axis=0)
        for features in cells:
            z += self.weights.take(features, axis=0)
        return z, digit.astype(np.int64), cells

    def logs(self, some: np.ndarray) -> np.ndarray:
        """Natural log probability of the true digits."""
        z, digit, _ = self.odds(some)
        true = z[np.arange(len(z)), digit]
        return true - np.log(np.exp(z, out=z) @ EACH)

    def step(self, some: np.ndarray) -> None:
        """One gradient step on a batch of tokens."""
        slope, digit, cells = self.odds(some)
        np.exp(slope, out=slope)
        slope /= (slope @ EACH)[:, None]
        slope[np.arange(len(some)), digit] -= 1
        flat, total = cells.ravel(), np.empty_like(self.weights)
        for k, values in enumerate(slope.T.astype(np.float64)):
            total[:, k] = np.bincount(flat, np.tile(values, len(cells)), CELLS)
        self.size += total * total
        self.weights -= RATE * total / np.sqrt(self.size)


class WordSoftmax:
    """Softmax over the words of a class, given the context, as choices on the way from a word's leaf to the root."""

    def __init__(self, words: Vocabulary):
        self.words = words
        self.weights = np.zeros(1 << CHOICE_BITS, np.float32)
        self.size = np.full(1 << CHOICE_BITS, 1e-2, np.float32)

    def choices(self, some: np.ndarray) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray, np.ndarray]]]:
        """Tokens by falling depth of their leaves, and for the first so many of them at each distance from the leaves: feature cells, log odds of side 1, and the side taken."""
        depth = self.words.depth[some["word"]]
        token = np.argsort(depth, kind="stable")[::-1]
        one, two = (some[name][token].astype(np.uint32) for name in ("one", "two"))
        contexts = np.stack([one * MIX[0], (one * MIX[1] ^ two) * MIX[2], ~two * MIX[3]])
        up, out = self.words.up[some["word"][token]], []
        for n in len(some) - np.cumsum(np.bincount(depth))[:-1]:
            node, side = up[:n] >> 1, up[:n] & 1
            cells = (contexts[:, :n] ^ node.astype(np.uint32) * MIX[1]) * MIX[0] >> np.uint32(32 - CHOICE_BITS)
            cells = cells.astype(np.intp)
            out.append((cells, self.words.odds.take(node) + self.weights.take(cells).sum(axis=0), side))
            up = self.words.up.take(node)
        return token, out

    def logs(self, some: np.ndarray) -> np.ndarray:
        """Natural log probability of the tokens' leaves within their classes."""
        token, choices = self.choices(some)
        logs = np.zeros(len(some), np.float32)
        for _, z, side in choices:
            logs[: len(z)] -= np.log(1 + np.exp(z * (1 - 2 * side).astype(np.float32)))
        out = np.empty_like(logs)
        out[token] = logs
        return out

    def step(self, some: np.ndarray) -> None:
        """One gradient step on a batch of tokens."""
        _, choices = self.choices(some)
        if choices:
            slopes = [np.tile(1 / (1 + np.exp(-z)) - side, 3) for _, z, side in choices]
            total = np.bincount(np.concatenate([cells.ravel() for cells, _, _ in choices]), np.concatenate(slopes), len(self.weights))
            total = total.astype(np.float32)
            self.size += total * total
            total /= np.sqrt(self.size)
            total *= CHOICE_RATE
            self.weights -= total


def batches_of(some: np.ndarray, size: int = BATCH) -> Iterator[slice]:
    return (slice(i, i + size) for i in range(0, len(some), size))


def leaf_scores(dealt: DataFrame, words: Vocabulary, shards: int) -> DataFrame:
    """``row`` and ``context``: log10 probability of a text's leaves, less the log10 mass of each."""
    shared = dealt.sparkSession.sparkContext.broadcast(zstandard.compress(pickle.dumps(replace(words, number=None)), 1))

    def scored(blocks: pd.DataFrame) -> pd.DataFrame:
        words = pickle.loads(zstandard.decompress(shared.value))
        classes = words.mass.reshape(-1, DIGIT**words.levels).sum(axis=0, dtype=float)
        blocks = blocks.sort_values(["held_out", "first"], ignore_index=True)
        dealt = [unsqueezed(block) for block in blocks["tokens"]]
        sizes, every = np.array([len(some) for some in dealt]), np.concatenate(dealt)
        train = every[: sizes[~blocks["held_out"].to_numpy(bool)].sum()]
        logs = -np.log10(words.mass[every["word"]], dtype=float)
        for model in (*(DigitSoftmax(level, classes) for level in range(words.levels)), WordSoftmax(words)):
            for part in batches_of(train, min(BATCH, len(train) // STEPS + 1)):
                model.step(train[part])
            for part in batches_of(every):
                logs[part] += model.logs(every[part]) / np.log(10)
        out, ends = [], np.cumsum(sizes)
        for first, start, end in zip(blocks["first"], ends - sizes, ends):
            text = every["text"][start:end]
            cuts = np.concatenate([[0], np.flatnonzero(np.diff(text)) + 1])
            out.append((first, text[cuts].tobytes(), np.add.reduceat(logs[start:end], cuts).astype("<f4").tobytes()))
        return pd.DataFrame(out, columns=["first", "texts", "logs"])

    def added(parts: pd.DataFrame) -> pd.DataFrame:
        texts = np.frombuffer(b"".join(parts["texts"]), "<u2")
        sums = np.bincount(texts, np.frombuffer(b"".join(parts["logs"]), "<f4"))
        return pd.DataFrame({"row": parts["first"].iloc[0] + np.arange(len(sums)), "context": sums})

    parts = dealt.repartition(min(shards, TASKS), "shard").groupBy("shard").applyInPandas(scored, "first long, texts binary, logs binary")
    return parts.groupBy("first").applyInPandas(added, "row long, context double")


def word_measures(docs: DataFrame, counts: DataFrame, total: int) -> DataFrame:
    """Per ``row``: ``n_tokens``, ``n_known`` and ``logs``, the sum of log10(count + 0.5) over its tokens."""
    often = counts.where(F.col("c") * FREQUENT >= total).collect()
    frequent = docs.sparkSession.sparkContext.broadcast({r.word.encode(): math.log10(r.c + 0.5) for r in often})

    @F.pandas_udf("n_tokens long, known long, logs double, rare array<string>")
    def measured(texts: pd.Series) -> pd.DataFrame:
        held, out = frequent.value, []
        for text in texts:
            words = tokens(text)
            rare = [w.decode() for w in filterfalse(held.__contains__, words)]
            out.append((len(words), len(words) - len(rare), sum(map(held.get, words, repeat(0.0))), rare))
        return pd.DataFrame(out, columns=["n_tokens", "known", "logs", "rare"])

    rows = stored(docs.select("doc_id", "held_out", "row", measured("text").alias("m")).select("doc_id", "held_out", "row", "m.*"), "document-words", "zstd")
    rare = rows.select("row", F.explode("rare").alias("word")).join(counts, "word", "left")
    c = F.coalesce("c", F.lit(0))
    rare = rare.groupBy("row").agg(F.count_if(c > 0).alias("more"), F.sum(F.log10(c + 0.5)).alias("rest"))
    return rows.join(rare, "row", "left").select(
        "doc_id", "held_out", "row", "n_tokens", (F.col("known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        (F.col("logs") + F.coalesce("rest", F.lit(0.0))).alias("logs"),
    )


def text_scores(docs: DataFrame) -> DataFrame:
    """Unigram and model log10 probability of ``docs(doc_id, text, held_out)``, learnt from the rows not held out."""
    docs = stored(docs.select("doc_id", "text", "held_out", F.monotonically_increasing_id().alias("row")), "numbered-texts", "zstd")
    train = docs.where(~F.col("held_out"))
    words = train.select(F.explode(F.split(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+")).alias("word")).where("word <> ''")
    # Plain lower case is fast, but right only for words without other letters than A-Z.
    other = F.translate("word", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = words.select(F.when(F.octet_length("word") == F.char_length("word"), F.lower("word")).otherwise(other).alias("word"))
    ends = train.agg(F.lit(END).alias("word"), F.count("*").alias("c")).where("c > 0")
    counts = stored(words.groupBy("word").agg(F.count("*").alias("c")).union(ends), "word-counts")

    size = counts.agg(F.coalesce(F.sum("c"), F.lit(0)).alias("total"), F.count("*").alias("distinct")).first()
    words = vocabulary(counts, size.distinct)
    groups = size.total // SHARD + 1
    parts = np.bincount(np.arange(len(words.mass)) % groups, words.mass, groups).astype(np.int64) // (2 * SHARD) + 1

    context = leaf_scores(deal(docs, words.number, parts), words, int(parts.sum()))
    below = float(np.log10(size.total + 0.5 * (size.distinct + 1)))
    return word_measures(docs, counts, size.total).join(context, "row").select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(size.total).cast("long").alias("train_tokens"),
        (F.col("logs") - F.col("n_tokens") * below).alias("base_score"), (F.col("logs") + F.col("context")).alias("score"),
    )


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """:func:`text_scores` of every document, with one fold in five held out."""
    return text_scores(documents(spark, folder).select("doc_id", "text", (fold(F.col("doc_id"), 5) == 1).alias("held_out")))
