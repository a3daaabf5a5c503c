"""Spelling variants: rare words that are one edit away from a much more frequent word.

A word becomes a point: its length and how often it has each letter.  One
replaced letter moves one count up and another down by one; one inserted
letter moves the length and one count up.  So words one edit apart lie within
L1 distance two, a k-d tree pruned by its boxes finds all of them, and the
order of the letters is then checked.  Each word is looked up among those of
its own length and those one letter longer.

A first tree, fitted on a bounded sample of words, deals all words to cells.
Each word is filed in one cell and looked up in every cell within reach.  A
cell's words arrive before the words looked up in it, which pass through in
batches, so a task holds one cell whatever the number of look-ups.  A cell
with too many words, such as those made of the same letters, is dealt to
several.

Null texts have no words; null ids of documents do not matter here.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailkit.llm.common import stored

#: Words the first tree is fitted on at most, words per cell, and per leaf of the tree inside a cell.
SAMPLE, CELL, LEAF = 50_000, 16_000, 96
#: Letters are counted in so many groups, by code point: groups never lengthen a distance.
GROUPS = 32
#: Counts above this are cut to it, which shortens distances only; squares of points then stay exact in float32.
MOST = 500
FIRST = np.eye(1, GROUPS + 1, dtype=np.int16)  # one more letter, as a move of the length alone
#: How far the counts of a near word may be up and down in all: after a replaced letter, or an inserted one.
NEAR, OWN = ((1, 1), (2, 0)), ((0, 0),)
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def word_runs(docs: DataFrame, shortest: int = 7) -> DataFrame:
    """``doc_id, word`` for each run of at least ``shortest`` Latin letters, with A-Z in lower case."""
    lower = F.translate("text", CAPITALS, SMALL)
    runs = F.regexp_extract_all(lower, F.lit(f"[A-Za-z\\u00C0-\\u00FF]{{{shortest},}}"), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("word"))


def word_counts(runs: DataFrame, shortest: int = 7, least: int = 2) -> DataFrame:
    """``word, n`` of the words with at least ``shortest`` letters that occur at least ``least`` times."""
    counts = runs.where(F.char_length("word") >= shortest).groupBy("word").agg(F.count("*").alias("n"))
    return counts.where(F.col("n") >= least)


def codes(words: list[str]) -> np.ndarray:
    return np.frombuffer("".join(words).encode("utf-32-le"), "<u4")


def points(words: list[str]) -> np.ndarray:
    """Length and letter counts of each word."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    cells = np.repeat(np.arange(len(words)), lengths) * GROUPS + codes(words) % GROUPS
    letters = np.bincount(cells, minlength=len(words) * GROUPS).reshape(-1, GROUPS)
    return np.minimum(np.column_stack([lengths, letters]), MOST).astype(np.int16)


def grow(rows: np.ndarray, leaf: int) -> tuple[object, list[np.ndarray]]:
    """A k-d tree over ``rows`` and the rows of each of its leaves.

    A node is ``(dimension, greatest value on the left, left, right)``; a leaf is its number.
    """
    members: list[np.ndarray] = []

    def node(at: np.ndarray) -> object:
        if len(at) > leaf:
            here = rows[at]
            by = int(here.var(axis=0).argmax())
            values = here[:, by]
            split = int(np.median(values))
            split -= not (values > split).any()
            if (values <= split).any() and (values > split).any():
                return by, split, node(at[values <= split]), node(at[values > split])
        members.append(at)
        return len(members) - 1

    return node(np.arange(len(rows))), members


def reached(tree: object, rows: np.ndarray, moves: tuple[tuple[int, int], ...]) -> Iterator[tuple[int, np.ndarray]]:
    """Each leaf whose box some of ``rows`` reach by one of ``moves``, with the places of those rows.

    A move is how far counts may go up and how far down, each summed over all counts.
    """
    whole = (0, MOST)

    def visit(node: object, at: np.ndarray, up: np.ndarray, down: np.ndarray, box: dict[int, tuple[int, int]]):
        if not len(at):
            return
        if isinstance(node, int):
            yield node, at
            return
        by, split, left, right = node
        low, high = box.get(by, whole)
        x = rows[at, by]
        ups, downs = up - np.maximum(low - x, 0), down - np.maximum(x - high, 0)
        for child, side in ((left, (low, split)), (right, (split + 1, high))):
            more, less = ups + np.maximum(side[0] - x, 0), downs + np.maximum(x - side[1], 0)
            near = np.logical_or.reduce([(more <= u) & (less <= d) for u, d in moves])
            yield from visit(child, at[near], more[near], less[near], {**box, by: side})

    none = np.zeros(len(rows), np.int16)
    yield from visit(tree, np.arange(len(rows)), none, none, {})


def sides(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two matrices of ``rows`` such that the first times the second's transpose holds squared distances."""
    rows = rows.astype(np.float32)
    squares, ones = (rows**2).sum(axis=1, keepdims=True), np.ones((len(rows), 1), np.float32)
    return np.hstack([-2 * rows, squares, ones]), np.hstack([rows, ones, squares])


def one_edit(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """Whether each row of ``short`` becomes that of ``long`` by one replaced or one inserted letter."""
    width = short.shape[1]
    if long.shape[1] == width:
        return (short != long).sum(axis=1) == 1
    ahead = np.minimum.accumulate(short == long[:, :width], axis=1).sum(axis=1)
    behind = np.minimum.accumulate(short[:, ::-1] == long[:, :0:-1], axis=1).sum(axis=1)
    return ahead + behind >= width


class Shelf:
    """The words of one cell, with a k-d tree for each length."""

    def __init__(self, words: pd.DataFrame):
        self.by_length = {}
        for length, group in words.groupby(words["word"].str.len()):
            held = group["word"].tolist()
            rows = points(held)
            tree, members = grow(rows, LEAF)
            there = sides(rows)[1]
            shelves = [(inside, there[inside].T) for inside in members]
            self.by_length[length] = (np.array(held, object), group["n"].to_numpy(), codes(held).reshape(-1, length), tree, shelves)

    def near(self, asked: pd.DataFrame) -> pd.DataFrame:
        """``word, other, other_n`` both ways for each asked word and each held word one edit away, if not shorter."""
        found = []
        for length, group in asked.groupby(asked["word"].str.len()):
            words, n = np.array(group["word"].tolist(), object), group["n"].to_numpy()
            rows, letters = points(group["word"].tolist()), codes(group["word"].tolist()).reshape(-1, length)
            here = sides(rows)[0]
            for longer, moves in ((0, ((1, 1),)), (1, ((1, 0),))):
                if length + longer not in self.by_length:
                    continue
                held, counts, order, tree, shelves = self.by_length[length + longer]
                for leaf, at in reached(tree, np.minimum(rows + longer * FIRST, MOST), moves):
                    inside, there = shelves[leaf]
                    i, j = np.divmod(np.flatnonzero(here[at] @ there <= 2), len(inside))
                    i, j = at[i], inside[j]
                    right = one_edit(letters[i], order[j])
                    i, j = i[right], j[right]
                    found.append((words[i], held[j], counts[j]))
                    if longer:
                        found.append((held[j], words[i], n[i]))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [[], [], []]
        return pd.DataFrame(dict(zip(("word", "other", "other_n"), columns))).astype({"other_n": "int64"})


def near_words(words: DataFrame) -> DataFrame:
    """``word, other, other_n`` for all pairs of ``words(word, n)`` that are one edit apart, each both ways."""
    total = words.count()
    sample = [r.word for r in words.orderBy(F.xxhash64("word"), "word").limit(SAMPLE).select("word").collect()]
    tree, _ = grow(points(sample), max(8, math.ceil(CELL * len(sample) / max(total, 1))))

    def sizes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [(leaf, len(at)) for leaf, at in reached(tree, points(batch["word"].tolist()), OWN)]
            yield pd.DataFrame(found, columns=["leaf", "n"])

    # One row per leaf of the fitted tree.
    filed = words.select("word").mapInPandas(sizes, "leaf long, n long").groupBy("leaf").agg(F.sum("n").alias("n"))
    first, parts, last = {}, {}, 0
    for row in filed.collect():
        first[row.leaf], parts[row.leaf] = last, -(-row.n // (2 * CELL))
        last += parts[row.leaf]

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = points(batch["word"].tolist())
            for leaf, at in reached(tree, rows, OWN):
                own = batch.iloc[at]
                cell = [first[leaf] + zlib.crc32(w.encode()) % parts[leaf] for w in own["word"]]
                yield own.assign(cell=cell, asks=False)
            for leaf, at in reached(tree, rows, NEAR):
                for part in range(parts.get(leaf, 0)):
                    yield batch.iloc[at].assign(cell=first[leaf] + part, asks=True)

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cell, held, shelf = None, [], None
        for batch in batches:
            for key, rows in batch.groupby("cell", sort=False):
                if key != cell:
                    cell, held, shelf = key, [], None
                held.append(rows[~rows["asks"]])
                if rows["asks"].any():
                    if shelf is None:
                        shelf, held = Shelf(pd.concat(held)), []
                    yield shelf.near(rows[rows["asks"]])

    dealt = words.select("word", "n").mapInPandas(deal, "word string, n long, cell long, asks boolean")
    return dealt.repartition("cell").sortWithinPartitions("cell", "asks").mapInPandas(search, "word string, other string, other_n long")


def last_forms(forms: DataFrame, steps: int) -> DataFrame:
    """``word, root`` after following ``forms(word, form)`` to the end, in chains of at most ``steps``."""
    ends = forms.select("word", F.col("form").alias("root"))
    while steps > 1:
        further = ends.select(F.col("word").alias("root"), F.col("root").alias("next"))
        ends = stored(ends.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "word-roots")
        steps = -(-steps // 2)
    return ends


def variants(words: DataFrame, ratio: int = 10) -> DataFrame:
    """The usual form of each of ``words(word, n)``, which are distinct.

    ``form`` is the most frequent word one edit away (ties: the smallest), if
    it is at least ``ratio`` times as frequent, else null; ``root`` follows
    forms to the last one, or is the word itself; ``n_near`` counts the words
    one edit away and ``form_n`` is the form's count.
    """
    if ratio < 2:
        raise ValueError("forms must be at least twice as frequent, or they could lead back to a word")
    words = stored(words, "words")
    best = F.min(F.struct((-F.col("other_n")).alias("minus_n"), F.col("other").alias("form")))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))

    def if_frequent(value: Column) -> Column:
        return F.when(-F.col("best.minus_n") >= F.col("n") * ratio, value)

    table = words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        if_frequent(F.col("best.form")).alias("form"), if_frequent(-F.col("best.minus_n")).alias("form_n"),
    )
    table = stored(table, "word-forms")
    # Counts grow by the ratio at each step, which bounds the length of a chain.
    most = table.agg(F.max("n")).first()[0] or 1
    roots = last_forms(table.where("form is not null"), math.floor(math.log(most, ratio)) + 1)
    return table.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
