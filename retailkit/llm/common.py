"""Pieces that several corpus operators share: table readers, sampling and byte-pair merging."""

from __future__ import annotations

import heapq
import os
import uuid
from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailkit.session import checkpoint_dir

#: How byte-level vocabularies cut a text into pieces before merging.  The
#: space class is written out because ``\\s`` differs between regex libraries.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)

#: Entries a per-task cache of pieces may hold before it starts again.
CACHE_LIMIT = 400_000


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file, by default in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def fold(doc_id: Column, folds: int) -> Column:
    """Stable fold of a document: crc32 of its id as text, modulo ``folds``; a null id falls in fold 0."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds, F.lit(0))


def labelled(docs: DataFrame, labels: DataFrame, label: str, limit: int) -> DataFrame:
    """Texts with a 0/1 label, outside held-out fold 0: columns ``text``, ``label``.

    At most ``limit`` label rows are used, chosen by a hash of the id, so the
    joined side has a fixed size.  Ids with contradicting labels are left out.
    """
    chosen = (
        labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull() & (fold(F.col("doc_id"), 5) != 0))
        .groupBy("doc_id")
        .agg(F.min(label).alias("label"), F.max(label).alias("other"))
        .where("label = other")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(limit)
        .select("doc_id", "label")
    )
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")


def slices(n: int, size: int = 500) -> Iterator[slice]:
    """Cuts of a batch, so that results leave a task in small parts; one empty cut for an empty batch."""
    return (slice(i, i + size) for i in range(0, max(n, 1), size))


def merge_pairs(symbols: list, rank: Callable) -> int:
    """Byte-pair merging with a heap over a linked list; returns the number of merges.

    The pair of lowest rank, leftmost on ties, is merged until no neighbours
    have a rank.  ``symbols`` is changed in place: a merged symbol stands at
    the position of its left part and absorbed positions hold ``None``.
    ``rank(a, b)`` is ``None`` for pairs that never merge.
    """
    n, merges = len(symbols), 0
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    heap = [(r, i, symbols[i], symbols[i + 1]) for i in range(n - 1) if (r := rank(symbols[i], symbols[i + 1])) is not None]
    heapq.heapify(heap)
    while heap:
        _, i, left, right = heapq.heappop(heap)
        j = after[i]
        if j >= n or symbols[i] != left or symbols[j] != right:
            continue
        symbols[i], symbols[j] = left + right, None
        merges += 1
        k = after[i] = after[j]
        if k < n:
            before[k] = i
            if (r := rank(symbols[i], symbols[k])) is not None:
                heapq.heappush(heap, (r, i, symbols[i], symbols[k]))
        h = before[i]
        if h >= 0 and (r := rank(symbols[h], symbols[i])) is not None:
            heapq.heappush(heap, (r, h, symbols[h], symbols[i]))
    return merges


def new_folder(spark: SparkSession, name: str) -> str:
    """Path for a new folder under the session's shared checkpoint folder."""
    root = checkpoint_dir(spark)
    if not root:
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str, compression: str | None = None) -> DataFrame:
    """``df`` written once as a Parquet table in the shared folder and read back."""
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)
