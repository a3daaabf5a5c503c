"""Token counts by byte-pair merging, without building token ids.

Each piece of a text starts as single bytes; the adjacent pair of lowest rank
is merged until none is left.  The count is the initial symbols minus the
merges.  A null or empty text has 0 tokens.  A special token's string inside
a text counts as one token, as the vocabulary's own library treats it.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailkit.llm.common import CACHE_LIMIT, SPLIT_PATTERN, documents, merge_pairs, tokenizer_file


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary file, and its byte.

    Visible Latin-1 characters stand for themselves; the other bytes take
    the code points from 256 on, in order.
    """
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class PieceCounter(dict):
    """Tokens of each piece seen so far."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        letters = byte_letters()
        pairs = (m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"])
        self.ranks = {tuple(bytes(letters[c] for c in part) for part in pair): i for i, pair in enumerate(pairs)}
        special = [t["content"] for t in spec.get("added_tokens", [])]
        self.special = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True)))) if special else None
        self.pieces = regex.compile(SPLIT_PATTERN).findall

    def __missing__(self, piece: str) -> int:
        symbols = [bytes((b,)) for b in piece.encode()]
        n = len(symbols) - merge_pairs(symbols, lambda a, b: self.ranks.get((a, b)))
        if len(piece) <= 64:
            self[piece] = n
        return n

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        if len(self) > CACHE_LIMIT:
            self.clear()
        parts = self.special.split(text) if self.special else [text]
        return len(parts) - 1 + sum(sum(map(self.__getitem__, self.pieces(p))) for p in parts)


@lru_cache(maxsize=2)
def counter(path: str) -> PieceCounter:
    return PieceCounter(path)


def token_count(text: Column, path: str) -> Column:
    """Number of tokens of ``text`` under the byte-level vocabulary file at ``path``."""

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        pieces = counter(path)
        for texts in batches:
            yield pd.Series([pieces.count(t) for t in texts], dtype="int64")

    return count(text)


def document_token_counts(spark: SparkSession, folder: str, tokenizers: str | None = None, limit: int = 512) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds ``limit`` tokens."""
    n = token_count(F.col("text"), tokenizer_file("byte_bpe_50k.json", tokenizers))
    sizes = documents(spark, folder).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), n.alias("n_tokens")
    )
    return sizes.withColumn("over_limit", F.col("n_tokens") > limit)
