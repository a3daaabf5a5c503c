"""Byte-level BPE encoding by tree reduction, and decoding.

A piece is encoded by halves.  Two neighbouring encodings are joined by
re-encoding a window of tokens around the boundary, which doubles until the
tokens outside it are stable: a token sequence is the BPE encoding of its
bytes exactly if each pair of neighbours encodes to itself.  The join is
associative, so the result does not depend on how a piece was halved.

Ids are kept as little-endian unsigned 32-bit integers in a binary column.
A null or empty text gives an empty value.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailkit.llm.common import CACHE_LIMIT, SPLIT_PATTERN, documents, merge_pairs, tokenizer_file

LEAF_BYTES = 32


class Codec(dict):
    """Packed ids of each piece seen so far, and the vocabulary both ways."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.pieces = regex.compile(SPLIT_PATTERN).findall
        self.stable = lru_cache(maxsize=100_000)(lambda a, b: self.merge(a + b) == [a, b])

    def merge(self, data: bytes) -> list[bytes]:
        symbols = [data[i : i + 1] for i in range(len(data))]
        merge_pairs(symbols, lambda a, b: self.ranks.get(a + b))
        return [s for s in symbols if s is not None]

    def join(self, left: list[bytes], right: list[bytes]) -> list[bytes]:
        width = 1
        while True:
            a, b = max(0, len(left) - width), min(len(right), width)
            middle = self.merge(b"".join(left[a:] + right[:b]))
            if (a == 0 or self.stable(left[a - 1], middle[0])) and (b == len(right) or self.stable(middle[-1], right[b])):
                return left[:a] + middle + right[b:]
            width *= 2

    def encode_bytes(self, data: bytes) -> list[bytes]:
        if len(data) <= LEAF_BYTES:
            return self.merge(data)
        half = len(data) // 2
        return self.join(self.encode_bytes(data[:half]), self.encode_bytes(data[half:]))

    def __missing__(self, piece: str) -> bytes:
        ids = b"".join(self.ranks[t].to_bytes(4, "little") for t in self.encode_bytes(piece.encode()))
        if len(piece) <= 64:
            self[piece] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        if len(self) > CACHE_LIMIT:
            self.clear()
        return b"".join(map(self.__getitem__, self.pieces(text or "")))

    def decode(self, ids: bytes | None) -> bytes:
        """Bytes of packed ids: the halves' bytes, concatenated up the tree."""
        ids = ids or b""
        if len(ids) > 1 << 16:
            half = len(ids) // 8 * 4
            return self.decode(ids[:half]) + self.decode(ids[half:])
        numbers = array("I", ids)
        return b"".join(map(self.tokens.__getitem__, numbers))


@lru_cache(maxsize=2)
def codec(path: str) -> Codec:
    return Codec(path)


def encode(text: Column, path: str) -> Column:
    """Packed token ids of ``text`` under the rank file at ``path``."""

    @F.pandas_udf("binary")
    def encoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        bpe = codec(path)
        for texts in batches:
            yield pd.Series([bpe.encode(t) for t in texts], dtype=object)

    return encoded(text)


def decode(ids: Column, path: str) -> Column:
    """Bytes that packed token ids stand for."""

    @F.pandas_udf("binary")
    def decoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        bpe = codec(path)
        for packed in batches:
            yield pd.Series([bpe.decode(p) for p in packed], dtype=object)

    return decoded(ids)


def digests(text: Column, path: str) -> Column:
    """``n_tokens``, ``ids_sha256`` and ``decoded_sha256`` of a text that is encoded and decoded again.

    Ids and decoded bytes stay in the task, which is all that most checks of a corpus need.
    """

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digested(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        bpe = codec(path)
        for texts in batches:
            packed = map(bpe.encode, texts)
            rows = [(len(ids) // 4, sha256(ids).hexdigest(), sha256(bpe.decode(ids)).hexdigest()) for ids in packed]
            yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return digested(text)


def encoded_digests(docs: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """Token count per document, with digests of its ids and of the bytes decoded from them."""
    found = digests(F.col("text"), tokenizer_file("byte_bpe_50k.tiktoken", tokenizers))
    return docs.select("doc_id", found.alias("found")).select("doc_id", "found.*")


def document_encodings(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """:func:`encoded_digests` of every document."""
    return encoded_digests(documents(spark, folder), tokenizers)
