"""Token ids as length-delimited binary records with a separate offset index.

A record file is a run of frames, each

    length   unsigned 64-bit, bytes of the payload
    check    unsigned 32-bit, masked crc32 of the length field
    payload  a byte telling whether there is a document id, a byte with the
             size of a token id, the document id as a signed 64-bit integer,
             then unsigned token ids: of 2 bytes if the vocabulary has no more
             than 65,536 entries, else of 4
    check    unsigned 32-bit, masked crc32 of the payload
    newline  one byte

all little-endian.  The newline lets Spark's own text writer produce the
files on any file system, with its commit protocol: a lost executor's
half-written file is never seen.  Documents are in ascending id order across
the files, null ids first and equal ids by a hash of their text.  A null or
empty text is a record that holds only the end id.  No document gives no files.
"""

from __future__ import annotations

import math
import struct
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from retailkit.llm.common import documents, new_folder, slices, stored, tokenizer_file
from retailkit.llm.token_counts import byte_letters

LENGTH, CHECK, HEAD = struct.Struct("<Q"), struct.Struct("<I"), struct.Struct("<?Bq")
#: Bytes of text that a record file takes on average; files are read back whole.
FILE_BYTES = 24 << 20
#: Words whose ids a task keeps; a corpus has a long tail of rare words.
WORDS = 700_000
INDEX = "path string, offset long, bytes long, doc_id long, start long, n_tokens long, ids_crc32 long"


class WordEncoder(dict):
    """Packed ids of each word seen so far.

    The vocabulary drops white space and never joins across it, so a text's
    ids are those of its words in turn.  Nor does it join a Latin letter with a
    comma or full stop.  Words of Latin letters go straight to the merges, which is
    more than twice as fast as the library's whole chain of steps.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.merges = self.tokenizer.model.tokenize
        self.kind = "H" if self.tokenizer.get_vocab_size() <= 1 << 16 else "I"
        self.letters = {byte: letter for letter, byte in byte_letters().items()}

    def __missing__(self, word: str) -> bytes:
        if word.isalpha() and max(word) <= "\xff":
            ids = [t.id for t in self.merges(word.lower().encode().decode("latin-1").translate(self.letters))]
        elif word[-1:] in (",", ".") and word[-2:-1].isalpha() and word[-2] <= "\xff":
            return self[word[:-1]] + self[word[-1]]
        else:
            ids = self.tokenizer.encode(word, add_special_tokens=False).ids
        packed = array(self.kind, ids).tobytes()
        if len(word) <= 64:
            self[word] = packed
        return packed

    def encode(self, text: str | None) -> bytes:
        if len(self) > WORDS:
            self.clear()
        return b"".join(map(self.__getitem__, (text or "").replace("\n", " ").split(" ")))


@lru_cache(maxsize=2)
def encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


def masked(data: bytes) -> bytes:
    """crc32, rotated and shifted so that a checksum of checksums stays useful."""
    crc = zlib.crc32(data)
    return CHECK.pack((((crc >> 15) | (crc << 17)) + 0xA282EAD8) & 0xFFFFFFFF)


def frame(doc_id: int | None, ids: bytes, size: int) -> bytes:
    """One frame up to its newline, which the text writer adds, with ids of ``size`` bytes."""
    payload = HEAD.pack(doc_id is not None, size, doc_id or 0) + ids
    length = LENGTH.pack(len(payload))
    return length + masked(length) + payload + masked(payload)


def read_frame(data: bytes | memoryview, offset: int = 0) -> tuple[int | None, np.ndarray, int]:
    """Document id, token ids and end of the frame at ``offset``; raises on a damaged frame."""
    length = bytes(data[offset : offset + 8])
    begin = offset + 12
    if len(length) < 8 or masked(length) != data[offset + 8 : begin]:
        raise ValueError(f"damaged record length at byte {offset}")
    end = begin + LENGTH.unpack(length)[0]
    payload = bytes(data[begin:end])
    if masked(payload) != data[end : end + 4] or data[end + 4 : end + 5] != b"\n":
        raise ValueError(f"damaged record at byte {offset}")
    known, size, doc_id = HEAD.unpack_from(payload)
    return (doc_id if known else None), np.frombuffer(payload, f"<u{size}", offset=HEAD.size).astype("<u4"), end + 5


def frames(doc_id: Column, text: Column, path: str, end_id: int) -> Column:
    """One frame per document, from the vocabulary file at ``path``."""

    @F.pandas_udf("binary")
    def framed(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        words = encoder(path)
        end = array(words.kind, [end_id])
        size, end = end.itemsize, end.tobytes()
        for keys, texts in batches:
            for some in slices(len(keys)):
                yield pd.Series([frame(k and int(k), words.encode(t) + end, size) for k, t in zip(keys[some], texts[some])], dtype=object)

    return framed(doc_id.cast("string"), text)


def write_records(docs: DataFrame, folder: str, path: str, end_id: int) -> None:
    """Write ``docs(doc_id, text)`` as record files in a new ``folder``."""
    order = [F.col("doc_id").asc_nulls_first(), F.xxhash64("text")]
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    rows = docs.select("doc_id", "text").repartitionByRange(math.ceil(size / FILE_BYTES) or 1, *order).sortWithinPartitions(*order)
    rows.select(frames(F.col("doc_id"), F.col("text"), path, end_id).cast("string").alias("value")).write.text(folder)


def index_records(spark: SparkSession, folder: str) -> DataFrame:
    """Offset index read from the record files: where each document's frame lies and what it holds.

    ``start`` counts the ids of all documents before it.
    """

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                rows, offset, start, view = [], 0, 0, memoryview(content)
                while offset < len(view):
                    doc_id, ids, end = read_frame(view, offset)
                    rows.append((path, offset, end - offset, doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
                    offset, start = end, start + len(ids)
                out = pd.DataFrame(rows, columns=["path", "offset", "bytes", "doc_id", "start", "n_tokens", "ids_crc32"])
                yield out.astype({"doc_id": "Int64"})

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder).select("path", "content")
    index = stored(files.mapInPandas(scan, INDEX), "record-index")
    sizes = index.groupBy("path").agg(F.sum("n_tokens").alias("n")).withColumn("part", F.regexp_extract("path", r"part-(\d+)", 1).cast("int"))
    before, bases = 0, []
    for row in sizes.orderBy("part", "path").collect():  # one row per file
        bases.append((row.path, before))
        before += row.n
    shift = F.broadcast(spark.createDataFrame(bases, "path string, before long"))
    return index.join(shift, "path").withColumn("start", F.col("start") + F.col("before")).drop("before")


def document_records(spark: SparkSession, folder: str, tokenizers: str | None = None, end_id: int = 2) -> DataFrame:
    """Write every document's ids to record files and return what the files hold."""
    out = new_folder(spark, "token-records")
    write_records(documents(spark, folder), out, tokenizer_file("word_bpe_49k.json", tokenizers), end_id)
    return index_records(spark, out).select("doc_id", "start", "n_tokens", "ids_crc32", "path", "offset", "bytes")
