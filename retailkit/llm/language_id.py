"""Language identification by compression.

Each known language has a dictionary of raw sample text.  A text is
compressed once with each dictionary; the language whose dictionary gives the
smallest result is the prediction.  Long texts are compressed in blocks, so
the dictionary counts throughout.  The score is the smallest size's share
advantage over the runner-up; when it is narrow the prediction is marked as
rejected.  Null texts and texts without a letter are ``und`` with score 0, as
is every text when nothing could be learned.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import regex
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailkit.llm.common import documents, fold

#: Texts sampled per language at most, and characters taken from each.
SAMPLE_TEXTS, SAMPLE_CHARS = 512, 400
BLOCK_BYTES = 16_384
NARROW = 0.01


def learn_dictionaries(docs: DataFrame) -> dict[str, bytes]:
    """Raw-content dictionary per language, from a bounded sample of ``docs(doc_id, text, lang)``.

    A hash deals each language's rows over ``SAMPLE_TEXTS`` cells and the
    smallest hash of a cell is its sample, so large languages are not
    gathered anywhere.  The characters are taken from a hashed position, so a
    header that many texts share does not fill the dictionary.
    """
    spare = F.greatest(F.char_length("text") - SAMPLE_CHARS, F.lit(0)) + 1
    piece = F.col("text").substr((F.pmod(F.xxhash64("doc_id", F.lit("piece")), spare) + 1).cast("int"), F.lit(SAMPLE_CHARS))
    rows = docs.where("lang is not null and text is not null").withColumn("h", F.xxhash64("doc_id"))
    cells = rows.groupBy("lang", F.pmod("h", F.lit(SAMPLE_TEXTS)).alias("cell")).agg(F.min("h").alias("h"))
    sample = (
        rows.select("lang", "h", piece.alias("text"))
        .join(F.broadcast(cells.select("lang", "h")), ["lang", "h"])
        .groupBy("lang", "h")
        .agg(F.min("text").alias("text"))
    )
    texts: dict[str, list[str]] = {}
    for row in sample.orderBy("lang", "h").collect():
        texts.setdefault(row.lang, []).append(row.text)
    return {lang: "\n".join(parts).lower().encode() for lang, parts in texts.items()}


def classify(text: Column, dictionaries: dict[str, bytes]) -> Column:
    """Struct of ``lang_pred``, ``score`` (0 to 1) and ``rejected`` for a text column."""

    @F.pandas_udf("lang_pred string, score double, rejected boolean")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        letter = regex.compile(r"\p{L}").search
        packers = {}
        for lang, content in sorted(dictionaries.items()):
            raw = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            raw.precompute_compress(level=3)
            packers[lang] = zstandard.ZstdCompressor(dict_data=raw, write_content_size=False).compress

        def one(value: str | None) -> tuple[str, float, bool]:
            if not packers or value is None or not letter(value):
                return "und", 0.0, True
            data = value.lower().encode()
            blocks = [data[i : i + BLOCK_BYTES] for i in range(0, len(data), BLOCK_BYTES)]
            sizes = sorted((sum(len(pack(b)) for b in blocks), lang) for lang, pack in packers.items())
            margin = 1.0 if len(sizes) < 2 else 1 - sizes[0][0] / sizes[1][0]
            return sizes[0][1], margin, margin < NARROW

        for texts in batches:
            yield pd.DataFrame([one(t) for t in texts], columns=["lang_pred", "score", "rejected"])

    return predict(text)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned outside one third of them."""
    docs = documents(spark, folder)
    held_out = fold(F.col("doc_id"), 3) == 1
    found = classify(F.col("text"), learn_dictionaries(docs.where(~held_out)))
    return docs.select("doc_id", held_out.alias("held_out"), found.alias("found")).select("doc_id", "held_out", "found.*")
