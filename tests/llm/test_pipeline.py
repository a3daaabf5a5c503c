"""Pipeline stages on made-up documents whose ids are null or repeated."""

from __future__ import annotations

import corpus_pipeline

WORDS = [[f"{name}{i}" for i in range(60)] for name in ("oak", "elm", "fir", "ash", "yew")]
OAK, ELM, FIR, ASH, YEW = (" ".join(words) for words in WORDS)


def documents(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string")


def kept(df):
    return sorted(((r.doc_id, r.text) for r in df.collect()), key=repr)


def test_near_duplicates_go_by_document(spark):
    rows = [(None, OAK), (None, OAK), (None, ELM), (7, ELM), (1, FIR), (1, ASH), (1, ASH), (2, ASH), (0, YEW), (2, YEW), (None, None), (None, "")]
    found = kept(corpus_pipeline.drop_near_duplicates(spark, documents(spark, rows), ""))
    assert [r for r in found if r[1]] == sorted([(None, OAK), (7, ELM), (1, FIR), (1, ASH), (0, YEW)], key=repr)
    assert len(found) == 6


def test_only_contaminated_texts_are_dropped(spark, scratch):
    item = " ".join(WORDS[0][10:40])
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    rows = [(None, OAK), (None, ELM), (None, None), (3, OAK), (3, FIR), (4, ASH)]
    found = kept(corpus_pipeline.drop_contaminated(spark, documents(spark, rows), scratch))
    assert found == sorted([(None, ELM), (None, None), (3, FIR), (4, ASH)], key=repr)
