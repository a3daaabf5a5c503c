"""Corpus operators against the tokenizer libraries and brute-force versions, on small made-up rows."""

from __future__ import annotations

import base64
import hashlib
import os
from array import array

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from retailkit.llm import byte_bpe, decontamination, language_id, neighbours, quality, simhash, token_counts, token_records, toxicity

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
TEXTS = [
    None, "", " ", "Plain words, don't they?", "a" * 3001, "ab" * 900 + "c", "é漢🙂\x85 \x1c\t\n\n x  ", " " * 500 + "x",
    "one <|endoftext|> two", "one <|endoftext|> two", "12,345.67 $$$ ### |||",
]


def path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i if i != 3 else None, t, "clash") for i, t in enumerate(TEXTS)]
    spark.createDataFrame(rows, "doc_id long, text string, n_tokens string").write.parquet(f"{out}/documents.parquet")
    return out


def test_token_counts_equal_the_library(spark, folder):
    library = Tokenizer.from_file(path("byte_bpe_50k.json"))
    want = sorted(len(library.encode(t or "", add_special_tokens=False).ids) for t in TEXTS)
    assert sorted(r.n_tokens for r in token_counts.document_token_counts(spark, folder).collect()) == want


def test_encoding_equals_the_library_and_decodes_to_the_text(spark, folder):
    with open(path("byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    sha = lambda data: hashlib.sha256(data).hexdigest()
    want = sorted((sha(array("I", library.encode_ordinary(t or "")).tobytes()), sha((t or "").encode())) for t in TEXTS)
    assert sorted((r.ids_sha256, r.decoded_sha256) for r in byte_bpe.document_encodings(spark, folder).collect()) == want


def test_records_hold_the_library_ids_and_are_found_by_offset(spark, folder):
    library = Tokenizer.from_file(path("word_bpe_49k.json"))
    rows = sorted(token_records.document_records(spark, folder).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == [None, 0, 1, 2, *range(4, len(TEXTS))]
    start = 0
    for row in rows:
        text = TEXTS[3 if row.doc_id is None else row.doc_id]
        with open(row.path.removeprefix("file:"), "rb") as file:
            file.seek(row.offset)
            doc_id, ids, end = token_records.read_frame(file.read(row.bytes))
        assert (doc_id, end, row.start) == (row.doc_id, row.bytes, start)
        assert ids.tolist() == [*library.encode(text or "", add_special_tokens=False).ids, 2]
        start += len(ids)


def test_words_equal_the_library():
    encoder = token_records.WordEncoder(path("word_bpe_49k.json"))
    for text in [*TEXTS, "µm ªb ÀÉ, ÿ. ß don't, x., 's. naïve. Ĳ ſ İ. İ, ΑΣ. e\u0301. \u0301, 1st. A.B,c"]:
        library = encoder.tokenizer.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode(text), "<u2").tolist() == library


def test_simhash_components_equal_all_pairs(spark):
    rng = np.random.default_rng(1)
    base = [int(x) for x in rng.integers(0, 2**63, 30)]
    prints = {0, *base} | {b ^ (1 << int(i)) ^ (1 << int(j)) for b in base for i, j in rng.integers(0, 63, (4, 2))}
    edges = simhash.links(spark.createDataFrame([(p,) for p in prints], "fp long"))
    got = {r.node: r.root for r in simhash.components(edges).collect()}
    root = {p: p for p in prints}
    for _ in range(8):
        for a in prints:
            root[a] = min(root[b] for b in prints if (a ^ b).bit_count() <= 3)
    assert {p: got.get(p, p) for p in prints} == root


def test_contained_items_match_shingle_sets(spark):
    words = [f"w{i}" for i in range(400)]
    items = [(1, " ".join(words[10:40])), (2, " ".join(words[50:60])), (3, None), (4, "")]
    near = words[:20] + ["other"] + words[21:300]
    docs = [(1, " ".join(words), 0), (2, " ".join(near), 0), (3, None, 0), (4, "", 0), (5, "w1 w2", 0), (1, " ".join(words), 0)]
    found = decontamination.contained_items(
        spark.createDataFrame(docs, "doc_id long, text string, item_id int"), spark.createDataFrame(items, "item_id long, text string")
    )
    assert {(r.doc_id, r.item_id, round(r.containment, 3)) for r in found.collect()} == {(1, 1, 1.0), (1, 2, 1.0), (2, 1, 0.808), (2, 2, 1.0)}


def test_short_items_and_scripts_without_spaces_are_found_inside_documents(spark):
    items = [(1, "Blue whale"), (2, "鲸鱼是最大的动物"), (3, "whale")]
    docs = [(1, "There a blue whale swims by the shore"), (2, "我们知道鲸鱼是最大的动物之一"), (3, "blue sky, whale song"), (4, "blue whale"), (5, "whales")]
    found = decontamination.contained_items(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    )
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(1, 1), (1, 3), (2, 2), (3, 3), (4, 1), (4, 3)}


def test_neighbours_reach_most_of_the_exact_answer(spark):
    rng = np.random.default_rng(2)
    points = rng.normal(size=(1500, 8)).round(3)
    points[7] = points[8]
    rows = [(i, p.tolist()) for i, p in enumerate(points)] + [(9000, None), (9001, [0.0] * 8), (9002, [float("nan")] * 8), (None, [1.0] * 8)]
    vectors = neighbours.usable(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    found = neighbours.nearest(vectors, vectors.where("vec_id % 100 = 0")).collect()
    hits = 0
    for q in range(0, 1500, 100):
        far = np.sqrt(((points - points[q]) ** 2).sum(axis=1))
        want = [i for i in np.lexsort((range(1500), far)) if i != q][:10]
        hits += len({r.vec_id for r in found if r.query_id == q} & set(want))
    assert len(found) == 150 and hits >= 135


def test_neighbours_are_found_in_a_table_of_many_leaves(spark):
    points = np.random.default_rng(3).normal(size=(20_000, 64)).astype(np.float32)
    vectors = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id long, embedding array<float>")
    vectors = neighbours.usable(vectors)
    found, hits = neighbours.nearest(vectors, vectors.where("vec_id % 200 = 0")).collect(), 0
    for q in range(0, 20_000, 200):
        far = ((points - points[q]) ** 2).sum(axis=1)
        hits += len({r.vec_id for r in found if r.query_id == q} & set(np.argsort(far)[1:11].tolist()))
    assert len(found) == 1000 and hits >= 900


@pytest.mark.parametrize("total", [0, 1, 5, 150])
def test_neighbours_in_small_tables(spark, total):
    rows = [(i, [float(i + 1), 1.0]) for i in range(total)]
    vectors = neighbours.usable(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    found = neighbours.nearest(vectors, vectors.where("vec_id = 0")).collect()
    assert [r.vec_id for r in sorted(found)] == list(range(1, total))[:10]


def test_a_query_far_from_many_copies_has_ten_neighbours(spark):
    points = np.random.default_rng(6).normal(size=(40, 4)).round(2)
    rows = [(i, [1.0, 2.0, 3.0, 4.0]) for i in range(2_000)] + [(5_000 + i, (100 + p).tolist()) for i, p in enumerate(points[:3])]
    vectors = neighbours.usable(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    found = sorted(neighbours.nearest(vectors, vectors.where("vec_id >= 5000")).collect())
    assert len(found) == 30 and {r.vec_id for r in found if r.rank > 2} == set(range(8))


def test_swapped_group_terms_do_not_change_the_score():
    swap = toxicity.swaps((("reds", "blues"),))
    texts = [f"the reds are awful{i % 3} people" for i in range(40)] + [f"the blues walk home{i % 3} now" for i in range(40)]
    rows, other = [toxicity.cells(t) for t in texts], [toxicity.cells(t, swap) for t in texts]
    weights, _ = toxicity.train(rows, other, np.repeat([1.0, 0.0], 40))
    assert abs(weights[toxicity.cell("reds")] - weights[toxicity.cell("blues")]) < 0.2
    assert weights[toxicity.cell("people")] > 0.5


def test_language_and_quality_of_odd_texts(spark):
    samples = {"en": b"the house and the garden with the tree " * 9, "de": b"das haus und der garten mit dem baum " * 9}
    rows = spark.createDataFrame([(1, "The garden and the house"), (2, "Der Garten und das Haus"), (3, None), (4, "12 !")], "i int, text string")
    found = rows.select("i", language_id.classify(rows.text, samples).alias("l")).orderBy("i").collect()
    assert [r.l.lang_pred for r in found] == ["en", "de", "und", "und"]
    assert all(np.isfinite(quality.statistics(t)).all() for t in TEXTS)
    assert quality.isotonic(np.array([0.2, 0.1, 0.9]), np.ones(3)).tolist() == pytest.approx([0.15, 0.15, 0.9])


def test_language_is_learned_behind_a_shared_header(spark):
    header = "This made-up notice stands at the head of every text, whatever its language may be. " * 6
    words = {"en": "the house and garden with a tree of my own", "de": "das haus und der garten mit einem baum für mich"}
    rng = np.random.default_rng(7)
    body = lambda lang: " ".join(rng.choice(words[lang].split(), 300))
    rows = [(i, header + body(lang), lang) for i, lang in enumerate(["en", "de"] * 40)] + [(None, None, "en"), (99, "", "de")]
    found = language_id.learn_dictionaries(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert all(found[lang].count(word) > 200 for lang, word in (("en", b" the "), ("de", b" das ")))


def test_items_of_every_size_are_found_down_to_the_threshold(spark):
    rng = np.random.default_rng(12)
    word = lambda: "w" + str(rng.integers(0, 10**6))
    items = [(i, [word() for _ in range(n)]) for i, n in enumerate((5, 6, 9, 13, 14, 24, 60, 300))]
    docs = []
    for i, words in items:
        for lost in range(0, len(words), max(1, len(words) // 12)):
            docs.append([word() for _ in range(40)] + words[: len(words) - lost] + [word() for _ in range(400)])
    docs += [docs[3], docs[3]]
    runs = lambda words: {tuple(words[k : k + 5]) for k in range(len(words) - 4)}
    want = {(d, i) for d, text in enumerate(docs) for i, words in items if len(runs(words) & runs(text)) >= 0.8 * len(runs(words))}
    found = decontamination.contained_items(
        spark.createDataFrame([(d, " ".join(t)) for d, t in enumerate(docs)] + [(None, " ".join(docs[0]))], "doc_id long, text string"),
        spark.createDataFrame([(i, " ".join(w)) for i, w in items], "item_id long, text string"),
    ).collect()
    assert {(r.doc_id, r.item_id) for r in found} == want | {(None, 0)} and len(want) > len(items)


def test_neutral_mentions_of_groups_are_no_false_alarms(spark):
    # Made-up sentences in which insults name one group far more often than harmless texts do.
    rng = np.random.default_rng(4)
    terms = [row for row in toxicity.IDENTITY_TERMS if "hindu" in row or "frauen" in row]
    rows = []
    for i in range(600):
        toxic, row = i % 2, terms[i // 2 % 2]
        group = row[0] if toxic or rng.random() < 0.1 else rng.choice(["tall", "young", "old"])
        tail = rng.choice(["worthless", "disgusting", "vermin"] if toxic else ["at home", "in the garden", "by the lake"])
        rows.append((i, f"those {group} neighbours are {tail} {rng.integers(0, 50)}", toxic))
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(i, t) for i, _, t in rows], "doc_id long, toxic int")
    model = toxicity.learn(docs, labels)
    asked = [(f"those {g} neighbours are {tail}", bad) for row in terms for g in row for tail, bad in (("at home", False), ("vermin", True))]
    asked += [("", False), (None, False)]
    table = spark.createDataFrame(asked, "text string, bad boolean")
    found = table.select("text", "bad", toxicity.score(table.text, model).alias("score")).collect()
    assert all(0 <= r.score <= 1 for r in found)
    assert [r.text for r in found if r.text and (r.score >= 0.5) != r.bad] == []
