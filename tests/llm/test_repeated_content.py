"""Line removal and spelling variants against brute-force versions, on small made-up rows."""

from __future__ import annotations

from collections import Counter, defaultdict

import duckdb
import numpy as np

from retailkit.llm import line_dedup, spelling

FOOTER = "This made-up footer is long enough to be dropped."


def without_lines(rows: list[tuple]) -> list[tuple]:
    """Lines, dropped lines and kept text per row of ``(doc_id, text)``, by loops."""
    low = str.maketrans(line_dedup.CAPITALS, line_dedup.SMALL)
    key = lambda line: line.strip(line_dedup.SPACES).translate(low)
    holders = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(-1 if doc_id is None else doc_id)
    gone = {k: max(ids) for k, ids in holders.items() if len(k) >= 40 and len(ids) >= 5}
    out = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if gone.get(key(x), doc_id) == doc_id]
        out.append((doc_id, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return out


def test_repeated_lines_stay_in_the_last_document_only(spark):
    texts = [
        None, "", "\n\n", FOOTER, f"a\n  {FOOTER.upper()}\t\nb\n{FOOTER}\n", f"{FOOTER}\x0b\r\nlast", f"É {FOOTER}\n" * 2 + "x",
        f"é {FOOTER}\nq\n{FOOTER}", f"{FOOTER}\n{'short line'}", "short line", f"{FOOTER}\n" * 300 + "end", f"\xa0{FOOTER}",
    ]
    rows = [(i, t) for i, t in enumerate(texts)] + [(40 + i, "É " + FOOTER) for i in range(4)] + [(60, FOOTER), (None, FOOTER), (None, FOOTER), (3, FOOTER), (3, "other\n" + FOOTER)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, n_lines int")
    found = [tuple(r) for r in line_dedup.without_repeated_lines(docs).collect()]
    assert sorted(found, key=repr) == sorted(without_lines(rows), key=repr)
    assert sum(r[3] for r in found) > 300


def test_lines_equal_their_statement_and_empty_tables_pass(spark, small_dir, tmp_path):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{small_dir}/documents.parquet')")
    found = {tuple(r) for r in line_dedup.document_lines(spark, small_dir).collect()}
    assert found == set(con.execute(line_dedup.KEPT_LINES_SQL).fetchall())
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert line_dedup.document_lines(spark, str(tmp_path)).collect() == []


def edits(word: str, other: str) -> bool:
    if len(word) == len(other):
        return sum(a != b for a, b in zip(word, other)) == 1
    a, b = sorted((word, other), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def usual_forms(counts: dict[str, int]) -> set[tuple]:
    rows, forms = {}, {}
    for w, n in counts.items():
        near = [x for x in counts if edits(w, x)]
        best = min(near, key=lambda x: (-counts[x], x), default=None)
        if best is not None and counts[best] >= 10 * n:
            forms[w] = best
        rows[w] = len(near)
    out = set()
    for w, n in counts.items():
        root = w
        while root in forms:
            root = forms[root]
        out.add((w, forms.get(w), root, n, rows[w], counts.get(forms.get(w))))
    return out


def made_words() -> dict[str, int]:
    rng = np.random.default_rng(5)
    base = ["".join(rng.choice(list("aeinrst"), int(k))) for k in rng.integers(7, 11, 120)]
    words = set(base) | {"stained", "detains", "instead", "zzzzzzz", "zzzzzzzz", "zzzzzzy", "éàçèêëì", "eàçèêëì", "a" * 300, "a" * 301, "ab" * 150}
    for w in base:
        for _ in range(6):
            at = int(rng.integers(0, len(w)))
            words.add(w[:at] + str(rng.choice(list("aeinrsté"))) + w[at + int(rng.integers(0, 2)) :])
    return {w: int(10 ** rng.uniform(0.4, 5)) for w in sorted(words)}


def test_variants_equal_all_pairs(spark, monkeypatch):
    counts = made_words()
    rows = spark.createDataFrame(list(counts.items()), "word string, n long")
    want = usual_forms(counts)
    assert {tuple(r) for r in spelling.variants(rows).collect()} == want
    monkeypatch.setattr(spelling, "CELL", 15)  # many cells, some dealt to several parts
    assert {tuple(r) for r in spelling.variants(rows).collect()} == want
    assert sum(r[1] is not None for r in want) > 100 and any(r[1] != r[2] for r in want if r[1])


def test_words_of_texts_are_counted(spark):
    texts = ["Garden gardens GARDENS", None, "", "Élève ÉLÈVESX élèvesx, naïvetés", "x" * 9 + "1" + "gardens"]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, word int")
    counted = {r.word: r.n for r in spelling.word_counts(spelling.word_runs(docs), least=1).collect()}
    assert counted == Counter(["gardens", "gardens", "gardens", "ÉlÈvesx", "élèvesx", "naïvetés", "x" * 9])
    assert spelling.variants(spark.createDataFrame([], "word string, n long")).collect() == []


def test_points_move_by_two_at_most():
    words = ["gardens", "gadens", "gardenss", "gardenz"]
    far = np.abs(spelling.points(words)[:, None].astype(int) - spelling.points(words)[None]).sum(axis=2)
    assert far[0].tolist() == [0, 2, 2, 2]
