"""Netting, baskets, catalogue, cohorts and segment history against loops over small made-up rows."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from retailkit.operators import history, netting, products
from retailkit.plans import behaviour
from retailkit.schema import LINE_SCHEMA

START = dt.datetime(2011, 1, 1)


def low_first(value):
    return (value is not None, value)


def take_back(rows: list[tuple]) -> tuple[Counter, Counter]:
    """Purchases with their cancelled units, and unmatched cancellations, by taking units one line at a time."""
    left = [[r, r[3]] for r in rows if "C" not in (r[0] or "") and r[3] > 0]
    left.sort(key=lambda p: (low_first(p[0][4]), *(low_first(p[0][i]) for i in (0, 3, 2, 7))), reverse=True)
    unmatched = Counter()
    for r in sorted((r for r in rows if "C" in (r[0] or "") and r[3] < 0), key=lambda r: (low_first(r[4]), *(low_first(r[i]) for i in (0, 3, 2, 7)))):
        units = -r[3]
        for purchase in left:
            p = purchase[0]
            if None not in (r[6], r[1], r[5], r[4], p[4]) and (p[6], p[1], p[5]) == (r[6], r[1], r[5]) and p[4] <= r[4]:
                taken = min(units, purchase[1])
                purchase[1], units = purchase[1] - taken, units - taken
        if units:
            unmatched[(*r, units)] += 1
    return Counter((*p, p[3] - n, n) for p, n in left), unmatched


@pytest.mark.parametrize("seed", range(3))
def test_cancelled_units_come_off_the_latest_purchase(spark, seed):
    rng = random.Random(seed)
    rows = []
    for i in range(400):
        back = rng.random() < 0.4
        when = START + dt.timedelta(hours=rng.choice([0, 1, 5, 30, 31, 80, 200]))
        rows.append((
            ("C" if back else "") + str(rng.randint(1, 5)), rng.choice(["A", "a"]), rng.choice(["x", "é", None]),
            rng.randint(1, 6) * (-1 if back else 1), when, rng.choice([1.5, 2.0]), rng.choice([1, 2, None]), "UK",
        ))
    rows += rows[:40] + [("C1", "A", "x", 5, START, 1.5, 1, "UK"), ("1", "A", "x", -5, START, 1.5, 1, "UK"), (None, None, None, 3, START, None, 1, None)]
    rng.shuffle(rows)
    purchases, unmatched = netting.net_purchases(spark.createDataFrame(rows, LINE_SCHEMA))
    want = take_back(rows)
    assert Counter(map(tuple, purchases.collect())) == want[0]
    found = unmatched.collect()
    assert sum(r.unmatched_quantity for r in found) == sum(k[-1] * n for k, n in want[1].items()) > 0
    assert all(0 < r.unmatched_quantity <= -r.quantity for r in found)


def test_only_products_with_a_cancellation_are_stacked(spark, monkeypatch):
    stacked, heights = [], netting.stack_heights
    monkeypatch.setattr(netting, "stack_heights", lambda events: stacked.append(events.count()) or heights(events))
    monkeypatch.setattr(netting, "BITS", 4096)
    rows = [(str(i), "A", "x", 2, START, 1.5, i, "UK") for i in range(500)] + [("C1", "A", "x", -1, START, 1.5, 7, "UK")]
    purchases, _ = netting.net_purchases(spark.createDataFrame(rows, LINE_SCHEMA))
    assert {r.customer_id: r.net_quantity for r in purchases.collect()} == {i: 2 - (i == 7) for i in range(500)}
    assert 2 <= stacked[0] < 20


def test_lines_without_a_key_are_never_matched(spark):
    whole = [("1", "A", "x", 4, START, 1.5, 1, "UK"), ("1", None, "x", 4, START, 1.5, 1, "UK"), ("1", "A", "x", 4, None, 1.5, 1, "UK")]
    keyless = [("C1", *r) for r in [("A", "x", -1, None, 1.5, 1, "UK"), (None, "x", -2, START, 1.5, 1, "UK"), ("A", "x", -3, START, None, 1, "UK"), ("A", "x", -3, START, 1.5, None, "UK")]]
    rows = [*whole, *keyless, keyless[0], ("C2", "A", "x", -5, START, 1.5, 1, "UK")]
    purchases, unmatched = netting.net_purchases(spark.createDataFrame(rows, LINE_SCHEMA))
    assert Counter(map(tuple, purchases.collect())) == Counter([(*whole[0], 4, 0), (*whole[1], 0, 4), (*whole[2], 0, 4)])
    assert Counter(map(tuple, unmatched.collect())) == Counter([*((*r, -r[3]) for r in [*keyless, keyless[0]]), (*rows[-1], 1)])


def test_lines_are_read_once_for_each_part_of_the_netting(spark, scratch):
    """Once for the cancellations, once for the purchases they may concern, once for all other purchases."""
    seen = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    rows = [(str(i), "A", "x", 2, START, 1.5, i % 50, "UK") for i in range(200)] + [("C1", "A", "x", -3, START, 1.5, 7, "UK")]
    purchases, unmatched = netting.net_purchases(spark.createDataFrame(rows, LINE_SCHEMA).mapInArrow(counted, LINE_SCHEMA))
    unmatched.write.parquet(f"{scratch}/unmatched")
    purchases.write.parquet(f"{scratch}/purchases")
    assert seen.value <= 3 * len(rows)


def test_unmatched_units_are_written(spark, small_dir, scratch):
    rows = behaviour.net_purchase_lines(spark, small_dir, scratch)
    assert rows.where("cancelled_quantity > 0").count() > 0
    written = spark.read.parquet(f"{scratch}/unmatched_cancellations")
    assert written.where("unmatched_quantity <= 0 or quantity >= 0").count() == 0


def line(invoice, code, text="ITEM", quantity=1, price=1.0, when=START, customer=1):
    return (invoice, code, text, quantity, when, price, customer, "UK")


def test_pairs_equal_all_combinations_and_rare_products_are_never_paired(spark):
    rng = random.Random(3)
    items = [f"{10000 + i}" for i in range(12)] + ["20000a", "POST"]
    rows = []
    for b in range(300):
        held = {c for i, c in enumerate(items) if rng.random() < 0.9 / (1 + i)} | ({"10001"} if b % 3 == 0 else set())
        rows += [line(str(b), c, None, customer=None) for c in held for _ in range(1 + b % 2)]
    rows += [line("C9", "10000"), line("7", "10005", quantity=-1), line("hot", "10000")] + [line("hot", "10002")] * 500
    lines = spark.createDataFrame(rows, LINE_SCHEMA)
    baskets = defaultdict(set)
    for r in rows:
        if "C" not in r[0] and r[3] > 0 and r[1][:5].isdigit():
            baskets[r[0]].add(r[1])
    n, sold, both = len(baskets), Counter(), Counter()
    for b in baskets.values():
        sold.update(b)
        both.update(combinations(sorted(b), 2))
    want = {(a, b, sold[a], sold[b], c) for (a, b), c in both.items() if 10 * c >= n and n * c > sold[a] * sold[b]}
    found = products.product_affinity(lines, 0.1).collect()
    assert {tuple(r)[:5] for r in found} == want and want
    for r in found:
        assert r.support == r.baskets_both / n and r.confidence_ab == r.baskets_both / r.baskets_a
        assert r.lift == pytest.approx(n * r.baskets_both / (r.baskets_a * r.baskets_b))
    assert any(10 * c < n for c in sold.values())
    assert products.product_affinity(spark.createDataFrame([], LINE_SCHEMA)).collect() == []


def test_catalogue_takes_the_most_usual_clean_text(spark):
    rows = [
        line("1", "85123a", " white  heart"), line("2", "85123A ", "WHITE HEART"), line("3", "85123A", "RED HEART"),
        line("4", "85123A", "red heart\t"), line("5", "85123A", None), line("6", "85123A", " "), line("6", "85123A", "RED HEART"),
        line("7", "1", "zebra"), line("8", "1", "Äpfel"), line("9", "2", None, customer=None), line("C1", "3", "GONE"), line("1", "4", "GONE", -1),
    ]
    found = {r.stock_code: tuple(r)[1:] for r in products.product_catalogue(spark.createDataFrame(rows, LINE_SCHEMA)).collect()}
    assert found == {"85123A": ("RED HEART", 5, 7, 7, 7.0), "1": ("ZEBRA", 2, 2, 2, 2.0), "2": (None, 0, 1, 1, 1.0)}


def test_cohorts_keep_months_without_purchases(spark):
    day = lambda m, d=5: dt.datetime(2011 + (m - 1) // 12, (m - 1) % 12 + 1, d)
    rows = [
        line("1", "A", when=day(1), customer=1), line("2", "A", when=day(4, 30), customer=1, quantity=3), line("3", "A", when=day(1, 31), customer=2),
        line("4", "A", when=day(4), customer=3), line("5", "A", when=day(13), customer=3), line("5", "A", when=day(13), customer=3),
    ]
    found = [tuple(r) for r in history.cohort_retention(spark.createDataFrame(rows, LINE_SCHEMA)).collect()]
    assert len(found) == 13 + 10 == len({r[:2] for r in found})
    by = {(r[0].month, r[1]): r[2:] for r in found}
    assert by[1, 0] == (2, 2, 1.0, 2.0) and by[1, 3] == (2, 1, 0.5, 3.0) and by[1, 12] == (2, 0, 0.0, 0.0)
    assert by[4, 0] == (1, 1, 1.0, 1.0) and by[4, 9] == (1, 1, 1.0, 2.0)
    assert sum(r[5] for r in found) == 8.0
