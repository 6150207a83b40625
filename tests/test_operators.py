"""Domain-free operators against brute force on built rows, including a key
that holds most of the rows."""

from __future__ import annotations

import random


from claimspark.operators import latest_per_key
from claimspark.operators.sequence import number_within_key


def _rows(seed: int = 3):
    rng = random.Random(seed)
    rows = []
    for i in range(600):
        key = "" if i % 3 else f"k{rng.randint(0, 40)}"  # two thirds of rows share one key
        rows.append((key, rng.randint(0, 50), f"f{rng.randint(0, 9)}", i, rng.choice(["a", "b", None])))
    return rows


def test_number_within_key_splits_hot_key_and_matches_brute_force(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "k string, t int, f string, i int, v string")
    got = number_within_key(df, "k", ["t", "f", "i"], ["v"], position="pos", segments=6).collect()
    by_key = {}
    for r in rows:
        by_key.setdefault(r[0], []).append(r)
    want = {}
    for key, items in by_key.items():
        items.sort(key=lambda r: (r[1], r[2], r[3]))
        for n, r in enumerate(items, start=1):
            want[r[3]] = (n, items[n - 2][4] if n > 1 else None)
    assert {r.i: (r.pos, r.previous_v) for r in got} == want


def test_latest_per_key_counts_and_picks_greatest_order(spark):
    rows = _rows(5)
    df = spark.createDataFrame(rows, "k string, t int, f string, i int, v string").repartition(7)
    got = {r.k: r for r in latest_per_key(df, "k", ["t", "f", "i"], "n").collect()}
    for key in {r[0] for r in rows}:
        items = [r for r in rows if r[0] == key]
        best = max(items, key=lambda r: (r[1], r[2], r[3]))
        assert got[key].n == len(items)
        assert (got[key].t, got[key].f, got[key].i) == best[1:4]
    nulls = spark.createDataFrame([(None, 1), (None, 2), ("x", 3)], "k string, t int")
    out = {r.k: (r.t, r.n) for r in latest_per_key(nulls, "k", ["t"], "n").collect()}
    assert out == {None: (2, 2), "x": (3, 1)}
