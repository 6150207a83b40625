import hashlib
import math

import numpy as np
import pytest

from claimspark.llm import neighbours, vector_codes
from claimspark.llm.neighbours import nearest_neighbours
from claimspark.llm.vector_codes import hilbert_order, short_list

SCHEMA = "vec_id long, embedding array<float>, label int, distance int, id long"


@pytest.fixture(scope="module")
def vectors():
    """Random directions with copies, near copies and rows that cannot take part, made up for the test."""
    rng = np.random.default_rng(3)
    points = rng.standard_normal((700, 16)).astype(np.float32)
    points[300:330] = points[200]
    points[330:360] = points[200] + rng.standard_normal((30, 16)).astype(np.float32) / 1000
    rows = [(i, p.tolist(), None if i % 5 == 0 else i % 3) for i, p in enumerate(points)]
    rows += [(700, None, 1), (701, [math.nan] * 16, 1), (702, [math.inf] + [0.0] * 15, 2), (703, [None] + [1.0] * 15, 0), (704, [1.0, 2.0], 0), (705, [], None)]
    return rows + [(706, [0.0] * 16, None)]


@pytest.fixture
def table(spark, vectors):
    return spark.createDataFrame([(*r, 1, 2) for r in vectors], SCHEMA).repartition(5)


def usable(vectors, zero):
    rows = [(i, np.array(v, np.float64), label) for i, v, label in vectors if v and len(v) == 16 and None not in v and np.isfinite(v).all()]
    return [r for r in rows if zero or r[1].any()]


def test_neighbours_against_all_distances(table, vectors, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 100)
    found = {}
    for r in nearest_neighbours(table, table.filter("vec_id % 10 = 0"), k=10).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.score, r.vec_id))
    rows = usable(vectors, zero=False)
    hits = 0
    assert set(found) == {i for i, _, _ in rows if i % 10 == 0}
    for query, near in found.items():
        at = next(v for i, v, _ in rows if i == query)
        true = sorted((math.dist(at, v), i) for i, v, _ in rows if i != query)
        exact = {i: d for d, i in true}
        assert len(near) == 10 and near == sorted(near)
        assert all(score == pytest.approx(exact[i], abs=1e-12) for score, i in near)
        hits += len({i for _, i in near} & {i for _, i in true[:10]})
    assert hits >= 0.95 * 10 * len(found)
    assert [i for _, i in found[200]] == list(range(300, 310))  # equal vectors, by id


def test_fewer_rows_than_neighbours_wanted(spark):
    few = spark.createDataFrame([(i, [float(i + 1), 1e30 * (i == 3)], 0, 0, 0) for i in range(4)] + [(None, [1.0, 1.0], 0, 0, 0)], SCHEMA)
    found = nearest_neighbours(few, few.filter("vec_id = 0"), k=10).orderBy("rank").collect()
    assert [r.vec_id for r in found] == [1, 2, 3]
    assert nearest_neighbours(few.filter("false"), few, k=3).count() == 0
    assert nearest_neighbours(few, few.filter("false"), k=3).count() == 0


def codes_by_hand(vectors, parts, entries, rounds):
    rows = [(i, [math.floor(4096 * float(x)) for x in v], label) for i, v, label in usable(vectors, zero=True)]
    width = 16 // parts
    cut = lambda v: [v[p * width : (p + 1) * width] for p in range(parts)]
    books = [[cut(v)[p] for _, v, _ in sorted(rows)[:entries]] for p in range(parts)]
    nearest = lambda point, book: min((sum((a - b) ** 2 for a, b in zip(point, e, strict=True)), n) for n, e in enumerate(book))
    for _ in range(rounds):
        for p, book in enumerate(books):
            groups = {}
            for _, v, _ in rows:
                groups.setdefault(nearest(cut(v)[p], book)[1], []).append(cut(v)[p])
            for n, group in groups.items():
                book[n] = [sum(c) // len(group) for c in zip(*group, strict=True)]
    coded, by_label = {}, {}
    for i, v, label in rows:
        best = [nearest(point, book) for point, book in zip(cut(v), books, strict=True)]
        coded[i] = ("".join(f"{n:02x}" for _, n in best), sum(d for d, _ in best), label)
        by_label[label] = by_label.get(label, 0) + coded[i][1]
    digest = hashlib.sha256(",".join(str(x) for book in books for e in book for x in e).encode()).hexdigest()
    return {i: (code, error, by_label[label], digest) for i, (code, error, label) in coded.items()}


def test_codes_equal_those_worked_out_by_hand(table, vectors, monkeypatch):
    monkeypatch.setattr(vector_codes, "BLOCK_ROWS", 8)
    found = vector_codes.vector_codes(table, parts=4, entries=16, rounds=3).collect()
    assert len(found) == len({r.vec_id for r in found})
    assert {r.vec_id: (r.code, r.error, r.label_error, r.codebooks_sha256) for r in found} == codes_by_hand(vectors, 4, 16, 3)


def test_codes_of_odd_tables(spark):
    few = spark.createDataFrame([(1, [0.5, 1e38, -1e38], None, 0, 0), (1, [0.5, 1e38, -1e38], 2, 0, 0), (2, [0.0, 0.0, 0.0], 2, 0, 0)], SCHEMA)
    found = vector_codes.vector_codes(few, parts=2).orderBy("vec_id", "label").collect()
    assert [(r.code, r.error) for r in found] == [("0000", 0), ("0000", 0), ("0202", 0)]
    assert vector_codes.vector_codes(few.filter("false")).count() == 0


def test_blocks_of_neighbours_have_small_boxes_and_complete_short_lists():
    rng = np.random.default_rng(1)
    grid = np.stack(np.meshgrid(np.arange(32), np.arange(32)), -1).reshape(-1, 2)
    path = grid[hilbert_order(grid)]
    assert (abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()  # the curve only moves to the next cell
    points, entries = rng.integers(-4000, 4000, (4096, 4)), rng.integers(-4000, 4000, (16, 4))
    order, listed = hilbert_order(points), 0
    for first in range(0, 4096, 64):
        block = points[order[first : first + 64]]
        short = short_list(block.min(axis=0), block.max(axis=0), entries)
        listed += len(short)
        nearest = ((block[:, None] - entries) ** 2).sum(axis=2).argmin(axis=1)
        assert set(nearest) <= set(short)
    assert listed < 0.7 * 64 * 16
