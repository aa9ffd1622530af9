"""Vector search and vector codes against plain versions over all pairs, with odd vectors among them."""

from __future__ import annotations

import numpy as np
import pytest

from carepulse.llm import multiindex, vectorcodes

ODD = [(1001, None), (1002, [0.0] * 8), (1003, [1.0, None] + [0.0] * 6), (1004, [float("nan")] * 8), (1005, [float("inf")] + [0.0] * 7)]


def table(spark, rows):
    return spark.createDataFrame([(i, None if v is None else [x if x is None else float(x) for x in v], i % 3 or None) for i, v in rows],
                                 "vec_id bigint, embedding array<float>, label int")


def some_vectors(n: int, size: int = 8):
    rows = np.random.default_rng(n).normal(size=(n, size)).astype(np.float32)
    rows[n // 2 :: 3] = rows[0]  # many copies of one vector
    rows[5] = rows[4] * 2
    return rows


def plain_nearest(rows: np.ndarray, query: int, k: int):
    unit = rows.astype(float) / np.linalg.norm(rows.astype(float), axis=1, keepdims=True)
    near = np.round(unit @ unit[query], 12)
    return [(i, near[i]) for i in np.lexsort((np.arange(len(rows)), -near)) if i != query][:k]


def test_nearest_of_few_vectors_are_exact(spark):
    rows = some_vectors(60)
    vectors = table(spark, [*enumerate(rows), *ODD])
    found = multiindex.nearest(vectors, vectors, k=5, recall=1.0).collect()
    by_query: dict = {}
    for row in sorted(found, key=lambda r: (r.query_id, r.rank)):
        by_query.setdefault(row.query_id, []).append(row)
    assert sorted(by_query) == list(range(60))
    same = 0
    for query, got in by_query.items():
        expected = plain_nearest(rows, query, 5)
        assert [r.rank for r in got] == [1, 2, 3, 4, 5]
        assert np.allclose([r.score for r in got][:1], expected[0][1], atol=1e-9)
        same += len({r.vec_id for r in got} & {i for i, _ in expected})
    assert same >= 0.97 * 300
    assert [r.vec_id for r in by_query[0]] == [30, 33, 36, 39, 42]  # copies tie, so the smallest ids come first


def test_recall_on_vectors_without_structure(spark):
    rows = np.random.default_rng(1).normal(size=(3000, 16)).astype(np.float32)
    vectors = table(spark, enumerate(rows))
    found = multiindex.nearest(vectors, vectors.where("vec_id % 20 = 0"), k=5)
    got = {(r.query_id, r.vec_id) for r in found.collect()}
    expected = {(q, i) for q in range(0, 3000, 20) for i, _ in plain_nearest(rows, q, 5)}
    assert len(got & expected) >= 0.9 * len(expected)


def test_few_or_no_candidates(spark):
    two = table(spark, [(1, [1, 0]), (2, [1, 1]), (3, None)])
    assert [(r.query_id, r.rank, r.vec_id) for r in multiindex.nearest(two, two.where("vec_id = 1")).collect()] == [(1, 1, 2)]
    assert multiindex.nearest(two.limit(0), two).count() == 0
    assert multiindex.nearest(two, two.where("vec_id = 3")).count() == 0


def test_cells_are_visited_by_summed_distance():
    pick = np.random.default_rng(2)
    index = multiindex.MultiIndex((np.zeros((7, 1)), np.zeros((7, 1))), pick.integers(0, 4, 49), visits=40)
    first, second = pick.random(7), pick.random(7)
    order = [c for c in (first[:, None] + second).ravel().argsort() if index.sizes[c]]
    found = index.visited(first, second)
    assert found == order[: len(found)]
    assert index.sizes[found].sum() >= 40 > index.sizes[found[:-1]].sum()


def plain_codes(numbers: np.ndarray, entries: int, rounds: int):
    books = numbers[:entries].transpose(1, 0, 2).copy()
    for done in range(rounds + 1):
        squares = ((numbers[:, :, None, :] - books[None]) ** 2).sum(3)
        codes = squares.argmin(2)
        if done == rounds:
            return codes, squares.min(2).sum(1), books
        for p, e in np.ndindex(books.shape[:2]):
            if (codes[:, p] == e).any():
                books[p, e] = numbers[codes[:, p] == e, p].sum(0) // (codes[:, p] == e).sum()


@pytest.mark.parametrize("entries, rounds", [(16, 4), (64, 2), (1, 1), (256, 1)])
def test_codes_match_plain_k_means(spark, entries, rounds):
    rows = some_vectors(200)
    zero = (1002, ODD[1][1])
    coded, books = vectorcodes.compress(table(spark, [*enumerate(rows), *ODD]), parts=4, entries=entries, rounds=rounds)
    got = {r["row"].vec_id: (list(r.code), r.error) for r in coded.collect()}
    numbers = np.floor(256 * np.vstack([rows, zero[1]]).astype(float)).astype(np.int64).reshape(-1, 4, 2)
    codes, errors, expected = plain_codes(numbers, entries, rounds)
    assert np.array_equal(books, expected)
    ids = [*range(200), 1002]
    assert got == {i: (c, e) for i, c, e in zip(ids, codes.tolist(), errors.tolist())}


def test_bounds_never_change_a_result():
    pick = np.random.default_rng(4)
    values, entries = pick.integers(-400, 400, (500, 3)), pick.integers(-400, 400, (24, 3))
    _, bounds = vectorcodes.measure_all(values, entries, 6)
    skipped = 0
    for kept, step in ((6, 1), (6, 3), (4, 1), (3, 12)):
        after = entries + pick.integers(-step, step + 1, entries.shape)
        moved = vectorcodes._root(((after - entries) ** 2).sum(1), up=True)
        squares, bounds, needed = vectorcodes.measure_some(values, after, moved, bounds, kept)
        exact = ((values[:, None] - after) ** 2).sum(2)
        assert np.array_equal(bounds.near[:, 0], exact.argmin(1)) and np.array_equal(squares, exact.min(1))
        assert (np.take_along_axis(exact, bounds.near, 1) >= bounds.lower**2).all()
        skipped += (needed <= kept).sum()
        entries = after
    assert skipped > 500


def test_codes_of_no_vectors(spark):
    coded, _ = vectorcodes.compress(table(spark, ODD[:1]), parts=4)
    assert coded.count() == 0 and coded.columns == ["row", "code", "error"]
    with pytest.raises(ValueError):
        vectorcodes.compress(table(spark, [(1, [1, 2, 3])]), parts=2)
