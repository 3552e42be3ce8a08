"""Vector search and vector groups against brute force."""

import math
from fractions import Fraction
from operator import mul

import numpy as np
import pytest

from railpulse.llm import vector_dedup
from railpulse.llm.vector_dedup import near_duplicate_vectors
from railpulse.llm.vector_search import nearest_vectors

ODD = [None, [], [0.0] * 24, [float("nan")] * 24, [float("inf")] + [0.0] * 23, [None] + [1.0] * 23, [1.0, 2.0], [1.0, 2.0]]


def made_up_vectors():
    rng = np.random.default_rng(1)
    base = rng.normal(size=(500, 24))
    near = base[rng.integers(0, 40, 700)] + rng.normal(size=(700, 24)) * rng.choice([0.0, 0.05, 0.2], (700, 1))
    rows = [*np.concatenate((base, near)).tolist(), *ODD]
    return [(i * 5, v, "x") for i, v in enumerate(rows)]


def usable(vector):
    return bool(vector) and all(x is not None and math.isfinite(x) for x in vector)


def test_search_equals_brute_force(spark):
    rows = made_up_vectors()
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, score string").repartition(3)
    whole = {i: [math.floor(1024 * x) for x in v] for i, v, _ in rows if usable(v)}
    got = {}
    for row in sorted(nearest_vectors(vectors, vectors.where("vec_id % 100 = 0")).collect()):
        got.setdefault(row.query_id, []).append((row.vec_id, row.score))
    for query in [i for i in whole if i % 100 == 0]:
        scores = [
            (-sum(a * b for a, b in zip(whole[query], v, strict=True)), i)
            for i, v in whole.items() if i != query and len(v) == len(whole[query])
        ]
        assert got.pop(query) == [(i, -s) for s, i in sorted(scores)[:10]]
    assert not got
    assert nearest_vectors(vectors.limit(0), vectors.limit(0)).count() == 0


def test_groups_equal_brute_force(spark):
    rows = made_up_vectors()
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, n string")
    usable_rows = [(i, np.array(v) / np.linalg.norm(v)) for i, v, _ in rows if usable(v) and any(v)]
    links = {i: {j for j, w in usable_rows if j != i and len(w) == len(v) and v @ w >= 0.95} for i, v in usable_rows}
    lowest = {i: i for i, _, _ in rows}
    for _ in range(20):
        for i, others in links.items():
            lowest[i] = min([lowest[i], *(lowest[j] for j in others)])
    expected = {i: (len(links.get(i, ())), lowest[i], lowest[i] == i) for i in lowest}
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_duplicate_vectors(vectors).collect()}
    assert got == expected
    assert near_duplicate_vectors(vectors.limit(0)).count() == 0


def test_large_components_give_exact_scores(spark):
    rows = [(i * 10, [20_000.0 + i, 30_000.5 - 3 * i, 0.25]) for i in range(25)]
    rows += [(7, [3e9, -1.0, 0.0]), (8, [1e300, 0.0, 0.0]), (9, [0.001, 0.002, -0.5]), (None, [1.0, 1.0, 1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    whole = {i: [math.floor(Fraction(x) * 1024) for x in v] for i, v in rows if i is not None}
    found = {}
    for r in sorted(nearest_vectors(vectors, vectors.where("vec_id % 100 = 0")).collect()):
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    for query in (0, 100, 200):
        scores = [(-min(sum(map(mul, whole[query], v)), 2**63 - 1), i) for i, v in whole.items() if i != query]
        assert found[query] == [(i, -s) for s, i in sorted(scores)[:10]]


@pytest.mark.parametrize("cosine", [0.95, 0.9])
def test_every_link_counts_at_both_ends(spark, cosine):
    rng = np.random.default_rng(8)
    units = rng.normal(size=(4500, 8))
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    vectors = spark.createDataFrame([*enumerate(units.tolist()), (None, [1.0] * 8)], "vec_id long, embedding array<double>")
    expected = (units @ units.T >= cosine).sum(axis=1) - 1
    found = {r.vec_id: r.n_links for r in near_duplicate_vectors(vectors, cosine).collect()}
    assert expected.sum() > 500
    assert found == dict(enumerate(expected.tolist()))


def test_vectors_move_once_a_block_however_many_cells_they_visit(spark, monkeypatch):
    """Vectors without any structure, made up for the test, visit most of many small cells."""
    monkeypatch.setattr(vector_dedup, "VECTORS_PER_CELL", 20)
    received = spark.sparkContext.accumulator(0)
    linked = vector_dedup._linked

    def counted(table, *rest):
        received.add(table.num_rows)
        return linked(table, *rest)

    monkeypatch.setattr(vector_dedup, "_linked", counted)
    units = np.random.default_rng(5).normal(size=(2000, 16))
    units[1000:] = units[:1000] + np.random.default_rng(6).normal(size=(1000, 16)) * 0.3
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    vectors = spark.createDataFrame(list(enumerate(units.tolist())), "vec_id long, embedding array<double>")
    found = {r.vec_id: r.n_links for r in near_duplicate_vectors(vectors).collect()}
    expected = (units @ units.T >= 0.95).sum(axis=1) - 1
    assert expected.sum() > 500
    assert found == dict(enumerate(expected.tolist()))
    assert len(units) < received.value <= 8 * len(units)


def test_repeated_rows_do_not_link_with_themselves(spark):
    vectors = spark.createDataFrame([(1, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [0.0, 1.0])], "vec_id long, embedding array<double>")
    assert {r.n_links for r in near_duplicate_vectors(vectors).collect()} == {0}
