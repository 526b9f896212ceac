"""Vector links and exact search against plain comparisons of all pairs."""

from __future__ import annotations

import os

import numpy as np
import pytest

from queuelens.llm import search, vectors
from queuelens.llm.graph import saved
from queuelens.llm.search import top_matches
from queuelens.llm.vectors import near_vectors

SCHEMA = "vec_id long, embedding array<float>, component_id int"


def made_up_vectors():
    """Invented vectors: groups around a centre, exact copies and unusable ones."""
    pick = np.random.default_rng(8)
    rows = [pick.normal(size=16).tolist() for _ in range(150)]
    for _ in range(6):
        centre = pick.normal(size=16)
        rows += [(centre + pick.normal(size=16) * 0.3).tolist() for _ in range(25)]
    rows += [rows[3]] * 4
    odd = [None, [], [0.0] * 16, [1.0, None] * 8, [float("nan")] * 16, [float("inf")] + [1.0] * 15, [1.0] * 3]
    return [(i * 3, r, 7) for i, r in enumerate(odd + rows)]


def expected_links(rows, cosine):
    good = {i: np.asarray(v, np.float32).astype(float) for i, v, _ in rows if v and len(v) == 16 and None not in v}
    good = {i: v for i, v in good.items() if np.isfinite(v).all() and v.any()}
    ids = np.array(list(good))
    unit = np.array([v / np.linalg.norm(v) for v in good.values()])
    linked = unit @ unit.T >= cosine
    np.fill_diagonal(linked, False)
    low = ids.copy()
    for _ in ids:
        low = np.minimum(low, np.where(linked, low[None, :], ids.max()).min(axis=1))
    found = dict(zip(ids.tolist(), zip(linked.sum(axis=1).tolist(), low.tolist())))
    return {(i, *found.get(i, (0, i)), found.get(i, (0, i))[1] == i) for i, _, _ in rows}


@pytest.mark.parametrize("block", [1_500, 20])
def test_links_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(vectors, "BLOCK_ROWS", block)
    rows = made_up_vectors()
    got = near_vectors(spark.createDataFrame(rows, SCHEMA), 0.9)
    assert {tuple(r) for r in got.collect()} == expected_links(rows, 0.9)


def test_links_across_cell_borders(spark, monkeypatch):
    monkeypatch.setattr(vectors, "cell_centres", lambda sample, cells: np.eye(2))
    # Cosine 0.92, each 0.19 from the border between the two cells.
    rows = [(0, [1.0, 0.67], 0), (1, [0.67, 1.0], 0)]
    assert {tuple(r) for r in near_vectors(spark.createDataFrame(rows, SCHEMA)).collect()} == {(0, 1, 0, True), (1, 1, 0, False)}


def test_links_of_the_stored_vectors(spark):
    rows = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "embeddings.parquet"))
    got = {r["vec_id"]: r["n_links"] for r in near_vectors(rows).collect()}
    held = rows.orderBy("vec_id").toPandas()
    unit = np.array(held["embedding"].tolist(), dtype=float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    true = dict(zip(held["vec_id"], (unit @ unit.T >= 0.9).sum(axis=1) - 1))
    assert got == true


def test_no_vectors(spark):
    assert near_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
    only_null = spark.createDataFrame([(1, None, 0), (None, None, 0)], SCHEMA)
    assert sorted(map(tuple, near_vectors(only_null).collect()), key=str) == [(1, 0, 1, True), (None, 0, None, True)]


@pytest.mark.parametrize("size,k", [(16, 10), (3, 4), (16, 500)])
def test_search_equals_brute_force(spark, monkeypatch, size, k):
    monkeypatch.setattr(search, "BLOCK_ROWS", 60)
    pick = np.random.default_rng(size)
    rows = [(i, pick.integers(-3, 4, size).tolist()) for i in range(300)]
    queries = rows[::40]
    extra = [(1000, None), (1001, [1] * (size - 1) + [None]), (None, [9] * size)]
    schema = "vec_id long, vector array<long>"
    got = top_matches(spark.createDataFrame(rows + extra, schema), spark.createDataFrame(queries, schema), k)
    want = []
    for q, v in queries:
        scores = sorted((-int(np.dot(v, w)), i) for i, w in rows if i != q)[:k]
        want += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores, 1)]
    assert sorted(map(tuple, got.collect())) == sorted(want)


def test_search_in_an_empty_table(spark):
    none = spark.createDataFrame([], "vec_id long, vector array<long>")
    assert top_matches(none, none).count() == 0


def test_vectors_are_not_copied_for_each_comparison(spark, monkeypatch):
    monkeypatch.setattr(vectors, "BLOCK_ROWS", 20)
    seen = []
    monkeypatch.setattr(vectors, "saved", lambda df: seen.append(df._jdf.queryExecution().executedPlan().toString()) or saved(df))
    near_vectors(spark.createDataFrame(made_up_vectors(), SCHEMA), 0.9)
    compared = [plan for plan in seen if "root" in plan and "MapInArrow" in plan]
    assert compared and not any("Exchange" in plan for plan in compared)
