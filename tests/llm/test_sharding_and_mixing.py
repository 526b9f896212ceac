"""Shard balance and source mixes, against plain Python over small tables."""

from __future__ import annotations

import random
import re
import zlib
from collections import defaultdict

import pytest

from queuelens.llm.mixing import apportioned, mixed, source_targets
from queuelens.llm.sharding import balanced_shards, largest_differencing


def made_up_documents(seed=2):
    """Invented documents of five sources, one of them large, with copies and blank texts."""
    pick = random.Random(seed)
    rows = []
    for i in range(600):
        text = " ".join(pick.choices(["um", "dois", "três", "x\ty"], k=pick.choice([1, 5, 40, 300])))
        source = pick.choice(["a", "a", "a", "b", "Z", "é", None])
        rows.append((i, pick.choice([text, text, text, "copy of one text " * 9]), source))
    return rows + [(600, None, "a"), (601, "", None), (602, " \n", "only blanks"), (603, "tiny source", "b2")]


def test_differencing_is_tight():
    assert largest_differencing([], 3) == []
    pick = random.Random(1)
    sizes = [pick.randrange(1, 10_000) for _ in range(2_000)]
    sums = [0] * 24
    for size, shard in zip(sizes, largest_differencing(sizes, 24)):
        sums[shard] += size
    assert max(sums) - min(sums) <= 50


def test_shards_balance_bytes_and_keep_equal_texts_together(spark):
    rows = made_up_documents()
    docs = spark.createDataFrame([(*r, 5) for r in rows], "doc_id long, text string, source string, shard int")
    got = balanced_shards(docs, shards=4).collect()
    texts = {i: (t or "").encode() for i, t, _ in rows}
    assert sorted(r["doc_id"] for r in got) == sorted(texts)
    sums, slots, home = defaultdict(int), defaultdict(list), {}
    for r in got:
        text = texts[r["doc_id"]]
        assert (r["size"], r["text_crc32"]) == (len(text) + 8, zlib.crc32(text))
        assert home.setdefault(text, r["shard"]) == r["shard"]
        sums[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert set(sums) == {0, 1, 2, 3} and max(sums.values()) - min(sums.values()) <= 0.01 * sum(sums.values())
    assert balanced_shards(docs.limit(0)).count() == 0


def test_apportionment_equals_seat_by_seat(spark):
    weights = {f"s{i}": w for i, w in enumerate([1, 1, 3, 7.5, 1000, 12, 0, 88, 350])}
    for seats in (1, 10, 250):
        won = dict.fromkeys(weights, 0)
        for _ in range(seats):
            won[min(won, key=lambda k: (-weights[k] / (2 * won[k] + 1), k))] += 1
        rows = spark.createDataFrame([(1, k, float(w), seats) for k, w in weights.items()], "g int, k string, w double, n int")
        assert {r["k"]: r["quota"] for r in apportioned(rows, ["g"], "k", "w", "n").collect()} == won


def targets(sizes, weights=(3, 1, 2)):
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % 3] for i, s in enumerate(order)}
    left, target, open_sources = 1.5 * sum(sizes.values()), {}, set(order)
    while open_sources:
        level = left / sum(weight[s] for s in open_sources)
        full = {s for s in open_sources if level * weight[s] > 2 * sizes[s]}
        if not full:
            return target | {s: level * weight[s] for s in open_sources}
        target |= {s: 2 * sizes[s] for s in full}
        left -= sum(2 * sizes[s] for s in full)
        open_sources -= full
    return target


@pytest.mark.parametrize("sizes", [[10, 1000, 10, 10, 1000], [7, 7, 7, 7, 7], [30, 10, 20, 30, 10], [5, 0, 0, 5]])
def test_targets_of_sources_that_stop_together(spark, sizes):
    want = targets({f"s{i}": n for i, n in enumerate(sizes)})
    rows = spark.createDataFrame([((False, f"s{i}"), n) for i, n in enumerate(sizes)], "origin struct<missing boolean, name string>, source_size long")
    got = source_targets(rows, (3, 1, 2), 1.5, 2.0).collect()
    assert {r["origin"]["name"]: r["target"] for r in got} == pytest.approx(want)


def test_mix_meets_the_targets(spark):
    rows = made_up_documents()
    docs = spark.createDataFrame([(*r, 5) for r in rows], "doc_id long, text string, source string, size int")
    got = {r["doc_id"]: r for r in mixed(docs).collect()}
    size = {i: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t, _ in rows}
    sources = defaultdict(int)
    for i, _, s in rows:
        sources[s] += size[i]
    want, taken = targets(dict(sources)), defaultdict(int)
    assert len(got) == len(rows)
    for i, _, s in rows:
        assert (got[i]["size"], got[i]["source_size"]) == (size[i], sources[s])
        assert got[i]["target"] == pytest.approx(want[s])
        assert 0 <= got[i]["taken"] <= 2 * size[i]
        taken[s] += got[i]["taken"]
    for s, target in want.items():
        assert abs(taken[s] - target) <= max(8, 0.02 * target), s
    again = mixed(docs.repartition(7)).collect()
    assert {r["doc_id"]: r["taken"] for r in again} == {i: r["taken"] for i, r in got.items()}


def test_mix_of_nothing(spark):
    schema = "doc_id long, text string, source string"
    assert mixed(spark.createDataFrame([], schema)).count() == 0
    blank = mixed(spark.createDataFrame([(1, None, None), (None, "", "a")], schema))
    assert [r["taken"] for r in blank.collect()] == [0, 0]
