"""Lexical search against plain Python over a small table."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from queuelens.llm import lexical
from queuelens.llm.lexical import best_documents

DOCS = "doc_id long, text string, rank string, item_id string"


def terms(text):
    found = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in found]


def expected(docs, items, k):
    counts = [(i, Counter(terms(text))) for i, text in docs]
    counts = [(i, c) for i, c in counts if c]
    number, length = len(counts), sum(c.total() for _, c in counts)
    having = Counter(t for _, c in counts for t in c)
    out = []
    for item, asked in items.items():
        ranked = []
        for doc, c in counts:
            longer = 75 + 25 * c.total() * number // length
            score = 0
            for t in asked:
                weight = math.floor(1000 * math.log((2 * number + 2) / (2 * having[t] + 1)))
                score += weight * (10**9 * c[t] // (1000 * c[t] + 12 * longer))
            if score > 0 and doc is not None:
                ranked.append((-score, doc))
        out += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(ranked)[:k], 1)]
    return sorted(out)


def made_up_documents():
    """Invented texts with many ties, copies, blank texts and one very long one."""
    pick = random.Random(8)
    words = ["Rio", "rio", "CASA", "é1", "É1", "2024", "日本", "a_b", *[f"w{i}" for i in range(40)]]
    rows = [(i, " ".join(pick.choices(words, k=pick.choice([1, 4, 50])))) for i in range(500)]
    rows += [(500 + i, "the same rio w1 w2") for i in range(200)]
    return rows + [(800, None), (801, ""), (802, "-- !"), (None, "rio w3"), (3, "w3 rio"), (803, "w5 " * 40_000)]


@pytest.mark.parametrize("entries, scores", [(1_000_000, 4_000_000), (12, 7)])
def test_ranking_equals_plain_python(spark, monkeypatch, entries, scores):
    monkeypatch.setattr(lexical, "INDEX_ENTRIES", entries)
    monkeypatch.setattr(lexical, "SCORES", scores)
    rows = made_up_documents()
    items = [(1, "Rio rio W1"), (2, "unseen words"), (3, None), (4, "日本 é1 w7 w8 w9"), (None, "w1"), (5, "w1 a"), (5, "w2"), (5, "w2")]
    docs = spark.createDataFrame([(*r, "x", "y") for r in rows], DOCS).repartition(6)
    asked = spark.createDataFrame([(*r, 9) for r in items], "item_id long, text string, doc_id int")
    want = expected(rows, {1: terms("rio rio w1"), 2: terms("unseen words"), 4: terms(items[3][1]), 5: ["w1", "a", "w2"]}, 20)
    assert sorted(tuple(r) for r in best_documents(docs, asked).collect()) == want


def test_search_of_nothing(spark):
    docs, items = "doc_id long, text string", "item_id string, text string"
    some = spark.createDataFrame([(1, "a b")], docs), spark.createDataFrame([("q", "a")], items)
    none = spark.createDataFrame([], docs), spark.createDataFrame([], items)
    assert best_documents(none[0], some[1]).count() == 0
    assert best_documents(some[0], none[1]).count() == 0
    assert best_documents(*none).count() == 0
    assert [tuple(r) for r in best_documents(*some).collect()] == [("q", 1, 1, 287 * (10**9 // 2200))]
