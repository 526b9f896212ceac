"""Near-duplicate groups against a brute-force comparison of all pairs."""

from __future__ import annotations

import random
import re

import pytest

from queuelens.llm.minhash import near_duplicates
from queuelens.llm import minhash


def expected(rows, words, percent):
    sets = {}
    for doc, text in rows:
        found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
        runs = {tuple(found[i : i + words]) for i in range(len(found) - words + 1)}
        sets[doc] = runs or ({tuple(found)} if found else set())
    root = {doc: doc for doc in sets}

    def top(doc):
        while root[doc] != doc:
            doc = root[doc]
        return doc

    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= percent * len(sets[a] | sets[b]):
                low, high = sorted((top(a), top(b)))
                root[high] = low
    return {(doc, len(s), top(doc), doc == top(doc)) for doc, s in sets.items()}


def made_up_texts(seed=3):
    """Invented texts: copies, texts with some words changed, chains of changes and odd cases."""
    pick = random.Random(seed)
    words = [f"w{i}" for i in range(3000)]
    rows = [(900, None), (901, ""), (902, " \t\n"), (903, "One two"), (904, "one  TWO\n"), (905, "two one"), (906, "É é")]
    rows += [(907, "É é É"), (908, "é É é"), (909, "same " * 5000), (910, "same " * 70)]
    for group in range(12):
        text = pick.choices(words, k=pick.choice([7, 30, 120, 400]))
        for copy in range(8):
            rows.append((group * 10 + copy, pick.choice([" ", "\n"]).join(text)))
            if copy % 2:
                for _ in range(pick.choice([1, 1, 2, 6])):
                    text = list(text)
                    text[pick.randrange(len(text))] = pick.choice(words)
    pick.shuffle(rows)
    return rows


@pytest.mark.parametrize("words,percent", [(3, 85), (5, 80)])
def test_groups_equal_brute_force(spark, words, percent):
    rows = made_up_texts()
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, component_id int, bands string")
    got = near_duplicates(docs, words, percent)
    assert {tuple(r) for r in got.collect()} == expected(rows, words, percent)


def test_large_groups_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(minhash, "BLOCK_CLASSES", 3)
    rows = made_up_texts(4)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {tuple(r) for r in near_duplicates(docs, 3, 85).collect()} == expected(rows, 3, 85)


def test_empty_table_repeated_rows_and_missing_ids(spark):
    schema = "doc_id long, text string"
    assert near_duplicates(spark.createDataFrame([], schema)).count() == 0
    docs = spark.createDataFrame([(2, "a b"), (2, "a b"), (1, "a b"), (None, "a b")], schema)
    got = sorted(map(tuple, near_duplicates(docs).collect()), key=str)
    assert got == [(1, 1, 1, True), (2, 1, 1, False), (2, 1, 1, False), (None, 1, None, True)]
