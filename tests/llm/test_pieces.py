"""Sampled segmentations: exact round trips, right probabilities, same draw for the same row."""

from __future__ import annotations

from collections import Counter
from functools import cache

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from queuelens.llm.pieces import decode, encoder, model_file, sampled_pieces, vocabulary


@cache
def encode():
    return encoder(model_file(), 0.5)


@settings(max_examples=200, deadline=None)
@given(st.text(st.characters(exclude_categories=["Cs"]), max_size=60), st.integers(0, 2**64 - 1))
def test_any_text_comes_back(text, seed):
    ids = encode()([text], np.array([seed], dtype=np.uint64))[0]
    assert decode(model_file(), ids) == text if text else not len(ids)


def test_draws_follow_the_weights_of_whole_segmentations():
    pieces = vocabulary(model_file())[0]
    word, weight = " them", {}

    def walk(start, ids, total):
        if start == len(word):
            weight[tuple(ids)] = total
        for end in range(start + 1, len(word) + 1):
            if found := pieces.get(word[start:end]):
                walk(end, [*ids, found[0]], total * np.exp(0.5 * found[1]))

    walk(0, [], 1.0)
    draws = 40_000
    seeds = np.random.default_rng(1).integers(0, 2**63, draws).astype(np.uint64)
    seen = Counter(tuple(i.tolist()) for i in encode()(["them"] * draws, seeds))
    assert set(seen) <= set(weight)
    for ids, total in weight.items():
        share = total / sum(weight.values())
        assert abs(seen[ids] / draws - share) < 5 * np.sqrt(share / draws) + 1e-4


def test_rows_are_reproducible(spark):
    rows = [(1, "Olá,  mundo ▁\n\n fim "), (2, None), (3, ""), (4, "long " * 30_000), (4, "long " * 30_000), (None, "x\t\x00")]
    docs = spark.createDataFrame([(*r, 3) for r in rows], "doc_id long, text string, n_pieces int")
    one = sorted(map(str, sampled_pieces(docs, model_file()).collect()))
    assert one == sorted(map(str, sampled_pieces(docs.repartition(5), model_file()).collect()))
    got = {r["doc_id"]: r for r in sampled_pieces(docs, model_file()).collect()}
    assert (got[2]["piece_ids"], got[2]["lossless"], got[3]["piece_ids"]) == (None, None, [])
    assert all(got[i]["lossless"] for i in (1, 3, 4, None))
    other = {r["doc_id"]: r for r in sampled_pieces(docs, model_file(), seed=1).collect()}
    assert other[4]["piece_ids"] != got[4]["piece_ids"]
    assert sampled_pieces(docs.limit(0), model_file()).count() == 0
