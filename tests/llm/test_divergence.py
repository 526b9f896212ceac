"""Source divergences against plain Python over a small table."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from queuelens.llm import divergence
from queuelens.llm.divergence import source_divergence

SCHEMA = "text string, lang string, source string, term string, value int"


def expected(rows, least, most):
    counts, documents, groups = defaultdict(Counter), defaultdict(Counter), set()
    for text, lang, source in rows:
        lang, source = lang or "", source or ""
        found = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")
        found = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in found]
        groups.add((lang, source))
        counts[lang, source].update(found)
        documents[lang].update(set(found))
    out = set()
    for lang in {g[0] for g in groups}:
        kept = [t for t, n in documents[lang].items() if n >= least]
        sources = [s for l, s in groups if l == lang]

        def shares(count):
            total = sum(count[t] for t in kept) + 2 * len(kept)
            return {t: 1 + 10**9 * (count[t] + 2) // total for t in kept}

        share = {s: shares(counts[lang, s]) for s in sources}
        usual = shares(sum((counts[lang, s] for s in sources), Counter()))
        for s, p in share.items():
            apart = {o: sum((p[t] - q[t]) ** 2 // (p[t] + q[t]) for t in kept) for o, q in share.items() if o != s}
            above = {t: (p[t] - usual[t]) ** 2 // (p[t] + usual[t]) for t in kept if counts[lang, s][t] and p[t] > usual[t]}
            for part, values, end in (("pair", apart, None), ("term", above, most)):
                best = sorted(values.items(), key=lambda x: (-x[1], x[0].encode()))[:end]
                out |= {(lang, s, part, item, value, i) for i, (item, value) in enumerate(best, 1)}
    return out


def made_up_documents():
    """Invented texts in two languages, one source holding a third of them."""
    pick = random.Random(3)
    words = ["Água", "água", "ÁGUA", "rio", "RIO", "x1y", "é_é", "日本", "\U0001f600", "the", "a-b", *[f"w{chr(97 + i)}" for i in range(20)]]
    rows = []
    for i in range(400):
        source = pick.choice(["big", "big", "b", "c", "É", None, ""])
        text = " ".join(pick.choices(words, range(len(words), 0, -1), k=pick.choice([1, 5, 60])))
        rows.append((text, pick.choice(["pt", "pt", "ja", None]), source))
    return rows + [(None, "pt", "no text"), ("only once", "xx", "a"), ("", "xx", "b"), ("w " * 50_000, "pt", "long")] + rows[:50]


def test_divergence_equals_plain_python(spark, monkeypatch):
    rows = made_up_documents()
    docs = spark.createDataFrame([(*r, "clash", 5) for r in rows], SCHEMA).repartition(5)
    got = [tuple(r) for r in source_divergence(docs, least=10, most=4).collect()]
    assert len(got) == len(set(got))
    assert set(got) == expected(rows, 10, 4)


def test_spilled_stripes_merge(spark):
    import pyarrow as pa

    batch = pa.RecordBatch.from_pydict(
        {"lang_id": [0, 0, 0], "source_id": [0, 1, 0], "text": ["b a b", "A c", None]},
        pa.schema([("lang_id", pa.int32()), ("source_id", pa.int32()), ("text", pa.string())]),
    )
    spilled = [r for b in (batch, batch) for out in divergence._folded(iter([b])) for r in out.to_pylist()]
    spilled.sort(key=lambda r: (r["lang"], r["term"]))
    batches = [pa.RecordBatch.from_pylist([r], next(divergence._folded(iter([batch]))).schema) for r in spilled]
    merged = [r for out in divergence._merged(2)(iter(batches)) for r in out.to_pylist()]
    assert [(r["term"], r["documents"], dict(zip(r["sources"], r["counts"]))) for r in merged] == [
        (b"a", 4, {0: 2, 1: 2}),
        (b"b", 2, {0: 4}),
        (b"c", 2, {1: 2}),
    ]


def test_shares_stay_exact_beyond_long_products():
    import numpy as np

    counts = [0, 1, 9_223_372_036, 5_000_000_000_000]
    total, terms = 9_000_000_000_000_00, 7_000_000
    got = divergence.shares(np.array(counts), np.array(total), terms)
    assert got.tolist() == [1 + 10**9 * (c + 2) // (total + 2 * terms) for c in counts]


def test_divergence_of_nothing(spark):
    assert source_divergence(spark.createDataFrame([], SCHEMA)).count() == 0
