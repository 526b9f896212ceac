"""The corpus pipeline on small documents made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline


def test_stages_take_effect(spark, tmp_path):
    pick = random.Random(6)
    words = [f"{a}{b}" for a in ("lor", "ip", "dol", "am", "con") for b in ("em", "sum", "or", "et", "sect")]
    rows, labels = [], []
    for i in range(300):
        text = pick.choices(words, k=40)
        if i % 4 == 0:
            text[5] = "gremlin"
        rows.append((i, " ".join(text) + f" 10.0.0.{i % 250}", "en", pick.choice(["a", "b", None]), 0))
        labels.append((i, 1, int(i % 4 == 0)))
    rows += [(1000 + i, rows[i][1] + " more", "en", "a", 0) for i in range(1, 300, 4)]
    rows += [(2000, None, None, None, None), (2001, "", "en", "a", 0), (None, "no id", "en", "b", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    kept, docs = [], spark.read.parquet(f"{tmp_path}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.saved(stage(spark, docs, str(tmp_path)))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"], name
        kept.append({r["doc_id"]: r["text"] for r in docs.collect()})
    clean = {i for i in range(300) if i % 4}
    assert set(kept[0]) == clean | {1000 + i for i in range(1, 300, 4)} | {2000, 2001, None}
    assert set(kept[1]) == clean | {2000, 2001, None}
    assert set(kept[2]) == set(kept[1]) and all(f"10.0.0.{i % 250}" not in kept[2][i].split() for i in clean)
    assert set(kept[3]) <= clean
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r["doc_id"] for r in pieces} == set(kept[3]) and all(r["lossless"] for r in pieces)
    assert docs.limit(0).count() == corpus_pipeline.STAGES[3][1](spark, docs.limit(0), str(tmp_path)).count() == 0


def test_mix_keeps_documents_whole(spark):
    pick = random.Random(3)
    rows = [(i, " ".join(f"w{i}x{n}" for n in range(pick.choice([30, 400, 900]))), "en", "abc"[i % 3], 0) for i in range(240)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    whole, cut = {(i, text) for i, text, *_ in rows}, dict.fromkeys("abc", 0)
    got = corpus_pipeline.mixed_sources(spark, docs, "").collect()
    for r in got:
        cut[r["source"]] += (r["doc_id"], r["text"]) not in whole
    assert len(got) > 240 and max(cut.values()) <= 1
