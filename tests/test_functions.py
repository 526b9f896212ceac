"""Cell parsers against plain-Python statements of the same rules, on small
hand-made inputs that include the odd cases the exports contain."""

from __future__ import annotations

import datetime as dt
import re
import unicodedata

from pyspark.sql import functions as F

from queuelens.functions.dates import iso_date, mixed_timestamp
from queuelens.functions.numbers import duration_seconds, format_hms, locale_integer, locale_number
from queuelens.functions.scores import answer_score, score_class
from queuelens.functions.text import agent_identity, clean_label
from queuelens.functions.text import is_blank, strip_spaces
from queuelens.operators.batches import window_columns

SQL_TEXT_FORMS = {
    locale_number, locale_integer, duration_seconds, iso_date, strip_spaces, is_blank, answer_score, score_class,
}


def _apply(spark, values, fn, dtype="string"):
    """``fn`` over the values, given as a Column and, where the function also
    takes SQL text, as the column name; both forms must agree."""
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    rows = df.select("i", fn(F.col("v")).alias("out")).orderBy("i").collect()
    out = [r["out"] for r in rows]
    if fn in SQL_TEXT_FORMS:
        by_text = [r["out"] for r in df.select("i", fn("v").alias("out")).orderBy("i").collect()]
        assert by_text == out
    return out


def _py_number(text):
    if text is None:
        return 0.0
    t = text.replace("%", "").replace(".", "").replace(",", ".")
    t = re.sub(r"[^0-9.\-]", "", t)
    if re.fullmatch(r"-?(\d+\.?\d*|\.\d+)", t):
        return float(t)
    return 0.0


def _py_duration(text):
    if text is None or not text.strip():
        return 0
    parts = text.strip().split(":")
    if len(parts) > 3:
        return 0
    total = 0
    for p in parts:
        if not re.fullmatch(r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*", p):
            return 0
        total = total * 60 + int(float(p))
    return total


def _py_label(text):
    if text is None:
        return ""
    folded = "".join(c for c in unicodedata.normalize("NFKD", text) if not unicodedata.combining(c))
    return " ".join(folded.split())


def _py_identity(text):
    up = _py_label(text).upper()
    kept = re.sub(r"[^A-Z0-9 ]", "", up)
    return re.sub(r" +", "_", kept).strip("_")


NUMBERS = ["1.234", "1.5", "93,33%", "0", "", None, "abc", "-7", "2,5", "2,500", "1.234.567", " 12 ", "3,5%"]
DURATIONS = ["00:01:05", "25:00:00", "1:2:3:4", "abc", "", None, "90", "1:30", "1.9", "00:00:0x", " 01:00:00 "]
# Made-up agent names with the accents, case and spacing the exports show.
LABELS = ["  José  da  Silva ", "JOÃO\tPEDRO", "Ana-Lúcia O'Neil", None, "", "ﬁnal ½", "Çé  ç"]


def test_locale_numbers(spark):
    got = _apply(spark, NUMBERS, locale_number)
    assert got == [_py_number(v) for v in NUMBERS]
    ints = _apply(spark, NUMBERS, locale_integer)
    assert ints == [int(round(_py_number(v))) for v in NUMBERS]
    assert ints[:3] == [1234, 15, 93]


def test_integer_rounds_half_to_even(spark):
    assert _apply(spark, ["2,5", "3,5", "-2,5"], locale_integer) == [2, 4, -2]


def test_durations(spark):
    got = _apply(spark, DURATIONS, duration_seconds)
    assert got == [_py_duration(v) for v in DURATIONS]
    assert got[:3] == [65, 90000, 0]


def test_labels_and_identity(spark):
    assert _apply(spark, LABELS, clean_label) == [_py_label(v) for v in LABELS]
    assert _apply(spark, LABELS, agent_identity) == [_py_identity(v) for v in LABELS]
    assert _apply(spark, ["  José  da  Silva "], agent_identity) == ["JOSE_DA_SILVA"]


def test_label_is_idempotent(spark):
    once = _apply(spark, LABELS, clean_label)
    assert _apply(spark, once, clean_label) == once


def test_scores_and_classes(spark):
    answers = ["5", "4", "3", "3.5", "2", "1", "0", "6", "N/A", "4,5", "Sim", " 4 ", None]
    scores = _apply(spark, answers, answer_score)
    assert scores == [5.0, 4.0, 3.0, 3.5, 2.0, 1.0, 0.0, 6.0, None, None, None, 4.0, None]
    classes = _apply(spark, scores, score_class, "double")
    assert classes == [
        "positive", "positive", "neutral", "negative", "negative", "negative", "invalid",
        "invalid", "invalid", "invalid", "invalid", "positive", "invalid",
    ]


def test_blank_and_strip(spark):
    texts = ["", "  ", "\u00a0x\t", None, "a b"]
    assert _apply(spark, texts, strip_spaces) == ["", "", "x", None, "a b"]
    assert _apply(spark, texts, is_blank) == [True, True, False, True, False]


def test_format_hms_unbounded_hours(spark):
    got = _apply(spark, [0, 65, 3600 * 30 + 61, None], format_hms, "bigint")
    assert got == ["00:00:00", "00:01:05", "30:01:01", "00:00:00"]


def test_iso_and_mixed_dates(spark):
    assert _apply(spark, ["2026-06-14", "2026-02-30", " 2026-06-01 ", "14/06/2026", None], iso_date) == [
        dt.date(2026, 6, 14), None, dt.date(2026, 6, 1), None, None,
    ]
    texts = [
        "2026-06-14", "2026/6/4 8:05", "14/06/2026 10:11:12", "4-6-2026", "14.06.2026 10:11:12.345",
        "31/02/2026", "hoje", "",
    ]
    got = _apply(spark, texts, mixed_timestamp)
    assert got == [
        dt.datetime(2026, 6, 14), dt.datetime(2026, 6, 4, 8, 5), dt.datetime(2026, 6, 14, 10, 11, 12),
        dt.datetime(2026, 6, 4), dt.datetime(2026, 6, 14, 10, 11, 12), None, None, None,
    ]


def test_batch_windows(spark):
    labels = ["op/14_06_2026", "op/2026-06-14", "op/06_2026", "op/2026_02", "op/31_02_2026", "op/reprocessamento"]
    df = spark.createDataFrame([(b,) for b in labels], "batch_id string")
    rows = {r["batch_id"]: r for r in df.select("batch_id", *[c.alias(k) for k, c in window_columns(F.col("batch_id")).items()]).collect()}
    by_text = {r["batch_id"]: r for r in df.select("batch_id", *[c.alias(k) for k, c in window_columns("batch_id").items()]).collect()}
    assert by_text == rows
    assert rows["op/14_06_2026"]["window_start"] == dt.date(2026, 6, 1)
    assert rows["op/14_06_2026"]["window_end"] == dt.date(2026, 6, 14)
    assert rows["op/2026-06-14"]["batch_date"] == dt.date(2026, 6, 14)
    assert rows["op/06_2026"]["window_end"] == dt.date(2026, 6, 30)
    assert rows["op/2026_02"]["window_end"] == dt.date(2026, 2, 28)
    assert rows["op/31_02_2026"]["granularity"] == "day" and rows["op/31_02_2026"]["batch_date"] is None
    assert rows["op/reprocessamento"]["granularity"] is None
