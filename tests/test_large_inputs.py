"""Steps whose memory or time must not grow faster than the input."""

from __future__ import annotations

import os

import pandas as pd

from queuelens.functions.numbers import duration_seconds_sql
from queuelens.plans import agents, csat, layouts, pipelines, volume
from queuelens.sources import csv_rows, reports
from queuelens.sources.tables import report_rows


def test_files_are_dealt_by_size(spark, monkeypatch):
    monkeypatch.setattr(reports, "TASK_BYTES", 100)
    # Files made up for the test.
    files = spark.createDataFrame([(f"{i}.csv", bytearray(b"a,b\n" * 10)) for i in range(20)], "path string, content binary").coalesce(1)
    rows = reports.scan_csv_rows(files)
    assert rows.rdd.getNumPartitions() == 8
    assert rows.count() == 200


def test_agent_rows_are_dealt_before_they_are_collapsed(spark):
    columns = ", ".join(f"{c} string" for c in ("batch_id", "path", *agents.AGENT_QUEUE_KEY))
    rows = spark.createDataFrame([("b", "p", "o", "d", "a", "t", "q", n) for n in (1, 2)], f"{columns}, row_no long")
    collapsed = agents.collapsed_agent_rows(rows)
    plan = collapsed._jdf.queryExecution().executedPlan().toString()
    assert plan.rindex("HashAggregate") < plan.index("Exchange")
    assert [r["row_no"] for r in collapsed.collect()] == [2]


def test_history_parses_each_report_once(spark, monkeypatch):
    parsed = []

    def counted(module, name):
        read = getattr(module, name)
        monkeypatch.setattr(module, name, lambda *args: parsed.append(name) or read(*args))

    for module, name in ((agents, "windowed_agent_rows"), (csat, "batch_agent_survey"), (csat, "batch_queue_survey")):
        counted(module, name)
    for module in (agents, pipelines):
        monkeypatch.setattr(module, "cut_lineage", lambda df: df)
    rows = report_rows(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    tables = pipelines.history_tables(rows, rows.select("batch_id").where("false"))
    assert list(tables) == list(pipelines.HISTORY_KEYS)
    assert sorted(parsed) == ["batch_agent_survey", "batch_queue_survey", "windowed_agent_rows"]


RAW = "operation string, batch_id string, family string, path string, row_no long, cells array<string>"


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_labels_are_folded_once(spark):
    raw = spark.createDataFrame([], RAW)
    for parse in (layouts.agent_rows, layouts.agent_survey_rows, layouts.queue_survey_rows):
        assert _plan(parse(raw)).count("ArrowEvalPython") == 1


def test_a_duration_is_read_from_its_cell_once():
    assert duration_seconds_sql("cell").count("cell") == 1


def test_volume_lines_are_parsed_once(spark):
    raw = spark.createDataFrame([], RAW)
    for parse in (volume.batch_volume_days, volume.batch_queue_days):
        assert "ArrowEvalPython" not in _plan(parse(raw))


def test_wide_report_lines_leave_in_small_frames():
    # A file made up for the test.
    file = pd.DataFrame({"path": ["a.csv"], "content": [b"1,2;" * 60 + b"\n"]})
    file["content"] = file["content"].map(lambda line: line * 5_000)
    sizes = [len(frame) for frame in csv_rows.split_batches(iter([file]))]
    assert sum(sizes) == 5_000 and max(sizes) <= 2_000
