"""Changed days, reported totals and imports, against results worked out by hand.

The reports, agents and deliveries here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import glob

import pytest

from queuelens.operators.loads import create_loaded, read_loaded, upsert_loaded
from queuelens.operators.merge import DuplicateKeyError
from queuelens.plans.pipelines import judged_batches, waiting_batches
from queuelens.plans.volume import batch_volume_days, volume_day
from queuelens.sources.files import FAMILY_FILE_NAMES

ROWS = "operation string, batch_id string, family string, path string, row_no long, cells array<string>"
FILES = "path string, modified_at timestamp, size_bytes bigint, content binary"


def agent_line(day: str, agent: str, totals: list, queue: str, own: list, team: str = "Sul") -> list[str]:
    """Cells of one queue line of an agent report: totals in cells 29-35, the queue's own in 37-43."""
    cells = [""] * 44
    cells[12], cells[20], cells[28], cells[36] = team, agent, day, queue
    cells[29:36], cells[37:44] = map(str, totals), map(str, own)
    return cells


def test_a_load_rewrites_only_its_days(spark, tmp_path):
    columns = "day string, agent string, calls string, note string"
    create_loaded(spark.createDataFrame([("2026-06-01", "a", "1", "x"), ("2026-06-02", "a", "2", "x")], columns), f"{tmp_path}/t", "day")
    untouched = glob.glob(f"{tmp_path}/t/*=2026-06-01/*.parquet")
    load = spark.createDataFrame([("2026-06-02", " A ", "9"), ("2026-06-03", "b", "3")], "day string, agent string, calls string")
    for _ in range(2):
        assert upsert_loaded(load, f"{tmp_path}/t", ["day", "agent"], "day") == 2
        assert sorted(map(tuple, read_loaded(spark, f"{tmp_path}/t").collect())) == [
            ("2026-06-01", "a", "1", "x"), ("2026-06-02", " A ", "9", "x"), ("2026-06-03", "b", "3", None),
        ]
    assert untouched and glob.glob(f"{tmp_path}/t/*=2026-06-01/*.parquet") == untouched
    with pytest.raises(DuplicateKeyError):
        upsert_loaded(load.unionAll(load), f"{tmp_path}/t", ["day", "agent"], "day")


def test_waiting_deliveries_of_one_folder_are_judged_alone(spark):
    files = []
    for i, parameter in enumerate(["2026-06-10", "All", "2026-06-09"]):
        for family, text in {"volume": "x", "agent": "x", "agent_survey": f"- Dias: {parameter}\nx"}.items():
            path = f"cc/entrada/{FAMILY_FILE_NAMES[family][:-4]}_{i}.csv"
            files.append((path, dt.datetime(2026, 6, 12, i), len(text), text.encode()))
    rows = waiting_batches(spark.createDataFrame(files, FILES))
    assert rows.select("batch_id").distinct().count() == 3
    already = spark.createDataFrame([("cc", dt.date(2026, 6, 9))], "operation string, day date")
    got = {r["delivery"]: r["status"] for r in judged_batches(rows, already).collect()}
    assert got == {1: "imported", 2: "no_explicit_day", 3: "already_imported"}
