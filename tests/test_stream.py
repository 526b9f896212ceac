"""Drop-folder stream: complete deliveries are upserted once, a restart from
the checkpoint adds nothing, and stored rows of other keys stay as stored."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from queuelens.functions.keys import key_columns
from queuelens.sources.files import FAMILY_FILE_NAMES
from queuelens.sources.tables import STORED_AGENT_DAY, read_table
from queuelens.streaming.drop_folder import drop_file_stream, run_drop_folder_ingest
from tests.oracle import data_dir
from tests.test_corrections_and_imports import FILES, agent_line

KEY = ["operation", "day", "agent_id", "team"]


def _keys(df):
    keyed, names = key_columns(df.withColumn("day", F.col("day").cast("string")), KEY)
    return {tuple(r) for r in keyed.select(*names).collect()}


def test_stream_restart_adds_nothing(spark):
    folder = data_dir("sf0.001")
    state = os.path.join(tempfile.mkdtemp(prefix="queuelens-stream-"), "state")
    stored = read_table(spark, folder, STORED_AGENT_DAY)

    first = run_drop_folder_ingest(spark, drop_file_stream(spark, folder), stored, state)
    first_rows = sorted(map(tuple, first.collect()), key=repr)
    again = run_drop_folder_ingest(spark, drop_file_stream(spark, folder), stored, state)
    assert sorted(map(tuple, again.collect()), key=repr) == first_rows

    # One row per normalised key, and every stored key is still present.
    assert len(first_rows) == len(_keys(first))
    assert _keys(stored) <= _keys(first)

    # An upsert keeps one row per stored key and adds one per new key.
    keyed_first, names = key_columns(first.withColumn("day", F.col("day").cast("string")), KEY)
    keyed_stored, _ = key_columns(stored, KEY)
    added = keyed_first.join(keyed_stored.select(*names), names, "left_anti")
    assert added.count() > 0
    assert first.count() == stored.count() + added.count()


def waiting_files():
    """Three made-up deliveries; the last one lacks its volume report."""
    files = []
    for i in range(3):
        lines = []
        for day in range(10, 11 + i):
            own = [10 * i + day, "00:00:10", "00:00:10", "00:01:40", "00:00:00", "00:00:00", "00:00:00"]
            lines.append(",".join(agent_line(f"2026-06-{day}", "Ana Lima", own, "Sac", own)))
        texts = {"volume": "x", "agent": "\n".join(lines), "agent_survey": f"- Dias: 2026-06-{10 + i}\nx"}
        for family, text in texts.items():
            path = f"cc/entrada/{FAMILY_FILE_NAMES[family][:-4]}_{i}.csv"
            files.append((path, dt.datetime(2026, 6, 12, i), len(text), text.encode()))
    return files[:6] + files[7:]


@pytest.mark.parametrize("runs, parts", [
    (1, [[0, 1, 2, 3, 4, 5, 6, 7]]),
    (1, [[6, 4, 2, 0], [7, 5, 3, 1]]),
    (1, [[7, 3, 1, 5], [0, 4, 2, 6]]),
    (2, [[0, 4, 2], [7, 3, 1, 5, 6]]),
    (2, [[3, 4, 5], [6, 7, 0, 1, 2]]),
])
def test_split_and_order_of_the_files_do_not_matter(spark, tmp_path, runs, parts):
    files = waiting_files()
    columns = "operation string, day string, agent_id string, team string, calls string, total_handle_s string"
    stored = spark.createDataFrame([("cc", "2026-06-01", "x", "Sul", "1", "5")], columns)
    for number, part in enumerate(parts):
        frame = spark.createDataFrame([files[i] for i in part], FILES).coalesce(1)
        frame.write.mode("append").parquet(f"{tmp_path}/drop_file.parquet")
        if runs > 1 or number == len(parts) - 1:
            result = run_drop_folder_ingest(spark, drop_file_stream(spark, str(tmp_path)), stored, f"{tmp_path}/state")
    got = {(r["day"].day, r["calls"]) for r in result.collect()}
    # The second delivery corrects the first day; the third is incomplete.
    assert got == {(1, 1), (10, 20), (11, 21)}
    consumed = spark.read.parquet(f"{tmp_path}/state/consumed").select("path").distinct().count()
    archived = spark.read.parquet(f"{tmp_path}/state/archive").select("path").distinct().count()
    assert consumed == archived == 6
