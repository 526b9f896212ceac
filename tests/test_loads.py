"""Loads into warehouse folders: ledger, repeated loads, faulty tables, and the raw archive."""

from __future__ import annotations

import datetime as dt

from queuelens.operators.loads import create_loaded, read_loaded
from queuelens.plans.deliveries import append_archive, read_archive
from queuelens.plans.warehouse import load_tables
from queuelens.sources.tables import LOAD_LOG

LEDGER = (
    "log_id long, operation string, load_id string, source_file string, table_name string, mode string, "
    "status string, message string, loaded_at timestamp, rows_read long, rows_written long"
)
NOW = dt.datetime(2026, 7, 1)


def test_tables_load_once_and_apart(spark, tmp_path):
    old = ("cc", "l0", "t.csv", "t", "append", "ok", None, NOW, 1, 1)
    spark.createDataFrame([(7, *old)], LEDGER).write.parquet(f"{tmp_path}/{LOAD_LOG}")
    create_loaded(spark.createDataFrame([("1", "a", "x")], "day string, who string, note string"), f"{tmp_path}/known", "day")
    rows = spark.createDataFrame([("1", " A ", "5"), ("2", "b", "6")], "day string, who string, calls string")
    tables = {
        "faulty": (rows.unionAll(rows), "upsert", ["day", "who"], "day"),
        "known": (rows, "novas_chaves", ["day", "who"], "day"),
        "new": (rows, "upsert", ["day", "who"], "day"),
    }
    for load_id in ("l1", "l2"):
        load_tables(spark, tables, str(tmp_path), load_id, NOW)
        known = read_loaded(spark, f"{tmp_path}/known").select("day", "who", "note", "calls").collect()
        assert sorted(map(tuple, known)) == [("1", "a", "x", None), ("2", "b", None, "6")]
        assert sorted(map(tuple, read_loaded(spark, f"{tmp_path}/new").collect())) == [("1", " A ", "5"), ("2", "b", "6")]
    log = spark.read.parquet(f"{tmp_path}/{LOAD_LOG}").where("log_id > 7").orderBy("log_id").collect()
    assert [(r["log_id"], r["load_id"], r["table_name"], r["status"], r["rows_read"], r["rows_written"]) for r in log] == [
        (8, "l1", "faulty", "erro", 4, 0), (9, "l1", "known", "ok", 2, 1), (10, "l1", "new", "ok", 2, 2),
        (11, "l2", "faulty", "erro", 4, 0), (12, "l2", "known", "ok", 2, 0), (13, "l2", "new", "ok", 2, 2),
    ]
    assert log[1]["message"] == "1 row(s) ignored" and "repeat the key" in log[0]["message"]


def test_archive_takes_content_once(spark, tmp_path):
    name = "cc/entrada/Relatorio {}.csv"
    lines = spark.createDataFrame(
        [(name.format(i), j, "agent", day, f"hash {i}", ["a", str(j)]) for i, day in ((1, NOW.date()), (2, None)) for j in (0, 1)],
        "path string, row_no long, family string, batch_date date, sha256 string, cells array<string>",
    )
    archive = f"{tmp_path}/archive"
    assert append_archive(lines.where("sha256 = 'hash 1'"), archive) == 2
    assert append_archive(lines, archive) == 2
    assert append_archive(lines, archive) == 0
    assert sorted(map(str, read_archive(spark, archive).collect())) == sorted(map(str, lines.collect()))
