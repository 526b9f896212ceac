"""Exported tables loaded by key, with faulty files refused."""

from __future__ import annotations

import datetime as dt

from queuelens.plans.curated_loads import load_curated


def test_files_apply_in_order_and_faulty_ones_are_refused(spark, tmp_path):
    volume, agents = "f_volume_geral_diario", "dim_atendentes"
    files = [
        (f"cc/saida/2/{volume}.csv", 2, "﻿Data;Observação\n2026-06-01;\n\n2026-06-02\n".encode()),
        (f"cc/saida/1/{volume}.csv", 1, "data,calls,observação\n2026-06-01,5,\"a, b\"\n".encode("latin-1")),
        (f"cc/saida/3/{volume}.csv", 3, b"data;calls\n2026-06-01;9\n2026-06-02;1;1\n"),
        (f"cc/saida/4/{volume}.csv", 4, b"day;calls\n2026-06-01;9\n"),
        (f"cc/saida/1/{agents}.csv", 1, b"atendente_id|nome\n a1 |x\nA1|y\n"),
        (f"cc/saida/2/{agents}.csv", 2, b"atendente_id|nome\na1|x\n|\n"),
        (f"cc/saida/3/{agents}.csv", 3, b"atendente_id|nome\n"),
        (f"cc/saida/4/{agents}.csv", 4, b" \n"),
        ("cc/saida/1/run.csv", 1, b"data\n1\n"),
    ]
    rows = [(path, dt.datetime(2026, 6, day), content) for path, day, content in files]
    frame = spark.createDataFrame(rows, "path string, modified_at timestamp, content binary")
    got = sorted(map(tuple, load_curated(frame, f"{tmp_path}/w").collect()))
    assert got == [
        ("cc", volume, "2026-06-01", {"data": "2026-06-01", "calls": "5", "observacao": ""}, files[0][0]),
        ("cc", volume, "2026-06-02", {"data": "2026-06-02", "observacao": ""}, files[0][0]),
    ]
    log = {r["path"]: (r["message"], r["rows_read"], r["rows_written"]) for r in spark.read.parquet(f"{tmp_path}/w/curated_log").collect()}
    assert log == {
        files[0][0]: ("", 2, 2),
        files[1][0]: ("", 1, 1),
        files[2][0]: ("a line is longer than the header", 0, 0),
        files[3][0]: ("key column missing: data", 0, 0),
        files[4][0]: ("a key is repeated", 2, 0),
        files[5][0]: ("a key is blank", 2, 0),
        files[6][0]: ("", 0, 0),
    }
    assert load_curated(frame.limit(0), f"{tmp_path}/none").count() == 0
