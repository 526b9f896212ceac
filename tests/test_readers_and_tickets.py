"""Readers keep every row of awkward files, and ticket jobs give hand-worked results.

The files, tickets and deliveries here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import io
import zipfile

import pandas as pd
import pytest

from queuelens.operators.batches import report_day_parameter
from queuelens.operators.sinks import warehouse_names
from queuelens.sources.csv_rows import FRAME_ROWS, open_rows, split_batches
from queuelens.sources.curated import best_parse
from queuelens.streaming.drop_folder import drop_file_stream


def test_very_long_cells_are_read():
    long = "x" * 200_000
    assert list(open_rows(f'a,"{long}"\n'.encode())) == [["a", long]]
    assert best_parse(f"a;b\n1;{long}\n".encode())[0] == [["a", "b"], ["1", long]]


def test_large_reports_are_read_in_pieces():
    lines = b"a,b\n\n" * FRAME_ROWS
    files = pd.DataFrame({"path": ["x", "y", "z"], "content": [lines, lines + b'"never closed', b"1,"]})
    frames = list(split_batches(iter([files])))
    assert [len(f) for f in frames] == [FRAME_ROWS, FRAME_ROWS, 2]
    rows = pd.concat(frames)
    assert rows["row_no"].tolist() == [*range(2 * FRAME_ROWS), 0, 0] and rows["cells"].iloc[1] == []
    assert rows["error"].notna().sum() == 1 and rows["cells"].iloc[-1] == ["1", ""]


def test_one_short_line_keeps_the_separator():
    rows, _, delimiter = best_parse(b"day;calls;queue\n1;2;3\n4;5\n6;7;8\n")
    assert (delimiter, rows[2]) == (";", ["4", "5"])


def test_warehouse_names():
    long = "n" * 70
    names = ["Ação  (%)", "acao", "2nd", "", "%", long, long, "acao_2"]
    got = warehouse_names(names)
    assert got == ["acao", "acao_2", "c_2nd", "campo", "campo_2", "n" * 63, "n" * 61 + "_2", "acao_2_2"]
    assert len(set(got)) == len(got) and max(map(len, got)) == 63


def test_day_parameters(spark):
    files = {
        "one": ["- Dias:   2026-06-14", "- Fila: x"],
        "all": ["- Dias: All"],
        "several": ["- Dias: 2026-05-01 a", "2026-05-31", "- Fila: 2026-01-01"],
        "blank": ["- Dias:", "- Fila: x"],
        "other": ["- Day: 1999-12-31"],
        "none": ["Fila", "x"],
    }
    rows = [(path, i, [line]) for path, lines in files.items() for i, line in enumerate(lines)]
    got = report_day_parameter(spark.createDataFrame(rows, "path string, row_no long, cells array<string>")).collect()
    assert {r["path"]: (r["value"], r["status"], r["day"]) for r in got} == {
        "one": ("2026-06-14", "explicit_day", dt.date(2026, 6, 14)),
        "all": ("All", "accumulated", None),
        "several": ("2026-05-01 a\n2026-05-31", "multi_day", None),
        "blank": ("", "no_date", None),
        "other": ("1999-12-31", "explicit_day", dt.date(1999, 12, 31)),
        "none": ("", "not_found", None),
    }


@pytest.mark.parametrize("parts", [1, 2])
def test_the_stream_reads_tables_of_several_files(spark, tmp_path, parts):
    rows = [(f"cc/entrada/{i}.csv", dt.datetime(2026, 6, 1), 1, b"x") for i in range(4)]
    files = spark.createDataFrame(rows, "path string, modified_at timestamp, size_bytes bigint, content binary")
    files.repartition(parts).write.parquet(f"{tmp_path}/drop_file.parquet")
    seen = []
    query = drop_file_stream(spark, str(tmp_path)).writeStream.foreachBatch(lambda df, _: seen.extend(df.collect()))
    query.option("checkpointLocation", f"{tmp_path}/state").trigger(availableNow=True).start().awaitTermination()
    assert len(seen) == 4
