"""Staffing, overviews and exports against results worked out by hand.

The operations, agents and figures here are made up for the tests.
"""

from __future__ import annotations

import csv
import datetime as dt

from pyspark.sql import functions as F
from queuelens.plans import exports, overviews, staffing, volume
from queuelens.sources.tables import report_rows
from tests.oracle import data_dir


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def test_handling_index_compares_within_queues(spark):
    columns = "operation string, day date, agent_id string, queue string, calls long, total_handle_s long"
    rows = [
        ("cc", day("2026-06-01"), "ANA", "Sac", 10, 1000), ("cc", day("2026-06-02"), "RUI", " SAC", 10, 3000),
        ("cc", day("2026-06-02"), "EVA", "Vendas", 5, 50), ("cc", day("2026-06-03"), "EVA", "Sac", 0, 900),
        ("cc", day("2026-07-01"), "ANA", "Sac", 3, 0),
    ]
    got = {(r["month"], r["agent_id"]): tuple(r)[3:] for r in staffing.agent_handling_index(spark.createDataFrame(rows, columns)).collect()}
    assert got == {
        ("2026-06", "ANA"): (10, 100.0, 200.0, 0.5), ("2026-06", "RUI"): (10, 300.0, 200.0, 1.5),
        ("2026-06", "EVA"): (5, 10.0, 10.0, 1.0), ("2026-07", "ANA"): (3, 0.0, 0.0, None),
    }


def test_team_stints(spark):
    rows = [
        ("cc", "ANA", day("2026-06-01"), "Sul", 5), ("cc", "ANA", day("2026-06-01"), "Norte", 5),  # a tie
        ("cc", "ANA", day("2026-06-04"), "norte ", 2), ("cc", "ANA", day("2026-06-05"), "", 1),
        ("cc", "ANA", day("2026-06-06"), "Norte", 1), ("cc", "ANA", day("2026-06-06"), "Sul", 0),
    ]
    days = spark.createDataFrame(rows, "operation string, agent_id string, day date, team string, calls long")
    got = sorted(tuple(r)[2:] for r in staffing.agent_team_history(days).collect())
    assert got == [
        (day("2026-06-01"), day("2026-06-04"), "NORTE", 2, 7, False),
        (day("2026-06-05"), day("2026-06-05"), "", 1, 1, False),
        (day("2026-06-06"), day("2026-06-06"), "NORTE", 1, 1, True),
    ]


def test_forecast_is_as_good_as_the_weekday_mean(spark):
    as_of = day("2026-06-07")
    days = volume.volume_queue_day(report_rows(spark, data_dir("sf0.01"))).select("operation", F.upper("queue").alias("queue"), "day", "received")
    held = days.toPandas()
    forecast = staffing.forecast_queue_day(days, as_of).toPandas()
    queues = held[(held.day <= as_of) & (held.day > as_of - dt.timedelta(28))]
    assert len(forecast) == 14 * len(queues[["operation", "queue"]].drop_duplicates())
    assert forecast.expected_received.notna().all() and (forecast.expected_received >= 0).all()
    plain = queues.assign(weekday=[d.weekday() for d in queues.day]).groupby(["operation", "queue", "weekday"]).received.mean()
    both = forecast.merge(held, on=["operation", "queue", "day"]).dropna(subset=["received"])
    means = [plain.get((r.operation, r.queue, r.day.weekday()), 0) for r in both.itertuples()]
    assert len(both) and (both.expected_received - both.received).abs().sum() <= 1.1 * (both.received - means).abs().sum()
    # Later figures change nothing.
    past = staffing.forecast_queue_day(days.where(F.col("day") <= as_of), as_of).toPandas()
    order = ["operation", "queue", "day"]
    assert past.sort_values(order).round(6).values.tolist() == forecast.sort_values(order).round(6).values.tolist()


def test_forecast_with_gaps(spark):
    rows = [("cc", "Sac", day("2026-06-01"), 8), ("cc", "Nova", day("2026-06-02"), None), ("cc", "Velha", day("2026-05-01"), 9)]
    forecast = staffing.forecast_queue_day(
        spark.createDataFrame(rows, "operation string, queue string, day date, received long"), day("2026-06-07")
    )
    got = {(r["queue"], r["day"]): r["expected_received"] for r in forecast.collect()}
    assert len(got) == 28 and {queue for queue, _ in got} == {"SAC", "NOVA"}
    assert {key: value for key, value in got.items() if value} == {("SAC", day("2026-06-08")): 8.0, ("SAC", day("2026-06-15")): 8.0}


def test_missing_periods(spark):
    def ranges(*rows):
        return spark.createDataFrame([(op, day(a), day(b)) for op, a, b in rows], "operation string, first_day date, last_day date")

    covered = {
        "volume": ranges(("cc", "2026-06-01", "2026-06-01"), ("cc", "2026-06-02", "2026-06-02"), ("cc", "2026-06-05", "2026-06-05")),
        # The long range hides the end of the short one inside it.
        "agent_survey": ranges(("cc", "2026-06-02", "2026-06-08"), ("cc", "2026-06-03", "2026-06-04"), ("cc", "2026-06-10", "2026-06-10")),
        "agent": ranges(("dd", "2026-06-01", "2026-06-01")),
    }
    got = sorted((r["operation"], r["family"], r["first_day"].day, r["last_day"].day, r["days"]) for r in overviews.missing_report_periods(covered).collect())
    assert got == [
        ("cc", "agent", 1, 10, 10), ("cc", "agent_survey", 1, 1, 1), ("cc", "agent_survey", 9, 9, 1),
        ("cc", "volume", 3, 4, 2), ("cc", "volume", 6, 10, 5),
        ("dd", "agent_survey", 1, 1, 1), ("dd", "volume", 1, 1, 1),
    ]


def test_monthly_report(spark):
    def frame(columns, *rows):
        return spark.createDataFrame(list(rows), columns)

    june = day("2026-06-01")
    report = overviews.monthly_report(
        frame("operation string, day date, received long, answered long, abandoned long", ("cc", june, 10, 9, 1), ("cc", day("2026-06-02"), 30, 15, 3)),
        frame("operation string, day date, agent_id string, calls long, total_handle_s long", ("cc", june, "ANA", 2, 10), ("cc", june, "ANA", 3, 40), ("dd", june, "RUI", 0, 0)),
        frame("operation string, day date, responses long, score_sum double", ("cc", june, 3, 12.0), ("cc", june, 1, 2.0)),
        frame(
            "source_file string, created_day date, same_day_close boolean",
            ("cc/chamados/a.csv", june, True), ("cc/chamados/b.csv", june, False), ("cc/chamados/b.csv", None, False), ("cc/x.csv", day("2026-05-31"), True),
        ),
    )
    got = {(r["operation"], r["month"]): tuple(r)[2:] for r in report.collect()}
    assert got == {
        ("cc", "2026-05"): (None,) * 11 + (1, 1.0),
        ("cc", "2026-06"): (2, 40, 24, 4, 0.6, 0.1, 1, 5, 10.0, 4, 3.5, 2, 0.5),
        ("dd", "2026-06"): (None,) * 6 + (1, 0, None) + (None,) * 4,
    }


def test_exported_files_hold_their_tables(spark, tmp_path):
    columns = "operation string, day date, label string, answer_rate double, wait_s double"
    rows = [
        ("cc", day("2026-06-02"), 'a;"b"\nc', 0.12345, 2.5), ("cc", day("2026-06-01"), " x ", None, -1.0),
        ("d/d", day("2026-06-01"), None, 1.0, 1234.567),
    ]
    table = spark.createDataFrame(rows, columns)
    tables = dict.fromkeys(exports.BI_FILES.values(), table) | {"dim_agent": table.where("operation = 'cc'")}
    operations = table.select("operation").distinct()
    written = exports.export_bi_package(tables, operations, str(tmp_path), dict.fromkeys(tables, ["operation", "day"]))
    counts = {(r["operation"], r["file_name"]): r["rows"] for r in written.collect()}
    assert len(counts) == 36 and counts["d/d", "dim_atendentes.csv"] == 0 and counts["cc", "dim_atendentes.csv"] == 2
    assert len(list(tmp_path.glob("*/*"))) == 36

    def read(path):
        content = (tmp_path / path).read_bytes()
        assert content.startswith(b"\xef\xbb\xbf")
        return list(csv.reader(content.decode("utf-8-sig").splitlines(keepends=True), delimiter=";"))

    header = ["operation", "day", "label", "answer_rate", "wait_s"]
    assert read("cc/f_indicadores_gerais.csv") == [
        header, ["cc", "2026-06-01", " x ", "", "-1,0"], ["cc", "2026-06-02", 'a;"b"\nc', "0,1234", "2,5"],
    ]
    assert read("d%2Fd/f_css_atendente.csv") == [header, ["d/d", "2026-06-01", "", "1,0", "1234,57"]]
    assert read("d%2Fd/dim_atendentes.csv") == [header]


def test_export_inventory(spark):
    def file(path, hour, content):
        return (path, dt.datetime(2026, 6, 1, hour), len(content), content)

    files = [
        file("cc/saida/1/dim_atendentes.csv", 1, b"a;b\n1;2\n"),
        file("cc/saida/2/dim_atendentes.csv", 2, b'\xef\xbb\xbfa;b\r\n\r\n"1\n\n;";2\r\n;\r\n'),
        file("cc/saida/1/f_css_atendente.csv", 1, b" \n \n"),
        file("cc/saida/1/f_volume_fila_diario.csv", 1, b""),
        file("cc/saida/1/old_f_volume_geral_diario.csv", 1, b"a\n1\n"),
        file("dd/saida/log.txt", 1, b"x"),
    ]
    inventory = exports.export_inventory(spark.createDataFrame(files, "path string, modified_at timestamp, size_bytes long, content binary"))
    got = {(r["operation"], r["table_name"]): (r["status"], r["rows"], r["size_bytes"], r["path"]) for r in inventory.collect()}
    assert len(got) == 36
    created = {key: value for key, value in got.items() if value[0] == "ok"}
    assert created == {
        ("cc", "dim_atendentes"): ("ok", 2, len(files[1][3]), files[1][0]),
        ("cc", "f_css_atendente"): ("ok", 0, 4, files[2][0]),
        ("cc", "f_volume_fila_diario"): ("ok", 0, 0, files[3][0]),
    }
    assert set(got.values()) - set(created.values()) == {("not created", 0, None, None)}
