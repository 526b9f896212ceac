"""Record layouts of the four report families.

A report file mixes parameter lines, headers, status blocks and detail rows of
different widths; the row width and fixed cell positions (0-based) identify a
record.  Each function here selects one record kind from the raw report rows
and types its cells.  Every job that precedes the keyed merge carries
``operation, batch_id, path, row_no`` so later steps can pick the latest
delivery per key.

Filters on ``family`` reach the Parquet scan; only the ``cells`` column and
the lineage columns are read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from queuelens.functions.dates import iso_date
from queuelens.functions.numbers import duration_seconds, locale_integer
from queuelens.functions.text import clean_label, identity_of_label, is_blank, strip_spaces
from queuelens.operators.batches import window_columns

LINEAGE = ("operation", "batch_id", "path", "row_no")
# Header words that stand in the agent column of header lines.
AGENT_HEADER_WORDS = ("agent_name_1", "agente", "agent")


def cell(i: int) -> Column:
    """Cell ``i`` of the row (null when the row is shorter)."""
    return F.get(F.col("cells"), i)


def cell_sql(i: int) -> str:
    """SQL text of cell ``i`` (for the parsers, which build SQL text in one call)."""
    return f"get(cells, {i})"


def _lineage() -> list[Column]:
    return [F.col(c) for c in LINEAGE]


def _with_batch_date(df: DataFrame) -> DataFrame:
    return df.withColumn("batch_date", window_columns("batch_id")["batch_date"])


def family_rows(rows: DataFrame, family: str) -> DataFrame:
    return rows.where(F.col("family") == family)


# ---------------------------------------------------------------------------
# Volume report


def volume_detail(rows: DataFrame) -> DataFrame:
    """Volume detail rows (126+ cells, ISO date in cell 36), day and queue cells typed."""
    detail = family_rows(rows, "volume").where(F.size("cells") >= 126)
    typed = detail.select(
        *_lineage(),
        iso_date(cell_sql(36)).alias("day"),
        locale_integer(cell_sql(37)).alias("received"),
        locale_integer(cell_sql(38)).alias("completed"),
        locale_integer(cell_sql(41)).alias("answered_cells"),
        locale_integer(cell_sql(43)).alias("transfers"),
        locale_integer(cell_sql(45)).alias("overflow"),
        duration_seconds(cell_sql(49)).alias("avg_wait_s"),
        duration_seconds(cell_sql(52)).alias("avg_handle_s"),
        cell(96).alias("queue_raw"),
        cell(97).alias("queue_received_raw"),
        clean_label(cell(96)).alias("queue"),
        locale_integer(cell_sql(97)).alias("q_received"),
        locale_integer(cell_sql(98)).alias("q_completed"),
        locale_integer(cell_sql(101)).alias("q_answered"),
        locale_integer(cell_sql(103)).alias("q_transfers"),
        locale_integer(cell_sql(105)).alias("q_overflow"),
        duration_seconds(cell_sql(109)).alias("q_avg_wait_s"),
        duration_seconds(cell_sql(114)).alias("q_total_handle_s"),
        locale_integer(cell_sql(115)).alias("q_false_attempts"),
        locale_integer(cell_sql(117)).alias("q_cancelled"),
        locale_integer(cell_sql(122)).alias("q_service_closed"),
    )
    return typed.where(F.col("day").isNotNull())


DAY_MEASURES = ("received", "completed", "answered_cells", "transfers", "overflow", "avg_wait_s", "avg_handle_s")


def volume_day_rows(rows: DataFrame) -> DataFrame:
    """One row per (file, day, day measures): the per-queue repeats collapsed.

    ``row_no`` is the last line carrying those values.
    """
    detail = volume_detail(rows)
    keys = ["operation", "batch_id", "path", "day", *DAY_MEASURES]
    return detail.groupBy(*keys).agg(F.max("row_no").alias("row_no"))


def status_lines(rows: DataFrame) -> DataFrame:
    """Status-block lines (exactly 11 cells, cell 0 ``Atendidas``), last per file and day."""
    st = family_rows(rows, "volume").where(F.size("cells") == 11)
    st = st.where(F.lower(clean_label(cell(0))) == "atendidas")
    typed = st.select(
        "batch_id",
        "path",
        "row_no",
        iso_date(cell_sql(1)).alias("day"),
        locale_integer(cell_sql(2)).alias("st_answered"),
        locale_integer(cell_sql(4)).alias("st_treated"),
        locale_integer(cell_sql(6)).alias("st_false_attempts"),
        locale_integer(cell_sql(8)).alias("st_cancelled"),
        locale_integer(cell_sql(10)).alias("st_service_closed"),
    ).where(F.col("day").isNotNull())
    measures = ["st_answered", "st_treated", "st_false_attempts", "st_cancelled", "st_service_closed"]
    last = typed.groupBy("batch_id", "path", "day").agg(
        F.max(F.struct("row_no", *measures)).alias("_s")
    )
    return last.select("batch_id", "path", "day", *[F.col(f"_s.{m}").alias(m) for m in measures])


def overlay_status(day_rows: DataFrame, status: DataFrame) -> DataFrame:
    """Apply the status block to volume day rows of the same file.

    ``answered`` becomes status answered + treated when that is positive.
    Cancelled, false attempts and service closed come from the status line:
    0 for a day without one, null when the file has no status block at all.
    ``abandoned`` is cancelled or 0.
    """
    files_with_status = status.select("batch_id", "path").distinct().withColumn("_has_status", F.lit(True))
    joined = day_rows.join(status, ["batch_id", "path", "day"], "left").join(
        files_with_status, ["batch_id", "path"], "left"
    )
    has = F.col("_has_status").isNotNull()
    st_sum = F.coalesce(F.col("st_answered"), F.lit(0)) + F.coalesce(F.col("st_treated"), F.lit(0))

    def from_status(c: str) -> Column:
        return F.when(has, F.coalesce(F.col(c), F.lit(0))).cast("bigint")

    out = joined.withColumns(
        {
            "answered": F.when(st_sum > 0, st_sum).otherwise(F.col("answered_cells")).cast("bigint"),
            "cancelled": from_status("st_cancelled"),
            "false_attempts": from_status("st_false_attempts"),
            "service_closed": from_status("st_service_closed"),
        }
    ).withColumn("abandoned", F.coalesce(F.col("cancelled"), F.lit(0)).cast("bigint"))
    return out.drop("st_answered", "st_treated", "st_false_attempts", "st_cancelled", "st_service_closed", "_has_status")


def day_activity() -> Column:
    """Activity of a volume day: day counts plus status counts (0 if absent)."""
    return (
        F.col("received")
        + F.col("answered_cells")
        + F.col("completed")
        + F.coalesce(F.col("cancelled"), F.lit(0))
        + F.coalesce(F.col("false_attempts"), F.lit(0))
        + F.coalesce(F.col("service_closed"), F.lit(0))
    )


def volume_queue_rows(rows: DataFrame) -> DataFrame:
    """Queue rows of the volume detail: non-blank queue and cell 97 (``0`` counts)."""
    detail = volume_detail(rows).where((F.col("queue") != "") & ~is_blank("queue_received_raw"))
    measures = {
        "received": "q_received",
        "completed": "q_completed",
        "answered": "q_answered",
        "transfers": "q_transfers",
        "overflow": "q_overflow",
        "false_attempts": "q_false_attempts",
        "cancelled": "q_cancelled",
        "service_closed": "q_service_closed",
        "avg_wait_s": "q_avg_wait_s",
        "total_handle_s": "q_total_handle_s",
    }
    typed = detail.select(
        *_lineage(), "day", "queue", *[F.col(v).alias(k) for k, v in measures.items()]
    )
    keys = [c for c in typed.columns if c != "row_no"]
    return typed.groupBy(*keys).agg(F.max("row_no").alias("row_no"))


# ---------------------------------------------------------------------------
# Agent report

AGENT_QUEUE_MEASURES = {
    "calls": (37, "count"),
    "avg_handle_s": (38, "duration"),
    "max_handle_s": (39, "duration"),
    "total_handle_s": (40, "duration"),
    "wrap_avg_s": (41, "duration"),
    "wrap_max_s": (42, "duration"),
    "wrap_total_s": (43, "duration"),
}
AGENT_DAY_TOTALS = {
    "day_calls": (29, "count"),
    "day_avg_handle_s": (30, "duration"),
    "day_max_handle_s": (31, "duration"),
    "day_total_handle_s": (32, "duration"),
    "day_wrap_avg_s": (33, "duration"),
    "day_wrap_max_s": (34, "duration"),
    "day_wrap_total_s": (35, "duration"),
}


def _typed(spec: dict[str, tuple[int, str]]) -> list[Column]:
    out = []
    for name, (pos, kind) in spec.items():
        conv = locale_integer if kind == "count" else duration_seconds
        out.append(conv(cell_sql(pos)).alias(name))
    return out


def day_totals() -> list[Column]:
    """The agent-day totals of a row with ``cells``."""
    return _typed(AGENT_DAY_TOTALS)


def agent_rows(
    rows: DataFrame, allow_blank_queue: bool = False, with_day_totals: bool = False, with_cells: bool = False
) -> DataFrame:
    """Agent detail rows (44+ cells, ISO date in cell 28, a real agent in cell 20).

    Queue measures come from cells 37-43 (the queue's own numbers); the
    agent-day totals repeated on every queue row (cells 29-35) are added only
    on request, and so are the raw ``cells``.
    """
    ag = family_rows(rows, "agent").where(F.size("cells") >= 44)
    cols = [
        *_lineage(),
        iso_date(cell_sql(28)).alias("day"),
        cell(20).alias("agent_raw"),
        clean_label(cell(20)).alias("agent"),
        clean_label(cell(12)).alias("team"),
        clean_label(cell(36)).alias("queue"),
        *_typed(AGENT_QUEUE_MEASURES),
    ]
    if with_day_totals:
        cols += day_totals()
    if with_cells:
        cols.append(F.col("cells"))
    typed = ag.select(*cols)
    typed = typed.select(
        *typed.columns[:6], identity_of_label(F.col("agent")).alias("agent_id"), *typed.columns[6:]
    )
    ok = (
        F.col("day").isNotNull()
        & (F.col("agent") != "")
        & ~F.lower(F.col("agent")).isin(*AGENT_HEADER_WORDS)
    )
    if not allow_blank_queue:
        ok = ok & (F.col("queue") != "")
    return typed.where(ok)


# ---------------------------------------------------------------------------
# Survey reports


def agent_survey_rows(rows: DataFrame) -> DataFrame:
    """Agent-survey answer rows (18+ cells) with a real agent, a question, an
    answer and a positive quantity."""
    sv = family_rows(rows, "agent_survey").where(F.size("cells") >= 18)
    typed = sv.select(
        *_lineage(),
        clean_label(cell(7)).alias("agent"),
        clean_label(cell(10)).alias("script"),
        clean_label(cell(13)).alias("question"),
        clean_label(cell(16)).alias("answer"),
        locale_integer(cell_sql(17)).alias("quantity"),
    )
    typed = typed.withColumn("agent_id", identity_of_label(F.col("agent")))
    ok = (
        (F.col("agent") != "")
        & ~F.lower(F.col("agent")).isin(*AGENT_HEADER_WORDS)
        & (F.col("question") != "")
        & (F.col("answer") != "")
        & (F.col("quantity") > 0)
    )
    return typed.where(ok)


def queue_survey_rows(rows: DataFrame) -> DataFrame:
    """Queue-survey answer rows (25+ cells, ISO date in cell 10) with a queue,
    a question, an answer and a positive quantity."""
    sv = family_rows(rows, "queue_survey").where(F.size("cells") >= 25)
    typed = sv.select(
        *_lineage(),
        iso_date(cell_sql(10)).alias("day"),
        clean_label(cell(11)).alias("queue"),
        clean_label(cell(15)).alias("script"),
        clean_label(cell(18)).alias("question"),
        clean_label(cell(21)).alias("answer"),
        locale_integer(cell_sql(22)).alias("quantity"),
    )
    ok = (
        F.col("day").isNotNull()
        & (F.col("queue") != "")
        & (F.col("question") != "")
        & (F.col("answer") != "")
        & (F.col("quantity") > 0)
    )
    return typed.where(ok)


def with_batch_date(df: DataFrame) -> DataFrame:
    """Add the label date of each row's batch (used to rank deliveries)."""
    return _with_batch_date(df)


__all__ = [
    "agent_rows", "agent_survey_rows", "cell", "day_activity", "overlay_status",
    "queue_survey_rows", "status_lines", "strip_spaces", "volume_day_rows",
    "volume_detail", "volume_queue_rows", "with_batch_date",
]
