"""Business keys and ticket keys.

Tables are merged and audited on a *normalised* business key: dates as ISO
text, other parts trimmed and upper-cased, null or missing as empty text.
Joins use the normalised parts as separate columns (so Spark can hash-partition
on them); the pipe-joined text is only for display and evidence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from queuelens.functions.sqltext import name
from queuelens.functions.text import strip_spaces, strip_spaces_sql

# Identity headers of ticket exports, in priority order.
TICKET_ID_HEADERS = (
    "ID", "Id", "ID do caso", "ID Caso", "Número", "Numero", "Número do chamado",
    "Nº do chamado", "Chamado", "Protocolo", "Ticket", "Código", "Codigo",
)


def key_part(col: Column, dtype: T.DataType | None = None) -> Column:
    """One normalised key part as text (never null)."""
    if isinstance(dtype, (T.DateType, T.TimestampType, T.TimestampNTZType)):
        return F.coalesce(F.date_format(col, "yyyy-MM-dd"), F.lit(""))
    return F.coalesce(F.upper(strip_spaces(col.cast("string"))), F.lit(""))


def key_part_sql(column: str, dtype: T.DataType | None = None) -> str:
    """SQL text of :func:`key_part` for the column named ``column``."""
    quoted = name(column)
    if isinstance(dtype, (T.DateType, T.TimestampType, T.TimestampNTZType)):
        return f"coalesce(date_format({quoted}, 'yyyy-MM-dd'), '')"
    return f"coalesce(upper({strip_spaces_sql(f'CAST({quoted} AS STRING)')}), '')"


def key_columns(df: DataFrame, keys: list[str], prefix: str = "_k_") -> tuple[DataFrame, list[str]]:
    """Add one normalised column per key part; missing key columns count as empty."""
    types = {f.name: f.dataType for f in df.schema.fields}
    names = []
    cols = {}
    for k in keys:
        key_name = prefix + k
        names.append(key_name)
        cols[key_name] = F.expr(key_part_sql(k, types[k])) if k in types else F.lit("")
    return df.withColumns(cols), names


def business_key(df: DataFrame, keys: list[str]) -> Column:
    """Pipe-joined display form of the normalised key of ``df``."""
    types = {f.name: f.dataType for f in df.schema.fields}
    parts = [key_part(F.col(k), types[k]) if k in types else F.lit("") for k in keys]
    return F.concat_ws("|", *parts)


def ticket_key(values: Column, headers: Column) -> Column:
    """MD5 of the identity values of a ticket line.

    ``values`` is a ``map<string,string>`` of header to cell text and
    ``headers`` the file's headers in order.  The identity headers present in
    the file are joined with ``|``; when none exists, or all their values are
    blank, every value in header order is used instead.
    """
    ids = F.array(*[F.lit(h) for h in TICKET_ID_HEADERS])
    present = F.filter(ids, lambda h: F.array_contains(headers, h))
    id_vals = F.transform(present, lambda h: F.coalesce(F.element_at(values, h), F.lit("")))
    all_vals = F.transform(headers, lambda h: F.coalesce(F.element_at(values, h), F.lit("")))
    id_blank = F.forall(id_vals, lambda v: strip_spaces(v) == "")
    chosen = F.when((F.size(present) > 0) & ~id_blank, id_vals).otherwise(all_vals)
    return F.md5(F.array_join(chosen, "|"))
