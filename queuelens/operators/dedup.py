"""Latest version per business key.

Cumulative exports repeat a day in many deliveries and the latest delivery
corrects the earlier ones.  The winner per key is the row with the greatest
``(batch date known, batch date, batch_id, path, row_no)``: unknown batch
dates rank lowest and the file position breaks ties.

Implemented as one grouped ``max_by`` rather than a window: the
aggregate is partial, so every task reduces its rows to one per key before the
shuffle and a key repeated in a third of all rows still costs one row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from queuelens.functions.keys import key_columns

DELIVERY_ORDER = ("batch_date", "batch_id", "path", "row_no")


def delivery_order(df: DataFrame, order: tuple[str, ...] = DELIVERY_ORDER) -> Column:
    """Ordering struct for ``max``: unknown dates rank lowest."""
    fields = []
    for name in order:
        if name in df.columns:
            if name == order[0]:
                fields.append(F.col(name).isNotNull().alias(f"_has_{name}"))
            fields.append(F.col(name).alias(f"_o_{name}"))
    return F.struct(*fields)


def keep_latest(df: DataFrame, keys: list[str], order: tuple[str, ...] = DELIVERY_ORDER) -> DataFrame:
    """One row per normalised key: the latest by ``order``.

    Text key parts are compared trimmed and upper-cased, dates as ISO text, and
    a null part equals a null part.
    """
    keyed, knames = key_columns(df, keys)
    payload = F.struct(*[F.col(c) for c in df.columns])
    best = keyed.groupBy(*knames).agg(F.max_by(payload, delivery_order(df, order)).alias("_w"))
    return best.select("_w.*")
