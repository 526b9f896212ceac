"""Splitting one delivered CSV file into rows of cells.

This is the per-file helper that runs inside Spark tasks (see
:mod:`queuelens.sources.reports`).  Row width is data in these reports, so the
file is split exactly as written: blank lines are rows with no cells, trailing
empty cells count, quoted cells may hold delimiters and line breaks.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Iterable, Iterator
from itertools import islice

import pandas as pd

DELIMITERS = (",", ";", "\t", "|")
SNIFF_CHARS = 8192
# The csv module refuses cells over 131,072 characters unless told otherwise.
LONGEST_CELL = 2**31 - 1
# Rows that are handed to Spark together: a report line has over a hundred cells, each a Python object.
FRAME_ROWS = 2_000


def decode(content: bytes) -> str:
    """UTF-8 (a leading BOM removed) when valid, else Latin-1."""
    try:
        text = content.decode("utf-8")
    except UnicodeDecodeError:
        return content.decode("latin-1")
    return text[1:] if text.startswith("\ufeff") else text


def sniff_delimiter(text: str) -> str:
    """The delimiter occurring most often outside quotes in the first 8,192
    characters; comma on a tie or when none occurs."""
    counts = dict.fromkeys(DELIMITERS, 0)
    quoted = False
    for ch in text[:SNIFF_CHARS]:
        if ch == '"':
            quoted = not quoted
        elif not quoted and ch in counts:
            counts[ch] += 1
    best = max(counts.values())
    winners = [d for d, n in counts.items() if n == best]
    if best == 0 or len(winners) > 1:
        return ","
    return winners[0]


def open_rows(content: bytes) -> Iterator[list[str]]:
    """The file's rows one by one; raises where the file can't be split."""
    csv.field_size_limit(LONGEST_CELL)
    text = decode(content)
    return csv.reader(io.StringIO(text, newline=""), delimiter=sniff_delimiter(text), strict=True)


def file_rows(path: str, content: bytes) -> Iterator[tuple]:
    """``path, row_no, cells, error`` of each row, or one row with ``error`` set and no cells.

    The file is split twice: a fault in its last line must show before its first
    row is given out, and holding all rows would take many times the file's size.
    """
    try:
        for _ in open_rows(content):
            pass
    except (csv.Error, ValueError) as exc:
        yield path, 0, None, f"{type(exc).__name__}: {exc}"
        return
    for row_no, cells in enumerate(open_rows(content)):
        yield path, row_no, cells, None


def frames(rows: Iterable[tuple], columns: list[str]) -> Iterator[pd.DataFrame]:
    """Rows as data frames of at most ``FRAME_ROWS`` rows."""
    rows = iter(rows)
    while held := list(islice(rows, FRAME_ROWS)):
        yield pd.DataFrame(held, columns=columns)


def split_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """``mapInPandas`` body: ``(path, content)`` batches to report rows."""
    files = (file for pdf in batches for file in zip(pdf["path"], pdf["content"]))
    rows = (row for path, content in files for row in file_rows(path, bytes(content)))
    yield from frames(rows, ["path", "row_no", "cells", "error"])
