"""Curated CSV read back under the encoding and separator that explain it."""

from __future__ import annotations

import os
import tempfile

from queuelens.sources.curated import best_parse, read_curated_csv

# Made-up table rows with an accented label, a decimal comma and an empty cell.
HEADER = ["operation", "day", "queue", "answer_rate"]
ROWS = [
    ["cc001-001", "2026-06-01", "Atenção", "0,9333"],
    ["cc001-001", "2026-06-02", "SAC GERAL", ""],
    ["cc001-002", "2026-06-02", "Financeiro; Cobrança", "1,0"],
]


def _render(delimiter: str) -> str:
    def quote(cell: str) -> str:
        return f'"{cell}"' if delimiter in cell or "," in cell else cell

    return "\r\n".join(delimiter.join(quote(c) for c in r) for r in [HEADER, *ROWS]) + "\r\n"


def test_best_parse_finds_encoding_and_separator():
    for encoding, delimiter in (("utf-8-sig", ";"), ("cp1252", ","), ("utf-8-sig", "\t"), ("latin-1", "|")):
        rows, _, found = best_parse(_render(delimiter).encode(encoding))
        assert found == delimiter
        assert rows[0] == HEADER
        assert rows[1:] == ROWS


def test_read_curated_csv_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="queuelens-curated-")
    cases = {"a.csv": ("utf-8-sig", ";"), "b.csv": ("cp1252", ","), "sub/c.csv": ("utf-8", "\t")}
    for name, (encoding, delimiter) in cases.items():
        os.makedirs(os.path.dirname(os.path.join(folder, name)), exist_ok=True)
        with open(os.path.join(folder, name), "wb") as fh:
            fh.write(_render(delimiter).encode(encoding))
    open(os.path.join(folder, "empty.csv"), "wb").close()
    for name, content in (("odd.csv", b"a;b\n1;2;3;4\n"), ("broken.csv", b'"a;b\n1;2')):
        with open(os.path.join(folder, name), "wb") as fh:
            fh.write(content)
    got = {row["path"].rsplit("/", 1)[1]: row for row in read_curated_csv(spark, folder).collect()}
    assert got["odd.csv"]["values"] == {"a": "1", "b": "2"} and got["odd.csv"]["extra"] == ["3", "4"]
    assert got["broken.csv"]["error"] and got["broken.csv"]["values"] is None
    got = read_curated_csv(spark, folder).where("path not like '%/odd.csv' and error is null").collect()
    assert len(got) == len(ROWS) * len(cases)
    for row in got:
        assert row["values"] == dict(zip(HEADER, ROWS[row["line"]]))
