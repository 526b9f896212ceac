"""Licence digests, pseudonyms and chat formatting. All personal data and chats here are made up for the tests."""

from __future__ import annotations

import re
from hashlib import sha256
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from queuelens.llm.chat import chat_digests, escaped, formatted_chats, marked_turns, read_turns, turn_spans, unescaped
from queuelens.llm.licences import BSD_CONDITIONS, BSD_DISCLAIMER, BSD_OPENING, LICENCE_TEXTS, known_licences, licence_scan
from queuelens.llm.pseudonyms import _luhn_digit, permuted, pseudonymised, with_pseudonyms

KEY = b"test key"
# Where Debian systems keep the texts of common licences.
LICENCE_FILES = {
    "Apache-2.0": "Apache-2.0", "GPL-2.0": "GPL-2", "GPL-3.0": "GPL-3", "LGPL-2.1": "LGPL-2.1", "LGPL-3.0": "LGPL-3",
    "MPL-2.0": "MPL-2.0", "CC0-1.0": "CC0-1.0",
}


def test_licences(spark):
    mit = LICENCE_TEXTS["MIT"]
    other = "Copyright (c) 2020 Some Person\n\n" + mit.upper().replace("\n", "  ").replace("SUBLICENSE", "sub-licence") + "\n"
    rows = [
        (1, mit),
        (2, other),
        (3, mit + " And one more condition."),
        (4, "Some prose.\nReleased under the MIT Licence.\nlicensed under CC BY-NC 4.0\nLicensed under MIT"),
        (5, None),
        (6, ""),
        (7, "word " * 50_000),
        (7, "Available only today."),
    ]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, licence string")
    got = licence_scan(docs, known_licences(spark)).collect()
    found = {r["doc_id"]: (r["licence"], r["notices"]) for r in got}
    assert len(got) == len(rows)
    assert found[1] == found[2] == ("MIT", []) and found[3][0] is None
    assert found[4] == (None, ["CC-BY-NC-4.0", "MIT"])
    assert found[5] == found[6] == found[7] == (None, [])
    assert licence_scan(docs.limit(0), known_licences(spark)).count() == 0


def test_licences_as_repositories_hold_them(spark):
    bsd = "\n\n".join([BSD_OPENING, *(f"{n}. {text}" for n, text in enumerate(BSD_CONDITIONS, 1)), BSD_DISCLAIMER])
    gnu = "# it under the terms of the GNU {}General Public License as published by\n# the Free Software Foundation, either version 3 of the License, or"
    cases = [
        ("MIT License\n\nCopyright (c) 2020 Some Person\n\n" + LICENCE_TEXTS["MIT"], "MIT", []),
        ("The MIT License (MIT)\r\n\r\n" + LICENCE_TEXTS["MIT"], "MIT", []),
        ("BSD 3-Clause License\n\nCopyright (c) 2020, A\nAll rights reserved.\n\n" + bsd.replace("the copyright holder nor", "Some Project nor"), "BSD-3-Clause", []),
        ('# Licensed under the Apache License, Version 2.0 (the "License");\n# you may not use', None, ["Apache-2.0"]),
        ("// SPDX-License-Identifier: (MIT OR Apache-2.0)\nint x;", None, ["Apache-2.0", "MIT"]),
        ("/* SPDX-License-Identifier: GPL-2.0-or-later */\nint x;", None, ["GPL-2.0"]),
        (gnu.format(""), None, ["GPL-3.0"]),
        (gnu.format("Lesser "), None, ["LGPL-3.0"]),
    ]
    docs = spark.createDataFrame([(i, text) for i, (text, *_) in enumerate(cases)], "doc_id long, text string")
    got = {r["doc_id"]: (r["licence"], r["notices"]) for r in licence_scan(docs, known_licences(spark)).collect()}
    assert got == {i: (licence, notices) for i, (_, licence, notices) in enumerate(cases)}


def test_licences_do_not_depend_on_line_breaks(spark):
    holder = "Copyright (c) 1999 The Regents of a University.\nAll rights reserved.\n\n"
    regents = "\n\n".join([BSD_OPENING, *(f"{n}. {text}" for n, text in enumerate(BSD_CONDITIONS, 1)), BSD_DISCLAIMER])
    regents = regents.replace("COPYRIGHT HOLDERS AND", "REGENTS AND").replace("COPYRIGHT HOLDER OR", "REGENTS OR")
    texts = {"BSD-3-Clause": holder + regents.replace("the copyright holder nor", "the " + "very long " * 20 + "name nor"), "MIT": LICENCE_TEXTS["MIT"]}
    folder = Path("/usr/share/common-licenses")
    texts |= {name: (folder / file).read_text() for name, file in LICENCE_FILES.items() if (folder / file).exists()}
    rows = []
    for name, text in texts.items():
        unwrapped = "\n".join(" ".join(part.split()) for part in re.split(r"\n\s*\n", text))
        rows += [(name, text), (name, unwrapped), (name, text.replace("\n", "\r\n"))]
    # The licence's appendix filled in.
    rows += [(name, text.replace("[yyyy] [name of copyright owner]", "2020 A")) for name, text in rows if name == "Apache-2.0"]
    got = licence_scan(spark.createDataFrame(rows, "doc_id string, text string"), known_licences(spark)).collect()
    assert len(got) == len(rows) and [r["doc_id"] for r in got if r["licence"] != r["doc_id"]] == []


@pytest.mark.parametrize("size", [1, 2, 3, 10, 97, 1000])
def test_permutation(size):
    images = [permuted(i, size, KEY, "t") for i in range(size)]
    assert all(0 <= i < size for i in images)
    assert sorted(images) == list(range(size))
    assert size == 1 or all(i != image for i, image in enumerate(images))


def test_pseudonyms_keep_formats_and_links():
    card = "4111 1111 1111 111" + _luhn_digit("411111111111111")
    text = f"Ann.b7@mail.example.com, +1 (588) 555-1833 or 10.20.30.40. Card {card}; born 1990-02-28, 31/12/1999; 078-05-1120"
    new, counts = pseudonymised(text, KEY)
    assert counts == {"email": 1, "phone": 1, "ip": 1, "card": 1, "date": 2, "social": 1}
    shape = re.sub(r"[a-z]", "a", re.sub(r"[A-Z]", "A", re.sub(r"\d+(?=[.]|$)|\d", "9", new)))
    assert shape == re.sub(r"[a-z]", "a", re.sub(r"[A-Z]", "A", re.sub(r"\d+(?=[.]|$)|\d", "9", text)))
    for value in ("Ann.b7", "588", "10.20.30.40", card, "1990-02-28", "31/12/1999", "078-05-1120"):
        assert value not in new
    digits = re.sub(r"\D", "", re.search(r"Card ([\d ]+)", new)[1])
    assert _luhn_digit(digits[:-1]) == digits[-1]
    assert pseudonymised("again 10.20.30.40", KEY)[0].split()[1] in new
    assert pseudonymised(text, b"other")[0] != new


def test_secrets_are_replaced_to_their_end():
    # Invented secrets, none of them in use.
    secrets = ["hunter2secret!x9", "sk-proj-a1B2c3D4e5", "ghp_16charsOfNothing", "eyJhbGci.eyJzdWIi.c2lnbmVk", "name7@place.of.work", "aB3" * 90]
    for secret in secrets:
        for text in (f"password={secret} end", f"api_key: '{secret}', end", f'{{"token": "{secret}"}}'):
            new, counts = pseudonymised(text, KEY)
            start = text.index(secret)
            value = new[start : start + len(secret)]
            assert counts == {"secret": 1} and new == text.replace(secret, value)
            assert re.sub(r"[^\W_]", "", value) == re.sub(r"[^\W_]", "", secret)
            assert sum(a == b for a, b in zip(value, secret) if a.isalnum()) <= 0.25 * len(secret)
    assert "horse" not in pseudonymised('secret = "correct horse battery"', KEY)[0]
    assert pseudonymised("password: ********", KEY) == ("password: ********", {})


def test_long_email_names_are_replaced_to_their_end():
    # An address made up for the test.
    name = "anna.lima" * 30
    new, counts = pseudonymised(f"write to {name}@example.org now", b"key")
    hidden = new.removeprefix("write to ").removesuffix("@example.org now")
    assert counts == {"email": 1} and len(hidden) == len(name)
    parts = [(name[i : i + 9], hidden[i : i + 9]) for i in range(0, len(name), 9)]
    assert all(a != b and a[4] == b[4] == "." for a, b in parts)


def test_month_first_dates():
    new, counts = pseudonymised("02/14/1985", KEY)
    month, day, _ = map(int, new.split("/"))
    assert counts == {"date": 1} and new != "02/14/1985" and month <= 12 < day
    assert pseudonymised("13/14/1985", KEY) == ("13/14/1985", {})


def test_a_day_has_one_pseudonym_in_every_notation():
    def replaced(text: str) -> tuple[int, ...]:
        new, counts = pseudonymised(text, KEY)
        assert counts == {"date": 1} and new != text
        return tuple(map(int, re.findall(r"\d+", new)))

    year, month, day = replaced("1985-02-14")
    assert replaced("02/14/1985") == replaced("2/14/1985") == (month, day, year) and replaced("14.02.1985") == (day, month, year)
    year, month, day = replaced("1985-07-03")
    assert replaced("3/7/1985") == replaced("03/07/1985") == (day, month, year) and day <= 12


@pytest.mark.parametrize(
    "kind, text",
    [
        ("account", "GB82 WEST 1234 5698 7654 32"), ("account", "DE89370400440532013000"), ("taxpayer", "529.982.247-25"),
        ("ip", "2001:db8::8a2e:370:7334"), ("phone", "2125550123"), ("secret", "Bearer abc.DEF-123456789_xyz"),
    ],
)
def test_pseudonyms_are_valid_again(kind, text):
    # The well-known sample values of these formats, not those of real people.
    new, counts = pseudonymised(f"see {text}, twice: {text}", KEY)
    one, two = new.removeprefix("see ").split(", twice: ")
    assert counts == {kind: 2} and one == two != text
    again, counts = pseudonymised(one, KEY)
    assert counts == {kind: 1} and again != one
    if kind != "ip":
        assert re.sub(r"[^\W_]", "x", one) == re.sub(r"[^\W_]", "x", text)


def test_what_is_no_personal_data_stays():
    for text in (
        "GB83 WEST 1234 5698 7654 32", "529.982.247-26", "at 12:34:56", "add::bad", "1125550123", "a bearer responsibilities", "1/2/3",
        "Version 2.0.1", "4111111111111112", "300.1.1.1", "2021-02-30", "a@b", "call 12 34", "", "3.14159265358979"):
        assert pseudonymised(text, KEY) == (text, {})


def test_pseudonyms_of_odd_rows(spark):
    rows = [(1, None), (2, ""), (3, "x " * 60_000 + "10.0.0.1"), (3, "10.0.0.1"), (None, "10.0.0.1")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, replaced int")
    got = with_pseudonyms(docs, KEY).collect()
    assert [r["text"] for r in got[:2]] == [None, ""]
    assert len({r["text"].split()[-1] for r in got[2:]}) == 1 and got[4]["replaced"] == {"ip": 1}
    assert with_pseudonyms(docs.limit(0), KEY).count() == 0


PARTS = ["[INST]", "[/INST]", "</s>", "\\", "[", "<", "a", "\n", "/INST]", "INST]", "/s>"]
controls = st.lists(st.sampled_from(PARTS), max_size=8).map("".join)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["user", "assistant", ""]), controls), max_size=5))
def test_formatting_is_reversible(turns):
    formatted, spans = turn_spans(marked_turns, turns)
    assert read_turns(formatted) == turns
    assert [unescaped(formatted[a:b]) for a, b in spans] == [text for _, text in turns]
    assert all(unescaped(escaped(text)) == text for _, text in turns)


def test_templates_that_rewrite_history_are_detected(spark):
    def only_last_is_open(turns):
        return "".join(f"<{text}>" for _, text in turns[:-1]) + "".join(f"({text})" for _, text in turns[-1:])

    turns = [("user", "a"), ("assistant", "b")]
    assert turn_spans(only_last_is_open, turns) == ("<a>(b)", None)
    rows = [(1, 1, "assistant", "b"), (1, 0, "user", "a"), (2, 0, "user", None), (3, None, None, "x"), (3, 5, "assistant", "é</s>")]
    rows = spark.createDataFrame([(*r, 9) for r in rows], "conv_id long, turn long, role string, text string, formatted int")
    assert {r["conv_id"]: r["stable"] for r in formatted_chats(rows, only_last_is_open).collect()} == {1: False, 2: True, 3: False}
    got = {r["conv_id"]: r for r in formatted_chats(rows).collect()}
    assert got[1]["formatted"] == "[INST]user[/INST]a</s>[INST]assistant[/INST]b</s>"
    assert [unescaped(got[3]["formatted"][s["start"] : s["end"]]) for s in got[3]["loss_spans"]] == ["é</s>"]
    read = {r["conv_id"]: r for r in chat_digests(rows).collect()}
    assert (read[1]["n_turns"], read[1]["loss_chars"], read[3]["loss_chars"]) == (2, 1, 5)
    assert read[1]["turns_sha256"] == sha256(b"user\na\nassistant\nb\n").hexdigest()
    assert read[3]["loss_sha256"] == sha256("é</s>".encode()).hexdigest()
    assert got[2]["loss_spans"] == [] and formatted_chats(rows.limit(0)).count() == 0
