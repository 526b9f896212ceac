"""Format-preserving pseudonyms for personal data, by a keyed Feistel permutation.

A value found in a text is validated, turned into a number among all values of
its format, permuted there with a secret key, and written in the same format.
Equal values get equal pseudonyms in every document, and different ones stay
different.
"""

from __future__ import annotations

import re
import warnings
from bisect import bisect_left
from collections.abc import Callable, Iterator
from datetime import date
from functools import cache
from hashlib import blake2b
from ipaddress import IPv6Address
from math import isqrt

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from queuelens.sources.tables import read_table

ROUNDS = 8
KEY_SETTING = "spark.queuelens.pseudonymKey"
# Characters of a name or secret that are permuted together. More would outgrow the digests that mix them.
PART = 64


def permuted(value: int, size: int, key: bytes, tweak: str) -> int:
    """A keyed permutation of the numbers below ``size``; with size > 1 no number is its own image.

    Two halves are mixed in ``ROUNDS`` Feistel rounds, and results beyond
    ``size`` go round again, which keeps the map one-to-one. That alone would
    leave a few numbers in place. So a number moves to its neighbour in the
    permuted order: forward, one step on, and back.
    """
    side = isqrt(size - 1) + 1

    def mixed(turn: int, half: int) -> int:
        word = f"{tweak}|{size}|{turn}|{half}".encode()
        return int.from_bytes(blake2b(word, key=key, digest_size=32).digest())

    def forward(number: int) -> int:
        left, right = divmod(number, side)
        for turn in range(ROUNDS):
            left, right = right, (left + mixed(turn, right)) % side
        number = left * side + right
        return number if number < size else forward(number)

    def back(number: int) -> int:
        left, right = divmod(number, side)
        for turn in reversed(range(ROUNDS)):
            left, right = (right - mixed(turn, left)) % side, left
        number = left * side + right
        return number if number < size else back(number)

    return back((forward(value) + 1) % size)


def _luhn_digit(digits: str) -> str:
    """The check digit that completes ``digits``."""
    total = 0
    for place, digit in enumerate(reversed(digits)):
        number = int(digit) * (2 if place % 2 == 0 else 1)
        total += number - 9 if number > 9 else number
    return str(-total % 10)


def _refilled(shape: str, characters: str) -> str:
    """``shape`` with its letters and digits replaced, in order, by ``characters``."""
    rest = iter(characters)
    return "".join(next(rest) if c.isalnum() else c for c in shape)


def _by_class(text: str, key: bytes, tweak: str) -> str:
    """Permute a text among all texts with the same kinds of characters in the same places."""
    kinds = ("0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")
    places = [next((k for k in kinds if c in k), c) for c in text]
    number, size = 0, 1
    for c, kind in zip(text, places):
        number, size = number * len(kind) + kind.index(c), size * len(kind)
    number, out = permuted(number, size, key, tweak), []
    for kind in reversed(places):
        number, digit = divmod(number, len(kind))
        out.append(kind[digit])
    return "".join(reversed(out))


def _in_parts(text: str, key: bytes, tweak: str) -> str:
    """Permute a text of any length by class, each part depending on the one before it."""
    before, new = "", ""
    for start in range(0, len(text), PART):
        part = text[start : start + PART]
        new += _by_class(part, key, f"{tweak}{before}")
        before = part
    return new


def _card(match: re.Match, key: bytes) -> str | None:
    digits = re.sub(r"\D", "", match.group())
    if not 13 <= len(digits) <= 19 or _luhn_digit(digits[:-1]) != digits[-1]:
        return None
    body = digits[0] + _by_class(digits[1:-1], key, "card")
    return _refilled(match.group(), body + _luhn_digit(body))


def _phone(match: re.Match, key: bytes) -> str | None:
    text = match.group()
    country = re.match(r"\+\d{1,3}(?=\D)|", text).group()
    digits = re.sub(r"\D", "", text[len(country) :])
    if not 7 <= len(digits) <= 12:
        return None
    # The first digit stays within 2 to 9, as area codes do.
    first, rest = int(digits[0]), int(digits[1:])
    if first < 2:
        return country + _refilled(text[len(country) :], _by_class(digits, key, "phone"))
    place = permuted((first - 2) * 10 ** (len(digits) - 1) + rest, 8 * 10 ** (len(digits) - 1), key, "phone")
    return country + _refilled(text[len(country) :], str(place + 2 * 10 ** (len(digits) - 1)))


def _address(match: re.Match, key: bytes) -> str | None:
    parts = [int(p) for p in match.group().split(".")]
    if max(parts) > 255:
        return None
    place = permuted(int.from_bytes(bytes(parts)), 2**32, key, "ip")
    return ".".join(map(str, place.to_bytes(4)))


def _social(match: re.Match, key: bytes) -> str | None:
    area, group, serial = (int(p) for p in match.group().split("-"))
    if area in (0, 666) or area >= 900 or not group or not serial:
        return None
    areas = [a for a in range(1, 900) if a != 666]
    place = permuted((areas.index(area) * 99 + group - 1) * 9999 + serial - 1, len(areas) * 99 * 9999, key, "social")
    place, serial = divmod(place, 9999)
    area, group = divmod(place, 99)
    return f"{areas[area]:03}-{group + 1:02}-{serial + 1:04}"


@cache
def _days(late: bool) -> list[int]:
    """Ordinals of the days after the 12th of their month, or of the others.

    A date moves within its half, as only days after the 12th tell month-first
    dates from day-first ones. So a day has one pseudonym in every notation.
    """
    days = range(date(1900, 1, 1).toordinal(), date(2099, 12, 31).toordinal() + 1)
    return [day for day in days if (date.fromordinal(day).day > 12) == late]


def _day(match: re.Match, key: bytes) -> str | None:
    text = match.group()
    one, two, three = (int(n) for n in re.findall(r"\d+", text))
    if re.match(r"\d{4}", text):
        order, parts = "ymd", (one, two, three)
    elif two > 12:
        order, parts = "mdy", (three, one, two)
    else:
        order, parts = "dmy", (three, two, one)
    try:
        day = date(*parts).toordinal()
    except ValueError:
        return None
    days = _days(parts[2] > 12)
    if not days[0] <= day <= days[-1]:
        return None
    new = date.fromordinal(days[permuted(bisect_left(days, day), len(days), key, "date")])
    width = 2 if len(text) == 10 else 1
    written = {"y": str(new.year), "m": f"{new.month:0{width}}", "d": f"{new.day:0{width}}"}
    return re.search(r"\D", text).group().join(written[part] for part in order)


def _taxpayer(match: re.Match, key: bytes) -> str | None:
    """A Brazilian taxpayer number, whose last two digits check the others."""

    def completed(digits: str) -> str:
        for _ in range(2):
            total = sum(int(d) * weight for d, weight in zip(reversed(digits), range(2, 12)))
            digits += str(total * 10 % 11 % 10)
        return digits

    digits = re.sub(r"\D", "", match.group())
    if completed(digits[:9]) != digits:
        return None
    return _refilled(match.group(), completed(_by_class(digits[:9], key, "taxpayer")))


def _account(match: re.Match, key: bytes) -> str | None:
    """An international bank account number, whose third and fourth characters check the others."""

    def remainder(country: str, check: str, account: str) -> int:
        return int("".join(str(int(c, 36)) for c in account + country + check)) % 97

    text = match.group().replace(" ", "")
    country, check, account = text[:2], text[2:4], text[4:]
    if remainder(country, check, account) != 1:
        return None
    new = _by_class(account, key, f"account {country}")
    return _refilled(match.group(), f"{country}{98 - remainder(country, '00', new):02}{new}")


def _long_address(match: re.Match, key: bytes) -> str | None:
    try:
        place = int(IPv6Address(match.group()))
    except ValueError:
        return None
    return str(IPv6Address(permuted(place, 2**128, key, "ip")))


def _email(match: re.Match, key: bytes) -> str | None:
    name, _, domain = match.group().rpartition("@")
    return f"{_in_parts(name, key, 'email')}@{domain}"


def _secret(match: re.Match, key: bytes) -> str | None:
    value = match.group("value")
    new = _in_parts(value, key, "secret")
    return match.group("lead") + new if new != value else None


_SECRET_NAME = r"(?i:password|passwd|secret|token|api_?key)[\"']?\s*[=:]\s*"

# Each kind with its pattern and the function that checks a match and replaces it. Earlier kinds go first.
KINDS: list[tuple[str, str, Callable[[re.Match, bytes], str | None]]] = [
    ("secret", r"(?P<lead>\b(?:AKIA|ASIA))(?P<value>[A-Z0-9]{16})\b", _secret),
    # In quotes up to the closing one, else up to white space or a quote that ends a word.
    ("secret", rf"(?P<lead>{_SECRET_NAME}(?P<quote>[\"']))(?P<value>(?:\\.|(?!(?P=quote))[^\\\n]){{8,}})(?=(?P=quote))", _secret),
    ("secret", rf"(?P<lead>{_SECRET_NAME}[\"']?)(?P<value>(?:[^\s\"']|[\"'](?=\w)){{8,}})", _secret),
    ("secret", r"(?P<lead>\b(?i:bearer)\s+)(?P<value>(?=\S*\d)[\w.~+/=-]{16,})", _secret),
    ("email", r"(?<![\w.+-])[A-Za-z0-9][A-Za-z0-9._%+-]*@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", _email),
    ("date", r"(?<![\w.-])(?:\d{4}([-/])\d{2}\1\d{2}|\d{1,2}([-/.])\d{1,2}\2\d{4})(?![\w-])", _day),
    ("social", r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])", _social),
    ("ip", r"(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?![\w]|\.\d)", _address),
    # At least three groups with a digit somewhere, which names in code don't have.
    ("ip", r"(?<![\w:.])(?=[A-Fa-f:]*\d)(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}(?![\w:]|\.\d)", _long_address),
    ("account", r"(?<![\w-])[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![\w-])", _account),
    ("taxpayer", r"(?<![\w.-])\d{3}\.\d{3}\.\d{3}-\d{2}(?![\w-])", _taxpayer),
    ("card", r"(?<![\w+-])\d(?:[ -]?\d){12,18}(?![\w-])", _card),
    ("phone", r"(?<![\w+])\+\d{1,3}[ .-]?(?:\(\d{1,4}\)|\d{1,4})(?:[ .-]?\d{2,4}){2,4}(?!\w)", _phone),
    ("phone", r"(?<![\w+])(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\w)", _phone),
    # Ten digits in a row, where area code and exchange start as they must.
    ("phone", r"(?<![\w+.,-])[2-9]\d{2}[2-9]\d{6}(?![\w-]|[.,]\d)", _phone),
]
_COMPILED = [(kind, re.compile(pattern), replace) for kind, pattern, replace in KINDS]
# A text without these has nothing to find.
_HINTS = re.compile(r"\d[\d ().-]{5}|@|(?i:passw|secret|token|api_?key|bearer)|A[KS]IA|\d[/.]\d|[A-Z]{2}\d\d|:[0-9A-Fa-f]*:")


def pseudonymised(text: str, key: bytes) -> tuple[str, dict[str, int]]:
    """The text with personal data replaced, and how many values of each kind were."""
    if not _HINTS.search(text):
        return text, {}
    found: list[tuple[int, int, str, str]] = []
    for kind, pattern, replace in _COMPILED:
        if kind == "email" and "@" not in text:
            continue
        for match in pattern.finditer(text):
            start, end = match.span()
            if not any(a < end and start < b for a, b, _, _ in found):
                new = replace(match, key)
                if new is not None:
                    found.append((start, end, kind, new))
    parts, done, counts = [], 0, {}
    for start, end, kind, new in sorted(found):
        parts += [text[done:start], new]
        done = end
        counts[kind] = counts.get(kind, 0) + 1
    return "".join([*parts, text[done:]]), counts


def _replaced(key: bytes):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            new = [(None, {}) if t is None else pseudonymised(t, key) for t in batch.column("text").to_pylist()]
            texts = pa.array([text for text, _ in new], pa.string())
            counts = pa.array([list(counts.items()) for _, counts in new], pa.map_(pa.string(), pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), texts, counts], ["doc_id", "text", "replaced"])

    return run


def text_replaced(key: bytes):
    """A function of a text column that replaces its personal data."""

    @F.pandas_udf(StringType())
    def replaced(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: pseudonymised(text, key)[0], na_action="ignore")

    return replaced


def with_pseudonyms(docs: DataFrame, key: bytes) -> DataFrame:
    """Replace personal data in ``text``: e-mail names, secrets, dates, IP addresses, and numbers of phones,
    cards, bank accounts, taxpayers and social security.

    Returns ``doc_id, text, replaced``; ``replaced`` counts the values by kind.
    Numbers with check digits must pass their check, and their pseudonyms do too.
    Numbers that fail validation stay as they are, as do null and empty texts.
    ``key`` is the secret that links equal values; with another one all
    pseudonyms differ.
    """
    rows = docs.select("doc_id", F.col("text").cast("string"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(_replaced(key), f"doc_id {kind}, text string, replaced map<string,int>")


def pseudonym_key(spark: SparkSession) -> bytes:
    """The secret key from the session's settings.

    Without one the key is a public text, which hides nothing from those who read
    this code, so a warning is given.
    """
    key = spark.conf.get(KEY_SETTING, None)
    if key is None:
        warnings.warn(f"{KEY_SETTING} is not set: anyone can reverse these pseudonyms", stacklevel=2)
    return (key or "not a secret").encode()


def document_pseudonyms(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with personal data replaced."""
    return with_pseudonyms(read_table(spark, folder, "documents"), pseudonym_key(spark))
