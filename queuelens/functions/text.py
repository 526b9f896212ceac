"""Label cleansing for report text.

Report exports spell the same agent, team or queue with different accents,
case and spacing.  A clean label is the NFKD decomposition of the text with
combining marks removed and every run of Unicode white space turned into one
space, trimmed.

Spark has no Unicode normaliser, and a generated translation table (about a
thousand one-to-one mappings plus the multi-character expansions) compiles
into generated code too large for the JVM to optimise.  Labels are therefore
folded by an Arrow-batched pandas UDF with Python's own ``unicodedata``: the
text of a batch crosses to the Python worker once, each distinct label is
folded once per worker (labels repeat on every row of an agent or queue), and
everything else about a label (case, ids, slugs) stays in JVM expressions.
"""

from __future__ import annotations

import sys
import unicodedata
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from queuelens.functions.sqltext import literal

# Distinct labels remembered per Python worker.
_CACHE_SIZE = 1 << 16


@lru_cache(maxsize=_CACHE_SIZE)
def fold_text(text: str) -> str:
    """NFKD-fold ``text``, drop combining marks, collapse white space, trim."""
    decomposed = unicodedata.normalize("NFKD", text)
    folded = "".join(ch for ch in decomposed if not unicodedata.combining(ch))
    return " ".join(folded.split())


def _fold_series(values: pd.Series) -> pd.Series:
    """Fold a batch of labels; each distinct label of the batch is folded once.

    Self-contained (standard library only), so the pickled function runs on
    executors that do not have this package installed.
    """
    import unicodedata as ud

    folded: dict[str, str] = {}

    def fold(text):
        if text is None:
            return ""
        out = folded.get(text)
        if out is None:
            bare = "".join(ch for ch in ud.normalize("NFKD", text) if not ud.combining(ch))
            out = folded[text] = " ".join(bare.split())
        return out

    return values.map(fold)


@lru_cache(maxsize=1)
def _clean_label_udf():
    """The folding pandas UDF (created on first use, once a session exists).

    Marked as nondeterministic so that Spark never computes it twice: it would
    otherwise fold a label once for a filter and again for the column, each time
    in a Python process of its own.
    """
    return F.pandas_udf(_fold_series, "string").asNondeterministic()


try:
    from pyspark import cloudpickle

    # Ship the folding code with the task, so executors need not have this
    # package installed.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
except (ImportError, AttributeError, ValueError):
    pass


def clean_label(col: Column | str) -> Column:
    """Accent-free, white-space-collapsed, trimmed label; null becomes ``""``."""
    col = F.col(col) if isinstance(col, str) else col
    return F.coalesce(_clean_label_udf()(col), F.lit(""))


def agent_identity(col: Column | str) -> Column:
    """Stable agent id: clean label, upper case, only ``A-Z0-9``, spaces as ``_``."""
    return identity_of_label(clean_label(col))


def identity_of_label(label: Column) -> Column:
    """Agent id of an already cleaned label (see :func:`agent_identity`)."""
    kept = F.regexp_replace(F.upper(label), "[^A-Z0-9 ]", "")
    return F.regexp_replace(F.regexp_replace(kept, " +", "_"), "^_+|_+$", "")


def _slug_lists(values: pd.Series) -> pd.Series:
    """Header slugs of each list of header names (self-contained, see above)."""
    import re as regex
    import unicodedata as ud

    def slug(text):
        if text is None:
            return ""
        bare = "".join(ch for ch in ud.normalize("NFKD", text) if not ud.combining(ch))
        low = " ".join(bare.split()).lower()
        return regex.sub(r"^_+|_+$", "", regex.sub(r"[^a-z0-9]+", "_", low))

    return values.map(lambda names: None if names is None else [slug(n) for n in names])


@lru_cache(maxsize=1)
def _header_slugs_udf():
    return F.pandas_udf(_slug_lists, "array<string>")


def header_slugs(col: Column | str) -> Column:
    """Slug of every header name of an array column (see :func:`header_slug`)."""
    col = F.col(col) if isinstance(col, str) else col
    return _header_slugs_udf()(col)


def header_slug(col: Column | str) -> Column:
    """Column-name slug: clean label, lower case, other characters as ``_``."""
    low = F.lower(clean_label(col))
    return F.regexp_replace(F.regexp_replace(low, "[^a-z0-9]+", "_"), "^_+|_+$", "")


_EDGE_SPACES = r"(?U)^[\s\x{1C}-\x{1F}]+|[\s\x{1C}-\x{1F}]+$"


def strip_spaces_sql(x: str) -> str:
    """SQL text trimming Unicode white space from both ends of SQL text ``x``."""
    return f"regexp_replace({x}, {literal(_EDGE_SPACES)}, '')"


def strip_spaces(col: Column | str) -> Column:
    """Trim Unicode white space from both ends (Spark's ``trim`` only trims spaces).

    A string argument is SQL text (a column name is SQL text too).
    """
    if isinstance(col, str):
        return F.expr(strip_spaces_sql(col))
    return F.regexp_replace(col, _EDGE_SPACES, "")


def is_blank(col: Column | str) -> Column:
    """True when the text is null or only white space."""
    if isinstance(col, str):
        return F.expr(f"coalesce({strip_spaces_sql(col)} = '', true)")
    return F.coalesce(strip_spaces(col) == F.lit(""), F.lit(True))
