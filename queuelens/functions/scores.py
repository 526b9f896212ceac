"""Satisfaction-survey answer scoring.

An answer counts as a score only when it is a plain decimal number with a
point (``3.5`` yes, ``4,5``, ``N/A`` or ``Sim`` no).  Valid scores lie in
1..5: 4 and above is positive, exactly 3 neutral, anything else negative
(so 3.5 is negative).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from queuelens.functions.sqltext import literal
from queuelens.functions.text import strip_spaces, strip_spaces_sql

_PLAIN_DECIMAL = r"^[+-]?(\d+\.?\d*|\.\d+)$"

POSITIVE, NEUTRAL, NEGATIVE, INVALID = "positive", "neutral", "negative", "invalid"


def answer_score(c: Column | str) -> Column:
    """The answer as a double when it is a plain decimal number, else null.

    A string argument is SQL text (a column name is SQL text too).
    """
    if isinstance(c, str):
        t = strip_spaces_sql(c)
        return F.expr(f"CASE WHEN {t} RLIKE {literal(_PLAIN_DECIMAL)} THEN try_cast({t} AS DOUBLE) END")
    text = strip_spaces(c)
    return F.when(text.rlike(_PLAIN_DECIMAL), text.try_cast("double"))


def score_class(score: Column | str) -> Column:
    """``positive`` / ``neutral`` / ``negative`` / ``invalid`` for a score.

    A string argument is SQL text (a column name is SQL text too).
    """
    if isinstance(score, str):
        s = score
        return F.expr(
            f"CASE WHEN {s} IS NULL OR {s} < 1 OR {s} > 5 THEN '{INVALID}' WHEN {s} >= 4 THEN '{POSITIVE}'"
            f" WHEN {s} = 3 THEN '{NEUTRAL}' ELSE '{NEGATIVE}' END"
        )
    return (
        F.when(score.isNull() | (score < 1) | (score > 5), F.lit(INVALID))
        .when(score >= 4, F.lit(POSITIVE))
        .when(score == 3, F.lit(NEUTRAL))
        .otherwise(F.lit(NEGATIVE))
    )


def survey_measures() -> list[Column]:
    """Aggregates over scored detail rows holding ``quantity``, ``score_class``
    and ``weighted_score``: responses, the three class counts and the score sum."""
    q = F.col("quantity")
    cls = F.col("score_class")
    return [
        F.sum(q).cast("bigint").alias("responses"),
        F.sum(F.when(cls == POSITIVE, q).otherwise(0)).cast("bigint").alias("positive"),
        F.sum(F.when(cls == NEUTRAL, q).otherwise(0)).cast("bigint").alias("neutral"),
        F.sum(F.when(cls == NEGATIVE, q).otherwise(0)).cast("bigint").alias("negative"),
        F.sum("weighted_score").cast("double").alias("score_sum"),
    ]


def resummed_measures() -> list[Column]:
    """Re-sum already aggregated survey sums (partial to final grain)."""
    return [
        F.sum("responses").cast("bigint").alias("responses"),
        F.sum("positive").cast("bigint").alias("positive"),
        F.sum("neutral").cast("bigint").alias("neutral"),
        F.sum("negative").cast("bigint").alias("negative"),
        F.sum("score_sum").cast("double").alias("score_sum"),
    ]


def survey_ratios(df, with_shares: bool = False):
    """Add ``mean_score`` and ``attainment`` (and class shares) from the sums."""
    from queuelens.functions.numbers import safe_ratio

    cols = {"mean_score": safe_ratio(F.col("score_sum"), F.col("responses"))}
    df = df.withColumns(cols).withColumn("attainment", F.col("mean_score") / F.lit(5.0))
    if with_shares:
        df = df.withColumns(
            {
                "positive_share": safe_ratio(F.col("positive"), F.col("responses")),
                "neutral_share": safe_ratio(F.col("neutral"), F.col("responses")),
                "negative_share": safe_ratio(F.col("negative"), F.col("responses")),
            }
        )
    return df
