"""Scores, classes, labels and stamps as Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The two fixed class thresholds; both comparisons are strict.
NEGATIVE_BELOW = -0.35
POSITIVE_ABOVE = 1.75

# Post classes written by the scoring jobs.
POSITIVE, NEUTRAL, NEGATIVE = "POSITIVE", "NEUTRAL", "NEGATIVE"
CLASSES = (POSITIVE, NEUTRAL, NEGATIVE)

# Report buckets of the evaluation job.
BUCKET_POSITIVE, BUCKET_NEUTRAL, BUCKET_NEGATIVE = "Positive", "Neutral", "Negative"

# Agreement flags of the evaluation job.
EQUAL, NOT_EQUAL = "Equal", "Not_Equal"

# How a missing gold label is written to and read back from a comparison file.
MISSING_LABEL = "None"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def signed_weight(polarity: Column | str, magnitude: Column | str) -> Column:
    """Minus the magnitude when the polarity is exactly 'negative', else plus it.

    The 32-bit magnitude is widened to double without rounding.  Any other
    polarity, including 'neutral', 'Negative' and null, adds its magnitude.
    """
    m = _col(magnitude).cast("double")
    return F.when(_col(polarity) == F.lit("negative"), -m).otherwise(m)


def classify_score(
    score: Column | str,
    negative_below: float | Column = NEGATIVE_BELOW,
    positive_above: float | Column = POSITIVE_ABOVE,
) -> Column:
    """NEGATIVE below the lower threshold, POSITIVE above the upper one, else NEUTRAL."""
    s = _col(score).cast("double")
    return (
        F.when(s.isNull(), F.lit(None).cast("string"))
        .when(s < negative_below, F.lit(NEGATIVE))
        .when(s > positive_above, F.lit(POSITIVE))
        .otherwise(F.lit(NEUTRAL))
    )


def agreement_flag(predicted: Column | str, gold: Column | str) -> Column:
    """'Equal' when the two labels are equal strings or both null, else 'Not_Equal'."""
    return F.when(_col(predicted).eqNullSafe(_col(gold)), F.lit(EQUAL)).otherwise(F.lit(NOT_EQUAL))


def bucket_label(label: Column | str) -> Column:
    """Report bucket: 'POSITIVE' and 'NEGATIVE' map to their bucket, anything else to Neutral."""
    c = _col(label)
    return (
        F.when(c == F.lit(POSITIVE), F.lit(BUCKET_POSITIVE))
        .when(c == F.lit(NEGATIVE), F.lit(BUCKET_NEGATIVE))
        .otherwise(F.lit(BUCKET_NEUTRAL))
    )


def date_stamp(date: Column | str) -> Column:
    """A run date as used in output names, e.g. 28May2021."""
    return F.date_format(_col(date), "ddMMMyyyy")


def format_percent(value: Column | str) -> Column:
    """A percentage with exactly two decimals, correctly rounded, halfway cases to even.

    ``format_number`` rounds the exact binary value half-to-even (3.125 gives
    3.12, as Python does), where ``round`` and ``format_string`` round half up.
    """
    return F.format_number(_col(value), 2)


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000)).cast("int"))


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """100 * numerator / denominator as a double, in that order; null when the denominator is 0."""
    return F.try_divide(F.lit(100.0) * _col(numerator).cast("double"), _col(denominator).cast("double"))
