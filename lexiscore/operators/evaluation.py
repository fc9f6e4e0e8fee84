"""Gold labels and the evaluation of predictions against them.

Evaluation figures are all derived from one aggregation of the comparison
rows by (predicted, gold), so a comparison of any size is scanned and
shuffled once and the figures come from a handful of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexiscore.functions.labels import (
    MISSING_LABEL,
    agreement_flag,
    bucket_label,
    format_percent,
    percent,
)


def one_gold_per_text(labels: DataFrame) -> DataFrame:
    """One row per exact text: the least non-null ``gold`` (code-point order), ``n_rows``, ``n_labels``.

    Repeats and conflicts collapse by a fixed rule; values are neither trimmed
    nor re-cased, so 'NEGATIVE' and ' NEGATIVE' are different labels.
    """
    return labels.groupBy("text").agg(
        F.min("gold").alias("gold"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("gold").alias("n_labels"),
    )


def attach_gold(scored: DataFrame, labels: DataFrame) -> DataFrame:
    """``scored`` (one row per text) with ``gold``: the least label of that exact text, or null.

    Labels are reduced to one per text before the join, so repeated or
    conflicting labels never add rows, and both sides are keyed by text.
    """
    gold = labels.where(F.col("text").isNotNull()).groupBy("text").agg(F.min("gold").alias("gold"))
    return scored.join(gold, "text", "left").select(*scored.columns, "gold")


def gold_conflicts(labels: DataFrame) -> DataFrame:
    """Texts with at least two distinct non-null labels: ``n_rows``, sorted ``labels`` and the ``kept`` one."""
    return (
        labels.groupBy("text")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.array_sort(F.collect_set("gold")).alias("labels"))
        .where(F.size("labels") >= 2)
        .select("text", "n_rows", "labels", F.col("labels")[0].alias("kept"))
    )


def agreement_flags(comparison: DataFrame, predicted: str = "sentiment", gold: str = "gold") -> DataFrame:
    """The comparison rows with ``flag``: 'Equal' or 'Not_Equal' (two nulls are equal)."""
    return comparison.withColumn("flag", agreement_flag(predicted, gold))


def label_pairs(comparison: DataFrame, keys: tuple[str, ...] = (), predicted: str = "sentiment", gold: str = "gold") -> DataFrame:
    """Counts of comparison rows by ``keys``, predicted and gold label: the basis of every figure."""
    return comparison.groupBy(*keys, F.col(predicted).alias("predicted"), F.col(gold).alias("actual")).agg(
        F.count(F.lit(1)).alias("n")
    )


def accuracy(pairs: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """From ``label_pairs``: ``n_rows``, ``n_equal``, ``n_not_equal``, ``accuracy_pct``, ``accuracy_text`` per keys."""
    equal = F.col("predicted").eqNullSafe(F.col("actual"))
    agg = pairs.groupBy(*keys).agg(
        F.sum("n").alias("n_rows"),
        F.sum(F.when(equal, F.col("n")).otherwise(F.lit(0))).alias("n_equal"),
    )
    return agg.select(
        *keys,
        "n_rows",
        "n_equal",
        (F.col("n_rows") - F.col("n_equal")).alias("n_not_equal"),
        percent("n_equal", "n_rows").alias("accuracy_pct"),
    ).withColumn("accuracy_text", format_percent("accuracy_pct"))


def class_counts(pairs: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """From ``label_pairs``: ``label``, ``n_predicted``, ``n_gold`` per keys and report bucket.

    A bucket missing from either the predictions or the gold labels is absent.
    """
    predicted = pairs.groupBy(*keys, bucket_label("predicted").alias("label")).agg(F.sum("n").alias("n_predicted"))
    gold = pairs.groupBy(*keys, bucket_label("actual").alias("label")).agg(F.sum("n").alias("n_gold"))
    return predicted.join(gold, [*keys, "label"], "inner")


def evaluate(comparison: DataFrame, keys: tuple[str, ...] = (), predicted: str = "sentiment", gold: str = "gold") -> DataFrame:
    """Accuracy and class counts of a comparison (``predicted`` against ``gold``), per ``keys``.

    One row per report bucket present among both predictions and gold
    labels: ``label``, ``n_predicted``, ``n_gold``, with ``accuracy_pct`` and
    ``accuracy_text`` repeated on each row.  An empty comparison gives no rows.

    The comparison is aggregated once by (keys, predicted, gold); the rest
    works on those few rows, with a window over the report buckets of each
    key for the overall figures.
    """
    pairs = label_pairs(comparison, keys, predicted, gold)
    equal_n = F.when(F.col("predicted").eqNullSafe(F.col("actual")), F.col("n")).otherwise(F.lit(0))
    sides = pairs.select(
        *keys,
        F.explode(
            F.array(
                F.struct(F.lit(True).alias("is_pred"), bucket_label("predicted").alias("label"), "n", equal_n.alias("n_eq")),
                F.struct(F.lit(False).alias("is_pred"), bucket_label("actual").alias("label"), "n", F.lit(0).cast("long").alias("n_eq")),
            )
        ).alias("s"),
    ).select(*keys, "s.*")
    per_label = sides.groupBy(*keys, "label").agg(
        F.sum(F.when(F.col("is_pred"), F.col("n")).otherwise(F.lit(0))).alias("n_predicted"),
        F.sum(F.when(~F.col("is_pred"), F.col("n")).otherwise(F.lit(0))).alias("n_gold"),
        F.sum("n_eq").alias("n_eq"),
    )
    w = Window.partitionBy(*keys) if keys else Window.partitionBy()
    with_totals = per_label.withColumn("n_rows", F.sum("n_predicted").over(w)).withColumn(
        "n_equal", F.sum("n_eq").over(w)
    )
    return with_totals.where((F.col("n_predicted") > 0) & (F.col("n_gold") > 0)).select(
        *keys,
        "label",
        "n_predicted",
        "n_gold",
        percent("n_equal", "n_rows").alias("accuracy_pct"),
        format_percent(percent("n_equal", "n_rows")).alias("accuracy_text"),
    )


def missing_as_none(comparison: DataFrame, gold: str = "gold") -> DataFrame:
    """Write-side view of a comparison: a missing gold label becomes the string 'None'."""
    return comparison.withColumn(gold, F.coalesce(F.col(gold), F.lit(MISSING_LABEL)))
