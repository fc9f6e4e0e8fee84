"""Jobs over earlier comparison files (``scored_history``) and over gold labels.

Per-run figures come from one aggregation of the history by (run, predicted,
gold): the history is scanned and shuffled once and every figure is derived
from those few rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexiscore.functions.labels import CLASSES, MISSING_LABEL, NEGATIVE, POSITIVE, classify_score
from lexiscore.operators import evaluation, posts, scoring
from lexiscore.plans.scoring import score_archive, weights_of
from lexiscore.sources.tables import Tables

RUN = ("run_date",)


def agreement_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored comparison row with 'Equal' or 'Not_Equal' (exact, case-sensitive)."""
    h = Tables(spark, tables_dir).history
    return evaluation.agreement_flags(h).select("run_date", "text", "sentiment", "gold", "flag")


def accuracy_by_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy of each stored run against its gold labels, with agreeing and disagreeing counts."""
    pairs = evaluation.label_pairs(Tables(spark, tables_dir).history, RUN)
    return evaluation.accuracy(pairs, RUN)


def class_counts_by_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run, predicted against gold counts of each report bucket present on both sides."""
    return evaluation.evaluate(Tables(spark, tables_dir).history, RUN).select("run_date", "label", "n_predicted", "n_gold")


def actual_class(gold: str = "gold"):
    """A gold label as a confusion-matrix class: the label, 'UNLABELLED' or 'OTHER'."""
    g = F.col(gold)
    return (
        F.when(g.isin(*CLASSES), g)
        .when(g.isNull() | (g == F.lit(MISSING_LABEL)), F.lit("UNLABELLED"))
        .otherwise(F.lit("OTHER"))
    )


def confusion_matrix_by_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run, rows counted by stored prediction and gold class; unlabelled rows kept apart."""
    h = Tables(spark, tables_dir).history
    return h.groupBy("run_date", F.col("sentiment").alias("predicted"), actual_class().alias("actual")).agg(
        F.count(F.lit(1)).alias("n")
    )


def class_precision_recall(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Precision, recall and F1 per class and run, over rows whose gold is a valid class.

    Every run with such rows gets all three classes; a ratio whose
    denominator is 0 is null.
    """
    h = Tables(spark, tables_dir).history.where(F.col("gold").isin(*CLASSES))
    pairs = evaluation.label_pairs(h, RUN)
    contrib = pairs.select(
        "run_date",
        F.explode(
            F.array(
                F.struct(F.col("predicted").alias("class"), F.lit(0).cast("long").alias("tp"), F.col("n").alias("p"), F.lit(0).cast("long").alias("g")),
                F.struct(F.col("actual").alias("class"), F.lit(0).cast("long").alias("tp"), F.lit(0).cast("long").alias("p"), F.col("n").alias("g")),
                F.struct(
                    F.col("actual").alias("class"),
                    F.when(F.col("predicted") == F.col("actual"), F.col("n")).otherwise(F.lit(0)).alias("tp"),
                    F.lit(0).cast("long").alias("p"),
                    F.lit(0).cast("long").alias("g"),
                ),
            )
        ).alias("c"),
    ).select("run_date", "c.*")
    per_class = contrib.where(F.col("class").isin(*CLASSES)).groupBy("run_date", "class").agg(
        F.sum("tp").alias("tp"), F.sum("p").alias("n_predicted"), F.sum("g").alias("n_gold")
    )
    runs = pairs.select("run_date").distinct()
    grid = runs.select("run_date", F.explode(F.array(*[F.lit(c) for c in CLASSES])).alias("class"))
    full = grid.join(per_class, ["run_date", "class"], "left").select(
        "run_date",
        "class",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("tp", "n_predicted", "n_gold")],
    )
    precision = F.try_divide(F.col("tp").cast("double"), F.col("n_predicted").cast("double"))
    recall = F.try_divide(F.col("tp").cast("double"), F.col("n_gold").cast("double"))
    with_pr = full.withColumn("precision", precision).withColumn("recall", recall)
    f1 = F.try_divide(F.lit(2.0) * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall"))
    return with_pr.withColumn("f1", f1)


def reclassify_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored rows whose class does not follow from their stored score under today's thresholds."""
    h = Tables(spark, tables_dir).history.where(F.col("score").isNotNull())
    return (
        h.withColumn("expected", classify_score("score"))
        .where(~F.col("sentiment").eqNullSafe(F.col("expected")))
        .select("run_date", "text", "score", "sentiment", "expected")
    )


def misclassified_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run, the twenty most confident predictions that the gold label contradicts outright.

    ``row_number() <= 20`` lets Spark keep only twenty rows per run in each
    task before the shuffle (a window group limit), so a run of any size
    sends at most twenty rows per task to its ranking.
    """
    h = Tables(spark, tables_dir).history
    wrong = h.where(
        F.col("score").isNotNull()
        & (
            ((F.col("sentiment") == F.lit(POSITIVE)) & (F.col("gold") == F.lit(NEGATIVE)))
            | ((F.col("sentiment") == F.lit(NEGATIVE)) & (F.col("gold") == F.lit(POSITIVE)))
        )
    )
    w = Window.partitionBy("run_date").orderBy(F.abs("score").desc(), F.col("text").asc(), "score", "sentiment")
    return (
        wrong.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= 20)
        .select("run_date", "rank", "text", "score", "sentiment", "gold")
    )


def approx_score_quantiles_by_run(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of each run's stored scores.

    One mergeable quantile sketch per run (``percentile_approx``); the rank
    error is at most ``1 / accuracy`` of the run's row count.
    """
    h = Tables(spark, tables_dir).history.where(F.col("score").isNotNull())
    q = h.groupBy("run_date").agg(F.percentile_approx("score", [0.5, 0.9, 0.99], accuracy).alias("q"))
    return q.select("run_date", *[F.col("q")[i].cast("float").alias(n) for i, n in enumerate(("p50", "p90", "p99"))])


def history_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct stored text rescored with today's dictionaries, and how many stored rows disagree.

    The history is counted by (text, stored class), then by text with the
    (few) class counts kept as an array; each distinct text is then scored
    under a compact key, so long texts are not rehashed once per token.
    """
    t = Tables(spark, tables_dir)
    by_class = t.history.groupBy("text", "sentiment").agg(F.count(F.lit(1)).alias("n"))
    per_text = by_class.groupBy("text").agg(
        F.sum("n").alias("n_rows"), F.collect_list(F.struct("sentiment", "n")).alias("classes")
    )
    scores = scoring.score_text_rows(per_text, weights_of(t), keep_unscored=True)
    new_sentiment = classify_score("score")
    changed = F.aggregate(
        F.filter("classes", lambda c: ~c["sentiment"].eqNullSafe(new_sentiment)),
        F.lit(0).cast("long"),
        lambda acc, c: acc + c["n"],
    )
    return scores.select(
        "text",
        F.col("score").alias("new_score"),
        new_sentiment.alias("new_sentiment"),
        "n_rows",
        changed.alias("n_changed"),
    )


def gold_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Texts whose gold labels disagree, with the label the comparison keeps."""
    return evaluation.gold_conflicts(Tables(spark, tables_dir).labels)


def gold_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of the scored output has a gold label, and how many label texts match no post."""
    t = Tables(spark, tables_dir)
    scored = evaluation.attach_gold(score_archive(t), t.labels)
    covered = scored.agg(
        F.count(F.lit(1)).alias("n_scored_texts"), F.count("gold").alias("n_with_gold")
    )
    label_texts = t.labels.select("text").where(F.col("text").isNotNull()).distinct()
    post_texts = posts.resolve_reposts(t.archive).select("text").where(F.col("text").isNotNull()).distinct()
    unmatched = label_texts.join(post_texts, "text", "left_anti")
    n_label_texts = label_texts.agg(F.count(F.lit(1))).scalar()
    n_unmatched = unmatched.agg(F.count(F.lit(1))).scalar()
    return covered.select(
        F.col("n_scored_texts").cast("long"),
        F.col("n_with_gold").cast("long"),
        F.try_divide(F.lit(100.0) * F.col("n_with_gold"), F.col("n_scored_texts").cast("double")).alias("coverage_pct"),
        n_label_texts.cast("long").alias("n_label_texts"),
        n_unmatched.cast("long").alias("n_unmatched_labels"),
    )
