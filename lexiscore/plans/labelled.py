"""Jobs over a labelled CSV export: preparing it for scoring and evaluating against it.

The preparation job turns the export into the two files the scoring jobs
read: one sanitised post per line, and text-tab-label lines.  The labelled
cycle then runs the scoring job in test mode on those files and evaluates
the comparison it writes, exactly as a user would run the three jobs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiscore.functions.labels import NEGATIVE, NEUTRAL, POSITIVE
from lexiscore.functions.text import sanitize_text
from lexiscore.operators import evaluation, scoring
from lexiscore.plans.scoring import weights_of
from lexiscore.session import scratch_path
from lexiscore.sources import files, sinks
from lexiscore.sources.tables import Tables

# How a missing label is written to the label file.
MISSING_RAW_LABEL = "nan"


def prepared_rows(labelled: DataFrame) -> DataFrame:
    """``record_id``, sanitised ``text`` and ``label_line`` (text, tab, label or 'nan') of each row with text."""
    text = sanitize_text("tweet_text")
    return labelled.where(F.col("tweet_text").isNotNull()).select(
        "record_id",
        text.alias("text"),
        F.concat(text, F.lit("\t"), F.coalesce("sentiment", F.lit(MISSING_RAW_LABEL))).alias("label_line"),
    )


def posts_file(out_dir: str, name: str) -> str:
    return f"{out_dir.rstrip('/')}/{name}.csv"


def labels_file(out_dir: str, name: str) -> str:
    return f"{out_dir.rstrip('/')}/{name}_label.csv"


def run_preparation(labelled: DataFrame, out_dir: str, name: str) -> DataFrame:
    """Write ``<name>.csv`` (one text per line) and ``<name>_label.csv`` (one label line per line).

    Lines are written in ``record_id`` order: a range-partitioned sort gives
    part files whose names follow that order, so line positions across the
    files follow the export's record order.  Returns the prepared rows.
    """
    rows = prepared_rows(labelled).orderBy("record_id")
    sinks.write_lines(rows, "text", posts_file(out_dir, name))
    sinks.write_gold_lines(rows, labels_file(out_dir, name))
    return rows


def prepare_labelled_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The preparation job's rows for the labelled export; the two files are written as a side effect."""
    labelled = Tables(spark, tables_dir).labelled
    return run_preparation(labelled, scratch_path(spark, "prepared"), "labelled")


def read_post_lines(spark: SparkSession, tables_dir: str, min_partitions: int = 4) -> DataFrame:
    """The prepared posts file read back line by line with dense ids in file order."""
    out = scratch_path(spark, "prepared")
    run_preparation(Tables(spark, tables_dir).labelled, out, "labelled")
    return files.read_posts(spark, posts_file(out, "labelled"), min_partitions=min_partitions)


def labelled_set_evaluation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prepare the export, score its posts in test mode against its own labels, and evaluate."""
    t = Tables(spark, tables_dir)
    out = scratch_path(spark, "labelled-cycle")
    run_preparation(t.labelled, out, "labelled")
    post_lines = files.read_lines(spark, posts_file(out, "labelled"))
    gold = files.read_gold(spark, labels_file(out, "labelled"))
    scored = scoring.score_texts(post_lines, weights_of(t))
    comparison = evaluation.attach_gold(scored, gold)
    path = sinks.write_comparison(comparison, out, dt.date.today())
    return evaluation.evaluate(files.read_comparison(spark, path))


def topic_sentiment_labelled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic of the export: gold class mix, scored rows and agreement of the lexicon with the gold."""
    t = Tables(spark, tables_dir)
    rows = t.labelled.where(F.col("tweet_text").isNotNull()).select("topic", sanitize_text("tweet_text").alias("text"), "sentiment")
    scored = scoring.score_texts(rows.select("text"), weights_of(t)).select(
        "text", "score", F.col("sentiment").alias("predicted")
    )
    joined = rows.join(scored, "text", "left")
    per_topic = joined.groupBy("topic").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("score").alias("n_scored"),
        F.count_if(F.col("sentiment") == F.lit(POSITIVE)).cast("long").alias("n_gold_positive"),
        F.count_if(F.col("sentiment") == F.lit(NEUTRAL)).cast("long").alias("n_gold_neutral"),
        F.count_if(F.col("sentiment") == F.lit(NEGATIVE)).cast("long").alias("n_gold_negative"),
        F.count_if(F.col("score").isNotNull() & (F.col("predicted") == F.col("sentiment"))).cast("long").alias("n_agree"),
    )
    return per_topic.withColumn("agree_pct", F.try_divide(F.lit(100.0) * F.col("n_agree"), F.col("n_scored").cast("double")))


def annotator_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Texts labelled more than once in the export, and whether their annotators agreed."""
    rows = Tables(spark, tables_dir).labelled.where(F.col("tweet_text").isNotNull()).select(
        sanitize_text("tweet_text").alias("text"), "annotator", "sentiment"
    )
    per_text = rows.groupBy("text").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("annotator").alias("n_annotators"),
        F.array_sort(F.collect_set("sentiment")).alias("labels"),
        F.count_if(F.col("sentiment").isNull()).alias("_n_null"),
    )
    return per_text.where(F.col("n_rows") >= 2).select(
        "text",
        "n_rows",
        "n_annotators",
        "labels",
        ((F.size("labels") == 1) & (F.col("_n_null") == 0)).alias("unanimous"),
    )
