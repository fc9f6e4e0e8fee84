"""Collect the newest posts for a query that a user types, and score the day's file.

Each post gives one line in a plain file for the day.  Collecting again only adds
lines, and scoring counts equal lines once, so a repeated search changes no result.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiscore.functions.text import query_words, search_words
from lexiscore.operators import posts, scoring
from lexiscore.plans.scoring import weights_of
from lexiscore.plans.search import DEFAULT_COUNT, DEFAULT_LANG
from lexiscore.session import scratch_path
from lexiscore.sources import files, sinks
from lexiscore.sources.tables import Tables


def newest_posts(archive: DataFrame, query: str, count: int = DEFAULT_COUNT, lang: str = DEFAULT_LANG) -> DataFrame:
    """``post_id`` and ``text`` of the ``count`` newest posts in a language that have every word of the query, in any case and order.

    A post that was collected several times has the text of its first matching copy.
    """
    if not query or not query.split():
        raise ValueError("a search needs a query of at least one word")
    text = posts.post_text()
    matching = archive.where((F.col("lang") == lang) & (F.size(F.array_except(query_words(F.lit(query)), search_words(text))) == 0))
    first = F.min(F.struct("collected_at", "channel", text.alias("text")))
    return matching.groupBy("post_id").agg(first["text"].alias("text")).orderBy(F.desc("post_id")).limit(count)


def day_file(out_dir: str, run_date: dt.date) -> str:
    """The file of all posts collected on a day."""
    return f"{out_dir.rstrip('/')}/Collected_{sinks.stamp(run_date)}"


def collect_query(archive: DataFrame, query: str, out_dir: str, run_date: dt.date, count: int = DEFAULT_COUNT, lang: str = DEFAULT_LANG) -> str:
    """Add the newest posts for a query to the day's file, one a line, in double quotes if they hold a comma; returns the file."""
    found = newest_posts(archive, query, count, lang)
    line = F.when(F.contains("text", F.lit(",")), F.concat(F.lit('"'), "text", F.lit('"'))).otherwise(F.col("text"))
    found.select(line.alias("value")).write.mode("append").text(day_file(out_dir, run_date))
    return day_file(out_dir, run_date)


def score_collected(spark: SparkSession, weights: DataFrame, out_dir: str, run_date: dt.date) -> str:
    """Score the lines of the day's file as they stand and write the dated scored file; returns it."""
    return sinks.write_scored(scoring.score_texts(files.read_lines(spark, day_file(out_dir, run_date)), weights), out_dir, run_date)


def typed_search_sentiment(spark: SparkSession, tables_dir: str, query: str = "vergogna", count: int = 1000) -> DataFrame:
    """The sentiment of the newest posts for a typed query: text, score and class of each distinct line that scores."""
    t, out_dir, today = Tables(spark, tables_dir), scratch_path(spark, "typed-search"), dt.date.today()
    collect_query(t.archive, query, out_dir, today, count)
    return files.read_scored(spark, score_collected(spark, weights_of(t), out_dir, today))
