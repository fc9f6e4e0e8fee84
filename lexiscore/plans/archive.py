"""Jobs over the post archive: data quality, collection behaviour and sentiment over time.

Days are UTC calendar days of ``created_at`` whatever the session time zone.
Every grouping here is an aggregation with a map-side partial step, so a hot
key (one viral post, one prolific account, one busy day) is combined in
each task before anything is shuffled.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lexiscore.functions.labels import NEGATIVE, NEUTRAL, POSITIVE, classify_score, utc_date
from lexiscore.functions.text import WHITESPACE_CLASS, sanitize_text
from lexiscore.operators import posts, scoring
from lexiscore.plans.scoring import post_sentiment_of, weights_of
from lexiscore.session import scratch_path
from lexiscore.sources.tables import ARCHIVE_SCHEMA, Tables

HOUR_US = 3_600_000_000
DAY_US = 24 * HOUR_US
UNSCORED = "UNSCORED"


def _count_if(cond: Column) -> Column:
    return F.count_if(cond).cast("long")


def delay_us() -> Column:
    """Collection delay of an archive row in microseconds."""
    return F.unix_micros("collected_at") - F.unix_micros("created_at")


def is_blank(text: Column) -> Column:
    """True for an empty text or one made only of white space."""
    return F.regexp_like(text, F.lit("^[" + WHITESPACE_CLASS + "]*$"))


def archive_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily volume, repeats, missing or blank text, non-Italian rows, reposts and late rows."""
    a = Tables(spark, tables_dir).archive.select(
        utc_date("created_at").alias("day"),
        "post_id",
        posts.post_text().alias("text"),
        "lang",
        F.col("retweeted_status").isNotNull().alias("is_repost"),
        delay_us().alias("delay"),
    )
    daily = a.groupBy("day").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("post_id").alias("n_posts"),
        _count_if(F.col("text").isNull()).alias("n_null_text"),
        _count_if(is_blank(F.col("text"))).alias("n_empty_text"),
        _count_if(F.col("lang").isNull() | (F.col("lang") != F.lit("it"))).alias("n_not_it"),
        _count_if(F.col("is_repost")).alias("n_reposts"),
        _count_if(F.col("delay") > DAY_US).alias("n_late"),
    )
    return daily.select(
        "day",
        "n_rows",
        "n_posts",
        (F.col("n_rows") - F.col("n_posts")).alias("n_repeat_rows"),
        "n_null_text",
        "n_empty_text",
        "n_not_it",
        "n_reposts",
        "n_late",
    )


def quarantine_reasons(archive: DataFrame) -> DataFrame:
    """Each archive row with ``reason``: the first of null_text, empty_text, not_italian, repeat; else null.

    Among the rows of a post that pass the first three tests, exactly one is
    accepted: the least by (collected_at, channel), identical copies broken
    by their position in the input files.  The per-post minimum is an
    aggregation and the rows are joined back to it, so a post with a huge
    number of copies is split across tasks by adaptive skew handling instead
    of being ranked in one task.
    """
    rows = archive.select(
        "*",
        posts.post_text().alias("_text"),
        F.struct("collected_at", "channel", F.col("_metadata.file_path"), F.col("_metadata.row_index")).alias("_order"),
    )
    base = (
        F.when(F.col("_text").isNull(), F.lit("null_text"))
        .when(is_blank(F.col("_text")), F.lit("empty_text"))
        .when(F.col("lang").isNull() | (F.col("lang") != F.lit("it")), F.lit("not_italian"))
    )
    rows = rows.withColumn("_base", base)
    candidates = rows.where(F.col("_base").isNull())
    firsts = candidates.groupBy("post_id").agg(F.min("_order").alias("_first"))
    judged = candidates.join(firsts, "post_id").withColumn(
        "reason", F.when(F.col("_order") == F.col("_first"), F.lit(None).cast("string")).otherwise(F.lit("repeat"))
    )
    failed = rows.where(F.col("_base").isNotNull()).withColumn("reason", F.col("_base"))
    cols = [*[f.name for f in ARCHIVE_SCHEMA.fields], "reason"]
    return judged.select(*cols).unionByName(failed.select(*cols))


def run_quarantine(spark: SparkSession, tables_dir: str, out_dir: str) -> tuple[str, str]:
    """Write accepted rows to the clean table and the others, with their reason, to the quarantine table.

    Both tables come from one pass: the rows are written once, partitioned
    by outcome, so ``<out_dir>/outcome=clean`` and
    ``<out_dir>/outcome=quarantine`` are the two tables.  Returns their paths.
    """
    judged = quarantine_reasons(Tables(spark, tables_dir).archive)
    outcome = F.when(F.col("reason").isNull(), F.lit("clean")).otherwise(F.lit("quarantine"))
    judged.withColumn("outcome", outcome).write.mode("overwrite").partitionBy("outcome").parquet(out_dir)
    return f"{out_dir}/outcome=clean", f"{out_dir}/outcome=quarantine"


QUARANTINE_SCHEMA = T.StructType(
    [*ARCHIVE_SCHEMA.fields, T.StructField("reason", T.StringType()), T.StructField("outcome", T.StringType())]
)


def quarantine_archive_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quarantine job's decisions, read back from the clean and quarantine tables it writes.

    Both tables are read through their common folder with a declared
    schema, so an empty quarantine (no folder written) reads as no rows.
    """
    out = scratch_path(spark, "quarantine")
    run_quarantine(spark, tables_dir, out)
    tables = spark.read.schema(QUARANTINE_SCHEMA).parquet(out)
    return tables.where(F.col("outcome").isin("clean", "quarantine")).select("post_id", "collected_at", "channel", "reason")


def duplicate_collection_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts received more than once: how many copies, how many exact, through which channels, when."""
    a = Tables(spark, tables_dir).archive
    whole_row = F.struct(*[F.col(f.name) for f in ARCHIVE_SCHEMA.fields])
    per_post = a.groupBy("post_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(whole_row).alias("_n_distinct"),
        F.array_sort(F.collect_set("channel")).alias("channels"),
        F.min("collected_at").alias("first_collected_at"),
        F.max("collected_at").alias("last_collected_at"),
    )
    return per_post.where(F.col("n_rows") > 1).select(
        "post_id",
        "n_rows",
        (F.col("n_rows") - F.col("_n_distinct")).alias("n_exact_copies"),
        "channels",
        "first_collected_at",
        "last_collected_at",
    )


def late_arrival_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How late rows reach the collector, per creation day and channel."""
    a = Tables(spark, tables_dir).archive.select(utc_date("created_at").alias("day"), "channel", delay_us().alias("delay"))
    return a.groupBy("day", "channel").agg(
        F.count(F.lit(1)).alias("n_rows"),
        _count_if(F.col("delay") > HOUR_US).alias("n_over_1h"),
        _count_if(F.col("delay") > DAY_US).alias("n_over_24h"),
        F.floor(F.max("delay") / F.lit(1_000_000)).cast("long").alias("max_delay_s"),
    )


def language_mix_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct posts per day and reported language (null is its own group)."""
    a = Tables(spark, tables_dir).archive
    return a.groupBy(utc_date("created_at").alias("day"), "lang").agg(F.count_distinct("post_id").alias("n_posts"))


def daily_sentiment_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts per day and class, unscored posts counted as 'UNSCORED'."""
    p = post_sentiment_of(Tables(spark, tables_dir), "created_at")
    return p.groupBy(utc_date("created_at").alias("day"), F.coalesce("sentiment", F.lit(UNSCORED)).alias("sentiment")).agg(
        F.count(F.lit(1)).alias("n_posts")
    )


def sentiment_moving_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily mean post score and its trailing seven-day average (days without posts add nothing).

    The window runs over the daily aggregate, one row per day.
    """
    p = post_sentiment_of(Tables(spark, tables_dir), "created_at").where(F.col("score").isNotNull())
    daily = p.groupBy(utc_date("created_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n_posts"), F.sum("score").alias("_sum")
    )
    w = Window.orderBy(F.unix_date("day")).rangeBetween(-6, 0)
    return daily.select(
        "day",
        "n_posts",
        (F.col("_sum") / F.col("n_posts")).alias("mean_score"),
        F.sum("n_posts").over(w).alias("n_posts_7d"),
        (F.sum("_sum").over(w) / F.sum("n_posts").over(w)).alias("mean_score_7d"),
    )


def _class_counts() -> list[Column]:
    return [
        F.count("score").alias("n_scored"),
        _count_if(F.col("sentiment") == F.lit(POSITIVE)).alias("n_positive"),
        _count_if(F.col("sentiment") == F.lit(NEUTRAL)).alias("n_neutral"),
        _count_if(F.col("sentiment") == F.lit(NEGATIVE)).alias("n_negative"),
        F.avg("score").alias("mean_score"),
    ]


def author_profiles(t: Tables) -> DataFrame:
    """Per author: posts (with or without text), reposts, scored posts, posts per class and mean score."""
    p = post_sentiment_of(t, "author_id", "retweeted_status", with_null_text=True).withColumn(
        "is_repost", F.col("retweeted_status").isNotNull()
    )
    return p.groupBy("author_id").agg(
        F.count(F.lit(1)).alias("n_posts"), _count_if(F.col("is_repost")).alias("n_reposts"), *_class_counts()
    )


def author_sentiment_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per author, how much they post and how their posts score, reposts included."""
    return author_profiles(Tables(spark, tables_dir)).select(
        "author_id", "n_posts", "n_reposts", "n_scored", "n_positive", "n_neutral", "n_negative", "mean_score"
    )


def top_negative_authors(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` authors with the most negative posts, with their share of negative posts."""
    top = (
        author_profiles(Tables(spark, tables_dir))
        .where(F.col("n_negative") > 0)
        .orderBy(F.col("n_negative").desc(), F.col("author_id").asc())
        .limit(k)
    )
    w = Window.orderBy(F.col("n_negative").desc(), F.col("author_id").asc())
    return top.select(
        F.row_number().over(w).alias("rank"),
        "author_id",
        "n_negative",
        "n_posts",
        (F.col("n_negative") / F.col("n_scored")).alias("negative_share"),
    )


def author_sentiment_shift(spark: SparkSession, tables_dir: str, split_at: str = "2026-04-16 00:00:00", min_posts: int = 3) -> DataFrame:
    """Authors whose mean post score moved most between the two halves of the period (split in UTC)."""
    p = post_sentiment_of(Tables(spark, tables_dir), "author_id", "created_at").where(F.col("score").isNotNull())
    cut = split_micros(split_at)
    is_before = F.unix_micros("created_at") < F.lit(cut)
    per_author = p.groupBy("author_id").agg(
        _count_if(is_before).alias("n_before"),
        _count_if(~is_before).alias("n_after"),
        F.avg(F.when(is_before, F.col("score"))).alias("mean_before"),
        F.avg(F.when(~is_before, F.col("score"))).alias("mean_after"),
    )
    return per_author.where((F.col("n_before") >= min_posts) & (F.col("n_after") >= min_posts)).withColumn(
        "shift", F.col("mean_after") - F.col("mean_before")
    )


def split_micros(utc_time: str) -> int:
    """Microseconds since the epoch of a 'YYYY-MM-DD HH:MM:SS' UTC time."""
    moment = dt.datetime.strptime(utc_time, "%Y-%m-%d %H:%M:%S").replace(tzinfo=dt.timezone.utc)
    return int(moment.timestamp()) * 1_000_000


def hashtag_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hashtag (case ignored): posts carrying it (with or without text), scored, positive and negative ones, mean score."""
    p = post_sentiment_of(Tables(spark, tables_dir), "hashtags", with_null_text=True)
    tags = F.array_distinct(F.filter(F.transform("hashtags", lambda h: F.lower(h)), lambda h: h.isNotNull() & (h != F.lit(""))))
    tagged = p.select(F.explode(tags).alias("tag"), "score", "sentiment")
    return tagged.groupBy("tag").agg(
        F.count(F.lit(1)).alias("n_posts"),
        F.count("score").alias("n_scored"),
        _count_if(F.col("sentiment") == F.lit(POSITIVE)).alias("n_positive"),
        _count_if(F.col("sentiment") == F.lit(NEGATIVE)).alias("n_negative"),
        F.avg("score").alias("mean_score"),
    )


def repost_amplification(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per reposted original: reposts, reposting authors, first and last repost, and its text's sentiment."""
    t = Tables(spark, tables_dir)
    reposts = t.archive.where(F.col("retweeted_status.post_id").isNotNull())
    per_original = reposts.groupBy(F.col("retweeted_status.post_id").alias("original_post_id")).agg(
        F.count_distinct("post_id").alias("n_reposts"),
        F.count_distinct("author_id").alias("n_authors"),
        F.min("created_at").alias("first_repost_at"),
        F.max("created_at").alias("last_repost_at"),
        F.min("retweeted_status.full_text").alias("_raw"),
    ).withColumn("text", sanitize_text("_raw"))
    scored = scoring.score_texts(per_original.select("text"), weights_of(t)).select("text", "score")
    return per_original.join(scored, "text", "left").select(
        "original_post_id", "n_reposts", "n_authors", "first_repost_at", "last_repost_at", "score",
        classify_score("score").alias("sentiment"),
    )


def approx_distinct_texts_daily(spark: SparkSession, tables_dir: str, lg_entries: int = 14) -> DataFrame:
    """Estimated distinct post texts per day, from one theta sketch a day.

    A sketch of ``2**lg_entries`` hashes is exact until it is full, so small days
    are counted exactly and large ones within about 1%.
    """
    texts = Tables(spark, tables_dir).archive.select(utc_date("created_at").alias("day"), posts.post_text().alias("text"))
    sketches = texts.where(F.col("text").isNotNull()).groupBy("day").agg(F.theta_sketch_agg(F.xxhash64("text"), lg_entries).alias("sketch"))
    return sketches.select("day", F.theta_sketch_estimate("sketch").cast("double").alias("approx_n_texts"))
