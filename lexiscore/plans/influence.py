"""Rank authors by how far their posts are passed on, where a repost by an influential author counts for more."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiscore.session import ensure_checkpoint_dir
from lexiscore.sources.tables import Tables

PASSED_ON = 0.85  # the share of an author's influence that goes to those whose posts they repost
STEPS = 5  # between checkpoints
TOLERANCE = 1e-11


def repost_influence(reposts: DataFrame, passed_on: float = PASSED_ON, tolerance: float = TOLERANCE) -> DataFrame:
    """Influence of every author in ``reposts`` (``author_id`` and the reposted ``original_id``, which may be null).

    An author passes ``passed_on`` of their influence to the authors they repost,
    in equal parts however often they do so; the rest, and all that authors who
    repost nobody could pass on, goes to everybody alike.  Reposts of oneself don't
    count.  Returns ``author_id``, ``influence`` (they sum to 1) and ``n_reposters``.

    What everybody gets alike only scales the result.  So each author starts with
    1 and the links are followed until no value changes by more than the
    tolerance; then all are divided by their sum.
    """
    ensure_checkpoint_dir(reposts.sparkSession)
    authors = reposts.select(F.explode(F.array("author_id", "original_id")).alias("author_id")).where("author_id is not null").distinct().checkpoint()
    pairs = reposts.where("author_id != original_id").select("author_id", "original_id").distinct().checkpoint()
    shares = pairs.groupBy("author_id").agg((F.lit(passed_on) / F.count(F.lit(1))).alias("share"))
    links = pairs.join(shares, "author_id").checkpoint()
    one = authors.select("author_id", F.lit(1.0).alias("value"))
    values, settled = one, False
    while not settled:
        before = values
        for _ in range(STEPS):
            received = links.join(values, "author_id").select(F.col("original_id").alias("author_id"), (F.col("share") * F.col("value")).alias("value"))
            values = one.unionByName(received).groupBy("author_id").agg(F.sum("value").alias("value"))
        values = values.checkpoint()
        change = values.join(before.withColumnRenamed("value", "old"), "author_id").agg(F.max(F.abs(F.col("value") - F.col("old")) / F.col("value"))).first()[0]
        settled = change is None or change <= tolerance
    total = values.agg(F.sum("value")).first()[0]
    reposters = pairs.groupBy(F.col("original_id").alias("author_id")).agg(F.count(F.lit(1)).alias("n"))
    return values.join(reposters, "author_id", "left").select("author_id", (F.col("value") / F.lit(total)).alias("influence"), F.coalesce("n", F.lit(0)).cast("long").alias("n_reposters"))


def author_influence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The influence of every author in the archive, reposted ones included."""
    return repost_influence(Tables(spark, tables_dir).archive.select("author_id", F.col("retweeted_status.author_id").alias("original_id")))
