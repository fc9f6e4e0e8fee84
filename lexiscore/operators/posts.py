"""From stored post objects to post texts, cleaned texts and tokens.

A post's *post text* is the original's full text for a repost and its own
full text otherwise, sanitised for line-oriented files.  Rows that share a
``post_id`` share their post text, so per-post results are computed once per
distinct ``post_id``.  The copies of a post are brought together before they are
compared: picking one sorts the rows, and a task that reads a large part of the
archive would otherwise sort all of it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexiscore.functions.text import clean_text, sanitize_text, text_tokens
from lexiscore.session import checked_broadcast


def has_text() -> Column:
    """True for an archive row that has a post text; cheaper than to make the text and look."""
    return F.coalesce(F.col("retweeted_status.full_text"), F.col("full_text")).isNotNull()


def post_text(archive_row_text: Column | None = None) -> Column:
    """The post text of an archive row: the repost's original text if present, else its own."""
    raw = F.coalesce(F.col("retweeted_status.full_text"), F.col("full_text"))
    return sanitize_text(raw if archive_row_text is None else archive_row_text)


def resolve_reposts(archive: DataFrame) -> DataFrame:
    """One row per archive row, repeats included: ``post_id`` and its post ``text``."""
    return archive.select("post_id", post_text().alias("text"))


def with_post_text(archive: DataFrame) -> DataFrame:
    """The archive with its post text as column ``text``."""
    return archive.withColumn("text", post_text())


def distinct_posts(archive: DataFrame, *columns: str, with_null_text: bool = False) -> DataFrame:
    """One row per ``post_id`` with ``text`` and the given columns; by default only posts with text.

    Copies of a post normally agree on everything but ``collected_at`` and
    ``channel``; where they do not, the first-collected copy with a text
    (least ``collected_at``, then ``channel``, then text) stands for the
    post, so the choice is deterministic and survives recomputation.  With
    ``with_null_text`` posts whose every copy lacks a text are kept too, with
    a null ``text``.  Rows without a ``post_id`` are no posts.  The output is hash-partitioned by ``post_id``, which
    later per-post aggregations reuse.
    """
    first = F.struct(F.col("text").isNull(), F.col("collected_at").alias("_at"), F.col("channel").alias("_by"), "text", *columns)
    rows = archive.where(F.col("post_id").isNotNull())
    if not with_null_text:
        rows = rows.where(has_text())
    rows = rows.select("post_id", "collected_at", "channel", post_text().alias("text"), *columns)
    return rows.repartition("post_id").groupBy("post_id").agg(F.min(first).alias("_p")).select("post_id", "_p.text", *[f"_p.{c}" for c in columns])


def distinct_post_texts(texts: DataFrame, text_col: str = "text") -> DataFrame:
    """One row per distinct non-null text (column ``text``), hash-partitioned by it."""
    return texts.select(F.col(text_col).alias("text")).where(F.col("text").isNotNull()).distinct()


def clean_post_text(posts: DataFrame) -> DataFrame:
    """``post_id`` and the cleaned, lower-cased ``clean_text`` of each distinct post."""
    return posts.select("post_id", clean_text(F.col("text")).alias("clean_text"))


def stop_list(stop_terms: DataFrame) -> DataFrame:
    """Stop words as column ``token``, broadcast when small (checked), for anti-joins.

    Repeated stop words change nothing in an anti-join, so they are not
    deduplicated (which would cost a shuffle).
    """
    stops = stop_terms.select(F.col("term").alias("token")).where(F.col("token").isNotNull())
    return checked_broadcast(stops, bound=stop_terms)


def token_occurrences(posts: DataFrame, stop_terms: DataFrame, key: str = "post_id", with_position: bool = False) -> DataFrame:
    """One row per token occurrence of each post, stop words removed.

    ``posts`` has ``key`` and ``text``.  Stop words are removed with a
    broadcast anti-join, so the post side is never shuffled here; the output
    keeps the partitioning of ``posts``.
    """
    if with_position:
        exploded = posts.select(key, F.posexplode(text_tokens(F.col("text"))).alias("pos", "token"))
    else:
        exploded = posts.select(key, F.explode(text_tokens(F.col("text"))).alias("token"))
    return exploded.join(stop_list(stop_terms), "token", "left_anti")


def distinct_tokens(posts: DataFrame, stop_terms: DataFrame, key: str = "post_id") -> DataFrame:
    """One row per distinct (key, token) of each post, stop words removed."""
    exploded = posts.select(key, F.explode(F.array_distinct(text_tokens(F.col("text")))).alias("token"))
    return exploded.join(stop_list(stop_terms), "token", "left_anti")


def remove_stop_words(tokens: DataFrame, stop_terms: DataFrame) -> DataFrame:
    """Token rows without those exactly equal to a stop word (a broadcast anti-join)."""
    return tokens.join(stop_list(stop_terms), "token", "left_anti")


def post_tokens(posts: DataFrame, stop_terms: DataFrame) -> DataFrame:
    """``post_id`` and its ``tokens``: cleaned words in text order, repeats kept, stop words removed.

    A post with no remaining word gets an empty list.  The regrouping is keyed
    by ``post_id`` like ``posts``, so it adds no shuffle.
    """
    occ = token_occurrences(posts, stop_terms, with_position=True)
    grouped = occ.groupBy("post_id").agg(F.sort_array(F.collect_list(F.struct("pos", "token"))).alias("_t"))
    return (
        posts.select("post_id")
        .join(grouped, "post_id", "left")
        .select("post_id", F.coalesce(F.col("_t.token"), F.array().cast("array<string>")).alias("tokens"))
    )
