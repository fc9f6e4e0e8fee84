"""Scoring: distinct tokens of a text, looked up in the weight table, summed.

Each distinct token of a text counts once.  There is no length
normalisation, negation or intensifier handling.  A text none of whose
tokens has a weight has no score: it is absent, not zero.

The scoring is keyed: ``score_by_key`` explodes ``(key, token)``, joins the
broadcast weight table and sums by ``key``.  When the input is already
hash-partitioned by ``key`` (it is, after the deduplication that precedes
it), the final aggregation needs no further shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexiscore.functions.labels import classify_score
from lexiscore.functions.text import text_tokens


def score_by_key(df: DataFrame, weights: DataFrame, keys: list[str] | str = "post_id", text_col: str = "text", keep_unscored: bool = False) -> DataFrame:
    """``keys`` and ``score`` (double) of every row of ``df`` whose text has a weighted token.

    ``weights`` is the ``token -> weight`` table from ``scoring_weights``
    (stop words removed, broadcast when small).  With ``keep_unscored`` every
    row is kept and an unscored one has a null score.  When ``df`` is
    hash-partitioned by a subset of ``keys`` the aggregation adds no shuffle.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    explode = F.explode_outer if keep_unscored else F.explode
    tokens = df.select(*keys, explode(F.array_distinct(text_tokens(F.col(text_col)))).alias("token"))
    matched = tokens.join(weights, "token", "left" if keep_unscored else "inner")
    return matched.groupBy(*keys).agg(F.sum("weight").alias("score"))


def sum_scores(weights_per_token: DataFrame, key: str = "post_id") -> DataFrame:
    """Sum of signed weights by ``key``: one score per post, with no length normalisation."""
    return weights_per_token.groupBy(key).agg(F.sum("weight").alias("score"))


def attach_text(posts: DataFrame, scores: DataFrame, key: str = "post_id") -> DataFrame:
    """Scores joined back to their posts' text; posts without a score drop out, and the key is dropped."""
    return posts.join(scores, key).select("text", "score")


def post_scores(posts: DataFrame, weights: DataFrame) -> DataFrame:
    """``post_id`` and ``score`` of each distinct post that scores."""
    return score_by_key(posts.select("post_id", "text"), weights)


def post_sentiment(posts: DataFrame, weights: DataFrame) -> DataFrame:
    """``post_id``, ``text``, ``score`` and ``sentiment`` of each distinct post that scores.

    Scores are summed by ``post_id`` alone (so long texts are not hashed once
    per token) and joined back to the posts; both sides are partitioned by
    ``post_id`` already, so the join adds no shuffle.
    """
    scores = post_scores(posts, weights)
    return posts.select("post_id", "text").join(scores, "post_id").select(
        "post_id", "text", "score", classify_score("score").alias("sentiment")
    )


def scored_posts(posts: DataFrame, weights: DataFrame, *columns: str) -> DataFrame:
    """Every distinct post with ``columns``, its ``score`` and ``sentiment``; both null when unscored."""
    scores = post_scores(posts, weights)
    return (
        posts.select("post_id", "text", *columns)
        .join(scores, "post_id", "left")
        .withColumn("sentiment", classify_score("score"))
    )


def text_key() -> Column:
    """A compact key of the ``text`` column: two independent hashes (96 bits)."""
    return F.struct(F.xxhash64("text").alias("h1"), F.hash("text").alias("h2"))


def keyed_texts(texts: DataFrame, text_col: str = "text") -> DataFrame:
    """Distinct non-null texts with an exact compact key ``(_k, _i)``, partitioned by ``_k``.

    Texts are grouped by a hash key, keeping the set of texts under each key
    (one text, unless two texts collide), and ``_i`` numbers the texts in
    that set.  The set is built map-side first, so a text repeated a million
    times costs one entry per task, and later steps key on ``_k`` instead of
    rehashing long texts.
    """
    return (
        texts.select(F.col(text_col).alias("text"))
        .where(F.col("text").isNotNull())
        .select(text_key().alias("_k"), "text")
        .groupBy("_k")
        .agg(F.collect_set("text").alias("_ts"))
        .select("_k", F.posexplode("_ts").alias("_i", "text"))
    )


def score_keyed_texts(keyed: DataFrame, weights: DataFrame, keep_unscored: bool = False) -> DataFrame:
    """The rows of ``keyed`` (from ``keyed_texts`` or ``keyed_rows``) with the ``score`` of their text.

    Only the compact key and the text reach the token explode.  The scores
    are joined back on ``_k`` alone, which both sides are partitioned by, so
    the join needs no shuffle; ``_i`` then tells colliding texts apart.  With
    ``keep_unscored`` every row is kept and an unscored one has a null score.
    """
    scores = score_by_key(keyed.select("_k", "_i", "text"), weights, keys=["_k", "_i"], keep_unscored=keep_unscored).select(
        "_k", F.col("_i").alias("_si"), "score"
    )
    return keyed.join(scores, "_k").where(F.col("_si") == F.col("_i")).drop("_si")


def keyed_rows(rows: DataFrame) -> DataFrame:
    """``rows`` (few rows per distinct ``text``, e.g. one) with an exact compact key ``(_k, _i)``.

    The rows are grouped by a hash of their text and numbered within the
    group, so they become partitioned by ``_k``; use it on tables that are
    already deduplicated by text, since a group holds every row of its text.
    """
    cols = rows.columns
    grouped = rows.select(text_key().alias("_k"), F.struct(*cols).alias("_r")).groupBy("_k").agg(F.collect_list("_r").alias("_rs"))
    return grouped.select("_k", F.posexplode("_rs").alias("_i", "_r")).select("_k", "_i", *[F.col(f"_r.{c}").alias(c) for c in cols])


def score_text_rows(rows: DataFrame, weights: DataFrame, keep_unscored: bool = False) -> DataFrame:
    """Each row of a table deduplicated by ``text`` (with any other columns), with the ``score`` of its text."""
    return score_keyed_texts(keyed_rows(rows), weights, keep_unscored).drop("_k", "_i")


def score_texts(texts: DataFrame, weights: DataFrame) -> DataFrame:
    """``text``, ``score`` and ``sentiment`` of each distinct text that scores.

    ``texts`` has a column ``text``; repeats and nulls are allowed.  Texts
    are deduplicated once (one shuffle, combined map-side, so a viral text
    costs one row per task) and scored under their compact key.
    """
    scored = score_keyed_texts(keyed_texts(texts), weights)
    return scored.select("text", "score", classify_score("score").alias("sentiment"))
