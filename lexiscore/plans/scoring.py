"""The scoring jobs and the per-post views they are built from.

Each public function of ``(spark, tables_dir)`` reads the project's tables
from ``tables_dir`` and returns a lazy DataFrame; the ``run_*`` functions
are the batch jobs that also write their dated output folders.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiscore.functions.text import matchable
from lexiscore.operators import dictionary, evaluation, posts, scoring
from lexiscore.session import checked_broadcast, scratch_path
from lexiscore.sources import files, sinks
from lexiscore.sources.tables import Tables

LOG = logging.getLogger("lexiscore")


def weights_of(t: Tables) -> DataFrame:
    """The broadcast ``token -> weight`` table of the tables' dictionaries, stop words removed."""
    return dictionary.scoring_weights(t.lemmas, t.lexicon, t.stop_terms)


def post_sentiment_of(t: Tables, *columns: str, with_null_text: bool = False) -> DataFrame:
    """Distinct posts (with ``columns``) left-joined to their score and sentiment (null when unscored).

    With ``with_null_text`` posts without any text are included, unscored.
    """
    p = posts.distinct_posts(t.archive, *columns, with_null_text=with_null_text)
    return scoring.scored_posts(p, weights_of(t), *columns)


def resolve_reposts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every archive row's post text, repeats included."""
    return posts.resolve_reposts(Tables(spark, tables_dir).archive)


def clean_post_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct post's cleaned, lower-cased text."""
    return posts.clean_post_text(posts.distinct_posts(Tables(spark, tables_dir).archive))


def post_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct post's words in order, stop words removed."""
    t = Tables(spark, tables_dir)
    return posts.post_tokens(posts.distinct_posts(t.archive), t.stop_terms)


def explode_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per word occurrence of each distinct post."""
    t = Tables(spark, tables_dir)
    return posts.token_occurrences(posts.distinct_posts(t.archive), t.stop_terms).select("post_id", "token")


def corpus_tokens(t: Tables) -> DataFrame:
    """Distinct tokens over all posts (column ``token``)."""
    return posts.distinct_tokens(posts.distinct_posts(t.archive), t.stop_terms).select("token").distinct()


def token_lemma_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every lemma-table row a word of the posts matches as a form or as a lemma."""
    t = Tables(spark, tables_dir)
    return dictionary.token_lemma_candidates(corpus_tokens(t), t.lemmas)


def token_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One chosen lemma and signed weight per scorable word of the dictionaries."""
    t = Tables(spark, tables_dir)
    return dictionary.token_weights(t.lemmas, t.lexicon)


def lexicon_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every lexicon entry reachable from each distinct word of each post, before any choice.

    The token-to-entry rows depend on the dictionaries only; they are built
    on that side and broadcast (size checked), so the posts are not shuffled.
    """
    t = Tables(spark, tables_dir)
    pairs = posts.distinct_tokens(posts.distinct_posts(t.archive), t.stop_terms)
    by_form = t.lemmas.where(F.col("form").isNotNull()).select(F.col("form").alias("token"), "lemma")
    by_lemma = t.lemmas.where(F.col("lemma").isNotNull()).select(F.col("lemma").alias("token"), "lemma")
    entries = t.lexicon.where(F.col("lemma").isNotNull()).select("lemma", "polarity", "magnitude")
    reachable = by_form.unionByName(by_lemma).join(entries, "lemma")
    return pairs.join(checked_broadcast(reachable), "token").select("post_id", "token", "lemma", "polarity", "magnitude")


def post_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One lexicon score per distinct post that scores."""
    t = Tables(spark, tables_dir)
    return scoring.post_scores(posts.distinct_posts(t.archive), weights_of(t))


def post_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text, score and class of each distinct post that scores."""
    t = Tables(spark, tables_dir)
    return scoring.post_sentiment(posts.distinct_posts(t.archive), weights_of(t))


def explain_post_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The words of each post that scored, with the lemma and weight they scored through."""
    t = Tables(spark, tables_dir)
    pairs = posts.distinct_tokens(posts.distinct_posts(t.archive), t.stop_terms)
    weights = checked_broadcast(dictionary.token_weights(t.lemmas, t.lexicon), bound=t.lemmas, per_row=2)
    return pairs.join(weights, "token").select("post_id", "token", "lemma", "weight")


def score_archive(t: Tables) -> DataFrame:
    """One row per distinct post text that scores: text, score, sentiment."""
    return scoring.score_texts(posts.resolve_reposts(t.archive), weights_of(t))


def compare_archive(t: Tables, labels: DataFrame | None = None) -> DataFrame:
    """``score_archive`` with the least gold label of each exact text (null when none)."""
    return evaluation.attach_gold(score_archive(t), t.labels if labels is None else labels)


def score_post_texts(texts: DataFrame, lemmas: DataFrame, lexicon: DataFrame, stop_terms: DataFrame) -> DataFrame:
    """Score a DataFrame of post texts (column ``text``) with the given dictionaries: one row per distinct scored text."""
    return scoring.score_texts(texts, dictionary.scoring_weights(lemmas, lexicon, stop_terms))


def dictionary_report(lemmas: DataFrame, lexicon: DataFrame) -> dict[str, int]:
    """Counts of dictionary rows that can never take part in scoring, for a check before scoring.

    ``unmatchable_lemma_rows``: lemma-table rows whose form or lemma cannot
    survive post cleaning as one word (upper case, padding, inner spaces,
    digits, punctuation); ``null_magnitude_entries``: lexicon rows without a
    magnitude (dropped from scoring); ``unreachable_entries``: lexicon rows
    whose lemma is not in the lemma table.  The three counts are scalar
    subqueries of one query, evaluated together.
    """
    bad_lemmas = lemmas.agg(F.count_if(~matchable(F.col("form")) | ~matchable(F.col("lemma")))).scalar()
    null_magnitudes = lexicon.agg(F.count_if(F.col("magnitude").isNull())).scalar()
    unreachable = dictionary.unreachable_entries(lexicon, lemmas).agg(F.count(F.lit(1))).scalar()
    row = lemmas.sparkSession.range(1).select(
        bad_lemmas.alias("unmatchable_lemma_rows"),
        null_magnitudes.alias("null_magnitude_entries"),
        unreachable.alias("unreachable_entries"),
    ).first()
    names = ("unmatchable_lemma_rows", "null_magnitude_entries", "unreachable_entries")
    return {k: int(row[k]) for k in names}


def is_test_flag(flag: str | None) -> bool:
    """The scoring job's test flag: only a case-insensitive 'true' selects test mode."""
    return flag is not None and flag.lower() == "true"


def run_scoring_job(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str,
    test_flag: str = "false",
    labels_path: str | None = None,
    partitions: int | None = None,
    run_date: dt.date | None = None,
) -> str:
    """The scoring job: score every post and write the dated scored (or comparison) folder.

    With a test flag of case-insensitive 'true' the gold labels at
    ``labels_path`` (headerless tab-separated text and label) are attached and
    ``Comparison_<date>`` is written; otherwise ``Valutation_<date>``.
    ``partitions`` sets the number of shuffle partitions of the job.
    Returns the folder written.
    """
    if partitions:
        spark.conf.set("spark.sql.shuffle.partitions", str(int(partitions)))
    t = Tables(spark, tables_dir)
    LOG.info("dictionary check before scoring: %s", dictionary_report(t.lemmas, t.lexicon))
    day = run_date or dt.date.today()
    if is_test_flag(test_flag):
        if not labels_path:
            raise ValueError("test mode needs the path of the gold labels")
        return sinks.write_comparison(compare_archive(t, files.read_gold(spark, labels_path)), out_dir, day)
    return sinks.write_scored(score_archive(t), out_dir, day)


def score_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The scoring job's output: one row per distinct scored post text, written and read back."""
    path = run_scoring_job(spark, tables_dir, scratch_path(spark, "scoring"), test_flag="false")
    return files.read_scored(spark, path)


def compare_with_gold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The test-mode scoring job's output: scored texts with their gold label, written and read back."""
    t = Tables(spark, tables_dir)
    path = sinks.write_comparison(compare_archive(t), scratch_path(spark, "comparison"), dt.date.today())
    return files.read_comparison(spark, path, score_type="double")


def evaluate_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The evaluation job over the comparison file the test-mode scoring job writes."""
    t = Tables(spark, tables_dir)
    path = sinks.write_comparison(compare_archive(t), scratch_path(spark, "comparison"), dt.date.today())
    return run_evaluation_job(spark, path)


def run_evaluation_job(spark: SparkSession, comparison_path: str, partitions: int | None = None) -> DataFrame:
    """The evaluation job: accuracy and class counts of a comparison file.

    ``partitions`` sets the number of shuffle partitions of the job.
    """
    if partitions:
        spark.conf.set("spark.sql.shuffle.partitions", str(int(partitions)))
    return evaluation.evaluate(files.read_comparison(spark, comparison_path))


def one_gold_per_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One gold label per exact text of the label file."""
    return evaluation.one_gold_per_text(Tables(spark, tables_dir).labels)


def lemma_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which lemmas drive the scores: per lemma, the posts and words it scored and its total pull.

    One row per lemma through which at least one word of a post scored:
    ``n_posts`` (distinct posts), ``n_units`` (distinct post-word pairs),
    ``weight`` (the lemma's signed weight), ``total_weight`` (summed over the
    pairs) and ``share_of_scored_posts`` (percent of all scored posts).
    """
    t = Tables(spark, tables_dir)
    pairs = posts.distinct_tokens(posts.distinct_posts(t.archive), t.stop_terms)
    weights = checked_broadcast(dictionary.token_weights(t.lemmas, t.lexicon), bound=t.lemmas, per_row=2)
    units = pairs.join(weights, "token")
    n_scored = units.agg(F.count_distinct("post_id")).scalar()
    per_lemma = units.groupBy("lemma").agg(
        F.count_distinct("post_id").alias("n_posts"),
        F.count(F.lit(1)).alias("n_units"),
        F.min("weight").alias("weight"),
        F.sum("weight").alias("total_weight"),
    )
    return per_lemma.withColumn("share_of_scored_posts", F.lit(100.0) * F.col("n_posts") / n_scored)


def score_distribution(spark: SparkSession, tables_dir: str, width: float = 0.25) -> DataFrame:
    """Histogram of post scores: posts per class and score bucket ``[bucket_start, bucket_start + width)``."""
    t = Tables(spark, tables_dir)
    p = scoring.post_sentiment(posts.distinct_posts(t.archive), weights_of(t))
    start = F.floor(F.col("score") / F.lit(width)) * F.lit(width)
    return p.groupBy(start.alias("bucket_start"), "sentiment").agg(F.count(F.lit(1)).alias("n_posts"))
