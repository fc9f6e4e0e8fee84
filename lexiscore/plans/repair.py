"""Clean the lemma table and the lexicon, and find every text whose score would change.

Only words whose weight differs between the stored and the cleaned dictionaries can
change a score, so only texts that hold such a word are scored again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiscore.functions.labels import classify_score
from lexiscore.functions.text import WHITESPACE_CLASS, lower_text, text_tokens
from lexiscore.operators import dictionary, posts, scoring
from lexiscore.session import checked_broadcast, ensure_checkpoint_dir, scratch_path
from lexiscore.sources.tables import Tables


def tidied(value: str) -> Column:
    """A dictionary string without white space at its ends, in lower case."""
    return lower_text(F.regexp_replace(value, f"^[{WHITESPACE_CLASS}]+|[{WHITESPACE_CLASS}]+$", ""))


def repaired_lemmas(lemmas: DataFrame) -> DataFrame:
    """The lemma table with tidy lemmas and forms."""
    return lemmas.withColumns({c: tidied(c) for c in ("lemma", "form")})


def repaired_lexicon(lexicon: DataFrame) -> DataFrame:
    """The lexicon with tidy lemmas and polarities; ``neg`` is spelled out."""
    polarity = tidied("polarity")
    return lexicon.withColumns({"lemma": tidied("lemma"), "polarity": F.when(polarity == "neg", "negative").otherwise(polarity)})


def changed_scores(texts: DataFrame, old: DataFrame, new: DataFrame) -> DataFrame:
    """Distinct texts that two weight tables (``token`` and ``weight``) score differently, with both scores and classes.

    A text that only one of them scores counts as well; its other score is null.
    """
    both = old.withColumnRenamed("weight", "old").join(new.withColumnRenamed("weight", "new"), "token", "full")
    both = checked_broadcast(both.checkpoint())
    changed = both.where(~F.col("old").eqNullSafe(F.col("new"))).select("token")
    keyed = scoring.keyed_texts(texts)
    affected = keyed.select("_k", F.explode(F.array_distinct(text_tokens("text"))).alias("token")).join(checked_broadcast(changed), "token", "left_semi").select("_k").distinct()
    again = keyed.join(affected, "_k", "left_semi")
    tokens = again.select("_k", F.col("_i").alias("_si"), F.explode(F.array_distinct(text_tokens("text"))).alias("token")).join(both, "token")
    scores = tokens.groupBy("_k", "_si").agg(F.sum("old").alias("old_score"), F.sum("new").alias("new_score")).where(~F.col("old_score").eqNullSafe(F.col("new_score")))
    found = again.join(scores, "_k").where("_i = _si")
    return found.select("text", "old_score", "new_score", classify_score("old_score").alias("old_sentiment"), classify_score("new_score").alias("new_sentiment"))


def run_repair(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Write the cleaned dictionaries to the new folder ``out_dir`` and return the texts whose scores they would change."""
    ensure_checkpoint_dir(spark)
    t = Tables(spark, tables_dir)
    repaired_lemmas(t.lemmas).write.parquet(f"{out_dir}/lemma_forms.parquet")
    repaired_lexicon(t.lexicon).write.parquet(f"{out_dir}/lexicon_entries.parquet")
    new = Tables(spark, out_dir)
    weights = [dictionary.scoring_weights(d.lemmas, d.lexicon, t.stop_terms) for d in (t, new)]
    return changed_scores(posts.resolve_reposts(t.archive), *weights)


def repair_dictionaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every post text whose score would change with the cleaned dictionaries."""
    return run_repair(spark, tables_dir, scratch_path(spark, "repaired"))
