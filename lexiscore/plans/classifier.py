"""Learn from labelled posts how their readers feel about them, and classify any post.

The lexicon has fixed weights and knows few words.  The classifier learns a weight
for every lemma and class: a multinomial logistic regression over the set of a
text's lemmas, fitted by Spark across the cluster.  A word that stands for several
lemmas counts as the one that scoring would choose, and a word that the lemma table
doesn't know as itself.

A model is a folder with the fitted pipeline (``model``), the words and their lemmas
(``words``) and how well it did on labels it had not seen (``accuracy``).
"""

from __future__ import annotations

import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiscore.functions.labels import NEGATIVE, NEUTRAL, POSITIVE
from lexiscore.functions.text import text_tokens
from lexiscore.operators import dictionary, posts, scoring
from lexiscore.plans.scoring import weights_of
from lexiscore.session import checked_broadcast, ensure_checkpoint_dir, scratch_path
from lexiscore.sources.tables import Tables

LOG = logging.getLogger("lexiscore")

CLASSES = (NEGATIVE, NEUTRAL, POSITIVE)
FEATURES = 1 << 18
REGULARISATION = 0.01


def word_lemmas(lemmas: DataFrame, lexicon: DataFrame, stop_terms: DataFrame) -> DataFrame:
    """The lemma that each known word counts as: the one it scores through, otherwise its first; none for stop words."""
    first = dictionary.lemma_candidates(lemmas).groupBy("token").agg(F.min(F.struct(F.col("lemma") != F.col("token"), "lemma"))["lemma"].alias("first"))
    scored = dictionary.token_weights(lemmas, lexicon).select("token", "lemma")
    stops = stop_terms.select(F.col("term").alias("token"), F.lit(True).alias("is_stop")).distinct()
    known = first.join(scored, "token", "left").select("token", F.coalesce("lemma", "first").alias("lemma"))
    return known.join(stops, "token", "full").select("token", F.when(F.col("is_stop"), F.lit(None)).otherwise(F.col("lemma")).alias("lemma"))


def with_lemmas(keyed: DataFrame, words: DataFrame) -> DataFrame:
    """Keyed texts (see ``scoring.keyed_texts``) with the set of their ``lemmas``, which may be empty."""
    known = words.select("token", "lemma", F.lit(True).alias("known"))
    tokens = keyed.select("_k", "_i", F.explode_outer(F.array_distinct(text_tokens("text"))).alias("token"))
    lemma = F.when(F.col("known"), F.col("lemma")).otherwise(F.col("token"))
    sets = tokens.join(checked_broadcast(known), "token", "left").groupBy("_k", "_i").agg(F.collect_set(lemma).alias("lemmas"))
    return keyed.join(sets.select("_k", F.col("_i").alias("_si"), "lemmas"), "_k").where(F.col("_si") == F.col("_i")).drop("_si")


def usable_labels(labels: DataFrame) -> DataFrame:
    """The labels that name one of the three classes exactly."""
    return labels.where(F.col("gold").isin(*CLASSES) & F.col("text").isNotNull())


def train(labels: DataFrame, words: DataFrame, model_dir: str) -> None:
    """Fit a model to labelled texts (``text`` and ``gold``) and save it to the new folder ``model_dir``."""
    words.write.parquet(f"{model_dir}/words")
    rows = usable_labels(labels).select("text", (F.array_position(F.array(*map(F.lit, CLASSES)), F.col("gold")) - 1).cast("double").alias("label"))
    sets = with_lemmas(scoring.keyed_texts(rows), labels.sparkSession.read.parquet(f"{model_dir}/words"))
    learning = rows.join(sets.select("text", "lemmas"), "text").select("label", "lemmas").checkpoint()
    if learning.isEmpty():
        raise ValueError("there are no labelled texts to learn from")
    features = HashingTF(inputCol="lemmas", outputCol="features", binary=True, numFeatures=FEATURES)
    model = LogisticRegression(regParam=REGULARISATION, family="multinomial")
    Pipeline(stages=[features, model]).fit(learning).save(f"{model_dir}/model")


def with_all_weights(model: LogisticRegressionModel) -> LogisticRegressionModel:
    """The same model with its weights in a full matrix.

    Spark keeps them as sparse rows, and goes through all weights of a class for
    each text.  In a full matrix it looks up only those of the text's lemmas.
    """
    own = model._java_obj
    kind = SparkSession.active()._jvm.org.apache.spark.ml.classification.LogisticRegressionModel
    return LogisticRegressionModel(kind(own.uid(), own.coefficientMatrix().toDense(), own.interceptVector(), own.numClasses(), True))


def classify(texts: DataFrame, model_dir: str) -> DataFrame:
    """``text`` and ``predicted`` class of every distinct non-null text, with a saved model."""
    words = texts.sparkSession.read.parquet(f"{model_dir}/words")
    sets = with_lemmas(scoring.keyed_texts(texts), words)
    features, model = PipelineModel.load(f"{model_dir}/model").stages
    found = with_all_weights(model).transform(features.transform(sets))
    return found.select("text", F.element_at(F.array(*map(F.lit, CLASSES)), F.col("prediction").cast("int") + 1).alias("predicted"))


def accuracies(held_out: DataFrame, predicted: DataFrame, scored: DataFrame) -> DataFrame:
    """How often the model and the lexicon agree with held-out labels of the classified texts: ``n``, ``accuracy``, ``lexicon_accuracy``."""
    lexicon = scored.select("text", F.col("sentiment").alias("by_lexicon"))
    rows = usable_labels(held_out).select("text", "gold").join(predicted, "text").join(lexicon, "text", "left")
    share = lambda column: F.avg((F.coalesce(column, F.lit(NEUTRAL)) == F.col("gold")).cast("int"))
    return rows.agg(F.count(F.lit(1)).alias("n"), share("predicted").alias("accuracy"), share("by_lexicon").alias("lexicon_accuracy"))


def run_training(spark: SparkSession, tables_dir: str, model_dir: str) -> DataFrame:
    """Learn from the labels that aren't held out, classify the archive's texts, and store and log both accuracies."""
    ensure_checkpoint_dir(spark)
    t = Tables(spark, tables_dir)
    train(t.reader_labels.where(~F.col("held_out")), word_lemmas(t.lemmas, t.lexicon, t.stop_terms), model_dir)
    predicted = classify(posts.resolve_reposts(t.archive), model_dir)
    held_out = t.reader_labels.where("held_out")
    judged = predicted.join(held_out.select("text"), "text", "left_semi").checkpoint()
    accuracies(held_out, judged, scoring.score_texts(judged.select("text"), weights_of(t))).write.json(f"{model_dir}/accuracy")
    LOG.info("on held-out labels: %s", spark.read.json(f"{model_dir}/accuracy").first())
    return predicted


def train_post_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class that a model learnt from readers' labels gives to each distinct post text."""
    return run_training(spark, tables_dir, scratch_path(spark, "classifier"))
