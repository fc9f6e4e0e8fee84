"""Learned lexicon weights: they must fit their training texts and not hurt held-out texts."""

from __future__ import annotations

from pyspark.sql import functions as F

from lexiscore.functions.labels import classify_score
from lexiscore.operators import dictionary, scoring
from lexiscore.plans import tuning
from lexiscore.sources.tables import Tables


def test_learned_weights_fit_and_do_not_hurt_held_out_texts(spark, sf_mid):
    t = Tables(spark, sf_mid)
    targets = tuning.class_targets()
    gold = tuning.gold_texts(t).withColumn("fold", F.pmod(F.xxhash64("text"), F.lit(4)))
    target = (
        F.when(F.col("gold") == "NEGATIVE", targets["NEGATIVE"])
        .when(F.col("gold") == "POSITIVE", targets["POSITIVE"])
        .otherwise(targets["NEUTRAL"])
    )
    train = gold.where("fold != 0")
    held_out = gold.where("fold = 0")
    stops = t.stop_terms.select(F.col("term").alias("token"))
    token_lemmas = dictionary.token_weights(t.lemmas, t.lexicon).join(F.broadcast(stops), "token", "left_anti").select("token", "lemma")
    current = tuning.lemma_weights(t.lexicon)
    learned = tuning.fit_lemma_weights(train.select("text", target.alias("target")), token_lemmas, current)
    updated = current.join(learned.select("lemma", "new_weight"), "lemma", "left").select(
        "lemma", F.coalesce("new_weight", "weight").alias("weight")
    )

    def accuracy(lemma_weights, texts):
        w = F.broadcast(token_lemmas.join(lemma_weights, "lemma").select("token", "weight"))
        s = scoring.score_by_key(texts.select("text"), w, keys="text", keep_unscored=True)
        pred = F.coalesce(classify_score("score"), F.lit("NEUTRAL"))
        return texts.join(s, "text", "left").agg(F.avg((pred == F.col("gold")).cast("double"))).first()[0]

    assert accuracy(updated, train) > accuracy(current, train) + 0.05
    assert accuracy(updated, held_out) >= accuracy(current, held_out)
    assert learned.where(F.col("n_texts") <= 0).count() == 0
