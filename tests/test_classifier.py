"""The learnt classifier: better than the lexicon on unseen labels, and the same after reloading."""

import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.linalg import DenseMatrix

from lexiscore.plans import classifier
from lexiscore.sources.tables import READER_SCHEMA


def test_beats_the_lexicon_on_held_out_labels(spark, data_root, tmp_path):
    tables = str(data_root / "sf0.1")
    predicted = classifier.run_training(spark, tables, str(tmp_path / "model"))
    scores = spark.read.json(str(tmp_path / "model/accuracy")).first()
    assert scores["n"] > 1000 and scores["accuracy"] >= scores["lexicon_accuracy"] + 0.08
    some = predicted.limit(200).collect()
    again = classifier.classify(spark.createDataFrame(some).select("text"), str(tmp_path / "model")).collect()
    assert {tuple(r) for r in again} == {tuple(r) for r in some}


def test_odd_texts_get_one_class_and_held_out_labels_are_unseen(spark, tmp_path):
    # made-up labels: the held-out ones contradict the others
    learn = [(i, text, gold, False) for i, (text, gold) in enumerate([("bella!", "POSITIVE"), ("brutte", "NEGATIVE"), ("tavolo", "NEUTRAL")] * 20)]
    odd = [(100, "bella", "MIXED", False), (101, "bella", None, False), (102, None, "NEGATIVE", False)]
    labels = spark.createDataFrame(learn + odd, READER_SCHEMA)
    words = spark.createDataFrame([("bella", "bello"), ("belle", "bello"), ("brutte", "brutto"), ("e", None)], "token string, lemma string")
    classifier.train(labels, words, str(tmp_path / "m"))
    texts = ["Belle e belle", "brutte", "", "e", None, "tavolo", "sconosciuto", "brutte", "x " * 50_000]
    found = classifier.classify(spark.createDataFrame([(t,) for t in texts], "text string"), str(tmp_path / "m")).collect()
    classes = {r["text"]: r["predicted"] for r in found}
    assert len(found) == len(classes) == len({t for t in texts if t is not None})
    assert classes["Belle e belle"] == "POSITIVE" and classes["brutte"] == "NEGATIVE" and classes["tavolo"] == "NEUTRAL"
    assert set(classes.values()) <= set(classifier.CLASSES)
    with pytest.raises(ValueError):
        classifier.train(labels.limit(0), words, str(tmp_path / "none"))


def test_a_text_needs_only_the_weights_of_its_lemmas(spark):
    rows = [(0.0, ["a", "b"]), (1.0, ["c"]), (2.0, ["d", "e"])] * 5
    sets = HashingTF(inputCol="lemmas", outputCol="features", binary=True).transform(spark.createDataFrame(rows, "label double, lemmas array<string>"))
    sparse = LogisticRegression(regParam=0.01, family="multinomial").fit(sets)
    full = classifier.with_all_weights(sparse)
    assert isinstance(full.coefficientMatrix, DenseMatrix) and (full.coefficientMatrix.toArray() == sparse.coefficientMatrix.toArray()).all()
    assert full.transform(sets).select("prediction").collect() == sparse.transform(sets).select("prediction").collect()
