"""Languages on held-out documents and on odd texts."""

from pyspark.sql import functions as F

from lexiscore.llm.language import held_out, learn_profiles, predict_language


def test_held_out_accuracy(spark, sf_mid):
    documents = spark.read.parquet(f"{sf_mid}/documents.parquet").withColumn("held_out", held_out("doc_id", 5))
    profiles = learn_profiles(documents.where("not held_out"))
    tested = predict_language(documents.where("held_out"), profiles)
    right, n = tested.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert n > 150 and right > 0.97
    assert tested.where("score < 0 or score > 1").count() == 0


def test_odd_texts(spark):
    learnt = spark.createDataFrame([("the cat and the dog", "en"), ("der Hund und die Katze", "de"), (None, "fr"), ("?", None)], "text string, lang string")
    profiles = learn_profiles(learnt)
    assert sorted(profiles) == ["de", "en"]
    texts = [None, "", "12 + 7 = ??", "—…", "THE DOG", "und die", "日本", "the dog " * 200_000, "½ ² Ⅷ ①"]
    rows = predict_language(spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)], "doc_id long, text string, Score int"), profiles).collect()
    found = {r["doc_id"]: r["lang_pred"] for r in rows}
    assert [found[i] for i in (0, 1, 2, 3, 8)] == ["und"] * 5
    assert (found[4], found[5], found[7]) == ("en", "de", "en") and found[6] in ("de", "en")
    assert {r["lang_pred"] for r in predict_language(learnt, {}).collect()} == {"und"}
