"""The scoring and evaluation rules on a small invented data set with hand-derived results."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import golden
from lexiscore.plans import scoring as plans
from lexiscore.operators import evaluation


@pytest.fixture(scope="module")
def golden_dir(spark, tmp_path_factory) -> str:
    return golden.write_tables(spark, str(tmp_path_factory.mktemp("golden")))


def test_post_scores_follow_the_rules(spark, golden_dir):
    got = {r["post_id"]: (r["score"], r["sentiment"]) for r in plans.post_sentiment(spark, golden_dir).collect()}
    expected = {pid: (score, cls) for pid, _, score, cls in golden.POSTS if score is not None}
    assert set(got) == set(expected)
    for pid, (score, cls) in expected.items():
        assert got[pid][0] == pytest.approx(score, abs=1e-12), pid
        assert got[pid][1] == cls, pid


def test_float32_weights_are_widened_not_rounded(spark, golden_dir):
    got = {r["post_id"]: r["score"] for r in plans.post_scores(spark, golden_dir).collect()}
    assert got[8] == -0.3499999940395355
    assert got[9] == -0.3500000014901161


def test_scoring_job_collapses_equal_texts(spark, golden_dir):
    rows = plans.score_posts(spark, golden_dir).collect()
    texts = [r["text"] for r in rows]
    assert len(texts) == len(set(texts)) == 13
    assert "bella e belle" in texts and "fantastico" not in texts


def test_evaluation_matches_hand_count(spark, golden_dir):
    rows = plans.evaluate_comparison(spark, golden_dir).collect()
    assert {r["label"]: (r["n_predicted"], r["n_gold"]) for r in rows} == golden.EXPECTED_COUNTS
    assert {r["accuracy_text"] for r in rows} == {golden.EXPECTED_ACCURACY_TEXT}


def test_comparison_keeps_least_gold_and_missing_labels(spark, golden_dir):
    rows = {r["text"]: r["gold"] for r in plans.compare_with_gold(spark, golden_dir).collect()}
    assert rows["bravi"] == "NEUTRAL"
    assert rows["@brutta https://t.example/perso www.brutta.example #felicità"] is None
    assert rows["bel2la-brutta"] == "MIXED"


def test_accuracy_edge_cases(spark):
    schema = "sentiment string, gold string"
    all_agree = spark.createDataFrame([("POSITIVE", "POSITIVE"), ("NEUTRAL", "NEUTRAL")], schema)
    none_agree = spark.createDataFrame([("POSITIVE", "NEGATIVE"), ("NEUTRAL", "None")], schema)
    empty = spark.createDataFrame([], schema)
    assert {r["accuracy_pct"] for r in evaluation.evaluate(all_agree).collect()} == {100.0}
    assert {r["accuracy_pct"] for r in evaluation.evaluate(none_agree).collect()} == {0.0}
    assert evaluation.evaluate(empty).collect() == []


def test_missing_class_is_absent_from_report(spark):
    df = spark.createDataFrame([("NEUTRAL", "POSITIVE"), ("NEGATIVE", "NEGATIVE")], "sentiment string, gold string")
    labels = {r["label"] for r in evaluation.evaluate(df).collect()}
    assert labels == {"Negative"}


def test_percent_text_rounds_half_to_even(spark):
    from lexiscore.functions.labels import format_percent

    values = [3.125, 46.15384615384615, 100.0, 0.0, 2.675, 0.005]
    got = [r[0] for r in spark.createDataFrame([(v,) for v in values], "v double").select(format_percent(F.col("v"))).collect()]
    assert got == [f"{v:.2f}" for v in values]


def test_sanitising_example(spark):
    from lexiscore.functions.text import sanitize_text

    got = spark.createDataFrame([("a\r\nb\tc\\d \"e\"",)], "t string").select(sanitize_text("t")).first()[0]
    assert got == "a  b c d e"
