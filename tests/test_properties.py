"""Laws the scoring must obey, checked on generated inputs."""

from __future__ import annotations

import datetime as dt
import random
import re

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import golden
from lexiscore.functions.text import UNSAFE_CHARS, sanitize_text
from lexiscore.operators import dictionary, posts, scoring

VOCAB = ["bella", "belle", "brutta", "vinto", "perso", "partita", "felicità", "noiosa", "lenta", "stanca", "bravi", "brutto", "ciao", "serata", "e", "non"]


@pytest.fixture(scope="module")
def dictionaries(spark):
    lemmas = spark.createDataFrame(golden.LEMMAS, "lemma string, form string")
    lexicon = spark.createDataFrame(golden.LEXICON, "kind string, polarity string, magnitude float, lemma string")
    stops = spark.createDataFrame([("e",), ("non",), ("la",)], "term string")
    return lemmas, lexicon, stops


def _scores(spark, texts, weights):
    df = spark.createDataFrame(list(enumerate(texts)), "post_id long, text string")
    return {r["post_id"]: r["score"] for r in scoring.post_scores(df, weights).collect()}


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.lists(st.sampled_from(VOCAB), min_size=1, max_size=8), min_size=1, max_size=6), st.randoms())
def test_score_ignores_order_repeats_and_case(spark, dictionaries, word_lists, rnd):
    lemmas, lexicon, stops = dictionaries
    weights = dictionary.scoring_weights(lemmas, lexicon, stops)
    base = [" ".join(ws) for ws in word_lists]
    shaken = []
    for ws in word_lists:
        ws = ws + [rnd.choice(ws)]
        rnd.shuffle(ws)
        shaken.append(" ".join(w.upper() if rnd.random() < 0.3 else w for w in ws))
    assert _scores(spark, base, weights) == _scores(spark, shaken, weights)


def test_stop_words_never_score(spark, dictionaries):
    lemmas, lexicon, _ = dictionaries
    stops = spark.createDataFrame([("bella",)], "term string")
    weights = dictionary.scoring_weights(lemmas, lexicon, stops)
    assert _scores(spark, ["bella", "bella brutta"], weights) == {1: -0.75}


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.text(alphabet=st.sampled_from(list("ab \r\n\t\\\"é")), max_size=12), min_size=1, max_size=10))
def test_sanitising_is_idempotent_and_line_safe(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    once = df.select(sanitize_text("t").alias("t"))
    twice = once.select(sanitize_text("t").alias("t"))
    a = [r[0] for r in once.collect()]
    assert a == [r[0] for r in twice.collect()]
    assert all(not (set(x) & set(UNSAFE_CHARS)) for x in a)


def test_sanitising_by_hand(spark):
    cases = {"a\r\nb": "a  b", "tab\there": "tab here", "back\\slash": "back slash", 'say "no"': "say no", "": "", "plain è": "plain è"}
    rows = spark.createDataFrame([(t,) for t in cases], "t string").select("t", sanitize_text("t").alias("s")).collect()
    assert {r["t"]: r["s"] for r in rows} == cases


def test_fused_and_unfused_routes_agree(spark, dictionaries):
    """Scoring through the per-token weight table equals joining lemmas, then the lexicon, then choosing."""
    lemmas, lexicon, stops = dictionaries
    texts = [t for _, t, _, _ in golden.POSTS]
    posts_df = spark.createDataFrame(list(enumerate(texts)), "post_id long, text string")
    fused = {r["post_id"]: r["score"] for r in scoring.post_scores(posts_df, dictionary.scoring_weights(lemmas, lexicon, stops)).collect()}
    tokens = posts.remove_stop_words(
        posts_df.select("post_id", F.explode(posts.text_tokens(F.col("text"))).alias("token")), stops
    )
    candidates = dictionary.union_candidates(dictionary.match_forms(tokens, lemmas), dictionary.match_lemmas(tokens, lemmas))
    chosen = dictionary.one_entry_per_token(dictionary.match_lexicon(candidates, lexicon))
    unfused = {r["post_id"]: r["score"] for r in scoring.sum_scores(chosen).collect()}
    assert fused == unfused


def test_scores_do_not_depend_on_partitioning(spark, sf_small):
    from lexiscore.plans.scoring import post_scores
    from lexiscore.sources.tables import Tables

    base = {r["post_id"]: r["score"] for r in post_scores(spark, sf_small).collect()}
    t = Tables(spark, sf_small)
    shuffled = posts.distinct_posts(t.archive.repartition(7, F.rand(3)))
    weights = dictionary.scoring_weights(t.lemmas, t.lexicon, t.stop_terms)
    again = {r["post_id"]: r["score"] for r in scoring.post_scores(shuffled, weights).collect()}
    assert base == again


def test_random_texts_score_like_their_distinct_words(spark, dictionaries):
    lemmas, lexicon, stops = dictionaries
    weights = dictionary.scoring_weights(lemmas, lexicon, stops)
    rnd = random.Random(7)
    texts = [" ".join(rnd.choice(VOCAB) for _ in range(rnd.randint(1, 9))) for _ in range(40)]
    table = {r["token"]: r["weight"] for r in weights.collect()}
    expected = {}
    for i, t in enumerate(texts):
        found = [table[w] for w in set(t.split()) if w in table]
        if found:
            expected[i] = sum(found)
    got = _scores(spark, texts, weights)
    assert got.keys() == expected.keys()
    assert all(got[k] == pytest.approx(v, abs=1e-12) for k, v in expected.items())
