"""A small invented data set with hand-derived results.

Every post, dictionary row and label below is made up for the tests: the
Italian words are chosen so that each post pins one rule of the scoring.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import SparkSession

from lexiscore.sources.tables import ARCHIVE_SCHEMA, LABELS_SCHEMA, LEMMA_SCHEMA, LEXICON_SCHEMA, STOP_SCHEMA

LEMMAS = [
    ("bello", "bella"),
    ("bello", "belle"),
    ("brutto", "brutta"),
    ("vincere", "vinto"),
    ("perdere", "perso"),
    ("partita", "partite"),
    ("partire", "partita"),
    ("felicità", "felicità"),
    ("noioso", "noiosa"),
    ("lento", "lenta"),
    ("stanco", "stanca"),
    ("bravo", "bravi"),
    ("contro", "contro"),
]

LEXICON = [
    ("a", "positive", 1.0, "bello"),
    ("a", "negative", 0.75, "brutto"),
    ("v", "positive", 0.75, "vincere"),
    ("v", "negative", 0.5, "perdere"),
    ("n", "neutral", 0.25, "partita"),
    ("v", "negative", 0.125, "partire"),
    ("n", "positive", 2.0, "felicità"),
    ("a", "negative", 0.35, "noioso"),
    ("a", "negative", 0.1, "lento"),
    ("a", "negative", 0.25, "stanco"),
    ("a", "positive", 0.5, "bravo"),
    ("n", "negative", 0.25, "bravo"),
    ("a", "positive", 3.0, "fantastico"),
    ("r", "negative", 1.0, "contro"),
]

# (post_id, text, expected score or None when the post has no score, expected class)
POSTS = [
    (0, "Bella bella BELLA!", 1.0, "NEUTRAL"),
    (1, "bella e belle", 2.0, "POSITIVE"),
    (2, "Bella, abbiamo vinto", 1.75, "NEUTRAL"),
    (3, "Che brutta serata: perso 3-0", -1.25, "NEGATIVE"),
    (4, "@brutta https://t.example/perso www.brutta.example #felicità", 2.0, "POSITIVE"),
    (5, "non è bella", 1.0, "NEUTRAL"),
    (6, "fantastico", None, None),
    (7, "la partita", 0.25, "NEUTRAL"),
    (8, "noiosa", -0.3499999940395355, "NEUTRAL"),
    (9, "lenta e stanca", -0.3500000014901161, "NEGATIVE"),
    (10, "bella e belle", 2.0, "POSITIVE"),
    (11, "", None, None),
    (12, "bel2la-brutta", 0.25, "NEUTRAL"),
    (13, "brutta_bella contro", None, None),
    (14, "HTTP://brutta.example", -0.75, "NEGATIVE"),
    (15, "bravi", 0.5, "NEUTRAL"),
    (16, "brutto", -0.75, "NEGATIVE"),
]

GOLD = [
    ("Bella bella BELLA!", "POSITIVE"),
    ("bella e belle", "POSITIVE"),
    ("bella e belle", "POSITIVE"),
    ("Bella, abbiamo vinto", "POSITIVE"),
    ("Che brutta serata: perso 3-0", "NEGATIVE"),
    ("non è bella", "NEGATIVE"),
    ("fantastico", "POSITIVE"),
    ("la partita", "NEUTRAL"),
    ("noiosa", "NEGATIVE"),
    ("lenta e stanca", "NEGATIVE"),
    ("bel2la-brutta", "MIXED"),
    ("bravi", "POSITIVE"),
    ("bravi", "NEUTRAL"),
    ("brutto", "NEGATIVE"),
]

# Expected evaluation: 13 comparison rows, 6 agree.
EXPECTED_ACCURACY_TEXT = "46.15"
EXPECTED_COUNTS = {"Negative": (4, 5), "Neutral": (7, 5), "Positive": (2, 3)}


def write_tables(spark: SparkSession, folder: str) -> str:
    """Write the invented tables as Parquet files named like the project's tables."""
    base = dt.datetime(2026, 3, 2, 12, 0, tzinfo=dt.timezone.utc)
    archive = [
        (pid, base + dt.timedelta(hours=pid), base + dt.timedelta(hours=pid, minutes=5), "stream", "it", 100 + pid % 3, f"utente{pid % 3}", text, None, None)
        for pid, text, _, _ in POSTS
    ]
    stops = [(w,) for w in StopWordsRemover.loadDefaultStopWords("italian")]
    spark.createDataFrame(archive, ARCHIVE_SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{folder}/post_archive.parquet")
    spark.createDataFrame(LEMMAS, LEMMA_SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{folder}/lemma_forms.parquet")
    spark.createDataFrame(LEXICON, LEXICON_SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{folder}/lexicon_entries.parquet")
    spark.createDataFrame(GOLD, LABELS_SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{folder}/post_labels.parquet")
    spark.createDataFrame(stops, STOP_SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{folder}/stop_terms.parquet")
    return folder
