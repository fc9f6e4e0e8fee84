"""Readers and writers: exact round trips on small invented rows, including awkward ones."""

from __future__ import annotations

import datetime as dt
import glob
import os

from lexiscore.operators import posts
from lexiscore.sources.tables import ARCHIVE_SCHEMA


def test_reposts_resolve_to_the_original_text(spark):
    rows = [
        (1, None, None, "stream", "it", 1, "u", "RT @x: bel…", None, (9, 2, None, "bella partita")),
        (2, None, None, "stream", "it", 1, "u", "ciao", None, None),
        (3, None, None, "stream", "it", 1, "u", "own text", None, (9, 2, None, None)),
    ]
    df = spark.createDataFrame(rows, ARCHIVE_SCHEMA)
    got = {r["post_id"]: r["text"] for r in posts.resolve_reposts(df).collect()}
    assert got == {1: "bella partita", 2: "ciao", 3: "own text"}
