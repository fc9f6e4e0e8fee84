"""The stored word index: searches from it, and batches that stop, repeat, grow and change."""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from lexiscore.plans import search_index
from lexiscore.sources import versions
from lexiscore.sources.tables import ARCHIVE_SCHEMA, SCHEMAS


def post(post_id, day, text, lang="it", channel="stream"):
    at = dt.datetime(2026, 3, day, 12)
    return (post_id, at, at, channel, lang, 1, "made_up", text, None, None)


def rows(spark, folder):
    return sorted((r["lang"], r["word"], r["post_id"], r["created_at"].day) for r in search_index.read_index(spark, folder).collect())


def brute_force(archive):
    """The index by plain Python: the first copy with a text counts."""
    first = {}
    for r in sorted((r for r in archive if r[7] is not None), key=lambda r: (r[2], r[3], r[7])):
        first.setdefault(r[0], r)
    return sorted((r[4], word, r[0], r[1].day) for r in first.values() if r[4] for word in {w.strip("!,.") for w in r[7].lower().split()})


def test_index_grows_resumes_and_follows_changes(spark, tmp_path, monkeypatch):
    folder = str(tmp_path / "index")
    frame = lambda archive: spark.createDataFrame(archive, ARCHIVE_SCHEMA)
    archive = [post(1, 2, "Bella, bella casa!"), post(2, 2, None), post(3, 3, "no language", None), post(4, 3, ""), post(1, 2, "Bella, bella casa!")]
    assert search_index.grow_index(spark, frame(archive), folder) == 1
    assert rows(spark, folder) == brute_force(archive) == [("it", "bella", 1, 2), ("it", "casa", 1, 2)]

    archive += [post(1, 10, "later copy"), post(2, 10, "text at last"), post(3, 10, "language at last"), post(5, 20, "casa nuova", "en")]
    publish, calls = versions.publish, []

    def stop_at_second(*args):
        calls.append(args)
        if len(calls) == 2:
            raise KeyboardInterrupt
        publish(*args)

    with monkeypatch.context() as stopped:  # when the third week is written but doesn't count yet
        stopped.setattr(versions, "publish", stop_at_second)
        with pytest.raises(KeyboardInterrupt):
            search_index.grow_index(spark, frame(archive), folder)
    assert rows(spark, folder) == brute_force([r for r in archive if r[1].day < 20])
    assert search_index.grow_index(spark, frame(archive), folder) == 1
    assert search_index.grow_index(spark, frame(archive), folder) == 0
    assert rows(spark, folder) == brute_force(archive)

    archive = archive[1:4] + archive[5:]  # the first copies of a post leave, so its later one counts
    before = rows(spark, folder)
    with monkeypatch.context() as stopped:
        stopped.setattr(versions, "publish", lambda *_: (_ for _ in ()).throw(KeyboardInterrupt()))
        with pytest.raises(KeyboardInterrupt):
            search_index.grow_index(spark, frame(archive), folder)
    assert rows(spark, folder) == before
    assert search_index.grow_index(spark, frame(archive), folder) == 3
    assert rows(spark, folder) == brute_force(archive)
    archive = [r for r in archive if r[1].day < 20]
    search_index.grow_index(spark, frame(archive), folder)
    assert rows(spark, folder) == brute_force(archive)


def test_search_opens_only_its_own_parts(spark, tmp_path):
    folder = str(tmp_path / "index")
    archive = spark.createDataFrame([post(i, 2, f"word{i} common") for i in range(200)], ARCHIVE_SCHEMA)
    search_index.grow_index(spark, archive, folder)
    request = spark.createDataFrame([(1, dt.datetime(2026, 4, 1), " WORD7 ", None, None)], SCHEMAS["search_requests"])
    assert [tuple(r) for r in search_index.search_index(spark, folder, request).collect()] == [(1, 7)]
    read = search_index.indexed_words(spark, folder, request)
    assert read.select(F.input_file_name()).distinct().count() == 1 < len(search_index.read_index(spark, folder).inputFiles())
    formatted = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    plan = read._jdf.queryExecution().explainString(formatted)
    assert re.search(r"PartitionFilters: \[.*part#\d+ = \d+", plan) and "EqualTo(word,word7)" in plan
