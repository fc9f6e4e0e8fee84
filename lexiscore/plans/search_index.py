"""A stored index from words to posts, for searches that don't read the archive.

Every (language, word) belongs to one of a fixed number of parts, by hash.  Each
batch of the archive adds files to the parts, sorted by word, so a search opens only
the parts of its own words and skips what lies between them.  Beside the words,
each batch keeps a table of its posts, by which later copies are recognised.

A batch counts once it is published (see ``sources.versions``), so a stopped run goes
on where it ended, and searches never see half a batch.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiscore.functions.text import search_words
from lexiscore.operators import posts
from lexiscore.plans.incremental import BATCH_SPAN_DAYS, batch_marks, rows_by_batch
from lexiscore.plans.search import matching_posts, request_words
from lexiscore.session import checked_broadcast, scratch_path
from lexiscore.sources import versions
from lexiscore.sources.tables import Tables

PARTS = 32
# So many different query words are looked up by the scan itself; more only by the join after it.
SCANNED_WORDS = 1000

POSTS_SCHEMA = "post_id long, lang string, created_at timestamp, words array<string>"
INDEX_SCHEMA = "lang string, word string, post_id long, created_at timestamp, batch string, part int"


def part_of(parts: int) -> Column:
    """The part that a row's ``lang`` and ``word`` belong to."""
    return F.pmod(F.xxhash64("lang", "word"), F.lit(parts)).cast("int")


def first_copies(rows: DataFrame) -> DataFrame:
    """Each post with a text once, as its first copy tells it, with its distinct words."""
    first = posts.distinct_posts(rows, "created_at", "lang")
    return first.select("post_id", "lang", "created_at", search_words("text").alias("words"))


def add_batch(spark: SparkSession, rows: DataFrame, earlier: list[dict], index_dir: str, parts: int) -> dict:
    """Write the posts of ``rows`` that no ``earlier`` batch has, and their words; returns where they are."""
    name = f"batch={uuid.uuid4().hex}"
    batch = {"posts": f"{index_dir}/posts/{name}", "words": f"{index_dir}/words/{name}"}
    new = first_copies(rows)
    if earlier:
        low, high = rows.agg(F.min("post_id"), F.max("post_id")).first()
        known = spark.read.schema(POSTS_SCHEMA).parquet(*[b["posts"] for b in earlier])
        # ids grow with time, so the range spares most files of long ago
        new = new.join(known.where(F.col("post_id").between(low, high)).select("post_id"), "post_id", "left_anti")
    new.sortWithinPartitions("post_id").write.parquet(batch["posts"])
    found = spark.read.schema(POSTS_SCHEMA).parquet(batch["posts"]).where(F.col("lang").isNotNull())
    words = found.select("lang", F.explode("words").alias("word"), "post_id", "created_at").withColumn("part", part_of(parts))
    order = ["part", "lang", "word", "post_id"]  # by post too, so that several tasks share a word of very many posts
    words.repartitionByRange(*order).sortWithinPartitions(*order).write.partitionBy("part").parquet(batch["words"])
    return batch


def grow_index(spark: SparkSession, archive: DataFrame, index_dir: str, parts: int = PARTS, span_days: int = BATCH_SPAN_DAYS) -> int:
    """Add the archive's new batches to the index at ``index_dir``; returns how many were added.

    If an added batch has other rows now, it and all later ones are added again,
    as a copy that left may have hidden later ones.  Searches use the old
    versions until all of them are replaced.  ``parts`` and ``span_days`` (the days
    that a batch covers) count for a new index only.
    """
    state = versions.current(spark, index_dir) or {"parts": parts, "span_days": span_days, "batches": {}}
    marks = {day.isoformat(): mark for day, mark in batch_marks(archive, state["span_days"]).items()}
    old = state["batches"]
    changed = [day for day in {*marks, *old} if day not in old or old[day]["mark"] != marks.get(day)]
    if not changed:
        return 0
    done = {day: batch for day, batch in old.items() if day < min(changed)}
    todo = sorted(day for day in marks if day >= min(changed))
    replaced = max([day for day in old if day not in done], default="")
    for start, rows in rows_by_batch(archive, {dt.date.fromisoformat(day): marks[day] for day in todo}, state["span_days"]).items():
        day = start.isoformat()
        done[day] = add_batch(spark, rows, list(done.values()), index_dir, state["parts"]) | {"mark": marks[day]}
        if day >= replaced:
            versions.publish(spark, index_dir, state | {"batches": done})
    if not todo or todo[-1] < replaced:
        versions.publish(spark, index_dir, state | {"batches": done})
    return len(todo)


def read_index(spark: SparkSession, index_dir: str) -> DataFrame:
    """The rows of the index: ``lang``, ``word``, ``post_id``, ``created_at``, and the ``batch`` and ``part`` that hold them."""
    state = versions.current(spark, index_dir)
    if not state or not state["batches"]:
        return spark.createDataFrame([], INDEX_SCHEMA)
    stored = spark.read.schema(INDEX_SCHEMA).option("basePath", f"{index_dir}/words")
    return stored.parquet(*[batch["words"] for batch in state["batches"].values()])


def indexed_words(spark: SparkSession, index_dir: str, requests: DataFrame) -> DataFrame:
    """The index rows of the parts that hold words of the requests."""
    state = versions.current(spark, index_dir) or {"parts": PARTS}
    asked = request_words(requests).select("lang", "word").distinct()
    parts = [r[0] for r in asked.select(part_of(state["parts"])).distinct().collect()]  # no more than the index has
    found = read_index(spark, index_dir).where(F.col("part").isin(parts))
    words = [r[0] for r in asked.select("word").distinct().limit(SCANNED_WORDS + 1).collect()]
    return found.where(F.col("word").isin(words)) if len(words) <= SCANNED_WORDS else found


def search_index(spark: SparkSession, index_dir: str, requests: DataFrame) -> DataFrame:
    """``(request_id, post_id)`` of all posts that match the requests, as ``search_posts`` finds them, read from the index."""
    return matching_posts(indexed_words(spark, index_dir, requests), checked_broadcast(request_words(requests)))


def build_search_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Index the words of the archive, four weeks at a time, and read the index back."""
    index_dir = scratch_path(spark, "search-index")
    grow_index(spark, Tables(spark, tables_dir).archive, index_dir, span_days=28)
    return read_index(spark, index_dir).drop("batch", "part")
