"""Declared schemas of the project's tables and a loader for a folder of them.

Tables are read with these schemas rather than inferred ones, so a producer
that changes a type fails loudly at the scan instead of silently changing
results downstream.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

REPOST_SCHEMA = T.StructType(
    [
        T.StructField("post_id", T.LongType()),
        T.StructField("author_id", T.LongType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("full_text", T.StringType()),
    ]
)

ARCHIVE_SCHEMA = T.StructType(
    [
        T.StructField("post_id", T.LongType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("collected_at", T.TimestampType()),
        T.StructField("channel", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("author_id", T.LongType()),
        T.StructField("author_handle", T.StringType()),
        T.StructField("full_text", T.StringType()),
        T.StructField("hashtags", T.ArrayType(T.StringType())),
        T.StructField("retweeted_status", REPOST_SCHEMA),
    ]
)

LABELS_SCHEMA = T.StructType([T.StructField("text", T.StringType()), T.StructField("gold", T.StringType())])

LABELLED_SCHEMA = T.StructType(
    [
        T.StructField("record_id", T.LongType()),
        T.StructField("topic", T.StringType()),
        T.StructField("tweet_text", T.StringType()),
        T.StructField("sentiment", T.StringType()),
        T.StructField("annotator", T.StringType()),
        T.StructField("labelled_at", T.TimestampType()),
    ]
)

HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("run_date", T.DateType()),
        T.StructField("text", T.StringType()),
        T.StructField("score", T.FloatType()),
        T.StructField("sentiment", T.StringType()),
        T.StructField("gold", T.StringType()),
    ]
)

REQUESTS_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("query_text", T.StringType()),
        T.StructField("n_wanted", T.IntegerType()),
        T.StructField("lang", T.StringType()),
    ]
)

READER_SCHEMA = T.StructType(
    [
        T.StructField("label_id", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("gold", T.StringType()),
        T.StructField("held_out", T.BooleanType()),
    ]
)

LEMMA_SCHEMA = T.StructType([T.StructField("lemma", T.StringType()), T.StructField("form", T.StringType())])

LEXICON_SCHEMA = T.StructType(
    [
        T.StructField("kind", T.StringType()),
        T.StructField("polarity", T.StringType()),
        T.StructField("magnitude", T.FloatType()),
        T.StructField("lemma", T.StringType()),
    ]
)

STOP_SCHEMA = T.StructType([T.StructField("term", T.StringType())])

SCHEMAS = {
    "post_archive": ARCHIVE_SCHEMA,
    "post_labels": LABELS_SCHEMA,
    "labelled_posts": LABELLED_SCHEMA,
    "scored_history": HISTORY_SCHEMA,
    "search_requests": REQUESTS_SCHEMA,
    "reader_labels": READER_SCHEMA,
    "lemma_forms": LEMMA_SCHEMA,
    "lexicon_entries": LEXICON_SCHEMA,
    "stop_terms": STOP_SCHEMA,
}


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class Tables:
    """The project's tables in one folder, each read lazily with its schema."""

    spark: SparkSession
    tables_dir: str

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.tables_dir, name)

    @property
    def archive(self) -> DataFrame:
        return self.read("post_archive")

    @property
    def labels(self) -> DataFrame:
        return self.read("post_labels")

    @property
    def labelled(self) -> DataFrame:
        return self.read("labelled_posts")

    @property
    def history(self) -> DataFrame:
        return self.read("scored_history")

    @property
    def requests(self) -> DataFrame:
        return self.read("search_requests")

    @property
    def reader_labels(self) -> DataFrame:
        return self.read("reader_labels")

    @property
    def lemmas(self) -> DataFrame:
        return self.read("lemma_forms")

    @property
    def lexicon(self) -> DataFrame:
        return self.read("lexicon_entries")

    @property
    def stop_terms(self) -> DataFrame:
        return self.read("stop_terms")
