"""Remove authors who asked for it from the archive and from every table that keeps texts of their posts.

A post is removed when an erased author wrote it or its original.  The label and
history tables hold texts without authors.  There a row is removed when its text is
that of a removed post and of no post that stays.

All tables are written anew and published together (see ``sources.versions``), so a
run that stopped is simply repeated.  The old tables are left alone: delete their
folder once the new version is in use.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiscore.functions.text import WHITESPACE_CLASS
from lexiscore.operators import posts
from lexiscore.session import checked_broadcast, scratch_path
from lexiscore.sources import versions
from lexiscore.sources.tables import SCHEMAS, Tables

TEXT_TABLES = ("post_labels", "scored_history", "reader_labels")


def _trimmed(text: str | Column) -> Column:
    """A text without white space at either end."""
    return F.regexp_replace(text, f"^[{WHITESPACE_CLASS}]+|[{WHITESPACE_CLASS}]+$", "")


def mark_erased(archive: DataFrame, authors: DataFrame) -> DataFrame:
    """The archive with ``erased``: whether one of ``authors`` (``author_id``) wrote the row or its original."""
    asked = authors.where("author_id is not null").select("author_id").distinct()
    by, original = (checked_broadcast(asked.withColumnRenamed("author_id", name)) for name in ("_by", "_original"))
    marked = archive.join(by, F.col("author_id") == F.col("_by"), "left").join(original, F.col("retweeted_status.author_id") == F.col("_original"), "left")
    return marked.withColumn("erased", F.col("_by").isNotNull() | F.col("_original").isNotNull()).drop("_by", "_original")


def texts_to_remove(marked: DataFrame) -> DataFrame:
    """Trimmed post texts of erased rows that no other row has, as ``gone``."""
    texts = marked.select(_trimmed(posts.post_text()).alias("gone"), "erased").where("gone is not null")
    return texts.groupBy("gone").agg(F.min("erased").alias("all_erased")).where("all_erased").select("gone")


def erase(spark: SparkSession, tables_dir: str, authors: DataFrame, out_dir: str) -> None:
    """Write the archive and the text tables of ``tables_dir`` without the authors and publish them in ``out_dir``."""
    t = Tables(spark, tables_dir)
    marked = mark_erased(t.archive, authors)
    folder = versions.new_folder(out_dir)
    # from storage, so that a repeated task can't remove other texts from one table than from the next
    texts_to_remove(marked).write.parquet(f"{folder}/removed_texts")
    gone = checked_broadcast(spark.read.parquet(f"{folder}/removed_texts"))
    marked.where("not erased").drop("erased").write.parquet(f"{folder}/post_archive.parquet")
    for name in TEXT_TABLES:
        rows = t.read(name)
        rows.join(gone, _trimmed(rows["text"]) == F.col("gone"), "left_anti").write.parquet(f"{folder}/{name}.parquet")
    versions.publish(spark, out_dir, {"tables": folder})


def remaining_texts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every text that the published tables still hold: ``table_name``, ``text`` and ``n_rows``."""
    folder = versions.current(spark, out_dir)["tables"]
    tables = {name: spark.read.schema(SCHEMAS[name]).parquet(f"{folder}/{name}.parquet") for name in ("post_archive", *TEXT_TABLES)}
    found = None
    for name, rows in tables.items():
        text = posts.post_text() if name == "post_archive" else F.col("text")
        counts = rows.groupBy(text.alias("text")).agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("table_name"), "text", "n_rows")
        found = counts if found is None else found.unionByName(counts)
    return found


def erase_authors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The texts left after erasing every author whose id is divisible by 50, which stands in for a list of requests."""
    authors = Tables(spark, tables_dir).archive.select(F.explode(F.array("author_id", "retweeted_status.author_id")).alias("author_id"))
    out_dir = scratch_path(spark, "erased")
    erase(spark, tables_dir, authors.where("author_id % 50 = 0"), out_dir)
    return remaining_texts(spark, out_dir)
