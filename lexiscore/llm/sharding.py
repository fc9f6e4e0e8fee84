"""Shuffle records into shards of equal row counts with a two-pass external shuffle.

The first pass scatters the records with a seeded hash into buckets small enough
for memory.  The second pass puts each bucket into random order (``shuffle`` is
a seeded Fisher-Yates shuffle of an array) and writes it.  A record's place in
the whole permutation is its place in its bucket plus the sizes of the buckets
before it, and each shard takes an equal stretch of the permutation.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexiscore.session import scratch_path

BUCKET_BYTES = 32 << 20


def shuffle_into_shards(
    records: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    shards: int = 16,
    seed: int = 17,
    bucket_bytes: int = BUCKET_BYTES,
    path: str | None = None,
) -> DataFrame:
    """Write ``records`` in random order as ``shard=0`` to ``shard=<shards - 1>`` and return the written table.

    Appended columns: ``slot`` (the place in the shard, gapless from 0) and
    ``shard``; an input column with such a name is replaced.  Row counts of the
    shards differ by at most one.  Null keys and texts are allowed, repeated
    rows each get a slot of their own, and an empty table gives an empty result.
    ``path`` is a new folder on shared storage; by default one is made below the
    session's checkpoint folder.
    """
    path = path or scratch_path(records.sparkSession, "shards")
    names = [c for c in records.columns if c.lower() not in ("slot", "shard")]
    total, size = records.agg(F.count(F.lit(1)), F.sum(F.coalesce(F.octet_length(text), F.lit(0)) + 64)).first()
    buckets = max(1, math.ceil((size or 0) / bucket_bytes))
    bucket = F.pmod(F.xxhash64(F.lit(seed), F.col(key), F.crc32(F.col(text).cast("binary"))), F.lit(buckets)).cast("int")
    scattered = records.select(bucket.alias("bucket"), F.col(key).alias("key"), F.col(text).alias("body"), F.struct(*names).alias("record"))

    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = scattered.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).select("bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    shuffled = (
        scattered.repartition(buckets, "bucket")
        .sortWithinPartitions("bucket", "key", "body")  # a task that runs again shuffles the same list
        .groupBy("bucket")
        .agg(F.collect_list("record").alias("records"))
        .select("bucket", F.shuffle("records", seed).alias("records"))
    )
    placed = shuffled.join(starts, "bucket").select("start", F.posexplode("records").alias("place", "record"))
    everything = max(1, total)
    out = (
        placed.withColumn("position", F.col("start") + F.col("place"))
        .withColumn("shard", F.expr(f"int((position * {shards} + {shards - 1}) div {everything})"))
        .select("record.*", F.expr(f"position - (shard * {everything}L) div {shards}").alias("slot"), "shard")
    )
    out.write.partitionBy("shard").parquet(path)
    return records.sparkSession.read.schema(out.schema).parquet(path)
