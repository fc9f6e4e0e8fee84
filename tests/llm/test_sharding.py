"""Shards hold every record once, in equal numbers and in random order."""

import pytest

from lexiscore.llm.sharding import shuffle_into_shards


@pytest.mark.parametrize("rows", [0, 5, 1000, 1003])
def test_every_record_has_one_place(spark, rows):
    texts = [None, "", "é", "same", "same", "x" * 5000]
    data = [(i // 2 if i % 7 else None, texts[i % 6], -i) for i in range(rows)]
    records = spark.createDataFrame(data, "doc_id long, text string, slot int").withColumnRenamed("slot", "SHARD")
    placed = shuffle_into_shards(records, bucket_bytes=100_000).collect()
    assert sorted((str(r["doc_id"]), str(r["text"])) for r in placed) == sorted((str(i), str(t)) for i, t, _ in data)
    by_shard = {}
    for r in placed:
        by_shard.setdefault(r["shard"], []).append(r["slot"])
    sizes = [len(by_shard.get(s, [])) for s in range(16)]
    assert max(sizes) - min(sizes) <= 1 and set(by_shard) <= set(range(16))
    assert all(sorted(slots) == list(range(len(slots))) for slots in by_shard.values())


def test_order_is_random_and_repeatable(spark):
    records = spark.range(4000).selectExpr("id as doc_id", "string(id) as text")
    first, again = ([r["doc_id"] for r in shuffle_into_shards(records, bucket_bytes=50_000).orderBy("shard", "slot").collect()] for _ in range(2))
    assert first == again
    rises = sum(a < b for a, b in zip(first, first[1:], strict=False))
    assert 1800 < rises < 2200
