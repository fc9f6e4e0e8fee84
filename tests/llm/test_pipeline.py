"""The pipeline drops planted copies and junk, and keeps clean documents."""

import corpus_pipeline

SHARED = "A notice that many pages carry, word for word, and that says rather little about anything at all. " * 4


def test_planted_cases(spark, tmp_path):
    item = "one two three four five six seven eight nine ten eleven twelve"
    words = [" ".join(f"w{(i * 7919 + k * 104729) % 99991}x" for k in range(60)) for i in range(40)]
    docs = [(i, f"the and of {w}", "en", "s", 5) for i, w in enumerate(words)]
    docs += [(100, docs[0][1], "en", "s", 5), (101, docs[1][1] + " more", "en", "s", 5), (102, None, "en", "s", 5), (103, "?!", None, None, None), (0, docs[0][1], "en", "s", 5)]
    docs += [(110, f"the start {SHARED}", "en", "s", 5), (111, f"{SHARED} of other ends {words[3][::-1]}", "en", "s", 5), (112, f"the {words[5][::-1]} {item}", "en", "s", 5)]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    left, kept = spark.read.parquet(f"{tmp_path}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, left, str(tmp_path)).checkpoint()
        assert after.columns == left.columns
        left = after
        kept.append({r["doc_id"] for r in after.collect()})
    assert {*range(40), 100, 101, 110, 111, 112} == kept[0]
    assert {*range(40), 110, 111, 112} == kept[1] and kept[2] == kept[1]
    assert kept[3] == kept[2] - {112}
    assert {r["doc_id"] for r in corpus_pipeline.run(spark, str(tmp_path)).collect()} == kept[3]
