"""Erasing authors from made-up tables, with a stop in the middle."""

import datetime as dt

import pytest

from lexiscore.plans import erasure
from lexiscore.sources import versions
from lexiscore.sources.tables import SCHEMAS

AT = dt.datetime(2026, 3, 2, 12, tzinfo=dt.timezone.utc)


def post(post_id, author, text, original=None):
    return (post_id, AT, AT, "stream", "it", author, "made_up", text, None, original)


ROWS = {
    "post_archive": [
        post(1, 50, "only theirs"),
        post(2, 50, "said by two"),
        post(3, 7, " said by two "),
        post(4, 8, "RT", (1, 50, AT, "only theirs")),
        post(5, 8, "RT", (3, 7, AT, None)),
        post(6, 9, None),
        post(6, 9, None),
    ],
    "post_labels": [("only theirs ", "POSITIVE"), ("said by two", "NEGATIVE"), ("", None), (None, None)],
    "scored_history": [(AT.date(), "only theirs", 1.0, "NEUTRAL", None)],
    "reader_labels": [(1, "  only theirs", "NEUTRAL", False), (2, "another", "NEUTRAL", True)],
}


def tables(spark, folder):
    for name, rows in ROWS.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")
    return spark.createDataFrame([(50,), (50,), (None,)], "author_id long")


def test_stopped_run_is_repeated_and_second_run_removes_nothing(spark, tmp_path, monkeypatch):
    authors, out = tables(spark, str(tmp_path)), str(tmp_path / "out")
    publish = versions.publish
    monkeypatch.setattr(versions, "publish", lambda *_: (_ for _ in ()).throw(KeyboardInterrupt))
    with pytest.raises(KeyboardInterrupt):
        erasure.erase(spark, str(tmp_path), authors, out)
    assert versions.current(spark, out) is None
    monkeypatch.setattr(versions, "publish", publish)
    erasure.erase(spark, str(tmp_path), authors, out)
    left = {(r["table_name"], r["text"]): r["n_rows"] for r in erasure.remaining_texts(spark, out).collect()}
    assert left == {
        ("post_archive", " said by two "): 1,
        ("post_archive", "RT"): 1,
        ("post_archive", None): 2,
        ("post_labels", "said by two"): 1,
        ("post_labels", ""): 1,
        ("post_labels", None): 1,
        ("reader_labels", "another"): 1,
    }
    erasure.erase(spark, versions.current(spark, out)["tables"], authors, out)
    assert {(r["table_name"], r["text"]): r["n_rows"] for r in erasure.remaining_texts(spark, out).collect()} == left
