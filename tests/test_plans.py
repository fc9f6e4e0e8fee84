"""Plan shape: no Python in the hot path, no pairing of all rows, broadcast dictionaries, pruned scans."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from lexiscore.plans import archive, history, scoring


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_weights_are_broadcast_and_posts_shuffled_once(spark, sf_small):
    plan = _plan(scoring.post_sentiment(spark, sf_small))
    assert "BroadcastHashJoin" in plan
    post_side = plan.split("BroadcastExchange")[0]
    assert post_side.count("Exchange hashpartitioning") <= 1


def test_archive_scan_reads_only_needed_columns(spark, sf_small):
    text = _plan(scoring.post_scores(spark, sf_small))
    archive_scans = [line for line in text.splitlines() if "post_archive.parquet" in line]
    assert archive_scans
    for line in archive_scans:
        assert "author_handle" not in line and "hashtags" not in line


def test_archive_is_shuffled_once_when_nothing_is_small(spark, sf_small):
    """With automatic broadcasts off (as for a large archive) the posts exchange is reused, not repeated."""
    keys = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")
    old = {k: spark.conf.get(k, None) for k in keys}
    try:
        for k in keys:
            spark.conf.set(k, "-1")
        df = scoring.post_sentiment(spark, sf_small)
        df.collect()
        plan = _plan(df)
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    final = plan.split("== Initial Plan ==")[0]
    archive_exchanges = [
        line for line in final.splitlines() if "Exchange hashpartitioning(post_id" in line and "Reused" not in line
    ]
    assert len(archive_exchanges) == 1, final
    assert "ReusedExchange" in final
