"""Approximate queries against exact brute-force answers, within their stated error."""

from __future__ import annotations

import math
from collections import defaultdict
from pathlib import Path

import pytest

from lexiscore.plans import archive, history
from oracle import duckdb_rows


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_score_quantiles_are_within_one_percent_of_rank(spark, data_root: Path, tables):
    folder = data_root / tables
    if not folder.exists():
        pytest.skip(f"no {tables} tables")
    got = {r["run_date"]: r for r in history.approx_score_quantiles_by_run(spark, str(folder)).collect()}
    _, rows = duckdb_rows(str(folder), "SELECT run_date, score FROM scored_history WHERE score IS NOT NULL")
    runs = defaultdict(list)
    for day, score in rows:
        runs[day].append(score)
    assert set(got) == set(runs)
    for day, scores in runs.items():
        scores.sort()
        n = len(scores)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            value = got[day][col]
            ranks = [i + 1 for i, s in enumerate(scores) if s == value]
            assert ranks, (day, col, value)
            assert ranks[0] - 0.01 * n <= target + 0.01 * n and ranks[-1] + 0.01 * n >= target - 0.01 * n, (day, col)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_distinct_texts_per_day_are_close_and_exact_when_small(spark, data_root: Path, tables):
    folder = data_root / tables
    if not folder.exists():
        pytest.skip(f"no {tables} tables")
    got = {r["day"]: r["approx_n_texts"] for r in archive.approx_distinct_texts_daily(spark, str(folder)).collect()}
    sql = """
    SELECT CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS day,
           count(DISTINCT replace(replace(replace(replace(replace(coalesce(retweeted_status.full_text, full_text),
                 chr(13), ' '), chr(10), ' '), chr(9), ' '), chr(92), ' '), chr(34), '')) AS n
    FROM post_archive
    WHERE coalesce(retweeted_status.full_text, full_text) IS NOT NULL
    GROUP BY 1
    """
    _, rows = duckdb_rows(str(folder), sql)
    exact = dict(rows)
    assert set(got) == set(exact)
    within = sum(abs(got[d] - n) <= 0.05 * n for d, n in exact.items())
    assert within >= 0.95 * len(exact)
    for d, n in exact.items():
        assert abs(got[d] - n) <= 0.10 * n
        if n < 1000:
            assert got[d] == n
