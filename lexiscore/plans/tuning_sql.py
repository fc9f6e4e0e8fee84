"""DuckDB statement of the threshold search, by brute force over every candidate pair."""

from __future__ import annotations

from lexiscore.plans.scoring_sql import POSTS_CTE, SCORES_CTE, WEIGHTS_CTE, _with

TUNE_THRESHOLDS_SQL = _with(POSTS_CTE, WEIGHTS_CTE, SCORES_CTE.replace("JOIN tw w", "JOIN (SELECT * FROM tw WHERE token NOT IN (SELECT term FROM stops)) w")) + """,
tr AS (
    SELECT s.score, g.gold FROM scored s JOIN (SELECT text, min(gold) AS gold FROM post_labels GROUP BY text) g USING (text)
    WHERE g.gold IN ('POSITIVE', 'NEGATIVE', 'NEUTRAL')
),
lo AS (SELECT -8.0625 + i * 0.125 AS lo FROM range(0, 65) r(i)),
hi AS (SELECT 0.0625 + j * 0.125 AS hi FROM range(0, 65) r(j)),
grid AS (
    SELECT lo.lo, hi.hi,
           (SELECT count(*) FROM tr WHERE (CASE WHEN score < lo.lo THEN 'NEGATIVE' WHEN score > hi.hi THEN 'POSITIVE' ELSE 'NEUTRAL' END) = gold) AS n_agree
    FROM lo, hi
),
best AS (
    SELECT * FROM grid ORDER BY n_agree DESC, abs(lo + 0.35) + abs(hi - 1.75), lo, hi LIMIT 1
)
SELECT best.lo AS neg_threshold, best.hi AS pos_threshold, (SELECT count(*) FROM tr) AS n_rows,
       100.0::DOUBLE * best.n_agree / (SELECT count(*) FROM tr) AS accuracy_pct,
       100.0::DOUBLE * (SELECT count(*) FROM tr WHERE (CASE WHEN score < -0.35 THEN 'NEGATIVE' WHEN score > 1.75 THEN 'POSITIVE' ELSE 'NEUTRAL' END) = gold)
           / (SELECT count(*) FROM tr) AS baseline_pct
FROM best WHERE (SELECT count(*) FROM tr) > 0
"""
