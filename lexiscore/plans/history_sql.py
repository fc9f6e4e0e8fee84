"""DuckDB statements of the history and gold-label queries, used to test the Spark plans."""

from __future__ import annotations

from lexiscore.plans.scoring_sql import POSTS_CTE, SCORES_CTE, WEIGHTS_CTE, _with, tokens_expr

_BUCKET = "CASE {c} WHEN 'POSITIVE' THEN 'Positive' WHEN 'NEGATIVE' THEN 'Negative' ELSE 'Neutral' END"

AGREEMENT_FLAGS_SQL = """
SELECT run_date, text, sentiment, gold,
       CASE WHEN sentiment IS NOT DISTINCT FROM gold THEN 'Equal' ELSE 'Not_Equal' END AS flag
FROM scored_history
"""

ACCURACY_BY_RUN_SQL = """
SELECT run_date, count(*) AS n_rows,
       count(*) FILTER (WHERE sentiment IS NOT DISTINCT FROM gold) AS n_equal,
       count(*) FILTER (WHERE sentiment IS DISTINCT FROM gold) AS n_not_equal,
       100.0::DOUBLE * count(*) FILTER (WHERE sentiment IS NOT DISTINCT FROM gold) / count(*) AS accuracy_pct,
       format('{:.2f}', 100.0::DOUBLE * count(*) FILTER (WHERE sentiment IS NOT DISTINCT FROM gold) / count(*)) AS accuracy_text
FROM scored_history GROUP BY run_date
"""

CLASS_COUNTS_BY_RUN_SQL = f"""
WITH p AS (SELECT run_date, {_BUCKET.format(c='sentiment')} AS label, count(*) AS n_predicted FROM scored_history GROUP BY 1, 2),
     g AS (SELECT run_date, {_BUCKET.format(c='gold')} AS label, count(*) AS n_gold FROM scored_history GROUP BY 1, 2)
SELECT run_date, label, n_predicted, n_gold FROM p JOIN g USING (run_date, label)
"""

CONFUSION_MATRIX_BY_RUN_SQL = """
SELECT run_date, sentiment AS predicted,
       CASE WHEN gold IN ('POSITIVE', 'NEGATIVE', 'NEUTRAL') THEN gold
            WHEN gold IS NULL OR gold = 'None' THEN 'UNLABELLED' ELSE 'OTHER' END AS actual,
       count(*) AS n
FROM scored_history GROUP BY 1, 2, 3
"""

CLASS_PRECISION_RECALL_SQL = """
WITH v AS (SELECT * FROM scored_history WHERE gold IN ('POSITIVE', 'NEGATIVE', 'NEUTRAL')),
     grid AS (SELECT DISTINCT run_date, c.class FROM v, (VALUES ('POSITIVE'), ('NEUTRAL'), ('NEGATIVE')) c(class)),
     m AS (
        SELECT g.run_date, g.class,
               count(*) FILTER (WHERE v.sentiment = g.class AND v.gold = g.class) AS tp,
               count(*) FILTER (WHERE v.sentiment = g.class) AS n_predicted,
               count(*) FILTER (WHERE v.gold = g.class) AS n_gold
        FROM grid g JOIN v ON v.run_date = g.run_date GROUP BY 1, 2
     ),
     r AS (
        SELECT *, CASE WHEN n_predicted = 0 THEN NULL ELSE tp::DOUBLE / n_predicted END AS precision,
                  CASE WHEN n_gold = 0 THEN NULL ELSE tp::DOUBLE / n_gold END AS recall
        FROM m
     )
SELECT run_date, class, tp, n_predicted, n_gold, precision, recall,
       CASE WHEN precision + recall = 0 THEN NULL ELSE 2 * precision * recall / (precision + recall) END AS f1
FROM r
"""

RECLASSIFY_HISTORY_SQL = """
WITH e AS (
    SELECT run_date, text, score, sentiment,
           CASE WHEN score::DOUBLE < -0.35 THEN 'NEGATIVE' WHEN score::DOUBLE > 1.75 THEN 'POSITIVE' ELSE 'NEUTRAL' END AS expected
    FROM scored_history WHERE score IS NOT NULL
)
SELECT * FROM e WHERE sentiment IS DISTINCT FROM expected
"""

MISCLASSIFIED_EXAMPLES_SQL = """
WITH c AS (
    SELECT * FROM scored_history
    WHERE score IS NOT NULL AND ((sentiment = 'POSITIVE' AND gold = 'NEGATIVE') OR (sentiment = 'NEGATIVE' AND gold = 'POSITIVE'))
),
r AS (
    SELECT run_date, CAST(row_number() OVER (PARTITION BY run_date ORDER BY abs(score) DESC, text, score, sentiment) AS INTEGER) AS rank,
           text, score, sentiment, gold
    FROM c
)
SELECT * FROM r WHERE rank <= 20
"""

GOLD_CONFLICTS_SQL = """
WITH g AS (SELECT text, count(*) AS n_rows, list_sort(list_distinct(list(gold))) AS labels FROM post_labels GROUP BY text)
SELECT text, n_rows, labels, labels[1] AS kept FROM g WHERE len(labels) >= 2
"""

HISTORY_DRIFT_SQL = _with(
    WEIGHTS_CTE,
    f"""
stops AS (SELECT DISTINCT term FROM stop_terms WHERE term IS NOT NULL),
ht AS (SELECT DISTINCT text FROM scored_history),
hp AS (
    SELECT DISTINCT x.text, t.token FROM ht x, unnest({tokens_expr('x.text')}) AS t(token)
    WHERE t.token NOT IN (SELECT term FROM stops)
),
hs AS (SELECT p.text, sum(w.weight) AS score FROM hp p JOIN tw w USING (token) GROUP BY p.text),
n AS (
    SELECT ht.text, hs.score AS new_score,
           CASE WHEN hs.score IS NULL THEN NULL WHEN hs.score < -0.35 THEN 'NEGATIVE' WHEN hs.score > 1.75 THEN 'POSITIVE' ELSE 'NEUTRAL' END AS new_sentiment
    FROM ht LEFT JOIN hs USING (text)
)
""",
) + """
SELECT n.text, n.new_score, n.new_sentiment, count(*) AS n_rows,
       count(*) FILTER (WHERE n.new_sentiment IS NULL OR h.sentiment IS DISTINCT FROM n.new_sentiment) AS n_changed
FROM n JOIN scored_history h ON h.text IS NOT DISTINCT FROM n.text
GROUP BY n.text, n.new_score, n.new_sentiment
"""

GOLD_COVERAGE_SQL = _with(POSTS_CTE, WEIGHTS_CTE, SCORES_CTE.replace("JOIN tw w", "JOIN (SELECT * FROM tw WHERE token NOT IN (SELECT term FROM stops)) w")) + """,
cmp AS (SELECT s.text, g.gold FROM scored s LEFT JOIN (SELECT text, min(gold) AS gold FROM post_labels GROUP BY text) g USING (text)),
lt AS (SELECT DISTINCT text FROM post_labels WHERE text IS NOT NULL)
SELECT (SELECT count(*) FROM cmp) AS n_scored_texts,
       (SELECT count(gold) FROM cmp) AS n_with_gold,
       CASE WHEN (SELECT count(*) FROM cmp) = 0 THEN NULL
            ELSE 100.0::DOUBLE * (SELECT count(gold) FROM cmp) / (SELECT count(*) FROM cmp) END AS coverage_pct,
       (SELECT count(*) FROM lt) AS n_label_texts,
       (SELECT count(*) FROM lt WHERE text NOT IN (SELECT text FROM rows_t WHERE text IS NOT NULL)) AS n_unmatched_labels
"""
