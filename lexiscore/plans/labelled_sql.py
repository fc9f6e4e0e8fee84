"""DuckDB statements of the labelled-export queries, used to test the Spark plans."""

from __future__ import annotations

from lexiscore.plans.scoring_sql import WEIGHTS_CTE, _with, tokens_expr

_SANITISED = "replace(replace(replace(replace(replace(tweet_text, chr(13), ' '), chr(10), ' '), chr(9), ' '), chr(92), ' '), chr(34), '')"

PREPARE_LABELLED_DATASET_SQL = f"""
SELECT record_id, {_SANITISED} AS text, {_SANITISED} || chr(9) || coalesce(sentiment, 'nan') AS label_line
FROM labelled_posts WHERE tweet_text IS NOT NULL
"""

READ_POST_LINES_SQL = f"""
SELECT row_number() OVER (ORDER BY record_id) - 1 AS post_id, {_SANITISED} AS text
FROM labelled_posts WHERE tweet_text IS NOT NULL
"""

# Scores of the distinct sanitised texts of the export.
_TEXT_SCORES = _with(WEIGHTS_CTE) + f""",
stops AS (SELECT DISTINCT term FROM stop_terms WHERE term IS NOT NULL),
sw AS (SELECT * FROM tw WHERE token NOT IN (SELECT term FROM stops)),
lr AS (SELECT record_id, topic, {_SANITISED} AS text, sentiment, annotator FROM labelled_posts WHERE tweet_text IS NOT NULL),
lt AS (SELECT DISTINCT text FROM lr),
ltp AS (SELECT DISTINCT lt.text, t.token FROM lt, unnest({tokens_expr('lt.text')}) AS t(token)),
ls AS (
    SELECT text, sum(weight) AS score FROM ltp JOIN sw USING (token) GROUP BY text
),
lsc AS (
    SELECT text, score, CASE WHEN score < -0.35 THEN 'NEGATIVE' WHEN score > 1.75 THEN 'POSITIVE' ELSE 'NEUTRAL' END AS predicted FROM ls
)
"""

TOPIC_SENTIMENT_LABELLED_SQL = _TEXT_SCORES + """
SELECT topic, count(*) AS n_rows, count(lsc.score) AS n_scored,
       count(*) FILTER (WHERE sentiment = 'POSITIVE') AS n_gold_positive,
       count(*) FILTER (WHERE sentiment = 'NEUTRAL') AS n_gold_neutral,
       count(*) FILTER (WHERE sentiment = 'NEGATIVE') AS n_gold_negative,
       count(*) FILTER (WHERE lsc.score IS NOT NULL AND lsc.predicted = lr.sentiment) AS n_agree,
       CASE WHEN count(lsc.score) = 0 THEN NULL
            ELSE 100.0::DOUBLE * count(*) FILTER (WHERE lsc.score IS NOT NULL AND lsc.predicted = lr.sentiment) / count(lsc.score) END AS agree_pct
FROM lr LEFT JOIN lsc USING (text) GROUP BY topic
"""

LABELLED_SET_EVALUATION_SQL = _TEXT_SCORES + """,
gold AS (SELECT text, min(coalesce(sentiment, 'nan')) AS gold FROM lr WHERE text <> '' GROUP BY text),
cmp AS (SELECT lsc.predicted AS sentiment, coalesce(gold.gold, 'None') AS gold FROM lsc LEFT JOIN gold USING (text)),
acc AS (SELECT 100.0::DOUBLE * count(*) FILTER (WHERE sentiment IS NOT DISTINCT FROM gold) / count(*) AS accuracy_pct FROM cmp),
pred AS (SELECT CASE sentiment WHEN 'POSITIVE' THEN 'Positive' WHEN 'NEGATIVE' THEN 'Negative' ELSE 'Neutral' END AS label, count(*) AS n_predicted FROM cmp GROUP BY 1),
gl AS (SELECT CASE gold WHEN 'POSITIVE' THEN 'Positive' WHEN 'NEGATIVE' THEN 'Negative' ELSE 'Neutral' END AS label, count(*) AS n_gold FROM cmp GROUP BY 1)
SELECT label, n_predicted, n_gold, accuracy_pct, format('{:.2f}', accuracy_pct) AS accuracy_text
FROM pred JOIN gl USING (label), acc
"""

ANNOTATOR_AGREEMENT_SQL = f"""
WITH lr AS (SELECT {_SANITISED} AS text, annotator, sentiment FROM labelled_posts WHERE tweet_text IS NOT NULL),
g AS (
    SELECT text, count(*) AS n_rows, count(DISTINCT annotator) AS n_annotators,
           list_sort(list_distinct(list(sentiment) FILTER (WHERE sentiment IS NOT NULL))) AS labels,
           count(*) FILTER (WHERE sentiment IS NULL) AS n_null
    FROM lr GROUP BY text
)
SELECT text, n_rows, n_annotators, coalesce(labels, []::VARCHAR[]) AS labels, len(coalesce(labels, [])) = 1 AND n_null = 0 AS unanimous
FROM g WHERE n_rows >= 2
"""
