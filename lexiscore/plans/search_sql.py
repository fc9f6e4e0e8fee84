"""DuckDB statements of the search queries, used to test the Spark plans."""

from __future__ import annotations

from lexiscore.plans.scoring_sql import POST_TEXT_EXPR, WEIGHTS_CTE, WS, tokens_expr

_MATCHES = f"""
WITH a AS (SELECT post_id, collected_at, channel, lang, created_at, {POST_TEXT_EXPR} AS text FROM post_archive),
p AS (
    SELECT post_id, first(lang ORDER BY collected_at, channel, text) AS lang, first(created_at ORDER BY collected_at, channel, text) AS created_at,
           first(text ORDER BY collected_at, channel, text) AS text
    FROM a WHERE text IS NOT NULL GROUP BY post_id
),
pw AS (SELECT DISTINCT post_id, lang, created_at, w AS word FROM p, unnest(regexp_extract_all(lower(text), '[\\p{{L}}\\p{{N}}_]+')) u(w) WHERE lang IS NOT NULL),
rq AS (SELECT request_id, requested_at, coalesce(lang, 'it') AS lang, list_distinct(regexp_extract_all(lower(query_text), '[^{WS}]+')) AS words FROM search_requests),
rw AS (SELECT request_id, requested_at, lang, len(words) AS n_words, w AS word FROM rq, unnest(words) u(w)),
m AS (
    SELECT rw.request_id, pw.post_id FROM rw JOIN pw ON pw.lang = rw.lang AND pw.word = rw.word AND pw.created_at <= rw.requested_at
    GROUP BY rw.request_id, pw.post_id, rw.n_words HAVING count(*) = rw.n_words
)
"""

SEARCH_POSTS_SQL = _MATCHES + "SELECT request_id, post_id FROM m"

REQUEST_RESULT_COUNTS_SQL = _MATCHES + """,
c AS (SELECT request_id, count(*) AS n FROM m GROUP BY request_id)
SELECT r.request_id, coalesce(r.n_wanted, 10) AS n_wanted_effective, coalesce(c.n, 0) AS n_matches,
       least(coalesce(c.n, 0), coalesce(r.n_wanted, 10)) AS n_returned, coalesce(c.n, 0) < coalesce(r.n_wanted, 10) AS short
FROM search_requests r LEFT JOIN c USING (request_id)
"""

COLLECT_POSTS_SQL = _MATCHES + """,
k AS (
    SELECT m.request_id, m.post_id, CAST(r.requested_at AT TIME ZONE 'UTC' AS DATE) AS run_date,
           row_number() OVER (PARTITION BY m.request_id ORDER BY m.post_id DESC) AS rn, coalesce(r.n_wanted, 10) AS n
    FROM m JOIN search_requests r USING (request_id)
)
SELECT k.request_id, k.post_id, k.run_date, p.text FROM k JOIN p USING (post_id) WHERE k.rn <= k.n
"""

SCORE_COLLECTED_RESULTS_SQL = _MATCHES + """,
k AS (
    SELECT m.request_id, m.post_id, row_number() OVER (PARTITION BY m.request_id ORDER BY m.post_id DESC) AS rn,
           coalesce(r.n_wanted, 10) AS n
    FROM m JOIN search_requests r USING (request_id)
),
c AS (SELECT k.request_id, p.text FROM k JOIN p USING (post_id) WHERE k.rn <= k.n),
""" + WEIGHTS_CTE.strip() + f""",
stops AS (SELECT DISTINCT term FROM stop_terms WHERE term IS NOT NULL),
sw AS (SELECT * FROM tw WHERE token NOT IN (SELECT term FROM stops)),
ct AS (SELECT DISTINCT text FROM c),
ctp AS (SELECT DISTINCT ct.text, t.token FROM ct, unnest({tokens_expr('ct.text')}) AS t(token)),
cs AS (
    SELECT text, sum(weight) AS score,
           CASE WHEN sum(weight) < -0.35 THEN 'NEGATIVE' WHEN sum(weight) > 1.75 THEN 'POSITIVE' ELSE 'NEUTRAL' END AS sentiment
    FROM ctp JOIN sw USING (token) GROUP BY text
)
SELECT c.request_id, count(*) AS n_posts, count(cs.score) AS n_scored,
       count(*) FILTER (WHERE cs.sentiment = 'POSITIVE') AS n_positive,
       count(*) FILTER (WHERE cs.sentiment = 'NEUTRAL') AS n_neutral,
       count(*) FILTER (WHERE cs.sentiment = 'NEGATIVE') AS n_negative,
       avg(cs.score) AS mean_score
FROM c LEFT JOIN cs USING (text) GROUP BY c.request_id
"""
