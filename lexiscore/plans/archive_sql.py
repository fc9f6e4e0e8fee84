"""DuckDB statements of the archive queries, used to test the Spark plans."""

from __future__ import annotations

from lexiscore.plans.scoring_sql import POST_TEXT_EXPR, POSTS_CTE, WEIGHTS_CTE, WS, _with, tokens_expr

_DAY = "CAST(created_at AT TIME ZONE 'UTC' AS DATE)"
_DELAY_US = "(epoch_us(collected_at) - epoch_us(created_at))"

# Every distinct post with its score (null when unscored) and class.
_POST_SCORES = _with(POSTS_CTE, WEIGHTS_CTE) + """,
sw AS (SELECT * FROM tw WHERE token NOT IN (SELECT term FROM stops)),
ps AS (SELECT p.post_id, sum(w.weight) AS score FROM pairs p JOIN sw w USING (token) GROUP BY p.post_id),
meta_all AS (
    SELECT post_id,
           bool_or(text IS NOT NULL) AS has_text,
           first(created_at ORDER BY text IS NULL, collected_at, channel, text) AS created_at,
           first(author_id ORDER BY text IS NULL, collected_at, channel, text) AS author_id,
           first(retweeted_status ORDER BY text IS NULL, collected_at, channel, text) AS retweeted_status,
           first(hashtags ORDER BY text IS NULL, collected_at, channel, text) AS hashtags
    FROM (SELECT *, """ + POST_TEXT_EXPR + """ AS text FROM post_archive) GROUP BY post_id
),
meta AS (SELECT * FROM meta_all WHERE has_text),
sp AS (
    SELECT m.*, ps.score,
           CASE WHEN ps.score IS NULL THEN NULL WHEN ps.score < -0.35 THEN 'NEGATIVE' WHEN ps.score > 1.75 THEN 'POSITIVE' ELSE 'NEUTRAL' END AS sentiment
    FROM meta m LEFT JOIN ps USING (post_id)
),
sp_all AS (
    SELECT m.*, ps.score,
           CASE WHEN ps.score IS NULL THEN NULL WHEN ps.score < -0.35 THEN 'NEGATIVE' WHEN ps.score > 1.75 THEN 'POSITIVE' ELSE 'NEUTRAL' END AS sentiment
    FROM meta_all m LEFT JOIN ps USING (post_id)
)
"""

ARCHIVE_QUALITY_REPORT_SQL = f"""
WITH a AS (SELECT *, {POST_TEXT_EXPR} AS text FROM post_archive)
SELECT {_DAY} AS day, count(*) AS n_rows, count(DISTINCT post_id) AS n_posts,
       count(*) - count(DISTINCT post_id) AS n_repeat_rows,
       count(*) FILTER (WHERE text IS NULL) AS n_null_text,
       count(*) FILTER (WHERE regexp_full_match(text, '[{WS}]*')) AS n_empty_text,
       count(*) FILTER (WHERE lang IS NULL OR lang <> 'it') AS n_not_it,
       count(*) FILTER (WHERE retweeted_status IS NOT NULL) AS n_reposts,
       count(*) FILTER (WHERE {_DELAY_US} > 86400000000) AS n_late
FROM a GROUP BY 1
"""

QUARANTINE_ARCHIVE_ROWS_SQL = f"""
WITH a AS (SELECT post_id, collected_at, channel, lang, {POST_TEXT_EXPR} AS text FROM post_archive),
b AS (
    SELECT *, CASE WHEN text IS NULL THEN 'null_text' WHEN regexp_full_match(text, '[{WS}]*') THEN 'empty_text'
                   WHEN lang IS NULL OR lang <> 'it' THEN 'not_italian' END AS base
    FROM a
),
r AS (SELECT *, row_number() OVER (PARTITION BY post_id ORDER BY collected_at, channel) AS rn FROM b WHERE base IS NULL)
SELECT post_id, collected_at, channel, CASE WHEN rn = 1 THEN NULL ELSE 'repeat' END AS reason FROM r
UNION ALL
SELECT post_id, collected_at, channel, base AS reason FROM b WHERE base IS NOT NULL
"""

DUPLICATE_COLLECTION_REPORT_SQL = """
WITH g AS (
    SELECT post_id, count(*) AS n_rows,
           count(DISTINCT (post_id, created_at, collected_at, channel, lang, author_id, author_handle, full_text, hashtags, retweeted_status)) AS nd,
           list_sort(list_distinct(list(channel))) AS channels,
           min(collected_at) AS first_collected_at, max(collected_at) AS last_collected_at
    FROM post_archive GROUP BY post_id
)
SELECT post_id, n_rows, n_rows - nd AS n_exact_copies, channels, first_collected_at, last_collected_at FROM g WHERE n_rows > 1
"""

LATE_ARRIVAL_REPORT_SQL = f"""
SELECT {_DAY} AS day, channel, count(*) AS n_rows,
       count(*) FILTER (WHERE {_DELAY_US} > 3600000000) AS n_over_1h,
       count(*) FILTER (WHERE {_DELAY_US} > 86400000000) AS n_over_24h,
       CAST(floor(max({_DELAY_US}) / 1000000) AS BIGINT) AS max_delay_s
FROM post_archive GROUP BY 1, 2
"""

LANGUAGE_MIX_DAILY_SQL = f"SELECT {_DAY} AS day, lang, count(DISTINCT post_id) AS n_posts FROM post_archive GROUP BY 1, 2"

DAILY_SENTIMENT_COUNTS_SQL = _POST_SCORES + f"""
SELECT {_DAY} AS day, coalesce(sentiment, 'UNSCORED') AS sentiment, count(*) AS n_posts FROM sp GROUP BY 1, 2
"""

SENTIMENT_MOVING_AVERAGE_SQL = _POST_SCORES + f""",
d AS (SELECT {_DAY} AS day, count(*) AS n_posts, sum(score) AS s FROM sp WHERE score IS NOT NULL GROUP BY 1)
SELECT a.day, a.n_posts, a.s / a.n_posts AS mean_score, sum(b.n_posts) AS n_posts_7d, sum(b.s) / sum(b.n_posts) AS mean_score_7d
FROM d a JOIN d b ON b.day BETWEEN a.day - INTERVAL 6 DAY AND a.day
GROUP BY a.day, a.n_posts, a.s
"""

_PROFILE = _POST_SCORES + """,
prof AS (
    SELECT author_id, count(*) AS n_posts, count(*) FILTER (WHERE retweeted_status IS NOT NULL) AS n_reposts,
           count(score) AS n_scored,
           count(*) FILTER (WHERE sentiment = 'POSITIVE') AS n_positive,
           count(*) FILTER (WHERE sentiment = 'NEUTRAL') AS n_neutral,
           count(*) FILTER (WHERE sentiment = 'NEGATIVE') AS n_negative,
           avg(score) AS mean_score
    FROM sp_all GROUP BY author_id
)
"""

AUTHOR_SENTIMENT_PROFILE_SQL = _PROFILE + "SELECT * FROM prof"

TOP_NEGATIVE_AUTHORS_SQL = _PROFILE + """,
r AS (SELECT CAST(row_number() OVER (ORDER BY n_negative DESC, author_id) AS INTEGER) AS rank, author_id, n_negative, n_posts,
             n_negative::DOUBLE / n_scored AS negative_share FROM prof WHERE n_negative > 0)
SELECT * FROM r WHERE rank <= 20
"""

AUTHOR_SENTIMENT_SHIFT_SQL = _POST_SCORES + """,
s AS (SELECT *, created_at < TIMESTAMPTZ '2026-04-16 00:00:00+00' AS before FROM sp WHERE score IS NOT NULL),
g AS (
    SELECT author_id, count(*) FILTER (WHERE before) AS n_before, count(*) FILTER (WHERE NOT before) AS n_after,
           avg(score) FILTER (WHERE before) AS mean_before, avg(score) FILTER (WHERE NOT before) AS mean_after
    FROM s GROUP BY author_id
)
SELECT *, mean_after - mean_before AS shift FROM g WHERE n_before >= 3 AND n_after >= 3
"""

HASHTAG_SENTIMENT_SQL = _POST_SCORES + """,
t AS (SELECT DISTINCT post_id, lower(h) AS tag, score, sentiment FROM sp_all, unnest(hashtags) AS u(h) WHERE h IS NOT NULL AND h <> '')
SELECT tag, count(*) AS n_posts, count(score) AS n_scored,
       count(*) FILTER (WHERE sentiment = 'POSITIVE') AS n_positive,
       count(*) FILTER (WHERE sentiment = 'NEGATIVE') AS n_negative, avg(score) AS mean_score
FROM t GROUP BY tag
"""

REPOST_AMPLIFICATION_SQL = _with(WEIGHTS_CTE) + f""",
stops AS (SELECT DISTINCT term FROM stop_terms WHERE term IS NOT NULL),
sw AS (SELECT * FROM tw WHERE token NOT IN (SELECT term FROM stops)),
o AS (
    SELECT retweeted_status.post_id AS original_post_id, count(DISTINCT post_id) AS n_reposts, count(DISTINCT author_id) AS n_authors,
           min(created_at) AS first_repost_at, max(created_at) AS last_repost_at,
           replace(replace(replace(replace(replace(min(retweeted_status.full_text), chr(13), ' '), chr(10), ' '), chr(9), ' '), chr(92), ' '), chr(34), '') AS text
    FROM post_archive WHERE retweeted_status.post_id IS NOT NULL GROUP BY 1
),
tp AS (SELECT DISTINCT o.original_post_id, t.token FROM o, unnest(__TOKENS__) AS t(token)),
sc AS (SELECT original_post_id, sum(weight) AS score FROM tp JOIN sw USING (token) GROUP BY 1)
SELECT original_post_id, n_reposts, n_authors, first_repost_at, last_repost_at, score,
       CASE WHEN score IS NULL THEN NULL WHEN score < -0.35 THEN 'NEGATIVE' WHEN score > 1.75 THEN 'POSITIVE' ELSE 'NEUTRAL' END AS sentiment
FROM o LEFT JOIN sc USING (original_post_id)
"""

REPOST_AMPLIFICATION_SQL = REPOST_AMPLIFICATION_SQL.replace("__TOKENS__", tokens_expr("o.text"))
