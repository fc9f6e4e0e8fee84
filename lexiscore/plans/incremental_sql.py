"""DuckDB statements of the incremental jobs' final tables (what one uninterrupted run gives)."""

from __future__ import annotations

from lexiscore.plans.scoring_sql import POSTS_CTE, SCORES_CTE, WEIGHTS_CTE, _with

INCREMENTAL_SCORE_ARCHIVE_SQL = _with(
    POSTS_CTE, WEIGHTS_CTE, SCORES_CTE.replace("JOIN tw w", "JOIN (SELECT * FROM tw WHERE token NOT IN (SELECT term FROM stops)) w")
) + """
SELECT s.text, s.score, s.sentiment, min(r.collected_at) AS first_collected_at, count(*) AS n_rows
FROM scored s JOIN rows_t r USING (text) GROUP BY s.text, s.score, s.sentiment
"""

MERGE_ARCHIVE_LATEST_SQL = """
WITH r AS (
    SELECT *, row_number() OVER (PARTITION BY post_id ORDER BY collected_at DESC, channel, full_text) AS rn,
           count(*) OVER (PARTITION BY post_id) AS times_collected,
           min(collected_at) OVER (PARTITION BY post_id) AS first_collected_at
    FROM post_archive
)
SELECT post_id, created_at, collected_at, channel, lang, author_id, author_handle, full_text, hashtags, retweeted_status,
       times_collected, first_collected_at
FROM r WHERE rn = 1
"""
