"""DuckDB statement of the texts that are left after erasing authors."""

from __future__ import annotations

from lexiscore.plans.scoring_sql import POST_TEXT_EXPR, WS

_TRIMMED = f"regexp_replace(text, '^[{WS}]+|[{WS}]+$', '', 'g')"

ERASE_AUTHORS_SQL = f"""
WITH rows AS (
    SELECT {POST_TEXT_EXPR} AS text, coalesce(author_id % 50 = 0, false) OR coalesce(retweeted_status.author_id % 50 = 0, false) AS erased
    FROM post_archive
),
gone AS (SELECT {_TRIMMED} AS trimmed FROM rows WHERE text IS NOT NULL GROUP BY 1 HAVING bool_and(erased)),
others AS (
    SELECT 'post_labels' AS table_name, text FROM post_labels
    UNION ALL SELECT 'scored_history', text FROM scored_history
    UNION ALL SELECT 'reader_labels', text FROM reader_labels
),
kept AS (
    SELECT 'post_archive' AS table_name, text FROM rows WHERE NOT erased
    UNION ALL
    SELECT table_name, text FROM others WHERE text IS NULL OR {_TRIMMED} NOT IN (SELECT trimmed FROM gone)
)
SELECT table_name, text, count(*) AS n_rows FROM kept GROUP BY table_name, text
"""
