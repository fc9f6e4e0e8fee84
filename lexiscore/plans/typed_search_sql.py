"""DuckDB statement of the typed search, used to test the Spark plan."""

from __future__ import annotations

from lexiscore.plans.scoring_sql import _SCORING, POST_TEXT_EXPR

_LINES = f"""lines AS (
    SELECT CASE WHEN contains(text, ',') THEN '"' || text || '"' ELSE text END AS line
    FROM (
        SELECT post_id, first(text ORDER BY collected_at, channel, text) AS text
        FROM (SELECT post_id, collected_at, channel, lang, {POST_TEXT_EXPR} AS text FROM post_archive)
        WHERE lang = 'it' AND list_contains(regexp_extract_all(lower(text), '[\\p{{L}}\\p{{N}}_]+'), 'vergogna')
        GROUP BY post_id ORDER BY post_id DESC LIMIT 1000
    )
),
texts AS (SELECT DISTINCT line AS text FROM lines)"""

TYPED_SEARCH_SENTIMENT_SQL = _SCORING.replace("texts AS (SELECT DISTINCT text FROM rows_t WHERE text IS NOT NULL)", _LINES) + "\nSELECT text, score, sentiment FROM scored"
