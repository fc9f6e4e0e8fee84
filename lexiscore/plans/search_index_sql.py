"""DuckDB statement of the stored word index, used to test the Spark plan."""

from __future__ import annotations

from lexiscore.plans.scoring_sql import POST_TEXT_EXPR

BUILD_SEARCH_INDEX_SQL = f"""
WITH a AS (SELECT post_id, collected_at, channel, lang, created_at, {POST_TEXT_EXPR} AS text FROM post_archive),
p AS (
    SELECT * FROM a WHERE text IS NOT NULL AND post_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY post_id ORDER BY collected_at NULLS FIRST, channel NULLS FIRST, text, created_at NULLS FIRST, lang NULLS FIRST
    ) = 1
)
SELECT DISTINCT lang, w AS word, post_id, created_at
FROM p, unnest(regexp_extract_all(lower(text), '[\\p{{L}}\\p{{N}}_]+')) u(w) WHERE lang IS NOT NULL
"""
