"""DuckDB statement of the scores that cleaned dictionaries change: two full scorings, compared."""

from __future__ import annotations

from lexiscore.plans.scoring_sql import _SCORING, WS


def _tidied(column: str) -> str:
    return f"lower(regexp_replace({column}, '^[{WS}]+|[{WS}]+$', '', 'g'))"


_CLEAN = f"""clean_forms AS (SELECT {_tidied('lemma')} AS lemma, {_tidied('form')} AS form FROM lemma_forms),
clean_entries AS (SELECT CASE {_tidied('polarity')} WHEN 'neg' THEN 'negative' ELSE {_tidied('polarity')} END AS polarity, magnitude, {_tidied('lemma')} AS lemma FROM lexicon_entries),
"""
_NEW = "WITH " + _CLEAN + _SCORING.replace("lemma_forms", "clean_forms").replace("lexicon_entries", "clean_entries").removeprefix("WITH ")

REPAIR_DICTIONARIES_SQL = f"""
WITH old AS ({_SCORING} SELECT * FROM scored), new AS ({_NEW} SELECT * FROM scored)
SELECT text, old.score AS old_score, new.score AS new_score, old.sentiment AS old_sentiment, new.sentiment AS new_sentiment
FROM old FULL JOIN new USING (text) WHERE old.score IS DISTINCT FROM new.score
"""
