"""DuckDB statements of the word and dictionary queries, used to test the Spark plans."""

from __future__ import annotations

from lexiscore.plans.scoring_sql import POSTS_CTE, WEIGHTS_CTE, _with, tokens_expr

TOKEN_FREQUENCY_TOP_SQL = _with(POSTS_CTE) + """,
f AS (SELECT token, count(DISTINCT post_id) AS n_posts, count(*) AS n_occurrences FROM occ_kept GROUP BY token),
r AS (SELECT CAST(row_number() OVER (ORDER BY n_posts DESC, token) AS INTEGER) AS rank, token, n_posts, n_occurrences FROM f)
SELECT * FROM r WHERE rank <= 100
"""

UNKNOWN_TOKENS_SQL = _with(POSTS_CTE) + """,
known AS (SELECT form AS s FROM lemma_forms WHERE form IS NOT NULL UNION SELECT lemma FROM lemma_forms WHERE lemma IS NOT NULL)
SELECT token, count(*) AS n_posts FROM pairs WHERE token NOT IN (SELECT s FROM known) GROUP BY token
"""

LEXICON_COVERAGE_DAILY_SQL = _with(POSTS_CTE, WEIGHTS_CTE) + """,
known AS (SELECT form AS s FROM lemma_forms WHERE form IS NOT NULL UNION SELECT lemma FROM lemma_forms WHERE lemma IS NOT NULL),
day_of AS (
    SELECT post_id, CAST(first(created_at ORDER BY collected_at, channel, text) AT TIME ZONE 'UTC' AS DATE) AS day
    FROM (SELECT *, replace(replace(replace(replace(replace(coalesce(retweeted_status.full_text, full_text), chr(13), ' '), chr(10), ' '), chr(9), ' '), chr(92), ' '), chr(34), '') AS text FROM post_archive)
    WHERE text IS NOT NULL GROUP BY post_id
),
u AS (
    SELECT d.day, p.token, p.token IN (SELECT s FROM known) AS k, p.token IN (SELECT token FROM tw) AS w
    FROM pairs p JOIN day_of d USING (post_id)
)
SELECT day, count(*) AS n_units, count(*) FILTER (WHERE k) AS n_in_lemma_table, count(*) FILTER (WHERE w) AS n_weighted,
       100.0::DOUBLE * count(*) FILTER (WHERE w) / count(*) AS coverage_pct
FROM u GROUP BY day
"""

APPROX_TOP_TOKENS_SQL = _with(POSTS_CTE) + """,
c AS (SELECT token, count(*) AS n FROM pairs GROUP BY token)
SELECT token, n::DOUBLE AS approx_n_posts FROM c WHERE n >= 0.01 * (SELECT count(*) FROM posts)
"""


def _matchable(c: str) -> str:
    return f"coalesce({c} IS NOT NULL AND len({tokens_expr(c)}) = 1 AND {tokens_expr(c)}[1] = {c}, false)"


VALIDATE_LEMMA_TABLE_SQL = f"""
SELECT lemma, form, count(*) AS n_rows, {_matchable('form')} AS form_ok, {_matchable('lemma')} AS lemma_ok
FROM lemma_forms GROUP BY lemma, form
"""

_CONFLICTS = """
conf AS (
    SELECT lemma, count(*) AS n_entries,
           min(CASE WHEN polarity = 'negative' THEN -magnitude::DOUBLE ELSE magnitude::DOUBLE END) AS min_weight,
           max(CASE WHEN polarity = 'negative' THEN -magnitude::DOUBLE ELSE magnitude::DOUBLE END) AS max_weight,
           list_sort(list_distinct(list(polarity))) AS polarities
    FROM lexicon_entries WHERE lemma IS NOT NULL AND magnitude IS NOT NULL AND magnitude <> 0 GROUP BY lemma
)
"""

CONFLICTING_LEXICON_ENTRIES_SQL = _with(_CONFLICTS) + "\nSELECT * FROM conf WHERE min_weight < 0 AND max_weight > 0"

VALIDATE_LEXICON_SQL = _with(_CONFLICTS) + """
SELECT kind, polarity, magnitude, lemma, count(*) AS n_rows,
       CASE WHEN lemma IS NULL THEN 'null_lemma'
            WHEN magnitude IS NULL THEN 'null_magnitude'
            WHEN polarity IS NULL OR polarity NOT IN ('positive', 'negative', 'neutral') THEN 'unknown_polarity'
            WHEN lemma NOT IN (SELECT lemma FROM lemma_forms WHERE lemma IS NOT NULL) THEN 'unreachable'
            WHEN lemma IN (SELECT lemma FROM conf WHERE min_weight < 0 AND max_weight > 0) THEN 'conflict'
            ELSE 'ok' END AS issue
FROM lexicon_entries GROUP BY kind, polarity, magnitude, lemma
"""

AMBIGUOUS_FORMS_SQL = _with(WEIGHTS_CTE) + """,
f AS (SELECT form, list_sort(list_distinct(list(lemma))) AS lemmas FROM lemma_forms WHERE form IS NOT NULL AND lemma IS NOT NULL GROUP BY form),
scored AS (SELECT DISTINCT lemma FROM lexicon_entries WHERE lemma IS NOT NULL AND magnitude IS NOT NULL)
SELECT f.form, f.lemmas, len(f.lemmas)::BIGINT AS n_lemmas,
       (SELECT count(*) FROM unnest(f.lemmas) u(l) WHERE l IN (SELECT lemma FROM scored))::BIGINT AS n_scored_lemmas,
       tw.lemma AS chosen_lemma
FROM f LEFT JOIN tw ON tw.token = f.form WHERE len(f.lemmas) >= 2
"""

UNREACHABLE_LEXICON_ENTRIES_SQL = """
SELECT kind, polarity, magnitude, lemma, count(*) AS n_rows FROM lexicon_entries
WHERE lemma IS NULL OR lemma NOT IN (SELECT lemma FROM lemma_forms WHERE lemma IS NOT NULL)
GROUP BY kind, polarity, magnitude, lemma
"""

NEAR_DUPLICATE_POSTS_SQL = f"""
WITH rows_t AS (
    SELECT replace(replace(replace(replace(replace(coalesce(retweeted_status.full_text, full_text), chr(13), ' '), chr(10), ' '), chr(9), ' '), chr(92), ' '), chr(34), '') AS text
    FROM post_archive
),
texts AS (SELECT DISTINCT text FROM rows_t WHERE text IS NOT NULL),
stops AS (SELECT DISTINCT term FROM stop_terms WHERE term IS NOT NULL),
m AS (
    SELECT DISTINCT x.text, t.token FROM texts x, unnest({tokens_expr('x.text')}) AS t(token)
    WHERE t.token NOT IN (SELECT term FROM stops)
),
sz AS (SELECT text, count(*) AS n FROM m GROUP BY text HAVING count(*) >= 5),
mk AS (SELECT m.text, m.token, sz.n FROM m JOIN sz USING (text)),
df AS (SELECT token, count(*) AS df FROM mk GROUP BY token),
ranked AS (
    SELECT mk.text, mk.token, mk.n, row_number() OVER (PARTITION BY mk.text ORDER BY df.df, mk.token) AS r
    FROM mk JOIN df USING (token)
),
prefix AS (SELECT text, token, n FROM ranked WHERE r <= n - (4 * n + 4) // 5 + 1),
cand AS (
    SELECT DISTINCT a.text AS text_a, b.text AS text_b, a.n AS n_a, b.n AS n_b
    FROM prefix a JOIN prefix b ON a.token = b.token AND a.text < b.text AND 4 * a.n <= 5 * b.n AND 4 * b.n <= 5 * a.n
),
sets AS (SELECT text, list(token) AS toks FROM mk GROUP BY text),
inter AS (
    SELECT c.text_a, c.text_b, c.n_a, c.n_b, len(list_intersect(sa.toks, sb.toks)) AS common
    FROM cand c JOIN sets sa ON sa.text = c.text_a JOIN sets sb ON sb.text = c.text_b
)
SELECT text_a, text_b, common::DOUBLE / (n_a + n_b - common) AS jaccard
FROM inter WHERE common * 5 >= (n_a + n_b - common) * 4
"""
