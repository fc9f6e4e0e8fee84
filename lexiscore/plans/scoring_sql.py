"""DuckDB statements of the scoring queries, used to test the Spark plans.

Each constant is a complete query over the project's tables registered as
views under their own names.  DuckDB's regular expressions are RE2, which
lacks Java's White_Space property, so whitespace is spelled as the union of
``\\s``, ``\\p{Z}``, vertical tab, NEL and U+001C-U+001F.
"""

from __future__ import annotations

WS = r"\s\p{Z}\x0b\x1c-\x1f\x85"

# Post text of every archive row: the original's text for a repost, sanitised.
POST_TEXT_EXPR = (
    "replace(replace(replace(replace(replace(coalesce(retweeted_status.full_text, full_text), "
    "chr(13), ' '), chr(10), ' '), chr(9), ' '), chr(92), ' '), chr(34), '')"
)


def clean_expr(text: str) -> str:
    """The cleaning chain as a DuckDB expression over ``text``."""
    noise = f"regexp_replace({text}, '(?:@|htt(?:ps?)?://|www)[^{WS}]+', '', 'g')"
    punct = f"regexp_replace({noise}, '[^\\p{{L}}\\p{{N}}_{WS}]', ' ', 'g')"
    digits = f"regexp_replace({punct}, '[\\p{{Nd}}-]', '', 'g')"
    return f"lower({digits})"


def tokens_expr(text: str) -> str:
    """Tokens of a post text as a DuckDB list expression."""
    return f"regexp_extract_all({clean_expr(text)}, '[^{WS}]+')"


# Shared building blocks: distinct posts (first-collected copy), their
# distinct non-stop tokens, and the weight table.
POSTS_CTE = f"""
rows_t AS (
    SELECT post_id, collected_at, channel, {POST_TEXT_EXPR} AS text FROM post_archive
),
posts AS (
    SELECT post_id, first(text ORDER BY collected_at, channel, text) AS text
    FROM rows_t WHERE text IS NOT NULL GROUP BY post_id
),
stops AS (SELECT DISTINCT term FROM stop_terms WHERE term IS NOT NULL),
occ AS (
    SELECT p.post_id, t.token, t.pos
    FROM posts p, unnest({tokens_expr('p.text')}) WITH ORDINALITY AS t(token, pos)
),
occ_kept AS (SELECT * FROM occ WHERE token NOT IN (SELECT term FROM stops)),
pairs AS (SELECT DISTINCT post_id, token FROM occ_kept)
"""

WEIGHTS_CTE = """
cand AS (
    SELECT form AS token, lemma FROM lemma_forms WHERE form IS NOT NULL AND lemma IS NOT NULL
    UNION
    SELECT lemma AS token, lemma FROM lemma_forms WHERE lemma IS NOT NULL
),
ent AS (
    SELECT lemma, CASE WHEN polarity = 'negative' THEN -CAST(magnitude AS DOUBLE) ELSE CAST(magnitude AS DOUBLE) END AS weight
    FROM lexicon_entries WHERE lemma IS NOT NULL AND magnitude IS NOT NULL
),
cand_pairs AS (SELECT c.token, c.lemma, e.weight FROM cand c JOIN ent e USING (lemma)),
tw AS (
    SELECT token,
           first(lemma ORDER BY (lemma <> token), lemma, -abs(weight), weight) AS lemma,
           first(weight ORDER BY (lemma <> token), lemma, -abs(weight), weight) AS weight
    FROM cand_pairs GROUP BY token
)
"""

SCORES_CTE = """
pscores AS (
    SELECT p.post_id, sum(w.weight) AS score FROM pairs p JOIN tw w USING (token) GROUP BY p.post_id
),
psent AS (
    SELECT s.post_id, p.text, s.score,
           CASE WHEN s.score < -0.35 THEN 'NEGATIVE' WHEN s.score > 1.75 THEN 'POSITIVE' ELSE 'NEUTRAL' END AS sentiment
    FROM pscores s JOIN posts p USING (post_id)
),
texts AS (SELECT DISTINCT text FROM rows_t WHERE text IS NOT NULL),
tpairs AS (
    SELECT DISTINCT x.text, t.token
    FROM texts x, unnest(TOKENS_OF_X) AS t(token)
    WHERE t.token NOT IN (SELECT term FROM stops)
),
tscores AS (SELECT p.text, sum(w.weight) AS score FROM tpairs p JOIN tw w USING (token) GROUP BY p.text),
scored AS (
    SELECT text, score,
           CASE WHEN score < -0.35 THEN 'NEGATIVE' WHEN score > 1.75 THEN 'POSITIVE' ELSE 'NEUTRAL' END AS sentiment
    FROM tscores
)
"""


SCORES_CTE = SCORES_CTE.replace("TOKENS_OF_X", tokens_expr("x.text"))


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(c.strip() for c in ctes)


RESOLVE_REPOSTS_SQL = f"SELECT post_id, {POST_TEXT_EXPR} AS text FROM post_archive"

CLEAN_POST_TEXT_SQL = _with(POSTS_CTE) + f"\nSELECT post_id, {clean_expr('text')} AS clean_text FROM posts"

POST_TOKENS_SQL = _with(POSTS_CTE) + """
SELECT p.post_id, coalesce(list(o.token ORDER BY o.pos) FILTER (WHERE o.token IS NOT NULL), []::VARCHAR[]) AS tokens
FROM posts p LEFT JOIN occ_kept o USING (post_id) GROUP BY p.post_id
"""

EXPLODE_TOKENS_SQL = _with(POSTS_CTE) + "\nSELECT post_id, token FROM occ_kept"

TOKEN_LEMMA_CANDIDATES_SQL = _with(POSTS_CTE) + """
SELECT t.token, l.lemma, l.form, 'form' AS via
FROM (SELECT DISTINCT token FROM pairs) t JOIN lemma_forms l ON l.form = t.token
UNION ALL
SELECT t.token, l.lemma, l.form, 'lemma' AS via
FROM (SELECT DISTINCT token FROM pairs) t JOIN lemma_forms l ON l.lemma = t.token
"""

TOKEN_WEIGHTS_SQL = _with(WEIGHTS_CTE) + "\nSELECT token, lemma, weight FROM tw"

LEXICON_MATCHES_SQL = _with(POSTS_CTE) + """
SELECT p.post_id, p.token, x.lemma, e.polarity, e.magnitude
FROM pairs p
JOIN (SELECT form AS token, lemma FROM lemma_forms WHERE form IS NOT NULL
      UNION ALL SELECT lemma AS token, lemma FROM lemma_forms WHERE lemma IS NOT NULL) x USING (token)
JOIN lexicon_entries e ON e.lemma = x.lemma
"""

_SCORING = _with(POSTS_CTE, WEIGHTS_CTE, SCORES_CTE.replace("JOIN tw w", "JOIN (SELECT * FROM tw WHERE token NOT IN (SELECT term FROM stops)) w"))

POST_SCORES_SQL = _SCORING + "\nSELECT post_id, score FROM pscores"

POST_SENTIMENT_SQL = _SCORING + "\nSELECT post_id, text, score, sentiment FROM psent"

EXPLAIN_POST_SCORES_SQL = _with(POSTS_CTE, WEIGHTS_CTE) + "\nSELECT p.post_id, p.token, w.lemma, w.weight FROM pairs p JOIN tw w USING (token)"

SCORE_POSTS_SQL = _SCORING + "\nSELECT text, score, sentiment FROM scored"

COMPARE_WITH_GOLD_SQL = _SCORING + """
SELECT s.text, s.score, s.sentiment, g.gold
FROM scored s LEFT JOIN (SELECT text, min(gold) AS gold FROM post_labels GROUP BY text) g USING (text)
"""

EVALUATE_COMPARISON_SQL = _SCORING + """,
cmp AS (
    SELECT s.sentiment, coalesce(g.gold, 'None') AS gold
    FROM scored s LEFT JOIN (SELECT text, min(gold) AS gold FROM post_labels GROUP BY text) g USING (text)
),
acc AS (
    SELECT 100.0::DOUBLE * count(*) FILTER (WHERE sentiment IS NOT DISTINCT FROM gold) / count(*) AS accuracy_pct FROM cmp
),
pred AS (
    SELECT CASE sentiment WHEN 'POSITIVE' THEN 'Positive' WHEN 'NEGATIVE' THEN 'Negative' ELSE 'Neutral' END AS label,
           count(*) AS n_predicted FROM cmp GROUP BY 1
),
gl AS (
    SELECT CASE gold WHEN 'POSITIVE' THEN 'Positive' WHEN 'NEGATIVE' THEN 'Negative' ELSE 'Neutral' END AS label,
           count(*) AS n_gold FROM cmp GROUP BY 1
)
SELECT label, n_predicted, n_gold, accuracy_pct, format('{:.2f}', accuracy_pct) AS accuracy_text
FROM pred JOIN gl USING (label), acc
"""

ONE_GOLD_PER_TEXT_SQL = """
SELECT text, min(gold) AS gold, count(*) AS n_rows, count(DISTINCT gold) AS n_labels
FROM post_labels GROUP BY text
"""

LEMMA_IMPACT_SQL = _with(POSTS_CTE, WEIGHTS_CTE) + """,
u AS (SELECT p.post_id, p.token, w.lemma, w.weight FROM pairs p JOIN tw w USING (token))
SELECT lemma, count(DISTINCT post_id) AS n_posts, count(*) AS n_units, min(weight) AS weight, sum(weight) AS total_weight,
       100.0::DOUBLE * count(DISTINCT post_id) / (SELECT count(DISTINCT post_id) FROM u) AS share_of_scored_posts
FROM u GROUP BY lemma
"""

SCORE_DISTRIBUTION_SQL = _SCORING + """
SELECT floor(score / 0.25) * 0.25 AS bucket_start, sentiment, count(*) AS n_posts FROM psent GROUP BY 1, 2
"""
