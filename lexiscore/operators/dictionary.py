"""Dictionary work: from the lemma table and lexicon to one weight per token.

A token's candidate lexicon entries depend only on the token, so the lemma
lookups, the lexicon join and the choice among ambiguous entries all run on
the (fixed-size) dictionaries before any post is read.  The result is a
small ``token -> weight`` table that the scoring jobs broadcast; the post
side then needs a single broadcast hash join and no token-level shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexiscore.functions.labels import signed_weight
from lexiscore.session import checked_broadcast


def lemma_candidates(lemmas: DataFrame) -> DataFrame:
    """Every (token, lemma) a token may stand for: via a form row, or being a lemma itself.

    Exact matches only: nothing is trimmed or lower-cased.  Repeats are kept
    (the choice among candidates is a minimum, which repeats do not change),
    which spares a shuffle.
    """
    by_form = lemmas.where(F.col("form").isNotNull() & F.col("lemma").isNotNull()).select(
        F.col("form").alias("token"), "lemma"
    )
    by_lemma = lemmas.where(F.col("lemma").isNotNull()).select(F.col("lemma").alias("token"), "lemma")
    return by_form.unionByName(by_lemma)


def weighted_entries(lexicon: DataFrame) -> DataFrame:
    """Lexicon rows that can score: ``lemma`` and signed ``weight``; null lemma or magnitude dropped."""
    return lexicon.where(F.col("lemma").isNotNull() & F.col("magnitude").isNotNull()).select(
        "lemma", signed_weight("polarity", "magnitude").alias("weight")
    )


def token_weights(lemmas: DataFrame, lexicon: DataFrame) -> DataFrame:
    """One row per scorable token: ``token``, chosen ``lemma`` and signed ``weight``.

    Among a token's (candidate lemma, lexicon entry) pairs the least by
    (lemma differs from the token, lemma, minus absolute weight, weight) is
    kept: a token that is itself a lemma scores as that lemma, otherwise the
    first lemma in code-point order, and the strongest entry of that lemma.
    """
    pairs = lemma_candidates(lemmas).join(weighted_entries(lexicon), "lemma")
    order = F.struct(
        (F.col("lemma") != F.col("token")).alias("k0"),
        F.col("lemma").alias("k1"),
        (-F.abs(F.col("weight"))).alias("k2"),
        F.col("weight").alias("k3"),
    )
    best = pairs.groupBy("token").agg(F.min(order).alias("best"))
    return best.select("token", F.col("best.k1").alias("lemma"), F.col("best.k3").alias("weight"))


def scoring_weights(lemmas: DataFrame, lexicon: DataFrame, stop_terms: DataFrame) -> DataFrame:
    """``token -> weight`` for scoring, stop words already removed, broadcast when small.

    A stop word never scores, so removing stop words from this table is the
    same as removing them from every post, and spares the post side a join.
    """
    stops = stop_terms.select(F.col("term").alias("token")).where(F.col("token").isNotNull())
    weights = token_weights(lemmas, lexicon).join(checked_broadcast(stops, bound=stop_terms), "token", "left_anti")
    # one row per distinct form or lemma: at most two per lemma-table row
    return checked_broadcast(weights.select("token", "weight"), bound=lemmas, per_row=2)


def token_lemma_candidates(tokens: DataFrame, lemmas: DataFrame) -> DataFrame:
    """For each distinct token, every lemma-table row matching it as a form or as a lemma.

    ``tokens`` has one column ``token`` (distinct).  Repeated lemma-table rows
    give repeated output rows; a row whose lemma equals its form matches both
    ways.  Columns token, lemma, form, via.
    """
    by_form = lemmas.where(F.col("form").isNotNull()).select(
        F.col("form").alias("token"), "lemma", "form", F.lit("form").alias("via")
    )
    by_lemma = lemmas.where(F.col("lemma").isNotNull()).select(
        F.col("lemma").alias("token"), "lemma", "form", F.lit("lemma").alias("via")
    )
    matches = checked_broadcast(by_form.unionByName(by_lemma), bound=lemmas, per_row=2)
    return tokens.join(matches, "token").select("token", "lemma", "form", "via")


def known_strings(lemmas: DataFrame) -> DataFrame:
    """Distinct non-null forms and lemmas of the lemma table, as column ``token``."""
    return (
        lemmas.select(F.explode(F.array("form", "lemma")).alias("token")).where(F.col("token").isNotNull()).distinct()
    )


def unreachable_entries(lexicon: DataFrame, lemmas: DataFrame) -> DataFrame:
    """Lexicon rows whose lemma is null or no lemma of the lemma table, exactly."""
    known = lemmas.where(F.col("lemma").isNotNull()).select("lemma").distinct()
    return lexicon.join(checked_broadcast(known, bound=lemmas), "lemma", "left_anti").select(*lexicon.columns)


def conflicting_lemmas(lexicon: DataFrame) -> DataFrame:
    """Lemmas with both a negative and a positive weight among non-null, non-zero magnitudes."""
    considered = lexicon.where(
        F.col("lemma").isNotNull() & F.col("magnitude").isNotNull() & (F.col("magnitude") != 0)
    ).withColumn("weight", signed_weight("polarity", "magnitude"))
    return (
        considered.groupBy("lemma")
        .agg(
            F.count(F.lit(1)).alias("n_entries"),
            F.min("weight").alias("min_weight"),
            F.max("weight").alias("max_weight"),
            F.array_sort(F.collect_set("polarity")).alias("polarities"),
        )
        .where((F.col("min_weight") < 0) & (F.col("max_weight") > 0))
    )


# The unfused route: the same choice made token by token on the post side.
# Scoring uses the fused weight table above; these steps stay available to
# explain a score and to check that both routes agree.


def match_forms(tokens: DataFrame, lemmas: DataFrame) -> DataFrame:
    """Token rows joined to every lemma-table row whose form is the token (an ambiguous form gives several)."""
    table = lemmas.where(F.col("form").isNotNull()).select("lemma", "form")
    return tokens.join(checked_broadcast(table, bound=lemmas), tokens["token"] == table["form"])


def match_lemmas(tokens: DataFrame, lemmas: DataFrame) -> DataFrame:
    """Token rows joined to every lemma-table row whose lemma is the token (a word already in base form)."""
    table = lemmas.where(F.col("lemma").isNotNull()).select("lemma", "form")
    return tokens.join(checked_broadcast(table, bound=lemmas), tokens["token"] == table["lemma"])


def union_candidates(by_form: DataFrame, by_lemma: DataFrame) -> DataFrame:
    """Both kinds of lemma match, repeats kept."""
    return by_form.unionByName(by_lemma)


def match_lexicon(candidates: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Candidate rows joined to the scoring lexicon entries of their lemma, with the signed ``weight``."""
    return candidates.join(checked_broadcast(weighted_entries(lexicon), bound=lexicon), "lemma")


def one_entry_per_token(matches: DataFrame, keys: tuple[str, ...] = ("post_id", "token")) -> DataFrame:
    """One entry per (post, token): the least by (lemma differs from token, lemma, -|weight|, weight)."""
    order = F.struct((F.col("lemma") != F.col("token")), F.col("lemma"), -F.abs("weight"), F.col("weight"))
    best = matches.groupBy(*keys).agg(F.min_by(F.struct("lemma", "weight"), order).alias("_b"))
    return best.select(*keys, "_b.lemma", "_b.weight")
