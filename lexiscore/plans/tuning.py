"""Learning from gold labels: class thresholds and per-lemma weights.

Both jobs work on aggregates of the labelled scores, so their cost grows
with the number of labelled texts only through one scan and one shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexiscore.functions.labels import CLASSES, NEGATIVE, NEGATIVE_BELOW, NEUTRAL, POSITIVE, POSITIVE_ABOVE, classify_score
from lexiscore.functions.text import sanitize_text, text_tokens
from lexiscore.operators import dictionary, posts
from lexiscore.plans.scoring import compare_archive
from lexiscore.session import checked_broadcast, ensure_checkpoint_dir
from lexiscore.sources.tables import Tables

# Threshold candidates: lo = LO_START + i * STEP for i in 0..N_STEPS and
# hi = HI_START + j * STEP for j in 0..N_STEPS, i.e. lo in {-8, ..., 0} minus
# 1/16 and hi in {0, ..., 8} plus 1/16.  Scores are multiples of 1/8, so no
# score ever equals a candidate.
STEP = 0.125
N_STEPS = 64
LO_START = -8.0 - 0.0625
HI_START = 0.0 + 0.0625


def _agreement_by_index(rows: DataFrame, index: Column, counts: dict[str, Column]) -> DataFrame:
    """Agreement as a function of a candidate index, from per-row contributions.

    ``index`` is the first candidate index from which a row's contribution
    applies; ``counts`` maps the contribution names to their values.  The
    result has one row per candidate index with the running sum of every
    contribution, computed over at most ``N_STEPS + 2`` aggregated rows.
    """
    clamped = F.least(F.greatest(index, F.lit(0)), F.lit(N_STEPS + 1)).cast("int")
    per_index = rows.groupBy(clamped.alias("i")).agg(*[F.sum(v).alias(k) for k, v in counts.items()])
    grid = rows.sparkSession.range(0, N_STEPS + 1).select(F.col("id").cast("int").alias("i"))
    dense = grid.join(per_index, "i", "left").select("i", *[F.coalesce(F.col(k), F.lit(0)).alias(k) for k in counts])
    upto = Window.orderBy("i").rowsBetween(Window.unboundedPreceding, 0)
    return dense.select("i", *[F.sum(k).over(upto).alias(k) for k in counts])


def best_thresholds(training: DataFrame) -> DataFrame:
    """The (lo, hi) pair that reproduces most gold labels, tie-broken towards the fixed thresholds.

    ``training`` has ``score``, ``gold`` (a valid class) and ``n``, the
    number of rows with that score and label.  Agreement is
    NEG rows below lo, plus POS rows above hi, plus NEU rows between: the sum
    of a function of lo and a function of hi, so each is maximised on its
    own, with the tie-breaks applied per side.  One row (none without data):
    neg_threshold, pos_threshold, n_rows, accuracy_pct, baseline_pct.
    """
    s = F.col("score").cast("double")
    is_neg, is_neu, is_pos = (F.col("gold") == F.lit(c) for c in (NEGATIVE, NEUTRAL, POSITIVE))
    one = F.col("n").cast("long")
    zero = F.lit(0).cast("long")
    # A row is below lo_i from index a(s) on; it is at or below hi_j from index b(s) on.
    a = F.floor((s - F.lit(LO_START)) / F.lit(STEP)) + 1
    b = F.ceil((s - F.lit(HI_START)) / F.lit(STEP))
    lo_side = _agreement_by_index(
        training,
        a,
        {"neg_below": F.when(is_neg, one).otherwise(zero), "neu_below": F.when(is_neu, one).otherwise(zero)},
    ).select(
        (F.lit(LO_START) + F.col("i") * F.lit(STEP)).alias("lo"),
        (F.col("neg_below") - F.col("neu_below")).alias("f"),
    )
    hi_side = _agreement_by_index(
        training,
        b,
        {"pos_upto": F.when(is_pos, one).otherwise(zero), "neu_upto": F.when(is_neu, one).otherwise(zero)},
    ).select(
        (F.lit(HI_START) + F.col("i") * F.lit(STEP)).alias("hi"),
        (F.col("neu_upto") - F.col("pos_upto")).alias("g"),
    )
    best_lo = lo_side.orderBy(F.col("f").desc(), F.abs(F.col("lo") - F.lit(NEGATIVE_BELOW)), "lo").limit(1)
    best_hi = hi_side.orderBy(F.col("g").desc(), F.abs(F.col("hi") - F.lit(POSITIVE_ABOVE)), "hi").limit(1)
    lo = best_lo.select(F.struct("lo", "f")).scalar()
    hi = best_hi.select(F.struct("hi", "g")).scalar()
    totals = training.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("n_rows"),
        F.coalesce(F.sum(F.when(is_pos, F.col("n"))), F.lit(0)).cast("long").alias("n_pos"),
        F.coalesce(F.sum(F.when(classify_score(s) == F.col("gold"), F.col("n"))), F.lit(0)).cast("long").alias("n_base"),
    ).where(F.col("n_rows") > 0)
    agree = lo["f"] + hi["g"] + F.col("n_pos")
    return totals.select(
        lo["lo"].alias("neg_threshold"),
        hi["hi"].alias("pos_threshold"),
        "n_rows",
        (F.lit(100.0) * agree / F.col("n_rows")).alias("accuracy_pct"),
        (F.lit(100.0) * F.col("n_base") / F.col("n_rows")).alias("baseline_pct"),
    )


def tune_thresholds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Learn the two class thresholds that best reproduce the gold labels of the scored archive.

    The labelled scores are first reduced to counts per (score, gold) and
    checkpointed: the search reads that small table several times, and the
    scoring plan behind it runs once.
    """
    ensure_checkpoint_dir(spark)
    comparison = compare_archive(Tables(spark, tables_dir))
    counts = (
        comparison.where(F.col("gold").isin(*CLASSES))
        .groupBy("score", "gold")
        .agg(F.count(F.lit(1)).alias("n"))
        .checkpoint()
    )
    return best_thresholds(counts)


def lemma_weights(lexicon: DataFrame) -> DataFrame:
    """``lemma`` and its scoring ``weight``: the strongest of its entries (as the scoring picks it)."""
    entries = dictionary.weighted_entries(lexicon)
    best = entries.groupBy("lemma").agg(F.min(F.struct((-F.abs("weight")).alias("k"), F.col("weight").alias("w"))).alias("b"))
    return best.select("lemma", F.col("b.w").alias("weight"))


def class_targets(negative_below: float = NEGATIVE_BELOW, positive_above: float = POSITIVE_ABOVE) -> dict[str, float]:
    """Target score per class: the middle of the neutral band, and as far beyond each threshold."""
    margin = (positive_above - negative_below) / 3.0
    return {
        NEGATIVE: negative_below - margin,
        NEUTRAL: (negative_below + positive_above) / 2.0,
        POSITIVE: positive_above + margin,
    }


def gold_texts(t: Tables) -> DataFrame:
    """Distinct texts with a valid gold class: archive texts with a label, and the labelled export."""
    archive_texts = posts.resolve_reposts(t.archive).where(F.col("text").isNotNull()).select("text").distinct()
    from_labels = archive_texts.join(t.labels.where(F.col("gold").isin(*CLASSES)), "text").select("text", "gold")
    from_export = t.labelled.where(F.col("tweet_text").isNotNull() & F.col("sentiment").isin(*CLASSES)).select(
        sanitize_text("tweet_text").alias("text"), F.col("sentiment").alias("gold")
    )
    return from_labels.unionByName(from_export).groupBy("text").agg(F.min("gold").alias("gold"))


def fit_lemma_weights(
    texts: DataFrame,
    token_lemmas: DataFrame,
    start: DataFrame,
    iterations: int = 15,
    step: float = 0.8,
    ridge: float = 0.1,
) -> DataFrame:
    """Per-lemma weights fitted so that text scores approach their class targets.

    ``texts`` has ``text`` and ``target``; ``token_lemmas`` maps each
    scorable token to its lemma; ``start`` holds each lemma's current
    ``weight``.  Each round spreads every text's residual (target minus
    score) evenly over its scored tokens, moves each lemma by ``step`` times
    its mean share, and pulls it back towards its current weight by
    ``ridge``.  The (text, lemma) pairs are checkpointed once, partitioned by
    text, so the per-text sums of every round need no shuffle; the weight
    table is checkpointed each round to keep the plan short.
    """
    ensure_checkpoint_dir(texts.sparkSession)
    tid = F.struct(F.xxhash64("text").alias("h1"), F.hash("text").alias("h2"))
    keyed = texts.select(tid.alias("tid"), "target")
    tokens = texts.select(tid.alias("tid"), F.explode(F.array_distinct(text_tokens(F.col("text")))).alias("token"))
    pairs = tokens.join(checked_broadcast(token_lemmas), "token").select("tid", "lemma").repartition("tid").checkpoint()
    counts = pairs.groupBy("tid").agg(F.count(F.lit(1)).alias("k"))
    per_text = keyed.join(counts, "tid").checkpoint()
    support = pairs.groupBy("lemma").agg(F.count_distinct("tid").alias("n_texts"))
    weights = start.join(support, "lemma").select("lemma", F.col("weight").alias("old_weight"), F.col("weight").alias("w"), "n_texts")
    weights = weights.checkpoint()
    for _ in range(iterations):
        scores = pairs.join(checked_broadcast(weights.select("lemma", "w"), bound=start), "lemma").groupBy("tid").agg(F.sum("w").alias("s"))
        share = per_text.join(scores, "tid", "left").select(
            "tid", ((F.col("target") - F.coalesce("s", F.lit(0.0))) / F.col("k")).alias("share")
        )
        moves = pairs.join(share, "tid").groupBy("lemma").agg(F.avg("share").alias("g"))
        weights = (
            weights.join(moves, "lemma", "left")
            .select(
                "lemma",
                "old_weight",
                (F.col("w") + F.lit(step) * F.coalesce("g", F.lit(0.0)) - F.lit(step * ridge) * (F.col("w") - F.col("old_weight"))).alias("w"),
                "n_texts",
            )
            .checkpoint()
        )
    return weights.select("lemma", "old_weight", F.col("w").alias("new_weight"), "n_texts")


def learn_lexicon_weights(spark: SparkSession, tables_dir: str, iterations: int = 15) -> DataFrame:
    """New per-lemma weights fitted on the gold-labelled texts of the archive and the labelled export.

    One row per lemma that occurs in a labelled text: ``lemma``,
    ``old_weight`` (today's), ``new_weight`` and ``n_texts`` (labelled texts
    containing it).
    """
    t = Tables(spark, tables_dir)
    targets = class_targets()
    target = F.when(F.col("gold") == F.lit(NEGATIVE), F.lit(targets[NEGATIVE])).when(
        F.col("gold") == F.lit(POSITIVE), F.lit(targets[POSITIVE])
    ).otherwise(F.lit(targets[NEUTRAL]))
    texts = gold_texts(t).select("text", target.alias("target"))
    stops = t.stop_terms.select(F.col("term").alias("token"))
    token_lemmas = dictionary.token_weights(t.lemmas, t.lexicon).join(F.broadcast(stops), "token", "left_anti").select("token", "lemma")
    return fit_lemma_weights(texts, token_lemmas, lemma_weights(t.lexicon), iterations=iterations)
