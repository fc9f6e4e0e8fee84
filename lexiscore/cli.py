"""Command line for the batch jobs (``python -m lexiscore``, or ``spark-submit lexiscore/cli.py`` with the package on ``--py-files``).

    score    --partitions N --test FLAG --posts PATH [--labels PATH] --lemmas PATH --lexicon PATH
             --stop-words PATH --out DIR [--run-date YYYY-MM-DD]
    evaluate --partitions N COMPARISON
    prepare  INPUT_CSV OUT_DIR NAME
    collect  QUERY [COUNT] --tables DIR --out DIR [--lang LANG] [--run-date YYYY-MM-DD]
    collect  --requests --tables DIR --out DIR

``--posts`` is a plain post file (one post per line) or, for a path ending in
``.parquet``, an archive of post objects.  Dictionaries ending in ``.parquet``
are read as tables; otherwise the lemma table is tab-separated (lemma, form),
the lexicon ';'-separated (kind, polarity, magnitude, lemma) and the stop
words one per line.  Only a case-insensitive ``true`` test flag selects test
mode, which needs ``--labels`` (tab-separated text and label).  ``collect`` adds the
COUNT (10) newest posts that have every word of QUERY to the day's file; with
``--requests`` it serves all searches of the ``search_requests`` table instead.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from pyspark.sql import DataFrame, SparkSession

from lexiscore.operators import evaluation, posts
from lexiscore.plans import labelled, scoring, search, typed_search
from lexiscore.sources import files, sinks
from lexiscore.sources.tables import ARCHIVE_SCHEMA, LEMMA_SCHEMA, LEXICON_SCHEMA, STOP_SCHEMA, Tables


def _table_or(spark: SparkSession, path: str, schema, reader) -> DataFrame:
    return spark.read.schema(schema).parquet(path) if path.endswith(".parquet") else reader(spark, path)


def _post_texts(spark: SparkSession, path: str, partitions: int) -> DataFrame:
    if path.endswith(".parquet"):
        return posts.resolve_reposts(spark.read.schema(ARCHIVE_SCHEMA).parquet(path))
    lines = files.read_lines(spark, path)
    return lines.repartition(partitions) if lines.rdd.getNumPartitions() < partitions else lines


def score(spark: SparkSession, a: argparse.Namespace) -> str:
    spark.conf.set("spark.sql.shuffle.partitions", str(a.partitions))
    lemmas = _table_or(spark, a.lemmas, LEMMA_SCHEMA, files.read_lemmas)
    lexicon = _table_or(spark, a.lexicon, LEXICON_SCHEMA, files.read_lexicon)
    stops = _table_or(spark, a.stop_words, STOP_SCHEMA, files.read_stop_terms)
    print(f"dictionary check: {scoring.dictionary_report(lemmas, lexicon)}")
    scored = scoring.score_post_texts(_post_texts(spark, a.posts, a.partitions), lemmas, lexicon, stops)
    day = dt.date.fromisoformat(a.run_date) if a.run_date else dt.date.today()
    if scoring.is_test_flag(a.test):
        if not a.labels:
            raise SystemExit("test mode needs --labels")
        return sinks.write_comparison(evaluation.attach_gold(scored, files.read_gold(spark, a.labels)), a.out, day)
    return sinks.write_scored(scored, a.out, day)


def evaluate(spark: SparkSession, a: argparse.Namespace) -> None:
    report = scoring.run_evaluation_job(spark, a.comparison, a.partitions).orderBy("label").collect()
    if report:
        print(f"accuracy {report[0]['accuracy_text']}%")
    for r in report:
        print(f"{r['label']:10s} {r['n_predicted']:>12d} {r['n_gold']:>12d}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="lexiscore", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    sub = parser.add_subparsers(dest="job", required=True)
    s = sub.add_parser("score")
    s.add_argument("--partitions", type=int, default=200)
    s.add_argument("--test", default="false")
    s.add_argument("--posts", required=True)
    s.add_argument("--labels")
    s.add_argument("--lemmas", required=True)
    s.add_argument("--lexicon", required=True)
    s.add_argument("--stop-words", required=True)
    s.add_argument("--out", required=True)
    s.add_argument("--run-date")
    e = sub.add_parser("evaluate")
    e.add_argument("--partitions", type=int, default=200)
    e.add_argument("comparison")
    p = sub.add_parser("prepare")
    p.add_argument("input")
    p.add_argument("out_dir")
    p.add_argument("name")
    c = sub.add_parser("collect")
    c.add_argument("query", nargs="?")
    c.add_argument("count", nargs="?", type=int, default=search.DEFAULT_COUNT)
    c.add_argument("--requests", action="store_true")
    c.add_argument("--lang", default=search.DEFAULT_LANG)
    c.add_argument("--run-date", type=dt.date.fromisoformat, default=dt.date.today())
    c.add_argument("--tables", required=True)
    c.add_argument("--out", required=True)
    a = parser.parse_args(argv)
    if a.job == "collect" and not a.requests and not (a.query or "").split():
        parser.error("collect needs a query")
    spark = SparkSession.builder.appName(f"lexiscore {a.job}").getOrCreate()
    if a.job == "score":
        print(score(spark, a))
    elif a.job == "evaluate":
        evaluate(spark, a)
    elif a.job == "prepare":
        raw = files.read_labelled_csv(spark, a.input)
        labelled.run_preparation(raw, a.out_dir, a.name)
    elif a.requests:
        search.run_collection(spark, a.tables, a.out)
    else:
        print(typed_search.collect_query(Tables(spark, a.tables).archive, a.query, a.out, a.run_date, a.count, a.lang))


if __name__ == "__main__":
    main(sys.argv[1:])
