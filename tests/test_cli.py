"""The command line end to end on small invented files: score in test mode, then evaluate."""

from __future__ import annotations

import datetime as dt
import glob

import pytest

from lexiscore import cli
from lexiscore.sources.tables import ARCHIVE_SCHEMA


def test_score_then_evaluate(spark, tmp_path, capsys):
    # made-up posts, dictionaries and labels
    (tmp_path / "posts.txt").write_text("Bella bella BELLA!\nbella e belle\n\nnon è bella\nbrutto\n")
    (tmp_path / "lemmas.tsv").write_text("bello\tbella\nbello\tbelle\nbrutto\tbrutta\n")
    (tmp_path / "lexicon.csv").write_text("a;positive;1.0;bello\na;negative;0.75;brutto\n")
    (tmp_path / "stop.txt").write_text("e\nnon\nè\n")
    (tmp_path / "gold.tsv").write_text("bella e belle\tPOSITIVE\nbrutto\tNEGATIVE\n")
    out = tmp_path / "out"
    cli.main(
        [
            "score", "--partitions", "4", "--test", "True",
            "--posts", str(tmp_path / "posts.txt"), "--labels", str(tmp_path / "gold.tsv"),
            "--lemmas", str(tmp_path / "lemmas.tsv"), "--lexicon", str(tmp_path / "lexicon.csv"),
            "--stop-words", str(tmp_path / "stop.txt"), "--out", str(out), "--run-date", "2021-05-28",
        ]
    )
    folder = out / "Comparison_28May2021"
    lines = sorted(line for p in glob.glob(str(folder / "part-*")) for line in open(p).read().splitlines())
    assert lines.count("Tweet\tScore\tSentiment\tSentiment_") >= 1
    body = [line for line in lines if not line.startswith("Tweet\t")]
    assert body == sorted(
        ["Bella bella BELLA!\t1.0\tNEUTRAL\tNone", "non è bella\t1.0\tNEUTRAL\tNone", "bella e belle\t2.0\tPOSITIVE\tPOSITIVE", "brutto\t-0.75\tNEGATIVE\tNEGATIVE"]
    )
    capsys.readouterr()
    cli.main(["evaluate", "--partitions", "4", str(folder)])
    printed = capsys.readouterr().out
    assert "accuracy 50.00%" in printed


def test_collect_for_a_typed_query(spark, tmp_path, capsys):
    at = dt.datetime(2026, 3, 2, 12, tzinfo=dt.timezone.utc)
    texts = {1: "che VERGOGNA, oggi", 2: "vergognarsi", 3: "oggi vergogna\tsempre", 4: "oggi: vergogna!", 5: None, 6: 'vergogna "oggi"'}
    rows = [(i, at, at, "stream", "en" if i == 6 else "it", 1, "made_up", text, None, None) for i, text in texts.items()]
    spark.createDataFrame([*rows, rows[2]], ARCHIVE_SCHEMA).write.parquet(str(tmp_path / "post_archive.parquet"))
    common = ["--tables", str(tmp_path), "--out", str(tmp_path / "out"), "--run-date", "2026-03-04"]
    with pytest.raises(SystemExit):
        cli.main(["collect", " ", *common])
    assert "needs a query" in capsys.readouterr().err
    lines = lambda: sorted(r["value"] for r in spark.read.text(str(tmp_path / "out/Collected_04Mar2026")).collect())
    cli.main(["collect", "Vergogna OGGI", "2", *common])
    assert lines() == ["oggi vergogna sempre", "oggi: vergogna!"]
    cli.main(["collect", "oggi vergogna", *common])
    assert set(lines()) == {"oggi vergogna sempre", "oggi: vergogna!", '"che VERGOGNA, oggi"'} and len(lines()) == 5


def test_prepare_writes_posts_and_labels(spark, tmp_path):
    (tmp_path / "export.csv").write_text('record_id,tweet_text,sentiment\n1,"made up,\nof two lines",POSITIVE\n2,second,\n')
    cli.main(["prepare", str(tmp_path / "export.csv"), str(tmp_path / "out"), "teams"])
    read = lambda name: [r["value"] for r in spark.read.text(str(tmp_path / "out" / name)).collect()]
    assert sorted(read("teams.csv")) == ["made up, of two lines", "second"]
    assert sorted(read("teams_label.csv")) == ["made up, of two lines\tPOSITIVE", "second\tnan"]
