"""Files the jobs write besides their result: part files, report text, CSV."""

from __future__ import annotations

import glob
import os

from tests.conftest import tables_dir
from wordgap.plans import corpus, paygap, posts
from wordgap.session import shared_root


def _latest_run(spark, job: str) -> str:
    root = shared_root(spark).removeprefix("file:")
    runs = glob.glob(os.path.join(root, "wordgap", job, "*"))
    return max(runs, key=os.path.getmtime)


def _lines(folder: str, pattern: str = "part-*") -> list[str]:
    out = []
    for path in sorted(glob.glob(os.path.join(folder, pattern))):
        with open(path, encoding="utf-8") as f:
            out += f.read().splitlines()
    return out


def test_first_letter_part_files_are_tab_separated(spark):
    counts = {r.letter: r.n for r in corpus.first_letter_counts(spark, tables_dir("sf0.001")).collect()}
    lines = _lines(os.path.join(_latest_run(spark, "first_letter_counts"), "text"))
    assert {line.split("\t")[0]: int(line.split("\t")[1]) for line in lines} == counts


def test_lenient_counts_and_quarantine_are_written(spark):
    counts = {r.word: r.n for r in posts.tweet_keyword_counts_lenient(spark, tables_dir("odd")).collect()}
    run = _latest_run(spark, "tweet_keyword_counts_lenient")
    assert sorted(_lines(os.path.join(run, "text"))) == sorted(f"{w},{n}" for w, n in counts.items())
    quarantine = spark.table("skipped_post_lines").collect()
    assert quarantine and {r.reason for r in quarantine} <= {"malformed", "notice", "no_text"}


def test_overall_mean_gap_csv_has_header(spark):
    value = paygap.overall_mean_gap(spark, tables_dir("odd")).first()[0]
    lines = _lines(os.path.join(_latest_run(spark, "overall_mean_gap"), "csv"), "part-*.csv")
    assert lines[0] == "overall_average" and abs(float(lines[1]) - value) < 1e-9


def test_clean_corpus_reports_its_line_counts(spark):
    cleaned = corpus.clean_corpus(spark, tables_dir("sf0.001"))
    lines = _lines(os.path.join(_latest_run(spark, "clean_corpus"), "report"), "part-*.csv")
    n = cleaned.count()
    assert lines == ["lines_read,lines_cleaned", f"{n},{n}"]
