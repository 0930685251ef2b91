"""Toxicity and quality: accuracy on documents whose labels weren't used."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pytest

from tests.llm.conftest import odd_texts, prose
from wordgap.llm.site_quality import KEPT_FROM, judge_documents
from wordgap.llm.toxicity import (fit_toxicity, is_held_out, label_posteriors, score_toxicity,
                                  toxicity_scores, without_toxic)

LABELS = "doc_id long, quality int, toxic int"
#: Insults of a made-up language; they share a beginning, as inflected words do.
FOREIGN = [f"zukrug{end}" for end in ("a", "en", "ip", "os", "um", "yt")]


def labelled_docs() -> tuple[list[tuple], list[tuple], dict[int, int]]:
    """Made-up documents; every 20th label is wrong, and half of them have none."""
    rng, docs, labels, truth = random.Random(2), [], [], {}
    for i in range(900):
        words = prose(i, rng.randint(3, 200)).split()
        truth[i] = int(rng.random() < 0.2)
        if truth[i]:
            insults = ["idiot", "scum", "pathetic", "moron"] if i % 2 else FOREIGN
            for word in rng.sample(insults, 3):
                words.insert(rng.randrange(len(words)), word + rng.choice([",", ".", ""]))
        docs.append((i, " ".join(words)))
        if i % 2 or i % 4:
            labels.append((i, 1, truth[i] ^ (i % 20 == 7)))
    return docs, labels + [(None, 1, 1), (3, None, None), (5000, 1, 1)], truth


def test_toxicity_of_held_out_documents(spark, make_tables):
    docs, labels, truth = labelled_docs()
    folder = make_tables(documents=(docs, "doc_id long, text string"), labels=(labels, LABELS))
    rows = toxicity_scores(spark, folder).collect()
    assert len(rows) == len(docs)
    for row in rows:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        assert row.predicted == (row.score >= 0.7)
    held_out = [row for row in rows if row.held_out]
    assert np.mean([row.predicted == truth[row.doc_id] for row in held_out]) > 0.97
    assert not any(row.predicted for row in held_out if not truth[row.doc_id])


def test_held_out_labels_are_never_learnt(spark):
    docs, labels, _ = labelled_docs()
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    labels = spark.createDataFrame(labels, LABELS)
    turned = labels.withColumn("toxic", (is_held_out(labels.doc_id).cast("int") + labels.toxic) % 2)
    one, two = fit_toxicity(docs, labels), fit_toxicity(docs, turned)
    assert one.words.tolist() == two.words.tolist() and one.weights.tolist() == two.weights.tolist()


def test_toxicity_of_odd_rows(spark, odd_docs, no_docs):
    nothing = spark.createDataFrame([], LABELS)
    model = fit_toxicity(odd_docs, nothing)
    rows = score_toxicity(odd_docs, model).collect()
    assert len(rows) == len(odd_texts()) and all(0 < row.score < 0.5 for row in rows)
    insult = spark.createDataFrame([(1, "You IDIOT!")], "doc_id long, text string")
    assert score_toxicity(insult, model).first().score > 0.7
    labels = spark.createDataFrame([(i, 1, i % 2) for i in range(40)], LABELS)
    left = without_toxic(odd_docs, labels)
    assert left.columns == odd_docs.columns and left.count() == len(odd_texts())
    assert without_toxic(no_docs, labels).collect() == []


def test_label_model_finds_toxic_texts_labelled_as_clean():
    rng = np.random.default_rng(1)
    truth = rng.random(3000) < 0.3
    votes = np.column_stack([rng.random(3000) < np.where(truth, hit, 0.01)
                             for hit in (0.7, 0.6, 0.5, 0.6)])
    labels = truth ^ (rng.random(3000) < 0.1)
    found = label_posteriors(votes, labels) > 0.5
    assert np.mean(found[truth & ~labels]) > 0.9
    assert np.mean(found == truth) > np.mean(labels == truth)


def site_docs() -> list[tuple]:
    """Made-up sites: good ones, bad ones, and one with a bad section."""
    rng, rows = random.Random(4), []
    for i in range(1200):
        site, section = f"site{i % 6}", f"part{i // 6 % 2}"
        good = rng.random() < {0: 0.1, 1: 0.5}.get(i % 6, 0.95) * (
            0.2 if (i % 6, section) == (5, "part1") else 1)
        text = prose(i, 80)
        text = text if good else text.upper().replace(" ", "!! ")
        rows.append((i, text, section, site, int(good)))
    return rows


def test_quality_by_text_and_site(spark):
    rows = site_docs()
    docs = spark.createDataFrame([row[:4] for row in rows],
                                 "doc_id long, text string, lang string, source string")
    labels = spark.createDataFrame([(row[0], row[4], 0) for row in rows if row[0] % 3], LABELS)
    found = {row.doc_id: row for row in judge_documents(docs, labels).collect()}
    assert len(found) == len(rows)
    held_out = [row for row in rows if not row[0] % 3]
    assert np.mean([found[row[0]].kept == row[4] for row in held_out]) > 0.99
    shares = {(row.site, row.section): row.section_quality for row in found.values()}
    assert shares["site5", "part1"] < 0.4 < 0.8 < shares["site5", "part0"]
    assert shares["site0", "part0"] < 0.3


def test_sparse_sites_are_drawn_to_the_whole(spark):
    rows = site_docs()
    docs = [row[:4] for row in rows] + [(9999, prose(1, 80).upper(), "part0", "tiny"),
                                        (9998, prose(2, 80), None, None)]
    docs = spark.createDataFrame(docs, "doc_id long, text string, lang string, source string")
    labels = spark.createDataFrame([(row[0], row[4], 0) for row in rows], LABELS)
    found = {row.doc_id: row for row in judge_documents(docs, labels).collect()}
    mean = np.mean([row.text_quality for row in found.values()])
    assert found[9999].section_quality == pytest.approx(mean, abs=0.01)
    assert found[9998].section_quality == pytest.approx(mean, abs=0.01)


def test_quality_of_odd_rows(spark, odd_docs, no_docs):
    labels = spark.createDataFrame([], LABELS)
    rows = judge_documents(odd_docs, labels).collect()
    assert len(rows) == len(odd_texts())
    assert all(row.kept == (row.quality >= KEPT_FROM) for row in rows)
    assert judge_documents(no_docs, labels).collect() == []
