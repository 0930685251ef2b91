"""Score texts for toxicity with a classifier taught by many weak voters.

Voters are small lexicons and patterns, each of which sees toxicity in some
texts: public lists of English insults, shouting, insults aimed at "you", and
lexicons of words that labelled toxic texts have far more often than chance
allows.  Human labels are one more voter, since they err too.

A generative label model estimates how often each voter speaks up in toxic and
in other texts, without trusting any of them, and counts voters that agree
beyond that as one.  Its posterior labels train a linear classifier over single
words, which then scores every document.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordgap.llm.words import Words, hash_spans, mix, shingle_hashes, slices, words_of
from wordgap.session import job_dir
from wordgap.sources.tables import read_table

#: Labelled documents that the model is fitted on, at most.
FIT_ROWS = 20_000
#: Words that the classifier weighs, at most.
MAX_WORDS = 5000
#: Beginnings of words that are weighed besides whole words, in bytes.
STEM_BYTES = (5, 7)
LEARNT_LEXICONS = 8
TOXIC_FROM = 0.7

#: Common English insults, by what they attack.
LEXICONS = {
    "mind": "idiot idiots idiotic moron morons moronic stupid dumb dumbass imbecile fool retard "
            "retarded brainless halfwit dimwit nitwit",
    "worth": "worthless useless pathetic loser losers trash garbage scum scumbag vermin lowlife "
             "nobody failure parasite",
    "disgust": "disgusting disgrace revolting vile filthy filth gross repulsive sickening ugly pig "
               "rat creep pervert",
    "ridicule": "clown clowns joke laughable ridiculous crybaby coward cowards snowflake freak "
                "weirdo psycho lunatic",
    "abuse": "bastard bitch crap damn asshole jerk slut whore shit fuck fucking bullshit die kill",
}
_PATTERNS = ("shouting", "aimed_at_you")

_WORDS_SCHEMA = "doc_id long, toxic int, copies long, words array<long>, patterns array<int>"


class ToxicityModel(NamedTuple):
    """Word hashes in order, their weights, and the score of a text without any."""

    words: np.ndarray
    weights: np.ndarray
    bias: float


def is_held_out(doc_id: Column) -> Column:
    """Documents whose labels are never learnt from, a third of all."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def _hash_words(words: str) -> np.ndarray:
    return words_of(pa.array([words]), fold_case=True, plain=True).hashes


#: Tells a beginning that several words share from the beginning itself.
_AGAIN = np.uint64(0xA24BAED4963EE407)
_YOU = _hash_words("you your youre")
_INSULTS = np.concatenate([_hash_words(words) for words in LEXICONS.values()])


def _is_known(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which ``values`` are in the sorted numbers ``known``."""
    at = np.minimum(np.searchsorted(known, values), len(known) - 1)
    return known[at] == values


def text_features(words: Words, known: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct features of each text as row numbers and hashes, in the order of rows.

    They are its words, the beginnings that inflected forms share, and those
    beginnings that two different words of the text have.  ``known``, sorted,
    limits the features that are looked for.
    """
    text_of_word = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    wanted = np.ones(len(words.hashes), bool) if known is None else _is_known(words.hashes, known)
    found = [(text_of_word[wanted], words.hashes[wanted])]
    for length in STEM_BYTES:
        longer = words.ends - words.starts > length
        stems = hash_spans(words.data, words.starts, np.minimum(words.ends, words.starts + length),
                           fold_case=True)
        stems = mix(stems + np.uint64(length))
        once = longer if known is None else longer & _is_known(stems, known)
        found.append((text_of_word[once], stems[once]))
        again = longer if known is None else longer & _is_known(stems, np.sort(known ^ _AGAIN))
        text, stem, word = text_of_word[again], stems[again], words.hashes[again]
        order = np.lexsort((word, stem, text))
        text, stem, word = text[order], stem[order], word[order]
        other = (text[1:] == text[:-1]) & (stem[1:] == stem[:-1]) & (word[1:] != word[:-1])
        found.append((text[1:][other], stem[1:][other] ^ _AGAIN))
    rows, features = (np.concatenate(part) for part in zip(*found))
    order = np.lexsort((features, rows))
    rows, features = rows[order], features[order]
    new = np.append(True, (rows[1:] != rows[:-1]) | (features[1:] != features[:-1]))[:len(rows)]
    return rows[new], features[new]


def _labelled_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        words = words_of(batch.column("text"), fold_case=True, plain=True)
        capitals = np.concatenate([[0], np.cumsum((words.data >= 65) & (words.data <= 90))])
        small = np.concatenate([[0], np.cumsum((words.data >= 97) & (words.data <= 122))])
        shingles = shingle_hashes(words.hashes, 3)
        rows, features = text_features(words)
        distinct = np.split(features.view(np.int64),
                            np.searchsorted(rows, np.arange(1, batch.num_rows)))
        patterns, copies = [], []
        for a, b in zip(words.first[:-1], words.first[1:]):
            own = words.hashes[a:b]
            span = (words.starts[a], words.ends[b - 1]) if b > a else (0, 0)
            upper, lower = (x[span[1]] - x[span[0]] for x in (capitals, small))
            insult = np.isin(own, _INSULTS)
            near = np.isin(own, _YOU)
            aimed = any((near[:len(near) - k] & insult[k:]).any() for k in range(1, 4))
            patterns.append([int(upper > 20 and upper > lower), int(aimed)])
            # Near copies mostly share their least shingle; others almost never do.
            copies.append(int((shingles[a:b - 2] if b - a > 2 else own).min(initial=2**63)
                              >> np.uint64(1)))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("toxic"), pa.array(copies, pa.int64()),
             pa.array(distinct, pa.list_(pa.int64())), pa.array(patterns, pa.list_(pa.int32()))],
            names=["doc_id", "toxic", "copies", "words", "patterns"])


def _labelled_sample(docs: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    """The distinct words of up to ``limit`` labelled documents, one of each group of copies."""
    spark = docs.sparkSession
    chosen = (labels.select(F.col("doc_id").cast("long"), F.col("toxic").cast("int"))
              .where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull()
                     & ~is_held_out(F.col("doc_id")))
              .groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit))
    texts = docs.select(F.col("doc_id").cast("long"), "text").join(F.broadcast(chosen), "doc_id")
    path = f"{job_dir(spark, 'toxicity')}/sample"
    texts.select("doc_id", "toxic", "text").mapInArrow(_labelled_words, _WORDS_SCHEMA).groupBy(
        "copies").agg(F.min_by(F.struct("doc_id", "toxic", "words", "patterns"), "doc_id")
                      .alias("row")).select("row.*").write.parquet(path)
    return spark.read.parquet(path)


def _telling_words(sample: DataFrame) -> dict[int, bool]:
    """Words found mostly in toxic texts, beyond what chance gives any of all words.

    The value says whether the word was learnt rather than listed in a lexicon.
    """
    toxic_docs, n_docs = sample.agg(F.sum("toxic"), F.count("*")).first()
    listed = dict.fromkeys(_INSULTS.view(np.int64).tolist(), False)
    if not toxic_docs or toxic_docs == n_docs:
        return listed
    share = toxic_docs / n_docs
    counts = (sample.select(F.explode("words").alias("word"), "toxic").groupBy("word")
              .agg(F.sum("toxic").alias("hits"), F.count("*").alias("n")))
    others = F.col("n") - F.col("hits")
    surprise = 2 * (F.col("hits") * F.log(F.col("hits") / (F.col("n") * share)) + F.when(
        others > 0, others * F.log(others / (F.col("n") * (1 - share)))).otherwise(0))
    # The surprise of one word in as many as there are stays below this by chance.
    bound = 2 * math.log(1 + counts.count())
    found = (counts.where((F.col("hits") >= 0.5 * F.col("n")) & (surprise > bound))
             .orderBy(surprise.desc(), "word").limit(MAX_WORDS - len(listed)).select("word"))
    return dict.fromkeys((row.word for row in found.collect()), True) | listed


def label_posteriors(votes: np.ndarray, labels: np.ndarray, rounds: int = 30) -> np.ndarray:
    """Probability that each text is toxic, from votes (texts by voters) and human labels.

    Expectation maximisation over how often each voter speaks up in toxic and
    in other texts, started from the labels.  A voter that is silent abstains,
    since a lexicon of one language says nothing about another; a label speaks
    either way.  Votes that go together within a class, beyond their rates, are
    weighted down accordingly.
    """
    votes = np.column_stack([votes, labels, 1 - labels]).astype(float)
    share = np.clip(labels.mean(), 0.001, 0.999)
    toxic = np.clip(labels.astype(float), 0.1, 0.9)
    weights = np.ones(votes.shape[1])
    for turn in range(rounds):
        rates = [(votes.T @ side + 1) / (side.sum() + 2) for side in (toxic, 1 - toxic)]
        if turn % 10 == 9:
            rest = votes - toxic[:, None] * rates[0] - (1 - toxic)[:, None] * rates[1]
            spread = np.sqrt((rest**2).sum(axis=0)) + 1e-9
            together = np.clip((rest.T @ rest) / np.outer(spread, spread), 0, 1)
            np.fill_diagonal(together, 0)
            together[together < 3 / math.sqrt(len(votes))] = 0
            weights[:-2] = 1 / (1 + together.sum(axis=1)[:-2])
        odds = math.log(share / (1 - share)) + votes @ (weights * np.log(rates[0] / rates[1]))
        toxic = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return toxic


def fit_linear(rows: np.ndarray, columns: np.ndarray, shape: tuple[int, int], target: np.ndarray,
               rounds: int = 400, penalty: float = 0.5) -> tuple[np.ndarray, float]:
    """Logistic regression on probabilities; feature ``columns[i]`` is in text ``rows[i]``."""
    share = np.clip(target.mean(), 0.001, 0.999)
    # Step sizes from the curvature's bound: texts per feature, and features per text.
    widest = max(1, np.bincount(rows, minlength=1).max()) + 1
    scale = np.bincount(columns, minlength=shape[1]) * widest / 4 + penalty
    at = last = np.append(np.zeros(shape[1]), math.log(share / (1 - share)))
    scale = np.append(scale, shape[0] * widest / 4)
    for turn in range(rounds):  # accelerated gradient steps
        odds = at[-1] + np.bincount(rows, at[columns], shape[0])
        error = 1 / (1 + np.exp(-np.clip(odds, -30, 30))) - target
        slope = np.append(np.bincount(columns, error[rows], shape[1]) + penalty * at[:-1],
                          error.sum())
        step = at - slope / scale
        at, last = step + turn / (turn + 3) * (step - last), step
    return last[:-1], float(last[-1])


def fit_toxicity(docs: DataFrame, labels: DataFrame, limit: int = FIT_ROWS) -> ToxicityModel:
    """Fit the model on at most ``limit`` documents with a label that isn't held out.

    ``labels`` has ``doc_id`` and ``toxic`` (1 or 0).  Rows with nulls are
    passed over; a document with several labels counts as toxic if one says so.
    Without any labelled document the insult lexicons alone decide.
    """
    sample = _labelled_sample(docs, labels, limit)
    telling = _telling_words(sample)
    words = np.sort(np.array(list(telling), np.int64).view(np.uint64))
    texts = sample.select("doc_id", "toxic", "patterns").toPandas()
    if texts.empty:
        return ToxicityModel(words, np.full(len(words), 4.0), -3.0)
    chosen = docs.sparkSession.createDataFrame([(word,) for word in telling], "word long")
    found = (sample.select("doc_id", F.explode("words").alias("word"))
             .join(F.broadcast(chosen), "word").toPandas())
    row_of = {doc_id: i for i, doc_id in enumerate(texts.doc_id)}
    rows = found.doc_id.map(row_of).to_numpy(np.int64)
    columns = np.searchsorted(words, found.word.to_numpy(np.int64).view(np.uint64))

    lexicons = [_hash_words(listed) for listed in LEXICONS.values()]
    learnt = np.sort(np.array([w for w, new in telling.items() if new], np.int64).view(np.uint64))
    lexicons += [learnt[i::LEARNT_LEXICONS] for i in range(LEARNT_LEXICONS)]
    votes = np.zeros((len(texts), len(lexicons) + len(_PATTERNS)))
    for voter, lexicon in enumerate(lexicons):
        votes[rows[np.isin(words[columns], lexicon)], voter] = 1
    votes[:, len(lexicons):] = np.array(texts.patterns.tolist())
    posterior = label_posteriors(votes, texts.toxic.to_numpy())
    weights, bias = fit_linear(rows, columns, (len(texts), len(words)), posterior)
    return ToxicityModel(words, weights, bias)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with a ``score`` from 0 to 1 from the words of each whole text.

    Null and empty texts get the score of a text without any telling word.  An
    existing ``score`` is replaced; repeated rows are each scored.
    """
    @F.pandas_udf("double")
    def score(texts):
        out = []
        for part in slices([pa.record_batch({"text": pa.array(texts, pa.string())})], "text"):
            words = words_of(part.column("text"), fold_case=True, plain=True)
            rows, features = text_features(words, model.words)
            weights = model.weights[np.searchsorted(model.words, features)]
            odds = np.bincount(rows, weights, part.num_rows)
            out.append(1 / (1 + np.exp(-np.clip(model.bias + odds, -30, 30))))
        return pd.Series(np.concatenate(out) if out else [])

    return docs.withColumn("score", score("text"))


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that score below ``TOXIC_FROM``, with their own columns."""
    kept = docs.select(F.struct("*").alias("doc"), F.col("text").cast("string"))
    scored = score_toxicity(kept, fit_toxicity(docs, labels))
    return scored.where(F.col("score") < TOXIC_FROM).select("doc.*")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity score of every document, and whether its label was held out."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = fit_toxicity(docs, read_table(spark, tables_dir, "labels"))
    return score_toxicity(docs, model).select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))
