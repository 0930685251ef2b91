"""Corpus statistics on small made-up lines with the awkward cases."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.conftest import tables_dir
from wordgap.functions.text import WIDE_PUNCTUATION, clean_tokens, unicode_tokens
from wordgap.plans import corpus

BITEXT = "path string, lang string, pos bigint, line string"


def _lines(make_tables, lines, lang="en"):
    rows = [(f"plenary/sv-en/{lang}/ep-00-01-01-0000001.txt", lang, i, s) for i, s in enumerate(lines)]
    return make_tables(bitext_lines=(rows, BITEXT))


def test_first_letters_split_only_at_ascii_whitespace(spark, make_tables):
    folder = _lines(make_tables, ["Apple ant\tBee", "", '  "quote 9lives Ärlig', "a b"])
    got = {r.letter: r.n for r in corpus.first_letter_counts(spark, folder).collect()}
    assert got == {"a": 3, "b": 1, '"': 1, "9": 1, "ä": 1}


def test_first_letter_of_emoji_is_one_code_point(spark, make_tables):
    folder = _lines(make_tables, ["\U0001F389party \U0001F389"])
    got = {r.letter: r.n for r in corpus.first_letter_counts(spark, folder).collect()}
    assert got == {"\U0001F389": 2}


def test_letter_counts_sum_to_token_count(spark):
    folder = tables_dir("odd")
    total = sum(r.n for r in corpus.first_letter_counts(spark, folder).collect())
    lines = corpus.corpus_lines(spark, folder)
    tokens = lines.select(F.sum(F.size(F.split("line", "[ \t\n\r\f]+")))).first()[0]
    blanks = lines.where(~F.col("line").rlike("[^ \t\n\r\f]")).count()
    edges = lines.select(F.sum(F.col("line").rlike("^[ \t\n\r\f]").cast("int")
                               + F.col("line").rlike("[ \t\n\r\f]$").cast("int"))).first()[0]
    assert total == tokens - blanks - edges


def test_clean_keeps_rows_and_blanks_markup(spark, make_tables):
    folder = _lines(make_tables, ["Thank you.", "<CHAPTER ID=1>", "The vote (today)", "", "It costs 3.5",
                                  "He said: don't-stop now"])
    rows = {r.pos: r.tokens for r in corpus.clean_corpus(spark, folder).collect()}
    assert rows == {0: ["thank", "you"], 1: [], 2: ["the", "vote", "today"], 3: [],
                    4: ["it", "costs", "3", "5"], 5: ["he", "said:", "don't-stop", "now"]}


def test_narrow_cleaning_keeps_brackets(spark):
    df = spark.createDataFrame([("(Applause) 6,7 #tag",)], "line string")
    assert df.select(clean_tokens("line").alias("t")).first().t == ["(applause)", "6", "7", "tag"]
    wide = df.select(clean_tokens("line", WIDE_PUNCTUATION).alias("t")).first().t
    assert wide == ["applause", "6", "7", "tag"]


def test_unicode_tokens_split_at_every_python_whitespace(spark):
    spaces = [chr(c) for c in range(0x110000) if chr(c).isspace()]
    text = "a" + "".join(c + "b" for c in spaces) + "\u180e\u200bc"
    df = spark.createDataFrame([(text,)], "s string")
    assert df.select(unicode_tokens("s").alias("t")).first().t == text.split()


def test_top_words_ties_by_word(spark, make_tables):
    folder = _lines(make_tables, ["b a c", "c b a", "d"])
    rows = corpus.top_words(spark, folder, k=2).orderBy("rank").collect()
    assert [(r.rank, r.word, r.n) for r in rows] == [(1, "a", 2), (2, "b", 2)]


def test_line_counts_include_every_line(spark, make_tables):
    folder = _lines(make_tables, ["", " ", "<P>", "x", "x"])
    got = {r.lang: r.n_lines for r in corpus.corpus_line_counts(spark, folder).collect()}
    assert got == {"en": 5, "sv": 0}


def test_histogram_sums_to_line_counts(spark):
    folder = tables_dir("odd")
    hist = corpus.sentence_length_histogram(spark, folder).groupBy("lang").sum("n_lines").collect()
    counts = {r.lang: r.n_lines for r in corpus.corpus_line_counts(spark, folder).collect()}
    assert {r.lang: r[1] for r in hist} == counts


def test_approx_top_words_bounds(spark):
    folder = tables_dir("odd")
    exact = {(r.lang, r.word): r.n for r in corpus.word_counts(spark, folder).collect()}
    n = {}
    for (lang, _), c in exact.items():
        n[lang] = n.get(lang, 0) + c
    got = {(r.lang, r.word): r.est_n for r in corpus.approx_top_words(spark, folder).collect()}
    for key, f in exact.items():
        if f >= 0.001 * n[key[0]]:
            assert key in got
        if f < 0.0009 * n[key[0]]:
            assert key not in got
    for key, est in got.items():
        assert exact[key] - 0.0001 * n[key[0]] <= est <= exact[key]


def test_frequent_items_bound_holds_with_tiny_capacity(spark):
    from wordgap.operators.sketches import frequent_items
    words = ["a"] * 50 + ["b"] * 30 + [f"w{i}" for i in range(200)]
    df = spark.createDataFrame([("en", w) for w in words], "lang string, word string").repartition(4)
    est = {r.word: r.est for r in frequent_items(df, "lang", "word", 0.05).collect()}
    n = len(words)
    assert n * 0 <= 50 - est["a"] <= 0.05 * n
    assert 30 - est["b"] <= 0.05 * n
    assert all(v <= 1 for k, v in est.items() if k.startswith("w"))


def test_approx_distinct_within_five_percent(spark):
    from tests.oracle import duck_rows
    from wordgap.plans.corpus_sql import APPROX_DISTINCT_WORDS_EXACT_SQL
    for dataset in ("odd", "sf0.01"):
        folder = tables_dir(dataset)
        _, exact = duck_rows(folder, APPROX_DISTINCT_WORDS_EXACT_SQL)
        got = {r.lang: r.approx_words for r in corpus.approx_distinct_words(spark, folder).collect()}
        assert set(got) == {lang for lang, _ in exact}
        for lang, n in exact:
            assert abs(got[lang] - n) <= 0.05 * n


def test_frequent_items_keep_a_null_group(spark):
    from wordgap.operators.sketches import frequent_items
    df = spark.createDataFrame([(None, "a")] * 5 + [("en", "a")] * 3 + [("en", None)],
                               "lang string, word string")
    got = {(r.lang, r.word): r.est for r in frequent_items(df, "lang", "word", 0.1, True).collect()}
    assert got == {(None, "a"): 5, (None, None): 5, ("en", "a"): 3, ("en", None): 3}
