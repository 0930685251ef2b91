"""Post parsing and keyword counts on small made-up post lines."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException

from tests.conftest import tables_dir
from wordgap.plans import posts

LINES = "source_file string, line_no bigint, received_at timestamp, raw string"
# Made-up posts: pronouns in several cases, a repost, a null repost key, a
# post without id, an empty text and a repeated id.
POSTS = [
    '{"id":1,"text":"Han och han såg HON"}',
    "",
    '{"id":2,"text":"RT han","retweeted_status":{"id":1}}',
    '{"id":3,"text":"hen, det\\nden"}',
    '{"id":4,"text":"denna","retweeted_status":null}',
    '{"text":"denne"}',
    '{"id":5,"text":""}',
    '{"id":1,"text":"hon"}',
]


def _tables(make_tables, lines):
    import datetime as dt
    t0 = dt.datetime(2016, 5, 1, 1, 0, 0)
    rows = [("landing/tweets/2016/05/01/00/feed-000.jsonl", i, t0 + dt.timedelta(seconds=i), raw)
            for i, raw in enumerate(lines)]
    lookup = [(w,) for w in ("den", "denna", "denne", "det", "han", "hen", "hon", "det")]
    archive = [(source, i, raw) for source, i, _, raw in rows]
    return make_tables(tweet_lines=(rows, LINES), pronoun_list=(lookup, "word string"),
                       tweet_archive=(archive, "source_file string, line_no bigint, raw string"))


def _counts(df, col="n"):
    return {r.word: r[col] for r in df.collect()}


def test_strict_and_lenient_counts_agree_on_clean_posts(spark, make_tables):
    folder = _tables(make_tables, POSTS)
    expected = {"TotalCount": 5, "han": 2, "hon": 2, "den": 1, "denne": 1, "det": 1}
    assert _counts(posts.tweet_keyword_counts(spark, folder)) == expected
    assert _counts(posts.tweet_keyword_counts_lenient(spark, folder)) == expected


def test_sql_form_counts_differently(spark, make_tables):
    folder = _tables(make_tables, POSTS)
    assert _counts(posts.tweet_keyword_counts_sql(spark, folder), "count") == \
        {"han": 2, "hon": 2, "denna": 1}


# Made-up unreadable lines: broken JSON, an original without text, a delete notice.
@pytest.mark.parametrize("bad", ["{oops", '{"id":9}', '{"delete":{"status":{"id":1}}}'])
def test_strict_count_fails_on_unreadable_line(spark, make_tables, bad):
    folder = _tables(make_tables, POSTS + [bad])
    with pytest.raises(PySparkException):
        posts.tweet_keyword_counts(spark, folder)
    lenient = _counts(posts.tweet_keyword_counts_lenient(spark, folder))
    assert lenient["TotalCount"] == 5
    assert _counts(posts.tweet_keyword_counts_sql(spark, folder), "count") == \
        {"han": 2, "hon": 2, "denna": 1}


def test_unique_counts_keep_earliest_copy(spark, make_tables):
    folder = _tables(make_tables, POSTS)
    got = _counts(posts.unique_tweet_keyword_counts(spark, folder))
    assert got == {"TotalCount": 4, "han": 2, "hon": 1, "den": 1, "denne": 1, "det": 1}


def test_parse_and_quarantine_split_every_line(spark, make_tables):
    # Made-up damaged lines: cut off, a JSON array, single quotes, trailing text.
    bad = ['{"id":7,"text":"cut', "[1,2]", "{'id':1}", '{"id":8} trailing', "   ",
           '{"delete":{"status":{"id":3}}}']
    folder = _tables(make_tables, POSTS + bad)
    parsed = posts.parse_tweets(spark, folder).collect()
    quarantine = posts.bad_tweet_lines(spark, folder).collect()
    assert len(parsed) + len(quarantine) == len(POSTS) + len(bad)
    reasons = sorted(r.reason for r in quarantine)
    assert reasons == ["blank", "blank", "malformed", "malformed", "malformed", "malformed", "notice"]
    by_line = {r.line_no: r for r in parsed}
    assert by_line[2].is_repost and by_line[2].repost_of == 1
    assert by_line[4].is_repost and by_line[4].repost_of is None
    assert by_line[5].post_id is None and by_line[5].text == "denne"


# Made-up lines at the edge of being posts, with what they are and the words they count for:
# strictly, leniently (as originals), and by id and text.
EDGE_LINES = [
    ('{"id":1,"text":"han"}{"id":2}', "malformed", None),
    ('{"id":1,"text":"han"},{"id":2}', "malformed", None),
    ('{"id":1,"text":"han"}]', "malformed", None),
    ('{"id":1,"text":"han"}],[{"id":2}', "malformed", None),
    ('{"id":1,"text":"han"} and more', "malformed", None),
    ("{'id':1,'text':'han'}", "malformed", None),
    ('{"id":1,"text":"a\than"}', "malformed", None),
    ("null", "malformed", None),
    ('{"id":1,"text":"hen","user":{"id":5,"id":6}}', "post", "hen"),
    ('{"id":1,"text":"hon","delete":{"status":{"id":1}}}', "notice", "hon"),
    (' {"id":1,"text":"det"}\r', "post", "det"),
    ('{"id":1,"text":"han"},{}]', "malformed", None),
    ('{"id":1,"text":"han"},{}] and more', "malformed", None),
    ('{"id":1,"text":"han"},{"hash of the line":1}]', "malformed", None),
]


def test_every_job_has_the_same_idea_of_a_post(spark, make_tables):
    folder = _tables(make_tables, [raw for raw, _, _ in EDGE_LINES])
    parsed = {r.line_no for r in posts.parse_tweets(spark, folder).collect()}
    bad = {r.line_no: r.reason for r in posts.bad_tweet_lines(spark, folder).collect()}
    assert parsed == {i for i, (_, kind, _) in enumerate(EDGE_LINES) if kind == "post"}
    assert bad == {i: kind for i, (_, kind, _) in enumerate(EDGE_LINES) if kind != "post"}
    expected = {word: 1 for _, _, word in EDGE_LINES if word}
    assert _counts(posts.tweet_keyword_counts_sql(spark, folder), "count") == expected
    assert _counts(posts.tweet_keyword_counts_lenient(spark, folder)) == expected | {"TotalCount": 3}
    skipped = spark.table("skipped_post_lines").collect()
    assert {r.line_no for r in skipped} == set(bad) - {9}


@pytest.mark.parametrize("line", range(8))
def test_strict_count_fails_on_edge_lines(spark, make_tables, line):
    folder = _tables(make_tables, [EDGE_LINES[line][0]])
    with pytest.raises(PySparkException):
        posts.tweet_keyword_counts(spark, folder)


def test_strict_count_reads_other_edge_lines(spark, make_tables):
    folder = _tables(make_tables, [raw for raw, _, word in EDGE_LINES if word])
    assert _counts(posts.tweet_keyword_counts(spark, folder)) == {
        "hen": 1, "hon": 1, "det": 1, "TotalCount": 3}


def test_tables_without_posts(spark, make_tables):
    folder = _tables(make_tables, ["", "{oops"])
    parsed = posts.parse_tweets(spark, folder, "no_posts", "no_posts_bad")
    assert parsed.collect() == [] and parsed.columns == posts.POST_COLUMNS
    assert spark.table("no_posts_bad").count() == 2
    assert posts.tweet_keyword_counts_lenient(spark, folder).collect() == []


def test_wrong_json_types_give_nulls_not_malformed(spark, make_tables):
    # Made-up line whose id is text and whose text is a number.
    folder = _tables(make_tables, ['{"id":"12","text":5,"user":{"id":1.5},"created_at":"Sun May 01 '
                                   '00:23:43 +0000 2016"}'])
    row = posts.parse_tweets(spark, folder).first()
    assert row.post_id is None and row.text is None and row.user_id is None
    assert str(row.created_at) == "2016-05-01 00:23:43"


def test_user_counts_stay_within_total(spark):
    folder = tables_dir("odd")
    users = posts.keyword_users(spark, folder).collect()
    total = _counts(posts.tweet_keyword_counts_lenient(spark, folder))["TotalCount"]
    assert sum(r.n_posts for r in users) <= total


def test_load_raw_tweets_replaces_contents(spark):
    folder = tables_dir("sf0.001")
    n = posts.raw_lines(spark, folder).count()
    posts.load_raw_tweets(spark, folder, table="raw_lines_test")
    again = posts.load_raw_tweets(spark, folder, table="raw_lines_test")
    assert again.count() == n and again.columns == ["json"]


def test_lenient_quarantine_reasons(spark, make_tables):
    # Made-up unreadable lines: cut off, a delete notice, an original without text.
    bad = ['{"id":7,"text":"cut', '{"delete":{"status":{"id":3}}}', '{"id":8}', "  "]
    folder = _tables(make_tables, POSTS + bad)
    got = sorted((r.line_no, r.reason) for r in posts.skipped_lines(posts.raw_lines(spark, folder)).collect())
    n = len(POSTS)
    assert got == [(n, "malformed"), (n + 1, "notice"), (n + 2, "no_text")]


def test_parse_tweets_writes_posts_and_quarantine_tables(spark):
    folder = tables_dir("odd")
    parsed = posts.parse_tweets(spark, folder, "posts_t", "quarantine_t")
    assert spark.table("posts_t").count() == parsed.count()
    quarantine = spark.table("quarantine_t")
    assert quarantine.columns == ["source_file", "line_no", "reason", "raw"]
    total = posts.raw_lines(spark, folder).count()
    assert parsed.count() + quarantine.count() == total


def test_read_post_files_fails_or_skips(spark, tmp_path):
    # Made-up landing file with a cut-off line and a delete notice.
    (tmp_path / "feed.jsonl").write_text(
        '{"id":1,"text":"han"}\n\n{"id":2,"text":"cut\n{"delete":{"status":{"id":1}}}\n{"text":"hon"}\n')
    skipped = posts.read_post_files(spark, str(tmp_path), on_error="skip").collect()
    assert sorted((r.id, r.text) for r in skipped if r.id) == [(1, "han")]
    assert len(skipped) == 2
    with pytest.raises(PySparkException):
        posts.read_post_files(spark, str(tmp_path), on_error="fail").collect()


def test_a_managed_table_of_the_same_name_is_not_dropped(spark):
    spark.sql("DROP TABLE IF EXISTS managed_raw")
    spark.createDataFrame([("x",)], "json string").write.saveAsTable("managed_raw")
    with pytest.raises(ValueError):
        posts.load_raw_tweets(spark, tables_dir("sf0.001"), table="managed_raw")
    assert spark.table("managed_raw").count() == 1


def test_loaded_raw_table_holds_every_line_unchanged(spark):
    folder = tables_dir("odd")
    table = posts.load_raw_tweets(spark, folder, table="raw_copy_test")
    source = posts.raw_lines(spark, folder).select("raw")
    assert table.exceptAll(source).count() == 0 and source.exceptAll(table).count() == 0
