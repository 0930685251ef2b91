"""Streaming jobs: restart from the checkpoint and replayed micro-batches."""

from __future__ import annotations

import datetime as dt

from tests.oracle import normalise
from wordgap.plans import posts
from wordgap.streaming import posts as stream_posts
from wordgap.streaming.sinks import batch_writer, current_values, read_changelog

COUNTS = "word string, n bigint"
LINES = "source_file string, line_no bigint, received_at timestamp, raw string"


def _land(spark, folder, name, raws, hour):
    t = dt.datetime(2016, 5, 1, hour, 30)
    rows = [(f"landing/tweets/2016/05/01/{hour:02d}/feed-000.jsonl", i, t, r) for i, r in enumerate(raws)]
    spark.createDataFrame(rows, LINES).coalesce(1).write.parquet(f"{folder}/{name}")


def test_keyword_stream_survives_restart(spark, tmp_path):
    # Made-up posts, a damaged line and a repost arriving in two files.
    first = ['{"id":1,"text":"han och hon","created_at":"Sun May 01 00:10:00 +0000 2016"}',
             '{"id":2,"text":"cut', '']
    second = ['{"id":3,"text":"Hon HON den","created_at":"Sun May 01 01:10:00 +0000 2016"}',
              '{"id":4,"text":"RT han","retweeted_status":{"id":1}}']
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    _land(spark, landing, "a", first, 0)

    def run():
        lines = spark.readStream.schema(LINES).option("maxFilesPerTrigger", 1).parquet(f"{landing}/*")
        for q in (stream_posts.start_keyword_counts(lines, f"{out}/counts", f"{out}/chk/c"),
                  stream_posts.start_quarantine(lines, f"{out}/bad", f"{out}/chk/q")):
            q.awaitTermination()

    run()
    _land(spark, landing, "b", second, 1)
    run()
    run()
    got = {r.word: r.n for r in stream_posts.keyword_counts_table(spark, f"{out}/counts").collect()}
    assert got == {"TotalCount": 2, "han": 1, "hon": 3, "den": 1}
    bad = spark.read.parquet(f"{out}/bad").collect()
    assert [(r.line_no, r.reason) for r in bad] == [(1, "malformed")]


def test_replayed_batch_counts_once(spark, tmp_path):
    root = str(tmp_path / "log")
    write = batch_writer(root, ["word"])
    batch = spark.createDataFrame([("han", 2)], "word string, n bigint")
    write(batch, 0)
    write(batch, 0)
    write(spark.createDataFrame([("han", 5)], "word string, n bigint"), 1)
    rows = read_changelog(spark, root, "word string, n bigint").collect()
    assert sorted((r.batch_id, r.n) for r in rows) == [(0, 2), (1, 5)]


def test_half_written_attempts_are_not_read(spark, tmp_path):
    root = str(tmp_path / "log")
    counts = spark.createDataFrame([("han", 2), ("hon", 3)], COUNTS)
    batch_writer(root, ["word"])(counts, 0)
    # Made-up leavings of a task that died: some rows of the batch, under the first name.
    counts.limit(1).write.parquet(f"{root}/rows/epoch=0/batch_id=0/attempt=0")
    counts.write.parquet(f"{root}/rows/epoch=0/batch_id=1/attempt=0")
    rows = read_changelog(spark, root, COUNTS).collect()
    assert sorted((r.batch_id, r.word, r.n) for r in rows) == [(0, "han", 2), (0, "hon", 3)]


def test_readers_need_only_the_latest_epoch(spark, tmp_path):
    root = str(tmp_path / "log")
    expected = {}
    for batch_id in range(8):
        changed = {f"w{batch_id % 5}": batch_id, "every": batch_id}
        expected |= changed
        # Each batch starts a writer of its own, as after a restart.
        batch_writer(root, ["word"], batches_per_epoch=3)(
            spark.createDataFrame(list(changed.items()), COUNTS), batch_id)
        values = current_values(spark, root, COUNTS, ["word"]).collect()
        assert {r.word: r.n for r in values} == expected
    assert {r.epoch for r in read_changelog(spark, root, COUNTS).collect()} == {2}


def test_ingest_stream_equals_batch_parse(spark, tmp_path, make_tables):
    # Made-up lines: two posts and a delete notice.
    folder = make_tables(tweet_lines=([
        ("f0", 0, dt.datetime(2016, 5, 1, 1), '{"id":1,"text":"a","user":{"id":9}}'),
        ("f0", 1, dt.datetime(2016, 5, 1, 1), '{"delete":{"status":{"id":1}}}'),
        ("f1", 0, dt.datetime(2016, 5, 1, 2), '{"id":2,"text":"b","retweeted_status":null}'),
    ], LINES))
    landing = str(tmp_path / "landing")
    posts.raw_lines(spark, folder).write.parquet(f"{landing}/all")
    lines = spark.readStream.schema(LINES).parquet(f"{landing}/*")
    out = str(tmp_path / "out")
    for q in stream_posts.start_post_ingest(lines, f"{out}/posts", f"{out}/bad", f"{out}/chk"):
        q.awaitTermination()
    streamed = spark.read.parquet(f"{out}/posts").select(*posts.POST_COLUMNS).collect()
    assert normalise(streamed) == normalise(posts.parse_posts(posts.raw_lines(spark, folder)).collect())


def test_watermark_closes_hours_and_drops_late_lines(spark, tmp_path):
    # Made-up posts: hour 00 and hour 10 first; later a line for hour 00 that
    # lands after that hour has closed, and one for hour 12.
    def post(i, hhmm, word):
        return (f'{{"id":{i},"text":"{word}","created_at":"Sun May 01 {hhmm}:00 +0000 2016"}}')
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")

    def run():
        lines = spark.readStream.schema(LINES).option("maxFilesPerTrigger", 1).parquet(f"{landing}/*")
        stream_posts.start_watermarked_keyword_counts(
            lines, f"{out}/hours", f"{out}/chk", lateness="6 hours").awaitTermination()

    _land(spark, landing, "a", [post(1, "00:10", "han"), post(2, "10:00", "hon")], 10)
    run()
    _land(spark, landing, "b", [post(3, "00:30", "han"), post(4, "12:00", "den")], 12)
    run()
    rows = spark.read.schema(stream_posts.HOURLY_SCHEMA).parquet(f"{out}/hours").collect()
    got = {(r.window_start.hour, r.word): r.n for r in rows}
    assert got == {(0, "TotalCount"): 1, (0, "han"): 1}


def test_changelog_is_empty_before_the_first_batch(spark, tmp_path):
    table = stream_posts.keyword_counts_table(spark, str(tmp_path / "nothing-yet"))
    assert table.columns == ["word", "n"] and table.count() == 0
