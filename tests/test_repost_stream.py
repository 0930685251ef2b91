"""Reposts joined to originals as they land, against the rule applied to all lines at once."""

from __future__ import annotations

import datetime as dt
import json
import random

import pytest

from wordgap.streaming.posts import LINE_SCHEMA
from wordgap.streaming.reposts import repost_originals_table, start_repost_originals

START = dt.datetime(2016, 5, 1)


def made_up_lines():
    """Made-up posts and reposts that land over three weeks, some twice, limits included."""
    rng = random.Random(5)
    posts = []
    for i in range(60):
        landed = START + dt.timedelta(hours=rng.randrange(500))
        posts.append((landed, i, rng.choice([None, rng.randrange(60), 999])))
    posts += [(START, 100, None), (START + dt.timedelta(days=7), 101, 100),
              (START + dt.timedelta(days=7, seconds=1), 102, 100), (START + dt.timedelta(days=1), 103, None),
              (START, 104, 103), (START - dt.timedelta(seconds=1), 105, 103), (START, None, 100), (START, None, 100)]
    posts += [(landed + dt.timedelta(hours=30), i, of) for landed, i, of in posts[:20]]
    posts.sort(key=lambda post: post[0])
    lines = []
    for n, (landed, i, of) in enumerate(posts):
        post = {"text": "x", "user": {"id": 1000 + (i or 0)},
                "created_at": (START + dt.timedelta(seconds=i or 0)).strftime("%a %b %d %H:%M:%S +0000 %Y")}
        post |= {} if i is None else {"id": i}
        post |= {} if of is None else {"retweeted_status": {"id": of}}
        lines.append((f"f{n // 7:03}", n % 7, landed, json.dumps(post)))
    return lines, posts


def expected_rows(lines, posts):
    first, rows = {}, set()
    for (file, line, landed, _), (_, i, of) in zip(lines, posts):
        if i is None or i not in first:
            first[i if i is not None else (file, line)] = file, line, landed, i, of
    for file, line, landed, i, of in first.values():
        if of is not None:
            original = first.get(of)
            found = original is not None and dt.timedelta(days=-7) <= original[2] - landed <= dt.timedelta(days=1)
            rows.add((file, line, i, 1000 + (i or 0), of, found, 1000 + of if found else None,
                      (i or 0) - of if found else None))
    return rows


@pytest.mark.parametrize("batches, batches_per_epoch", [(2, 100), (6, 2)])
def test_equals_the_rule_however_lines_are_batched(spark, tmp_path, batches, batches_per_epoch):
    lines, posts = made_up_lines()
    size = -(-len(lines) // batches)
    for number in range(batches):  # a new run for each batch goes on where the last one stopped
        part = spark.createDataFrame(lines[size * number:size * (number + 1)], LINE_SCHEMA)
        part.coalesce(1).write.parquet(str(tmp_path / "landing" / f"chunk={number}"))
        stream = spark.readStream.schema(LINE_SCHEMA).parquet(str(tmp_path / "landing" / "chunk=*"))
        query = start_repost_originals(stream, str(tmp_path / "out"), str(tmp_path / "progress"),
                                       batches_per_epoch=batches_per_epoch)
        query.awaitTermination()
    rows = [tuple(row) for row in repost_originals_table(spark, str(tmp_path / "out")).collect()]
    assert len(rows) == len(set(rows)) and set(rows) == expected_rows(lines, posts)
