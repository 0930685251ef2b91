"""Readers and writers: CSV round trips and key/count text files."""

from __future__ import annotations

import datetime as dt

from wordgap.plans.corpus import import_corpus
from wordgap.plans.posts import import_posts

SCHEMA = "id bigint, name string, codes string, gap double, late boolean, sent timestamp"
# Made-up rows with every awkward case: line breaks, doubled quotes, commas,
# outer spaces, empty versus null, leading zeros, microseconds.
ROWS = [
    (1, 'Alder "and" Sons, Ltd', "01110,\n70100", -12.5, True, dt.datetime(2018, 3, 1, 9, 30, 0, 123456)),
    (2, "  spaced  ", "", 0.0, False, dt.datetime(2019, 4, 4)),
    (3, None, None, None, None, None),
    (4, "", " 7010O ", 1e-300, True, dt.datetime(2020, 12, 31, 23, 59, 59, 999999)),
]


def test_file_names_like_numbers_stay_text(spark, tmp_path):
    for name, text in (("01", "a\nb\n"), ("002", "c\n"), ("10", "d\n"), ("2016-05-01", "e\n")):
        folder = tmp_path / "corpus" / "lang=en" / f"path={name}"
        folder.mkdir(parents=True)
        (folder / "part-0.txt").write_text(text)
        folder = tmp_path / "posts" / f"source_file={name}"
        folder.mkdir(parents=True)
        (folder / "part-0.txt").write_text('{"id":1,"text":"han"}\n')
    rows = import_corpus(spark, str(tmp_path / "corpus")).orderBy("line_no").collect()
    assert [(r.path, r.pos, r.line) for r in rows] == [
        ("002", 0, "c"), ("01", 0, "a"), ("01", 1, "b"), ("10", 0, "d"), ("2016-05-01", 0, "e")]
    posts = import_posts(spark, str(tmp_path / "posts"))
    assert sorted(r.source_file for r in posts.collect()) == ["002", "01", "10", "2016-05-01"]
