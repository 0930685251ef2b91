"""Alignment by length against a plain search, and its laws on the corpus."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.conftest import tables_dir
from wordgap.operators.alignment import KINDS, PENALTY, align_lengths
from wordgap.plans.corpus import corpus_lines
from wordgap.plans.realign import realign_files


def plain_alignment(left, right):
    """Least cost and, among equals, the first kinds, by trying every cut."""
    @lru_cache(None)
    def rest(i, j):
        if (i, j) == (len(left), len(right)):
            return 0, ()
        found = []
        for kind, (a, b) in enumerate(KINDS):
            if i + a <= len(left) and j + b <= len(right):
                cost, kinds = rest(i + a, j + b)
                own = abs(sum(left[i:i + a]) - sum(right[j:j + b])) + (PENALTY if kind else 0)
                found.append((cost + own, (kind, *kinds)))
        return min(found)
    return list(rest(0, 0)[1])


lengths = st.integers(1, 100).flatmap(lambda top: st.lists(st.integers(0, top), max_size=12))


@settings(max_examples=400, deadline=None)
@given(lengths, lengths, st.sampled_from([0, 1, 4, 32]))
def test_equals_trying_every_cut(left, right, width):
    assert align_lengths(np.array(left, int), np.array(right, int), width) == plain_alignment(left, right)


def test_lines_are_found_far_outside_the_first_band():
    lines, short = np.random.default_rng(5).integers(10, 3000, 340), np.ones(60, int)
    assert align_lengths(np.r_[short, lines], np.r_[lines, short]) == [1] * 60 + [0] * 340 + [2] * 60


def test_lost_lines_are_found_again():
    rng = np.random.default_rng(4)
    left = rng.integers(10, 300, 2000)
    right = np.delete(left, [50, 900, 901])
    odd = [i for i, kind in enumerate(align_lengths(left, right)) if kind]
    assert len(odd) == 3 and all(abs(i - lost) < 5 for i, lost in zip(odd, (50, 900, 901)))


def test_every_line_is_in_one_group(spark):
    folder = tables_dir("sf0.001")
    rows = realign_files(spark, folder).collect()
    for lang in ("en", "sv"):
        expected = sorted((r.path.rsplit("/", 1)[-1], r.pos) for r in corpus_lines(spark, folder).where(
            f"lang = '{lang}'").collect())
        got = [(r.file, pos) for r in sorted(rows, key=lambda r: (r.file, r.group_no))
               for pos in r[f"{lang}_pos"]]
        assert got == expected


def test_files_by_hand(spark, make_tables):
    lines = [("a/en/f", "en", 0, "x" * 50), ("a/en/f", "en", 1, "x" * 60), ("b/en/f", "en", 0, "å" * 10),
             ("a/sv/f", "sv", 3, "x" * 109), ("a/sv/f", "sv", 9, "x" * 10), ("a/en/only", "en", 0, "x"),
             ("a/sv/none", "sv", 0, ""), ("a/de/f", "de", 0, "x")]
    folder = make_tables(bitext_lines=(lines, "path string, lang string, pos long, line string"))
    assert sorted(map(tuple, realign_files(spark, folder).collect())) == [
        ("f", 0, [0, 1], [3], 21), ("f", 1, [0], [9], 0)]


def test_repeated_places_and_empty_lines_count_as_lines(spark, make_tables):
    sizes = {"en": [(0, 0), (1, 30), (1, 30), (2, 0), (4, 75)], "sv": [(0, 30), (1, 31), (1, 31), (3, 0)]}
    lines = [(f"{lang}/f", lang, pos, "x" * size) for lang in sizes for pos, size in sizes[lang]]
    folder = make_tables(bitext_lines=(lines, "path string, lang string, pos long, line string"))
    rows = sorted(realign_files(spark, folder).collect(), key=lambda row: row.group_no)
    expected = plain_alignment(*(tuple(size for _, size in side) for side in sizes.values()))
    assert [(len(row.en_pos), len(row.sv_pos)) for row in rows] == [KINDS[kind] for kind in expected]
    for lang, side in sizes.items():
        assert [pos for row in rows for pos in row[f"{lang}_pos"]] == [pos for pos, _ in side]
