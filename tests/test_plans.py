"""Physical-plan properties that keep the jobs efficient on large inputs."""

from __future__ import annotations

import re

import pytest

from tests.conftest import tables_dir
from wordgap.plans import corpus, paygap, posts


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder():
    return tables_dir("sf0.001")


def test_post_line_is_parsed_once(spark, folder):
    plan = _plan(posts.count_keywords(posts.original_posts(posts.raw_lines(spark, folder))))
    operators = re.split(r"\n\s*[:+]- ", plan)
    assert len([op for op in operators if "from_json" in op]) == 1


def test_top_k_per_group_limits_before_the_shuffle(spark, folder):
    plan = _plan(corpus.top_words(spark, folder))
    assert "WindowGroupLimit" in plan and "Partial" in plan
    dedupe = _plan(posts.earliest_copy(posts.parse_posts(posts.raw_lines(spark, folder)), "post_id"))
    assert "Partial" in dedupe


def test_section_range_join_is_a_broadcast_hash_join(spark, folder):
    plan = _plan(paygap.assign_sector(spark, folder))
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan


def test_counting_aggregates_partially_before_the_shuffle(spark, folder):
    for df in (corpus.word_counts(spark, folder), posts.keyword_users(spark, folder)):
        plan = _plan(df)
        assert re.search(r"partial_(count|sum)", plan)
