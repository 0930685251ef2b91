"""Cores of a network against peeling it account by account."""

from __future__ import annotations

import random
from collections import defaultdict

from wordgap.plans.reposts import core_numbers


def plain_cores(links):
    neighbours = defaultdict(set)
    for a, b in links:
        if a != b:
            neighbours[a].add(b)
            neighbours[b].add(a)
    degrees = {a: len(others) for a, others in neighbours.items()}
    cores, k = {}, 0
    left = {a: set(others) for a, others in neighbours.items()}
    while left:
        a = min(left, key=lambda x: len(left[x]))
        k = max(k, len(left[a]))
        cores[a] = k
        for b in left.pop(a):
            left[b].discard(a)
    return {a: (degrees[a], cores[a]) for a in cores}


def test_cores_equal_peeling(spark):
    rng = random.Random(9)
    links = [(rng.randrange(40), rng.randrange(40)) for _ in range(160)]
    links += [(100, i) for i in range(200, 260)] + [(i, i + 1) for i in range(300, 310)] + [(5, 5)]
    table = spark.createDataFrame(links, "a long, b long")
    assert {r.user_id: (r.n_neighbours, r.core) for r in core_numbers(table).collect()} == plain_cores(links)
    assert core_numbers(table.where("a = b")).collect() == []
