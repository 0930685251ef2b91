"""Bursts against every labelling of the hours, and sessions against a plain walk."""

from __future__ import annotations

import datetime as dt
import math
import random
from itertools import product

import pytest

from wordgap.plans.activity import activity_cells, find_bursts, join_cells

START = dt.datetime(2016, 5, 1)


def cost(r, m, x):
    part = -r * math.log(x) if r else 0.0
    return part - ((m - r) * math.log(1 - x) if m > r else 0.0)


def plain_bursts(held, totals):
    """The cheapest labelling by trying all; of equals, the one with fewest burst hours."""
    hours = len(totals)
    p = sum(held) / sum(totals)
    rates = p, 2 * p / (1 + p)

    def price(labels):
        starts = sum(1 for i, x in enumerate(labels) if x and (i == 0 or not labels[i - 1]))
        return sum(cost(r, m, rates[x]) for r, m, x in zip(held, totals, labels)) + starts * math.log(hours)

    priced = [(price(labels), sum(labels), labels) for labels in product((0, 1), repeat=hours)]
    least = min(priced)[0]
    labels = min(t for t in priced if t[0] < least + 1e-9)[2] if least else (0,) * hours
    labels = min((t[1], t[2]) for t in priced if t[0] < least + 1e-9)[1]
    runs, i = [], 0
    while i < hours:
        j = i
        while j < hours and labels[j]:
            j += 1
        if j > i:
            weight = sum(cost(held[k], totals[k], rates[0]) - cost(held[k], totals[k], rates[1])
                         for k in range(i, j))
            runs.append((i, j - 1, sum(held[i:j]), weight))
        i = j + 1
    return runs


def test_bursts_equal_trying_all_labellings(spark):
    rng = random.Random(12)
    totals = [12, 3, 0, 30, 25, 1, 0, 14, 9, 22]
    words = {f"w{i}": [min(m, rng.choice([0, 0, 1, m // 2, m])) for m in totals] for i in range(25)}
    rows = []
    for hour, m in enumerate(totals):
        for post in range(m):
            tokens = [word for word, held in words.items() if post < held[hour]]
            rows.append((START + dt.timedelta(hours=hour, seconds=post), tokens + tokens[:1]))
    rows.append((None, ["w1"] * 3))
    table = spark.createDataFrame(rows, "created_at timestamp, tokens array<string>").repartition(3)
    found = {}
    for r in sorted(find_bursts(table).collect(), key=lambda r: r.burst_start):
        first, last = ((t - START).total_seconds() / 3600 for t in (r.burst_start, r.burst_end))
        assert r.weight >= math.log(len(totals)) - 1e-9
        found.setdefault(r.word, []).append((first, last, r.n_posts, pytest.approx(r.weight)))
    expected = {word: runs for word, held in words.items() if sum(held) and (runs := plain_bursts(held, totals))}
    assert found == expected and sum(map(len, found.values())) > len(found)
    assert find_bursts(table.where("created_at is null")).collect() == []


def test_sessions_equal_a_plain_walk(spark):
    rng = random.Random(3)
    posts = [(user, START + dt.timedelta(seconds=rng.choice([1, 600, 1800]) * rng.randrange(200)), rng.random() < 0.3)
             for user in (1, 2, 3) for _ in range(80)]
    posts += [(9, START, False), (9, START + dt.timedelta(seconds=1800), True),
              (9, START + dt.timedelta(seconds=3601), True)]
    expected = []
    for user, time, repost in sorted(posts):
        if expected and expected[-1][0] == user and (time - expected[-1][2]).total_seconds() <= 1800:
            expected[-1][2:] = [time, expected[-1][3] + 1, expected[-1][4] + repost]
        else:
            expected.append([user, time, time, 1, int(repost)])
    odd = [(None, START, False), (1, None, True)]
    table = spark.createDataFrame(posts + odd, "user_id long, created_at timestamp, is_repost boolean").repartition(3)
    assert sorted(map(list, join_cells(activity_cells(table)).collect())) == expected
