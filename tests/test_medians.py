"""Exact medians of times in groups of any size."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from statistics import median

from sylvan.operators.aggregates import median_times


def test_medians_equal_a_plain_median(spark):
    rng, start = random.Random(3), datetime(2019, 7, 1)
    groups = {k: [start + timedelta(days=rng.randint(0, 4), hours=rng.choice([0, 3, 3, 9]), microseconds=rng.randint(0, 2)) for _ in range(n)]
              for k, n in enumerate([1, 2, 3, 4, 50, 51, 200])} | {None: [start, start + timedelta(days=9)]}
    rows = [(k, t) for k, times in groups.items() for t in times] + [(1, None), (99, None)]
    found = median_times(spark.createDataFrame(rows, "k int, t timestamp_ntz"), ["k"], "t", "m").collect()
    # a midpoint between two microseconds is cut to the earlier one
    expected = {k: start + timedelta(microseconds=median((t - start) // timedelta(microseconds=1) for t in times) // 1) for k, times in groups.items()}
    assert {r.k: r.m for r in found} == expected
