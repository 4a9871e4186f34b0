"""Heatmap borders against direct convolution, and exact medians found by narrowing."""

import math
import random
import statistics

import pytest
from affectlake.operators import trials


@pytest.mark.parametrize("n", [1, 2, 501, 1000])
def test_median_is_exact_however_little_is_ranked(spark, n):
    rng = random.Random(n)
    values = [(rng.gauss(0, 1), rng.choice([1.0, 2.0, 2.0, 9.0]), None) for _ in range(n)]
    table = spark.createDataFrame([*values, (None, None, None)], "a double, b double, c double")
    got = trials.medians(table, ["a", "b", "c"], most_rows=20)
    assert got == {"a": statistics.median(v[0] for v in values), "b": statistics.median(v[1] for v in values), "c": None}
