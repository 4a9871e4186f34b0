import random

import pytest
from pyspark.sql import functions as F

from affectlake.operators.asof import latest_at
from affectlake.plans import fusion_jobs, fusion_sql
from tests.compare import assert_same, duck

LEFT = "id long, k string, at long, _extra int"


def _brute_force(left, right, by_key):
    """Scan all right rows for each left row."""
    out = {}
    for i, k, at, _ in left:
        before = [(t, r) for r, key, t in right if t is not None and at is not None and t <= at
                  and (not by_key or (k is not None and key == k))]
        out[i] = max(before)[1] if before else None
    return out


@pytest.mark.parametrize("by", [(), ("k",)])
@pytest.mark.parametrize("period", [7, 10_000])
def test_latest_row_equals_a_full_scan(spark, by, period):
    rng = random.Random(3)
    # Half of the left rows share one moment; some times and keys are null, some times repeat or are negative.
    left = [(i, rng.choice(["a", "b", None]), 50 if i % 2 else rng.choice([None, *range(-90, 200)]), 0) for i in range(300)]
    right = [(i, rng.choice(["a", "b", None]), rng.choice([None, *range(-60, 150, 9)])) for i in range(40)]
    got = latest_at(spark.createDataFrame(left, LEFT), spark.createDataFrame(right, "r long, k string, at long"),
                    "at", F.struct("r"), by=by, period=period)
    assert got.columns == ["id", "k", "at", "_extra", "latest"]
    assert {x.id: x.latest and x.latest.r for x in got.collect()} == _brute_force(left, right, bool(by))


def test_nothing_to_look_up_gives_nulls(spark):
    left = spark.createDataFrame([(1, "a", 5, 0)], LEFT)
    none = spark.createDataFrame([], "r long, at long")
    assert [x.latest for x in latest_at(left, none, "at", F.struct("r")).collect()] == [None]
    assert latest_at(left.limit(0), none, "at", F.struct("r")).count() == 0


@pytest.mark.parametrize("which", ["odd", "sf001"])
def test_fused_sessions_match_reference_sql(spark, which, request):
    folder = request.getfixturevalue(which)
    got = fusion_jobs.fuse_live_sessions(spark, folder)
    assert got.filter("reading_id is not null").count() > 0
    assert_same(got, duck(folder, fusion_sql.FUSE_LIVE_SESSIONS_SQL))
