import numpy as np
import pytest
from pyspark.sql import functions as F

from affectlake.operators import augment, trials
from affectlake.plans import trial_jobs
from affectlake.sources.tables import GAZE_FEATURES


def test_nearest_rows_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    points = np.concatenate([rng.normal(size=(150, 6)), rng.normal(size=(3, 6)) * 40])
    points = np.concatenate([points, points[:5], points[:2]])  # copies: some points two or three times
    rows = [("a" if i % 3 else "b", *map(float, p)) for i, p in enumerate(points)] + [("alone", *[0.5] * 6)]
    df = spark.createDataFrame(rows, ["Emotion", *GAZE_FEATURES])
    got = {(r[0], tuple(r[1])): r[2] for r in augment.nearest_rows(df, df, "Emotion", GAZE_FEATURES).collect()}
    assert len(got) == len(set(rows)) - 1  # the row without another of its class has no neighbour
    for i, (label, *p) in enumerate(rows[:-1]):
        others = [q for j, (other, *q) in enumerate(rows) if other == label and j != i]
        want = sorted(np.linalg.norm(np.subtract(p, q)) for q in others)[:2]
        assert np.linalg.norm(np.subtract(got[label, tuple(p)], p), axis=1) == pytest.approx(want)


@pytest.mark.parametrize("which", ["odd", "sf001"])
def test_augmented_classes_are_equal_and_originals_stay(spark, which, request):
    folder = request.getfixturevalue(which)
    out = trial_jobs.gaze_smote_augment(spark, folder).toPandas()
    clean = trial_jobs._trials(spark, folder).dropna(subset=["Emotion", *GAZE_FEATURES]).toPandas()
    kept = out[~out.is_synthetic]
    assert sorted(kept.row_id) == sorted(clean.row_id)
    assert set(out.groupby("Emotion").size()) == {clean.groupby("Emotion").size().max()}
    new = out[out.is_synthetic]
    assert new.row_id.is_unique and not set(new.row_id) & set(clean.row_id)
    if clean.row_id.is_unique:
        moved = kept.set_index("row_id")[GAZE_FEATURES] - clean.set_index("row_id")[GAZE_FEATURES]
        assert (moved / clean[GAZE_FEATURES].std(ddof=0)).to_numpy().std() == pytest.approx(0.02, rel=0.1)


def test_new_rows_lie_between_near_rows(spark):
    rows = [(i, "big", *[float(i)] * 6) for i in range(9)] + [(20, "small", *[0.0] * 6), (21, "small", *[1.0] * 6),
                                                             (22, "small", *[9.0] * 6), (30, "one", *[4.0] * 6)]
    df = spark.createDataFrame(rows, ["row_id", "Emotion", *GAZE_FEATURES])
    ranked = df.withColumn("_rank", F.when(F.col("row_id") >= 20, F.col("row_id") % 10 + 1).otherwise(F.col("row_id") + 1))
    same = {c: (0.0, 1.0) for c in GAZE_FEATURES}
    out = augment.balance_and_jitter(ranked, same, noise=0.0).where("is_synthetic").toPandas()
    assert out.groupby("Emotion").size().to_dict() == {"small": 6, "one": 8}
    assert (out[out.Emotion == "one"][GAZE_FEATURES] == 4.0).all(axis=None)
    small = out[out.Emotion == "small"]
    assert small.avg_x.between(0, 9).all() and np.allclose(small.avg_x, small.saccade_speed)
    assert trials.feature_stats(df)["avg_x"][1] > 0
