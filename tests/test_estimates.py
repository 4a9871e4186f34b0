"""Jobs whose result is an estimate or a fitted model, held against exact values or held-out rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from affectlake.plans import eeg_jobs, fusion_jobs, trial_jobs
from affectlake.sources import read_table


def _assert_quantiles(values, found):
    """Each value must lie at its rank: as many rows below and above as its share says."""
    values = np.sort(np.array(values))
    for share, v in found.items():
        slack = 1 + len(values) / 1000
        assert np.searchsorted(values, v, "left") - slack <= share * len(values) <= np.searchsorted(values, v, "right") + slack


def test_fused_confidence_quantiles(spark, sf001):
    exact = {r[0]: r[1] for r in fusion_jobs.fused_table(spark, sf001).groupBy("fused_emotion").agg(F.collect_list("confidence")).collect()}
    got = fusion_jobs.fusion_confidence_quantiles_approx(spark, sf001).collect()
    assert {r.fused_emotion: r.n for r in got} == {k: len(v) for k, v in exact.items()}
    for r in got:
        _assert_quantiles(exact[r.fused_emotion], {0.25: r.q25, 0.5: r.q50, 0.75: r.q75, 0.9: r.q90})


def test_feature_quantiles(spark, sf001):
    trials = read_table(spark, sf001, "gaze_trials").toPandas()
    got = trial_jobs.gaze_feature_quantiles_approx(spark, sf001).collect()
    assert len(got) == 6 * trials.Emotion.nunique()
    for r in got:
        values = trials.loc[trials.Emotion == r.Emotion, r.feature].dropna()
        assert r.n == len(values)
        _assert_quantiles(values, {0.25: r.q25, 0.5: r.q50, 0.75: r.q75})


def test_projection_equals_singular_vectors(spark, sf001):
    rows = eeg_jobs.eeg_labelled_epochs(spark, sf001).toPandas().drop_duplicates("row_id").set_index("row_id").sort_index()
    x = rows.drop(columns="Emotion")
    got = eeg_jobs.eeg_projection_2d(spark, sf001).toPandas().drop_duplicates("row_id").set_index("row_id").sort_index()
    assert list(got.index) == list(rows.index)
    full = eeg_jobs.eeg_labelled_epochs(spark, sf001).toPandas().drop(columns=["row_id", "Emotion"])
    sd = full.std(ddof=0).replace(0, 1)
    _, _, axes = np.linalg.svd(((full - full.mean()) / sd).to_numpy(), full_matrices=False)
    for k in range(2):
        axis = axes[k] * np.sign(axes[k][np.abs(axes[k]).argmax()])
        assert np.allclose(((x - full.mean()) / sd).to_numpy() @ axis, got[f"pc{k + 1}"], atol=1e-6)
