import math

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from affectlake.operators import eeg, sampling
from affectlake.plans import eeg_jobs, eeg_sql, trial_jobs, trial_sql
from tests.compare import assert_same, duck

TRIAL_CASES = [
    ("gaze_class_distribution", trial_sql.GAZE_CLASS_DISTRIBUTION_SQL),
    ("gaze_class_weights", trial_sql.GAZE_CLASS_WEIGHTS_SQL),
    ("gaze_label_vocabulary", trial_sql.GAZE_LABEL_VOCABULARY_SQL),
    ("gaze_trials_validate", trial_sql.GAZE_TRIALS_VALIDATE_SQL),
    ("gaze_trial_standardize", trial_sql.GAZE_TRIAL_STANDARDIZE_SQL),
    ("gaze_trial_impute_median", trial_sql.GAZE_TRIAL_IMPUTE_MEDIAN_SQL),
]


@pytest.mark.parametrize("name,sql", TRIAL_CASES, ids=[c[0] for c in TRIAL_CASES])
@pytest.mark.parametrize("which", ["odd", "sf001"])
def test_trials_match_reference_sql(spark, name, sql, which, request):
    folder = request.getfixturevalue(which)
    assert_same(getattr(trial_jobs, name)(spark, folder), duck(folder, sql))


def _feature_sql(folder):
    schema = pq.read_schema(f"{folder}/eeg_epochs.parquet")
    skip = set(eeg.METADATA)
    return eeg_sql.feature_sql([(f.name, str(f.type) == "string") for f in schema if f.name not in skip])


EEG_CASES = ["eeg_class_distribution", "eeg_stage_counts", "eeg_quarantine", "eeg_labelled_epochs",
             "eeg_label_indicators"]


@pytest.mark.parametrize("name", EEG_CASES)
@pytest.mark.parametrize("which", ["odd", "sf001"])
def test_eeg_match_reference_sql(spark, name, which, request):
    folder = request.getfixturevalue(which)
    assert_same(getattr(eeg_jobs, name)(spark, folder), duck(folder, _feature_sql(folder)[name]))


@pytest.mark.parametrize("which", ["odd", "sf001"])
def test_eeg_keys_and_labels(spark, which, request):
    folder = request.getfixturevalue(which)
    assert_same(eeg_jobs.eeg_subject_dream_keys(spark, folder), duck(folder, eeg_sql.EEG_SUBJECT_DREAM_KEYS_SQL))
    assert_same(eeg_jobs.eeg_label_table(spark, folder), duck(folder, eeg_sql.EEG_LABEL_TABLE_SQL))


def test_subject_code_rules(spark):
    df = spark.createDataFrame([("ABCD12_D3",), ("abcd_D5",), ("unknown",), ("WXYZ_D07",), ("QRST",)], "SubjID string")
    got = {r.SubjID: (r.Subj, r.DreamID) for r in eeg.with_keys(df).collect()}
    assert got == {"ABCD12_D3": ("ABCD", 12), "abcd_D5": (None, 5), "unknown": (None, None),
                   "WXYZ_D07": ("WXYZ", 7), "QRST": ("QRST", None)}


def test_split_quotas_exact_and_stable(spark, sf001):
    s = eeg_jobs.eeg_stratified_split(spark, sf001)
    rows = s.collect()
    n = len(rows)
    test = [r for r in rows if r.split == "test"]
    assert len(test) == math.ceil(0.2 * n)
    again = s.repartition(7).collect()
    assert sorted(map(tuple, rows)) == sorted(map(tuple, again))


def test_holdout_quotas_largest_remainder():
    q = sampling.holdout_quotas({0: 7, 1: 7, 2: 6}, 0.2)
    assert sum(q.values()) == 4 and q == {0: 2, 1: 1, 2: 1}


def test_folds_balanced_per_class(spark, sf001):
    f = eeg_jobs.eeg_stratified_folds(spark, sf001)
    counts = f.groupBy("Emotion", "fold").count().groupBy("Emotion").agg(
        (F.max("count") - F.min("count")).alias("spread"), F.count("*").alias("k")).collect()
    assert all(r.spread <= 1 and r.k == 5 for r in counts)


def test_group_folds_never_split_subject(spark):
    rows = [(i, f"S{i % 7}", "x") for i in range(60)]
    g = sampling.group_folds(spark.createDataFrame(rows, "row_id long, Subject string, Emotion string"), "Subject", 5)
    assert g.groupBy("Subject").agg(F.count_distinct("fold").alias("k")).filter("k > 1").count() == 0


def greedy_loads(sizes, k):
    load = [0] * k
    for n in sorted(sizes, reverse=True):
        load[load.index(min(load))] += n
    return load


@given(st.lists(st.integers(1, 9), min_size=1, max_size=60), st.integers(1, 7))
def test_counting_equal_groups_gives_the_folds_of_placing_them_one_by_one(sizes, k):
    load = [0] * k
    for size in sorted(set(sizes), reverse=True):
        load = [a + size * b for a, b in zip(load, sampling._next_lightest(load, size, sizes.count(size)))]
    assert load == greedy_loads(sizes, k)


def test_group_folds_have_greedy_sizes_and_keep_null_groups(spark):
    sizes = [40, 9, 9, 9, 5, 5, 5, 5, 2, 1, 1, 1]
    rows = [(None if g == 1 else f"S{g}",) for g, n in enumerate(sizes) for _ in range(n)]
    folds = sampling.group_folds(spark.createDataFrame(rows, "Subject string"), "Subject", 3)
    assert folds.groupBy("Subject").agg(F.count_distinct("fold").alias("k")).where("k > 1").count() == 0
    assert [r["count"] for r in folds.groupBy("fold").count().orderBy("fold").collect()] == greedy_loads(sizes, 3)


def test_epochs_without_a_subject_are_joined_in_parts(spark):
    epochs = spark.createDataFrame([(i, "_D1" if i % 2 else "ABCD12") for i in range(400)], "row_id long, SubjID string")
    keys = eeg.with_keys(epochs).select("Subj", "DreamID").distinct().collect()
    dreams = {r.Subj: r.DreamID for r in keys}
    assert None in dreams
    labels = spark.createDataFrame([("ABCD", 12, "Neutral"), (None, dreams[None], "Positive"), (None, dreams[None], "Negative")],
                                   "Subj string, SubjID long, Emotion string")
    joined = eeg.attach_labels(epochs, labels)
    counts = {(r.Subj, r.Emotion): r["count"] for r in joined.groupBy("Subj", "Emotion").count().collect()}
    assert counts == {("ABCD", "Neutral"): 200, (None, "Positive"): 200, (None, "Negative"): 200}
    assert joined.columns == ["row_id", "SubjID", "Subj", "DreamID", "Emotion"]


def test_group_folds_need_enough_groups(spark):
    df = spark.createDataFrame([(1, "a"), (2, "b")], "row_id long, Subject string")
    with pytest.raises(ValueError):
        sampling.group_folds(df, "Subject", 5)


def test_target_encoding_sums_to_one(spark, odd):
    te = trial_jobs.gaze_target_encoding(spark, odd)
    sums = te.groupBy("row_id", "column").agg(F.sum("te").alias("s")).collect()
    assert all(abs(r.s - 1) < 1e-9 for r in sums)


def test_target_encoding_matches_brute_force(spark, odd):
    from affectlake.operators.sampling import uniform_draw
    t = spark.read.parquet(f"{odd}/gaze_trials.parquet").filter("Emotion is not null")
    pdf = t.withColumn("u", uniform_draw(42, "order", "row_id")).toPandas().sort_values("u")
    labels = sorted(pdf.Emotion.unique())
    prior = {k: (pdf.Emotion == k).mean() for k in labels}
    got = {(r.row_id, r.column, r.label): r.te for r in trial_jobs.gaze_target_encoding(spark, odd).collect()}
    for col in ("Subject", "stimulus_id"):
        seen = {}
        for rec in pdf.itertuples():
            v = getattr(rec, col)
            hist = seen.setdefault(v, [])
            for k in labels:
                want = (sum(1 for h in hist if h == k) + prior[k]) / (len(hist) + 1)
                assert got[(rec.row_id, col, k)] == pytest.approx(want, abs=1e-12)
            hist.append(rec.Emotion)
