import json

import pytest

from affectlake.plans import live_jobs, live_sql
from tests.compare import assert_same, duck

CASES = [
    ("live_accuracy", live_sql.LIVE_ACCURACY_SQL),
    ("live_accuracy_by_session", live_sql.LIVE_ACCURACY_BY_SESSION_SQL),
    ("live_balanced_accuracy", live_sql.LIVE_BALANCED_ACCURACY_SQL),
    ("live_confusion_matrix", live_sql.LIVE_CONFUSION_MATRIX_SQL),
    ("live_classification_report", live_sql.LIVE_CLASSIFICATION_REPORT_SQL),
    ("live_roc_curves", live_sql.LIVE_ROC_CURVES_SQL),
    ("live_roc_auc", live_sql.LIVE_ROC_AUC_SQL),
    ("live_misclassified", live_sql.LIVE_MISCLASSIFIED_SQL),
    ("live_prediction_table", live_sql.LIVE_PREDICTION_TABLE_SQL),
    ("live_predicted_distribution", live_sql.LIVE_PREDICTED_DISTRIBUTION_SQL),
    ("snapshot_log_dedupe", live_sql.SNAPSHOT_LOG_DEDUPE_SQL),
    ("live_session_summary", live_sql.LIVE_SESSION_SUMMARY_SQL),
    ("session_report_rows", live_sql.SESSION_REPORT_ROWS_SQL),
    ("session_report_csv", live_sql.SESSION_REPORT_ROWS_SQL),
    ("session_report_json", live_sql.SESSION_REPORT_JSON_SQL),
    ("live_emotion_episodes", live_sql.LIVE_EMOTION_EPISODES_SQL),
    ("gaze_feature_drift", live_sql.GAZE_FEATURE_DRIFT_SQL),
    ("session_lifecycle", live_sql.SESSION_LIFECYCLE_SQL),
    ("live_stream_lateness", live_sql.LIVE_STREAM_LATENESS_SQL),
    ("live_latest_state", live_sql.LIVE_LATEST_STATE_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["odd", "sf001"])
def test_matches_reference_sql(spark, name, sql, which, request):
    folder = request.getfixturevalue(which)
    assert_same(getattr(live_jobs, name)(spark, folder), duck(folder, sql))


def test_dedupe_is_idempotent(spark, odd):
    from affectlake.operators.snapshots import dedupe_log
    once = live_jobs.snapshot_log_dedupe(spark, odd)
    twice = dedupe_log(once)
    assert once.count() == twice.count() == once.select("session_id", "frame").distinct().count()


def test_json_report_lines_are_in_order(spark, odd, tmp_path):
    """Each session's folder, read in file order, starts with the header and goes on by frame."""
    spark.conf.set("affectlake.output.dir", str(tmp_path))
    try:
        live_jobs.session_report_json(spark, odd)
    finally:
        spark.conf.unset("affectlake.output.dir")
    folders = list(tmp_path.glob("session_report_json/*/reports/session_id=*"))
    assert folders
    for folder in folders:
        lines = [json.loads(x) for f in sorted(folder.glob("part-*")) for x in f.read_text().splitlines()]
        assert {"session_start", "session_end", "total_entries", "classes"} == set(lines[0]["header"])
        frames = [x["record"]["frame"] for x in lines[1:]]
        assert frames == sorted(frames) and len(frames) == lines[0]["header"]["total_entries"]
