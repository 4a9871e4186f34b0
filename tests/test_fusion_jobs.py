import pytest
from pyspark.sql import Row

from affectlake.operators import fusion
from affectlake.plans import fusion_jobs, fusion_sql
from tests.compare import assert_same, duck

CASES = [
    ("fuse_readings", fusion_sql.FUSED_READINGS_SQL),
    ("fusion_reading_issues", fusion_sql.FUSION_READING_ISSUES_SQL),
    ("fusion_zone_agreement", fusion_sql.FUSION_ZONE_AGREEMENT_SQL),
    ("fusion_hourly_emotions", fusion_sql.FUSION_HOURLY_EMOTIONS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["odd", "sf001"])
def test_matches_reference_sql(spark, name, sql, which, request):
    folder = request.getfixturevalue(which)
    assert_same(getattr(fusion_jobs, name)(spark, folder), duck(folder, sql))


def test_worked_values(spark):
    rows = [Row(reading_id=1, timestamp=0.0, eeg_zone="NEG-LOW", eeg_conf=80, eye_emotion="sad", eye_conf=90),
            Row(reading_id=2, timestamp=0.0, eeg_zone="NEG-HIGH", eeg_conf=70, eye_emotion="Happy ", eye_conf=95),
            Row(reading_id=3, timestamp=0.0, eeg_zone="MIXED", eeg_conf=0, eye_emotion="sad", eye_conf=0),
            Row(reading_id=4, timestamp=0.0, eeg_zone="NEG-HIGH", eeg_conf=80, eye_emotion="surprise", eye_conf=90)]
    got = {r.reading_id: r for r in fusion.fuse(spark.createDataFrame(rows)).collect()}
    assert got[1].p_sad == pytest.approx(0.954182, abs=1e-6) and got[1].fused_emotion == "sad"
    assert got[2].p_happy == pytest.approx(0.580368, abs=1e-6) and got[2].fused_emotion == "happy"
    assert got[3].fused_emotion == "anger" and got[3].p_sad == pytest.approx(0.090909, abs=1e-6)
    assert got[4].p_fear == pytest.approx(0.384, abs=1e-9) and got[4].fused_emotion == "fear"


def test_records_keep_nulls_and_match_fused(spark, odd):
    recs = fusion_jobs.fusion_records(spark, odd)
    fused = fusion_jobs.fused_table(spark, odd)
    assert recs.count() == fused.count()
    row = recs.first()
    assert set(row.fusion.distribution) == set(fusion.EMOTIONS)
