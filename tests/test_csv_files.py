"""The damaged lines in these files are made up for the tests."""

import io

import pandas as pd
import pytest

from affectlake.plans import eeg_jobs, trial_jobs
from affectlake.sources import GAZE_TRIALS_SCHEMA, read_table
from affectlake.sources.csv_files import import_csv, read_csv
from tests.compare import assert_same


def test_exported_tables_come_back_the_same(spark, sf001, tmp_path):
    for name in ("gaze_trials", "eeg_labels", "eeg_epochs"):
        table = read_table(spark, sf001, name)
        table.toPandas().to_csv(tmp_path / f"{name}.csv", index=name == "eeg_epochs")  # one with a saved row index
        counts = import_csv(spark, str(tmp_path / f"{name}.csv"), str(tmp_path), name).first()
        assert tuple(counts) == (table.count(), 0)
    assert_same(read_table(spark, str(tmp_path), "gaze_trials"), read_table(spark, sf001, "gaze_trials").toPandas())
    for job in (eeg_jobs.eeg_class_distribution, trial_jobs.gaze_trials_validate):
        assert_same(job(spark, str(tmp_path)), job(spark, sf001).toPandas())


def test_damaged_rows_are_set_apart(spark, tmp_path):
    text = '''avg_x,extra,row_id,Subject,Emotion,stimulus_id,avg_y,std_x,std_y,avg_pupil,saccade_speed
0.5,e,1,"a, ""b""",fear,s1,NA,n/a,#N/A,<NA>,1e3
inf,e,2,a, ,s1,-1.#IND,NULL,null,None,-nan
oops,e,3,a,fear,s1,1,1,1,1,1
0.5,e,x4,a,fear,s1,1,1,1,1,1.5d
0.5,e,5,a
0.5,e,6,a,fear,s1,1,1,1,1,1,1,1
'''
    (tmp_path / "t.csv").write_text(text)
    rows = {i: r for i, r in enumerate(read_csv(spark, str(tmp_path / "t.csv"), GAZE_TRIALS_SCHEMA).collect())}
    good = "\n".join(text.splitlines()[:3])
    want = pd.read_csv(io.StringIO(good), skipinitialspace=True)
    for i in (0, 1):
        assert rows[i].problems is None and rows[i].row_id == want.row_id[i]
        for c in ("Subject", "Emotion", "avg_x", "avg_y", "std_x", "std_y", "avg_pupil", "saccade_speed"):
            assert rows[i][c] == want[c][i] or (rows[i][c] is None and pd.isna(want[c][i])), c
    assert [rows[i].problems for i in range(2, 6)] == [["avg_x"], ["row_id", "saccade_speed"], ["malformed"], ["malformed"]]
    assert rows[4].raw == "0.5,e,5,a"
    assert tuple(import_csv(spark, str(tmp_path / "t.csv"), str(tmp_path), "gaze_trials").first()) == (2, 4)
    assert spark.read.parquet(str(tmp_path / "gaze_trials_damaged.parquet")).count() == 4


def test_missing_column_is_named(spark, tmp_path):
    (tmp_path / "t.csv").write_text("row_id,Subject\n1,a\n")
    with pytest.raises(ValueError, match="Emotion"):
        read_csv(spark, str(tmp_path / "t.csv"), GAZE_TRIALS_SCHEMA)
