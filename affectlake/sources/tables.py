"""Declared schemas of the input tables and the readers that apply them.

Readers never infer a schema: a declared schema keeps a job's output types
stable when a file is dirty or empty and lets Spark prune columns at the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

POINT = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])

GAZE_RAW_SCHEMA = T.StructType([
    T.StructField("sample_id", T.LongType()),
    T.StructField("participant_id", T.StringType()),
    T.StructField("device_time_stamp", T.LongType()),
    T.StructField("system_time_stamp", T.LongType()),
    T.StructField("left_gaze_point_on_display_area", T.StringType()),
    T.StructField("right_gaze_point_on_display_area", T.StringType()),
    T.StructField("left_pupil_diameter", T.StringType()),
    T.StructField("right_pupil_diameter", T.StringType()),
    T.StructField("stimulus_id", T.StringType()),
    T.StructField("event_marker", T.StringType()),
])

GAZE_STREAM_SCHEMA = T.StructType([
    T.StructField("session_id", T.LongType()),
    T.StructField("sample_id", T.LongType()),
    T.StructField("participant_id", T.StringType()),
    T.StructField("left_gaze_point", POINT),
    T.StructField("right_gaze_point", POINT),
    T.StructField("left_pupil_diameter", T.DoubleType()),
    T.StructField("right_pupil_diameter", T.DoubleType()),
    T.StructField("system_time_stamp", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("stimulus_id", T.StringType()),
])

SESSION_CONTROLS_SCHEMA = T.StructType([
    T.StructField("session_id", T.LongType()),
    T.StructField("sample_id", T.LongType()),
    T.StructField("action", T.StringType()),
    T.StructField("at", T.TimestampType()),
    T.StructField("note", T.StringType()),
])

SNAPSHOT_LOG_SCHEMA = T.StructType([
    T.StructField("session_id", T.LongType()),
    T.StructField("frame", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("emotion", T.StringType()),
    T.StructField("confidence", T.DoubleType()),
    T.StructField("avg_x", T.DoubleType()),
    T.StructField("avg_y", T.DoubleType()),
    T.StructField("std_x", T.DoubleType()),
    T.StructField("std_y", T.DoubleType()),
    T.StructField("avg_pupil", T.DoubleType()),
    T.StructField("saccade_speed", T.DoubleType()),
    T.StructField("probs", T.MapType(T.StringType(), T.DoubleType())),
    T.StructField("stimulus_id", T.StringType()),
])

STIMULUS_CATALOG_SCHEMA = T.StructType([
    T.StructField("stimulus_id", T.StringType()),
    T.StructField("emotion_label", T.StringType()),
    T.StructField("media_kind", T.StringType()),
    T.StructField("duration_ms", T.LongType()),
    T.StructField("description", T.StringType()),
])

EEG_LABELS_SCHEMA = T.StructType([
    T.StructField("Subj", T.StringType()),
    T.StructField("SubjID", T.LongType()),
    T.StructField("Emotion", T.StringType()),
    T.StructField("Rater", T.StringType()),
])

GAZE_FEATURES = ["avg_x", "avg_y", "std_x", "std_y", "avg_pupil", "saccade_speed"]

GAZE_TRIALS_SCHEMA = T.StructType(
    [T.StructField("row_id", T.LongType()), T.StructField("Subject", T.StringType()),
     T.StructField("Emotion", T.StringType()), T.StructField("stimulus_id", T.StringType())]
    + [T.StructField(f, T.DoubleType()) for f in GAZE_FEATURES])

FUSION_READINGS_SCHEMA = T.StructType(
    [T.StructField("reading_id", T.LongType()), T.StructField("timestamp", T.DoubleType()),
     T.StructField("eeg_zone", T.StringType()), T.StructField("eeg_conf", T.LongType()),
     T.StructField("eye_emotion", T.StringType()), T.StructField("eye_conf", T.LongType())]
    + [T.StructField(c, T.DoubleType())
       for c in ["delta", "theta", "alpha", "beta", "pupil", "saccade", "x", "y"]])

DECLARED = {
    "gaze_raw": GAZE_RAW_SCHEMA,
    "gaze_stream": GAZE_STREAM_SCHEMA,
    "session_controls": SESSION_CONTROLS_SCHEMA,
    "snapshot_log": SNAPSHOT_LOG_SCHEMA,
    "stimulus_catalog": STIMULUS_CATALOG_SCHEMA,
    "eeg_labels": EEG_LABELS_SCHEMA,
    "gaze_trials": GAZE_TRIALS_SCHEMA,
    "fusion_readings": FUSION_READINGS_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` in ``folder`` (one Parquet file or folder per table)."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` with its declared schema.

    Tables whose columns are discovered at run time (the EEG epoch table, whose
    feature set is every non-metadata column) are read with the file's own
    schema, which Parquet stores; nothing is inferred from data.
    """
    reader = spark.read
    schema = DECLARED.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))
