"""Table readers and writers with declared schemas."""

from affectlake.sources.tables import (
    EEG_LABELS_SCHEMA,
    FUSION_READINGS_SCHEMA,
    GAZE_RAW_SCHEMA,
    GAZE_STREAM_SCHEMA,
    GAZE_TRIALS_SCHEMA,
    SESSION_CONTROLS_SCHEMA,
    SNAPSHOT_LOG_SCHEMA,
    STIMULUS_CATALOG_SCHEMA,
    read_table,
    table_path,
)
