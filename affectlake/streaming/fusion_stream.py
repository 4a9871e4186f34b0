"""Continuous fusion of arriving readings into a restart-safe fused table and a quarantine table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from affectlake.operators import fusion
from affectlake.streaming.common import state_on_disk


def fused_stream(readings: DataFrame) -> DataFrame:
    """Fusable readings, each ``reading_id`` once across micro-batches, fused.

    A repeat counts as one however late it comes, so the seen ids are kept for
    good: on disk, see :func:`start_fusion_queries`.  Repeats of a reading are
    identical rows, so the first one wins wherever it arrives.
    """
    ok = fusion.known_zone(F.col("eeg_zone")) & F.col("eeg_conf").isNotNull() & F.col("eye_conf").isNotNull()
    d = readings.filter(ok).dropDuplicates(["reading_id"])
    return fusion.fuse(d).select(*fusion.FUSED_COLUMNS)


def quarantine_stream(readings: DataFrame) -> DataFrame:
    """Rows that cannot be fused, with the per-row reasons."""
    flagged = fusion.issue_flags(readings)
    reasons = F.array_sort(F.array_compact(F.array(*[F.when(F.col(c), F.lit(c)) for c in fusion.ISSUES])))
    bad = F.col("unknown_zone") | F.col("missing_eeg_conf") | F.col("missing_eye_conf")
    return flagged.filter(bad).select("reading_id", "timestamp", "eeg_zone", "eeg_conf", "eye_emotion", "eye_conf",
                                      reasons.alias("reasons"))


def start_fusion_queries(readings: DataFrame, fused_path: str, quarantine_path: str, checkpoint_root: str,
                         available_now: bool = True):
    """Start the fused and quarantine sinks (file sinks with their own checkpoints)."""
    queries = []
    for df, path, name in ((fused_stream(readings), fused_path, "fused"),
                           (quarantine_stream(readings), quarantine_path, "quarantine")):
        w = (df.writeStream.format("parquet").outputMode("append").option("path", path)
             .option("checkpointLocation", f"{checkpoint_root}/{name}"))
        w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
        with state_on_disk(readings.sparkSession):
            queries.append(w.start())
    return queries
