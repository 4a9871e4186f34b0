"""Jobs that fuse paired EEG and gaze readings, validate them and summarise the fused output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from affectlake.operators import fusion, snapshots
from affectlake.plans.output import persist_result, write_table
from affectlake.session import run_folder
from affectlake.sources import read_table


def fuse_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Fuse each distinct valid reading into a five-emotion posterior; write fused and quarantined tables.

    Readings with an unknown zone or a missing confidence are written apart,
    with their reasons, and are not fused.
    """
    readings = read_table(spark, folder, "fusion_readings")
    out = run_folder(spark, "fuse_readings")
    issues = fusion.reading_issues(readings)
    write_table(issues.filter("quarantined"), f"{out}/quarantine")
    write_table(fusion.fused_readings(readings), f"{out}/fused")
    return spark.read.parquet(f"{out}/fused").select(*fusion.FUSED_COLUMNS)


def fused_table(spark: SparkSession, folder: str) -> DataFrame:
    return fusion.fused_readings(read_table(spark, folder, "fusion_readings"))


def fusion_reading_issues(spark: SparkSession, folder: str) -> DataFrame:
    """Every reading id with a problem and all its reasons; quarantined readings are written apart."""
    issues = persist_result(spark, fusion.reading_issues(read_table(spark, folder, "fusion_readings")), "fusion_reading_issues")
    write_table(issues.filter("quarantined"), f"{run_folder(spark, 'fusion_reading_issues')}/quarantine")
    return issues


def fusion_records(spark: SparkSession, folder: str) -> DataFrame:
    """Nested fusion record per reading, also written as one JSON document per reading (nulls kept)."""
    recs = fusion.fusion_records(read_table(spark, folder, "fusion_readings"))
    out = run_folder(spark, "fusion_records")
    write_table(recs, f"{out}/json", fmt="json", ignoreNullFields="false")
    return recs


def fusion_zone_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """How often fusion follows the gaze label or the EEG zone, per zone and gaze label."""
    return fusion.zone_agreement(fused_table(spark, folder))


def fusion_hourly_emotions(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly distribution of fused emotions with mean confidence."""
    return fusion.hourly_emotions(fused_table(spark, folder))


def fusion_confidence_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate confidence quartiles and 90th percentile per fused emotion."""
    return fusion.confidence_quantiles(fused_table(spark, folder))


def fuse_live_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Every live gaze prediction fused with the EEG reading that was current at that moment."""
    log = snapshots.dedupe_log(read_table(spark, folder, "snapshot_log"))
    return persist_result(spark, fusion.fused_snapshots(log, read_table(spark, folder, "fusion_readings")), "fuse_live_sessions")
