"""Writing job outputs to the shared folder and reading them back."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from affectlake.session import run_folder

log = logging.getLogger("affectlake")


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                fmt: str = "parquet", **options) -> None:
    """Write ``df`` to ``path`` (a new folder), optionally partitioned."""
    w = df.write.mode("errorifexists").format(fmt)
    for k, v in options.items():
        w = w.option(k, v)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.save(path)


def persist_result(spark: SparkSession, df: DataFrame, job: str, part: str = "result",
                   partition_by: list[str] | None = None) -> DataFrame:
    """Write a job's table to a fresh run folder and return the written table.

    Returning the read-back table cuts the lineage: later work reads Parquet
    instead of re-running the job's plan, and the result survives the loss of
    the executors that computed it.
    """
    path = f"{run_folder(spark, job)}/{part}"
    write_table(df, path, partition_by)
    log.info("%s: wrote %s", job, path)
    return spark.read.schema(df.schema).parquet(path) if not partition_by else spark.read.parquet(path)
