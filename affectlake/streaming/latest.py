"""Latest logged snapshot per session, maintained from the log as a stream.

The table is dealt into buckets by session.  A micro-batch rewrites only the
buckets of sessions it brings news of, under new names, and then publishes a new
version that lists the current folder of every bucket.  Readers take the newest
complete version, so they never see a half-written table, and a crash at any
point leaves the version before.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from affectlake.operators import snapshots
from affectlake.session import run_folder
from affectlake.sources import SNAPSHOT_LOG_SCHEMA
from affectlake.streaming.common import child_names, run_to_completion, stream_table

BUCKETS = 64


def _newest(spark: SparkSession, path: str) -> tuple[int, dict[int, str]]:
    """Number of the newest complete version (0: none yet) and the folder of each bucket in it."""
    for name in sorted(child_names(spark, f"{path}/versions"), reverse=True):
        if "_SUCCESS" in child_names(spark, f"{path}/versions/{name}"):
            listed = spark.read.schema("bucket int, folder string").json(f"{path}/versions/{name}").collect()
            return int(name), {r.bucket: r.folder for r in listed}
    return 0, {}


def _read(spark: SparkSession, path: str, folders: dict[int, str]) -> DataFrame:
    schema = snapshots.latest_snapshot(spark.createDataFrame([], SNAPSHOT_LOG_SCHEMA)).schema
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{path}/data/{f}/bucket={b}" for b, f in sorted(folders.items())])


def read_latest_state(spark: SparkSession, path: str) -> DataFrame:
    """The newest published state: one row for each session."""
    return _read(spark, path, _newest(spark, path)[1])


def update_latest_state(news: DataFrame, path: str, buckets: int = BUCKETS) -> list[int]:
    """Merge logged snapshots into the table and publish it; returns the buckets that were rewritten.

    Merging the same snapshots again changes nothing.  One writer at a time may
    update a table; ``buckets`` must stay the same.  Older versions are kept.
    """
    spark = news.sparkSession
    bucket = F.pmod(F.xxhash64("session_id"), F.lit(buckets)).cast("int")
    news = snapshots.latest_snapshot(news).cache()
    changed = sorted(r[0] for r in news.select(bucket).distinct().collect())
    if changed:
        version, folders = _newest(spark, path)
        old = _read(spark, path, {b: f for b, f in folders.items() if b in changed})
        folder = uuid.uuid4().hex
        snapshots.latest_snapshot(old.unionByName(news)).withColumn("bucket", bucket) \
            .repartition("bucket").write.partitionBy("bucket").parquet(f"{path}/data/{folder}")
        folders |= dict.fromkeys(changed, folder)
        # A version that was never finished keeps its number; the next one goes past it.
        number = max([version, *map(int, child_names(spark, f"{path}/versions"))]) + 1
        spark.createDataFrame(sorted(folders.items()), "bucket int, folder string").coalesce(1) \
            .write.json(f"{path}/versions/{number:012d}")
    news.unpersist()
    return changed


def latest_state_query(log_stream: DataFrame, table_path: str, checkpoint: str,
                       available_now: bool = True):
    """Start the query that keeps ``table_path`` at the latest snapshot of every session.

    The query itself holds no state, however many sessions there are, and a
    micro-batch that runs again after a restart gives the same table.
    """
    def publish(batch: DataFrame, batch_id: int) -> None:
        update_latest_state(batch, table_path)

    writer = log_stream.writeStream.foreachBatch(publish).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def run_latest_state(spark: SparkSession, folder: str) -> DataFrame:
    base = run_folder(spark, "live_latest_state")
    log = stream_table(spark, folder, "snapshot_log", SNAPSHOT_LOG_SCHEMA)
    run_to_completion(latest_state_query(log, f"{base}/table", f"{base}/checkpoint"))
    return read_latest_state(spark, f"{base}/table")
