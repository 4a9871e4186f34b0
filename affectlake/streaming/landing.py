"""Land the live gaze feed into a day-partitioned Parquet table, exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def utc_day(ts: str) -> F.Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(ts)) / F.lit(86_400_000_000)).cast("int"))


def landing_query(feed: DataFrame, table: str, checkpoint: str, available_now: bool = True):
    """Append every feed row unchanged plus ``day``; the file sink with a checkpoint is exactly-once.

    Resent samples stay separate rows: landing keeps the feed as it arrived.
    """
    out = feed.withColumn("day", utc_day("received_at"))
    writer = (out.writeStream.format("parquet").outputMode("append").partitionBy("day")
              .option("checkpointLocation", checkpoint).option("path", table))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()
