"""Running totals that no group has to pass through one task."""

from __future__ import annotations

from math import ceil, log2

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_ROWS_A_BUCKET = 1000


def shuffled(*columns: str, seed: int = 0) -> Column:
    """A fixed pseudo-random place for each row, from 0 to 2^63 - 1."""
    return F.xxhash64(F.lit(seed), *columns).bitwiseAND(F.lit(2**63 - 1))


def running_total(df: DataFrame, groups: list[str], place: str, ties: list[str], value: str, name: str,
                  rows: int) -> DataFrame:
    """Add ``name``: the sum of ``value`` up to and with each row, in order of ``place`` in its group.

    ``place`` comes from :func:`shuffled`, so its high bits cut a group of any
    size into even buckets.  Rows are summed within their bucket and the sums of
    the buckets before it are added.  ``rows`` is about the size of the table.
    ``df`` is read twice; groups must not be null.
    """
    bits = max(0, ceil(log2(max(1, rows / _ROWS_A_BUCKET))))
    df = df.withColumn("_bucket", F.shiftright(place, 63 - bits) if bits else F.lit(0).cast("long"))
    keys = [*groups, "_bucket"]
    before = Window.partitionBy(*groups).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = df.groupBy(*keys).agg(F.sum(value).alias("_sum")) \
        .select(*keys, F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_before"))
    inside = Window.partitionBy(*keys).orderBy(place, *ties).rowsBetween(Window.unboundedPreceding, 0)
    return df.withColumn("_own", F.sum(value).over(inside)).join(buckets, keys) \
        .withColumn(name, F.col("_before") + F.col("_own")).drop("_bucket", "_own", "_before")
