"""For each row of one table, the latest row of another at or before its time.

Sorting all rows by time in one window would run in one task.  Here time is cut
into periods: a window finds the latest row inside a period, and a table with
one row for each period hands on the latest row of the periods before.  Rows
that share a moment are looked up once and joined back by that moment, so a busy
moment adds nothing to a window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PERIOD_MICROS = 10 * 60 * 1_000_000


def latest_at(left: DataFrame, right: DataFrame, time: str, values: Column, out: str = "latest",
              by: Sequence[str] = (), period: int = PERIOD_MICROS) -> DataFrame:
    """Add ``out``: the struct ``values`` of the latest ``right`` row whose ``time`` is not after the row's own.

    ``time`` is a long of microseconds in both tables.  Among equal times the
    largest struct wins, so its first field breaks ties.  With ``by`` only rows
    with equal values in those columns meet.  Rows of ``left`` all stay: without
    an earlier row, with a null time or a null in ``by``, ``out`` is null.
    Rows of ``right`` with a null time are ignored.
    """
    by = list(by)
    found = right.select(*by, time, values.alias("_own")).filter(F.col(time).isNotNull())
    asked = left.select(*by, time).filter(F.col(time).isNotNull()).withColumn("_own", F.lit(None).cast(found.schema["_own"].dataType))
    moments = found.unionByName(asked).groupBy(*by, time).agg(F.max("_own").alias("_own")) \
        .withColumn("_period", F.floor(F.col(time) / period))
    ends = moments.groupBy(*by, "_period").agg(F.max_by("_own", F.when(F.col("_own").isNotNull(), F.col(time))).alias("_end"))
    before = Window.partitionBy(*by).orderBy("_period").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select(*[F.col(c).alias(f"_by_{c}") for c in by], F.col("_period").alias("_of"),
                          F.last("_end", ignorenulls=True).over(before).alias("_carried"))
    same = F.col("_period") == F.col("_of")
    for c in by:
        same = same & F.col(c).eqNullSafe(F.col(f"_by_{c}"))
    so_far = Window.partitionBy(*by, "_period").orderBy(time).rowsBetween(Window.unboundedPreceding, 0)
    known = moments.withColumn("_own", F.last("_own", ignorenulls=True).over(so_far)).join(carried, same) \
        .select(*by, time, F.coalesce("_own", "_carried").alias(out))
    return left.join(known, [*by, time], "left").select(*[left[c] for c in left.columns], out)
