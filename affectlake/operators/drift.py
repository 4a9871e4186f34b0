"""How far the distribution of each feature in one table is from that in another."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PIECES = 128


def _values(df: DataFrame, features: Sequence[str], side: int) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("v")) for c in features])
    return (df.select(F.inline(pairs)).where(F.col("v").isNotNull() & ~F.isnan("v"))
            .select("feature", "v", F.lit(1 - side).alias("_a"), F.lit(side).alias("_b")))


def feature_drift(train: DataFrame, live: DataFrame, features: Sequence[str]) -> DataFrame:
    """Per feature: value counts, means and the largest gap between both cumulative shares.

    There are only a few features, so running sums over a whole feature would
    meet in a few tasks.  Approximate quantiles cut each feature into pieces;
    sums run inside a piece and start from the total of the pieces before it,
    which keeps the result exact.
    """
    both = _values(train, features, 0).unionByName(_values(live, features, 1))
    per_value = both.groupBy("feature", "v").agg(F.sum("_a").alias("_a"), F.sum("_b").alias("_b"))
    cuts = per_value.groupBy("feature").agg(
        F.percentile_approx("v", [i / PIECES for i in range(1, PIECES)], 10000).alias("_cuts"))
    placed = per_value.join(F.broadcast(cuts), "feature").select(  # one row per feature
        "feature", "v", "_a", "_b", F.size(F.filter("_cuts", lambda c: c < F.col("v"))).alias("_piece"))

    pieces = placed.groupBy("feature", "_piece").agg(
        F.sum("_a").alias("_pa"), F.sum("_b").alias("_pb"),
        F.sum(F.col("v") * F.col("_a")).alias("_va"), F.sum(F.col("v") * F.col("_b")).alias("_vb"))
    whole = Window.partitionBy("feature")
    before = whole.orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    starts = pieces.select("feature", "_piece",
                           *[F.coalesce(F.sum(f"_p{s}").over(before), F.lit(0)).alias(f"_start_{s}") for s in "ab"],
                           *[F.sum(f"_p{s}").over(whole).alias(f"_n{s}") for s in "ab"])
    inside = Window.partitionBy("feature", "_piece").orderBy("v").rowsBetween(Window.unboundedPreceding, 0)
    share = {s: (F.col(f"_start_{s}") + F.sum(f"_{s}").over(inside)) / F.nullif(F.col(f"_n{s}"), F.lit(0))
             for s in "ab"}
    gaps = placed.join(F.broadcast(starts), ["feature", "_piece"]).select(  # at most PIECES rows per feature
        "feature", F.abs(share["a"] - share["b"]).alias("_gap"))

    totals = pieces.groupBy("feature").agg(
        F.sum("_pa").alias("n_train"), F.sum("_pb").alias("n_live"),
        (F.sum("_va") / F.nullif(F.sum("_pa"), F.lit(0))).alias("mean_train"),
        (F.sum("_vb") / F.nullif(F.sum("_pb"), F.lit(0))).alias("mean_live"))
    names = train.sparkSession.createDataFrame([(c,) for c in features], "feature string")
    out = names.join(totals, "feature", "left").join(
        gaps.groupBy("feature").agg(F.max("_gap").alias("drift")), "feature", "left")
    return out.select("feature", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_train", "n_live")],
                      "mean_train", "mean_live", "drift")
