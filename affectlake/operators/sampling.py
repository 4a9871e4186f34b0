"""Seeded random draws, stratified hold-out splits and cross-validation folds.

Draws do not use a random number generator: each is a function of the seed, a
purpose string and the row's id, ``u = (first 13 hex digits of
md5("seed:purpose:id") + 0.5) / 2^52``.  Results therefore do not depend on
how the data is partitioned or on which executor recomputes a lost partition.

Ranking rows within a class (only a handful of classes exist) would put each
class in one task.  Ranks come from :func:`affectlake.operators.sequence.dense_positions`
with the draw cut into 1,024 buckets, so a class is spread over many tasks.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from affectlake.operators import sequence as seq

DRAW_BUCKETS = 1024


def uniform_draw(seed: int, purpose: str, *id_cols) -> Column:
    """Deterministic uniform draw in (0, 1) from seed, purpose and id columns."""
    key = F.concat_ws(":", F.lit(str(seed)), F.lit(purpose), *[F.col(c).cast("string") if isinstance(c, str) else c
                                                               for c in id_cols])
    digits = F.conv(F.substring(F.md5(key), 1, 13), 16, 10).cast("double")
    return (digits + F.lit(0.5)) / F.lit(float(2 ** 52))


def normal_draw(seed: int, purpose: str, *id_cols) -> Column:
    """Standard normal draw (Box-Muller on two independent uniform draws)."""
    u1 = uniform_draw(seed, purpose + ":a", *id_cols)
    u2 = uniform_draw(seed, purpose + ":b", *id_cols)
    return F.sqrt(-2.0 * F.log(u1)) * F.cos(2.0 * math.pi * u2)


def rank_within(df: DataFrame, key: str, draw: str, rank_col: str = "_rank") -> DataFrame:
    """1-based rank of each row by ``draw`` within ``key``; a key stays spread over many tasks."""
    bucket = F.floor(F.col(draw) * DRAW_BUCKETS)
    return seq.dense_positions(df, [key], draw, rank_col, chunk=bucket)


def holdout_quotas(class_counts: dict, test_fraction: float = 0.2) -> dict:
    """Test rows per class: ``ceil(f n)`` in total, shared by largest remainder, ties to the earlier class.

    Works on the per-class count table, which has one entry per class.
    """
    frac = Fraction(str(test_fraction))
    num, den = frac.numerator, frac.denominator
    n = sum(class_counts.values())
    total = -(-n * num // den)
    base = {c: k * num // den for c, k in class_counts.items()}
    rem = {c: (k * num) % den for c, k in class_counts.items()}
    order = sorted(class_counts, key=lambda c: (-rem[c], c))
    extra = total - sum(base.values())
    for c in order[:extra]:
        base[c] += 1
    return base


def stratified_split(df: DataFrame, label: str, id_cols: Sequence[str], test_fraction: float = 0.2,
                     seed: int = 42) -> DataFrame:
    """Add ``split`` = 'test' for an exact per-class quota of rows drawn at random, else 'train'.

    The class count table is collected to the driver; it has one row per class.
    """
    counts = {r[0]: r[1] for r in df.groupBy(label).count().collect()}
    quotas = holdout_quotas(counts, test_fraction)
    d = df.withColumn("_u", uniform_draw(seed, "split", *id_cols))
    d = rank_within(d, label, "_u")
    quota = None
    for c, q in quotas.items():
        cond = F.col(label) == F.lit(c)
        quota = F.when(cond, F.lit(q)) if quota is None else quota.when(cond, F.lit(q))
    return d.withColumn("split", F.when(F.col("_rank") <= quota, "test").otherwise("train")).drop("_u", "_rank")


def stratified_folds(df: DataFrame, label: str, id_cols: Sequence[str], k: int = 5, seed: int = 42) -> DataFrame:
    """Add ``fold`` in 0..k-1: rows of each class in random order dealt round-robin to folds."""
    d = df.withColumn("_u", uniform_draw(seed, "fold", *id_cols))
    d = rank_within(d, label, "_u")
    return d.withColumn("fold", ((F.col("_rank") - 1) % k).cast("int")).drop("_u", "_rank")


def _next_lightest(load: list[int], size: int, groups: int) -> list[int]:
    """How many of ``groups`` groups of one size each fold gets when each goes to the lightest fold, the first on ties.

    Fold i can take its next groups at the loads load[i], load[i] + size, ...; the
    lowest ``groups`` of all these are taken.  The highest load at which one is
    taken is found by halving, so the work does not depend on ``groups``.
    """
    def taken(level: int) -> list[int]:
        return [max(0, (level - n) // size + 1) for n in load]

    low, high = min(load) - 1, max(load) + size * groups
    while high - low > 1:
        middle = (low + high) // 2
        low, high = (low, middle) if sum(taken(middle)) >= groups else (middle, high)
    counts, most = taken(low), taken(high)
    left = groups - sum(counts)
    for i in range(len(load)):
        if left and most[i] > counts[i]:
            counts[i] += 1
            left -= 1
    return counts


def group_folds(df: DataFrame, group: str, k: int = 5) -> DataFrame:
    """Add ``fold`` so that no group is split: groups in decreasing size go to the lightest fold.

    Groups of one size are interchangeable, so the driver only sees how many
    groups have each size; which of them go to which fold is decided by their
    rank in a seeded random order.  Rows with a null group are one group.
    """
    spark = df.sparkSession
    groups = df.groupBy(F.col(group).alias("_group")).agg(F.count(F.lit(1)).alias("_rows"))
    sizes = sorted(((r[0], r[1]) for r in groups.groupBy("_rows").count().collect()), reverse=True)
    found = sum(n for _, n in sizes)
    if found < k:
        raise ValueError(f"{found} groups cannot fill {k} folds")
    load, ends = [0] * k, []
    for size, n in sizes:
        counts = _next_lightest(load, size, n)
        load = [have + size * c for have, c in zip(load, counts, strict=True)]
        ends.append((size, list(accumulate(counts))))
    ranked = rank_within(groups.withColumn("_u", uniform_draw(42, "group", "_group")), "_rows", "_u")
    table = ranked.join(spark.createDataFrame(ends, "_rows long, _ends array<long>"), "_rows").select(
        "_group", F.size(F.filter("_ends", lambda end: end < F.col("_rank"))).alias("fold"))
    return df.join(table, df[group].eqNullSafe(table["_group"])).drop("_group")


def balanced_class_weights(df: DataFrame, label: str) -> DataFrame:
    """Per class: ``n`` and ``weight = N / (K n)`` over labelled rows."""
    counts = df.filter(F.col(label).isNotNull()).groupBy(label).agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy()
    return counts.select(label, "n", (F.sum("n").over(w) / (F.count(F.lit(1)).over(w) * F.col("n"))).alias("weight"))
