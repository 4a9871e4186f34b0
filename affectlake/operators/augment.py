"""Balanced and jittered training rows: new rows of small classes lie between near rows of the same class.

New rows find their neighbours through the pivots of
:mod:`affectlake.operators.neighbours`.  :func:`nearest_rows` searches by
distinct points and never compares all rows of a class either.  Rows fall into the
cells of a grid over three standardised features, and a base row meets only the
27 cells around it.  Its neighbours are final once they are closer than one
cell width, since every row outside those cells is farther away.  The bases
left over search again in cells of twice the width.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from affectlake.operators import neighbours, sampling, trials
from affectlake.session import ensure_checkpoint_dir
from affectlake.sources.tables import GAZE_FEATURES

GRID = ("avg_x", "avg_y", "avg_pupil")


def _point(features: Sequence[str]):
    return F.array(*[F.col(c) for c in features])


def nearest_rows(rows: DataFrame, bases: DataFrame, label: str, features: Sequence[str], k: int = 2,
                 grid: Sequence[str] = GRID) -> DataFrame:
    """Exact ``k`` nearest other rows of the same class for every distinct point of ``bases``.

    ``features`` must be standardised and finite.  Returns the label, ``base``
    (the point) and ``near``, the points of its neighbours, nearest first; a copy
    of the base in another row counts as a neighbour at distance 0.  ``near`` is
    shorter than ``k`` where the class has too few rows.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    at = [list(features).index(c) for c in grid]
    # k + 1 copies of a point are enough to fill the list of any base.
    points = (rows.groupBy(label, *features).agg(F.count(F.lit(1)).alias("_n"))
              .select(label, _point(features).alias("near"),
                      F.explode(F.sequence(F.lit(1), F.least("_n", F.lit(k + 1)).cast("int"))).alias("_copy")))
    left = bases.select(label, _point(features).alias("base")).distinct().checkpoint()
    spans = rows.agg(F.count(F.lit(1)), *[F.max(c) - F.min(c) for c in grid]).first()
    width = max(spans[0], 1) ** (-1 / len(features))
    span = max([s or 0.0 for s in spans[1:]])
    around = F.array(*[F.struct(*[F.lit(step).alias(f"_s{i}") for i, step in enumerate(steps)])
                       for steps in product((-1, 0, 1), repeat=len(grid))])
    cells = [f"_c{i}" for i in range(len(grid))]
    found = []
    while True:
        placed = points.select("*", *[F.floor(F.col("near")[a] / width).alias(c) for a, c in zip(at, cells)])
        asked = left.select("*", F.inline(around)).select(
            label, "base", *[(F.floor(F.col("base")[a] / width) + F.col(f"_s{i}")).alias(c)
                             for i, (a, c) in enumerate(zip(at, cells))])
        gap = F.aggregate(F.zip_with("base", "near", lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda s, x: s + x)
        pairs = (asked.join(placed, [label, *cells])
                 .where((F.col("base") != F.col("near")) | (F.col("_copy") > 1))
                 .select(label, "base", "near", F.sqrt(gap).alias("_gap")))
        order = Window.partitionBy(label, "base").orderBy("_gap", "near")
        best = (pairs.withColumn("_place", F.row_number().over(order)).where(F.col("_place") <= k)
                .groupBy(label, "base").agg(F.sort_array(F.collect_list(F.struct("_gap", "near"))).alias("_best")))
        last = width > span
        done = F.lit(True) if last else (F.size("_best") == k) & (F.element_at("_best", -1)["_gap"] <= width)
        settled = best.where(done).select(label, "base", F.col("_best.near").alias("near")).checkpoint()
        found.append(settled)
        if last:
            break
        left = left.join(settled, [label, "base"], "left_anti").checkpoint()
        if left.isEmpty():
            break
        width *= 2
    out = found[0]
    for part in found[1:]:
        out = out.unionByName(part)
    return out


def spread_copies(rows: DataFrame, label: str, counts: dict, first_id: int) -> DataFrame:
    """One row for each new row that its class needs to reach the largest class, with a new ``row_id``.

    ``rows`` carry ``_rank``, their random place within the class; all rows of a
    class serve as base equally often, up to one.
    """
    most, offset, sizes = max(counts.values(), default=0), first_id, []
    for c in sorted(counts):
        sizes.append((c, counts[c], most - counts[c], offset))
        offset += most - counts[c]
    # One row per class.
    kind = rows.schema[label].dataType.simpleString()
    table = rows.sparkSession.createDataFrame(sizes, f"{label} {kind}, _n long, _need long, _offset long")
    times = F.expr("_need div _n") + F.when(F.col("_rank") <= F.col("_need") % F.col("_n"), 1).otherwise(0)
    return (rows.join(F.broadcast(table), label).withColumn("_times", times).where("_times > 0")
            .withColumn("_turn", F.explode(F.sequence(F.lit(0), F.col("_times") - 1)))
            .withColumn("row_id", F.col("_offset") + F.col("_turn") * F.col("_n") + F.col("_rank"))
            .drop("_n", "_need", "_offset", "_times", "_turn"))


def _with_new_rows(ranked: DataFrame, label: str, features: Sequence[str], k: int, seed: int) -> DataFrame:
    """:func:`balance_classes`, with ``_rank`` kept; a new row has the rank of its base."""
    counts = {r[0]: r[1] for r in ranked.groupBy(label).count().collect()}
    most = max(counts.values(), default=0)
    small = ranked.where(F.col(label).isin([c for c, n in counts.items() if n < most]))
    new = spread_copies(ranked, label, counts, ranked.agg(F.max("row_id")).first()[0] or 0)
    near = neighbours.nearest_places(small, label, features, k).select(label, "_rank", "near")
    pick = F.floor(sampling.uniform_draw(seed, "neighbour", "row_id") * F.size("near")).cast("int")
    other = small.select(label, F.col("_rank").alias("_to"), *[F.col(c).alias(f"_{i}") for i, c in enumerate(features)])
    new = new.join(near, [label, "_rank"], "left").withColumn("_to", F.coalesce(F.get("near", pick), "_rank")) \
        .join(other, [label, "_to"]).withColumn("_u", sampling.uniform_draw(seed, "step", "row_id"))
    new = new.withColumns({c: F.col(c) + F.col("_u") * (F.col(f"_{i}") - F.col(c)) for i, c in enumerate(features)})
    return ranked.withColumn("is_synthetic", F.lit(False)).unionByName(
        new.select(*ranked.columns, F.lit(True).alias("is_synthetic")))


def balance_classes(ranked: DataFrame, label: str, features: Sequence[str], k: int = 5, seed: int = 42) -> DataFrame:
    """Add rows between near rows of a class until all classes are as large as the largest.

    ``ranked`` holds finite features and ``_rank``, a row's random place in its
    class, and must be a stored table.  A new row lies at a random place between
    its base and one of the base's ``k`` nearest rows, by all features in their
    own units; the only row of a class is repeated.  New rows get new row ids.
    """
    return _with_new_rows(ranked, label, features, k, seed).drop("_rank")


def balance_and_jitter(ranked: DataFrame, stats: dict, label: str = "Emotion", noise: float = 0.02,
                       seed: int = 42, features: Sequence[str] = GAZE_FEATURES) -> DataFrame:
    """Add rows until all classes are as large as the largest, then add normal noise to every feature.

    ``ranked`` holds standardised features and ``_rank``, a row's random place in
    its class, and must be a stored table, so that a recomputed task sees the
    same ranks.  A new row lies at a random place between its base and one of the
    base's two nearest rows; the only row of a class is repeated.  The result is
    in original units, with ``is_synthetic``.
    """
    rows = _with_new_rows(ranked, label, features, 2, seed)
    # Row ids may repeat in the input; the rank keeps the noise of such rows apart.
    rows = rows.withColumns({c: F.col(c) + noise * sampling.normal_draw(seed, f"noise:{c}", "row_id", "_rank")
                             for c in features})
    return trials.unstandardize(rows, stats).drop("_rank")
