"""Exact nearest rows of the same class, for any number of features.

Grids fail with dozens of features, so this index knows only distances.  Each
class picks about as many pivots as the square root of its rows; a row belongs
to the cell of its nearest pivot.  A first look at part of its own cell tells
each row how far its neighbours can be at most.  By the triangle inequality many
cells then lie too far away, and only the others are compared.  Rows travel in
large parts of a class that hold rows of all cells, so that a row which needs
many cells isn't copied for each.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from affectlake.plans.output import persist_result
from affectlake.session import make_package_importable

#: Rows that are compared at once.
_BLOCK = 512
#: Rows of a class that travel together: larger parts are copied less often, smaller ones keep more tasks busy.
_PART = 32_768
#: Covers the rounding of distances, so that pruning never drops a true neighbour.
_SLACK = 1e-9


def _matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return np.asarray(column.flatten(), dtype=float).reshape(-1, width)


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Distances of all rows of ``a`` to all of ``b``, summed feature by feature so that equal rows are at 0."""
    out = np.zeros((len(a), len(b)))
    for x, y in zip(a.T, b.T, strict=True):
        out += (x[:, None] - y)**2
    return np.sqrt(out)


def _by_class(batches: Iterator[pa.RecordBatch], pivots: dict) -> Iterator[tuple]:
    for b in batches:
        label = np.array(b.column("label").to_pylist(), dtype=object)
        for c, points in pivots.items():
            rows = np.flatnonzero(label == c)
            if len(rows):
                part = b.take(pa.array(rows))
                yield part, _matrix(part.column("x"), points.shape[1]), points


def _place(pivots: dict):
    """Add the nearest pivot of each row and the distance to it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, x, points in _by_class(batches, pivots):
            gap = _distances(x, points)
            cell = gap.argmin(axis=1)
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(cell), pa.array(gap[np.arange(len(x)), cell])],
                                             [*part.schema.names, "cell", "away"])
    return run


def _bound(k: int, width: int):
    """How far the ``k`` nearest rows of one block are: their true distance or more."""
    def run(table: pa.Table) -> pa.Table:
        gap = _distances(x := _matrix(table["x"], width), x)
        np.fill_diagonal(gap, np.inf)
        reach = np.partition(gap, k - 1, axis=1)[:, k - 1] if len(x) > k else np.full(len(x), np.inf)
        return table.select(["label", "place", "x", "cell", "away"]).append_column("reach", pa.array(reach))
    return run


def _compare(pivots: dict, radii: dict, k: int):
    """The ``k`` nearest rows of one block for each row that asks, cell by cell; cells that are too far are skipped."""
    def run(asking: pa.Table, block: pa.Table) -> pa.Table:
        if not len(asking) or not len(block):
            return _answers(asking, np.zeros(0, int), *np.zeros((3, 0)))
        points, radius = (d[asking["label"][0].as_py()] for d in (pivots, radii))
        cell = block["cell"].to_numpy()
        order = np.argsort(cell, kind="stable")
        x, place = _matrix(block["other_x"], points.shape[1])[order], block["other"].to_numpy()[order]
        cells, starts = np.unique(cell[order], return_index=True)
        spans = list(zip(cells, starts, [*starts[1:], len(place)], strict=True))
        parts = []
        for start in range(0, len(asking), _BLOCK):
            some = asking.slice(start, _BLOCK)
            own, at, reach = _matrix(some["x"], points.shape[1]), some["place"].to_numpy(), some["reach"].to_numpy().copy()
            gap = _distances(own, points)
            nearest = np.maximum(gap - radius, (gap - gap.min(axis=1, keepdims=True)) / 2) - _SLACK * (1 + gap)
            best, near, compared = np.full((len(at), k), np.inf), np.full((len(at), k), -1), np.zeros(len(at), int)
            for cell, first, last in spans:
                for f in range(first, last, _BLOCK):
                    asks = np.flatnonzero(nearest[:, cell] <= reach)
                    if not len(asks):
                        break
                    other = place[f:min(last, f + _BLOCK)]
                    away = _distances(own[asks], x[f:min(last, f + _BLOCK)])
                    away[at[asks, None] == other] = np.inf
                    compared[asks] += len(other)
                    closer = away.min(axis=1) <= best[asks, -1]
                    asks, away = asks[closer], np.concatenate([best[asks[closer]], away[closer]], axis=1)
                    names = np.concatenate([near[asks], np.broadcast_to(other, (len(asks), len(other)))], axis=1)
                    order = np.lexsort((names, away))[:, :k]
                    best[asks], near[asks] = np.take_along_axis(away, order, axis=1), np.take_along_axis(names, order, axis=1)
                    reach[asks] = np.minimum(reach[asks], best[asks, -1])
            row, col = np.nonzero(np.isfinite(best))
            parts.append(_answers(some, row, near[row, col], best[row, col], np.where(col == 0, compared[row], 0)))
        return pa.concat_tables(parts)
    return run


def _answers(asking: pa.Table, row: np.ndarray, near: np.ndarray, gap: np.ndarray, compared: np.ndarray) -> pa.Table:
    return pa.table({"label": asking["label"].take(pa.array(row)), "place": asking["place"].take(pa.array(row)),
                     "near": near.astype(np.int64), "gap": gap, "compared": compared.astype(np.int64)})


def nearest_places(ranked: DataFrame, label: str, features: Sequence[str], k: int = 5, place: str = "_rank") -> DataFrame:
    """The ``k`` nearest other rows of its class for every row, by Euclidean distance.

    ``place`` numbers the rows of each class in random order from 1; ``ranked``
    must be a stored table, so that a recomputed task sees the same numbers.
    Features must be finite.  Returns the label, ``place``, ``near`` (the places
    of the neighbours, nearest first, ties by place), which is shorter than ``k``
    only where the class is too small, and ``compared``, the number of rows that
    were compared.  A row that is alone in its class has no result.

    Pivots reach the driver and all tasks: the square root of the rows.
    """
    spark, width = ranked.sparkSession, len(features)
    make_package_importable(spark)
    kind = ranked.schema[label].dataType.simpleString()
    rows = ranked.select(F.col(label).alias("label"), F.col(place).cast("long").alias("place"),
                         F.array(*[F.col(c).cast("double") for c in features]).alias("x"))
    sizes = {r[0]: r[1] for r in rows.groupBy("label").count().collect()}
    chosen = F.lit(False)
    for c, n in sizes.items():
        chosen = chosen | ((F.col("label") == F.lit(c)) & (F.col("place") <= ceil(sqrt(n))))
    pivots: dict = {}
    for r in rows.where(chosen).orderBy("place").collect():
        pivots.setdefault(r["label"], []).append(r["x"])
    pivots = {c: np.array(p) for c, p in pivots.items()}

    schema = f"label {kind}, place long, x array<double>"
    placed = persist_result(spark, rows.mapInArrow(_place(pivots), f"{schema}, cell long, away double"), "neighbours", "cells")
    cells = placed.groupBy("label", "cell").agg(F.max("away").alias("radius"), F.ceil(F.count("*") / _BLOCK).alias("blocks"))
    radii = {c: np.full(len(p), -1.0) for c, p in pivots.items()}
    for r in cells.collect():
        radii[r["label"]][r["cell"]] = r["radius"]
    dealt = placed.join(cells.drop("radius"), ["label", "cell"]).withColumn("block", F.pmod(F.xxhash64("place"), "blocks"))
    bounded = persist_result(spark, dealt.groupBy("label", "cell", "block").applyInArrow(
        _bound(k, width), f"{schema}, cell long, away double, reach double"), "neighbours", "bounded")

    # Every part of a class meets every part, so a row travels as often as there are parts, however many cells it needs.
    parts = F.lit(1)
    for c, n in sizes.items():
        parts = F.when(F.col("label") == F.lit(c), max(ceil(n / _PART), min(4, ceil(n / _BLOCK)))).otherwise(parts)
    own, every = F.pmod("place", parts).cast("int"), F.explode(F.sequence(F.lit(0), parts - 1))
    questions = bounded.select("label", own.alias("turn"), every.alias("part"), "place", "x", "reach")
    answers = bounded.select("label", every.alias("turn"), own.alias("part"), "cell", F.col("place").alias("other"), F.col("x").alias("other_x"))
    keys = ["label", "turn", "part"]
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    found = questions.repartition(tasks, *keys).groupBy(*keys).cogroup(answers.repartition(tasks, *keys).groupBy(*keys)) \
        .applyInArrow(_compare(pivots, radii, k), f"label {kind}, place long, near long, gap double, compared long")
    order = Window.partitionBy("label", "place").orderBy("gap", "near")
    all_compared = F.sum("compared").over(Window.partitionBy("label", "place"))
    return found.withColumn("compared", all_compared).withColumn("_n", F.row_number().over(order)).where(F.col("_n") <= k) \
        .groupBy("label", "place").agg(F.transform(F.sort_array(F.collect_list(F.struct("_n", "near"))), lambda s: s["near"]).alias("near"),
                                       F.first("compared").alias("compared")) \
        .select(F.col("label").alias(label), F.col("place").alias(place), "near", "compared")
