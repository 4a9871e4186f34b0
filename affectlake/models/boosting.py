"""Softmax gradient-boosted trees, grown by tasks that keep their rows and share sums.

All rounds run in one barrier stage.  Each task holds a part of the training
rows as small bin numbers.  A round grows one tree for each class, level by
level: every task sums the gradients of its rows by node, feature and bin, and
the tasks exchange these sums, so all of them choose the same splits.  What is
exchanged depends on the depth, the features and the bins, not on the rows.
A lost executor restarts the stage, which gives the same trees again.
"""

from __future__ import annotations

import os
from base64 import b64decode, b64encode
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property
from itertools import chain
from math import ceil, prod
from mmap import mmap
from multiprocessing import get_context
from multiprocessing.connection import Connection

import numpy as np
import pyarrow as pa
from pyspark import BarrierTaskContext
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from affectlake.models import core
from affectlake.operators.sampling import uniform_draw
from affectlake.session import make_package_importable, run_folder

#: Tasks exchange sums at every level of every tree and wait about a second each time.
ROWS_A_TASK = 2_000_000
_NODES = "round int, node int, feature int, threshold double, below int, value double, gain double, rows double"
_SCORED_AT_ONCE = 512
_EXPLAINED_AT_ONCE = 1 << 14
_CELLS = 2_000_000
#: Values of cases that are computed together, so that they stay in fast memory.
_CASES_AT_ONCE = 1 << 17
#: Computing a leaf's values for a row takes about as long as for so many cases together.
_CASES_A_ROW = 32
_SUMMED_AT_ONCE = 1 << 15
_ROWS_AT_ONCE = 1 << 15
_NODES_AT_ONCE = 32
#: Sums of a level that are kept for the next one, at most.
_KEPT_SUMS = 1 << 22
#: Gradients are rounded to this part of one.
_STEPS = 2.0**30
_CELLS_A_HELPER = 50_000
_CELLS_A_SEARCHER = 400_000


@dataclass
class BoostingParams:
    """Settings of a booster; ``validation_fraction`` of the rows choose the best round by accuracy."""

    rounds: int = 100
    depth: int = 5
    rate: float = 0.1
    row_sample: float = 1.0
    col_sample: float = 1.0
    min_child_weight: float = 1.0
    min_gain: float = 0.0
    l1: float = 0.0
    l2: float = 1.0
    validation_fraction: float = 0.0
    bins: int = 64
    seed: int = 42


# Presets of each trained booster: rounds, depth, rate, sampling, leaf size and penalties.
EEG_PILOT = BoostingParams(rounds=300, depth=6, rate=0.1)
EEG_FINAL = BoostingParams(rounds=1200, depth=14, rate=0.02, row_sample=0.9, col_sample=0.9, min_child_weight=2,
                           min_gain=0.1, l1=0.4, l2=1.6)
GAZE_BOOSTING = BoostingParams(rounds=200, depth=4, rate=0.1, l1=0.5)
GAZE_CATEGORICAL = BoostingParams(rounds=150, depth=6, rate=0.1, validation_fraction=0.15)
ENSEMBLE_BOOSTING = BoostingParams(rounds=400, depth=6, rate=0.05, row_sample=0.8, col_sample=0.8)


def _softmax(margins: np.ndarray) -> np.ndarray:
    """Probabilities along the last axis."""
    e = np.exp(margins - margins.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def _alone() -> bool:
    """Whether the barrier stage has one task."""
    return len(BarrierTaskContext.get().getTaskInfos()) == 1


def _over_all_tasks(own: np.ndarray) -> np.ndarray:
    """The sum of an array over the tasks of the barrier stage."""
    if _alone():
        return own
    parts = BarrierTaskContext.get().allGather(b64encode(own.astype(np.float64).tobytes()).decode())
    return np.sum([np.frombuffer(b64decode(p)) for p in parts], axis=0).reshape(own.shape)


def _pull(slopes: np.ndarray, params: BoostingParams) -> np.ndarray:
    """Gradient sums, drawn towards zero by the L1 penalty."""
    return np.sign(slopes) * np.maximum(np.abs(slopes) - params.l1, 0)


def _strength(sums: np.ndarray, params: BoostingParams) -> np.ndarray:
    """How much rows with these gradient and curvature sums lower the loss as one leaf, times four."""
    pull = np.abs(sums[0])
    pull -= params.l1
    pull += np.abs(pull)  # twice what the penalty leaves, or 0
    pull *= pull
    pull /= sums[1] + max(params.l2, 1e-9)
    return pull


def _better_splits(below: np.ndarray, total: np.ndarray, least: np.ndarray, params: BoostingParams) -> tuple[np.ndarray, ...]:
    """The nodes with a split of more than the ``least`` gain: node, and of its best split gain, feature, last bin below and sums below.

    ``below`` has the sums up to each bin: 2 x features x nodes x bins.
    """
    above = total[:, None, :, None] - below
    gain = _strength(below, params)
    gain += _strength(above, params)
    weight = max(params.min_child_weight, 1e-9)  # nothing is above the last bin
    gain *= (below[1] >= weight) & (above[1] >= weight)
    most = gain.max(axis=2)
    feature = most.argmax(axis=0)
    most = np.maximum(most[feature, np.arange(len(feature))] - _strength(total, params), 0) / 4
    node = np.flatnonzero(most > least)
    feature = feature[node]
    cut = gain[feature, node].argmax(axis=1)
    return node, most[node], feature, cut, below[:, feature, node, cut]


def _summed(bins: np.ndarray, row: np.ndarray, node: np.ndarray, slopes: list[np.ndarray], nodes: int, count: int) -> np.ndarray:
    """Sums of the slopes up to each bin: 2 x features x nodes x bins.

    A few thousand rows at a time are summed for all features, so that they stay
    in fast memory; where there are many nodes, rows come in their order.
    """
    sums = np.zeros((2, len(bins), nodes, count))
    for k in range(0, len(row), _ROWS_AT_ONCE):
        own, first = row[k:k + _ROWS_AT_ONCE], node[k:k + _ROWS_AT_ONCE]
        low, high = first.min(), first.max() + 1
        first, size = (first - low) * count, (high - low) * count
        cell, some = np.empty_like(first), [s[k:k + _ROWS_AT_ONCE] for s in slopes]
        for i, values in enumerate(bins):
            np.add(first, values.take(own, mode="clip"), out=cell)
            for into, slope in zip(sums, some, strict=True):
                into[i, low:high] += np.bincount(cell, slope, size).reshape(-1, count)
    sums = _over_all_tasks(sums)
    return np.cumsum(sums, axis=3, out=sums)


def _search(bins: np.ndarray, entry: np.ndarray, row: np.ndarray, place: np.ndarray, slopes: np.ndarray, total: np.ndarray,
            params: BoostingParams, parents: tuple | None = None, team: _Team | None = None) -> tuple[tuple[np.ndarray, ...], tuple | None]:
    """Gain, feature, last bin below and sums below of each node's best split, looking at a few features at a time.

    ``bins`` has one row for each feature.  A node with less than twice the
    least weight of a child can't be split and is left out.  ``parents`` are the
    sums of the level above, as this function returns them, and the column of
    each pair's parent there: only the smaller node of a pair is then summed, and
    the other has what is left.  A ``team`` shares the features among its processes.
    """
    nodes, start = total.shape[1], 0
    if team:
        start, bins = team.part(bins)
    found = np.zeros(nodes), np.zeros(nodes, np.int64), np.zeros(nodes, np.int64), np.zeros((2, nodes))
    heavy = total[1] > 1.999 * params.min_child_weight  # leaves room for rounding
    if not heavy.any():
        return found, None
    if parents:
        sizes = (np.bincount(place, minlength=nodes) if _alone() else total[1]).reshape(-1, 2)
        pairs = np.flatnonzero(heavy.reshape(-1, 2).any(axis=1))
        small = 2 * pairs + sizes[pairs].argmin(axis=1)
        other = small ^ 1
        rest = np.flatnonzero(heavy[other])
        searched = np.concatenate([small, other[rest]])
        above, column = parents[0], parents[1][pairs[rest]]
    else:
        small = searched = np.flatnonzero(heavy)
    at = np.full(nodes, -1)
    at[small] = np.arange(len(small))
    first = at.take(place, mode="clip")
    used = np.flatnonzero(first >= 0)
    of = entry.take(used, mode="clip")
    curves = slopes[1].take(of, mode="clip")
    if not curves.all():  # some rows take no part in this round
        taking = np.flatnonzero(curves)
        used, of, curves = used.take(taking, mode="clip"), of.take(taking, mode="clip"), curves.take(taking, mode="clip")
    first = first.take(used, mode="clip")
    if len(small) > _NODES_AT_ONCE:
        order = first.astype(np.min_scalar_type(len(small))).argsort(kind="stable")
        first, used, of, curves = (v.take(order, mode="clip") for v in (first, used, of, curves))
    row, slopes = of if row is entry else row.take(used, mode="clip"), [slopes[0].take(of, mode="clip"), curves]
    total = total[:, searched]
    # An exchange between tasks takes far longer than the sums, so several tasks share those of all features at once.
    size = max(1, _SUMMED_AT_ONCE // (len(searched) * params.bins)) if _alone() else len(bins)
    keep = [] if len(searched) * len(bins) * params.bins <= _KEPT_SUMS else None
    best = tuple(np.zeros(f.shape[:-1] + (len(searched),), f.dtype) for f in found)
    for k in range(0, len(bins), size):
        below = _summed(bins[k:k + size], row, first, slopes, len(small), params.bins)
        if parents:
            whole = _features(above, k, k + size).take(column, axis=2)
            whole -= below[:, :, rest]
            below = np.concatenate([below, whole], axis=2)
        if keep is not None:
            keep.append(below)
        better, gain, feature, cut, under = _better_splits(below, total, best[0], params)
        for into, value in zip(best, (gain, feature + start + k, cut, under), strict=True):
            into[..., better] = value
    if team:
        best = team.best(best)
    for into, value in zip(found, best, strict=True):
        into[..., searched] = value
    at[searched] = np.arange(len(searched))
    return found, None if keep is None else (keep, at)


def _features(blocks: list[np.ndarray], start: int, end: int) -> np.ndarray:
    """The sums of some features from blocks of neighbouring features."""
    parts, first = [], 0
    for b in blocks:
        last = first + b.shape[1]
        if first < end and last > start:
            parts.append(b[:, max(0, start - first):end - first])
        first = last
    return parts[0] if len(parts) == 1 else np.concatenate(parts, axis=1)


def _grow(bins: np.ndarray, slopes: np.ndarray, counted: np.ndarray, params: BoostingParams,
          team: _Team | None = None) -> tuple[np.ndarray, np.ndarray]:
    """One tree for each class from its rows' gradients and curvatures (2 x classes x rows).

    ``bins`` has one row for each feature.
    Returns the nodes (feature, cut, first child, value, gain, ``counted`` rows;
    a class's root has its number) and the value that each class adds to each row.
    """
    _, classes, rows = slopes.shape
    # Sums of rounded slopes are exact in any order.  Curvatures are rounded up: one above 0 marks a row that takes part.
    slopes = np.stack([np.rint(slopes[0] * _STEPS), np.ceil(slopes[1] * _STEPS)]) / _STEPS
    total = _over_all_tasks(slopes.sum(axis=2))
    slopes, cells = slopes.reshape(2, -1), bins.ravel()
    entry = np.arange(classes * rows)
    row = entry if classes == 1 else np.tile(np.arange(rows), classes)
    place = np.repeat(np.arange(classes), rows)
    added, levels, counts, splits, known, parents = np.zeros(classes * rows), [], [], [], 0, None
    for depth in range(params.depth + 1):
        nodes = total.shape[1]
        value = -params.rate * _pull(total[0], params) / np.maximum(total[1] + params.l2, 1e-9)
        known += nodes
        gain, feature, cut = np.zeros(nodes), np.zeros(nodes, np.int64), np.zeros(nodes, np.int64)
        if depth < params.depth:
            (gain, feature, cut, below), sums = _search(bins, entry, row, place, slopes, total, params, parents, team)
        split = gain > max(params.min_gain, 1e-9)
        child = np.where(split, 2 * np.cumsum(split) - 2, -1)
        levels.append(np.stack([np.where(split, feature, -1), cut, np.where(split, child + known, -1), value,
                                np.where(split, gain, 0)]))
        stay = split.take(place, mode="clip")
        leave = np.flatnonzero(~stay)
        leaf = place.take(leave, mode="clip")
        added[entry.take(leave, mode="clip")] = value.take(leaf, mode="clip")
        counts.append(np.bincount(leaf, counted.take(row.take(leave, mode="clip"), mode="clip"), nodes))
        splits.append(split)
        if not split.any():
            break
        parents = sums and (sums[0], sums[1][split])
        stay = np.flatnonzero(stay)
        own, place = entry.take(stay, mode="clip"), place.take(stay, mode="clip")
        entry, row = own, own if row is entry else row.take(stay, mode="clip")
        at = (feature * rows).take(place, mode="clip")
        at += row
        place = child.take(place, mode="clip") + (cells.take(at, mode="clip") > cut.take(place, mode="clip"))
        total = np.stack([below[:, split], total[:, split] - below[:, split]], axis=2).reshape(2, -1)
    for above, split, own in zip(counts[-2::-1], splits[-2::-1], counts[:0:-1], strict=True):
        above[split] = own.reshape(-1, 2).sum(axis=1)
    nodes = np.vstack([np.concatenate(levels, axis=1), _over_all_tasks(np.concatenate(counts))])
    return nodes, added.reshape(classes, rows)


def _joined(trees: Sequence[np.ndarray]) -> np.ndarray:
    """The nodes of all classes' trees as one table: first the roots, then the other nodes of each tree."""
    roots, others, known = [], [], len(trees)
    for nodes in trees:
        nodes[2] += np.where(nodes[2] < 0, 0, known - 1)
        known += nodes.shape[1] - 1
        roots.append(nodes[:, :1])
        others.append(nodes[:, 1:])
    return np.concatenate(roots + others, axis=1)


class _Team:
    """The processes that grow one class's trees: each searches some features, and they agree on the best splits.

    The first of them is joined with each of the others by a pipe.
    """

    def __init__(self, place: int, size: int, pipes: list[Connection], alive: Callable[[], bool]):
        self.place, self.size, self.pipes, self.alive = place, size, pipes, alive

    def part(self, bins: np.ndarray) -> tuple[int, np.ndarray]:
        """The number of this process's first feature, and the rows of its features."""
        start, end = (len(bins) * k // self.size for k in (self.place, self.place + 1))
        return start, bins[start:end]

    def best(self, own: tuple[np.ndarray, ...]) -> tuple[np.ndarray, ...]:
        """Of what all processes found for each node, the split with the most gain; the first feature's if equal."""
        best = np.vstack(own)
        if self.place:
            self.pipes[0].send(best)
            best = _received(self.pipes[0], self.alive)
        else:
            for p in self.pipes:
                other = _received(p, self.alive)
                better = other[0] > best[0]
                best[:, better] = other[:, better]
            for p in self.pipes:
                p.send(best)
        return best[0], best[1].astype(np.int64), best[2].astype(np.int64), best[3:]


def _received(pipe: Connection, alive: Callable[[], bool]) -> object:
    """The next message, as long as those who may send it live."""
    while not pipe.poll(1):
        if not alive():
            raise RuntimeError("a process that grows trees has ended early")
    return pipe.recv()


def _shared(*shape: int) -> np.ndarray:
    """An array that processes started later share with this one."""
    return np.frombuffer(mmap(-1, 8 * prod(shape))).reshape(shape)


@contextmanager
def _grower(bins: np.ndarray, classes: int, params: BoostingParams) -> Iterator[Callable]:
    """:func:`_grow` for some columns; a large task grows its classes' trees side by side on all cores of the machine."""
    cores = len(os.sched_getaffinity(0))
    if cores == 1 or bins.size < _CELLS_A_HELPER or not _alone():
        yield lambda columns, slopes, counted: _grow(bins[columns], slopes, counted, params)
        return
    size = max(1, min(cores // classes, bins.size // _CELLS_A_SEARCHER, len(bins) // 2))
    slopes, counted, added = _shared(2, classes, bins.shape[1]), _shared(bins.shape[1]), _shared(classes, bins.shape[1])
    fork, task, started, asked = get_context("fork"), os.getpid(), [], {}

    def grown(c: int, team: _Team | None, columns: np.ndarray) -> np.ndarray:
        nodes, own = _grow(bins[columns], slopes[:, c:c + 1], counted, params, team)
        if team is None or not team.place:
            added[c] = own[0]
        return nodes

    def serve(c: int, team: _Team | None, asked: Connection) -> None:
        """Grow trees for the task, as long as it lives."""
        while os.getppid() == task:
            if asked.poll(1):
                nodes = grown(c, team, asked.recv())
                asked.send(None if team and team.place else nodes)

    def all_live() -> bool:
        return all(p.is_alive() for p in started) if os.getpid() == task else os.getppid() == task

    try:
        teams = {}
        for c in range(classes):
            pipes = [fork.Pipe() for _ in range(size - 1)]
            for k in range(size):
                own = [p for p, _ in pipes] if k == 0 else [pipes[k - 1][1]]
                teams[c, k] = _Team(k, size, own, all_live) if size > 1 else None
        for (c, k), team in teams.items():
            if (c, k) != (0, 0):
                asked[c, k], own = fork.Pipe()
                started.append(fork.Process(target=serve, args=(c, team, own), daemon=True))
                started[-1].start()

        def grow(columns: np.ndarray, own_slopes: np.ndarray, own_counted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            slopes[:], counted[:] = own_slopes, own_counted
            for pipe in asked.values():
                pipe.send(columns)
            trees = {(0, 0): grown(0, teams[0, 0], columns)} | {key: _received(pipe, all_live) for key, pipe in asked.items()}
            return _joined([trees[c, 0] for c in range(classes)]), added
        yield grow
    finally:
        for process in started:
            process.terminate()
            process.join()


def _boost(edges: np.ndarray, classes: int, params: BoostingParams):
    """The task function: rows in, and from the first task the nodes of all trees out."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width = len(edges)
        binned, others = [np.zeros((width, 0), np.uint8)], [np.zeros((4, 0))]
        for b in batches:  # only the bins of a batch are kept, one byte for each feature
            x = np.asarray(b.column("x").flatten()).reshape(-1, width)
            binned.append(np.stack([np.searchsorted(e, v, side="right").astype(np.uint8) for e, v in zip(edges, x.T, strict=True)]))
            others.append(np.stack([b.column(c).to_numpy(zero_copy_only=False).astype(float) for c in ("label", "weight", "valid", "draw")]))
        bins = np.concatenate(binned, axis=1)
        label, weight, valid, draw = np.concatenate(others, axis=1)
        label, valid = label.astype(np.int64), valid.astype(bool)
        truth = (label == np.arange(classes)[:, None]).astype(float)
        margins, slopes, trees, hits = np.zeros(truth.shape), np.empty((2, *truth.shape)), [], []
        with _grower(bins, classes, params) as grow:
            for r in range(params.rounds):
                chance = np.random.default_rng([params.seed, r])
                columns = np.sort(chance.permutation(width)[:ceil(params.col_sample * width)])
                taken = (draw + chance.random()) * (2 * r + 1) * 7919 % 1 < params.row_sample  # a new order of the rows' draws
                p = _softmax(margins.T).T
                np.subtract(p, truth, out=slopes[0])
                np.maximum(2 * p * (1 - p), 1e-16, out=slopes[1])
                slopes *= weight * taken * ~valid
                nodes, added = grow(columns, slopes, (taken & ~valid).astype(float))
                margins += added
                feature = np.where(nodes[0] < 0, -1, columns[nodes[0].astype(int)])
                nodes[1] = np.where(feature < 0, 0, edges[feature, np.minimum(nodes[1].astype(int), edges.shape[1] - 1)])
                nodes[0] = feature
                trees.append(nodes)
                hits.append(((margins.argmax(axis=0) == label) & valid).sum())
        rounds = int(np.argmax(_over_all_tasks(np.array(hits, float)))) + 1 if params.validation_fraction else params.rounds
        if BarrierTaskContext.get().partitionId() == 0:
            for r, nodes in enumerate(trees[:rounds]):
                n = nodes.shape[1]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(n, r, np.int32)), pa.array(np.arange(n, dtype=np.int32)), pa.array(nodes[0].astype(np.int32)),
                     pa.array(nodes[1]), pa.array(nodes[2].astype(np.int32)), pa.array(nodes[3]), pa.array(nodes[4]), pa.array(nodes[5])],
                    [f.split()[0] for f in _NODES.split(", ")])
    return run


def _case_numbers(takes: np.ndarray) -> np.ndarray:
    """Leaves x rows: which features take the path, as bits; the first feature is the highest."""
    out = np.zeros((len(takes), takes.shape[2]), np.uint32)
    for j in range(takes.shape[1]):
        out += out
        out += takes[:, j]
    return out.astype(np.intp)


def _case_products(share: np.ndarray, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each case of some features taking a leaf's path or not: the product of their factors at each point.

    Also the same for each feature, with its factor replaced by the change when
    it becomes known.  The first feature is the highest bit of a case's number.
    """
    leaves, many = share.shape
    takes = np.array([[0.0], [1.0]])
    factor = share[..., None, None] * (1 - points) + takes * points
    change = (takes - share[..., None, None]) / factor
    product = np.ones((leaves, 1, len(points)))
    for j in range(many):
        product = (product[:, :, None] * factor[:, j, None]).reshape(leaves, -1, len(points))
    bit = np.arange(1 << many) >> np.arange(many)[::-1, None] & 1
    return product, product[:, None] * change[:, np.arange(many)[:, None], bit]


def _case_values(share: np.ndarray, value: np.ndarray, points: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Leaves x features x cases: the Shapley values that each leaf adds, for the first half of the features and for the others.

    The halves meet in matrix products.  For the others, they change places in a case's number.
    """
    leaves, many = share.shape
    (first, own_first), (last, own_last) = (_case_products(s, points) for s in (share[:, :many // 2], share[:, many // 2:]))
    scale = weights * value[:, None, None]
    return tuple((own.reshape(leaves, own.shape[1] * own.shape[2], len(points)) @ (other * scale).swapaxes(1, 2)).reshape(leaves, own.shape[1], 1 << many)
                 for own, other in ((own_first, last), (own_last, first)))


@dataclass
class BoostedTreesModel:
    """Fitted trees as one table of nodes, ordered by round and node."""

    classes: list
    features: list
    nodes: pa.Table

    @cached_property
    def _trees(self) -> dict[str, np.ndarray]:
        t = {c: self.nodes[c].to_numpy() for c in self.nodes.column_names}
        first = np.searchsorted(t["round"], np.arange(self.rounds))
        t["below"] = np.where(t["feature"] < 0, -1, t["below"] + first[t["round"]])
        t["roots"] = (first[:, None] + np.arange(len(self.classes))).ravel()
        return t

    @property
    def rounds(self) -> int:
        return int(self.nodes["round"][-1].as_py()) + 1

    def _paths(self, x: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """The nodes where the rows stand in all trees, and where they go next, until none moves."""
        t, rows = self._trees, np.arange(len(x))[:, None]
        at = np.broadcast_to(t["roots"], (len(x), len(t["roots"])))
        while True:
            feature = t["feature"][at]
            to = np.where(feature < 0, at, t["below"][at] + ~(x[rows, feature] < t["threshold"][at]))
            yield at, to
            if (to == at).all():
                return
            at = to

    def staged_margins(self, x: np.ndarray) -> np.ndarray:
        """Rows x rounds x classes: the sum of the trees up to each round."""
        for _, leaf in self._paths(x):
            pass
        return np.cumsum(self._trees["value"][leaf].reshape(len(x), self.rounds, -1), axis=1)

    @cached_property
    def _limits(self) -> list[np.ndarray]:
        """The thresholds of each feature, ascending."""
        t = self._trees
        return [np.unique(t["threshold"][t["feature"] == f]) for f in range(len(self.features))]

    def _ranks(self, feature: int, values: np.ndarray) -> np.ndarray:
        """How many thresholds of a feature are not above each value; NaN is above all."""
        return np.searchsorted(self._limits[feature], values, side="right").astype(np.uint16)

    @cached_property
    def _leaves(self) -> list[dict[str, np.ndarray]]:
        """All leaves, by the number of different features on the way to them.

        For each such feature: the share of training rows that its splits send
        on towards the leaf, and the ranks (from ``low`` to below ``high``) with
        which a row takes that way.
        """
        t = self._trees
        inner = np.flatnonzero(t["feature"] >= 0)
        parent = np.full(len(t["feature"]), -1)
        parent[t["below"][inner]] = parent[t["below"][inner] + 1] = inner
        rank = np.zeros(len(t["feature"]), np.uint16)
        for f in range(len(self.features)):
            of = t["feature"] == f
            rank[of] = self._ranks(f, t["threshold"][of])
        leaf = np.flatnonzero(t["feature"] < 0)
        at, owner, steps = leaf.copy(), np.arange(len(leaf)), []
        root = leaf.copy()
        while len(at):
            up = parent[at]
            root[owner[up < 0]] = at[up < 0]
            at, owner, up = at[up >= 0], owner[up >= 0], up[up >= 0]
            steps.append((owner, t["feature"][up], rank[up], at == t["below"][up], t["rows"][at] / t["rows"][up]))
            at = up
        owner, feature, rank, under, share = (np.concatenate(c) for c in zip(*steps, strict=True))
        key, part = np.unique(owner * len(self.features) + feature, return_inverse=True)
        high, low, shares = np.full(len(key), np.iinfo(np.uint16).max, np.uint16), np.zeros(len(key), np.uint16), np.ones(len(key))
        np.minimum.at(high, part[under], rank[under])
        np.maximum.at(low, part[~under], rank[~under])
        np.multiply.at(shares, part, share)
        owner, feature = np.divmod(key, len(self.features))
        several = np.bincount(owner, minlength=len(leaf))
        out = []
        for many in np.unique(several):
            of, leaves = several[owner] == many, int((several == many).sum())
            some = {n: v[of].reshape(leaves, many) for n, v in {"feature": feature, "high": high, "low": low, "share": shares}.items()}
            some["value"] = t["value"][leaf[several == many]]
            some["class"] = np.searchsorted(t["roots"], root[several == many]) % len(self.classes)
            out.append(some)
        return out

    def contributions(self, x: np.ndarray) -> np.ndarray:
        """Rows x classes x (features and a base): Shapley values that add up to the margins.

        A feature's value is the change in the expected margin when the feature
        becomes known, averaged over all orders.  Splits on unknown features
        average both branches by their training rows.  For one leaf that average
        is the integral over t from 0 to 1 of a product with one factor for each
        other feature on its path: t if the row takes the path, plus the share of
        training rows times 1 - t.  Gauss-Legendre points give it exactly.

        What a leaf adds depends only on which of its features take the path, so
        it is computed once for each such case and looked up for the rows, unless
        there are far more cases than rows.
        """
        classes, width = len(self.classes), x.shape[1] + 1
        parts = np.zeros((classes * width, len(x)))
        ranks = np.stack([self._ranks(f, v) for f, v in enumerate(x.T)])
        for group in self._leaves:
            many = group["feature"].shape[1]
            base = group["value"] * group["share"].prod(axis=1)
            parts += np.bincount(group["class"] * width + width - 1, base, classes * width)[:, None]
            if not many:
                continue
            points, weights = np.polynomial.legendre.leggauss((many + 1) // 2)
            points, weights = (points + 1) / 2, weights / 2
            cases = 1 << many
            looked_up = cases <= _CASES_A_ROW * len(x)
            size = max(1, min(_CELLS // (len(x) * many), _CASES_AT_ONCE // (cases * many) if looked_up else len(base)))
            for k in range(0, len(base), size):
                feature, high, low, share, value = (group[n][k:k + size] for n in ("feature", "high", "low", "share", "value"))
                takes = ranks[feature] - low[..., None] < (high - low)[..., None]  # a rank below ``low`` wraps around
                place = group["class"][k:k + size, None] * width + feature
                if looked_up:
                    first, last = (_case_numbers(t) for t in (takes[:, :many // 2], takes[:, many // 2:]))
                    orders = (first << many - many // 2) + last, (last << many // 2) + first
                    added = (chain(one.take(i, axis=1, mode="clip"), other.take(j, axis=1, mode="clip"))
                             for one, other, i, j in zip(*_case_values(share, value, points, weights), *orders, strict=True))
                else:
                    added = np.zeros(takes.shape)
                    for t, weight in zip(points, weights, strict=True):
                        factor = share[..., None] * (1 - t) + takes * t
                        added += weight * factor.prod(axis=1, keepdims=True) / factor
                    added *= (takes - share[..., None]) * value[:, None, None]
                for where, leaf in zip(place.tolist(), added, strict=True):
                    for f, own in zip(where, leaf, strict=True):
                        parts[f] += own
        return np.ascontiguousarray(parts.T).reshape(len(x), classes, width)

    def with_output(self, df: DataFrame, name: str, kind: str, compute, features_col: str = core.FEATURES_COL,
                    at_once: int = _SCORED_AT_ONCE) -> DataFrame:
        """Add a column that ``compute`` gives for blocks of feature rows as (nested) lists of doubles."""
        make_package_importable(df.sparkSession)

        @F.arrow_udf(kind)
        def apply(vectors: pa.Array) -> pa.Array:
            if not len(vectors):
                return pa.array([], _arrow_type(kind))
            x = np.asarray(vectors.flatten(), dtype=float).reshape(len(vectors), -1)
            blocks = [compute(self, x[k:k + at_once]) for k in range(0, len(x), at_once)]
            out = np.concatenate(blocks)
            column = pa.array(out.ravel())
            for depth in range(out.ndim - 1, 0, -1):
                many = int(np.prod(out.shape[:depth]))
                column = pa.ListArray.from_arrays(pa.array(np.arange(many + 1, dtype=np.int32) * out.shape[depth]), column)
            return column
        return df.withColumn(name, apply(vector_to_array(F.col(features_col))))

    def transform(self, df: DataFrame, features_col: str = core.FEATURES_COL) -> DataFrame:
        return core.with_prediction(self.with_output(
            df, "probability", "array<double>", lambda m, x: _softmax(m.staged_margins(x)[:, -1]), features_col))

    def feature_importances(self) -> list[float]:
        """Mean gain of each feature's splits, 0 for a feature without any."""
        t, width = self._trees, len(self.features)
        used = t["feature"] >= 0
        n = np.bincount(t["feature"][used], minlength=width)
        return (np.bincount(t["feature"][used], t["gain"][used], width) / np.maximum(1, n)).tolist()

    def save(self, path: str) -> None:
        SparkSession.getActiveSession().createDataFrame(self.nodes).write.mode("overwrite").parquet(f"{path}/trees")
        core.write_meta(path, {"kind": "boosted_trees", "classes": self.classes, "features": self.features})

    @staticmethod
    def load(path: str) -> BoostedTreesModel:
        meta = core.read_meta(path)
        return BoostedTreesModel(meta["classes"], meta["features"], _read_nodes(SparkSession.getActiveSession(), f"{path}/trees"))


def _arrow_type(kind: str) -> pa.DataType:
    return pa.list_(_arrow_type(kind[6:-1])) if kind.startswith("array<") else pa.float64()


def _read_nodes(spark: SparkSession, path: str) -> pa.Table:
    return spark.read.parquet(path).toArrow().sort_by([("round", "ascending"), ("node", "ascending")])


def _bin_edges(rows: DataFrame, width: int, bins: int) -> np.ndarray:
    """For each feature, ascending values between its bins, from approximate quantiles of all rows."""
    shares = [k / bins for k in range(1, bins)]
    found = rows.agg(*[F.percentile_approx(F.nanvl(F.col("x")[k], F.lit(None)), shares, 10_000).alias(f"q{k}")
                       for k in range(width)]).first()
    edges = np.full((width, bins - 1), np.inf)
    for k, values in enumerate(found):
        distinct = np.unique(values or [])
        edges[k, :len(distinct)] = distinct
    return edges


def fit_boosting(train: DataFrame, label_col: str, classes: Sequence, params: BoostingParams,
                 id_cols: Sequence[str] = ("row_id",), weight_col: str | None = None,
                 features_col: str = core.FEATURES_COL, features: Sequence[str] = (),
                 rows_a_task: int = ROWS_A_TASK) -> BoostedTreesModel:
    """Fit on ``train``, whose label column holds class indices 0..K-1.

    The number of tasks grows with the rows; all of them must run at once.  NaN
    features count as larger than any number.
    """
    spark = train.sparkSession
    make_package_importable(spark)
    rows = train.select(
        vector_to_array(F.col(features_col)).alias("x"), F.col(label_col).cast("double").alias("label"),
        (F.col(weight_col) if weight_col else F.lit(1.0)).cast("double").alias("weight"),
        (uniform_draw(params.seed, "validation", *id_cols) < params.validation_fraction).alias("valid"),
        uniform_draw(params.seed, "rows", *id_cols).alias("draw")).cache()
    width, n = len(rows.first()["x"]), rows.count()
    edges = _bin_edges(rows, width, params.bins)
    tasks = rows.repartition(ceil(n / rows_a_task), "draw").sortWithinPartitions("draw")
    path = f"{run_folder(spark, 'boosted_trees')}/nodes"
    tasks.mapInArrow(_boost(edges, len(classes), params), _NODES, barrier=True).write.parquet(path)
    rows.unpersist()
    return BoostedTreesModel(list(classes), list(features) or [f"x{k}" for k in range(width)], _read_nodes(spark, path))


def staged_probabilities(model: BoostedTreesModel, df: DataFrame, features_col: str = core.FEATURES_COL) -> DataFrame:
    """``df`` plus ``staged``: the class probabilities after each boosting round."""
    return model.with_output(df, "staged", "array<array<double>>", lambda m, x: _softmax(m.staged_margins(x)), features_col)


def margins(model: BoostedTreesModel, df: DataFrame, features_col: str = core.FEATURES_COL) -> DataFrame:
    """``df`` plus ``margins``: each class's score before it becomes a probability."""
    return model.with_output(df, "margins", "array<double>", lambda m, x: m.staged_margins(x)[:, -1], features_col)


def attributions(model: BoostedTreesModel, df: DataFrame, features_col: str = core.FEATURES_COL) -> DataFrame:
    """``df`` plus ``parts``: for each class, each feature's Shapley value in its margin, and last the base."""
    return model.with_output(df, "parts", "array<array<double>>", BoostedTreesModel.contributions, features_col, _EXPLAINED_AT_ONCE)
