import itertools
import random
import time

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors

from affectlake.models import boosting, core


@pytest.fixture(scope="module")
def points(spark):
    rng = random.Random(5)
    rows = []
    for i in range(240):
        a, b, c = (rng.uniform(-1, 1) for _ in range(3))
        rows.append((i, float((a > 0) + (a > 0 and b > 0)), [a, b, float("nan") if i % 40 == 7 else c]))
    table = spark.createDataFrame(rows, "row_id long, label double, x array<double>")
    return core.assemble(table.selectExpr("row_id", "label", "x[0] a", "x[1] b", "x[2] c"), ["a", "b", "c"])


def _first_split(rows):
    """The best cut of one feature for class 0 against the rest, by trying all of them."""
    label, x = np.array([r.label for r in rows]), np.array([list(r.features) for r in rows])
    slope, curve = 1 / 3 - (label == 0), np.full(len(rows), 4 / 9)

    def strength(some):
        return slope[some].sum()**2 / (curve[some].sum() + 1)
    return max((strength(x[:, f] < v) + strength(~(x[:, f] < v)) - strength(slope < 9), f, v)
               for f, v in itertools.product(range(3), x[~np.isnan(x).any(axis=1)].ravel().tolist())
               if min((x[:, f] < v).sum(), (~(x[:, f] < v)).sum()) >= 3)


def test_first_split_is_the_best_of_all(points):
    params = boosting.BoostingParams(rounds=1, depth=1, bins=256)
    nodes = boosting.fit_boosting(points, "label", [0, 1, 2], params).nodes.to_pylist()
    gain, feature, _ = _first_split(points.collect())
    assert nodes[0]["feature"] == feature and nodes[0]["gain"] == pytest.approx(gain)


def test_more_tasks_grow_the_same_trees(points):
    params = boosting.BoostingParams(rounds=2, depth=2, row_sample=0.9, col_sample=0.7)
    one, three = (boosting.fit_boosting(points, "label", [0, 1, 2], params, rows_a_task=n).nodes for n in (1000, 80))
    assert one["feature"] == three["feature"] and one["threshold"] == three["threshold"]
    assert np.allclose(one["value"], three["value"])


def test_features_summed_in_turns_give_the_same_splits(monkeypatch):
    monkeypatch.setattr(boosting, "_alone", lambda: True)
    chance = np.random.default_rng(3)
    bins, params = chance.integers(0, 16, (7, 500), dtype=np.uint8), boosting.BoostingParams(depth=5, bins=16)
    slopes = np.stack([chance.normal(size=(2, 500)), chance.random((2, 500))])
    slopes[:, :, ::9] = 0  # rows that a round leaves out still get a value
    at_once, in_turns = [], []
    for size, found in ((1 << 20, at_once), (1, in_turns)):
        monkeypatch.setattr(boosting, "_SUMMED_AT_ONCE", size)
        found += boosting._grow(bins, slopes, np.ones(500), params)
    assert (at_once[0] == in_turns[0]).all() and (at_once[1] == in_turns[1]).all()
    assert (at_once[1][:, ::9] != 0).all()


def test_boosting_learns_and_parts_add_up_to_margins(points):
    model = boosting.fit_boosting(points, "label", [0, 1, 2], boosting.BoostingParams(rounds=30, depth=3))
    scored = boosting.attributions(model, model.transform(points)).collect()
    assert np.mean([r.prediction == r.label for r in scored]) > 0.97
    for r in scored:
        e = np.exp([sum(p) for p in r.parts])
        assert np.allclose(e / e.sum(), r.probability)
    a, b, c = model.feature_importances()
    assert min(a, b) > 10 * c


def _expected(nodes, at, x, known):
    """A tree's expected value when only some features of a row are known."""
    node = nodes[at]
    if node["feature"] < 0:
        return node["value"]
    left, right = (node["below"] + k for k in (0, 1))
    if node["feature"] in known:
        return _expected(nodes, left if x[node["feature"]] < node["threshold"] else right, x, known)
    n = [nodes[k]["rows"] for k in (left, right)]
    assert sum(n) == node["rows"]
    return sum(w * _expected(nodes, k, x, known) for w, k in zip(n, (left, right))) / sum(n)


def test_attributions_equal_all_orders_of_features(points):
    model = boosting.fit_boosting(points, "label", [0, 1, 2], boosting.BoostingParams(rounds=3, depth=5, row_sample=0.8, min_child_weight=0.1))
    trees = [[n for n in model.nodes.to_pylist() if n["round"] == r] for r in range(3)]
    for row in boosting.attributions(model, points.limit(30).unionByName(points.where("isnan(c)"))).collect():
        x = list(row.features)
        for c in range(3):
            def value(known):
                return sum(_expected(t, c, x, known) for t in trees)
            want = [np.mean([value(o[:o.index(f) + 1]) - value(o[:o.index(f)]) for o in itertools.permutations(range(3))])
                    for f in range(3)]
            assert np.allclose(row.parts[c], [*want, value(())], atol=1e-12)


def test_attributions_of_many_rows_look_up_what_equal_cases_share(spark):
    chance = np.random.default_rng(11)
    x = chance.normal(size=(4096, 12))
    rows = spark.createDataFrame([(i, float((v[:6] > 0).sum() % 2), Vectors.dense(v)) for i, v in enumerate(x[:2000])], ["row_id", "label", "features"])
    model = boosting.fit_boosting(rows, "label", [0, 1], boosting.BoostingParams(rounds=4, depth=9))

    def seconds(part):
        start = time.process_time()
        model.contributions(part)
        return time.process_time() - start
    every = model.contributions(x)
    assert np.allclose(every.sum(axis=2), model.staged_margins(x)[:, -1], atol=1e-12)
    assert np.allclose(every[:4], model.contributions(x[:4]), atol=1e-12)  # too few rows to look anything up
    assert min(seconds(x) for _ in range(3)) < 24 * min(seconds(x[:64]) for _ in range(3))  # of 64 times the rows


def test_trees_without_splits_only_have_a_base(points):
    model = boosting.fit_boosting(points, "label", [0, 1, 2], boosting.BoostingParams(rounds=2, depth=3, min_gain=1e9))
    row = boosting.margins(model, boosting.attributions(model, points)).first()
    assert [p[:3] for p in row.parts] == [[0.0] * 3] * 3 and np.allclose([p[3] for p in row.parts], row.margins)


def test_classes_grown_side_by_side_give_the_same_trees(monkeypatch):
    monkeypatch.setattr(boosting, "_alone", lambda: True)
    monkeypatch.setattr(boosting.os, "sched_getaffinity", lambda pid: {0, 1})  # fewer cores than classes
    chance = np.random.default_rng(8)
    bins, params = chance.integers(0, 16, (7, 600), dtype=np.uint8), boosting.BoostingParams(depth=6, bins=16)
    slopes = np.stack([chance.normal(size=(3, 600)), chance.random((3, 600))])
    found = []
    for least in (1 << 40, 0):
        monkeypatch.setattr(boosting, "_CELLS_A_HELPER", least)
        with boosting._grower(bins, 3, params) as grow:
            found.append(grow(np.arange(7), slopes, np.ones(600)))
    (nodes, added), (apart, added_apart) = found
    assert (added == added_apart).all()

    def tree(nodes, at):
        feature, cut, below, *rest = nodes[:, at]
        return [feature, cut, *rest, *([] if feature < 0 else [tree(nodes, int(below) + k) for k in (0, 1)])]
    assert nodes.shape == apart.shape and all(tree(nodes, c) == tree(apart, c) for c in range(3))


def test_sums_left_by_the_smaller_node_are_exact(monkeypatch):
    monkeypatch.setattr(boosting, "_alone", lambda: True)
    chance = np.random.default_rng(9)
    bins, params = chance.integers(0, 16, (7, 900), dtype=np.uint8), boosting.BoostingParams(depth=7, bins=16, l1=0.2)
    slopes, found = np.stack([chance.normal(size=(2, 900)), chance.random((2, 900))]), []
    for kept in (0, 1 << 22):
        monkeypatch.setattr(boosting, "_KEPT_SUMS", kept)
        found.append(boosting._grow(bins, slopes, np.ones(900), params))
    assert (found[0][0] == found[1][0]).all() and (found[0][1] == found[1][1]).all()


def test_rows_predicted_wrong_with_certainty_count_on_their_side(monkeypatch):
    monkeypatch.setattr(boosting, "_alone", lambda: True)
    bins = np.repeat(np.array([[0, 1]], np.uint8), 50, axis=1)
    slope, curve = np.repeat([-0.5, 0.5], 50), np.full(100, 0.5)
    slope[:20], curve[:20] = 1.0, 1e-16
    nodes, added = boosting._grow(bins, np.stack([slope, curve])[:, None], np.ones(100), boosting.BoostingParams(depth=1, bins=2))
    assert nodes[3, 1:] == pytest.approx([-0.1 * (20 - 15) / 16, -0.1 * 25 / 26]) and added[0, 0] == nodes[3, 1]


def test_processes_that_share_the_features_of_a_class_grow_the_same_trees(monkeypatch):
    monkeypatch.setattr(boosting, "_alone", lambda: True)
    chance = np.random.default_rng(10)
    bins, params = chance.integers(0, 16, (7, 600), dtype=np.uint8), boosting.BoostingParams(depth=6, bins=16)
    bins[5] = bins[1]  # equal splits go to the first feature, whichever process searched it
    slopes, found = np.stack([chance.normal(size=(3, 600)), chance.random((3, 600))]), []
    for cores in (3, 9):
        monkeypatch.setattr(boosting.os, "sched_getaffinity", lambda pid, n=cores: set(range(n)))
        monkeypatch.setattr(boosting, "_CELLS_A_HELPER", 0)
        monkeypatch.setattr(boosting, "_CELLS_A_SEARCHER", 1)
        with boosting._grower(bins, 3, params) as grow:
            for _ in range(2):
                nodes, added = grow(np.arange(7), slopes, np.ones(600))
            found.append((nodes, added))
    assert (found[0][0] == found[1][0]).all() and (found[0][1] == found[1][1]).all()
    assert (found[0][0][0] != 5).all()


def test_a_process_that_ends_early_is_an_error():
    ours, _ = boosting.get_context("fork").Pipe()
    with pytest.raises(RuntimeError, match="ended early"):
        boosting._received(ours, lambda: False)
