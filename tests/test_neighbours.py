from pathlib import Path

import numpy as np
import pytest

from affectlake.operators.neighbours import nearest_places
from affectlake.plans import eeg_jobs
from affectlake.session import shared_root

WIDTH = 30


def table(spark, points, labels):
    seen, rows = {}, []
    for p, c in zip(points, labels, strict=True):
        seen[c] = seen.get(c, 0) + 1
        rows.append((c, seen[c], *map(float, p)))
    return rows, spark.createDataFrame(rows, f"kind int, _rank long, {', '.join(f'x{i} double' for i in range(points.shape[1]))}")


def check(spark, points, labels, k=5):
    """Compare with all pairs; returns the share of pairs that was compared."""
    rows, df = table(spark, points, labels)
    got = {(r.kind, r["_rank"]): r for r in nearest_places(df, "kind", [f"x{i}" for i in range(points.shape[1])], k).collect()}
    pairs = 0
    for c in set(labels):
        x = np.array([r[2:] for r in rows if r[0] == c])
        pairs += len(x)**2
        for i in range(len(x)):
            gap = np.sqrt(((x - x[i])**2).sum(axis=1))
            gap[i] = np.inf
            if len(x) == 1:
                assert (c, 1) not in got
                continue
            near = np.array(got[c, i + 1].near) - 1
            assert len(set(near)) == min(k, len(x) - 1) and i not in near
            assert gap[near] == pytest.approx(np.sort(gap)[:len(near)])
    return sum(r.compared for r in got.values()) / pairs


def test_clusters_need_few_comparisons(spark):
    chance = np.random.default_rng(3)
    centres = chance.normal(size=(60, WIDTH)) * 20
    assert check(spark, centres[chance.integers(60, size=4000)] + chance.normal(size=(4000, WIDTH)), [0] * 4000) < 0.1


def test_spread_rows_copies_and_small_classes(spark):
    chance = np.random.default_rng(4)
    points = np.concatenate([chance.normal(size=(700, WIDTH)), np.ones((800, WIDTH)), chance.normal(size=(4, WIDTH))])
    check(spark, points, [0] * 700 + [1] * 800 + [2, 3, 3, 3])


def test_rows_that_need_many_cells_are_not_stored_for_each(spark):
    stored = Path(shared_root(spark)) / "neighbours"
    before = set(stored.glob("*/*"))
    check(spark, np.random.default_rng(5).normal(size=(900, WIDTH)), [0] * 900)
    assert sum(spark.read.parquet(str(p)).count() for p in set(stored.glob("*/*")) - before) <= 2 * 900


@pytest.mark.parametrize("which", ["odd", "sf001"])
def test_balanced_epochs(spark, which, request):
    folder = request.getfixturevalue(which)
    out = eeg_jobs.eeg_balanced_epochs(spark, folder).toPandas()
    given = eeg_jobs.eeg_labelled_epochs(spark, folder).toPandas()
    counts = given.groupby("Emotion").size()
    assert out.groupby("Emotion").size().to_dict() == dict.fromkeys(counts.index, counts.max())
    features = [c for c in given.columns if c not in ("row_id", "Emotion")]
    order = ["row_id", "Emotion", *features]
    kept = out[~out.is_synthetic][order].sort_values(order).reset_index(drop=True)
    assert kept.equals(given[order].sort_values(order).reset_index(drop=True).astype(kept.dtypes))
    new = out[out.is_synthetic]
    assert new.row_id.is_unique and not set(new.row_id) & set(given.row_id)
    for c, rows in new.groupby("Emotion"):
        x = given[given.Emotion == c][features].to_numpy()
        near = np.sort(np.sqrt(((x[:, None] - x)**2).sum(axis=2)), axis=1)[:, :6].max()
        for row in rows[features].to_numpy()[:50]:  # each lies between two near epochs
            assert np.sqrt(((x - row)**2).sum(axis=1)).min() <= near / 2 + 1e-9
