from math import floor

import numpy as np
import pytest

from affectlake.llm.whitening import fit_whitening, identity_error, refine_eigenvectors, whiten, whitened_embeddings


def symmetric(values, seed=0):
    q = np.linalg.qr(np.random.default_rng(seed).normal(size=(len(values), len(values))))[0].astype(np.longdouble)
    for _ in range(4):  # orthogonal beyond double precision
        q = q @ (3 * np.eye(len(q)) - q.T @ q) / 2
    return (q * np.array(values, np.longdouble)) @ q.T, q


@pytest.mark.parametrize("values", [
    [5, 4, 3, 2, 1, .5],
    [1 + 1e-9, 1, 1 - 1e-9, .5, .5, 1e-6],
    [1e6, 1e6 - 1e-4, 3, 3, 3, 0],
    [2, 2, 2, 2, 2, 2],
])
def test_refined_eigenvectors(values):
    a, q = symmetric(values)
    found, x = refine_eigenvectors(a)
    scale = max(values)
    assert np.abs(found - np.sort(values)[::-1]).max() <= 1e-15 * scale
    assert np.abs(x.T @ x - np.eye(len(x))).max() < 1e-15
    assert np.abs(a @ x - x * found).max() <= 1e-15 * scale
    for i, v in enumerate(values):
        if sum(abs(v - w) < 1e-12 * scale for w in values) == 1:
            assert abs(abs(x[:, np.argsort(-np.array(values))[i]] @ q[:, i]) - 1) < 1e-12


def reference(vectors, components):
    """Whole numbers for sums and distances, plain eigenvectors for the rest."""
    x = [[floor(64 * float(c)) + 1_000_000 for c in v] for v in vectors]
    n, sums = len(x), [sum(c) for c in zip(*x, strict=True)]
    deviation = [sum((n * c - s)**2 for c, s in zip(v, sums, strict=True)) for v in x]
    centred = np.array([[(n * c - s) / n for c, s in zip(v, sums, strict=True)] for v in x])
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    values, directions = values[::-1], directions[:, ::-1]
    return deviation, (centred @ directions / np.sqrt(values))[:, :components], values / values.sum()


def test_whole_table(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/embeddings.parquet").orderBy("vec_id").collect()
    deviation, whitened, explained = reference([r.embedding for r in rows], 32)
    got = whitened_embeddings(spark, sf001).orderBy("vec_id", "component").collect()
    assert len(got) == 32 * len(rows)
    assert [r.deviation for r in got[::32]] == deviation
    assert {r.n for r in got} == {len(rows)}
    out = np.array([r.whitened for r in got]).reshape(len(rows), 32)
    out *= np.sign((out * whitened).sum(axis=0))
    assert np.abs(out - whitened).max() < 1e-9
    assert np.allclose([r.explained for r in got[:32]], explained[:32], rtol=1e-9)
    assert max(r.identity_error for r in got) < 1e-10


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [1., 2., 3.]), (1, [1., 2., 3.]), (None, [2., 0., 1.]), (4, None), (5, [nan, 1., 1.]), (6, [inf, 0., 0.]),
            (7, [0., None, 1.]), (8, [4., 4.]), (9, []), (10, [-1., 7., 2.]), (11, [3e9, 0., 0.])]
    df = spark.createDataFrame([(*r, "kept out") for r in rows], "vec_id long, embedding array<float>, whitened string")
    model = fit_whitening(df)
    assert model.n == 7 and identity_error(df, model) < 1e-6
    good = [[*v, 0, 0, 0][:3] for i, v in rows if i not in (4, 5, 6, 7)]
    got = whiten(df, model).collect()
    assert sorted(str(r.vec_id) for r in got) == ["1", "1", "10", "11", "8", "9", "None"]
    assert sorted(int(r.deviation) for r in got) == sorted(reference(good, 3)[0])


def test_nothing_to_learn(spark):
    schema = "vec_id long, embedding array<float>"
    assert fit_whitening(spark.createDataFrame([], schema)) is None
    assert fit_whitening(spark.createDataFrame([(1, None), (2, [])], schema)) is None
    same = spark.createDataFrame([(1, [1., 1.]), (2, [1., 1.])], schema)
    model = fit_whitening(same)
    assert len(model.values) == 0 and [list(r.whitened) for r in whiten(same, model).collect()] == [[], []]
