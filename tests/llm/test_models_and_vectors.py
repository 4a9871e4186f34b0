import random
from math import log2

import numpy as np
import pytest
from pyspark.sql import functions as F

from affectlake.llm.language_id import CharacterModel, _runs, fit_languages, identify_languages, with_rejection
from affectlake.llm.quality_classifier import FactorisationMachine, Rows, fit_quality, held_out, score_quality
from affectlake.llm.vector_duplicates import link_similar_vectors


def test_pairs_of_features_in_linear_time():
    rng = np.random.default_rng(0)
    model = FactorisationMachine(0.3, rng.normal(size=20), rng.normal(size=(20, 4)))
    at, x = np.array([1, 5, 7, 19]), np.array([0.5, 1.0, 2.0, -1.0])
    pairs = sum(model.factors[at[i]] @ model.factors[at[j]] * x[i] * x[j] for i in range(4) for j in range(i))
    got = model.margins(Rows(at, x, np.array([0, 4])))
    assert got == pytest.approx([0.3 + model.weights[at] @ x + pairs])


def test_quality_of_unseen_documents(spark):
    rng = random.Random(1)
    rows = []
    for i in range(600):  # made-up prose and made-up junk
        words = ["".join(rng.choices("etaoinshr", k=rng.randrange(2, 9))) for _ in range(rng.randrange(5, 80))]
        good = i % 4 > 0
        junk = rng.choice([lambda w: w.upper() + "!!", lambda w: w + "$$%", lambda w: "| " + w])
        rows.append((i, " ".join(words if good else map(junk, words)), int(good)))
    docs = spark.createDataFrame([(i, t, len(t), "clash") for i, t, _ in rows] + [(900, None, None, ""), (None, "", 0, "")],
                                 "doc_id long, text string, n_chars long, score string")
    labels = spark.createDataFrame([(i, q) for i, _, q in rows] + [(900, None), (None, 1)], "doc_id long, quality int")
    scores = score_quality(docs, fit_quality(docs, labels.where(~held_out(5, 0))))
    got = {r.doc_id: r.score for r in scores.where(held_out(5, 0)).collect() if r.doc_id in range(600)}
    assert len(got) > 80
    assert sum((s >= 0.3) == (rows[i][2] == 1) for i, s in got.items()) >= 0.97 * len(got)
    assert scores.where("score between 0 and 1").count() == 602
    prior = score_quality(docs, fit_quality(docs, labels.limit(0))).agg(F.min("score"), F.max("score")).first()
    assert prior[0] == prior[1] == pytest.approx(0.5)
    assert score_quality(docs.limit(0), fit_quality(docs, labels)).count() == 0


def test_probabilities_sum_to_one_after_any_context():
    code, _ = _runs([b"banana", b"bandana", "Ébène".encode(), b"12", b"a"])
    runs, count = np.unique(code, return_counts=True)
    model = CharacterModel.fit(runs, count)
    symbols = np.arange(2**16, dtype=np.uint64)
    for context in ("ana", "xyz", "nan"):
        packed = sum((ord(c) + 1) << (16 * (3 - i)) for i, c in enumerate(context))
        assert model.probability(symbols | np.uint64(packed)).sum() == pytest.approx(1, abs=1e-6)
    often, never = (np.array([sum((ord(c) + 1) << (16 * (3 - i)) for i, c in enumerate(w))], np.uint64) for w in ("anan", "anax"))
    assert model.probability(often)[0] > 50 * model.probability(never)[0]
    assert -log2(model.probability(never)[0]) < 30


def test_languages_of_unseen_texts(spark):
    rng = random.Random(8)
    syllables = {"aa": ["ka", "to", "mi", "re"], "bb": ["sch", "ung", "ein", "to"], "cc": ["éau", "tion", "le", "mi"]}

    def text(lang, n):
        return " ".join("".join(rng.choices(syllables[lang], k=rng.randrange(1, 5))).title() for _ in range(n)) + " 12!"

    rows = [(i, text(lang, rng.randrange(4, 50)), lang) for i, lang in enumerate(["aa", "bb", "cc"] * 100)]
    rows += [(900, None, "aa"), (901, "123 !! ...", "bb"), (902, "", None), (None, "ka", None), (903, "Жщъ цфю" * 5, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    # Far more texts in an unknown language than in any known one.
    strange = spark.createDataFrame([(i, "Жщъ цфю" * 5, None) for i in range(1000, 1600)], docs.schema)
    taught = F.expr("doc_id % 3 = 0 or doc_id < 150")
    everything = identify_languages(docs.unionByName(strange), fit_languages(docs.where(taught)), known=F.when(taught, F.col("lang")))
    found = with_rejection(everything, 0.99).cache()
    assert found.where("doc_id >= 1000 and accepted").count() == 0
    found = found.where("doc_id is null or doc_id < 1000")
    got = {r.doc_id: r for r in found.collect()}
    assert len(got) == len(rows)
    assert sum(got[i].lang_pred == lang for i, _, lang in rows[150:300]) >= 147
    assert {got[i].lang_pred for i in (900, 901, 902)} == {"und"} and got[901].score == 0
    assert not got[903].accepted and sum(got[i].accepted for i in range(300)) > 290
    assert {r.lang_pred for r in identify_languages(docs, fit_languages(docs.limit(0))).collect()} == {"und"}


def test_models_of_any_size_know_all_runs(spark):
    rng = random.Random(3)
    # Made-up languages; the last one is rare.
    letters = {"aa": "abcdefgh", "bb": "efghijkl", "cc": "klmnopéж"}
    rows = [(i, " ".join("".join(rng.choices(letters[lang], k=5)) for _ in range(20)), lang)
            for i, lang in enumerate(["aa", "bb"] * 40 + ["cc"] * 3)]
    rows += [(None, "abc", None), (None, "abc", None), (900, None, None), (901, "12 Жщ", None), (902, "", "aa")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    held, joined = (sorted(identify_languages(docs, fit_languages(docs, most_runs=n)).collect(), key=lambda r: r.doc_id or -1)
                    for n in (2_000_000, 100))
    assert len(held) == len(joined) == len(rows)
    for a, b in zip(held, joined, strict=True):
        assert (a.doc_id, a.lang_pred) == (b.doc_id, b.lang_pred)
        assert (b.score, b.bits or 0) == pytest.approx((a.score, a.bits or 0))
    assert sum(r.lang_pred == "cc" for r in joined) >= 3


def test_vector_groups_equal_comparing_all_pairs(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(250, 32))
    x = [v for v in base] + [base[3] + rng.normal(size=32) * 0.1 for _ in range(130)]
    x += [base[i] + rng.normal(size=32) * 0.25 for i in range(10, 60)] + [base[5] * 3, base[5], base[6]]
    x = np.array(x)[rng.permutation(len(x))].astype(np.float32).astype(float)
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    np.fill_diagonal(near, False)
    low = np.arange(len(x))
    for _ in range(len(x)):
        low = np.minimum(low, np.where(near, low, len(x)).min(axis=1))
    odd = [(1000, None), (1001, [0.0] * 32), (1002, [float("nan")] * 32), (1003, [None] + [1.0] * 31), (1004, []), (None, [1.0])]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)] + odd, "vec_id long, embedding array<float>") \
        .withColumn("id", F.lit("clash")).repartition(3)
    got = {r.vec_id: r for r in link_similar_vectors(table).collect()}
    assert len(got) == len(x) + len(odd)
    right = sum((got[i].n_links, got[i].component_id) == (near[i].sum(), low[i]) for i in range(len(x)))
    assert right >= 0.98 * len(x)
    assert all(got[i].n_links <= near[i].sum() for i in range(len(x)))
    assert all(got[i].n_links == 0 and got[i].kept for i, _ in odd)
    assert link_similar_vectors(table.limit(0)).count() == 0


def test_similar_pairs_in_a_dense_region_are_found(spark):
    rng = np.random.default_rng(5)

    def near(centre, cosine):
        noise = rng.normal(size=centre.shape)
        noise -= (noise * centre).sum(axis=1, keepdims=True) * centre
        return cosine * centre + (1 - cosine**2) ** 0.5 * noise / np.linalg.norm(noise, axis=1, keepdims=True)

    centre = np.repeat(np.eye(1, 64), 5000, axis=0)
    crowd = near(centre, 0.8**0.5)  # any two of them have a cosine of about 0.8
    twins = near(crowd[:300], 0.91)
    x = np.concatenate([crowd, twins, near(centre[:3000], 0.0)])
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    got = {r.vec_id: r for r in link_similar_vectors(table).collect()}
    together = sum(got[i].component_id == got[5000 + i].component_id for i in range(300))
    assert together >= 0.97 * 300


def test_vectors_that_share_an_id_lose_no_links(spark):
    a, b, c = [1.0, 0, 0], [0, 1.0, 0], [0, 0, 1.0]
    near = [(1, a), (1, b), (5, [1.0, .1, 0]), (7, [.1, 1.0, 0]), (8, c), (9, None), (9, c)]
    vectors = spark.createDataFrame([(i, list(map(float, v)) if v else None) for i, v in near], "vec_id long, embedding array<double>")
    got = sorted((r.vec_id, r.n_links, r.component_id) for r in link_similar_vectors(vectors).collect())
    assert got == [(1, 1, 1), (1, 1, 1), (5, 1, 1), (7, 1, 1), (8, 1, 8), (9, 0, 9), (9, 1, 8)]
