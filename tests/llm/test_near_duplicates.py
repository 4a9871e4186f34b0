import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from affectlake.llm.components import connected_components, forest
from affectlake.llm.near_duplicates import fewest_matches, link_near_duplicates


def components_of(ids, links):
    low = {i: i for i in ids}
    while True:
        before = dict(low)
        for a, b in links:
            low[a] = low[b] = min(low[a], low[b])
        if low == before:
            return low


def shingle_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())


def test_equals_comparing_all_pairs(spark):
    rng = random.Random(3)
    rows = []
    for _ in range(30):
        base = [f"w{rng.randrange(400)}" for _ in range(rng.choice([3, 20, 150]))]
        for _ in range(rng.choice([1, 2, 14])):
            copy = [w if rng.random() > 0.025 else "Édit" + str(rng.random()) for w in base]
            rows.append(" ".join(copy) if rng.random() < 0.7 else "\n".join(copy).upper())
    rows += ["", None, "  ", "one", "ONE", "one two"]
    rng.shuffle(rows)
    sets = [shingle_set(t) for t in rows]
    links = [(i, j) for i in range(len(rows)) for j in range(i)
             if sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j])]
    assert len(links) > 100
    expected = components_of(range(len(rows)), links)
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string") \
        .withColumn("kept", F.lit("clash")).withColumn("a", F.lit(None).cast("int")).repartition(4)
    got = {r.doc_id: r for r in link_near_duplicates(docs).collect()}
    assert {i: r.component_id for i, r in got.items()} == expected
    assert all(r.kept == (i == r.component_id) and r.n_shingles == len(sets[i]) for i, r in got.items())


def test_repeated_rows_null_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c"), (1, "a b c"), (None, "a b c"), (2, None)], "doc_id long, text string")
    got = sorted(((r.doc_id, r.component_id, r.kept) for r in link_near_duplicates(docs).collect()), key=str)
    assert got == [(1, None, False), (1, None, False), (2, 2, True), (None, None, True)]
    assert link_near_duplicates(docs.limit(0)).count() == 0


def test_rows_that_share_an_id_lose_no_links(spark):
    a, b = (" ".join(f"{x}{i}" for i in range(60)) for x in "ab")
    docs = spark.createDataFrame([(1, a), (1, b), (5, a + " more"), (7, b + " more"), (8, "other words")], "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in link_near_duplicates(docs).collect()} == {1: 1, 5: 1, 7: 1, 8: 8}


def test_pairs_are_dropped_only_when_unlikely():
    least = fewest_matches(0.75, 1e-6)
    assert least == sorted(least) and least[0] < 16 * 0.5 and 128 * 0.5 < least[-1] < 128 * 0.75


@pytest.mark.parametrize("shape", ["chain", "star", "random"])
def test_components_of_links(spark, shape):
    rng = random.Random(1)
    ids = list(range(60))
    rng.shuffle(ids)
    links = {"chain": list(zip(ids, ids[1:], strict=False)), "star": [(ids[0], i) for i in ids[1:]],
             "random": [(rng.choice(ids), rng.choice(ids)) for _ in range(35)]}[shape]
    expected = components_of(ids, links)
    got = {r.id: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: c for i, c in expected.items() if i != c}
    member, low = forest(*np.array(links).T)
    assert dict(zip(member.tolist(), low.tolist(), strict=True)) == got
