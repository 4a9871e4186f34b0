import random
import zlib
from collections import Counter, defaultdict

import pytest

from affectlake.llm.sharding import assign_shards, propagation_rounds, shard_equal_texts
from affectlake.llm.source_mixing import WEIGHTS, mix_sources, schedule_documents


def targets_by_hand(sizes, share=1.5):
    """Share the budget by weight and share again what sources cannot use."""
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [s for s in sizes if s is None]
    weight = {s: WEIGHTS[i % 3] for i, s in enumerate(names)}
    budget, full = share * sum(sizes.values()), set()
    while True:
        left = budget - sum(2 * sizes[s] for s in full)
        waiting = sum(weight[s] for s in names if s not in full)
        target = {s: 2 * sizes[s] if s in full else left * weight[s] / waiting for s in names}
        above = {s for s in names if target[s] > 2 * sizes[s] + 1e-9}
        if not above:
            return target
        full |= above


def test_sources_come_near_their_targets(spark):
    rng = random.Random(7)
    rows = [(i, " \n".join("w" * rng.randrange(1, 9) for _ in range(rng.randrange(60))),
             rng.choice(["b", "a", "a", "a", "a", "é", "Z", None]), i) for i in range(4000)]
    rows += [(9000, None, "a", 1), (9001, "", None, 1), (9002, "x", "lonely", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size long").repartition(3)
    got = schedule_documents(docs).collect()
    source = {r[0]: r[2] for r in rows}
    sizes, taken, target = Counter(), Counter(), {}
    for r in got:
        assert r["size"] == len((rows[r.doc_id][1] if r.doc_id < 9000 else {9002: "x"}.get(r.doc_id, "")).split())
        assert 0 <= r.passes <= 2
        sizes[source[r.doc_id]] += r["size"]
        taken[source[r.doc_id]] += r["size"] * r.passes
        target[source[r.doc_id]] = r.target
    assert len(got) == len(rows)
    assert target == pytest.approx(targets_by_hand(sizes))
    assert all(abs(taken[s] - target[s]) <= 30 for s in target)
    assert [r.finish for r in got] == sorted(r.finish for r in got)

    mixed = mix_sources(docs)
    assert mixed.columns == docs.columns
    order = [r.doc_id for r in mixed.collect()]
    assert Counter(order) == {r.doc_id: r.passes for r in got if r.passes}
    early = Counter(source[i] for i in order[:len(order) // 10])
    assert early["a"] > 3 * early["b"] * 0.5 and set(early) >= {"a", "b", "é", "Z", None}
    assert order == [r.doc_id for r in mix_sources(docs.repartition(7)).collect()]


def test_mixing_nothing(spark):
    docs = spark.createDataFrame([(1, None, None), (None, "", "a")], "doc_id long, text string, source string")
    assert [(r.target, r.passes) for r in schedule_documents(docs).collect()] == [(0, 0), (0, 0)]
    assert schedule_documents(docs.limit(0)).count() == 0


def test_equal_texts_share_even_shards(spark):
    rng = random.Random(9)
    texts = [f"text {i}" for i in range(500)] + ["copied a lot"] * 400
    for i in range(60):
        texts += [f"é {i}"] * rng.choice([2, 3, 9])
    texts += [None, None, "", ""]
    rng.shuffle(texts)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, shard string")
    got = shard_equal_texts(docs, shards=7).collect()
    slots, where = defaultdict(list), defaultdict(Counter)
    for r in got:
        raw = (texts[r.doc_id] or "").encode()
        assert (r["size"], r.text_crc32) == (len(raw) + 16, zlib.crc32(raw))
        slots[r.shard].append(r.slot)
        where[texts[r.doc_id]][r.shard] += 1
    assert sorted(r.doc_id for r in got) == list(range(len(texts)))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    counts = [len(slots[s]) for s in range(7)]
    assert max(counts) - min(counts) <= 1
    together = [len(where[f"é {i}"]) == 1 for i in range(60)]
    assert sum(together) >= 57
    spread = where["copied a lot"]  # over twice as many as a shard holds
    assert sum(n * n for n in spread.values()) > 1.5 * 400**2 / 7, "more of them together than by chance"


@pytest.mark.parametrize("frequent, small, alone", [(2000, 500, 2400), (0, 1900, 300)])
def test_groups_stay_whole_while_there_is_room(spark, frequent, small, alone):
    texts = ["everywhere"] * frequent + [f"alone {i}" for i in range(alone)]
    texts += [f"group {i}" for i in range(small) for _ in range(2 + i % 3)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    where, count = defaultdict(set), Counter()
    for r in shard_equal_texts(docs, shards=20).collect():
        where[texts[r.doc_id]].add(r.shard)
        count[r.shard] += 1
    assert sum(count.values()) == len(texts) and max(count.values()) - min(count.values()) <= 1
    assert sum(len(where[f"group {i}"]) > 1 for i in range(small)) == 0


def test_rounds_move_documents_and_cut_fewer_links(spark):
    members = spark.range(3000).selectExpr("id", "id div 3 hub")
    start = spark.range(3000).selectExpr("id", "int(pmod(xxhash64(id), 10)) shard", "false fixed")
    cuts = []
    for labels, cut in propagation_rounds(members, start, [400] * 10):
        cuts.append(cut)
        assert max(r["count"] for r in labels.groupBy("shard").count().collect()) <= 400
        if len(cuts) == 4:
            break
    assert len(cuts) > 1 and cuts == sorted(cuts, reverse=True) and cuts[-1] < 0.1 * cuts[0]


def test_documents_of_several_groups_come_together(spark):
    ids = spark.range(1200)
    # Chains of six documents: each is linked with the next by a group of two.
    links = ids.selectExpr("id", "id hub").unionByName(ids.where("id % 6 > 0").selectExpr("id", "id - 1 hub"))
    shard = {r.id: r.shard for r in assign_shards(ids, links, 10).collect()}
    assert sorted(Counter(shard.values()).values()) == [120] * 10
    cut = sum(shard[i] != shard[i - 1] for i in range(1200) if i % 6)
    assert cut < 0.6 * 1000


def test_repeated_rows_and_empty_tables_in_shards(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (None, None)], "doc_id long, text string")
    got = shard_equal_texts(docs, shards=5).collect()
    assert sorted((r.doc_id or 0, r.slot) for r in got) == [(0, 0), (1, 0), (1, 0)]
    assert len({r.shard for r in got}) == 3
    assert shard_equal_texts(docs.limit(0), shards=5).count() == 0
    ids = spark.range(10)
    assert assign_shards(ids, ids.selectExpr("id", "id hub").limit(0), 3).count() == 10
