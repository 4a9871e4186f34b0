"""Shards of even size that keep linked documents together, by balanced label propagation.

Linked documents start evenly spread; only groups that fill a good part of a
shard are placed as a whole.  In each round the groups of linked documents name
the shard where most of them are, shards with room for the others first, and
their other members ask to move there.  A shard admits as many as it has room
for.  When a round mends little of what is cut, the groups that are still cut are
packed into the room left.  Documents without links take the last places.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from affectlake.llm.running import running_total, shuffled
from affectlake.llm.tables import given_id, read_table, whole_id
from affectlake.plans.output import persist_result


_LARGE = 16  # groups of more than this part of a shard are placed one by one
_WORTHWHILE = 0.9  # a round that leaves more than this part of the cut links is the last


def _which(bounds: list[int], value: Column) -> Column:
    """How many of the ascending bounds are not above the value."""
    return F.size(F.filter(F.array(*map(F.lit, bounds)), lambda x: x <= value))


def _fit(groups: list, free: list[int]) -> list[dict]:
    """Place groups (home, n), the largest first, each where it leaves least room; ``loose`` ones fit nowhere as a whole."""
    placed = []
    for home, n in sorted(groups, key=lambda g: (-g[1], g[0])):
        fitting = [s for s, room in enumerate(free) if room >= n]
        s = min(fitting, key=free.__getitem__) if fitting else max(range(len(free)), key=free.__getitem__)
        free[s] -= n if fitting else max(0, free[s])
        placed.append({"home": home, "shard": s, "loose": not fitting})
    return placed


def _table(spark: SparkSession, placed: list[dict]) -> DataFrame:
    return spark.range(1).select(F.inline(F.from_json(F.lit(json.dumps(placed)), "array<struct<home: long, shard: int, loose: boolean>>")))


def _ends(free: list[int], total: int) -> list[int]:
    """Where each shard's part ends when ``total`` is cut in proportion to the room left."""
    room = max(1, sum(free))
    return [sum(free[:s + 1]) * total // room for s in range(len(free))]


def _pack(groups: DataFrame, free: list[int]) -> DataFrame:
    """Put small groups (home, n) into shards as a whole: they stand in a row that is cut in proportion to the room left."""
    spark = groups.sparkSession
    groups = groups.withColumn("place", shuffled("home", seed=6))
    count, total = groups.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    ends = _ends(free, min(total, max(1, sum(free))))
    row = running_total(groups, [], "place", ["home"], "n", "end", count).withColumn("shard", _which(ends, F.col("end") - F.col("n")))
    row = row.withColumn("whole", F.col("end") <= F.element_at(F.array(*map(F.lit, [*ends, -1])), F.col("shard") + 1))
    row = persist_result(spark, row.select("home", "n", "shard", "whole"), "shards", "row")
    for s, n in row.where("whole").groupBy("shard").agg(F.sum("n")).collect():  # one row for each shard
        free[s] -= n
    across = [(r.home, r.n) for r in row.where(~F.col("whole")).collect()]  # one for each cut, and what exceeds the room
    return row.where("whole").select("home", "shard", F.lit(False).alias("loose")).unionByName(_table(spark, _fit(across, free)))


def _cut_links(votes: DataFrame) -> int:
    """Links of documents that are not in the shard where most of their hub is."""
    return votes.groupBy("hub").agg((F.sum("votes") - F.max("votes")).alias("cut")).agg(F.sum("cut")).first()[0] or 0


def _votes(members: DataFrame, labels: DataFrame) -> DataFrame:
    return members.join(labels, "id").groupBy("hub", "shard").agg(F.count("*").alias("votes"))


def propagation_rounds(members: DataFrame, labels: DataFrame, free: list[int]) -> Iterator[tuple[DataFrame, int]]:
    """Yield the labels and the number of links they cut, at first and after each round, until nothing moves.

    ``members`` has ``id`` and ``hub``, ``labels`` has ``id``, ``shard`` and
    ``fixed``.  Documents that are not fixed fill at most ``free`` places of each shard.
    """
    spark = members.sparkSession
    while True:
        votes = persist_result(spark, _votes(members, labels), "shards", "votes")
        cut = _cut_links(votes)
        yield labels, cut
        if not cut:
            return
        load = dict(labels.where("not fixed").groupBy("shard").count().collect())  # one row for each shard
        room = F.element_at(F.array(*(F.lit(n - load.get(s, 0)) for s, n in enumerate(free))), F.col("shard") + 1)
        missing = F.sum("votes").over(Window.partitionBy("hub")) - F.col("votes")  # a row for each shard at most
        fittest = F.max_by("shard", F.struct("fits", "votes", F.xxhash64("hub", "shard")))
        wanted = votes.withColumn("fits", room >= missing).where(F.col("fits") | (room > 0)).groupBy("hub").agg(
            fittest.alias("shard"), F.max("votes").alias("votes"))
        asks = members.join(wanted, "hub").groupBy("id").agg(F.max_by("shard", F.struct("votes", "hub")).alias("to"))
        moving = persist_result(spark, labels.where("not fixed").join(asks, "id").where("to != shard").select(
            "id", F.col("to").alias("shard"), F.lit(1).alias("one"), shuffled("id", seed=3).alias("place")), "shards", "moving")
        admitted = running_total(moving, ["shard"], "place", ["id"], "one", "turn", moving.count()).where(F.col("turn") <= room)
        if admitted.isEmpty():
            return
        labels = persist_result(spark, labels.join(admitted.select("id", F.col("shard").alias("to")), "id", "left").select(
            "id", F.coalesce("to", "shard").alias("shard"), "fixed"), "shards", "labels")


def _label(members: DataFrame, shards: int, capacity: int) -> DataFrame:
    """Bring the documents of ``members`` (id, hub) together; returns id, shard, loose."""
    spark = members.sparkSession
    # A hub larger than a shard must be cut: its parts are hubs of their own.
    sizes = members.groupBy("hub").agg(F.count("*").alias("n"))
    members = persist_result(spark, members.join(sizes, "hub").select(
        "id", F.xxhash64("hub", F.pmod(shuffled("id", seed=2), F.ceil(F.col("n") / (0.9 * capacity)))).alias("hub")),
        "shards", "members")
    homes = persist_result(spark, members.groupBy("id").agg(F.min("hub").alias("home")), "shards", "homes")

    # No shard will have room for a large group later, so those are placed first.
    free = [capacity] * shards
    large = homes.groupBy("home").agg(F.count("*").alias("n")).where(F.col("n") * _LARGE > capacity)
    first = _table(spark, _fit([(r.home, r.n) for r in large.collect()], free))  # at most _LARGE for each shard
    start = F.least(_which(_ends(free, 2**63 - 1), shuffled("id", seed=7)), F.lit(shards - 1))
    homes = persist_result(spark, homes.join(first, "home", "left").select(
        "id", "home", F.coalesce("shard", start).alias("shard"), F.col("shard").isNotNull().alias("fixed"),
        F.coalesce("loose", F.lit(False)).alias("loose")), "shards", "start")

    best, least = None, None
    for labels, cut in propagation_rounds(members, homes.select("id", "shard", "fixed"), free):
        if least is not None and cut >= least:
            break
        slow = least is not None and cut > _WORTHWHILE * least
        best, least = labels, cut
        if slow:
            break
    labels = homes.select("id", "home", "loose").join(best, "id")
    if not least:
        return labels.select("id", "shard", "loose")

    # What is still cut is packed into the room that whole groups leave.
    groups = persist_result(spark, labels.groupBy("home").agg(
        F.count("*").alias("n"), F.min("shard").alias("shard"), (F.min("shard") == F.max("shard")).alias("whole")), "shards", "groups")
    held = dict(groups.where("whole").groupBy("shard").agg(F.sum("n")).collect())  # one row for each shard
    packed = _pack(groups.where("not whole").select("home", "n"), [max(0, capacity - held.get(s, 0)) for s in range(shards)])
    packed = persist_result(spark, labels.join(packed.select("home", F.col("shard").alias("to"), F.col("loose").alias("spilt")), "home", "left").select(
        "id", F.coalesce("to", "shard").alias("shard"), F.coalesce("spilt", "loose").alias("loose")), "shards", "packed")
    return packed if _cut_links(_votes(members, packed)) < least else labels.select("id", "shard", "loose")


def assign_shards(docs: DataFrame, links: DataFrame, shards: int) -> DataFrame:
    """Put documents into ``shards`` shards whose counts differ by one at most.

    ``docs`` has a unique long ``id``.  ``links`` has ``id`` and ``hub``:
    documents of one hub are linked.  Returns ``id``, ``shard`` from 0 and
    ``slot``, which numbers the documents of a shard from 0 without gaps.  A hub
    with more documents than a shard holds is cut into parts that fit.
    """
    spark = docs.sparkSession
    total = docs.count()
    capacity = max(1, ceil(total / shards))
    several = links.groupBy("hub").agg(F.count("*").alias("n")).where("n > 1").select("hub")
    labels = _label(links.join(several, "hub"), shards, total // shards or 1)

    quotas = [total // shards + (s < total % shards) for s in range(shards)]
    quota = F.element_at(F.array(*map(F.lit, quotas)), F.col("shard") + 1)
    # Where a shard is too full, documents of loose groups leave it first.
    place = F.shiftright(shuffled("id", seed=4), 1) + F.when(F.col("loose"), F.lit(2**62)).otherwise(F.lit(0))
    ranked = running_total(labels.withColumn("one", F.lit(1)).withColumn("place", place),
                           ["shard"], "place", ["id"], "one", "turn", total)
    placed = persist_result(spark, ranked.where(F.col("turn") <= quota).select(
        "id", "shard", (F.col("turn") - 1).alias("slot")), "shards", "placed")
    held = dict(placed.groupBy("shard").count().collect())  # one row for each shard
    first = [0]
    for s in range(shards):
        first.append(first[-1] + quotas[s] - held.get(s, 0))
    rest = persist_result(spark, docs.select("id").join(placed, "id", "left_anti").withColumn("one", F.lit(1)).withColumn(
        "place", shuffled("id", seed=5)), "shards", "rest")
    turn = running_total(rest, [], "place", ["id"], "one", "turn", capacity * shards).withColumn("turn", F.col("turn") - 1)
    shard = _which(first[1:], F.col("turn"))
    begins = F.element_at(F.array(*(F.lit(first[s] - held.get(s, 0)) for s in range(shards))), F.col("shard") + 1)
    return placed.unionByName(turn.withColumn("shard", shard).select("id", "shard", (F.col("turn") - begins).alias("slot")))


def shard_equal_texts(docs: DataFrame, shards: int = 40, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Shard documents so that those with equal texts share a shard.

    Returns one row for each input row: the id, ``size`` (UTF-8 bytes of the
    text and 16), ``text_crc32``, ``shard`` and ``slot``.  A null text has no
    bytes and no links.  Rows that share an id are linked and take places of
    their own.  Other columns are ignored.
    """
    spark = docs.sparkSession
    text = F.col(text_col).cast("string")
    rows = persist_result(spark, docs.select(
        whole_id(id_col).alias("given"), (F.coalesce(F.octet_length(text), F.lit(0)) + 16).cast("long").alias("size"),
        F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"),
        F.when(text.isNotNull(), F.xxhash64(text)).alias("hub")), "shards", "documents")
    repeated = Window.partitionBy("given").orderBy("size", "text_crc32")
    rows = rows.withColumn("copy", F.row_number().over(repeated))
    rows = rows.withColumn("id", F.when(F.col("copy") == 1, F.col("given")).otherwise(F.xxhash64("given", "copy")))
    places = assign_shards(rows.select("id"), rows.where("hub is not null").select("id", "hub"), shards)
    return rows.join(places, "id").select(given_id("given").alias(id_col), "size", "text_crc32", "shard", F.col("slot").cast("long").alias("slot"))


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 40 shards of even row counts, equal texts together."""
    placed = shard_equal_texts(read_table(spark, folder, "documents"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
