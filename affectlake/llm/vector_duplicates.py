"""Near-duplicate vectors by sorted random projection passes.

Each pass gives every vector the signs of its projections on random directions,
sorts all vectors by these signs and compares each with the ones just before it.
A similar pair shares its first signs with a chance that depends on its angle
alone.  Where more vectors share them than a window holds, all of those are
compared, in blocks of bounded size, so pairs in dense regions are found as
surely as others.  Links verified in any pass are united.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import acos, ceil, log, log2, pi

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from affectlake.llm.components import connected_components, forest
from affectlake.llm.tables import batch, given_id, in_tasks, read_table, whole_id
from affectlake.plans.output import persist_result
from affectlake.session import make_package_importable

_BLOCK = 1024
_SHARED = 256
_WINDOW = 512
_FINER = 16  # more signs, which only refine the order
#: Numbers from here on stand for vectors that share their id with another vector.
_OWN_NODE = 2**62


def signs_and_passes(rows: int, similarity: float, recall: float) -> tuple[int, int]:
    """Signs to compare, and passes after which a pair of the given similarity has met with the chance ``recall``.

    Two vectors agree in a sign with the chance 1 - angle / pi.  Of evenly spread
    vectors about ``_SHARED`` have all signs in common.
    """
    signs = max(0, ceil(log2(max(1, rows) / _SHARED)))
    together = (1 - acos(similarity) / pi) ** signs
    return signs, 1 if together == 1 else ceil(log(1 - recall) / log(1 - together))


def _matrix(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=np.float64).reshape(len(column), -1)


def _units(size: int):
    """Vectors of length one as bytes; null for those that can't be compared."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            column = b.column("vector")
            length = np.array(pc.fill_null(pc.list_value_length(column), 0), dtype=np.int64)
            flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
            x = np.zeros((len(b), size))
            row = np.repeat(np.arange(len(b)), length)
            x[row, np.arange(len(row)) - np.repeat(np.cumsum(length) - length, length)] = flat
            good = np.isfinite(x).all(axis=1)
            x[~good] = 0
            x /= np.maximum(np.abs(x).max(axis=1, keepdims=True, initial=0), 5e-324)
            norm = np.sqrt((x**2).sum(axis=1))
            good &= norm > 0
            x /= np.where(good, norm, 1)[:, None]
            yield batch(id=b.column("id"), unit=pa.array([v.tobytes() if ok else None for v, ok in zip(x, good, strict=True)], pa.binary()))
    return run


def _projected(passes: int, signs: int, size: int, seed: int):
    """The ``signs`` of each vector in each pass as a number, and the ``finer`` ones that follow."""
    planes = np.random.default_rng(seed).normal(size=(passes, size, signs + _FINER))
    place = 2 ** np.arange(signs + _FINER, dtype=np.int64)[::-1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            if len(b):
                x = _matrix(b.column("unit"))
                for p in range(passes):
                    order = ((x @ planes[p]) > 0) @ place
                    yield batch(turn=pa.array([p] * len(b), pa.int32()), signs=order >> _FINER, finer=order % 2**_FINER,
                                id=b.column("id"), unit=b.column("unit"))
    return run


def _sizes(project):
    """How many vectors have the same signs, summed for each batch."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in project(batches):
            signs, n = np.unique(b.column("signs").to_numpy(), return_counts=True)
            yield batch(turn=b.column("turn").slice(0, len(n)), signs=signs, n=n)
    return run


def _block_pairs(df: DataFrame) -> DataFrame:
    """Deal the rows of a group to its ``blocks`` by their ids, and repeat them for each pair of blocks ``lo`` and ``hi``."""
    return (
        df.withColumn("block", F.pmod(F.xxhash64("id"), "blocks"))
        .withColumn("with", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .withColumn("lo", F.least("block", "with")).withColumn("hi", F.greatest("block", "with")).drop("with", "blocks")
    )


def _link_neighbours(similarity: float):
    """Link each vector with those of the last ``_WINDOW`` ones before it that are similar enough."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, x = np.zeros(0, np.int64), None
        for b in batches:
            for k in range(0, len(b), _WINDOW):
                some = b.slice(k, _WINDOW)
                own = _matrix(some.column("unit"))
                ids = np.append(ids[-_WINDOW:], some.column("id").to_numpy())
                x = own if x is None else np.concatenate([x[-_WINDOW:], own])
                first = len(ids) - len(own)
                new, old = np.nonzero(np.tril(own @ x.T >= similarity, first - 1))
                a, low = forest(ids[first:][new], ids[old])
                yield batch(a=a, b=low)
    return run


def _find_links(similarity: float):
    """Link all vectors of two blocks that are similar enough."""
    def run(table: pa.Table) -> pa.Table:
        x, ids, block = _matrix(table["unit"].combine_chunks()), table["id"].to_numpy(), table["block"].to_numpy()
        one, other = block == table["lo"][0].as_py(), block == table["hi"][0].as_py()
        a, b = np.nonzero(x[one] @ x[other].T >= similarity)
        a, low = forest(ids[one][a], ids[other][b])
        return pa.table({"a": a, "b": low})
    return run


def _count_links(similarity: float):
    def run(table: pa.Table) -> pa.Table:
        x, ids = _matrix(table["unit"].combine_chunks()), table["id"].to_numpy()
        copies, block = table["copies"].to_numpy(), table["block"].to_numpy()
        one = block == table["lo"][0].as_py()
        other = block == table["hi"][0].as_py()
        near = x[one] @ x[other].T >= similarity
        near &= ids[one][:, None] != ids[other]
        n = near @ copies[other]
        if table["lo"][0] != table["hi"][0]:
            return pa.table({"id": np.append(ids[one], ids[other]), "n": np.append(n, copies[one] @ near)})
        return pa.table({"id": ids[one], "n": n})
    return run


def link_similar_vectors(vectors: DataFrame, similarity: float = 0.9, recall: float = 0.99, seed: int = 0,
                         id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Group vectors whose cosine is ``similarity`` or more.

    Returns one row for each input row: the id, ``n_links`` (other vectors
    linked with it), ``component_id`` (the smallest id it reaches) and ``kept``,
    true for that smallest id.  The passes find groups with at least the chance
    ``recall`` for each pair; within the groups found, links are counted exactly,
    in blocks of bounded size.

    Null and zero vectors, and those with null or non-finite components, have no
    links.  Shorter vectors are filled up with zeros.  A null id counts as the
    smallest; rows that share an id are one node.  Other columns are ignored.
    """
    spark = vectors.sparkSession
    make_package_importable(spark)

    def kept(df: DataFrame, part: str) -> DataFrame:
        return persist_result(spark, df, "similar-vectors", part)

    given = vectors.select(whole_id(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    size = max(1, given.agg(F.max(F.size("vector"))).first()[0] or 1)
    units = kept(in_tasks(given, _units(size), "id long, unit binary"), "units")
    marks = [F.xxhash64("unit").alias("mark"), F.xxhash64(F.lit(1), "unit").alias("mark2")]
    whole = units.where("unit is not null").select("id", "unit", *marks)
    groups = whole.groupBy("mark", "mark2").agg(F.min("id").alias("lead"), F.count("*").alias("copies"))
    # Vectors are compared under the id of their lead; one id can lead several vectors, which then get numbers of their own.
    several = groups.groupBy("lead").agg((F.count("*") > 1).alias("several"))
    node = F.when(F.col("several"), F.col("mark").bitwiseAND(F.lit(_OWN_NODE - 1)).bitwiseOR(F.lit(_OWN_NODE))).otherwise(F.col("lead"))
    groups = kept(groups.join(several, "lead").select("mark", "mark2", "copies", "lead", node.alias("node")), "copies")
    member = whole.select("id", "mark", "mark2").distinct().join(groups.drop("lead"), ["mark", "mark2"]).withColumnRenamed("node", "lead")
    single = kept(whole.join(groups, ["mark", "mark2"]).where("id = lead").dropDuplicates(["node"]).select(F.col("node").alias("id"), "unit", "copies"), "distinct")

    signs, passes = signs_and_passes(single.count(), similarity, recall)
    project = _projected(passes, signs, size, seed)
    vectors = single.select("id", "unit")
    crowded = kept(in_tasks(vectors, _sizes(project), "turn int, signs long, n long").groupBy("turn", "signs")
                   .agg(F.sum("n").alias("n")).where(F.col("n") > _WINDOW).select("turn", "signs", F.ceil(F.col("n") / _BLOCK).alias("blocks")), "crowded")
    passed = in_tasks(vectors, project, "turn int, signs long, finer long, id long, unit binary")
    # Vectors that share all signs are in one range, so no window misses a part of them.
    order = passed.join(crowded, ["turn", "signs"], "left_anti").repartitionByRange("turn", "signs") \
        .sortWithinPartitions("turn", "signs", "finer", "id")
    links = kept(in_tasks(order.select("id", "unit"), _link_neighbours(similarity), "a long, b long"), "links")
    if not crowded.isEmpty():
        links = links.unionByName(kept(_block_pairs(passed.drop("finer").join(crowded, ["turn", "signs"])).groupBy(
            "turn", "signs", "lo", "hi").applyInArrow(_find_links(similarity), "a long, b long"), "crowded-links"))
    shared = groups.where("node != lead").select(F.col("node").alias("a"), F.col("lead").alias("b"))
    part = kept(connected_components(links.unionByName(shared)), "groups")

    inside = part.unionByName(part.select(F.col("component").alias("id"), "component").distinct()).join(single, "id")
    sizes = inside.groupBy("component").agg(F.ceil(F.count("*") / _BLOCK).alias("blocks"))
    pairs = _block_pairs(inside.join(sizes, "component"))
    counts = pairs.groupBy("component", "lo", "hi").applyInArrow(_count_links(similarity), "id long, n long") \
        .groupBy("id").agg(F.sum("n").alias("n")).withColumnRenamed("id", "lead")
    found = (
        member.join(counts, "lead", "left")
        .join(part.withColumnRenamed("id", "lead"), "lead", "left")
        .select("id", "mark", "mark2", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "lead").alias("component"))
    )
    return (
        units.select("id", *[F.when(F.col("unit").isNotNull(), m).alias(n) for m, n in zip(marks, ("mark", "mark2"), strict=True)])
        .join(found, ["id", "mark", "mark2"], "left").withColumn("component", F.coalesce("component", "id"))
        .select(given_id("id").alias(id_col), F.coalesce("n_links", F.lit(0)).alias("n_links"),
                given_id("component").alias("component_id"), (F.col("id") == F.col("component")).alias("kept"))
    )


def similar_vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-equal embeddings that each one belongs to, and its links."""
    return link_similar_vectors(read_table(spark, folder, "embeddings"))
