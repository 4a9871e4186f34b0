"""Near-duplicate documents by MinHash bands and sequential Bayesian verification.

Documents are compared as sets of word shingles.  Equal sets are grouped first,
so thousands of exact copies count as one.  The others meet in *buckets* of
equal signature bands.  Comparing proceeds in two steps that never list all
pairs of a bucket:

1. every member against the bucket's smallest id, which joins most groups;
2. in buckets whose members still belong to different components, members of
   different components against each other, in blocks of bounded size.  A task
   verifies what it finds there itself and returns links only.

Each comparison reads the signatures in batches and stops when the posterior
probability that the similarity reaches the threshold falls below ``miss``.
Pairs that survive are verified on their full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from affectlake.llm.components import connected_components
from affectlake.llm.minhash import SIGNATURE, bands, shingle_sets, signatures
from affectlake.llm.tables import batch, given_id, in_tasks, read_table, whole_id
from affectlake.llm.words import mix64
from affectlake.plans.output import persist_result
from affectlake.session import make_package_importable

_STEP = 16
_BLOCK = 512
#: Numbers from here on stand for texts that share their id with another text.
_OWN_NODE = 2**62


def fewest_matches(threshold: float, miss: float) -> list[int]:
    """For each batch end, the fewest equal values at which a pair is still compared.

    With a uniform prior the similarity after ``m`` matches in ``n`` values is
    Beta(m + 1, n - m + 1); it reaches the threshold with the probability that a
    binomial of n + 1 trials gives at most m.
    """
    least = []
    for n in range(_STEP, SIGNATURE + 1, _STEP):
        below, m = 0.0, -1
        while below < miss:
            m += 1
            below += comb(n + 1, m) * threshold**m * (1 - threshold)**(n + 1 - m)
        least.append(m)
    return least


def _similar(a: np.ndarray, b: np.ndarray, left: np.ndarray, right: np.ndarray, least: list[int]) -> np.ndarray:
    """Which of the pairs (a[left], b[right]) stay likely enough through all batches."""
    alive = np.arange(len(left))
    matches = np.zeros(len(left), np.int32)
    for k, fewest in enumerate(least):
        part = slice(k * _STEP, (k + 1) * _STEP)
        matches = matches + (a[left[alive], part] == b[right[alive], part]).sum(axis=1, dtype=np.int32)
        keep = matches >= fewest
        alive, matches = alive[keep], matches[keep]
    return alive


def _signature_array(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=np.uint32).reshape(-1, SIGNATURE)


def _describe(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for row, sets in shingle_sets(b.column("text"), length):
                n, (mark, mark2) = sets.sizes, _marks(sets)
                signature = np.full(len(n), None, dtype=object)
                if (n > 0).any():
                    signature[n > 0] = [x.tobytes() for x in signatures(sets)]
                yield batch(id=b.column("id").slice(row, len(n)), n_shingles=n.astype(np.int64), mark=mark, mark2=mark2,
                            signature=pa.array(signature, pa.binary()))
    return run


def _band_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in batches:
        if len(b):
            keys = bands(_signature_array(b.column("signature")))
            n, wide = keys.shape
            yield batch(key=keys.ravel(), band=np.tile(np.arange(wide, dtype=np.int32), n),
                        id=np.repeat(b.column("id").to_numpy(), wide))


def _likely_pairs(least: list[int]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            if len(b):
                each = np.arange(len(b))
                alive = _similar(_signature_array(b.column("sa")), _signature_array(b.column("sb")), each, each, least)
                yield b.select(["a", "b"]).take(pa.array(alive))
    return run


def _compare_blocks(least: list[int], percent: int):
    """Link the documents of a group's two blocks that belong to different components.

    A pair that meets in several bands is verified in the first of them.
    """
    def run(table: pa.Table) -> pa.Table:
        ids, component, block = (table[c].to_numpy() for c in ("id", "component", "block"))
        signature = _signature_array(table["signature"].combine_chunks())
        keys = bands(signature)
        band = table["band"][0].as_py()
        shingles = table["shingles"].combine_chunks()
        first, codes = shingles.offsets.to_numpy() - shingles.offsets[0].as_py(), shingles.flatten().to_numpy()
        sizes = np.diff(first)
        one = np.flatnonzero(block == table["lo"][0].as_py())
        other = np.flatnonzero(block == table["hi"][0].as_py())
        found = [np.zeros((2, 0), np.int64)]
        for i in one.tolist():
            right = other[(component[other] != component[i]) & ((ids[other] > ids[i]) | (block[other] != block[i]))]
            right = right[_similar(signature, signature, np.full(len(right), i), right, least)]
            right = right[~(keys[right, :band] == keys[i, :band]).any(axis=1)]
            if len(right):
                own = codes[first[i]:first[i + 1]]
                theirs = np.concatenate([codes[first[j]:first[j + 1]] for j in right])
                at = np.minimum(np.searchsorted(own, theirs), len(own) - 1)
                common = np.add.reduceat((own[at] == theirs).astype(np.int64), np.cumsum(sizes[right]) - sizes[right])
                right = right[100 * common >= percent * (sizes[i] + sizes[right] - common)]
                found.append(np.stack([np.full(len(right), ids[i]), ids[right]]))
        a, b = np.concatenate(found, axis=1)
        return pa.table({"a": np.maximum(a, b), "b": np.minimum(a, b)})
    return run


def _marks(sets) -> list[np.ndarray]:
    """Two numbers that stand for each whole set; 0 for an empty one."""
    filled = sets.sizes > 0
    marks = [np.zeros(len(filled), np.uint64) for _ in range(2)]
    if filled.any():
        at = sets.first[:-1][filled]
        marks[0][filled] = np.add.reduceat(sets.codes, at)
        marks[1][filled] = np.add.reduceat(mix64(~sets.codes), at)
    return [m.view(np.int64) for m in marks]


def _shingles(length: int):
    """The sets of the texts that are meant: rows that share an id can hold different ones."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for row, sets in shingle_sets(b.column("text"), length):
                codes = sets.codes.view(np.int64)
                codes = codes[np.lexsort((codes, np.repeat(np.arange(len(sets.sizes)), sets.sizes)))]
                part, (mark, mark2) = b.slice(row, len(sets.sizes)), _marks(sets)
                meant = (part.column("mark").to_numpy() == mark) & (part.column("mark2").to_numpy() == mark2)
                yield batch(id=part.column("node"), shingles=pa.ListArray.from_arrays(
                    pa.array(sets.first.astype(np.int32)), pa.array(codes))).filter(pa.array(meant))
    return run


def link_near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 75, miss: float = 1e-6,
                         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose shingle sets overlap by ``percent`` of their union or more.

    Words are compared with A-Z in lower case.  A text with fewer words than a
    shingle has one shingle, all its words; a null text or one without words has
    none and is linked with nothing.  Returns one row for each input row: the
    id, ``n_shingles``, ``component_id`` (the smallest id it reaches by links)
    and ``kept``, true for that smallest id.

    A link of exactly the threshold is missed by all bands with a chance of
    about 5 in a million.  A null id counts as the smallest.  Rows that share an
    id are one document with each other's links.  Other columns are ignored.
    """
    spark = docs.sparkSession
    make_package_importable(spark)
    least = fewest_matches(percent / 100, miss)

    def kept(df: DataFrame, part: str) -> DataFrame:
        return persist_result(spark, df, "near-duplicates", part)

    texts = docs.select(whole_id(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    described = kept(in_tasks(texts, _describe(shingle),
                              "id long, n_shingles long, mark long, mark2 long, signature binary"), "signatures")
    marks = ["mark", "mark2", "n_shingles"]
    sets = described.where("n_shingles > 0")
    lead = sets.groupBy(*marks).agg(F.min("id").alias("lead"))
    copies = sets.select("id", *marks).join(lead, marks).where("id != lead").select(F.col("id").alias("a"), F.col("lead").alias("b"))
    # Texts are compared under the id of their lead; one id can lead several texts, which then get numbers of their own.
    several = lead.groupBy("lead").agg((F.count("*") > 1).alias("several"))
    node = F.when(F.col("several"), F.xxhash64("lead", *marks).bitwiseAND(F.lit(_OWN_NODE - 1)).bitwiseOR(F.lit(_OWN_NODE))).otherwise(F.col("lead"))
    single = kept(sets.join(lead, marks).where("id = lead").dropDuplicates(marks).join(several, "lead")
                  .select(node.alias("id"), "lead", "mark", "mark2", "signature"), "distinct")
    copies = copies.unionByName(single.where("id != lead").select(F.col("id").alias("a"), F.col("lead").alias("b")))

    entries = in_tasks(single, _band_rows, "key long, band int, id long")
    buckets = entries.groupBy("key").agg(F.min("id").alias("pivot"), F.count("*").alias("size")).where("size > 1")
    entries = kept(entries.join(buckets, "key").where("id != pivot"), "buckets")

    met = entries.select("id").union(entries.select("pivot")).distinct().join(single, "id") \
        .select(F.col("id").alias("node"), F.col("lead").alias("id"), "mark", "mark2")
    meant = texts.join(met, "id").withColumn("copy", F.xxhash64("text")).dropDuplicates(["id", "node", "copy"])
    full = kept(in_tasks(meant, _shingles(shingle), "id long, shingles array<long>"), "shingles")

    def verified(pairs: DataFrame) -> DataFrame:
        one = full.select(F.col("id").alias("a"), F.col("shingles").alias("x"))
        two = full.select(F.col("id").alias("b"), F.col("shingles").alias("y"))
        common = F.size(F.array_intersect("x", "y"))
        return pairs.join(one, "a").join(two, "b").withColumn("common", common).where(
            100 * F.col("common") >= percent * (F.size("x") + F.size("y") - F.col("common"))).select("a", "b")

    first = entries.select(F.col("id").alias("a"), F.col("pivot").alias("b")).distinct()
    signed = first.join(single.select(F.col("id").alias("a"), F.col("signature").alias("sa")), "a") \
        .join(single.select(F.col("id").alias("b"), F.col("signature").alias("sb")), "b")
    links = kept(verified(in_tasks(signed, _likely_pairs(least), "a long, b long")), "links")

    part = connected_components(links)
    members = entries.join(part, "id", "left").withColumn("component", F.coalesce("component", "id"))
    apart = members.groupBy("key").agg(
        F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("n")).where("low != high")
    blocks = F.ceil(F.col("n") / _BLOCK)
    rows = (
        members.join(apart, "key").withColumn("block", F.pmod(F.xxhash64("id"), blocks))
        .withColumn("with", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .select("key", "band", "id", "component", "block", F.least("block", "with").alias("lo"), F.greatest("block", "with").alias("hi"))
        .join(single.select("id", "signature").join(full, "id"), "id")
    )
    late = rows.groupBy("key", "lo", "hi").applyInArrow(_compare_blocks(least, percent), "a long, b long")
    component = connected_components(copies.unionByName(links).unionByName(late))
    return (
        described.select("id", "n_shingles").join(component, "id", "left")
        .withColumn("component", F.coalesce("component", "id"))
        .select(given_id("id").alias(id_col), "n_shingles", given_id("component").alias("component_id"),
                (F.col("id") == F.col("component")).alias("kept"))
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document and the one document of it to keep."""
    return link_near_duplicates(read_table(spark, folder, "documents"))
