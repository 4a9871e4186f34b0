"""Connected components of a link table, found without gathering links in one place."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from affectlake.plans.output import persist_result


def forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Replace the links of one task by a star for each component: (member, smallest member)."""
    ids, ends = np.unique(np.append(a, b), return_inverse=True)
    u, v = ends[:len(a)], ends[len(a):]
    label = np.arange(len(ids))
    while True:
        low = np.minimum(label[u], label[v])
        new = label.copy()
        for at in (u, v, label[u], label[v]):
            np.minimum.at(new, at, low)
        new = new[new]
        if (new == label).all():
            member = label != np.arange(len(ids))
            return ids[member], ids[label[member]]
        label = new


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id that each id of ``links`` (columns ``a`` and ``b``) reaches.

    Alternates two steps until nothing changes: every id hands its larger, then
    its smaller neighbours to the smallest one it knows.  The table never grows
    beyond the links given, long chains shrink by more than half each time, and
    each pass is written to the shared folder, which cuts the lineage.  Returns
    ``id`` and ``component``; ids without a link to another id are absent.
    """
    spark = links.sparkSession

    def kept(df: DataFrame) -> DataFrame:
        return persist_result(spark, df.distinct(), "components", "links")

    def state(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    links = kept(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    before = state(links)
    while before[0]:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        links = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        least = links.groupBy("a").agg(F.min("b").alias("low"))
        links = kept(links.join(least, "a").select(
            F.explode(F.array(F.struct("a", F.col("low").alias("b")),
                              F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("link"))
            .select("link.*").where("a != b"))
        after = state(links)
        if after == before:
            break
        before = after
    return links.select(F.col("a").alias("id"), F.col("b").alias("component"))
