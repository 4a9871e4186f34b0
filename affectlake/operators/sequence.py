"""Ordered operations that stay parallel when one key holds a large share of rows.

A plain ``Window.partitionBy(key).orderBy(...)`` sends every row of a key to one
task; if one participant or session holds a third of the data, that task holds
a third of the data.  The helpers here split each key into bounded pieces:

* :func:`dense_positions` numbers rows 1..n within a key.  Rows are cut into
  chunks by the value of the ordering column; per-chunk counts (a table far
  smaller than the data) give each chunk's starting offset, and rows are
  numbered inside their chunk only.
* :func:`with_history` prepares rows for windows that look back at most
  ``halo`` rows.  Rows are cut into blocks of consecutive positions and the last
  ``halo`` rows of each block are copied into the next block, so a window
  partitioned by ``(key, block)`` sees every row it needs.  Callers keep only
  rows whose home block is the block they were evaluated in.
* :func:`prefix_counts` counts, for each row, earlier rows of its key carrying
  each label, with the same chunking.

Every shuffle is keyed by ``(key, chunk)`` or ``(key, block)``, so no task
receives more than one chunk or block of a hot key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_CHUNK_WIDTH = 1 << 16
DEFAULT_BLOCK_ROWS = 1 << 13

HOME = "_home_block"
BLOCK = "_block"


def _key_join(left: DataFrame, right: DataFrame, cols: Sequence[str]) -> DataFrame:
    cond = [left[c].eqNullSafe(right[c]) for c in cols]
    joined = left.join(right, cond, "inner")
    return joined.select(left["*"], *[right[c] for c in right.columns if c not in cols])


def dense_positions(df: DataFrame, keys: Sequence[str], order_col: str, pos_col: str = "pos",
                    chunk: Column | None = None, chunk_width: int = DEFAULT_CHUNK_WIDTH,
                    distinct: bool = False) -> DataFrame:
    """Add ``pos_col`` = 1-based rank of each row within ``keys`` by ``order_col``.

    ``chunk`` must be a non-decreasing function of ``order_col`` (default: the
    ordering value divided by ``chunk_width``).  With ``distinct=True`` rows that
    repeat an ordering value within a key are dropped (they are copies) and the
    numbering is dense; otherwise ``order_col`` must be unique within a key and
    ties are numbered in an arbitrary order.
    """
    keys = list(keys)
    chunk_expr = chunk if chunk is not None else F.floor(F.col(order_col) / F.lit(chunk_width))
    d = df.withColumn("_chunk", chunk_expr)
    count_expr = (F.count_distinct(order_col) if distinct else F.count(F.lit(1))).alias("_n")
    counts = d.groupBy(*keys, "_chunk").agg(count_expr)
    before = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*keys, "_chunk",
                            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    d = _key_join(d, offsets, [*keys, "_chunk"])
    w = Window.partitionBy(*keys, "_chunk").orderBy(order_col)
    if distinct:
        d = (d.withColumn("_prev", F.lag(order_col).over(w))
              .filter(F.col("_prev").isNull() | (F.col("_prev") != F.col(order_col)))
              .withColumn(pos_col, F.col("_offset") + F.row_number().over(w))
              .drop("_prev"))
    else:
        d = d.withColumn(pos_col, F.col("_offset") + F.row_number().over(w))
    return d.drop("_chunk", "_offset")


def with_history(df: DataFrame, pos_col: str, halo: int,
                 block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Copy the last ``halo`` rows of each block of positions into the next block.

    Adds ``_home_block`` and ``_block``.  Evaluate windows over
    ``Window.partitionBy(*keys, "_block").orderBy(pos_col)`` and then apply
    :func:`keep_home` to drop the copies.
    """
    if halo >= block_rows:
        raise ValueError("halo must be smaller than the block size")
    p = F.col(pos_col) - 1
    home = F.floor(p / F.lit(block_rows))
    in_tail = (p % F.lit(block_rows)) >= F.lit(block_rows - halo)
    blocks = F.when(in_tail, F.array(home, home + 1)).otherwise(F.array(home))
    return df.withColumn(HOME, home).withColumn(BLOCK, F.explode(blocks))


def history_window(keys: Sequence[str], pos_col: str):
    """Window over the blocks that :func:`with_history` produced."""
    return Window.partitionBy(*keys, BLOCK).orderBy(pos_col)


def keep_home(df: DataFrame) -> DataFrame:
    """Drop the copies :func:`with_history` added; call after evaluating windows."""
    return df.filter(F.col(HOME) == F.col(BLOCK)).drop(HOME, BLOCK)


def suffix_min_after(df: DataFrame, keys: Sequence[str], order_col: str, value_col: str,
                     out_col: str, chunk_width: int = DEFAULT_CHUNK_WIDTH) -> DataFrame:
    """Per distinct ``(keys, order_col)``: min of ``value_col`` over rows with a larger ``order_col``.

    Returns one row per distinct ordering value with ``out_col`` (NULL for the
    last one).  Works on chunk minima first so a hot key stays parallel.
    """
    keys = list(keys)
    per_value = (df.groupBy(*keys, order_col).agg(F.min(value_col).alias("_vmin"))
                   .withColumn("_chunk", F.floor(F.col(order_col) / F.lit(chunk_width))))
    chunk_min = per_value.groupBy(*keys, "_chunk").agg(F.min("_vmin").alias("_cmin"))
    later_chunks = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(1, Window.unboundedFollowing)
    chunk_after = chunk_min.select(*keys, "_chunk", F.min("_cmin").over(later_chunks).alias("_after_chunk"))
    d = _key_join(per_value, chunk_after, [*keys, "_chunk"])
    later_rows = Window.partitionBy(*keys, "_chunk").orderBy(order_col).rowsBetween(1, Window.unboundedFollowing)
    d = d.withColumn("_in_chunk", F.min("_vmin").over(later_rows))
    return d.select(*keys, order_col,
                    F.least(F.col("_in_chunk"), F.col("_after_chunk")).alias(out_col))


def prefix_label_counts(df: DataFrame, key: str, order_col: str, label_col: str,
                        labels: Sequence[str], bucket: Column) -> DataFrame:
    """For each row: counts of strictly earlier rows of its ``key`` per label, and in total.

    ``bucket`` is a non-decreasing function of ``order_col`` used to cut a hot
    key into pieces.  Adds ``_before_<i>`` per label index and ``_before``.
    """
    d = df.withColumn("_bucket", bucket)
    ind = [F.when(F.col(label_col) == F.lit(lab), 1).otherwise(0) for lab in labels]
    per_bucket = d.groupBy(key, "_bucket").agg(
        F.count(F.lit(1)).alias("_bn"),
        *[F.sum(e).alias(f"_bn_{i}") for i, e in enumerate(ind)])
    wb = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(
        key, "_bucket", F.coalesce(F.sum("_bn").over(wb), F.lit(0)).alias("_off"),
        *[F.coalesce(F.sum(f"_bn_{i}").over(wb), F.lit(0)).alias(f"_off_{i}") for i in range(len(labels))])
    d = _key_join(d, offsets, [key, "_bucket"])
    wr = Window.partitionBy(key, "_bucket").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    cols = [(F.col("_off") + F.coalesce(F.count(F.lit(1)).over(wr), F.lit(0))).alias("_before")]
    cols += [(F.col(f"_off_{i}") + F.coalesce(F.sum(e).over(wr), F.lit(0))).alias(f"_before_{i}")
             for i, e in enumerate(ind)]
    out = d.select("*", *cols)
    return out.drop("_bucket", "_off", *[f"_off_{i}" for i in range(len(labels))])
