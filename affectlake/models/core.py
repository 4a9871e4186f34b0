"""Shared pieces: feature vectors, label indices, probability columns and bundles.

Every fitted model here exposes ``transform(df) -> df`` adding
``probability`` (``array<double>``, one entry per class, summing to 1) and
``prediction`` (the index of the largest probability), and ``save(path)``.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

FEATURES_COL = "features"


def assemble(df: DataFrame, features: Sequence[str], out: str = FEATURES_COL) -> DataFrame:
    return VectorAssembler(inputCols=list(features), outputCol=out, handleInvalid="keep").transform(df)


def label_index(col: str, classes: Sequence[str]) -> Column:
    """0-based index of ``col`` in ``classes``; an unseen label is an error."""
    pos = F.array_position(F.array(*[F.lit(c) for c in classes]), F.col(col))
    return F.when(pos > 0, (pos - 1).cast("double")).otherwise(
        F.raise_error(F.concat(F.lit("label not seen in training: "), F.col(col).cast("string")))).cast("double")


def sorted_classes(df: DataFrame, col: str) -> list:
    """Distinct labels in ascending order (one row per class reaches the driver)."""
    return sorted(r[0] for r in df.select(col).distinct().collect() if r[0] is not None)


def normalized(cols: Sequence[Column]) -> Column:
    """Array of the given non-negative scores divided by their sum."""
    total = sum(cols[1:], cols[0])
    return F.array(*[c / total for c in cols])


def with_prediction(df: DataFrame, prob_col: str = "probability") -> DataFrame:
    """``prediction`` = index of the first largest probability."""
    p = F.col(prob_col)
    return df.withColumn("prediction", (F.array_position(p, F.array_max(p)) - 1).cast("double"))


def prob_array(col: str) -> Column:
    return vector_to_array(F.col(col))


def probs_map(classes: Sequence[str], prob_col: str = "probability") -> Column:
    return F.map_from_arrays(F.array(*[F.lit(c) for c in classes]), F.col(prob_col))


def decode(classes: Sequence[str], idx_col: str = "prediction") -> Column:
    return F.element_at(F.array(*[F.lit(c) for c in classes]), F.col(idx_col).cast("int") + 1)


def write_meta(path: str, meta: dict) -> None:
    """Bundle metadata (class order, feature list, scaling statistics) beside the model folders.

    Written through Spark, so ``path`` may be any file system the cluster uses.
    """
    spark = SparkSession.getActiveSession()
    spark.createDataFrame([(json.dumps(meta),)], "meta string").coalesce(1) \
        .write.mode("overwrite").text(path.rstrip("/") + "/meta")


def extend_meta(path: str, more: dict) -> None:
    """Add entries to a bundle's metadata and keep those its model wrote."""
    write_meta(path, {**read_meta(path), **more})


def read_meta(path: str) -> dict:
    spark = SparkSession.getActiveSession()
    return json.loads(spark.read.text(path.rstrip("/") + "/meta").first()[0])
