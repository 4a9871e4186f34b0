"""Small helpers the text operators share: ids, Python tasks and tables read by the jobs."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from affectlake.session import make_package_importable

#: Separators of words: the space and the control characters tab to carriage return.
WORD = r"[^\x20\x09-\x0D]+"
NULL_ID = -(2**63)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def whole_id(name: str) -> Column:
    """An id column as a long without nulls; a null id counts as the smallest id."""
    return F.coalesce(F.col(name).cast("long"), F.lit(NULL_ID))


def given_id(name: str) -> Column:
    """Undo :func:`whole_id`."""
    return F.nullif(F.col(name), F.lit(NULL_ID))


def in_tasks(df: DataFrame, function, schema: str) -> DataFrame:
    """``mapInArrow`` with this package importable in the tasks."""
    make_package_importable(df.sparkSession)
    return df.mapInArrow(function, schema)


def batch(**columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [c if isinstance(c, pa.Array) else pa.array(c) for c in columns.values()], list(columns))
