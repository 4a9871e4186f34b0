import os
import shutil
import tempfile
from datetime import datetime

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from affectlake.operators import snapshots
from affectlake.sources import read_table
from affectlake.streaming import latest
from tests.compare import assert_same


def _landing_copy(src_folder, table, n_files, extra=()):
    """A folder where ``table`` is a landing folder of ``n_files`` files in arrival order."""
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    t = pq.read_table(os.path.join(src_folder, f"{table}.parquet"))
    land = os.path.join(root, f"{table}.parquet")
    os.makedirs(land)
    step = -(-t.num_rows // n_files)
    files = []
    for i in range(n_files):
        path = os.path.join(land, f"part-{i:04d}.parquet")
        pq.write_table(t.slice(i * step, step), path)
        os.utime(path, (1_000_000 + i, 1_000_000 + i))
        files.append(path)
    for name in extra:
        shutil.copy(os.path.join(src_folder, f"{name}.parquet"), root)
    return root, files


def _hide(files):
    hidden = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for f in files:
        shutil.move(f, os.path.join(hidden, os.path.basename(f)))
    return hidden


def _restore(hidden, files):
    for i, f in enumerate(files):
        shutil.move(os.path.join(hidden, os.path.basename(f)), f)
        os.utime(f, (2_000_000 + i, 2_000_000 + i))


def _snapshots(spark, *rows):
    return spark.createDataFrame([(s, f, datetime(2026, 3, 2, 9, f), "sad", c) for s, f, c in rows],
                                 "session_id long, frame long, timestamp timestamp, emotion string, confidence double") \
        .withColumn("probs", F.expr("map('sad', confidence / 100)"))


def test_latest_state_rewrites_only_changed_buckets(spark):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/state"

    def state():
        return {r.session_id: r.frame for r in latest.read_latest_state(spark, path).collect()}

    assert state() == {}
    latest.update_latest_state(_snapshots(spark, *[(s, 1, 50.0) for s in range(40)]), path)
    before = latest._newest(spark, path)[1]
    changed = latest.update_latest_state(_snapshots(spark, (7, 5, 60.0), (7, 3, 99.0)), path)
    after = latest._newest(spark, path)[1]
    assert len(changed) == 1 and {b for b in after if after[b] != before[b]} == set(changed)
    assert state() == {s: 5 if s == 7 else 1 for s in range(40)}
    latest.update_latest_state(_snapshots(spark, (7, 5, 60.0), (7, 3, 99.0)), path)  # the same news once more
    assert state()[7] == 5
    # A writer that dies before it has published leaves the version before.
    os.makedirs(f"{path}/versions/{99:012d}")
    assert state()[7] == 5
    latest.update_latest_state(_snapshots(spark, (7, 9, 60.0)), path)
    assert state() == {s: 9 if s == 7 else 1 for s in range(40)}


def test_latest_state_equals_batch_across_files(spark, sf001):
    folder, _ = _landing_copy(sf001, "snapshot_log", 3)
    log = read_table(spark, sf001, "snapshot_log")
    assert_same(latest.run_latest_state(spark, folder), snapshots.latest_snapshot(log).toPandas())


class _State:
    """Stands in for the state that Spark hands to a stateful function."""

    def __init__(self):
        self.value, self.timeout, self.hasTimedOut, self.watermark = None, None, False, 0

    exists = property(lambda self: self.value is not None)
    get = property(lambda self: self.value)

    def update(self, value):
        self.value = value

    def remove(self):
        self.value = None

    def getCurrentWatermarkMs(self):
        return self.watermark

    def setTimeoutTimestamp(self, at):
        self.timeout = at
