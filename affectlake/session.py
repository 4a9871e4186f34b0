"""Session construction and the shared working folders jobs write to."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "affectlake.output.dir"
CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", app_name: str = "affectlake",
                  shuffle_partitions: int = 8, **conf: str) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for.

    Adaptive execution re-plans joins and coalesces shuffle partitions at run
    time; the session time zone is pinned to UTC so timestamp output does not
    depend on the machine.  On a cluster pass the real ``master`` and a
    ``shuffle_partitions`` sized so one partition fits an executor core.
    """
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder for lineage cuts, streaming checkpoints and outputs.

    It is ``affectlake.output.dir`` when set, else ``spark.checkpoint.dir``.
    Jobs never fall back to a machine-local temporary folder: on a cluster that
    folder would not survive the loss of an executor.
    """
    root = spark.conf.get(OUTPUT_DIR_CONF, None) or spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            f"set {CHECKPOINT_CONF} (or {OUTPUT_DIR_CONF}) to a shared folder before running jobs")
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/{job}/{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` use the configured shared folder."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(os.path.join(shared_root(spark), "rdd-checkpoints"))


def make_package_importable(spark: SparkSession) -> None:
    """Let Python workers import this package when it is not installed on the workers.

    Jobs that run Python code inside tasks call this before building their
    plan.  It adds the package's parent folder to the ``PYTHONPATH`` that new
    Python functions carry; on a cluster where the package is shipped with
    ``--py-files`` or installed, the extra entry is harmless.
    """
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = spark.sparkContext.environment
    parts = [p for p in env.get("PYTHONPATH", os.environ.get("PYTHONPATH", "")).split(os.pathsep) if p]
    if root not in parts:
        env["PYTHONPATH"] = os.pathsep.join([root, *parts])
