"""Jobs over the live prediction log and the live sample feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from affectlake.functions.labels import GAZE_CLASSES
from affectlake.operators import drift, metrics, snapshots
from affectlake.plans.output import persist_result
from affectlake.session import run_folder
from affectlake.sources import read_table


def _scored(spark: SparkSession, folder: str) -> DataFrame:
    return snapshots.scored_snapshots(read_table(spark, folder, "snapshot_log"),
                                      read_table(spark, folder, "stimulus_catalog"))


def live_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Share of live snapshots whose prediction matches the stimulus's intended emotion."""
    return metrics.accuracy(_scored(spark, folder))


def live_accuracy_by_session(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy of each live session against stimulus emotions."""
    return metrics.accuracy_by(_scored(spark, folder), ["session_id"])


def live_balanced_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Mean per-class recall of live predictions."""
    return metrics.balanced_accuracy(_scored(spark, folder))


def live_confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Live snapshots by actual and predicted emotion over the 5 x 5 grid."""
    return metrics.confusion_matrix(_scored(spark, folder), GAZE_CLASSES)


def live_classification_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per-emotion precision, recall, F1 and support with accuracy, macro and weighted rows."""
    return metrics.classification_report(_scored(spark, folder), GAZE_CLASSES)


def live_roc_curves(spark: SparkSession, folder: str) -> DataFrame:
    """One-vs-rest ROC curve per emotion from the logged class probabilities."""
    return metrics.roc_curves(_scored(spark, folder), GAZE_CLASSES, snapshots.SCORE_COLUMNS)


def live_roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Area under each emotion's one-vs-rest ROC curve."""
    return metrics.roc_auc(_scored(spark, folder), GAZE_CLASSES, snapshots.SCORE_COLUMNS)


def live_misclassified(spark: SparkSession, folder: str) -> DataFrame:
    """Scored snapshots whose prediction differs from the intended emotion."""
    s = _scored(spark, folder)
    return s.filter(F.col("actual") != F.col("predicted")).select(
        "session_id", "frame", "actual", "predicted", "confidence")


def live_prediction_table(spark: SparkSession, folder: str) -> DataFrame:
    """Actual, predicted and one probability column per emotion for every scored snapshot."""
    s = _scored(spark, folder)
    return s.select("session_id", "frame", F.col("actual").alias("Actual"), F.col("predicted").alias("Predicted"),
                    *[F.col(f"score_{c}").alias(f"Prob_{c}") for c in GAZE_CLASSES])


def live_predicted_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """How often each emotion was predicted over distinct logged snapshots."""
    d = snapshots.distinct_frames(read_table(spark, folder, "snapshot_log"))
    counts = d.groupBy("emotion").agg(F.count(F.lit(1)).alias("n"))
    # The grouped table has one row per emotion, so a global window over it is tiny.
    total = F.sum("n").over(Window.partitionBy())
    return counts.select("emotion", "n", (F.col("n") / total).alias("share"))


def snapshot_log_dedupe(spark: SparkSession, folder: str) -> DataFrame:
    """Compacted log, one row per session frame, written as a table."""
    d = snapshots.dedupe_log(read_table(spark, folder, "snapshot_log"))
    return persist_result(spark, d, "snapshot_log_dedupe")


def live_session_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per session: entries, time range, dominant predicted emotion and mean confidence."""
    return snapshots.session_summary(read_table(spark, folder, "snapshot_log"))


def session_report_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Logged snapshots flattened into report rows with one probability column per class."""
    return snapshots.report_rows(read_table(spark, folder, "snapshot_log"))


CSV_TIMESTAMP = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def session_report_csv(spark: SparkSession, folder: str) -> DataFrame:
    """One CSV report with header per session, rows ordered by frame; returns the files as read back.

    Each session's rows are routed to one task and sorted there, so a session
    gets exactly one file.  Sessions log a few snapshots per second, which
    keeps one session's report small.
    """
    rows = snapshots.report_rows(read_table(spark, folder, "snapshot_log"))
    out = f"{run_folder(spark, 'session_report_csv')}/reports"
    (rows.repartition("session_id").sortWithinPartitions("session_id", "frame")
         .write.partitionBy("session_id").option("header", True).option("timestampFormat", CSV_TIMESTAMP)
         .csv(out))
    schema = T.StructType([*rows.drop("session_id").schema.fields, T.StructField("session_id", T.LongType())])
    back = spark.read.option("header", True).option("timestampFormat", CSV_TIMESTAMP).schema(schema).csv(out)
    return back.select(*snapshots.REPORT_COLUMNS)


def session_report_json(spark: SparkSession, folder: str) -> DataFrame:
    """One JSON-lines report per session: a header line, then its records by frame; returns what they read back as.

    A report is the folder of its session.  Its files in name order hold its
    lines in order, so a long session is written by several tasks.
    """
    log = read_table(spark, folder, "snapshot_log")
    rows = snapshots.report_rows(log)
    headers = snapshots.report_headers(log, read_table(spark, folder, "session_controls"))
    options = {"ignoreNullFields": "false", "timestampFormat": CSV_TIMESTAMP}

    def lines(df: DataFrame, kind: str, place: int, frame) -> DataFrame:
        content = F.struct(*[c for c in df.columns if c != "session_id"])
        return df.select("session_id", F.lit(place).alias("place"), frame.alias("frame"),
                         F.to_json(F.struct(content.alias(kind)), options).alias("line"))

    out = f"{run_folder(spark, 'session_report_json')}/reports"
    order = ["session_id", "place", "frame"]
    (lines(headers, "header", 0, F.lit(None).cast("long")).unionByName(lines(rows, "record", 1, F.col("frame")))
     .repartitionByRange(*order).sortWithinPartitions(*order).select("session_id", "line")
     .write.partitionBy("session_id").text(out))
    schema = T.StructType([T.StructField("header", headers.drop("session_id").schema),
                           T.StructField("record", rows.drop("session_id").schema),
                           T.StructField("session_id", T.LongType())])
    back = spark.read.schema(schema).option("timestampFormat", CSV_TIMESTAMP).json(out)
    head = back.where(F.col("header").isNotNull()).select(F.col("session_id").alias("_session"), "header.*")
    records = back.where(F.col("record").isNotNull()).select("session_id", "record.*")
    return records.join(head, F.col("session_id").eqNullSafe(F.col("_session"))).select(
        "session_id", *[c for c in headers.columns if c != "session_id"],
        *[c for c in snapshots.REPORT_COLUMNS if c != "session_id"])


def live_emotion_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Timeline of each live session: which emotion was predicted, from when to when."""
    return snapshots.emotion_episodes(read_table(spark, folder, "snapshot_log"))


def gaze_feature_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Distance between the live gaze features and those the gaze models learned from."""
    train = read_table(spark, folder, "gaze_trials").where(F.col("Emotion").isNotNull())
    live = snapshots.dedupe_log(read_table(spark, folder, "snapshot_log"))
    return drift.feature_drift(train, live, snapshots.FEATURES)


def session_lifecycle(spark: SparkSession, folder: str) -> DataFrame:
    """Start, stop and sample accounting of every controlled live session."""
    return snapshots.session_lifecycle(read_table(spark, folder, "session_controls"),
                                       read_table(spark, folder, "gaze_stream"),
                                       read_table(spark, folder, "snapshot_log"))


def live_stream_lateness(spark: SparkSession, folder: str) -> DataFrame:
    """Per live session: resent and late samples and the worst lateness."""
    return snapshots.stream_lateness(read_table(spark, folder, "gaze_stream"))


def live_latest_state(spark: SparkSession, folder: str) -> DataFrame:
    """Most recent logged snapshot of every session, kept current by a streaming query.

    The log is read as a stream; each micro-batch rewrites the buckets of the
    sessions it brings news of and publishes them as a new version.
    """
    from affectlake.streaming.latest import run_latest_state
    return run_latest_state(spark, folder)
