"""The append-only live prediction log and the live sample feed: compaction, scoring, reports.

The log holds one row per snapshot a live session emitted (some logged twice).
Scoring compares each snapshot's predicted emotion with the intended emotion of
the stimulus on screen, taken from the stimulus catalog.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from affectlake.functions.labels import GAZE_CLASSES, emotion_name
from affectlake.operators import sequence as seq

FEATURES = ["avg_x", "avg_y", "std_x", "std_y", "avg_pupil", "saccade_speed"]
LOG_COLUMNS = ["session_id", "frame", "timestamp", "emotion", "confidence", *FEATURES, "probs", "stimulus_id"]
REPORT_COLUMNS = ["session_id", "timestamp", "frame", "emotion", "confidence", *FEATURES,
                  *[f"prob_{c}" for c in GAZE_CLASSES]]


def distinct_frames(log: DataFrame) -> DataFrame:
    """One row per ``(session_id, frame)``; copies of a logged snapshot are identical."""
    return log.dropDuplicates(["session_id", "frame"])


def dedupe_log(log: DataFrame) -> DataFrame:
    """One row per ``(session_id, frame)``: latest timestamp, then largest confidence, then smallest emotion.

    Idempotent: compacting a compacted log changes nothing.
    """
    w = Window.partitionBy("session_id", "frame").orderBy(
        F.desc_nulls_last("timestamp"), F.desc_nulls_last("confidence"), F.asc_nulls_last("emotion"))
    return log.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").select(*LOG_COLUMNS)


def class_score(c: str):
    return F.coalesce(F.try_element_at(F.col("probs"), F.lit(c)), F.lit(0.0))


def scored_snapshots(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Distinct snapshots on catalogued stimuli with ``actual``, ``predicted`` and a score per class.

    The catalog has a fixed size and is broadcast.
    """
    cat = F.broadcast(catalog.select("stimulus_id", emotion_name("emotion_label").alias("actual")))
    d = distinct_frames(log).join(cat, "stimulus_id")
    return d.select("session_id", "frame", "timestamp", "actual", F.col("emotion").alias("predicted"),
                    "confidence", *[class_score(c).alias(f"score_{c}") for c in GAZE_CLASSES])


SCORE_COLUMNS = [f"score_{c}" for c in GAZE_CLASSES]


def report_rows(log: DataFrame) -> DataFrame:
    """Snapshot rows flattened for reports: rounded values and one probability column per class."""
    r = {"confidence": 1, "avg_pupil": 3, "saccade_speed": 4, "avg_x": 5, "avg_y": 5, "std_x": 5, "std_y": 5}
    return log.select("session_id", "timestamp", "frame", "emotion",
                      F.bround("confidence", r["confidence"]).alias("confidence"),
                      *[F.bround(c, r[c]).alias(c) for c in FEATURES],
                      *[class_score(c).alias(f"prob_{c}") for c in GAZE_CLASSES])


def report_headers(log: DataFrame, controls: DataFrame) -> DataFrame:
    """Per logged session: first start, first stop, logged entries and the emotion classes."""
    entries = log.groupBy("session_id").agg(F.count(F.lit(1)).alias("total_entries"))
    times = first_stops(controls).select("session_id", F.col("started_at").alias("session_start"),
                                         F.col("stopped_at").alias("session_end"))
    return entries.join(times, "session_id", "left").select(
        "session_id", "session_start", "session_end", "total_entries",
        F.array(*[F.lit(c) for c in GAZE_CLASSES]).alias("classes"))


def emotion_episodes(log: DataFrame) -> DataFrame:
    """Longest runs of successive snapshots with the same predicted emotion, numbered within their session.

    Snapshots are compared and episodes counted in pieces of a session, so a
    long session stays spread over many tasks.
    """
    d = dedupe_log(log).select("session_id", "frame", "timestamp", "emotion", "confidence")
    d = seq.with_history(seq.dense_positions(d, ["session_id"], "frame"), "pos", 1)
    earlier = F.lag("emotion").over(seq.history_window(["session_id"], "pos"))
    starts = (F.col("pos") == 1) | ~F.col("emotion").eqNullSafe(earlier)
    d = seq.keep_home(d.withColumn("_starts", starts.cast("int")))
    d = seq.prefix_label_counts(d, "session_id", "frame", "_starts", [1],
                                F.floor(F.col("frame") / seq.DEFAULT_CHUNK_WIDTH))
    return d.groupBy("session_id", (F.col("_before_0") + F.col("_starts")).alias("episode")).agg(
        F.min_by("emotion", "frame").alias("emotion"), F.min("frame").alias("first_frame"),
        F.max("frame").alias("last_frame"), F.min_by("timestamp", "frame").alias("started_at"),
        F.max_by("timestamp", "frame").alias("ended_at"), F.count(F.lit(1)).alias("n_snapshots"),
        F.avg("confidence").alias("mean_confidence"))


def session_summary(log: DataFrame) -> DataFrame:
    """Per session: distinct frames, time range, most predicted emotion, mean confidence.

    Identical logged rows count once; ties between emotions go to the earlier
    class name.
    """
    keys = [c for c in LOG_COLUMNS if c != "probs"]
    d = log.withColumn("_probs", F.to_json("probs")).dropDuplicates(keys + ["_probs"])
    base = d.groupBy("session_id").agg(
        F.count_distinct("frame").alias("n_frames"), F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"), F.avg("confidence").alias("mean_confidence"))
    order = F.array(*[F.lit(c) for c in GAZE_CLASSES])
    per_emotion = d.groupBy("session_id", "emotion").agg(F.count(F.lit(1)).alias("_n"))
    rank = F.when(F.array_position(order, F.col("emotion")) > 0, F.array_position(order, F.col("emotion"))) \
        .otherwise(F.lit(len(GAZE_CLASSES) + 1))
    dom = per_emotion.groupBy("session_id").agg(
        F.max_by("emotion", F.struct(F.col("_n"), -rank)).alias("dominant"))
    return base.join(dom, "session_id").select("session_id", "n_frames", "first_ts", "last_ts", "dominant",
                                               "mean_confidence")


def latest_snapshot(log: DataFrame) -> DataFrame:
    """Most recent logged snapshot of every session (greatest frame)."""
    row = F.struct("frame", "timestamp", "emotion", "confidence", "probs")
    agg = log.groupBy("session_id").agg(
        F.max_by(row, F.struct("frame", "timestamp", "confidence")).alias("_r"))
    return agg.select("session_id", "_r.frame", "_r.timestamp", "_r.emotion", "_r.confidence", "_r.probs")


def first_stops(controls: DataFrame) -> DataFrame:
    """Per session: earliest start, earliest stop and the sample id of that stop."""
    return controls.groupBy("session_id").agg(
        F.min(F.when(F.col("action") == "start", F.col("at"))).alias("started_at"),
        F.min_by(F.when(F.col("action") == "stop", F.struct("at", "sample_id")),
                 F.when(F.col("action") == "stop", F.col("at"))).alias("_stop")) \
        .select("session_id", "started_at", F.col("_stop.at").alias("stopped_at"),
                F.col("_stop.sample_id").alias("stop_sample"))


def session_lifecycle(controls: DataFrame, stream: DataFrame, log: DataFrame) -> DataFrame:
    """Start, stop and sample accounting per controlled session."""
    stops = first_stops(controls)
    samples = stream.select("session_id", "sample_id").dropDuplicates()
    s = samples.join(stops.select("session_id", "stop_sample"), "session_id")
    after = F.col("stop_sample").isNotNull() & (F.col("sample_id") > F.col("stop_sample"))
    counts = s.groupBy("session_id").agg(F.count(F.when(~after, 1)).alias("n_accepted"),
                                         F.count(F.when(after, 1)).alias("n_after_stop"))
    entries = log.groupBy("session_id").agg(F.count(F.lit(1)).alias("n_log_entries"))
    out = stops.join(counts, "session_id", "left").join(entries, "session_id", "left")
    return out.select("session_id", "started_at", "stopped_at", "stop_sample",
                      *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                        for c in ("n_accepted", "n_after_stop", "n_log_entries")])


def stream_lateness(stream: DataFrame) -> DataFrame:
    """Per session: rows, distinct samples, resends, late rows and the worst lateness in ms.

    A row is late when a row with a larger sample id arrived earlier; the
    earliest arrival among larger ids comes from a chunked suffix minimum, so a
    long session does not land in one task.
    """
    after = seq.suffix_min_after(stream, ["session_id"], "sample_id", "received_at", "_first_later")
    d = stream.select("session_id", "sample_id", "received_at").join(after, ["session_id", "sample_id"])
    late = F.col("_first_later").isNotNull() & (F.col("_first_later") < F.col("received_at"))
    lateness_us = F.unix_micros("received_at") - F.unix_micros("_first_later")
    agg = d.groupBy("session_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("sample_id").alias("n_samples"),
        F.count(F.when(late, 1)).alias("n_late"),
        F.max(F.when(late, lateness_us)).alias("_max_us"))
    return agg.select("session_id", "n_rows", "n_samples", (F.col("n_rows") - F.col("n_samples")).alias("n_resent"),
                      "n_late", F.coalesce(F.expr("_max_us div 1000"), F.lit(0)).cast("long").alias("max_late_ms"))
