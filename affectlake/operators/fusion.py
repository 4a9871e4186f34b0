"""Late fusion of an EEG zone prior with a gaze emotion reading.

Each reading pairs an EEG zone and its confidence with a gaze label and its
confidence.  The zone's prior is tempered towards uniform by the EEG
confidence, multiplied by a likelihood that favours the gaze label in
proportion to the gaze confidence, and normalised.  Everything is a
row-local projection over five emotions, written out per emotion so it stays
in generated code; there is no join and no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from affectlake.functions.labels import normalized_eye_label
from affectlake.operators.asof import latest_at

# Fusion emotions; this order also breaks ties between equal posteriors.
EMOTIONS = ["sad", "anger", "fear", "disgust", "happy"]
# Prior over EMOTIONS (in that order) for each EEG zone.
ZONE_PRIORS = {
    "NEG-LOW": [0.75, 0.08, 0.10, 0.04, 0.03],
    "NEG-HIGH": [0.07, 0.40, 0.43, 0.06, 0.04],
    "MIXED": [0.05, 0.25, 0.07, 0.35, 0.28],
}
# The emotion each zone's prior ranks highest.
ZONE_TOP = {z: EMOTIONS[max(range(5), key=lambda i: p[i])] for z, p in ZONE_PRIORS.items()}
UNIFORM = 0.2


def known_zone(zone: Column) -> Column:
    return zone.isNotNull() & zone.isin(*ZONE_PRIORS)


def _prior(zone: Column, k: int) -> Column:
    expr = None
    for z, p in ZONE_PRIORS.items():
        expr = (F.when(zone == z, F.lit(p[k])) if expr is None else expr.when(zone == z, F.lit(p[k])))
    return expr


def fuse(df: DataFrame, zone: str = "eeg_zone", eeg_conf: str = "eeg_conf",
         eye_emotion: str = "eye_emotion", eye_conf: str = "eye_conf") -> DataFrame:
    """Add ``eye_label``, ``p_<emotion>`` for the five emotions, ``fused_emotion`` and ``confidence``.

    Rows must have a known zone and non-null confidences (see :func:`quarantine_reasons`).
    Confidences are percentages and are not range-checked.
    """
    a = F.col(eeg_conf).cast("double") / 100.0
    b = F.col(eye_conf).cast("double") / 100.0
    z = F.col(zone)
    d = df.withColumn("eye_label", normalized_eye_label(eye_emotion))
    lab = F.col("eye_label")
    hit = 0.8 * b + 0.1
    miss = (1.0 - 0.8 * b) / 4.0
    raw = {}
    for k, e in enumerate(EMOTIONS):
        tempered = a * _prior(z, k) + (1.0 - a) * UNIFORM
        lik = F.when(lab.isNotNull() & (lab == e), hit).otherwise(miss)
        raw[f"_u_{e}"] = tempered * lik
    d = d.withColumns(raw)
    total = sum((F.col(f"_u_{e}") for e in EMOTIONS[1:]), F.col(f"_u_{EMOTIONS[0]}"))
    d = d.withColumn("_total", total)
    d = d.withColumns({f"p_{e}": F.col(f"_u_{e}") / F.col("_total") for e in EMOTIONS})
    best = F.greatest(*[F.col(f"p_{e}") for e in EMOTIONS])
    d = d.withColumn("_best", best)
    pick = None
    for e in EMOTIONS:
        cond = F.col(f"p_{e}") == F.col("_best")
        pick = F.when(cond, F.lit(e)) if pick is None else pick.when(cond, F.lit(e))
    d = d.withColumns({"fused_emotion": pick, "confidence": F.bround(F.col("_best") * 100.0, 2)})
    return d.drop(*[f"_u_{e}" for e in EMOTIONS], "_total", "_best")


def issue_flags(df: DataFrame) -> DataFrame:
    """Per-row problem flags of a reading (before de-duplication)."""
    lab = normalized_eye_label("eye_emotion")
    return df.withColumns({
        "unknown_zone": ~known_zone(F.col("eeg_zone")),
        "missing_eeg_conf": F.col("eeg_conf").isNull(),
        "missing_eye_conf": F.col("eye_conf").isNull(),
        "eeg_conf_out_of_range": F.coalesce(~F.col("eeg_conf").between(0, 100), F.lit(False)),
        "eye_conf_out_of_range": F.coalesce(~F.col("eye_conf").between(0, 100), F.lit(False)),
        "unknown_eye_label": F.coalesce(~lab.isin(*EMOTIONS), F.lit(True)),
    })


ISSUES = ["unknown_zone", "missing_eeg_conf", "missing_eye_conf", "eeg_conf_out_of_range",
          "eye_conf_out_of_range", "unknown_eye_label"]
QUARANTINE_ISSUES = ["unknown_zone", "missing_eeg_conf", "missing_eye_conf"]


def reading_issues(readings: DataFrame) -> DataFrame:
    """One row per reading id with at least one problem: sorted ``reasons``, ``quarantined``, ``n_rows``."""
    flagged = issue_flags(readings)
    agg = flagged.groupBy("reading_id").agg(
        F.count(F.lit(1)).alias("n_rows"), *[F.max(c).alias(c) for c in ISSUES])
    reasons = F.array_compact(F.array(
        *[F.when(F.col(c), F.lit(c)) for c in ISSUES],
        F.when(F.col("n_rows") > 1, F.lit("repeated"))))
    quarantined = F.lit(False)
    for c in QUARANTINE_ISSUES:
        quarantined = quarantined | F.col(c)
    out = agg.select("reading_id", F.array_sort(reasons).alias("reasons"),
                     quarantined.alias("quarantined"), "n_rows")
    return out.filter(F.size("reasons") > 0)


def fusable(readings: DataFrame) -> DataFrame:
    """Distinct readings that can be fused: known zone, both confidences present."""
    ok = known_zone(F.col("eeg_zone")) & F.col("eeg_conf").isNotNull() & F.col("eye_conf").isNotNull()
    return readings.filter(ok).dropDuplicates(["reading_id"])


FUSED_COLUMNS = ["reading_id", "timestamp", "eeg_zone", "eye_label", "fused_emotion", "confidence",
                 "p_sad", "p_anger", "p_fear", "p_disgust", "p_happy"]


def fused_readings(readings: DataFrame) -> DataFrame:
    return fuse(fusable(readings)).select(*FUSED_COLUMNS)


def fusion_records(readings: DataFrame) -> DataFrame:
    """Nested record per fused reading: EEG part, gaze part (as stored) and fused result."""
    f = fuse(fusable(readings))
    dist = F.map_from_arrays(F.array(*[F.lit(e) for e in EMOTIONS]),
                             F.array(*[F.col(f"p_{e}") for e in EMOTIONS]))
    return f.select(
        "reading_id", "timestamp",
        F.struct(F.col("eeg_zone").alias("zone"), F.col("eeg_conf").alias("confidence"),
                 F.struct("delta", "theta", "alpha", "beta").alias("bands")).alias("eeg"),
        F.struct(F.col("eye_emotion").alias("emotion"), F.col("eye_conf").alias("confidence"),
                 "pupil", "saccade", F.struct("x", "y").alias("gaze")).alias("eye"),
        F.struct(F.col("fused_emotion").alias("emotion"), "confidence",
                 dist.alias("distribution")).alias("fusion"))


def zone_agreement(fused: DataFrame) -> DataFrame:
    """Per zone and gaze label: how often the fused emotion follows the gaze or the zone."""
    lab = F.when(F.col("eye_label").isin(*EMOTIONS), F.col("eye_label")).otherwise(F.lit("unknown"))
    top = None
    for z, e in ZONE_TOP.items():
        top = F.when(F.col("eeg_zone") == z, F.lit(e)) if top is None else top.when(F.col("eeg_zone") == z, F.lit(e))
    d = fused.withColumns({"_lab": lab, "_top": top})
    return d.groupBy("eeg_zone", F.col("_lab").alias("eye_label")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col("fused_emotion") == F.col("eye_label"), 1)).alias("follows_eye"),
        F.count(F.when(F.col("fused_emotion") == F.col("_top"), 1)).alias("follows_zone"),
        F.avg("confidence").alias("mean_confidence"))


def hourly_emotions(fused: DataFrame) -> DataFrame:
    """Per UTC hour and fused emotion: readings, share of the hour, mean confidence."""
    hour = F.timestamp_seconds(F.floor(F.col("timestamp") / 3600) * 3600)
    agg = fused.groupBy(hour.alias("hour"), "fused_emotion").agg(
        F.count(F.lit(1)).alias("n"), F.avg("confidence").alias("mean_confidence"))
    per_hour = agg.groupBy("hour").agg(F.sum("n").alias("_hour_n"))
    out = agg.join(per_hour, "hour")
    return out.select("hour", "fused_emotion", "n", (F.col("n") / F.col("_hour_n")).alias("share"),
                      "mean_confidence")


def confidence_quantiles(fused: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles and 90th percentile of fused confidence per fused emotion."""
    q = F.percentile_approx("confidence", [0.25, 0.5, 0.75, 0.9], accuracy)
    agg = fused.groupBy("fused_emotion").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select("fused_emotion", "n", *[F.col("_q")[i].alias(n)
                                              for i, n in enumerate(["q25", "q50", "q75", "q90"])])


SESSION_COLUMNS = ["session_id", "frame", "timestamp", "gaze_emotion", "reading_id", "eeg_zone", "reading_age",
                   "fused_emotion", "confidence", "p_sad", "p_anger", "p_fear", "p_disgust", "p_happy"]


def fused_snapshots(log: DataFrame, readings: DataFrame) -> DataFrame:
    """Each logged prediction fused with the latest EEG reading at that moment, however old.

    ``log`` has one row per session frame.  Readings name no session and serve
    all of them; those without a known zone, a confidence or a finite time are
    left out.  A prediction before the first reading keeps its row, with nulls.
    """
    micros = F.round(F.col("timestamp") * 1_000_000).try_cast("long")
    usable = readings.filter(known_zone(F.col("eeg_zone")) & F.col("eeg_conf").isNotNull()).withColumn("at", micros)
    snapshots = log.select("session_id", "frame", "timestamp", F.col("emotion").alias("gaze_emotion"),
                           F.col("confidence").alias("eye_conf"), F.unix_micros("timestamp").alias("at"))
    paired = latest_at(snapshots, usable, "at", F.struct("reading_id", "eeg_zone", "eeg_conf", "at"), "reading")
    rows = paired.select("*", "reading.reading_id", "reading.eeg_zone", "reading.eeg_conf",
                         ((F.col("at") - F.col("reading.at")) / 1_000_000).alias("reading_age"))
    return fuse(rows, eye_emotion="gaze_emotion").select(*SESSION_COLUMNS)
