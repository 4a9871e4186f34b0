"""EEG epoch preparation: subject and dream keys, label join, feature cleaning, quarantine.

The epoch table carries precomputed features; every column that is not
metadata is a feature.  Text exports leave some features as strings with junk,
which are read as trimmed numbers (``inf`` allowed) and NULL otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from affectlake.functions.labels import EEG_CLASSES
from affectlake.functions.parsing import dream_number, numeric_text_with_infinity, subject_code

METADATA = ["row_id", "SubjID", "Channel", "Condn", "Stage", "Subepochno"]
# Names a stray exported index column can take.
STRAY_INDEX = ["_c0", "Unnamed: 0", "index"]
NULL_KEY_PARTS = 64
BANDS = ["Delta", "Theta", "Alpha", "Beta", "Gamma"]


def feature_columns(epochs: DataFrame) -> list[str]:
    """Every column that is neither metadata nor a stray index, in table order."""
    skip = set(METADATA) | set(STRAY_INDEX) | {"Subj", "DreamID", "Emotion"}
    return [c for c in epochs.columns if c not in skip]


def with_keys(epochs: DataFrame) -> DataFrame:
    return epochs.withColumns({"Subj": subject_code("SubjID"), "DreamID": dream_number("SubjID")})


def label_table(labels: DataFrame) -> DataFrame:
    """``Subj``, ``DreamID`` (the labels' dream number) and ``Emotion``; fails on a missing dream number."""
    dream = F.col("SubjID").cast("long")
    checked = F.when(dream.isNull(), F.raise_error(F.lit("eeg label table: dream number (SubjID) is null"))) \
        .otherwise(dream)
    return labels.select("Subj", checked.cast("long").alias("DreamID"), "Emotion")


def _join_by_dream(epochs: DataFrame, table: DataFrame, column: str) -> DataFrame:
    """Left join of one column on subject and dream, NULL matching NULL.

    Any number of epochs can lack a readable subject.  They are dealt over
    ``NULL_KEY_PARTS`` parts, and the few table rows without a subject are
    repeated for each part, so these epochs never meet in one task.
    """
    part = F.when(F.col("Subj").isNull(), F.pmod(F.xxhash64("row_id"), F.lit(NULL_KEY_PARTS))).otherwise(0)
    e = with_keys(epochs).withColumn("_part", part.cast("int"))
    parts = F.when(F.col("Subj").isNull(), F.sequence(F.lit(0), F.lit(NULL_KEY_PARTS - 1))).otherwise(F.array(F.lit(0)))
    t = table.withColumn("_part", F.explode(parts))
    cond = [e["_part"] == t["_part"], e["Subj"].eqNullSafe(t["Subj"]), e["DreamID"].eqNullSafe(t["DreamID"])]
    return e.join(t, cond, "left").select(*[e[c] for c in e.columns if c != "_part"], t[column])


def attach_labels(epochs: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``Emotion`` by subject and dream, NULL matching NULL; repeated label keys multiply rows."""
    return _join_by_dream(epochs, label_table(labels), "Emotion")


def coerce_features(df: DataFrame, features: list[str]) -> DataFrame:
    """Features as doubles: numeric columns cast, text columns parsed (junk -> NULL)."""
    types = dict(df.dtypes)
    cols = {}
    for c in features:
        cols[c] = numeric_text_with_infinity(c) if types[c] == "string" else F.col(c).cast("double")
    return df.withColumns(cols)


def bad_feature_count(features: list[str]) -> F.Column:
    """Number of features that are NULL, NaN or infinite (after :func:`coerce_features`)."""
    terms = [F.when(F.col(c).isNull() | F.isnan(c) | (F.abs(F.col(c)) == float("inf")), 1).otherwise(0)
             for c in features]
    return sum(terms[1:], terms[0])


def class_index(col: str = "Emotion") -> F.Column:
    """EEG class name to index in sorted order; an unknown class is an error."""
    pos = F.array_position(F.array(*[F.lit(c) for c in EEG_CLASSES]), F.col(col))
    return F.when(pos > 0, (pos - 1).cast("int")).otherwise(
        F.raise_error(F.concat(F.lit("unknown EEG class: "), F.col(col).cast("string")))).cast("int")


def labelled_epochs(epochs: DataFrame, labels: DataFrame) -> DataFrame:
    """Training rows: labelled, every feature finite, ``Emotion`` as class index; repeats kept."""
    feats = feature_columns(epochs)
    merged = coerce_features(attach_labels(epochs, labels), feats)
    clean = merged.filter(F.col("Emotion").isNotNull()).filter(bad_feature_count(feats) == 0)
    return clean.select("row_id", *feats, class_index("Emotion").alias("Emotion"))


def quarantine(epochs: DataFrame, labels: DataFrame) -> DataFrame:
    """Epochs unusable for training: ``no_label`` or ``bad_feature`` with the count of bad features."""
    feats = feature_columns(epochs)
    keys = label_table(labels).select("Subj", "DreamID").distinct().withColumn("_has", F.lit(True))
    d = coerce_features(_join_by_dream(epochs, keys, "_has"), feats)
    d = d.withColumn("_bad", bad_feature_count(feats).cast("long"))
    reason = F.when(F.col("_has").isNull(), "no_label").when(F.col("_bad") > 0, "bad_feature")
    return d.select("row_id", "SubjID", reason.alias("reason"),
                    F.when(F.col("_has").isNull(), F.lit(0)).otherwise(F.col("_bad")).cast("long").alias("n_bad")) \
        .filter(F.col("reason").isNotNull())


def stage_counts(epochs: DataFrame, labels: DataFrame) -> DataFrame:
    """Rows after each preparation stage: loaded, merged, labelled, clean, balanced."""
    feats = feature_columns(epochs)
    merged = coerce_features(attach_labels(epochs, labels), feats)
    flags = merged.select(F.col("Emotion"), (bad_feature_count(feats) == 0).alias("_ok"))
    per = flags.groupBy("Emotion").agg(F.count(F.lit(1)).alias("merged"),
                                       F.count(F.when(F.col("_ok"), 1)).alias("clean"))
    tot = per.agg(F.sum("merged").alias("merged"),
                  F.sum(F.when(F.col("Emotion").isNotNull(), F.col("merged"))).alias("labelled"),
                  F.sum(F.when(F.col("Emotion").isNotNull(), F.col("clean"))).alias("clean"),
                  F.max(F.when(F.col("Emotion").isNotNull(), F.col("clean"))).alias("_max"))
    loaded = epochs.agg(F.count(F.lit(1)).alias("loaded"))
    def stage(name, value):
        return F.struct(F.lit(name).alias("stage"), F.coalesce(value, F.lit(0)).cast("long").alias("n_rows"))

    rows = tot.select(F.inline(F.array(
        stage("merged", F.col("merged")), stage("labelled", F.col("labelled")),
        stage("clean", F.col("clean")), stage("balanced", 3 * F.col("_max")))))
    return loaded.select(F.lit("loaded").alias("stage"), F.col("loaded").cast("long").alias("n_rows")).unionByName(rows)


def class_distribution(df: DataFrame, col: str) -> DataFrame:
    """Rows per class value (NULL included as a class) and share of all rows."""
    from pyspark.sql import Window
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias("n"))
    return counts.select(col, "n", (F.col("n") / F.sum("n").over(Window.partitionBy())).alias("share"))


def label_indicators(labelled: DataFrame) -> DataFrame:
    """One 0/1 column per EEG class, always all classes."""
    return labelled.select("row_id", "Emotion", *[
        (F.col("Emotion") == i).cast("int").alias(f"is_{c.lower()}") for i, c in enumerate(EEG_CLASSES)])


def standardize_columns(df: DataFrame, features: list[str], stats_from: DataFrame | None = None) -> DataFrame:
    """``(x - mean) / population sd`` per feature (sd 0 counts as 1), statistics from ``stats_from``."""
    src = stats_from if stats_from is not None else df
    stats = src.agg(*[F.avg(c).alias(f"m_{i}") for i, c in enumerate(features)],
                    *[F.stddev_pop(c).alias(f"s_{i}") for i, c in enumerate(features)]).first()
    cols = {}
    for i, c in enumerate(features):
        m, s = stats[f"m_{i}"], stats[f"s_{i}"]
        s = 1.0 if (s is None or s == 0) else s
        cols[c] = (F.col(c) - F.lit(m)) / F.lit(s)
    return df.withColumns(cols)

