"""Jobs preparing EEG epochs for training: keys, labels, quarantine, stage counts, splits, projection."""

from __future__ import annotations

from pyspark.ml.feature import PCA, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from affectlake.operators import augment, eeg, sampling
from affectlake.plans.output import persist_result, write_table
from affectlake.session import run_folder
from affectlake.sources import read_table

SEED = 42


def _tables(spark: SparkSession, folder: str):
    return read_table(spark, folder, "eeg_epochs"), read_table(spark, folder, "eeg_labels")


def eeg_labelled_epochs(spark: SparkSession, folder: str) -> DataFrame:
    """Clean labelled training rows: row id, 66 features as doubles, class index (repeats kept)."""
    return eeg.labelled_epochs(*_tables(spark, folder))


def eeg_balanced_epochs(spark: SparkSession, folder: str) -> DataFrame:
    """Training rows with equally many epochs of each emotion, the missing ones made between near epochs.

    Use it for training rows only: new rows resemble the ones they lie between,
    so a hold-out must be drawn before.
    """
    epochs = eeg_labelled_epochs(spark, folder)
    drawn = epochs.withColumn("_u", sampling.uniform_draw(SEED, "balance", "row_id", "Emotion"))
    ranked = persist_result(spark, sampling.rank_within(drawn, "Emotion", "_u").drop("_u"), "eeg_balanced_epochs", "ranked")
    features = [c for c in epochs.columns if c not in ("row_id", "Emotion")]
    return persist_result(spark, augment.balance_classes(ranked, "Emotion", features, seed=SEED), "eeg_balanced_epochs")


def eeg_subject_dream_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Subject code and dream number parsed from every epoch identifier."""
    e = eeg.with_keys(read_table(spark, folder, "eeg_epochs"))
    return e.select("row_id", "SubjID", "Subj", "DreamID")


def eeg_label_table(spark: SparkSession, folder: str) -> DataFrame:
    """Dream label table: subject, dream number (checked integer), emotion."""
    return eeg.label_table(read_table(spark, folder, "eeg_labels"))


def eeg_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Epochs that cannot be trained on, with the reason; written beside the clean table."""
    epochs, labels = _tables(spark, folder)
    out = run_folder(spark, "eeg_quarantine")
    q = eeg.quarantine(epochs, labels)
    write_table(q, f"{out}/quarantine")
    write_table(eeg.labelled_epochs(epochs, labels), f"{out}/clean")
    return spark.read.parquet(f"{out}/quarantine")


def eeg_stage_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts after loading, label join, label filter, feature check and balancing."""
    return eeg.stage_counts(*_tables(spark, folder))


def eeg_class_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Emotion counts after the label join, unmatched epochs counted under NULL."""
    return eeg.class_distribution(eeg.attach_labels(*_tables(spark, folder)), "Emotion")


def eeg_stratified_split(spark: SparkSession, folder: str) -> DataFrame:
    """20% stratified hold-out of the clean labelled rows."""
    d = eeg_labelled_epochs(spark, folder).select("row_id", "Emotion")
    return sampling.stratified_split(d, "Emotion", ["row_id", "Emotion"], 0.2, SEED).select("row_id", "Emotion", "split")


def eeg_stratified_folds(spark: SparkSession, folder: str) -> DataFrame:
    """Five shuffled stratified folds over the clean labelled rows."""
    d = eeg_labelled_epochs(spark, folder).select("row_id", "Emotion")
    return sampling.stratified_folds(d, "Emotion", ["row_id", "Emotion"], 5, SEED).select("row_id", "Emotion", "fold")


def eeg_label_indicators(spark: SparkSession, folder: str) -> DataFrame:
    """One 0/1 indicator per EEG class for every labelled epoch."""
    return eeg.label_indicators(eeg_labelled_epochs(spark, folder))


def project_2d(df: DataFrame, features: list[str]) -> DataFrame:
    """First two principal components of standardised features, signs fixed by the largest loading.

    MLlib computes the covariance with a distributed tree aggregation; only the
    d x 2 loading matrix reaches the driver, and projection is a column
    expression.
    """
    z = eeg.standardize_columns(df, features)
    vec = VectorAssembler(inputCols=features, outputCol="_v").transform(z)
    pcs = PCA(k=2, inputCol="_v", outputCol="_p").fit(vec).pc.toArray()
    cols = []
    for j in range(2):
        load = pcs[:, j]
        sign = 1.0 if load[abs(load).argmax()] >= 0 else -1.0
        terms = [F.col(c) * F.lit(float(sign * w)) for c, w in zip(features, load)]
        cols.append(sum(terms[1:], terms[0]).alias(f"pc{j + 1}"))
    return z.select("row_id", "Emotion", *cols)


def eeg_projection_2d(spark: SparkSession, folder: str) -> DataFrame:
    """Two-dimensional PCA projection of clean EEG rows for inspecting class separation."""
    d = eeg_labelled_epochs(spark, folder)
    feats = [c for c in d.columns if c not in ("row_id", "Emotion")]
    return project_2d(d, feats)
