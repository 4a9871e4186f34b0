"""Jobs over the labelled gaze trial table: checks, vocabulary, scaling, splits and encodings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from affectlake.operators import augment, eeg, sampling, trials
from affectlake.plans.output import persist_result, write_table
from affectlake.session import run_folder
from affectlake.sources import read_table
from affectlake.sources.tables import GAZE_FEATURES

SEED = 42


def _trials(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "gaze_trials")


def gaze_class_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Trials per label as stored, missing labels counted under NULL."""
    return eeg.class_distribution(_trials(spark, folder), "Emotion")


def gaze_class_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Balanced class weights N / (K n) for labelled trials."""
    return sampling.balanced_class_weights(_trials(spark, folder), "Emotion")


def gaze_label_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Labels with class index and display forms."""
    return trials.label_vocabulary(_trials(spark, folder))


def gaze_trials_validate(spark: SparkSession, folder: str) -> DataFrame:
    """Trials that cannot be trained on, with reasons; the quarantine is written as a table."""
    q = trials.validate(_trials(spark, folder))
    path = f"{run_folder(spark, 'gaze_trials_validate')}/quarantine"
    write_table(q, path)
    return spark.read.parquet(path)


def gaze_trial_standardize(spark: SparkSession, folder: str) -> DataFrame:
    """Features scaled to zero mean and unit population deviation."""
    t = _trials(spark, folder)
    z = trials.standardize(t, trials.feature_stats(t), prefix="z_")
    return z.select("row_id", *[f"z_{c}" for c in GAZE_FEATURES])


def gaze_trial_impute_median(spark: SparkSession, folder: str) -> DataFrame:
    """Missing features filled with the column median."""
    t = _trials(spark, folder)
    return trials.impute(t, trials.medians(t)).select("row_id", "Emotion", *GAZE_FEATURES)


def gaze_feature_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quartiles of each feature per label."""
    return trials.feature_quantiles(_trials(spark, folder))


def gaze_group_folds(spark: SparkSession, folder: str) -> DataFrame:
    """Five folds that never split a subject (largest subjects first to the lightest fold)."""
    t = _trials(spark, folder).filter(F.col("Emotion").isNotNull())
    return sampling.group_folds(t, "Subject", 5).select("row_id", "Subject", "fold")


def gaze_stratified_split(spark: SparkSession, folder: str) -> DataFrame:
    """20% stratified hold-out of labelled trials."""
    t = _trials(spark, folder).filter(F.col("Emotion").isNotNull()).select("row_id", "Emotion")
    return sampling.stratified_split(t, "Emotion", ["row_id"], 0.2, SEED).select("row_id", "Emotion", "split")


def gaze_target_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """Ordered target statistics of subject and stimulus per label."""
    return trials.target_encoding(_trials(spark, folder), seed=SEED)


def gaze_smote_augment(spark: SparkSession, folder: str) -> DataFrame:
    """Balanced and jittered trials; the table and the class counts before and after are written.

    Trials without a label or with a missing or non-finite feature are left out.
    """
    t = _trials(spark, folder).where(F.col("Emotion").isNotNull())
    t = t.where(" AND ".join(f"abs({c}) < double('Infinity')" for c in GAZE_FEATURES))
    stats = trials.feature_stats(t)
    ranked = sampling.rank_within(
        trials.standardize(t, stats).withColumn("_u", sampling.uniform_draw(SEED, "base", "row_id")), "Emotion", "_u")
    ranked = persist_result(spark, ranked.drop("_u"), "gaze_smote_augment", "standardized")
    out = persist_result(spark, augment.balance_and_jitter(ranked, stats, seed=SEED), "gaze_smote_augment")
    counts = out.groupBy("Emotion").agg(F.count_if(~F.col("is_synthetic")).alias("n_before"),
                                        F.count(F.lit(1)).alias("n_after"))
    persist_result(spark, counts, "gaze_smote_augment", "class_counts")
    return out.select("row_id", "Subject", "Emotion", "stimulus_id", *GAZE_FEATURES, "is_synthetic")
