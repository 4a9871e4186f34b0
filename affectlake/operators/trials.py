"""The labelled gaze trial table: validation, label vocabulary, scaling, imputation, quantiles, encodings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from affectlake.functions.labels import RATING_SUFFIX, first_token, title_token
from affectlake.operators import sampling
from affectlake.sources.tables import GAZE_FEATURES

REQUIRED = ["Subject", "Emotion", "stimulus_id", *GAZE_FEATURES]


def require_columns(df: DataFrame, cols: Sequence[str] = REQUIRED) -> DataFrame:
    """Fail naming every missing column; starts no job."""
    missing = [c for c in cols if c not in df.columns]
    if missing:
        raise ValueError(f"missing required columns: {', '.join(missing)}")
    return df


def validate(trials: DataFrame) -> DataFrame:
    """Rows that cannot be trained on: ``no_label``, or ``missing_feature`` with the count of bad features."""
    require_columns(trials)
    bad = [F.when(F.col(c).isNull() | F.isnan(c), 1).otherwise(0) for c in GAZE_FEATURES]
    n_bad = sum(bad[1:], bad[0])
    reason = F.when(F.col("Emotion").isNull(), "no_label").when(n_bad > 0, "missing_feature")
    return trials.select("row_id", reason.alias("reason"),
                         F.when(F.col("Emotion").isNull(), F.lit(0)).otherwise(n_bad).cast("long").alias("n_missing")) \
        .filter(F.col("reason").isNotNull())


def label_vocabulary(trials: DataFrame) -> DataFrame:
    """Distinct labels with class index (code-point order), display name, token, title and row count."""
    counts = trials.filter(F.col("Emotion").isNotNull()).groupBy("Emotion").agg(F.count(F.lit(1)).alias("n"))
    # One row per distinct label: a global window over the grouped table is tiny.
    idx = F.row_number().over(Window.orderBy(F.col("Emotion").cast("binary"))) - 1
    return counts.select(
        "Emotion", idx.cast("int").alias("class_index"),
        F.lower(F.regexp_replace("Emotion", RATING_SUFFIX + "$", "")).alias("name"),
        first_token("Emotion").alias("token"), title_token("Emotion").alias("title"), "n")


def feature_stats(df: DataFrame, features: Sequence[str] = GAZE_FEATURES) -> dict:
    """Mean and population deviation per feature over non-null values (one aggregation, one row)."""
    row = df.agg(*[F.avg(c).alias(f"m{i}") for i, c in enumerate(features)],
                 *[F.stddev_pop(c).alias(f"s{i}") for i, c in enumerate(features)]).first()
    out = {}
    for i, c in enumerate(features):
        s = row[f"s{i}"]
        out[c] = (row[f"m{i}"], 1.0 if (s is None or s == 0) else s)
    return out


def standardize(df: DataFrame, stats: dict, prefix: str = "") -> DataFrame:
    """``(x - mean) / sd`` with the given statistics; NULL stays NULL."""
    return df.withColumns({f"{prefix}{c}": (F.col(c) - F.lit(m)) / F.lit(s) for c, (m, s) in stats.items()})


def unstandardize(df: DataFrame, stats: dict) -> DataFrame:
    return df.withColumns({c: F.col(c) * F.lit(s) + F.lit(m) for c, (m, s) in stats.items()})


def _middle(df: DataFrame, column: str, most_rows: int) -> float | None:
    """Exact median of one column.

    Approximate quantiles bracket the middle, the rows below are counted, and
    the search goes on inside the bracket until at most ``most_rows`` are left.
    """
    values = df.where(F.col(column).isNotNull()).select(F.col(column).alias("v"))
    n = values.count()
    if not n:
        return None

    def at(rank: int) -> float:
        inside, size, below = values, n, 0
        while size > most_rows:
            place = (rank - below) / size
            low, high = inside.agg(F.percentile_approx("v", [max(0.0, place - 0.001), min(1.0, place + 0.001)], 10000)).first()[0]
            less, equal, within = inside.agg(
                F.count_if(F.col("v") < low), F.count_if(F.col("v") == low), F.count_if(F.col("v").between(low, high))).first()
            if below + less <= rank < below + less + equal:
                return low
            if not below + less <= rank < below + less + within or within == size:
                return inside.orderBy("v").offset(rank - below).first()[0]
            inside, size, below = inside.where(F.col("v").between(low, high)), within, below + less
        return sorted(r[0] for r in inside.collect())[rank - below]

    return (at((n - 1) // 2) + at(n // 2)) / 2


def medians(df: DataFrame, features: Sequence[str] = GAZE_FEATURES,
            most_rows: int = 20_000) -> dict:
    """Exact median per feature over non-null values (mean of the two middle values for even counts)."""
    return {c: _middle(df, c, most_rows) for c in features}


def impute(df: DataFrame, fill: dict) -> DataFrame:
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in fill.items() if v is not None})


def feature_quantiles(trials: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of each feature per label (NULL labels and values ignored)."""
    long = trials.filter(F.col("Emotion").isNotNull()).select(
        "Emotion", F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("v"))
                                       for c in GAZE_FEATURES])).alias("_f"))
    long = long.select("Emotion", "_f.feature", "_f.v").filter(F.col("v").isNotNull())
    q = F.percentile_approx("v", [0.25, 0.5, 0.75], accuracy)
    agg = long.groupBy("Emotion", "feature").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select("Emotion", "feature", "n", F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"),
                      F.col("_q")[2].alias("q75"))


def target_encoding(trials: DataFrame, columns: Sequence[str] = ("Subject", "stimulus_id"),
                    seed: int = 42) -> DataFrame:
    """Ordered target statistics: per row, column and label, from earlier rows in a seeded order.

    ``te = (earlier rows with the same value and label + prior) / (earlier rows with the value + 1)``.
    Earlier-row counts use chunked prefix sums, so a frequent value stays parallel.
    """
    from affectlake.operators.sequence import prefix_label_counts
    d = trials.filter(F.col("Emotion").isNotNull()).withColumn("_u", sampling.uniform_draw(seed, "order", "row_id"))
    counts = {r[0]: r[1] for r in d.groupBy("Emotion").count().collect()}
    labels = sorted(counts)
    total = sum(counts.values())
    priors = {k: counts[k] / total for k in labels}
    out = None
    for c in columns:
        p = prefix_label_counts(d.select("row_id", c, "Emotion", "_u"), c, "_u", "Emotion", labels,
                                F.floor(F.col("_u") * sampling.DRAW_BUCKETS))
        rows = F.array(*[F.struct(F.lit(lab).alias("label"),
                                  ((F.col(f"_before_{i}") + F.lit(priors[lab])) / (F.col("_before") + 1)).alias("te"))
                         for i, lab in enumerate(labels)])
        part = p.select("row_id", F.lit(c).alias("column"), F.inline(rows))
        out = part if out is None else out.unionByName(part)
    return out
