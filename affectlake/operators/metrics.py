"""Classification metrics over any scored table.

A scored table has an ``actual`` and a ``predicted`` label column and, for
ranking metrics, one score column per class.  All metrics are aggregations; the
only per-class ordering (ROC) is done on a table of distinct scores that is
cut into score buckets, so a class with many rows stays parallel.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ROC_BUCKETS = 1024


def accuracy(scored: DataFrame, actual: str = "actual", predicted: str = "predicted") -> DataFrame:
    """One row: ``n``, ``n_correct``, ``accuracy``."""
    return scored.agg(F.count(F.lit(1)).alias("n"),
                      F.count(F.when(F.col(actual) == F.col(predicted), 1)).alias("n_correct")) \
        .withColumn("accuracy", F.col("n_correct") / F.col("n"))


def accuracy_by(scored: DataFrame, keys: Sequence[str], actual: str = "actual",
                predicted: str = "predicted") -> DataFrame:
    return scored.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col(actual) == F.col(predicted), 1)).alias("n_correct")) \
        .withColumn("accuracy", F.col("n_correct") / F.col("n"))


def balanced_accuracy(scored: DataFrame, actual: str = "actual", predicted: str = "predicted") -> DataFrame:
    """Mean recall over the classes that occur as actual."""
    rec = scored.groupBy(actual).agg(
        (F.count(F.when(F.col(actual) == F.col(predicted), 1)) / F.count(F.lit(1))).alias("recall"))
    return rec.agg(F.count(F.lit(1)).alias("n_classes"), F.avg("recall").alias("balanced_accuracy"))


def _class_grid(spark, classes: Sequence[str]) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(a).alias("actual"), F.lit(p).alias("predicted"))
                      for a in classes for p in classes])
    return spark.range(1).select(F.inline(pairs))


def confusion_matrix(scored: DataFrame, classes: Sequence[str], actual: str = "actual",
                     predicted: str = "predicted") -> DataFrame:
    """Counts per (actual, predicted) over the full class grid, zeros included."""
    counts = scored.groupBy(F.col(actual).alias("actual"), F.col(predicted).alias("predicted")) \
        .agg(F.count(F.lit(1)).alias("n"))
    grid = _class_grid(scored.sparkSession, classes)
    return grid.join(counts, ["actual", "predicted"], "left") \
        .select("actual", "predicted", F.coalesce("n", F.lit(0)).cast("long").alias("n"))


def classification_report(scored: DataFrame, classes: Sequence[str], actual: str = "actual",
                          predicted: str = "predicted") -> DataFrame:
    """Precision, recall, F1 and support per class, plus accuracy, macro and weighted rows (0/0 is 0)."""
    cm = confusion_matrix(scored, classes, actual, predicted)
    per = cm.groupBy("actual").agg(F.sum("n").alias("support"),
                                   F.sum(F.when(F.col("actual") == F.col("predicted"), F.col("n"))).alias("tp"))
    pred = cm.groupBy(F.col("predicted").alias("actual")).agg(F.sum("n").alias("n_pred"))
    d = per.join(pred, "actual")
    zero = F.lit(0.0)
    prec = F.coalesce(F.try_divide(F.col("tp"), F.col("n_pred")), zero)
    rec = F.coalesce(F.try_divide(F.col("tp"), F.col("support")), zero)
    d = d.select(F.col("actual").alias("label"), prec.alias("precision"), rec.alias("recall"),
                 F.col("support").cast("long").alias("support"), "tp")
    d = d.withColumn("f1", F.coalesce(F.try_divide(2 * F.col("precision") * F.col("recall"),
                                                   F.col("precision") + F.col("recall")), zero))
    totals = d.agg(F.sum("support").alias("N"), F.sum("tp").alias("TP"),
                   F.avg("precision").alias("mp"), F.avg("recall").alias("mr"), F.avg("f1").alias("mf"),
                   F.sum(F.col("precision") * F.col("support")).alias("wp"),
                   F.sum(F.col("recall") * F.col("support")).alias("wr"),
                   F.sum(F.col("f1") * F.col("support")).alias("wf"))
    acc = F.coalesce(F.try_divide(F.col("TP"), F.col("N")), zero)

    def row(label, p, r, f):
        return F.struct(F.lit(label).alias("label"), p.cast("double").alias("precision"),
                        r.cast("double").alias("recall"), f.cast("double").alias("f1"),
                        F.col("N").cast("long").alias("support"))

    def weighted(c):
        return F.coalesce(F.try_divide(F.col(c), F.col("N")), zero)

    summary = totals.select(F.inline(F.array(
        row("accuracy", acc, acc, acc),
        row("macro avg", F.col("mp"), F.col("mr"), F.col("mf")),
        row("weighted avg", weighted("wp"), weighted("wr"), weighted("wf")))))
    cols = ["label", "precision", "recall", "f1", "support"]
    return d.select(*cols).unionByName(summary.select(*cols))


def class_scores(scored: DataFrame, classes: Sequence[str], score_cols: Sequence[str],
                 actual: str = "actual") -> DataFrame:
    """Long form ``class, score, is_pos`` with one row per scored row and class."""
    arr = F.array(*[F.struct(F.lit(c).alias("class"), F.col(s).cast("double").alias("score"))
                    for c, s in zip(classes, score_cols)])
    d = scored.select(F.col(actual).alias("_actual"), F.explode(arr).alias("_c"))
    return d.select(F.col("_c.class").alias("class"), F.col("_c.score").alias("score"),
                    (F.col("_actual") == F.col("_c.class")).alias("is_pos"))


def _score_table(long: DataFrame) -> DataFrame:
    """Per class and distinct score: positives, negatives, and counts at or above it."""
    per = long.groupBy("class", "score").agg(
        F.count(F.when(F.col("is_pos"), 1)).alias("pos"),
        F.count(F.when(~F.col("is_pos"), 1)).alias("neg"))
    bucket = F.least(F.greatest(F.floor(F.col("score") * ROC_BUCKETS), F.lit(0)), F.lit(ROC_BUCKETS)).cast("long")
    per = per.withColumn("_b", bucket)
    bt = per.groupBy("class", "_b").agg(F.sum("pos").alias("_bp"), F.sum("neg").alias("_bn"))
    above = Window.partitionBy("class").orderBy(F.desc("_b")).rowsBetween(Window.unboundedPreceding, -1)
    bt = bt.select("class", "_b", F.coalesce(F.sum("_bp").over(above), F.lit(0)).alias("_op"),
                   F.coalesce(F.sum("_bn").over(above), F.lit(0)).alias("_on"))
    per = per.join(bt, ["class", "_b"])
    within = Window.partitionBy("class", "_b").orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, 0)
    per = per.withColumns({"cum_pos": F.col("_op") + F.sum("pos").over(within),
                           "cum_neg": F.col("_on") + F.sum("neg").over(within)})
    totals = per.groupBy("class").agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    return per.join(totals, "class").drop("_b", "_op", "_on")


def roc_curves(scored: DataFrame, classes: Sequence[str], score_cols: Sequence[str],
               actual: str = "actual") -> DataFrame:
    """One-vs-rest ROC points per class at every distinct score, plus the (0, 0) start.

    Classes with no positives or no negatives get no rows.
    """
    t = _score_table(class_scores(scored, classes, score_cols, actual)).filter((F.col("P") > 0) & (F.col("N") > 0))
    pts = t.select("class", F.col("score").alias("threshold"),
                   (F.col("cum_neg") / F.col("N")).alias("fpr"), (F.col("cum_pos") / F.col("P")).alias("tpr"))
    start = t.select("class").distinct().select("class", F.lit(float("inf")).alias("threshold"),
                                                F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr"))
    return start.unionByName(pts)


def roc_auc(scored: DataFrame, classes: Sequence[str], score_cols: Sequence[str],
            actual: str = "actual") -> DataFrame:
    """Area under each class's ROC curve: P(positive outscores negative), ties counting one half."""
    t = _score_table(class_scores(scored, classes, score_cols, actual))
    below = F.col("N") - F.col("cum_neg")
    agg = t.groupBy("class").agg(
        F.sum(F.col("pos") * (below + 0.5 * F.col("neg"))).alias("_s"),
        F.first("P").alias("P"), F.first("N").alias("N"))
    auc = F.when((F.col("P") > 0) & (F.col("N") > 0), F.col("_s") / (F.col("P") * F.col("N")))
    names = scored.sparkSession.range(1).select(F.explode(F.array(*[F.lit(c) for c in classes])).alias("class"))
    return names.join(agg.select("class", auc.alias("auc")), "class", "left")
