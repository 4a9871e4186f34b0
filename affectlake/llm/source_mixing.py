"""Mix sources to target weights by weighted fair queueing.

Each source is a queue of shuffled documents, served in proportion to its
weight.  A document's virtual finish time is the number of words its source has
sent up to its end, divided by the source's weight.  Sorting all documents by
virtual time interleaves the sources; cutting the order where the word budget is
reached gives every source its share.  A queue may be sent several times over,
and one that runs out leaves its service to the others.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from affectlake.llm.running import running_total, shuffled
from affectlake.llm.tables import WORD, given_id, read_table, whole_id
from affectlake.plans.output import persist_result

WEIGHTS = (5, 2, 1)
_ROWS_A_RANGE = 200_000


def _source_targets(sizes: DataFrame, weights: tuple[int, ...], share: float, most_passes: int) -> DataFrame:
    """Weight, size and target words of each source.

    A source that is sent out completely before that time stops there; the time
    is found by taking the sources in the order in which they would run out.
    """
    everything = Window.partitionBy()
    by_name = Window.orderBy("unnamed", "source")
    by_end = Window.orderBy("ends", "unnamed", "source")
    before = by_end.rowsBetween(Window.unboundedPreceding, -1)
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    sources = (
        sizes.groupBy("unnamed", "source").agg(F.sum("size").alias("source_size"))
        .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int")))
        .withColumn("ends", most_passes * F.col("source_size") / F.col("weight"))
        .withColumn("budget", share * F.sum("source_size").over(everything))
        .withColumn("spent", F.coalesce(most_passes * F.sum("source_size").over(before), F.lit(0)))
        .withColumn("waiting", F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0)))
        .withColumn("level", (F.col("budget") - F.col("spent")) / F.col("waiting"))
    )
    cut = F.coalesce(F.max(F.when(F.col("level") <= F.col("ends"), F.col("level"))).over(everything),
                     F.max("ends").over(everything))
    return sources.withColumn("cut", cut).withColumn(
        "target", F.least(F.col("weight") * F.col("cut"), most_passes * F.col("source_size").cast("double"))) \
        .select("unnamed", "source", "weight", "source_size", "target")


def _time_of_budget(queue: DataFrame, share: float, most_passes: int) -> float | None:
    """The virtual time from which on documents no longer fit into the budget; None if all do.

    All passes of all documents are sorted by the time at which half of them is
    sent, in ranges of bounded size.  The words of whole ranges are summed
    first, then row by row from the range on in which the budget runs out.
    """
    turns = queue.where("size > 0").select(
        "size", F.explode(F.sequence(F.lit(0), F.lit(most_passes - 1))).alias("pass"), "middle", "lap") \
        .select("size", (F.col("middle") + F.col("pass") * F.col("lap")).alias("time"))
    ranges = ceil(max(1, queue.count() * most_passes) / _ROWS_A_RANGE)
    order = persist_result(queue.sparkSession, turns.repartitionByRange(ranges, "time").withColumn(
        "range", F.spark_partition_id()), "source-mix", "order")
    so_far = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, 0)  # a row for each range
    ends = order.groupBy("range").agg(F.sum("size").alias("words")).withColumn("end", F.sum("words").over(so_far))
    budget = share * (order.agg(F.sum("size")).first()[0] or 0) / most_passes
    inside = Window.partitionBy("range").orderBy("time", "size").rowsBetween(Window.unboundedPreceding, 0)
    sent = order.join(ends.where(F.col("end") > budget), "range").withColumn(
        "sent", F.col("end") - F.col("words") + F.sum("size").over(inside))
    return sent.where(F.col("sent") - F.col("size") / 2 > budget).agg(F.min("time")).first()[0]


def schedule_documents(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = 1.5, most_passes: int = 2,
                       seed: int = 0, id_col: str = "doc_id", text_col: str = "text",
                       source_col: str = "source", keep: Sequence[str] = ()) -> DataFrame:
    """Say how often the mix takes each document, in order of virtual finish time.

    Sources in order of their names, null last, take the ``weights`` in turn.
    The budget is ``share`` times the words of all documents (at most
    ``most_passes``).  No source is sent more than ``most_passes`` times.  The
    document at which the budget runs out is taken when at least half of it fits.

    Returns one row for each input row: the id, ``size`` in words (0 for a null
    text), ``source_size``, ``target`` (words wanted from the source),
    ``passes`` (how often it is taken) and ``finish`` (of the first pass).  The
    same rows always give the same mix.  Rows that share an id are documents of
    their own.  The columns to ``keep`` follow; others are ignored.
    """
    if not 0 <= share <= most_passes:
        raise ValueError("the share must lie between 0 and most_passes")
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    sizes = persist_result(docs.sparkSession, docs.select(
        whole_id(id_col).alias("id"), F.col(source_col).isNull().alias("unnamed"),
        F.coalesce(F.col(source_col).cast("string"), F.lit("")).alias("source"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("size"), *keep)
        .withColumn("place", shuffled("id", seed=seed)), "source-mix", "sizes")
    sent = running_total(sizes, ["unnamed", "source"], "place", ["id", "size"], "size", "sent", sizes.count())
    queue = persist_result(
        docs.sparkSession, sent.join(_source_targets(sizes, weights, share, most_passes), ["unnamed", "source"])
        .withColumn("finish", F.col("sent") / F.col("weight"))
        .withColumn("middle", F.col("finish") - F.col("size") / (2 * F.col("weight")))
        .withColumn("lap", F.col("source_size") / F.col("weight")), "source-mix", "queue")
    cut = _time_of_budget(queue, share, most_passes)
    fits = [F.lit(1) if cut is None else (F.col("middle") + k * F.col("lap") < cut).cast("int") for k in range(most_passes)]
    return queue.withColumn("passes", F.when(F.col("size") > 0, sum(fits, F.lit(0))).otherwise(0)).select(
        given_id("id").alias(id_col), "size", "source_size", "target", "passes", "finish", "lap", *keep).orderBy("finish", id_col)


def mix_sources(docs: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """The mixed corpus: each taken document once for each pass, sorted by virtual finish time.

    Keeps the columns of ``docs``.  Takes the options of :func:`schedule_documents`.
    Documents that share an id are told apart by their text and source; rows that
    share all three are taken as often as all of them together, as the first one.
    """
    text, source = options.get("text_col", "text"), options.get("source_col", "source")
    own = F.xxhash64(id_col, text, source, F.col(source).isNull())
    named = docs.withColumns({"_id": whole_id(id_col), "_mark": own})
    plan = schedule_documents(named, **{**options, "id_col": id_col, "keep": ("_mark",)}).where("passes > 0").select(
        whole_id(id_col).alias("_id"), "_mark", F.posexplode(F.sequence(F.lit(1), "passes")).alias("_pass", "_n"), "finish", "lap")
    plan = plan.groupBy("_id", "_mark").agg(F.collect_list(F.col("finish") + F.col("_pass") * F.col("lap")).alias("_all"))
    return named.dropDuplicates(["_id", "_mark"]).join(plan, ["_id", "_mark"]).withColumn("_finish", F.explode("_all")) \
        .orderBy("_finish", "_id").select(docs.columns)


def mixed_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mix of all sources takes from each document."""
    plan = schedule_documents(read_table(spark, folder, "documents"))
    return plan.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("passes")).alias("taken"), "finish")
