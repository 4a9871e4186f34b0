"""Remove lines that many documents of a host share and reject documents that little is left of."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from affectlake.llm.tables import batch, given_id, in_tasks, read_table, whole_id
from affectlake.llm.words import RunHashes, WordTable, mix64, runs_inside, word_tables
from affectlake.plans.output import persist_result

_SYMBOL = np.zeros(256, dtype=np.int64)
_SYMBOL[list(b"#*$%&|<>")] = 1
_STATS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_LINES = "array<struct<line:long,words:long>>"


def _sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    total = np.append(0, np.cumsum(values, dtype=np.int64))
    return total[offsets[1:]] - total[offsets[:-1]]


def _seen(codes: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each code: whether its group has it earlier, and whether it has it elsewhere at all."""
    mixed = mix64(codes ^ mix64(group.astype(np.uint64) + np.uint64(1)))
    order = np.argsort(mixed, kind="stable")
    same = mixed[order][1:] == mixed[order][:-1]
    earlier, shared = np.zeros(len(codes), bool), np.zeros(len(codes), bool)
    earlier[order[1:][same]] = True
    shared[order[1:][same]] = shared[order[:-1][same]] = True
    return earlier, shared


def _text_rules(table: WordTable) -> dict[str, np.ndarray]:
    """Counts of each text that need no other text."""
    data, offsets, n = table.data, table.offsets, table.n_words
    inside = np.zeros(len(data) + 1, np.int8)
    inside[table.start] += 1
    inside[table.end] -= 1
    character = (data & 0xC0) != 0x80
    codes, text = table.hashes(), table.text_of_word()
    full = np.flatnonzero(runs_inside(table, 3))
    shared = _seen(RunHashes(codes).of(full, full + 3), text[full])[1]
    repeated = np.zeros(len(codes), bool)
    for k in range(3):
        repeated[full[shared] + k] = True
    return {"n_words": n, "word_chars": _sums(character & (np.cumsum(inside[:-1], dtype=np.int8) > 0), offsets),
            "n_symbols": _sums(_SYMBOL[data], offsets), "n_repeat_words": _sums(repeated, table.first)}


def _lines(table: WordTable) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word of each line that has words, the end of its words, and its text."""
    breaks = np.append(0, np.cumsum(table.data == 10))
    line = breaks[table.start]
    text = table.text_of_word()
    new = np.append(True, (line[1:] != line[:-1]) | (text[1:] != text[:-1]))[:len(line)]
    first = np.flatnonzero(new)
    return first, np.append(first[1:], len(line))[:len(first)], text[first]


def _exact_lines(table: WordTable, first: np.ndarray) -> np.ndarray:
    """Hash the whole bytes of the lines that hold the given words."""
    breaks = np.flatnonzero(table.data == 10)
    at = table.start[first]
    edges = np.concatenate([[-1], breaks])
    text_end = np.repeat(table.offsets[1:], table.n_words)[first]
    text_begin = np.repeat(table.offsets[:-1], table.n_words)[first]
    begin = np.maximum(edges[np.searchsorted(breaks, at)] + 1, text_begin)
    stop = np.minimum(np.append(breaks, len(table.data))[np.searchsorted(breaks, at)], text_end)
    runs = RunHashes(mix64(table.data.astype(np.uint64) + np.uint64(1)))
    return mix64(runs.of(begin, stop) + (stop - begin).astype(np.uint64))


def _profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in batches:
        for (row, table), (_, lower) in zip(
                word_tables(b.column("text")), word_tables(b.column("text"), lower=True), strict=True):
            n = len(table.n_words)
            stats = _text_rules(table)
            first, stop, text = _lines(table)
            stats["n_dup_lines"] = np.bincount(text[_seen(_exact_lines(table, first), text)[0]], minlength=n)
            codes = lower.hashes()
            lines = RunHashes(codes).of(first, stop).view(np.int64)
            whole = (RunHashes(codes).of(table.first[:-1], table.first[1:]) ^ mix64(table.n_words)).view(np.int64)
            yield batch(
                id=b.column("id").slice(row, n), host=b.column("host").slice(row, n), whole=whole,
                **{k: stats[k].astype(np.int64) for k in _STATS},
                lines=pa.ListArray.from_arrays(
                    pa.array(np.searchsorted(text, np.arange(n + 1)).astype(np.int32)),
                    pa.StructArray.from_arrays([pa.array(lines), pa.array(stop - first)], ["line", "words"])))


def filter_by_line_frequency(docs: DataFrame, most_documents: int = 20, most_share: float = 0.02,
                             least_left: float = 0.5, id_col: str = "doc_id", text_col: str = "text",
                             host_col: str = "source") -> DataFrame:
    """Judge documents by what their host's common lines leave of them.

    Lines are compared by their lower-cased words.  A line is common when more
    than ``most_documents`` distinct documents of a host hold it, and more than
    the share ``most_share`` of the host's distinct documents.  Documents with
    the same words count once, so copies alone do not make their lines common.
    Common lines are removed; a document is depleted when less than
    ``least_left`` of its words are left.

    Also applies rules on the text alone: ``base_failed`` marks documents with
    fewer than 50 words, or with over half of the words in three-word runs that
    the text repeats.  Returns one row for each input row: the id, ``n_words``,
    ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``,
    ``n_common_words`` (words in removed lines), ``common_lines`` (their hashes,
    for :func:`without_lines`), ``base_failed`` and ``kept``.

    A null host is a host of its own.  A null text has no words.  Rows that
    share an id share their common lines.  Other columns are ignored.
    """
    spark = docs.sparkSession
    texts = docs.select(whole_id(id_col).alias("id"), F.col(host_col).cast("string").alias("host"),
                        F.col(text_col).cast("string").alias("text"))
    counts = ", ".join(f"{k} long" for k in _STATS)
    profile = persist_result(
        spark, in_tasks(texts, _profile, f"id long, host string, whole long, {counts}, lines {_LINES}"),
        "line-frequency", "profiles").withColumn("host", F.xxhash64("host", F.col("host").isNull()))
    hosts = profile.groupBy("host").agg(F.count_distinct("whole").alias("documents"))
    lines = profile.select("id", "host", "whole", F.inline("lines"))
    common = (
        lines.groupBy("host", "line").agg(F.count_distinct("whole").alias("n"))
        .where(F.col("n") > most_documents).join(hosts, "host")
        .where(F.col("n") > most_share * F.col("documents")).select("host", "line")
    )
    removed = lines.join(common, ["host", "line"]).dropDuplicates(["id", "whole", "line", "words"]) \
        .groupBy("id", "whole").agg(F.collect_set("line").alias("common_lines"))
    gone = F.aggregate(F.filter("lines", lambda x: F.array_contains("common_lines", x["line"])),
                       F.lit(0).cast("long"), lambda n, x: n + x["words"])
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (
        profile.join(removed, ["id", "whole"], "left")
        .withColumn("n_common_words", F.coalesce(gone, F.lit(0)))
        .select(given_id("id").alias(id_col), *_STATS, "n_common_words",
                F.coalesce("common_lines", F.array().cast("array<long>")).alias("common_lines"),
                failed.alias("base_failed"),
                (~failed & (F.col("n_words") - F.col("n_common_words") >= least_left * F.col("n_words"))).alias("kept"))
    )


def _drop_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in batches:
        texts, common = b.column("text").to_pylist(), b.column("common_lines").to_pylist()
        for k, gone in enumerate(common):
            if gone and texts[k]:
                lines = pa.array(texts[k].split("\n"))
                stay = []
                for row, table in word_tables(lines, lower=True):
                    codes = RunHashes(table.hashes()).of(table.first[:-1], table.first[1:]).view(np.int64)
                    stay += [lines[row + i].as_py() for i in np.flatnonzero(~np.isin(codes, gone) | (table.n_words == 0))]
                texts[k] = "\n".join(stay)
        yield batch(id=b.column("id"), text=pa.array(texts, pa.string()))


def without_lines(docs: DataFrame, verdicts: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id and text of the documents that ``verdicts`` keeps, without their common lines."""
    stay = verdicts.where("kept").select(whole_id(id_col).alias("id"), "common_lines").dropDuplicates(["id"])
    texts = docs.select(whole_id(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).join(stay, "id")
    return in_tasks(texts, _drop_lines, "id long, text string").select(given_id("id").alias(id_col), F.col("text").alias(text_col))


def line_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text counts of every document and whether the rules keep it."""
    return filter_by_line_frequency(read_table(spark, folder, "documents")).drop("common_lines")
