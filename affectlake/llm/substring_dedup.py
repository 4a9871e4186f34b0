"""Remove passages that repeat an earlier passage of the corpus word for word.

Repeats are found level by level.  Windows of half the wanted length are
matched first, and only those that repeat are extended to the whole length;
the search ends when nothing is left to extend.

At the first level a window of ``length`` words is represented by its *anchor*,
the half-length window in it with the smallest hash.  Equal windows have equal
anchors, so about one word in six is shuffled and no repeat is lost.
Neighbouring windows with one anchor form a *region*.  Regions that are equal
as a whole settle all their windows at once; only an anchor that occurs in
different regions needs the second level, where its windows are hashed one by
one.  Every task keeps the first occurrence of what it has seen and settles the
rest itself, so a passage that a third of all documents share sends one row
from each task, not one from each document.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from affectlake.llm.tables import WORD, batch, given_id, in_tasks, read_table, whole_id
from affectlake.llm.words import RunHashes, WordTable, mix64, runs_inside, text_slices, word_table, word_tables
from affectlake.plans.output import persist_result

_OCCURRENCES = "key long, content long, id long, mark long, start long, stop long, settled boolean"
#: Occurrences that a task gathers before it keeps the first of each and sends them on.
_GATHER = 1_000_000


def _smallest(values: np.ndarray, span: int) -> np.ndarray:
    """For each start, the position of the leftmost smallest of the next ``span`` values."""
    best, at, width = values, np.arange(len(values)), 1
    while width < span:
        step = min(width, span - width)
        n = len(best) - step
        right = best[step:] < best[:n]
        at = np.where(right, at[step:], at[:n])
        best = np.where(right, best[step:], best[:n])
        width += step
    return at


def _regions(table: WordTable, length: int) -> tuple[np.ndarray, ...]:
    """Anchor hash, content hash, text, first word and end of each region of the texts."""
    half = length // 2
    whole = runs_inside(table, length)
    if not whole.any():
        none = np.zeros(0, np.int64)
        return none, none, none, none, none
    runs = RunHashes(table.hashes())
    anchors = runs.every(half)
    starts = np.flatnonzero(whole)
    at = _smallest(anchors, length - half + 1)[starts]
    opens = np.append(True, (at[1:] != at[:-1]) | (np.diff(starts) > 1))
    closes = np.append(opens[1:], True)
    start, stop = starts[opens], starts[closes] + length
    text = np.searchsorted(table.first, start, side="right") - 1
    begin = table.first[text]
    return (anchors[at[opens]].view(np.int64), runs.of(start, stop).view(np.int64), text,
            start - begin, stop - begin)


def _merged(ids: np.ndarray, marks: np.ndarray, start: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, ...]:
    """Join spans of one document that touch or overlap."""
    order = np.lexsort((start, marks, ids))
    ids, marks, start, stop = ids[order], marks[order], start[order], stop[order]
    opens = np.append(True, (ids[1:] != ids[:-1]) | (marks[1:] != marks[:-1]) | (start[1:] > stop[:-1]))[:len(ids)]
    first = np.flatnonzero(opens)
    return ids[first], marks[first], start[first], np.maximum.reduceat(stop, first) if len(first) else stop


def _combined(parts: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    """Keep the first occurrence of each content; later ones are settled as repeats."""
    key, content, ids, marks, start, stop = (np.concatenate(c) for c in zip(*parts, strict=True))
    both = mix64(key.view(np.uint64) ^ mix64(content.view(np.uint64)))
    order = np.lexsort((start, marks, ids, both))
    key, content, ids, marks, start, stop, both = (x[order] for x in (key, content, ids, marks, start, stop, both))
    opens = np.append(True, both[1:] != both[:-1])[:len(both)]
    lead = np.flatnonzero(opens)[np.cumsum(opens) - 1]
    later = (ids != ids[lead]) | (marks != marks[lead]) | (start != start[lead])
    gone = _merged(ids[later], marks[later], start[later], stop[later])
    own = mix64(gone[0].view(np.uint64)).view(np.int64)  # spreads settled spans over the tasks
    return batch(
        key=np.append(key[opens], own), content=np.append(content[opens], gone[2]),
        id=np.append(ids[opens], gone[0]), mark=np.append(marks[opens], gone[1]),
        start=np.append(start[opens], gone[2]), stop=np.append(stop[opens], gone[3]),
        settled=np.append(np.zeros(int(opens.sum()), bool), np.ones(len(own), bool)))


def _gathered(parts: Iterator[tuple[np.ndarray, ...]]) -> Iterator[pa.RecordBatch]:
    held, n = [], 0
    for part in parts:
        if len(part[0]):
            held.append(part)
            n += len(part[0])
        if n >= _GATHER:
            yield _combined(held)
            held, n = [], 0
    if held:
        yield _combined(held)


def _find_regions(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def parts():
            for b in batches:
                ids, marks = b.column("id").to_numpy(), b.column("mark").to_numpy()
                for row, table in word_tables(b.column("text")):
                    key, content, text, start, stop = _regions(table, length)
                    yield key, content, ids[row:][text], marks[row:][text], start, stop
        return _gathered(parts())
    return run


def _find_windows(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def parts():
            for b in batches:
                ids, marks, spans = b.column("id").to_numpy(), b.column("mark").to_numpy(), b.column("spans")
                for row, table in word_tables(b.column("text")):
                    part = spans.slice(row, len(table.n_words))
                    text = np.repeat(np.arange(len(part)), np.diff(part.offsets.to_numpy()))
                    own = part.flatten()
                    lo, hi = own.field("start").to_numpy(), own.field("stop").to_numpy()
                    fits = hi <= table.n_words[text]
                    text, lo, hi = text[fits], lo[fits], hi[fits]
                    n = hi - lo - length + 1
                    start = np.repeat(lo, n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
                    text = np.repeat(text, n)
                    at = table.first[text] + start
                    codes = table.hashes()
                    yield (RunHashes(codes).of(at, at + length).view(np.int64),
                           RunHashes(mix64(codes)).of(at, at + length).view(np.int64),
                           ids[row:][text], marks[row:][text], start, start + length)
        return _gathered(parts())
    return run


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop the words that the spans cover, each with the separators after it."""
    for b in batches:
        spans, texts = b.column("spans"), b.column("text")
        for row, data, offsets in text_slices(texts):
            table, n = word_table(data, offsets), len(offsets) - 1
            part = spans.slice(row, n)
            counts = np.diff(part.offsets.to_numpy())
            text = np.repeat(np.arange(n), counts)
            own = part.flatten()
            first, size = table.first[text], table.n_words[text]
            change = np.zeros(len(table.start) + 1, np.int64)
            np.add.at(change, first + np.minimum(own.field("start").to_numpy(), size), 1)
            np.add.at(change, first + np.minimum(own.field("stop").to_numpy(), size), -1)
            gone = np.cumsum(change)[:-1] > 0
            stops = np.append(table.start[1:], len(data))
            last = table.first[1:][table.n_words > 0] - 1
            stops[last] = offsets[1:][table.n_words > 0]
            edge = np.zeros(len(data) + 1, np.int8)
            edge[table.start[gone]] += 1
            edge[stops[gone]] -= 1
            keep = np.cumsum(edge[:-1], dtype=np.int8) == 0
            kept_before = np.append(0, np.cumsum(keep))
            removed = np.add.reduceat(np.append(gone, False).astype(np.int64), table.first[:-1]) \
                if n else np.zeros(0, np.int64)
            removed[table.n_words == 0] = 0
            cut = pa.StringArray.from_buffers(
                n, pa.py_buffer(kept_before[offsets].astype(np.int32)), pa.py_buffer(data[keep]))
            if texts.null_count:
                nothing = texts.slice(row, n).is_null()
                cut = pc.if_else(nothing, pa.scalar(None, pa.string()), cut)
            yield pa.RecordBatch.from_arrays(
                [b.column("id").slice(row, n), b.column("others").slice(row, n), cut, pa.array(table.n_words.astype(np.int64)), pa.array(removed)],
                ["id", "others", "text", "n_words", "n_removed"])


def _first_occurrence(found: DataFrame) -> DataFrame:
    """Mark each occurrence that is not the first of its content, and keys with several contents."""
    by_key = Window.partitionBy("key")
    by_content = Window.partitionBy("key", "content").orderBy("id", "mark", "start")
    return (
        found.withColumn("several", F.min("content").over(by_key) != F.max("content").over(by_key))
        .withColumn("lead", F.first(F.struct("id", "mark", "start")).over(by_content))
        .withColumn("repeat", F.col("settled") | (F.col("lead") != F.struct("id", "mark", "start")))
    )


def _spans(found: DataFrame) -> DataFrame:
    return found.groupBy("id", "mark").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))


def remove_repeated_passages(docs: DataFrame, length: int = 20, id_col: str = "doc_id",
                             text_col: str = "text", keep: Sequence[str] = ()) -> DataFrame:
    """Remove every word that lies in a window of ``length`` words seen earlier.

    Earlier means in a document with a smaller id, or further left in the same
    document.  All windows are judged on the input texts.  ``length`` must be
    even.  Returns one row for each input row: the id, ``text`` without the
    repeats, ``n_words`` of the input text and ``n_removed``, and the columns to
    ``keep``.

    A null text stays null and has no words; texts shorter than a window stay as
    they are.  A null id counts as the smallest.  Rows that share an id but not
    the text are documents of their own, in a fixed order; rows that share both
    are copies of one document, which are not earlier than each other.  Other
    columns are ignored.
    """
    if length < 2 or length % 2:
        raise ValueError("length must be even and at least 2")
    spark = docs.sparkSession
    others = F.struct(F.lit(0).alias("_"), *keep)
    given = docs.select(whole_id(id_col).alias("id"), F.col(text_col).cast("string").alias("text"), others.alias("others")) \
        .withColumn("mark", F.xxhash64("text"))
    texts = given.drop("others")
    regions = _first_occurrence(in_tasks(texts, _find_regions(length), _OCCURRENCES))
    level = persist_result(
        spark, regions.where("repeat or several").select("id", "mark", "start", "stop", "repeat"), "repeated-passages", "regions")
    left = texts.join(_spans(level.where("not repeat")), ["id", "mark"])
    windows = _first_occurrence(in_tasks(left, _find_windows(length), _OCCURRENCES))
    gone = _spans(level.where("repeat").select("id", "mark", "start", "stop").unionByName(
        windows.where("repeat").select("id", "mark", "start", "stop")))
    none = F.array().cast("array<struct<start:long,stop:long>>")
    kind = given.schema["others"].dataType.simpleString()
    cut = in_tasks(given.join(gone, ["id", "mark"], "left").withColumn("spans", F.coalesce("spans", none)),
                   _cut, f"id long, others {kind}, text string, n_words long, n_removed long")
    return cut.select(given_id("id").alias(id_col), *[F.col("others")[c].alias(c) for c in keep], F.col("text").alias(text_col),
                      "n_words", "n_removed")


def passage_dedup_digest(spark: SparkSession, folder: str) -> DataFrame:
    """Words removed from each document as repeated passages of 20 words, and a digest of what stays."""
    cut = remove_repeated_passages(read_table(spark, folder, "documents"))
    words = F.array_join(F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit(WORD), F.lit(0)), " ")
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(words.cast("binary"), 256).alias("kept_sha256"))
