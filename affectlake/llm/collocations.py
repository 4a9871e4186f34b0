"""Phrases whose words meet more often than chance, mined from a weighted graph of word pairs.

Nodes of the graph are pairs of neighbouring words and edges are runs of three,
which lead from their first pair to their last.  Only edges are counted in the
texts.  How often a pair or a word occurs follows from what flows out of it, plus
the pieces that end there.  Paths without branches are compacted: all pairs
inside one occur only as part of longer phrases.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from affectlake.llm.tables import batch, in_tasks, read_table
from affectlake.llm.words import mix64, text_slices, word_table
from affectlake.plans.output import persist_result

#: Lower-cases A to Z and turns the signs that end a piece into line ends.
_SIMPLE = np.arange(256, dtype=np.uint8)
_SIMPLE[65:91] += 32
_SIMPLE[list(b".,;:!?")] = 10
_SLICE = 2_000_000
_BUSY = 1000
_SALTS = 16
_KEYS = ("lang", "phrase")


def _words(phrase: str, first: int, count: int) -> Column:
    return F.array_join(F.slice(F.split(phrase, " "), first, count), " ")


def _numbered(column: pa.Array, langs: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, pa.Array]]:
    """The words of a slice of texts, as numbers of its distinct ones.

    Yields the number of each word, the piece it lies in, and for each number
    the row of a text that has it, its hash and its spelling.
    """
    for row, data, offsets in text_slices(column, _SLICE):
        table = word_table(_SIMPLE[data], offsets)
        if len(table.start):
            text = table.text_of_word()
            ends = np.cumsum((table.data >= 10) & (table.data <= 13))
            piece = ends[table.start] + text
            codes = table.hashes()
            _, first, number = np.unique(mix64(codes ^ langs[row + text]), return_index=True, return_inverse=True)
            raw = table.data.tobytes()
            spelled = [raw[a:b] for a, b in zip(table.start[first].tolist(), table.end[first].tolist(), strict=True)]
            yield number, piece, row + text[first], codes[first], pa.array(spelled, pa.binary()).cast(pa.string())


def _lang_hashes(column: pa.Array) -> np.ndarray:
    coded = column.dictionary_encode()
    return mix64(coded.indices.to_numpy().astype(np.uint64) + np.uint64(1))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in batches:
        for number, _, row, _, spelled in _numbered(b.column("text"), _lang_hashes(b.column("lang"))):
            yield batch(lang=b.column("lang").take(pa.array(row)), word=spelled, n=np.bincount(number))


def _count_runs(busy: list[str]):
    """Count runs of three words, and of two at the end of a piece.

    Runs that open with two ``busy`` words are dealt over several tasks by ``salt``.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for number, piece, row, codes, spelled in _numbered(b.column("text"), _lang_hashes(b.column("lang"))):
                size = len(row) + 1
                follows = np.append(piece[1:] == piece[:-1], [False, False])
                at = np.flatnonzero(follows)
                third = np.append(number, size - 1)[np.where(follows[at + 1], at + 2, len(number))]
                pairs, pair = np.unique(number[at] * size + number[at + 1], return_inverse=True)
                runs, n = np.unique(pair * size + third, return_counts=True)
                (one, two), three = np.divmod(pairs[runs // size], size), runs % size
                often = pc.is_in(spelled, pa.array(busy, pa.string())).to_numpy(zero_copy_only=False)
                salt = np.append(codes % np.uint64(_SALTS), np.uint64(0)).astype(np.int32) + 1
                known = pa.concat_arrays([spelled, pa.array([None], pa.string())])
                phrase = pc.binary_join_element_wise(*(known.take(pa.array(k)) for k in (one, two, three)), " ", null_handling="skip")
                yield batch(lang=b.column("lang").take(pa.array(row[one])), run=phrase, n=n,
                            salt=np.where(often[one] & often[two], salt[three], np.int32(0)))
    return run


def phrase_counts(docs: DataFrame, least: int) -> DataFrame:
    """How often each phrase of up to three words occurs in each language, from ``least`` on.

    Full runs of three words are the edges; runs of two are the corrections at
    the end of pieces.  Both lie in the task of the pair they open with, so one
    shuffle gives the edges and all that flows through a pair.  A pair with a
    word outside the ``_BUSY`` most frequent ones has less than that share of
    all runs; the others are dealt over several tasks and summed again.  The
    phrase of no words counts all words of the language.
    """
    spark = docs.sparkSession
    given = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), "text")
    words = in_tasks(given, _count_words, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))
    words = persist_result(spark, words, "collocations", "words")
    busy = [r.word for r in words.orderBy(F.desc("n")).limit(_BUSY).collect()]
    pair = F.substring_index("run", " ", 2)
    edges = in_tasks(given, _count_runs(busy), "lang string, run string, n long, salt int").repartition("lang", pair, "salt") \
        .withColumn("pair", pair).groupBy("lang", "pair", "salt", "run").agg(F.sum("n").alias("n"))
    often = (F.size(F.split("run", " ")) == 3) & (F.col("n") >= least)
    flows = edges.select("lang", "pair", "salt", "n", F.explode(F.array_compact(F.array("pair", F.when(often, F.col("run"))))).alias("phrase")) \
        .groupBy("lang", "pair", "salt", "phrase").agg(F.sum("n").alias("n")).where((F.col("n") >= least) | (F.col("salt") > 0))
    found = flows.select("lang", "phrase", F.size(F.split("phrase", " ")).alias("size"), "n") \
        .unionByName(words.where(F.col("n") >= least).select("lang", F.col("word").alias("phrase"), F.lit(1).alias("size"), "n"))
    counts = found.groupBy(*_KEYS, "size").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    return counts.unionByName(words.groupBy("lang").agg(F.sum("n").alias("n")).select(
        "lang", F.lit("").alias("phrase"), F.lit(0).alias("size"), "n"))


def compact_paths(counts: DataFrame) -> DataFrame:
    """Join edges that can only follow each other into paths.

    Two edges belong together if all that flows through the pair between them
    takes both.  Each edge learns the first edge of its path and its distance
    from it; both double with every pass, so long passages need few passes.
    Returns ``lang``, ``phrase``, ``n``, ``head`` and ``steps`` for each edge.
    """
    spark = counts.sparkSession
    edges = counts.where("size = 3").select(*_KEYS, "n")
    inner = counts.where("size = 2").select("lang", F.col("phrase").alias("pair"), "n")
    into = edges.select("lang", _words("phrase", 2, 2).alias("pair"), "n", F.col("phrase").alias("before"))
    out = edges.withColumn("pair", _words("phrase", 1, 2))
    via = inner.join(into, ["lang", "pair", "n"])
    paths = out.join(via, ["lang", "pair", "n"], "left").select(
        *_KEYS, "n", F.coalesce("before", "phrase").alias("head"),
        F.when(F.col("before").isNull(), 0).otherwise(1).cast("long").alias("steps"),
        F.col("before").isNull().alias("done"))
    paths = persist_result(spark, paths, "collocations", "paths")
    while not paths.where("not done").isEmpty():
        ahead = paths.select("lang", F.col("phrase").alias("head"), F.col("head").alias("next"),
                             F.col("steps").alias("more"), F.col("done").alias("ends"))
        moved = paths.where("not done").join(ahead, ["lang", "head"]).select(
            *_KEYS, "n", F.col("next").alias("head"), (F.col("steps") + F.col("more")).alias("steps"),
            F.col("ends").alias("done"))
        paths = persist_result(spark, paths.where("done").unionByName(moved), "collocations", "paths")
    return paths.drop("done")


def _nested(counts: DataFrame, paths: DataFrame, percent: int) -> DataFrame:
    """Pairs that mostly occur inside a run of three words."""
    last = paths.groupBy("lang", "head").agg(F.max("steps").alias("steps"))
    inside = paths.where("steps > 0").select("lang", _words("phrase", 1, 2).alias("phrase"))
    ends = paths.where("steps = 0").select("lang", _words("phrase", 1, 2).alias("phrase"), F.col("n").alias("longer")) \
        .unionByName(paths.join(last, ["lang", "head", "steps"]).select(
            "lang", _words("phrase", 2, 2).alias("phrase"), F.col("n").alias("longer")))
    strong = ends.groupBy(*_KEYS).agg(F.max("longer").alias("longer")).join(counts, list(_KEYS)) \
        .where(F.col("longer") * 100 >= F.col("n") * percent).select(*_KEYS)
    return inside.unionByName(strong)


def _look_up(phrases: DataFrame, counts: DataFrame, part: str, name: str) -> DataFrame:
    """Add the count of a part of each phrase; frequent parts are dealt over several tasks."""
    salts = F.explode(F.sequence(F.lit(0), F.lit(_SALTS - 1)))
    known = counts.select("lang", F.col("phrase").alias(part), F.col("n").alias(name), salts.alias("salt"))
    return phrases.withColumn("salt", F.pmod(F.xxhash64("phrase"), F.lit(_SALTS)).cast("int")) \
        .join(known, ["lang", part, "salt"]).drop("salt")


def mine_collocations(docs: DataFrame, least: int = 10, nested_percent: int = 50) -> DataFrame:
    """Score all phrases of two or three words that occur ``least`` times or more in a language.

    ``docs`` needs ``text`` and ``lang``; other columns are ignored.  Texts are
    lower-cased (A to Z) and cut into pieces at punctuation and line ends;
    phrases never cross pieces.  Returns ``lang``, ``phrase``, its count ``a``,
    the counts ``l`` and ``r`` of the two parts at its weakest cut, ``n`` (words
    of the language), ``score`` (millionths of a * a / (l * r), rounded down) and
    ``passage_words``, the length of the unbranched passage that a phrase of
    three words belongs to.  A phrase is left out if a longer one holds
    ``nested_percent`` of its occurrences or more.

    Null and empty texts have no words.  A null language is ``und``.  Repeated
    rows count each time.  An empty table gives no rows.
    """
    spark = docs.sparkSession
    counts = persist_result(spark, phrase_counts(docs, least), "collocations", "counts")
    paths = compact_paths(counts)
    length = paths.groupBy("lang", "head").agg((F.max("steps") + 3).alias("passage_words"))
    passages = paths.join(length, ["lang", "head"]).select(*_KEYS, "passage_words")
    phrases = counts.where("size in (2, 3)").join(_nested(counts, paths, nested_percent), list(_KEYS), "left_anti")

    cuts = phrases.select(*_KEYS, "size", F.col("n").alias("a"),
                          F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut")) \
        .withColumn("left", F.expr("substring_index(phrase, ' ', cut)")) \
        .withColumn("right", F.expr("substring_index(phrase, ' ', cut - size)"))
    cuts = _look_up(_look_up(cuts, counts, "left", "l"), counts, "right", "r")
    wide = {c: F.col(c).cast("decimal(18,0)") for c in ("a", "l", "r")}
    cuts = cuts.withColumns({f"_{c}": v for c, v in wide.items()}) \
        .withColumn("score", F.expr("(_a * _a * 1000000) div (_l * _r)"))
    weakest = cuts.groupBy(*_KEYS).agg(F.min(F.struct("score", "cut", "a", "l", "r")).alias("cut"))
    total = F.broadcast(counts.where("size = 0").select("lang", "n"))
    return weakest.join(total, "lang").join(passages, list(_KEYS), "left").select(
        *_KEYS, "cut.a", "cut.l", "cut.r", "n", "cut.score", F.coalesce("passage_words", F.lit(2).cast("long")).alias("passage_words"))


def top_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest collocations of each language."""
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return mine_collocations(read_table(spark, folder, "documents")).withColumn("rank", F.row_number().over(order)) \
        .where("rank <= 2000").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score", "passage_words")
