"""A factorisation machine that scores document quality.

Each document is a sparse vector of hashed words, structure statistics and
metadata.  Besides a weight, every feature has a short factor vector, and the
product of two features' vectors is the weight of their pair.  All pairs are
scored in linear time: the square of the factors' sum less the sum of squares.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from affectlake.llm.tables import batch, given_id, in_tasks, read_table, whole_id
from affectlake.llm.words import WordTable, mix64, word_tables

_WORDS = 2**16
_BINS = 16
_STATS = 8


@dataclass
class Rows:
    """Sparse rows: row ``d`` has ``values`` at ``features`` from ``first[d]`` to ``first[d + 1]``."""

    features: np.ndarray
    values: np.ndarray
    first: np.ndarray


def _shares(table: WordTable) -> np.ndarray:
    """Statistics of each text's structure, from 0 to 1."""
    data, words = table.data, np.maximum(1, table.n_words)
    edges = table.offsets

    def total(mask: np.ndarray, at: np.ndarray = edges) -> np.ndarray:
        sums = np.append(0, np.cumsum(mask))
        return sums[at[1:]] - sums[at[:-1]]

    chars = np.maximum(1, np.diff(edges))
    upper, lower = total((data >= 65) & (data <= 90)), total((data >= 97) & (data <= 122))
    symbol = np.isin(data, np.frombuffer(b"#*$%&|<>{}[]=~^_\\/@", np.uint8))
    codes = mix64(table.hashes() ^ mix64(table.text_of_word().astype(np.uint64)))
    _, example = np.unique(codes, return_index=True)
    distinct = np.bincount(table.text_of_word()[example], minlength=len(words))
    length = table.end - table.start
    return np.stack([
        upper / np.maximum(1, upper + lower), np.sqrt(total(symbol) / chars), np.sqrt(total((data >= 48) & (data <= 57)) / chars),
        np.sqrt(total(data == 33) / chars), np.minimum(1, total(length, table.first) / words / 20),
        1 - distinct / words, np.minimum(1, np.log1p(table.n_words) / 12), np.sqrt(total(data == 10) / chars)], axis=1)


def _rows(table: WordTable, metadata: np.ndarray) -> Rows:
    n = len(table.n_words)
    key = table.text_of_word() * _WORDS + (table.hashes() & np.uint64(_WORDS - 1)).astype(np.int64)
    key, count = np.unique(key, return_counts=True)
    text, word = key // _WORDS, key % _WORDS
    weight = np.log1p(count)
    norm = np.sqrt(np.bincount(text, weight**2, minlength=n))
    shares = _shares(table)
    binned = np.minimum(_BINS - 1, (shares * _BINS).astype(np.int64)) + _WORDS + np.arange(_STATS) * _BINS
    plain = np.broadcast_to(_WORDS + _STATS * _BINS + np.arange(_STATS), shares.shape)
    given = _WORDS + _STATS * (_BINS + 1) + np.arange(metadata.shape[1]) * 64 + metadata
    wide = np.concatenate([binned, plain, given], axis=1)
    values = np.concatenate([np.ones(binned.shape), shares, np.ones(given.shape)], axis=1)
    texts = np.concatenate([text, np.repeat(np.arange(n), wide.shape[1])])
    order = np.argsort(texts, kind="stable")
    return Rows(np.concatenate([word, wide.ravel()])[order],
                np.concatenate([weight / norm[text], values.ravel()])[order], np.searchsorted(texts[order], np.arange(n + 1)))


def _featured(batches: Iterator[pa.RecordBatch], metadata: int) -> Iterator[tuple[pa.RecordBatch, Rows]]:
    for b in batches:
        given = np.stack([b.column(f"meta{k}").to_numpy() for k in range(metadata)], axis=1) \
            if metadata else np.zeros((len(b), 0), np.int64)
        for row, table in word_tables(b.column("text")):
            n = len(table.n_words)
            yield b.slice(row, n), _rows(table, given[row:row + n])


@dataclass
class FactorisationMachine:
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def margins(self, rows: Rows) -> np.ndarray:
        return self._parts(rows)[0]

    def _parts(self, rows: Rows) -> tuple[np.ndarray, ...]:
        at, x = rows.first[:-1], rows.values[:, None]
        scaled = self.factors[rows.features] * x
        total = np.add.reduceat(scaled, at)
        pairs = (total**2 - np.add.reduceat(scaled**2, at)).sum(axis=1) / 2
        return self.bias + np.add.reduceat(self.weights[rows.features] * rows.values, at) + pairs, scaled, total

    def scores(self, rows: Rows) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.margins(rows), -30, 30)))

    @classmethod
    def fit(cls, rows: Rows, labels: np.ndarray, size: int, factors: int = 8, passes: int = 12, rate: float = 0.05,
            decay: float = 1e-5, seed: int = 0) -> FactorisationMachine:
        """Adaptive gradient steps on the logistic loss over shuffled batches."""
        draw = np.random.default_rng(seed)
        share = (labels.sum() + 0.5) / (len(labels) + 1)
        model = cls(float(np.log(share / (1 - share))), np.zeros(size), draw.normal(0, 0.02, (size, factors)))
        if len(np.unique(labels)) < 2:
            model.factors[:] = 0
            return model
        speed = np.full((size, factors + 1), 1e-4)
        for _ in range(passes):
            order = draw.permutation(len(labels))
            for at in range(0, len(order), 128):
                some = order[at:at + 128]
                count = rows.first[some + 1] - rows.first[some]
                ends = np.cumsum(count)
                pick = np.repeat(rows.first[some] - ends + count, count) + np.arange(ends[-1])
                part = Rows(rows.features[pick], rows.values[pick], np.append(0, ends))
                margin, scaled, total = model._parts(part)
                error = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels[some]) / len(some)
                step = np.repeat(error, count) * part.values
                grad = np.column_stack([step, step[:, None] * (np.repeat(total, count, axis=0) - scaled)])
                used, where = np.unique(part.features, return_inverse=True)
                grad = np.stack([np.bincount(where, grad[:, k], len(used)) for k in range(factors + 1)], axis=1)
                grad += decay * np.column_stack([model.weights[used], model.factors[used]])
                speed[used] += grad**2
                grad *= rate / np.sqrt(speed[used])
                model.weights[used] -= grad[:, 0]
                model.factors[used] -= grad[:, 1:]
                model.bias -= rate * float(error.sum())
        return model


def _prepared(docs: DataFrame, id_col: str, text_col: str, metadata: tuple[str, ...], *more: Column) -> DataFrame:
    """Texts and metadata; a metadata number becomes the position of its highest bit, 0 for null."""
    bits = [F.when(F.col(c) > 0, F.least(F.lit(62), F.floor(F.log2(F.col(c).cast("double")))) + 1).otherwise(0) for c in metadata]
    return docs.select(whole_id(id_col).alias("id"), F.col(text_col).cast("string").alias("text"), *more,
                       *(F.coalesce(b, F.lit(0)).cast("long").alias(f"meta{k}") for k, b in enumerate(bits)))


def fit_quality(docs: DataFrame, labels: DataFrame, metadata: tuple[str, ...] = ("n_chars",), most_rows: int = 8000,
                id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality") -> FactorisationMachine:
    """Learn from the documents that ``labels`` marks 0 or 1.

    At most about ``most_rows`` of them are used, drawn by a hash of their ids;
    that bounds what the driver gathers.  Null labels and null ids are left out.
    Without labels of both kinds every text gets the share of ones as its score.
    """
    marked = labels.where(F.col(label_col).isin(0, 1)).select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("double").alias("label")).dropDuplicates(["id"])
    share = min(1.0, most_rows / max(1, marked.count()))
    drawn = marked.where(F.pmod(F.xxhash64("id"), F.lit(10**6)) < int(share * 10**6))
    texts = _prepared(docs, id_col, text_col, metadata).join(drawn, "id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b, rows in _featured(batches, len(metadata)):
            first = pa.array(rows.first.astype(np.int32))
            yield batch(id=b.column("id"), label=b.column("label"),
                        features=pa.ListArray.from_arrays(first, pa.array(rows.features.astype(np.int32))),
                        values=pa.ListArray.from_arrays(first, pa.array(rows.values.astype(np.float32))))

    table = in_tasks(texts, run, "id long, label double, features array<int>, values array<float>").toArrow().sort_by("id")
    features, values = table["features"].combine_chunks(), table["values"].combine_chunks()
    sizes = np.array(pa.compute.list_value_length(features), dtype=np.int64)
    rows = Rows(features.flatten().to_numpy().astype(np.int64), values.flatten().to_numpy().astype(float), np.append(0, np.cumsum(sizes)))
    return FactorisationMachine.fit(rows, table["label"].to_numpy(), _WORDS + _STATS * (_BINS + 1) + 64 * len(metadata))


def score_quality(docs: DataFrame, model: FactorisationMachine, metadata: tuple[str, ...] = ("n_chars",),
                  id_col: str = "doc_id", text_col: str = "text", keep: Sequence[str] = ()) -> DataFrame:
    """The id and ``score`` of each row: the chance, from 0 to 1, that its label is 1.

    Null and empty texts are scored on their structure alone.  Null and repeated
    ids are kept as they are.  The columns to ``keep`` follow; others are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b, rows in _featured(batches, len(metadata)):
            yield batch(id=b.column("id"), score=pa.array(model.scores(rows)), others=b.column("others"))

    others = F.struct(F.lit(0).alias("_"), *keep).alias("others")
    given = _prepared(docs, id_col, text_col, metadata, others)
    return in_tasks(given, run, f"id long, score double, others {given.schema['others'].dataType.simpleString()}") \
        .select(given_id("id").alias(id_col), "score", *[F.col("others")[c].alias(c) for c in keep])


def held_out(modulus: int, remainder: int, id_col: str = "doc_id") -> Column:
    """A fixed test part: documents whose hashed id has the given remainder."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % modulus == remainder, F.lit(False))


def quality_scores(spark: SparkSession, folder: str, threshold: float = 0.3) -> DataFrame:
    """Score all documents with a model that has not seen the held-out fifth."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    model = fit_quality(docs, labels.where(~held_out(5, 0)))
    return score_quality(docs, model).select(
        "doc_id", held_out(5, 0).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
