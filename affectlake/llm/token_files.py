"""Token files: documents as entropy-coded blocks of token ids, in order of their ids.

A folder of token files holds two Parquet tables.  ``frequencies`` has the one
frequency table that all blocks share.  ``blocks`` has a row for each block of
whole documents: its place in the order (``part``, ``block``), the ids and token
counts of its documents, the coded tokens and how many they are.  Any block can
be decoded alone, and its segments too (see :mod:`entropy_coding`).
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from affectlake.llm.entropy_coding import decode_block, encode_block, shared_frequencies, symbol_table
from affectlake.llm.tables import batch, given_id, in_tasks, read_table, whole_id
from affectlake.llm.token_lists import UnitCache
from affectlake.llm.words import word_tables
from affectlake.plans.output import write_table
from affectlake.session import run_folder

_BLOCK_TOKENS = 500_000
_BLOCKS = "part int, block int, ids array<long>, sizes array<long>, n_tokens long, data binary"


@lru_cache(maxsize=2)
def _word_cache(path: str, end_id: int) -> UnitCache:
    """A cache of encoded words, kept while the Python worker lives."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    split = tokenizer.encode("|", add_special_tokens=False).ids

    def encode(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Encode words in one text with "|" between them, and those that hold "|" one by one."""
        odd = [i for i, w in enumerate(words) if b"|" in w]
        joined = list(words)
        for i in odd:
            joined[i] = b""
        parts = [b" | ".join(joined[at:at + 5000]).decode() for at in range(0, len(words), 5000)]
        found = [np.array([*x.ids, split[0]]) for x in tokenizer.encode_batch_fast(parts, add_special_tokens=False)]
        found += [np.array([*x.ids, split[0]]) for x in
                  tokenizer.encode_batch_fast([words[i].decode() for i in odd], add_special_tokens=False)]
        ids = np.concatenate(found)
        stop = np.flatnonzero(ids == split[0])[:len(words)]
        start = np.append(0, stop[:-1] + 1)
        size = stop - start
        ends = np.cumsum([len(x) for x in found])
        for i, own, end in zip(odd, found[len(parts):], ends[len(parts):].tolist(), strict=True):
            start[i], size[i] = end - len(own), len(own) - 1
        return ids, start, size

    if len(split) != 1:
        raise ValueError("the tokenizer must have one token for '|'")
    return UnitCache(encode, [end_id])


def tokenize_words(column: pa.Array, path: str, end_id: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Ids of each text and the end id, in slices: first row, all ids, and each text's place in them.

    For tokenizers that split at white space, so a word's ids don't depend on
    the words around it.
    """
    cache = _word_cache(path, end_id)
    for row, table in word_tables(column):
        raw = table.data.tobytes()
        yield row, *cache.tokens(table, table.hashes(), lambda i, t=table, r=raw: r[t.start[i]:t.end[i]])


def _blocks_of_ids(path: str, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number = TaskContext.get().partitionId(), 0
        ids, sizes, tokens, held = [], [], [], 0

        def block():
            size = np.concatenate(sizes)
            return batch(part=pa.array([part], pa.int32()), block=pa.array([number], pa.int32()),
                         ids=pa.array([np.concatenate(ids)]), sizes=pa.array([size]), n_tokens=[int(size.sum())],
                         data=pa.array([np.concatenate(tokens).astype("<u4").tobytes()], pa.binary()))

        for b in batches:
            own = b.column("id").to_numpy()
            for row, found, place in tokenize_words(b.column("text"), path, end_id):
                ids.append(own[row:row + len(place) - 1])
                sizes.append(np.diff(place))
                tokens.append(found)
                held += len(found)
                if held >= _BLOCK_TOKENS:
                    yield block()
                    ids, sizes, tokens, held, number = [], [], [], 0, number + 1
        if ids:
            yield block()
    return run


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(0, np.int64)
    for b in batches:
        for data in b.column("data"):
            own = np.bincount(np.frombuffer(data.as_buffer(), "<u4"))
            low, counts = sorted((own, counts), key=len)
            counts[:len(low)] += low
    token = np.flatnonzero(counts)
    yield batch(token=token, n=counts[token])


def _recoded(function):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for k in range(len(b)):
                row = b.slice(k, 1)
                data = pa.array([function(row.column("data")[0].as_buffer())], pa.binary())
                yield row.set_column(row.schema.get_field_index("data"), "data", data)
    return run


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int, vocabulary: int,
                      id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode all texts and write them to a new folder, in ascending order of their ids.

    ``end_id`` follows every document.  A null text is an empty one; a null id
    comes first; rows that share an id stand next to each other.
    """
    spark = docs.sparkSession
    texts = docs.select(whole_id(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    ordered = texts.repartitionByRange("id").sortWithinPartitions("id", "text")
    plain = f"{run_folder(spark, 'token-files')}/ids"
    write_table(in_tasks(ordered, _blocks_of_ids(tokenizer, end_id), _BLOCKS), plain, compression="zstd")
    blocks = spark.read.schema(_BLOCKS).parquet(plain)
    counts = np.zeros(vocabulary, np.int64)
    for token, n in in_tasks(blocks, _count, "token long, n long").groupBy("token").agg(F.sum("n")).collect():
        counts[token] = n  # a row for each token of the vocabulary at most
    freq = shared_frequencies(counts)
    write_table(spark.createDataFrame([(freq.tolist(),)], "frequencies array<long>"), f"{folder}/frequencies")
    coded = in_tasks(blocks, _recoded(lambda data: encode_block(np.frombuffer(data, "<u4").astype(np.int64), freq)), _BLOCKS)
    write_table(coded, f"{folder}/blocks", compression="uncompressed")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of a folder of token files: ``id``, ``tokens``, ``n_tokens``, and ``start``.

    ``start`` counts the tokens of all documents before it.  ``ids_crc32`` is a
    checksum of the tokens as little-endian 32-bit numbers.
    """
    freq = np.array(spark.read.parquet(f"{folder}/frequencies").first()[0], dtype=np.uint32)
    blocks = spark.read.schema(_BLOCKS).parquet(f"{folder}/blocks")
    before = Window.orderBy("part", "block").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.select("part", "block", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("first"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        symbols = symbol_table(freq)
        for b in batches:
            for k in range(len(b)):
                tokens = decode_block(b.column("data")[k].as_py(), freq, symbols).astype("<u4")
                ids, sizes = b.column("ids")[k].values.to_numpy(), b.column("sizes")[k].values.to_numpy()
                ends = np.cumsum(sizes)
                raw = memoryview(tokens.tobytes())
                yield batch(
                    part=pa.array([b.column("part")[k].as_py()] * len(ids), pa.int32()),
                    block=pa.array([b.column("block")[k].as_py()] * len(ids), pa.int32()), id=ids, own=ends - sizes,
                    n_tokens=sizes, ids_crc32=pa.array(
                        [crc32(raw[4 * (e - s):4 * e]) for e, s in zip(ends.tolist(), sizes.tolist(), strict=True)], pa.int64()),
                    tokens=pa.ListArray.from_arrays(pa.array(np.append(0, ends).astype(np.int32)), pa.array(tokens.astype(np.int32))))

    found = in_tasks(blocks, decode, "part int, block int, id long, own long, n_tokens long, ids_crc32 long, tokens array<int>")
    return found.join(starts, ["part", "block"]).select(
        given_id("id").alias("id"), (F.col("first") + F.col("own")).alias("start"), "n_tokens", "ids_crc32", "tokens")


def token_file_digest(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents to token files, read them back, and say where each stands and what it holds."""
    out = f"{run_folder(spark, 'token-files')}/files"
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write_token_files(read_table(spark, folder, "documents"), out, path, end_id=1, vocabulary=49408)
    return read_token_files(spark, out).select(F.col("id").alias("doc_id"), "start", "n_tokens", "ids_crc32")
