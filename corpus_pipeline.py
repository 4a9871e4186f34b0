"""Turn a folder of crawled documents into a mixed, tokenised training corpus.

Each stage takes the session, the documents its predecessor kept and the folder
of input tables.  ``run`` writes every stage's result to the shared folder and
reads it back, so a lost executor never costs more than one stage.

Documents with null or repeated ids pass through every stage like others; rows
that share an id but not the text stay documents of their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from affectlake.llm.near_duplicates import link_near_duplicates
from affectlake.llm.piece_matching import encode_documents, model_path
from affectlake.llm.quality_classifier import fit_quality, score_quality
from affectlake.llm.source_mixing import mix_sources
from affectlake.llm.substring_dedup import remove_repeated_passages
from affectlake.llm.tables import read_table, whole_id
from affectlake.plans.output import persist_result

LEAST_QUALITY = 0.3


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents that a classifier fitted on the labelled ones finds good enough."""
    model = fit_quality(docs, read_table(spark, folder, "labels"))
    others = [c for c in docs.columns if c != "doc_id"]
    return score_quality(docs, model, keep=others).where(F.col("score") >= LEAST_QUALITY).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates, and one of rows that repeat its id and text."""
    kept = link_near_duplicates(docs).where("kept").select(whole_id("doc_id").alias("_id"))
    return docs.withColumn("_id", whole_id("doc_id")).join(kept, "_id", "left_semi") \
        .withColumn("_text", F.xxhash64("text")).dropDuplicates(["_id", "_text"]).select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove passages that an earlier document holds already; ``n_chars`` follows the text."""
    others = [c for c in docs.columns if c not in ("doc_id", "text", "n_chars")]
    cut = remove_repeated_passages(docs, keep=others)
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take documents from all sources by their weights; some are taken twice, some not at all."""
    return mix_sources(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode the mixed documents as SentencePiece ids."""
    return encode_documents(docs, model_path())


STAGES = [
    ("quality classifier", drop_low_quality),
    ("near-duplicate removal", keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("source mixing", mix),
    ("sentencepiece encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = persist_result(spark, stage(spark, docs, folder), "corpus", name.replace(" ", "-"))
    return docs
