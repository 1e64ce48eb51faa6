"""Corpus jobs over the tables of one folder, each ``(spark, root)`` to a DataFrame.

``root`` holds the tables as ``{root}/{table}.parquet``. Vocabulary files come from the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimcast.llm.contamination import benchmark_matches
from claimcast.llm.divergence import source_divergence
from claimcast.llm.jaccard import near_duplicates
from claimcast.llm.mixing import plan_mixture, repeating_weights
from claimcast.llm.packing import pack_documents
from claimcast.llm.passages import repeated_passages
from claimcast.llm.quality import quality_verdicts
from claimcast.llm.token_files import read_token_files, write_token_files
from claimcast.llm.toxicity import fit_toxicity, score_toxicity
from claimcast.session import configure, new_workspace

VOCABULARY = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 2048
MIX_WEIGHTS, MIX_SHARE, MIX_EPOCHS = (5, 2, 1), 1.5, 2


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return configure(spark).read.parquet(f"{root}/{name}.parquet")


def vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document by a model that never saw the held-out fifth of the labels"""
    docs, labels = table(spark, root, "documents"), table(spark, root, "labels")
    held_out = F.expr("crc32(cast(doc_id as string)) % 5 = 0")
    scores = score_toxicity(docs, fit_toxicity(docs, labels.where(~held_out)))
    return scores.select("doc_id", held_out.alias("held_out"), "score", F.expr("cast(score >= 0.5 as int)").alias("predicted"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Every document's pieces with their places in training sequences of 2,048 tokens"""
    return pack_documents(table(spark, root, "documents"), vocabulary(), SEQUENCE_TOKENS)


def shared_passages(spark: SparkSession, root: str) -> DataFrame:
    """Passages of 50 words or more that an earlier document has too, small edits included"""
    return repeated_passages(table(spark, root, "documents")).drop("text_crc32")


def token_file_index(spark: SparkSession, root: str) -> DataFrame:
    """All documents written as token-id files, and each document's place, length and checksum as read back from them"""
    folder = new_workspace(spark, "token-files")
    write_token_files(table(spark, root, "documents"), folder, vocabulary())
    return read_token_files(spark, folder)


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that contain a benchmark item, whole or nearly so"""
    return benchmark_matches(table(spark, root, "documents"), table(spark, root, "benchmark"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the smallest id it is linked to by near-equal word shingles"""
    return near_duplicates(table(spark, root, "documents"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Word and line statistics of every document, and whether it passes the quality rules"""
    return quality_verdicts(table(spark, root, "documents"))


def source_divergence_audit(spark: SparkSession, root: str) -> DataFrame:
    """Each source's distance in words from the other sources of its language, and the ten terms that mark it most"""
    return source_divergence(table(spark, root, "documents"))


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """The words that a mix of one and a half times the corpus takes of every document, no source more than twice over"""
    docs = table(spark, root, "documents")
    return plan_mixture(docs, repeating_weights(docs, MIX_WEIGHTS), MIX_SHARE, MIX_EPOCHS).drop("ticket")
