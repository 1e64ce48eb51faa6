"""Raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, root) and returns what it keeps. Its result is written as Parquet and read again as the next
stage's documents. All stages but the last return the columns of their input, whatever further ones it has.

Every stage drops rows without a doc_id, since no decision or packed piece could name them. Null and empty texts are clean
and stay, texts of any length are read whole, and an empty table gives an empty one. Rows that share an id stand or fall
together unless a stage says otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimcast.llm.contamination import benchmark_matches
from claimcast.llm.jaccard import near_duplicates
from claimcast.llm.jobs import SEQUENCE_TOKENS, table, vocabulary
from claimcast.llm.packing import pack_documents
from claimcast.llm.passages import repeated_passages, without_passages
from claimcast.llm.toxicity import fit_toxicity, score_toxicity
from claimcast.session import materialize, new_workspace, shuffles_freed, workspaces_removed
from claimcast.sources.tables import table_path
from claimcast.sources.versions import digest, files_version
from claimcast.storage import CommitLog, Location, OwnFolder

INPUT_TABLES = ("documents", "labels", "benchmark")
FINISHED = "_finished"


def _named(docs: DataFrame) -> DataFrame:
    return docs.where("doc_id is not null")


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The ids are written first: Spark then knows their size, and where they are few it leaves the texts where they lie."""
    ids = materialize(rejected.select("doc_id"), new_workspace(docs.sparkSession, "rejected"))
    return _named(docs).join(ids, "doc_id", "left_anti").select([f"`{c}`" for c in docs.columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that score under 0.5 with a model learnt from all labels. Texts without words stay, and so do all documents,
    with a warning, if the labelled ones are not of both kinds."""
    model = fit_toxicity(docs, table(spark, root, "labels"))
    return _without(docs, score_toxicity(docs.where(F.col("text").rlike(r"\S")), model).where("score >= 0.5"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates; documents without words all stay. Of rows equal in
    id and text, one stays."""
    groups = materialize(near_duplicates(_named(docs)), new_workspace(spark, "groups"))
    kept = _without(docs, groups.where("n_shingles > 0 and component_id != doc_id"))
    repeats = groups.groupBy("doc_id").count().where("count > 1")
    return kept if repeats.isEmpty() else kept.dropDuplicates(["doc_id", "text"])


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents without the passages that an earlier one has too; those of which no word is left go. Rows that share an id
    each lose their own passages. ``n_chars`` is counted anew."""
    kept = without_passages(_named(docs), repeated_passages(docs))
    return kept.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else kept


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that contain no benchmark item; all of them if there is no item"""
    return _without(docs, benchmark_matches(docs, table(spark, root, "benchmark")))


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Places of all documents' pieces in training sequences. Every row is packed, a null or empty text as its end token alone."""
    return pack_documents(_named(docs), vocabulary(), SEQUENCE_TOKENS)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Apply all stages to ``documents``, keeping their results in ``folder`` (by default a new one) and nothing else.

    Given the folder of an earlier run over the same input files, stages that it finished are not run again, so a stopped run
    loses one stage at most.
    """
    version = digest(*(files_version(spark, table_path(root, name)) for name in INPUT_TABLES))
    folder = folder or new_workspace(spark, "corpus")
    log = CommitLog(Location(spark, folder) / FINISHED)
    finished = {record["stage"]: record["folder"] for record in log.newest_first() if record["version"] == version}
    docs = table(spark, root, "documents")
    for name, stage in STAGES:
        if name not in finished:
            result = OwnFolder(spark, folder, name.replace(" ", "-"))
            with workspaces_removed(), shuffles_freed(spark):
                stage(spark, docs, root).write.parquet(result.uri)
            log.append({"stage": name, "version": version, "folder": result.name})
            finished[name] = result.name
        docs = spark.read.parquet(f"{folder}/{finished[name]}")
    return docs
