"""Where jobs keep what they write: the cluster's shared checkpoint folder.

Jobs that materialise intermediate tables, stage results or streaming progress
put them under ``spark.checkpoint.dir``, the shared folder a cluster names for
exactly this. The setting is read from the session; only when it is unset (a
local test session, say) do we set one ourselves, under the session's
warehouse folder.

Every job works in a new folder of its own. ``scratch`` folders go when their
block ends; workspaces stay, since results are read from them, until the
``workspaces_removed`` block around the job ends.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from claimcast.storage import Location, OwnFolder

RECOMMENDED_CONF: dict[str, str] = {
    # Re-plan at run time: coalesce small shuffles, turn joins whose measured
    # side is small into broadcast joins, and split skewed join partitions
    # (one policy or claim key can hold a large share of all rows).
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_made: ContextVar[list[OwnFolder] | None] = ContextVar("workspaces", default=None)


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the jobs rely on, unless the session already set them.

    Overwrites that must replace only some partitions (stage results, claims
    snapshots) ask for dynamic partition overwrite on the write itself, so the
    session's own overwrite mode is left alone.
    """
    for key, value in RECOMMENDED_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set if missing.

    On a cluster whose warehouse is a local folder there is nothing to fall back
    on, since executors could not see each other's files: that is an error.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        warehouse = spark.conf.get("spark.sql.warehouse.dir", "spark-warehouse")
        master = spark.sparkContext.master
        if not master.startswith("local") and Location(spark, warehouse).scheme == "file":
            raise ValueError(f"set spark.checkpoint.dir to a folder that all executors of {master} share")
        spark.sparkContext.setCheckpointDir(warehouse.rstrip("/") + "/claimcast-checkpoints")
        path = spark.sparkContext.getCheckpointDir()
    return path.rstrip("/")


def _new_folder(spark: SparkSession, name: str) -> OwnFolder:
    return OwnFolder(spark, f"{shared_dir(spark)}/claimcast", name)


def new_workspace(spark: SparkSession, name: str) -> str:
    """A fresh folder for one job run, inside the shared checkpoint folder."""
    folder = _new_folder(spark, name)
    if (made := _made.get()) is not None:
        made.append(folder)
    return folder.uri


@contextmanager
def workspaces_removed() -> Iterator[None]:
    """Remove, when the block ends, the workspaces that jobs made inside it.
    Write or collect their results before then."""
    made: list[OwnFolder] = []
    token = _made.set(made)
    try:
        yield
    finally:
        _made.reset(token)
        for folder in made:
            folder.remove()


@contextmanager
def scratch(spark: SparkSession, name: str) -> Iterator[str]:
    """A fresh folder for tables that nothing reads once the block has ended."""
    folder = _new_folder(spark, name)
    try:
        yield folder.uri
    finally:
        folder.remove()


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Have Spark drop each query's shuffle files when the query ends, not at
    some later garbage collection. For jobs whose steps each end in a written
    table: they then need the disk of their largest step, not of all steps."""
    before = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a Parquet table at ``path`` and read it back.

    Cuts the lineage at a reliable, shared copy: later stages read the small
    result instead of re-running the scans and joins behind it, and a lost
    executor costs a re-read, not a recomputation.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
