"""Short texts that change when a table does, so that a saved result can tell whether its inputs are still the same."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimcast.sources.footers import stored_files
from claimcast.storage import Location


def digest(*parts: object) -> str:
    return hashlib.sha256(repr(parts).encode()).hexdigest()[:32]


def rows_version(df: DataFrame) -> str:
    """By the rows themselves, in any order or partitioning. Costs one scan without a shuffle of rows."""
    columns = [df[f"`{name}`"] for name in sorted(df.columns)]
    # The hash skips NULLs, so their places are hashed too.
    hashed = F.xxhash64(*columns, *(c.isNull() for c in columns)).cast("decimal(20,0)")
    return digest(sorted(df.dtypes), *df.agg(F.count("*"), F.sum(hashed)).first())


def files_version(spark: SparkSession, path: str) -> str:
    """By the names, sizes and modification times of a table's files. Costs a listing, whatever the table's size."""
    entry = Location(spark, path).entry()
    if entry is not None and not entry.is_folder:
        return digest(path, entry.size, entry.modified)
    return rows_version(stored_files(spark, path).select("path", "length", "modificationTime"))
