"""Holding every file of a Parquet table to the declared schema.

Spark takes a table's schema from one of its files and reads a column that another file lacks as NULL. A claims file
delivered without ``cat_code`` would thus pass as a month without catastrophes. Here the executors read the footer of
every file, and nothing else of it. Files with the same footer schema form one layout; a table of a million files
usually has one or two. One file of each layout is then compared with the declared schema, as Spark types it.

Tasks open files through Arrow, which reaches mounted folders, HDFS and the common object stores. A file that it cannot
open counts as a layout of its own, so Spark reads that footer: slower, but no file goes unchecked.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

FILE_COLUMNS = ("path", "modificationTime", "length", "content")
PARALLEL_FOOTERS = 8

_INTEGRAL_WIDTH = {T.ByteType: 1, T.ShortType: 2, T.IntegerType: 4, T.LongType: 8}


class SchemaMismatchError(ValueError):
    """A stored table lacks a declared column or stores it as another type."""


def _readable_as(stored: T.DataType, declared: T.DataType) -> bool:
    """True when values of ``stored`` type convert to ``declared`` without loss."""
    if stored == declared:
        return True
    if type(stored) in _INTEGRAL_WIDTH and type(declared) in _INTEGRAL_WIDTH:
        return _INTEGRAL_WIDTH[type(stored)] <= _INTEGRAL_WIDTH[type(declared)]
    if isinstance(stored, T.FloatType) and isinstance(declared, T.DoubleType):
        return True
    if isinstance(stored, T.DecimalType) and isinstance(declared, T.DecimalType):
        return (
            stored.scale <= declared.scale
            and stored.precision - stored.scale <= declared.precision - declared.scale
        )
    if isinstance(stored, T.StringType) and isinstance(declared, T.StringType):
        return True
    return False


def require_columns(stored: T.StructType, declared: Iterable[T.StructField], what: str) -> None:
    """Raise ``SchemaMismatchError``, naming every fault, unless each declared column is stored in a readable type."""
    types, problems = {f.name: f.dataType for f in stored.fields}, []
    for field in declared:
        if field.name not in types:
            problems.append(f"missing column {field.name!r}")
        elif not _readable_as(types[field.name], field.dataType):
            problems.append(
                f"column {field.name!r} is {types[field.name].simpleString()}, declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatchError(f"{what}: " + "; ".join(problems))


def stored_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per data file under a folder or glob: path, modificationTime, length and the partition columns that its
    folders name. No file is opened."""
    return spark.read.format("binaryFile").load(path).drop("content")


def footer_layout(path: str) -> str:
    """A text that is equal for files whose footers declare the same columns; the path itself if Arrow cannot read the file."""
    from pyarrow import fs, parquet

    try:
        system, within = fs.FileSystem.from_uri(quote(path, safe="/:@"))
        with system.open_input_file(within) as file:
            schema = parquet.read_metadata(file).schema
    except (pa.ArrowException, OSError):
        return path
    return repr([(c.path, c.physical_type, str(c.logical_type)) for c in map(schema.column, range(len(schema)))])


def layout_examples(paths: DataFrame) -> list[str]:
    """One file of each layout among ``paths`` (one column), with the footers read on the executors."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor(PARALLEL_FOOTERS) as pool:
            for batch in batches:
                layouts = pa.array(pool.map(footer_layout, batch.column(0).to_pylist()), pa.string())
                yield pa.RecordBatch.from_arrays([batch.column(0), layouts], names=["path", "layout"])

    spread = paths.coalesce(paths.sparkSession.sparkContext.defaultParallelism)
    layouts = spread.mapInArrow(run, "path string, layout string").groupBy("layout").agg(F.min("path").alias("path"))
    return sorted(row.path for row in layouts.select("path").collect())


def _check_examples(files: DataFrame, examples: list[str], schema: T.StructType, table: str) -> None:
    in_folders = set(files.columns) - set(FILE_COLUMNS)
    in_files = [f for f in schema.fields if f.name not in in_folders]

    def check(path: str) -> None:
        literal = re.sub(r"([\\*?\[\]{}])", r"\\\1", path)
        require_columns(files.sparkSession.read.parquet(literal).schema, in_files, f"{table}: {path}")

    with ThreadPoolExecutor(PARALLEL_FOOTERS) as pool:
        list(pool.map(check, examples))


def check_footers(spark: SparkSession, path: str, schema: T.StructType, table: str) -> None:
    """Raise ``SchemaMismatchError``, naming a faulty file, unless ``path`` holds files and each has every declared column
    in a readable type. Partition columns count as present, and further columns are allowed."""
    files = stored_files(spark, path)
    examples = layout_examples(files.select("path"))
    if not examples:
        raise SchemaMismatchError(f"{table}: no file under {path}")
    _check_examples(files, examples, schema, table)


class ArrivalCheck:
    """``check_footers`` for a folder that keeps receiving files: each call checks those that are new since the last."""

    def __init__(self, spark: SparkSession, source: str, schema: T.StructType, table: str):
        self.spark, self.source, self.schema, self.table = spark, source, schema, table
        self.passed: set[str] = set()

    def __call__(self) -> None:
        try:
            files = stored_files(self.spark, self.source)
        except AnalysisException as err:
            if err.getCondition() != "PATH_NOT_FOUND":
                raise
            return
        present = set(map(unquote, files.inputFiles()))
        new = sorted(present - self.passed)
        if len(new) > 1:
            new = layout_examples(self.spark.createDataFrame(pa.table({"path": new})))
        _check_examples(files, new, self.schema, self.table)
        self.passed = present
