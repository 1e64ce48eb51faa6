"""Cartesian grid of named value lists."""

from __future__ import annotations

from typing import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def expand_grid(spark: SparkSession, axes: Mapping[str, Sequence[object] | Column]) -> DataFrame:
    """One row per combination of the axes' values, one column per axis name.

    Each axis is a list of literal values or an array ``Column`` (such as
    ``F.sequence(F.lit(0), F.lit(18))``). The grid is generated by exploding one
    axis after another from a single row, so no join is involved.
    """
    grid = spark.range(1).select()
    for name, values in axes.items():
        array = values if isinstance(values, Column) else F.array(*[F.lit(v) for v in values])
        grid = grid.withColumn(name, F.explode(array))
    return grid


def expand_axis(df: DataFrame, name: str, values: Sequence[object] | Column) -> DataFrame:
    """Repeat every row of ``df`` once per value of a new axis column."""
    array = values if isinstance(values, Column) else F.array(*[F.lit(v) for v in values])
    return df.withColumn(name, F.explode(array))
