"""Streaming jobs: each reads its table as a file stream, runs until every
available file is processed, and returns the aggregate it keeps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimcast.jobs.settings import BOOK, inputs, workspace
from claimcast.operators.exposure import MEASURE_NAMES
from claimcast.sources.tables import table_path
from claimcast.streaming import incremental as S


def _source(root: str, name: str) -> str:
    # A glob naming exactly the table's file (or folder): file streams watch
    # folders or globs, not single files.
    path = table_path(root, name)
    return f"{path[:-1]}[{path[-1]}]"


def _finish(spark: SparkSession, query, output: str, schema) -> DataFrame:
    query.awaitTermination()
    return S.read_output(spark, output, schema)


def stream_claims_by_lag(spark: SparkSession, root: str) -> DataFrame:
    """Non-catastrophe claims per own peril group and lag, kept as claims arrive."""
    t = inputs(spark, root, ("cat_overrides",))
    ws = workspace(spark, "stream-claims-by-lag")
    q = S.stream_claims_by_lag(spark, _source(root, "claims"), t.cat_overrides, BOOK, f"{ws}/checkpoint", f"{ws}/out")
    return _finish(spark, q, f"{ws}/out", "peril_group string, lag_month int, claim_count double")


def stream_monthly_premium_measures(spark: SparkSession, root: str) -> DataFrame:
    """The twelve monthly premium measures, kept as ledger rows arrive."""
    t = inputs(spark, root, ("expense_loads",))
    ws = workspace(spark, "stream-premium-measures")
    q = S.stream_monthly_premium_measures(
        spark, _source(root, "premiums"), t.expense_loads, BOOK, f"{ws}/checkpoint", f"{ws}/out"
    )
    measures = ", ".join(
        f"{name} {'decimal(38,18)' if name == 'earned_expense_load' else 'decimal(28,9)'}"
        for name in MEASURE_NAMES
    )
    return _finish(spark, q, f"{ws}/out", f"accounting_month date, {measures}")


def stream_policies_in_force(spark: SparkSession, root: str) -> DataFrame:
    """Policies in force per month, revised as late movements are posted."""
    inputs(spark, root, ())
    ws = workspace(spark, "stream-pif")
    q = S.stream_policies_in_force(spark, _source(root, "policy_movements"), BOOK, f"{ws}/checkpoint", f"{ws}/out")
    return _finish(spark, q, f"{ws}/out", "target_month date, pif bigint").orderBy("target_month")
