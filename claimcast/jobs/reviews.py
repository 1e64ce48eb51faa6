"""Jobs that review the book's earlier forecasts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from claimcast.jobs.settings import BOOK, CLAIM_TABLES, MODEL_TABLES, SNAPSHOT_FORECAST_DATES, inputs, ordered, workspace
from claimcast.plans import forecast as P
from claimcast.plans import replay
from claimcast.plans import reviews as R

REVIEWED_FORECAST_DATE = dt.date(2026, 7, 7)
# Every month whose snapshot and plan are archived.
REPLAYED_MONTHS = replay.months_from("2025-11-01", "2026-12-01")
REPLAY_TABLES = (*(name for name in MODEL_TABLES if name != "finance_plan"), "claims_archive", "finance_plan_archive")


def forecast_vs_actual_by_month(spark: SparkSession, root: str) -> DataFrame:
    """The forecast made half a year ago against the claims reported since."""
    run = replay.replay_forecasts(inputs(spark, root, REPLAY_TABLES), BOOK, [REVIEWED_FORECAST_DATE])
    return ordered(
        R.forecast_vs_actual(run.forecast, P.non_cat(run.latest_claims), BOOK.valuation_date), "peril_group", "report_month"
    )


def replayed_forecasts(spark: SparkSession, root: str) -> DataFrame:
    """The whole forecast as it would have been made in each of the past fourteen months."""
    runs = replay.replay_forecasts(inputs(spark, root, REPLAY_TABLES), BOOK, REPLAYED_MONTHS)
    return ordered(runs.forecast, "forecast_month", "peril_group", "report_month")


def forecast_accuracy_by_months_ahead(spark: SparkSession, root: str) -> DataFrame:
    """How far those fourteen forecasts and their run-off missed, and how often their bands held, by months ahead."""
    runs = replay.replay_forecasts(inputs(spark, root, REPLAY_TABLES), BOOK, REPLAYED_MONTHS)
    return ordered(
        R.forecast_accuracy(runs.forecast, P.non_cat(runs.latest_claims), BOOK.valuation_date), "peril_group", "months_ahead"
    )


def runoff_accuracy_by_pattern_method(spark: SparkSession, root: str) -> DataFrame:
    """Whether the pooled or the chain-ladder pattern would have predicted the past fourteen run-offs better."""
    runs = replay.replay_forecasts(inputs(spark, root, (*CLAIM_TABLES, "claims_archive")), BOOK, REPLAYED_MONTHS)
    return ordered(R.runoff_accuracy_by_method(runs, BOOK.valuation_date), "peril_group", "pattern_method")


def replayable_forecast_months(spark: SparkSession, root: str) -> DataFrame:
    """Which months of the plan archive also have the claims snapshot that a replay needs."""
    t = inputs(spark, root, ("claims", "claims_archive", "finance_plan_archive"))
    return ordered(replay.replayable_months(t.all_snapshots(), t.finance_plan_archive), "forecast_month")


def forecast_change_since_last_run(spark: SparkSession, root: str) -> DataFrame:
    """How far plan, claim frequency and run-off moved the forecast since last month's run."""
    t, parts = inputs(spark, root, (*MODEL_TABLES, "finance_plan_archive")), []
    earlier = BOOK.with_(forecast_date=SNAPSHOT_FORECAST_DATES[-2])
    for cfg, given in ((earlier, R.as_known_then(t, t.finance_plan_archive, earlier)), (BOOK, t)):
        run = P.forecast_claim_counts(spark, given, cfg, workspace(spark, "forecast-change"))
        parts.append(R.forecast_parts(run, given.plan, cfg))
    return ordered(R.forecast_change(*parts), "peril_group", "report_month")
