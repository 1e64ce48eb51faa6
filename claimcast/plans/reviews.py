"""Looking back at earlier forecasts: how they compare with the claims reported since, and why the latest one differs."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimcast.config import PATTERN_METHODS, ForecastConfig
from claimcast.functions import date_lit, month_diff
from claimcast.operators.frequency import TOTALS, frequency_stats
from claimcast.operators.grid import expand_axis
from claimcast.plans.forecast import ForecastRun, non_cat
from claimcast.plans.replay import Replay
from claimcast.sources.tables import ForecastInputs


def as_known_then(inputs: ForecastInputs, plans: DataFrame, cfg: ForecastConfig) -> ForecastInputs:
    """``inputs`` for replaying the forecast of ``cfg.forecast_date``: the finance plan of that month out of the archived
    ``plans``, and only movements posted before it. Claims need no cut, as each snapshot stands for its own date."""
    month = date_lit(cfg.forecast_month)
    plan = plans.where(F.col("first_month") == month).select(F.trunc("report_month", "month").alias("report_month"), "pif")
    return replace(inputs, plan=plan, policy_movements=inputs.policy_movements.where(F.col("posted_at") < month))


def _against(actual: Column) -> tuple[Column, Column]:
    """A forecast row's error and whether its band holds ``actual``; NULL where a projection they use is."""
    low, mid, high = map(F.col, TOTALS)
    return mid - actual, F.when(low.isNotNull() & high.isNotNull(), actual.between(low, high))


def forecast_vs_actual(forecast: DataFrame, reported: DataFrame, through: dt.date) -> DataFrame:
    """Each forecast month up to ``through`` beside the claims of the prepared rows ``reported`` in it, whatever their lag.
    Months without claims count 0; ``error`` and ``within_band`` are NULL where a projection they use is."""
    actual = reported.groupBy("peril_group", "report_month").agg(F.sum("claim_count").alias("_actual"))
    rows = forecast.where(F.col("report_month") <= date_lit(through)).join(actual, ["peril_group", "report_month"], "left")
    count = F.coalesce("_actual", F.lit(0.0))
    error, within_band = _against(count)
    return rows.select(
        "peril_group",
        "report_month",
        *TOTALS,
        count.alias("actual_claim_count"),
        error.alias("error"),
        within_band.alias("within_band"),
    )


def _with_reported(rows: DataFrame, reported: DataFrame, through: dt.date) -> DataFrame:
    """Forecast rows up to ``through`` with the claims reported in their month: ``actual`` is all of them, ``past`` those from
    accidents before the forecast month. A report month lists one sum for each accident month."""
    keys = ["peril_group", "report_month"]
    by_accident = reported.groupBy(*keys, "accident_month").agg(
        F.sum("claim_count").alias("claim_count")
    ).dropna(subset="claim_count")
    actual = by_accident.groupBy(*keys).agg(F.collect_list(F.struct("accident_month", "claim_count")).alias("accidents"))
    total = lambda accidents: F.coalesce(F.aggregate(accidents, F.lit(0.0), lambda n, a: n + a["claim_count"]), F.lit(0.0))
    earlier = F.filter("accidents", lambda a: a["accident_month"] < F.col("forecast_month"))
    rows = rows.where(F.col("report_month") <= date_lit(through)).join(actual, keys, "left")
    return rows.withColumns({"actual": total("accidents"), "past": total(earlier)}).drop("accidents")


def forecast_accuracy(forecasts: DataFrame, reported: DataFrame, through: dt.date) -> DataFrame:
    """How far the ``forecasts`` of many months missed, per peril group and months ahead (0 for the forecast month itself).

    Every forecast row up to ``through`` weighs the same. ``forecasts`` counts those with an error (mid less reported), and
    ``share_within_band`` is over those with a band. ``mean_runoff_error`` sets run-off alone against the claims from
    accidents before the forecast month, which is what it predicts. A mean over no rows is NULL.
    """
    rows = _with_reported(forecasts, reported, through)
    error, within_band = _against(F.col("actual"))
    judged = rows.select(
        "peril_group",
        month_diff("report_month", "forecast_month").alias("months_ahead"),
        error.alias("error"),
        within_band.cast("double").alias("within_band"),
        (F.col("claim_count_projection") - F.col("past")).alias("runoff_error"),
    )
    return judged.groupBy("peril_group", "months_ahead").agg(
        F.count("error").alias("forecasts"),
        F.avg("error").alias("mean_error"),
        F.avg(F.abs("error")).alias("mean_absolute_error"),
        F.avg("within_band").alias("share_within_band"),
        F.avg("runoff_error").alias("mean_runoff_error"),
    )


def runoff_accuracy_by_method(runs: Replay, through: dt.date) -> DataFrame:
    """Which way of fitting the pattern predicts run-off best, per peril group: over all replayed months, the projected claims
    against those reported from earlier accidents.

    All methods are judged on the same months, those from each forecast month to ``through`` for every group of its
    snapshot, and a month without run-off counts as a projection of 0. The claims are not scanned again.
    """
    keys = ["forecast_month", "peril_group", "report_month"]
    months = runs.groups.where(F.col("forecast_month") <= date_lit(through))
    months = expand_axis(months, "report_month", F.sequence("forecast_month", date_lit(through), F.expr("interval 1 month")))
    rows = expand_axis(_with_reported(months, non_cat(runs.latest_claims), through), "pattern_method", PATTERN_METHODS)
    runoffs = [
        replace(runs, cfg=runs.cfg.with_(pattern_method=m)).runoff.withColumn("pattern_method", F.lit(m)) for m in PATTERN_METHODS
    ]
    rows = rows.join(reduce(DataFrame.union, runoffs), [*keys, "pattern_method"], "left").fillna(0.0, "claim_count_projection")
    error = F.col("claim_count_projection") - F.col("past")
    return rows.groupBy("peril_group", "pattern_method").agg(
        F.count("*").alias("months"),
        F.sum("claim_count_projection").alias("projected"),
        F.sum("past").alias("reported"),
        F.avg(error).alias("mean_error"),
        F.avg(F.abs(error)).alias("mean_absolute_error"),
    )


def forecast_parts(run: ForecastRun, plan: DataFrame, cfg: ForecastConfig) -> DataFrame:
    """Per peril group and plan month, what the mid forecast is made of: planned policies, claim frequency and run-off."""
    stats = frequency_stats(run.stages["frequency"], cfg.experience_start, cfg.keep_zero_claim_months)
    rows = run.stages["forecast"].join(plan, "report_month").join(stats, "peril_group")
    return rows.select(
        "peril_group",
        "report_month",
        F.col("claim_count_projection_mid").alias("mid"),
        F.col("pif").alias("planned"),
        F.col("avg_reported_freq_pif").alias("frequency"),
        F.col("claim_count_projection").alias("runoff"),
    )


def forecast_change(prior: DataFrame, latest: DataFrame) -> DataFrame:
    """The change of the mid forecast between two runs (``forecast_parts``), split into the parts due to the plan, the claim
    frequency and the run-off, which add up to it. Only months that both runs have."""
    p, n = prior.alias("p"), latest.alias("n")
    both = p.join(n, ["peril_group", "report_month"])
    changes = {
        "change": F.expr("n.mid - p.mid"),
        "change_from_plan": F.expr("(n.planned - p.planned) * p.frequency"),
        "change_from_frequency": F.expr("n.planned * (n.frequency - p.frequency)"),
        "change_from_runoff": F.expr("n.runoff - p.runoff"),
    }
    return both.select(
        "peril_group",
        "report_month",
        F.col("p.mid").alias("mid_prior"),
        F.col("n.mid").alias("mid_latest"),
        *[F.round(change, 6).alias(name) for name, change in changes.items()],
    )
