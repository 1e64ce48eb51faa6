"""Same-month claim frequency, its statistics and the forecast bands.

Frequency history aligns three monthly series — same-month claims per peril
group, earned exposure and policies in force — on the exposure months. Each is
reduced to one row per month (and group) before any join, so the joins here run
over a few thousand rows whatever the size of the claims and premium tables.

``run`` names the columns that tell forecasts apart where one plan serves many
(see ``operators.development``).
"""

from __future__ import annotations

import datetime as dt
from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimcast.functions import ratio
from claimcast.operators.claims import filter_months, same_month_reports

FREQUENCY_STATS = (
    "avg_reported_freq_ee",
    "std_reported_freq_ee",
    "avg_reported_freq_pif",
    "std_reported_freq_pif",
)
BANDS = (
    "claim_count_projection_nonlagged_mid",
    "claim_count_projection_nonlagged_low",
    "claim_count_projection_nonlagged_high",
)
TOTALS = (
    "claim_count_projection_low",
    "claim_count_projection_mid",
    "claim_count_projection_high",
)
FORECAST_COLUMNS = (
    "peril_group",
    "report_month",
    *BANDS,
    "claim_count_projection",
    *TOTALS,
)


def nonlagged_claims_by_month(claims: DataFrame, run: Sequence[str] = ()) -> DataFrame:
    """Same-month-reported claims per group and report month."""
    return (
        same_month_reports(claims)
        .groupBy(*run, "peril_group", "report_month")
        .agg(F.sum("claim_count").alias("claim_count"))
    )


def for_every_group(rows: DataFrame, groups: DataFrame, run: Sequence[str] = ()) -> DataFrame:
    """Every row once per distinct, non-NULL ``peril_group`` of ``groups``.

    The names are gathered once with partial aggregation and exploded; the list
    holds one entry per group of the peril map, so it stays a few names long
    whatever the size of the book.
    """
    names = F.array_sort(F.collect_set("peril_group")).alias("peril_group")
    if not run:
        return rows.withColumn("peril_group", F.explode(groups.agg(names).scalar()))
    return rows.join(groups.groupBy(*run).agg(names), list(run)).withColumn("peril_group", F.explode("peril_group"))


def join_exposure_spine(
    exposure: DataFrame, groups: DataFrame, nonlagged: DataFrame, pif: DataFrame, run: Sequence[str] = ()
) -> DataFrame:
    """One row per peril group of ``groups`` and exposure month, with same-month
    claims and policies in force matched on the exact month.

    ``report_month`` is the claims side's month, so it is NULL for a month
    without same-month claims, whose ``reported_claims`` is 0. PIF is NULL for a
    month without movement rows (no forward fill). Claims and movements of months
    without exposure drop out.
    """
    claims = nonlagged.select(*run, "peril_group", F.col("report_month").alias("accounting_month"), "report_month", "claim_count")
    in_force = pif.select(*run, F.col("target_month").alias("accounting_month"), "pif")
    joined = (
        for_every_group(exposure, groups, run)
        .join(claims, [*run, "peril_group", "accounting_month"], "left")
        .join(in_force, [*run, "accounting_month"], "left")
    )
    return joined.select(
        *run,
        "peril_group",
        "accounting_month",
        "report_month",
        F.coalesce("claim_count", F.lit(0.0)).alias("reported_claims"),
        "earned_exposure",
        "pif",
    )


def add_frequency_ratios(df: DataFrame) -> DataFrame:
    """Claims per unit of earned exposure and per policy in force; NULL on a
    NULL or zero divisor."""
    return df.withColumns(
        {
            "reported_freq_ee": ratio("reported_claims", "earned_exposure"),
            "reported_freq_pif": ratio("reported_claims", "pif"),
        }
    )


def frequency_stats(
    history: DataFrame, experience_start: dt.date, keep_zero_claim_months: bool = False, run: Sequence[str] = ()
) -> DataFrame:
    """Unweighted mean and sample standard deviation of both monthly
    frequencies per group, from the experience start on, NULL ratios skipped.

    By default a month without same-month claims (NULL ``report_month``) is
    left out; ``keep_zero_claim_months`` counts it as a zero-frequency month.
    """
    month = "accounting_month" if keep_zero_claim_months else "report_month"
    window = filter_months(history, month, start=experience_start)
    return window.groupBy(*run, "peril_group").agg(
        F.avg("reported_freq_ee").alias("avg_reported_freq_ee"),
        F.stddev_samp("reported_freq_ee").alias("std_reported_freq_ee"),
        F.avg("reported_freq_pif").alias("avg_reported_freq_pif"),
        F.stddev_samp("reported_freq_pif").alias("std_reported_freq_pif"),
    )


def attach_frequency_stats(plan: DataFrame, stats: DataFrame, run: Sequence[str] = ()) -> DataFrame:
    """Every plan month for every peril group's statistics. The plan (one row
    per planned month) is gathered once by a scalar subquery and its rows are
    generated for each group; with ``run`` each forecast takes its own plan."""
    if run:
        return stats.join(plan.select(*run, "report_month", "pif"), list(run))
    months = plan.agg(F.collect_list(F.struct("report_month", "pif")))
    return stats.select("*", F.inline(months.scalar()))


def add_scenario_bands(df: DataFrame) -> DataFrame:
    """Planned PIF × (μ − σ, μ, μ + σ) of the PIF frequency; unrounded and not
    clamped at zero."""
    mu, sigma = F.col("avg_reported_freq_pif"), F.col("std_reported_freq_pif")
    return df.withColumns(
        {
            "claim_count_projection_nonlagged_mid": F.col("pif") * mu,
            "claim_count_projection_nonlagged_low": F.col("pif") * (mu - sigma),
            "claim_count_projection_nonlagged_high": F.col("pif") * (mu + sigma),
        }
    )


def nonlagged_projection(stats: DataFrame, plan: DataFrame, run: Sequence[str] = ()) -> DataFrame:
    """Low, mid and high same-month claims for each group and plan month."""
    return add_scenario_bands(attach_frequency_stats(plan, stats, run)).select(
        *run, "peril_group", "report_month", "pif", *FREQUENCY_STATS, *BANDS
    )


def join_runoff(nonlagged: DataFrame, runoff: DataFrame, fill_missing_runoff: bool = False, run: Sequence[str] = ()) -> DataFrame:
    """Attach run-off by group and report month; the plan decides which months
    appear. A month without run-off gets NULL, or 0 with
    ``fill_missing_runoff``."""
    keys = [*run, "peril_group", "report_month"]
    joined = nonlagged.join(runoff.select(*keys, "claim_count_projection"), keys, "left")
    if fill_missing_runoff:
        joined = joined.withColumn(
            "claim_count_projection", F.coalesce(F.col("claim_count_projection"), F.lit(0.0))
        )
    return joined


def add_forecast_totals(df: DataFrame) -> DataFrame:
    """Each band plus run-off; NULL when either is NULL."""
    runoff = F.col("claim_count_projection")
    return df.withColumns(
        {
            "claim_count_projection_low": F.col("claim_count_projection_nonlagged_low") + runoff,
            "claim_count_projection_mid": F.col("claim_count_projection_nonlagged_mid") + runoff,
            "claim_count_projection_high": F.col("claim_count_projection_nonlagged_high") + runoff,
        }
    )


def combine_forecast(
    nonlagged: DataFrame, runoff: DataFrame, fill_missing_runoff: bool = False, run: Sequence[str] = ()
) -> DataFrame:
    """Total reported claims per group and plan month, with bands."""
    return add_forecast_totals(join_runoff(nonlagged, runoff, fill_missing_runoff, run)).select(*run, *FORECAST_COLUMNS)


def book_forecast_totals(forecast: DataFrame) -> DataFrame:
    """Whole-book forecast per month: each projection summed over peril groups,
    NULL when any group's value is NULL."""
    value_cols = [c for c in FORECAST_COLUMNS if c not in ("peril_group", "report_month")]
    aggs = [F.count(F.lit(1)).alias("peril_groups")] + [
        F.when(F.count(c) == F.count(F.lit(1)), F.sum(c)).alias(c) for c in value_cols
    ]
    return forecast.groupBy("report_month").agg(*aggs)
