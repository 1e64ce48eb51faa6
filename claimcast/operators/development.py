"""Claim development: reporting pattern, ultimate counts and run-off.

Claims are first reduced to sums per peril group and lag (or accident month);
map-side partial aggregation means a peril group holding a third of all claims
costs no more shuffle than a small one. The windows and joins after that run
over aggregates whose size is bounded by peril groups × months, not by the
number of claims.

With ``run=BY_FORECAST_MONTH`` an operator serves many forecasts at once: its
rows carry a ``forecast_month``, and every sum, window and join keeps them apart.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimcast.config import ForecastConfig
from claimcast.functions import biased_round, date_lit, prior_month_end, ratio, round_half_even, shift_months
from claimcast.operators.claims import horizon_column, within_horizon

SHARE = "percent_report_by_lag_month_select"
CUMULATIVE = "cumulative_percent_reported_by_lag_month"
BY_FORECAST_MONTH = ("forecast_month",)


def _forecast_month(cfg: ForecastConfig, run: Sequence[str]) -> Column:
    return F.col("forecast_month") if "forecast_month" in run else date_lit(cfg.forecast_month)


def _group_total(run: Sequence[str]) -> Column:
    return F.sum("claim_count").over(Window.partitionBy(*run, "peril_group"))


def claims_by_lag(claims: DataFrame, run: Sequence[str] = ()) -> DataFrame:
    """Summed claim count per group and lag, every lag (NULL included) kept."""
    return claims.groupBy(*run, "peril_group", "lag_month").agg(F.sum("claim_count").alias("claim_count"))


def lag_share(counts: DataFrame, run: Sequence[str] = ()) -> DataFrame:
    """Each lag's share of all claims of its group, before any horizon cut; the
    NULL-lag row counts in the total. NULL where the total is zero."""
    return counts.withColumn("percent_reported_by_lag_month", ratio("claim_count", _group_total(run)))


def truncated_lag_share(counts: DataFrame, cfg: ForecastConfig, run: Sequence[str] = ()) -> DataFrame:
    """Shares renormalised over lags within the group's emergence horizon, so
    the tail past it is taken to be zero. Negative lags stay and a NULL lag drops
    out; NULL where the total is zero."""
    return within_horizon(counts, cfg, "lag_month").withColumn(SHARE, ratio("claim_count", _group_total(run)))


def cumulative_lag_share(shares: DataFrame, run: Sequence[str] = ()) -> DataFrame:
    """Running share in lag order: the running count divided by the group's
    total, so it ends at exactly 1.0 for the longest lag."""
    running = Window.partitionBy(*run, "peril_group").orderBy("lag_month").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return shares.withColumn(CUMULATIVE, ratio(F.sum("claim_count").over(running), _group_total(run)))


def development_steps(claims: DataFrame, cfg: ForecastConfig, run: Sequence[str] = ()) -> DataFrame:
    """For every lag from 0 to the horizon: the claims reported by that lag and by
    the next, in the accident months old enough to have seen the next.

    Negative lags count as 0. Claims without a lag, past the horizon, or noticed
    after the valuation date count nowhere.
    """
    keys, lag, age = [*run, "peril_group"], F.col("lag_month"), F.col("accident_month_age")
    seen = within_horizon(claims, cfg, "lag_month").where(lag <= age)
    # Ages past the horizon are all alike, which leaves a triangle of about H² / 2 cells per group.
    cells = seen.groupBy(*keys, F.greatest(lag, F.lit(0)).alias("lag"), F.least(age, horizon_column(cfg)).alias("age"))
    cells = cells.agg(F.sum("claim_count").alias("claim_count")).withColumn(
        "lag_month", F.explode(F.sequence(F.lit(0), horizon_column(cfg)))
    )
    by = lambda last: F.coalesce(F.sum(F.when((F.col("age") > lag) & (F.col("lag") <= last), F.col("claim_count"))), F.lit(0.0))
    return cells.groupBy(*keys, "lag_month").agg(by(lag).alias("reported_by_lag"), by(lag + 1).alias("reported_by_next_lag"))


def chain_ladder_pattern(claims: DataFrame, cfg: ForecastConfig, run: Sequence[str] = ()) -> DataFrame:
    """The reporting pattern by volume-weighted development factors, with a row
    for every lag from 0 to the horizon.

    Pooled shares count recent accident months at short lags only, so a young or
    growing book seems to report faster than it does. Here the share reported by
    a lag is that of the next lag times the ratio of the two in the same accident
    months. A step without claims has ratio 1.
    """
    lags = Window.partitionBy(*run, "peril_group").orderBy("lag_month")
    kept = F.coalesce(ratio("reported_by_lag", "reported_by_next_lag"), F.lit(1.0))
    rows = development_steps(claims, cfg, run).withColumn(
        CUMULATIVE, F.product(kept).over(lags.rowsBetween(0, Window.unboundedFollowing))
    )
    return rows.select(
        *run, "peril_group", "lag_month", (F.col(CUMULATIVE) - F.lag(CUMULATIVE, 1, 0.0).over(lags)).alias(SHARE), CUMULATIVE
    )


def reporting_pattern(claims: DataFrame, cfg: ForecastConfig, run: Sequence[str] = ()) -> DataFrame:
    """Share of claims first reported at each lag, per group, renormalised over
    lags within the group's emergence horizon (the tail past it is taken as
    zero). Negative lags are kept; a NULL lag is left out.

    ``claims`` is a prepared (non-catastrophe) claims population. The horizon
    cut is on grouping columns, so the optimizer applies it before the sum.
    ``cfg.pattern_method`` can choose ``chain_ladder_pattern`` instead.
    """
    if cfg.pattern_method == "chain_ladder":
        return chain_ladder_pattern(claims, cfg, run)
    shares = truncated_lag_share(claims_by_lag(claims, run), cfg, run)
    return cumulative_lag_share(shares, run).select(*run, "peril_group", "lag_month", SHARE, CUMULATIVE)


def claims_by_accident_month(claims: DataFrame, cfg: ForecastConfig, run: Sequence[str] = ()) -> DataFrame:
    """Claims reported so far per group and accident month whose age is within
    the horizon (negative ages kept, NULL dropped)."""
    return within_horizon(claims, cfg).groupBy(*run, "peril_group", "accident_month", "accident_month_age").agg(
        F.sum("claim_count").alias("claim_count")
    )


reported_by_accident_month = claims_by_accident_month


def join_pattern_by_age(reported: DataFrame, pattern: DataFrame, run: Sequence[str] = ()) -> DataFrame:
    """Attach the pattern row whose lag equals the accident month's age; NULL
    where that lag was never seen."""
    by_age = pattern.select(*run, "peril_group", F.col("lag_month").alias("accident_month_age"), "lag_month", SHARE, CUMULATIVE)
    joined = reported.join(by_age, [*run, "peril_group", "accident_month_age"], "left")
    return joined.select(*reported.columns, "lag_month", SHARE, CUMULATIVE)


def develop_to_ultimate(df: DataFrame) -> DataFrame:
    """Reported count ÷ cumulative share, rounded half to even; NULL when the
    share is NULL or zero."""
    return df.withColumn("ultimate_claim_count", round_half_even(ratio("claim_count", CUMULATIVE)))


def ultimate_claim_counts(claims: DataFrame, pattern: DataFrame, cfg: ForecastConfig, run: Sequence[str] = ()) -> DataFrame:
    """Ultimate claim count per group and recent accident month."""
    reported = claims_by_accident_month(claims, cfg, run)
    developed = develop_to_ultimate(join_pattern_by_age(reported, pattern, run))
    return developed.select(
        *run,
        "peril_group",
        prior_month_end(_forecast_month(cfg, run)).alias("date_knowledge"),
        "accident_month",
        "accident_month_age",
        "claim_count",
        "lag_month",
        SHARE,
        CUMULATIVE,
        "ultimate_claim_count",
    )


def expand_lag_grid(ultimates: DataFrame, pattern: DataFrame, run: Sequence[str] = ()) -> DataFrame:
    """Every accident month of a group with every lag of that group's pattern.

    An equi-join on the peril group: both sides are aggregates bounded by the
    emergence horizon (accident months within it × lags within it), so the grid
    has at most a few hundred cells per group whatever the claim volume.
    """
    keys = [*run, "peril_group"]
    lags = pattern.select(*keys, "lag_month", F.col(SHARE).alias("share"))
    return ultimates.select(*keys, "accident_month", "ultimate_claim_count").join(lags, keys)


def allocate_to_report_months(grid: DataFrame, offset: float = 0.6) -> DataFrame:
    """Report month = accident month + lag; cell = floor(U · share + offset),
    each cell rounded before any sum. NULL when U is NULL."""
    return grid.withColumns(
        {
            "report_month": shift_months("accident_month", "lag_month"),
            "cell": biased_round(F.col("ultimate_claim_count") * F.col("share"), offset),
        }
    )


def runoff_cells(ultimates: DataFrame, pattern: DataFrame, cfg: ForecastConfig, run: Sequence[str] = ()) -> DataFrame:
    """Every accident month × lag cell with its report month and rounded count,
    past report months included."""
    cells = allocate_to_report_months(expand_lag_grid(ultimates, pattern, run), cfg.rounding_offset)
    return cells.select(
        *run,
        "peril_group",
        "accident_month",
        "lag_month",
        "report_month",
        "ultimate_claim_count",
        "share",
        "cell",
    )


def future_cells(ultimates: DataFrame, pattern: DataFrame, cfg: ForecastConfig, run: Sequence[str] = ()) -> DataFrame:
    """Run-off cells reported in the forecast month or later."""
    return runoff_cells(ultimates, pattern, cfg, run).where(F.col("report_month") >= _forecast_month(cfg, run))


def runoff_by_report_month(cells: DataFrame, run: Sequence[str] = ()) -> DataFrame:
    """Sum of the rounded cells per group and report month; 0 when every cell
    of the month is NULL."""
    return cells.groupBy(*run, "peril_group", "report_month").agg(
        F.coalesce(F.sum("cell"), F.lit(0.0)).alias("claim_count_projection")
    )


def runoff_projection(ultimates: DataFrame, pattern: DataFrame, cfg: ForecastConfig, run: Sequence[str] = ()) -> DataFrame:
    """Claims incurred but not yet reported, per group and future report month:
    the sum of the rounded cells, 0 when all cells are NULL."""
    return runoff_by_report_month(future_cells(ultimates, pattern, cfg, run), run)


def runoff_by_accident_month(ultimates: DataFrame, pattern: DataFrame, cfg: ForecastConfig) -> DataFrame:
    """Future reported claims per group and the accident month they come from."""
    return (
        future_cells(ultimates, pattern, cfg)
        .groupBy("peril_group", "accident_month")
        .agg(F.coalesce(F.sum("cell"), F.lit(0.0)).alias("claim_count_projection"))
    )


def reported_claims_triangle(claims: DataFrame) -> DataFrame:
    """Claims per group, accident month and lag, with the cumulative count over
    lags up to each one (NULL for the NULL-lag row)."""
    cells = claims.groupBy("peril_group", "accident_month", "lag_month").agg(
        F.sum("claim_count").alias("claim_count")
    )
    upto = (
        Window.partitionBy("peril_group", "accident_month")
        .orderBy(F.asc_nulls_last("lag_month"))
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return cells.withColumn(
        "cumulative_claim_count",
        F.when(F.col("lag_month").isNotNull(), F.sum("claim_count").over(upto)),
    )
