"""Reports around the model: how the pattern moves between snapshots, how
earlier run-off compares with what was reported since, what was set aside as
catastrophe, and the development triangle.

All of them reuse the model's operators; each reads the claims table once.
"""

from __future__ import annotations

import datetime as dt
from typing import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimcast.config import ForecastConfig, valuation_date_of
from claimcast.functions import date_lit, emergence_horizon
from claimcast.operators import claims as C
from claimcast.operators import development as D
from claimcast.operators.grid import expand_axis
from claimcast.plans.replay import replay_forecasts
from claimcast.sources.tables import ForecastInputs


def catastrophe_claims_by_month(inputs: ForecastInputs, cfg: ForecastConfig) -> DataFrame:
    """Catastrophe claims the model sets aside, per mapped peril group and
    accident month (NULL loss dates form their own row)."""
    classified = C.classified_claims(inputs.claims, inputs.cat_overrides, inputs.peril_map, cfg)
    return (
        classified.where(F.col("cat") == F.lit("Y"))
        .groupBy("peril_group", "accident_month")
        .agg(F.count(F.lit(1)).alias("claim_rows"), F.sum("claim_count").alias("claim_count"))
    )


def ibnr_claim_counts(ultimates: DataFrame) -> DataFrame:
    """Incurred but not reported: ultimate minus reported count per accident
    month (NULL where the ultimate is NULL; negatives kept)."""
    return ultimates.select(
        "peril_group",
        "accident_month",
        "claim_count",
        "ultimate_claim_count",
        (F.col("ultimate_claim_count") - F.col("claim_count")).alias("ibnr_claim_count"),
    )


def reporting_pattern_by_snapshot(
    inputs: ForecastInputs, cfg: ForecastConfig, forecast_dates: Iterable[dt.date | str]
) -> DataFrame:
    """The reporting pattern fitted at several month-end snapshots, one scan of
    the claims table for all of them.

    Each snapshot uses only its own claims rows; the population rules
    (peril-group source, zero stripping) are ``cfg``'s pattern settings.
    """
    snapshots = sorted({valuation_date_of(d) for d in forecast_dates})
    classified = C.classified_claims(
        inputs.claims,
        inputs.cat_overrides,
        inputs.peril_map,
        cfg,
        strip=cfg.pattern_strip,
        peril_source=cfg.pattern_peril_source,
        snapshots=snapshots,
    )
    return D.reporting_pattern(C.exclude_catastrophes(classified), cfg, ("date_knowledge",))


def ultimates_by_snapshot(
    inputs: ForecastInputs, cfg: ForecastConfig, forecast_dates: Iterable[dt.date | str]
) -> DataFrame:
    """Each recent accident month's ultimate count as developed at several
    month-end snapshots, each with the pattern fitted at that snapshot, so the
    movement of the estimates between month ends can be watched.

    Ages are measured to each row's own snapshot date. All snapshots are read in
    one scan of the claims table and developed with one join.
    """
    return replay_forecasts(inputs, cfg, forecast_dates).ultimates.select(
        "date_knowledge",
        "peril_group",
        "accident_month",
        "accident_month_age",
        "claim_count",
        D.CUMULATIVE,
        "ultimate_claim_count",
    )


def truncation_effect(counts: DataFrame, cfg: ForecastConfig) -> DataFrame:
    """Each lag within the horizon with its share of all claims and its share once
    the tail is cut off. ``share_cut_off`` is the part of the group's claims that
    the pattern ignores: those past the horizon and those without a lag."""
    shares = D.truncated_lag_share(D.lag_share(counts), cfg)
    kept = F.sum("percent_reported_by_lag_month").over(Window.partitionBy("peril_group"))
    return shares.withColumn("share_cut_off", F.round(1 - kept, 12))


def mature_reporting_pattern(inputs: ForecastInputs, cfg: ForecastConfig) -> DataFrame:
    """The reporting pattern fitted only on accident months old enough to have
    seen every lag up to the horizon (age at least H at the valuation date),
    with the pattern fit's population rules.

    The forecast's pattern pools every accident month, including recent ones
    whose long lags cannot have been seen yet, which overstates early
    reporting; set beside it, this fit measures by how much.
    """
    classified = C.classified_claims(
        inputs.claims,
        inputs.cat_overrides,
        inputs.peril_map,
        cfg,
        strip=cfg.pattern_strip,
        peril_source=cfg.pattern_peril_source,
    )
    horizon = emergence_horizon("peril_group", cfg.horizon_map, cfg.default_horizon)
    mature = C.exclude_catastrophes(classified).where(F.col("accident_month_age") >= horizon)
    return D.reporting_pattern(mature, cfg)


def pattern_drift(by_snapshot: DataFrame, prior: dt.date | str, latest: dt.date | str) -> DataFrame:
    """Cumulative share per peril group and lag at two snapshots, and the
    change between them (NULL where either side is absent)."""
    sides = {"cumulative_prior": date_lit(prior), "cumulative_latest": date_lit(latest)}
    joined = (
        by_snapshot.where(F.col("date_knowledge").isin(*sides.values()))
        .groupBy("peril_group", "lag_month")
        .agg(*[F.max(F.when(F.col("date_knowledge") == day, F.col(D.CUMULATIVE))).alias(name) for name, day in sides.items()])
    )
    return joined.withColumn("change", F.col("cumulative_latest") - F.col("cumulative_prior"))


def fitted_vs_selected_pattern(fitted: DataFrame, selected: DataFrame) -> DataFrame:
    """The fitted and the hand-picked pattern side by side per peril group and
    lag (either may be absent), with the differences fitted minus selected."""
    f = fitted.select(
        "peril_group",
        "lag_month",
        F.col(D.SHARE).alias("fitted_share"),
        F.col(D.CUMULATIVE).alias("fitted_cumulative"),
    )
    s = selected.select(
        "peril_group",
        "lag_month",
        F.col(D.SHARE).alias("selected_share"),
        F.col(D.CUMULATIVE).alias("selected_cumulative"),
    )
    joined = f.join(s, ["peril_group", "lag_month"], "full_outer")
    return joined.withColumns(
        {
            "share_change": F.col("fitted_share") - F.col("selected_share"),
            "cumulative_change": F.col("fitted_cumulative") - F.col("selected_cumulative"),
        }
    )


def runoff_backtest(
    earlier_ultimates: DataFrame,
    earlier_runoff: DataFrame,
    actual_claims: DataFrame,
    earlier_cfg: ForecastConfig,
    through: dt.date,
) -> DataFrame:
    """Compare an earlier run-off with claims actually reported since.

    ``actual_claims`` are prepared claims of a later snapshot; only accident
    months the earlier run developed count. One row per peril group of the
    earlier ultimates and each month from the earlier forecast month to
    ``through``: projected (NULL if none), actual (0 if none) and their
    difference.
    """
    keys = earlier_ultimates.select("peril_group", "accident_month").distinct()
    actual = (
        actual_claims.join(keys, ["peril_group", "accident_month"], "left_semi")
        .groupBy("peril_group", "report_month")
        .agg(F.sum("claim_count").alias("_actual"))
    )
    months = F.sequence(
        date_lit(earlier_cfg.forecast_month), date_lit(through.replace(day=1)), F.expr("INTERVAL 1 MONTH")
    )
    grid = expand_axis(earlier_ultimates.select("peril_group").distinct(), "report_month", months)
    projected = earlier_runoff.select("peril_group", "report_month", F.col("claim_count_projection").alias("projected"))
    out = grid.join(projected, ["peril_group", "report_month"], "left").join(
        actual, ["peril_group", "report_month"], "left"
    )
    return out.select(
        "peril_group",
        "report_month",
        "projected",
        F.coalesce(F.col("_actual"), F.lit(0.0)).alias("actual"),
        (F.col("projected") - F.coalesce(F.col("_actual"), F.lit(0.0))).alias("error"),
    )


def reporting_delay_percentiles(prepared: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of the reporting lag per
    peril group, over rows with a lag and a positive claim count, each row
    counting once. The sketch is merged across partitions, so a peril group
    holding most claims needs no single-task sort; its rank error is at most
    ``1/accuracy`` of the group's row count."""
    rows = prepared.where(F.col("lag_month").isNotNull() & (F.col("claim_count") > 0))
    q = F.percentile_approx("lag_month", [0.5, 0.9, 0.99], accuracy)
    return (
        rows.groupBy("peril_group")
        .agg(F.count(F.lit(1)).alias("n_claims"), q.alias("_q"))
        .select(
            "peril_group",
            "n_claims",
            F.col("_q")[0].cast("int").alias("p50_lag_month"),
            F.col("_q")[1].cast("int").alias("p90_lag_month"),
            F.col("_q")[2].cast("int").alias("p99_lag_month"),
        )
    )


def emergence_horizons(claims: DataFrame, peril_map: DataFrame, cfg: ForecastConfig) -> DataFrame:
    """Emergence horizon of every peril group named by the claims or the peril
    map (exact, case-sensitive names)."""
    groups = (
        claims.select("peril_group")
        .unionByName(peril_map.select(F.col("mapped_peril_group").alias("peril_group")))
        .where(F.col("peril_group").isNotNull())
        .distinct()
    )
    return groups.select(
        "peril_group",
        emergence_horizon("peril_group", cfg.horizon_map, cfg.default_horizon).alias("horizon_months"),
    )
