"""Every ready-made job against its SQL statement, on the smallest tables and
on the copy with nulls, repeated rows and repeated keys."""

import math
import os
from importlib import import_module

import pytest
from pyspark.sql import functions as F

from claimcast.jobs import claims, model, premiums, reports, reviews, streams, studies
from compare import diff, duckdb_connection

JOBS = {
    "read_input_table": claims.read_input_table,
    "read_finance_plan": claims.read_finance_plan,
    "read_selected_pattern": claims.read_selected_pattern_table,
    "valuation_snapshot": claims.valuation_snapshot,
    "normalize_claim_number": claims.normalize_claim_number_keys,
    "match_cat_overrides": claims.match_cat_overrides,
    "map_peril_groups": claims.map_peril_groups,
    "filter_peril": claims.filter_peril,
    "flag_catastrophe": claims.flag_catastrophe,
    "exclude_catastrophes": claims.exclude_catastrophes,
    "recode_loss_date": claims.recode_loss_date,
    "claim_development_columns": claims.claim_development_columns,
    "prepare_claims": claims.prepare_claims,
    "within_horizon": claims.within_horizon,
    "same_month_reports": claims.same_month_reports,
    "claims_by_lag": claims.claims_by_lag,
    "lag_share": claims.lag_share,
    "truncated_lag_share": claims.truncated_lag_share,
    "nonlagged_claims_by_month": claims.nonlagged_claims_by_month,
    "quarantine_invalid_claims": claims.quarantine_invalid_claims,
    "fit_reporting_pattern": model.fit_reporting_pattern,
    "fit_reporting_pattern_mapped": model.fit_reporting_pattern_mapped,
    "fit_chain_ladder_pattern": model.fit_chain_ladder_pattern,
    "develop_ultimate_claim_counts": model.develop_ultimate_claim_counts,
    "project_claim_runoff": model.project_claim_runoff,
    "runoff_cells": model.runoff_cells,
    "runoff_by_accident_month": model.runoff_by_accident_month,
    "ibnr_claim_counts": model.ibnr_claim_counts,
    "report_frequency_history": model.report_frequency_history,
    "frequency_stats": model.frequency_stats,
    "frequency_stats_with_zero_months": model.frequency_stats_with_zero_months,
    "zero_claim_exposure_months": model.zero_claim_exposure_months,
    "nonlagged_projection": model.nonlagged_projection,
    "frequency_forecast_with_runoff": model.frequency_forecast_with_runoff,
    "forecast_claim_counts": model.forecast_claim_counts,
    "forecast_single_peril": model.forecast_single_peril,
    "forecast_with_filled_runoff": model.forecast_with_filled_runoff,
    "forecast_with_selected_pattern": model.forecast_with_selected_pattern,
    "book_forecast_totals": model.book_forecast_totals,
    "read_stage_results": model.read_stage_results,
    "reported_claims_triangle": model.reported_claims_triangle,
    "expand_grid": model.expand_grid,
    "emergence_horizon": model.emergence_horizon,
    "net_policy_movement": model.net_policy_movement,
    "policies_in_force": model.policies_in_force,
    "filter_premium_ledger": premiums.filter_premium_ledger,
    "join_expense_loads": premiums.join_expense_loads,
    "join_policy_inception": premiums.join_policy_inception,
    "monthly_premium_measures": premiums.monthly_premium_measures,
    "monthly_premium_measures_by_segment": premiums.monthly_premium_measures_by_segment,
    "catastrophe_claims_by_month": reports.catastrophe_claims_by_month,
    "reporting_pattern_by_snapshot": reports.reporting_pattern_by_snapshot,
    "pattern_drift_between_snapshots": reports.pattern_drift_between_snapshots,
    "runoff_backtest": reports.runoff_backtest,
    "fitted_vs_selected_pattern": reports.fitted_vs_selected_pattern,
    "ultimates_by_snapshot": reports.ultimates_by_snapshot,
    "mature_reporting_pattern": reports.mature_reporting_pattern,
    "claims_by_source_system": reports.claims_by_source_system,
    "unmapped_peril_claims": reports.unmapped_peril_claims,
    "strip_mode_override_differences": reports.strip_mode_override_differences,
    "unmatched_cat_overrides": reports.unmatched_cat_overrides,
    "duplicate_lookup_keys": reports.duplicate_lookup_keys,
    "premium_ledger_filter_audit": reports.premium_ledger_filter_audit,
    "missing_expense_loads": reports.missing_expense_loads,
    "pif_gap_months": reports.pif_gap_months,
    "claim_snapshot_restatements": reports.claim_snapshot_restatements,
    "premium_restatement_by_month": reports.premium_restatement_by_month,
    "late_movement_postings": reports.late_movement_postings,
    "replayable_forecast_months": reviews.replayable_forecast_months,
    "replayed_forecasts": reviews.replayed_forecasts,
    "forecast_accuracy_by_months_ahead": reviews.forecast_accuracy_by_months_ahead,
    "runoff_accuracy_by_pattern_method": reviews.runoff_accuracy_by_pattern_method,
    "forecast_vs_actual_by_month": reviews.forecast_vs_actual_by_month,
    "accident_frequency_seasonality": studies.accident_frequency_seasonality,
    "claim_frequency_by_policy_segment": studies.claim_frequency_by_policy_segment,
    "claim_count_rollforward": studies.claim_count_rollforward,
    "reconcile_policies_in_force": studies.reconcile_policies_in_force,
    "stream_claims_by_lag": streams.stream_claims_by_lag,
    "stream_monthly_premium_measures": streams.stream_monthly_premium_measures,
    "stream_policies_in_force": streams.stream_policies_in_force,
}

SCALES = ("sf0.001", "odd")


def statement(name):
    """A job's SQL, from the module named like its own. A stream has that of its batch job."""
    name = name.removeprefix("stream_")
    return getattr(import_module(JOBS[name].__module__.replace(".jobs.", ".jobs.sql.")), f"{name.upper()}_SQL")


@pytest.fixture(scope="module")
def connections(data_dir):
    return {scale: duckdb_connection(os.path.join(data_dir, scale)) for scale in SCALES}


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_sql(spark, data_dir, connections, name, scale):
    root = os.path.join(data_dir, scale)
    assert diff(JOBS[name](spark, root), connections[scale], statement(name)) == ""


@pytest.mark.parametrize("scale", ("sf0.01", "odd"))
def test_delay_percentiles_within_rank_tolerance(spark, data_dir, scale):
    root = os.path.join(data_dir, scale)
    got = {r.peril_group: r for r in reports.approx_reporting_delay_percentiles(spark, root).collect()}
    rows = claims.prepare_claims(spark, root).where("lag_month is not null and claim_count > 0")
    lags = {}
    for r in rows.select("peril_group", "lag_month").collect():
        lags.setdefault(r.peril_group, []).append(r.lag_month)
    assert set(got) == set(lags)
    for group, values in lags.items():
        values.sort()
        n = len(values)
        assert got[group].n_claims == n
        for q, col in ((0.5, "p50_lag_month"), (0.9, "p90_lag_month"), (0.99, "p99_lag_month")):
            exact = math.ceil(q * n)
            allowed = {values[i - 1] for i in range(1, n + 1) if abs(i - exact) <= 0.01 * n}
            assert getattr(got[group], col) in allowed
        assert got[group].p50_lag_month <= got[group].p90_lag_month <= got[group].p99_lag_month


def test_forecast_invariants(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    pattern = model.fit_reporting_pattern(spark, root)
    sums = pattern.groupBy("peril_group").agg(F.sum("percent_report_by_lag_month_select").alias("s")).collect()
    assert all(abs(r.s - 1.0) < 1e-9 for r in sums)
    rows = pattern.orderBy("peril_group", "lag_month").collect()
    for a, b in zip(rows, rows[1:]):
        if a.peril_group == b.peril_group:
            assert b.cumulative_percent_reported_by_lag_month >= a.cumulative_percent_reported_by_lag_month
    forecast = model.forecast_claim_counts(spark, root)
    for r in forecast.collect():
        if r.claim_count_projection_low is not None:
            assert r.claim_count_projection_low <= r.claim_count_projection_mid <= r.claim_count_projection_high
    water = model.forecast_single_peril(spark, root)
    assert diff_frames(water, forecast.where("peril_group = 'Water'")) == ""


def diff_frames(a, b):
    ra = sorted(map(tuple, a.collect()), key=str)
    rb = sorted(map(tuple, b.collect()), key=str)
    return "" if ra == rb else f"{len(ra)} vs {len(rb)} rows"
