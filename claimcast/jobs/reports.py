"""Monitoring and data-quality report jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimcast.config import valuation_date_of
from claimcast.jobs.settings import (
    BOOK,
    CLAIM_SNAPSHOTS,
    CLAIM_TABLES,
    PREMIUM_SNAPSHOTS,
    SNAPSHOT_FORECAST_DATES,
    inputs,
    workspace,
)
from claimcast.operators import claims as C
from claimcast.operators import development as D
from claimcast.operators import exposure as X
from claimcast.plans import audits as A
from claimcast.plans import forecast as P
from claimcast.plans import monitoring as M
from claimcast.sources.tables import selected_as_pattern


def catastrophe_claims_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Catastrophe claims set aside, per mapped group and accident month."""
    return M.catastrophe_claims_by_month(inputs(spark, root, CLAIM_TABLES), BOOK)


def reporting_pattern_by_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The reporting pattern fitted at each month-end snapshot."""
    return M.reporting_pattern_by_snapshot(inputs(spark, root, CLAIM_TABLES), BOOK, SNAPSHOT_FORECAST_DATES)


def ultimates_by_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Ultimates of recent accident months as developed at each month end."""
    return M.ultimates_by_snapshot(inputs(spark, root, CLAIM_TABLES), BOOK, SNAPSHOT_FORECAST_DATES)


def claims_by_source_system(spark: SparkSession, root: str) -> DataFrame:
    """Claim rows, overrides and catastrophes per source system at the
    valuation date."""
    t = inputs(spark, root, ("claims", "cat_overrides"))
    return A.claims_by_source_system(C.valuation_snapshot(t.claims, BOOK.valuation_date), t.cat_overrides, BOOK)


def pattern_drift_between_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Change in cumulative reporting share between the two latest snapshots."""
    dates = SNAPSHOT_FORECAST_DATES[-2:]
    by_snapshot = M.reporting_pattern_by_snapshot(inputs(spark, root, CLAIM_TABLES), BOOK, dates)
    return M.pattern_drift(by_snapshot, CLAIM_SNAPSHOTS[-2], CLAIM_SNAPSHOTS[-1])


def runoff_backtest(spark: SparkSession, root: str) -> DataFrame:
    """The run-off forecast of two snapshots ago against claims reported since."""
    t = inputs(spark, root, CLAIM_TABLES)
    earlier = BOOK.with_(forecast_date=SNAPSHOT_FORECAST_DATES[0])
    run = P.forecast_claim_counts(spark, t, earlier, workspace(spark, "backtest"), through="runoff")
    actual = C.prepare_claims(t.claims, t.cat_overrides, t.peril_map, BOOK)
    return M.runoff_backtest(
        run.stages["ultimates"], run.stages["runoff"], actual, earlier, valuation_date_of(BOOK.forecast_date)
    )


def mature_reporting_pattern(spark: SparkSession, root: str) -> DataFrame:
    """The reporting pattern of accident months that have seen every lag up to
    the horizon."""
    return M.mature_reporting_pattern(inputs(spark, root, CLAIM_TABLES), BOOK)


def fitted_vs_selected_pattern(spark: SparkSession, root: str) -> DataFrame:
    """The pattern fitted at the valuation date beside the hand-picked one, so
    the monthly selection can be reviewed lag by lag."""
    t = inputs(spark, root, (*CLAIM_TABLES, "selected_pattern"))
    fitted = D.reporting_pattern(P.pattern_claims(t, BOOK), BOOK)
    return M.fitted_vs_selected_pattern(fitted, selected_as_pattern(t.selected_pattern))


def approx_reporting_delay_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of the reporting lag."""
    t = inputs(spark, root, CLAIM_TABLES)
    return M.reporting_delay_percentiles(C.prepare_claims(t.claims, t.cat_overrides, t.peril_map, BOOK))


def unmapped_peril_claims(spark: SparkSession, root: str) -> DataFrame:
    """Raw perils the peril map does not cover, with the claims they drop."""
    t = inputs(spark, root, ("claims", "peril_map"))
    return A.unmapped_peril_claims(C.valuation_snapshot(t.claims, BOOK.valuation_date), t.peril_map)


def strip_mode_override_differences(spark: SparkSession, root: str) -> DataFrame:
    """Claims whose override match depends on the zero-stripping mode."""
    t = inputs(spark, root, ("claims", "cat_overrides"))
    snap = C.valuation_snapshot(t.claims, BOOK.valuation_date)
    return A.strip_mode_override_differences(snap, t.cat_overrides, BOOK.padded_sources)


def unmatched_cat_overrides(spark: SparkSession, root: str) -> DataFrame:
    """Override rows that match no claim of the valuation snapshot."""
    t = inputs(spark, root, ("claims", "cat_overrides"))
    snap = C.valuation_snapshot(t.claims, BOOK.valuation_date)
    return A.unmatched_cat_overrides(snap, t.cat_overrides, BOOK.padded_sources)


def duplicate_lookup_keys(spark: SparkSession, root: str) -> DataFrame:
    """Lookup keys held by more than one row."""
    names = ("cat_overrides", "expense_loads", "peril_map", "policies", "policy_groups")
    t = inputs(spark, root, names)
    return A.duplicate_lookup_keys({name: getattr(t, name) for name in names})


def premium_ledger_filter_audit(spark: SparkSession, root: str) -> DataFrame:
    """Rows and earned exposure each ledger filter removes or keeps."""
    t = inputs(spark, root, ("premiums",))
    return A.premium_ledger_filter_audit(t.premiums, BOOK.premium_date, BOOK.excluded_carriers)


def missing_expense_loads(spark: SparkSession, root: str) -> DataFrame:
    """Ledger combinations without an expense load, with the exposure affected."""
    t = inputs(spark, root, ("premiums", "expense_loads"))
    ledger = X.filter_premium_ledger(t.premiums, BOOK.premium_date, BOOK.excluded_carriers)
    return A.missing_expense_loads(ledger, t.expense_loads)


def pif_gap_months(spark: SparkSession, root: str) -> DataFrame:
    """Exposure months without movement rows, whose PIF is NULL."""
    t = inputs(spark, root, ("premiums", "expense_loads", "policy_movements"))
    return A.pif_gap_months(P.exposure_months(t, BOOK), t.policy_movements)


def claim_snapshot_restatements(spark: SparkSession, root: str) -> DataFrame:
    """Claims whose values changed between the two latest snapshots."""
    t = inputs(spark, root, ("claims",))
    return A.claim_snapshot_restatements(t.claims, CLAIM_SNAPSHOTS[-2], CLAIM_SNAPSHOTS[-1])


def premium_restatement_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Earned exposure per month in the two premium snapshots, and the change."""
    t = inputs(spark, root, ("premiums",))
    return A.premium_restatement_by_month(t.premiums, *PREMIUM_SNAPSHOTS, BOOK.excluded_carriers)


def late_movement_postings(spark: SparkSession, root: str) -> DataFrame:
    """Movement rows posted after their target month, per month."""
    t = inputs(spark, root, ("policy_movements",))
    return A.late_movement_postings(t.policy_movements)
