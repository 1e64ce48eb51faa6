"""Jobs for the model's stages and the full forecast. Each run writes its
stages to a fresh stage store in the shared checkpoint folder and returns the
requested stage as read back from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimcast.jobs.settings import BOOK, MODEL_TABLES, inputs, ordered, workspace
from claimcast.operators import claims as C
from claimcast.operators import development as D
from claimcast.operators import exposure as X
from claimcast.operators import frequency as Q
from claimcast.operators.grid import expand_axis
from claimcast.plans import audits as A
from claimcast.plans import forecast as P
from claimcast.plans import monitoring as M
from claimcast.sources.stages import read_stage
from claimcast.sources.tables import selected_as_pattern


def _run(spark: SparkSession, root: str, through: str, name: str, cfg=BOOK, **kwargs) -> P.ForecastRun:
    names = kwargs.pop("names", MODEL_TABLES)
    return P.forecast_claim_counts(
        spark, inputs(spark, root, names), cfg, workspace(spark, name), through=through, **kwargs
    )


def fit_reporting_pattern(spark: SparkSession, root: str) -> DataFrame:
    """Share of non-catastrophe claims reported at each lag per own peril group,
    written as the pattern stage."""
    run = _run(spark, root, "pattern", "pattern", names=("claims", "cat_overrides"))
    return run.ordered("pattern")


def fit_reporting_pattern_mapped(spark: SparkSession, root: str) -> DataFrame:
    """The pattern fitted on the ultimates' population: mapped peril groups and
    leading-zero override keys."""
    cfg = BOOK.with_(pattern_peril_source="mapped", pattern_strip="leading")
    t = inputs(spark, root, ("claims", "cat_overrides", "peril_map"))
    return ordered(D.reporting_pattern(P.pattern_claims(t, cfg), cfg), "peril_group", "lag_month")


def fit_chain_ladder_pattern(spark: SparkSession, root: str) -> DataFrame:
    """The pattern by development factors, which recent accident months do not
    bias towards short lags, written as the pattern stage."""
    run = _run(
        spark, root, "pattern", "chain-ladder", BOOK.with_(pattern_method="chain_ladder"), names=("claims", "cat_overrides")
    )
    return run.ordered("pattern")


def develop_ultimate_claim_counts(spark: SparkSession, root: str) -> DataFrame:
    """Ultimate counts per recent accident month, from the saved pattern stage,
    written as the ultimates stage."""
    run = _run(spark, root, "ultimates", "ultimates", names=("claims", "cat_overrides", "peril_map"))
    return run.ordered("ultimates")


def project_claim_runoff(spark: SparkSession, root: str) -> DataFrame:
    """Not-yet-reported claims of past accidents by future report month."""
    run = _run(spark, root, "runoff", "runoff", names=("claims", "cat_overrides", "peril_map"))
    return run.ordered("runoff")


def _pattern_and_ultimates(spark: SparkSession, root: str, name: str) -> P.ForecastRun:
    return _run(spark, root, "ultimates", name, names=("claims", "cat_overrides", "peril_map"))


def runoff_cells(spark: SparkSession, root: str) -> DataFrame:
    """Every accident month × lag cell of the development grid, past months
    included."""
    run = _pattern_and_ultimates(spark, root, "runoff-cells")
    return D.runoff_cells(run.stages["ultimates"], run.stages["pattern"], BOOK)


def runoff_by_accident_month(spark: SparkSession, root: str) -> DataFrame:
    """Future reported claims by the accident month they come from."""
    run = _pattern_and_ultimates(spark, root, "runoff-by-accident-month")
    return D.runoff_by_accident_month(run.stages["ultimates"], run.stages["pattern"], BOOK)


def ibnr_claim_counts(spark: SparkSession, root: str) -> DataFrame:
    """Ultimate minus reported count per peril group and recent accident month."""
    run = _pattern_and_ultimates(spark, root, "ibnr")
    return M.ibnr_claim_counts(run.stages["ultimates"])


def report_frequency_history(spark: SparkSession, root: str) -> DataFrame:
    """Monthly same-month claims, exposure, PIF and frequencies per peril group,
    written as the frequency stage."""
    run = _run(spark, root, "frequency", "frequency")
    return run.ordered("frequency")


def _history(spark: SparkSession, root: str) -> DataFrame:
    t = inputs(spark, root)
    return P.frequency_history(t, BOOK, P.claims_summary(t, BOOK))


def frequency_stats(spark: SparkSession, root: str) -> DataFrame:
    """Mean and sample standard deviation of monthly frequencies per group."""
    return Q.frequency_stats(_history(spark, root), BOOK.experience_start)


def frequency_stats_with_zero_months(spark: SparkSession, root: str) -> DataFrame:
    """Frequency statistics counting months without same-month claims as zero."""
    return Q.frequency_stats(_history(spark, root), BOOK.experience_start, keep_zero_claim_months=True)


def zero_claim_exposure_months(spark: SparkSession, root: str) -> DataFrame:
    """Exposure months without same-month claims, skipped by the statistics."""
    return A.zero_claim_exposure_months(_history(spark, root))


def nonlagged_projection(spark: SparkSession, root: str) -> DataFrame:
    """Low, mid and high same-month claims per group and plan month."""
    t = inputs(spark, root)
    stats = Q.frequency_stats(P.frequency_history(t, BOOK, P.claims_summary(t, BOOK)), BOOK.experience_start)
    return Q.nonlagged_projection(stats, t.plan)


def frequency_forecast_with_runoff(spark: SparkSession, root: str) -> DataFrame:
    """Frequency bands × planned PIF plus run-off, per group and plan month,
    from the finance plan and the saved run-off stage."""
    return _run(spark, root, "forecast", "forecast").forecast


def forecast_claim_counts(spark: SparkSession, root: str) -> DataFrame:
    """The whole model for every peril group, all five stages written."""
    return _run(spark, root, "forecast", "forecast-all").forecast


def late_future_accident_reports(spark: SparkSession, root: str) -> DataFrame:
    """Claims from accidents in forecast months reported in a later forecast month."""
    run = _run(spark, root, "forecast", "forecast-late")
    return ordered(P.late_future_accident_reports(run.forecast, run.stages["pattern"]), "peril_group", "report_month")


def forecast_single_peril(spark: SparkSession, root: str) -> DataFrame:
    """The forecast for one date and one peril group, ``Water``."""
    return _run(spark, root, "forecast", "forecast-water", cfg=BOOK.with_(perils=("Water",))).forecast


def forecast_with_filled_runoff(spark: SparkSession, root: str) -> DataFrame:
    """The forecast with zero run-off where a plan month has none."""
    return _run(spark, root, "forecast", "forecast-filled", cfg=BOOK.with_(fill_missing_runoff=True)).forecast


def forecast_with_selected_pattern(spark: SparkSession, root: str) -> DataFrame:
    """Ultimates, run-off and forecast with the hand-picked pattern."""
    t = inputs(spark, root, (*MODEL_TABLES, "selected_pattern"))
    run = P.forecast_claim_counts(
        spark,
        t,
        BOOK,
        workspace(spark, "forecast-selected"),
        pattern=selected_as_pattern(t.selected_pattern),
    )
    return run.forecast


def book_forecast_totals(spark: SparkSession, root: str) -> DataFrame:
    """The forecast summed over peril groups per plan month."""
    forecast = _run(spark, root, "forecast", "forecast-book").stages["forecast"]
    return ordered(Q.book_forecast_totals(forecast), "report_month")


def read_stage_results(spark: SparkSession, root: str) -> DataFrame:
    """The pattern stage written for the forecast date, read back with its
    declared schema."""
    run = _run(spark, root, "pattern", "stage-read", names=("claims", "cat_overrides", "peril_map"))
    return ordered(read_stage(spark, run.stage_root, "pattern", BOOK.forecast_date), "peril_group", "lag_month")


def reported_claims_triangle(spark: SparkSession, root: str) -> DataFrame:
    """Non-catastrophe claims per group, accident month and lag, with the
    cumulative count over lags."""
    t = inputs(spark, root, ("claims", "cat_overrides", "peril_map"))
    return D.reported_claims_triangle(C.prepare_claims(t.claims, t.cat_overrides, t.peril_map, BOOK))


def expand_grid(spark: SparkSession, root: str) -> DataFrame:
    """Every mapped peril group by every lag up to the longest horizon."""
    t = inputs(spark, root, ("peril_map",))
    groups = t.peril_map.select(F.col("mapped_peril_group").alias("peril_group")).distinct()
    return expand_axis(groups, "lag_month", F.sequence(F.lit(0), F.lit(BOOK.max_horizon)))


def emergence_horizon(spark: SparkSession, root: str) -> DataFrame:
    """Emergence horizon of every peril group in the claims or the peril map."""
    t = inputs(spark, root, ("claims", "peril_map"))
    return M.emergence_horizons(t.claims, t.peril_map, BOOK)


def net_policy_movement(spark: SparkSession, root: str) -> DataFrame:
    """Net change in policies in force per month up to the forecast month."""
    t = inputs(spark, root, ("policy_movements",))
    return X.net_policy_movement(t.policy_movements, through=BOOK.forecast_month)


def policies_in_force(spark: SparkSession, root: str) -> DataFrame:
    """Policies in force per month, running total of net movements."""
    t = inputs(spark, root, ("policy_movements",))
    return ordered(P.pif_by_month(t, BOOK), "target_month")
