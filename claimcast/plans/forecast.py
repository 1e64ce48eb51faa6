"""The whole claim-count forecast as one job.

Stages, in order, each written to the stage store keyed by forecast date and
peril group and read back by the next (so a stopped run can resume, and each
stage starts from a small shared copy instead of re-running its inputs):

1. ``pattern``   — reporting pattern per peril group;
2. ``ultimates`` — ultimate count per recent accident month;
3. ``runoff``    — not-yet-reported claims of past accidents by future month;
4. ``frequency`` — monthly same-month claims, exposure, PIF and frequencies;
5. ``forecast``  — low / mid / high frequency bands × planned PIF + run-off.

The claims snapshot is read once. The pattern population (by default the
claim's own peril group and both-ends zero stripping) and the mapped population
that feeds ultimates and frequency come out of one scan and one override join,
reduced to one row per population, peril group, accident month, report month,
lag, age and catastrophe flag, written once, and shared by every stage.

The frequency history (a scan of the premium ledger) runs as a concurrent Spark
job alongside the pattern, ultimates and run-off.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from threading import Lock
from typing import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimcast.config import ForecastConfig
from claimcast.functions import normalize_claim_number, ratio, shift_months
from claimcast.operators import claims as C
from claimcast.operators import development as D
from claimcast.operators import exposure as X
from claimcast.operators import frequency as Q
from claimcast.plans.lineage import stage_fingerprints, stages_through
from claimcast.schemas import STAGES
from claimcast.session import materialize, scratch
from claimcast.sources.stages import order_for_report, read_manifest, read_stage, write_stage
from claimcast.sources.tables import ForecastInputs, selected_as_pattern

SUMMARY_KEYS = (
    "peril_group",
    "accident_month",
    "accident_month_age",
    "report_month",
    "lag_month",
    "cat",
)


def _summed(classified: DataFrame, snapshots: Sequence[dt.date] | None, *keys: str) -> DataFrame:
    """Of several snapshots, each is named by the month that is forecast from it."""
    run = [] if snapshots is None else [F.date_add("date_knowledge", 1).alias("forecast_month")]
    return classified.groupBy(*run, *keys, *SUMMARY_KEYS).agg(F.sum("claim_count").alias("claim_count"))


def claims_summary(inputs: ForecastInputs, cfg: ForecastConfig, snapshots: Sequence[dt.date] | None = None) -> DataFrame:
    """Mapped claims of the valuation snapshot reduced to summed counts per
    peril group, accident month, age, report month, lag and catastrophe flag.

    Every later sum over prepared claims (ultimates, same-month claims, the
    mapped pattern) is a sum over this table, whose size is bounded by peril
    groups × months² instead of by the number of claims. Catastrophe rows are
    kept so the set of peril groups present at the valuation date survives.
    ``snapshots`` sums those month ends instead, with a ``forecast_month`` each.
    """
    classified = C.classified_claims(inputs.claims, inputs.cat_overrides, inputs.peril_map, cfg, "leading", "mapped", snapshots)
    return _summed(classified, snapshots)


PATTERN_POPULATION = "pattern"
MODEL_POPULATION = "model"


def shares_model_population(cfg: ForecastConfig) -> bool:
    """True when the pattern is fitted on the same claims as ultimates and
    frequency (mapped peril groups, leading-zero override keys)."""
    return cfg.pattern_peril_source == "mapped" and cfg.pattern_strip == "leading"


def forecast_claims_summary(inputs: ForecastInputs, cfg: ForecastConfig, snapshots: Sequence[dt.date] | None = None) -> DataFrame:
    """Both claim populations of a forecast from one scan of the valuation
    snapshot and one join with the catastrophe overrides.

    The pattern population (by default the claim's own peril group, zeros
    stripped from both ends of padded numbers) and the model population (mapped
    group, leading zeros stripped) differ only in group and override key. Each
    claim row carries the key each population needs; the two keys differ only
    for padded numbers ending in zeros, and only then does the row go to the
    join twice. After the join each row is tagged with the population(s) it
    belongs to and the result is reduced like ``claims_summary``, with a
    ``population`` column. The claims table is shuffled (or the overrides
    broadcast) once instead of once per population.
    """
    if shares_model_population(cfg):
        return claims_summary(inputs, cfg, snapshots).withColumn("population", F.lit(MODEL_POPULATION))
    snap = C.month_end_snapshots(inputs.claims, cfg, snapshots)
    # The peril map as one row per raw peril with the list of its groups: the
    # model rows fan out over the list (a repeated peril multiplies them, as a
    # join would), while the pattern rows stay one per claim row.
    groups_by_peril = inputs.peril_map.groupBy(F.col("peril").alias("_map_peril")).agg(
        F.collect_list("mapped_peril_group").alias("_mapped_groups")
    )
    snap = snap.join(groups_by_peril, snap["peril"] == groups_by_peril["_map_peril"], "left").drop("_map_peril")
    if cfg.perils is not None:
        # Chosen groups only, before the join with the overrides.
        chosen = F.exists("_mapped_groups", lambda g: g.isin(list(cfg.perils)))
        if cfg.pattern_peril_source == "native":
            chosen = F.coalesce(chosen, F.lit(False)) | F.col("peril_group").isin(list(cfg.perils))
        snap = snap.where(chosen)
    pattern_key = normalize_claim_number("claim_number", "tbl_source", cfg.padded_sources, cfg.pattern_strip)
    model_key = normalize_claim_number("claim_number", "tbl_source", cfg.padded_sources, "leading")

    def key(value, for_pattern: bool, for_model: bool):
        return F.struct(
            value.alias("key"), F.lit(for_pattern).alias("for_pattern"), F.lit(for_model).alias("for_model")
        )

    keys = F.when(pattern_key.eqNullSafe(model_key), F.array(key(pattern_key, True, True))).otherwise(
        F.array(key(pattern_key, True, False), key(model_key, False, True))
    )
    keyed = snap.withColumn("_k", F.explode(keys))
    lookup = inputs.cat_overrides.select(
        F.col("claim_number").cast("string").alias("_override_text"), *C.CAT_COLUMNS
    )
    matched = keyed.join(lookup, keyed["_k.key"] == lookup["_override_text"], "left")

    def tag(name: str):
        return lambda g: F.struct(F.lit(name).alias("population"), g.alias("group"))

    mapped_groups = F.coalesce(F.col("_mapped_groups"), F.array().cast("array<string>"))
    if cfg.pattern_peril_source == "native":
        pattern_rows = F.array(tag(PATTERN_POPULATION)(F.col("peril_group")))
    else:
        pattern_rows = F.transform(mapped_groups, tag(PATTERN_POPULATION))
    model_rows = F.transform(mapped_groups, tag(MODEL_POPULATION))
    empty = F.array().cast("array<struct<population:string,group:string>>")
    populations = F.concat(
        F.when(F.col("_k.for_pattern"), pattern_rows).otherwise(empty),
        F.when(F.col("_k.for_model"), model_rows).otherwise(empty),
    )
    tagged = (
        matched.withColumn("_p", F.explode(populations))
        .withColumn("population", F.col("_p.population"))
        .withColumn("peril_group", F.col("_p.group"))
        .drop("_p", "_k", "_override_text", "_mapped_groups")
    )
    tagged = C.filter_peril(tagged, cfg.perils)
    classified = C.add_development_columns(C.recode_loss_date(C.flag_catastrophe(tagged, cfg.cat_perils)))
    return _summed(classified, snapshots, "population")


def fitted_population(cfg: ForecastConfig) -> str:
    """The population of the summary that the pattern is fitted on."""
    return MODEL_POPULATION if shares_model_population(cfg) else PATTERN_POPULATION


def population(summary: DataFrame, name: str) -> DataFrame:
    return summary.where(F.col("population") == F.lit(name)).drop("population")


def non_cat(summary: DataFrame) -> DataFrame:
    return summary.where(F.col("cat") == F.lit("N"))


def pattern_claims(inputs: ForecastInputs, cfg: ForecastConfig, summary: DataFrame | None = None) -> DataFrame:
    """The population the reporting pattern is fitted on."""
    if cfg.pattern_peril_source == "mapped" and cfg.pattern_strip == "leading" and summary is not None:
        return non_cat(summary)
    return C.prepare_claims(
        inputs.claims,
        inputs.cat_overrides,
        inputs.peril_map,
        cfg,
        strip=cfg.pattern_strip,
        peril_source=cfg.pattern_peril_source,
    )


def exposure_months(inputs: ForecastInputs, cfg: ForecastConfig) -> DataFrame:
    """Earned exposure per accounting month before the forecast month, from the
    filtered premium ledger with expense-load matches multiplying rows."""
    ledger = X.filter_premium_ledger(inputs.premiums, cfg.premium_date, cfg.excluded_carriers)
    return X.exposure_by_month(X.join_expense_loads(ledger, inputs.expense_loads), before=cfg.forecast_month)


def pif_by_month(inputs: ForecastInputs, cfg: ForecastConfig) -> DataFrame:
    """Policies in force per month with movement rows, up to the forecast month."""
    return X.policies_in_force(X.net_policy_movement(inputs.policy_movements, through=cfg.forecast_month))


def frequency_history(inputs: ForecastInputs, cfg: ForecastConfig, summary: DataFrame) -> DataFrame:
    """Per peril group present at the valuation date and exposure month:
    same-month claims, earned exposure, PIF and both frequencies."""
    groups = summary.select("peril_group")
    nonlagged = Q.nonlagged_claims_by_month(non_cat(summary))
    spine = Q.join_exposure_spine(exposure_months(inputs, cfg), groups, nonlagged, pif_by_month(inputs, cfg))
    return Q.add_frequency_ratios(spine)


def final_forecast(
    history: DataFrame, plan: DataFrame, runoff: DataFrame, cfg: ForecastConfig, run: Sequence[str] = ()
) -> DataFrame:
    stats = Q.frequency_stats(history, cfg.experience_start, cfg.keep_zero_claim_months, run)
    return Q.combine_forecast(Q.nonlagged_projection(stats, plan, run), runoff, cfg.fill_missing_runoff, run)


def late_future_accident_reports(forecast: DataFrame, pattern: DataFrame) -> DataFrame:
    """Claims from accidents of one forecast month reported in a later one.

    The same-month claims expected in month a stand for the pattern's share at lag 0;
    its share at lag k gives those reported k months later. One row per peril
    group and month of ``forecast``; NULL where a group has no same-month projection
    or no share at lag 0.
    """
    share = "percent_report_by_lag_month_select"
    first = pattern.where("lag_month = 0").select("peril_group", F.col(share).alias("first"))
    months = forecast.select("peril_group", "report_month", F.col("claim_count_projection_nonlagged_mid").alias("same_month"))
    later = months.join(pattern.where(f"lag_month > 0 and {share} is not null"), "peril_group").select(
        "peril_group",
        shift_months("report_month", F.col("lag_month")).alias("report_month"),
        (F.col("same_month") * F.col(share)).alias("reported"),
    )
    later = later.groupBy("peril_group", "report_month").agg(F.sum("reported").alias("reported"))
    known = months.groupBy("peril_group").agg(F.min(F.col("same_month").isNotNull()).alias("known"))
    rows = months.join(
        later, ["peril_group", "report_month"], "left"
    ).join(known, "peril_group").join(first, "peril_group", "left")
    late = F.when(F.col("known"), ratio(F.coalesce("reported", F.lit(0.0)), F.col("first")))
    return rows.select("peril_group", "report_month", late.alias("late_claim_count_projection"))


@dataclass
class ForecastRun:
    """Result of a forecast run: each stage as read back from the store (the
    last one is the final forecast unless the run stopped earlier), where the
    stages went, and which stages this run computed."""

    stages: dict[str, DataFrame]
    stage_root: str
    computed: dict[str, bool]

    @property
    def forecast(self) -> DataFrame:
        return self.ordered("forecast")

    def ordered(self, stage: str) -> DataFrame:
        """A stage in its report order."""
        return order_for_report(self.stages[stage], stage)


class _StageRunner:
    """Computes, writes and reads back stages for one run, optionally reusing
    stages already in the store."""

    def __init__(self, spark: SparkSession, cfg: ForecastConfig, stage_root: str, fingerprints: dict[str, str], resume: bool):
        self.spark, self.cfg, self.root = spark, cfg, stage_root.rstrip("/")
        self.fingerprints, self.resume = fingerprints, resume
        self.computed: dict[str, bool] = {}

    def run(self, stage: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Write ``build()`` for the groups that are not stored under this run's fingerprint, then read back."""
        where, perils, fingerprint = (self.root, stage, self.cfg.forecast_date), self.cfg.perils, self.fingerprints[stage]
        stored = read_manifest(self.spark, *where) if self.resume else None
        self.computed[stage] = stored is None or not stored.covers(perils, fingerprint)
        if self.computed[stage]:
            kept = stored.current(fingerprint) if stored else set()
            write_stage(build(), *where, perils, fingerprint, kept if perils is None else kept & set(perils))
        return read_stage(self.spark, *where, perils)


class _ClaimPopulations:
    """The claims summaries that the wanted stages use, built when the first of
    them needs one, in one scan and one override join, and written once."""

    def __init__(self, inputs: ForecastInputs, cfg: ForecastConfig, names: set[str], folder: str):
        self.inputs, self.cfg, self.names, self.folder = inputs, cfg, names, folder
        self.built: DataFrame | None = None
        self.lock = Lock()

    def _build(self) -> DataFrame:
        if self.names == {MODEL_POPULATION}:
            return claims_summary(self.inputs, self.cfg).withColumn("population", F.lit(MODEL_POPULATION))
        if self.names == {PATTERN_POPULATION}:
            t, cfg = self.inputs, self.cfg
            rows = C.classified_claims(
                t.claims, t.cat_overrides, t.peril_map, cfg, cfg.pattern_strip, cfg.pattern_peril_source
            )
            return _summed(rows, None).withColumn("population", F.lit(PATTERN_POPULATION))
        return forecast_claims_summary(self.inputs, self.cfg)

    def get(self, name: str) -> DataFrame:
        with self.lock:
            if self.built is None:
                self.built = materialize(self._build(), self.folder)
        return population(self.built, name)


def forecast_claim_counts(
    spark: SparkSession,
    inputs: ForecastInputs,
    cfg: ForecastConfig,
    stage_root: str,
    resume: bool = False,
    pattern: DataFrame | None = None,
    through: str = "forecast",
) -> ForecastRun:
    """Run the whole model for ``cfg.forecast_date`` and every peril group (or
    ``cfg.perils``), writing the five stages under ``stage_root``.

    With ``resume=True`` a stage is reused for the groups that are stored with the
    same inputs and settings (see ``plans.lineage``), and only the rest is
    computed, so the result is always that of a fresh run. A rerun without it
    replaces this date's stages for the groups it computes and leaves other dates
    and groups alone. ``pattern`` replaces the fitted pattern (for example a
    hand-picked one); it is used as given and the pattern stage is not written.
    ``through`` names the last stage wanted: only it and the stages it
    depends on run (the frequency history depends on none of the development
    stages).
    """
    wanted = stages_through(through, cfg)
    runner = _StageRunner(spark, cfg, stage_root, stage_fingerprints(inputs, cfg, wanted, pattern), resume)
    fit_on = fitted_population(cfg)
    names = {fit_on} if "pattern" in wanted and pattern is None else set()
    if "ultimates" in wanted or "frequency" in wanted:
        names.add(MODEL_POPULATION)
    out: dict[str, DataFrame] = {}

    # The frequency history (a scan of the premium ledger) runs as a concurrent
    # Spark job alongside the pattern, ultimates and run-off.
    with scratch(spark, "claims-summary") as folder, ThreadPoolExecutor(max_workers=1) as pool:
        claims = _ClaimPopulations(inputs, cfg, names, folder)
        history_job = None
        if "frequency" in wanted:
            history_job = pool.submit(
                runner.run, "frequency", lambda: frequency_history(inputs, cfg, claims.get(MODEL_POPULATION))
            )
        if pattern is not None:
            out["pattern"] = C.filter_peril(pattern, cfg.perils)
        elif "pattern" in wanted:
            out["pattern"] = runner.run("pattern", lambda: D.reporting_pattern(non_cat(claims.get(fit_on)), cfg))
        if "ultimates" in wanted:
            out["ultimates"] = runner.run(
                "ultimates", lambda: D.ultimate_claim_counts(non_cat(claims.get(MODEL_POPULATION)), out["pattern"], cfg)
            )
        if "runoff" in wanted:
            out["runoff"] = runner.run("runoff", lambda: D.runoff_projection(out["ultimates"], out["pattern"], cfg))
        if history_job is not None:
            out["frequency"] = history_job.result()
    if "forecast" in wanted:
        out["forecast"] = runner.run("forecast", lambda: final_forecast(out["frequency"], inputs.plan, out["runoff"], cfg))
    return ForecastRun(stages=out, stage_root=runner.root, computed=runner.computed)


def forecast_with_selected_pattern(
    spark: SparkSession, inputs: ForecastInputs, cfg: ForecastConfig, stage_root: str
) -> ForecastRun:
    """The forecast with the hand-picked pattern of ``inputs.selected_pattern``
    in place of the fitted one; groups without selected rows get NULL
    ultimates and no run-off."""
    return forecast_claim_counts(
        spark, inputs, cfg, stage_root, pattern=selected_as_pattern(inputs.selected_pattern)
    )


def forecast_single_peril(
    spark: SparkSession, inputs: ForecastInputs, cfg: ForecastConfig, peril_group: str, stage_root: str
) -> ForecastRun:
    """One forecast date and one peril group: that group's final forecast, with
    its five stages written under the date and group only."""
    return forecast_claim_counts(spark, inputs, cfg.with_(perils=(peril_group,)), stage_root)


__all__ = [
    "STAGES",
    "ForecastRun",
    "claims_summary",
    "exposure_months",
    "final_forecast",
    "forecast_claim_counts",
    "forecast_single_peril",
    "forecast_with_selected_pattern",
    "frequency_history",
    "pattern_claims",
    "pif_by_month",
]
