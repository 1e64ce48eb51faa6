"""The forecast as it would have been made in each of many months, as one Spark plan.

A loop over forecast dates would scan claims, premiums and movements once per date. Here each is scanned once and reduced
to monthly sums, the sums get a ``forecast_month``, and the model's own operators keep the runs apart by that column.
Fourteen runs or a hundred cost the same scans as one.

Each run sees only what was known before its month: its own claims snapshot, the movements posted by then and the
finance plan made then. The ledger keeps no old premium snapshots, so all runs take their past months from the configured one.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace
from functools import cached_property
from typing import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimcast.config import ForecastConfig, month_start_of, valuation_date_of
from claimcast.functions import date_lit, month_start, prior_month_end
from claimcast.operators import development as D
from claimcast.operators import exposure as X
from claimcast.operators import frequency as Q
from claimcast.operators.development import BY_FORECAST_MONTH as RUN
from claimcast.operators.grid import expand_axis
from claimcast.plans import forecast as P
from claimcast.session import materialize, new_workspace
from claimcast.sources.tables import ForecastInputs


def months_from(first: dt.date | str, last: dt.date | str) -> list[dt.date]:
    """First days of the months from ``first`` to ``last``, both included."""
    low, high = (d.year * 12 + d.month - 1 for d in map(month_start_of, (first, last)))
    return [dt.date(n // 12, n % 12 + 1, 1) for n in range(low, high + 1)]


def policies_in_force_as_known(movements: DataFrame, months: Sequence[dt.date]) -> DataFrame:
    """Policies in force per forecast month and target month up to it, from the movements posted before it."""
    posted = movements.groupBy(
        "target_month", month_start("posted_at").alias("posted")
    ).agg(F.sum(X.net_movement_expr()).alias("net"))
    known = expand_axis(posted, "forecast_month", months).where("posted < forecast_month and target_month <= forecast_month")
    return X.policies_in_force(known.groupBy(*RUN, "target_month").agg(F.sum("net").alias("net_movement")), RUN)


@dataclass
class Replay:
    """The stages of the runs for ``months``, each with a leading ``forecast_month`` and otherwise the stage's columns.

    ``summary`` holds the summed claims of their snapshots and of ``cfg``'s own; the rest is lazy. A month whose snapshot is
    missing has no rows, and one without a plan no forecast.
    """

    inputs: ForecastInputs
    cfg: ForecastConfig
    months: list[dt.date]
    summary: DataFrame

    def _claims(self, population: str) -> DataFrame:
        return P.population(self.summary, population).where(F.col("forecast_month").isin(self.months))

    @cached_property
    def latest_claims(self) -> DataFrame:
        """The summed mapped claims known at ``cfg``'s valuation date, catastrophes included."""
        latest = F.col("forecast_month") == date_lit(self.cfg.forecast_month)
        return P.population(self.summary, P.MODEL_POPULATION).where(latest).drop(*RUN)

    @cached_property
    def groups(self) -> DataFrame:
        """The peril groups of each run."""
        return self._claims(P.MODEL_POPULATION).select(*RUN, "peril_group").distinct()

    @cached_property
    def pattern(self) -> DataFrame:
        return D.reporting_pattern(P.non_cat(self._claims(P.fitted_population(self.cfg))), self.cfg, RUN)

    @cached_property
    def ultimates(self) -> DataFrame:
        return D.ultimate_claim_counts(P.non_cat(self._claims(P.MODEL_POPULATION)), self.pattern, self.cfg, RUN)

    @cached_property
    def runoff(self) -> DataFrame:
        return D.runoff_projection(self.ultimates, self.pattern, self.cfg, RUN)

    @cached_property
    def frequency(self) -> DataFrame:
        claims = self._claims(P.MODEL_POPULATION)
        ledger = X.filter_premium_ledger(self.inputs.premiums, self.cfg.premium_date, self.cfg.excluded_carriers)
        exposure = X.exposure_by_month(X.join_expense_loads(ledger, self.inputs.expense_loads))
        exposure = expand_axis(exposure, "forecast_month", self.months).where("accounting_month < forecast_month")
        pif = policies_in_force_as_known(self.inputs.policy_movements, self.months)
        return Q.add_frequency_ratios(
            Q.join_exposure_spine(exposure, claims, Q.nonlagged_claims_by_month(P.non_cat(claims), RUN), pif, RUN)
        )

    @cached_property
    def forecast(self) -> DataFrame:
        plans = self.inputs.finance_plan_archive.select(
            F.col("first_month").alias("forecast_month"), month_start("report_month").alias("report_month"), "pif"
        )
        return P.final_forecast(self.frequency, plans, self.runoff, self.cfg, RUN)


def replay_forecasts(inputs: ForecastInputs, cfg: ForecastConfig, forecast_dates: Iterable[dt.date | str]) -> Replay:
    """Run the model with ``cfg``'s settings for the month of each of ``forecast_dates``.

    Claims and their archive are scanned and joined to the overrides here, once; the sums go to the shared folder.
    """
    months = sorted({month_start_of(d) for d in forecast_dates})
    if not months:
        raise ValueError("a replay needs a forecast date")
    snapshots = sorted({cfg.valuation_date, *map(valuation_date_of, months)})
    summary = P.forecast_claims_summary(replace(inputs, claims=inputs.all_snapshots()), cfg, snapshots)
    return Replay(inputs, cfg, months, materialize(summary, new_workspace(summary.sparkSession, "replay")))


def replayable_months(claims: DataFrame, plans: DataFrame) -> DataFrame:
    """For the first month of each archived plan: its valuation date, the plan's months, the claim rows of that snapshot,
    and whether there are any. A replay silently has no rows for a month without them, so look here first."""
    made = plans.groupBy(F.col("first_month").alias("forecast_month")).agg(F.count("*").alias("plan_months"))
    held = claims.groupBy("date_knowledge").agg(F.count("*").alias("claim_rows"))
    rows = made.withColumn("date_knowledge", prior_month_end("forecast_month")).join(held, "date_knowledge", "left")
    return rows.select(
        "forecast_month",
        "date_knowledge",
        "plan_months",
        F.coalesce("claim_rows", F.lit(0)).alias("claim_rows"),
        F.col("claim_rows").isNotNull().alias("replayable"),
    )
