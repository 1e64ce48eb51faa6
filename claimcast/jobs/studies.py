"""Jobs for the studies and month-end controls around the forecast."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimcast.jobs.settings import BOOK, CLAIM_TABLES, inputs, ordered
from claimcast.plans import controls, studies
from claimcast.plans import forecast as P
from claimcast.plans.replay import replay_forecasts


def accident_frequency_seasonality(spark: SparkSession, root: str) -> DataFrame:
    """Level and spread of accident-month claim frequency per peril group and calendar month."""
    t = inputs(spark, root, (*CLAIM_TABLES, "premiums", "expense_loads"))
    run = replay_forecasts(t, BOOK, [BOOK.forecast_date])
    frequencies = studies.accident_month_frequency(run.latest_claims, run.ultimates, P.exposure_months(t, BOOK))
    return ordered(studies.seasonality(frequencies), "peril_group", "calendar_month")


def claim_frequency_by_policy_segment(spark: SparkSession, root: str) -> DataFrame:
    """Claims per earned exposure by peril group, state, product and years of tenure."""
    t = inputs(spark, root, (*CLAIM_TABLES, "premiums", "policies", "policy_groups"))
    return studies.claim_frequency_by_policy_segment(t, BOOK)


def claim_count_rollforward(spark: SparkSession, root: str) -> DataFrame:
    """Each month's change in the claim count by cause, over current and archived snapshots."""
    t = inputs(spark, root, (*CLAIM_TABLES, "claims_archive"))
    return ordered(
        controls.claim_count_rollforward(t.all_snapshots(), t.cat_overrides, t.peril_map, BOOK), "date_knowledge", "peril_group"
    )


def reconcile_policies_in_force(spark: SparkSession, root: str) -> DataFrame:
    """The ledger's policies in force against the policy terms, for every past month."""
    t = inputs(spark, root, ("policy_movements", "policies"))
    return ordered(controls.reconcile_policies_in_force(t.policy_movements, t.policies, BOOK.forecast_month), "target_month")
