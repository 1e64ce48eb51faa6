"""Jobs over the premium ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimcast.jobs.settings import BOOK, inputs
from claimcast.operators import exposure as X


def _ledger(spark: SparkSession, root: str, names=("premiums",)):
    t = inputs(spark, root, names)
    return t, X.filter_premium_ledger(t.premiums, BOOK.premium_date, BOOK.excluded_carriers)


def filter_premium_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Ledger rows of the snapshot that count toward exposure."""
    _, ledger = _ledger(spark, root)
    return ledger.select(
        "date_knowledge",
        "accounting_month",
        "policy_id",
        "state",
        "product",
        "carrier",
        "earned_base",
        "earned_exposure",
    )


def join_expense_loads(spark: SparkSession, root: str) -> DataFrame:
    """Ledger rows with their expense load."""
    t, ledger = _ledger(spark, root, ("premiums", "expense_loads"))
    return X.join_expense_loads(ledger, t.expense_loads).select(
        "policy_id", "accounting_month", "state", "product", "carrier", "earned_exposure", "expense_load_digital"
    )


def join_policy_inception(spark: SparkSession, root: str) -> DataFrame:
    """Ledger rows with their policy group's first effective date."""
    t, ledger = _ledger(spark, root, ("premiums", "policies", "policy_groups"))
    return X.join_policy_inception(ledger, t.policies, t.policy_groups).select(
        "policy_id", "accounting_month", "policy_group_id", "date_first_effective"
    )


def monthly_premium_measures(spark: SparkSession, root: str) -> DataFrame:
    """Twelve premium, exposure, fee and expense-load totals per month.

    The policy-inception join adds no column the measures use, and policies and
    policy groups are unique by key, so it cannot change a total; the measures
    skip it and save a shuffle of the whole ledger.
    """
    t, ledger = _ledger(spark, root, ("premiums", "expense_loads"))
    return X.monthly_premium_measures(X.join_expense_loads(ledger, t.expense_loads))


def monthly_premium_measures_by_segment(spark: SparkSession, root: str) -> DataFrame:
    """The twelve measures per month, state, product and carrier."""
    t, ledger = _ledger(spark, root, ("premiums", "expense_loads"))
    return X.monthly_premium_measures(X.join_expense_loads(ledger, t.expense_loads), by=X.LOAD_KEYS)
