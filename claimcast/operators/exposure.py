"""Premium ledger and policies in force.

The premium ledger is the largest table after claims. It is filtered to one
snapshot at the scan, joined to the small expense-load lookup (broadcast by the
planner while its measured size is under the threshold), and reduced to one row
per accounting month with map-side partial aggregation, so a policy holding a
tenth of all rows (a suspense account, say) does not skew anything.

The policy-inception join attaches a column that no measure uses; it is kept as
its own operator for reports that need the inception date, not as part of the
measures.
"""

from __future__ import annotations

import datetime as dt
from typing import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimcast import schemas
from claimcast.functions import date_lit
from claimcast.operators.claims import filter_months

LOAD_KEYS = ("state", "product", "carrier")


def filter_premium_ledger(
    premiums: DataFrame, snapshot: dt.date, excluded_carriers: Iterable[str] = ()
) -> DataFrame:
    """Ledger rows that count toward exposure: one snapshot, carrier present
    and not (exactly) an excluded one, accounting month present."""
    excluded = list(excluded_carriers)
    cond = (
        (F.col("date_knowledge") == date_lit(snapshot))
        & F.col("carrier").isNotNull()
        & F.col("accounting_month").isNotNull()
    )
    if excluded:
        cond = cond & ~F.col("carrier").isin(excluded)
    return premiums.where(cond)


def ledger_filter_reason(excluded_carriers: Iterable[str] = ()) -> Column:
    """The first ledger filter a row fails, or ``'kept'``."""
    excluded = list(excluded_carriers)
    reason = F.when(F.col("accounting_month").isNull(), F.lit("null_accounting_month")).when(
        F.col("carrier").isNull(), F.lit("null_carrier")
    )
    if excluded:
        reason = reason.when(F.col("carrier").isin(excluded), F.lit("excluded_carrier"))
    return reason.otherwise(F.lit("kept"))


def join_expense_loads(ledger: DataFrame, loads: DataFrame) -> DataFrame:
    """Attach ``expense_load_digital`` by exact state, product and carrier.

    Every matching load row yields a row, so a combination listed twice doubles
    its ledger rows; no match gives one row with a NULL load.
    """
    return ledger.join(loads.select(*LOAD_KEYS, "expense_load_digital"), list(LOAD_KEYS), "left")


def join_policy_inception(
    ledger: DataFrame, policies: DataFrame, policy_groups: DataFrame, policy_columns: Sequence[str] = ()
) -> DataFrame:
    """Attach ``policy_group_id``, further ``policy_columns`` and the group's
    ``date_first_effective`` (NULL when either lookup fails). Policies grow with
    the book, so this is a shuffle join; adaptive execution splits the partitions
    of a policy that holds a large share of the ledger."""
    groups = policy_groups.select("policy_group_id", "date_first_effective")
    inception = policies.select("policy_id", "policy_group_id", *policy_columns).join(groups, "policy_group_id", "left")
    return ledger.join(inception, "policy_id", "left")


def _measure(kind: str, expr: Column, name: str) -> Column:
    return F.sum(expr).cast(schemas.AMOUNT_SUM).alias(f"{kind}_{name}")


def premium_measure_columns() -> list[Column]:
    """The twelve measures, each a sum of a per-row expression; a row with any
    NULL term adds nothing to that measure only."""
    cols: list[Column] = []

    def a(kind: str, amount: str) -> Column:
        return F.col(f"{kind}_{amount}")

    for name, build in (
        (
            "prem_x_ebsl_x_policy_fees",
            lambda k: a(k, "base")
            + a(k, "total_optionals")
            - a(k, "optionals_equipment_breakdown")
            - a(k, "optionals_service_line"),
        ),
        ("prem_inc_ebsl_inc_pol_fees", lambda k: a(k, "base") + a(k, "total_optionals") + a(k, "policy_fee")),
        ("ebsl", lambda k: a(k, "optionals_equipment_breakdown") + a(k, "optionals_service_line")),
        ("exposure", lambda k: a(k, "exposure")),
        ("policy_fee", lambda k: a(k, "policy_fee")),
    ):
        for kind in ("written", "earned"):
            cols.append(_measure(kind, build(kind), name))
    cols.append(F.sum("expense_load_digital").cast(schemas.AMOUNT_SUM).alias("written_expense_load"))
    cols.append(
        F.sum(F.col("expense_load_digital") * F.col("earned_exposure"))
        .cast(schemas.LOAD_SUM)
        .alias("earned_expense_load")
    )
    return cols


MEASURE_NAMES = (
    "written_prem_x_ebsl_x_policy_fees",
    "earned_prem_x_ebsl_x_policy_fees",
    "written_prem_inc_ebsl_inc_pol_fees",
    "earned_prem_inc_ebsl_inc_pol_fees",
    "written_ebsl",
    "earned_ebsl",
    "written_exposure",
    "earned_exposure",
    "written_policy_fee",
    "earned_policy_fee",
    "written_expense_load",
    "earned_expense_load",
)


def monthly_premium_measures(ledger_with_loads: DataFrame, by: Iterable[str] = ()) -> DataFrame:
    """Twelve written and earned premium, exposure, fee and expense-load
    totals per accounting month (and per ``by`` columns, if given). All sums are
    exact decimals."""
    keys = ["accounting_month", *by]
    return ledger_with_loads.groupBy(*keys).agg(*premium_measure_columns()).select(*keys, *MEASURE_NAMES)


def exposure_by_month(ledger_with_loads: DataFrame, before: dt.date | None = None) -> DataFrame:
    """Earned exposure per accounting month (optionally months before a date)."""
    rows = filter_months(ledger_with_loads, "accounting_month", end=before)
    return rows.groupBy("accounting_month").agg(
        F.sum("earned_exposure").cast(schemas.AMOUNT_SUM).alias("earned_exposure")
    )


def net_movement_expr() -> Column:
    """activations + reinstatements − terminations − expirations; NULL when any
    count is NULL, so such a row adds nothing to a sum."""
    return (
        F.col("number_of_activations")
        + F.col("number_of_reinstatements")
        - F.col("number_of_terminations")
        - F.col("number_of_expirations")
    )


def net_policy_movement(movements: DataFrame, through: dt.date | None = None) -> DataFrame:
    """Net change in policies in force per target month, up to ``through``
    (inclusive); NULL for a month where every row has a NULL count."""
    rows = filter_months(movements, "target_month", end=through, end_inclusive=True)
    return rows.groupBy("target_month").agg(F.sum(net_movement_expr()).alias("net_movement"))


def policies_in_force(net: DataFrame, run: Sequence[str] = ()) -> DataFrame:
    """Running total of net movement in month order. Months without movement
    rows get no row.

    The window runs in one task for each ``run`` — over one row per month, which
    stays a few hundred rows whatever the size of the ledger.
    """
    upto = Window.partitionBy(*run).orderBy("target_month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return net.select(*run, "target_month", F.sum("net_movement").over(upto).cast("bigint").alias("pif"))
