"""Month-end controls of the forecast's two main inputs: the claim count and the policies in force.

Both follow single claims or policy groups through time without repeating them for every month. Rows are summed per
claim or group first, so no window sees more than a row per peril group or month, however often a key occurs.
"""

from __future__ import annotations

import datetime as dt
from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimcast.config import ForecastConfig
from claimcast.functions import date_lit, month_start
from claimcast.operators import claims as C
from claimcast.operators import exposure as X

CLAIM = ("tbl_source", "claim_number")
CAUSES = ("new_claims", "dropped_claims", "peril_reclassified", "catastrophe_recoded", "count_restated")


def _total(value: Column, zero: float = 0) -> Column:
    return F.coalesce(F.sum(value), F.lit(zero))


def snapshot_dates(claims: DataFrame) -> list[dt.date]:
    """The snapshots that a claims table holds, oldest first: one date a month."""
    return sorted(row[0] for row in claims.select("date_knowledge").dropna().distinct().collect())


def claim_count_rollforward(
    claims: DataFrame, overrides: DataFrame, peril_map: DataFrame, cfg: ForecastConfig, snapshots: Sequence[dt.date] | None = None
) -> DataFrame:
    """Why each peril group's non-catastrophe claim count changed from one snapshot to the next.

    One row per closing snapshot (all but the first of ``snapshots``, by default of those in ``claims``) and group with
    counted claims on either side. A claim is a source and number. Its change in a group goes to the first cause that
    applies: the opening snapshot has no row of it; the closing one has none; its peril maps to the group on one side only;
    it is a catastrophe on one side only; or its count was restated. The opening count plus the five causes is the closing
    count.
    """
    dates = sorted(set(snapshot_dates(claims) if snapshots is None else snapshots))
    calendar = F.array(*map(date_lit, dates)).cast("array<date>")
    # Unmapped rows stay, with a NULL group: they show that the claim was there.
    mapped = C.map_peril_groups(C.month_end_snapshots(claims, cfg, dates).drop("peril_group"), peril_map)
    rows = C.flag_catastrophe(C.match_cat_overrides(mapped, overrides, cfg.padded_sources), cfg.cat_perils)
    # Every row closes its own period and opens the next. Period p runs from the p-th date to the one after.
    place = F.array_position(calendar, F.col("date_knowledge"))
    rows = rows.withColumn("opens", F.explode(F.lit([True, False]))).withColumn(
        "period", F.when(F.col("opens"), place).otherwise(place - 1)
    )
    rows = rows.where(F.col("period").between(1, len(dates) - 1))

    counted, sides = F.col("cat") == "N", {"opening": F.col("opens"), "closing": ~F.col("opens")}
    states = rows.groupBy(*CLAIM, "period", F.col("mapped_peril_group").alias("peril_group")).agg(
        *[F.max(side).alias(f"{name}_mapped") for name, side in sides.items()],
        *[F.max(side & counted).alias(f"{name}_counted") for name, side in sides.items()],
        *[_total(F.when(side & counted, F.col("claim_count"))).alias(f"{name}_count") for name, side in sides.items()],
    )
    whole_claim = Window.partitionBy(*CLAIM, "period")
    cause = (
        F.when(~F.max("opening_mapped").over(whole_claim), "new_claims")
        .when(~F.max("closing_mapped").over(whole_claim), "dropped_claims")
        .when(F.col("opening_mapped") != F.col("closing_mapped"), "peril_reclassified")
        .when(F.col("opening_counted") != F.col("closing_counted"), "catastrophe_recoded")
        .otherwise("count_restated")
    )
    explained = C.filter_peril(states.withColumn("cause", cause), cfg.perils).where("opening_counted or closing_counted")
    change = F.col("closing_count") - F.col("opening_count")
    return explained.groupBy(F.get(calendar, F.col("period").cast("int")).alias("date_knowledge"), "peril_group").agg(
        F.sum("opening_count").alias("opening_count"),
        *[_total(F.when(F.col("cause") == name, change)).alias(name) for name in CAUSES],
        F.sum("closing_count").alias("closing_count"),
    )


def reconcile_policies_in_force(movements: DataFrame, policies: DataFrame, before: dt.date) -> DataFrame:
    """The movement ledger's policies in force against the policy terms, for each of its months before ``before``.

    A term is in force at a month end when it has begun and not expired; ``open_ended_terms`` have no expiration date.
    ``mismatched_groups`` counts the policy groups whose own ledger balance is not their number of terms in force, so
    opposite errors do not cancel as they do in ``difference``. ``unassigned_net`` is the balance of movements without a
    known policy. Movements with a NULL count add nothing. ``policies`` has one row per policy.

    Terms become a +1 and a -1 in the months they begin and end. A group's mismatch can then only change in a month where it has
    such an event or a movement, and running totals of these changes give every month.
    """
    moved = C.filter_months(movements, "target_month", end=before).groupBy("policy_id", "target_month")
    moved = moved.agg(F.sum(X.net_movement_expr()).alias("net")).join(
        policies.select("policy_id", "policy_group_id"), "policy_id", "left"
    )
    begins = month_start("effective_date")
    ends = F.when(F.col("expiration_date").isNotNull(), F.greatest(begins, month_start("expiration_date")))
    events = F.array(
        *[F.struct(month.alias("target_month"), F.lit(step).alias("terms")) for month, step in ((begins, 1), (ends, -1))]
    )
    terms = policies.where("effective_date is not null").select(
        "policy_group_id", F.inline(events), F.col("expiration_date").isNull().cast("int").alias("open_ended")
    )
    changes = moved.select("policy_group_id", "target_month", "net", F.lit(True).alias("in_ledger")).unionByName(
        C.filter_months(terms, "target_month", end=before), allowMissingColumns=True
    )
    by_group = changes.groupBy("policy_group_id", "target_month").agg(
        F.sum("net").alias("net"),
        _total(F.col("terms")).alias("terms"),
        F.sum("open_ended").alias("open_ended"),
        F.max("in_ledger").alias("in_ledger"),
    )

    assigned, step = F.col("policy_group_id").isNotNull(), F.coalesce("net", F.lit(0)) - F.col("terms")
    by_group = by_group.withColumn("gap", F.sum(step).over(Window.partitionBy("policy_group_id").orderBy("target_month")))
    turned = (F.col("gap") != 0).cast("int") - (F.col("gap") != step).cast("int")
    by_month = by_group.groupBy("target_month").agg(
        F.max("in_ledger").alias("in_ledger"),
        F.sum("net").alias("ledger_pif"),
        F.sum("terms").alias("terms_in_force"),
        _total(F.col("open_ended")).alias("open_ended_terms"),
        _total(F.when(assigned, turned)).alias("mismatched_groups"),
        _total(F.when(~assigned, F.col("net"))).alias("unassigned_net"),
    )
    running = by_month.withColumns({c: F.sum(c).over(Window.orderBy("target_month")) for c in by_month.columns[2:]})
    return running.where("in_ledger").select(
        "target_month",
        "ledger_pif",
        "terms_in_force",
        "open_ended_terms",
        (F.col("ledger_pif") - F.col("terms_in_force")).alias("difference"),
        "mismatched_groups",
        "unassigned_net",
    )
