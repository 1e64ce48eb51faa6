"""Data-quality audits of the warehouse extracts.

Each audit explains something the model silently does with dirty data: perils
the map does not cover, override keys that depend on zero stripping or match
nothing, lookup keys that multiply rows, premium rows the ledger filter drops,
months without claims or movements, restated snapshots and late postings.

All are aggregations or anti/semi joins over the full tables; none collects a
group into one task.
"""

from __future__ import annotations

import datetime as dt
from typing import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimcast import schemas
from claimcast.config import ForecastConfig
from claimcast.functions import date_lit, normalize_claim_number
from claimcast.operators import claims as C
from claimcast.operators import exposure as X


def unmapped_peril_claims(snapshot_claims: DataFrame, peril_map: DataFrame) -> DataFrame:
    """Raw perils (exact text, NULL included) that match no peril-map row, with
    the claim rows and claim count they would drop from the mapped stages."""
    mapped = peril_map.select("peril")
    unmapped = snapshot_claims.join(mapped, "peril", "left_anti")
    return unmapped.groupBy("peril").agg(
        F.count(F.lit(1)).alias("claim_rows"), F.sum("claim_count").alias("claim_count")
    )


def claims_by_source_system(snapshot_claims: DataFrame, overrides: DataFrame, cfg: ForecastConfig) -> DataFrame:
    """Per source system of the valuation snapshot: claim rows and count, rows
    that carry a reviewed override, and rows and count set aside as
    catastrophes. Every claim row counts once, also with an unmapped peril or
    several overrides; of conflicting reviews, catastrophe wins."""
    reviewed = overrides.where(F.col("cat_ind").isNotNull()).groupBy("claim_number")
    reviewed = reviewed.agg(F.max("cat_ind").alias("cat_ind"), F.max("recoded_loss_date").alias("recoded_loss_date"))
    matched = C.match_cat_overrides(snapshot_claims, reviewed, cfg.padded_sources)
    is_cat = C.catastrophe_flag(cfg.cat_perils) == F.lit("Y")
    return matched.groupBy("tbl_source").agg(
        F.count(F.lit(1)).alias("claim_rows"),
        F.sum("claim_count").alias("claim_count"),
        F.count("override_claim_number").alias("override_rows"),
        F.count(F.when(is_cat, F.lit(1))).alias("cat_rows"),
        F.sum(F.when(is_cat, F.col("claim_count"))).alias("cat_claim_count"),
    )


def _override_match_counts(overrides: DataFrame) -> DataFrame:
    return overrides.groupBy(F.col("claim_number").cast("string").alias("_key")).agg(
        F.count(F.lit(1)).alias("_matches")
    )


def strip_mode_override_differences(
    snapshot_claims: DataFrame, overrides: DataFrame, padded_sources: Iterable[str]
) -> DataFrame:
    """Claims whose override match depends on stripping zeros from both ends
    versus only leading zeros, with the number of override rows each key
    matches."""
    padded = list(padded_sources)
    keyed = snapshot_claims.select(
        "claim_number",
        "tbl_source",
        normalize_claim_number("claim_number", "tbl_source", padded, "both").alias("key_both"),
        normalize_claim_number("claim_number", "tbl_source", padded, "leading").alias("key_leading"),
    ).where(F.col("key_both") != F.col("key_leading"))
    counts = _override_match_counts(overrides)
    both = counts.select(F.col("_key").alias("key_both"), F.col("_matches").alias("matches_both"))
    leading = counts.select(F.col("_key").alias("key_leading"), F.col("_matches").alias("matches_leading"))
    out = keyed.join(both, "key_both", "left").join(leading, "key_leading", "left")
    out = out.withColumns(
        {
            "matches_both": F.coalesce(F.col("matches_both"), F.lit(0)).cast("bigint"),
            "matches_leading": F.coalesce(F.col("matches_leading"), F.lit(0)).cast("bigint"),
        }
    )
    return out.where((F.col("matches_both") > 0) | (F.col("matches_leading") > 0)).select(
        "claim_number", "tbl_source", "key_both", "key_leading", "matches_both", "matches_leading"
    )


def unmatched_cat_overrides(
    snapshot_claims: DataFrame, overrides: DataFrame, padded_sources: Iterable[str], strip: str = "leading"
) -> DataFrame:
    """Override rows whose number matches no claim key of the snapshot.

    The claim keys are de-duplicated first (partial aggregation before the
    shuffle), so a key repeated by many claim rows reaches the anti join once.
    """
    keys = snapshot_claims.select(
        normalize_claim_number("claim_number", "tbl_source", list(padded_sources), strip).alias("_key")
    ).distinct()
    return overrides.join(keys, overrides["claim_number"].cast("string") == keys["_key"], "left_anti")


LOOKUP_KEYS: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("cat_overrides", ("claim_number",)),
    ("expense_loads", ("state", "product", "carrier")),
    ("peril_map", ("peril",)),
    ("policies", ("policy_id",)),
    ("policy_groups", ("policy_group_id",)),
)


def duplicate_keys(table: DataFrame, name: str, keys: Iterable[str]) -> DataFrame:
    """Key values held by two or more rows of a lookup, with the number of rows
    and of distinct whole rows among them.

    Counted in two aggregations (first per whole row, then per key) so a key
    repeated millions of times is still summed with partial aggregation, never
    gathered into one task.
    """
    keys = list(keys)
    per_row = table.groupBy(*table.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_key = per_row.groupBy(*keys).agg(
        F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")
    )
    key_text = F.concat_ws("|", *[F.col(k).cast("string") for k in keys])
    return per_key.where(F.col("rows") >= 2).select(
        F.lit(name).alias("lookup"),
        key_text.alias("lookup_key"),
        F.col("rows").cast("bigint").alias("rows"),
        F.col("distinct_rows").cast("bigint").alias("distinct_rows"),
    )


def duplicate_lookup_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Lookup keys that occur more than once and would multiply rows in the
    model's left joins, across every lookup table given."""
    parts = [duplicate_keys(tables[name], name, keys) for name, keys in LOOKUP_KEYS if name in tables]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def premium_ledger_filter_audit(
    premiums: DataFrame, snapshot: dt.date, excluded_carriers: Iterable[str] = ()
) -> DataFrame:
    """Rows and earned exposure of the snapshot per ledger-filter outcome: the
    first filter a row fails, or ``'kept'``."""
    rows = premiums.where(F.col("date_knowledge") == date_lit(snapshot))
    return (
        rows.withColumn("reason", X.ledger_filter_reason(excluded_carriers))
        .groupBy("reason")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.sum("earned_exposure").cast(schemas.AMOUNT_SUM).alias("earned_exposure"),
        )
    )


def missing_expense_loads(ledger: DataFrame, loads: DataFrame) -> DataFrame:
    """State, product and carrier combinations of the ledger without any
    expense-load row, with their rows and earned exposure."""
    missing = ledger.join(loads.select(*X.LOAD_KEYS), list(X.LOAD_KEYS), "left_anti")
    return missing.groupBy(*X.LOAD_KEYS).agg(
        F.count(F.lit(1)).alias("ledger_rows"),
        F.sum("earned_exposure").cast(schemas.AMOUNT_SUM).alias("earned_exposure"),
    )


def pif_gap_months(exposure: DataFrame, movements: DataFrame) -> DataFrame:
    """Exposure months that no movement row targets, so PIF is NULL there.

    The movement ledger is reduced to its distinct target months before the
    anti join, so a month holding most of the ledger costs one row."""
    targets = movements.select(F.col("target_month").alias("accounting_month")).distinct()
    return exposure.join(targets, "accounting_month", "left_anti").select("accounting_month", "earned_exposure")


def zero_claim_exposure_months(history: DataFrame) -> DataFrame:
    """Frequency-history rows without same-month claims (NULL report month):
    the months the frequency statistics skip."""
    return history.where(F.col("report_month").isNull()).select(
        "peril_group", "accounting_month", "earned_exposure", "pif"
    )


CLAIM_COMPARED_COLUMNS = (
    "policy_id",
    "peril",
    "peril_group",
    "cat_code",
    "date_of_loss",
    "date_first_notice_of_loss",
    "claim_count",
)


def claim_snapshot_restatements(
    claims: DataFrame,
    prior: dt.date,
    latest: dt.date,
    compared: Iterable[str] = CLAIM_COMPARED_COLUMNS,
) -> DataFrame:
    """Claims (source system and number) present in both snapshots whose set of
    recorded values differs in some column, with the changed column names.

    Values are compared per column as sets (NULL is a value, text exact,
    repeated rows irrelevant). One scan notes in which snapshots each claim has
    each combination of values. Claims with the same combinations in both are
    done; only the others are unpivoted to (claim, column, value), where a value
    seen in one snapshot only marks its column changed.
    """
    compared = list(compared)
    key = ["tbl_source", "claim_number"]
    # 1: prior snapshot, 2: latest, 3: both
    snapshot = F.when(F.col("date_knowledge") == date_lit(prior), 1).otherwise(2)
    rows = claims.where(F.col("date_knowledge").isin([date_lit(prior), date_lit(latest)]))
    combinations = rows.groupBy(*key, *compared).agg(F.bit_or(snapshot).alias("_in"))
    claim = Window.partitionBy(*key)
    differing = combinations.withColumns(
        {"_any": F.bit_or("_in").over(claim), "_all": F.bit_and("_in").over(claim)}
    ).where("_any = 3 and _all != 3")
    cells = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in compared])
    )
    long = differing.select(*key, "_in", cells.alias("_cell")).select(*key, "_in", "_cell.column", "_cell.value")
    changed = (
        long.groupBy(*key, "column", "value")
        .agg(F.bit_or("_in").alias("_seen"))
        .where(F.col("_seen") != 3)
        .select(*key, "column")
        .distinct()
    )
    # At most one entry per compared column, so the list per claim is bounded.
    return changed.groupBy(*key).agg(F.array_sort(F.collect_list("column")).alias("changed"))


def premium_restatement_by_month(
    premiums: DataFrame, prior: dt.date, latest: dt.date, excluded_carriers: Iterable[str] = ()
) -> DataFrame:
    """Earned exposure per accounting month in two premium snapshots (ledger
    filter applied) and the change, a missing side counting as 0."""
    excluded = list(excluded_carriers)
    cond = (
        F.col("date_knowledge").isin([date_lit(prior), date_lit(latest)])
        & F.col("carrier").isNotNull()
        & F.col("accounting_month").isNotNull()
    )
    if excluded:
        cond = cond & ~F.col("carrier").isin(excluded)

    def side(day: dt.date) -> Column:
        return F.sum(F.when(F.col("date_knowledge") == date_lit(day), F.col("earned_exposure"))).cast(
            schemas.AMOUNT_SUM
        )

    agg = premiums.where(cond).groupBy("accounting_month").agg(
        side(prior).alias("earned_exposure_prior"), side(latest).alias("earned_exposure_latest")
    )
    zero = F.lit(0).cast(schemas.AMOUNT_SUM)
    change = (F.coalesce("earned_exposure_latest", zero) - F.coalesce("earned_exposure_prior", zero)).cast(
        "decimal(29,9)"
    )
    return agg.withColumn("change", change)


def late_movement_postings(movements: DataFrame) -> DataFrame:
    """Per target month: rows, rows posted after the month ended, and the net
    movement those late rows carried (rows with a NULL count add nothing)."""
    next_month_start = F.add_months(F.col("target_month"), 1).cast("timestamp_ntz")
    late = F.col("posted_at") >= next_month_start
    return movements.groupBy("target_month").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(late, F.lit(1))).alias("late_rows"),
        F.coalesce(F.sum(F.when(late, X.net_movement_expr())), F.lit(0)).cast("bigint").alias("late_net"),
    )
