"""Claims preparation: snapshot, peril groups, catastrophe overrides, flags and
development columns.

The claims table is the largest input. Everything here is a row-wise filter,
projection or left join, so the valuation-date filter and the column selection
reach the Parquet scan, and nothing is shuffled except for the joins:

* the peril map is a small lookup (one row per raw peril); the planner
  broadcasts it when its measured size is under the broadcast threshold;
* the catastrophe overrides grow with the book, so they are joined by a plain
  equi-join and adaptive execution decides at run time between a broadcast and
  a sort-merge join, splitting a skewed claim key if one holds many rows.
"""

from __future__ import annotations

import datetime as dt
from typing import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimcast.config import ForecastConfig
from claimcast.functions import (
    date_lit,
    emergence_horizon,
    month_diff,
    month_start,
    normalize_claim_number,
)

CAT_COLUMNS = ("cat_ind", "recoded_loss_date")


def valuation_snapshot(claims: DataFrame, valuation_date: dt.date) -> DataFrame:
    """Claims rows known at exactly the valuation date (not the latest snapshot
    before it)."""
    return claims.where(F.col("date_knowledge") == date_lit(valuation_date))


def month_end_snapshots(claims: DataFrame, cfg: ForecastConfig, snapshots: Iterable[dt.date] | None = None) -> DataFrame:
    """Claims rows of the given snapshots, or else of the valuation date."""
    if snapshots is None:
        return valuation_snapshot(claims, cfg.valuation_date)
    return claims.where(F.col("date_knowledge").isin([date_lit(d) for d in snapshots]))


def filter_peril(df: DataFrame, perils: Iterable[str] | None, column: str = "peril_group") -> DataFrame:
    """Keep rows of the chosen peril groups, compared case-sensitively. With
    ``perils=None`` every non-NULL group is kept."""
    if perils is None:
        return df.where(F.col(column).isNotNull())
    return df.where(F.col(column).isin(list(perils)))


def filter_months(
    df: DataFrame,
    month_col: str,
    start: dt.date | None = None,
    end: dt.date | None = None,
    end_inclusive: bool = False,
) -> DataFrame:
    """Keep rows whose month lies from ``start`` (inclusive) to ``end``
    (exclusive, or inclusive with ``end_inclusive``). NULL months drop out
    whenever a bound is given."""
    col = F.col(month_col)
    if start is not None:
        df = df.where(col >= date_lit(start))
    if end is not None:
        df = df.where(col <= date_lit(end) if end_inclusive else col < date_lit(end))
    return df


def map_peril_groups(claims: DataFrame, peril_map: DataFrame) -> DataFrame:
    """Attach ``mapped_peril_group`` by exact match of the raw peril (case,
    spaces and Unicode count). Unmatched or NULL perils get NULL."""
    lookup = peril_map.select(F.col("peril").alias("_map_peril"), "mapped_peril_group")
    return claims.join(lookup, claims["peril"] == lookup["_map_peril"], "left").drop("_map_peril")


def match_cat_overrides(
    claims: DataFrame,
    overrides: DataFrame,
    padded_sources: Iterable[str],
    strip: str = "leading",
) -> DataFrame:
    """Attach each claim's reviewed flag and corrected loss date.

    The claim's key (its number, with zero padding stripped for the padded
    sources) is compared as text with the override's number written in decimal,
    so a non-numeric key matches nothing instead of failing a cast. Every match
    yields a row; a claim without one keeps a single row with NULL override
    columns.
    """
    keyed = claims.withColumn(
        "_override_key", normalize_claim_number("claim_number", "tbl_source", padded_sources, strip)
    )
    lookup = overrides.select(
        F.col("claim_number").alias("override_claim_number"),
        F.col("claim_number").cast("string").alias("_override_text"),
        *CAT_COLUMNS,
    )
    return keyed.join(
        lookup, keyed["_override_key"] == lookup["_override_text"], "left"
    ).drop("_override_key", "_override_text")


join_peril_map = map_peril_groups
join_cat_overrides = match_cat_overrides


def catastrophe_flag(cat_perils: Iterable[str]) -> "F.Column":
    """``'Y'``/``'N'``, first rule that applies: reviewed true → Y; reviewed
    false → N; raw peril exactly one of ``cat_perils`` → Y; any event code
    (the empty string included) → Y; else N."""
    return (
        F.when(F.col("cat_ind") == F.lit(True), F.lit("Y"))
        .when(F.col("cat_ind") == F.lit(False), F.lit("N"))
        .when(F.col("peril").isin(list(cat_perils)), F.lit("Y"))
        .when(F.col("cat_code").isNotNull(), F.lit("Y"))
        .otherwise(F.lit("N"))
    )


def flag_catastrophe(df: DataFrame, cat_perils: Iterable[str] = ("wind", "hail")) -> DataFrame:
    """Add the ``cat`` column (see ``catastrophe_flag``)."""
    return df.withColumn("cat", catastrophe_flag(cat_perils))


def exclude_catastrophes(df: DataFrame) -> DataFrame:
    """Keep claims classified as non-catastrophe."""
    return df.where(F.col("cat") == F.lit("N"))


def recode_loss_date(df: DataFrame) -> DataFrame:
    """``loss_date``: the reviewed loss date where there is one, else the
    claim's own."""
    return df.withColumn("loss_date", F.coalesce(F.col("recoded_loss_date"), F.col("date_of_loss")))


def add_development_columns(df: DataFrame, valuation_date: dt.date | None = None) -> DataFrame:
    """Accident month, report month, reporting lag and age, in calendar months.

    Lag counts month boundaries from loss to first notice; age from loss to the
    valuation date, by default each row's own ``date_knowledge``. Negative values
    are kept; a NULL date gives NULL.
    """
    v = F.col("date_knowledge") if valuation_date is None else date_lit(valuation_date)
    return df.withColumns(
        {
            "accident_month": month_start("loss_date"),
            "report_month": month_start("date_first_notice_of_loss"),
            "lag_month": month_diff("date_first_notice_of_loss", "loss_date"),
            "accident_month_age": month_diff(v, "loss_date"),
        }
    )


def horizon_column(cfg: ForecastConfig, group: str = "peril_group") -> "F.Column":
    return emergence_horizon(group, cfg.horizon_map, cfg.default_horizon)


def within_horizon(df: DataFrame, cfg: ForecastConfig, months_col: str = "accident_month_age") -> DataFrame:
    """Keep rows whose lag or age is at most the group's horizon. No lower
    bound; NULL drops out."""
    return df.where(F.col(months_col) <= horizon_column(cfg))


def same_month_reports(df: DataFrame) -> DataFrame:
    """Keep claims first reported in their (corrected) loss month."""
    return df.where(F.col("lag_month") == F.lit(0))


PREPARED_COLUMNS = (
    "peril_group",
    "claim_number",
    "tbl_source",
    "peril",
    "claim_count",
    "loss_date",
    "accident_month",
    "report_month",
    "lag_month",
    "accident_month_age",
)


def classified_claims(
    claims: DataFrame,
    overrides: DataFrame,
    peril_map: DataFrame | None,
    cfg: ForecastConfig,
    strip: str = "leading",
    peril_source: str = "mapped",
    snapshots: Iterable[dt.date] | None = None,
) -> DataFrame:
    """Claims of the valuation snapshot with peril group, override columns,
    ``cat`` flag, corrected loss date and development columns, catastrophes
    still in.

    ``peril_source='mapped'`` takes the group from the peril map (claims whose
    raw peril is not mapped drop out); ``'native'`` takes the claim's own
    ``peril_group``. ``strip`` chooses the override key (see
    ``normalize_claim_number``). ``snapshots`` reads several month-end
    snapshots in one scan instead of the valuation date's; ages are
    measured to each row's own snapshot.
    """
    snap = month_end_snapshots(claims, cfg, snapshots)
    if peril_source == "mapped":
        if peril_map is None:
            raise ValueError("the mapped peril source needs the peril map")
        snap = map_peril_groups(snap.drop("peril_group"), peril_map).withColumnRenamed(
            "mapped_peril_group", "peril_group"
        )
    elif peril_source != "native":
        raise ValueError("peril_source must be 'mapped' or 'native'")
    snap = filter_peril(snap, cfg.perils)
    matched = match_cat_overrides(snap, overrides, cfg.padded_sources, strip)
    flagged = flag_catastrophe(matched, cfg.cat_perils)
    return add_development_columns(recode_loss_date(flagged))


def prepare_claims(
    claims: DataFrame,
    overrides: DataFrame,
    peril_map: DataFrame | None,
    cfg: ForecastConfig,
    strip: str = "leading",
    peril_source: str = "mapped",
) -> DataFrame:
    """Non-catastrophe claims of the valuation snapshot, ready for every later
    stage: peril group, corrected loss date, lag and age. One row per claim row
    and override match (repeats multiply)."""
    return exclude_catastrophes(
        classified_claims(claims, overrides, peril_map, cfg, strip, peril_source)
    ).select(*PREPARED_COLUMNS)


# ---- validation -------------------------------------------------------------

ISSUE_CODES = (
    "null_loss_date",
    "null_notice",
    "notice_before_loss",
    "notice_after_snapshot",
    "unmapped_peril",
    "null_claim_count",
)


def claim_issues(claims: DataFrame, peril_map: DataFrame) -> DataFrame:
    """Every claims row with ``issues``: the distinct failing checks, sorted.

    A comparison with a NULL date does not fail. The peril map is reduced to
    its distinct perils first, so a repeated map row cannot repeat a claim.
    """
    known = peril_map.select(F.col("peril").alias("_known_peril")).distinct().withColumn(
        "_mapped", F.lit(True)
    )
    joined = claims.join(known, claims["peril"] == known["_known_peril"], "left")
    loss, notice = F.col("date_of_loss"), F.col("date_first_notice_of_loss")
    checks = {
        "null_loss_date": loss.isNull(),
        "null_notice": notice.isNull(),
        "notice_before_loss": notice < loss,
        "notice_after_snapshot": notice > F.col("date_knowledge"),
        "unmapped_peril": F.col("_mapped").isNull(),
        "null_claim_count": F.col("claim_count").isNull(),
    }
    issues = F.array_sort(
        F.array_compact(F.array(*[F.when(cond, F.lit(code)) for code, cond in checks.items()]))
    )
    return joined.withColumn("issues", issues).drop("_known_peril", "_mapped")


def split_invalid_claims(claims: DataFrame, peril_map: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(valid, quarantined)``: rows passing every check, unchanged; and rows
    failing at least one, with their ``issues``."""
    checked = claim_issues(claims, peril_map)
    failing = F.size("issues") > 0
    valid = checked.where(~failing).drop("issues")
    return valid, checked.where(failing)


def quarantine_invalid_claims(claims: DataFrame, peril_map: DataFrame, quarantine_path: str) -> DataFrame:
    """Write failing rows with their issues to the quarantine table at
    ``quarantine_path`` (Parquet, replaced) and return the valid rows."""
    valid, quarantined = split_invalid_claims(claims, peril_map)
    quarantined.write.mode("overwrite").parquet(quarantine_path)
    return valid
