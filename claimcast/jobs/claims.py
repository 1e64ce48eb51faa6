"""Jobs over the claims snapshot: reading, keys, overrides, flags, development
columns and the prepared claim population."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimcast.functions import normalize_claim_number
from claimcast.jobs.settings import BOOK, CHOSEN_PERILS, CLAIM_TABLES, inputs, workspace
from claimcast.operators import claims as C
from claimcast.operators import development as D
from claimcast.operators import frequency as Q
from claimcast.plans.monitoring import truncation_effect
from claimcast.sources.tables import read_plan, read_selected_pattern, read_table, table_path


def read_input_table(spark: SparkSession, root: str) -> DataFrame:
    """The claims extract in its declared schema, every row as stored."""
    return read_table(spark, table_path(root, "claims"), "claims")


def read_finance_plan(spark: SparkSession, root: str) -> DataFrame:
    """Planned policies in force by future month."""
    return read_plan(spark, table_path(root, "finance_plan"))


def read_selected_pattern_table(spark: SparkSession, root: str) -> DataFrame:
    """The hand-picked reporting pattern under the fitted pattern's names."""
    return read_selected_pattern(spark, table_path(root, "selected_pattern"))


def valuation_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Claims as known at the valuation date, the day before the forecast month."""
    t = inputs(spark, root, ("claims",))
    return C.valuation_snapshot(t.claims, BOOK.valuation_date)


def _snapshot(spark: SparkSession, root: str, names=CLAIM_TABLES):
    t = inputs(spark, root, names)
    return t, C.valuation_snapshot(t.claims, BOOK.valuation_date)


def normalize_claim_number_keys(spark: SparkSession, root: str) -> DataFrame:
    """Override keys of each snapshot claim under both zero-stripping modes."""
    _, snap = _snapshot(spark, root, ("claims",))
    return snap.select(
        "claim_number",
        "tbl_source",
        normalize_claim_number("claim_number", "tbl_source", BOOK.padded_sources, "both").alias("key_both"),
        normalize_claim_number("claim_number", "tbl_source", BOOK.padded_sources, "leading").alias("key_leading"),
    )


def _matched(spark: SparkSession, root: str) -> DataFrame:
    t, snap = _snapshot(spark, root, ("claims", "cat_overrides"))
    return C.match_cat_overrides(snap, t.cat_overrides, BOOK.padded_sources, "leading")


def match_cat_overrides(spark: SparkSession, root: str) -> DataFrame:
    """Each snapshot claim with its reviewed flag and corrected loss date."""
    return _matched(spark, root).select(
        "claim_number", "tbl_source", "override_claim_number", "cat_ind", "recoded_loss_date"
    )


def map_peril_groups(spark: SparkSession, root: str) -> DataFrame:
    """Each snapshot claim with the peril map's group for its raw peril."""
    t, snap = _snapshot(spark, root, ("claims", "peril_map"))
    return C.map_peril_groups(snap, t.peril_map).select("claim_number", "peril", "peril_group", "mapped_peril_group")


def filter_peril(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot claims whose mapped group is one of the chosen groups."""
    return C.filter_peril(map_peril_groups(spark, root), CHOSEN_PERILS, column="mapped_peril_group")


def flag_catastrophe(spark: SparkSession, root: str) -> DataFrame:
    """Each override-matched snapshot claim classified as catastrophe or not."""
    return C.flag_catastrophe(_matched(spark, root), BOOK.cat_perils).select(
        "claim_number", "tbl_source", "peril", "cat_code", "cat_ind", "cat"
    )


def exclude_catastrophes(spark: SparkSession, root: str) -> DataFrame:
    """The non-catastrophe rows of the classification."""
    return C.exclude_catastrophes(flag_catastrophe(spark, root))


def recode_loss_date(spark: SparkSession, root: str) -> DataFrame:
    """The reviewed loss date where there is one, else the claim's own."""
    return C.recode_loss_date(_matched(spark, root)).select(
        "claim_number", "date_of_loss", "recoded_loss_date", "loss_date"
    )


def claim_development_columns(spark: SparkSession, root: str) -> DataFrame:
    """Accident month, report month, lag and age of each snapshot claim."""
    developed = C.add_development_columns(C.recode_loss_date(_matched(spark, root)), BOOK.valuation_date)
    return developed.select(
        "claim_number",
        "loss_date",
        "date_first_notice_of_loss",
        "accident_month",
        "report_month",
        "lag_month",
        "accident_month_age",
    )


def _prepared(spark: SparkSession, root: str) -> DataFrame:
    t = inputs(spark, root, CLAIM_TABLES)
    return C.prepare_claims(t.claims, t.cat_overrides, t.peril_map, BOOK)


def prepare_claims(spark: SparkSession, root: str) -> DataFrame:
    """Non-catastrophe mapped claims with corrected loss date, lag and age."""
    return _prepared(spark, root)


def within_horizon(spark: SparkSession, root: str) -> DataFrame:
    """Prepared claims whose age is within their group's emergence horizon."""
    return C.within_horizon(_prepared(spark, root), BOOK)


def same_month_reports(spark: SparkSession, root: str) -> DataFrame:
    """Prepared claims reported in their loss month."""
    return C.same_month_reports(_prepared(spark, root))


def _pattern_population(spark: SparkSession, root: str) -> DataFrame:
    t = inputs(spark, root, ("claims", "cat_overrides"))
    return C.prepare_claims(
        t.claims, t.cat_overrides, None, BOOK, strip=BOOK.pattern_strip, peril_source=BOOK.pattern_peril_source
    )


def claims_by_lag(spark: SparkSession, root: str) -> DataFrame:
    """Non-catastrophe claims per own peril group and lag, before any horizon cut."""
    return D.claims_by_lag(_pattern_population(spark, root))


def lag_share(spark: SparkSession, root: str) -> DataFrame:
    """Each lag's share of its group's non-catastrophe claims, before truncation."""
    return D.lag_share(D.claims_by_lag(_pattern_population(spark, root)))


def truncated_lag_share(spark: SparkSession, root: str) -> DataFrame:
    """Each lag's share before and after the cut at the horizon, and how much the cut leaves out."""
    return truncation_effect(D.claims_by_lag(_pattern_population(spark, root)), BOOK)


def nonlagged_claims_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Same-month-reported claims per mapped group and report month."""
    return Q.nonlagged_claims_by_month(_prepared(spark, root))


def quarantine_invalid_claims(spark: SparkSession, root: str) -> DataFrame:
    """Validate every claims row; write failing rows with their issues to a
    quarantine table and return them."""
    t = inputs(spark, root, ("claims", "peril_map"))
    path = workspace(spark, "claims-quarantine")
    C.quarantine_invalid_claims(t.claims, t.peril_map, path)
    quarantined = spark.read.parquet(path)
    return quarantined.select(*[c for c in t.claims.columns], F.col("issues"))
