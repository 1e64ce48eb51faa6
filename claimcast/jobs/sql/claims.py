"""Statements of the claims snapshot jobs."""

from claimcast.jobs.sql.parts import (
    CAT,
    HORIZON,
    MAPPED,
    MATCHED,
    NATIVE,
    PREPARED_COLS,
    V,
    month_of,
    months_between,
    override_key,
    with_ctes,
)

_ISSUES = (
    ("null_loss_date", "c.date_of_loss IS NULL"),
    ("null_notice", "c.date_first_notice_of_loss IS NULL"),
    ("notice_before_loss", "c.date_first_notice_of_loss < c.date_of_loss"),
    ("notice_after_snapshot", "c.date_first_notice_of_loss > c.date_knowledge"),
    ("unmapped_peril", "NOT EXISTS (SELECT 1 FROM peril_map m WHERE m.peril = c.peril)"),
    ("null_claim_count", "c.claim_count IS NULL"),
)

READ_INPUT_TABLE_SQL = "SELECT * FROM claims"

READ_FINANCE_PLAN_SQL = "SELECT report_month, pif FROM finance_plan"

READ_SELECTED_PATTERN_SQL = (
    "SELECT peril_group, lag_month, percent_reported_by_lag_month AS percent_report_by_lag_month_select, "
    "cumulative_percent_reported_by_lag_month FROM selected_pattern"
)

VALUATION_SNAPSHOT_SQL = f"SELECT * FROM claims WHERE date_knowledge = {V}"

NORMALIZE_CLAIM_NUMBER_SQL = (
    f"SELECT c.claim_number, c.tbl_source, {override_key('both')} AS key_both, {override_key('leading')} AS key_leading "
    f"FROM claims c WHERE c.date_knowledge = {V}"
)

MATCH_CAT_OVERRIDES_SQL = (
    with_ctes(MATCHED)
    + "SELECT claim_number, tbl_source, override_claim_number, cat_ind, recoded_loss_date FROM matched"
)

MAP_PERIL_GROUPS_SQL = (
    "SELECT c.claim_number, c.peril, c.peril_group, m.mapped_peril_group "
    f"FROM claims c LEFT JOIN peril_map m ON c.peril = m.peril WHERE c.date_knowledge = {V}"
)

FILTER_PERIL_SQL = (
    "SELECT c.claim_number, c.peril, c.peril_group, m.mapped_peril_group "
    f"FROM claims c JOIN peril_map m ON c.peril = m.peril WHERE c.date_knowledge = {V} "
    "AND m.mapped_peril_group IN ('Water', 'Wind')"
)

FLAG_CATASTROPHE_SQL = (
    with_ctes(MATCHED)
    + f"SELECT claim_number, tbl_source, peril, cat_code, cat_ind, {CAT} AS cat FROM matched"
)

EXCLUDE_CATASTROPHES_SQL = (
    with_ctes(MATCHED)
    + f"SELECT claim_number, tbl_source, peril, cat_code, cat_ind, 'N' AS cat FROM matched WHERE ({CAT}) = 'N'"
)

RECODE_LOSS_DATE_SQL = (
    with_ctes(MATCHED)
    + "SELECT claim_number, date_of_loss, recoded_loss_date, coalesce(recoded_loss_date, date_of_loss) AS loss_date "
    "FROM matched"
)

CLAIM_DEVELOPMENT_COLUMNS_SQL = (
    with_ctes(MATCHED)
    + f"""SELECT claim_number, coalesce(recoded_loss_date, date_of_loss) AS loss_date, date_first_notice_of_loss,
       {month_of('coalesce(recoded_loss_date, date_of_loss)')} AS accident_month,
       {month_of('date_first_notice_of_loss')} AS report_month,
       {months_between('date_first_notice_of_loss', 'coalesce(recoded_loss_date, date_of_loss)')} AS lag_month,
       {months_between(V, 'coalesce(recoded_loss_date, date_of_loss)')} AS accident_month_age
FROM matched"""
)

PREPARE_CLAIMS_SQL = with_ctes(MAPPED) + f"SELECT {PREPARED_COLS} FROM mapped WHERE cat = 'N'"

WITHIN_HORIZON_SQL = (
    with_ctes(MAPPED)
    + f"SELECT {PREPARED_COLS} FROM mapped WHERE cat = 'N' AND accident_month_age <= {HORIZON}"
)

SAME_MONTH_REPORTS_SQL = with_ctes(MAPPED) + f"SELECT {PREPARED_COLS} FROM mapped WHERE cat = 'N' AND lag_month = 0"

CLAIMS_BY_LAG_SQL = (
    with_ctes(NATIVE)
    + "SELECT peril_group, lag_month, sum(claim_count) AS claim_count FROM native WHERE cat = 'N' "
    "GROUP BY peril_group, lag_month"
)

LAG_SHARE_SQL = (
    with_ctes(NATIVE)
    + """, lags AS (SELECT peril_group, lag_month, sum(claim_count) AS claim_count FROM native WHERE cat = 'N'
                GROUP BY peril_group, lag_month)
SELECT peril_group, lag_month, claim_count,
       claim_count / nullif(sum(claim_count) OVER (PARTITION BY peril_group), 0) AS percent_reported_by_lag_month
FROM lags"""
)

NONLAGGED_CLAIMS_BY_MONTH_SQL = (
    with_ctes(MAPPED)
    + "SELECT peril_group, report_month, sum(claim_count) AS claim_count FROM mapped "
    "WHERE cat = 'N' AND lag_month = 0 GROUP BY peril_group, report_month"
)

QUARANTINE_INVALID_CLAIMS_SQL = (
    "SELECT * FROM (SELECT c.*, list_sort(list_filter(["
    + ", ".join(f"CASE WHEN {cond} THEN '{code}' END" for code, cond in _ISSUES)
    + "], lambda x: x IS NOT NULL)) AS issues FROM claims c) WHERE len(issues) > 0"
)

TRUNCATED_LAG_SHARE_SQL = with_ctes(NATIVE) + f""", lags AS (
  SELECT peril_group, lag_month, sum(claim_count) AS claim_count, lag_month <= {HORIZON} AS kept
  FROM native WHERE cat = 'N' GROUP BY peril_group, lag_month
), totals AS (
  SELECT peril_group, nullif(sum(claim_count), 0) AS every, sum(claim_count) FILTER (WHERE kept) AS within FROM lags GROUP BY peril_group
)
SELECT peril_group, lag_month, claim_count, claim_count / every AS percent_reported_by_lag_month,
       claim_count / nullif(within, 0) AS percent_report_by_lag_month_select, round(1 - within / every, 12) AS share_cut_off
FROM lags JOIN totals USING (peril_group) WHERE kept"""
