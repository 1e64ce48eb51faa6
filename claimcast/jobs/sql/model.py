"""Statements of the model's stages and the forecast."""

from claimcast.jobs.sql.parts import (
    FREQUENCY,
    M,
    MAPPED,
    MODEL,
    NATIVE,
    chain_ladder_cte,
    final_cte,
    pattern_cte,
    stats_cte,
    ultimates_cte,
    with_ctes,
)

FIT_REPORTING_PATTERN_SQL = with_ctes(NATIVE, pattern_cte("pat", "native")) + "SELECT * FROM pat"

FIT_REPORTING_PATTERN_MAPPED_SQL = with_ctes(MAPPED, pattern_cte("pat", "mapped")) + "SELECT * FROM pat"

FIT_CHAIN_LADDER_PATTERN_SQL = with_ctes(NATIVE, chain_ladder_cte("pat", "native")) + "SELECT * FROM pat"

DEVELOP_ULTIMATE_CLAIM_COUNTS_SQL = MODEL + "SELECT * FROM ult"

PROJECT_CLAIM_RUNOFF_SQL = MODEL + "SELECT * FROM runoff"

RUNOFF_CELLS_SQL = MODEL + "SELECT * FROM cells"

RUNOFF_BY_ACCIDENT_MONTH_SQL = (
    MODEL
    + f"SELECT peril_group, accident_month, coalesce(sum(cell), 0) AS claim_count_projection FROM cells "
    f"WHERE report_month >= {M} GROUP BY peril_group, accident_month"
)

IBNR_CLAIM_COUNTS_SQL = (
    MODEL
    + "SELECT peril_group, accident_month, claim_count, ultimate_claim_count, "
    "ultimate_claim_count - claim_count AS ibnr_claim_count FROM ult"
)

REPORT_FREQUENCY_HISTORY_SQL = MODEL + "SELECT * FROM hist"

FREQUENCY_STATS_SQL = MODEL + "SELECT * FROM stats"

FREQUENCY_STATS_WITH_ZERO_MONTHS_SQL = with_ctes(MAPPED, FREQUENCY, stats_cte("accounting_month")) + "SELECT * FROM stats"

ZERO_CLAIM_EXPOSURE_MONTHS_SQL = (
    MODEL
    + "SELECT peril_group, accounting_month, earned_exposure, pif FROM hist WHERE report_month IS NULL"
)

NONLAGGED_PROJECTION_SQL = MODEL + "SELECT * FROM nl_proj"

FREQUENCY_FORECAST_WITH_RUNOFF_SQL = MODEL + "SELECT * FROM final"

FORECAST_CLAIM_COUNTS_SQL = MODEL + "SELECT * FROM final"

FORECAST_SINGLE_PERIL_SQL = MODEL + "SELECT * FROM final WHERE peril_group = 'Water'"

FORECAST_WITH_FILLED_RUNOFF_SQL = (
    with_ctes(
    NATIVE, pattern_cte("pat", "native"), MAPPED, ultimates_cte(), FREQUENCY, stats_cte(), final_cte(fill=True)
    )
    + "SELECT * FROM final"
)

FORECAST_WITH_SELECTED_PATTERN_SQL = (
    with_ctes(
    NATIVE,
    """
sel AS (
  SELECT peril_group, lag_month, percent_reported_by_lag_month AS percent_report_by_lag_month_select,
         cumulative_percent_reported_by_lag_month FROM selected_pattern
)""",
    MAPPED,
    ultimates_cte("sel"),
    FREQUENCY,
    stats_cte(),
    final_cte(),
    )
    + "SELECT * FROM final"
)

BOOK_FORECAST_TOTALS_SQL = (
    MODEL
    + """SELECT report_month, count(*) AS peril_groups,
  CASE WHEN count(claim_count_projection_nonlagged_mid) = count(*) THEN sum(claim_count_projection_nonlagged_mid) END AS claim_count_projection_nonlagged_mid,
  CASE WHEN count(claim_count_projection_nonlagged_low) = count(*) THEN sum(claim_count_projection_nonlagged_low) END AS claim_count_projection_nonlagged_low,
  CASE WHEN count(claim_count_projection_nonlagged_high) = count(*) THEN sum(claim_count_projection_nonlagged_high) END AS claim_count_projection_nonlagged_high,
  CASE WHEN count(claim_count_projection) = count(*) THEN sum(claim_count_projection) END AS claim_count_projection,
  CASE WHEN count(claim_count_projection_low) = count(*) THEN sum(claim_count_projection_low) END AS claim_count_projection_low,
  CASE WHEN count(claim_count_projection_mid) = count(*) THEN sum(claim_count_projection_mid) END AS claim_count_projection_mid,
  CASE WHEN count(claim_count_projection_high) = count(*) THEN sum(claim_count_projection_high) END AS claim_count_projection_high
FROM final GROUP BY report_month"""
)

READ_STAGE_RESULTS_SQL = with_ctes(NATIVE, pattern_cte("pat", "native")) + "SELECT * FROM pat"

REPORTED_CLAIMS_TRIANGLE_SQL = (
    with_ctes(MAPPED)
    + """, cells AS (
  SELECT peril_group, accident_month, lag_month, sum(claim_count) AS claim_count
  FROM mapped WHERE cat = 'N' GROUP BY peril_group, accident_month, lag_month
)
SELECT a.peril_group, a.accident_month, a.lag_month, a.claim_count,
       (SELECT sum(b.claim_count) FROM cells b
         WHERE b.peril_group = a.peril_group AND b.accident_month IS NOT DISTINCT FROM a.accident_month
           AND b.lag_month <= a.lag_month) AS cumulative_claim_count
FROM cells a"""
)

EXPAND_GRID_SQL = (
    "SELECT g.peril_group, CAST(l.lag_month AS INTEGER) AS lag_month "
    "FROM (SELECT DISTINCT mapped_peril_group AS peril_group FROM peril_map) g "
    "CROSS JOIN range(0, 19) l(lag_month)"
)

EMERGENCE_HORIZON_SQL = (
    "SELECT peril_group, CASE WHEN peril_group = 'Water' THEN 12 ELSE 18 END AS horizon_months FROM "
    "(SELECT peril_group FROM claims UNION SELECT mapped_peril_group FROM peril_map) WHERE peril_group IS NOT NULL"
)

NET_POLICY_MOVEMENT_SQL = (
    "SELECT target_month, CAST(sum(number_of_activations + number_of_reinstatements - number_of_terminations "
    f"- number_of_expirations) AS BIGINT) AS net_movement FROM policy_movements WHERE target_month <= {M} "
    "GROUP BY target_month"
)

POLICIES_IN_FORCE_SQL = (
    "WITH net AS (SELECT target_month, sum(number_of_activations + number_of_reinstatements "
    "- number_of_terminations - number_of_expirations) AS net_movement FROM policy_movements "
    f"WHERE target_month <= {M} GROUP BY target_month) "
    "SELECT target_month, CAST(sum(net_movement) OVER (ORDER BY target_month ROWS BETWEEN UNBOUNDED PRECEDING "
    "AND CURRENT ROW) AS BIGINT) AS pif FROM net"
)
