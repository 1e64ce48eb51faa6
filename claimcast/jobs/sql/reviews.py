"""Statements of the reviews of earlier forecasts, as one run of the model for each month."""

from claimcast.jobs.sql.parts import (
    ALL_SNAPSHOTS,
    MAPPED,
    V,
    chain_ladder_cte,
    enriched_cte,
    final_cte,
    frequency_cte,
    pattern_cte,
    stats_cte,
    ultimates_cte,
    with_ctes,
)

MONTHS = ["DATE '2025-11-01'", "DATE '2025-12-01'", *(f"DATE '2026-{n:02d}-01'" for n in range(1, 13))]


def _development(m: str, fit=pattern_cte) -> list[str]:
    v = f"({m} - 1)"
    return [
        enriched_cte("native", v, "both", mapped=False, claims=ALL_SNAPSHOTS),
        fit("pat", "native"),
        enriched_cte("mapped", v, "leading", mapped=True, claims=ALL_SNAPSHOTS),
        ultimates_cte(v=v, m=m),
    ]


def _runoff(m: str, method: str) -> str:
    """The run-off of one run for every group and month since."""
    return f"""SELECT * FROM ({with_ctes(*_development(m, pattern_cte if method == "pooled" else chain_ladder_cte))}
SELECT '{method}' AS pattern_method, {m} AS forecast_month, peril_group, report_month, coalesce(claim_count_projection, 0) AS projected
FROM (SELECT DISTINCT peril_group, CAST(x AS DATE) AS report_month FROM mapped, generate_series({m}, {V}, INTERVAL 1 MONTH) t(x))
LEFT JOIN runoff USING (peril_group, report_month))"""


def _replay(m: str) -> str:
    """One whole run of the model, on what was known before the month ``m``."""
    ctes = with_ctes(
        *_development(m),
        frequency_cte(m, f"(SELECT * FROM policy_movements WHERE posted_at < {m})"),
        stats_cte(plan=f"(SELECT * FROM finance_plan_archive WHERE first_month = {m})"),
        final_cte(),
    )
    return f"SELECT * FROM ({ctes} SELECT {m} AS forecast_month, * FROM final)"


def _judged(forecasts: str) -> str:
    """Forecast rows of past months with the claims reported in them."""
    reported = "SELECT coalesce(sum(claim_count), 0) FROM mapped c WHERE cat = 'N' AND c.peril_group = f.peril_group AND c.report_month = f.report_month"
    return with_ctes(f"forecasts AS ({forecasts})", MAPPED) + f""", beside AS (
  SELECT *, ({reported}) AS actual_claim_count, ({reported} AND c.accident_month < f.forecast_month) AS past
  FROM forecasts f WHERE report_month <= {V}
), judged AS (
  SELECT *, claim_count_projection_mid - actual_claim_count AS error,
         CASE WHEN claim_count_projection_low + claim_count_projection_high IS NOT NULL
              THEN actual_claim_count BETWEEN claim_count_projection_low AND claim_count_projection_high END AS within_band
  FROM beside
)
"""


REPLAYED_FORECASTS_SQL = " UNION ALL ".join(map(_replay, MONTHS))

FORECAST_VS_ACTUAL_BY_MONTH_SQL = _judged(_replay("DATE '2026-07-01'")) + """SELECT peril_group, report_month, claim_count_projection_low,
       claim_count_projection_mid, claim_count_projection_high, actual_claim_count, error, within_band FROM judged"""

FORECAST_ACCURACY_BY_MONTHS_AHEAD_SQL = _judged(REPLAYED_FORECASTS_SQL) + """SELECT peril_group,
       CAST(date_diff('month', forecast_month, report_month) AS INTEGER) AS months_ahead, count(error) AS forecasts,
       avg(error) AS mean_error, avg(abs(error)) AS mean_absolute_error, avg(CAST(within_band AS INTEGER)) AS share_within_band,
       avg(claim_count_projection - past) AS mean_runoff_error
FROM judged GROUP BY ALL"""

_RUNOFFS = " UNION ALL ".join(_runoff(m, method) for m in MONTHS for method in ("pooled", "chain_ladder"))

RUNOFF_ACCURACY_BY_PATTERN_METHOD_SQL = with_ctes(f"runoffs AS ({_RUNOFFS})", MAPPED) + """SELECT peril_group, pattern_method,
       count(*) AS months, sum(projected) AS projected, sum(past) AS reported,
       avg(projected - past) AS mean_error, avg(abs(projected - past)) AS mean_absolute_error
FROM (SELECT *, (SELECT coalesce(sum(claim_count), 0) FROM mapped c
                 WHERE cat = 'N' AND c.peril_group = r.peril_group AND c.report_month = r.report_month
                   AND c.accident_month < r.forecast_month) AS past FROM runoffs r)
GROUP BY peril_group, pattern_method"""

REPLAYABLE_FORECAST_MONTHS_SQL = f"""SELECT *, claim_rows > 0 AS replayable FROM (
  SELECT first_month AS forecast_month, first_month - 1 AS date_knowledge, plan_months,
         (SELECT count(*) FROM {ALL_SNAPSHOTS} c WHERE c.date_knowledge = first_month - 1) AS claim_rows
  FROM (SELECT first_month, count(*) AS plan_months FROM finance_plan_archive GROUP BY first_month)
)"""
