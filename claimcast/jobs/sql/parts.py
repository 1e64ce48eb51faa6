"""Common table expressions that the statements share."""

from __future__ import annotations

V = "DATE '2026-12-31'"
M = "DATE '2027-01-01'"
SNAPSHOTS = ("DATE '2026-10-31'", "DATE '2026-11-30'", "DATE '2026-12-31'")
HORIZON = "CASE WHEN peril_group = 'Water' THEN 12 ELSE 18 END"


def month_of(d: str) -> str:
    return f"CAST(date_trunc('month', {d}) AS DATE)"


def months_between(end: str, start: str) -> str:
    return f"CAST((year({end}) - year({start})) * 12 + month({end}) - month({start}) AS INTEGER)"


def override_key(mode: str) -> str:
    stripped = "trim(c.claim_number, '0')" if mode == "both" else "ltrim(c.claim_number, '0')"
    return f"(CASE WHEN c.tbl_source = 'tpa_feed' THEN {stripped} ELSE c.claim_number END)"


CAT = (
    "CASE WHEN cat_ind = true THEN 'Y' WHEN cat_ind = false THEN 'N' "
    "WHEN peril IN ('wind', 'hail') THEN 'Y' WHEN cat_code IS NOT NULL THEN 'Y' ELSE 'N' END"
)


def enriched_cte(name: str, snapshot: str, mode: str, mapped: bool, claims: str = "claims") -> str:
    """Claims of a snapshot with peril group, override columns and flags."""
    group = "m.mapped_peril_group" if mapped else "c.peril_group"
    map_join = "JOIN peril_map m ON c.peril = m.peril" if mapped else ""
    group_filter = "" if mapped else "AND c.peril_group IS NOT NULL"
    return f"""
{name}_raw AS (
  SELECT {group} AS peril_group, c.date_knowledge, c.claim_number, c.tbl_source, c.policy_id, c.peril, c.cat_code,
         c.claim_count, c.date_of_loss, c.date_first_notice_of_loss AS notice,
         o.claim_number AS override_claim_number, o.cat_ind, o.recoded_loss_date
  FROM {claims} c {map_join}
  LEFT JOIN cat_overrides o ON {override_key(mode)} = CAST(o.claim_number AS VARCHAR)
  WHERE c.date_knowledge = {snapshot} {group_filter}
),
{name} AS (
  SELECT *, {CAT} AS cat,
         coalesce(recoded_loss_date, date_of_loss) AS loss_date,
         {month_of('coalesce(recoded_loss_date, date_of_loss)')} AS accident_month,
         {month_of('notice')} AS report_month,
         {months_between('notice', 'coalesce(recoded_loss_date, date_of_loss)')} AS lag_month,
         {months_between(snapshot, 'coalesce(recoded_loss_date, date_of_loss)')} AS accident_month_age
  FROM {name}_raw
)"""


def pattern_cte(name: str, source: str) -> str:
    return f"""
{name}_n AS (
  SELECT peril_group, lag_month, sum(claim_count) AS n
  FROM {source} WHERE cat = 'N' AND lag_month <= {HORIZON}
  GROUP BY peril_group, lag_month
),
{name} AS (
  SELECT peril_group, lag_month,
         n / nullif(sum(n) OVER (PARTITION BY peril_group), 0) AS percent_report_by_lag_month_select,
         sum(n) OVER (PARTITION BY peril_group ORDER BY lag_month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
           / nullif(sum(n) OVER (PARTITION BY peril_group), 0) AS cumulative_percent_reported_by_lag_month
  FROM {name}_n
)"""


def chain_ladder_cte(name: str, source: str) -> str:
    return f"""
{name}_seen AS (SELECT * FROM {source} WHERE cat = 'N' AND lag_month <= {HORIZON} AND lag_month <= accident_month_age),
{name}_steps AS (
  SELECT peril_group, CAST(k AS INTEGER) AS k,
         coalesce(coalesce(sum(claim_count) FILTER (WHERE accident_month_age > k AND lag_month <= k), 0)
                  / nullif(sum(claim_count) FILTER (WHERE accident_month_age > k AND lag_month <= k + 1), 0), 1) AS kept
  FROM {name}_seen JOIN range(19) t(k) ON k <= {HORIZON} GROUP BY ALL
),
{name} AS (
  SELECT peril_group, lag_month, done - lag(done, 1, 0) OVER (PARTITION BY peril_group ORDER BY lag_month) AS percent_report_by_lag_month_select,
         done AS cumulative_percent_reported_by_lag_month
  FROM (SELECT a.peril_group, a.k AS lag_month, list_product(list(b.kept ORDER BY b.k)) AS done
        FROM {name}_steps a JOIN {name}_steps b ON a.peril_group = b.peril_group AND b.k >= a.k GROUP BY a.peril_group, a.k)
)"""


def ultimates_cte(pattern: str = "pat", mapped: str = "mapped", v: str = V, m: str = M, sfx: str = "") -> str:
    return f"""
rep{sfx} AS (
  SELECT peril_group, accident_month, accident_month_age, sum(claim_count) AS claim_count
  FROM {mapped} WHERE cat = 'N' AND accident_month_age <= {HORIZON}
  GROUP BY peril_group, accident_month, accident_month_age
),
ult{sfx} AS (
  SELECT r.peril_group, {v} AS date_knowledge, r.accident_month, r.accident_month_age, r.claim_count,
         p.lag_month, p.percent_report_by_lag_month_select, p.cumulative_percent_reported_by_lag_month,
         round_even(r.claim_count / nullif(p.cumulative_percent_reported_by_lag_month, 0), 0) AS ultimate_claim_count
  FROM rep{sfx} r LEFT JOIN {pattern} p ON p.peril_group = r.peril_group AND p.lag_month = r.accident_month_age
),
cells{sfx} AS (
  SELECT u.peril_group, u.accident_month, p.lag_month,
         CAST(u.accident_month + to_months(p.lag_month) AS DATE) AS report_month,
         u.ultimate_claim_count, p.percent_report_by_lag_month_select AS share,
         floor(u.ultimate_claim_count * p.percent_report_by_lag_month_select + 0.6) AS cell
  FROM ult{sfx} u JOIN {pattern} p ON p.peril_group = u.peril_group
),
runoff{sfx} AS (
  SELECT peril_group, report_month, coalesce(sum(cell), 0) AS claim_count_projection
  FROM cells{sfx} WHERE report_month >= {m}
  GROUP BY peril_group, report_month
)"""


LEDGER_FILTER = (
    f"p.date_knowledge = {V} AND p.carrier IS NOT NULL AND p.carrier <> 'cr09' AND p.accounting_month IS NOT NULL"
)


def frequency_cte(m: str = M, movements: str = "policy_movements") -> str:
    return f"""
ee AS (
  SELECT p.accounting_month, CAST(sum(p.earned_exposure) AS DECIMAL(28,9)) AS earned_exposure
  FROM premiums p LEFT JOIN expense_loads l ON p.state = l.state AND p.product = l.product AND p.carrier = l.carrier
  WHERE {LEDGER_FILTER} AND p.accounting_month < {m}
  GROUP BY p.accounting_month
),
net AS (
  SELECT target_month,
         CAST(sum(number_of_activations + number_of_reinstatements - number_of_terminations - number_of_expirations) AS BIGINT) AS net_movement
  FROM {movements} WHERE target_month <= {m} GROUP BY target_month
),
pif AS (
  SELECT target_month, CAST(sum(net_movement) OVER (ORDER BY target_month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS pif
  FROM net
),
groups AS (SELECT DISTINCT peril_group FROM mapped),
nonlagged AS (
  SELECT peril_group, report_month, sum(claim_count) AS claim_count
  FROM mapped WHERE cat = 'N' AND lag_month = 0 GROUP BY peril_group, report_month
),
hist AS (
  SELECT g.peril_group, e.accounting_month, nl.report_month,
         coalesce(nl.claim_count, 0) AS reported_claims, e.earned_exposure, pf.pif,
         coalesce(nl.claim_count, 0) / nullif(CAST(e.earned_exposure AS DOUBLE), 0) AS reported_freq_ee,
         coalesce(nl.claim_count, 0) / nullif(CAST(pf.pif AS DOUBLE), 0) AS reported_freq_pif
  FROM ee e CROSS JOIN groups g
  LEFT JOIN nonlagged nl ON nl.peril_group = g.peril_group AND nl.report_month = e.accounting_month
  LEFT JOIN pif pf ON pf.target_month = e.accounting_month
)"""


def stats_cte(month_col: str = "report_month", plan: str = "finance_plan") -> str:
    return f"""
stats AS (
  SELECT peril_group,
         avg(reported_freq_ee) AS avg_reported_freq_ee, stddev_samp(reported_freq_ee) AS std_reported_freq_ee,
         avg(reported_freq_pif) AS avg_reported_freq_pif, stddev_samp(reported_freq_pif) AS std_reported_freq_pif
  FROM hist WHERE {month_col} >= DATE '2019-01-01' GROUP BY peril_group
),
nl_proj AS (
  SELECT s.peril_group, f.report_month, f.pif, s.avg_reported_freq_ee, s.std_reported_freq_ee,
         s.avg_reported_freq_pif, s.std_reported_freq_pif,
         f.pif * s.avg_reported_freq_pif AS claim_count_projection_nonlagged_mid,
         f.pif * (s.avg_reported_freq_pif - s.std_reported_freq_pif) AS claim_count_projection_nonlagged_low,
         f.pif * (s.avg_reported_freq_pif + s.std_reported_freq_pif) AS claim_count_projection_nonlagged_high
  FROM stats s CROSS JOIN {plan} f
)"""


def final_cte(fill: bool = False) -> str:
    runoff = "coalesce(r.claim_count_projection, 0)" if fill else "r.claim_count_projection"
    return f"""
final AS (
  SELECT n.peril_group, n.report_month,
         n.claim_count_projection_nonlagged_mid, n.claim_count_projection_nonlagged_low,
         n.claim_count_projection_nonlagged_high,
         {runoff} AS claim_count_projection,
         n.claim_count_projection_nonlagged_low + {runoff} AS claim_count_projection_low,
         n.claim_count_projection_nonlagged_mid + {runoff} AS claim_count_projection_mid,
         n.claim_count_projection_nonlagged_high + {runoff} AS claim_count_projection_high
  FROM nl_proj n LEFT JOIN runoff r ON r.peril_group = n.peril_group AND r.report_month = n.report_month
)"""


ALL_SNAPSHOTS = "(SELECT * FROM claims UNION ALL SELECT * FROM claims_archive)"
FREQUENCY = frequency_cte()
NATIVE = enriched_cte("native", V, "both", mapped=False)
MAPPED = enriched_cte("mapped", V, "leading", mapped=True)
MATCHED = f"""
matched AS (
  SELECT c.*, o.claim_number AS override_claim_number, o.cat_ind, o.recoded_loss_date
  FROM claims c LEFT JOIN cat_overrides o ON {override_key('leading')} = CAST(o.claim_number AS VARCHAR)
  WHERE c.date_knowledge = {V}
)"""

PREPARED_COLS = (
    "peril_group, claim_number, tbl_source, peril, claim_count, loss_date, accident_month, "
    "report_month, lag_month, accident_month_age"
)


def with_ctes(*ctes: str) -> str:
    return "WITH " + ",".join(c.strip("\n") for c in ctes) + "\n"


MODEL = with_ctes(NATIVE, pattern_cte("pat", "native"), MAPPED, ultimates_cte(), FREQUENCY, stats_cte(), final_cte())
