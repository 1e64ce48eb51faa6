"""Statements of the monitoring and data-quality reports."""

from claimcast.jobs.sql.parts import (
    CAT,
    FREQUENCY,
    HORIZON,
    LEDGER_FILTER,
    MAPPED,
    NATIVE,
    SNAPSHOTS,
    V,
    enriched_cte,
    override_key,
    pattern_cte,
    ultimates_cte,
    with_ctes,
)


def _dups(name: str, keys: tuple[str, ...]) -> str:
    key_text = " || '|' || ".join(f"CAST({k} AS VARCHAR)" for k in keys)
    return (
        f"SELECT '{name}' AS lookup, {key_text} AS lookup_key, count(*) AS rows, "
        f"count(DISTINCT t) AS distinct_rows FROM {name} t GROUP BY {', '.join(keys)} HAVING count(*) >= 2"
    )


_COMPARED = ("policy_id", "peril", "peril_group", "cat_code", "date_of_loss", "date_first_notice_of_loss", "claim_count")

CATASTROPHE_CLAIMS_BY_MONTH_SQL = (
    with_ctes(MAPPED)
    + "SELECT peril_group, accident_month, count(*) AS claim_rows, sum(claim_count) AS claim_count "
    "FROM mapped WHERE cat = 'Y' GROUP BY peril_group, accident_month"
)

REPORTING_PATTERN_BY_SNAPSHOT_SQL = (
    with_ctes(*[enriched_cte(f"n{i}", d, "both", mapped=False) + "," + pattern_cte(f"p{i}", f"n{i}") for i, d in enumerate(SNAPSHOTS)])
    + " UNION ALL ".join(f"SELECT {d} AS date_knowledge, * FROM p{i}" for i, d in enumerate(SNAPSHOTS))
)

PATTERN_DRIFT_BETWEEN_SNAPSHOTS_SQL = (
    with_ctes(*[enriched_cte(f"n{i}", d, "both", mapped=False) + "," + pattern_cte(f"p{i}", f"n{i}") for i, d in enumerate(SNAPSHOTS[1:])])
    + """SELECT coalesce(a.peril_group, b.peril_group) AS peril_group, coalesce(a.lag_month, b.lag_month) AS lag_month,
       a.cumulative_percent_reported_by_lag_month AS cumulative_prior,
       b.cumulative_percent_reported_by_lag_month AS cumulative_latest,
       b.cumulative_percent_reported_by_lag_month - a.cumulative_percent_reported_by_lag_month AS change
FROM p0 a FULL OUTER JOIN p1 b ON a.peril_group = b.peril_group AND a.lag_month = b.lag_month"""
)

RUNOFF_BACKTEST_SQL = (
    with_ctes(
        enriched_cte("native_e", SNAPSHOTS[0], "both", mapped=False),
        pattern_cte("pat_e", "native_e"),
        enriched_cte("mapped_e", SNAPSHOTS[0], "leading", mapped=True),
        ultimates_cte("pat_e", "mapped_e", SNAPSHOTS[0], "DATE '2026-11-01'", "_e"),
        MAPPED,
    )
    + """, keys AS (SELECT DISTINCT peril_group, accident_month FROM ult_e),
actual AS (
  SELECT m.peril_group, m.report_month, sum(m.claim_count) AS actual
  FROM mapped m JOIN keys k ON k.peril_group = m.peril_group AND k.accident_month = m.accident_month
  WHERE m.cat = 'N' GROUP BY m.peril_group, m.report_month
),
grid AS (
  SELECT g.peril_group, mo.report_month
  FROM (SELECT DISTINCT peril_group FROM ult_e) g
  CROSS JOIN (VALUES (DATE '2026-11-01'), (DATE '2026-12-01')) mo(report_month)
)
SELECT g.peril_group, g.report_month, r.claim_count_projection AS projected, coalesce(a.actual, 0) AS actual,
       r.claim_count_projection - coalesce(a.actual, 0) AS error
FROM grid g
LEFT JOIN runoff_e r ON r.peril_group = g.peril_group AND r.report_month = g.report_month
LEFT JOIN actual a ON a.peril_group = g.peril_group AND a.report_month = g.report_month"""
)

UNMAPPED_PERIL_CLAIMS_SQL = (
    "SELECT c.peril, count(*) AS claim_rows, sum(c.claim_count) AS claim_count FROM claims c "
    f"WHERE c.date_knowledge = {V} AND NOT EXISTS (SELECT 1 FROM peril_map m WHERE m.peril = c.peril) "
    "GROUP BY c.peril"
)

STRIP_MODE_OVERRIDE_DIFFERENCES_SQL = f"""WITH k AS (
  SELECT c.claim_number, c.tbl_source, {override_key('both')} AS key_both, {override_key('leading')} AS key_leading
  FROM claims c WHERE c.date_knowledge = {V}
), m AS (
  SELECT k.*,
    (SELECT count(*) FROM cat_overrides o WHERE CAST(o.claim_number AS VARCHAR) = k.key_both) AS matches_both,
    (SELECT count(*) FROM cat_overrides o WHERE CAST(o.claim_number AS VARCHAR) = k.key_leading) AS matches_leading
  FROM k WHERE key_both <> key_leading
)
SELECT claim_number, tbl_source, key_both, key_leading, matches_both, matches_leading
FROM m WHERE matches_both > 0 OR matches_leading > 0"""

UNMATCHED_CAT_OVERRIDES_SQL = (
    "SELECT o.* FROM cat_overrides o WHERE NOT EXISTS (SELECT 1 FROM claims c "
    f"WHERE c.date_knowledge = {V} AND {override_key('leading')} = CAST(o.claim_number AS VARCHAR))"
)

DUPLICATE_LOOKUP_KEYS_SQL = (
    " UNION ALL ".join(
    [
        _dups("cat_overrides", ("claim_number",)),
        _dups("expense_loads", ("state", "product", "carrier")),
        _dups("peril_map", ("peril",)),
        _dups("policies", ("policy_id",)),
        _dups("policy_groups", ("policy_group_id",)),
    ]
)
)

PREMIUM_LEDGER_FILTER_AUDIT_SQL = f"""SELECT reason, count(*) AS rows,
       CAST(sum(earned_exposure) AS DECIMAL(28,9)) AS earned_exposure
FROM (SELECT earned_exposure,
        CASE WHEN accounting_month IS NULL THEN 'null_accounting_month'
             WHEN carrier IS NULL THEN 'null_carrier'
             WHEN carrier = 'cr09' THEN 'excluded_carrier' ELSE 'kept' END AS reason
      FROM premiums WHERE date_knowledge = {V})
GROUP BY reason"""

MISSING_EXPENSE_LOADS_SQL = f"""SELECT p.state, p.product, p.carrier, count(*) AS ledger_rows,
       CAST(sum(p.earned_exposure) AS DECIMAL(28,9)) AS earned_exposure
FROM premiums p
WHERE {LEDGER_FILTER}
  AND NOT EXISTS (SELECT 1 FROM expense_loads l WHERE l.state = p.state AND l.product = p.product AND l.carrier = p.carrier)
GROUP BY p.state, p.product, p.carrier"""

PIF_GAP_MONTHS_SQL = (
    with_ctes(MAPPED, FREQUENCY)
    + "SELECT accounting_month, earned_exposure FROM ee e "
    "WHERE NOT EXISTS (SELECT 1 FROM policy_movements m WHERE m.target_month = e.accounting_month)"
)

CLAIM_SNAPSHOT_RESTATEMENTS_SQL = (
    "WITH a AS (SELECT * FROM claims WHERE date_knowledge = DATE '2026-11-30'), "
    "b AS (SELECT * FROM claims WHERE date_knowledge = DATE '2026-12-31'), "
    "both_ AS (SELECT DISTINCT tbl_source, claim_number FROM a INTERSECT SELECT DISTINCT tbl_source, claim_number FROM b), "
    + ", ".join(
        f"""d_{c} AS (
  SELECT k.tbl_source, k.claim_number, '{c}' AS col FROM both_ k
  WHERE EXISTS (SELECT 1 FROM a x WHERE x.tbl_source = k.tbl_source AND x.claim_number = k.claim_number
                  AND NOT EXISTS (SELECT 1 FROM b y WHERE y.tbl_source = k.tbl_source
                                  AND y.claim_number = k.claim_number AND y.{c} IS NOT DISTINCT FROM x.{c}))
     OR EXISTS (SELECT 1 FROM b y WHERE y.tbl_source = k.tbl_source AND y.claim_number = k.claim_number
                  AND NOT EXISTS (SELECT 1 FROM a x WHERE x.tbl_source = k.tbl_source
                                  AND x.claim_number = k.claim_number AND x.{c} IS NOT DISTINCT FROM y.{c}))
)"""
        for c in _COMPARED
    )
    + " SELECT tbl_source, claim_number, list_sort(list(col)) AS changed FROM ("
    + " UNION ALL ".join(f"SELECT * FROM d_{c}" for c in _COMPARED)
    + ") GROUP BY tbl_source, claim_number"
)

PREMIUM_RESTATEMENT_BY_MONTH_SQL = """WITH f AS (
  SELECT * FROM premiums p WHERE p.carrier IS NOT NULL AND p.carrier <> 'cr09' AND p.accounting_month IS NOT NULL
), a AS (
  SELECT accounting_month, CAST(sum(earned_exposure) AS DECIMAL(28,9)) AS e FROM f
  WHERE date_knowledge = DATE '2026-11-30' GROUP BY accounting_month
), b AS (
  SELECT accounting_month, CAST(sum(earned_exposure) AS DECIMAL(28,9)) AS e FROM f
  WHERE date_knowledge = DATE '2026-12-31' GROUP BY accounting_month
)
SELECT coalesce(a.accounting_month, b.accounting_month) AS accounting_month, a.e AS earned_exposure_prior,
       b.e AS earned_exposure_latest, CAST(coalesce(b.e, 0) - coalesce(a.e, 0) AS DECIMAL(29,9)) AS change
FROM a FULL OUTER JOIN b ON a.accounting_month = b.accounting_month"""

LATE_MOVEMENT_POSTINGS_SQL = """SELECT target_month, count(*) AS rows,
  count(*) FILTER (WHERE posted_at >= CAST(target_month + INTERVAL 1 MONTH AS TIMESTAMP)) AS late_rows,
  CAST(coalesce(sum(number_of_activations + number_of_reinstatements - number_of_terminations - number_of_expirations)
       FILTER (WHERE posted_at >= CAST(target_month + INTERVAL 1 MONTH AS TIMESTAMP)), 0) AS BIGINT) AS late_net
FROM policy_movements GROUP BY target_month"""

FITTED_VS_SELECTED_PATTERN_SQL = (
    with_ctes(NATIVE, pattern_cte("pat", "native"))
    + """SELECT coalesce(f.peril_group, s.peril_group) AS peril_group, coalesce(f.lag_month, s.lag_month) AS lag_month,
       f.percent_report_by_lag_month_select AS fitted_share,
       f.cumulative_percent_reported_by_lag_month AS fitted_cumulative,
       s.percent_reported_by_lag_month AS selected_share,
       s.cumulative_percent_reported_by_lag_month AS selected_cumulative,
       f.percent_report_by_lag_month_select - s.percent_reported_by_lag_month AS share_change,
       f.cumulative_percent_reported_by_lag_month - s.cumulative_percent_reported_by_lag_month AS cumulative_change
FROM pat f FULL OUTER JOIN selected_pattern s ON f.peril_group = s.peril_group AND f.lag_month = s.lag_month"""
)

ULTIMATES_BY_SNAPSHOT_SQL = (
    with_ctes(
        *[
            enriched_cte(f"n{i}", d, "both", mapped=False) + "," + pattern_cte(f"p{i}", f"n{i}")
            + "," + enriched_cte(f"m{i}", d, "leading", mapped=True)
            for i, d in enumerate(SNAPSHOTS)
        ]
    )
    + " UNION ALL ".join(
        f"""SELECT r.date_knowledge, r.peril_group, r.accident_month, r.accident_month_age, r.claim_count,
       p.cumulative_percent_reported_by_lag_month,
       round_even(r.claim_count / nullif(p.cumulative_percent_reported_by_lag_month, 0), 0) AS ultimate_claim_count
FROM (SELECT {d} AS date_knowledge, peril_group, accident_month, accident_month_age, sum(claim_count) AS claim_count
      FROM m{i} WHERE cat = 'N' AND accident_month_age <= {HORIZON}
      GROUP BY peril_group, accident_month, accident_month_age) r
LEFT JOIN p{i} p ON p.peril_group = r.peril_group AND p.lag_month = r.accident_month_age"""
        for i, d in enumerate(SNAPSHOTS)
    )
)

CLAIMS_BY_SOURCE_SYSTEM_SQL = f"""
WITH reviewed AS (
  SELECT claim_number, bool_or(cat_ind) AS cat_ind FROM cat_overrides WHERE cat_ind IS NOT NULL GROUP BY claim_number
),
flagged AS (
  SELECT c.tbl_source, c.claim_count, o.claim_number AS reviewed, {CAT} AS cat
  FROM claims c LEFT JOIN reviewed o ON {override_key("leading")} = CAST(o.claim_number AS VARCHAR)
  WHERE c.date_knowledge = {V}
)
SELECT tbl_source, count(*) AS claim_rows, sum(claim_count) AS claim_count, count(reviewed) AS override_rows,
       count(*) FILTER (WHERE cat = 'Y') AS cat_rows, sum(claim_count) FILTER (WHERE cat = 'Y') AS cat_claim_count
FROM flagged GROUP BY tbl_source"""

MATURE_REPORTING_PATTERN_SQL = (
    with_ctes(NATIVE, f"""
mature AS (SELECT * FROM native WHERE accident_month_age >= {HORIZON})""", pattern_cte("pat", "mature"))
    + "SELECT * FROM pat"
)
