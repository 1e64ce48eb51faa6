"""Statements of the studies and month-end controls."""

from claimcast.jobs.sql.parts import ALL_SNAPSHOTS, LEDGER_FILTER, M, MAPPED, MODEL, enriched_cte, with_ctes

ACCIDENT_FREQUENCY_SEASONALITY_SQL = MODEL + """, monthly AS (
  SELECT h.peril_group, h.accounting_month,
         CASE WHEN u.peril_group IS NOT NULL THEN u.ultimate_claim_count
              ELSE (SELECT coalesce(sum(claim_count), 0) FROM mapped c
                    WHERE cat = 'N' AND c.peril_group = h.peril_group AND c.accident_month = h.accounting_month)
         END / nullif(CAST(h.earned_exposure AS DOUBLE), 0) AS f
  FROM hist h LEFT JOIN ult u ON u.peril_group = h.peril_group AND u.accident_month = h.accounting_month
)
SELECT peril_group, CAST(month(accounting_month) AS INTEGER) AS calendar_month, count(*) AS years, avg(f) AS mean_frequency,
       min(f) AS lowest_frequency, max(f) AS highest_frequency,
       avg(f) / nullif((SELECT avg(f) FROM monthly o WHERE o.peril_group = m.peril_group), 0) AS seasonal_index
FROM monthly m WHERE f IS NOT NULL GROUP BY peril_group, calendar_month"""

CLAIM_FREQUENCY_BY_POLICY_SEGMENT_SQL = with_ctes(MAPPED) + f""", earned AS (
  SELECT p.policy_id, p.state, p.product, p.earned_exposure,
         CAST(year(t.effective_date) - year(g.date_first_effective) AS INTEGER) AS tenure_years
  FROM premiums p LEFT JOIN policies t USING (policy_id) LEFT JOIN policy_groups g USING (policy_group_id)
  WHERE {LEDGER_FILTER}
), segments AS (
  SELECT state, product, tenure_years, CAST(sum(earned_exposure) AS DECIMAL(28,9)) AS earned_exposure FROM earned GROUP BY ALL
), homes AS (
  SELECT * FROM (SELECT DISTINCT policy_id, state, product, tenure_years FROM earned) QUALIFY count(*) OVER (PARTITION BY policy_id) = 1
), placed AS (
  SELECT peril_group, state, product, tenure_years, coalesce(sum(claim_count), 0) AS claim_count
  FROM mapped LEFT JOIN homes USING (policy_id) WHERE cat = 'N' GROUP BY ALL
)
SELECT g.peril_group, s.state, s.product, s.tenure_years, coalesce(c.claim_count, 0) AS claim_count, s.earned_exposure,
       coalesce(c.claim_count, 0) / nullif(CAST(s.earned_exposure AS DOUBLE), 0) AS frequency
FROM (SELECT DISTINCT peril_group FROM placed) g CROSS JOIN segments s
LEFT JOIN placed c ON c.peril_group = g.peril_group AND c.state = s.state AND c.product = s.product
                  AND c.tenure_years IS NOT DISTINCT FROM s.tenure_years
UNION ALL SELECT *, NULL, NULL FROM placed WHERE state IS NULL"""

CLAIM_COUNT_ROLLFORWARD_SQL = with_ctes(enriched_cte("mapped", "date_knowledge", "leading", mapped=True, claims=ALL_SNAPSHOTS)) + f""", present AS (
  SELECT DISTINCT date_knowledge, tbl_source, claim_number FROM {ALL_SNAPSHOTS}
), periods AS (
  SELECT date_knowledge AS closing, lag(date_knowledge) OVER (ORDER BY date_knowledge) AS opening
  FROM (SELECT DISTINCT date_knowledge FROM present) QUALIFY opening IS NOT NULL
), weights AS (
  SELECT date_knowledge, tbl_source, claim_number, peril_group, bool_or(cat = 'N') AS counted,
         coalesce(sum(claim_count) FILTER (WHERE cat = 'N'), 0) AS weight
  FROM mapped GROUP BY ALL
), changes AS (
  SELECT closing, peril_group, coalesce(a.weight, 0) AS was, coalesce(b.weight, 0) AS now,
         CASE WHEN (opening, tbl_source, claim_number) NOT IN (SELECT (date_knowledge, tbl_source, claim_number) FROM present) THEN 1
              WHEN (closing, tbl_source, claim_number) NOT IN (SELECT (date_knowledge, tbl_source, claim_number) FROM present) THEN 2
              WHEN a.counted IS NULL OR b.counted IS NULL THEN 3 WHEN a.counted <> b.counted THEN 4 ELSE 5 END AS cause
  FROM (SELECT * FROM weights JOIN periods ON date_knowledge = opening) a
  FULL JOIN (SELECT * FROM weights JOIN periods ON date_knowledge = closing) b USING (opening, closing, tbl_source, claim_number, peril_group)
  WHERE a.counted OR b.counted
)
SELECT closing AS date_knowledge, peril_group, sum(was) AS opening_count, sum(if(cause = 1, now - was, 0)) AS new_claims,
       sum(if(cause = 2, now - was, 0)) AS dropped_claims, sum(if(cause = 3, now - was, 0)) AS peril_reclassified,
       sum(if(cause = 4, now - was, 0)) AS catastrophe_recoded, sum(if(cause = 5, now - was, 0)) AS count_restated, sum(now) AS closing_count
FROM changes GROUP BY closing, peril_group"""

RECONCILE_POLICIES_IN_FORCE_SQL = f"""WITH moved AS (
  SELECT target_month, policy_group_id,
         number_of_activations + number_of_reinstatements - number_of_terminations - number_of_expirations AS net
  FROM policy_movements LEFT JOIN policies USING (policy_id)
), months AS (SELECT DISTINCT target_month AS t FROM moved WHERE target_month < {M}),
balances AS (SELECT t, policy_group_id, sum(net) AS balance FROM months JOIN moved ON target_month <= t GROUP BY ALL),
terms AS (
  SELECT t, policy_group_id, count(*) AS n, count_if(expiration_date IS NULL) AS open_ended
  FROM months JOIN policies ON effective_date <= last_day(t) AND coalesce(expiration_date > last_day(t), true) GROUP BY ALL
)
SELECT t AS target_month, CAST(sum(balance) AS BIGINT) AS ledger_pif, CAST(coalesce(sum(n), 0) AS BIGINT) AS terms_in_force,
       CAST(coalesce(sum(open_ended), 0) AS BIGINT) AS open_ended_terms, ledger_pif - terms_in_force AS difference,
       count(*) FILTER (WHERE policy_group_id IS NOT NULL AND coalesce(balance, 0) <> coalesce(n, 0)) AS mismatched_groups,
       CAST(coalesce(sum(balance) FILTER (WHERE policy_group_id IS NULL), 0) AS BIGINT) AS unassigned_net
FROM balances FULL JOIN terms USING (t, policy_group_id) GROUP BY t"""
