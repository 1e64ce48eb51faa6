"""Statements of the premium ledger jobs."""

from claimcast.jobs.sql.parts import LEDGER_FILTER


def _measures(by: str) -> str:
    def s(expr: str, name: str, scale: str = "DECIMAL(28,9)") -> str:
        return f"CAST(sum({expr}) AS {scale}) AS {name}"

    cols = []
    for name, tmpl in (
        ("prem_x_ebsl_x_policy_fees", "p.{k}_base + p.{k}_total_optionals - p.{k}_optionals_equipment_breakdown - p.{k}_optionals_service_line"),
        ("prem_inc_ebsl_inc_pol_fees", "p.{k}_base + p.{k}_total_optionals + p.{k}_policy_fee"),
        ("ebsl", "p.{k}_optionals_equipment_breakdown + p.{k}_optionals_service_line"),
        ("exposure", "p.{k}_exposure"),
        ("policy_fee", "p.{k}_policy_fee"),
    ):
        for k in ("written", "earned"):
            cols.append(s(tmpl.format(k=k), f"{k}_{name}"))
    cols.append(s("l.expense_load_digital", "written_expense_load"))
    cols.append(s("l.expense_load_digital * p.earned_exposure", "earned_expense_load", "DECIMAL(38,18)"))
    return (
        f"SELECT {by}, " + ", ".join(cols) + " FROM premiums p LEFT JOIN expense_loads l ON p.state = l.state "
        f"AND p.product = l.product AND p.carrier = l.carrier WHERE {LEDGER_FILTER} GROUP BY {by}"
    )


FILTER_PREMIUM_LEDGER_SQL = (
    "SELECT date_knowledge, accounting_month, policy_id, state, product, carrier, earned_base, earned_exposure "
    f"FROM premiums p WHERE {LEDGER_FILTER}"
)

JOIN_EXPENSE_LOADS_SQL = (
    "SELECT p.policy_id, p.accounting_month, p.state, p.product, p.carrier, p.earned_exposure, "
    "l.expense_load_digital FROM premiums p LEFT JOIN expense_loads l ON p.state = l.state "
    f"AND p.product = l.product AND p.carrier = l.carrier WHERE {LEDGER_FILTER}"
)

JOIN_POLICY_INCEPTION_SQL = (
    "SELECT p.policy_id, p.accounting_month, pg.policy_group_id, pg.date_first_effective FROM premiums p "
    "LEFT JOIN (SELECT po.policy_id, po.policy_group_id, g.date_first_effective FROM policies po "
    "LEFT JOIN policy_groups g ON po.policy_group_id = g.policy_group_id) pg ON p.policy_id = pg.policy_id "
    f"WHERE {LEDGER_FILTER}"
)

MONTHLY_PREMIUM_MEASURES_SQL = _measures("p.accounting_month")

MONTHLY_PREMIUM_MEASURES_BY_SEGMENT_SQL = _measures("p.accounting_month, p.state, p.product, p.carrier")
