"""Declared schemas of every input table and every stage result.

Inputs are never read with inferred types: each table is scanned into the
schema declared here (see ``claimcast.sources.tables.read_table``). Stage results
are written as CSV and read back with these schemas, so types survive the round
trip exactly.
"""

from __future__ import annotations

from pyspark.sql import types as T

DATE = T.DateType()
STRING = T.StringType()
LONG = T.LongType()
INT = T.IntegerType()
DOUBLE = T.DoubleType()
BOOL = T.BooleanType()
AMOUNT = T.DecimalType(18, 9)
AMOUNT_SUM = T.DecimalType(28, 9)
LOAD_SUM = T.DecimalType(38, 18)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


PREMIUM_AMOUNTS = (
    "base",
    "total_optionals",
    "optionals_equipment_breakdown",
    "optionals_service_line",
    "policy_fee",
    "exposure",
)

CLAIMS = _schema(
    ("date_knowledge", DATE),
    ("claim_number", STRING),
    ("tbl_source", STRING),
    ("policy_id", LONG),
    ("peril", STRING),
    ("peril_group", STRING),
    ("cat_code", STRING),
    ("date_of_loss", DATE),
    ("date_first_notice_of_loss", DATE),
    ("claim_count", DOUBLE),
    ("loss_description", STRING),
)

CAT_OVERRIDES = _schema(
    ("claim_number", LONG),
    ("cat_ind", BOOL),
    ("recoded_loss_date", DATE),
)

PERIL_MAP = _schema(("peril", STRING), ("mapped_peril_group", STRING))

PREMIUMS = _schema(
    ("date_knowledge", DATE),
    ("accounting_month", DATE),
    ("policy_id", LONG),
    ("state", STRING),
    ("product", STRING),
    ("carrier", STRING),
    *[(f"{kind}_{amount}", AMOUNT) for amount in PREMIUM_AMOUNTS for kind in ("written", "earned")],
)

EXPENSE_LOADS = _schema(
    ("state", STRING),
    ("product", STRING),
    ("carrier", STRING),
    ("expense_load_digital", AMOUNT),
)

POLICIES = _schema(
    ("policy_id", LONG),
    ("policy_group_id", LONG),
    ("effective_date", DATE),
    ("expiration_date", DATE),
)

POLICY_GROUPS = _schema(("policy_group_id", LONG), ("date_first_effective", DATE))

MOVEMENT_COUNTS = (
    "number_of_activations",
    "number_of_reinstatements",
    "number_of_terminations",
    "number_of_expirations",
)

POLICY_MOVEMENTS = _schema(
    ("target_month", DATE),
    ("policy_id", LONG),
    *[(name, LONG) for name in MOVEMENT_COUNTS],
    ("posted_at", T.TimestampNTZType()),
)

FINANCE_PLAN = _schema(("report_month", DATE), ("pif", DOUBLE))

# Earlier finance plans, each named by its first month.
FINANCE_PLAN_ARCHIVE = _schema(("first_month", DATE), ("report_month", DATE), ("pif", DOUBLE))

SELECTED_PATTERN = _schema(
    ("peril_group", STRING),
    ("lag_month", INT),
    ("percent_reported_by_lag_month", DOUBLE),
    ("cumulative_percent_reported_by_lag_month", DOUBLE),
)

LOSS_RATIOS = _schema(("peril_group", STRING), ("accident_month", DATE), ("loss_ratio", DOUBLE))

INPUT_SCHEMAS: dict[str, T.StructType] = {
    "claims": CLAIMS,
    "claims_archive": CLAIMS,
    "cat_overrides": CAT_OVERRIDES,
    "peril_map": PERIL_MAP,
    "premiums": PREMIUMS,
    "expense_loads": EXPENSE_LOADS,
    "policies": POLICIES,
    "policy_groups": POLICY_GROUPS,
    "policy_movements": POLICY_MOVEMENTS,
    "finance_plan": FINANCE_PLAN,
    "finance_plan_archive": FINANCE_PLAN_ARCHIVE,
    "selected_pattern": SELECTED_PATTERN,
    "loss_ratios": LOSS_RATIOS,
}

# ---- stage results -------------------------------------------------------

PATTERN = _schema(
    ("peril_group", STRING),
    ("lag_month", INT),
    ("percent_report_by_lag_month_select", DOUBLE),
    ("cumulative_percent_reported_by_lag_month", DOUBLE),
)

ULTIMATES = _schema(
    ("peril_group", STRING),
    ("date_knowledge", DATE),
    ("accident_month", DATE),
    ("accident_month_age", INT),
    ("claim_count", DOUBLE),
    ("lag_month", INT),
    ("percent_report_by_lag_month_select", DOUBLE),
    ("cumulative_percent_reported_by_lag_month", DOUBLE),
    ("ultimate_claim_count", DOUBLE),
)

RUNOFF = _schema(
    ("peril_group", STRING),
    ("report_month", DATE),
    ("claim_count_projection", DOUBLE),
)

FREQUENCY = _schema(
    ("peril_group", STRING),
    ("accounting_month", DATE),
    ("report_month", DATE),
    ("reported_claims", DOUBLE),
    ("earned_exposure", AMOUNT_SUM),
    ("pif", LONG),
    ("reported_freq_ee", DOUBLE),
    ("reported_freq_pif", DOUBLE),
)

FORECAST = _schema(
    ("peril_group", STRING),
    ("report_month", DATE),
    ("claim_count_projection_nonlagged_mid", DOUBLE),
    ("claim_count_projection_nonlagged_low", DOUBLE),
    ("claim_count_projection_nonlagged_high", DOUBLE),
    ("claim_count_projection", DOUBLE),
    ("claim_count_projection_low", DOUBLE),
    ("claim_count_projection_mid", DOUBLE),
    ("claim_count_projection_high", DOUBLE),
)

STAGE_SCHEMAS: dict[str, T.StructType] = {
    "pattern": PATTERN,
    "ultimates": ULTIMATES,
    "runoff": RUNOFF,
    "frequency": FREQUENCY,
    "forecast": FORECAST,
}

# Stages in the order a forecast computes them.
STAGES: tuple[str, ...] = ("pattern", "ultimates", "runoff", "frequency", "forecast")

# Output order of each stage: lags, ages or months ascending within each peril group.
STAGE_ORDER: dict[str, tuple[str, ...]] = {
    "pattern": ("peril_group", "lag_month"),
    "ultimates": ("peril_group", "accident_month_age"),
    "runoff": ("peril_group", "report_month"),
    "frequency": ("peril_group", "report_month", "accounting_month"),
    "forecast": ("peril_group", "report_month"),
}
