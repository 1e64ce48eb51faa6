"""Sources and sinks: typed input scans, the stage store and the claims
snapshot store."""

from claimcast.sources.footers import SchemaMismatchError, check_footers
from claimcast.sources.snapshots import load_claims_snapshot, read_claims_store
from claimcast.sources.stages import (
    IncompleteStageError,
    completed_groups,
    order_for_report,
    read_all_stage_rows,
    read_manifest,
    read_stage,
    stage_path,
    stored_dates,
    write_stage,
)
from claimcast.sources.tables import (
    ForecastInputs,
    conform,
    load_inputs,
    read_csv_by_name,
    read_loss_ratios,
    read_plan,
    read_selected_pattern,
    read_table,
    selected_as_pattern,
    table_path,
)

__all__ = [
    "ForecastInputs",
    "IncompleteStageError",
    "SchemaMismatchError",
    "check_footers",
    "completed_groups",
    "conform",
    "load_claims_snapshot",
    "load_inputs",
    "order_for_report",
    "read_all_stage_rows",
    "read_claims_store",
    "read_csv_by_name",
    "read_loss_ratios",
    "read_manifest",
    "read_plan",
    "read_selected_pattern",
    "read_stage",
    "read_table",
    "selected_as_pattern",
    "stage_path",
    "stored_dates",
    "table_path",
    "write_stage",
]
