"""Sources and sinks: Parquet tables, headed CSV, catalog tables, scratch space."""
from salescope.sources.storage import checkpoint_root, scratch_path
from salescope.sources.tables import (
    REPORT_COLUMNS,
    REPORT_SCHEMA,
    SHEET_COLUMNS,
    SHEET_SCHEMA,
    read_platforms,
    read_reports,
    read_sheet,
    table_path,
)

__all__ = [
    "REPORT_COLUMNS",
    "REPORT_SCHEMA",
    "SHEET_COLUMNS",
    "SHEET_SCHEMA",
    "checkpoint_root",
    "read_platforms",
    "read_reports",
    "read_sheet",
    "scratch_path",
    "table_path",
]
