"""Table sources: path scans and schema checks."""

from farelane.sources.tables import (
    TRIP_SIGNATURE,
    SchemaMismatch,
    check_trip_schema,
    conform,
    load_trip_table,
    scan,
)

__all__ = ["TRIP_SIGNATURE", "SchemaMismatch", "check_trip_schema", "conform", "load_trip_table", "scan"]
