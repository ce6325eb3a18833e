"""Readers and writers for the report feed and its dimension lists."""

from blotter.sources.files import (
    SUPPORTED_FORMATS,
    csv_to_parquet,
    load_checked_csv,
    read_by_format,
    read_csv,
    read_csv_fields,
    write_csv,
)
from blotter.sources.tables import (
    crime_extracts,
    crime_reports,
    police_stations,
    read_table,
    report_revisions,
    rev_geocodes,
    zip_incomes,
)
from blotter.sources.views import sql_over_views

__all__ = [
    "SUPPORTED_FORMATS",
    "crime_extracts",
    "crime_reports",
    "csv_to_parquet",
    "load_checked_csv",
    "police_stations",
    "read_by_format",
    "read_csv",
    "read_csv_fields",
    "read_table",
    "report_revisions",
    "rev_geocodes",
    "sql_over_views",
    "write_csv",
    "zip_incomes",
]
