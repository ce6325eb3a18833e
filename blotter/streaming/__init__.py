"""The report analyses kept current while report files arrive.

Each job reads a folder of arriving report files as a stream with the
declared 28-column schema, so no file is opened to infer it. Progress (which
files were read) and aggregation state live in a checkpoint folder; a job
stopped at any moment and started again on the same checkpoint continues with
the files it has not yet read, and counts every row exactly once.
"""

from blotter.streaming.alerts import block_alert_stream, current_alerts
from blotter.streaming.jobs import (
    StreamRun,
    division_distance_stream,
    ingest_reports,
    latest_result,
    peak_months_stream,
    report_stream,
    street_day_parts_stream,
)

__all__ = [
    "StreamRun",
    "block_alert_stream",
    "current_alerts",
    "division_distance_stream",
    "ingest_reports",
    "latest_result",
    "peak_months_stream",
    "report_stream",
    "street_day_parts_stream",
]
