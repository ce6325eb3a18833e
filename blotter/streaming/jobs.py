"""Streaming versions of the day-part, peak-month and distance analyses, and
a continuous Parquet ingest of arriving report files.

Aggregating jobs keep one row of state per group (parts of the day, months,
divisions): a few hundred rows at most, whatever the number of reports. Each
micro-batch emits the whole, small result (complete mode) and writes it to
a new folder under ``<result_dir>/batch=<id>``. A batch that is replayed
after a restart writes the same rows again beside the first copy, so the
newest batch always holds the result of every row read so far, each counted
once.

The ingest job appends rows through Spark's file sink, whose metadata log
commits each batch's files atomically; a reader of the table sees only
committed batches, so a restart neither loses nor doubles rows.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from blotter.functions import firearm_by_pattern
from blotter.functions.geo import with_geodesic_km
from blotter.operators import lookup_join, top_n_per_group
from blotter.plans.day_parts import count_day_parts
from blotter.plans.distance import station_positions
from blotter.plans.reports import located, monthly_counts
from blotter.schemas import CRIME_SCHEMA

# Most files read per micro-batch: bounds the work of one batch while a
# backlog of files is caught up, without paying a batch's fixed cost (state
# commit, result write) for every single file.
FILES_PER_BATCH = 64


@dataclass(frozen=True)
class StreamRun:
    """Where a streaming job keeps its progress and writes its result."""

    checkpoint_dir: str
    result_dir: str


def report_stream(
    spark: SparkSession, source_dir: str, fmt: str = "parquet", files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Report files arriving in ``source_dir`` as one stream, with the
    declared report schema (CSV files must have a header)."""
    reader = spark.readStream.schema(CRIME_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
    if fmt == "csv":
        reader = reader.options(header="true", quote='"', escape='"')
    return reader.format(fmt).load(source_dir)


def _snapshot_dir(root: str, batch: int, attempt: str) -> str:
    return f"{root}/batch={batch}/attempt={attempt}"


def _write_snapshot(result_dir: str, finish=None):
    """foreachBatch writer: the complete result of batch ``id`` goes to a new
    folder ``<result_dir>/batch=<id>/attempt=<unique>``.

    A batch replayed after a restart writes the same rows to a folder of its
    own; nothing already written is replaced or removed. Once a folder is
    complete, a row in ``<result_dir>/complete`` says so.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        out = finish(batch) if finish is not None else batch
        attempt = "a" + uuid.uuid4().hex
        root = result_dir.rstrip("/")
        out.write.mode("errorifexists").parquet(_snapshot_dir(root, batch_id, attempt))
        done = batch.sparkSession.createDataFrame([(batch_id, attempt)], "batch long, attempt string")
        done.coalesce(1).write.mode("append").parquet(f"{root}/complete")

    return write


def _run(
    counts: DataFrame,
    run: StreamRun,
    name: str,
    finish=None,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    writer = (
        counts.writeStream.outputMode("complete")
        .option("checkpointLocation", run.checkpoint_dir)
        .queryName(name)
        .foreachBatch(_write_snapshot(run.result_dir, finish))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "30 seconds")
    return writer.start()


def latest_result(spark: SparkSession, result_dir: str) -> DataFrame:
    """The newest complete result written by a streaming job.

    Only the list of complete folders (one short row for each batch) and the one
    folder are read. What a stopped attempt left behind is never looked at.
    """
    root = result_dir.rstrip("/")
    newest = spark.read.parquet(f"{root}/complete").orderBy(F.desc("batch"), "attempt").first()
    return spark.read.parquet(_snapshot_dir(root, newest["batch"], newest["attempt"]))


def street_day_parts_stream(reports: DataFrame, run: StreamRun, available_now: bool = True) -> StreamingQuery:
    """Street reports per part of the day over every row that has arrived."""
    return _run(count_day_parts(reports), run, "street_day_parts", available_now=available_now)


def _rank_months(counts: DataFrame) -> DataFrame:
    ranked = top_n_per_group(counts, ["year"], F.col("incident_count").desc(), n=3, method="dense")
    return ranked.select("year", "month", "incident_count", F.col("ranking").cast("int"))


def peak_months_stream(reports: DataFrame, run: StreamRun, available_now: bool = True) -> StreamingQuery:
    """Monthly counts kept as state; each batch ranks the (small) complete
    count table and writes the three busiest months of each year."""
    return _run(monthly_counts(reports), run, "peak_months", finish=_rank_months, available_now=available_now)


def division_distance_stream(
    reports: DataFrame, stations: DataFrame, run: StreamRun, available_now: bool = True
) -> StreamingQuery:
    """Firearm reports per division and their mean distance to the own
    precinct's station, over every row that has arrived.

    The station list is a static side of a stream-static join,
    so arriving reports are never shuffled before the aggregation.
    """
    side = station_positions(stations).select(F.col("prec").alias("area"), "division", "station_lat", "station_lon")
    firearm = located(reports).where(firearm_by_pattern("weapon_used_cd")).select("area", "lat", "lon")
    joined = lookup_join(firearm, side, "area")
    dist = with_geodesic_km(joined, "lat", "lon", "station_lat", "station_lon", out="distance_km")
    per_division = dist.groupBy("division").agg(
        F.count(F.lit(1)).alias("incident_count"), F.avg("distance_km").alias("avg_distance_km")
    )
    return _run(per_division, run, "division_distance", available_now=available_now)


def ingest_reports(reports: DataFrame, dest_dir: str, checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Append every arriving report row to the Parquet table ``dest_dir``."""
    writer = (
        reports.writeStream.format("parquet")
        .outputMode("append")
        .option("path", dest_dir)
        .option("checkpointLocation", checkpoint_dir)
        .queryName("ingest_reports")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()
