"""Streaming jobs over files arriving in a folder, stopped and restarted on
the same checkpoint: the final result equals the batch job's, each row
counted once."""

import os
import shutil
import time

from blotter.plans import day_parts, distance, peak_months
from blotter.sources import crime_reports, read_table
from blotter.streaming import (
    StreamRun,
    division_distance_stream,
    ingest_reports,
    latest_result,
    peak_months_stream,
    report_stream,
    street_day_parts_stream,
)
from tests.oracle import rows_of_spark


def staged(spark, folder, scratch, files=6):
    """Both extracts of ``folder`` as ``files`` Parquet files in a staging folder."""
    stage = os.path.join(scratch, "stage")
    crime_reports(spark, folder).repartition(files).write.parquet(stage)
    return sorted(os.path.join(stage, n) for n in os.listdir(stage) if n.endswith(".parquet"))


def arrive(files, watched):
    os.makedirs(watched, exist_ok=True)
    for f in files:
        shutil.move(f, os.path.join(watched, os.path.basename(f)))


def run_in_two_phases(spark, files, watched, start):
    half = len(files) // 2
    for part in (files[:half], files[half:]):
        arrive(part, watched)
        q = start(report_stream(spark, watched))
        q.awaitTermination()
        assert q.exception() is None


def test_aggregating_streams_equal_batch(spark, odd, scratch):
    files = staged(spark, odd, scratch)
    watched = os.path.join(scratch, "in")
    runs = {n: StreamRun(os.path.join(scratch, f"{n}-cp"), os.path.join(scratch, f"{n}-out")) for n in ("dp", "pm", "dd")}
    stations = read_table(spark, odd, "police_stations")

    def start_all(stream):
        queries = [
            street_day_parts_stream(stream, runs["dp"]),
            peak_months_stream(stream, runs["pm"]),
            division_distance_stream(stream, stations, runs["dd"]),
        ]
        for q in queries[:-1]:
            q.awaitTermination()
        return queries[-1]

    run_in_two_phases(spark, files, watched, start_all)
    pairs = [
        (latest_result(spark, runs["dp"].result_dir), day_parts.street_day_parts(spark, odd)),
        (latest_result(spark, runs["pm"].result_dir), peak_months.peak_months_dense(spark, odd)),
    ]
    for got, want in pairs:
        assert rows_of_spark(got, want.columns) == rows_of_spark(want, want.columns)
    got = {r.division: r for r in latest_result(spark, runs["dd"].result_dir).collect()}
    want = {r.division: r for r in distance.division_firearm_distance(spark, odd).collect()}
    assert set(got) == set(want)
    for k, w in want.items():
        assert got[k].incident_count == w.incident_count
        assert abs(got[k].avg_distance_km - w.avg_distance_km) < 1e-9


def test_ingest_survives_a_stop_mid_stream(spark, odd, scratch):
    files = staged(spark, odd, scratch, files=8)
    watched = os.path.join(scratch, "in")
    dest, checkpoint = os.path.join(scratch, "table"), os.path.join(scratch, "cp")
    arrive(files[:5], watched)
    # A continuously triggered run, stopped while files may still be pending.
    q = ingest_reports(report_stream(spark, watched), dest, checkpoint, available_now=False)
    deadline = time.time() + 120
    while time.time() < deadline and not q.recentProgress:
        time.sleep(0.5)
    q.stop()
    arrive(files[5:], watched)
    q = ingest_reports(report_stream(spark, watched), dest, checkpoint)
    q.awaitTermination()
    got = spark.read.parquet(dest)
    want = crime_reports(spark, odd)
    assert rows_of_spark(got, want.columns) == rows_of_spark(want, want.columns)


def test_only_complete_results_are_read(spark, scratch):
    for batch, attempt, value in ((8, "old", 1), (9, "whole", 2), (9, "a-part", 3), (10, "part", 4)):
        spark.createDataFrame([(value,)], "n int").write.parquet(f"{scratch}/batch={batch}/attempt={attempt}")
    done = spark.createDataFrame([(8, "old"), (9, "whole")], "batch long, attempt string")
    done.write.parquet(f"{scratch}/complete")
    assert [r.n for r in latest_result(spark, scratch).collect()] == [2]
