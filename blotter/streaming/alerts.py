"""Alerts on blocks with unusually many reports, while report files keep arriving.

The stream removes repeated reports; its state is spread by report, so a busy block is no
bottleneck. Each micro-batch then adds its reports to stored daily counts and judges the
blocks that it touched anew, over all their days. So a late file corrects what was said
before, and the order of files never matters. Every so often a batch stores all counts and
alerts again, after which older ones are no longer read.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from blotter.functions import occurrence_time
from blotter.plans.reports import located
from blotter.streaming.jobs import StreamRun

# A day is compared with the year before: its own 14 days, and 26 times 14 days before them.
RECENT_DAYS = 14
USUAL_PERIODS = 26
LEAST_RECENT = 3
SURGE_FACTOR = 3
# The first day that has enough reports before it.
FIRST_ALERT_DAY = dt.date(2011, 2, 1)

# Batches after which all counts and alerts are stored again.
WHOLE_EVERY = 50

_BLOCK = ["lat", "lon"]


def surge_alerts(daily: DataFrame, first_day: dt.date = FIRST_ALERT_DAY) -> DataFrame:
    """(lat, lon, alert_day, recent_count, usual_count) from (lat, lon, day, n).

    A day exceeds if its block had at least ``LEAST_RECENT`` reports in the 14 days up to
    it, and more than ``SURGE_FACTOR`` times as many as usual. It is an alert if no other
    day of the 14 before it exceeds: one alert for each episode.
    """
    by_day = Window.partitionBy(*_BLOCK).orderBy(F.unix_date("day"))
    recent = F.sum("n").over(by_day.rangeBetween(1 - RECENT_DAYS, 0))
    usual = F.sum("n").over(by_day.rangeBetween(1 - RECENT_DAYS * (USUAL_PERIODS + 1), -RECENT_DAYS))
    counted = daily.select(
        *_BLOCK, "day", recent.alias("recent_count"), (F.coalesce(usual, F.lit(0)) / USUAL_PERIODS).alias("usual_count")
    )
    exceeding = counted.where(
        (F.col("day") >= F.lit(first_day)) & (F.col("recent_count") >= LEAST_RECENT)
        & (F.col("recent_count") > SURGE_FACTOR * F.col("usual_count"))
    )
    previous = F.lag("day").over(by_day)
    return exceeding.withColumn("previous", previous).where(
        F.col("previous").isNull() | (F.date_diff("day", "previous") > RECENT_DAYS)
    ).select(*_BLOCK, F.col("day").alias("alert_day"), "recent_count", "usual_count")


def _stored(spark: SparkSession, root: str, name: str, before: int | None = None) -> DataFrame:
    """What complete batches stored, from the last whole one on."""
    done = spark.read.parquet(f"{root}/complete")
    if before is not None:
        done = done.where(F.col("batch") < before)
    # A batch that ran twice stored the same rows twice; one of the two counts.
    rows = done.groupBy("batch").agg(F.min("attempt").alias("attempt"), F.first("whole").alias("whole")).collect()
    start = max((r["batch"] for r in rows if r["whole"]), default=0)
    return spark.read.parquet(*[f"{root}/{name}/{r['attempt']}" for r in rows if r["batch"] >= start])


def _store_batch(result_dir: str, first_day: dt.date):
    root = result_dir.rstrip("/")

    def store(reports: DataFrame, batch: int) -> None:
        spark, attempt, whole = reports.sparkSession, uuid.uuid4().hex, batch % WHOLE_EVERY == 0
        arrived = f"{root}/{'arrived' if whole else 'days'}/{attempt}"
        reports.groupBy(*_BLOCK, "day").agg(F.count(F.lit(1)).alias("n")).write.parquet(arrived)
        new = spark.read.parquet(arrived)
        days = new
        if batch > 0:
            days = days.unionByName(_stored(spark, root, "days", before=batch))
        if whole:
            days.groupBy(*_BLOCK, "day").agg(F.sum("n").alias("n")).write.parquet(f"{root}/days/{attempt}")
        else:
            days = days.join(new.select(*_BLOCK).distinct(), _BLOCK, "left_semi")
        daily = days.groupBy(*_BLOCK, "day").agg(F.sum("n").alias("n"))
        alert = F.struct("alert_day", "recent_count", "usual_count")
        # Blocks without alerts are listed too: late reports can undo an alert.
        judged = daily.select(*_BLOCK).distinct().join(surge_alerts(daily, first_day), _BLOCK, "left").groupBy(*_BLOCK).agg(
            F.collect_list(F.when(F.col("alert_day").isNotNull(), alert)).alias("alerts")
        )
        judged.withColumn("batch", F.lit(batch)).write.parquet(f"{root}/alerts/{attempt}")
        done = spark.createDataFrame([(batch, attempt, whole)], "batch long, attempt string, whole boolean")
        done.coalesce(1).write.mode("append").parquet(f"{root}/complete")

    return store


def block_alert_stream(
    reports: DataFrame,
    run: StreamRun,
    first_day: dt.date = FIRST_ALERT_DAY,
    late_days: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep the alerts of all blocks current; read them with :func:`current_alerts`.

    Reports count once for each number, day and position, without invalid days. With
    ``late_days``, the stream forgets reports that are so many days older than the newest
    one, and ignores those that arrive later than that; else it takes every late report.
    """
    day = F.to_date(occurrence_time("date_rptd"))
    dated = located(reports).select("dr_no", *_BLOCK, day.cast("timestamp").alias("reported")).where("reported is not null")
    if late_days is not None:
        dated = dated.withWatermark("reported", f"{late_days} days")
    once = dated.dropDuplicates(["dr_no", *_BLOCK, "reported"]).select("dr_no", *_BLOCK, F.to_date("reported").alias("day"))
    writer = (
        once.writeStream.option("checkpointLocation", run.checkpoint_dir)
        .queryName("block_alerts")
        .foreachBatch(_store_batch(run.result_dir, first_day))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def current_alerts(spark: SparkSession, result_dir: str) -> DataFrame:
    """(lat, lon, alert_day, recent_count, usual_count) by all reports that have arrived."""
    newest = _stored(spark, result_dir.rstrip("/"), "alerts").groupBy(*_BLOCK).agg(F.max_by("alerts", "batch").alias("alerts"))
    return newest.select(*_BLOCK, F.inline("alerts"))
