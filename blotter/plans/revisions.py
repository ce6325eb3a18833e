"""Case statuses brought up to date from the revision log.

The log holds one row per version of a report's case status. A larger
``revision_id`` is the later version, whatever the row order or ``date_rev``;
versions without a status are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.functions import occurrence_time
from blotter.operators import lookup_join
from blotter.schemas import CRIME_COLUMNS
from blotter.session import work_dir
from blotter.sources import crime_reports, report_revisions


def latest_statuses(revisions: DataFrame) -> DataFrame:
    """(dr_no, latest): the last version's status and status_desc as a struct."""
    return revisions.where(F.col("status").isNotNull()).groupBy("dr_no").agg(
        F.max_by(F.struct("status", "status_desc"), "revision_id").alias("latest")
    )


def with_latest_status(reports: DataFrame, revisions: DataFrame) -> DataFrame:
    """Reports with their latest logged status, exact repeats removed.

    Reports without a logged status keep their own. When the log is too long to
    broadcast, the join distributes the reports by number, and removing repeats
    needs no further shuffle.
    """
    joined = lookup_join(reports, latest_statuses(revisions), "dr_no", how="left")
    updated = {
        c: F.when(F.col("latest").isNotNull(), F.col("latest")[c]).otherwise(F.col(c)).alias(c)
        for c in ("status", "status_desc")
    }
    return joined.select(*[updated.get(c, F.col(c)) for c in CRIME_COLUMNS]).distinct()


def status_replacements(revisions: DataFrame) -> DataFrame:
    """(dr_no, old_status, new_status, days): one row per change of a report's
    status. ``days`` is NULL when either version has no valid date."""
    history = Window.partitionBy("dr_no").orderBy("revision_id")
    versions = revisions.where(F.col("status").isNotNull()).select(
        "dr_no", "revision_id", "status", F.to_date(occurrence_time("date_rev")).alias("day")
    )
    before = versions.withColumn("before", F.lag("status").over(history))
    changes = before.where(F.col("before").isNull() | (F.col("before") != F.col("status")))
    replaced = changes.withColumn("old_day", F.lag("day").over(history))
    # The version just before a change has the status that the last change set.
    return replaced.where(F.col("before").isNotNull()).select(
        "dr_no",
        F.col("before").alias("old_status"),
        F.col("status").alias("new_status"),
        F.date_diff("day", "old_day").alias("days"),
    )


# ---------------------------------------------------------------------------
# Jobs over a folder of input tables


def crime_reports_current(spark: SparkSession, base_dir: str, dest: str | None = None) -> DataFrame:
    """Write the current report table to ``dest`` (a fresh folder under the
    checkpoint root if not given) and return it read back."""
    path = dest or work_dir(spark, "reports-current")
    current = with_latest_status(crime_reports(spark, base_dir), report_revisions(spark, base_dir))
    current.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def status_revision_order(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often each status replaced another, in how many reports and after
    how many days on average.

    Changes are counted per report first, which needs no shuffle beyond the one
    that orders each report's versions.
    """
    per_report = status_replacements(report_revisions(spark, base_dir)).groupBy(
        "dr_no", "old_status", "new_status"
    ).agg(F.count(F.lit(1)).alias("n"), F.sum("days").alias("days"), F.count("days").alias("dated"))
    return per_report.groupBy("old_status", "new_status").agg(
        F.sum("n").alias("replacement_count"),
        F.count(F.lit(1)).alias("report_count"),
        F.try_divide(F.sum("days"), F.sum("dated")).alias("mean_days"),
    )


# ---------------------------------------------------------------------------
# The same results as SQL (DuckDB dialect) over views named like the input
# tables, for checking the jobs above.

CRIME_REPORTS_CURRENT_SQL = """
SELECT DISTINCT r.* REPLACE (
  CASE WHEN v.dr_no IS NULL THEN r.status ELSE v.status END AS status,
  CASE WHEN v.dr_no IS NULL THEN r.status_desc ELSE v.status_desc END AS status_desc)
FROM (SELECT * FROM crimes_2010_2019 UNION ALL SELECT * FROM crimes_2020_present) r
LEFT JOIN (SELECT * FROM report_revisions WHERE status IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY dr_no ORDER BY revision_id DESC) = 1) v ON r.dr_no = v.dr_no
"""

STATUS_REVISION_ORDER_SQL = """
WITH versions AS (
  SELECT dr_no, revision_id, status, CAST(try_strptime(date_rev, '%m/%d/%Y %I:%M:%S %p') AS DATE) AS day,
         lag(status) OVER (PARTITION BY dr_no ORDER BY revision_id) AS previous
  FROM report_revisions WHERE status IS NOT NULL),
kept AS (
  SELECT *, lag(status) OVER w AS old_status, lag(day) OVER w AS old_day
  FROM versions WHERE previous IS DISTINCT FROM status WINDOW w AS (PARTITION BY dr_no ORDER BY revision_id))
SELECT old_status, status AS new_status, count(*) AS replacement_count, count(DISTINCT dr_no) AS report_count,
       avg(day - old_day) AS mean_days
FROM kept WHERE old_status IS NOT NULL GROUP BY ALL
"""
