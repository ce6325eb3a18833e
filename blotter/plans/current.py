"""The current report table, kept up to date batch by batch.

The table is stored by report year. A batch of status revisions changes few reports, so
only the years of those reports are written again. Beside the table lie the versions that
each change applied, because a version can arrive after a later one of the same report,
which then still counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter.functions import occurrence_year
from blotter.plans.revisions import with_latest_status
from blotter.schemas import CRIME_SCHEMA
from blotter.sources.parts import commits, in_parts, new_change, read_parts, replace_parts

STORED_SCHEMA = T.StructType([*CRIME_SCHEMA.fields, T.StructField("report_year", T.IntegerType())])
_VERSION = ["dr_no", "revision_id", "status", "status_desc"]
# Up to so many new versions, a list of their report numbers is small enough for every task.
_SHORT_BATCH = 100_000


def _last_versions(revisions: DataFrame) -> DataFrame:
    """The latest version with a status of each report number."""
    last = F.max_by(F.struct(*_VERSION[1:]), "revision_id").alias("last")
    return revisions.where("status is not null and dr_no is not null").groupBy("dr_no").agg(last).select("dr_no", "last.*")


def _with_year(reports: DataFrame) -> DataFrame:
    return reports.withColumn("report_year", occurrence_year("date_rptd"))


def current_reports(spark: SparkSession, root: str) -> DataFrame:
    """The stored table: the report columns and ``report_year``."""
    return read_parts(spark, root, STORED_SCHEMA, "report_year")


def start_current_reports(reports: DataFrame, revisions: DataFrame, root: str) -> None:
    """Store ``reports`` under ``root`` with the latest status in ``revisions``, exact
    repeats removed."""
    change = new_change()
    _last_versions(revisions).write.parquet(f"{root}/versions/{change}")
    applied = reports.sparkSession.read.parquet(f"{root}/versions/{change}")
    years = [r[0] for r in _with_year(reports.select("date_rptd")).select("report_year").distinct().collect()]
    replace_parts(_with_year(with_latest_status(reports, applied)), root, "report_year", years, change, first=True)


def _with_versions(stored: DataFrame, applied: DataFrame) -> DataFrame:
    """Stored rows with the statuses in ``applied``, exact repeats removed.

    Only rows of revised reports can have become equal. The others are not shuffled to
    look for repeats, unless the batch is so long that finding them would shuffle them too.
    """
    if applied.count() > _SHORT_BATCH:
        return _with_year(with_latest_status(stored, applied))
    revised, others = (stored.join(applied.select("dr_no"), "dr_no", how) for how in ("left_semi", "left_anti"))
    return _with_year(with_latest_status(revised, applied)).unionByName(others)


def merge_revisions(spark: SparkSession, revisions: DataFrame, root: str) -> list[int | None]:
    """Bring the stored table up to date with a batch of revisions; returns the report
    years that were written again. The result equals a table built from all batches at
    once, in whatever order they come, and a batch merged twice changes nothing."""
    change = new_change()
    before = spark.read.parquet(*[f"{root}/versions/{c['change']}" for c in commits(spark, root)])
    batch = _last_versions(revisions)
    known = before.join(batch.select("dr_no"), "dr_no", "left_semi").groupBy("dr_no").agg(F.max("revision_id").alias("known"))
    newer = batch.join(known, "dr_no", "left").where("known is null or revision_id > known")
    newer.select(_VERSION).write.parquet(f"{root}/versions/{change}")
    applied = spark.read.parquet(f"{root}/versions/{change}")

    table = current_reports(spark, root)
    touched = table.select("dr_no", "report_year", "status", "status_desc").join(
        applied.select("dr_no", F.col("status").alias("new_status"), F.col("status_desc").alias("new_desc")), "dr_no"
    ).where("not (status <=> new_status and status_desc <=> new_desc)")
    years = [r[0] for r in touched.select("report_year").distinct().collect()]
    replace_parts(_with_versions(table.where(in_parts("report_year", years)), applied), root, "report_year", years, change)
    return years
