"""Case statuses over time, from the dated versions in the revision log."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.functions import occurrence_time
from blotter.operators import asof_join
from blotter.plans.nearby import OPEN_STATUS
from blotter.session import cut_lineage
from blotter.sources import crime_reports, report_revisions

#: Day whose statuses are reported unless another is asked for.
AUDIT_DAY = dt.date(2020, 1, 1)


def filed_cases(reports: DataFrame) -> DataFrame:
    """(dr_no, area, filed, own_status): every case with its first filing day and the
    first status of its rows in text order."""
    dated = reports.select("dr_no", "area", "status", F.to_date(occurrence_time("date_rptd")).alias("day"))
    return dated.where("day is not null").groupBy("dr_no", "area").agg(
        F.min("day").alias("filed"), F.min("status").alias("own_status")
    )


def dated_versions(revisions: DataFrame) -> DataFrame:
    """(dr_no, revision_id, status, dated): versions with a status and a valid date."""
    versions = revisions.where("status is not null").select(
        "dr_no", "revision_id", "status", F.to_date(occurrence_time("date_rev")).alias("dated")
    )
    return versions.where("dated is not null")


def statuses_on(cases: DataFrame, versions: DataFrame, day: str) -> DataFrame:
    """``cases`` (dr_no, own_status, ...) with ``status`` on the day in column ``day``: that
    of the latest version dated by then, else the case's own."""
    found = asof_join(cases, versions, ["dr_no"], at=day, since="dated", latest="revision_id")
    return found.withColumn(
        "status", F.when(F.col("found").isNotNull(), F.col("found.status")).otherwise(F.col("own_status"))
    ).drop("found")


def backlog(cases: DataFrame, versions: DataFrame) -> DataFrame:
    """(month_end, area, status, case_count) from the first to the last filing month.

    A case is not counted anew for every month: it adds one to its status in the month
    of filing, and moves in the months in which the log has versions of it. Running sums
    of these changes give the counts.
    """
    filing = cases.select("dr_no", "area", "own_status", F.last_day("filed").alias("month_end"))
    moves = filing.withColumnRenamed("month_end", "filed_end").join(
        versions.select("dr_no", F.last_day("dated").alias("month_end")), "dr_no"
    ).where("month_end > filed_end").drop("filed_end")
    stands = statuses_on(filing.unionByName(moves).distinct(), versions, "month_end")
    history = Window.partitionBy("dr_no", "area").orderBy("month_end")
    first = F.row_number().over(history) == 1
    steps = stands.select(
        "month_end", "area", "status", F.lag("status").over(history).alias("before"), first.alias("first")
    )
    left = steps.where("not first").select("month_end", "area", F.col("before").alias("status"), F.lit(-1).alias("change"))
    changes = steps.select("month_end", "area", "status", F.lit(1).alias("change")).unionByName(left)
    changes = cut_lineage(
        changes.groupBy("month_end", "area", "status").agg(F.sum("change").alias("change")), "status-changes"
    )
    span = cases.agg(F.trunc(F.min("filed"), "month").alias("low"), F.last_day(F.max("filed")).alias("high"))
    months = span.where("low is not null").select(
        F.explode(F.expr("sequence(low, high, interval 1 month)")).alias("month")
    ).select(F.last_day("month").alias("month_end"))
    # Every area and status gets every month: a few rows each, whatever the number of cases.
    grid = changes.select("area", "status").distinct().join(months)
    filled = grid.withColumn("change", F.lit(0).cast("long")).unionByName(changes.select("area", "status", "month_end", "change"))
    running = Window.partitionBy("area", "status").orderBy("month_end")
    monthly = filled.groupBy("area", "status", "month_end").agg(F.sum("change").alias("change"))
    counted = monthly.withColumn("case_count", F.sum("change").over(running)).join(months, "month_end", "left_semi")
    return counted.where("case_count > 0").select("month_end", "area", "status", "case_count")


def case_backlog_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many cases of each area stood in each status at every month's end."""
    return backlog(
        cut_lineage(filed_cases(crime_reports(spark, base_dir)), "cases"), dated_versions(report_revisions(spark, base_dir))
    )


def status_on_day(cases: DataFrame, versions: DataFrame, day: dt.date) -> DataFrame:
    """(dr_no, area, status, since): the cases filed by ``day`` as they stood then.

    ``since`` is the date of the version that set the status, or the filing day if no
    version is dated by ``day``. For one day an aggregation does what an as-of join
    does for many, and tasks combine versions before the shuffle.
    """
    latest = F.max(F.struct("revision_id", "status", "dated")).alias("version")
    known = versions.where(F.col("dated") <= F.lit(day)).groupBy("dr_no").agg(latest)
    return cases.where(F.col("filed") <= F.lit(day)).join(known, "dr_no", "left").select(
        "dr_no", "area", F.when(F.col("version").isNull(), F.col("own_status")).otherwise(F.col("version.status")).alias("status"),
        F.coalesce("version.dated", "filed").alias("since"),
    )


def report_status_on_day(spark: SparkSession, base_dir: str, day: dt.date = AUDIT_DAY) -> DataFrame:
    """Every case filed by ``day`` with the status it had on that day, for audits of
    decisions taken then."""
    return status_on_day(filed_cases(crime_reports(spark, base_dir)), dated_versions(report_revisions(spark, base_dir)), day)


def case_durations(reports: DataFrame, revisions: DataFrame) -> DataFrame:
    """(crm_cd, days, closed): how long each case, a report number and crime code, was
    open, or has been so far.

    A case closes with the first version in another status than under investigation, or
    on its filing day if it has no versions and none of its rows is open. Others are
    followed until the last day of the log.
    """
    filed = F.to_date(occurrence_time("date_rptd"))
    still_open = F.col("status").isNull() | (F.col("status") == OPEN_STATUS)
    cases = reports.select("dr_no", "crm_cd", filed.alias("filed"), still_open.alias("open")).where("filed is not null").groupBy(
        "dr_no", "crm_cd"
    ).agg(F.min("filed").alias("filed"), F.max("open").alias("open"))
    ends = dated_versions(revisions).groupBy("dr_no").agg(
        F.lit(True).alias("logged"), F.min(F.when(F.col("status") != OPEN_STATUS, F.col("dated"))).alias("end")
    )
    last = revisions.agg(F.max(F.to_date(occurrence_time("date_rev")))).first()[0]
    end = F.when(F.col("logged"), F.col("end")).when(~F.col("open"), F.col("filed"))
    watched = cases.join(ends, "dr_no", "left").select("crm_cd", "filed", end.alias("end"))
    days = F.date_diff(F.coalesce("end", F.lit(last).cast("date"), "filed"), "filed")
    return watched.select("crm_cd", F.greatest(days, F.lit(0)).alias("days"), F.col("end").isNotNull().alias("closed"))


def share_open(durations: DataFrame) -> DataFrame:
    """(crm_cd, days, at_risk, closed_count, open_share): the Kaplan-Meier estimate.

    Cases that are still open count as long as they were followed. Durations are counted
    first, so that a common crime code is a few thousand rows at most.
    """
    counts = durations.groupBy("crm_cd", "days").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("closed").alias("closed_count")
    )
    longest_first = Window.partitionBy("crm_cd").orderBy(F.desc("days"))
    steps = counts.withColumn("at_risk", F.sum("n").over(longest_first)).where("closed_count > 0")
    shares = F.product(1 - F.col("closed_count") / F.col("at_risk")).over(Window.partitionBy("crm_cd").orderBy("days"))
    return steps.select("crm_cd", "days", "at_risk", "closed_count", shares.alias("open_share"))


def case_clearance_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per crime code, the share of cases still open after any number of days."""
    return share_open(case_durations(crime_reports(spark, base_dir), report_revisions(spark, base_dir)))


CASE_CLEARANCE_CURVE_SQL = """
WITH v AS (SELECT dr_no, status, try_strptime(date_rev, '%m/%d/%Y %I:%M:%S %p')::DATE AS d FROM report_revisions),
c AS (SELECT dr_no, crm_cd, min(day) AS filed, bool_or(status IS NULL OR status = 'IC') AS open
      FROM (SELECT *, try_strptime(date_rptd, '%m/%d/%Y %I:%M:%S %p')::DATE AS day
            FROM (SELECT * FROM crimes_2010_2019 UNION ALL SELECT * FROM crimes_2020_present))
      WHERE day IS NOT NULL GROUP BY ALL),
e AS (SELECT c.*, (SELECT count(*) FROM v WHERE v.dr_no = c.dr_no AND status IS NOT NULL AND d IS NOT NULL) AS versions,
             (SELECT min(d) FROM v WHERE v.dr_no = c.dr_no AND status <> 'IC') AS ended FROM c),
t AS (SELECT crm_cd, CASE WHEN versions > 0 THEN ended WHEN NOT open THEN filed END AS ended, filed FROM e),
l AS (SELECT crm_cd, ended IS NOT NULL AS closed,
             greatest(0, coalesce(ended, (SELECT max(d) FROM v), filed) - filed)::INTEGER AS days FROM t),
r AS (SELECT a.crm_cd, a.days, (SELECT count(*) FROM l b WHERE b.crm_cd = a.crm_cd AND b.days >= a.days) AS at_risk,
             count(*) AS closed_count FROM l a WHERE closed GROUP BY ALL)
SELECT *, product(1 - closed_count / at_risk) OVER (PARTITION BY crm_cd ORDER BY days) AS open_share FROM r
"""

# The backlog as SQL (DuckDB dialect), looking up every case in every month.
CASE_BACKLOG_BY_MONTH_SQL = """
WITH c AS (
  SELECT dr_no, area, min(day) AS filed, min(status) AS own
  FROM (SELECT *, try_strptime(date_rptd, '%m/%d/%Y %I:%M:%S %p')::DATE AS day
        FROM (SELECT * FROM crimes_2010_2019 UNION ALL SELECT * FROM crimes_2020_present))
  WHERE day IS NOT NULL GROUP BY ALL),
v AS (SELECT *, try_strptime(date_rev, '%m/%d/%Y %I:%M:%S %p')::DATE AS dated FROM report_revisions WHERE status IS NOT NULL),
m AS (SELECT last_day(unnest(generate_series(date_trunc('month', min(filed)), max(filed), INTERVAL 1 MONTH))::DATE) AS month_end
      FROM c),
s AS (SELECT m.month_end, c.dr_no, c.area, any_value(c.own) AS own, max(v.revision_id) AS latest,
             arg_max(v.status, v.revision_id) AS status
      FROM m JOIN c ON c.filed <= m.month_end LEFT JOIN v ON v.dr_no = c.dr_no AND v.dated <= m.month_end GROUP BY ALL)
SELECT month_end, area, CASE WHEN latest IS NULL THEN own ELSE status END AS status, count(*) AS case_count FROM s GROUP BY ALL
"""

#: Statuses on AUDIT_DAY.
REPORT_STATUS_ON_DAY_SQL = """
WITH filed AS (
    SELECT dr_no, area, MIN(day) AS filed, MIN(status) AS own_status
    FROM (
        SELECT dr_no, area, status, CAST(TRY_STRPTIME(date_rptd, '%m/%d/%Y %I:%M:%S %p') AS DATE) AS day
        FROM (SELECT * FROM crimes_2010_2019 UNION ALL SELECT * FROM crimes_2020_present)
    )
    WHERE day IS NOT NULL GROUP BY dr_no, area
), versions AS (
    SELECT dr_no, status, CAST(TRY_STRPTIME(date_rev, '%m/%d/%Y %I:%M:%S %p') AS DATE) AS dated,
           ROW_NUMBER() OVER (PARTITION BY dr_no ORDER BY revision_id DESC) AS nth
    FROM report_revisions
    WHERE status IS NOT NULL AND TRY_STRPTIME(date_rev, '%m/%d/%Y %I:%M:%S %p') <= DATE '2020-01-01'
)
SELECT f.dr_no, area, CASE WHEN v.dr_no IS NULL THEN own_status ELSE v.status END AS status,
       COALESCE(dated, filed) AS since
FROM filed f LEFT JOIN versions v ON v.dr_no = f.dr_no AND nth = 1
WHERE filed <= DATE '2020-01-01'
"""
