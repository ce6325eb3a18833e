"""Forecasts beat repeating the year before, and know nothing filed later."""

import os

import pytest
from pyspark.sql import functions as F

from blotter.plans import forecast
from blotter.sources import crime_reports
from tests.oracle import duck

LAST_YEAR_SQL = """
SELECT area, month(d)::INTEGER AS month, count(*) AS n
FROM (SELECT area, try_strptime(date_occ, '%m/%d/%Y %I:%M:%S %p') AS d
      FROM (SELECT * FROM crimes_2010_2019 UNION ALL SELECT * FROM crimes_2020_present))
WHERE year(d) = 2022 GROUP BY ALL
"""


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_better_than_the_year_before(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    rows = forecast.area_month_forecast(spark, folder).collect()
    before = {r[:2]: r[2] for r in duck(folder).sql(LAST_YEAR_SQL).fetchall()}
    assert len(rows) == 12 * len({r.area for r in rows}) and min(r.predicted_count for r in rows) >= 0
    ours = sum(abs(r.predicted_count - r.incident_count) for r in rows)
    assert ours < sum(abs(before.get((r.area, r.month), 0) - r.incident_count) for r in rows)


def test_later_filings_change_nothing(spark, small):
    reports = crime_reports(spark, small)
    counts = reports.select("area", forecast._month_number("date_occ").alias("at"), forecast._month_number("date_rptd").alias("filed"))
    counts = counts.groupBy("area", "at", "filed").agg(F.count(F.lit(1)).alias("n"))
    july = 2023 * 12 + 6
    changed = counts.withColumn("n", F.when(F.col("filed") >= july, F.col("n") * 9).otherwise(F.col("n")))
    want, got = (
        {(r.area, r.target): r.predicted_count for r in forecast.forecast_months(c, 2023 * 12).collect() if r.target <= july}
        for c in (counts, changed)
    )
    assert want == got and len(want) > 50
