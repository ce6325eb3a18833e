"""Column builders on small rows built here, including odd values."""

import datetime as dt

from pyspark.sql import functions as F

from blotter.functions import (
    day_part,
    descent_label,
    firearm_by_pattern,
    firearm_by_prefix,
    integer_key,
    money_to_int,
    occurrence_month,
    occurrence_time,
    occurrence_year,
    zip5,
)
from blotter.functions.dates import text_year, text_year_int


def values(spark, data, schema, expr):
    df = spark.createDataFrame([(v,) for v in data], schema)
    return [r[0] for r in df.select(expr).collect()]


def test_day_part_bounds(spark):
    times = [499, 500, 1159, 1200, 1659, 1700, 2059, 2100, 2359, 0, -5, 2400, 9999, None]
    got = values(spark, times, "t int", day_part("t"))
    assert got == [
        "Night", "Morning", "Morning", "Afternoon", "Afternoon", "Evening", "Evening",
        "Night", "Night", "Night", "Night", "Night", "Night", "Night",
    ]


def test_money_text(spark):
    texts = ["$33,887", "33,887", "$1,234,567", "---", "$12.50", None, "$", " $5 "]
    assert values(spark, texts, "m string", money_to_int("m")) == [33887, 33887, 1234567, None, None, None, None, 5]


def test_occurrence_dates(spark):
    texts = [
        "03/29/2012 12:00:00 AM",
        "12/31/2024 12:00:00 AM",
        "2012-03-29",
        "02/30/2015 12:00:00 AM",
        "13/01/2015 12:00:00 AM",
        None,
    ]
    assert values(spark, texts, "d string", occurrence_time("d")) == [
        dt.datetime(2012, 3, 29), dt.datetime(2024, 12, 31), None, None, None, None,
    ]
    assert values(spark, texts, "d string", occurrence_year("d")) == [2012, 2024, None, None, None, None]
    assert values(spark, texts, "d string", occurrence_month("d")) == [3, 12, None, None, None, None]
    # The text year is read without parsing: an impossible day still has a year.
    assert values(spark, texts, "d string", text_year("d")) == ["2012", "2024", "3-29", "2015", "2015", None]
    assert values(spark, texts, "d string", text_year_int("d")) == [2012, 2024, None, 2015, 2015, None]


def test_firearm_rules(spark):
    codes = [15, 102, 1000, 2100, 210, 1, 199, None]
    assert values(spark, codes, "w int", firearm_by_prefix("w")) == [True, True, True, False, False, True, True, False]
    assert values(spark, codes, "w int", firearm_by_pattern("w")) == [False, True, True, True, False, False, True, False]


def test_descent_labels(spark):
    codes = ["H", "W", "X", "Z", "h", "-", None]
    assert values(spark, codes, "c string", descent_label("c")) == [
        "Hispanic/Latin/Mexican", "White", "Unknown", "Asian Indian", "h", "-", None,
    ]


def test_zip_text(spark):
    zips = ["90123-4567", "90001", " 90001", "90001 ", "n/a", None]
    assert values(spark, zips, "z string", zip5("z")) == ["90123", "90001", " 9000", "90001", "n/a", None]
    assert values(spark, zips, "z string", integer_key("z")) == [None, 90001, 90001, 90001, None, None]


def test_no_python_workers(spark):
    df = spark.createDataFrame([(1200, "H", "$1,000", 102)], "t int, c string, m string, w int")
    out = df.select(day_part("t"), descent_label("c"), money_to_int("m"), firearm_by_pattern("w"), F.lit(1))
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_age_bands(spark):
    from blotter.plans.profiles import age_band

    ages = [-2, 0, None, 1, 17, 18, 24, 25, 64, 65, 120]
    assert values(spark, ages, "vict_age int", age_band("vict_age")) == [
        None, None, None, "0-17", "0-17", "18-24", "18-24", "25-34", "55-64", "65+", "65+",
    ]
