"""Every analysis against its DuckDB statement, on the small tables and on
the odd tables (NULLs, repeated rows, repeated keys)."""

from pathlib import Path

import pytest

from blotter.plans import (
    day_parts, distance, income, reports, stations,
)
from tests.oracle import assert_same_rows, duck


@pytest.mark.parametrize("strategy", ["broadcast", "merge", "shuffle_hash", "shuffle_replicate_nl"])
def test_zip_join_strategies_agree(spark, odd, strategy):
    df = income.zip_join_by_strategy(spark, odd, strategy)
    assert_same_rows(df, duck(odd), income.REPORTS_WITH_ZIP_INCOME_SQL)
    plan = df._jdf.queryExecution().executedPlan().toString()
    expected = {
        "broadcast": "BroadcastHashJoin",
        "merge": "SortMergeJoin",
        "shuffle_hash": "ShuffledHashJoin",
        "shuffle_replicate_nl": "CartesianProduct",
    }[strategy]
    assert expected in plan


def test_unknown_strategy_rejected(spark, odd):
    with pytest.raises(ValueError):
        income.zip_join_by_strategy(spark, odd, "nested_loop")


def test_sorted_outputs(spark, small):
    rows = day_parts.street_day_parts(spark, small).collect()
    keys = [(-r.incident_count, r.day_part) for r in rows]
    assert keys == sorted(keys)
    rows = distance.division_firearm_distance(spark, small).collect()
    keys = [(-r.incident_count, r.division) for r in rows]
    assert keys == sorted(keys)


def test_firearm_preview_is_first_rows(spark, small):
    full = stations.firearm_station_lookup(spark, small).collect()

    def key(r):
        return tuple((v is not None, v) for v in r)

    want = sorted(full, key=key)[:10]
    got = stations.firearm_station_preview(spark, small).collect()
    assert [tuple(r) for r in got] == [tuple(r) for r in want]


def test_left_lookup_keeps_every_firearm_report(spark, odd):
    left = stations.firearm_station_lookup_left(spark, odd).count()
    firearm = reports.firearm_reports_prefix(spark, odd).count()
    assert left == firearm


def test_dates_split_valid_rows_from_quarantined(spark, odd, scratch):
    table = reports.crime_reports(spark, odd, with_extract=True)
    valid, invalid = reports.split_by_date(table, f"{scratch}/quarantine")
    assert valid.columns == table.columns
    dated = f"""SELECT * FROM ({reports.REPORTS_WITH_EXTRACT_SQL})
        WHERE try_strptime(date_occ, '%m/%d/%Y %I:%M:%S %p') IS NOT NULL"""
    assert_same_rows(valid, duck(odd), dated)
    assert_same_rows(invalid, duck(odd), reports.INVALID_DATES_SQL)


def test_enriched_files_follow_the_data(spark, odd, scratch):
    """Many input partitions don't give many files, and a large year is split."""

    def files_per_year(folder):
        return [len(list(year.glob("*.parquet"))) for year in Path(folder).glob("occ_year=*")]

    distance.crime_reports_enriched(spark, odd, f"{scratch}/few")
    assert max(files_per_year(f"{scratch}/few")) == 1
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "16k")
    try:
        distance.crime_reports_enriched(spark, odd, f"{scratch}/split")
    finally:
        spark.conf.set(size, before)
    assert max(files_per_year(f"{scratch}/split")) > 1
