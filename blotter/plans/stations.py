"""Firearm reports and their precinct's police station.

The station list is a short, fixed list (one building per precinct, a couple
of dozen rows); Spark measures and broadcasts it, so the report table streams
past without a shuffle. Two firearm rules exist: the
station-join jobs count a weapon code whose text starts with 1, the distance
jobs one that contains a 1 followed by two digits.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions import firearm_by_prefix
from blotter.functions.geo import lambert_to_latlon
from blotter.operators import latest_per_key, lookup_join
from blotter.sources import crime_reports, police_stations, read_csv_fields

STATION_COLUMNS = ["division", "x", "y"]

# Field positions of report and station files read as untyped text.
REPORT_FIELDS = {"area": 4, "weapon": 16, "lat": 26, "lon": 27}
STATION_FIELDS = {"division": 1, "prec": 3, "x": 4, "y": 5}


def latest_stations(stations: DataFrame) -> DataFrame:
    """One row per precinct: the one with the largest fid (the later line)."""
    return latest_per_key(stations, ["prec"], "fid")


def reprojected(stations: DataFrame) -> DataFrame:
    """Stations with ``lat``/``lon`` (degrees) from their state-plane x, y."""
    pos = lambert_to_latlon("x", "y")
    return stations.withColumn("lat", pos["lat"]).withColumn("lon", pos["lon"])


def firearm_reports(reports: DataFrame) -> DataFrame:
    return reports.where(firearm_by_prefix("weapon_used_cd"))


def attach_station(reports: DataFrame, stations: DataFrame, how: str = "inner", extra: Sequence[str] = ()) -> DataFrame:
    """Reports joined on area = prec (as integers) to the given station rows."""
    side = stations.select(F.col("prec").alias("area"), *STATION_COLUMNS)
    joined = lookup_join(reports.select("area", *extra, "lat", "lon"), side, "area", how=how)
    return joined.select("area", *extra, "lat", "lon", *STATION_COLUMNS)


def firearm_station_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Firearm reports with their precinct's latest station; others dropped."""
    reports = firearm_reports(crime_reports(spark, base_dir))
    return attach_station(reports, latest_stations(police_stations(spark, base_dir)))


def firearm_station_lookup_left(spark: SparkSession, base_dir: str) -> DataFrame:
    """As :func:`firearm_station_lookup`, keeping reports of areas without a
    station (NULL station columns)."""
    reports = firearm_reports(crime_reports(spark, base_dir))
    return attach_station(reports, latest_stations(police_stations(spark, base_dir)), how="left")


def firearm_station_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Firearm reports paired with every station row of their precinct."""
    reports = firearm_reports(crime_reports(spark, base_dir)).withColumnRenamed("weapon_used_cd", "weapon_code")
    return attach_station(reports, police_stations(spark, base_dir), extra=("weapon_code",))


def firearm_station_preview(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """The first ``n`` lookup rows by (area, lat, lon, division, x, y), NULLs
    first. Spark keeps the best n per partition before merging."""
    rows = firearm_station_lookup(spark, base_dir)
    order = [F.col(c).asc_nulls_first() for c in ("area", "lat", "lon", "division", "x", "y")]
    return rows.orderBy(*order).limit(n)


def firearm_fields(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """(area, weapon_code, lat, lon) of the firearm reports in CSV files, read as
    one input of untyped fields. A report is one when its weapon field is
    non-empty and starts with 1."""
    reports = read_csv_fields(spark, paths, REPORT_FIELDS)
    return reports.where(F.col("weapon").startswith("1")).select(
        F.col("area").try_cast("int").alias("area"),
        F.col("weapon").try_cast("int").alias("weapon_code"),
        F.col("lat").try_cast("double").alias("lat"),
        F.col("lon").try_cast("double").alias("lon"),
    )


def station_fields(spark: SparkSession, path: str) -> DataFrame:
    """(prec, division, x, y) per line of a station CSV file."""
    return read_csv_fields(spark, path, STATION_FIELDS).select(
        F.col("prec").try_cast("int").alias("prec"),
        "division",
        F.col("x").try_cast("double").alias("x"),
        F.col("y").try_cast("double").alias("y"),
    )


def firearm_station_lookup_from_csv(
    spark: SparkSession, report_paths: Sequence[str], station_path: str
) -> DataFrame:
    """The station lookup over CSV files read as untyped fields by position.

    The station file (one file, or a folder holding one) is read in line order
    and, per precinct, only its last line counts.
    """
    # The id increases with the position in the file: the line order.
    lines = station_fields(spark, station_path).withColumn("line", F.monotonically_increasing_id())
    return attach_station(firearm_fields(spark, report_paths), latest_per_key(lines, ["prec"], "line"))


def firearm_station_pairs_from_csv(
    spark: SparkSession, report_paths: Sequence[str], station_path: str
) -> DataFrame:
    """:func:`firearm_station_pairs` over CSV files read as untyped fields."""
    return attach_station(
        firearm_fields(spark, report_paths), station_fields(spark, station_path), extra=("weapon_code",)
    )


def firearm_share_per_area(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per area: reports, firearm reports (prefix rule) and their share."""
    counts = crime_reports(spark, base_dir).groupBy("area").agg(
        F.count(F.lit(1)).alias("report_count"),
        F.count_if(firearm_by_prefix("weapon_used_cd")).alias("firearm_count"),
    )
    return counts.withColumn("firearm_share", F.col("firearm_count") / F.col("report_count"))


def stations_latest_per_precinct(spark: SparkSession, base_dir: str) -> DataFrame:
    return latest_stations(police_stations(spark, base_dir)).select("prec", "fid", "division", "location", "x", "y")


def stations_reprojected(spark: SparkSession, base_dir: str) -> DataFrame:
    return reprojected(police_stations(spark, base_dir)).select("fid", "prec", "division", "lat", "lon")


# ---------------------------------------------------------------------------
# The same results as SQL (DuckDB dialect) over views named like the input
# tables, for checking the jobs above.

_REPORTS = "(SELECT * FROM crimes_2010_2019 UNION ALL SELECT * FROM crimes_2020_present)"
_LATEST = "(SELECT * FROM police_stations QUALIFY row_number() OVER (PARTITION BY prec ORDER BY fid DESC) = 1)"
_FIREARM = f"(SELECT * FROM {_REPORTS} WHERE starts_with(CAST(weapon_used_cd AS VARCHAR), '1'))"

FIREARM_STATION_LOOKUP_SQL = f"""
SELECT r.area, r.lat, r.lon, s.division, s.x, s.y FROM {_FIREARM} r JOIN {_LATEST} s ON r.area = s.prec
"""

FIREARM_STATION_LOOKUP_LEFT_SQL = f"""
SELECT r.area, r.lat, r.lon, s.division, s.x, s.y FROM {_FIREARM} r LEFT JOIN {_LATEST} s ON r.area = s.prec
"""

FIREARM_STATION_PAIRS_SQL = f"""
SELECT r.area, r.weapon_used_cd AS weapon_code, r.lat, r.lon, s.division, s.x, s.y
FROM {_FIREARM} r JOIN police_stations s ON r.area = s.prec
"""

FIREARM_SHARE_SQL = f"""
SELECT area, count(*) AS report_count,
       count(*) FILTER (WHERE starts_with(CAST(weapon_used_cd AS VARCHAR), '1')) AS firearm_count,
       count(*) FILTER (WHERE starts_with(CAST(weapon_used_cd AS VARCHAR), '1')) / count(*) AS firearm_share
FROM {_REPORTS} GROUP BY area
"""

STATIONS_LATEST_SQL = f"SELECT prec, fid, division, location, x, y FROM {_LATEST}"

FIREARM_STATION_PREVIEW_SQL = f"""
{FIREARM_STATION_LOOKUP_SQL.strip()}
ORDER BY area NULLS FIRST, lat NULLS FIRST, lon NULLS FIRST, division NULLS FIRST, x NULLS FIRST, y NULLS FIRST
LIMIT 10
"""
