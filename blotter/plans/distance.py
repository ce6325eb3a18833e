"""Distances between reports and police stations on the WGS84 ellipsoid.

Stations are given in state-plane feet and reprojected once (a couple of
dozen rows). Reports join their own precinct's station rows through a
lookup join, then the distance is a per-row projection (see
:mod:`blotter.functions.geo`); aggregations over it combine map-side. Only
writing the enriched table shuffles the reports, to gather them by year.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions import day_part, firearm_by_pattern, occurrence_month, occurrence_year
from blotter.functions.geo import (
    geodesic_km_sql,
    lambert_to_latlon_sql,
    with_geodesic_km,
)
from blotter.operators import lookup_join, nearest_places
from blotter.plans.income import one_zip_per_point
from blotter.plans.reports import located
from blotter.plans.stations import latest_stations, reprojected
from blotter.schemas import CRIME_SCHEMA, STATION_SCHEMA
from blotter.session import cut_lineage, work_dir
from blotter.sources import crime_reports, police_stations, read_by_format, read_csv, rev_geocodes

# Relative accuracy of the approximate percentiles is 1 / this.
PERCENTILE_ACCURACY = 10_000


def station_positions(stations: DataFrame) -> DataFrame:
    """(prec, fid, division, station_lat, station_lon) per station row."""
    return reprojected(stations).select(
        "prec", "fid", "division", F.col("lat").alias("station_lat"), F.col("lon").alias("station_lon")
    )


def distances_to_own_station(reports: DataFrame, stations: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Located reports joined to every station row of their precinct, with
    ``distance_km``. A precinct with two rows gives two rows per report."""
    side = station_positions(stations).withColumnRenamed("prec", "area")
    joined = lookup_join(located(reports).select(*keep, "area", "lat", "lon"), side, "area")
    return with_geodesic_km(joined, "lat", "lon", "station_lat", "station_lon", out="distance_km")


def firearm_distances(spark: SparkSession, base_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    reports = crime_reports(spark, base_dir)
    if "year" in keep:
        reports = reports.withColumn("year", occurrence_year("date_occ"))
    return firearm_distances_of(reports, police_stations(spark, base_dir), keep=keep)


def firearm_distances_of(reports: DataFrame, stations: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    return distances_to_own_station(reports.where(firearm_by_pattern("weapon_used_cd")), stations, keep=keep)


def incident_station_distance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each located report with its distance to each own-precinct station row."""
    out = distances_to_own_station(crime_reports(spark, base_dir), police_stations(spark, base_dir), keep=("dr_no",))
    return out.select("dr_no", "area", "fid", "lat", "lon", "station_lat", "station_lon", "distance_km")


def mean_distance_per_division(distances: DataFrame) -> DataFrame:
    """Per division: reports and their mean distance, most reports first (ties
    by division)."""
    per_division = distances.groupBy("division").agg(
        F.count(F.lit(1)).alias("incident_count"), F.avg("distance_km").alias("avg_distance_km")
    )
    return per_division.orderBy(F.col("incident_count").desc(), F.col("division").asc())


def division_firearm_distance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per division: firearm reports and their mean distance to the own
    precinct's station."""
    return mean_distance_per_division(firearm_distances(spark, base_dir))


def division_distance_from_csv(spark: SparkSession, report_paths: Sequence[str], station_path: str) -> DataFrame:
    """:func:`division_firearm_distance` with reports and stations from CSV files."""
    reports = read_by_format(spark, report_paths, "csv", CRIME_SCHEMA)
    return mean_distance_per_division(firearm_distances_of(reports, read_csv(spark, station_path, STATION_SCHEMA)))


def division_distance_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """As :func:`division_firearm_distance`, per occurrence year too."""
    return firearm_distances(spark, base_dir, keep=("year",)).groupBy("division", "year").agg(
        F.count(F.lit(1)).alias("incident_count"), F.avg("distance_km").alias("avg_distance_km")
    )


def division_distance_quantiles_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per division: exact count and approximate median and 90th percentile
    of firearm report distances. The percentile sketch merges partial
    summaries, so a division holding most reports is no hot spot."""
    q = F.percentile_approx("distance_km", [0.5, 0.9], PERCENTILE_ACCURACY)
    agg = firearm_distances(spark, base_dir).groupBy("division").agg(
        F.count(F.lit(1)).alias("incident_count"), q.alias("q")
    )
    return agg.select("division", "incident_count", F.col("q")[0].alias("median_km"), F.col("q")[1].alias("p90_km"))


def nearest_station_per_incident(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per located report: the nearest current station's precinct and
    distance, the distance to the own precinct's station, and whether the two
    agree. An exact tie goes to the smaller precinct.

    The answer depends only on a report's position and area, and reports pile
    up on a limited set of block positions. So the search runs once per
    distinct (lat, lon, area), found by an aggregation that combines map-side
    (a block holding a third of all reports is one row per task before the
    shuffle). The per-position answers are written once and joined back to the
    reports, so the report table is scanned twice in all.
    """
    stations = station_positions(latest_stations(police_stations(spark, base_dir)))
    reports = located(crime_reports(spark, base_dir)).select("dr_no", "area", "lat", "lon")
    points = cut_lineage(reports.select("area", "lat", "lon").distinct(), "points")
    answers = cut_lineage(nearest_stations(points, stations), "nearest")
    joined = lookup_join(reports, answers, ["area", "lat", "lon"])
    return joined.select(
        "dr_no",
        "area",
        "nearest_prec",
        "nearest_km",
        "own_km",
        (F.col("nearest_prec") == F.col("area")).alias("is_own"),
    )


def nearest_stations(points: DataFrame, stations: DataFrame) -> DataFrame:
    """(area, lat, lon, nearest_prec, nearest_km, own_km) per row of
    ``points`` (area, lat, lon), against ``stations`` (prec, station_lat,
    station_lon), of any number. Without stations the answers are NULL."""
    places = stations.select("prec", F.col("station_lat").alias("place_lat"), F.col("station_lon").alias("place_lon"))
    near = nearest_places(points.select("lat", "lon").distinct(), places)
    nearest = near.groupBy("lat", "lon").agg(F.min(F.struct("distance_km", "prec")).alias("nearest"))
    own = lookup_join(points, stations.withColumnRenamed("prec", "area"), "area", how="left")
    measured = with_geodesic_km(own, "lat", "lon", "station_lat", "station_lon", out="own_km")
    return measured.join(nearest, ["lat", "lon"], "left").select(
        "area", "lat", "lon",
        F.col("nearest.prec").alias("nearest_prec"),
        F.col("nearest.distance_km").alias("nearest_km"),
        "own_km",
    )


def station_pair_distances(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distance between every ordered pair of distinct current stations.

    The result is all n(n - 1) pairs by definition, so its size is set by
    the station list alone.
    """
    stations = station_positions(latest_stations(police_stations(spark, base_dir)))
    a = stations.select(F.col("prec").alias("prec_a"), F.col("station_lat").alias("lat_a"), F.col("station_lon").alias("lon_a"))
    b = stations.select(F.col("prec").alias("prec_b"), F.col("station_lat").alias("lat_b"), F.col("station_lon").alias("lon_b"))
    pairs = a.join(b, F.col("prec_a") != F.col("prec_b"))
    out = with_geodesic_km(pairs, "lat_a", "lon_a", "lat_b", "lon_b", out="distance_km")
    return out.select("prec_a", "prec_b", "distance_km")


def enrich_reports(reports: DataFrame, geocodes: DataFrame, stations: DataFrame) -> DataFrame:
    """One row per report: extract, dr_no, area, occ_year, occ_month,
    day_part, zip and station_km (the last two only for located reports)."""
    is_located = (
        F.col("lat").isNotNull() & F.col("lon").isNotNull() & (F.col("lat") != 0) & (F.col("lon") != 0)
    )
    base = reports.select(
        "extract",
        "dr_no",
        "area",
        occurrence_year("date_occ").alias("occ_year"),
        occurrence_month("date_occ").alias("occ_month"),
        day_part("time_occ").alias("day_part"),
        F.when(is_located, F.col("lat")).alias("lat"),
        F.when(is_located, F.col("lon")).alias("lon"),
    )
    with_zip = lookup_join(base, one_zip_per_point(geocodes), ["lat", "lon"], how="left")
    own = station_positions(latest_stations(stations)).select(
        F.col("prec").alias("area"), "station_lat", "station_lon"
    )
    with_station = lookup_join(with_zip, own, "area", how="left")
    dist = with_geodesic_km(with_station, "lat", "lon", "station_lat", "station_lon", out="station_km")
    return dist.select("extract", "dr_no", "area", "occ_year", "occ_month", "day_part", "zip", "station_km")


def crime_reports_enriched(spark: SparkSession, base_dir: str, dest: str | None = None) -> DataFrame:
    """Write the analysis-ready report table to ``dest`` (a fresh folder under
    the checkpoint root if not given) as Parquet partitioned by occ_year, and
    return it read back."""
    table = enrich_reports(
        crime_reports(spark, base_dir, with_extract=True),
        rev_geocodes(spark, base_dir),
        police_stations(spark, base_dir),
    )
    path = dest or work_dir(spark, "reports-enriched")
    # Partitioned by occurrence year, so later jobs over some years read only
    # those folders. Rows are gathered by year first, and Spark splits a large year
    # over several tasks, so the number of files follows the amount of data.
    table.hint("rebalance", "occ_year").write.mode("errorifexists").partitionBy("occ_year").parquet(path)
    return spark.read.parquet(path).select(
        F.col("extract").cast("int"),
        "dr_no",
        F.col("area").cast("int"),
        F.col("occ_year").cast("int"),
        F.col("occ_month").cast("int"),
        "day_part",
        "zip",
        "station_km",
    )



# ---------------------------------------------------------------------------
# The same results as SQL (DuckDB dialect) over views named like the input
# tables, for checking the jobs above. The projection and distance are the
# same formulas as above, as chains of materialized stages.

_REPORTS = "(SELECT * FROM crimes_2010_2019 UNION ALL SELECT * FROM crimes_2020_present)"
_LOCATED = f"(SELECT * FROM {_REPORTS} WHERE lat IS NOT NULL AND lon IS NOT NULL AND lat <> 0 AND lon <> 0)"
_FIREARM_LOCATED = f"(SELECT * FROM {_LOCATED} WHERE regexp_matches(CAST(weapon_used_cd AS VARCHAR), '1[0-9]{{2}}'))"
_STATION_LAT, _STATION_LON = lambert_to_latlon_sql("x", "y")
_STATIONS = f"(SELECT fid, prec, division, {_STATION_LAT} AS station_lat, {_STATION_LON} AS station_lon FROM police_stations)"
_LATEST = f"(SELECT * FROM {_STATIONS} QUALIFY row_number() OVER (PARTITION BY prec ORDER BY fid DESC) = 1)"

STATIONS_REPROJECTED_SQL = f"SELECT fid, prec, division, station_lat AS lat, station_lon AS lon FROM {_STATIONS}"

INCIDENT_STATION_DISTANCE_SQL = "SELECT * FROM " + geodesic_km_sql(
    f"(SELECT r.dr_no, r.area, s.fid, r.lat, r.lon, s.station_lat, s.station_lon "
    f"FROM {_LOCATED} r JOIN {_STATIONS} s ON r.area = s.prec)",
    ["dr_no", "area", "fid", "lat", "lon", "station_lat", "station_lon"],
    "lat", "lon", "station_lat", "station_lon",
)

_FIREARM_DISTANCES = geodesic_km_sql(
    f"(SELECT s.division, CAST(year(try_strptime(r.date_occ, '%m/%d/%Y %I:%M:%S %p')) AS INTEGER) AS year, "
    f"r.lat, r.lon, s.station_lat, s.station_lon FROM {_FIREARM_LOCATED} r JOIN {_STATIONS} s ON r.area = s.prec)",
    ["division", "year"],
    "lat", "lon", "station_lat", "station_lon",
)

DIVISION_FIREARM_DISTANCE_SQL = f"""
SELECT division, count(*) AS incident_count, avg(distance_km) AS avg_distance_km
FROM {_FIREARM_DISTANCES} GROUP BY division ORDER BY incident_count DESC, division
"""

DIVISION_DISTANCE_BY_YEAR_SQL = f"""
SELECT division, year, count(*) AS incident_count, avg(distance_km) AS avg_distance_km
FROM {_FIREARM_DISTANCES} GROUP BY division, year
"""

STATION_PAIR_DISTANCES_SQL = "SELECT * FROM " + geodesic_km_sql(
    f"(SELECT a.prec AS prec_a, b.prec AS prec_b, a.station_lat AS lat_a, a.station_lon AS lon_a, "
    f"b.station_lat AS lat_b, b.station_lon AS lon_b FROM {_LATEST} a JOIN {_LATEST} b ON a.prec <> b.prec)",
    ["prec_a", "prec_b"],
    "lat_a", "lon_a", "lat_b", "lon_b",
)

NEAREST_STATION_SQL = f"""
SELECT any_value(dr_no) AS dr_no, any_value(area) AS area,
       CAST(first(prec ORDER BY distance_km, prec) AS INTEGER) AS nearest_prec,
       min(distance_km) AS nearest_km,
       max(distance_km) FILTER (WHERE prec = area) AS own_km,
       first(prec ORDER BY distance_km, prec) = any_value(area) AS is_own
FROM {geodesic_km_sql(
    f"(SELECT r.rid, r.dr_no, r.area, s.prec, r.lat, r.lon, s.station_lat, s.station_lon "
    f"FROM (SELECT row_number() OVER () AS rid, * FROM {_LOCATED}) r CROSS JOIN {_LATEST} s)",
    ["rid", "dr_no", "area", "prec"],
    "lat", "lon", "station_lat", "station_lon",
)}
GROUP BY rid
"""

CRIME_REPORTS_ENRICHED_SQL = "SELECT * FROM " + geodesic_km_sql(
    f"""(SELECT r.extract, r.dr_no, r.area,
           CAST(year(try_strptime(r.date_occ, '%m/%d/%Y %I:%M:%S %p')) AS INTEGER) AS occ_year,
           CAST(month(try_strptime(r.date_occ, '%m/%d/%Y %I:%M:%S %p')) AS INTEGER) AS occ_month,
           CASE WHEN r.time_occ >= 500 AND r.time_occ < 1200 THEN 'Morning'
                WHEN r.time_occ >= 1200 AND r.time_occ < 1700 THEN 'Afternoon'
                WHEN r.time_occ >= 1700 AND r.time_occ < 2100 THEN 'Evening' ELSE 'Night' END AS day_part,
           g.zip, r.plat, r.plon, s.station_lat, s.station_lon
    FROM (SELECT *, CASE WHEN lat IS NOT NULL AND lon IS NOT NULL AND lat <> 0 AND lon <> 0 THEN lat END AS plat,
                    CASE WHEN lat IS NOT NULL AND lon IS NOT NULL AND lat <> 0 AND lon <> 0 THEN lon END AS plon
          FROM (SELECT 1 AS extract, * FROM crimes_2010_2019 UNION ALL SELECT 2 AS extract, * FROM crimes_2020_present)) r
    LEFT JOIN (SELECT lat, lon, min(substr(zipcode, 1, 5)) AS zip FROM rev_geocodes GROUP BY lat, lon) g
           ON r.plat = g.lat AND r.plon = g.lon
    LEFT JOIN {_LATEST} s ON r.area = s.prec)""",
    ["extract", "dr_no", "area", "occ_year", "occ_month", "day_part", "zip"],
    "plat", "plon", "station_lat", "station_lon",
    out="station_km",
)
