"""Declared schemas of the input tables.

Declaring them lets CSV and streaming readers skip inference (one pass over
the data less) and keeps column types identical between formats.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 28 columns of both crime report extracts, in file order.
CRIME_FIELDS: list[tuple[str, T.DataType]] = [
    ("dr_no", T.LongType()),
    ("date_rptd", T.StringType()),
    ("date_occ", T.StringType()),
    ("time_occ", T.IntegerType()),
    ("area", T.IntegerType()),
    ("area_name", T.StringType()),
    ("rpt_dist_no", T.IntegerType()),
    ("part_1_2", T.IntegerType()),
    ("crm_cd", T.IntegerType()),
    ("crm_cd_desc", T.StringType()),
    ("mocodes", T.StringType()),
    ("vict_age", T.IntegerType()),
    ("vict_sex", T.StringType()),
    ("vict_descent", T.StringType()),
    ("premis_cd", T.IntegerType()),
    ("premis_desc", T.StringType()),
    ("weapon_used_cd", T.IntegerType()),
    ("weapon_desc", T.StringType()),
    ("status", T.StringType()),
    ("status_desc", T.StringType()),
    ("crm_cd_1", T.IntegerType()),
    ("crm_cd_2", T.IntegerType()),
    ("crm_cd_3", T.IntegerType()),
    ("crm_cd_4", T.IntegerType()),
    ("location", T.StringType()),
    ("cross_street", T.StringType()),
    ("lat", T.DoubleType()),
    ("lon", T.DoubleType()),
]

CRIME_COLUMNS: list[str] = [name for name, _ in CRIME_FIELDS]

CRIME_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in CRIME_FIELDS])

STATION_SCHEMA = T.StructType(
    [
        T.StructField("fid", T.LongType(), True),
        T.StructField("division", T.StringType(), True),
        T.StructField("location", T.StringType(), True),
        T.StructField("prec", T.IntegerType(), True),
        T.StructField("x", T.DoubleType(), True),
        T.StructField("y", T.DoubleType(), True),
    ]
)

GEOCODE_SCHEMA = T.StructType(
    [
        T.StructField("lat", T.DoubleType(), True),
        T.StructField("lon", T.DoubleType(), True),
        T.StructField("zipcode", T.StringType(), True),
    ]
)

INCOME_SCHEMA = T.StructType(
    [
        T.StructField("zip_code", T.StringType(), True),
        T.StructField("community", T.StringType(), True),
        T.StructField("estimated_median_income", T.StringType(), True),
    ]
)

# Extract numbers, in the order the report feed was split.
EXTRACT_TABLES: dict[int, str] = {1: "crimes_2010_2019", 2: "crimes_2020_present"}
