"""The input tables, read from a folder of Parquet datasets.

A folder holds one dataset per table, named ``<table>.parquet``. The report
feed comes in two extracts with the same 28 columns; :func:`crime_reports`
puts them together by position (the extracts' headers are not trusted to
match), keeping every row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.schemas import CRIME_COLUMNS, EXTRACT_TABLES


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One Parquet dataset ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def crime_extracts(spark: SparkSession, base_dir: str) -> dict[int, DataFrame]:
    """Both report extracts by extract number (1: 2010-2019, 2: 2020 on)."""
    return {no: read_table(spark, base_dir, name) for no, name in EXTRACT_TABLES.items()}


def union_by_position(frames: list[DataFrame]) -> DataFrame:
    """Concatenate tables column by column, keeping duplicates.

    Names come from the first table, as a positional union does; the others
    only need the same column count and compatible types.
    """
    out = frames[0]
    for other in frames[1:]:
        out = out.union(other)
    return out


def crime_reports(spark: SparkSession, base_dir: str, with_extract: bool = False) -> DataFrame:
    """Every report row of both extracts, as one table.

    With ``with_extract`` the first column, ``extract`` (1 or 2), tells which
    extract a row came from. The union is narrow: no shuffle, and later
    projections and filters reach both Parquet scans.
    """
    frames = []
    for no, df in crime_extracts(spark, base_dir).items():
        cols = [F.col(c) for c in df.columns[: len(CRIME_COLUMNS)]]
        renamed = [c.alias(n) for c, n in zip(cols, CRIME_COLUMNS)]
        if with_extract:
            renamed = [F.lit(no).alias("extract")] + renamed
        frames.append(df.select(*renamed))
    return union_by_position(frames)


def police_stations(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "police_stations")


def report_revisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The log of case-status versions, one row per version of a report."""
    return read_table(spark, base_dir, "report_revisions")


def rev_geocodes(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "rev_geocodes")


def zip_incomes(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "zip_incomes")
