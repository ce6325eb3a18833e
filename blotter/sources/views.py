"""Caller-written SQL over named tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def sql_over_views(spark: SparkSession, query: str, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Register each table as a temporary view under its name, then run ``query``.

    The query may nest derived tables and use back-quoted names; Spark plans
    it like the equivalent ``DataFrame`` code.
    """
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(query)
