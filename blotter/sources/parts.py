"""A stored table whose parts are replaced one by one.

The rows of each part (such as a year) lie in folders of their own. A change writes the
new rows of the parts it concerns to a new folder, then one line in the list of commits.
Nothing that was written is touched again, so readers always see a whole table, and a
change that stopped halfway has never happened. One change at a time.

    <root>/data/<change>/<part column>=<value>/...
    <root>/commits                   (version, change, parts)
"""

from __future__ import annotations

import uuid
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_COMMIT = "version bigint, change string, parts array<int>"


def new_change() -> str:
    """A name for a change, never used before."""
    return uuid.uuid4().hex


def commits(spark: SparkSession, root: str) -> list:
    """All changes of the table, the oldest first: one short row each."""
    return spark.read.schema(_COMMIT).parquet(f"{root}/commits").orderBy("version").collect()


def in_parts(column: str, parts: Collection[int | None]):
    """Whether ``column`` is one of ``parts``, of which one may be NULL."""
    found = F.coalesce(F.col(column).isin([p for p in parts if p is not None]), F.lit(False))
    return found | F.col(column).isNull() if None in parts else found


def read_parts(spark: SparkSession, root: str, schema: T.StructType, by: str) -> DataFrame:
    """The table as of its last commit. ``schema`` includes the integer column ``by``."""
    newest = {part: commit["change"] for commit in commits(spark, root) for part in commit["parts"]}
    table = spark.createDataFrame([], schema)
    for change in sorted(set(newest.values())):
        own = [part for part, last in newest.items() if last == change]
        table = table.unionByName(spark.read.schema(schema).parquet(f"{root}/data/{change}").where(in_parts(by, own)))
    return table


def replace_parts(
    rows: DataFrame, root: str, by: str, parts: Collection[int | None], change: str, first: bool = False
) -> None:
    """Commit ``rows`` as the new content of ``parts``; without parts, commit a change
    that left the table as it was. ``first`` starts the table."""
    spark = rows.sparkSession
    if parts:
        # Large parts are split over several tasks and files.
        rows.hint("rebalance", by).write.partitionBy(by).parquet(f"{root}/data/{change}")
    version = 0 if first else commits(spark, root)[-1]["version"] + 1
    row = spark.createDataFrame([(version, change, list(parts))], _COMMIT)
    row.coalesce(1).write.mode("errorifexists" if first else "append").parquet(f"{root}/commits")
