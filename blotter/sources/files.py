"""CSV and Parquet files: reading, positional field access and conversion.

CSV is read and written with a header and with ``"`` as both quote and
escape character, so a field such as ``"say ""hi"", ok"`` stays one field and
later columns never shift. Surrounding spaces are kept on both sides.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter.sources.tables import union_by_position

SUPPORTED_FORMATS = ("csv", "parquet")

_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_csv(
    spark: SparkSession,
    paths: str | Sequence[str],
    schema: T.StructType | None = None,
) -> DataFrame:
    """CSV with a header. A declared ``schema`` avoids an inference pass over
    the data; without one, column types are inferred."""
    reader = spark.read.options(**_CSV_OPTIONS)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", "true")
    return reader.csv(list(paths) if not isinstance(paths, str) else paths)


def read_csv_fields(spark: SparkSession, paths: str | Sequence[str], positions: Mapping[str, int]) -> DataFrame:
    """Read several CSV files as one input of untyped text fields by position.

    ``positions`` maps an output name to a zero-based field position. Header
    lines of every file are dropped, quoted fields with commas stay whole,
    and an empty field is NULL.
    """
    df = spark.read.options(**_CSV_OPTIONS).csv(list(paths) if not isinstance(paths, str) else paths)
    cols = df.columns
    return df.select(*[F.col(f"`{cols[i]}`").alias(name) for name, i in positions.items()])


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write CSV with a header; NULL becomes an empty field.

    An empty string is written as ``""`` but, like NULL, reads back as NULL:
    with NULL written as an empty field, the reader cannot tell them apart.
    """
    df.write.mode(mode).options(**_CSV_OPTIONS).csv(path)


def check_format(fmt: str) -> str:
    """Reject any storage format other than CSV or Parquet."""
    if fmt not in SUPPORTED_FORMATS:
        raise ValueError(f"unsupported format {fmt!r}; expected one of {SUPPORTED_FORMATS}")
    return fmt


def read_by_format(
    spark: SparkSession,
    paths: Sequence[str],
    fmt: str,
    schema: T.StructType | None = None,
) -> DataFrame:
    """Read the same table stored as CSV or Parquet, one path per extract, and
    put the parts together by position. Other formats fail before any read."""
    check_format(fmt)
    if fmt == "csv":
        parts = [read_csv(spark, p, schema) for p in paths]
    else:
        parts = [spark.read.parquet(p) for p in paths]
    return union_by_position(parts)


def csv_to_parquet(
    spark: SparkSession,
    sources: Mapping[int, str],
    dest_dir: str,
    schema: T.StructType,
    names: Mapping[int, str] | None = None,
) -> DataFrame:
    """Convert each CSV source into its own Parquet dataset.

    ``sources`` maps an extract number to a CSV path; each is written to
    ``<dest_dir>/<name>.parquet`` (``name`` from ``names`` or ``extract_<n>``).
    If any destination exists, nothing is written at all. Returns the written
    datasets read back, with an ``extract`` column.
    """
    dests = {no: f"{dest_dir.rstrip('/')}/{(names or {}).get(no, f'extract_{no}')}.parquet" for no in sources}
    require_absent(spark, dests.values())
    written = []
    for no, src in sources.items():
        read_csv(spark, src, schema).write.mode("errorifexists").parquet(dests[no])
        written.append(spark.read.parquet(dests[no]).withColumn("extract", F.lit(no)))
    return union_by_position(written)


def _file_system(spark: SparkSession, path: str) -> tuple:
    """The file system that holds ``path``, and its form of the path."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), place


def require_absent(spark: SparkSession, paths: Iterable[str]) -> None:
    """Fail if any of ``paths`` exists, before a job writes the first of them."""
    for path in paths:
        fs, place = _file_system(spark, path)
        if fs.exists(place):
            raise FileExistsError(f"{path} already exists")


def checked_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """CSV lines typed by ``schema``, with a last column ``reason``.

    ``reason`` is NULL for a sound line, 'field_count' for one with too few or
    too many fields, and 'bad_value' if a field does not read as its column's
    type. Values that do not read are NULL.
    """
    damaged = "_damaged_line"
    text = T.StructType([T.StructField(f.name, T.StringType()) for f in schema] + [T.StructField(damaged, T.StringType())])
    # Every field must be parsed for lines to be checked, whichever are used later.
    lines = spark.read.options(**_CSV_OPTIONS, columnNameOfCorruptRecord=damaged, columnPruning="false").schema(text).csv(path)
    typed = {f.name: F.col(f.name).try_cast(f.dataType) for f in schema}
    unread = [F.col(n).isNotNull() & c.isNull() for n, c in typed.items()]
    reason = F.when(F.col(damaged).isNotNull(), "field_count").when(reduce(or_, unread), "bad_value")
    return lines.select(*[c.alias(n) for n, c in typed.items()], reason.alias("reason"))


def _write_by_reason(lines: DataFrame, path: str) -> None:
    """Write checked lines to ``<path>/reason=<reason>``, sound ones as 'sound'."""
    conf, writers = lines.sparkSession.conf, "spark.sql.maxConcurrentOutputFileWriters"
    before = conf.get(writers)
    # A file for each reason stays open in a task, which otherwise sorts all its lines by reason first.
    conf.set(writers, max(int(before), 3))
    try:
        lines.fillna("sound", ["reason"]).write.partitionBy("reason").parquet(path)
    finally:
        conf.set(writers, before)


def _move_sound(spark: SparkSession, path: str, dest: str, schema: T.StructType) -> None:
    """Make the sound lines that :func:`_write_by_reason` wrote the table ``dest``."""
    fs, sound = _file_system(spark, f"{path}/reason=sound")
    if not fs.exists(sound):
        spark.createDataFrame([], schema).write.parquet(dest)
        return
    if not fs.rename(sound, _file_system(spark, dest)[1]):
        raise OSError(f"could not move {sound} to {dest}")
    # The sign of a whole table that Spark leaves where it writes one.
    fs.create(_file_system(spark, f"{dest}/_SUCCESS")[1]).close()


def load_checked_csv(
    spark: SparkSession,
    sources: Mapping[int, str],
    dest_dir: str,
    schema: T.StructType,
    key: str,
    names: Mapping[int, str] | None = None,
) -> tuple[dict[int, DataFrame], DataFrame]:
    """Load CSV extracts into typed tables and set damaged lines aside.

    The sound lines of each source become ``<dest_dir>/<name>.parquet``, named as
    in :func:`csv_to_parquet`. The others go to ``<dest_dir>/quarantine.parquet``
    as (extract, ``key``, reason), repeats kept. Returns both, read back. The files
    are parsed once: their lines are written by reason to a folder of ``<dest_dir>``,
    from which the sound ones are moved to their place.
    """
    root = dest_dir.rstrip("/")
    dests = {no: f"{root}/{(names or {}).get(no, f'extract_{no}')}.parquet" for no in sources}
    quarantine = f"{root}/quarantine.parquet"
    require_absent(spark, [*dests.values(), quarantine])
    checked = f"{root}/_checked-{uuid.uuid4().hex}"
    damaged = []
    for no, src in sources.items():
        lines = checked_csv(spark, src, schema)
        _write_by_reason(lines, f"{checked}/{no}")
        _move_sound(spark, f"{checked}/{no}", dests[no], schema)
        others = spark.read.schema(lines.schema).parquet(f"{checked}/{no}")
        damaged.append(others.select(F.lit(no).alias("extract"), key, "reason"))
    union_by_position(damaged).write.mode("errorifexists").parquet(quarantine)
    fs, place = _file_system(spark, checked)
    fs.delete(place, True)
    return {no: spark.read.parquet(path) for no, path in dests.items()}, spark.read.parquet(quarantine)
