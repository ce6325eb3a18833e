"""Methods of operation that recur together in sets, found by growing frequent sets."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.session import cut_lineage
from blotter.sources import crime_reports

# A set must occur in one of so many reports, and hold so many codes.
ONE_IN = 500
LEAST_CODES = 3


def count_grown(items: pa.ListArray, codes: pa.Array, levels: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Sets one code larger than those of the last level, and how many lists hold each.

    A set is known by the place of its first codes in the level below, times the number
    of ``codes``, plus the place of its last code. Each list grows only the sets that it
    holds, by the codes behind their last one.
    """
    places = pc.index_in(items.flatten(), value_set=codes)
    used = places.is_valid().to_numpy(zero_copy_only=False)
    row = np.repeat(np.arange(len(items)), items.value_lengths().to_numpy())[used]
    item = places.drop_null().to_numpy().astype(np.int64)
    order = np.lexsort((item, row))
    row, item = row[order], item[order]
    behind = np.searchsorted(row, row, "right") - np.arange(len(row)) - 1
    last, held = np.arange(len(row)), item
    for known in [*levels, None]:
        more = behind[last]
        step = np.arange(more.sum()) - np.repeat(np.cumsum(more) - more, more)
        last = np.repeat(last, more) + 1 + step
        grown = np.repeat(held, more) * len(codes) + item[last]
        if known is None:
            return np.unique(grown, return_counts=True)
        held = np.minimum(np.searchsorted(known, grown), len(known) - 1)
        kept = known[held] == grown
        last, held = last[kept], held[kept]


def _grow(lists: DataFrame, codes: list[str], levels: list[np.ndarray], least: int) -> pd.DataFrame:
    """(key, n) of the sets of the next level that at least ``least`` lists hold, by key."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = pa.array(codes, pa.string())
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in count_grown(batch.column(0), names, levels)], ["key", "n"])

    found = lists.mapInArrow(counted, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
    return found.where(F.col("n") >= least).toPandas().sort_values("key")


def frequent_sets(reports: DataFrame, one_in: int = ONE_IN, least_codes: int = LEAST_CODES) -> DataFrame:
    """(codes, code_count, report_count, lift) of the sets of at least ``least_codes``
    codes in ``mocodes`` that one in ``one_in`` reports with any code holds.

    Sets grow by one code in each pass over the reports, and only from frequent ones. How
    many are frequent depends on ``one_in`` and the codes of a report, not on the number
    of reports, so they fit in the driver. ``lift`` is how much more often the codes occur
    together than if they were independent.
    """
    pieces = F.array_distinct(F.filter(F.split("mocodes", r"\s+"), lambda c: c != ""))
    held = cut_lineage(reports.select(pieces.alias("items")).where(F.size("items") > 0), "method-codes")
    total = held.count()
    least = max(1, -(-total // one_in))
    single = held.select(F.explode("items").alias("code")).groupBy("code").agg(F.count(F.lit(1)).alias("n"))
    counts = dict(sorted(map(tuple, single.where(F.col("n") >= least).collect())))
    codes, levels, rows = list(counts), [], []
    sets = [((c,), n) for c, n in counts.items()]
    while sets:
        rows += [
            (" ".join(s), len(s), n, n / total / math.prod(counts[c] / total for c in s)) for s, n in sets if len(s) >= least_codes
        ]
        grown = _grow(held, codes, levels, least)
        sets = [((*sets[k // len(codes)][0], codes[k % len(codes)]), n) for k, n in grown.itertuples(index=False)]
        levels.append(grown["key"].to_numpy(np.int64))
    return reports.sparkSession.createDataFrame(rows, "codes string, code_count int, report_count long, lift double")


def method_code_sets(spark: SparkSession, base_dir: str) -> DataFrame:
    """All sets of three or more methods that recur together."""
    return frequent_sets(crime_reports(spark, base_dir))
