"""The as-of join against looking up every row, and the state of cases on a day."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from blotter.operators import asof_join
from blotter.plans.backlog import status_on_day, statuses_on


@pytest.mark.parametrize("period", [None, lambda: F.floor(F.col("_at") / 10)])
def test_latest_entry_dated_by_then(spark, period):
    rng = random.Random(4)

    def maybe(value):
        return None if rng.random() < 0.05 else value

    # One key has most rows; many times are equal, and order and date disagree.
    left = [(n, maybe(rng.choice("aaaaab")), maybe(rng.randint(0, 60))) for n in range(500)]
    history = [(maybe(rng.choice("aaaabc")), maybe(rng.randint(5, 60)), rank, f"v{rank}") for rank in range(200)]
    found = asof_join(
        spark.createDataFrame(left, "n int, key string, at int"),
        spark.createDataFrame(history, "key string, since int, rank int, value string"),
        ["key"], at="at", since="since", latest="rank", period=period and period(),
    ).collect()
    assert len(found) == len(left)
    for row in found:
        fitting = [h for h in history if None not in (row.key, row["at"], h[0], h[1]) and h[0] == row.key and h[1] <= row["at"]]
        want = max(fitting, key=lambda h: h[2]) if fitting else None
        assert (row.found and (row.found["rank"], row.found.since, row.found.value)) == (want and (want[2], want[1], want[3]))


def test_status_of_a_case_on_a_day(spark):
    def day(n):
        return dt.date(2024, 1, n)

    versions = [(7, 1, "IC", day(3)), (7, 3, "AA", day(5)), (7, 2, "AO", day(8)), (7, 4, "JA", day(9)), (7, 5, "IC", day(9))]
    cases = [(7, "IC", day(n)) for n in (2, 3, 5, 8, 9)] + [(8, "AO", day(9)), (7, "XX", None)]
    found = statuses_on(
        spark.createDataFrame(cases, "dr_no long, own_status string, day date"),
        spark.createDataFrame(versions, "dr_no long, revision_id long, status string, dated date"), "day",
    )
    got = {(r.dr_no, r.day): r.status for r in found.collect()}
    # The version of the 8th is older than that of the 5th; of two on one day the later counts.
    assert got == {
        (7, day(2)): "IC", (7, day(3)): "IC", (7, day(5)): "AA", (7, day(8)): "AA", (7, day(9)): "IC",
        (8, day(9)): "AO", (7, None): "XX",
    }


def test_statuses_on_one_day(spark):
    def day(n):
        return dt.date(2024, 1, n)

    versions = [(7, 1, "IC", day(3)), (7, 3, "AA", day(5)), (7, 2, "AO", day(8)), (7, 4, "JA", day(9)), (9, 5, "AA", day(9))]
    cases = [(7, 1, day(2), "IC"), (8, 1, day(8), None), (9, 2, day(4), "IC"), (10, 2, day(9), "IC")]
    found = status_on_day(
        spark.createDataFrame(cases, "dr_no long, area int, filed date, own_status string"),
        spark.createDataFrame(versions, "dr_no long, revision_id long, status string, dated date"), day(8),
    )
    # The version of the 8th is older than that of the 5th; the last case is filed later.
    assert sorted(map(tuple, found.collect())) == [(7, 1, "AA", day(5)), (8, 1, None, day(8)), (9, 2, "IC", day(4))]
