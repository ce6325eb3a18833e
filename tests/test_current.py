"""The stored current report table under batches of revisions."""

import itertools
import random
from pathlib import Path

import pytest

from blotter.plans.current import STORED_SCHEMA, current_reports, merge_revisions, start_current_reports
from blotter.plans.revisions import with_latest_status
from blotter.schemas import CRIME_COLUMNS, CRIME_SCHEMA

VERSION = "revision_id long, dr_no long, date_rev string, status string, status_desc string"


def report(dr_no, year, status, **more):
    row = dict.fromkeys(CRIME_COLUMNS) | {"dr_no": dr_no, "status": status} | more
    row["date_rptd"] = f"03/01/{year} 12:00:00 AM" if year else "someday"
    return tuple(row.values())


def files_of(root):
    return {p: p.stat().st_mtime_ns for p in Path(root, "data").rglob("*.parquet")}


@pytest.fixture()
def reports(spark):
    rows = [report(n, 2015 + n % 5, "IC") for n in range(40)] + [report(3, 2018, "AO"), report(3, 2018, "AA"), report(99, None, "IC")]
    return spark.createDataFrame(rows, CRIME_SCHEMA)


def test_only_changed_years_are_written(spark, reports, scratch):
    start_current_reports(reports, spark.createDataFrame([(1, 5, None, "AA", "Arrest")], VERSION), scratch)
    before = files_of(scratch)
    batch = spark.createDataFrame(
        [(9, 3, None, "JA", None), (8, 3, None, "AO", None), (7, 6, None, "IC", None), (6, 7, None, None, "x"), (5, 777, None, "AA", "")],
        VERSION,
    )
    assert merge_revisions(spark, batch, scratch) == [2018]
    after = files_of(scratch)
    assert before.items() <= after.items()
    assert all("report_year=2018" in str(p) for p in after.keys() - before.keys())
    table = current_reports(spark, scratch)
    assert table.schema.names == STORED_SCHEMA.names
    # Three rows of report 3 became equal.
    assert [r.status for r in table.where("dr_no = 3").collect()] == ["JA"]
    assert table.count() == 41
    assert merge_revisions(spark, batch, scratch) == [] and files_of(scratch) == after
    assert merge_revisions(spark, spark.createDataFrame([(10, 99, None, "AA", "Arrest")], VERSION), scratch) == [None]


def test_order_of_batches_does_not_matter(spark, reports, scratch):
    rng = random.Random(8)
    log = [(n, rng.randrange(12), None, rng.choice(["IC", "AA", "AO", None]), rng.choice(["a", None])) for n in range(60)]
    parts = [log[k::3] for k in range(3)]
    results = []
    for k, order in enumerate(itertools.permutations(parts)):
        root = f"{scratch}/{k}"
        start_current_reports(reports, spark.createDataFrame(order[0], VERSION), root)
        for batch in order[1:]:
            merge_revisions(spark, spark.createDataFrame(batch, VERSION), root)
        results.append(sorted(map(tuple, current_reports(spark, root).collect()), key=str))
    start_current_reports(reports, spark.createDataFrame(log, VERSION), f"{scratch}/whole")
    whole = sorted(map(tuple, current_reports(spark, f"{scratch}/whole").collect()), key=str)
    assert all(r == whole for r in results)


def test_an_unfinished_merge_never_happened(spark, reports, scratch):
    start_current_reports(reports, spark.createDataFrame([], VERSION), scratch)
    want = sorted(map(str, current_reports(spark, scratch).collect()))
    # What a merge leaves behind that stopped before its commit.
    current_reports(spark, scratch).limit(3).write.partitionBy("report_year").parquet(f"{scratch}/data/stopped")
    spark.createDataFrame([(999, 1, "AA", "Arrest")], "revision_id long, dr_no long, status string, status_desc string").write.parquet(
        f"{scratch}/versions/stopped"
    )
    assert sorted(map(str, current_reports(spark, scratch).collect())) == want
    assert merge_revisions(spark, spark.createDataFrame([(5, 1, None, "AO", None)], VERSION), scratch) == [2016]


def test_only_revised_reports_are_searched_for_repeats(spark, reports, scratch, monkeypatch):
    without_number = [report(None, 2018, "IC", area=area) for area in (1, 1, 2)]
    reports = reports.union(spark.createDataFrame(without_number, CRIME_SCHEMA))
    batch = spark.createDataFrame([(9, 3, None, "JA", None), (8, None, None, "AA", None)], VERSION)
    searched, tables = [], []

    def noted(rows, revisions):
        searched.append(rows.count())
        return with_latest_status(rows, revisions)

    for root, short_batch in ((f"{scratch}/short", 1), (f"{scratch}/long", 0)):
        start_current_reports(reports, spark.createDataFrame([], VERSION), root)
        with monkeypatch.context() as patch:
            patch.setattr("blotter.plans.current.with_latest_status", noted)
            patch.setattr("blotter.plans.current._SHORT_BATCH", short_batch, raising=False)
            assert merge_revisions(spark, batch, root) == [2018]
        tables.append(sorted(map(tuple, current_reports(spark, root).collect()), key=str))
    # Report 3 has three rows, which became equal; its year has 12. Rows without a number stay.
    assert searched == [3, 12]
    assert tables[0] == tables[1] and len(tables[0]) == 43 and sum(r[0] is None for r in tables[0]) == 2
