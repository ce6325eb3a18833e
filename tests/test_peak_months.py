"""Dense and gapped peak months on tiny extracts built here (made-up reports)."""

import os

from blotter.plans import peak_months
from blotter.schemas import CRIME_COLUMNS, CRIME_SCHEMA


def report(dr_no, date_occ):
    values = {c: None for c in CRIME_COLUMNS}
    values.update(dr_no=dr_no, date_occ=date_occ, area=1, crm_cd=1, date_rptd=date_occ)
    return tuple(values[c] for c in CRIME_COLUMNS)


def write_extracts(spark, folder, first, second):
    for name, counts in (("crimes_2010_2019", first), ("crimes_2020_present", second)):
        rows, n = [], 0
        for month, count in counts.items():
            for _ in range(count):
                n += 1
                rows.append(report(n, f"{month:02d}/01/2015 12:00:00 AM"))
        spark.createDataFrame(rows, CRIME_SCHEMA).write.parquet(os.path.join(folder, f"{name}.parquet"))


def test_dense_and_gapped_ranks(spark, scratch):
    write_extracts(spark, scratch, {1: 9, 2: 9, 3: 7, 4: 5, 5: 3}, {})
    dense = sorted((r.month, r.incident_count, r.ranking) for r in peak_months.peak_months_dense(spark, scratch).collect())
    assert dense == [(1, 9, 1), (2, 9, 1), (3, 7, 2), (4, 5, 3)]
    gapped = sorted((r.month, r.crime_total, r.ranking) for r in peak_months.peak_months_sql_rank(spark, scratch).collect())
    assert gapped == [(1, 9, 1), (2, 9, 1), (3, 7, 3)]


def test_month_in_both_extracts(spark, scratch):
    equal = os.path.join(scratch, "equal")
    write_extracts(spark, equal, {6: 4}, {6: 4})
    assert [(r.month, r.incident_count) for r in peak_months.peak_months_dense(spark, equal).collect()] == [(6, 8)]
    # Counted per extract and merged by distinct union: equal counts appear once.
    assert [(r.month, r.crime_total) for r in peak_months.peak_months_sql_rank(spark, equal).collect()] == [(6, 4)]
    differ = os.path.join(scratch, "differ")
    write_extracts(spark, differ, {6: 4}, {6: 6})
    assert [(r.month, r.incident_count) for r in peak_months.peak_months_dense(spark, differ).collect()] == [(6, 10)]
    got = sorted((r.month, r.crime_total, r.ranking) for r in peak_months.peak_months_sql_rank(spark, differ).collect())
    assert got == [(6, 4, 2), (6, 6, 1)]
