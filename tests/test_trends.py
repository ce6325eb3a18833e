"""Rolling distinct counts, method sets and level shifts against plain computations."""

import itertools
import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from blotter.plans import methods, shifts
from blotter.sources import crime_reports


def test_method_sets_equal_counting_all(spark, odd):
    held = [sorted(set(r[0].split())) for r in crime_reports(spark, odd).select("mocodes").collect() if r[0] and r[0].split()]
    sizes = Counter(c for codes in held for c in codes)
    together = Counter(s for codes in held for n in range(3, len(codes) + 1) for s in itertools.combinations(codes, n))
    want = {" ".join(s): n for s, n in together.items() if n * 500 >= len(held)}
    found = methods.method_code_sets(spark, odd).collect()
    assert len(found) == len(want) > 50 and {r.codes: r.report_count for r in found} == want
    for r in found:
        expected = math.prod(sizes[c] / len(held) for c in r.codes.split())
        assert r.code_count == len(r.codes.split()) and math.isclose(r.lift, r.report_count / len(held) / expected)
    assert methods.frequent_sets(crime_reports(spark, odd).limit(0)).count() == 0


def test_sets_grow_by_one_code(spark):
    lists = pa.array([["c", "a", "b"], ["b", "x", "a"], ["c", "b"], [], ["a", "b", "c", "d"]])
    codes = pa.array(["a", "b", "c", "d"])
    pairs, counts = methods.count_grown(lists, codes, [])
    assert dict(zip(pairs, counts, strict=True)) == {1: 3, 2: 2, 3: 1, 6: 3, 7: 1, 11: 1}
    # Of the pairs, only ab and bc are frequent; abc grows from ab, bcd from bc.
    triples, counts = methods.count_grown(lists, codes, [np.array([1, 6])])
    assert dict(zip(triples, counts, strict=True)) == {2: 2, 3: 1, 7: 1}
    reports = spark.createDataFrame([("a b c d",)] * 3 + [("d  a\tb a",)] * 2 + [(" ",), (None,)], "mocodes string")
    found = {r.codes: (r.code_count, r.report_count) for r in methods.frequent_sets(reports, one_in=2).collect()}
    assert found == {"a b c": (3, 3), "a b d": (3, 5), "a c d": (3, 3), "b c d": (3, 3), "a b c d": (4, 3)}


def test_planted_shifts_are_found():
    rng = np.random.default_rng(14)
    season = np.tile([90, 80, 100, 110, 120, 130, 140, 135, 120, 110, 95, 85], 12)
    counts = season + rng.normal(0, 4, 144)
    assert shifts.level_shifts(counts, 0) == []
    counts[50:] += 30
    counts[100:] -= 45
    found = shifts.level_shifts(counts, 0)
    assert {50, 100} <= {at for at, *_ in found} and len(found) <= 4
    assert shifts.level_shifts(np.full(60, 7.0), 3) == []


def test_first_split_by_definition(spark):
    """One area's months with a gap, against sums written out."""
    rng = random.Random(15)
    counts = {(2010 + k // 12, k % 12 + 1): rng.randint(5, 9) + 20 * (k >= 40) for k in range(4, 76) if k != 30}
    rows = [(3, y, m, n) for (y, m), n in counts.items()]
    found = shifts.shifts_per_area(spark.createDataFrame(rows, "area int, year int, month int, incident_count long")).collect()
    series = [counts.get((2010 + k // 12, k % 12 + 1), 0) for k in range(4, 76)]
    usual = [np.mean(series[k % 12 :: 12]) for k in range(len(series))]
    left = [a - b for a, b in zip(series, usual, strict=True)]
    sums = [abs(sum(left[:k]) - k * np.mean(left)) for k in range(1, len(left))]
    best = max(range(len(sums)), key=lambda k: sums[k]) + 1
    split = next(r for r in found if (r.year - 2010) * 12 + r.month - 1 == best + 4)
    assert math.isclose(split.strength, sums[best - 1] / np.std(left) / math.sqrt(len(left)))
    assert all(r.area == 3 for r in found)
