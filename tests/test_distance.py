"""Distance analyses against plain-Python geodesy on the same rows."""

import re
from collections import defaultdict

import pytest

from blotter.plans import distance, stations
from blotter.sources import crime_reports, police_stations
from tests.geodesy import lambert_inverse, vincenty_km


def station_table(spark, folder):
    out = {}
    for r in police_stations(spark, folder).collect():
        lat, lon = lambert_inverse(r.x, r.y)
        out[r.fid] = (r.prec, r.division, lat, lon)
    return out


def latest(table):
    best = {}
    for fid, (prec, division, lat, lon) in table.items():
        if prec not in best or fid > best[prec][0]:
            best[prec] = (fid, division, lat, lon)
    return best


def located_rows(spark, folder):
    rows = crime_reports(spark, folder).select("dr_no", "area", "lat", "lon", "weapon_used_cd").collect()
    return [r for r in rows if r.lat not in (None, 0) and r.lon not in (None, 0)]


def test_stations_reprojected(spark, odd):
    want = station_table(spark, odd)
    for r in stations.stations_reprojected(spark, odd).collect():
        prec, division, lat, lon = want[r.fid]
        assert (r.prec, r.division) == (prec, division)
        assert abs(r.lat - lat) < 4e-8 and abs(r.lon - lon) < 4e-8


@pytest.mark.parametrize("which", ["small", "odd"])
def test_division_distance(spark, request, which):
    folder = request.getfixturevalue(which)
    st = station_table(spark, folder)
    sums = defaultdict(lambda: [0, 0.0])
    for r in located_rows(spark, folder):
        if r.weapon_used_cd is None or not re.search(r"1[0-9]{2}", str(r.weapon_used_cd)):
            continue
        for prec, division, lat, lon in st.values():
            if prec == r.area:
                sums[division][0] += 1
                sums[division][1] += vincenty_km(r.lat, r.lon, lat, lon)
    got = {r.division: r for r in distance.division_firearm_distance(spark, folder).collect()}
    assert set(got) == set(sums)
    for division, (n, total) in sums.items():
        assert got[division].incident_count == n
        assert abs(got[division].avg_distance_km - total / n) < 1e-8


def close(a, b, tol=1e-8):
    return (a is None and b is None) or (a is not None and b is not None and abs(a - b) <= tol)


def test_incident_station_distance(spark, odd):
    st = station_table(spark, odd)
    want = []
    for r in located_rows(spark, odd):
        for fid, (prec, _d, lat, lon) in st.items():
            if prec == r.area:
                want.append((r.dr_no, fid, r.lat, r.lon, vincenty_km(r.lat, r.lon, lat, lon)))
    got = [
        (r.dr_no, r.fid, r.lat, r.lon, r.distance_km)
        for r in distance.incident_station_distance(spark, odd).collect()
    ]
    assert len(got) == len(want)
    for g, w in zip(sorted(got), sorted(want)):
        assert g[:4] == w[:4] and close(g[4], w[4])


@pytest.mark.parametrize("which", ["small", "odd"])
def test_nearest_station_brute_force(spark, request, which):
    folder = request.getfixturevalue(which)
    cur = latest(station_table(spark, folder))
    want = []
    for r in located_rows(spark, folder):
        d = sorted((vincenty_km(r.lat, r.lon, lat, lon), prec) for prec, (_f, _d, lat, lon) in cur.items())
        own = next((km for km, prec in d if prec == r.area), None)
        want.append((r.dr_no, r.area, r.lat, r.lon, d, own))
    got = distance.nearest_station_per_incident(spark, folder).collect()
    assert len(got) == len(want)
    # Rows of one report number and area are interchangeable; match them by
    # their distances.
    want.sort(key=lambda w: (w[0], w[1], w[4][0][0]))
    got.sort(key=lambda r: (r.dr_no, r.area, r.nearest_km))
    for g, (dr_no, area, _lat, _lon, d, own) in zip(got, want):
        assert (g.dr_no, g.area) == (dr_no, area)
        assert close(g.nearest_km, d[0][0]) and close(g.own_km, own)
        # The nearest precinct is the true one, or one tied within tolerance.
        assert any(prec == g.nearest_prec and close(km, d[0][0]) for km, prec in d)
        assert g.is_own == (g.nearest_prec == g.area)


def test_station_pairs(spark, odd):
    rows = distance.station_pair_distances(spark, odd).collect()
    n = len(latest(station_table(spark, odd)))
    assert len(rows) == n * (n - 1)
    d = {(r.prec_a, r.prec_b): r.distance_km for r in rows}
    for (a, b), km in d.items():
        assert abs(km - d[(b, a)]) < 1e-9


def test_quantiles_within_rank_error(spark, small):
    st = station_table(spark, small)
    dists = defaultdict(list)
    for r in located_rows(spark, small):
        if r.weapon_used_cd is None or not re.search(r"1[0-9]{2}", str(r.weapon_used_cd)):
            continue
        for prec, division, lat, lon in st.values():
            if prec == r.area:
                dists[division].append(vincenty_km(r.lat, r.lon, lat, lon))
    for r in distance.division_distance_quantiles_approx(spark, small).collect():
        values = sorted(dists[r.division])
        n = len(values)
        assert r.incident_count == n
        for q, got in ((0.5, r.median_km), (0.9, r.p90_km)):
            ranks = [i for i, v in enumerate(values) if abs(v - got) <= 1e-6 * max(abs(v), 1)]
            assert ranks and min(abs(i + 1 - q * n) for i in ranks) <= 0.01 * n + 1


def test_enriched_table(spark, odd, scratch):
    out = distance.crime_reports_enriched(spark, odd, dest=f"{scratch}/enriched")
    assert out.count() == crime_reports(spark, odd).count()
    bad = out.where("(station_km IS NOT NULL) AND NOT (day_part IN ('Morning', 'Afternoon', 'Evening', 'Night'))")
    assert bad.count() == 0


def test_nearest_of_none_one_and_two_stations(spark):
    points = spark.createDataFrame([(1, 34.0, -118.0), (2, 34.5, -118.5)], "area int, lat double, lon double")
    stations = [(1, 34.01, -118.0), (2, 34.5, -118.4)]
    for known, want in ((0, [None, None]), (1, [1, 1]), (2, [1, 2])):
        listed = spark.createDataFrame(stations[:known], "prec int, station_lat double, station_lon double")
        rows = distance.nearest_stations(points, listed).orderBy("area").collect()
        assert [r.nearest_prec for r in rows] == want
        assert [r.nearest_km is None for r in rows] == [p is None for p in want]
