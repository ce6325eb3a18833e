"""Block alerts from files that arrive in any order, one batch for each file."""

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest

from blotter.schemas import CRIME_COLUMNS, CRIME_SCHEMA
from blotter.streaming import StreamRun, alerts, block_alert_stream, current_alerts, report_stream

FIRST = dt.date(2012, 1, 1)


def made_up_reports(rng):
    """Quiet and busy blocks with a few weeks of many reports; some rows repeat or lack a day."""
    rows = []
    for block in range(6):
        days = [rng.randint(0, 800) for _ in range(10 + 15 * block)]
        for surge in rng.sample(range(60, 800), 3):
            days += [surge + rng.randint(0, 20) for _ in range(rng.randint(2, 14))]
        rows += [(len(rows) + n, FIRST + dt.timedelta(day), 34.0 + block, -118.0) for n, day in enumerate(days)]
    rows += rng.choices(rows, k=40) + [(1, None, 34.0, -118.0), (2, FIRST, 0.0, -118.0), (3, FIRST, None, None)]
    return rows


def alerts_by_definition(rows):
    days = defaultdict(Counter)
    for _, day, lat, lon in {r for r in rows if r[1] and r[2]}:
        days[lat, lon][day.toordinal()] += 1
    found = []
    for block, count in days.items():
        last = None
        for day in sorted(count):
            recent = sum(count[d] for d in range(day - 13, day + 1))
            usual = sum(count[d] for d in range(day - 377, day - 13)) / 26
            if recent >= 3 and recent > 3 * usual and dt.date.fromordinal(day) >= dt.date(2012, 3, 1):
                if last is None or day - last > 14:
                    found.append((*block, dt.date.fromordinal(day), recent, usual))
                last = day
    return sorted(found)


@pytest.mark.parametrize("order", ["by day", "mixed"])
def test_alerts_whatever_the_order_of_files(spark, scratch, order, monkeypatch):
    monkeypatch.setattr(alerts, "WHOLE_EVERY", 3)
    rng = random.Random(9)
    rows = made_up_reports(rng)
    files = sorted(rows, key=lambda r: (r[1] is None, r[1]))
    chunks = [files[k * len(files) // 7 : (k + 1) * len(files) // 7] for k in range(7)]
    if order == "mixed":
        rng.shuffle(chunks)
    run = StreamRun(f"{scratch}/checkpoint", f"{scratch}/result")
    for part in (chunks[:4], chunks[4:]):
        for chunk in part:
            table = [
                tuple((dict.fromkeys(CRIME_COLUMNS) | {
                    "dr_no": n, "date_rptd": day and day.strftime("%m/%d/%Y 12:00:00 AM"), "lat": lat, "lon": lon
                }).values()) for n, day, lat, lon in chunk
            ]
            spark.createDataFrame(table, CRIME_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        query = block_alert_stream(report_stream(spark, f"{scratch}/in", files_per_batch=1), run, first_day=dt.date(2012, 3, 1))
        query.awaitTermination()
    want = alerts_by_definition(rows)
    assert len(want) > 5
    assert sorted(map(tuple, current_alerts(spark, run.result_dir).collect())) == want
