"""CSV and Parquet readers and writers, positional fields, format choice and
caller-written SQL."""

import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter.plans import day_parts, distance, income, peak_months, stations, views
from blotter.schemas import CRIME_SCHEMA, EXTRACT_TABLES
from blotter.sources import (
    crime_reports,
    csv_to_parquet,
    load_checked_csv,
    read_by_format,
    read_csv,
    read_csv_fields,
    read_table,
    write_csv,
)
from blotter.sources.files import checked_csv
from tests.oracle import rows_of_spark

# Made-up text that stresses CSV quoting: commas, doubled quotes, runs of
# spaces at both ends, an empty string and a NULL.
ODD_TEXT = ['say "hi", ok', "  padded   text  ", "a,b,,c", '""', "", None, "plain"]


def csv_copies(spark, folder, scratch):
    paths = {}
    for no, name in EXTRACT_TABLES.items():
        paths[no] = os.path.join(scratch, f"{name}.csv")
        write_csv(read_table(spark, folder, name), paths[no])
    return paths


def test_odd_text_round_trips(spark, scratch):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(ODD_TEXT)], "id bigint, text string")
    path = os.path.join(scratch, "odd.csv")
    write_csv(df, path)
    back = read_csv(spark, path, schema=df.schema)
    got = {r.id: r.text for r in back.collect()}
    # NULL is written as an empty field, so an empty string reads back as
    # NULL too; every other text round-trips exactly.
    want = {i: (t if t != "" else None) for i, t in enumerate(ODD_TEXT)}
    assert got == want


def test_csv_to_parquet(spark, odd, scratch):
    sources = csv_copies(spark, odd, scratch)
    dest = os.path.join(scratch, "parquet")
    out = csv_to_parquet(spark, sources, dest, CRIME_SCHEMA, names=EXTRACT_TABLES)
    assert out.columns == [f.name for f in CRIME_SCHEMA.fields] + ["extract"]
    assert dict(zip(out.columns, [f.dataType for f in out.schema.fields]))["extract"].simpleString() == "int"
    want = crime_reports(spark, odd, with_extract=True)
    cols = want.columns
    assert rows_of_spark(out, cols) == rows_of_spark(want, cols)
    with pytest.raises(Exception):
        csv_to_parquet(spark, sources, dest, CRIME_SCHEMA, names=EXTRACT_TABLES)


def test_positional_fields_skip_headers(spark, scratch):
    a = spark.createDataFrame([("x", 1, "STREET"), ("y", 2, "Street")], "n string, t int, p string")
    b = spark.createDataFrame([("z", 3, 'ALLEY, "BACK"')], "n string, t int, p string")
    write_csv(a, os.path.join(scratch, "a.csv"))
    write_csv(b, os.path.join(scratch, "b.csv"))
    df = read_csv_fields(spark, [os.path.join(scratch, "a.csv"), os.path.join(scratch, "b.csv")], {"t": 1, "p": 2})
    assert sorted((r.t, r.p) for r in df.collect()) == [("1", "STREET"), ("2", "Street"), ("3", 'ALLEY, "BACK"')]


def test_unknown_format_rejected_before_reading(spark):
    with pytest.raises(ValueError):
        read_by_format(spark, ["/does/not/exist"], "json")
    with pytest.raises(ValueError):
        peak_months.peak_months_from_files(spark, ["/does/not/exist"], "orc")


def test_csv_and_parquet_agree(spark, odd, scratch):
    csv_paths = list(csv_copies(spark, odd, scratch).values())
    parquet_paths = [os.path.join(odd, f"{n}.parquet") for n in EXTRACT_TABLES.values()]
    a = peak_months.peak_months_from_files(spark, csv_paths, "csv")
    b = peak_months.peak_months_from_files(spark, parquet_paths, "parquet")
    assert rows_of_spark(a, a.columns) == rows_of_spark(b, b.columns)
    assert rows_of_spark(b, b.columns) == rows_of_spark(peak_months.peak_months_dense(spark, odd), b.columns)


def test_raw_csv_day_parts_equal_typed(spark, odd, scratch):
    paths = list(csv_copies(spark, odd, scratch).values())
    raw = day_parts.street_day_parts_from_csv(spark, paths).collect()
    typed = day_parts.street_day_parts(spark, odd).collect()
    assert [tuple(r) for r in raw] == [tuple(r) for r in typed]


def test_raw_csv_station_lookup_equals_typed(spark, odd, scratch):
    paths = list(csv_copies(spark, odd, scratch).values())
    station_path = os.path.join(scratch, "stations.csv")
    write_csv(read_table(spark, odd, "police_stations").repartition(1).sortWithinPartitions("fid"), station_path)
    raw = stations.firearm_station_lookup_from_csv(spark, paths, station_path)
    typed = stations.firearm_station_lookup(spark, odd)
    assert rows_of_spark(raw, typed.columns) == rows_of_spark(typed, typed.columns)


def test_nothing_is_written_when_a_destination_exists(spark, odd, scratch):
    sources = csv_copies(spark, odd, scratch)
    dest = os.path.join(scratch, "parquet")
    spark.range(1).write.parquet(os.path.join(dest, f"{EXTRACT_TABLES[2]}.parquet"))
    with pytest.raises(FileExistsError):
        csv_to_parquet(spark, sources, dest, CRIME_SCHEMA, names=EXTRACT_TABLES)
    assert not os.path.exists(os.path.join(dest, f"{EXTRACT_TABLES[1]}.parquet"))


def test_damaged_lines_are_set_aside(spark, scratch):
    # Deliberately corrupted lines, made up for the test.
    lines = ["id,n,note", '1,5,"a, ""b"""', "2,,", "3,7", "4,7,x,y", "5,n/a,x", "5,n/a,x", "6,1.5,x"]
    path = os.path.join(scratch, "lines.csv")
    with open(path, "w") as file:
        file.write("\n".join(lines) + "\n")
    schema = T.StructType().add("id", "long").add("n", "integer").add("note", "string")
    sound, damaged = load_checked_csv(spark, {1: path}, os.path.join(scratch, "out"), schema, key="id")
    assert sorted(map(tuple, sound[1].collect())) == [(1, 5, 'a, "b"'), (2, None, None)]
    assert sorted(map(tuple, damaged.collect())) == [
        (1, 3, "field_count"), (1, 4, "field_count"), (1, 5, "bad_value"), (1, 5, "bad_value"), (1, 6, "bad_value"),
    ]


def test_checked_lines_are_parsed_once(spark, scratch, monkeypatch):
    # Deliberately corrupted lines, made up for the test: some, none and all of a file; the last file has no lines.
    texts = {1: ["1,5", "1,5", ",", "2,n/a", ",n/a", "2,n/a", "3"], 2: ["4,7"], 3: ["5,x", "6"], 4: []}
    paths = {no: os.path.join(scratch, f"{no}.csv") for no in texts}
    for no, lines in texts.items():
        with open(paths[no], "w") as file:
            file.write("\n".join(["id,n", *lines]) + "\n")
    parsed = spark.sparkContext.accumulator(0)

    def counted(*args):
        lines = checked_csv(*args)

        def count(batches):
            for batch in batches:
                parsed.add(batch.num_rows)
                yield batch

        return lines.mapInArrow(count, lines.schema)

    monkeypatch.setattr("blotter.sources.files.checked_csv", counted)
    schema = T.StructType().add("id", "long").add("n", "integer")
    settings, out = spark.conf.getAll, os.path.join(scratch, "out")
    sound, damaged = load_checked_csv(spark, paths, out, schema, key="id")
    assert parsed.value == 10
    assert {no: sorted(map(str, map(tuple, table.collect()))) for no, table in sound.items()} == {
        1: ["(1, 5)", "(1, 5)", "(None, None)"], 2: ["(4, 7)"], 3: [], 4: [],
    }
    assert sorted(map(str, map(tuple, damaged.collect()))) == [
        "(1, 2, 'bad_value')", "(1, 2, 'bad_value')", "(1, 3, 'field_count')", "(1, None, 'bad_value')",
        "(3, 5, 'bad_value')", "(3, 6, 'field_count')",
    ]
    assert all(table.schema == schema for table in sound.values())
    # Nothing but the tables is left, each marked as whole, and the session is as it was.
    assert sorted(os.listdir(out)) == [*(f"extract_{no}.parquet" for no in texts), "quarantine.parquet"]
    assert all("_SUCCESS" in os.listdir(os.path.join(out, table)) for table in os.listdir(out))
    assert spark.conf.getAll.items() >= settings.items()


def test_lists_from_csv_give_the_same_results(spark, odd, scratch):
    paths = {}
    for name in ("rev_geocodes", "zip_incomes", "police_stations"):
        paths[name] = os.path.join(scratch, f"{name}.csv")
        write_csv(read_table(spark, odd, name), paths[name])
    reports = list(csv_copies(spark, odd, scratch).values())
    results = [
        (
            income.income_extremes_from_csv(spark, odd, paths["rev_geocodes"], paths["zip_incomes"]),
            income.income_extremes_descent(spark, odd),
        ),
        (
            distance.division_distance_from_csv(spark, reports, paths["police_stations"]),
            distance.division_firearm_distance(spark, odd),
        ),
        (
            stations.firearm_station_pairs_from_csv(spark, reports, paths["police_stations"]),
            stations.firearm_station_pairs(spark, odd),
        ),
    ]
    for from_csv, typed in results:
        assert from_csv.dtypes == typed.dtypes
        assert rows_of_spark(from_csv, typed.columns) == rows_of_spark(typed, typed.columns)


def test_sql_over_views(spark, odd):
    out = views.sql_over_report_views(spark, odd)
    assert out.columns == ["division", "year", "street reports", "firearm reports"]
    total_street = out.agg(F.sum("`street reports`")).first()[0]
    reports = crime_reports(spark, odd)
    latest = stations.latest_stations(read_table(spark, odd, "police_stations"))
    want = reports.join(latest, reports.area == latest.prec).where(F.col("premis_desc") == "STREET").count()
    assert total_street == want
    custom = views.sql_over_report_views(
        spark, odd, "SELECT count(*) AS n FROM (SELECT `zip_code` FROM zip_incomes) z"
    )
    assert custom.first().n == read_table(spark, odd, "zip_incomes").count()
