"""Victims, ZIP codes and median incomes.

Reports reach a ZIP code through the reverse-geocode list (exact latitude and
longitude equality) and an income through the ZIP income list (ZIP codes
compared as integers). The plans are shaped for a report table far larger
than either list:

- the two lists are joined with each other first, so the report table is
  joined once, to a (lat, lon) -> (zip, income) lookup;
- counting jobs aggregate reports per coordinate pair before that join, so a
  block holding a third of all reports arrives at the join as a handful of
  partially aggregated rows rather than a skewed partition;
- Spark broadcasts a list when it measures it as small (see
  :mod:`blotter.operators.bounded`), and shuffles otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions import descent_label, integer_key, money_to_int, occurrence_year, zip5
from blotter.functions.dates import text_year, text_year_int
from blotter.plans.reports import located
from blotter.operators import check_strategy, extreme_distinct, join_with_strategy, lookup_join, smallest_per_key
from blotter.schemas import GEOCODE_SCHEMA, INCOME_SCHEMA
from blotter.session import cut_lineage
from blotter.sources import crime_reports, read_csv, rev_geocodes, zip_incomes

# Year and number of extreme incomes of the income-extremes analyses.
DEFAULT_YEAR = 2015
DEFAULT_K = 3

SIDES = ("highest", "lowest")

# ---------------------------------------------------------------------------
# Dimension lists


def one_zip_per_point(geocodes: DataFrame) -> DataFrame:
    """(lat, lon, zip): per exact coordinate pair, the smallest non-NULL
    five-digit ZIP in text order, NULL when every row's ZIP is NULL."""
    return smallest_per_key(geocodes, ["lat", "lon"], zip5("zipcode"), "zip")


def parse_incomes(incomes: DataFrame) -> DataFrame:
    """(zip_code, community, income) with the money text as whole dollars."""
    return incomes.select("zip_code", "community", money_to_int("estimated_median_income").alias("income"))


def point_incomes(geocodes: DataFrame, incomes: DataFrame) -> DataFrame:
    """(lat, lon, zip, income) for every point whose ZIP matches an income row.

    A ZIP listed twice in the income list gives the point twice.
    """
    points = one_zip_per_point(geocodes).withColumn("zip_key", integer_key("zip"))
    priced = parse_incomes(incomes).select(integer_key("zip_code").alias("zip_key"), "income")
    return lookup_join(points.where(F.col("zip_key").isNotNull()), priced, "zip_key").drop("zip_key")


def victims(reports: DataFrame) -> DataFrame:
    return reports.where(F.col("vict_descent").isNotNull())


def victims_of_year(reports: DataFrame, year: int) -> DataFrame:
    """Victims whose day text holds ``year`` in characters 7-10 (not parsed)."""
    return victims(reports).where(text_year("date_occ") == F.lit(str(year)))


# ---------------------------------------------------------------------------
# Extreme incomes


def income_extremes(joined: DataFrame, k: int, by: tuple[str, ...] = ()) -> DataFrame:
    """(by..., income, side, income_rank): the k highest and k lowest distinct
    non-NULL incomes of ``joined`` (per ``by`` group). An income may be on
    both sides when there are fewer than 2k."""
    parts = []
    for side in SIDES:
        ranked = extreme_distinct(joined, "income", k, highest=side == "highest", partition=by, rank_name="income_rank")
        parts.append(ranked.select(*by, "income", F.lit(side).alias("side"), F.col("income_rank").cast("int")))
    return parts[0].unionByName(parts[1])


def counts_in_extremes(joined_counts: DataFrame, k: int, by: tuple[str, ...] = ()) -> DataFrame:
    """Victims by (by..., side, descent label) in the extreme-income areas.

    ``joined_counts`` holds (by..., vict_descent, income, n). The extremes
    table has at most 2k rows per group and is broadcast.
    """
    extremes = income_extremes(joined_counts, k, by)
    matched = joined_counts.join(F.broadcast(extremes.drop("income_rank")), [*by, "income"])
    return matched.groupBy(*by, "side", descent_label("vict_descent").alias("descent")).agg(
        F.sum("n").alias("victim_count")
    )


def victim_counts_with_income(reports: DataFrame, points: DataFrame, by: list) -> DataFrame:
    """Victims pre-counted per (by..., lat, lon, vict_descent), then priced.

    Returns (by..., vict_descent, zip, income, n).
    """
    keyed = reports.groupBy(*by, "lat", "lon", "vict_descent").agg(F.count(F.lit(1)).alias("n"))
    return lookup_join(keyed, points, ["lat", "lon"]).drop("lat", "lon")


# ---------------------------------------------------------------------------
# Jobs over a folder of input tables


def geocodes_one_zip_per_point(spark: SparkSession, base_dir: str) -> DataFrame:
    return one_zip_per_point(rev_geocodes(spark, base_dir))


def zip_incomes_parsed(spark: SparkSession, base_dir: str) -> DataFrame:
    return parse_incomes(zip_incomes(spark, base_dir))


def reports_with_zip_income(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every report whose position has a ZIP with an income row, enriched."""
    points = point_incomes(rev_geocodes(spark, base_dir), zip_incomes(spark, base_dir))
    reports = crime_reports(spark, base_dir).select("dr_no", "area", "vict_descent", "date_occ", "lat", "lon")
    joined = lookup_join(reports, points, ["lat", "lon"])
    return joined.select("dr_no", "area", "vict_descent", "date_occ", "zip", "income")


def zip_join_by_strategy(spark: SparkSession, base_dir: str, strategy: str = "merge") -> DataFrame:
    """The report -> ZIP -> income join with both joins under ``strategy``
    (``broadcast``, ``merge``, ``shuffle_hash`` or ``shuffle_replicate_nl``).

    The name is checked before anything is read. Every strategy gives the
    same rows; the choice is the caller's, so no size check is applied.
    ``shuffle_replicate_nl`` compares every report with every geocode point
    and suits small inputs only.
    """
    check_strategy(strategy)
    geo = one_zip_per_point(rev_geocodes(spark, base_dir))
    priced = parse_incomes(zip_incomes(spark, base_dir)).select(
        integer_key("zip_code").alias("zip_key"), "income"
    )
    reports = crime_reports(spark, base_dir).select("dr_no", "area", "vict_descent", "date_occ", "lat", "lon")
    located = join_with_strategy(reports, geo, ["lat", "lon"], strategy).withColumn("zip_key", integer_key("zip"))
    joined = join_with_strategy(located, priced, "zip_key", strategy)
    return joined.select("dr_no", "area", "vict_descent", "date_occ", "zip", "income")


def victims_year_decoded(spark: SparkSession, base_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    reports = victims_of_year(crime_reports(spark, base_dir), year)
    return reports.select("dr_no", "lat", "lon", descent_label("vict_descent").alias("descent"))


def victims_by_zip_descent(spark: SparkSession, base_dir: str) -> DataFrame:
    """Victims of all years per ZIP (NULL one group) and descent label."""
    points = one_zip_per_point(rev_geocodes(spark, base_dir))
    keyed = victims(crime_reports(spark, base_dir)).groupBy("lat", "lon", "vict_descent").agg(
        F.count(F.lit(1)).alias("n")
    )
    joined = lookup_join(keyed, points, ["lat", "lon"])
    return joined.groupBy("zip", descent_label("vict_descent").alias("descent")).agg(
        F.sum("n").alias("victim_count")
    )


def descent_label_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Victims per parsed occurrence year (NULL one group) and descent label."""
    reports = victims(crime_reports(spark, base_dir))
    return reports.groupBy(
        occurrence_year("date_occ").alias("year"), descent_label("vict_descent").alias("descent")
    ).agg(F.count(F.lit(1)).alias("victim_count"))


def priced_victim_counts(reports: DataFrame, points: DataFrame, year: int) -> DataFrame:
    """Victims of ``year`` per (vict_descent, zip, income) of the priced ``points``."""
    return victim_counts_with_income(victims_of_year(reports, year), points, by=[])


def _priced_victim_counts(spark: SparkSession, base_dir: str, year: int) -> DataFrame:
    points = point_incomes(rev_geocodes(spark, base_dir), zip_incomes(spark, base_dir))
    return priced_victim_counts(crime_reports(spark, base_dir), points, year)


def victim_income_top3(spark: SparkSession, base_dir: str, year: int = DEFAULT_YEAR, k: int = DEFAULT_K) -> DataFrame:
    """The k highest distinct incomes of ZIP areas with victims in ``year``."""
    joined = _priced_victim_counts(spark, base_dir, year)
    return extreme_distinct(joined, "income", k, highest=True, rank_name="income_rank").select(
        "income", F.col("income_rank").cast("int")
    )


def victim_income_bottom3(spark: SparkSession, base_dir: str, year: int = DEFAULT_YEAR, k: int = DEFAULT_K) -> DataFrame:
    """The k lowest distinct incomes of ZIP areas with victims in ``year``."""
    joined = _priced_victim_counts(spark, base_dir, year)
    return extreme_distinct(joined, "income", k, highest=False, rank_name="income_rank").select(
        "income", F.col("income_rank").cast("int")
    )


def income_extremes_descent(spark: SparkSession, base_dir: str, year: int = DEFAULT_YEAR, k: int = DEFAULT_K) -> DataFrame:
    """Victims of ``year`` by descent in the k richest and k poorest ZIP areas."""
    # The counts feed three branches (the counts and both extremes); they are
    # one row per position and descent, so writing them once is cheap.
    return counts_in_extremes(cut_lineage(_priced_victim_counts(spark, base_dir, year), "victim-counts"), k)


def income_extremes_from_csv(
    spark: SparkSession,
    base_dir: str,
    geocode_path: str,
    income_path: str,
    year: int = DEFAULT_YEAR,
    k: int = DEFAULT_K,
) -> DataFrame:
    """:func:`income_extremes_descent` with the geocode and income lists from CSV
    files and the reports from the tables in ``base_dir``."""
    geocodes = read_csv(spark, geocode_path, GEOCODE_SCHEMA)
    points = point_incomes(geocodes, read_csv(spark, income_path, INCOME_SCHEMA))
    counts = priced_victim_counts(crime_reports(spark, base_dir), points, year)
    return counts_in_extremes(cut_lineage(counts, "victim-counts"), k)


def victims_in_extreme_income_zips(
    spark: SparkSession, base_dir: str, year: int = DEFAULT_YEAR, k: int = DEFAULT_K
) -> DataFrame:
    """The victim rows behind :func:`income_extremes_descent`, one per side.

    The extreme incomes come from counts per position. The victim rows are then
    joined once, to the positions that have one of these incomes.
    """
    points = point_incomes(rev_geocodes(spark, base_dir), zip_incomes(spark, base_dir))
    reports = crime_reports(spark, base_dir)
    incomes = priced_victim_counts(reports, points, year).select("income").distinct()
    extremes = income_extremes(cut_lineage(incomes, "victim-incomes"), k).drop("income_rank")
    rows = victims_of_year(reports, year).select("dr_no", "vict_descent", "lat", "lon")
    matched = lookup_join(rows, points.join(F.broadcast(extremes), "income"), ["lat", "lon"])
    return matched.select("side", "dr_no", "vict_descent", "zip", "income")


def income_extremes_by_year(spark: SparkSession, base_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """For every text year, victims by descent in that year's k richest and k
    poorest ZIP areas. Day texts whose characters 7-10 are not four digits
    are skipped."""
    points = point_incomes(rev_geocodes(spark, base_dir), zip_incomes(spark, base_dir))
    reports = victims(crime_reports(spark, base_dir)).withColumn("year", text_year_int("date_occ"))
    reports = reports.where(F.col("year").isNotNull())
    joined = cut_lineage(victim_counts_with_income(reports, points, by=["year"]), "victim-counts")
    return counts_in_extremes(joined, k, by=("year",)).select("year", "side", "descent", "victim_count")


def zips_without_income(spark: SparkSession, base_dir: str) -> DataFrame:
    """ZIP codes reached by reports with no income row ('no_row') or only
    NULL incomes ('no_income'), with their report counts."""
    points = one_zip_per_point(rev_geocodes(spark, base_dir)).where(F.col("zip").isNotNull())
    per_point = crime_reports(spark, base_dir).groupBy("lat", "lon").agg(F.count(F.lit(1)).alias("n"))
    per_zip = lookup_join(per_point, points, ["lat", "lon"]).groupBy("zip").agg(F.sum("n").alias("report_count"))
    priced = parse_incomes(zip_incomes(spark, base_dir)).groupBy(integer_key("zip_code").alias("zip_key")).agg(
        F.count("income").alias("incomes")
    )
    keyed = per_zip.withColumn("zip_key", integer_key("zip"))
    joined = lookup_join(keyed, priced.where(F.col("zip_key").isNotNull()), "zip_key", how="left")
    reason = F.when(F.col("incomes").isNull(), F.lit("no_row")).when(F.col("incomes") == 0, F.lit("no_income"))
    return joined.select("zip", reason.alias("reason"), "report_count").where(F.col("reason").isNotNull())


def unmatched_report_coordinates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Located report positions that no reverse-geocode row has, with their
    report counts.

    Reports are counted per position first, so a block holding a large share
    of all reports is one row before the anti join against the distinct
    geocode points.
    """
    per_point = located(crime_reports(spark, base_dir)).groupBy("lat", "lon").agg(
        F.count(F.lit(1)).alias("report_count")
    )
    known = rev_geocodes(spark, base_dir).select("lat", "lon").distinct()
    return lookup_join(per_point, known, ["lat", "lon"], how="left_anti")


# ---------------------------------------------------------------------------
# The same results as SQL (DuckDB dialect) over views named like the input
# tables, for checking the jobs above.

_REPORTS = "(SELECT * FROM crimes_2010_2019 UNION ALL SELECT * FROM crimes_2020_present)"
_GEO = "(SELECT lat, lon, min(substr(zipcode, 1, 5)) AS zip FROM rev_geocodes GROUP BY lat, lon)"
_INC = """(SELECT zip_code, community,
  TRY_CAST(CASE WHEN regexp_full_match(replace(replace(estimated_median_income, '$', ''), ',', ''), '\\s*[+-]?[0-9]+\\s*')
                THEN replace(replace(estimated_median_income, '$', ''), ',', '') END AS INTEGER) AS income
  FROM zip_incomes)"""
_KEY = "TRY_CAST(CASE WHEN regexp_full_match(trim({0}), '[+-]?[0-9]+') THEN trim({0}) END AS BIGINT)"
_LABEL = """CASE vict_descent WHEN 'A' THEN 'Other Asian' WHEN 'B' THEN 'Black' WHEN 'C' THEN 'Chinese'
  WHEN 'D' THEN 'Cambodian' WHEN 'F' THEN 'Filipino' WHEN 'G' THEN 'Guamanian'
  WHEN 'H' THEN 'Hispanic/Latin/Mexican' WHEN 'I' THEN 'American Indian/Alaskan Native'
  WHEN 'J' THEN 'Japanese' WHEN 'K' THEN 'Korean' WHEN 'L' THEN 'Laotian' WHEN 'O' THEN 'Other'
  WHEN 'P' THEN 'Pacific Islander' WHEN 'S' THEN 'Samoan' WHEN 'U' THEN 'Hawaiian'
  WHEN 'V' THEN 'Vietnamese' WHEN 'W' THEN 'White' WHEN 'X' THEN 'Unknown' WHEN 'Z' THEN 'Asian Indian'
  ELSE vict_descent END"""

GEOCODES_ONE_ZIP_SQL = _GEO

ZIP_INCOMES_PARSED_SQL = _INC

REPORTS_WITH_ZIP_INCOME_SQL = f"""
SELECT r.dr_no, r.area, r.vict_descent, r.date_occ, g.zip, i.income
FROM {_REPORTS} r JOIN {_GEO} g ON r.lat = g.lat AND r.lon = g.lon
JOIN {_INC} i ON {_KEY.format('g.zip')} = {_KEY.format('i.zip_code')}
"""

VICTIMS_YEAR_DECODED_SQL = f"""
SELECT dr_no, lat, lon, {_LABEL} AS descent FROM {_REPORTS}
WHERE vict_descent IS NOT NULL AND substr(date_occ, 7, 4) = '2015'
"""

VICTIMS_BY_ZIP_DESCENT_SQL = f"""
SELECT g.zip, {_LABEL} AS descent, count(*) AS victim_count
FROM {_REPORTS} r JOIN {_GEO} g ON r.lat = g.lat AND r.lon = g.lon
WHERE vict_descent IS NOT NULL GROUP BY 1, 2
"""

DESCENT_LABEL_COUNTS_SQL = f"""
SELECT CAST(year(try_strptime(date_occ, '%m/%d/%Y %I:%M:%S %p')) AS INTEGER) AS year,
       {_LABEL} AS descent, count(*) AS victim_count
FROM {_REPORTS} WHERE vict_descent IS NOT NULL GROUP BY 1, 2
"""

_JOINED_2015 = f"""(SELECT r.dr_no, r.vict_descent, g.zip, i.income
FROM {_REPORTS} r JOIN {_GEO} g ON r.lat = g.lat AND r.lon = g.lon
JOIN {_INC} i ON {_KEY.format('g.zip')} = {_KEY.format('i.zip_code')}
WHERE r.vict_descent IS NOT NULL AND substr(r.date_occ, 7, 4) = '2015')"""

VICTIM_INCOME_TOP3_SQL = f"""
SELECT income, CAST(row_number() OVER (ORDER BY income DESC) AS INTEGER) AS income_rank
FROM (SELECT DISTINCT income FROM {_JOINED_2015} WHERE income IS NOT NULL) QUALIFY income_rank <= 3
"""

VICTIM_INCOME_BOTTOM3_SQL = f"""
SELECT income, CAST(row_number() OVER (ORDER BY income ASC) AS INTEGER) AS income_rank
FROM (SELECT DISTINCT income FROM {_JOINED_2015} WHERE income IS NOT NULL) QUALIFY income_rank <= 3
"""

_EXTREMES_2015 = f"""(
SELECT income, 'highest' AS side FROM ({VICTIM_INCOME_TOP3_SQL})
UNION ALL SELECT income, 'lowest' FROM ({VICTIM_INCOME_BOTTOM3_SQL}))"""

INCOME_EXTREMES_DESCENT_SQL = f"""
SELECT e.side, {_LABEL} AS descent, count(*) AS victim_count
FROM {_JOINED_2015} j JOIN {_EXTREMES_2015} e ON j.income = e.income GROUP BY 1, 2
"""

VICTIMS_IN_EXTREME_INCOME_ZIPS_SQL = f"""
SELECT e.side, j.dr_no, j.vict_descent, j.zip, j.income
FROM {_JOINED_2015} j JOIN {_EXTREMES_2015} e ON j.income = e.income
"""

INCOME_EXTREMES_BY_YEAR_SQL = f"""
WITH j AS (
  SELECT CAST(substr(r.date_occ, 7, 4) AS INTEGER) AS year, r.vict_descent, i.income
  FROM {_REPORTS} r JOIN {_GEO} g ON r.lat = g.lat AND r.lon = g.lon
  JOIN {_INC} i ON {_KEY.format('g.zip')} = {_KEY.format('i.zip_code')}
  WHERE r.vict_descent IS NOT NULL AND regexp_full_match(substr(r.date_occ, 7, 4), '[0-9]{{4}}')),
d AS (SELECT DISTINCT year, income FROM j WHERE income IS NOT NULL),
e AS (SELECT year, income, 'highest' AS side FROM d
        QUALIFY dense_rank() OVER (PARTITION BY year ORDER BY income DESC) <= 3
      UNION ALL
      SELECT year, income, 'lowest' FROM d
        QUALIFY dense_rank() OVER (PARTITION BY year ORDER BY income ASC) <= 3)
SELECT j.year, e.side, {_LABEL} AS descent, count(*) AS victim_count
FROM j JOIN e ON j.year = e.year AND j.income = e.income GROUP BY 1, 2, 3
"""

ZIPS_WITHOUT_INCOME_SQL = f"""
WITH z AS (SELECT g.zip, count(*) AS report_count
           FROM {_REPORTS} r JOIN {_GEO} g ON r.lat = g.lat AND r.lon = g.lon
           WHERE g.zip IS NOT NULL GROUP BY 1),
i AS (SELECT {_KEY.format('zip_code')} AS k, count(income) AS incomes FROM {_INC} GROUP BY 1)
SELECT z.zip, CASE WHEN i.k IS NULL THEN 'no_row' ELSE 'no_income' END AS reason, z.report_count
FROM z LEFT JOIN i ON {_KEY.format('z.zip')} = i.k
WHERE i.k IS NULL OR i.incomes = 0
"""

UNMATCHED_COORDINATES_SQL = f"""
SELECT r.lat, r.lon, count(*) AS report_count FROM {_REPORTS} r
WHERE r.lat IS NOT NULL AND r.lon IS NOT NULL AND r.lat <> 0 AND r.lon <> 0
  AND NOT EXISTS (SELECT 1 FROM rev_geocodes g WHERE g.lat = r.lat AND g.lon = r.lon)
GROUP BY 1, 2
"""
