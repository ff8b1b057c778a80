"""Fuel-economy reports over the raw vehicle records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabmine.functions.scalar import join_strings, parse_double, parse_whole
from tabmine.operators.relational import average_by, pivot_average
from tabmine.sources.tables import load_table

PIVOT_YEARS = list(range(2011, 2022))


def recent_cars(spark: SparkSession, data_dir: str, after_year: int = 2010, class_text: str = "Cars") -> DataFrame:
    """Cars (class text contains ``class_text``) of model years after ``after_year``, mpg as a number."""
    raw = load_table(spark, data_dir, "vehicles")
    year = parse_whole("year", "int")
    return (
        raw.where(F.col("VClass").contains(class_text) & (year > after_year))
        .select(F.col("VClass").alias("class"), year.alias("year"), parse_double("comb08").alias("mpg"))
    )


def vehicle_mpg_by_class_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rounded mean combined mpg per class and year for recent cars, ordered by class and year."""
    return average_by(recent_cars(spark, data_dir), ["class", "year"], "mpg", 2, "mpg").orderBy("class", "year")


def vehicle_mpg_pivot(spark: SparkSession, data_dir: str, years: list[int] = PIVOT_YEARS) -> DataFrame:
    """Classes as rows, the given model years as columns, rounded mean mpg in the cells."""
    piv = pivot_average(recent_cars(spark, data_dir), "class", "year", "mpg", years, 2)
    return piv.select("class", *[F.col(str(y)) for y in years]).orderBy("class")


def vehicle_mpg_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean combined mpg per fuel type and model year, and its change from the calendar year before."""
    raw = load_table(spark, data_dir, "vehicles").select(
        F.col("fuelType").alias("fuel_type"), parse_whole("year", "int").alias("year"), parse_double("comb08").alias("mpg"))
    yearly = average_by(raw.where("year is not null"), ["fuel_type", "year"], "mpg", 2, "mpg")
    before = yearly.select("fuel_type", (F.col("year") + 1).alias("year"), F.col("mpg").alias("earlier"))
    change = F.round(F.col("mpg") - F.col("earlier"), 2)
    return yearly.join(before, ["fuel_type", "year"], "left").select("fuel_type", "year", "mpg", change.alias("change"))


def vehicle_full_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Make and model joined by one space; null when either is null."""
    raw = load_table(spark, data_dir, "vehicles")
    return raw.select("id", join_strings(["make", "model"], " ").alias("full_name"))


VEHICLE_MPG_BY_CLASS_YEAR_SQL = """
WITH v AS (
  SELECT VClass AS class,
         CASE WHEN regexp_full_match(trim(year), '[+-]?[0-9]+') THEN TRY_CAST(trim(year) AS INTEGER) END AS year,
         CASE WHEN regexp_full_match(trim(comb08), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(trim(comb08) AS DOUBLE) END AS mpg
  FROM vehicles WHERE contains(VClass, 'Cars'))
SELECT class, year, round(avg(mpg), 2) AS mpg FROM v WHERE year > 2010 GROUP BY class, year
"""

VEHICLE_FULL_NAMES_SQL = "SELECT id, make || ' ' || model AS full_name FROM vehicles"

VEHICLE_MPG_PIVOT_SQL = """
WITH v AS (
  SELECT VClass AS class,
         CASE WHEN regexp_full_match(trim(year), '[+-]?[0-9]+') THEN TRY_CAST(trim(year) AS INTEGER) END AS year,
         CASE WHEN regexp_full_match(trim(comb08), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(trim(comb08) AS DOUBLE) END AS mpg
  FROM vehicles WHERE contains(VClass, 'Cars'))
SELECT class,
""" + ",\n".join(
    f"  round(avg(mpg) FILTER (WHERE year = {y}), 2) AS \"{y}\"" for y in PIVOT_YEARS
) + "\nFROM v WHERE year > 2010 GROUP BY class\n"
