"""Reconciliation of reading country names with country reference data.

Reading names are ``aqi_readings.country``; reference names are ``name`` of the
country records read from JSON Lines with a declared schema. Comparison is exact.
The readings side is reduced to distinct names by a partial aggregation before any
join or set operation, so only a few rows per task ever shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import keys
from tidewater.plans import readings as readings_plans
from tidewater.sources.countries import read_countries_jsonl


# Cross-checks of each reconciliation form, as DuckDB SQL over the two tables.
KEYS_MATCHED_SQL = """SELECT DISTINCT country AS name FROM aqi_readings
WHERE country IN (SELECT name FROM world_countries)"""
KEYS_INTERSECT_SQL = "SELECT country AS name FROM aqi_readings INTERSECT SELECT name FROM world_countries"
KEYS_UNKNOWN_SQL = """SELECT DISTINCT country AS name FROM aqi_readings r
WHERE NOT EXISTS (SELECT 1 FROM world_countries w WHERE w.name = r.country)"""
KEYS_EXCEPT_KNOWN_SQL = "SELECT country AS name FROM aqi_readings EXCEPT SELECT name FROM world_countries"
KEYS_UNUSED_SQL = """SELECT DISTINCT name FROM world_countries w
WHERE NOT EXISTS (SELECT 1 FROM aqi_readings r WHERE r.country = w.name)"""
KEYS_EXCEPT_READINGS_SQL = "SELECT name FROM world_countries EXCEPT SELECT country AS name FROM aqi_readings"
RECONCILIATION_REPORT_SQL = """
WITH r AS (SELECT country AS name, count(*) AS n FROM aqi_readings WHERE country IS NOT NULL GROUP BY 1),
     w AS (SELECT name, count(*) AS n FROM world_countries WHERE name IS NOT NULL GROUP BY 1)
SELECT coalesce(r.name, w.name) AS name, r.name IS NOT NULL, w.name IS NOT NULL,
       coalesce(r.n, 0), coalesce(w.n, 0)
FROM r FULL OUTER JOIN w ON r.name = w.name
"""


def _sides(spark: SparkSession, readings_path: str, countries_jsonl: str) -> tuple[DataFrame, DataFrame]:
    readings = spark.read.parquet(readings_path)
    countries = read_countries_jsonl(spark, countries_jsonl)
    return readings.select(F.col("country").alias("name")), countries.select("name")


def country_keys_matched_job(spark, readings_path, countries_jsonl):
    return keys.keys_matched(*_sides(spark, readings_path, countries_jsonl))


def country_keys_intersect_job(spark, readings_path, countries_jsonl):
    return keys.keys_intersect(*_sides(spark, readings_path, countries_jsonl))


def country_keys_unknown_job(spark, readings_path, countries_jsonl):
    return keys.keys_unmatched(*_sides(spark, readings_path, countries_jsonl))


def country_keys_except_known_job(spark, readings_path, countries_jsonl):
    return keys.keys_except(*_sides(spark, readings_path, countries_jsonl))


def country_keys_unknown_outer_job(spark, readings_path, countries_jsonl):
    return keys.keys_unmatched_outer(*_sides(spark, readings_path, countries_jsonl))


def country_keys_unused_job(spark, readings_path, countries_jsonl):
    facts, ref = _sides(spark, readings_path, countries_jsonl)
    return keys.keys_unmatched(ref, facts)


def country_keys_except_readings_job(spark, readings_path, countries_jsonl):
    facts, ref = _sides(spark, readings_path, countries_jsonl)
    return keys.keys_except(ref, facts)


def country_keys_unused_outer_job(spark, readings_path, countries_jsonl):
    return keys.keys_unmatched_right_outer(*_sides(spark, readings_path, countries_jsonl))


def country_reconciliation_report_job(spark, readings_path, countries_jsonl):
    return keys.reconciliation_report(*_sides(spark, readings_path, countries_jsonl))


def readings_with_country_job(spark, readings_path, countries_jsonl):
    return readings_plans.readings_with_country(
        spark.read.parquet(readings_path), read_countries_jsonl(spark, countries_jsonl))


def monthly_means_known_countries_job(spark, readings_path, countries_jsonl):
    return readings_plans.monthly_means_known_countries(
        spark.read.parquet(readings_path), read_countries_jsonl(spark, countries_jsonl))
