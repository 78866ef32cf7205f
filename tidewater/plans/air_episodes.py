"""Episodes of bad air: unbroken runs of days above a limit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.dates import lenient_date
from tidewater.functions.numeric import round_half_even_ratio
from tidewater.session import read_table
from tidewater.sources.readings import READINGS_COLUMNS

# The highest value of the status band 'Moderate'.
BAD_AIR_LIMIT = 100

# Episodes above the limit, as DuckDB SQL.
EPISODES_SQL = f"""
WITH readings AS (
  SELECT DISTINCT date, country, status, aqi_value FROM aqi_readings
), days AS (
  SELECT country, aqi_value,
         CAST(CASE WHEN regexp_full_match(date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_strptime(date, '%Y-%m-%d')
                   WHEN regexp_full_match(date, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') THEN try_strptime(date, '%m/%d/%Y')
              END AS DATE) AS day
  FROM readings
), bad AS (
  SELECT country, day, sum(aqi_value)::HUGEINT AS s, count(aqi_value) AS n FROM days
  WHERE day IS NOT NULL AND country IS NOT NULL GROUP BY ALL HAVING sum(aqi_value) > {BAD_AIR_LIMIT} * count(aqi_value)
), runs AS (
  SELECT *, day - CAST(row_number() OVER (PARTITION BY country ORDER BY day) AS INTEGER) AS run FROM bad
)
SELECT country, min(day) AS first_day, max(day) AS last_day, CAST(count(*) AS INTEGER) AS days,
       max(CAST(round_even(CAST(s AS DECIMAL(38,0)) * 10 / n, 0) AS DOUBLE) / 10) AS peak
FROM runs GROUP BY country, run
"""


def bad_air_episodes(readings: DataFrame, limit: int = BAD_AIR_LIMIT) -> DataFrame:
    """(country, first_day, last_day, days, peak) of every longest run of consecutive days whose
    exact mean is above ``limit``.

    Repeated readings count once. Rows shrink to one per country and day before they are
    put in order, so an order never holds more rows than the calendar has days.
    """
    dated = (readings.select(*READINGS_COLUMNS).withColumn("day", lenient_date(F.col("date")))
             .where("day is not null and country is not null").distinct())
    bad = (dated.groupBy("country", "day").agg(F.sum("aqi_value").alias("total"), F.count("aqi_value").alias("n"))
           .where(F.col("total") > F.col("n") * limit))
    place = F.row_number().over(Window.partitionBy("country").orderBy("day"))
    return (bad.withColumn("run", F.date_sub("day", place)).groupBy("country", "run")
            .agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"), F.count(F.lit(1)).cast("int").alias("days"),
                 F.max(round_half_even_ratio(F.col("total"), F.col("n"))).alias("peak")).drop("run"))


def bad_air_episodes_job(spark: SparkSession, data_dir: str, limit: int = BAD_AIR_LIMIT) -> DataFrame:
    return bad_air_episodes(read_table(spark, data_dir, "aqi_readings"), limit)
