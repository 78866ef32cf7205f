"""Loading raw readings into a typed table, delivery by delivery.

The target folder holds ``readings``, partitioned by month, and ``quarantine``. Every row
carries a checksum of its four raw columns, by which a later delivery recognises what is
already there. A load that stops half way is simply run again.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.dates import lenient_date
from tidewater.plans.country_repair import repair_names
from tidewater.session import new_output_dir, read_table, work_dir
from tidewater.sources.readings import READINGS_COLUMNS

LOADED_COLUMNS = ["reading_date", "country", "status", "aqi_value"]


def _stored(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def load_delivery(readings: DataFrame, countries: DataFrame, target: str) -> None:
    """Add the rows of one delivery that ``target`` does not hold yet.

    Equal raw rows are loaded once, also across deliveries. ``country`` becomes the reference
    name nearest to it, if there is exactly one. Rows without a valid date or a country go to
    the quarantine with a ``reason``.
    """
    spark = readings.sparkSession
    work_dir(spark)
    repaired = repair_names(readings.select(F.col("country").alias("name")), countries)
    repaired = repaired.where("repaired_name is not null").select(F.col("name").alias("country"), "repaired_name")
    rows = (readings.select(*READINGS_COLUMNS).distinct()
            .withColumn("checksum", F.md5(F.to_json(F.struct(*READINGS_COLUMNS))))
            .withColumn("reading_date", lenient_date(F.col("date"))))
    reason = F.when(F.col("date").isNull(), "no date").when(F.col("reading_date").isNull(), "invalid date").when(
        F.col("country").isNull(), "no country")
    rows = rows.withColumn("reason", reason)

    held = _stored(spark, f"{target}/quarantine")
    rejected = rows.where("reason is not null").select(*READINGS_COLUMNS, "reason", "checksum")
    if held is not None:
        rejected = rejected.join(held.select("checksum"), "checksum", "left_anti")
    rejected.select(*READINGS_COLUMNS, "reason", "checksum").write.mode("append").parquet(f"{target}/quarantine")

    placed = rows.where("reason is null").withColumn("month", F.date_format("reading_date", "yyyy-MM"))
    held = _stored(spark, f"{target}/readings")
    if held is not None:  # a row can only be in the month of its own date
        months = placed.select("month").distinct()
        placed = placed.join(held.join(months, "month", "left_semi").select("checksum"), "checksum", "left_anti")
    (placed.join(repaired, "country", "left")
     .select("reading_date", F.coalesce("repaired_name", "country").alias("country"), "status", "aqi_value", "checksum", "month")
     .repartition("month", F.pmod(F.xxhash64("checksum"), F.lit(8)))  # few files a month, and no month in one task
     .write.mode("append").partitionBy("month").parquet(f"{target}/readings"))


def load_job(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Load the readings of ``data_dir`` into ``target`` and return the whole table there."""
    target = target or new_output_dir(spark, "aqi_load")
    load_delivery(read_table(spark, data_dir, "aqi_readings"), read_table(spark, data_dir, "world_countries"), target)
    stored = _stored(spark, f"{target}/readings")
    return stored.select(*LOADED_COLUMNS)
