"""Results stored between the stages of an operator."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tidewater.session import work_dir

CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(frame: DataFrame) -> DataFrame:
    """``frame`` as a checkpoint in the shared work folder. The shuffle files behind it are removed
    as soon as it is written, so that an operator of many stages holds those of one at a time;
    otherwise they stay until the Spark driver happens to collect garbage."""
    spark = frame.sparkSession
    work_dir(spark)
    before = spark.conf.get(CLEANUP)
    spark.conf.set(CLEANUP, "true")
    try:
        return frame.select("*").checkpoint()  # planned anew, under the setting
    finally:
        spark.conf.set(CLEANUP, before)
