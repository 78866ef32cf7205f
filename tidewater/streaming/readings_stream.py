"""Monthly means kept current while readings arrive as a stream.

Repeated rows are removed over the whole stream by streaming deduplication on the
four raw columns (state kept in the checkpointed state store), then per-country
monthly sums and counts are kept as aggregation state. Nothing is dropped for
lateness: a late row simply updates its own month. Each micro-batch writes the
means of the months it changed to ``<out>/batch=<id>``; the current value of a month
is the one from its latest batch. Offsets, state and batch outputs are all keyed by
batch id, so a restart resumes without loss or double counting. A batch replayed after
a stop writes a second attempt folder with the same rows; folders are never rewritten.

State grows with the number of distinct reading rows; use the RocksDB state store
provider on a cluster (``spark.sql.streaming.stateStore.providerClass``).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.dates import lenient_date
from tidewater.functions.numeric import round_half_even_ratio
from tidewater.session import new_output_dir
from tidewater.sources.readings import READINGS_COLUMNS, READINGS_SCHEMA


def monthly_state(readings: DataFrame) -> DataFrame:
    usable = readings.where(F.col("country").isNotNull() & F.col("date").isNotNull()
                            & lenient_date(F.col("date")).isNotNull())
    distinct = usable.dropDuplicates(READINGS_COLUMNS)
    dated = distinct.withColumn("_d", lenient_date(F.col("date")))
    sums = (dated.groupBy("country", F.year("_d").alias("year"), F.month("_d").alias("month"))
            .agg(F.sum("aqi_value").alias("total"), F.count("aqi_value").alias("n")))
    return sums.select("country", "year", "month",
                       round_half_even_ratio(F.col("total"), F.col("n")).alias("avg_aqi"))


def start_monthly_stream(spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str,
                         files_per_batch: int = 1, available_now: bool = True):
    stream = (spark.readStream.schema(READINGS_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
              .parquet(source_dir))

    def write_changed(batch: DataFrame, batch_id: int) -> None:
        batch.write.parquet(f"{out_dir}/batch={batch_id:010d}/attempt={uuid.uuid4().hex}")

    writer = (monthly_state(stream).writeStream.outputMode("update")
              .foreachBatch(write_changed).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_means(spark: SparkSession, out_dir: str) -> DataFrame:
    """Latest written mean of every (country, year, month)."""
    rows = spark.read.parquet(out_dir).drop("attempt")
    latest = F.max_by(F.struct("avg_aqi"), F.col("batch"))
    return (rows.groupBy("country", "year", "month").agg(latest.alias("r"))
            .select("country", "year", "month", F.col("r.avg_aqi").alias("avg_aqi")))


def monthly_stream_job(spark: SparkSession, source_dir: str, out_dir: str | None = None,
                       files_per_batch: int = 1) -> DataFrame:
    out_dir = out_dir or new_output_dir(spark, "aqi_monthly_stream")
    start_monthly_stream(spark, source_dir, f"{out_dir}/means", f"{out_dir}/_checkpoint", files_per_batch).awaitTermination()
    return current_means(spark, f"{out_dir}/means")
