"""Shards that each hold the corpus's mixture of sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.ordering import number_rows
from tidewater.session import read_table

SHARDS = 40


def interleave(rows: DataFrame, by: str, key: str, shards: int = SHARDS, seed: int = 0) -> DataFrame:
    """Deal ``rows`` into ``shards`` shards whose row counts differ by one at most and whose
    shares of each ``by`` value match the whole.

    Rows are shuffled by a seeded hash of ``key`` within each source, take their rank there
    as a fraction of the source's size, and are cut into shards in the order of these
    fractions. Adds ``shard`` (from 0) and ``slot`` (from 0 in each shard). A null source is
    a source of its own; rows with equal keys and equal other columns are interchangeable;
    no rows give no shards. A source of any size is spread over all tasks of the sorts.
    """
    columns = rows.columns
    shuffled = rows.withColumn("_mix", F.xxhash64(F.lit(seed), F.col(key)))
    ranked = number_rows(shuffled, [F.col(by), F.col("_mix"), *[F.col(c) for c in columns if c != by]], "_rank")
    sources = ranked.groupBy(F.col(by).alias("_source")).agg(
        F.min("_rank").alias("_first"), F.count(F.lit(1)).alias("_size"))
    placed = ranked.join(sources, F.col(by).eqNullSafe(F.col("_source")))
    fraction = (F.col("_rank") - F.col("_first") + 0.5) / F.col("_size")
    numbered = number_rows(placed.select(*columns, "_mix", fraction.alias("_fraction")),
                           ["_fraction", "_mix", *columns], "_place")
    total = ranked.count()
    place = F.col("_place") - 1
    shard = F.expr(f"(_place - 1) * {shards} div {max(total, 1)}")
    first = F.expr(f"(shard * {total}L + {shards - 1}) div {shards}")
    # shard stays a bigint until its first place is known: the product outgrows an int
    return (numbered.withColumn("shard", shard).withColumn("slot", place - first)
            .select(*columns, F.col("shard").cast("int").alias("shard"), "slot"))


def shard_documents_job(spark: SparkSession, data_dir: str, shards: int = SHARDS) -> DataFrame:
    """Place of every document in the training shards, with its size and text checksum
    (a null text counts as empty)."""
    text = F.coalesce(F.col("text"), F.lit(""))
    documents = read_table(spark, data_dir, "documents").select(
        "doc_id", "source", (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"))
    return interleave(documents, "source", "doc_id", shards).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "source")
