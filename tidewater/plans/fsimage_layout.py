"""What could be saved in file systems: directories that exist twice, and small files to merge."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.joins import splittable
from tidewater.plans.fsimage import DEFAULT_BLOCK_SIZE, parsed_images
from tidewater.session import work_dir
from tidewater.sources.fsimage_layout import directory_digests, small_file_targets


def duplicate_trees(parsed: DataFrame) -> DataFrame:
    """Directories with at least one file below them whose whole contents exist in another directory
    of any image: their files and bytes, how many are equal (``copies``) and the first of these by
    image and id. Contents are compared by digests, so only these are shuffled."""
    work_dir(parsed.sparkSession)
    trees = directory_digests(parsed).where("files > 0").checkpoint()
    repeated = trees.groupBy("contents").agg(
        F.count(F.lit(1)).alias("copies"), F.min(F.struct("image_id", "id")).alias("first")).where("copies > 1")
    return trees.join(splittable(repeated), "contents").select(
        "image_id", "id", "files", "bytes", "copies", F.col("first.image_id").alias("first_image_id"),
        F.col("first.id").alias("first_id"))


def duplicate_trees_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicate_trees(parsed_images(spark, data_dir))


def compaction_plan_job(spark: SparkSession, data_dir: str, block: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """Plan how small files are merged into files of at most one block."""
    return small_file_targets(parsed_images(spark, data_dir), block)
