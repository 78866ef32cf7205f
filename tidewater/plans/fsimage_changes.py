"""What changed in each cluster from one file-system image to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.plans.fsimage import parsed_once
from tidewater.sources import fsimage_xml as fx


def following_images(images: DataFrame) -> DataFrame:
    """(image_id, later_id, earlier_id): each image with the two comparisons it takes part in,
    against the one before it and the one after it in its cluster (the first part of
    ``file_name``). Only ids, names and times are sorted, not documents."""
    order = Window.partitionBy(F.substring_index("file_name", "/", 1)).orderBy("taken_at", "image_id")
    neighbours = images.select("image_id", F.lag("image_id").over(order).alias("before"),
                               F.lead("image_id").over(order).alias("after"))
    as_later = neighbours.select("image_id", F.col("image_id").alias("later_id"), F.col("before").alias("earlier_id"))
    as_earlier = neighbours.select("image_id", F.col("after").alias("later_id"), F.col("image_id").alias("earlier_id"))
    return as_later.unionByName(as_earlier).where("later_id IS NOT NULL AND earlier_id IS NOT NULL")


def image_changes(images: DataFrame) -> DataFrame:
    """Inodes added, removed or changed between neighbouring images of a cluster.

    ``images`` holds well-formed parsed documents. An inode changed if its rows or its set
    of parents differ. All facts about an inode of both images meet in one shuffle on
    (later image, inode id), which spreads evenly however large an image is.
    """
    inodes = fx.inodes(images).select("image_id", "id", F.struct(*fx.INODE_COLUMNS[1:]).alias("row"))
    parents = fx.edges(images).select("image_id", F.col("child").alias("id"), "parent")
    facts = inodes.unionByName(parents, allowMissingColumns=True).join(following_images(images), "image_id")
    later = F.col("image_id") == F.col("later_id")

    def known(side):
        return F.struct(F.sort_array(F.collect_list(F.when(side, F.col("row")))).alias("rows"),
                        F.sort_array(F.collect_set(F.when(side & F.col("parent").isNotNull(), F.col("parent"))))
                        .alias("parents"))

    both = facts.groupBy("later_id", "earlier_id", "id").agg(known(later).alias("new"), known(~later).alias("old"))
    is_new, is_old = F.size("new.rows") > 0, F.size("old.rows") > 0
    change = (F.when(is_new & ~is_old, "added").when(is_old & ~is_new, "removed")
              .when(is_new & (F.col("new") != F.col("old")), "changed"))
    return both.select(F.col("later_id").alias("image_id"), F.col("earlier_id").alias("previous_image_id"), "id",
                       change.alias("change")).where("change IS NOT NULL")


def changes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes between all neighbouring images; malformed documents count as never taken."""
    return image_changes(parsed_once(spark, data_dir))
