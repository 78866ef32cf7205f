"""File-system image audits, tree walks, cascades and transactional loading.

Input: ``fs_images`` rows (image_id, file_name, taken_at, xml), one whole image
document per row. Each query parses the documents JVM-side, skips malformed ones,
and works per image (every key carries ``image_id``; inode ids repeat across images).

Scale notes: parsing is per row and needs no shuffle. Audits that stay within one
document (latest files, blocks, children, load validation, tree walks) run on the parsed
row and never shuffle; changes are equi-joins on (image_id, id) that spread evenly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions.numeric import int_or_zero
from tidewater.functions.text import trim_or_empty, trim_whitespace
from tidewater.operators import integrity
from tidewater.operators.tree import walk_from_roots
from tidewater.session import new_output_dir, read_table, spread, work_dir
from tidewater.sources import fsimage_xml as fx
from tidewater.sources.fsimage_walk import children_in_documents, directory_usage_documents, walk_documents

# Defaults a table definition gives to omitted columns.
DEFAULT_REPLICATION = 1
DEFAULT_BLOCK_SIZE = 134217728

# Typed tables of a load, each carrying image_id.
INODE_TABLE = T.StructType([
    T.StructField("image_id", T.LongType(), False), T.StructField("id", T.LongType(), False),
    T.StructField("type", T.StringType()), T.StructField("name", T.StringType()),
    T.StructField("replication", T.IntegerType()), T.StructField("mtime", T.LongType()),
    T.StructField("atime", T.LongType()), T.StructField("preferred_block_size", T.LongType()),
    T.StructField("permission", T.StringType())])
BLOCK_TABLE = T.StructType([
    T.StructField("image_id", T.LongType(), False), T.StructField("id", T.LongType(), False),
    T.StructField("inumber", T.LongType(), False), T.StructField("genstamp", T.LongType()),
    T.StructField("num_bytes", T.LongType())])
EDGE_TABLE = T.StructType([
    T.StructField("image_id", T.LongType(), False), T.StructField("parent", T.LongType(), False),
    T.StructField("child", T.LongType(), False)])
STATUS_TABLE = T.StructType([
    T.StructField("image_id", T.LongType(), False), T.StructField("status", T.StringType()),
    T.StructField("inodes", T.LongType()), T.StructField("blocks", T.LongType()),
    T.StructField("edges", T.LongType())])
QUARANTINE_TABLE = T.StructType([
    T.StructField("image_id", T.LongType(), False), T.StructField("file_name", T.StringType()),
    T.StructField("status", T.StringType()), T.StructField("reason", T.StringType()),
    T.StructField("xml", T.StringType())])

# Table rules checked before a load (column limits of the target tables).
MAX_TYPE_CHARS = 10
MAX_NAME_CHARS = 30
MAX_PERMISSION_CHARS = 120
REPLICATION_RANGE = (0, 127)
INT32_RANGE = (-(2 ** 31), 2 ** 31 - 1)

def parsed_images(spark: SparkSession, data_dir: str) -> DataFrame:
    return fx.parse_images(spread(read_table(spark, data_dir, "fs_images")))


# ------------------------------------------------------------------ audits

def latest_files(parsed: DataFrame) -> DataFrame:
    """Per image, every FILE inode tied for the latest mtime (within each document,
    no shuffle)."""
    files = F.filter("doc.INodeSection.inode", lambda i: trim_or_empty(i["type"]) == "FILE")
    typed = F.transform(files, lambda i: F.struct(int_or_zero(i["mtime"]).alias("mtime"), i["id"].alias("id"),
                                                  i["name"].alias("name")))
    rows = parsed.select("image_id", typed.alias("files"))
    rows = rows.withColumn("newest", F.array_max(F.transform("files", lambda i: i["mtime"])))
    rows = rows.select("image_id", F.explode_outer(
        F.filter("files", lambda i: i["mtime"] == F.col("newest"))).alias("i")).where("i is not null")
    return rows.select("image_id", int_or_zero(F.col("i.id")).alias("id"), trim_or_empty(F.col("i.name")).alias("name"))


def permission_six(inodes: DataFrame) -> DataFrame:
    return inodes.where(F.col("permission").contains("6")).select("image_id", "id", "name")


def file_blocks(parsed: DataFrame) -> DataFrame:
    """Each file's blocks, taken from the inode that holds them: no join, no shuffle."""
    files = fx.inode_elements(parsed).where(trim_or_empty(F.col("i.type")) == "FILE")
    rows = files.select("image_id", int_or_zero(F.col("i.id")).alias("id"), trim_or_empty(F.col("i.name")).alias("name"),
                        F.explode("i.blocks.block").alias("b"))
    return rows.select("image_id", "id", "name", int_or_zero(F.col("b.id")).alias("block_id"),
                       int_or_zero(F.col("b.numBytes")).alias("num_bytes"))


def directory_child_counts(parsed: DataFrame) -> DataFrame:
    """Direct children per parent inode (within each document, no shuffle)."""
    return children_in_documents(parsed).drop("num_files")


def crowded_directories(parsed: DataFrame, k: int) -> DataFrame:
    """Parents with more than ``k`` direct children of type FILE (within each document, no
    shuffle)."""
    return children_in_documents(parsed).where(F.col("num_files") > k).drop("num_obj")


def inodes_with_defaults(parsed: DataFrame) -> DataFrame:
    """Inode rows where an absent replication or block size takes the table default;
    an element present but empty stays null."""
    rows = fx.inode_elements(parsed)
    typed = dict(zip(fx.INODE_COLUMNS[1:], fx.typed_inode(F.col("i"))))

    def defaulted(raw: Column, default: int, to_type: str) -> Column:
        cleaned = trim_whitespace(raw)
        return (F.when(raw.isNull(), F.lit(default).cast(to_type))
                .when(cleaned == "", F.lit(None).cast(to_type))
                .otherwise(cleaned.try_cast(to_type)))

    typed["replication"] = defaulted(F.col("i.replication"), DEFAULT_REPLICATION, "int").alias("replication")
    typed["preferred_block_size"] = defaulted(F.col("i.preferredBlockSize"), DEFAULT_BLOCK_SIZE,
                                              "bigint").alias("preferred_block_size")
    return rows.select("image_id", *typed.values())


def owner_usage(parsed: DataFrame) -> DataFrame:
    """Per image and owner (first field of ``owner:group:mode``): number of files and
    bytes of their blocks. Sums start within each document, so only one row per image
    and owner is shuffled."""
    size = F.aggregate(F.coalesce(F.col("i.blocks.block"), F.array()), F.lit(0).cast("bigint"),
                       lambda total, b: total + F.coalesce(int_or_zero(b["numBytes"]), F.lit(0)))
    files = fx.inode_elements(parsed).where(trim_or_empty(F.col("i.type")) == "FILE").select(
        "image_id", F.substring_index(trim_or_empty(F.col("i.permission")), ":", 1).alias("owner"), size.alias("size"))
    return files.groupBy("image_id", "owner").agg(F.count(F.lit(1)).alias("files"), F.sum("size").alias("bytes"))


# ------------------------------------------------------------------ tree walks

def walk_images(inodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Reachable inodes of every image with path, parent path, depth and ancestors,
    by level-by-level joins over inode and edge tables (for trees held as tables).
    Jobs over image documents use the per-document walk instead.

    A root is a DIRECTORY inode that is no edge's child; its path is '/'.
    """
    children = edges.select("image_id", F.col("child").alias("id")).distinct()
    roots = (inodes.where(F.col("type") == "DIRECTORY").join(children, ["image_id", "id"], "left_anti")
             .select("image_id", "id", "type", "name").distinct())
    links = edges.join(inodes.select("image_id", F.col("id").alias("child"), "type", "name"),
                       ["image_id", "child"]).select("image_id", "parent", F.col("child").alias("id"), "type", "name")
    return walk_from_roots(roots, links, "image_id")


def full_paths(walk: DataFrame) -> DataFrame:
    return walk.select("image_id", "id", "path", F.col("depth").cast("int").alias("depth"))


def directory_usage(walk: DataFrame, blocks: DataFrame, edges: DataFrame) -> DataFrame:
    """For every reachable directory: files and bytes in its whole subtree, and its
    number of direct children. Each file contributes once to each ancestor
    (depth-many rows per file), aggregated per (image, directory)."""
    file_bytes = blocks.groupBy("image_id", F.col("inumber").alias("id")).agg(F.sum("num_bytes").alias("bytes"))
    files = (walk.where(F.col("type") == "FILE").select("image_id", "id", "ancestors")
             .join(file_bytes, ["image_id", "id"], "left"))
    per_dir = (files.select("image_id", F.explode("ancestors").alias("id"),
                            F.coalesce(F.col("bytes"), F.lit(0)).alias("bytes"))
               .groupBy("image_id", "id").agg(F.count(F.lit(1)).alias("files"), F.sum("bytes").alias("bytes")))
    direct = edges.groupBy("image_id", F.col("parent").alias("id")).agg(F.count(F.lit(1)).alias("direct_children"))
    dirs = walk.where(F.col("type") == "DIRECTORY").select("image_id", "id")
    out = dirs.join(per_dir, ["image_id", "id"], "left").join(direct, ["image_id", "id"], "left")
    return out.select("image_id", "id",
                      F.coalesce("files", F.lit(0)).cast("bigint").alias("files"),
                      F.coalesce("bytes", F.lit(0)).cast("bigint").alias("bytes"),
                      F.coalesce("direct_children", F.lit(0)).cast("bigint").alias("direct_children"))


def image_namespace(walk: DataFrame) -> DataFrame:
    """Namespace rows (path, parent, name, type DIR/FILE, id) of every reachable
    non-root inode; id is the MD5 of 'image_id:inode id'."""
    rows = walk.where(F.col("depth") > 0)
    kind = F.when(F.col("type") == "DIRECTORY", F.lit("DIR")).otherwise(F.col("type"))
    return rows.select("image_id", "path", F.col("parent_path").alias("parent"), "name", kind.alias("type"),
                       F.md5(F.concat(F.col("image_id").cast("string"), F.lit(":"), F.col("id").cast("string")))
                       .alias("id"))


# ------------------------------------------------------------------ changes

def cascade_delete(images: DataFrame, inodes: DataFrame, blocks: DataFrame, edges: DataFrame,
                   condition: Column) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Delete inodes matching ``condition``, their blocks and every edge touching them.

    Returns (report, kept inodes, kept blocks, kept edges); the report has one row per
    image with the numbers removed. Children of a deleted directory stay.
    """
    marked_inodes = inodes.withColumn("_del", F.coalesce(condition, F.lit(False)))
    deleted = marked_inodes.where("_del").select(F.col("image_id").alias("_img"), F.col("id").alias("_id")) \
        .distinct()

    def mark(df: DataFrame, column: str, flag: str) -> DataFrame:
        d = deleted.withColumn(flag, F.lit(True))
        joined = df.join(d, (F.col("image_id") == F.col("_img")) & (F.col(column) == F.col("_id")), "left")
        return joined.drop("_img", "_id").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))

    marked_blocks = mark(blocks, "inumber", "_del")
    marked_edges = mark(mark(edges, "parent", "_dp"), "child", "_dc").withColumn("_del", F.col("_dp") | F.col("_dc"))

    def count_deleted(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("image_id").agg(F.count_if("_del").alias(name))

    report = (images.select("image_id")
              .join(count_deleted(marked_inodes, "inodes_deleted"), "image_id", "left")
              .join(count_deleted(marked_blocks, "blocks_deleted"), "image_id", "left")
              .join(count_deleted(marked_edges, "edges_deleted"), "image_id", "left")
              .select("image_id", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                                    for c in ("inodes_deleted", "blocks_deleted", "edges_deleted")]))
    return (report, marked_inodes.where(~F.col("_del")).select(*fx.INODE_COLUMNS),
            marked_blocks.where(~F.col("_del")).select(*fx.BLOCK_COLUMNS),
            marked_edges.where(~F.col("_del")).select(*fx.EDGE_COLUMNS))


def restrict_update(inodes: DataFrame, blocks: DataFrame, edges: DataFrame,
                    changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Decide inode id changes (image_id, old_id, new_id): refused while a block or an
    edge of the same image still refers to the old id. Returns the decisions and the
    inode table with accepted changes applied."""
    judged = integrity.refused_references(
        changes.select("image_id", "old_id", "new_id").distinct(), "old_id",
        [(blocks, "inumber"), (edges, "parent"), (edges, "child")], ["image_id"])
    judged = judged.select("image_id", "old_id", "new_id", "accepted")
    return judged, apply_accepted(inodes, judged)


def apply_accepted(inodes: DataFrame, decisions: DataFrame) -> DataFrame:
    accepted = decisions.where("accepted").select("image_id", F.col("old_id").alias("id"), "new_id")
    return (inodes.join(accepted, ["image_id", "id"], "left")
            .withColumn("id", F.coalesce(F.col("new_id"), F.col("id"))).select(*fx.INODE_COLUMNS))


def parsed_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Well-formed documents, parsed and stored, for jobs that use them several times."""
    work_dir(spark)
    return fx.well_formed(parsed_images(spark, data_dir).drop("xml").checkpoint())


# ------------------------------------------------------------------ jobs

def inodes_job(spark, data_dir):
    return fx.inodes(parsed_images(spark, data_dir))


def blocks_job(spark, data_dir):
    return fx.blocks(parsed_images(spark, data_dir))


def edges_job(spark, data_dir):
    return fx.edges(parsed_images(spark, data_dir))


def latest_files_job(spark, data_dir):
    return latest_files(parsed_images(spark, data_dir))


def permission_six_job(spark, data_dir):
    return permission_six(fx.inodes(parsed_images(spark, data_dir)))


def file_blocks_job(spark, data_dir):
    return file_blocks(parsed_images(spark, data_dir))


def directory_child_counts_job(spark, data_dir):
    return directory_child_counts(parsed_images(spark, data_dir))


def crowded_directories_job(spark, data_dir, k: int = 2):
    return crowded_directories(parsed_images(spark, data_dir), k)


def owner_usage_job(spark, data_dir):
    return owner_usage(parsed_images(spark, data_dir))


def inodes_with_defaults_job(spark, data_dir):
    return inodes_with_defaults(parsed_images(spark, data_dir))


def full_paths_job(spark, data_dir):
    return full_paths(walk_documents(parsed_images(spark, data_dir)))


def directory_usage_job(spark, data_dir):
    return directory_usage_documents(parsed_images(spark, data_dir))


def namespace_job(spark, data_dir):
    return image_namespace(walk_documents(parsed_images(spark, data_dir)))


def cascade_delete_job(spark: SparkSession, data_dir: str, suffix: str = ".log",
                       out_dir: str | None = None) -> DataFrame:
    """Delete inodes whose trimmed name ends with ``suffix`` (case-sensitive), with
    their blocks and edges; write the three new tables and return the report."""
    out_dir = out_dir or new_output_dir(spark, "fsimage_cascade_delete")
    images = parsed_once(spark, data_dir)
    report, kept_inodes, kept_blocks, kept_edges = cascade_delete(
        images, fx.inodes(images), fx.blocks(images), fx.edges(images), F.col("name").endswith(suffix))
    kept_inodes.write.parquet(f"{out_dir}/inodes")
    kept_blocks.write.parquet(f"{out_dir}/blocks")
    kept_edges.write.parquet(f"{out_dir}/edges")
    return report


def restrict_update_job(spark: SparkSession, data_dir: str, changes: DataFrame,
                        out_dir: str | None = None) -> DataFrame:
    """Decide id changes, write the inode table with accepted ones, return the decisions."""
    out_dir = out_dir or new_output_dir(spark, "fsimage_restrict_update")
    images = parsed_once(spark, data_dir)
    inodes = fx.inodes(images)
    judged, _ = restrict_update(inodes, fx.blocks(images), fx.edges(images), changes)
    judged = judged.checkpoint()
    apply_accepted(inodes, judged).write.parquet(f"{out_dir}/inodes")
    return judged
