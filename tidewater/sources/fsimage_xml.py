"""File-system image XML: one document per row, shredded into inode, block and
directory-edge rows.

Documents are parsed JVM-side with ``from_xml`` and a declared all-string schema
(numbers are converted afterwards, so one bad number cannot null a whole row). Only
``inode`` elements directly inside ``INodeSection`` are inodes, so entries repeated in
other sections are ignored. A document that is not well-formed XML is marked and
skipped, never failing the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions.numeric import int_or_zero
from tidewater.functions.text import trim_or_empty

_S = T.StringType()
BLOCK = T.StructType([T.StructField(n, _S) for n in ("id", "genstamp", "numBytes")])
INODE = T.StructType(
    [T.StructField(n, _S) for n in ("id", "type", "name", "replication", "mtime", "atime",
                                    "preferredBlockSize", "permission")]
    + [T.StructField("blocks", T.StructType([T.StructField("block", T.ArrayType(BLOCK))]))])
DIRECTORY = T.StructType([T.StructField("parent", _S), T.StructField("child", T.ArrayType(_S))])
IMAGE_SCHEMA = T.StructType([
    T.StructField("INodeSection", T.StructType([T.StructField("inode", T.ArrayType(INODE))])),
    T.StructField("INodeDirectorySection", T.StructType([T.StructField("directory", T.ArrayType(DIRECTORY))])),
    T.StructField("_corrupt_record", _S),
])

INODE_COLUMNS = ["image_id", "id", "type", "name", "replication", "mtime", "atime",
                 "preferred_block_size", "permission"]
BLOCK_COLUMNS = ["image_id", "id", "inumber", "genstamp", "num_bytes"]
EDGE_COLUMNS = ["image_id", "parent", "child"]


def parse_images(images: DataFrame, xml_col: str = "xml") -> DataFrame:
    """Add ``doc`` (parsed image, null if malformed) and ``well_formed`` to every image row.

    A null document has no elements, so readers need no filter on ``well_formed``. Such a
    filter would parse each document once more, and in the few tasks that read the files.
    """
    parsed = images.withColumn("doc", F.from_xml(F.col(xml_col), IMAGE_SCHEMA, {"mode": "PERMISSIVE"}))
    sound = F.col("doc").isNotNull() & F.col("doc._corrupt_record").isNull()
    return parsed.withColumns({"doc": F.when(sound, F.col("doc")), "well_formed": sound})


def well_formed(parsed: DataFrame) -> DataFrame:
    return parsed.where("well_formed")


def _elements(parsed: DataFrame, array: str, name: str) -> DataFrame:
    """(image_id, ``name``) with one element of a document's array per row. A plain explode
    would add a filter on the array, and with it another parse."""
    rows = parsed.select("image_id", F.posexplode_outer(array).alias("_at", name))
    return rows.where("_at is not null").drop("_at")


def inode_elements(parsed: DataFrame) -> DataFrame:
    """(image_id, i) with one raw inode struct per row, well-formed documents only."""
    return _elements(parsed, "doc.INodeSection.inode", "i")


def typed_inode(i: F.Column) -> list[F.Column]:
    """Typed inode columns from a raw inode struct: absent or empty numbers are 0,
    text is trimmed and absent text is ''."""
    return [
        int_or_zero(i["id"]).alias("id"),
        trim_or_empty(i["type"]).alias("type"),
        trim_or_empty(i["name"]).alias("name"),
        int_or_zero(i["replication"], "int").alias("replication"),
        int_or_zero(i["mtime"]).alias("mtime"),
        int_or_zero(i["atime"]).alias("atime"),
        int_or_zero(i["preferredBlockSize"]).alias("preferred_block_size"),
        trim_or_empty(i["permission"]).alias("permission"),
    ]


def inodes(parsed: DataFrame) -> DataFrame:
    return inode_elements(parsed).select("image_id", *typed_inode(F.col("i")))


def blocks(parsed: DataFrame) -> DataFrame:
    """One row per block element; ``inumber`` is the enclosing inode's id."""
    rows = inode_elements(parsed).select(
        "image_id", int_or_zero(F.col("i.id")).alias("inumber"),
        F.explode("i.blocks.block").alias("b"))
    return rows.select("image_id", int_or_zero(F.col("b.id")).alias("id"), "inumber",
                       int_or_zero(F.col("b.genstamp")).alias("genstamp"),
                       int_or_zero(F.col("b.numBytes")).alias("num_bytes"))


def edges(parsed: DataFrame) -> DataFrame:
    """One (parent, child) row per child element of each directory element."""
    dirs = _elements(parsed, "doc.INodeDirectorySection.directory", "d")
    return dirs.select("image_id", int_or_zero(F.col("d.parent")).alias("parent"),
                       F.explode("d.child").alias("c")).select(
        "image_id", "parent", int_or_zero(F.col("c")).alias("child"))
