"""A flat path namespace: one row per node (path, parent, name, type DIR|FILE, id,
content), with the root '/' implicit.

Bulk changes (mkdir, create, rm, rmdir) are judged against the input snapshot, never
against each other, so a whole request table is answered by a few equi-joins on
path and parent instead of one round trip per request. Each change job writes the
new namespace and returns one outcome per request.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.paths import (base_name, is_valid_path, is_xml_name, node_id, parent_of,
                                       segments)
from tidewater.operators.ordering import number_rows
from tidewater.session import new_output_dir, read_table

NODE_COLUMNS = ["path", "parent", "name", "type", "id", "content"]

# Empty directories, as DuckDB SQL.
EMPTY_DIRECTORIES_SQL = """
SELECT path FROM ns_nodes d WHERE type = 'DIR'
AND NOT EXISTS (SELECT 1 FROM ns_nodes c WHERE c.parent = d.path)
"""

# Existence of every request path, as DuckDB SQL.
EXISTS_SQL = """
SELECT r.request_id, r.path, coalesce(r.path = '/' OR n.type = 'DIR', false), coalesce(n.type = 'FILE', false)
FROM ns_requests r LEFT JOIN ns_nodes n ON r.path = n.path
"""
# Removal outcomes for 'rm' requests, as DuckDB SQL.
REMOVE_FILES_SQL = """
SELECT r.request_id, r.path, CASE WHEN n.type = 'FILE' THEN 'deleted' ELSE 'invalid' END
FROM ns_requests r LEFT JOIN ns_nodes n ON r.path = n.path WHERE r.op = 'rm'
"""

# Shared DuckDB pieces: path validity and parent path.
_DUCK_VALID = ("(path IS NOT NULL AND starts_with(path, '/') AND path <> '/' "
               "AND NOT contains(path, '//') AND NOT ends_with(path, '/'))")
_DUCK_PARENT = "coalesce(nullif(regexp_extract(path, '^(.*)/[^/]*$', 1), ''), '/')"

REMOVE_DIRECTORIES_SQL = """
SELECT r.request_id, r.path,
       CASE WHEN n.type = 'DIR' AND NOT EXISTS (SELECT 1 FROM ns_nodes c WHERE c.parent = r.path) THEN 'deleted'
            WHEN n.type = 'DIR' THEN 'not empty' ELSE 'invalid' END
FROM ns_requests r LEFT JOIN ns_nodes n ON r.path = n.path WHERE r.op = 'rmdir'
"""
MKDIR_SQL = f"""
WITH r AS (SELECT request_id, path, {_DUCK_VALID} AS valid, {_DUCK_PARENT} AS parent
           FROM ns_requests WHERE op = 'mkdir')
SELECT r.request_id, r.path,
       CASE WHEN t.type = 'DIR' THEN 'exists'
            WHEN t.type = 'FILE' OR NOT coalesce(r.valid, false) THEN 'invalid'
            WHEN r.parent = '/' OR p.type = 'DIR' THEN 'created'
            WHEN len(string_split(r.path, '/')) = 3 AND p.type IS NULL THEN 'created'
            ELSE 'invalid' END
FROM r LEFT JOIN ns_nodes t ON r.path = t.path LEFT JOIN ns_nodes p ON r.parent = p.path
"""
CREATE_FILES_SQL = f"""
WITH q AS (SELECT request_id, path AS raw,
                  CASE WHEN NOT contains(path, '/') THEN '/' || path ELSE path END AS path
           FROM ns_requests WHERE op = 'create'),
     r AS (SELECT request_id, raw, path, {_DUCK_VALID} AS valid, {_DUCK_PARENT} AS parent FROM q)
SELECT r.request_id, r.raw,
       CASE WHEN t.type IS NOT NULL THEN 'exists'
            WHEN coalesce(r.valid, false) AND (r.parent = '/' OR p.type = 'DIR') THEN 'created'
            ELSE 'invalid' END
FROM r LEFT JOIN ns_nodes t ON r.path = t.path LEFT JOIN ns_nodes p ON r.parent = p.path
"""
LIST_SQL = """
WITH j AS (SELECT l.request_id, l.path, coalesce(l.path = '/' OR n.type = 'DIR', false) AS is_dir
           FROM ns_requests l LEFT JOIN ns_nodes n ON l.path = n.path WHERE l.op = 'ls')
SELECT j.request_id, j.path, CASE WHEN c.type = 'DIR' THEN '/' || c.name ELSE c.name END,
       CASE WHEN NOT j.is_dir THEN 'invalid' WHEN c.name IS NULL THEN 'empty' ELSE 'ok' END
FROM j LEFT JOIN ns_nodes c ON j.is_dir AND c.parent = j.path
"""
PATH_PARTS_SQL = """
WITH s AS (SELECT path, list_filter(string_split(path, '/'), lambda x: x <> '') AS segs FROM ns_nodes)
SELECT path, CASE WHEN len(segs) <= 1 THEN '/' ELSE '/' || array_to_string(segs[1:len(segs) - 1], '/') END,
       segs[len(segs)], segs[1], CAST(len(segs) AS INTEGER), split_part(segs[len(segs)], '.', 1),
       starts_with(path, '/')
FROM s
"""


def _lookup(nodes: DataFrame, prefix: str) -> DataFrame:
    return nodes.select(F.col("path").alias(f"{prefix}_path"), F.col("type").alias(f"{prefix}_type"))


def _non_empty_dirs(nodes: DataFrame) -> DataFrame:
    return nodes.select(F.col("parent").alias("_full")).distinct()


# ------------------------------------------------------------------ reads

def path_parts(nodes: DataFrame) -> DataFrame:
    segs = segments(F.col("path"))
    n = F.size(segs)
    parent = F.when(n <= 1, F.lit("/")).otherwise(
        F.concat(F.lit("/"), F.array_join(F.slice(segs, 1, n - 1), "/")))
    base = F.element_at(segs, -1)
    return nodes.select(
        "path", parent.alias("parent_path"), base.alias("base_name"), F.get(segs, 0).alias("top_directory"),
        n.cast("int").alias("depth"), F.substring_index(base, ".", 1).alias("stem"),
        F.col("path").startswith("/").alias("is_absolute"))


def exists(nodes: DataFrame, requests: DataFrame) -> DataFrame:
    """Per request: whether its raw path is a directory ('/' included) or a file."""
    joined = requests.join(_lookup(nodes, "n"), F.col("path") == F.col("n_path"), "left")
    return joined.select("request_id", "path",
                         F.coalesce((F.col("path") == "/") | (F.col("n_type") == "DIR"), F.lit(False)).alias("is_dir"),
                         F.coalesce(F.col("n_type") == "FILE", F.lit(False)).alias("is_file"))


def empty_directories(nodes: DataFrame) -> DataFrame:
    dirs = nodes.where(F.col("type") == "DIR").select("path")
    return dirs.join(_non_empty_dirs(nodes), F.col("path") == F.col("_full"), "left_anti")


def list_directories(nodes: DataFrame, requests: DataFrame) -> DataFrame:
    """Answer 'ls' requests: one row per child ('/' before directory names, status ok),
    one 'empty' row for an empty directory, one 'invalid' row otherwise."""
    ls = requests.where(F.col("op") == "ls").select("request_id", "path")
    judged = ls.join(_lookup(nodes, "n"), F.col("path") == F.col("n_path"), "left").withColumn(
        "_is_dir", F.coalesce((F.col("path") == "/") | (F.col("n_type") == "DIR"), F.lit(False)))
    wanted = judged.where("_is_dir").select(F.col("path").alias("_dir")).distinct()
    entry = F.when(F.col("type") == "DIR", F.concat(F.lit("/"), F.col("name"))).otherwise(F.col("name"))
    children = wanted.join(nodes.select("parent", "name", "type"), F.col("_dir") == F.col("parent")) \
        .select("_dir", entry.alias("entry"))
    out = judged.join(children, F.col("_is_dir") & (F.col("path") == F.col("_dir")), "left")
    status = (F.when(~F.col("_is_dir"), F.lit("invalid"))
              .when(F.col("entry").isNull(), F.lit("empty")).otherwise(F.lit("ok")))
    return out.select("request_id", "path", F.when(F.col("_is_dir"), F.col("entry")).alias("entry"),
                      status.alias("status"))


# ------------------------------------------------------------------ changes

def _with_targets(nodes: DataFrame, requests: DataFrame, path: Column) -> DataFrame:
    """Requests with the normalised target path, its node type and its parent's type."""
    r = requests.withColumn("_target", path)
    r = r.withColumn("_parent", F.when(is_valid_path(F.col("_target")), parent_of(F.col("_target"))))
    r = r.join(_lookup(nodes, "t"), F.col("_target") == F.col("t_path"), "left")
    r = r.join(_lookup(nodes, "p"), F.col("_parent") == F.col("p_path"), "left")
    return r.withColumn("_parent_is_dir", (F.col("_parent") == "/") | (F.col("p_type") == "DIR"))


def mkdir(nodes: DataFrame, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Directory creation: exists / invalid / created; a missing parent of a
    two-segment path is created with it. Returns (outcomes, new namespace)."""
    r = _with_targets(nodes, requests.where(F.col("op") == "mkdir"), F.col("path"))
    valid = is_valid_path(F.col("_target"))
    two_segments = F.size(segments(F.col("_target"))) == 2
    outcome = (F.when(F.col("t_type") == "DIR", F.lit("exists"))
               .when((F.col("t_type") == "FILE") | ~F.coalesce(valid, F.lit(False)), F.lit("invalid"))
               .when(F.coalesce(F.col("_parent_is_dir"), F.lit(False)), F.lit("created"))
               .when(two_segments & F.col("p_type").isNull(), F.lit("created"))
               .otherwise(F.lit("invalid")))
    judged = r.withColumn("outcome", outcome)
    created = judged.where(F.col("outcome") == "created")
    new_dirs = created.select(F.col("_target").alias("path"))
    new_parents = created.where(F.col("p_type").isNull() & (F.col("_parent") != "/")).select(
        F.col("_parent").alias("path"))
    added = new_dirs.unionByName(new_parents).distinct().select(
        "path", parent_of(F.col("path")).alias("parent"), base_name(F.col("path")).alias("name"),
        F.lit("DIR").alias("type"), node_id(F.col("path")).alias("id"), F.lit(None).cast("string").alias("content"))
    return judged.select("request_id", "path", "outcome"), nodes.select(*NODE_COLUMNS).unionByName(added)


def create_files(nodes: DataFrame, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """File creation without overwriting; a bare name goes under the root. Of several
    requests for one new path, the lowest request_id supplies the content."""
    raw = F.col("path")
    target = F.when(raw.isNull(), F.lit(None)).when(~raw.contains("/"), F.concat(F.lit("/"), raw)).otherwise(raw)
    r = _with_targets(nodes, requests.where(F.col("op") == "create"), target)
    valid = F.coalesce(is_valid_path(F.col("_target")), F.lit(False))
    outcome = (F.when(F.col("t_type").isNotNull(), F.lit("exists"))
               .when(valid & F.coalesce(F.col("_parent_is_dir"), F.lit(False)), F.lit("created"))
               .otherwise(F.lit("invalid")))
    judged = r.withColumn("outcome", outcome)
    added = (judged.where(F.col("outcome") == "created")
             .groupBy(F.col("_target").alias("path"))
             .agg(F.min_by("content", "request_id").alias("content"))
             .select("path", parent_of(F.col("path")).alias("parent"), base_name(F.col("path")).alias("name"),
                     F.lit("FILE").alias("type"), node_id(F.col("path")).alias("id"), "content"))
    return judged.select("request_id", "path", "outcome"), nodes.select(*NODE_COLUMNS).unionByName(added)


def remove_files(nodes: DataFrame, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """File removal: deleted when the path is a FILE node, else invalid."""
    r = requests.where(F.col("op") == "rm").join(_lookup(nodes, "t"), F.col("path") == F.col("t_path"), "left")
    judged = r.withColumn("outcome", F.when(F.col("t_type") == "FILE", F.lit("deleted")).otherwise(F.lit("invalid")))
    gone = judged.where(F.col("outcome") == "deleted").select(F.col("path").alias("_gone")).distinct()
    kept = nodes.join(gone, F.col("path") == F.col("_gone"), "left_anti")
    return judged.select("request_id", "path", "outcome"), kept.select(*NODE_COLUMNS)


def remove_directories(nodes: DataFrame, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Directory removal: deleted when empty, 'not empty' with children, else invalid."""
    r = (requests.where(F.col("op") == "rmdir")
         .join(_lookup(nodes, "t"), F.col("path") == F.col("t_path"), "left")
         .join(_non_empty_dirs(nodes), F.col("path") == F.col("_full"), "left"))
    outcome = (F.when((F.col("t_type") == "DIR") & F.col("_full").isNull(), F.lit("deleted"))
               .when(F.col("t_type") == "DIR", F.lit("not empty")).otherwise(F.lit("invalid")))
    judged = r.withColumn("outcome", outcome)
    gone = judged.where(F.col("outcome") == "deleted").select(F.col("path").alias("_gone")).distinct()
    kept = nodes.join(gone, F.col("path") == F.col("_gone"), "left_anti")
    return judged.select("request_id", "path", "outcome"), kept.select(*NODE_COLUMNS)


# ------------------------------------------------------------------ export

def outline_lines(nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Tab-indented XML outline lines (line_no, line) and the nodes left out.

    Each line gets a sort key: the array of (0, segment) along its path, with (1, '')
    appended for a closing tag. Ordering these arrays gives a pre-order walk with
    children in code-point order, so the whole outline is one distributed sort. A
    node whose own name, or an ancestor's, is not a legal XML name is left out.
    """
    segs = segments(F.col("path"))
    keyed = nodes.select("path", "name", "type", segs.alias("_segs"))
    legal = F.forall("_segs", lambda s: is_xml_name(s))
    kept = keyed.where(legal)
    excluded = keyed.where(~legal).select(
        "path", F.when(is_xml_name(F.col("name")), F.lit("under an illegal name"))
        .otherwise(F.lit("illegal name")).alias("reason"))
    depth = F.size("_segs")
    key = F.transform("_segs", lambda s: F.struct(F.lit(0).alias("k"), s.alias("s")))
    close = F.struct(F.lit(1).alias("k"), F.lit("").alias("s"))
    indent = F.repeat(F.lit("\t"), depth)
    opens = kept.select(key.alias("sort_key"), F.concat(
        indent, F.lit("<"), F.col("name"), F.when(F.col("type") == "DIR", F.lit(">")).otherwise(F.lit("/>")))
        .alias("line"))
    closes = kept.where(F.col("type") == "DIR").select(
        F.concat(key, F.array(close)).alias("sort_key"),
        F.concat(indent, F.lit("</"), F.col("name"), F.lit(">")).alias("line"))
    spark = nodes.sparkSession
    root = spark.range(1).select(F.array().cast(opens.schema["sort_key"].dataType).alias("sort_key"),
                                 F.lit("<root>").alias("line"))
    root_close = spark.range(1).select(F.array(close).alias("sort_key"), F.lit("</root>").alias("line"))
    lines = root.unionByName(opens).unionByName(closes).unionByName(root_close)
    numbered = number_rows(lines, [F.col("sort_key")], "line_no")
    return numbered.select("line_no", "line"), excluded


# ------------------------------------------------------------------ jobs

def _tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "ns_nodes"), read_table(spark, data_dir, "ns_requests")


def path_parts_job(spark, data_dir):
    return path_parts(read_table(spark, data_dir, "ns_nodes"))


def exists_job(spark, data_dir):
    return exists(*_tables(spark, data_dir))


def empty_directories_job(spark, data_dir):
    return empty_directories(read_table(spark, data_dir, "ns_nodes"))


def list_job(spark, data_dir):
    return list_directories(*_tables(spark, data_dir))


def _change_job(change, name):
    def job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
        out_dir = out_dir or new_output_dir(spark, name)
        outcomes, namespace = change(*_tables(spark, data_dir))
        namespace.write.parquet(f"{out_dir}/namespace")
        outcomes.write.parquet(f"{out_dir}/outcomes")
        return spark.read.parquet(f"{out_dir}/outcomes")
    job.__name__ = f"{name}_job"
    job.__doc__ = f"Apply {name} requests, write the new namespace and the outcomes; return the outcomes."
    return job


def mkdir_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply mkdir requests; write the new namespace and outcomes; return outcomes."""
    return _change_job(mkdir, "ns_mkdir")(spark, data_dir, out_dir)


def create_files_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply create requests; write the new namespace and outcomes; return outcomes."""
    return _change_job(create_files, "ns_create_files")(spark, data_dir, out_dir)


def remove_files_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply rm requests; write the new namespace and outcomes; return outcomes."""
    return _change_job(remove_files, "ns_remove_files")(spark, data_dir, out_dir)


def remove_directories_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply rmdir requests; write the new namespace and outcomes; return outcomes."""
    return _change_job(remove_directories, "ns_remove_directories")(spark, data_dir, out_dir)


def export_xml_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the outline as ordered text parts (concatenated in part order they form
    the document) plus a table of left-out nodes; return the numbered lines."""
    out_dir = out_dir or new_output_dir(spark, "ns_export_xml")
    lines, excluded = outline_lines(read_table(spark, data_dir, "ns_nodes"))
    lines.write.parquet(f"{out_dir}/lines")
    written = spark.read.parquet(f"{out_dir}/lines")
    written.orderBy("line_no").select("line").write.text(f"{out_dir}/outline")
    excluded.write.parquet(f"{out_dir}/left_out")
    return written
