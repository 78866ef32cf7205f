"""Replay the whole namespace request log in time order, each request seeing the
changes of all earlier ones.

The log is replayed as a fixpoint rather than one request at a time: given the
outcomes of the previous pass, every request's view (the state of its path and of
its parent, and its number of children, just before it) is rebuilt with as-of
lookups over the changes those outcomes imply, and all outcomes are decided again.
A request depends only on earlier requests, so each pass fixes at least one more
step of every dependency chain and the loop ends when a pass changes nothing. Each
pass is a few distributed sorts; a hot path or directory is split like any range.

Rules (per request, against the state just before it): mkdir - 'exists' on a
directory, 'invalid' on a file or a malformed path, 'created' when the parent is a
directory (or '/'), also when a two-segment path's parent is absent (the parent is
then created too); create - a bare name means '/' + name, 'exists' on any node,
'created' when the parent is a directory; rm - 'deleted' on a file; rmdir -
'deleted' on an empty directory, 'not empty' on one with children; ls - 'ok' on a
directory with children, 'empty' on one without, 'invalid' otherwise. Anything else
is 'invalid'. Order is requested_at, then request_id.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.paths import base_name, is_valid_path, node_id, parent_of, segments
from tidewater.operators.asof import carry_before
from tidewater.operators.ordering import number_rows
from tidewater.plans.namespace import NODE_COLUMNS
from tidewater.session import new_output_dir, read_table

ABSENT = "NONE"
log = logging.getLogger(__name__)


def _prepare(requests: DataFrame) -> DataFrame:
    raw = F.col("path")
    target = F.when((F.col("op") == "create") & raw.isNotNull() & ~raw.contains("/"),
                    F.concat(F.lit("/"), raw)).otherwise(raw)
    numbered = number_rows(requests.select("request_id", "op", "path", "content", "requested_at"),
                           [F.col("requested_at"), F.col("request_id")], "seq")
    out = numbered.withColumn("target", target).withColumn("valid", F.coalesce(is_valid_path(F.col("target")),
                                                                               F.lit(False)))
    return out.withColumn("parent", F.when(F.col("valid"), parent_of(F.col("target")))) \
              .withColumn("segs", F.size(segments(F.col("target"))))


def _decide(r: DataFrame) -> DataFrame:
    """Outcome (and whether a missing parent is created) from st_target, st_parent, children."""
    st_t, st_p = F.col("st_target"), F.col("st_parent")
    parent_is_dir = (F.col("parent") == "/") | (st_p == "DIR")
    present = st_t.isin("DIR", "FILE")
    op = F.col("op")
    outcome = (
        F.when(op == "mkdir",
               F.when(st_t == "DIR", F.lit("exists"))
               .when((st_t == "FILE") | ~F.col("valid"), F.lit("invalid"))
               .when(parent_is_dir, F.lit("created"))
               .when((F.col("segs") == 2) & (st_p == ABSENT), F.lit("created"))
               .otherwise(F.lit("invalid")))
        .when(op == "create",
              F.when(present, F.lit("exists"))
              .when(F.col("valid") & parent_is_dir, F.lit("created")).otherwise(F.lit("invalid")))
        .when(op == "rm", F.when(F.col("valid") & (st_t == "FILE"), F.lit("deleted")).otherwise(F.lit("invalid")))
        .when(op == "rmdir",
              F.when(F.col("valid") & (st_t == "DIR") & (F.col("children") == 0), F.lit("deleted"))
              .when(F.col("valid") & (st_t == "DIR"), F.lit("not empty")).otherwise(F.lit("invalid")))
        .when(op == "ls",
              F.when((F.col("target") == "/") | (st_t == "DIR"),
                     F.when(F.col("children") > 0, F.lit("ok")).otherwise(F.lit("empty")))
              .otherwise(F.lit("invalid")))
        .otherwise(F.lit("invalid")))
    makes_parent = (op == "mkdir") & (outcome == "created") & ~F.coalesce(parent_is_dir, F.lit(False))
    return r.withColumn("outcome", outcome).withColumn("makes_parent", F.coalesce(makes_parent, F.lit(False)))


def _changes(decided: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(state events, child-count deltas) implied by the decided outcomes."""
    created = F.col("outcome") == "created"
    deleted = F.col("outcome") == "deleted"
    own = decided.where(created | deleted).select(
        F.col("target").alias("key"), F.col("seq").alias("order"),
        F.when(deleted, F.lit(ABSENT)).when(F.col("op") == "mkdir", F.lit("DIR")).otherwise(F.lit("FILE"))
        .alias("value"), F.col("parent").alias("_parent"), F.when(deleted, F.lit(-1)).otherwise(F.lit(1)).alias("_d"))
    made = decided.where("makes_parent").select(
        F.col("parent").alias("key"), F.col("seq").alias("order"), F.lit("DIR").alias("value"),
        F.lit("/").alias("_parent"), F.lit(1).alias("_d"))
    events = own.unionByName(made)
    deltas = events.select(F.col("_parent").alias("key"), "order", F.col("_d").cast("bigint").alias("value"))
    return events.select("key", "order", "value"), deltas


def _views(reqs: DataFrame, nodes: DataFrame, events: DataFrame, deltas: DataFrame) -> DataFrame:
    snap = nodes.select(F.col("path").alias("_sp"), F.col("type").alias("_st"))
    kids = nodes.groupBy(F.col("parent").alias("_kp")).agg(F.count(F.lit(1)).alias("_kids"))

    def lookups(place: str) -> DataFrame:
        return reqs.where(F.col(place).isNotNull()).select(
            F.col(place).alias("key"), F.col("seq").alias("order"),
            F.struct("request_id", F.lit(place).alias("place")).alias("lookup_id"))

    def answers(found: DataFrame, place: str, name: str) -> DataFrame:
        return found.where(F.col("lookup_id.place") == place).select(
            F.col("lookup_id.request_id").alias("lookup_id"), F.col("carried").alias(name))

    states = carry_before(events, lookups("target").unionByName(lookups("parent")), "last")
    st_t, st_p = answers(states, "target", "_et"), answers(states, "parent", "_ep")
    cc = answers(carry_before(deltas, lookups("target"), "sum"), "target", "_dc")
    out = (reqs.join(st_t, F.col("request_id") == st_t["lookup_id"], "left").drop("lookup_id")
           .join(st_p, F.col("request_id") == st_p["lookup_id"], "left").drop("lookup_id")
           .join(cc, F.col("request_id") == cc["lookup_id"], "left").drop("lookup_id")
           .join(snap.alias("t"), F.col("target") == F.col("t._sp"), "left")
           .withColumn("_tst", F.col("t._st")).drop("_sp", "_st")
           .join(snap.alias("p"), F.col("parent") == F.col("p._sp"), "left")
           .withColumn("_pst", F.col("p._st")).drop("_sp", "_st")
           .join(kids, F.col("target") == F.col("_kp"), "left"))
    root = F.when(F.col("target") == "/", F.lit("DIR"))
    return out.select(
        "request_id", "op", "path", "content", "seq", "target", "valid", "parent", "segs",
        F.coalesce(F.col("_et"), root, F.col("_tst"), F.lit(ABSENT)).alias("st_target"),
        F.coalesce(F.col("_ep"), F.when(F.col("parent") == "/", F.lit("DIR")), F.col("_pst"), F.lit(ABSENT))
        .alias("st_parent"),
        (F.coalesce(F.col("_kids"), F.lit(0)) + F.coalesce(F.col("_dc"), F.lit(0))).alias("children"))


def replay(nodes: DataFrame, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Replay all requests in order. Returns (outcomes: request_id, op, path, outcome;
    the namespace after the last request)."""
    spark = nodes.sparkSession
    reqs = _prepare(requests).checkpoint()
    empty_events = spark.createDataFrame([], "key string, order bigint, value string")
    empty_deltas = spark.createDataFrame([], "key string, order bigint, value bigint")
    decided = _decide(_views(reqs, nodes, empty_events, empty_deltas)).checkpoint()
    passes = 1
    while True:
        passes += 1
        events, deltas = _changes(decided)
        events, deltas = events.checkpoint(), deltas.checkpoint()
        again = _decide(_views(reqs, nodes, events, deltas)).checkpoint()
        moved = (again.alias("n").join(decided.alias("o"), "request_id")
                 .where((F.col("n.outcome") != F.col("o.outcome")) | (F.col("n.makes_parent") != F.col("o.makes_parent"))))
        decided = again
        if moved.isEmpty():
            break
    log.info("request log replay settled after %d passes", passes)
    events, _ = _changes(decided)
    final = events.groupBy("key").agg(F.max_by("value", "order").alias("state"), F.max("order").alias("order"))
    contents = decided.where((F.col("op") == "create") & (F.col("outcome") == "created")).select(
        F.col("target").alias("_ct"), F.col("seq").alias("_cs"), F.col("content").alias("_content"))
    rebuilt = (final.where(F.col("state") != ABSENT)
               .join(contents, (F.col("key") == F.col("_ct")) & (F.col("order") == F.col("_cs")), "left")
               .select(F.col("key").alias("path"), parent_of(F.col("key")).alias("parent"),
                       base_name(F.col("key")).alias("name"), F.col("state").alias("type"),
                       node_id(F.col("key")).alias("id"), F.col("_content").alias("content")))
    untouched = nodes.join(final.select(F.col("key").alias("path")), "path", "left_anti").select(*NODE_COLUMNS)
    namespace = untouched.unionByName(rebuilt)
    return decided.select("request_id", "op", "path", "outcome"), namespace


def replay_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Replay ``ns_requests`` against ``ns_nodes``; write outcomes and the final
    namespace under ``out_dir``; return the outcomes."""
    out_dir = out_dir or new_output_dir(spark, "ns_replay_requests")
    outcomes, namespace = replay(read_table(spark, data_dir, "ns_nodes"), read_table(spark, data_dir, "ns_requests"))
    outcomes.write.parquet(f"{out_dir}/outcomes")
    namespace.write.parquet(f"{out_dir}/namespace")
    return spark.read.parquet(f"{out_dir}/outcomes")
