"""Table rules that a relational database would enforce, run as data-quality jobs.

Primary keys, foreign keys, NOT NULL and sized text become reports; ON DELETE CASCADE
and ON UPDATE CASCADE / NO ACTION become table rewrites. Each check is one grouped
aggregation or anti join, so it scales with the tables and never collects rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def primary_key_violations(df: DataFrame, table: str, key: list[str]) -> DataFrame:
    """Key values held by more than one row or with a null component.

    Output: table, key_values (components in key order, nulls kept), occurrences.
    Rows with nulls in the same positions and equal other parts form one value.
    """
    counts = df.groupBy(*key).agg(F.count(F.lit(1)).alias("occurrences"))
    any_null = F.lit(False)
    for k in key:
        any_null = any_null | F.col(k).isNull()
    bad = counts.where((F.col("occurrences") > 1) | any_null)
    return bad.select(F.lit(table).alias("table"),
                      F.array(*[F.col(k).cast("string") for k in key]).alias("key_values"),
                      "occurrences")


def foreign_key_violations(child: DataFrame, table: str, column: str,
                           parent: DataFrame, parent_column: str) -> DataFrame:
    """Non-null references that name no parent row: table, column, value, occurrences.

    References are counted per value first (partial aggregation), so the anti join
    sees one row per distinct value however skewed the references are.
    """
    refs = (child.where(F.col(column).isNotNull())
            .groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("occurrences")))
    keys = parent.select(F.col(parent_column).alias("_key")).where(F.col("_key").isNotNull()).distinct()
    missing = refs.join(keys, F.col("value") == F.col("_key"), "left_anti")
    return missing.select(F.lit(table).alias("table"), F.lit(column).alias("column"), "value", "occurrences")


def column_checks(df: DataFrame, table: str, max_lengths: dict[str, int],
                  required: list[str], ranges: dict[str, tuple[float, float]] | None = None) -> DataFrame:
    """Counts of over-long text, of nulls in required columns and of numbers outside their
    inclusive range (least, greatest), one aggregation pass.

    Output: one row per (table, column, rule) with ``violations``, zeros included.
    """
    rules = [(c, "too_long", F.length(F.col(c)) > n) for c, n in max_lengths.items()]
    rules += [(c, "null", F.col(c).isNull()) for c in required]
    rules += [(c, "out_of_range", ~F.col(c).between(*limits)) for c, limits in (ranges or {}).items()]
    counts = df.agg(*[F.count_if(cond).alias(f"_r{i}") for i, (_, _, cond) in enumerate(rules)])
    rows = F.array(*[F.struct(F.lit(table).alias("table"), F.lit(c).alias("column"),
                              F.lit(rule).alias("rule"), F.col(f"_r{i}").cast("bigint").alias("violations"))
                     for i, (c, rule, _) in enumerate(rules)])
    return counts.select(F.inline(rows))


def delete_with_cascade(parent: DataFrame, parent_key: str, condition: Column,
                        children: list[tuple[DataFrame, list[str]]]) -> tuple[DataFrame, list[DataFrame]]:
    """Remove parent rows matching ``condition`` and every child row whose reference
    columns name a removed parent. Returns the kept parents and the kept children.
    """
    matches = F.coalesce(condition, F.lit(False))
    kept_parent = parent.where(~matches)
    deleted = parent.where(matches).select(F.col(parent_key).alias("_deleted")).distinct()
    kept_children = []
    for child, ref_columns in children:
        out = child
        for ref in ref_columns:
            out = out.join(deleted, F.col(ref) == F.col("_deleted"), "left_anti")
        kept_children.append(out)
    return kept_parent, kept_children


def rename_conflicts(keys: DataFrame, key: str, renames: DataFrame) -> DataFrame:
    """Renames whose new key would collide: with a key that is not itself renamed
    away, or with another rename's new key. ``renames`` has columns old, new."""
    staying = keys.select(F.col(key).alias("_k")).join(
        renames.select(F.col("old").alias("_k")), "_k", "left_anti")
    onto_existing = renames.join(staying, F.col("new") == F.col("_k"), "left_semi").select("old", "new")
    repeated_new = (renames.groupBy("new").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
                    .join(renames, "new").select("old", "new"))
    return onto_existing.unionByName(repeated_new)


def apply_renames(df: DataFrame, columns: list[str], renames: DataFrame) -> DataFrame:
    """Replace each reference column's value by its new key where it was renamed."""
    out = df
    for c in columns:
        mapping = renames.select(F.col("old").alias(f"_old_{c}"), F.col("new").alias(f"_new_{c}"))
        out = (out.join(mapping, F.col(c) == F.col(f"_old_{c}"), "left")
               .withColumn(c, F.coalesce(F.col(f"_new_{c}"), F.col(c)))
               .drop(f"_old_{c}", f"_new_{c}"))
    return out


def refused_references(changes: DataFrame, old_column: str,
                       references: list[tuple[DataFrame, str]], scope: list[str]) -> DataFrame:
    """Mark each requested key change ``accepted`` unless a referencing row in the
    same scope (e.g. the same image) still names the old key (ON UPDATE NO ACTION)."""
    out = changes
    for i, (ref_df, ref_col) in enumerate(references):
        referenced = (ref_df.select(*scope, F.col(ref_col).alias(old_column)).distinct()
                      .withColumn(f"_ref{i}", F.lit(True)))
        out = out.join(referenced, [*scope, old_column], "left")
    blocked = F.lit(False)
    for i in range(len(references)):
        blocked = blocked | F.coalesce(F.col(f"_ref{i}"), F.lit(False))
    return out.withColumn("accepted", ~blocked).drop(*[f"_ref{i}" for i in range(len(references))])
