"""Repair of country names: each spelling in the readings gets the nearest reference name."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.text import trim_whitespace
from tidewater.session import read_table

#: One edit is allowed for each so many characters of a name.
CHARACTERS_PER_EDIT = 5


def _folded(name: Column) -> Column:
    """What two spellings are compared by: case and outer white space do not matter."""
    return F.lower(trim_whitespace(name))


def repair_names(names: DataFrame, reference: DataFrame) -> DataFrame:
    """The nearest of the ``reference`` names for each distinct non-null name: (name,
    repaired_name, distance, status). Both tables have a column ``name``.

    A name may differ from its reference by one inserted, deleted or replaced character per
    CHARACTERS_PER_EDIT. Cut into one piece more than it may have edits, it has a piece that no
    edit touches, and this piece stands in the reference name, shifted by no more places than
    there are edits. So only names that share a piece are compared. Pieces have at most
    CHARACTERS_PER_EDIT characters, so reference names list only their parts up to that length.
    """
    asked = (names.where("name is not null").select("name").distinct().withColumn("folded", _folded(F.col("name")))
             .withColumn("edits", F.expr(f"length(folded) div {CHARACTERS_PER_EDIT}").cast("int")))
    pieces = asked.withColumn("cut", F.explode(F.expr(
        "transform(sequence(0, edits), i -> struct(int(i * length(folded) div (edits + 1)) as at,"
        " int((i + 1) * length(folded) div (edits + 1)) as end))"))).withColumn("piece", F.expr("substring(folded, cut.at + 1, cut.end - cut.at)"))
    known = (reference.where("name is not null").groupBy(_folded(F.col("name")).alias("reference"))
             .agg(F.min("name").alias("repaired")))
    parts = known.withColumn("part", F.explode(F.expr(
        f"flatten(transform(sequence(0, length(reference)), at -> transform(sequence(0, {CHARACTERS_PER_EDIT}),"
        " n -> struct(int(at) as at, substring(reference, at + 1, n) as piece))))"))).select("reference", "repaired", "part.*").distinct()
    shared = pieces.join(parts, "piece").where("abs(cut.at - at) <= edits and abs(length(folded) - length(reference)) <= edits")
    near = (shared.select("name", "edits", "folded", "reference", "repaired").distinct()
            .withColumn("distance", F.levenshtein("folded", "reference")).where("distance <= edits"))
    best = (near.groupBy("name", "distance").agg(F.count(F.lit(1)).alias("n"), F.min("repaired").alias("repaired"))
            .groupBy("name").agg(F.min(F.struct("distance", "n", "repaired")).alias("best")))
    single = F.col("best.n") == 1
    return asked.join(best, "name", "left").select(
        "name", F.when(single, F.col("best.repaired")).alias("repaired_name"),
        F.when(single, F.col("best.distance")).alias("distance"),
        F.when(F.col("best").isNull(), "unknown").when(~single, "ambiguous")
        .when(F.col("best.repaired") == F.col("name"), "same").otherwise("repaired").alias("status"))


def repair_names_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reference name of every country spelling in the readings."""
    readings = read_table(spark, data_dir, "aqi_readings").select(F.col("country").alias("name"))
    return repair_names(readings, read_table(spark, data_dir, "world_countries").select("name"))
