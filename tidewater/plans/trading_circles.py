"""How tightly knit a circle each trader trades in (the core numbers of the trading graph)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.operators.joins import splittable
from tidewater.session import new_output_dir, read_table


def circle_strengths(links: DataFrame) -> DataFrame:
    """(name, partners, strength) for everyone in ``links`` (a, b; direction and repeats do not
    matter). ``strength`` is the largest k such that the person belongs to a group in which
    everyone has at least k partners. Links with a null end or to oneself count for nothing.

    Everyone starts with their number of partners and then repeatedly takes the largest k for
    which k partners have at least k, until nobody changes: the result is then the strength.
    Only those who changed tell their partners, and only partners to whom it can matter: a
    strength that is no less than somebody's number of partners never lowers theirs. What a
    person was told is kept as one row per different strength, however many partners they have.
    """
    spark = links.sparkSession
    out_dir = new_output_dir(spark, "circle_strengths")

    def written(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{out_dir}/{name}")
        return spark.read.parquet(f"{out_dir}/{name}")

    pairs = written(links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "pairs")
    people = written(pairs.select(F.explode(F.array("a", "b")).alias("name")).groupBy("name").agg(
        F.count(F.lit(1)).alias("partners")).withColumn("id", F.monotonically_increasing_id()), "people")
    for end in ("a", "b"):
        pairs = pairs.join(splittable(people.select(F.col("name").alias(end), F.struct("id", "partners").alias(f"{end}_"))), end).drop(end)
    one, other = F.struct(F.col("a_").alias("teller"), F.col("b_").alias("told")), F.struct(F.col("b_").alias("teller"), F.col("a_").alias("told"))
    tells = written(pairs.select(F.explode(F.array(one, other)).alias("p")).where("p.told.partners > 1").select(
        F.col("p.teller.id").alias("teller"), "p.told.id", "p.told.partners"), "tells")

    changed = people.select(F.col("id").alias("teller"), F.lit(None).cast("long").alias("before"), F.col("partners").alias("now"))
    known = strengths = None
    in_order = Window.partitionBy("id").orderBy("value")
    step = 0
    while not changed.isEmpty():
        news = tells.join(splittable(changed), "teller").where("now < partners").select("id", "partners", F.inline(F.array(
            F.struct(F.col("now").alias("value"), F.lit(1).alias("n")),
            F.struct(F.col("before").alias("value"), F.lit(-1).alias("n"))))).where("value < partners")
        news = news.groupBy("id", "partners", "value").agg(F.sum("n").alias("n"))
        # how many partners have each strength that is below the person's number of partners
        known = written((known.unionByName(news) if known else news).groupBy("id", "partners", "value").agg(
            F.sum("n").alias("n")).where("n > 0"), f"known_{step}")
        # up to the next known strength, as many partners remain as are not yet passed
        remaining = F.col("partners") - F.sum("n").over(in_order)
        found = known.select("id", "partners", "value", F.least(F.lead("value").over(in_order), remaining).alias("k")).groupBy(
            "id", "partners").agg(F.greatest(F.min("value"), F.max("k")).alias("strength"))
        before = F.col("partners")
        if strengths:
            found, before = found.join(strengths.select("id", F.col("strength").alias("last")), "id", "left"), F.coalesce("last", "partners")
        strengths = written(found.select("id", "strength", before.alias("before")), f"strengths_{step}")
        changed = strengths.where("strength < before").select(F.col("id").alias("teller"), "before", F.col("strength").alias("now"))
        step += 1
    return people.join(strengths, "id", "left").select("name", "partners", F.coalesce("strength", "partners").alias("strength")) if step else (
        people.select("name", "partners", F.col("partners").alias("strength")))


def trading_circles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strength of the circle in which every buyer and seller trades."""
    purchases = read_table(spark, data_dir, "purchases")
    return circle_strengths(purchases.select(F.col("buyer").alias("a"), F.col("seller").alias("b")))
