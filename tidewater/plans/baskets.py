"""Products that buyers often have both bought."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.session import read_table, work_dir

# Pairs in at least one basket of a hundred, as DuckDB SQL.
BOUGHT_TOGETHER_SQL = """
WITH baskets AS (SELECT DISTINCT buyer, product FROM purchases),
     size AS (SELECT count(DISTINCT buyer) AS n FROM baskets),
     single AS (SELECT product, count(*) AS c FROM baskets GROUP BY product),
     pairs AS (SELECT a.product, b.product AS other, count(*) AS buyers
               FROM baskets a JOIN baskets b ON a.buyer = b.buyer AND a.product < b.product GROUP BY ALL)
SELECT p.product, p.other, p.buyers, p.buyers / s.c AS confidence, p.buyers / o.c AS other_confidence,
       CAST(p.buyers * n AS DOUBLE) / s.c / o.c AS lift
FROM pairs p JOIN single s ON s.product = p.product JOIN single o ON o.product = p.other, size
WHERE p.buyers * 100 >= n
"""


def bought_together(purchases: DataFrame, share: float = 0.01) -> DataFrame:
    """(product, other, buyers, confidence, other_confidence, lift) of the pairs that are in at
    least this ``share`` of all buyers' baskets.

    A pair cannot be more frequent than either product, so products below the share are dropped
    first. Of those left there are at most (mean basket size / share), however many rows a
    buyer has, which bounds the pairs of one basket.
    """
    work_dir(purchases.sparkSession)
    least = Fraction(str(share))
    baskets = purchases.where("buyer is not null").select("buyer", "product").distinct().checkpoint()
    buyers = baskets.select("buyer").distinct().count()

    def frequent(counts: DataFrame) -> DataFrame:
        return counts.where(F.col("buyers") * least.denominator >= buyers * least.numerator)

    products = frequent(baskets.where("product is not null").groupBy("product").agg(F.count(F.lit(1)).alias("buyers"))).checkpoint()
    items = baskets.join(products.select("product"), "product").groupBy("buyer").agg(F.sort_array(F.collect_list("product")).alias("items"))
    pairs = (items.select("items", F.posexplode("items").alias("at", "product"))
             .select("product", F.explode(F.expr("slice(items, at + 2, size(items))")).alias("other")))
    common = frequent(pairs.groupBy("product", "other").agg(F.count(F.lit(1)).alias("buyers")))
    first = products.withColumnRenamed("buyers", "baskets")
    second = products.select(F.col("product").alias("other"), F.col("buyers").alias("other_baskets"))
    return common.join(first, "product").join(second, "other").select(
        "product", "other", "buyers", (F.col("buyers") / F.col("baskets")).alias("confidence"),
        (F.col("buyers") / F.col("other_baskets")).alias("other_confidence"),
        ((F.col("buyers") * buyers).cast("double") / F.col("baskets") / F.col("other_baskets")).alias("lift"))


def bought_together_job(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    return bought_together(read_table(spark, data_dir, "purchases"), share)
