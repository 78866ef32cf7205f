"""Load of the four typed retail tables.

Every load writes its tables to new folders and only then drops the old catalog tables
and creates them anew over these folders, so a failed load leaves the old tables as they
were. Rejected rows are kept with a reason beside the tables.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.operators.joins import splittable
from tidewater.plans.retail import FOREIGN_KEYS, PRIMARY_KEYS, REQUIRED, TEXT_LIMITS, load
from tidewater.session import new_output_dir, work_dir

PRICE = T.StructField("price", T.DecimalType(10, 2))
TABLES = {
    table: T.StructType([T.StructField(c, T.VarcharType(n), c not in REQUIRED[table]) for c, n in limits.items()]
                        + ([PRICE] if table == "purchases" else []))
    for table, limits in TEXT_LIMITS.items()
}
RESULT_COLUMNS = ["table", *dict.fromkeys(
    c for table in ("shoppers", "products", "laptops", "purchases") for c in TABLES[table].names)]

# The rows that a load commits, as DuckDB SQL.
COMMITTED_ROWS_SQL = """
WITH s AS (SELECT * FROM (SELECT DISTINCT name, city, phone FROM shoppers
                          WHERE length(name) <= 20 AND coalesce(length(city), 0) <= 50
                            AND coalesce(length(phone), 0) <= 20)
           QUALIFY count(*) OVER (PARTITION BY name) = 1),
     p AS (SELECT * FROM (SELECT DISTINCT name, maker, category FROM products
                          WHERE length(name) <= 20 AND coalesce(length(maker), 0) <= 50
                            AND coalesce(length(category), 0) <= 50)
           QUALIFY count(*) OVER (PARTITION BY name) = 1),
     l AS (SELECT * FROM (SELECT DISTINCT name, os FROM laptops
                          WHERE length(name) <= 20 AND coalesce(length(os), 0) <= 50)
           QUALIFY count(*) OVER (PARTITION BY name) = 1),
     b AS (SELECT * FROM (SELECT DISTINCT buyer, seller, product, store, price FROM purchases
                          WHERE length(buyer) <= 20 AND length(seller) <= 20 AND length(product) <= 50
                            AND coalesce(length(store), 0) <= 50)
           QUALIFY count(*) OVER (PARTITION BY buyer, seller, product) = 1)
SELECT 'shoppers' AS "table", name, city, phone, NULL AS maker, NULL AS category, NULL AS os, NULL AS buyer,
       NULL AS seller, NULL AS product, NULL AS store, NULL AS price FROM s
UNION ALL SELECT 'products', name, NULL, NULL, maker, category, NULL, NULL, NULL, NULL, NULL, NULL FROM p
UNION ALL SELECT 'laptops', name, NULL, NULL, NULL, NULL, os, NULL, NULL, NULL, NULL, NULL FROM l
WHERE name IN (SELECT name FROM p)
UNION ALL SELECT 'purchases', NULL, NULL, NULL, NULL, NULL, NULL, buyer, seller, product, store, price FROM b
WHERE buyer IN (SELECT name FROM s) AND seller IN (SELECT name FROM s) AND product IN (SELECT name FROM p)
"""


def check_rows(rows: DataFrame, table: str) -> DataFrame:
    """Distinct rows of ``table`` with the number of their ``copies`` and the ``reason`` to
    reject them: a null in the key, text over its limit, or a key whose rows differ."""
    key, limits = PRIMARY_KEYS[table], TEXT_LIMITS[table]
    no_key = reduce(or_, [F.col(c).isNull() for c in key])
    too_long = reduce(or_, [F.coalesce(F.length(c) > n, F.lit(False)) for c, n in limits.items()])
    distinct = rows.groupBy(*TABLES[table].names).agg(F.count(F.lit(1)).alias("copies")).withColumn(
        "reason", F.when(no_key, "null in key").when(too_long, "text too long"))
    differing = (distinct.where("reason IS NULL").groupBy(*key).agg(F.count(F.lit(1)).alias("kinds"))
                 .where("kinds > 1"))
    return distinct.join(splittable(differing), key, "left").withColumn(
        "reason", F.coalesce("reason", F.when(F.col("kinds").isNotNull(), "rows of one key differ"))).drop("kinds")


def check_reference(checked: DataFrame, column: str, parent: str, parents: DataFrame) -> DataFrame:
    """``checked`` with a reason where ``column`` names no committed row of ``parent``."""
    known = parents.select(F.col("name").alias(column), F.lit(True).alias("known"))
    return checked.join(splittable(known), column, "left").withColumn(
        "reason", F.coalesce("reason", F.when(F.col("known").isNull(), f"{column} not in {parent}"))).drop("known")


def replace_table(spark: SparkSession, name: str, folder: str, schema: T.StructType) -> None:
    """Drop table ``name`` and create it anew over ``folder``. The files of the old table stay,
    so queries that still read them finish; a table that owns its files is refused."""
    if spark.catalog.tableExists(name) and spark.catalog.getTable(name).tableType == "MANAGED":
        raise ValueError(f"{name} owns its files, and dropping it would delete them")
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.catalog.createTable(name, folder, "parquet", schema)


def load_tables(spark: SparkSession, tables: dict[str, DataFrame], target: str, prefix: str = "retail") -> DataFrame:
    """Check the four retail tables, write them below ``target`` (a new folder) and publish
    them as catalog tables ``<prefix>_shoppers``, ``<prefix>_products`` and so on.

    Equal rows are committed once. Rejected rows lie in ``<target>/quarantine/<table>``, each
    kind once with its number of copies. Returns the committed rows of all tables.
    """
    work_dir(spark)
    for table in TABLES:  # people and products come before the rows that refer to them
        checked = check_rows(tables[table], table)
        for child, column, parent, _ in FOREIGN_KEYS:
            if child == table:
                checked = check_reference(checked, column, parent, spark.read.parquet(f"{target}/{parent}"))
        checked = checked.checkpoint()
        columns = TABLES[table].names
        checked.where("reason IS NULL").select(*columns).write.parquet(f"{target}/{table}")
        checked.where("reason IS NOT NULL").select(*columns, "copies", "reason").write.parquet(
            f"{target}/quarantine/{table}")
    for table, schema in TABLES.items():
        replace_table(spark, f"{prefix}_{table}", f"{target}/{table}", schema)
    parts = [spark.table(f"{prefix}_{table}").withColumn("table", F.lit(table)) for table in TABLES]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts).select(*RESULT_COLUMNS)


def load_job(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Load the retail tables of ``data_dir``; returns every committed row."""
    return load_tables(spark, load(spark, data_dir), target or new_output_dir(spark, "retail_load"))
