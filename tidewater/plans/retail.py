"""Retail: people (shoppers), products, laptops and purchases.

Text comparisons are exact. Joins are equi-joins left to Catalyst and AQE (broadcast
when a side is small, sort-merge with skew splitting otherwise); buyers are heavily
skewed, so every count per buyer is a partial aggregation before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import integrity
from tidewater.operators.extremes import first_by, rows_at_min
from tidewater.session import new_output_dir, read_table
from tidewater.sources.retail_xml import (parse_retail_docs, persons_table, products_table,
                                          purchases_table, quarantine, xpath_literal, xpath_values)

PURCHASE_COLUMNS = ["buyer", "seller", "product", "store", "price"]

# Text limits (characters) and required columns of the four retail tables.
TEXT_LIMITS = {
    "shoppers": {"name": 20, "city": 50, "phone": 20},
    "products": {"name": 20, "maker": 50, "category": 50},
    "laptops": {"name": 20, "os": 50},
    "purchases": {"buyer": 20, "seller": 20, "product": 50, "store": 50},
}
REQUIRED = {
    "shoppers": ["name"], "products": ["name"], "laptops": ["name"],
    "purchases": ["buyer", "seller", "product"],
}
PRIMARY_KEYS = {
    "shoppers": ["name"], "products": ["name"], "laptops": ["name"],
    "purchases": ["buyer", "seller", "product"],
}
# (referring table, column, parent table, parent column)
FOREIGN_KEYS = [
    ("purchases", "buyer", "shoppers", "name"),
    ("purchases", "seller", "shoppers", "name"),
    ("purchases", "product", "products", "name"),
    ("laptops", "name", "products", "name"),
]

# Purchases per buyer, as DuckDB SQL.
PURCHASES_PER_BUYER_SQL = "SELECT buyer, count(*) AS purchases FROM purchases GROUP BY buyer"
FEWEST_PURCHASES_ALL_SQL = """
WITH c AS (SELECT buyer, count(*) AS purchases FROM purchases GROUP BY buyer)
SELECT buyer, purchases FROM c WHERE purchases = (SELECT min(purchases) FROM c)
"""

RESIDENT_PURCHASE_COUNT_SQL = """
SELECT count(*) AS num_sold FROM purchases WHERE store IN ('Harbor Mart', 'Quill & Co')
AND buyer IN (SELECT name FROM shoppers WHERE city = 'Lanford')
"""
STORE_CITY_COUNT_SQL = """
SELECT count(*) AS num_sold FROM purchases p JOIN shoppers s ON p.buyer = s.name
WHERE p.store = 'Harbor Mart' AND s.city = 'Lanford'
"""
FEWEST_PURCHASES_ONE_SQL = """
SELECT buyer, count(*) AS purchases FROM purchases GROUP BY buyer ORDER BY purchases, buyer LIMIT 1
"""
CATEGORY_AVERAGE_PRICE_SQL = """
SELECT category, CASE WHEN count(price) > 0 THEN CAST(sum(price) AS DOUBLE) / count(price) END AS avg_price
FROM purchases u JOIN products p ON u.product = p.name WHERE u.store = 'Harbor Mart' GROUP BY category
"""
BUYERS_IN_BOTH_STORES_SQL = """
SELECT buyer FROM purchases WHERE store = 'Harbor Mart'
INTERSECT SELECT buyer FROM purchases WHERE store = 'Quill & Co'
"""
PHONE_CONTAINS_SQL = "SELECT name FROM shoppers WHERE contains(phone, '123')"
PURCHASE_ENRICHMENT_SQL = """
SELECT u.buyer, u.seller, u.product, u.store, u.price, s.city, p.maker, p.category, l.os
FROM purchases u LEFT JOIN shoppers s ON u.buyer = s.name
LEFT JOIN products p ON u.product = p.name LEFT JOIN laptops l ON u.product = l.name
"""
CHECK_FOREIGN_KEY_SQL = """
SELECT 'purchases', 'buyer', buyer, count(*) FROM purchases WHERE buyer NOT IN (SELECT name FROM shoppers) GROUP BY 3
UNION ALL SELECT 'purchases', 'seller', seller, count(*) FROM purchases
  WHERE seller NOT IN (SELECT name FROM shoppers) GROUP BY 3
UNION ALL SELECT 'purchases', 'product', product, count(*) FROM purchases
  WHERE product NOT IN (SELECT name FROM products) GROUP BY 3
UNION ALL SELECT 'laptops', 'name', name, count(*) FROM laptops WHERE name NOT IN (SELECT name FROM products) GROUP BY 3
"""
CHECK_PRIMARY_KEY_SQL = """
SELECT 'shoppers', [name], count(*) FROM shoppers GROUP BY name HAVING count(*) > 1 OR name IS NULL
UNION ALL SELECT 'products', [name], count(*) FROM products GROUP BY name HAVING count(*) > 1 OR name IS NULL
UNION ALL SELECT 'laptops', [name], count(*) FROM laptops GROUP BY name HAVING count(*) > 1 OR name IS NULL
UNION ALL SELECT 'purchases', [buyer, seller, product], count(*) FROM purchases GROUP BY buyer, seller, product
  HAVING count(*) > 1 OR buyer IS NULL OR seller IS NULL OR product IS NULL
"""
CASCADE_DELETE_SQL = """
WITH gone AS (SELECT name FROM shoppers WHERE city IS NULL)
SELECT 'shoppers', (SELECT count(*) FROM shoppers), (SELECT count(*) FROM gone)
UNION ALL
SELECT 'purchases', count(*), count(*) FILTER (WHERE buyer IN (SELECT name FROM gone) OR seller IN (SELECT name FROM gone))
FROM purchases
"""
CASCADE_UPDATE_LANFORD_SQL = """
WITH r AS (SELECT name AS old, upper(name) AS new FROM shoppers WHERE city = 'Lanford' AND upper(name) <> name),
     clash AS (SELECT count(*) AS c FROM r
               WHERE new IN (SELECT name FROM shoppers WHERE name NOT IN (SELECT old FROM r))
                  OR new IN (SELECT new FROM r GROUP BY new HAVING count(*) > 1)),
     eff AS (SELECT * FROM r WHERE (SELECT c FROM clash) = 0)
SELECT coalesce(b.new, p.buyer), coalesce(s.new, p.seller), p.product, p.store, p.price
FROM purchases p LEFT JOIN eff b ON p.buyer = b.old LEFT JOIN eff s ON p.seller = s.old
"""


def load(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {t: read_table(spark, data_dir, t) for t in ("shoppers", "products", "laptops", "purchases")}


# ------------------------------------------------------------------ plans

def residents(shoppers: DataFrame, city: str) -> DataFrame:
    return shoppers.where(F.col("city") == city).select(F.col("name").alias("_resident"))


def city_laptops(laptops: DataFrame, products: DataFrame, purchases: DataFrame,
                 shoppers: DataFrame, city: str) -> DataFrame:
    """Laptop name and OS for every purchase by a resident of ``city`` (no dedupe)."""
    lap = laptops.select(F.col("name").alias("_laptop"), "os")
    prod = products.select(F.col("name").alias("_product"))
    bought = purchases.select("product", "buyer")
    joined = (lap.join(prod, F.col("_laptop") == F.col("_product"))
              .join(bought, F.col("_product") == F.col("product"))
              .join(residents(shoppers, city), F.col("buyer") == F.col("_resident")))
    return joined.select(F.col("_laptop").alias("name"), "os")


def resident_purchase_count(purchases: DataFrame, shoppers: DataFrame,
                            store_a: str, store_b: str, city: str) -> DataFrame:
    """One row: purchases in either store whose buyer lives in ``city``."""
    in_stores = purchases.where(F.col("store").isin(store_a, store_b)).select("buyer")
    local = in_stores.join(residents(shoppers, city), F.col("buyer") == F.col("_resident"), "left_semi")
    return local.agg(F.count(F.lit(1)).alias("num_sold"))


def store_city_count(purchases: DataFrame, shoppers: DataFrame, store: str, city: str) -> DataFrame:
    """One row: a store's sales to residents of a city (inner join buyer = name)."""
    joined = purchases.select("buyer", "store").join(
        shoppers.select(F.col("name").alias("_name"), "city"), F.col("buyer") == F.col("_name"))
    return (joined.where((F.col("store") == store) & (F.col("city") == city))
            .agg(F.count(F.lit(1)).alias("num_sold")))


def purchases_per_buyer(purchases: DataFrame) -> DataFrame:
    return purchases.groupBy("buyer").agg(F.count(F.lit(1)).alias("purchases"))


def fewest_purchases_all(purchases: DataFrame) -> DataFrame:
    """Every buyer tied for the smallest purchase count."""
    return rows_at_min(purchases_per_buyer(purchases), "purchases")


def fewest_purchases_one(purchases: DataFrame) -> DataFrame:
    """The buyer with the fewest purchases, ties broken by name."""
    return first_by(purchases_per_buyer(purchases), F.col("purchases"), F.col("buyer"))


def category_average_price(purchases: DataFrame, products: DataFrame, store: str) -> DataFrame:
    """Mean price per product category in one store: exact decimal sum / count."""
    sold = purchases.where(F.col("store") == store).select("product", "price")
    joined = sold.join(products.select(F.col("name").alias("_name"), "category"),
                       F.col("product") == F.col("_name"))
    sums = joined.groupBy("category").agg(F.sum("price").alias("_sum"), F.count("price").alias("_n"))
    return sums.select("category", F.when(F.col("_n") > 0, F.col("_sum").cast("double") / F.col("_n"))
                       .alias("avg_price"))


def buyers_in_both_stores(purchases: DataFrame, store_a: str, store_b: str) -> DataFrame:
    """Buyers with purchases in both stores: one pass, one grouped shuffle."""
    both = (purchases.where(F.col("store").isin(store_a, store_b))
            .groupBy("buyer")
            .agg(F.bool_or(F.col("store") == store_a).alias("_a"), F.bool_or(F.col("store") == store_b).alias("_b")))
    return both.where(F.col("_a") & F.col("_b")).select("buyer")


def phone_contains(shoppers: DataFrame, text: str) -> DataFrame:
    return shoppers.where(F.col("phone").contains(text)).select("name")


def canonical_store(store: Column) -> Column:
    """Store key: entities decoded, lower case, blanks removed ('Quill &amp; Co' and
    ' quill & co' both give 'quill&co')."""
    decoded = F.replace(store, F.lit("&amp;"), F.lit("&"))
    return F.regexp_replace(F.lower(decoded), r"\s+", "")


def store_revenue(purchases: DataFrame) -> DataFrame:
    """Per canonical store: purchase rows, priced rows, revenue and the spellings seen."""
    keyed = purchases.withColumn("store_key", canonical_store(F.col("store")))
    return (keyed.groupBy("store_key")
            .agg(F.count(F.lit(1)).alias("purchases"), F.count("price").alias("priced"),
                 F.sum("price").alias("revenue"), F.sort_array(F.collect_set("store")).alias("spellings")))


def purchase_enrichment(purchases: DataFrame, shoppers: DataFrame, products: DataFrame,
                        laptops: DataFrame) -> DataFrame:
    """Every purchase with buyer city, maker, category and laptop OS (left joins)."""
    catalog = (products.select(F.col("name").alias("_p"), "maker", "category")
               .join(laptops.select(F.col("name").alias("_l"), "os"), F.col("_p") == F.col("_l"), "full")
               .select(F.coalesce("_p", "_l").alias("_item"), "maker", "category", "os"))
    people = shoppers.select(F.col("name").alias("_buyer"), F.col("city").alias("buyer_city"))
    joined = (purchases.join(people, F.col("buyer") == F.col("_buyer"), "left")
              .join(catalog, F.col("product") == F.col("_item"), "left"))
    return joined.select(*PURCHASE_COLUMNS, "buyer_city", "maker", "category", "os")


def primary_key_report(tables: dict[str, DataFrame]) -> DataFrame:
    parts = [integrity.primary_key_violations(tables[t], t, k) for t, k in PRIMARY_KEYS.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def foreign_key_report(tables: dict[str, DataFrame]) -> DataFrame:
    parts = [integrity.foreign_key_violations(tables[t], t, c, tables[pt], pc) for t, c, pt, pc in FOREIGN_KEYS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def column_report(tables: dict[str, DataFrame]) -> DataFrame:
    parts = [integrity.column_checks(tables[t], t, TEXT_LIMITS[t], REQUIRED[t]) for t in TEXT_LIMITS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ------------------------------------------------------------------ jobs

def city_laptops_view_job(spark: SparkSession, data_dir: str, city: str = "Lanford",
                          view_name: str = "city_laptops") -> DataFrame:
    """Register the city's laptop purchases as a temporary view and return it."""
    t = load(spark, data_dir)
    city_laptops(t["laptops"], t["products"], t["purchases"], t["shoppers"], city).createOrReplaceTempView(view_name)
    return spark.table(view_name)


def resident_purchase_count_job(spark, data_dir, store_a="Harbor Mart", store_b="Quill & Co", city="Lanford"):
    t = load(spark, data_dir)
    return resident_purchase_count(t["purchases"], t["shoppers"], store_a, store_b, city)


def store_city_count_job(spark, data_dir, store="Harbor Mart", city="Lanford"):
    t = load(spark, data_dir)
    return store_city_count(t["purchases"], t["shoppers"], store, city)


def purchases_per_buyer_job(spark, data_dir):
    return purchases_per_buyer(read_table(spark, data_dir, "purchases"))


def fewest_purchases_all_job(spark, data_dir):
    return fewest_purchases_all(read_table(spark, data_dir, "purchases"))


def fewest_purchases_one_job(spark, data_dir):
    return fewest_purchases_one(read_table(spark, data_dir, "purchases"))


def category_average_price_job(spark, data_dir, store="Harbor Mart"):
    t = load(spark, data_dir)
    return category_average_price(t["purchases"], t["products"], store)


def buyers_in_both_stores_job(spark, data_dir, store_a="Harbor Mart", store_b="Quill & Co"):
    return buyers_in_both_stores(read_table(spark, data_dir, "purchases"), store_a, store_b)


def phone_contains_job(spark, data_dir, text="123"):
    return phone_contains(read_table(spark, data_dir, "shoppers"), text)


def store_revenue_job(spark, data_dir):
    return store_revenue(read_table(spark, data_dir, "purchases"))


def purchase_enrichment_job(spark, data_dir):
    t = load(spark, data_dir)
    return purchase_enrichment(t["purchases"], t["shoppers"], t["products"], t["laptops"])


def check_primary_key_job(spark, data_dir):
    return primary_key_report(load(spark, data_dir))


def check_foreign_key_job(spark, data_dir):
    return foreign_key_report(load(spark, data_dir))


def check_columns_job(spark, data_dir):
    return column_report(load(spark, data_dir))


def cascade_delete_job(spark: SparkSession, data_dir: str, condition: str = "city IS NULL",
                       out_dir: str | None = None) -> DataFrame:
    """Delete shoppers matching a SQL condition and, by cascade, every purchase in
    which a deleted person buys or sells; write both new tables to ``out_dir``.

    Returns rows_before and rows_deleted per table, computed from the written tables.
    """
    out_dir = out_dir or new_output_dir(spark, "retail_cascade_delete")
    t = load(spark, data_dir)
    kept_shoppers, (kept_purchases,) = integrity.delete_with_cascade(
        t["shoppers"], "name", F.expr(condition), [(t["purchases"], ["buyer", "seller"])])
    kept_shoppers.write.parquet(f"{out_dir}/shoppers")
    kept_purchases.write.parquet(f"{out_dir}/purchases")
    rows = []
    for name in ("shoppers", "purchases"):
        before = t[name].agg(F.count(F.lit(1))).scalar()
        after = spark.read.parquet(f"{out_dir}/{name}").agg(F.count(F.lit(1))).scalar()
        rows.append(F.struct(F.lit(name).alias("table"), before.alias("rows_before"),
                             (before - after).alias("rows_deleted")))
    return spark.range(1).select(F.inline(F.array(*rows)))


def cascade_update(shoppers: DataFrame, purchases: DataFrame, renames: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rename people and carry the new names into purchases (buyer and seller).

    ``renames`` has columns old, new. If any new name collides with a name that is not
    itself renamed away (or two renames share a new name), the whole change is
    refused: both tables come back unchanged. The decision is a scalar subquery, so
    nothing is collected to the driver.
    """
    renames = renames.where(F.col("old") != F.col("new")).select("old", "new").distinct()
    conflicts = integrity.rename_conflicts(shoppers, "name", renames)
    allowed = renames.where(conflicts.agg(F.count(F.lit(1))).scalar() == 0)
    new_shoppers = integrity.apply_renames(shoppers, ["name"], allowed)
    new_purchases = integrity.apply_renames(purchases, ["buyer", "seller"], allowed)
    return new_shoppers, new_purchases.select(*PURCHASE_COLUMNS)


def cascade_update_job(spark: SparkSession, data_dir: str, renames: DataFrame,
                       out_dir: str | None = None) -> DataFrame:
    """Apply renames, write the renamed shoppers table (after checking its key) and
    return the updated purchases."""
    out_dir = out_dir or new_output_dir(spark, "retail_cascade_update")
    t = load(spark, data_dir)
    new_shoppers, new_purchases = cascade_update(t["shoppers"], t["purchases"], renames)
    new_shoppers.write.parquet(f"{out_dir}/shoppers")
    written = spark.read.parquet(f"{out_dir}/shoppers")
    dup = integrity.primary_key_violations(written, "shoppers", ["name"]).where(F.col("key_values")[0].isNotNull())
    if dup.limit(1).count():
        raise ValueError("renamed shoppers table breaks its primary key")
    return new_purchases


# ------------------------------------------------------------------ XML documents

def xml_entities(docs: DataFrame, out_dir: str, id_cols: list[str]) -> DataFrame:
    """Read purchases, products and persons out of retail XML documents.

    Writes products (from products/product elements only), persons and a quarantine
    of malformed documents under ``out_dir``; returns the purchase rows. Documents are parsed
    once, and the parsed ones stored there as well.
    """
    parse_retail_docs(docs).select(*id_cols, "doc", "well_formed").write.parquet(f"{out_dir}/parsed")
    parsed = docs.sparkSession.read.parquet(f"{out_dir}/parsed")
    products_table(parsed).write.parquet(f"{out_dir}/products")
    persons_table(parsed).write.parquet(f"{out_dir}/persons")
    quarantine(parsed, id_cols).write.parquet(f"{out_dir}/quarantine")
    return purchases_table(parsed)


def _screened(docs: DataFrame) -> DataFrame:
    """Only well-formed documents reach ``xpath``, which fails a job on bad XML."""
    return parse_retail_docs(docs).where("well_formed")


def xpath_sellers(docs: DataFrame, buyer: str, product: str) -> DataFrame:
    path = (f"/*/purchases/purchase[buyer={xpath_literal(buyer)} and product={xpath_literal(product)}]"
            "/seller/text()")
    return _screened(docs).select(F.explode(xpath_values(F.col("xml"), path)).alias("seller"))


def xpath_makers(docs: DataFrame, category: str) -> DataFrame:
    path = f"/*/products/product[category={xpath_literal(category)}]/maker/text()"
    return _screened(docs).select("doc_buyer", F.explode(xpath_values(F.col("xml"), path)).alias("maker"))


def xpath_people(docs: DataFrame, city: str, text: str) -> DataFrame:
    path = f"/*/persons/person[city={xpath_literal(city)} and contains(phone, {xpath_literal(text)})]/name/text()"
    return _screened(docs).select("doc_buyer", F.explode(xpath_values(F.col("xml"), path)).alias("name"))


def xpath_makers_by_os(docs: DataFrame, category: str, os_name: str) -> DataFrame:
    path = (f"/*/products/product[category={xpath_literal(category)} and OS={xpath_literal(os_name)}]"
            "/maker/text()")
    return _screened(docs).select("doc_buyer", F.explode(xpath_values(F.col("xml"), path)).alias("maker"))
