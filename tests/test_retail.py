from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from table_helpers import duck, rows
from tidewater.operators import integrity
from tidewater.plans import retail
from tidewater.session import read_table

PURCHASE = "buyer string, seller string, product string, store string, price decimal(10,2)"


@pytest.fixture(scope="module")
def tables(spark):
    # made-up people, products and purchases with ties, repeats and orphans
    shoppers = spark.createDataFrame(
        [("ann", "Lanford", "412-123-0000"), ("bob", "Lanford", "(412) 12-3"), ("cy", "Other", None),
         ("dee", None, "4123"), ("ANN", "Other", "1")], "name string, city string, phone string")
    products = spark.createDataFrame(
        [("p1", "M1", "Laptop"), ("p2", "M2", "Phone"), ("p3", "M1", None), ("p4", "M3", "laptop")],
        "name string, maker string, category string")
    laptops = spark.createDataFrame([("p1", "Calyx 11"), ("p4", None), ("p9", "X")], "name string, os string")
    purchases = spark.createDataFrame(
        [("ann", "cy", "p1", "Harbor Mart", Decimal("10.00")), ("ann", "cy", "p1", "Harbor Mart", Decimal("10.00")),
         ("ann", "bob", "p2", "Quill & Co", Decimal("5.50")), ("bob", "ann", "p1", "HarborMart", None),
         ("bob", "zed", "p3", "Harbor Mart", Decimal("0.00")), ("cy", "ann", "p9", "Harbor Mart", Decimal("7.00")),
         ("dee", "ann", "p3", "Harbor Mart", None)], PURCHASE)
    return {"shoppers": shoppers, "products": products, "laptops": laptops, "purchases": purchases}


def test_counts_and_views(spark, tables):
    t = tables
    view = retail.city_laptops(t["laptops"], t["products"], t["purchases"], t["shoppers"], "Lanford")
    assert rows(view) == [("p1", "Calyx 11")] * 3
    assert retail.resident_purchase_count(t["purchases"], t["shoppers"], "Harbor Mart", "Quill & Co",
                                          "Lanford").first()[0] == 4
    assert retail.store_city_count(t["purchases"], t["shoppers"], "Harbor Mart", "Lanford").first()[0] == 3
    assert retail.store_city_count(t["purchases"], t["shoppers"], "Nowhere", "Lanford").first()[0] == 0
    assert rows(retail.fewest_purchases_all(t["purchases"])) == [("cy", 1), ("dee", 1)]
    assert [tuple(r) for r in retail.fewest_purchases_one(t["purchases"]).collect()] == [("cy", 1)]
    assert rows(retail.buyers_in_both_stores(t["purchases"], "Harbor Mart", "Quill & Co")) == [("ann",)]
    assert rows(retail.phone_contains(t["shoppers"], "123")) == [("ann",), ("dee",)]


def test_category_average_price(spark, tables):
    got = dict(retail.category_average_price(tables["purchases"], tables["products"], "Harbor Mart").collect())
    assert got == {"Laptop": 10.0, None: 0.0}


def test_enrichment_keeps_every_purchase(spark, tables):
    t = tables
    out = retail.purchase_enrichment(t["purchases"], t["shoppers"], t["products"], t["laptops"])
    assert out.count() == t["purchases"].count()
    p9 = out.where(F.col("product") == "p9").first()
    assert (p9.maker, p9.category, p9.os, p9.buyer_city) == (None, None, "X", "Other")


def test_integrity_reports(spark, tables):
    t = dict(tables)
    pk = {(r.table, tuple(r.key_values)): r.occurrences for r in retail.primary_key_report(t).collect()}
    assert pk == {("purchases", ("ann", "cy", "p1")): 2}
    fk = {(r.table, r.column, r.value): r.occurrences for r in retail.foreign_key_report(t).collect()}
    assert fk == {("purchases", "seller", "zed"): 1, ("purchases", "product", "p9"): 1, ("laptops", "name", "p9"): 1}
    cols = {(r.table, r.column, r.rule): r.violations for r in retail.column_report(t).collect()}
    assert len(cols) == 18 and cols[("shoppers", "name", "null")] == 0


def test_cascade_update_refuses_collisions(spark, tables):
    t = tables
    renames = spark.createDataFrame([("ann", "ANN")], "old string, new string")
    shoppers, purchases = retail.cascade_update(t["shoppers"], t["purchases"], renames)
    assert rows(purchases) == rows(t["purchases"])
    renames = spark.createDataFrame([("bob", "BOB")], "old string, new string")
    shoppers, purchases = retail.cascade_update(t["shoppers"], t["purchases"], renames)
    assert purchases.count() == t["purchases"].count()
    assert purchases.where((F.col("buyer") == "bob") | (F.col("seller") == "bob")).count() == 0
    assert purchases.where((F.col("buyer") == "BOB") | (F.col("seller") == "BOB")).count() == 3


def test_retail_sql_cross_checks(spark, odd_dir):
    con = duck(odd_dir)
    p = read_table(spark, odd_dir, "purchases")
    assert rows(retail.purchases_per_buyer(p)) == sorted(con.execute(retail.PURCHASES_PER_BUYER_SQL).fetchall(), key=repr)
    assert rows(retail.fewest_purchases_all(p)) == sorted(con.execute(retail.FEWEST_PURCHASES_ALL_SQL).fetchall(), key=repr)


def test_xml_documents_and_xpath(spark):
    # made-up retail documents; the second one is cut off (malformed)
    doc = ("<retail><purchases><purchase><buyer>ann</buyer><seller>cy</seller><product>p1</product>"
           "<store>Quill &amp; Co</store><price>10.50</price></purchase>"
           "<purchase><buyer>ann</buyer><seller>bob</seller><product>p1</product><store> HarborMart</store></purchase>"
           "</purchases><products><product><name>p1</name><maker>M1</maker><category>Laptop</category><OS>Calyx 11</OS>"
           "</product><product><name>p2</name><maker>M2</maker><category>Laptop</category></product></products>"
           "<persons><person><name>cy</name><city>Lanford</city><phone>412-4</phone></person>"
           "<person><name>bob</name><city>Lanford</city></person></persons></retail>")
    docs = spark.createDataFrame([("ann", doc), ("bad", "<retail><purchases>")], "doc_buyer string, xml string")
    assert rows(retail.xpath_sellers(docs, "ann", "p1")) == [("bob",), ("cy",)]
    assert rows(retail.xpath_makers(docs, "Laptop")) == [("ann", "M1"), ("ann", "M2")]
    assert rows(retail.xpath_makers_by_os(docs, "Laptop", "Calyx 11")) == [("ann", "M1")]
    assert rows(retail.xpath_people(docs, "Lanford", "4")) == [("ann", "cy")]
    from tidewater.sources.retail_xml import parse_retail_docs, purchases_table, quarantine
    parsed = parse_retail_docs(docs)
    assert rows(purchases_table(parsed)) == [("ann", "bob", "p1", " HarborMart", None),
                                             ("ann", "cy", "p1", "Quill & Co", Decimal("10.50"))]
    assert [r.doc_buyer for r in quarantine(parsed, ["doc_buyer"]).collect()] == ["bad"]


def test_store_revenue_merges_spellings(spark):
    # made-up purchases under several spellings of two stores
    p = spark.createDataFrame(
        [("a", "b", "x", "HarborMart", Decimal("1.00")), ("a", "b", "y", " harbor mart", Decimal("2.50")),
         ("a", "b", "z", "Quill &amp; Co", None), ("c", "b", "x", "Quill & Co", Decimal("4.00"))], PURCHASE)
    got = {r.store_key: (r.purchases, r.priced, r.revenue, r.spellings) for r in retail.store_revenue(p).collect()}
    assert got == {"harbormart": (2, 2, Decimal("3.50"), [" harbor mart", "HarborMart"]),
                   "quill&co": (2, 1, Decimal("4.00"), ["Quill & Co", "Quill &amp; Co"])}


def test_column_checks_count_each_violation(spark):
    # made-up products
    table = spark.createDataFrame([("pc", 1), ("printer", 900), (None, -1), ("tv", None)], "kind string, speed int")
    found = integrity.column_checks(table, "products", {"kind": 2}, ["kind", "speed"], {"speed": (0, 500)})
    assert rows(found) == [("products", "kind", "null", 1), ("products", "kind", "too_long", 1),
                           ("products", "speed", "null", 1), ("products", "speed", "out_of_range", 2)]
