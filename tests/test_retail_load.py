from decimal import Decimal

import pytest

from table_helpers import duck, rows
from tidewater.plans import retail_load


def test_only_rows_that_keep_every_rule_are_committed(spark, tmp_path):
    # made-up people, products and purchases
    tables = {
        "shoppers": spark.createDataFrame(
            [("ann", "X", None), ("ann", "X", None), ("bob", "X", "1"), ("bob", "Y", "1"), (None, "X", "2"),
             ("n" * 21, "X", "3"), ("cy", None, "p" * 20), ("cy", "c" * 51, None)], "name string, city string, phone string"),
        "products": spark.createDataFrame([("pc", "M", "Laptop"), ("tv", None, None)],
                                          "name string, maker string, category string"),
        "laptops": spark.createDataFrame([("pc", None), ("gone", "Os")], "name string, os string"),
        "purchases": spark.createDataFrame(
            [("ann", "cy", "pc", "S", Decimal("1.00")), ("ann", "bob", "pc", "S", Decimal("1.00")),
             ("cy", "ann", "tv", None, None), ("cy", "ann", "tv", None, None), ("cy", "ann", "gone", "S", None),
             ("cy", "cy", "tv", "S", None), ("cy", "cy", "tv", None, None)],
            "buyer string, seller string, product string, store string, price decimal(10,2)"),
    }
    first = retail_load.load_tables(spark, tables, str(tmp_path / "first"), "checked")
    committed = rows(first)
    assert rows(spark.table("checked_shoppers")) == [("ann", "X", None), ("cy", None, "p" * 20)]
    assert rows(spark.table("checked_laptops")) == [("pc", None)]
    assert rows(spark.table("checked_purchases")) == [
        ("ann", "cy", "pc", "S", Decimal("1.00")), ("cy", "ann", "tv", None, None)]
    assert len(committed) == 7
    rejected = spark.read.parquet(str(tmp_path / "first/quarantine/purchases"))
    assert rows(rejected.select("buyer", "seller", "product", "reason")) == [
        ("ann", "bob", "pc", "seller not in shoppers"), ("cy", "ann", "gone", "product not in products"),
        ("cy", "cy", "tv", "rows of one key differ"), ("cy", "cy", "tv", "rows of one key differ")]
    assert rows(retail_load.load_tables(spark, tables, str(tmp_path / "second"), "checked")) == committed
    assert rows(first) == committed  # a reader of the replaced tables still finds its files

    none = {name: table.limit(0) for name, table in tables.items()}
    assert rows(retail_load.load_tables(spark, none, str(tmp_path / "third"), "checked")) == []


def test_tables_that_own_their_files_are_not_dropped(spark, monkeypatch):
    class Owned:
        tableType = "MANAGED"

    monkeypatch.setattr(type(spark.catalog), "tableExists", lambda *_: True)
    monkeypatch.setattr(type(spark.catalog), "getTable", lambda *_: Owned)
    with pytest.raises(ValueError):
        retail_load.replace_table(spark, "somebody_elses", "unused", retail_load.TABLES["laptops"])


def test_load_equals_sql(spark, odd_dir):
    expected = duck(odd_dir).execute(retail_load.COMMITTED_ROWS_SQL).fetchall()
    assert rows(retail_load.load_job(spark, odd_dir)) == sorted(expected, key=repr)
