import datetime as dt

from pyspark.sql import functions as F
from tidewater.functions.numeric import int_or_zero, round_half_even_ratio
from tidewater.functions.paths import is_valid_path, is_xml_name, parent_of
from tidewater.functions.text import record_key, trim_whitespace


def test_round_half_even_on_exact_ratio(spark):
    # (total, count) -> mean rounded to one decimal, exact halves to even
    cases = [(1, 4, 0.2), (3, 4, 0.8), (5, 4, 1.2), (41, 20, 2.0), (43, 20, 2.2), (-1, 4, -0.2),
             (2, 3, 0.7), (10, 1, 10.0), (0, 0, None), (7, 2, 3.5)]
    df = spark.createDataFrame([(t, n) for t, n, _ in cases], "t bigint, n bigint")
    got = [r[0] for r in df.select(round_half_even_ratio(F.col("t"), F.col("n"))).collect()]
    assert got == [e for _, _, e in cases]


def test_int_or_zero_and_trim(spark):
    df = spark.createDataFrame([(None,), ("",), (" 12\t",), ("x",)], "v string")
    assert [r[0] for r in df.select(int_or_zero(F.col("v"))).collect()] == [0, 0, 12, None]
    df = spark.createDataFrame([("\t a b \n",)], "v string")
    assert df.select(trim_whitespace(F.col("v"))).first()[0] == "a b"


def test_record_key(spark):
    df = spark.createDataFrame([("New Ostravia", 2022, 8)], "c string, y int, m int")
    assert df.select(record_key(F.col("c"), F.col("y"), F.col("m"))).first()[0] == "new_ostravia20228"


def test_path_helpers(spark):
    df = spark.createDataFrame([("/a",), ("/a/b",), ("/",), ("a",), ("/a//b",), ("/a/",), (None,)], "p string")
    got = df.select(is_valid_path(F.col("p")), parent_of(F.col("p"))).collect()
    assert [r[0] for r in got] == [True, True, False, False, False, False, False]
    assert [r[1] for r in got][:2] == ["/", "/a"]
    names = spark.createDataFrame([("a.b-c_1",), ("_x",), ("1a",), ("xml_a",), ("XmLb",), ("a b",), ("notes_ü",)], "n string")
    assert [r[0] for r in names.select(is_xml_name(F.col("n"))).collect()] == [True, True, False, False, False, False, True]


def test_carry_before_matches_brute_force(spark):
    import random

    from tidewater.operators.asof import carry_before
    rng = random.Random(5)
    # made-up events with one hot key, over more partitions than keys
    events = [(rng.choice("aaaaaaaabc"), rng.randint(0, 200), rng.randint(1, 9)) for _ in range(800)]
    events = list({(k, o): (k, o, v) for k, o, v in events}.values())
    lookups = [(rng.choice("aaaaaaaabd"), rng.randint(0, 200), i) for i in range(300)]
    ev = spark.createDataFrame(events, "key string, order int, value int").repartition(6)
    lk = spark.createDataFrame(lookups, "key string, order int, lookup_id int")
    last = dict(carry_before(ev, lk, "last").collect())
    total = dict(carry_before(ev, lk, "sum").collect())
    for k, o, i in lookups:
        prior = sorted((eo, v) for ek, eo, v in events if ek == k and eo < o)
        assert last[i] == (prior[-1][1] if prior else None)
        assert total[i] == sum(v for _, v in prior)


def test_numbers_and_carried_values_stay_exact_over_many_ranges(spark):
    """Wide rows over several shuffle partitions, where two runs of a sort may cut differently."""
    from tidewater.operators.asof import carry_before
    from tidewater.operators.ordering import number_rows
    count = 2_000_000
    wide = spark.range(count).select(((F.col("id") * 7919) % count).alias("k"), F.sha2(F.col("id").cast("string"), 256).alias("pad"))
    numbered = number_rows(wide, ["k"], "n")
    assert numbered.where("n = k + 1").count() == count
    events = wide.where("k % 10 = 0").select((F.col("k") % 3).alias("key"), F.col("k").alias("order"), F.col("k").alias("value"))
    lookups = wide.where("k % 10 = 5").select((F.col("k") % 3).alias("key"), F.col("k").alias("order"), F.col("k").alias("lookup_id"))
    carried = carry_before(events, lookups)
    # of the tens below k, the last one with k's remainder by 3 is 5, 15 or 25 below it
    wrong = carried.where("lookup_id >= 30 and (carried is null or carried % 3 <> lookup_id % 3 or lookup_id - carried >= 30)")
    assert carried.count() == count // 10 and wrong.count() == 0


def test_inputs_are_dealt_out_only_on_request(spark):
    from tidewater.session import INPUT_PARTITIONS, spread
    narrow = spark.range(100).coalesce(1)
    assert spread(narrow) is narrow
    spark.conf.set(INPUT_PARTITIONS, "4")
    try:
        assert spread(narrow).rdd.getNumPartitions() == 4
    finally:
        spark.conf.unset(INPUT_PARTITIONS)
