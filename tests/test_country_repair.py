import random

from tidewater.plans import country_repair, readings_load
from tidewater.session import read_table


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def slow_repair(names, reference):
    known = {}
    for name in filter(lambda n: n is not None, reference):
        key = name.strip(" \t\r\n").lower()
        known[key] = min(known.get(key, name), name)
    found = set()
    for name in {n for n in names if n is not None}:
        folded = name.strip(" \t\r\n").lower()
        near = sorted((edits(folded, key), key) for key in known)
        near = [(d, key) for d, key in near if d <= len(folded) // 5]
        if not near:
            found.add((name, None, None, "unknown"))
        elif len(near) > 1 and near[0][0] == near[1][0]:
            found.add((name, None, None, "ambiguous"))
        else:
            written = known[near[0][1]]
            found.add((name, written, near[0][0], "same" if written == name else "repaired"))
    return found


def test_equals_comparing_all_pairs(spark):
    rng = random.Random(2)

    def changed(name):
        letters = list(name)
        for _ in range(rng.randint(0, 4)):
            at = rng.randrange(len(letters) + 1)
            letters[at:at + rng.randint(0, 1)] = rng.choice(["", "a", "é", " "])
        return "".join(letters)

    reference = ["".join(rng.choices("abén", k=rng.randint(0, 26))) for _ in range(60)] + ["Peru", "PERU ", None, "x" * 90]
    names = [changed(rng.choice(reference) or "") for _ in range(600)] + ["peru", "Perù", "", "  ", None, "x" * 75, "y" * 300]
    found = country_repair.repair_names(spark.createDataFrame([(n,) for n in names], "name string"),
                                        spark.createDataFrame([(n,) for n in reference], "name string"))
    assert {tuple(r) for r in found.collect()} == slow_repair(names, reference)
    assert found.count() == len({n for n in names if n is not None})


def test_the_tables(spark, odd_dir):
    names = [r.country for r in read_table(spark, odd_dir, "aqi_readings").select("country").distinct().collect()]
    reference = [r.name for r in read_table(spark, odd_dir, "world_countries").collect()]
    assert {tuple(r) for r in country_repair.repair_names_job(spark, odd_dir).collect()} == slow_repair(names, reference)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_deliveries_in_any_order_give_the_same_table(spark, odd_dir, tmp_path):
    readings, countries = (read_table(spark, odd_dir, t) for t in ("aqi_readings", "world_countries"))
    distinct = readings.distinct().count()
    whole = rows(readings_load.load_job(spark, odd_dir, f"{tmp_path}/one"))
    rejected = spark.read.parquet(f"{tmp_path}/one/quarantine")
    assert len(whole) + rejected.count() == distinct and rejected.where("reason is null").isEmpty()
    assert rows(readings_load.load_job(spark, odd_dir, f"{tmp_path}/one")) == whole
    assert spark.read.parquet(f"{tmp_path}/one/quarantine").count() == distinct - len(whole)
    part = "pmod(xxhash64(date, country, aqi_value), 3)"
    for delivery in (readings.where(f"{part} > 0"), readings.where(f"{part} < 2"), readings.limit(0)):
        readings_load.load_delivery(delivery, countries, f"{tmp_path}/parts")
    parts = spark.read.parquet(f"{tmp_path}/parts/readings")
    assert rows(parts.select(*readings_load.LOADED_COLUMNS)) == whole
    assert parts.where("date_format(reading_date, 'yyyy-MM') <> month").isEmpty()
