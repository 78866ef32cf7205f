from table_helpers import rows
from tidewater.operators import keys
from tidewater.plans import countries
from tidewater.session import read_table, table_path
from tidewater.sources.countries import write_countries_jsonl


def _names(spark, values):
    return spark.createDataFrame([(v,) for v in values], "name string")


def test_join_and_set_forms_differ_only_on_nulls(spark):
    facts = _names(spark, ["A", "A", "B", None, "c"])
    ref = _names(spark, ["A", None, "C", "D", "D"])
    assert [r[0] for r in keys.keys_matched(facts, ref).collect()] == ["A"]
    assert [r[0] for r in keys.keys_intersect(facts, ref).collect()] == [None, "A"]
    assert [r[0] for r in keys.keys_unmatched(facts, ref).collect()] == [None, "B", "c"]
    assert [r[0] for r in keys.keys_except(facts, ref).collect()] == ["B", "c"]
    assert [r[0] for r in keys.keys_unmatched_outer(facts, ref).collect()] == ["B", "c"]
    assert [r[0] for r in keys.keys_unmatched(ref, facts).collect()] == [None, "C", "D"]
    assert [r[0] for r in keys.keys_except(ref, facts).collect()] == ["C", "D"]
    assert [r[0] for r in keys.keys_unmatched_right_outer(facts, ref).collect()] == ["C", "D"]
    report = {r.name: tuple(r)[1:] for r in keys.reconciliation_report(facts, ref).collect()}
    assert report == {"A": (True, True, 2, 1), "B": (True, False, 1, 0), "c": (True, False, 1, 0),
                      "C": (False, True, 0, 1), "D": (False, True, 0, 2)}


def test_empty_side(spark):
    facts = _names(spark, ["A"])
    empty = spark.createDataFrame([], "name string")
    assert keys.keys_matched(facts, empty).count() == 0
    assert [r[0] for r in keys.keys_unmatched(facts, empty).collect()] == ["A"]


def test_laws_on_tables(spark, odd_dir, tmp_path):
    write_countries_jsonl(read_table(spark, odd_dir, "world_countries"), str(tmp_path / "c"))
    r, c = table_path(odd_dir, "aqi_readings"), str(tmp_path / "c")
    assert rows(countries.country_keys_unknown_outer_job(spark, r, c)) == rows(
        countries.country_keys_except_known_job(spark, r, c))
    assert rows(countries.country_keys_unused_outer_job(spark, r, c)) == rows(
        countries.country_keys_except_readings_job(spark, r, c))
    matched = rows(countries.country_keys_matched_job(spark, r, c))
    assert matched == [x for x in rows(countries.country_keys_intersect_job(spark, r, c)) if x[0] is not None]
    report = countries.country_reconciliation_report_job(spark, r, c)
    both = sorted((x.name,) for x in report.collect() if x.in_readings and x.in_reference)
    assert both == matched
    pairs = countries.readings_with_country_job(spark, r, c).count()
    total = sum(x.reading_rows * x.reference_rows for x in report.collect())
    assert pairs == total
