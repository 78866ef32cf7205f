import pytest
from table_helpers import duck, rows

from tidewater.plans import air_episodes


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_equals_sql(spark, folder, request):
    path = request.getfixturevalue(folder)
    expected = duck(path).execute(air_episodes.EPISODES_SQL).fetchall()
    assert rows(air_episodes.bad_air_episodes_job(spark, path)) == sorted(expected, key=repr)


def test_runs_cross_years_and_end_at_gaps(spark):
    days = [("2021-12-30", 101), ("12/31/2021", 150), ("2022-01-01", 101), ("2022-01-02", None), ("2022-01-03", 300),
            ("2022-01-04", 100), ("2022-01-05", 100), ("2022-01-05", 101), ("2022-01-05", 101), ("2022-02-30", 400)]
    table = spark.createDataFrame([(d, "A", "s", v) for d, v in days] + [("2022-01-03", None, "s", 400)],
                                  "date string, country string, status string, aqi_value int")
    found = [(str(r.first_day), str(r.last_day), r.days, r.peak) for r in
             air_episodes.bad_air_episodes(table).orderBy("first_day").collect()]
    assert found == [("2021-12-30", "2022-01-01", 3, 150.0), ("2022-01-03", "2022-01-03", 1, 300.0),
                     ("2022-01-05", "2022-01-05", 1, 100.5)]
