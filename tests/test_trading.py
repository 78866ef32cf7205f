import random

import pytest
from table_helpers import duck, rows

from tidewater.plans import baskets, trading_circles


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_bought_together_equals_sql(spark, folder, request):
    path = request.getfixturevalue(folder)
    expected = duck(path).execute(baskets.BOUGHT_TOGETHER_SQL).fetchall()
    got = rows(baskets.bought_together_job(spark, path))
    assert len(got) == len(expected)
    for a, b in zip(got, sorted(expected, key=repr)):
        assert a[:3] == b[:3] and all(abs(x - y) < 1e-12 * abs(y) for x, y in zip(a[3:], b[3:]))


def test_exactly_the_share_counts(spark):
    # made-up purchases: 700 buyers, 7 of whom hold one pair and 6 another
    bought = [(f"b{i}", p) for i in range(7) for p in "xy"] + [(f"b{i}", p) for i in range(6) for p in "vw"]
    table = spark.createDataFrame([(f"b{i}", "alone") for i in range(700)] + bought + bought, "buyer string, product string")
    found = baskets.bought_together(table, 0.01).where("product <> 'alone' and other <> 'alone'").collect()
    assert [(r.product, r.other, r.buyers, r.confidence, r.lift) for r in found] == [("x", "y", 7, 1.0, 100.0)]
    assert baskets.bought_together(table.limit(0)).count() == 0


def slow_strengths(links):
    partners = {}
    for a, b in links:
        if a is not None and b is not None and a != b:
            partners.setdefault(a, set()).add(b)
            partners.setdefault(b, set()).add(a)
    left, found, k = {p: set(q) for p, q in partners.items()}, {}, 0
    while left:  # peel those with the fewest partners
        person = min(left, key=lambda p: len(left[p]))
        k = max(k, len(left[person]))
        found[person] = k
        for other in left.pop(person):
            left[other].discard(person)
    return sorted((p, len(partners[p]), found[p]) for p in partners)


def test_strengths_equal_peeling(spark, odd_dir):
    rng = random.Random(6)
    links = [(f"p{int(rng.random() ** 3 * 60)}", f"p{rng.randrange(60)}") for _ in range(400)]
    links += [(f"c{i}", f"c{i + 1}") for i in range(25)] + [("c25", "c23"), (None, "c1"), ("alone", "alone"), ("hub", "c0")]
    links += [("hub", f"h{i}") for i in range(80)]
    found = trading_circles.circle_strengths(spark.createDataFrame(links, "a string, b string"))
    assert sorted(tuple(r) for r in found.collect()) == slow_strengths(links)
    purchases = duck(odd_dir).execute("SELECT buyer, seller FROM purchases").fetchall()
    assert sorted(tuple(r) for r in trading_circles.trading_circles_job(spark, odd_dir).collect()) == slow_strengths(purchases)


def test_no_links(spark):
    assert trading_circles.circle_strengths(spark.createDataFrame([("a", "a")], "a string, b string")).count() == 0
