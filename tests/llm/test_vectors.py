import os

import numpy as np
import pytest

from tidewater.llm import nearest, top_scores
from tidewater.session import read_table

SCHEMA = "vec_id long, v array<double>, cell int, name string"


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(4)
    found = [(i, rng.integers(-9, 9, 6).astype(float).tolist()) for i in range(150)]
    found += [(200 + i, found[3][1]) for i in range(40)] + [(300, [0.0] * 6), (4, found[4][1])]
    odd = [(301, None), (302, []), (303, [1.0, None, 2.0, 3.0, 4.0, 5.0]), (304, [float("nan")] * 6), (None, [1.0] * 6),
           (305, [float("inf")] * 6), (310, [1.0, 2.0])]
    return found, odd


def brute_force(found, every, most, cost):
    unique = {i: np.array(v) for i, v in found}
    return {(q, n + 1, i, c) for q in unique if q % every == 0 for n, (c, i) in enumerate(
        sorted((cost(unique[q], v), i) for i, v in unique.items() if i != q)[:most])}


def test_highest_scores_are_exact(spark, rows):
    found, odd = rows
    frame = spark.createDataFrame([(*r, 0, "n") for r in found + odd], SCHEMA)
    got = {tuple(r) for r in top_scores.highest_scores(frame, "vec_id", "v", "vec_id % 5 = 0", 7, 5, 3)
           .select("query_id", "rank", "id", "score").collect()}
    assert got == {(q, n, i, -c) for q, n, i, c in brute_force(found, 5, 7, lambda a, b: -float(a @ b))}
    assert top_scores.highest_scores(frame.limit(0), "vec_id", "v", "true").count() == 0
    assert top_scores.highest_scores(frame.where("vec_id < 3"), "vec_id", "v", "vec_id = 0").count() == 2


def test_all_probes_give_the_true_neighbours(spark, rows):
    found, odd = rows
    frame = spark.createDataFrame([(*r, 0, "n") for r in found + odd], SCHEMA)
    got = {(r.query_id, r.rank, r.id, round(r.distance, 9)) for r in nearest.nearest(
        frame, "vec_id", "v", "vec_id % 5 = 0", 7, tables=2, probes=99).collect()}
    whole = [r for r in found if any(r[1])]
    assert got == brute_force(whole, 5, 7, lambda a, b: round(float(np.sqrt(((a - b) ** 2).sum())), 9))
    assert nearest.nearest(frame.limit(0), "vec_id", "v", "true").count() == 0


def test_queries_with_few_rows_nearby_get_all_their_neighbours(spark):
    rng = np.random.default_rng(8)
    few = [(i, rng.normal(size=64).tolist()) for i in range(9)]
    # all but one vector point the same way, the last one away from them
    skewed = [(i, (1 + rng.normal(size=64) / 50).tolist()) for i in range(300)] + [(300, [-1.0] * 64)]
    for found, every in ((few, 1), (skewed, 100)):
        got = {(r.query_id, r.rank, r.id, round(r.distance, 9)) for r in nearest.nearest(
            spark.createDataFrame(found, "vec_id long, v array<double>"), "vec_id", "v", f"vec_id % {every} = 0").collect()}
        true = brute_force(found, every, 10, lambda a, b: round(float(np.sqrt(((a - b) ** 2).sum())), 9))
        short = {q for q, *_ in true} if found is few else {300}
        assert {r for r in got if r[0] in short} == {r for r in true if r[0] in short}, f"{len(got)} of {len(true)} rows"


def test_recall_with_default_parameters(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    table = [(r.vec_id, r.embedding) for r in read_table(spark, folder, "embeddings").collect() if r.embedding]
    ids, held = np.array([i for i, _ in table]), np.array([v for _, v in table], float)
    true = set()
    for query in np.flatnonzero(ids % 100 == 0):
        order = np.lexsort((ids, np.sqrt(((held - held[query]) ** 2).sum(1))))
        true |= {(int(ids[query]), int(ids[i])) for i in order[order != query][:10]}
    got = {(r.query_id, r.vec_id) for r in nearest.nearest_job(spark, folder).collect()}
    assert len(got) == len(true) and len(got & true) >= 0.93 * len(true)
