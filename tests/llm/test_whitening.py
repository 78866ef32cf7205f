import numpy as np
import pytest

from tidewater.llm import whitening

VALUES = [
    np.random.default_rng(1).random(20), np.array([1.0, 2, 3]), np.array([5.0, 5, 5, 1, 1]),
    np.append(np.ones(9), np.zeros(8)), 10.0 ** -np.arange(12), np.zeros(4), np.array([3.0]),
]


@pytest.mark.parametrize("values", VALUES, ids=lambda v: str(len(v)))
def test_leading_components_are_those_of_the_spectrum(values):
    turn, _ = np.linalg.qr(np.random.default_rng(0).standard_normal((len(values), len(values))))
    symmetric = turn @ np.diag(values) @ turn.T
    found, vectors = whitening.leading_components((symmetric + symmetric.T) / 2, 4)
    assert np.allclose(found, np.sort(values)[::-1][:4], atol=1e-14)
    assert np.allclose(vectors.T @ vectors, np.eye(len(found)), atol=1e-14)
    assert np.allclose(symmetric @ vectors, vectors * found, atol=1e-14)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng = np.random.default_rng(2)
    rows = [(i, [float(x) for x in v], "x") for i, v in enumerate(rng.standard_normal((80, 5)) * [1, 2, 3, 4, 5])]
    rows += rows[:3]  # repeated rows count
    odd = [(90, None, "x"), (91, [1.0, None, 0.0, 0.0, 0.0], "x"), (92, [float("nan")] * 5, "x"),
           (93, [float("inf")] * 5, "x"), (94, [], "x"), (95, [1.0, 2.0], "x")]
    path = tmp_path_factory.mktemp("embeddings")
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, whitened string")
    table.write.parquet(f"{path}/some/embeddings.parquet")
    table.limit(0).write.parquet(f"{path}/none/embeddings.parquet")
    table.where("vec_id = 1").limit(1).write.parquet(f"{path}/one/embeddings.parquet")
    return path, rows


def test_whitened_embeddings_equal_a_plain_solver(spark, folder):
    path, rows = folder
    x = np.floor(np.array([v for _, v, _ in rows], np.float32).astype(float) * 1024) + 100_000
    centred = x - x.mean(0)
    values, vectors = np.linalg.eigh(centred.T @ centred / len(x))
    expected = np.abs(centred @ vectors[:, ::-1] / np.sqrt(values[::-1]))
    got = whitening.whiten_embeddings_job(spark, f"{path}/some").collect()
    assert len(got) == 5 * len(rows) and {r.n for r in got} == {len(rows)}
    exact = {i: sum((len(x) * int(a) - int(s)) ** 2 for a, s in zip(v, x.sum(0))) for (i, _, _), v in zip(rows, x)}
    for r in got:
        place = next(i for i, row in enumerate(rows) if row[0] == r.vec_id)
        assert abs(abs(r.whitened) - expected[place, r.component - 1]) < 1e-9
        assert r.deviation == exact[r.vec_id] and r.identity_error < 1e-10
        assert abs(r.explained - values[::-1][r.component - 1] / values.sum()) < 1e-12


def test_embeddings_without_any_spread_have_no_components(spark, folder):
    for name in ("none", "one"):
        found = whitening.whiten_embeddings_job(spark, f"{folder[0]}/{name}")
        assert found.columns[:2] == ["vec_id", "component"] and found.count() == 0
