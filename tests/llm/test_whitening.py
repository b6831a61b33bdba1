import numpy as np
import pytest

from starloom.llm.jobs import whitened_embeddings
from starloom.llm.whitening import finite_vectors, principal_components, stored_vectors, whiten


def by_row(rows, n_components):
    ids = sorted({r.vec_id for r in rows})
    place = {vec_id: i for i, vec_id in enumerate(ids)}
    found = np.zeros((len(ids), n_components))
    for r in rows:
        found[place[r.vec_id], r.component - 1] = r.whitened
    return ids, found


@pytest.mark.parametrize("folder", ["tables", "odd_tables"])
def test_embeddings_equal_those_whitened_by_a_full_decomposition(spark, request, folder):
    tables = request.getfixturevalue(folder)
    held = spark.read.parquet(f"{tables}/embeddings.parquet").select("vec_id", "embedding").collect()
    held = [(r.vec_id, r.embedding) for r in held if r.embedding is not None and None not in r.embedding and np.isfinite(r.embedding).all()]
    rows = whitened_embeddings(spark, tables).collect()
    assert len(rows) == 32 * len(held)
    x = np.floor(64 * np.array([v for _, v in held], dtype=np.float64)).astype(np.int64) + 10**6
    n, exact = len(x), len(x) * x - x.sum(0)
    variances, directions = np.linalg.eigh(np.cov((exact / n).T, bias=True))
    variances, directions = variances[::-1][:32], directions[:, ::-1][:, :32]
    expected = (exact / n) @ directions / np.sqrt(variances)
    total = (exact / n).var(0).sum()
    deviations = {vec_id: int(d) for (vec_id, _), d in zip(held, (exact * exact).sum(1), strict=True)}
    truth = {vec_id: row for (vec_id, _), row in zip(held, expected, strict=True)}
    ids, found = by_row(rows, 32)
    wanted = np.array([truth[i] for i in ids])
    signs = np.sign((found * wanted).sum(0))
    assert np.abs(found * signs - wanted).max() < 1e-7
    for r in rows:
        assert (r.n, r.deviation) == (n, deviations[r.vec_id])
        assert r.explained == pytest.approx(variances[r.component - 1] / total, rel=1e-9)
        assert r.identity_error < 1e-9


def test_steep_flat_and_missing_variance(spark):
    draw = np.random.default_rng(5)
    for spread in (2.0 ** -np.arange(40), np.ones(40), np.r_[np.full(5, 100.0), np.zeros(35)]):
        x = np.round(1000 * draw.standard_normal((300, 40)) * spread).astype(int)
        vectors = spark.createDataFrame([(i, row.tolist(), "kept") for i, row in enumerate(x)], "vec_id long, v array<long>, n string")
        variances, directions = principal_components(stored_vectors(vectors, "v"), 12)
        expected = np.linalg.eigvalsh(np.cov(x.T, bias=True))[::-1][:12]
        expected = expected[expected > 1e-9 * expected[0]]
        assert np.allclose(variances, expected, rtol=1e-9)
        assert np.allclose(directions.T @ directions, np.eye(len(variances)), atol=1e-12)
        assert whiten(vectors, "v", 12).columns == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]


def test_tables_without_a_result(spark):
    schema = "vec_id long, v array<long>"
    for rows in ([], [(1, [3, 4])], [(i, [3, 4]) for i in range(5)]):
        assert whiten(spark.createDataFrame(rows, schema), "v", 2).count() == 0
    with pytest.raises(ValueError, match="1 to 2 entries"):
        whiten(spark.createDataFrame([(1, [3, 4]), (2, [3])], schema), "v", 2)
    odd = spark.createDataFrame([(1, None), (2, [None]), (3, [float("nan")]), (4, [float("-inf")]), (5, []), (6, [0.5])], "vec_id long, v array<double>")
    assert [r.vec_id for r in finite_vectors(odd, "v").collect()] == [6]
