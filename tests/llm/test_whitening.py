"""Whitening against numpy, on whole tables and odd rows."""

import numpy as np

from urnaflow.llm import whitening
from urnaflow.llm.eigen_updates import add_outer_product


def whole(vectors):
    return np.floor(64 * np.array(vectors, np.float64)).astype(np.int64) + 1_000_000


def check(rows, ids, x, components):
    """Rows of `whiten` against the eigenvectors of the covariance of `x`."""
    n, centred = len(x), x - x.mean(axis=0)
    covariance = centred.T @ centred / n
    variances, axes = np.linalg.eigh(covariance)
    variances, axes = variances[::-1][:components], axes[:, ::-1][:, :components]
    expected = (centred @ axes) / np.sqrt(variances)
    found = {(r[0], r.component): r for r in rows}
    assert len(found) == len(rows) == n * components
    got = np.array([[found[i, k + 1].whitened for k in range(components)] for i in ids])
    for k in range(components):
        sign = np.sign(got[:, k] @ expected[:, k])
        assert np.abs(sign * got[:, k] - expected[:, k]).max() < 1e-6
    sums = x.astype(object).sum(axis=0)
    for i, row in zip(ids, x.astype(object), strict=True):
        assert found[i, 1].deviation == ((n * row - sums) ** 2).sum() and found[i, 1].n == n
    explained = np.array([found[ids[0], k + 1].explained for k in range(components)])
    assert np.allclose(explained, variances / np.trace(covariance), rtol=1e-9)
    assert {r.identity_error for r in rows} == {rows[0].identity_error} and rows[0].identity_error < 1e-9


def test_spectrum_follows_added_vectors():
    rng, size = np.random.default_rng(1), 12
    total, values, vectors = np.zeros((size, size)), np.zeros(size), np.eye(size)
    added = [*rng.integers(-60, 60, (50, size)), np.zeros(size), np.eye(size)[3], np.full(size, 1e-9), *[np.ones(size)] * 3]
    for row in added:
        total += np.outer(row, row)
        values, vectors = add_outer_product(values, vectors, row)
        assert np.abs(vectors.T @ vectors - np.eye(size)).max() < 1e-13
        assert np.abs(vectors @ np.diag(values) @ vectors.T - total).max() <= 1e-13 * max(1, np.abs(total).max())


def test_embeddings_match_numpy(spark, tables_dir):
    table = spark.read.parquet(f"{tables_dir}/embeddings.parquet").collect()
    usable = [r for r in table if r.embedding is not None and None not in r.embedding and np.isfinite(r.embedding).all()]
    check(whitening.whitened_embeddings(spark, tables_dir).collect(), [r.vec_id for r in usable], whole([r.embedding for r in usable]), 32)


def test_large_entries_odd_rows_and_many_tasks(spark):
    x = np.random.default_rng(2).integers(-(2**33), 2**33, (200, 3)) * [5, 2, 1]
    rows = [(k, row.tolist(), "x") for k, row in enumerate(x)] + [(900, None, "x"), (901, [1, None, 2], "x"), (902, [1, 2], "x"), (903, [], "x")]
    vectors = spark.createDataFrame(rows, "id long, vector array<long>, component string").repartition(20)
    check(whitening.whiten(vectors, 5).collect(), list(range(200)), x, 3)


def test_vectors_without_variance(spark):
    schema = "id long, vector array<long>"
    for rows in ([], [(1, [4, 5])], [(1, [4, 5]), (1, [4, 5])], [(1, None)], [(1, [])]):
        assert whitening.whiten(spark.createDataFrame(rows, schema)).count() == 0
    line = whitening.whiten(spark.createDataFrame([(1, [1, 7]), (None, [3, 7])], schema)).collect()
    assert sorted((r.component, r.whitened, r.explained) for r in line) == [(1, -1.0, 1.0), (1, 1.0, 1.0)]
