"""Vector codes against plain whole-number rounds, and whitening against NumPy's eigenvectors."""
import hashlib
import os

import numpy as np
import pytest

from molar.llm import jobs, vector_codes, whitening

NAN, INF = float("nan"), float("inf")


def usable(source_rows):
    return sorted((r.vec_id, r.embedding, r.label) for r in source_rows
                  if r.embedding is not None and all(x is not None and np.isfinite(x) for x in r.embedding))


def plain_codes(rows, parts=8, entries=16, rounds=6):
    """Lloyd's rounds part by part, comparing every part with every entry."""
    x = np.floor(4096 * np.array([r[1] for r in rows], dtype=float)).astype(int).reshape(len(rows), parts, -1)
    books = x[:entries].transpose(1, 0, 2).copy()
    nearest = lambda p: ((x[:, p, None] - books[p]) ** 2).sum(2)
    for _ in range(rounds):
        for p, chosen in enumerate([nearest(p).argmin(1) for p in range(parts)]):
            for k in set(chosen.tolist()):
                books[p, k] = x[chosen == k, p].sum(0) // (chosen == k).sum()
    far = np.stack([nearest(p) for p in range(parts)], 1)
    return ["".join(f"{k:02x}" for k in row) for row in far.argmin(2)], far.min(2).sum(1).tolist(), books


@pytest.mark.parametrize("count,entries,width", [(1, 1, 3), (2, 3, 2), (700, 16, 8), (4000, 10, 2), (500, 16, 1)])
def test_trees_find_the_nearest_entries(count, entries, width):
    random = np.random.default_rng(count)
    points = random.normal(0, 9, (count, width)).round().astype(int)
    book = points[random.integers(0, count, entries)]
    tree = vector_codes.Tree(points, vector_codes.LEAF)
    chosen, sums, counts = vector_codes.nearest(tree, book)
    assert (chosen == ((tree.points[:, None] - book) ** 2).sum(2).argmin(1)).all()
    assert (counts == np.bincount(chosen, minlength=entries)).all()
    assert all((sums[k] == tree.points[chosen == k].sum(0)).all() for k in range(entries))


@pytest.mark.parametrize("sample", ["odd", "sf0.01"])
def test_codes_equal_plain_rounds(spark, data_dir, sample):
    source = os.path.join(data_dir, sample)
    rows = usable(spark.read.parquet(f"{source}/embeddings.parquet").collect())
    codes, errors, books = plain_codes(rows)
    digest = hashlib.sha256(",".join(map(str, books.ravel())).encode()).hexdigest()
    by_label = {}
    for row, error in zip(rows, errors):
        by_label[row[2]] = by_label.get(row[2], 0) + error
    want = sorted((r[0], c, e, by_label[r[2]], digest) for r, c, e in zip(rows, codes, errors))
    assert sorted(map(tuple, jobs.compress_vectors(spark, source).collect())) == want


def small(spark, vectors):
    """Vectors with a column named like one that the operators add."""
    return spark.createDataFrame([(i, v, None, 1) for i, v in enumerate(vectors)],
                                 "vec_id long, embedding array<float>, label int, component int")


def test_few_equal_and_missing_vectors(spark):
    vectors = [None, [1.0, 2.0], [1.0, None], [NAN, 0.0], [INF, 0.0], [1.0, 2.0], [-1.5, 0.25]]
    coded = vector_codes.compress(small(spark, vectors), parts=2, entries=4, rounds=2).collect()
    assert sorted((r.vec_id, r.code, r.error) for r in coded) == [(1, "0000", 0), (5, "0000", 0), (6, "0202", 0)]
    white = whitening.whiten(small(spark, vectors)).collect()
    assert {(r.vec_id, r.component, r.n) for r in white} == {(1, 1, 2), (5, 1, 2), (6, 1, 2)}
    assert all(abs(abs(r.whitened) - 1) < 1e-9 and abs(r.explained - 1) < 1e-9 for r in white)
    for empty in ([], [None], ):
        assert vector_codes.compress(small(spark, empty)).collect() == whitening.whiten(small(spark, empty)).collect() == []
    assert whitening.whiten(small(spark, [[1.0, 2.0]] * 3)).collect() == []


@pytest.mark.parametrize("values", [[5.0] * 10 + [1.0] * 30, [5, 5 - 1e-12, 5 - 1e-9, 4] + [1.0] * 9, [3.0] * 3 + [0.0] * 9,
                                    list(range(40)), [2.0], [0.0] * 5])
def test_leading_eigenvalues_with_ties(values):
    q = np.linalg.qr(np.random.default_rng(2).normal(size=(len(values),) * 2))[0]
    a = q @ np.diag(values) @ q.T
    a, count = (a + a.T) / 2, min(16, len(values))
    found, vectors = whitening.leading(a, count)
    assert np.allclose(found, sorted(values, reverse=True)[:count], atol=1e-12 * max(1, max(values)))
    assert np.allclose(vectors.T @ vectors, np.eye(count), atol=1e-12)
    assert np.allclose(a @ vectors, vectors * found, atol=1e-11 * max(1, max(values)))


@pytest.mark.parametrize("sample", ["odd", "sf0.01"])
def test_components_equal_numpy(spark, data_dir, sample):
    source = os.path.join(data_dir, sample)
    rows = usable(spark.read.parquet(f"{source}/embeddings.parquet").collect())
    x = np.floor(64 * np.array([r[1] for r in rows], dtype=float)).astype(int) + 1_000_000
    fit = np.unique(x, axis=0)
    values, directions = np.linalg.eigh(np.cov(fit.T, bias=True))
    values, directions = values[::-1], directions[:, ::-1]
    want = (x - fit.mean(0)) @ directions[:, :16] / np.sqrt(values[:16])
    got = whitening.whiten(spark.read.parquet(f"{source}/embeddings.parquet")).toPandas().sort_values(["vec_id", "component"])
    assert len(got) == 16 * len(rows) and set(got.n) == {len(fit)} and got.identity_error.max() < 1e-9
    white = got.whitened.to_numpy().reshape(-1, 16)
    assert np.allclose(white * np.sign((white * want).sum(0)), want, atol=1e-7)
    apart = ((len(fit) * x - fit.sum(0)) ** 2).sum(1)
    assert (got.deviation.to_numpy().reshape(-1, 16) == apart[:, None]).all()
    assert np.allclose(got.explained.to_numpy()[:16], values[:16] / values.sum())
