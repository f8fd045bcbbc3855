"""Whitening and coding of embeddings against dense linear algebra and plain loops, on made-up vectors."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from pvflow.llm import jobs
from pvflow.llm.eigenpairs import largest_eigenpairs
from pvflow.llm.vector_codes import hilbert_index

NAN, INF = float("nan"), float("inf")


def embeddings(spark, folder, rows):
    """A table with unusable vectors beside the given ones, and columns that clash with results."""
    odd = [(-1, None, 1), (-2, [], 1), (-3, [NAN] * 16, 1), (-4, [0.5] * 15 + [INF], None), (-5, [None] + [0.5] * 15, 1)]
    table = [(k, v, label, 7, "x") for k, v, label in [*rows, *odd]]
    schema = "vec_id long, embedding array<float>, label int, component int, code string"
    spark.createDataFrame(table, schema).write.parquet(f"{folder}/embeddings.parquet")
    return str(folder)


def clustered(seed=5, count=700):
    """Vectors around a few centres, some of them many times."""
    rng = np.random.default_rng(seed)
    points = (rng.standard_normal((6, 16))[rng.integers(0, 6, count)] + rng.standard_normal((count, 16)) / 4).astype(np.float32)
    points[100:300] = points[0]
    return [(int(k), p.tolist(), None if k % 7 == 0 else int(k % 3)) for k, p in zip(rng.permutation(count), points)]


@pytest.mark.parametrize("size", [1, 9, 64, 150])
def test_eigenpairs_equal_a_dense_solver(size):
    data = np.random.default_rng(size).standard_normal((400, size))
    data[:, : size // 4] *= 3
    dense = data.T @ data
    values, found = largest_eigenpairs(lambda block: dense @ block, size, 16)
    assert np.allclose(values, np.linalg.eigvalsh(dense)[::-1][:16], rtol=1e-12)
    assert np.abs(dense @ found - found * values).max() < 1e-11 * values[0]
    assert np.abs(found.T @ found - np.eye(len(values))).max() < 1e-13


def test_whitening_equals_dense_algebra(spark, tmp_path):
    rows = clustered()
    found = jobs.whitened_embeddings(spark, embeddings(spark, tmp_path, rows)).collect()
    grid = {k: np.floor(64 * np.array(v, np.float32).astype(float)).astype(int) + 1_000_000 for k, v, _ in rows}
    distinct = np.unique(np.array(list(grid.values())), axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(distinct.T, bias=True))
    values, axes = values[::-1], axes[:, ::-1]
    assert len(found) == 16 * len(rows)
    own = {(r["vec_id"], r["component"]): r for r in found}
    signs = [np.sign((grid[rows[0][0]] - sums / n) @ axes[:, k]) * np.sign(own[rows[0][0], k + 1]["whitened"]) for k in range(16)]
    for key, vector in grid.items():
        expected = signs * ((vector - sums / n) @ axes) / np.sqrt(values)
        assert np.allclose([own[key, k + 1]["whitened"] for k in range(16)], expected, atol=1e-8)
        assert own[key, 1]["deviation"] == sum(int(n * x - s) ** 2 for x, s in zip(vector, sums)) and own[key, 1]["n"] == n
    assert np.allclose([own[0, k + 1]["explained"] for k in range(16)], values / values.sum())
    assert found[0]["identity_error"] < 1e-9


@pytest.mark.parametrize("rows", [[], [(1, [0.5] * 16, 0)] * 3])
def test_vectors_without_spread_have_no_components(spark, tmp_path, rows):
    assert jobs.whitened_embeddings(spark, embeddings(spark, tmp_path, rows)).collect() == []


def codes_by_plain_loops(rows):
    grid = {k: np.floor(4096 * np.array(v, np.float32).astype(float)).astype(int).reshape(8, -1) for k, v, _ in rows}
    books = np.array([grid[k] for k in sorted(grid)[:16]]).swapaxes(0, 1)

    def assigned():
        apart = {k: ((v[:, None] - books) ** 2).sum(axis=2) for k, v in grid.items()}
        return {k: a.argmin(axis=1) for k, a in apart.items()}, {k: int(a.min(axis=1).sum()) for k, a in apart.items()}

    for _ in range(6):
        codes, _ = assigned()
        for part in range(8):
            for entry in range(books.shape[1]):
                if own := [grid[k][part] for k in grid if codes[k][part] == entry]:
                    books[part, entry] = sum(own) // len(own)
    return *assigned(), hashlib.sha256(",".join(str(x) for x in books.ravel()).encode()).hexdigest()


@pytest.mark.parametrize("count", [700, 5])
def test_codes_equal_plain_loops(spark, tmp_path, count):
    rows = clustered(count=700)[:count]
    codes, errors, digest = codes_by_plain_loops(rows)
    found = jobs.compressed_embeddings(spark, embeddings(spark, tmp_path, rows)).collect()
    labels = {k: label for k, _, label in rows}
    assert len(found) == count
    for r in found:
        key = r["vec_id"]
        assert (r["code"], r["error"], r["codebooks_sha256"]) == ("".join(f"{x:02x}" for x in codes[key]), errors[key], digest)
        assert r["label_error"] == sum(errors[k] for k in errors if labels[k] == labels[key])


def test_codes_of_an_empty_table(spark, tmp_path):
    assert jobs.compressed_embeddings(spark, embeddings(spark, tmp_path, [])).collect() == []


def test_hilbert_curve_visits_neighbours_in_turn():
    side = np.arange(8)
    points = np.stack(np.meshgrid(side, side, side), axis=-1).reshape(-1, 3)
    place = hilbert_index(points, bits=3)
    assert sorted(place) == list(range(512))
    assert (np.abs(np.diff(points[np.argsort(place)], axis=0)).sum(axis=1) == 1).all()
