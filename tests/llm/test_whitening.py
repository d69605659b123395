"""Tests that the matrix-free eigensolver and whitening match dense linear algebra results."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from tallyworks.llm import whitening
from tallyworks.llm.jacobi_davidson import leading_eigenpairs, minres
from tallyworks.llm.whitening import fit_whitening, whiten
from tests.llm.support import with_clashing_columns

SPECTRA = {
    "falling": 1 / np.arange(1, 401),
    "nearly flat": np.linspace(1, 0.9, 300),
    "repeated": np.repeat([5.0, 3.0, 2.0, 1.0], [3, 20, 7, 170]),
    "close pairs": np.repeat(np.linspace(2, 1, 100), 2) + np.tile([1e-9, 0], 100),
    "steep": 0.2 ** np.arange(100),
    "low rank": np.append([3.0, 2.0, 1.0], np.zeros(97)),
    "zero": np.zeros(30),
    "identity": np.ones(40),
    "few dimensions": np.array([2.0, 1.0]),
}


def make_embeddings_df(spark, vectors: list):
    columns = {
        "vec_id": range(len(vectors)),
        "embedding": pa.array(vectors, pa.list_(pa.float64())),
    }
    return with_clashing_columns(spark.createDataFrame(pa.table(columns)))


@pytest.mark.parametrize("max_blocks", [3, 16])
@pytest.mark.parametrize("name", SPECTRA)
def test_leading_eigenpairs_reach_double_precision(name, max_blocks):
    spectrum, block_widths = SPECTRA[name], []
    basis, _ = np.linalg.qr(
        np.random.default_rng(1).standard_normal([len(spectrum)] * 2)
    )
    matrix = basis * spectrum @ basis.T

    def matmat(block):
        block_widths.append(block.shape[1])
        return matrix @ block

    eigvals, eigvecs = leading_eigenpairs(
        matmat, len(spectrum), 8, max_blocks=max_blocks
    )
    assert np.abs(eigvals - spectrum[:8]).max() <= 1e-13 * spectrum[0]
    assert np.abs(matrix @ eigvecs - eigvecs * eigvals).max() <= 1e-13 * spectrum[0]
    assert np.abs(eigvecs.T @ eigvecs - np.eye(len(eigvals))).max() < 1e-13
    assert max(block_widths) <= 24


@pytest.mark.parametrize(("dimensions", "decay", "most"), [(64, 0, 8), (768, 0.4, 28)])
def test_eigensolver_converges_within_data_pass_limit(dimensions, decay, most):
    scales = np.arange(1.0, dimensions + 1) ** -decay
    data = np.random.default_rng(4).standard_normal((3000, dimensions)) * scales
    passes = []

    def matmat(block):
        passes.append(block)
        return data.T @ (data @ block)

    eigvals, _ = leading_eigenpairs(matmat, dimensions, 8)
    assert np.allclose(eigvals, np.linalg.eigvalsh(data.T @ data)[:-9:-1], rtol=1e-13)
    assert len(passes) <= most


def test_minres_minimizes_residual_over_krylov_subspace_at_each_step():
    rng = np.random.default_rng(2)
    matrix, rhs = rng.standard_normal((9, 9)), rng.standard_normal((9, 3)) * [
        1,
        1e-9,
        0,
    ]
    matrix += matrix.T
    for steps in (1, 2, 5):
        solutions = minres(lambda block: matrix @ block, rhs, steps)
        for b, solution in zip(rhs.T, solutions.T, strict=True):
            basis = np.array(
                [np.linalg.matrix_power(matrix, n) @ b for n in range(steps)]
            ).T
            assert np.allclose(
                solution, basis @ np.linalg.lstsq(matrix @ basis, b)[0], atol=0
            )
    assert np.allclose(matrix @ minres(lambda block: matrix @ block, rhs, 20), rhs)


def test_whitening_matches_dense_reference_with_large_offset(spark, monkeypatch):
    monkeypatch.setattr(whitening, "_BLOCK_BYTES", 4000)
    monkeypatch.setattr(whitening, "_FAN_IN", 2)
    centred = (
        np.random.default_rng(3).integers(-99, 99, (300, 20))
        * np.linspace(1, 3, 20)
        // 1
    )
    centred[:100] = centred[0]
    invalid_vectors = [None, [None] * 20, [np.nan] * 20, [1.0] * 30 + [-np.inf]]
    embeddings_df = make_embeddings_df(
        spark, (centred + 1e9).tolist() + invalid_vectors
    ).repartition(3)
    model = fit_whitening(embeddings_df, 4)
    actual = whiten(embeddings_df, model).orderBy("vec_id").toArrow()

    centred -= centred.mean(axis=0)
    eigvals, eigvecs = (
        part[..., :-5:-1] for part in np.linalg.eigh(centred.T @ centred / 300)
    )
    eigvecs = eigvecs * np.sign(eigvecs[np.abs(eigvecs).argmax(axis=0), range(4)])
    assert (
        actual.column_names == [*embeddings_df.columns, "whitened"]
        and model.rows == 300
    )
    assert np.allclose(model.components, eigvecs, rtol=0, atol=1e-12)
    assert np.allclose(model.explained, eigvals / centred.var(axis=0).sum(), rtol=1e-12)
    assert np.allclose(
        actual["whitened"].to_pylist(), centred @ eigvecs / eigvals**0.5, atol=1e-8
    )


@pytest.mark.parametrize(
    ("vectors", "expected"),
    [
        ([None], []),
        ([[]], [[]]),
        ([[0.1, 0.7]] * 3, [[]] * 3),
        ([[1.0, 5.0, 0.0], [3.0, 5.0]], [[-1.0], [1.0]]),
        ([[], [0.0, 4.0]], [[-1.0], [1.0]]),
    ],
    ids=["no vector", "no entry", "equal", "shorter", "empty beside another"],
)
def test_whitening_drops_zero_variance_components(spark, vectors, expected):
    embeddings_df = make_embeddings_df(spark, vectors)
    actual = (
        whiten(embeddings_df, fit_whitening(embeddings_df)).orderBy("vec_id").collect()
    )
    assert [row.whitened for row in actual] == [pytest.approx(row) for row in expected]
