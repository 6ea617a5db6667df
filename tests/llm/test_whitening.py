"""Test whitening against a dense eigendecomposition."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from realmscope.llm import whitening
from tests.llm.corpora import CONFLICTING_COLUMNS

SPECTRA = {
    "flat": np.linspace(63, 58, 120),
    "flat under two peaks": np.r_[4_000, 130, np.linspace(61, 48, 118)],
    "falling steeply": 0.5 ** np.arange(120),
    "a power law": 1 / np.arange(1, 121),
    "of low rank": np.r_[5, 4, 3, np.zeros(117)],
    "all equal": np.ones(120),
    "tied across the edge": np.r_[9, 8, np.full(60, 5.0), np.linspace(4, 1, 58)],
    "nearly tied across the edge": np.r_[
        9, 8, 5 - 1e-8 * np.arange(40), np.linspace(4, 1, 78)
    ],
}


def embeddings(spark, vectors: list, element_type: str = "double"):
    """Create a DataFrame with null and duplicate IDs and extra columns with conflicting names."""
    rows = [(i // 2 or None, vector) for i, vector in enumerate(vectors)]
    df = spark.createDataFrame(
        rows, f"vec_id bigint, embedding array<{element_type}>"
    ).coalesce(3)
    extra_columns = [
        *CONFLICTING_COLUMNS,
        "vector",
        "length",
        "whitened",
        "deviation",
        "pos",
        "col",
    ]
    return df.withColumns({name: F.lit("extra") for name in extra_columns})


def run_eigensolver(spectrum: np.ndarray, num_components: int) -> tuple:
    """Return the test matrix, the solver's results and the basis width of each matrix product."""
    rotation = np.linalg.qr(
        np.random.default_rng(1).normal(size=(len(spectrum),) * 2)
    ).Q
    matrix = rotation * spectrum @ rotation.T
    widths = []

    def matmul(basis: np.ndarray) -> np.ndarray:
        widths.append(basis.shape[1])
        return matrix @ basis

    return (
        matrix,
        *whitening.compute_leading_eigenpairs(matmul, len(spectrum), num_components),
        widths,
    )


@pytest.mark.parametrize("name", SPECTRA)
def test_eigenpairs_are_accurate_to_double_precision(name):
    matrix, eigenvalues, eigenvectors, residual, _ = run_eigensolver(SPECTRA[name], 16)
    np.testing.assert_allclose(
        eigenvalues, SPECTRA[name][:16], atol=1e-12 * eigenvalues[0], rtol=0
    )
    np.testing.assert_allclose(eigenvectors.T @ eigenvectors, np.eye(16), atol=1e-13)
    assert residual <= whitening.TOLERANCE
    assert (
        np.abs(matrix @ eigenvectors - eigenvectors * eigenvalues).max()
        <= 2 * whitening.TOLERANCE * eigenvalues[0]
    )
    assert (eigenvectors.max(axis=0) >= -eigenvectors.min(axis=0)).all()


def test_flat_spectrum_converges_in_few_passes_with_small_basis():
    *_, widths = run_eigensolver(SPECTRA["flat"], 32)
    # Plain subspace iteration converges by a factor of 61.7 / 61.0 per pass, so it needs thousands.
    assert len(widths) < 70 and max(widths) <= 49


def test_fit_matches_dense_covariance_and_ignores_invalid_vectors(spark):
    points = (
        np.random.default_rng(0).normal(size=(300, 20)) * 1.5 ** np.arange(20) + 1e9
    )
    points = np.vstack([points, points[:1].repeat(150, axis=0)])
    invalid_vectors = [
        None,
        [],
        [1.0],
        *([1.0] * 19 + [value] for value in (None, np.nan, np.inf, -np.inf)),
    ]
    df = embeddings(spark, [*invalid_vectors, *points.tolist()])
    model = whitening.fit_whitening(df, F.col("embedding"), 5)

    centred = points - 1e9 - (points - 1e9).mean(axis=0)
    eigenvalues, eigenvectors = np.linalg.eigh(centred.T @ centred / len(points))
    assert model.count == len(points) and model.total_variance == pytest.approx(
        eigenvalues.sum()
    )
    np.testing.assert_allclose(model.variances, eigenvalues[:-6:-1], rtol=1e-11)

    result_rows = df.select(
        whitening.whiten(spark, model, F.col("embedding"))
    ).collect()
    assert [row[0] for row in result_rows[: len(invalid_vectors)]] == [None] * len(
        invalid_vectors
    )
    expected = (centred @ eigenvectors / np.sqrt(eigenvalues))[:, :-6:-1]
    whitened = np.array([row[0] for row in result_rows[len(invalid_vectors) :]])
    np.testing.assert_allclose(
        whitened, expected * np.sign(expected[1] * whitened[1]), atol=1e-9
    )


def test_identity_error_measures_poor_whitening(spark):
    df = embeddings(spark, [[3.0, 1.0], [-1.0, 1.0], [3.0, -1.0], [-1.0, -1.0]])
    assert whitening.identity_error(df.select("embedding"), 2) == pytest.approx(3)


def test_report_excludes_zero_variance_components(spark):
    df = embeddings(spark, [[7, 0, 0], None, [7, 3, 4]], "bigint")
    result_rows = whitening.build_whitening_report(df).collect()
    assert [row[:4] for row in result_rows] == [(None, 1, 2, 25), (1, 1, 2, 25)]
    np.testing.assert_allclose(
        [row[4:] for row in result_rows], [(-1, 1, 0), (1, 1, 0)], atol=1e-12
    )


def test_deviation_is_null_on_bigint_overflow(spark):
    result_rows = whitening.build_whitening_report(
        embeddings(spark, [[0], [2**40]], "bigint")
    ).collect()
    assert [(row.deviation, row.whitened) for row in result_rows] == [
        (None, -1.0),
        (None, 1.0),
    ]


@pytest.mark.parametrize("vectors", [[], [None, []], [[1, 2]], [[1, 10**15 + 1]] * 7])
def test_zero_variance_input_has_no_components(spark, vectors):
    assert (
        whitening.build_whitening_report(embeddings(spark, vectors, "bigint")).collect()
        == []
    )
