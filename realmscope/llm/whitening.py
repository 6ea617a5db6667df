"""PCA whitening of embeddings using their leading principal components.

The covariance matrix is never materialized. Each pass over the vectors multiplies it by a thin
basis Q: every task centres its rows X and accumulates X'(XQ), and Spark sums the partial results.
A Chebyshev filter built from these passes damps the unwanted part of the spectrum. The basis is
then re-orthonormalized and rotated onto its Ritz vectors, repeating until their residuals converge
(Zhou, Saad, Tiago and Chelikowsky, 2006). Only matrices the size of Q are collected to the driver.
"""

import itertools
import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from realmscope.llm.arrays import from_byte_buffer, to_byte_buffer, lengths_to_offsets
from realmscope.sources.storage import get_job_dir

NUM_COMPONENTS = 32
# Residual tolerance and minimum variance above rounding error, relative to the largest variance.
TOLERANCE = 1e-13
MIN_VARIANCE = 1e-11

MAX_FILTER_DEGREE = 12
# Maximum amplification ratio between wanted directions per filter, so QR can still separate them.
MAX_IMBALANCE = 1e10
# The damped interval ends at least this fraction of its width below the last wanted eigenvalue.
MIN_SPECTRAL_GAP = 0.02
# Widen the basis after this many filters: slow convergence means an eigenvalue cluster at its edge.
FILTERS_PER_WIDTH = 8


class WhiteningModel(NamedTuple):
    """A fitted whitening transform and its fit diagnostics."""

    count: int
    mean: np.ndarray
    total_variance: float
    variances: np.ndarray  # in descending order
    axes: np.ndarray  # shape (dimensions, components)
    residual: float  # max |covariance @ axis - variance * axis|, relative to the largest variance


class _CovarianceOperator:
    """Matrix-free covariance operator that tracks a lower bound (``floor``) on its eigenvalues.

    Each product also runs one Lanczos step in an extra column, which raises the bound from zero
    without an additional pass. On a flat spectrum this makes the filters several times shorter.
    """

    def __init__(self, matmul: Callable[[np.ndarray], np.ndarray], start: np.ndarray):
        self.product, self.floor = matmul, 0.0
        self.krylov = [start / np.linalg.norm(start)]
        self.images = []

    def times(self, basis: np.ndarray) -> np.ndarray:
        if len(self.images) == len(self.krylov):
            return self.product(basis)
        image = self.product(np.column_stack([basis, self.krylov[-1]]))
        self.images.append(image[:, -1])
        krylov_basis = np.array(self.krylov)
        residual = image[:, -1]
        for _ in range(2):
            residual = residual - krylov_basis.T @ (krylov_basis @ residual)
        ritz_values = np.linalg.eigvalsh(krylov_basis @ np.array(self.images).T)
        norm = np.linalg.norm(residual)
        self.floor = max(ritz_values[0] - norm, 0.0) if len(ritz_values) > 3 else 0.0
        if norm > MIN_VARIANCE * ritz_values[-1]:
            self.krylov.append(residual / norm)
        return image[:, :-1]


def compute_leading_eigenpairs(
    matmul: Callable[[np.ndarray], np.ndarray],
    dimensions: int,
    k: int,
    tolerance: float = TOLERANCE,
    seed: int = 0,
) -> tuple[np.ndarray, np.ndarray, float]:
    """Return the top ``k`` eigenvalues, their eigenvectors and the maximum residual.

    The covariance matrix must be non-zero and is accessed only through ``matmul``, which multiplies
    it by a basis. Signs are chosen so that each eigenvector's largest-magnitude entry is positive.
    """
    rng = np.random.default_rng(seed)
    covariance = _CovarianceOperator(matmul, rng.normal(size=dimensions))
    basis = rng.normal(size=(dimensions, k + max(k // 2, 4)))
    for iteration in itertools.count(1):
        basis = np.linalg.qr(basis).Q
        image = covariance.times(basis)
        ritz_values, rotation = np.linalg.eigh(basis.T @ image)
        ritz_values = ritz_values[::-1]
        basis = basis @ rotation[:, ::-1]
        image = image @ rotation[:, ::-1]
        residuals = (
            np.linalg.norm(image - basis * ritz_values, axis=0)[:k] / ritz_values[0]
        )
        if residuals.max() <= tolerance or len(ritz_values) == dimensions:
            signs = np.sign(
                basis[np.abs(basis).argmax(axis=0), np.arange(len(ritz_values))]
            )
            return ritz_values[:k], (basis * signs)[:, :k], float(residuals.max())

        lower_bound = min(covariance.floor, ritz_values[-1])
        kth_value = ritz_values[k - 1]
        cutoff = min(
            ritz_values[-1], kth_value - MIN_SPECTRAL_GAP * (kth_value - lower_bound)
        )
        radius = max((cutoff - lower_bound) / 2, np.spacing(ritz_values[0]))
        centre = cutoff - radius
        # Lock the leading converged vectors and project them out of the rest (deflation).
        num_locked = int(np.argmax(residuals > tolerance))
        locked = basis[:, :num_locked]
        growth = np.arccosh(
            np.maximum(
                (ritz_values[num_locked:k] - centre) / radius, 1 + MIN_SPECTRAL_GAP
            )
        )
        required_degree = (
            np.log1p(10 * residuals[num_locked:] / tolerance) / growth
        ).max()
        max_stable_degree = math.log(MAX_IMBALANCE) / max(growth[0] - growth[-1], 1)

        previous = basis[:, num_locked:]
        current = (image[:, num_locked:] - centre * previous) / radius
        for _ in range(
            math.ceil(min(required_degree, max_stable_degree, MAX_FILTER_DEGREE)) - 1
        ):
            current -= locked @ (locked.T @ current)
            scale = np.maximum(np.linalg.norm(current, axis=0), 1)
            previous = previous / scale
            current = current / scale
            next_term = (
                2 * (covariance.times(current) - centre * current) / radius - previous
            )
            previous, current = current, next_term
        num_extra = 0 if iteration % FILTERS_PER_WIDTH else len(ritz_values) - k
        basis = np.column_stack(
            [locked, current, rng.normal(size=(dimensions, num_extra))]
        )


def is_finite_vector(vector: Column) -> Column:
    """Check that a vector is non-empty and contains only finite numbers. Never returns null."""
    all_finite = F.forall(vector, lambda x: F.abs(x.cast("double")) < math.inf)
    return F.coalesce(all_finite & (F.size(vector) > 0), F.lit(False))


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert equal-length vectors (lists of doubles or packed bytes) to the rows of a matrix."""
    if pa.types.is_list(vectors.type):
        return vectors.flatten().to_numpy().reshape(len(vectors), -1)
    return to_byte_buffer(vectors)[0].view("<f8").reshape(len(vectors), -1)


def _sum_over_blocks(
    vectors: DataFrame, block_fn: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Sum the flattened ``block_fn`` results over all blocks of one vector column, in one pass."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(
            np.ravel(block_fn(_to_matrix(batch[0]))) for batch in batches if len(batch)
        )
        if np.ndim(total):
            yield pa.record_batch({"cell": np.arange(len(total)), "value": total})

    cell_sums = (
        vectors.mapInArrow(sum_partition, "cell bigint, value double")
        .groupBy("cell")
        .sum("value")
    )
    return cell_sums.toArrow().sort_by("cell")[1].to_numpy()


def _pack_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack each vector into one binary value, so Spark can read it without per-element work."""
    for matrix in (_to_matrix(batch[0]) for batch in batches if len(batch)):
        packed = from_byte_buffer(
            matrix.astype("<f8"), np.arange(len(matrix) + 1) * matrix[0].nbytes
        )
        yield pa.record_batch({"vector": packed.cast("binary")})


def fit_whitening(
    df: DataFrame,
    vector: Column,
    num_components: int = NUM_COMPONENTS,
    tolerance: float = TOLERANCE,
) -> WhiteningModel:
    """Fit the mean and the leading principal components of the population covariance (divisor n).

    Vectors are excluded if they are null or empty, contain a null or non-finite entry, or differ
    from the most common length (ties go to the longer one). Duplicates count each time, and no
    other column is read. Equal variances get arbitrary orthogonal axes. Zero-variance directions
    cannot be whitened, so few or identical vectors yield fewer components, and empty input none.
    """
    if num_components < 1:
        raise ValueError("at least one component is needed")
    spark = df.sparkSession
    length = F.size("vector").alias("length")
    vectors = df.select(vector.cast("array<double>").alias("vector"))
    vectors = vectors.filter(is_finite_vector(F.col("vector")))
    most_common = (
        vectors.groupBy(length)
        .count()
        .orderBy(F.desc("count"), F.desc("length"))
        .first()
    )
    if most_common is None:
        return WhiteningModel(0, np.zeros(0), 0.0, np.zeros(0), np.zeros((0, 0)), 0.0)
    dimensions, count = most_common

    staging_path = f"{get_job_dir(spark, 'whitening')}/vectors"
    packed = vectors.filter(length == dimensions).mapInArrow(
        _pack_vectors, "vector binary"
    )
    packed.write.option("parquet.enable.dictionary", False).parquet(
        staging_path, compression="zstd"
    )
    packed = spark.read.schema(packed.schema).parquet(staging_path)

    # Compute the mean relative to one of the vectors, so a shared offset does not cost precision.
    origin = np.frombuffer(packed.first().vector, "<f8")
    mean = (
        origin
        + _sum_over_blocks(packed, lambda block: (block - origin).sum(axis=0)) / count
    )
    trace = (
        _sum_over_blocks(packed, lambda block: np.square(block - mean).sum()).item()
        / count
    )
    if trace == 0:
        return WhiteningModel(
            count, mean, 0.0, np.zeros(0), np.zeros((dimensions, 0)), 0.0
        )

    def matmul(basis: np.ndarray) -> np.ndarray:
        def multiply_block(block: np.ndarray) -> np.ndarray:
            centred = block - mean
            return centred.T @ (centred @ basis)

        return _sum_over_blocks(packed, multiply_block).reshape(basis.shape) / count

    variances, axes, residual = compute_leading_eigenpairs(
        matmul, dimensions, num_components, tolerance
    )
    has_variance = variances > MIN_VARIANCE * variances[0]
    return WhiteningModel(
        count, mean, trace, variances[has_variance], axes[:, has_variance], residual
    )


def whiten(spark: SparkSession, model: WhiteningModel, vector: Column) -> Column:
    """Centre a vector, project it onto each component and scale the result to unit variance.

    Returns null for vectors that the fit would exclude. The result is a column expression, so rows
    and other columns are unaffected.
    """
    model_bc = spark.sparkContext.broadcast(
        (model.mean, model.axes / np.sqrt(model.variances))
    )

    @F.arrow_udf("array<double>")
    def project(vectors: pa.Array) -> pa.Array:
        mean, transform = model_bc.value
        not_null = vectors.is_valid().to_numpy(zero_copy_only=False)
        centred = vectors.flatten().to_numpy().reshape(not_null.sum(), len(mean)) - mean
        offsets = lengths_to_offsets(not_null * transform.shape[1])
        values = (centred @ transform).ravel()
        return pa.ListArray.from_arrays(offsets, values, mask=vectors.is_null())

    is_valid = is_finite_vector(vector) & (F.size(vector) == len(model.mean))
    return project(F.when(is_valid, vector.cast("array<double>")))


def identity_error(whitened: DataFrame, num_components: int) -> float:
    """Return the max absolute difference between a vector column's covariance and the identity."""

    def compute_moments(block: np.ndarray) -> np.ndarray:
        augmented = np.column_stack([np.ones(len(block)), block])
        return augmented.T @ augmented

    if not num_components:
        return 0.0
    sums = _sum_over_blocks(whitened, compute_moments).reshape(num_components + 1, -1)
    # Whitened vectors are already centred, so subtracting the residual mean loses no precision.
    mean = sums[0, 1:] / sums[0, 0]
    covariance = sums[1:, 1:] / sums[0, 0] - np.outer(mean, mean)
    return float(np.abs(covariance - np.eye(num_components)).max())


def build_whitening_report(
    quantised: DataFrame, num_components: int = NUM_COMPONENTS
) -> DataFrame:
    """Whiten integer ``embedding`` vectors and return one row per ``vec_id`` and component.

    Each row has the ``whitened`` value, the vector count ``n``, the component's ``explained``
    variance ratio, and the ``identity_error`` measured over the whole output. ``deviation`` is the
    vector's squared distance from the mean times n squared; it is exact, or null if it overflows a
    long. Ids may be null or duplicated. Vectors excluded by :func:`fit_whitening` produce no rows.
    """
    vector = F.col("embedding")
    model = fit_whitening(quantised, vector, num_components)
    n = F.lit(model.count).cast("long")
    zero = F.lit(0).cast("long")
    valid_df = quantised.filter(
        is_finite_vector(vector) & (F.size(vector) == len(model.mean))
    )
    totals = (
        valid_df.select(F.posexplode(vector))
        .groupBy("pos")
        .agg(F.try_sum("col"))
        .collect()
    )
    sums = F.lit([total for _, total in sorted(totals)]).cast("array<bigint>")
    scaled_diffs = F.zip_with(
        vector, sums, lambda x, total: F.try_subtract(F.try_multiply(n, x), total)
    )
    deviation = F.aggregate(
        scaled_diffs, zero, lambda acc, x: F.try_add(acc, F.try_multiply(x, x))
    )

    whitened = whiten(quantised.sparkSession, model, vector).alias("whitened")
    error = identity_error(valid_df.select(whitened), len(model.variances))
    variance_ratios = F.lit((model.variances / model.total_variance).tolist()).cast(
        "array<double>"
    )
    return (
        valid_df.select("vec_id", deviation.alias("deviation"), whitened)
        .select(
            "vec_id",
            "deviation",
            F.posexplode_outer("whitened").alias("place", "whitened"),
        )
        .filter(F.col("place").isNotNull())
        .select(
            "vec_id",
            (F.col("place") + 1).alias("component"),
            n.alias("n"),
            "deviation",
            "whitened",
            F.get(variance_ratios, F.col("place")).alias("explained"),
            F.lit(error).alias("identity_error"),
        )
    )
