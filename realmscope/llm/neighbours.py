"""Approximate maximum inner product search using an inverted multi-index.

The two halves of each vector are quantised separately, and the resulting pair of centroids
identifies its cell. A query uses a heap to probe cells in order of summed distance until it has
collected enough entries, which are then reranked by exact inner product. The required search budget
depends on the data, so it is calibrated against brute-force search on a sample of the queries.

Only the centroids and cell sizes are broadcast. Entries are stored in shards of bounded size, with
large cells spanning several shards, and each query is routed to the shards containing its cells.
"""

import heapq
import itertools
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from realmscope.llm.arrays import lengths_to_offsets, concat_ranges, find_run_starts
from realmscope.sources.storage import ensure_checkpoint_dir

NUM_NEIGHBOURS = 20
QUERY_ID_MODULUS = 20
TARGET_RECALL = 0.96
MAX_SAMPLE_VECTORS = 16_384
MAX_SAMPLE_QUERIES = 200
KMEANS_ITERATIONS = 10
ROWS_PER_CELL = 32
MAX_CENTROIDS = 1_024
SHARD_ROWS = 8_192
QUERY_BLOCK = 1_024
MATCH_SCHEMA = "query_id bigint, vec_ids array<bigint>, scores array<double>"


class InvertedMultiIndex(NamedTuple):
    """An index with n centroids per vector half.

    Cell ``i * n + j`` contains the vectors whose halves are nearest to centroids i and j.
    """

    centroids: np.ndarray  # axes: half, centroid, component
    cell_sizes: np.ndarray
    entries: DataFrame  # columns: vec_id, embedding, cell


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Drop null ids and zero or non-finite vectors, cast to double and deduplicate by id."""
    embedding = F.col("embedding").cast("array<double>")
    is_finite = F.forall(embedding, lambda value: F.abs(value) < math.inf)
    return (
        vectors.filter(F.col("vec_id").isNotNull() & is_finite)
        .filter(F.exists(embedding, lambda value: value != 0))
        .groupBy(F.col("vec_id").cast("long").alias("vec_id"))
        .agg(F.min(embedding).alias("embedding"))
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Convert vectors to a matrix with ``dim`` columns, zero-padding or truncating as needed."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=dim)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix[:, :dim]


def _find_nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the index of each point's nearest centroid by Euclidean distance."""
    scores = points @ centroids.T
    scores -= (centroids**2).sum(axis=1) / 2
    return scores.argmax(axis=1)


def _fit_kmeans(points: np.ndarray, count: int) -> np.ndarray:
    """Run Lloyd's algorithm, initialised from the first ``count`` of the pre-shuffled points."""
    centroids = np.resize(points, (count, points.shape[1]))
    for _ in range(KMEANS_ITERATIONS):
        labels = _find_nearest_centroids(points, centroids)
        sizes = np.bincount(labels, minlength=count)
        sums = np.array(
            [np.bincount(labels, component, count) for component in points.T]
        ).T
        centroids[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centroids


def build_index(
    vectors: DataFrame, sample_size: int = MAX_SAMPLE_VECTORS
) -> InvertedMultiIndex:
    """Index every ``vec_id`` and ``embedding``, fitting centroids on ``sample_size`` rows.

    Rows are dropped if the id or vector is null, or if the vector is empty, all zeros or has a null
    or non-finite component. For duplicate ids, the lexicographically smallest vector is kept.
    Shorter vectors are zero-padded. Other columns are ignored, and empty input produces an empty
    index.
    """
    spark = vectors.sparkSession
    ensure_checkpoint_dir(spark)
    valid_vectors = _filter_valid_vectors(vectors).checkpoint()
    num_rows, max_dim = valid_vectors.agg(
        F.count("*"), F.max(F.size("embedding"))
    ).first()
    num_centroids = min(MAX_CENTROIDS, math.isqrt(num_rows // ROWS_PER_CELL) + 1)
    dim = 2 * math.ceil((max_dim or 1) / 2)

    # Sample the ids first, so merging each task's candidates does not transfer their vectors.
    sample_ids = (
        valid_vectors.select("vec_id").orderBy(F.xxhash64("vec_id")).limit(sample_size)
    )
    sample = (
        valid_vectors.join(F.broadcast(sample_ids), "vec_id")
        .select("embedding")
        .toArrow()
    )
    points = np.unique(_to_matrix(sample["embedding"], dim), axis=0)
    points = np.random.default_rng(0).permutation(points)
    centroids = np.array(
        [_fit_kmeans(half, num_centroids) for half in np.hsplit(points, 2)]
    )
    centroids_broadcast = spark.sparkContext.broadcast(centroids)

    @F.arrow_udf("bigint")
    def assign_cell(embeddings: pa.Array) -> pa.Array:
        halves = np.hsplit(_to_matrix(embeddings, dim), 2)
        first_codes, second_codes = map(
            _find_nearest_centroids, halves, centroids_broadcast.value
        )
        return pa.array(first_codes * num_centroids + second_codes)

    entries = valid_vectors.withColumn("cell", assign_cell("embedding")).checkpoint()
    cell_counts = entries.groupBy("cell").count().toArrow()
    cell_sizes = np.zeros(num_centroids * num_centroids, np.int64)
    cell_sizes[cell_counts["cell"].to_numpy()] = cell_counts["count"].to_numpy()
    return InvertedMultiIndex(centroids, cell_sizes, entries)


def _compute_subspace_distances(query: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the distance (negative inner product) from each query half to its centroids."""
    return -np.einsum("hcd,hd->hc", centroids, query.reshape(2, -1))


def select_probe_cells(
    distances: np.ndarray, cell_sizes: list[int], entries: int
) -> list[int]:
    """Select non-empty cells by summed distance until they contain at least ``entries`` entries.

    With both halves sorted by distance, a cell is never closer than its left or upper neighbour,
    so the heap only needs to hold the frontier of the visited region.
    """
    num_centroids = distances.shape[1]
    row_order, col_order = np.argsort(distances, kind="stable").tolist()
    row_distances, col_distances = np.sort(distances).tolist()
    frontier = [(row_distances[0] + col_distances[0], 0, 0)]
    cells = []
    while frontier and entries > 0:
        _, i, j = heapq.heappop(frontier)
        cell = row_order[i] * num_centroids + col_order[j]
        if cell_sizes[cell]:
            cells.append(cell)
            entries -= cell_sizes[cell]
        if j + 1 < num_centroids:
            heapq.heappush(
                frontier, (row_distances[i] + col_distances[j + 1], i, j + 1)
            )
        if j == 0 and i + 1 < num_centroids:
            heapq.heappush(
                frontier, (row_distances[i + 1] + col_distances[0], i + 1, 0)
            )
    return cells


def _rerank(
    queries: pa.Table,
    entries: pa.Table,
    candidates: Iterator[np.ndarray],
    dim: int,
    k: int,
) -> pa.Table:
    """Return each query's top ``k`` candidates by exact inner product, in ``MATCH_SCHEMA``."""
    ids = entries["vec_id"].to_numpy()
    vectors = _to_matrix(entries["embedding"], dim)
    query_ids = queries["vec_id"].to_numpy()
    top_ids = []
    top_scores = []
    for query_id, query, rows in zip(
        query_ids, _to_matrix(queries["embedding"], dim), candidates
    ):
        rows = rows[ids[rows] != query_id]
        # Unlike matmul, einsum sums every row in the same order, so identical vectors tie exactly.
        scores = np.einsum("nd,d->n", vectors[rows], query)
        if len(rows) > k:
            meets_cutoff = scores >= np.partition(scores, -k)[-k]
            rows = rows[meets_cutoff]
            scores = scores[meets_cutoff]
        top_k = np.lexsort([ids[rows], -scores])[:k]
        top_ids.append(ids[rows[top_k]])
        top_scores.append(scores[top_k])
    return pa.table(
        {
            "query_id": query_ids,
            "vec_ids": pa.array(top_ids, pa.list_(pa.int64())),
            "scores": pa.array(top_scores, pa.list_(pa.float64())),
        }
    )


def _find_candidates(
    queries: pa.Table, entries: pa.Table, dim: int, k: int
) -> Iterator[np.ndarray]:
    """For each query, yield the rows in its ``cells`` within rounding error of its top ``k`` + 1.

    Entries must be sorted by cell. Each cell is scored against all queries that probe it in a
    single matrix multiplication.
    """
    query_vectors = _to_matrix(queries["embedding"], dim)
    vectors = _to_matrix(entries["embedding"], dim)
    probe_lists = queries["cells"].combine_chunks()
    entry_cells = entries["cell"].to_numpy()
    order = np.argsort(probe_lists.flatten())
    probe_cells = probe_lists.flatten().to_numpy()[order]
    probe_queries = np.repeat(np.arange(len(queries)), probe_lists.value_lengths())[
        order
    ]
    scores = np.full((len(queries), len(entries) + k + 1), -np.inf)
    for start, end in itertools.pairwise([*find_run_starts(entry_cells), len(entries)]):
        query_rows = probe_queries[
            slice(*np.searchsorted(probe_cells, entry_cells[start] + np.arange(2)))
        ]
        scores[query_rows, start:end] = query_vectors[query_rows] @ vectors[start:end].T
    tolerances = (
        1e-12 * np.abs(query_vectors).sum(axis=1) * np.abs(vectors).max(initial=0)
    )
    for query_scores, tolerance in zip(scores, tolerances):
        yield np.flatnonzero(
            (query_scores >= np.sort(query_scores)[-k - 1] - tolerance)
            & (query_scores > -np.inf)
        )


def _merge_top_k(matches: DataFrame, k: int) -> DataFrame:
    """Merge each query's partial results into its top ``k``, breaking ties by smaller id."""
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    pairs = F.inline(F.arrays_zip("vec_ids", "scores")).alias("vec_id", "score")
    return (
        matches.select("query_id", pairs)
        .select(
            "query_id",
            F.row_number().over(rank_window).alias("rank"),
            "vec_id",
            "score",
        )
        .filter(F.col("rank") <= k)
    )


def estimate_search_budget(
    index: InvertedMultiIndex,
    queries: DataFrame,
    k: int = NUM_NEIGHBOURS,
    recall: float = TARGET_RECALL,
    sample_size: int = MAX_SAMPLE_QUERIES,
) -> int:
    """Estimate how many entries a search must scan to reach ``recall`` on ``sample_size`` queries.

    Ground-truth neighbours are computed by brute force in a single pass over the index.
    """
    dim = 2 * index.centroids.shape[2]
    sample = (
        _filter_valid_vectors(queries)
        .orderBy(F.xxhash64("vec_id"))
        .limit(sample_size)
        .toArrow()
    )

    def brute_force_search(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            all_rows = (np.arange(len(batch)) for _ in range(len(sample)))
            yield from _rerank(sample, pa.table(batch), all_rows, dim, k).to_batches()

    # Every batch emits k rows per query, so coalesce small partitions to limit the output size.
    entries = index.entries.coalesce(int(index.cell_sizes.sum()) // SHARD_ROWS + 1)
    ground_truth = _merge_top_k(entries.mapInArrow(brute_force_search, MATCH_SCHEMA), k)
    ground_truth_cells = dict(
        index.entries.join(F.broadcast(ground_truth), "vec_id")
        .groupBy("query_id")
        .agg(F.collect_list("cell"))
        .collect()
    )
    budgets = [0]
    for query_id, query in zip(
        sample["vec_id"].to_pylist(), _to_matrix(sample["embedding"], dim)
    ):
        distances = np.add.outer(
            *_compute_subspace_distances(query, index.centroids)
        ).ravel()
        order = np.argsort(distances)
        cells = ground_truth_cells.get(query_id, [])
        cell_ranks = np.searchsorted(distances[order], distances[cells], side="right")
        budgets.extend(
            lengths_to_offsets(index.cell_sizes[order])[cell_ranks]
            - index.cell_sizes[cells]
            + 1
        )
    return int(np.quantile(budgets, recall, method="higher"))


def search(
    index: InvertedMultiIndex, queries: DataFrame, entries: int, k: int = NUM_NEIGHBOURS
) -> DataFrame:
    """Find each query's top ``k`` in the nearest cells that total at least ``entries`` entries.

    Returns ``query_id``, 1-based ``rank``, ``vec_id`` and the exact ``score``. Ties are broken by
    smaller id, and a query never matches its own id. If there are fewer than ``k`` other vectors,
    all of them are returned. Queries are validated and deduplicated as in :func:`build_index`.
    """
    spark = queries.sparkSession
    dim = 2 * index.centroids.shape[2]
    # Cells are laid out contiguously and then split into equal-sized shards.
    num_entries = int(index.cell_sizes.sum())
    shard_rows = num_entries // (num_entries // SHARD_ROWS + 1) + 1
    layout_broadcast = spark.sparkContext.broadcast(
        (index.centroids, lengths_to_offsets(index.cell_sizes))
    )

    @F.arrow_udf("bigint")
    def assign_shard(cells: pa.Array, id_hashes: pa.Array) -> pa.Array:
        starts, ends = (
            layout_broadcast.value[1][cells.to_numpy() + shift] for shift in (0, 1)
        )
        return pa.array((starts + id_hashes.to_numpy() % (ends - starts)) // shard_rows)

    def route_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centroids, cell_starts = layout_broadcast.value
        sizes = np.diff(cell_starts).tolist()
        for batch in batches:
            for row, query in enumerate(_to_matrix(batch["embedding"], dim)):
                probe_cells = select_probe_cells(
                    _compute_subspace_distances(query, centroids),
                    sizes,
                    max(entries, k + 1),
                )
                cells = np.sort(np.array(probe_cells, np.int64))
                first_shards = cell_starts[cells] // shard_rows
                shard_counts = (
                    (cell_starts[cells + 1] - 1) // shard_rows - first_shards + 1
                )
                shards = concat_ranges(first_shards, shard_counts)
                cells = np.repeat(cells, shard_counts)
                run_starts = find_run_starts(shards)
                cells_by_shard = pa.ListArray.from_arrays(
                    np.append(run_starts, len(cells)), cells
                )
                probes = batch.take(np.full(len(run_starts), row)).append_column(
                    "cells", cells_by_shard
                )
                yield probes.append_column("shard", shards[run_starts])

    def search_shard(query_block: pa.Table, shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("cell")
        return _rerank(
            query_block, shard, _find_candidates(query_block, shard, dim, k), dim, k
        )

    probe_schema = (
        "vec_id bigint, embedding array<double>, cells array<bigint>, shard bigint"
    )
    # Queries are small but compute-heavy, and AQE would size their partitions by bytes alone.
    partitioned_queries = _filter_valid_vectors(queries).repartition(
        spark.sparkContext.defaultParallelism
    )
    probes = partitioned_queries.mapInArrow(route_queries, probe_schema).checkpoint()
    # Replicate hot shards, once per block of queries, to avoid skew.
    block_counts = probes.groupBy("shard").agg(
        F.ceil(F.count("*") / QUERY_BLOCK).alias("blocks")
    )
    block_counts = block_counts.checkpoint()
    query_blocks = probes.join(block_counts, "shard").withColumn(
        "block", F.pmod(F.xxhash64("vec_id"), "blocks")
    )
    shard_replicas = (
        index.entries.withColumn("shard", assign_shard("cell", F.xxhash64("vec_id")))
        .join(block_counts, "shard")
        .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    )
    matches = (
        query_blocks.drop("blocks")
        .groupBy("shard", "block")
        .cogroup(shard_replicas.drop("blocks").groupBy("shard", "block"))
        .applyInArrow(search_shard, MATCH_SCHEMA)
    )
    return _merge_top_k(matches, k)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours of each embedding whose id is divisible by 20."""
    embeddings = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    queries = embeddings.filter(F.col("vec_id") % QUERY_ID_MODULUS == 0)
    index = build_index(embeddings)
    return search(index, queries, estimate_search_budget(index, queries))
