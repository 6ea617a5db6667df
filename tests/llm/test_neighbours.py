"""Test inverted multi-index nearest-neighbour search against brute force."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from realmscope.llm import neighbours

SCHEMA = "vec_id bigint, embedding array<double>"


def reference_neighbours(vectors: np.ndarray, query_id: int, k: int) -> list[int]:
    scores = (vectors * vectors[query_id]).sum(axis=1)
    return [
        int(vec_id)
        for vec_id in np.argsort(-scores, kind="stable")
        if vec_id != query_id
    ][:k]


def compute_recall(result: list, vectors: np.ndarray, k: int) -> float:
    query_ids = range(0, len(vectors), 20)
    assert sorted((row.query_id, row.rank) for row in result) == [
        (query_id, rank) for query_id in query_ids for rank in range(1, k + 1)
    ]
    for row in result:
        assert row.score == pytest.approx(
            vectors[row.query_id] @ vectors[row.vec_id], abs=1e-12
        )
    ground_truth = {
        (query_id, vec_id)
        for query_id in query_ids
        for vec_id in reference_neighbours(vectors, query_id, k)
    }
    return len(ground_truth & {(row.query_id, row.vec_id) for row in result}) / len(
        ground_truth
    )


def test_probes_cells_by_summed_distance_until_search_budget_is_reached():
    rng = np.random.default_rng(0)
    distances = rng.normal(size=(2, 9))
    sizes = rng.integers(3, size=81).tolist()
    sorted_cells = [
        cell for cell in np.argsort(np.add.outer(*distances).ravel()) if sizes[cell]
    ]
    assert neighbours.select_probe_cells(distances, sizes, 10**6) == sorted_cells
    probed_cells = neighbours.select_probe_cells(distances, sizes, 20)
    assert probed_cells == sorted_cells[: len(probed_cells)]
    assert (
        sum(sizes[cell] for cell in probed_cells[:-1])
        < 20
        <= sum(sizes[cell] for cell in probed_cells)
    )


def test_clustered_vectors_need_small_search_budget_and_ties_break_by_id(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbours, "SHARD_ROWS", 300)
    monkeypatch.setattr(neighbours, "QUERY_BLOCK", 16)
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(30, 15))[rng.integers(30, size=3_000)]
    vectors += 0.2 * rng.normal(size=vectors.shape)
    vectors[::3] = 2 * vectors[0]
    vectors_df = spark.createDataFrame(list(enumerate(vectors.tolist())), SCHEMA)
    index = neighbours.build_index(vectors_df)
    queries_df = vectors_df.filter(F.col("vec_id") % 20 == 0)
    search_budget = neighbours.estimate_search_budget(index, queries_df, k=10)
    result = neighbours.search(index, queries_df, search_budget, k=10).collect()
    assert index.cell_sizes.sum() == 3_000 and search_budget < 300
    assert compute_recall(result, vectors, 10) >= 0.9
    assert [row.vec_id for row in sorted(result) if row.query_id == 0] == list(
        range(3, 33, 3)
    )


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [
        (0, [1.0, 2.0, 0.0]),
        (1, [3.0]),
        (1, [3.0]),
        (2, [0.0, -1.0, 5.0]),
        (2, [9.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    rows = [
        *valid_rows,
        (None, [1.0]),
        *((20 * n, vector) for n, vector in enumerate(invalid_vectors, 1)),
    ]
    conflicting_columns = {
        name: F.lit("extra") for name in ("cell", "shard", "score", "rank")
    }
    vectors_df = spark.createDataFrame(rows, SCHEMA).withColumns(conflicting_columns)
    result_df = neighbours.search(
        neighbours.build_index(vectors_df),
        vectors_df.filter(vectors_df.vec_id % 20 == 0),
        1,
    )
    assert sorted(result_df.collect()) == [(0, 1, 1, 3.0), (0, 2, 2, -2.0)]


@pytest.mark.parametrize("rows", [[], [(0, [1.0, 2.0])], [(1, [1.0]), (2, [2.0])]])
def test_returns_empty_result_without_queries_or_candidates(spark, rows, tmp_path):
    spark.createDataFrame(rows, SCHEMA).write.parquet(
        str(tmp_path / "embeddings.parquet")
    )
    assert neighbours.nearest_embeddings(spark, str(tmp_path)).collect() == []


def test_job_meets_recall_target(spark, large_dir):
    table = pq.read_table(f"{large_dir}/embeddings.parquet").sort_by("vec_id")
    vectors = np.array(table["embedding"].to_pylist())
    assert (
        compute_recall(
            neighbours.nearest_embeddings(spark, large_dir).collect(), vectors, 20
        )
        >= 0.9
    )
