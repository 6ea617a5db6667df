"""Tests for hash tree diffs, verified against a full row comparison."""

import pytest
from pyspark.sql import functions as F

from realmscope.operators.hash_trees import (
    ROWS_PER_LEAF,
    diff_hash_trees,
    write_hash_tree,
)
from realmscope.plans.replicas import replica_row_diff, replica_tree_diff
from tests.building import at, write_tables
from tests.comparing import assert_matches_sql, assert_same_rows, load_reference_sql
from tests.running import run_checks_concurrently


@pytest.fixture(scope="module")
def matching_rows(request, spark, sample_dir, awkward_dir, empty_dir):
    data_dirs = {"sample": sample_dir, "awkward": awkward_dir, "empty": empty_dir}

    def check_dataset(data: str) -> int:
        diff_df = replica_tree_diff(spark, data_dirs[data])
        return assert_matches_sql(
            diff_df, load_reference_sql(replica_row_diff), data_dirs[data]
        )

    yield from run_checks_concurrently(request, check_dataset)


@pytest.mark.parametrize("data", ["sample", "awkward", "empty"])
def test_tree_diff_matches_full_row_diff(matching_rows, data):
    assert (matching_rows(data=data) > 0) == (data != "empty")


def test_sparse_differences_read_few_leaves(spark, out_dir):
    base_df = spark.range(100_000).withColumn("value", F.lit("same"))
    modified_value = F.when(F.col("id") % 10_000 != 7, F.col("value"))
    modified_df = (
        base_df.withColumn("value", modified_value)
        .filter("id <> 5")
        .union(base_df.filter("id = 6"))
    )
    write_hash_tree(base_df, ["id"], f"{out_dir}/left")
    write_hash_tree(modified_df.repartition(3), ["id"], f"{out_dir}/right")

    left_df, right_df, levels_df = diff_hash_trees(
        spark, f"{out_dir}/left", f"{out_dir}/right"
    )
    changed_ids = range(7, 100_000, 10_000)
    assert_same_rows(
        left_df.exceptAll(right_df).collect(), [(n, "same") for n in (5, *changed_ids)]
    )
    assert_same_rows(
        right_df.exceptAll(left_df).collect(),
        [(6, "same"), *((n, None) for n in changed_ids)],
    )
    assert left_df.count() <= 12 * ROWS_PER_LEAF
    assert [row.compared <= 12 * 16 for row in levels_df.collect()] == [True] * 5


def test_single_tree_can_be_rebuilt_at_different_depth(spark, tmp_path, out_dir):
    synced_rows = [
        {"principal": f"p{n}", "kdc": kdc}
        for n in range(9)
        for kdc in ("kdc01", "kdc02")
    ]
    first_dir = write_tables(tmp_path / "first", principal_dump=synced_rows)
    assert replica_tree_diff(spark, first_dir, out_dir).collect() == []

    expanded_rows = [{"principal": f"p{n}"} for n in range(2, 300)]
    expanded_rows.append({"principal": "p1", "modified_at": at(microseconds=1)})
    second_dir = write_tables(tmp_path / "second", principal_dump=expanded_rows)
    actual = (
        replica_tree_diff(spark, second_dir, out_dir, only="kdc01")
        .drop("kvno_lag")
        .collect()
    )
    missing = [(f"p{n}", "missing", None) for n in range(9, 300)]
    assert_same_rows(
        actual, [("p0", "extra", None), ("p1", "changed", "modified_at"), *missing]
    )
