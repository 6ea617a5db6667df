"""Job directories, incremental table writes and backfills."""

import shutil
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from realmscope.sources.storage import (
    append_new,
    stage_backfill,
    ensure_checkpoint_dir,
    list_completed_batches,
    get_job_dir,
    merge_batch,
    read_merged,
    read_partitions,
    replace_parts,
)
from tests.building import at, create_df, create_input_df
from tests.mishaps import corrupt_parquet_files, simulate_partial_commit

SCHEMA = "key string, n bigint"
CHANGES_SCHEMA = f"{SCHEMA}, remove boolean"


def test_uncommitted_batch_is_ignored_and_can_be_retried(spark, out_dir):
    def read_state() -> dict:
        return dict(read_merged(spark, out_dir, SCHEMA, ["key"]).collect())

    merge_batch(
        create_df(spark, CHANGES_SCHEMA, [("a", 1, False)]), out_dir, ["key"], 0
    )
    uncommitted_writer = create_df(
        spark, f"{CHANGES_SCHEMA}, batch_id bigint", [("half", 0, False, 1)]
    ).write
    uncommitted_writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False)
    uncommitted_writer.parquet(f"{out_dir}/changes/batch=1")
    assert (list_completed_batches(spark, f"{out_dir}/changes"), read_state()) == (
        [],
        {"a": 1},
    )

    merge_batch(
        create_df(spark, CHANGES_SCHEMA, [("b", 2, False)]), out_dir, ["key"], 1
    )
    assert read_state() == {"a": 1, "b": 2}


def test_upserts_and_deletes_survive_compaction_and_replay(spark, out_dir):
    batches = [
        ([("a", 1, False), ("b", 1, False), ("never", 1, True)], {"a": 1, "b": 1}),
        ([("a", None, False), ("b", 0, True)], {"a": None}),
        ([("c", 3, False)], {"a": None, "c": 3}),
        ([("b", 4, False), ("c", 0, True)], {"a": None, "b": 4}),
    ]
    for batch_id, (changes, expected) in enumerate(batches):
        for _ in range(2):
            merge_batch(
                create_df(spark, CHANGES_SCHEMA, changes),
                out_dir,
                ["key"],
                batch_id,
                compact_every=2,
            )
        assert dict(read_merged(spark, out_dir, SCHEMA, ["key"]).collect()) == expected
    assert dict(read_merged(spark, out_dir, SCHEMA, ["key"], before=2).collect()) == {
        "a": None
    }
    assert len(list(Path(out_dir, "snapshots").iterdir())) == 2


def test_batches_are_listed_in_numeric_order(spark, tmp_path):
    for batch_id in (2, 9, 10):
        (tmp_path / f"batch={batch_id}").mkdir()
        (tmp_path / f"batch={batch_id}" / "_SUCCESS").touch()
    assert list_completed_batches(spark, str(tmp_path)) == [2, 9, 10]
    assert list_completed_batches(spark, str(tmp_path), before=10) == [2, 9]


def test_backfill_stages_each_row_once_in_arrival_order(spark, out_dir):
    arrivals = [at(seconds=second**2) for second in range(100)] + [at(days=3)] * 20
    archive_df = create_input_df(
        spark, "kadmin_log", [{"received_at": time} for time in arrivals]
    )
    for _ in range(2):
        input_dir, options = stage_backfill(archive_df, out_dir, file_rows=20)
    files = sorted(
        Path(input_dir).rglob("*.parquet"), key=lambda file: file.stat().st_mtime_ns
    )
    arrivals_per_file = [
        sorted(pq.read_table(file)["received_at"].to_pylist()) for file in files
    ]
    assert sum(arrivals_per_file, []) == arrivals
    assert sum(map(bool, arrivals_per_file)) >= max(
        5, 3 * options["maxFilesPerTrigger"]
    )


def test_append_skips_existing_rows_and_reads_only_affected_partitions(spark, out_dir):
    def append_batch(batch_id: int, *rows: tuple) -> list:
        appended_df = append_new(
            create_df(spark, SCHEMA, rows), out_dir, ["key"], "n", batch_id
        )
        return sorted(appended_df.collect())

    assert append_batch(0) == []
    assert append_batch(1, ("a", 1), ("a", 1), ("b", 2)) == [("a", 1), ("b", 2)]
    for _ in range(2):
        assert append_batch(2, ("b", 2), ("c", 2)) == [("c", 2)]
    assert spark.read.parquet(out_dir).count() == 3
    corrupt_parquet_files(Path(out_dir, "n=1"))
    assert append_batch(3, ("c", 2), ("d", 3)) == [("d", 3)]
    with pytest.raises(ValueError, match="checkpoint"):
        append_batch(1, ("e", 2))


def test_partial_output_of_interrupted_append_is_never_published(spark, out_dir):
    df = create_df(spark, SCHEMA, [("a", 1), ("b", 2), ("c", 3)])
    append_new(df, f"{out_dir}/table", ["key"], "n", 0)
    simulate_partial_commit(Path(out_dir), 0)
    append_new(df, f"{out_dir}/table", ["key"], "n", 0)
    assert (
        sorted(read_partitions(spark, f"{out_dir}/table", SCHEMA).collect())
        == df.collect()
    )


def test_interrupted_partition_overwrite_recovers_from_staged_rows(spark, out_dir):
    def write_batch(batch_id: int, *rows: tuple) -> list:
        existing_df = read_partitions(spark, out_dir, SCHEMA, [n for _, n in rows])
        replace_parts(
            existing_df.union(create_df(spark, SCHEMA, rows)), out_dir, "n", batch_id
        )
        return sorted(spark.read.parquet(out_dir).collect())

    first = [("a", 1), ("b", 2), ("c", 3)]
    second = [("d", 1), ("e", 2)]
    assert write_batch(0, *first) == first and write_batch(1, *second) == first + second
    # Simulate a crash with one partition replaced and the other deleted but not yet rewritten.
    shutil.rmtree(Path(out_dir, "n=2"))
    assert write_batch(1, *second) == first + second


def test_compaction_rewrites_only_changed_partitions(spark, out_dir):
    batches = [
        ([("a", 1, False), ("b", 2, False), ("c", 3, False), ("d", 3, False)], "123"),
        ([("e", 3, False)], "3"),
        ([("a", 4, False)], "14"),
        ([], ""),
        ([("c", 3, True)], "3"),
    ]
    for batch_id, (changes, expected_partitions) in enumerate(batches):
        merge_batch(
            create_df(spark, CHANGES_SCHEMA, changes),
            out_dir,
            ["key"],
            batch_id,
            1,
            split_by="n",
        )
        written_dirs = Path(out_dir, "snapshots", f"batch={batch_id}").glob("n=*")
        assert sorted(path.name[2:] for path in written_dirs) == list(
            expected_partitions
        )
    latest, earlier = (
        dict(read_merged(spark, out_dir, SCHEMA, ["key"], n).collect()) for n in (9, 2)
    )
    assert latest == {"a": 4, "b": 2, "d": 3, "e": 3} and earlier == latest | {
        "a": 1,
        "c": 3,
    }


def test_job_dir_defaults_to_path_under_checkpoint_dir(spark):
    assert get_job_dir(spark, "trial").startswith(spark.sparkContext.getCheckpointDir())


def test_cluster_requires_and_uses_configured_checkpoint_dir():
    checkpoint_dirs = []
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        ensure_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))
    settings = {"spark.checkpoint.dir": "hdfs:///scratch"}
    ensure_checkpoint_dir(SimpleNamespace(conf=settings, sparkContext=context))
    assert checkpoint_dirs == ["hdfs:///scratch"]


def test_unmanaged_directory_is_never_overwritten(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    with pytest.raises(ValueError, match="not written by report"):
        get_job_dir(spark, "report", str(tmp_path))
    assert [file.read_text() for file in tmp_path.iterdir()] == ["mine"]


def test_job_dir_can_be_reused_only_by_owning_job(spark, out_dir):
    assert get_job_dir(spark, "report", out_dir) == get_job_dir(
        spark, "report", out_dir
    )
    with pytest.raises(ValueError, match="not written by load"):
        get_job_dir(spark, "load", out_dir)
