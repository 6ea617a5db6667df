"""Fault injection helpers that simulate crashes and storage failures in a job's directory."""

import shutil
from pathlib import Path


def delete_last_commit(out_dir: Path) -> int:
    """Simulate a crash after a batch is processed but before it commits; return the batch ID."""
    commits = (out_dir / "checkpoint" / "commits").glob("[0-9]*")
    last_commit = max(commits, key=lambda commit: int(commit.name))
    last_commit.unlink()
    return int(last_commit.name)


def simulate_partial_commit(out_dir: Path, batch_id: int) -> None:
    """Roll a batch back to a state where its tasks have finished but are only partly committed.

    Task output is copied to the Hadoop committer's staging directory, and the batch's
    ``_SUCCESS`` markers are removed so that no downstream table appears complete.
    """
    for i, batch_dir in enumerate(sorted(out_dir.glob(f"*/*=*/batch={batch_id}"))):
        task_dir = (
            batch_dir.parents[1] / "_temporary" / "0" / f"task_20260310_0001_m_{i:06d}"
        )
        shutil.copytree(batch_dir, task_dir / batch_dir.parent.name / batch_dir.name)
        if i % 2 == 0:
            shutil.rmtree(batch_dir)
    for marker in [*out_dir.rglob(f"batch={batch_id}/_SUCCESS")]:
        marker.unlink()


def corrupt_parquet_files(directory: Path) -> None:
    """Corrupt every Parquet file under a directory so that any job reading one fails."""
    files = list(directory.rglob("*.parquet"))
    assert files
    for file in files:
        file.write_text("deliberately corrupted for the test")
