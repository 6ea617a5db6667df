"""Tests for near-duplicate case screening against an all-pairs baseline. All texts are synthetic."""

import math
import random
from importlib import resources
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from realmscope.operators.similarity import build_lsh_entries, find_earlier_duplicates
from realmscope.sources.storage import materialize
from realmscope.streaming import intake
from realmscope.streaming.intake import case_intake_screening
from tests.building import at, create_df, write_parquet_file
from tests.comparing import assert_same_rows, connect_duckdb
from tests.mishaps import (
    corrupt_parquet_files,
    delete_last_commit,
    simulate_partial_commit,
)

ITEMS_SCHEMA = "id int, owner int, arrival int, shingles array<bigint>"


def assert_verdicts_valid(verdicts: list, data_dir: str) -> None:
    sql_file = (
        resources.files("realmscope.streaming") / "sql" / "exact_earlier_copies.sql"
    )
    with connect_duckdb(data_dir) as conn:
        expected = sorted(conn.sql(sql_file.read_text()).fetchall())
    false_negatives = 0
    for row, (*revision, too_short, matches) in zip(
        sorted(verdicts), expected, strict=True
    ):
        assert list(row[:2]) == revision and (row.verdict == "too_short") == too_short
        if row.verdict == "duplicate":
            assert row[3:] in matches
        else:
            assert row[3:] == (None, None) and 1 not in dict(matches).values()
            false_negatives += bool(matches)
    duplicate_count = sum(bool(row[-1]) for row in expected)
    assert duplicate_count and false_negatives <= math.ceil(0.05 * duplicate_count)


def run_duplicate_screening(spark, rows: list[tuple]) -> tuple[dict, int]:
    """Return the matches keyed by item ID and the number of candidate pairs compared."""
    items_df = materialize(create_df(spark, ITEMS_SCHEMA, rows))
    candidate_counts = []
    lsh_entries_df = materialize(build_lsh_entries(items_df))

    def fetch_items(candidates_df):
        candidate_counts.append(candidates_df.count())
        return items_df

    matches = find_earlier_duplicates(
        items_df, lsh_entries_df, lsh_entries_df, fetch_items, 0.7
    ).collect()
    return {row.id: row[1:] for row in matches}, sum(candidate_counts)


def test_screens_sample_cases_and_writes_duplicates_for_review(
    spark, sample_dir, out_dir
):
    verdicts = case_intake_screening(spark, sample_dir, out_dir).collect()
    assert_verdicts_valid(verdicts, sample_dir)
    review_rows = spark.read.parquet(f"{out_dir}/review").drop("batch").collect()
    assert_same_rows(
        review_rows, [row for row in verdicts if row.verdict == "duplicate"]
    )


def test_screening_is_idempotent_across_crashes_and_redelivery(
    spark, awkward_dir, tmp_path
):
    revisions = pq.read_table(f"{awkward_dir}/case_revisions.parquet")
    revisions = revisions.sort_by(
        [("received_at", "ascending"), ("revision_id", "ascending")]
    )
    inbox = tmp_path / "inbox"
    out_dir = tmp_path / "out"
    verdicts = []
    inbox.mkdir()
    for end in (0, 90, 170, len(revisions)):
        if end:
            pq.write_table(revisions[:end], inbox / f"{end}.parquet")
        if end == len(revisions):
            simulate_partial_commit(out_dir, delete_last_commit(out_dir))
        previous_verdicts = verdicts
        verdicts = case_intake_screening(spark, "", str(out_dir), str(inbox)).collect()
        assert set(previous_verdicts) <= set(verdicts)
    assert_verdicts_valid(verdicts, awkward_dir)


def test_batch_reads_only_shingle_partitions_with_candidates(spark, tmp_path, out_dir):
    def make_revision(revision_id: int, day: int, body: str) -> dict:
        key_fields = {"revision_id": revision_id, "case_path": f"{revision_id}.md"}
        return {**key_fields, "changed_at": at(days=day), "body": body}

    inbox = tmp_path / "inbox"
    first_batch = [
        make_revision(1, 0, "a b c d e f"),
        make_revision(2, 1, "时钟不同步 again"),
    ]
    write_parquet_file(inbox / "1.parquet", "case_revisions", first_batch)
    case_intake_screening(spark, "", out_dir, str(inbox))
    corrupt_parquet_files(inbox)
    corrupt_parquet_files(Path(out_dir, "shingles", f"day={at().date()}"))
    write_parquet_file(
        inbox / "2.parquet",
        "case_revisions",
        [make_revision(3, 2, "时钟，不同步: AGAIN")],
    )
    verdicts = case_intake_screening(spark, "", out_dir, str(inbox)).collect()
    assert max(verdicts) == (3, "3.md", "duplicate", 2, 1.0)


def test_pairs_match_at_similarity_threshold_but_never_below(spark):
    rows = []
    for pair_id in range(1_000):
        overlap = 70 if pair_id % 2 else 69
        shingles = range(100 * pair_id, 100 * pair_id + 100)
        for side, item_shingles in enumerate((shingles[:85], shingles[85 - overlap :])):
            rows.append((2 * pair_id + side, side, side, list(item_shingles)))
    matches, _ = run_duplicate_screening(spark, rows)
    assert all(
        item_id % 4 == 3 and match == (item_id - 1, 0.7)
        for item_id, match in matches.items()
    )
    assert len(matches) >= 0.98 * 500


def test_many_duplicates_and_same_owner_revisions_need_few_comparisons(spark):
    rng = random.Random(0)

    def make_similar_shingles(start: int) -> list[int]:
        return sorted(
            [*rng.sample(range(start, start + 50), 48), rng.randrange(10**6, 10**9)]
        )

    duplicates = [(n, n, n, make_similar_shingles(0)) for n in range(700)]
    revisions = [(n, -1, n, make_similar_shingles(100)) for n in range(700, 1_400)]
    matches, comparison_count = run_duplicate_screening(spark, duplicates + revisions)
    assert set(matches) == set(range(1, 700))
    assert comparison_count < 15 * 700


def test_finds_match_despite_older_collisions_in_every_bucket(spark):
    # Each non-match shares about half the shingles; together they precede the match in every LSH band.
    rng, shingles = random.Random(0), range(100)
    non_matches = [(n, n, n, sorted(rng.sample(shingles, 55))) for n in range(200)]
    matches, _ = run_duplicate_screening(
        spark,
        [*non_matches, (200, 0, 200, [*shingles]), (201, 1, 201, [*shingles, 100])],
    )
    assert matches[201] == (200, 100 / 101) and 200 not in matches


def test_single_file_is_shingled_across_multiple_partitions(
    spark, monkeypatch, tmp_path, out_dir
):
    rows = [
        {"revision_id": n, "case_path": f"{n}.md", "body": f"a b c d {n}"}
        for n in range(50)
    ]
    write_parquet_file(tmp_path / "inbox" / "1.parquet", "case_revisions", rows)
    partition_counts = []
    original_append_new = intake.append_new

    def spy_append_new(items_df, *args):
        partition_counts.append(
            items_df.select(F.spark_partition_id()).distinct().count()
        )
        return original_append_new(items_df, *args)

    monkeypatch.setattr(intake, "append_new", spy_append_new)
    verdicts = case_intake_screening(
        spark, "", out_dir, str(tmp_path / "inbox")
    ).collect()
    assert [row.verdict for row in verdicts] == ["new"] * 50
    assert min(partition_counts) > 1
