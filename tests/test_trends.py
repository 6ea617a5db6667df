"""Test memory leak detection across process restarts and step changes in memory usage."""

from realmscope.operators import timelines, trends
from realmscope.plans.metrics import leaks_across_restarts
from tests.building import at, write_tables
from tests.comparing import assert_matches_sql, assert_same_rows, load_reference_sql


def test_detects_leak_in_sawtooth_but_not_in_single_step_change(spark, tmp_path):
    memory_patterns = {
        "sawtooth": lambda scrape: 10.0 * (scrape % 32),
        "step": lambda scrape: 900.0 * (scrape >= 48),
        # The memory drop is too small to signal a restart, so only the crashes (up=0) reveal it.
        "crashing": lambda scrape: 2.0 * (scrape % 24) if scrape % 24 else None,
    }
    samples = []
    for name, pattern in memory_patterns.items():
        for scrape in range(96):
            off_heap, base_sample = pattern(scrape), {
                "component": name,
                "ts": at(minutes=15 * scrape),
            }
            is_up = off_heap is not None
            readings = (
                {"heap_mb": 50.0, "rss_mb": 50 + off_heap} if is_up else {"up": 0.0}
            )
            samples += [
                {**base_sample, "metric": m, "reading": mb}
                for m, mb in readings.items()
            ]
    result = leaks_across_restarts(
        spark, write_tables(tmp_path, metric_samples=samples)
    )

    def count_pairs(num_points: int) -> int:
        return sum(num_points - lag for lag in range(4, 17))

    assert_same_rows(
        result.drop("host_id").collect(),
        [
            ("sawtooth", 96, 3, 3 * count_pairs(32), 40.0, True),
            ("step", 96, 1, count_pairs(96), 0.0, False),
            ("crashing", 92, 4, 4 * count_pairs(23), 8.0, True),
        ],
    )


def test_tiling_skewed_processes_matches_reference_sql(spark, monkeypatch, awkward_dir):
    monkeypatch.setattr(timelines, "MIN_SLICE_ROWS", 8)
    monkeypatch.setattr(trends, "TILE_POINTS", 4)
    result = leaks_across_restarts(spark, awkward_dir, max_process_rows=20)
    assert_matches_sql(result, load_reference_sql(leaks_across_restarts), awkward_dir)
