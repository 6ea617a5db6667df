"""Test source mixing against a sequential earliest-deadline-first (EDF) scheduler."""

import itertools
import re
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from realmscope.llm import mixing
from tests.llm.corpora import documents, make_edge_case_rows, sort_rows


def reference_edf_schedule(weights: dict[str, int], num_slots: int) -> list[tuple]:
    """Return the (source, block index, release time, deadline) scheduled in each slot."""
    period = sum(weights.values())
    block_counts = Counter()
    schedule = []
    for slot in range(num_slots):
        deadline, source, release = min(
            (-(-(block_counts[source] + 1) * period // weight), source, release)
            for source, weight in weights.items()
            if (release := block_counts[source] * period // weight) <= slot
        )
        schedule.append((source, block_counts[source], release, deadline))
        block_counts[source] += 1
    return schedule


# In the first case, sorting by deadline alone would put "a" eight blocks ahead of its target share.
@pytest.mark.parametrize(
    "weights",
    [{"a": 16} | dict.fromkeys("bcdefghijklmnopq", 1), {"a": 50, "b": 34, "c": 16}],
)
def test_schedule_matches_sequential_edf_with_lag_under_one_block(spark, weights):
    sources = [
        source for source, weight in weights.items() for _ in range(9 * weight + 5)
    ]
    docs = documents(
        spark, [(n, "same", None, source) for n, source in enumerate(sources)]
    )
    result = mixing.build_pfair_schedule(docs, weights, block_docs=2).collect()
    expected = reference_edf_schedule(weights, 2 * len(sources))
    blocks = Counter((row.doc.source, row.block) for row in result)
    end_slot = next(
        slot for slot, entry in enumerate(expected) if entry[:2] not in blocks
    )
    assert (
        len({(row.doc.source, row.rank) for row in result})
        == len(result)
        == len(sources)
    )
    for row in result:
        assert (row.doc.source, row.block, row.release, row.deadline) == expected[
            row.slot
        ]
        assert row.release <= row.slot < row.deadline and row.block == row.rank // 2
        assert row.in_mix == (row.slot < end_slot)

    block_counts = Counter()
    period = sum(weights.values())
    for slot, source in sorted(
        {(row.slot, row.doc.source) for row in result if row.in_mix}
    ):
        block_counts[source] += 1
        for other_source, weight in weights.items():
            assert (
                abs(block_counts[other_source] - Fraction(weight * (slot + 1), period))
                < 1
            )


def test_schedules_edge_case_rows_without_python_udfs_regardless_of_partitioning(spark):
    sources = ["a", "b", None, "unnamed", "unwanted"]
    rows = [
        (*row, None, sources[n % 5]) for n, row in enumerate(make_edge_case_rows() * 2)
    ]
    weights = {"a": 2, "b": 1, None: 2, "unwanted": 0}
    docs = documents(spark, rows)
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "1")
    schedule_df = mixing.build_pfair_schedule(docs, weights, 1)
    result = schedule_df.collect()
    assert sort_rows(row.doc for row in result) == sort_rows(docs.collect())
    assert all((row.slot is None) == (row.doc.source == "unwanted") for row in result)
    slots = [row.slot for row in result if row.slot is not None]
    assert len(set(slots)) == len(slots)
    single_partition_df = mixing.build_pfair_schedule(
        documents(session, rows[::-1], 1), weights, 1
    )
    assert sort_rows(single_partition_df.collect()) == sort_rows(result)
    plan = schedule_df._jdf.queryExecution().executedPlan().toString()
    assert not any(
        operator in plan for operator in ("EvalPython", "InArrow", "InPandas")
    )


def test_mix_ends_at_first_slot_of_empty_weighted_source(spark):
    docs = documents(spark, [(n, "text", None, "a") for n in range(9)])
    mixed_df = mixing.build_pfair_schedule(docs, {"a": 3, "missing": 1}, 1).where(
        F.col("in_mix")
    )
    assert sorted(row.slot for row in mixed_df.collect()) == [0, 1, 2]


def test_caps_dominant_source_and_preserves_small_source_weights(spark):
    sources = (
        ["hot"] * 700
        + ["a"] * 100
        + ["b"] * 50
        + [f"tiny{n}" for n in range(149)]
        + [None]
    )
    docs = documents(
        spark, [(n, "text", None, source) for n, source in enumerate(sources)]
    )
    weights_df = mixing.compute_capped_weights(docs, max_share=0.2, block_docs=1)
    small_source_weights = {source or "": 1 for source in sources[850:]}
    assert dict(weights_df.collect()) == {
        "hot": 200,
        "a": 100,
        "b": 50,
        **small_source_weights,
    }
    mixed_df = mixing.build_pfair_schedule(docs, weights_df, 1).where(F.col("in_mix"))
    counts = dict(mixed_df.groupBy("doc.source").count().collect())
    assert (counts["a"], counts["b"], len(counts)) == (100, 50, 153)
    assert abs(counts["hot"] - 200) <= 1


@pytest.mark.parametrize("hot", ["hot", None])
def test_caps_dominant_source_and_retains_all_long_tail_rows(spark, hot):
    sources = [hot] * 2_000 + [f"tiny{n}" for n in range(2_000)] * 2
    docs = documents(
        spark, [(n, "text", None, source) for n, source in enumerate(sources)]
    )
    mixed_df = mixing.build_pfair_schedule(
        docs, mixing.compute_capped_weights(docs)
    ).where(F.col("in_mix"))
    counts = dict(mixed_df.groupBy("doc.source").count().collect())
    assert abs(counts.pop(hot) - 600) <= mixing.DOCS_PER_BLOCK
    assert counts == {f"tiny{n}": 2 for n in range(2_000)}


@pytest.mark.parametrize("hot_rows", [0, 9_000])
def test_retains_all_rows_from_many_unevenly_sized_sources(spark, hot_rows):
    sizes = {f"source{n}": 15 + n % 31 for n in range(600)}
    sources = [*Counter(sizes).elements(), *["hot"] * hot_rows]
    docs = documents(
        spark, [(n, "text", None, source) for n, source in enumerate(sources)]
    )
    schedule_df = mixing.build_pfair_schedule(docs, mixing.compute_capped_weights(docs))
    mixed_rows = schedule_df.where(F.col("in_mix")).collect()
    counts = Counter(row.doc.source for row in mixed_rows)
    assert counts.pop("hot", 0) == pytest.approx(
        min(hot_rows, len(sources) / 10), rel=0.01
    )
    assert counts == sizes
    assert all(row.release <= row.slot < row.deadline for row in mixed_rows)
    blocks = {(row.slot, row.doc.source, row.block) for row in mixed_rows}
    assert sorted(slot for slot, _, _ in blocks) == list(range(len(blocks)))


def test_lag_stays_under_one_block_with_thousands_of_small_sources(spark):
    sizes = {f"small{n}": 1 + n % 8 for n in range(3_000)} | {"large": 6_500}
    docs = documents(
        spark, [(n, "text", None, s) for n, s in enumerate(Counter(sizes).elements())]
    )
    result = mixing.build_pfair_schedule(
        docs, mixing.compute_capped_weights(docs, 1, 1), 1
    ).collect()
    assert sorted(row.slot for row in result if row.in_mix) == list(range(20_000))
    # A source's lag peaks just before each of its slots, and its lead peaks just after.
    for row in result:
        share = Fraction(sizes[row.doc.source], 20_000)
        assert row.target_share == float(share)
        assert (
            share * row.slot - row.block < 1
            and row.block + 1 - share * (row.slot + 1) < 1
        )


def test_few_uneven_sources_are_downsampled_only_with_explicit_weights(spark, tmp_path):
    sources = Counter(a=600, b=300, c=100).elements()
    docs = documents(
        spark, [(n, "text", None, source) for n, source in enumerate(sources)]
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    # Large weights, such as token counts, produce a period far longer than the mix.
    even_weights = {"a": 10**15 + 2, "b": 10**15 + 1, "c": 10**15}
    for weights, expected_counts in (
        (None, [600, 300, 100]),
        (even_weights, [104, 104, 100]),
    ):
        mixed_df = mixing.source_mix(spark, str(tmp_path), weights).where(
            F.col("in_mix")
        )
        assert dict(mixed_df.groupBy("source").count().collect()) == dict(
            zip("abc", expected_counts)
        )


@pytest.mark.parametrize("weight", [-1, 0.5])
def test_rejects_negative_or_fractional_weights(spark, weight):
    with pytest.raises(PySparkException, match="whole numbers"):
        mixing.build_pfair_schedule(
            documents(spark, [(1, "text", None, "a")]), {"a": weight}
        )


def test_long_period_is_not_broadcast_and_documents_are_shuffled_once(
    spark, monkeypatch
):
    # Only the query plan matters here, so truncate the period table to an easily broadcast size.
    original_fn = mixing.schedule_turns
    monkeypatch.setattr(
        mixing,
        "schedule_turns",
        lambda streams_df, period, _: original_fn(streams_df, period, 2),
    )
    docs = documents(
        spark, [(n, "text", None, source) for n, source in enumerate("aab")]
    )
    schedule_df = mixing.build_pfair_schedule(docs, {"a": 9_999_999, "b": 1})
    plan = schedule_df._jdf.queryExecution().executedPlan().toString().splitlines()
    joins = [line for line in plan if re.search(r"Join \[[^]]*(turn|lot_range)#", line)]
    assert len(joins) == 2 and all("SortMergeJoin" in line for line in joins)
    lines_above_docs_scan = itertools.takewhile(lambda line: "Scan" not in line, plan)
    assert sum("Exchange" in line for line in lines_above_docs_scan) == 1


@pytest.mark.parametrize(
    "weights, span_bits",
    [
        ([16] + [1] * 16, 0),
        ([1 + n**3 % 97 for n in range(60)] + [700, 1, 2], 3),
        ([15_013, 7_001, 997, 31, 3, 1, 1], mixing.SPAN_BITS),
    ],
)
def test_independently_scheduled_spans_match_sequential_edf(
    spark, monkeypatch, weights, span_bits
):
    monkeypatch.setattr(mixing, "SPAN_BITS", span_bits)
    streams_df = spark.createDataFrame(enumerate(weights), "stream int, weight bigint")
    actual = sorted(
        (row.phase, (row.stream, row.turn, row.release, row.deadline))
        for row in mixing.schedule_turns(
            streams_df, sum(weights), sum(weights)
        ).collect()
    )
    assert actual == list(
        enumerate(reference_edf_schedule(dict(enumerate(weights)), sum(weights)))
    )


@pytest.mark.parametrize("rows", [[], [(1, "no source")]])
def test_handles_empty_input_and_null_sources(spark, rows):
    docs = documents(spark, rows)
    result = mixing.build_pfair_schedule(
        docs, mixing.compute_capped_weights(docs)
    ).collect()
    assert [(row.slot, row.in_mix) for row in result] == [(0, True)] * len(rows)


def test_job_schedules_every_document(spark, sample_dir):
    result = mixing.source_mix(spark, sample_dir).collect()
    input_rows = (
        spark.read.parquet(f"{sample_dir}/documents.parquet").select("doc_id").collect()
    )
    assert sorted(row.doc_id for row in result) == sorted(
        row.doc_id for row in input_rows
    )
    slots = {row.slot for row in result if row.in_mix}
    assert slots == set(range(len(slots)))
