"""Test sequence packing against a reference dot-product packer and by round-tripping token IDs."""

import zlib
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from realmscope.llm import packing
from realmscope.llm.packing import SequenceLimits
from realmscope.llm.tokens import default_tokenizer_path
from tests.llm.corpora import documents, make_edge_case_rows, prose


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_file(default_tokenizer_path())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def reference_dot_product_packing(
    demands: list[tuple], limits: SequenceLimits
) -> list[list[int]]:
    """Return the example indices packed into each sequence, computed with exact arithmetic."""
    weights = [
        Fraction(sum(column), limit**3) for column, limit in zip(zip(*demands), limits)
    ]
    pending = sorted(range(len(demands)), key=lambda n: -demands[n][0])
    sequences = []
    while pending:
        capacity = list(limits)
        sequences.append([])
        while candidates := [
            n for n in pending if all(map(int.__le__, demands[n], capacity))
        ]:
            best = max(
                candidates,
                key=lambda n: np.dot(np.multiply(weights, capacity), demands[n]),
            )
            capacity = [
                available - used for available, used in zip(capacity, demands[best])
            ]
            pending.remove(best)
            sequences[-1].append(best)
    return sequences


def group_and_validate_sequences(segments: list, limits: SequenceLimits) -> list[list]:
    """Group segments by sequence, asserting that they are contiguous and within all limits."""
    sequences = defaultdict(list)
    for segment in sorted(segments, key=lambda segment: segment.offset):
        assert segment.offset == sum(
            previous.length for previous in sequences[segment.sequence_id]
        )
        assert segment.length > 0
        sequences[segment.sequence_id].append(segment)
    for sequence in sequences.values():
        assert sum(segment.length for segment in sequence) <= limits.tokens
        assert sum(segment.loss_tokens for segment in sequence) <= limits.loss_tokens
        assert len(sequence) <= limits.segments
    return list(sequences.values())


@pytest.mark.parametrize(
    "limits",
    [
        SequenceLimits(211, 50, 97),
        SequenceLimits(211, 3, 211),
        SequenceLimits(401, 5, 131),
    ],
)
def test_unsplit_examples_match_reference_dot_product_packing(limits):
    prompt_lengths, answer_lengths = np.random.default_rng(0).integers(
        [[0], [1]], [[110], [90]], (2, 150)
    )
    plan = packing.plan_sequences(
        prompt_lengths + answer_lengths, prompt_lengths, limits, None
    )
    demands = [
        (p + a, 1, a) for p, a in zip(prompt_lengths.tolist(), answer_lengths.tolist())
    ]
    actual = [
        plan[plan[:, 3] == sequence, 0].tolist() for sequence in range(plan[-1, 3] + 1)
    ]
    assert actual == reference_dot_product_packing(demands, limits)


def test_packs_long_prompts_with_long_answers():
    # Packing by length alone would pair the two long prompts and need one sequence per long answer.
    lengths = np.array([50, 50, 48, 48])
    prompt_lengths = np.array([45, 45, 0, 0])
    plan = packing.plan_sequences(
        lengths, prompt_lengths, SequenceLimits(100, 8, 55), None
    )
    assert [sorted(plan[plan[:, 3] == n, 0]) for n in range(plan[-1, 3] + 1)] == [
        [0, 2],
        [1, 3],
    ]


def test_splits_poorly_fitting_examples_only_when_max_padding_is_set():
    lengths = np.full(90, 1_100)
    prompt_lengths = np.zeros(90, int)
    assert (
        packing.plan_sequences(lengths, prompt_lengths, SequenceLimits(), None)[-1, 3]
        + 1
        == 90
    )
    plan = packing.plan_sequences(lengths, prompt_lengths, SequenceLimits(), 16)
    assert np.bincount(plan[:, 3], plan[:, 2])[:-1].min() >= 2_048 - 16
    assert np.bincount(plan[:, 0], plan[:, 2]).tolist() == lengths.tolist()


@pytest.mark.parametrize("max_padding", [None, 0])
def test_packs_each_token_of_edge_case_rows_once_with_correct_loss_mask(
    spark, monkeypatch, out_dir, encode, max_padding
):
    monkeypatch.setattr(packing, "POOL_EXAMPLES", 40)
    text_rows = [*make_edge_case_rows(), *((n, prose(n, n % 23)) for n in range(400))]
    # Reuse the ``lang`` column as the prompt.
    prompts = [None, "", prose(1, 4), prose(2, 15), prose(3, 150)]
    rows = [(*row, prompts[n % len(prompts)]) for n, row in enumerate(text_rows)]
    limits = SequenceLimits(256, 5, 160)
    tokenizer_path = default_tokenizer_path()
    docs = documents(spark, rows)
    packing.pack_documents(
        docs, out_dir, tokenizer_path, limits, F.col("lang"), max_padding
    )
    segments_df = packing.read_pieces(spark, out_dir)
    segments = segments_df.collect()

    expected, expected_unsplit = Counter(), Counter()
    for doc_id, text, prompt in rows:
        prompt_ids, answer_ids = encode(prompt), [*encode(text), 1]
        size = len(prompt_ids + answer_ids)
        expected.update(
            (doc_id, size, n, i, n >= len(prompt_ids))
            for n, i in enumerate(prompt_ids + answer_ids)
        )
        expected_unsplit[doc_id] += (
            size <= limits.tokens and len(answer_ids) <= limits.loss_tokens
        )
    assert expected == Counter(
        (
            row.doc_id,
            row.doc_tokens,
            row.start + n,
            i,
            n >= row.length - row.loss_tokens,
        )
        for row in segments
        for n, i in enumerate(row.ids)
    )
    if max_padding is None:
        assert (
            Counter(row.doc_id for row in segments if row.length == row.doc_tokens)
            == +expected_unsplit
        )

    assembled = {
        row[0]: row[1:]
        for row in packing.assemble_sequences(segments_df, limits).collect()
    }
    for sequence in group_and_validate_sequences(segments, limits):
        ids = [i for row in sequence for i in row.ids]
        loss_mask = [
            n >= row.length - row.loss_tokens
            for row in sequence
            for n in range(row.length)
        ]
        padding = [0] * (0 if len(ids).bit_count() == 1 else limits.tokens - len(ids))
        lengths = [row.length for row in sequence]
        assert assembled.pop(sequence[0].sequence_id) == (
            ids + padding,
            loss_mask + padding,
            lengths,
        )
    assert not assembled


def test_merges_remainders_from_multiple_tasks_into_one_sequence(
    spark, monkeypatch, out_dir
):
    monkeypatch.setattr(packing, "POOL_EXAMPLES", 7)
    docs = documents(spark, [(n, prose(n, 3)) for n in range(40)]).repartition(12)
    packing.pack_documents(docs, out_dir, default_tokenizer_path())
    [sequence] = group_and_validate_sequences(
        packing.read_pieces(spark, out_dir).collect(), SequenceLimits()
    )
    assert sorted(segment.doc_id for segment in sequence) == list(range(40))


def test_rejects_zero_capacity_and_writes_empty_output_for_empty_input(spark, out_dir):
    docs = documents(spark, [])
    with pytest.raises(ValueError, match="room"):
        packing.pack_documents(
            docs, out_dir, default_tokenizer_path(), SequenceLimits(loss_tokens=0)
        )
    packing.pack_documents(docs, out_dir, default_tokenizer_path())
    assert packing.read_pieces(spark, out_dir).collect() == []


def test_job_packs_every_document_with_low_padding_overhead(spark, sample_dir, encode):
    rows = pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    tokens_by_doc = {
        row["doc_id"]: np.array([*encode(row["text"]), 1], "<u4") for row in rows
    }
    segments = packing.packed_documents(spark, sample_dir).collect()
    packed_counts = Counter()
    for segment in sorted(segments):
        token_ids = tokens_by_doc[segment.doc_id]
        assert (segment.start, segment.doc_tokens) == (
            packed_counts[segment.doc_id],
            len(token_ids),
        )
        assert segment.ids_crc32 == zlib.crc32(
            token_ids[segment.start : segment.start + segment.length]
        )
        packed_counts[segment.doc_id] += segment.length
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }
    assert packed_counts.total() > 0.995 * 2_048 * len(
        group_and_validate_sequences(segments, SequenceLimits())
    )
