"""Test repeated-passage and long-match removal against brute-force references."""

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from realmscope.llm import repeats
from realmscope.llm.arrays import to_byte_buffer
from tests.llm.corpora import documents, make_edge_case_rows, prose, sort_rows


def reference_remove_passages(rows: list[tuple], window: int) -> list[tuple]:
    docs = [(doc_id, (text or "").encode().split()) for doc_id, text in rows]
    first_doc_ids, result = {}, []
    for doc_id, words in sorted(
        docs, key=lambda doc: math.inf if doc[0] is None else doc[0]
    ):
        removal_mask = [False] * len(words)
        for start in range(len(words) - window + 1):
            if (
                first_doc_ids.setdefault(tuple(words[start : start + window]), doc_id)
                != doc_id
            ):
                removal_mask[start : start + window] = [True] * window
        kept_bytes = b" ".join(
            word for word, is_removed in zip(words, removal_mask) if not is_removed
        )
        result.append((doc_id, len(words), sum(removal_mask), kept_bytes.decode()))
    return result


def reference_remove_matches(rows: list[tuple], length: int) -> list[tuple]:
    docs = [
        (n, text if isinstance(text, bytes) else (text or "").encode())
        for n, text in rows
    ]
    window_counts = Counter(
        text[n : n + length] for _, text in docs for n in range(len(text) - length + 1)
    )
    result = []
    for doc_id, text in docs:
        removal_mask = bytearray(len(text))
        for start in range(len(text) - length + 1):
            if window_counts[text[start : start + length]] > 1:
                removal_mask[start : start + length] = b"\1" * length
        spans = [match.span() for match in re.finditer(b"\1+", removal_mask)]
        kept_bytes = bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )
        result.append((doc_id, len(text), spans, kept_bytes))
    return result


def make_repetitive_rows() -> list[tuple]:
    """Build rows with boilerplate, near-duplicates, overlapping excerpts and periodic text."""
    rng = random.Random(3)
    boilerplate = prose(1, 80)
    words = prose(2, 300).split()
    texts = [
        f"{prose(10 + n, 40)} {boilerplate}\n{prose(50 + n, 40)}" for n in range(30)
    ]
    texts += [
        " ".join([*words[:n], "édit", *words[n + 1 :]]) for n in range(5, 300, 23)
    ]
    texts += [
        " \n ".join(words[n : n + size]) for n, size in ((0, 49), (60, 50), (120, 51))
    ]
    texts += [
        "ha " * 700,
        "ha " * 60,
        "to and fro " * 90,
        f"{prose(4, 70)} {prose(4, 70)}",
    ]
    texts += [
        f"{prose(n, 30)} {(prose(n + 1, 5) * 40)[:470]}." for n in range(100, 120, 2)
    ]
    passage_words = prose(5, 90).split()
    texts += [
        " ".join(passage_words),
        " ".join(passage_words[:45]),
        " ".join(passage_words[45:]),
    ]
    digits = "".join(rng.choices("0123456789", k=1_200))
    texts += [digits, f"<{digits[:399]}>", f"<{digits[500:900]}>"]
    ids = rng.sample(range(1_000), len(texts))
    return [*zip(ids, texts), *make_edge_case_rows()]


@pytest.mark.parametrize("window, crowded_segments", [(50, 1_000), (50, 3), (4, 20)])
def test_passages_match_brute_force(spark, window, crowded_segments):
    rows = make_repetitive_rows()
    result_df = repeats.remove_repeated_passages(
        documents(spark, rows), window, crowded_segments
    )
    assert sort_rows(result_df.drop("spans").collect()) == sort_rows(
        reference_remove_passages(rows, window)
    )


@pytest.mark.parametrize(
    "length, crowded_segments", [(400, 1_000), (400, 3), (30, 1_000)]
)
def test_long_matches_match_brute_force(spark, length, crowded_segments):
    rows = make_repetitive_rows()
    result_rows = repeats.remove_long_matches(
        documents(spark, rows), length, crowded_segments
    ).collect()
    actual = [
        (*row[:2], list(map(tuple, row.spans)), bytes(row.kept_bytes))
        for row in result_rows
    ]
    assert sort_rows(actual) == sort_rows(reference_remove_matches(rows, length))


def test_whitespace_variants_of_passage_do_not_skew_shards(spark, monkeypatch):
    original_locate = repeats._locate_passages
    max_segments = repeats.SEGMENTS_PER_SHARD + 10

    def locate_with_size_check(shard, window):
        if len(shard) > max_segments:
            raise ValueError(f"a shard of {len(shard)} segments")
        return original_locate(shard, window)

    monkeypatch.setattr(repeats, "_locate_passages", locate_with_size_check)
    rng = random.Random(4)
    separators = [" ", "  ", "\t", "\n", "\r\n", "\x0b", "\x0c"]
    words = [*prose(6, 8).split(), "là", "non\xa0stop", "x\x85y"]
    texts = [
        "".join(word + rng.choice(separators) for word in words) for _ in range(400)
    ]
    rows = [*zip(rng.sample(range(1_000), 399), texts), (None, texts[-1])]
    result_df = repeats.remove_repeated_passages(
        documents(spark, rows), 10, crowded_segments=10
    )
    assert sort_rows(result_df.drop("spans").collect()) == sort_rows(
        reference_remove_passages(rows, 10)
    )


def test_removed_span_references_first_document_containing_it(spark):
    docs_df = documents(spark, [(7, "a b c"), (8, "é  a\tb c z"), (9, "a b c")])
    rows_by_id = {
        row.doc_id: row
        for row in repeats.remove_repeated_passages(docs_df, 3).collect()
    }
    assert (rows_by_id[7].spans, rows_by_id[7].kept_text) == ([], "a b c")
    assert (rows_by_id[8].spans, rows_by_id[8].kept_text) == ([(4, 9, 7)], "é z")
    assert (rows_by_id[9].spans, rows_by_id[9].kept_text) == ([(0, 5, 7)], "")


@pytest.mark.parametrize("seed", range(30))
def test_matching_statistics_equal_longest_repeated_prefix_lengths(seed):
    rng = random.Random(seed)
    alphabet = b"\x00\xffa"[: seed % 3 + 1]
    texts = [
        bytes(rng.choices(alphabet, k=rng.randint(1, 40))) for _ in range(seed % 5 + 1)
    ]
    suffixes = [text[start:] for text in texts for start in range(len(text))]
    prefix_counts = Counter(
        suffix[:n] for suffix in suffixes for n in range(1, len(suffix) + 1)
    )
    expected = [
        sum(prefix_counts[s[:n]] > 1 for n in range(1, len(s) + 1)) for s in suffixes
    ]
    index = repeats.build_run_length_index(pa.array(texts))
    assert (
        repeats.compute_matching_statistics(
            index, to_byte_buffer(pa.array(texts))[1]
        ).tolist()
        == expected
    )


@pytest.mark.parametrize(
    "text",
    [b"", b" " * 300, b"ab " * 100, bytes(range(256)) * 3, (prose(1, 40) * 4).encode()],
    ids=["empty", "one symbol", "one phrase", "long phrases", "prose"],
)
def test_phrase_based_suffix_array_matches_naive_sort(text):
    symbols = [*(byte + 1 for byte in text), 0]
    lookahead = np.lib.stride_tricks.sliding_window_view(np.array(symbols + [0] * 6), 7)
    suffix_array = repeats._build_suffix_array(
        np.array(symbols), lookahead @ 512 ** np.arange(6, -1, -1), 9
    )
    assert suffix_array.tolist() == sorted(
        range(len(symbols)), key=lambda start: symbols[start:]
    )


@pytest.mark.parametrize("greatest", [7, 2**61 - 1, 2**61])
def test_sorts_keys_with_and_without_index_bit_packing(greatest):
    keys, order = repeats._sort_with_indices(np.array([5, greatest, 0]))
    assert (keys.tolist(), order.tolist()) == ([0, 5, greatest], [2, 0, 1])


def test_index_size_scales_with_distinct_content_not_text_length():
    single_index, repeated_index = (
        repeats.build_run_length_index(pa.array([prose(1, 200)] * n)) for n in (1, 50)
    )
    assert len(repeated_index.first_rows) < len(single_index.first_rows) + 50


def test_segments_cover_each_window_once_and_equal_windows_share_anchor(monkeypatch):
    monkeypatch.setattr(repeats, "HASHED_AT_ONCE", 37)
    symbols = np.random.default_rng(0).integers(2, size=3_000)
    symbols[1_000:1_200], offsets = 0, np.array([0, 0, 5, 17, 900, 900, 2_995, 3_000])
    anchors, covered_starts = {}, []
    for text_idx, start, end, anchor in zip(
        *repeats._build_anchored_segments(symbols, offsets, 12, 4)
    ):
        assert end - start <= 20
        for pos in range(offsets[text_idx] + start, offsets[text_idx] + end - 11):
            assert (
                anchors.setdefault(symbols[pos : pos + 12].tobytes(), anchor) == anchor
            )
            covered_starts.append(pos)
    assert covered_starts == [5, *range(17, 889), *range(900, 2_984)]


@pytest.mark.parametrize("hashed_at_once", [5, 1_000])
def test_anchor_of_repeated_window_has_multiple_segments(monkeypatch, hashed_at_once):
    monkeypatch.setattr(repeats, "HASHED_AT_ONCE", hashed_at_once)
    rng = np.random.default_rng(0)
    for _ in range(500):
        symbols, offsets = rng.integers(256, size=60), np.array([0, 20, 60])
        repeat_start = rng.integers(15, 35)
        period = rng.integers(1, 8)
        symbols[repeat_start : repeat_start + 14 + period] = np.resize(
            symbols[:period], 14 + period
        )
        segments = repeats._build_anchored_segments(symbols, offsets, 12, 4)
        window_counts = Counter(
            (symbols[pos : pos + 12].tobytes(), anchor)
            for text_idx, start, end, anchor in zip(*segments)
            for pos in range(offsets[text_idx] + start, offsets[text_idx] + end - 11)
        )
        assert all(
            sum(segments.labels == key[1]) > 1
            for key, n in window_counts.items()
            if n > 1
        )


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_table_and_null_text(spark, rows):
    docs_df = documents(spark, rows)
    assert repeats.remove_repeated_passages(docs_df).collect() == [
        (1, 0, 0, "", [])
    ] * len(rows)
    assert repeats.remove_long_matches(docs_df).collect() == [(1, 0, [], b"")] * len(
        rows
    )
    audited_df = repeats.remove_long_matches(docs_df, audit_bytes=9)
    assert audited_df.collect() == [(1, 0, [], b"", 0)] * len(rows)


def test_jobs_match_brute_force(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    table = pq.read_table(f"{data_dir}/documents.parquet")
    rows = list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
    expected_passages = [
        (*counts, hashlib.sha256(kept_text.encode()).hexdigest())
        for *counts, kept_text in reference_remove_passages(rows, 50)
    ]
    assert sort_rows(repeats.repeated_passages(spark, data_dir).collect()) == sort_rows(
        expected_passages
    )
    first_pass = sorted(reference_remove_matches(rows, 400))
    expected_matches = []
    audit_pass = sorted(
        reference_remove_matches(
            [(doc_id, kept_bytes) for doc_id, _, _, kept_bytes in first_pass], 250
        )
    )
    for (doc_id, size, spans, kept_bytes), (*_, unique_bytes) in zip(
        first_pass, audit_pass
    ):
        removal_stats = (
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        audit_stats = (
            len(kept_bytes) - len(unique_bytes),
            (size - len(unique_bytes)) / size,
        )
        expected_matches.append((doc_id, size, *removal_stats, *audit_stats))
    assert any(row[-2] for row in expected_matches)
    assert sort_rows(repeats.long_matches(spark, data_dir).collect()) == sort_rows(
        expected_matches
    )
