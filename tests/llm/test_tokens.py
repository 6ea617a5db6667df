"""Test both encoders against the tokenizers library and verify the token store layout."""

import functools
import hashlib
import itertools
import json
import random
import struct
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from realmscope.llm import tokens
from tests.llm.corpora import documents, make_edge_case_rows, prose, sort_rows

# Boundary cases for the pre-tokenizer's word-splitting rule.
FRAGMENTS = [
    *(" ", "  ", "\n", "\r\n", "\t", "\xa0", " ", "\x85", "\x1c", "\x00"),
    *(
        "'",
        "s",
        "re",
        "ll",
        "'t",
        "'d",
        "'ve",
        "'S",
        "a",
        "aaaa",
        "the",
        "é",
        "é",
        "日本",
    ),
    *("1", "23", "½", "!", "=", "-" * 40, "😀", "<|endoftext|>", "<|", "endoftext|>"),
]


@pytest.fixture(scope="module")
def path() -> str:
    return tokens.default_tokenizer_path()


@pytest.fixture(scope="module")
def library(path) -> Tokenizer:
    return Tokenizer.from_file(path)


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(1)
    random_texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randrange(14))) for _ in range(3_000)
    ]
    long_word = "".join(rng.choices("abcde", k=5_000))
    return [*enumerate([*random_texts, long_word]), *make_edge_case_rows()]


def encode_token_ids(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def test_encoding_matches_library_and_round_trips(spark, path, library, rows):
    encoded_df = tokens.bpe_encode(documents(spark, rows), path, round_trip=True)
    expected = [
        (doc_id, encode_token_ids(library, text), text or "") for doc_id, text in rows
    ]
    assert list(map(tuple, encoded_df.collect())) == expected


def test_pair_is_compatible_iff_its_bytes_encode_to_same_pair(path):
    vocabulary = tokens.load_vocabulary(path)
    left, right = np.random.default_rng(0).integers(3_000, size=(2, 20_000))
    right[:3_000] = left[:3_000] = np.arange(3_000)
    token_bytes = vocabulary.spellings.take(vocabulary.ids).to_pylist()
    words = pa.array([token_bytes[a] + token_bytes[b] for a, b in zip(left, right)])
    merged, counts = tokens._merge_exactly(words, vocabulary.merges)
    encodings = np.split(merged, np.cumsum(counts)[:-1])
    expected = [
        encoding.tolist() == [a, b] for encoding, a, b in zip(encodings, left, right)
    ]
    assert (
        tokens._check_pair_compatibility(left, right, vocabulary).tolist() == expected
    )
    assert 0 < sum(expected) < len(expected)


def test_falls_back_to_exact_merge_only_when_speculation_fails(
    path, library, monkeypatch
):
    vocabulary = tokens.load_vocabulary(path)
    original_merge = tokens._merge_exactly
    merged_words = []

    def merge_spy(words, merges):
        merged_words.extend(words.to_pylist())
        return original_merge(words, merges)

    monkeypatch.setattr(tokens, "_merge_exactly", merge_spy)
    words = [
        " the",
        " tokenization",
        *(f" {word}" for word in set(prose(1, 200).split())),
    ]
    actual = tokens._encode_speculatively(
        pa.array(words, pa.large_binary()), vocabulary
    )
    assert actual.to_pylist() == [encode_token_ids(library, word) for word in words]
    assert 0 < len(merged_words) < len(words) and b" the" not in merged_words


def test_cached_words_are_not_reencoded_and_cache_is_bounded(path):
    vocabulary = tokens.load_vocabulary(path)
    cache = {}
    calls = []

    def encode_words(words: pa.Array) -> pa.ListArray:
        calls.append(words.to_pylist())
        return tokens._encode_speculatively(words, vocabulary)

    texts = pa.array(["one two three two", ""])
    first, second = (
        list(tokens._encode_texts(texts, [], encode_words, cache, 8)) for _ in range(2)
    )
    assert first == second and calls == [[b"one", b" two", b" three"], [b" three"]]


@pytest.mark.parametrize("memo_bytes", [1, 500, 1 << 20])
def test_encodes_cached_and_uncached_words_at_any_cache_size(path, library, memo_bytes):
    vocabulary = tokens.load_vocabulary(path)
    cache = {}
    encode_words = functools.partial(
        tokens._encode_speculatively, vocabulary=vocabulary
    )
    for texts in (
        ["", ""],
        [prose(n, 40) for n in range(9)],
        [""],
        [prose(3, 90), prose(20, 90)],
    ):
        chunks = tokens._encode_texts(
            pa.array(texts), [], encode_words, cache, memo_bytes
        )
        actual = [ids for _, chunk in chunks for ids in chunk.to_pylist()]
        assert actual == [encode_token_ids(library, text) for text in texts]


def test_decoding_skips_unknown_ids_and_replaces_invalid_utf8(spark, path, library):
    truncated_ids = encode_token_ids(library, "a😀")[:-1]
    encoded_rows = [
        (1, truncated_ids),
        (2, [64, 999_999, None, -1, 50256]),
        (3, []),
        (4, None),
    ]
    encoded_df = spark.createDataFrame(encoded_rows, "doc_id bigint, ids array<int>")
    assert dict(tokens.bpe_decode(encoded_df, path).collect()) == {
        1: library.decode(truncated_ids),
        2: "a<|endoftext|>",
        3: "",
        4: "",
    }


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []])
def test_decoding_handles_duplicates_long_arrays_extra_columns_and_empty_tables(
    spark, path, rows
):
    encoded_df = tokens.bpe_encode(documents(spark, rows), path, carry=["score"])
    assert [row.score for row in encoded_df.collect()] == ["extra"] * len(rows)
    decoded_df = tokens.bpe_decode(encoded_df.withColumn("text", F.lit("extra")), path)
    assert sort_rows(decoded_df.collect()) == sort_rows(
        (n, text or "") for n, text in rows
    )


def test_rejects_unsupported_tokenizer_config(path, tmp_path):
    config = json.loads(Path(path).read_text()) | {"normalizer": {"type": "Lowercase"}}
    (tmp_path / "lower.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="byte-level"):
        tokens.load_vocabulary(str(tmp_path / "lower.json"))


def test_token_store_contains_all_rows_ordered_by_doc_id(
    spark, path, library, rows, out_dir
):
    tokens.write_token_store(documents(spark, rows), out_dir, path)
    tiebreakers = {
        text: xxhash.xxh64_intdigest((text or "").encode(), 42) ^ 2**63
        for _, text in rows
    }
    sorted_rows = sorted(
        rows, key=lambda row: (row[0] is not None, row[0] or 0, tiebreakers[row[1]])
    )
    id_lists = [[*encode_token_ids(library, text), 2] for _, text in sorted_rows]
    starts = itertools.accumulate(map(len, id_lists), initial=0)
    expected = [
        (row[0], start, len(ids), ids)
        for row, start, ids in zip(sorted_rows, starts, id_lists)
    ]
    assert sort_rows(tokens.read_token_store(spark, out_dir).collect()) == sort_rows(
        expected
    )


def test_token_store_has_stripes_indexes_and_bloom_filters(spark, path, out_dir):
    docs_df = spark.range(120_000).select(
        (F.col("id") * 2).alias("doc_id"), F.hex("id").alias("text")
    )
    tokens.write_token_store(docs_df, out_dir, path, stripe_bytes=1 << 12)
    largest_file = max(
        Path(out_dir, "tokens").glob("*.orc"), key=lambda file: file.stat().st_size
    )
    orc = spark._jvm.org.apache.orc.OrcFile
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(largest_file))
    reader = orc.createReader(
        hadoop_path, orc.readerOptions(spark._jsc.hadoopConfiguration())
    )
    assert len(reader.getStripes()) > 1 and reader.getRowIndexStride() == 1_000
    footer = reader.rows().readStripeFooter(reader.getStripes()[0])
    column_id = reader.getSchema().findSubtype("doc_id").getId()
    stream_kinds = {
        s.getKind().name()
        for s in footer.getStreamsList()
        if s.getColumn() == column_id
    }
    assert {"ROW_INDEX", "BLOOM_FILTER_UTF8"} <= stream_kinds
    assert {column.getKind().name() for column in footer.getColumnsList()[1:]} == {
        "DIRECT_V2"
    }

    store_df = tokens.read_token_store(spark, out_dir)
    lookup_df = store_df.filter(F.col("doc_id").isin(70_000, 70_001))
    assert "In(doc_id" in lookup_df._jdf.queryExecution().executedPlan().toString()
    assert [row.doc_id for row in lookup_df.collect()] == [70_000]
    offsets = store_df.select("start", "n_tokens").orderBy("doc_id").toArrow()
    ends = np.cumsum(offsets["n_tokens"])
    assert np.array_equal(offsets["start"], ends - offsets["n_tokens"])


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_handles_empty_table_and_null_or_empty_text(spark, path, rows, out_dir):
    docs_df = documents(spark, rows)
    assert [row.ids for row in tokens.bpe_encode(docs_df, path).collect()] == [
        []
    ] * len(rows)
    tokens.write_token_store(docs_df, out_dir, path)
    stored_rows = tokens.read_token_store(spark, out_dir).collect()
    assert [row.ids for row in stored_rows] == [[2]] * len(rows)


def test_job_digests_match_library_token_ids(spark, sample_dir, library):
    docs = (
        pq.read_table(f"{sample_dir}/documents.parquet").sort_by("doc_id").to_pylist()
    )
    expected_round_trips = []
    expected_exports = []
    start = 0
    for doc in docs:
        ids = encode_token_ids(library, doc["text"])
        joined_ids, decoded = ",".join(map(str, ids)), library.decode(
            ids, skip_special_tokens=False
        )
        digests = [
            hashlib.sha256(text.encode()).hexdigest() for text in (joined_ids, decoded)
        ]
        expected_round_trips.append((doc["doc_id"], len(ids), *digests))
        checksum = zlib.crc32(struct.pack(f"<{len(ids) + 1}I", *ids, 2))
        expected_exports.append((doc["doc_id"], start, len(ids) + 1, checksum))
        start += len(ids) + 1
    assert sort_rows(tokens.bpe_round_trip(spark, sample_dir).collect()) == sort_rows(
        expected_round_trips
    )
    assert sort_rows(
        tokens.token_store_export(spark, sample_dir).collect()
    ) == sort_rows(expected_exports)
