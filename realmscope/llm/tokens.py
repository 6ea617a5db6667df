"""Byte-level BPE encoding and decoding, and an ORC-backed store of token ids.

Both encoders pre-tokenize a batch of texts into words and encode each distinct word once.
:func:`bpe_encode` uses speculative encoding with verification; :func:`write_token_store` uses the
``tokenizers`` library. Both produce the same ids.
"""

import functools
import heapq
import itertools
import json
import os
import re
import zlib
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from realmscope.llm.arrays import (
    classify_characters,
    from_byte_buffer,
    slice_by_bytes,
    to_byte_buffer,
    lengths_to_offsets,
    concat_ranges,
    find_run_starts,
)
from realmscope.sources.storage import get_job_dir

TOKENIZER_FILE = "byte_bpe_50k.json"
EOS_TOKEN_ID = 2

# Process text and words in chunks that fit in the CPU cache.
CHUNK_BYTES = 1 << 18
WORD_BATCH_SIZE = 1 << 13
# Per-worker word cache sizes. The library encoder is slower, so it gets a larger cache.
BPE_CACHE_BYTES = 2 << 20
LIBRARY_CACHE_BYTES = 12 << 20
# Vectorized operations process all words in lockstep, which is inefficient above this length.
SHORT_WORD_BYTES = 64

LETTER, DIGIT, SYMBOL, BLANK = range(4)
# Contraction suffixes (after the apostrophe) that byte-level tokenizers treat as separate words.
CONTRACTIONS = [b"s", b"t", b"re", b"ve", b"m", b"ll", b"d"]
NO_MERGE = np.iinfo(np.int32).max

ORC_OPTIONS = {
    "compression": "zstd",
    # Format 0.12 stores integers with run-length encoding v2 (RLEv2).
    "orc.write.format": "0.12",
    "orc.create.index": "true",
    "orc.row.index.stride": "1000",
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
}
STRIPE_BYTES = 32 << 20
TOKEN_STORE_SCHEMA = (
    "part int, doc_id bigint, offset bigint, n_tokens bigint, ids array<int>"
)


class Vocabulary(NamedTuple):
    """Array-based byte-level BPE vocabulary. Tokens 0-255 are bytes; each merge adds the next."""

    ids: np.ndarray  # tokenizer id of each token
    left: np.ndarray  # left and right tokens that each token was merged from
    right: np.ndarray
    merges: pd.Index  # left << 32 | right, ordered by rank
    trie_edges: pd.Index  # node << 8 | byte; edge n leads to node n + 1
    trie_tokens: np.ndarray  # token that ends at each node, or -1
    special_ids: dict[bytes, int]
    spellings: pa.LargeBinaryArray  # byte sequence of each id


def default_tokenizer_path() -> str:
    """Return the path of the 50k byte-level tokenizer in the ``TOKENIZER_DIR`` directory."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def _read_tokenizer_config(tokenizer_path: str) -> dict:
    """Read a tokenizer config and validate that it is compatible with :func:`_pre_tokenize`."""
    with open(tokenizer_path, encoding="utf-8") as file:
        config = json.load(file)
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(model.get, ["dropout", "continuing_subword_prefix", "end_of_word_suffix"]),
        model.get("ignore_merges"),
        *(
            t["single_word"] or t["lstrip"] or t["rstrip"]
            for t in config["added_tokens"]
        ),
    ]
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported)
    ):
        raise ValueError(f"{tokenizer_path} is not a plain byte-level BPE tokenizer")
    return config


def _bytes_to_unicode() -> list[str]:
    """Map bytes to the library's characters: printable Latin-1 as is, the rest from U+0100 up."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    code_points = itertools.count(0x100)
    return [
        chr(byte if byte in printable else next(code_points)) for byte in range(256)
    ]


def load_vocabulary(tokenizer_path: str) -> Vocabulary:
    """Load a byte-level BPE vocabulary from a JSON file in the ``tokenizers`` library format."""
    config = _read_tokenizer_config(tokenizer_path)
    model = config["model"]
    byte_chars = _bytes_to_unicode()
    to_latin1 = {ord(char): byte for byte, char in enumerate(byte_chars)}

    tokens = {char: token for token, char in enumerate(byte_chars)}
    merge_pairs = [(token, token) for token in range(256)]
    for merge in model["merges"]:
        first, second = merge.split(" ") if isinstance(merge, str) else merge
        if first + second in tokens or first not in tokens or second not in tokens:
            raise ValueError(
                f"{tokenizer_path}: merges must make each token once, in order"
            )
        tokens[first + second] = len(merge_pairs)
        merge_pairs.append((tokens[first], tokens[second]))
    left, right = np.array(merge_pairs, np.int64).T

    special_ids = {
        added["content"].encode(): added["id"] for added in config["added_tokens"]
    }
    id_to_bytes = {
        n: text.translate(to_latin1).encode("latin-1")
        for text, n in model["vocab"].items()
    }
    id_to_bytes |= {n: content for content, n in special_ids.items()}
    token_bytes = pa.array(
        [id_to_bytes.get(n, b"") for n in range(max(id_to_bytes) + 2)],
        pa.large_binary(),
    )
    ids = np.array([model["vocab"][text] for text in tokens], np.int32)
    merges = pd.Index((left << 32 | right)[256:])

    # A token whose own bytes do not merge back into it is unreachable, so omit it from the trie.
    _, counts = _merge_exactly(token_bytes.take(ids), merges)
    edges, node_to_token = {}, {}
    for token in np.flatnonzero(counts == 1).tolist():
        node = 0
        for byte in id_to_bytes[ids[token]]:
            node = edges.setdefault(node << 8 | byte, len(edges) + 1)
        node_to_token[node] = token
    trie_tokens = np.array(
        [node_to_token.get(node, -1) for node in range(len(edges) + 1)]
    )
    return Vocabulary(
        ids, left, right, merges, pd.Index(edges), trie_tokens, special_ids, token_bytes
    )


def _classify_character(character: str) -> int:
    """Classify a character using the library, whose Unicode version may differ from Python's."""
    pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    for char_class, example in ((LETTER, "a"), (DIGIT, "1"), (SYMBOL, "!")):
        if len(pre_tokenizer.pre_tokenize_str(example + character)) == 1:
            return char_class
    return BLANK


def _pre_tokenize(
    texts: pa.Array, special_tokens: list[bytes], classify: Callable[[str], int]
) -> tuple[pa.LargeBinaryArray, np.ndarray]:
    """Split texts into words; return the flattened words and each text's offset into them.

    A word is a special token, a contraction, a run of whitespace, or a run of letters, digits or
    symbols with its leading space.
    """
    data, offsets = to_byte_buffer(texts)
    special_spans = []
    pattern = re.compile(
        b"|".join(map(re.escape, sorted(special_tokens, key=len, reverse=True)))
    )
    if special_tokens and pattern.search(data.data):
        for start, end in itertools.pairwise(offsets):
            special_spans += [
                match.span() for match in pattern.finditer(data.data, start, end)
            ]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = is_boundary[np.array(special_spans, np.int64)] = True

    classes = classify_characters(data, classify)
    is_word_start = is_boundary.copy()
    is_word_start[1:-1] |= (classes[1:] != classes[:-1]) & (data[:-1] != ord(" "))
    # When a word follows a whitespace run, split off the run's last character (up to three bytes).
    is_space = classes == BLANK
    last_spaces = (
        np.flatnonzero(
            is_space[:-2] & is_space[1:-1] & ~is_space[2:] & ~is_boundary[2:-1]
        )
        + 1
    )
    for _ in range(2):
        last_spaces -= data[last_spaces] & 0xC0 == 0x80
    is_word_start[last_spaces] = True

    apostrophes = np.flatnonzero((data == ord("'")) & is_word_start[:-1])
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for distance, byte in enumerate(suffix, 1):
            matches = matches[~is_boundary[matches + distance]]
            matches = matches[data[matches + distance] == byte]
        is_word_start[matches + 1], is_word_start[matches + 1 + len(suffix)] = (
            False,
            True,
        )
    for start, end in special_spans:
        is_word_start[start + 1 : end] = False

    word_offsets = np.flatnonzero(is_word_start)
    return from_byte_buffer(data, word_offsets), np.searchsorted(word_offsets, offsets)


def _encode_with_cache(
    words: pa.Array,
    encode_words: Callable[[pa.Array], pa.ListArray],
    cache: dict[str, pa.Array],
    cache_bytes: int,
) -> pa.ListArray:
    """Encode distinct ``words``, reusing ids from ``cache`` where available.

    The cache keeps the first words it sees and never evicts. As part of a broadcast value it lives
    as long as the worker process, so later tasks reuse it.
    """
    cached_words = cache.get("words", words[:0])
    # Build the hash table on the input words, since one built on the cache would be far larger.
    matches = pc.index_in(cached_words, words).fill_null(-1).to_numpy()
    indices = np.full(len(words), -1)
    indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
    misses = words.filter(indices < 0)
    indices[indices < 0] = len(cached_words) + np.arange(len(misses))

    encoded = [
        encode_words(misses[n : n + WORD_BATCH_SIZE])
        for n in range(0, len(misses), WORD_BATCH_SIZE)
    ]
    encoded = pa.concat_arrays(
        [cache.get("ids", pa.array([], pa.list_(pa.int32()))), *encoded]
    )
    free_bytes = cache_bytes - len(to_byte_buffer(cached_words)[0])
    if num_to_cache := np.searchsorted(to_byte_buffer(misses)[1][1:], free_bytes):
        cached_words = pa.concat_arrays([cached_words, misses[:num_to_cache]])
        cache.update(words=cached_words, ids=encoded[: len(cached_words)])
    return encoded.take(indices)


def _encode_texts(
    texts: pa.Array,
    special_tokens: list[bytes],
    encode_words: Callable[[pa.Array], pa.ListArray],
    cache: dict[str, pa.Array],
    cache_bytes: int,
) -> Iterator[tuple[slice, pa.ListArray]]:
    """Yield consecutive slices of ``texts`` with their ids, deduplicating words before encoding."""
    classify = functools.cache(_classify_character)
    for block in slice_by_bytes(texts, cache_bytes):
        chunks = list(slice_by_bytes(texts[block], CHUNK_BYTES))
        words, offsets = zip(
            *(_pre_tokenize(texts[block][s], special_tokens, classify) for s in chunks)
        )
        words = pa.concat_arrays(words).dictionary_encode()
        encoded = _encode_with_cache(words.dictionary, encode_words, cache, cache_bytes)
        remaining = words.indices
        for chunk, word_offsets in zip(chunks, offsets):
            ids_by_word = encoded.take(remaining[: word_offsets[-1]])
            remaining = remaining[word_offsets[-1] :]
            ids = pa.ListArray.from_arrays(
                ids_by_word.offsets.take(word_offsets), ids_by_word.values
            )
            yield slice(block.start + chunk.start, block.start + chunk.stop), ids
    # Arrow's pool retains freed memory, which later jobs on this worker may need for NumPy.
    pa.default_memory_pool().release_unused()


def _lookup_merges(left: np.ndarray, right: np.ndarray, merges: pd.Index) -> np.ndarray:
    """Return each pair's merged token, or ``NO_MERGE``. Lower tokens have higher merge priority."""
    ranks = merges.get_indexer(left << 32 | right)
    return np.where(ranks < 0, NO_MERGE, ranks + 256)


def _propose_tokens(
    words: pa.Array, vocabulary: Vocabulary
) -> tuple[np.ndarray, np.ndarray]:
    """Propose tokens by greedy longest match; return the tokens and the word index of each.

    Long words are matched in segments. Wrong proposals are safe because all are verified later.
    """
    data, offsets = to_byte_buffer(words)
    lengths = np.diff(offsets)
    positions = np.flatnonzero(concat_ranges(0, lengths) % SHORT_WORD_BYTES == 0)
    ends = np.append(positions[1:], len(data))
    token_at = np.full(len(data), -1)
    while len(positions):
        active = np.arange(len(positions))
        nodes = np.zeros(len(positions), np.int64)
        cursors, match_ends = positions, positions.copy()
        while len(active):
            nodes = vocabulary.trie_edges.get_indexer(nodes << 8 | data[cursors]) + 1
            cursors = cursors + 1
            node_tokens = vocabulary.trie_tokens[nodes]
            matched = np.flatnonzero(node_tokens >= 0)
            token_at[positions[active[matched]]] = node_tokens[matched]
            match_ends[active[matched]] = cursors[matched]
            extendable = np.flatnonzero((nodes > 0) & (cursors < ends[active]))
            active = active[extendable]
            nodes = nodes[extendable]
            cursors = cursors[extendable]
        positions = match_ends[match_ends < ends]
        ends = ends[match_ends < ends]
    is_token_start = token_at >= 0
    return (
        token_at[is_token_start],
        np.repeat(np.arange(len(words)), lengths)[is_token_start],
    )


def _check_pair_compatibility(
    left: np.ndarray, right: np.ndarray, vocabulary: Vocabulary
) -> np.ndarray:
    """Check whether BPE-encoding the bytes of each token pair reproduces that same pair.

    The merges that built both tokens are undone in reverse order. A pair is incompatible if, at
    any step, the tokens at the boundary would have merged before the merge that was just undone.
    """
    compatible = np.ones(len(left), bool)
    pairs = np.arange(len(left))
    rank_limit = np.full(len(left), NO_MERGE)
    while len(pairs):
        merges_across = _lookup_merges(left, right, vocabulary.merges) < rank_limit
        compatible[pairs[merges_across]] = False
        pending = np.flatnonzero(~merges_across & (np.maximum(left, right) >= 256))
        pairs = pairs[pending]
        left = left[pending]
        right = right[pending]
        # Equal-rank merges apply left to right, so a boundary merge wins ties with the right token.
        split_left = left > right
        rank_limit = np.where(split_left, left, right + 1)
        left = np.where(split_left, vocabulary.right[left], left)
        right = np.where(split_left, right, vocabulary.left[right])
    return compatible


def _merge_long_word(word: bytes, merges: pd.Index) -> list[int]:
    """Apply BPE merges to one word in O(n log n) using a heap of candidate pairs."""
    tokens = [*word, -1]
    prev_pos = list(range(-1, len(word)))
    next_pos = list(range(1, len(word) + 2))
    heap = []

    def push_pair(pos: int) -> None:
        if pos >= 0 and (pair := tokens[pos] << 32 | tokens[next_pos[pos]]) in merges:
            heapq.heappush(heap, (merges.get_loc(pair), pos, pair))

    for pos in range(len(word)):
        push_pair(pos)
    while heap:
        rank, pos, pair = heapq.heappop(heap)
        if tokens[pos] << 32 | tokens[next_pos[pos]] == pair:
            tokens[pos], tokens[next_pos[pos]] = rank + 256, -1
            next_pos[pos] = next_pos[next_pos[pos]]
            prev_pos[next_pos[pos]] = pos
            push_pair(prev_pos[pos])
            push_pair(pos)
    return tokens[:-1]


def _merge_exactly(words: pa.Array, merges: pd.Index) -> tuple[np.ndarray, np.ndarray]:
    """Apply BPE merges in rank order; return the flattened tokens and the token count per word."""
    data, offsets = to_byte_buffer(words)
    lengths = np.diff(offsets)
    word_at = np.repeat(np.arange(len(words)), lengths)
    token_at = data.astype(np.int64)
    for word in np.flatnonzero(lengths > SHORT_WORD_BYTES):
        token_at[offsets[word] : offsets[word + 1]] = _merge_long_word(
            words[word].as_py(), merges
        )

    # Each adjacent token pair is a merge candidate. Every round applies the best one in each word.
    active = np.flatnonzero(lengths[word_at] <= SHORT_WORD_BYTES)
    candidates = np.full(len(active), NO_MERGE, np.int64)
    stale = np.arange(len(active))
    while len(active):
        candidates[stale] = NO_MERGE
        stale = stale[stale < len(active) - 1]
        stale = stale[word_at[active[stale]] == word_at[active[stale + 1]]]
        candidates[stale] = _lookup_merges(
            token_at[active[stale]], token_at[active[stale + 1]], merges
        )

        word_starts = find_run_starts(word_at[active])
        best = np.minimum.reduceat(
            candidates << 32 | np.arange(len(active)), word_starts
        )
        has_merge = best >> 32 < NO_MERGE
        selected = best[has_merge] & 0xFFFFFFFF
        token_at[active[selected]], token_at[active[selected + 1]] = (
            candidates[selected],
            -1,
        )

        keep = np.repeat(has_merge, np.diff(word_starts, append=len(active)))
        is_stale = np.zeros(len(active), bool)
        keep[selected + 1], is_stale[selected], is_stale[selected - 1] = (
            False,
            True,
            True,
        )
        active = active[keep]
        candidates = candidates[keep]
        stale = np.flatnonzero(is_stale[keep])
    return token_at[token_at >= 0], np.bincount(
        word_at[token_at >= 0], minlength=len(words)
    )


def _encode_speculatively(words: pa.Array, vocabulary: Vocabulary) -> pa.ListArray:
    """Encode each word. A proposal is correct if and only if all adjacent tokens are compatible."""
    proposed, word_indices = _propose_tokens(words, vocabulary)
    pair_starts = np.flatnonzero(word_indices[1:] == word_indices[:-1])
    compatible = _check_pair_compatibility(
        proposed[pair_starts], proposed[pair_starts + 1], vocabulary
    )
    failed = np.flatnonzero(np.bincount(word_indices[pair_starts[~compatible]]))
    merged, merged_counts = _merge_exactly(words.take(failed), vocabulary.merges)

    # Concatenate the proposals, exact merges and special tokens, then select one for each word.
    special_ids = np.array(list(vocabulary.special_ids.values()), np.int32)
    counts = np.concatenate(
        [np.bincount(word_indices), merged_counts, np.ones_like(special_ids)]
    )
    ids = np.concatenate(
        [vocabulary.ids[proposed], vocabulary.ids[merged], special_ids]
    )
    selected = np.arange(len(words))
    selected[failed] = len(words) + np.arange(len(failed))
    special_indices = pc.index_in(
        words, pa.array(list(vocabulary.special_ids), words.type)
    )
    selected = pc.coalesce(pc.add(special_indices, len(words) + len(failed)), selected)
    return pa.ListArray.from_arrays(lengths_to_offsets(counts), ids).take(selected)


def _decode_ids(ids: pa.ListArray, token_bytes: pa.LargeBinaryArray) -> pa.StringArray:
    """Decode lists of ids to strings. Unknown ids map to the empty last ``token_bytes`` entry."""
    flat_ids = ids.flatten().fill_null(-1).to_numpy()
    is_known = (flat_ids >= 0) & (flat_ids < len(token_bytes))
    data, token_offsets = to_byte_buffer(
        token_bytes.take(np.where(is_known, flat_ids, len(token_bytes) - 1))
    )
    offsets = token_offsets[
        lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
    ]
    raw_texts = from_byte_buffer(data, offsets).to_pylist()
    return pa.array([text.decode(errors="replace") for text in raw_texts], pa.string())


def bpe_encode(
    docs: DataFrame,
    tokenizer_path: str,
    round_trip: bool = False,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Encode texts with byte-level BPE, without a shuffle; return ``doc_id`` and ``ids``.

    Tokens are proposed by greedy longest match and every adjacent pair is verified with vectorized
    operations. Only words with an incompatible pair fall back to rank-by-rank merging.
    ``round_trip`` also decodes the ids in the same pass, into a ``decoded`` column.

    Returns one row per input row, in order, including null or duplicate ``doc_id`` values. Null
    text is treated as empty and has no ids; texts are never truncated. Special tokens in the text
    map to their ids, and none are added. The ``carry`` columns are passed through after
    ``doc_id``; other columns are ignored. Empty input returns an empty result.
    """
    sc = docs.sparkSession.sparkContext
    vocabulary_bc = sc.broadcast(tuple(load_vocabulary(tokenizer_path)))
    cache_bc = sc.broadcast({})

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary(*vocabulary_bc.value)
        special_tokens = list(vocabulary.special_ids)
        encode_words = functools.partial(_encode_speculatively, vocabulary=vocabulary)
        for batch in batches:
            chunks = _encode_texts(
                batch["text"],
                special_tokens,
                encode_words,
                cache_bc.value,
                BPE_CACHE_BYTES,
            )
            for rows, ids in chunks:
                decoded = (
                    {"decoded": _decode_ids(ids, vocabulary.spellings)}
                    if round_trip
                    else {}
                )
                passthrough = {name: batch[name][rows] for name in ("doc_id", *carry)}
                yield pa.record_batch({**passthrough, "ids": ids, **decoded})

    text = F.make_valid_utf8(F.coalesce("text", F.lit("")))
    texts = docs.select(F.col("doc_id").cast("long"), *carry, text.alias("text"))
    added_fields = "ids array<int>" + (", decoded string" if round_trip else "")
    return texts.mapInArrow(
        encode, f"{texts.drop('text').schema.toNullable().toDDL()}, {added_fields}"
    )


def bpe_decode(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode ``ids`` to text, including special tokens; return ``doc_id`` and ``text``.

    Null and unknown token ids are skipped, a null list decodes to an empty string, and invalid
    UTF-8 (e.g. at the end of a truncated sequence) becomes U+FFFD. Returns one row per input row,
    including null or duplicate ``doc_id`` values, and lists are never truncated. Other columns are
    ignored, and empty input returns an empty result.
    """
    sc = encoded.sparkSession.sparkContext
    token_bytes_bc = sc.broadcast(load_vocabulary(tokenizer_path).spellings)

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        return _decode_ids(ids, token_bytes_bc.value)

    return encoded.select("doc_id", decode("ids").alias("text"))


def make_library_encoder(
    spark: SparkSession, tokenizer_path: str
) -> Callable[[pa.Array], Iterator[tuple[slice, pa.ListArray]]]:
    """Build an executor-side function that encodes non-null texts in slices with ``tokenizers``."""
    config = _read_tokenizer_config(tokenizer_path)
    byte_chars = _bytes_to_unicode()
    special_tokens = [added["content"].encode() for added in config["added_tokens"]]
    special_ids = {
        content.decode("latin-1").translate(byte_chars): [added["id"]]
        for content, added in zip(special_tokens, config["added_tokens"])
    }
    tokenizer_bc = spark.sparkContext.broadcast(Tokenizer.from_file(tokenizer_path))
    cache_bc = spark.sparkContext.broadcast({})

    def encode_words(words: pa.Array) -> pa.ListArray:
        data, offsets = to_byte_buffer(words)
        mapped_text = str(data, "latin-1").translate(byte_chars)
        tokenize = tokenizer_bc.value.model.tokenize
        ids, id_offsets = [], [0]
        for start, end in itertools.pairwise(offsets.tolist()):
            word = mapped_text[start:end]
            ids += special_ids.get(word) or [token.id for token in tokenize(word)]
            id_offsets.append(len(ids))
        return pa.ListArray.from_arrays(id_offsets, np.array(ids, np.int32))

    def encode(texts: pa.Array) -> Iterator[tuple[slice, pa.ListArray]]:
        return _encode_texts(
            texts, special_tokens, encode_words, cache_bc.value, LIBRARY_CACHE_BYTES
        )

    return encode


def crc32_of_ids(ids: Column) -> Column:
    """Compute the CRC-32 of a list of ids serialized as little-endian 32-bit integers."""

    @F.arrow_udf("bigint")
    def checksum(id_lists: pa.Array) -> pa.Array:
        flat_ids = id_lists.values.to_numpy().astype("<i4", copy=False)
        spans = itertools.pairwise(id_lists.offsets.to_numpy())
        return pa.array(
            [zlib.crc32(flat_ids[start:end]) for start, end in spans], pa.int64()
        )

    return checksum(ids)


def write_token_store(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    eos_token_id: int = EOS_TOKEN_ID,
    stripe_bytes: int = STRIPE_BYTES,
) -> None:
    """Write each text's token ids plus ``eos_token_id`` to a new store, sorted by ``doc_id``.

    ``tokens`` holds one ORC file per ``doc_id`` range. Stripes are read in parallel; their
    statistics, row indexes and Bloom filters let a ``doc_id`` filter skip all but a thousand rows.
    ``parts`` holds each file's global token offset and is written last. An existing store is not
    overwritten.

    Every row is stored: null ``doc_id`` values sort first, and ties are broken by a hash of the
    text. Null or empty text is stored as just the EOS token; texts are never truncated. Other
    columns are ignored, and empty input produces an empty store.
    """
    spark = docs.sparkSession
    encode = make_library_encoder(spark, tokenizer_path)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens_written = 0
        for batch in batches:
            for rows, ids in encode(batch["text"]):
                ids_with_eos = np.insert(
                    ids.values.to_numpy(), ids.offsets.to_numpy()[1:], eos_token_id
                )
                offsets = ids.offsets.to_numpy() + np.arange(len(ids) + 1)
                yield pa.record_batch(
                    {
                        "part": batch["part"][rows],
                        "doc_id": batch["doc_id"][rows],
                        "offset": tokens_written + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "ids": pa.ListArray.from_arrays(offsets, ids_with_eos),
                    }
                )
                tokens_written += len(ids_with_eos)

    # Sort before encoding, because the texts are smaller than their token ids.
    text = F.make_valid_utf8(F.coalesce("text", F.lit("")))
    (
        docs.select(F.col("doc_id").cast("long"), text.alias("text"))
        .orderBy("doc_id", F.xxhash64("text"))
        .withColumn("part", F.spark_partition_id())
        .mapInArrow(encode_partition, TOKEN_STORE_SCHEMA)
        .write.options(**ORC_OPTIONS)
        .option("orc.stripe.size", stripe_bytes)
        .orc(f"{path}/tokens")
    )
    preceding_window = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    (
        spark.read.schema(TOKEN_STORE_SCHEMA)
        .orc(f"{path}/tokens")
        .groupBy("part")
        .agg(F.sum("n_tokens").alias("n_tokens"))
        .select(
            "part",
            F.coalesce(F.sum("n_tokens").over(preceding_window), F.lit(0)).alias(
                "part_start"
            ),
        )
        .write.orc(f"{path}/parts")
    )


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """Read a token store as ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    Filters on ``doc_id`` are pushed down to the ORC reader to prune files, stripes and row groups.
    """
    # Safe to broadcast: one row per file, so no larger than the file listing the read needs anyway.
    part_offsets = F.broadcast(
        spark.read.schema("part int, part_start bigint").orc(f"{path}/parts")
    )
    return (
        spark.read.schema(TOKEN_STORE_SCHEMA)
        .orc(f"{path}/tokens")
        .join(part_offsets, "part")
        .select(
            "doc_id",
            (F.col("part_start") + F.col("offset")).alias("start"),
            "n_tokens",
            "ids",
        )
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Encode and decode every document, returning SHA-256 digests for comparing encoders."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    encoded = bpe_encode(
        docs, tokenizer_path or default_tokenizer_path(), round_trip=True
    )
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_store_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Write all documents to a token store, then read back each one's offset, size and checksum."""
    store_path = get_job_dir(spark, "token_store_export", out_dir)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    write_token_store(docs, store_path, tokenizer_path or default_tokenizer_path())
    return read_token_store(spark, store_path).select(
        "doc_id", "start", "n_tokens", crc32_of_ids(F.col("ids")).alias("ids_crc32")
    )
