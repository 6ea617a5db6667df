"""Exact substring deduplication of a corpus, for both word passages and byte strings.

An automaton or index over the whole corpus does not fit in one task, so both are sharded by
content. Each sliding window of text has an anchor (a minimizer): the minimum hash of its short
substrings. Equal windows have equal anchors, so partitioning by anchor co-locates them.
Consecutive windows usually share an anchor and are grouped into one segment. Segments with a unique
anchor cannot match and are filtered out, and identical segments are deduplicated before their text
is shuffled.

A hot anchor has too many distinct segments, as with boilerplate surrounded by varying text, and is
not sent to a shard. Its segments are processed recursively with longer anchors, up to the window
length. An anchor that is still hot at that point is a single passage with many whitespace variants,
whose counts are aggregated so that they need not be co-located. Hashes therefore determine only
where text is compared, never whether it is equal.
"""

import functools
import itertools
from collections.abc import Callable, Iterator
from typing import NamedTuple

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from realmscope.llm.arrays import (
    slice_by_bytes,
    to_byte_buffer,
    hash_words,
    lengths_to_offsets,
    concat_ranges,
    find_run_starts,
    split_words,
    rebatch_by_key,
)
from realmscope.sources.storage import get_job_dir, materialize, materialize_bucketed

WINDOW_WORDS = 50
MIN_MATCH_BYTES = 400
# A 50-word passage is often shorter than MIN_MATCH_BYTES, but rarely shorter than this.
AUDIT_BYTES = 250

SEGMENTS_PER_SHARD = 128
HOT_ANCHOR_THRESHOLD = 1_000
CHUNK_BYTES = 2 << 20
HASHED_AT_ONCE = 1 << 16
HASH_MULTIPLIER = 0x9E3779B97F4A7C15
# Sentinel that sorts documents with a null id last.
MAX_DOC_ID = np.iinfo(np.int64).max

SEGMENT_SCHEMA = """
    key binary, copies bigint, first_id bigint, start int, end int,
    anchor bigint, digest binary, leads boolean, recurs boolean
"""
MATCH_SCHEMA = "digest binary, match_start bigint, match_end bigint, first_id bigint"


class Spans(NamedTuple):
    """Byte ranges within texts, each labeled with an anchor or the first id that contains it."""

    texts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    labels: np.ndarray


class RunLengthIndex(NamedTuple):
    """A run-length encoded Burrows-Wheeler transform (BWT) that does not store the text."""

    first_rows: np.ndarray  # first row of each run in the suffix array
    targets: np.ndarray  # LF mapping of the run's first row
    match_above: (
        np.ndarray
    )  # longest common prefix (LCP) of the target and the row above it
    match_below: (
        np.ndarray
    )  # LCP of the LF mapping of the run's last row and the row below it


def _build_anchored_segments(
    symbols: np.ndarray, offsets: np.ndarray, window: int, anchor: int
) -> Spans:
    """Group all windows of the texts delimited by ``offsets`` into segments, measured in symbols."""
    n_candidates = window - anchor + 1
    change_points = [np.zeros(0, np.int64)]
    anchors = [np.zeros(0, np.uint64)]
    boundaries = [offsets, np.maximum(offsets - window + 1, 0)]
    for block_start in range(0, len(symbols) - window + 1, HASHED_AT_ONCE):
        # Compute the substring hashes, then their sliding minimum, each by doubling the width.
        hashes = symbols[
            block_start : block_start + HASHED_AT_ONCE + window - 1
        ].astype(np.uint64)
        width = 1
        while step := min(width, anchor - width):
            mixed = hashes[:-step] * np.uint64(HASH_MULTIPLIER + 2 * width)
            mixed ^= mixed >> 29
            hashes = np.add(mixed, hashes[step:], out=mixed)
            width = width + step
        min_hashes, width = hashes, 1
        while step := min(width, n_candidates - width):
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            width = width + step
        run_starts = find_run_starts(min_hashes)
        change_points.append(block_start + run_starts)
        anchors.append(min_hashes[run_starts])
        # A run whose anchor recurs may match itself. Split it so it passes the unique-anchor filter.
        anchor_hits = np.flatnonzero(hashes[n_candidates - 1 :] == min_hashes)
        run_ids = np.searchsorted(run_starts, anchor_hits, side="right")
        run_ids += np.searchsorted(offsets, block_start + anchor_hits, side="right")
        boundaries.append(
            block_start + anchor_hits[run_ids != np.append([-1, -1], run_ids)[:-2]]
        )
    change_points = np.concatenate(change_points)
    anchors = np.concatenate(anchors)

    boundaries.append(change_points[find_run_starts(anchors)])
    split_points = np.unique(np.concatenate(boundaries))
    text_ids = np.searchsorted(offsets, split_points[:-1], side="right") - 1
    # Periodic text keeps the same anchor indefinitely, so split long runs into several segments.
    n_segments = -(-np.diff(split_points) // n_candidates) * (
        split_points[:-1] + window <= offsets[text_ids + 1]
    )
    starts = np.repeat(split_points[:-1], n_segments) + n_candidates * concat_ranges(
        0, n_segments
    )
    ends = (
        np.minimum(starts + n_candidates, np.repeat(split_points[1:], n_segments))
        + window
        - 1
    )
    text_ids = np.repeat(text_ids, n_segments)
    labels = anchors[np.searchsorted(change_points, starts, side="right") - 1].view(
        np.int64
    )
    return Spans(text_ids, starts - offsets[text_ids], ends - offsets[text_ids], labels)


def _build_word_segments(texts: pa.Array, window: int, anchor: int) -> Spans:
    """Split texts into word-aligned segments. Whitespace between words does not affect anchors."""
    words = split_words(texts)
    hashes, hash_indices = hash_words(words.spelt)
    symbols = hashes[hash_indices]
    rows, starts, ends, anchors = _build_anchored_segments(
        symbols, words.by_text, window, anchor
    )
    word_offsets = words.by_text[rows]
    return Spans(
        rows,
        words.starts[word_offsets + starts],
        words.ends[word_offsets + ends - 1],
        anchors,
    )


def _build_byte_segments(texts: pa.Array, window: int, anchor: int) -> Spans:
    """Split texts into byte-level segments."""
    return _build_anchored_segments(*to_byte_buffer(texts), window, anchor)


def _locate_passages(shard: pa.Table, window: int) -> Spans:
    """Verify a shard's repeated passages and find them in all its segments using Aho-Corasick."""
    words = split_words(shard["text"].combine_chunks())
    word_ids = words.spelt.dictionary_encode().indices.to_numpy().astype(np.int64)

    # Assign window ids such that equal ids mean identical word sequences.
    window_ids, width = word_ids, 1
    while step := min(width, window - width):
        window_ids = pd.factorize(window_ids[:-step] << 32 | window_ids[step:])[0]
        width = width + step
    n_windows = np.diff(words.by_text) - window + 1
    starts = concat_ranges(words.by_text[:-1], n_windows)
    segment_ids = np.repeat(np.arange(len(shard)), n_windows)
    window_ids = window_ids[starts]
    is_repeated = np.bincount(window_ids, shard["copies"].to_numpy()[segment_ids]) > 1
    first_ids = np.full(len(is_repeated), MAX_DOC_ID)
    np.minimum.at(first_ids, window_ids, shard["first_id"].to_numpy()[segment_ids])

    # Merge adjacent windows that always occur together into one passage.
    frequencies = np.bincount(window_ids)[window_ids]
    is_merged = np.zeros(len(window_ids) + 1, bool)
    successors = np.flatnonzero(segment_ids[1:] == segment_ids[:-1]) + 1
    pair_ids = pd.factorize(window_ids[successors - 1] << 32 | window_ids[successors])[
        0
    ]
    is_merged[successors] = np.bincount(pair_ids)[pair_ids] == np.maximum(
        frequencies[successors - 1], frequencies[successors]
    )
    boundaries = np.flatnonzero(~is_merged)
    passage_ids, first_indices = np.unique(
        window_ids[boundaries[:-1]], return_index=True
    )
    passage_ids, first_indices = (
        passage_ids[is_repeated[passage_ids]],
        first_indices[is_repeated[passage_ids]],
    )

    # Encode each word as two characters from disjoint ranges. This aligns matches to word
    # boundaries, keeps the trie's fan-out low, and makes the cost independent of word length.
    encoded = np.column_stack([0x200 + (word_ids >> 8), 0x100 + (word_ids & 0xFF)])
    encoded = encoded.astype("<u4").tobytes().decode("utf-32-le")
    automaton = ahocorasick.Automaton()
    passage_starts = starts[boundaries[first_indices]]
    lengths = np.diff(boundaries)[first_indices] + window - 1
    for start, length, first_id in np.column_stack(
        [passage_starts, lengths, first_ids[passage_ids]]
    ).tolist():
        automaton.add_word(
            encoded[2 * start : 2 * (start + length)], (length, first_id)
        )
    automaton.make_automaton()

    matches = [
        (row, start + end_index // 2, length, first_id)
        for row, (start, end) in enumerate(itertools.pairwise(words.by_text.tolist()))
        if len(automaton)
        for end_index, (length, first_id) in automaton.iter(
            encoded[2 * start : 2 * end]
        )
    ]
    rows, last_words, lengths, first_ids = np.array(matches, np.int64).reshape(-1, 4).T
    return Spans(
        rows, words.starts[last_words - lengths + 1], words.ends[last_words], first_ids
    )


def _sort_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort non-negative keys in ascending order and return them with their original indices."""
    index_bits = len(keys).bit_length()
    # When the index fits in the key's low bits, sorting packed keys is 3x as fast as argsort.
    if keys.max() >> 63 - index_bits:
        order = np.argsort(keys)
        return keys.take(order), order
    packed = keys << index_bits
    packed |= np.arange(len(keys))
    packed.sort()
    return packed >> index_bits, packed & 2**index_bits - 1


def _rank_suffixes(keys: np.ndarray, width: int, depths: np.ndarray) -> np.ndarray:
    """Rank suffixes so that those of equal rank share at least their first ``depths`` symbols.

    Uses prefix doubling: sort by ``keys``, which encode the first ``width`` symbols, then
    repeatedly break ties by comparing twice as many symbols.
    """
    bits = len(keys).bit_length()
    ranks = np.zeros(len(keys), np.int64)
    rows = tied = np.arange(len(keys))
    while len(rows):
        keys, order = _sort_with_indices(keys)
        tied = tied.take(order)
        is_group_start = np.ones(len(rows) + 1, bool)
        is_group_start[1:-1] = keys[1:] != keys[:-1]
        ranks[tied] = group_rows = np.maximum.accumulate(rows * is_group_start[:-1])
        unresolved = np.flatnonzero(
            ~(is_group_start[:-1] & is_group_start[1:]) & (depths.take(tied) > width)
        )
        rows = rows.take(unresolved)
        tied = tied.take(unresolved)
        keys = group_rows.take(unresolved) << bits | ranks.take(tied + width)
        width = 2 * width
    return ranks


def _build_suffix_array(
    symbols: np.ndarray, packed: np.ndarray, bits: int
) -> np.ndarray:
    """Build the suffix array using prefix-free parsing (Boucher et al., 2019).

    The most frequent symbol delimits phrases, such as words. Suffixes are compared symbol by symbol
    only to the end of their phrase and phrase by phrase after that, so long repeats are resolved in
    the much shorter phrase sequence. The last symbol must be unique. ``packed`` holds the symbols
    starting at each position, using ``bits`` bits per symbol.
    """
    is_phrase_end = symbols == np.bincount(symbols).argmax()
    is_phrase_end[-1] = True
    ends = np.flatnonzero(is_phrase_end) + 1
    lengths = np.diff(ends, prepend=0)
    width = (63 - len(symbols).bit_length()) // bits
    remaining_lengths = np.repeat(ends, lengths) - np.arange(len(symbols))
    local_ranks = _rank_suffixes(
        packed >> bits * (63 // bits - width), width, remaining_lengths
    )
    phrase_ranks = _rank_suffixes(
        local_ranks[ends - lengths], 1, np.arange(len(ends), 0, -1)
    )
    next_phrase_ranks = np.repeat(np.roll(phrase_ranks, -1), lengths)
    return _sort_with_indices(
        local_ranks << len(ends).bit_length() | next_phrase_ranks
    )[1]


def build_run_length_index(texts: pa.Array) -> RunLengthIndex:
    """Index texts, terminating each with a unique sentinel. Row n is the sentinel of text n."""
    data, offsets = to_byte_buffer(texts)
    symbols = np.insert(
        data.astype(np.int64) + len(texts), offsets[1:], np.arange(len(texts))
    )
    bits = (len(texts) + 255).bit_length()
    packed, stride = symbols.copy(), 63 // bits
    for shift in range(1, stride):
        packed <<= bits
        packed[:-shift] |= symbols[shift:]

    suffix_array = _build_suffix_array(symbols, packed, bits)
    bwt = symbols.astype(np.min_scalar_type(2**bits))[suffix_array - 1]
    first_rows = find_run_starts(bwt)
    run_lengths = np.diff(first_rows, append=len(bwt))
    run_order = np.argsort(bwt[first_rows], kind="stable")
    first_samples = suffix_array[first_rows[run_order]]
    last_samples = suffix_array[(first_rows + run_lengths - 1)[run_order]]

    # With runs sorted by symbol, LF maps a run's first row directly below where it maps the
    # previous run's last row. Comparing the text at the two samples gives the LCP of those rows.
    upper = (last_samples[:-1] - 1) % len(symbols)
    lower = (first_samples[1:] - 1) % len(symbols)
    lcp = np.zeros(len(upper), np.int64)
    for units, step in ((packed, stride), (symbols, 1)):
        matching = np.flatnonzero(units[upper + lcp] == units[lower + lcp])
        while len(matching):
            lcp[matching] = new_lcp = lcp[matching] + step
            matching = matching[
                units[upper[matching] + new_lcp] == units[lower[matching] + new_lcp]
            ]

    targets, lcp_above, lcp_below = np.zeros((3, len(first_rows)), np.int64)
    targets[run_order] = lengths_to_offsets(run_lengths[run_order])[:-1]
    lcp_above[run_order[1:]] = lcp_below[run_order[:-1]] = lcp
    return RunLengthIndex(first_rows, targets, lcp_above, lcp_below)


def compute_matching_statistics(
    index: RunLengthIndex, offsets: np.ndarray
) -> np.ndarray:
    """Return the length of the longest repeated substring starting at each indexed byte.

    All texts are traversed backwards through the index at once. A suffix's longest match is with
    the row above or below it. Within a run the neighbor stays adjacent and the match grows by one;
    at a run boundary the length is reset to the LCP stored for that boundary.
    """
    lengths = np.diff(offsets)
    run_lengths = np.diff(index.first_rows, append=offsets[-1] + len(lengths))
    lf_mapping = concat_ranges(index.targets, run_lengths)
    rows = np.empty((lengths.max(), len(lengths)), np.int64)
    rows[0] = np.arange(len(lengths))
    for current_rows, next_rows in itertools.pairwise(rows):
        lf_mapping.take(current_rows, out=next_rows)

    # The gap between step count and match length grows only at run boundaries and never shrinks.
    steps = np.arange(1, len(rows) + 1, dtype=np.int32)[:, None]
    longest = 0
    last_rows = index.first_rows + run_lengths - 1
    for boundary_rows, boundary_lcp in (
        (index.first_rows, index.match_above),
        (last_rows, index.match_below),
    ):
        limits = np.full(len(lf_mapping), len(rows), np.int32)
        limits[boundary_rows] = boundary_lcp
        gap = np.maximum.accumulate(np.maximum(steps - limits.take(rows), 0))
        longest = np.maximum(longest, steps - gap)
    return longest[::-1].T[(steps <= lengths)[::-1].T]


def _locate_long_matches(shard: pa.Table, min_bytes: int) -> Spans:
    """Index a shard's segments and return the spans covered by matches of at least ``min_bytes``."""
    texts = shard["text"].combine_chunks()
    anchors = shard["anchor"].to_numpy()
    is_unique = shard["copies"].to_numpy() == 1

    # A duplicated segment matches its copy in full. It is indexed once, and only if a unique
    # segment shares its anchor and could therefore match it.
    duplicate_rows = np.flatnonzero(~is_unique)
    matches = [
        (
            duplicate_rows,
            np.zeros_like(duplicate_rows),
            np.diff(to_byte_buffer(texts)[1])[duplicate_rows],
        )
    ]
    if is_unique.any():
        indexed_rows = np.flatnonzero(np.isin(anchors, anchors[is_unique]))
        indexed_texts = texts.take(indexed_rows)
        _, offsets = to_byte_buffer(indexed_texts)
        is_long_match = (
            compute_matching_statistics(build_run_length_index(indexed_texts), offsets)
            >= min_bytes
        )
        boundaries = np.union1d(find_run_starts(is_long_match), offsets)
        text_ids = np.searchsorted(offsets, boundaries[:-1], side="right") - 1
        starts = boundaries[:-1] - offsets[text_ids]
        ends = boundaries[1:] - offsets[text_ids] + min_bytes - 1
        match_mask = is_long_match[boundaries[:-1]] & is_unique[indexed_rows[text_ids]]
        matches.append(
            (indexed_rows[text_ids[match_mask]], starts[match_mask], ends[match_mask])
        )
    rows, starts, ends = map(np.concatenate, zip(*matches))
    return Spans(rows, starts, ends, np.zeros_like(rows))


def _extract_span_bytes(text: Column, spans: Column) -> Column:
    """Slice binary ``text`` from ``start`` to ``end`` for each of the ``spans``.

    Spark copies a binary value every time it reads it from a row, so the text is wrapped in a
    single-element array to read it only once.
    """

    def slice_spans(full_text: Column) -> Column:
        return F.transform(
            spans, lambda span: full_text.substr(span.start + 1, span.end - span.start)
        )

    return F.transform(F.array(text), slice_spans)[0]


def _write_bucketed_documents(docs: DataFrame, work_dir: str) -> DataFrame:
    """Deduplicate documents and bucket them by key so later joins do not reshuffle the text."""
    doc_id = F.col("doc_id").cast("long")
    text = F.coalesce("text", F.lit(""))
    key = F.unhex(F.md5(F.concat_ws(":", F.sha2(text, 256), doc_id)))
    unique_docs = docs.groupBy(key.alias("key")).agg(
        F.first(doc_id).alias("doc_id"),
        F.first(text.cast("binary")).alias("text"),
        F.count("*").alias("copies"),
    )
    unique_docs = unique_docs.withColumn(
        "first_id", F.coalesce("doc_id", F.lit(MAX_DOC_ID))
    )
    return materialize_bucketed(unique_docs, "key", f"{work_dir}/texts")


def _aggregate_duplicate_windows(windows: DataFrame, content: Column) -> DataFrame:
    """Aggregate ``copies`` and ``first_id`` across single-window segments with equal ``content``.

    Every segment receives the totals for its group and can then be matched independently in any
    shard, so its anchor is replaced with a hash of its own digest.
    """
    windows = materialize(windows.withColumn("content", content))
    totals = windows.groupBy("content").agg(
        F.sum("copies").alias("copies"), F.min("first_id").alias("first_id")
    )
    return (
        windows.select(
            F.xxhash64("digest").alias("anchor"), "digest", "text", "content"
        )
        .join(totals.hint("rebalance"), "content")
        .drop("content")
    )


def _find_repeated_spans(
    texts: DataFrame,
    segmenters: list[Callable[[pa.Array], Spans]],
    matcher: Callable[[pa.Table], Spans],
    content: Column,
    crowded_segments: int,
    work_dir: str,
) -> DataFrame:
    """Return the sorted repeated ``spans`` per ``key``, merging overlaps with equal ``first_id``.

    Args:
        texts: Rows with a unique ``key``, a binary ``text``, its number of ``copies`` and the
            minimum id among them, ``first_id``.
        segmenters: Functions that split texts into segments. The first is applied to all texts and
            the rest, in order, to segments with hot anchors. The last must produce single windows.
        matcher: Function that finds the repeated spans within a shard.
        content: Expression for the form of ``text`` that ``matcher`` compares.
        crowded_segments: Number of distinct segments above which an anchor is considered hot.
        work_dir: Directory for intermediate tables.
    """
    spark = texts.sparkSession
    segmenter, *finer_segmenters = segmenters

    def segment_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = []
            for chunk in slice_by_bytes(batch["text"], CHUNK_BYTES):
                rows, *rest = segmenter(batch["text"][chunk])
                parts.append((chunk.start + rows, *rest))
            rows, starts, ends, anchors = map(np.concatenate, zip(*parts))
            data, offsets = to_byte_buffer(batch["text"])
            view, text_offsets = data.data, offsets[rows]
            spans = zip(
                (text_offsets + starts).tolist(), (text_offsets + ends).tolist()
            )
            digests = [xxhash.xxh3_128_digest(view[start:end]) for start, end in spans]
            yield pa.record_batch(
                {
                    **{
                        name: batch[name].take(rows)
                        for name in ("key", "copies", "first_id")
                    },
                    "start": starts.astype(np.int32),
                    "end": ends.astype(np.int32),
                    "anchor": anchors,
                    "digest": pa.array(digests, pa.binary()),
                    "leads": ~pd.Index(anchors).duplicated(),
                    "recurs": pd.Index(anchors).duplicated(keep=False),
                }
            )

    def match_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in rebatch_by_key(batches, "anchor", SEGMENTS_PER_SHARD):
            rows, starts, ends, first_ids = matcher(shard)
            digests = shard["digest"].combine_chunks().take(rows)
            names = ["digest", "match_start", "match_end", "first_id"]
            yield pa.record_batch([digests, starts, ends, first_ids], names)

    # An anchor that recurs within a batch is already known to repeat, so only its first segment is
    # grouped with those of other batches. The rest are salted by key to avoid skew on hot anchors.
    anchor_window = Window.partitionBy("anchor", F.when(~F.col("leads"), F.hash("key")))
    segments = (
        texts.select("key", "text", "copies", "first_id")
        .mapInArrow(segment_batches, SEGMENT_SCHEMA)
        .withColumn("met", F.sum("copies").over(anchor_window))
        .where(F.col("recurs") | (F.col("met") > 1))
        .drop("leads", "recurs", "met")
    )
    segments.write.parquet(f"{work_dir}/segments", compression="zstd")
    segments = spark.read.schema(segments.schema).parquet(f"{work_dir}/segments")

    deduped = (
        segments.groupBy("anchor", "digest")
        .agg(
            F.sum("copies").alias("copies"),
            F.min("first_id").alias("first_id"),
            F.min(F.struct("key", "start", "end")).alias("example"),
        )
        .select("anchor", "digest", "copies", "first_id", "example.*")
    )
    deduped.write.parquet(f"{work_dir}/distinct", compression="zstd")
    deduped = spark.read.schema(deduped.schema).parquet(f"{work_dir}/distinct")

    def attach_text(segments_df: DataFrame) -> DataFrame:
        segment = F.struct("anchor", "digest", "copies", "first_id", "start", "end")
        return (
            segments_df.groupBy("key")
            .agg(F.collect_list(segment).alias("segment"))
            .join(texts, "key")
            .withColumn("text", _extract_span_bytes(F.col("text"), F.col("segment")))
            .select(F.inline_outer(F.arrays_zip("segment", "text")))
            .select("segment.*", "text")
            .drop("start", "end")
        )

    # The rebalance hint reshuffles the aggregate, which lets Spark split a skewed join partition.
    with_counts = deduped.join(
        deduped.groupBy("anchor").count().hint("rebalance"), "anchor"
    )
    with_counts.write.parquet(f"{work_dir}/sized", compression="zstd")
    with_counts = spark.read.schema(with_counts.schema).parquet(f"{work_dir}/sized")
    is_hot = F.col("count") > crowded_segments
    has_hot_anchors = not with_counts.where(is_hot).isEmpty()
    candidates = attach_text(with_counts.where(~is_hot))
    if has_hot_anchors and not finer_segmenters:
        candidates = candidates.unionByName(
            _aggregate_duplicate_windows(
                attach_text(with_counts.where(is_hot)), content
            )
        )
    matches = (
        candidates.repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(match_shards, MATCH_SCHEMA)
    )
    if has_hot_anchors and finer_segmenters:
        hot_segments = attach_text(with_counts.where(is_hot)).drop("anchor")
        hot_segments = hot_segments.withColumnRenamed("digest", "key").repartition(
            "key"
        )
        finer_dir = f"{work_dir}/finer"
        hot_segments = materialize_bucketed(hot_segments, "key", f"{finer_dir}/texts")
        finer_spans = _find_repeated_spans(
            hot_segments,
            finer_segmenters,
            matcher,
            content,
            crowded_segments,
            finer_dir,
        )
        matches = matches.union(finer_spans.select("key", F.inline("spans")))

    start = F.col("start") + F.col("match_start")
    end = F.col("start") + F.col("match_end")
    span_window = Window.partitionBy("key", "first_id").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        segments.select("digest", "key", "start")
        .join(matches, "digest")
        .select("key", start.alias("start"), end.alias("end"), "first_id")
        .repartition("key")
        .withColumn("opens", F.coalesce(F.col("start") > prev_max_end, F.lit(True)))
        .withColumn(
            "opened_at", F.max(F.when(F.col("opens"), F.col("start"))).over(span_window)
        )
        .groupBy("key", "first_id", F.col("opened_at").alias("start"))
        .agg(F.max("end").alias("end"))
        .groupBy("key")
        .agg(
            F.sort_array(F.collect_list(F.struct("start", "end", "first_id"))).alias(
                "spans"
            )
        )
    )


def remove_repeated_passages(
    docs: DataFrame,
    window_words: int = WINDOW_WORDS,
    crowded_segments: int = HOT_ANCHOR_THRESHOLD,
) -> DataFrame:
    """Remove every ``window_words``-word passage that also occurs in a document with a smaller id.

    Each shard verifies its repeated passages word by word, compiles them into an Aho-Corasick
    automaton and scans its segments with it. Returns ``doc_id``, ``n_words``, ``n_removed``, the
    single-spaced ``kept_text``, and the removed ``spans`` as byte offsets into the input, each with
    the ``first_id`` that contains the passage. Words are split on ASCII whitespace, and texts are
    never truncated.

    Each input row produces one output row. A null text has no words. Rows with the same id are not
    deduplicated against each other, and null ids sort last. Other columns are ignored, and empty
    input produces an empty result.
    """
    work_dir = get_job_dir(docs.sparkSession, "repeated_passages")
    texts = _write_bucketed_documents(docs, work_dir)
    anchor_lengths = sorted({window_words // 5 + 1, window_words})
    segmenters = [
        functools.partial(_build_word_segments, window=window_words, anchor=n)
        for n in anchor_lengths
    ]
    matcher = functools.partial(_locate_passages, window=window_words)
    # Latin-1 maps each byte to one character, so invalid UTF-8 is also compared exactly.
    normalized_text = F.regexp_replace(
        F.decode("text", "ISO-8859-1"), r"[\x20\x09-\x0D]+", " "
    )
    repeated_spans = _find_repeated_spans(
        texts, segmenters, matcher, normalized_text, crowded_segments, work_dir
    )

    def remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[s]
            for batch in batches
            for s in slice_by_bytes(batch["text"], CHUNK_BYTES)
        ):
            words = split_words(chunk["text"])
            spans = chunk["spans"]
            word_counts = np.diff(words.by_text)
            row_offsets = np.arange(len(chunk)) << 32
            word_positions = np.repeat(row_offsets, word_counts) + words.starts
            span_row_offsets = np.repeat(row_offsets, spans.value_lengths().to_numpy())
            coverage_deltas = np.zeros(len(word_positions) + 1, np.int64)
            for field_name, delta in (("start", 1), ("end", -1)):
                boundaries = (
                    span_row_offsets + spans.flatten().field(field_name).to_numpy()
                )
                np.add.at(
                    coverage_deltas, np.searchsorted(word_positions, boundaries), delta
                )
            keep_mask = np.cumsum(coverage_deltas[:-1]) == 0
            kept_offsets = lengths_to_offsets(keep_mask)[words.by_text]
            kept_words = pa.ListArray.from_arrays(
                kept_offsets, words.spelt.filter(keep_mask).cast("binary")
            )
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "n_words": word_counts,
                    "n_removed": word_counts - np.diff(kept_offsets),
                    "kept_text": pc.binary_join(kept_words, b" "),
                    "spans": spans,
                }
            )

    duplicate_spans = F.filter("spans", lambda span: span.first_id < F.col("first_id"))
    schema = f"""
        doc_id bigint, n_words bigint, n_removed bigint, kept_text binary,
        spans {repeated_spans.schema["spans"].dataType.simpleString()}
    """
    return (
        texts.join(repeated_spans, "key", "left")
        .withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
        .select("doc_id", "text", F.coalesce(duplicate_spans, F.array()).alias("spans"))
        .mapInArrow(remove_spans, schema)
        .withColumn("kept_text", F.col("kept_text").cast("string"))
    )


def remove_long_matches(
    docs: DataFrame,
    min_bytes: int = MIN_MATCH_BYTES,
    crowded_segments: int = HOT_ANCHOR_THRESHOLD,
    audit_bytes: int | None = None,
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` that occurs more than once in the corpus.

    Each shard builds a run-length index and computes its matching statistics. Matches may overlap
    or occur within one document, but never cross document boundaries. All occurrences are removed,
    including the first. Returns ``doc_id``, ``n_bytes``, the maximal removed ``spans`` and
    ``kept_bytes``, which may contain partial multi-byte characters. Texts are never truncated.

    If ``audit_bytes`` is set, the remaining text is searched again for matches of that shorter
    length. These are not removed, but ``n_still_repeated`` counts the bytes they cover.

    Each input row produces one output row. Ids do not affect matching: they may be null, and a
    duplicate row counts as another occurrence. A null text is treated as empty. Other columns are
    ignored, and empty input produces an empty result.
    """
    work_dir = get_job_dir(docs.sparkSession, "long_matches")
    texts = _write_bucketed_documents(docs, work_dir)

    def find_matches(df: DataFrame, length: int, stage_dir: str) -> DataFrame:
        anchor_lengths = sorted(
            {min(min_bytes // 13 + 1, length), length - length // 20, length}
        )
        segmenters = [
            functools.partial(_build_byte_segments, window=length, anchor=n)
            for n in anchor_lengths
        ]
        matcher = functools.partial(_locate_long_matches, min_bytes=length)
        return _find_repeated_spans(
            df, segmenters, matcher, F.col("text"), crowded_segments, stage_dir
        )

    repeated_spans = find_matches(texts, min_bytes, work_dir)
    if audit_bytes:
        repeated_spans = materialize_bucketed(
            repeated_spans, "key", f"{work_dir}/found"
        )

    text, spans = F.col("text"), F.col("spans")
    gaps = F.zip_with(
        F.array_prepend(spans.end, F.lit(0).cast("long")),
        F.array_append(spans.start, F.col("n_bytes")),
        lambda start, end: F.struct(start.alias("start"), end.alias("end")),
    )
    kept_bytes = F.array_join(
        _extract_span_bytes(text, gaps).cast("array<string>"), ""
    ).cast("binary")
    removed_spans = F.transform("spans", lambda span: span.dropFields("first_id"))
    deduped = (
        texts.join(repeated_spans, "key", "left")
        .withColumn("spans", F.coalesce(removed_spans, F.array()))
        .withColumn("n_bytes", F.length(text).cast("long"))
        .withColumn("kept_bytes", kept_bytes)
    )
    columns = ["doc_id", "n_bytes", "spans", "kept_bytes"]
    if audit_bytes:
        remaining_texts = deduped.select(
            "key", "copies", "first_id", F.col("kept_bytes").alias("text")
        )
        n_covered = F.aggregate(
            spans, F.lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
        )
        audit_counts = find_matches(
            remaining_texts, audit_bytes, f"{work_dir}/audit"
        ).select("key", n_covered.alias("n"))
        deduped = deduped.join(audit_counts, "key", "left")
        columns.append(F.coalesce("n", F.lit(0)).alias("n_still_repeated"))
    return deduped.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select(
        columns
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document results of removing 50-word passages found in earlier documents."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return remove_repeated_passages(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def long_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document results of removing repeated substrings of at least 400 bytes.

    Shorter repeats of at least ``AUDIT_BYTES`` are kept but counted in ``n_still_repeated`` and,
    together with the removed bytes, in ``repeated_share``.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    n_removed = F.col("n_bytes") - F.length("kept_bytes")
    n_repeated = n_removed + F.col("n_still_repeated")
    return remove_long_matches(docs, audit_bytes=AUDIT_BYTES).select(
        "doc_id",
        "n_bytes",
        n_removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
        "n_still_repeated",
        (n_repeated / F.greatest("n_bytes", F.lit(1))).alias("repeated_share"),
    )
