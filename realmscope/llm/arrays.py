"""Vectorized helpers that process a batch of texts as one byte buffer, avoiding character loops."""

import itertools
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash


class TokenizedTexts(NamedTuple):
    """The words of a batch of texts, in order, with their byte offsets."""

    spelt: pa.LargeBinaryArray
    starts: np.ndarray  # byte offsets relative to the start of the containing text
    ends: np.ndarray
    by_text: (
        np.ndarray
    )  # index of each text's first word, followed by the total word count


def get_byte_offsets(texts: pa.Array) -> np.ndarray:
    """Return each text's start offset in a string or binary array's buffer, plus the end offset."""
    is_large = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(
        texts.type
    )
    if not len(texts):
        return np.zeros(1, np.int64)
    offsets = np.frombuffer(texts.buffers()[1], np.int64 if is_large else np.int32)
    return offsets[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated bytes of non-null texts, and their offsets."""
    offsets = get_byte_offsets(texts)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def from_byte_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Build a binary array from bytes and offsets; the inverse of :func:`to_byte_buffer`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def slice_by_bytes(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Return evenly sized slices of at most ``max_bytes`` plus one text, never splitting a text."""
    offsets = get_byte_offsets(texts)
    n_chunks = (offsets[-1] - offsets[0]) // max_bytes + 1
    starts = np.searchsorted(
        offsets, np.linspace(offsets[0], offsets[-1], n_chunks, endpoint=False)
    )
    boundaries = np.unique(np.append(starts, len(texts))).tolist()
    return itertools.starmap(slice, itertools.pairwise(boundaries))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to cumulative start offsets, followed by the end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def classify_characters(data: np.ndarray, classify: Callable[[str], int]) -> np.ndarray:
    """Map each byte of valid UTF-8 to the class of the character it belongs to."""
    ascii_classes = bytes(classify(chr(code)) for code in range(128)).ljust(256, b"\0")
    classes = np.frombuffer(bytearray(data.data).translate(ascii_classes), np.uint8)
    non_ascii = np.flatnonzero(data >= 0x80)
    if len(non_ascii):
        code_points = np.frombuffer(
            data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        indices, distinct = pd.factorize(code_points)
        non_ascii_classes = np.array(
            [classify(chr(code)) for code in distinct], np.uint8
        )[indices]
        classes[non_ascii] = non_ascii_classes[np.cumsum(data[non_ascii] >= 0xC0) - 1]
    return classes


def split_words(
    texts: pa.Array, is_word_char: Callable[[str], bool] | None = None
) -> TokenizedTexts:
    """Split texts into runs of characters matching ``is_word_char``, or on ASCII whitespace."""
    data, offsets = to_byte_buffer(texts)
    if is_word_char:
        in_word = classify_characters(data, is_word_char).view(bool)
    else:
        in_word = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = in_word[1:] != in_word[:-1]
    is_boundary[offsets] = True
    starts = np.flatnonzero(in_word & is_boundary[:-1])
    ends = np.flatnonzero(in_word & is_boundary[1:]) + 1
    first_word_indices = np.searchsorted(starts, offsets)
    text_starts = np.repeat(offsets[:-1], np.diff(first_word_indices))
    words = from_byte_buffer(data[in_word], lengths_to_offsets(ends - starts))
    return TokenizedTexts(
        words, starts - text_starts, ends - text_starts, first_word_indices
    )


def hash_words(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hashes of the distinct words, and each word's index into those hashes."""
    encoded = words.dictionary_encode()
    distinct = encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
    )
    return hashes, encoded.indices.to_numpy()


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, target_rows: int
) -> Iterator[pa.Table]:
    """Rebatch input sorted by ``key`` into tables of ``target_rows``, extended to end on a group."""
    pending = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        pending = table if pending is None else pa.concat_tables([pending, table])
        group_starts = find_run_starts(pending[key].to_numpy())
        start = 0
        while (index := np.searchsorted(group_starts, start + target_rows)) < len(
            group_starts
        ):
            yield pending[start : group_starts[index]]
            start = group_starts[index]
        pending = pending[start:]
    if pending is not None and pending.num_rows:
        yield pending
