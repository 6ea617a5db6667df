"""Pack examples into training sequences subject to multiple capacity limits.

Each sequence has a limit on tokens, segments and loss tokens, which makes this a vector bin packing
problem. Sequences are filled one at a time using the dot-product heuristic (Panigrahy, Talwar,
Uyeda and Wieder, 2011): among the pieces that still fit, choose the one whose demand vector has the
largest weighted dot product with the remaining capacity.

Each task tokenizes its own rows and packs them in pools of bounded size. No text is shuffled, and
the order of a mix is preserved across pools. Only the last, partially filled sequence of each task
is shuffled, so that it can be repacked with those of other tasks.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from realmscope.llm.arrays import slice_by_bytes, lengths_to_offsets
from realmscope.llm.tokens import (
    LIBRARY_CACHE_BYTES,
    ORC_OPTIONS,
    crc32_of_ids,
    default_tokenizer_path,
    make_library_encoder,
)
from realmscope.sources.storage import get_job_dir

EOS_TOKEN_ID = 1
MAX_PADDING = 16

# Selecting a piece scans the whole pool, so a pool is packed once it reaches either threshold.
POOL_EXAMPLES = 1_024
POOL_TOKENS = 1 << 21
# Number of tasks whose final sequences are repacked together.
TASKS_PER_REMAINDER = 1_000

PIECE_SCHEMA = """
    doc_id bigint, doc_tokens bigint, start bigint, prompt_tokens bigint, ids array<int>,
    sequence_id bigint, offset bigint, unfinished boolean
"""
EXAMPLE_COLUMNS = ["doc_id", "doc_tokens", "start", "prompt_tokens", "ids"]


class SequenceLimits(NamedTuple):
    """Capacity limits for a single sequence."""

    tokens: int = 2_048
    segments: int = 128
    loss_tokens: int = 2_048


def plan_sequences(
    lengths: np.ndarray,
    prompt_lengths: np.ndarray,
    limits: SequenceLimits,
    max_padding: int | None,
) -> np.ndarray:
    """Plan the packing of one pool as rows of (example, start, length, sequence, sequence offset).

    The first ``prompt_lengths`` tokens of each example are excluded from the loss. Examples that
    exceed the sequence limits are split up front. Ties go to the longer piece, then the earlier one.
    """
    pieces = []
    for example, (length, prompt_length) in enumerate(
        zip(lengths.tolist(), prompt_lengths.tolist())
    ):
        start = 0
        while start < length:
            end = min(
                length,
                start + limits.tokens,
                max(start, prompt_length) + limits.loss_tokens,
            )
            pieces.append(
                (
                    example,
                    start,
                    end - start,
                    1,
                    max(end - max(start, prompt_length), 0),
                )
            )
            start = end
    pieces = np.array(sorted(pieces, key=lambda piece: -piece[2]), np.float64).T.copy()
    examples = pieces[0]
    starts = pieces[1]
    demands = pieces[2:]
    tokens, _, loss_tokens = demands

    # Normalise each limit to 1 and weight it by the number of sequences it alone would require.
    capacity = np.array(limits, np.float64)
    weights = demands.sum(axis=1) / capacity**3
    placements = []
    num_pending = len(examples)
    sequence = 0
    remaining = capacity.copy()
    while num_pending:
        candidates = demands
        scores = (
            (weights * remaining)
            @ candidates
            * ((tokens <= remaining[0]) & (loss_tokens <= remaining[2]))
        )
        best = scores.argmax()
        if not scores[best] and max_padding is not None and remaining[0] > max_padding:
            # No whole piece fits, so try each piece's longest fitting prefix, if it has loss tokens.
            prefix_lengths = np.minimum(
                tokens - np.maximum(loss_tokens - remaining[2], 0), remaining[0]
            )
            candidates = np.array(
                [prefix_lengths, demands[1], prefix_lengths - (tokens - loss_tokens)]
            )
            scores = (weights * remaining) @ candidates * (candidates[2] > 0)
            best = scores.argmax()
        if scores[best]:
            selected = candidates[:, best].copy()
            offset = limits.tokens - remaining[0]
            placements.append(
                (examples[best], starts[best], selected[0], sequence, offset)
            )
            remaining -= selected
            starts[best] += selected[0]
            demands[:, best] -= selected
            demands[1, best] = tokens[best] > 0
            num_pending -= not tokens[best]
        if not (scores[best] and remaining[0] and remaining[1]):
            sequence = sequence + 1
            remaining = capacity.copy()
    return np.array(placements, np.int64)


def _pack_pool(
    pool: pa.Table,
    first_sequence_id: int,
    limits: SequenceLimits,
    max_padding: int | None,
) -> pa.Table:
    """Pack a pool into ``PIECE_SCHEMA`` rows ordered by sequence.

    Pieces in the last sequence are flagged as ``unfinished``.
    """
    ids = pool["ids"].combine_chunks()
    lengths = ids.value_lengths().to_numpy()
    prompt_lengths = pool["prompt_tokens"].to_numpy()
    plan = plan_sequences(lengths, prompt_lengths, limits, max_padding)
    rows, starts, sizes, sequences, offsets = plan.T
    flat_ids = ids.flatten().to_numpy()
    flat_starts = lengths_to_offsets(lengths)[rows] + starts
    id_slices = [
        flat_ids[start:end]
        for start, end in zip(flat_starts.tolist(), (flat_starts + sizes).tolist())
    ]
    return pa.table(
        {
            "doc_id": pool["doc_id"].take(rows),
            "doc_tokens": pool["doc_tokens"].take(rows),
            "start": pool["start"].to_numpy()[rows] + starts,
            "prompt_tokens": np.clip(prompt_lengths[rows] - starts, 0, sizes),
            "ids": pa.ListArray.from_arrays(
                lengths_to_offsets(sizes), np.concatenate(id_slices)
            ),
            "sequence_id": first_sequence_id + sequences,
            "offset": offsets,
            "unfinished": sequences == sequences[-1],
        }
    )


def _rebatch_into_pools(
    examples: Iterable[pa.RecordBatch],
) -> Iterator[list[pa.RecordBatch]]:
    """Regroup batches of examples into pools of bounded size."""
    pool = []
    for batch in examples:
        for start in range(0, len(batch), POOL_EXAMPLES):
            pool.append(batch[start : start + POOL_EXAMPLES])
            num_tokens = sum(len(chunk["ids"].flatten()) for chunk in pool)
            if sum(map(len, pool)) >= POOL_EXAMPLES or num_tokens >= POOL_TOKENS:
                yield pool
                pool = []
    if pool:
        yield pool


def _pack_partition(
    examples: Iterable[pa.RecordBatch],
    limits: SequenceLimits,
    max_padding: int | None,
    remainder: bool,
) -> Iterator[pa.RecordBatch]:
    """Pack a partition one pool at a time, carrying each pool's last sequence into the next."""
    carryover, next_sequence_id = (
        [],
        (2 * TaskContext.get().partitionId() + remainder) << 32,
    )
    for new_batches in _rebatch_into_pools(examples):
        pool = pa.Table.from_batches(
            [batch.select(EXAMPLE_COLUMNS) for batch in carryover + new_batches]
        )
        pieces = _pack_pool(pool, next_sequence_id, limits, max_padding)
        num_finished = pieces["unfinished"].index(True).as_py()
        yield from pieces[:num_finished].to_batches()
        carryover, next_sequence_id = (
            pieces[num_finished:].to_batches(),
            pieces["sequence_id"][-1].as_py(),
        )
    yield from carryover


def pack_documents(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    limits: SequenceLimits = SequenceLimits(),
    prompt: Column | None = None,
    max_padding: int | None = MAX_PADDING,
    eos_token_id: int = EOS_TOKEN_ID,
) -> None:
    """Tokenize each row as one example and write the packed examples to a new store at ``path``.

    An example consists of its ``prompt`` tokens, which are excluded from the loss, followed by its
    ``text`` tokens and ``eos_token_id``, which are included. Each token belongs to exactly one
    piece. If a sequence would have more than ``max_padding`` unused tokens, it is filled with the
    prefix of another example. With ``max_padding=None``, which suits instruction data, only
    examples that exceed the limits are split.

    Every row becomes an example, even if its id is null or duplicated. A null prompt or text is
    treated as empty, so the example still has its EOS token, and texts are never truncated. Ties
    go to the longer piece, then the earlier one. Other columns are ignored, and empty input
    produces an empty store. An existing store is not overwritten.
    """
    if min(limits) < 1:
        raise ValueError(
            "a sequence must have room for a segment of one token that bears loss"
        )
    spark = docs.sparkSession
    encode = make_library_encoder(spark, tokenizer_path)

    def tokenize_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        interleave_indices = np.arange(2 * len(batch)).reshape(2, -1).T.ravel()
        texts = pa.concat_arrays([batch["prompt"], batch["text"]]).take(
            interleave_indices
        )
        ids = pa.concat_arrays([chunk for _, chunk in encode(texts)])
        boundaries = ids.offsets.to_numpy().astype(np.int64)
        ids_with_eos = np.insert(ids.values.to_numpy(), boundaries[2::2], eos_token_id)
        offsets = boundaries[::2] + np.arange(len(batch) + 1)
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "doc_tokens": np.diff(offsets),
                "start": np.zeros(len(batch), np.int64),
                "prompt_tokens": np.diff(boundaries)[::2],
                "ids": pa.ListArray.from_arrays(offsets, ids_with_eos),
            }
        )

    def tokenize_and_pack(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunks = (
            b[rows]
            for b in batches
            for rows in slice_by_bytes(b["text"], LIBRARY_CACHE_BYTES)
        )
        return _pack_partition(
            map(tokenize_batch, chunks), limits, max_padding, remainder=False
        )

    def repack_remainder(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _pack_partition(batches, limits, max_padding, remainder=True)

    input_cols = {
        "prompt": F.lit("") if prompt is None else prompt,
        "text": F.col("text"),
    }
    text_cols = [
        F.make_valid_utf8(F.coalesce(input_cols[name], F.lit(""))).alias(name)
        for name in input_cols
    ]
    pieces = docs.select(F.col("doc_id").cast("long"), *text_cols).mapInArrow(
        tokenize_and_pack, PIECE_SCHEMA
    )
    pieces.write.options(**ORC_OPTIONS).orc(f"{path}/pieces")
    # Unfinished pieces are at the end of each file, so ORC row indexes let the scan skip the rest.
    (
        spark.read.schema(PIECE_SCHEMA)
        .orc(f"{path}/pieces")
        .filter(F.col("unfinished"))
        .repartition(F.floor(F.shiftright("sequence_id", 33) / TASKS_PER_REMAINDER))
        .sortWithinPartitions("sequence_id", "offset")
        .mapInArrow(repack_remainder, PIECE_SCHEMA)
        .write.options(**ORC_OPTIONS)
        .orc(f"{path}/remainder")
    )


def read_pieces(spark: SparkSession, path: str) -> DataFrame:
    """Read a store's pieces with their token ``ids`` and positions in their example and sequence.

    ``start`` is the piece's token offset within its example, and ``doc_tokens`` is the example's
    total token count. The last ``loss_tokens`` tokens of a piece contribute to the loss. Sequence
    ids are unique but not consecutive.
    """
    pieces = (
        spark.read.schema(PIECE_SCHEMA)
        .orc(f"{path}/pieces")
        .filter(~F.col("unfinished"))
    )
    length = F.size("ids").cast("long")
    return pieces.union(
        spark.read.schema(PIECE_SCHEMA).orc(f"{path}/remainder")
    ).select(
        "doc_id",
        "start",
        length.alias("length"),
        "doc_tokens",
        "sequence_id",
        "offset",
        (length - F.col("prompt_tokens")).alias("loss_tokens"),
        "ids",
    )


def assemble_sequences(
    pieces: DataFrame, limits: SequenceLimits = SequenceLimits(), pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with its ``input_ids``, ``loss_mask`` and ``segment_lengths``.

    The ids and mask are padded to the token limit, unless their length is a power of two.
    """

    def build_loss_mask(piece: Column) -> Column:
        prompt_mask = F.array_repeat(
            F.lit(False), (piece.length - piece.loss_tokens).cast("int")
        )
        return F.concat(
            prompt_mask, F.array_repeat(F.lit(True), piece.loss_tokens.cast("int"))
        )

    def flatten_and_pad(segments: Column, pad_value: object) -> Column:
        num_tokens = F.col("used")
        pad_length = (
            F.when(F.bit_count(num_tokens) == 1, 0)
            .otherwise(limits.tokens - num_tokens)
            .cast("int")
        )
        return F.concat(
            F.flatten(segments), F.array_repeat(F.lit(pad_value), pad_length)
        )

    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "length", "loss_tokens", "ids"))
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"), F.sum("length").alias("used"))
        .select(
            "sequence_id",
            flatten_and_pad(F.col("pieces.ids"), pad_id).alias("input_ids"),
            flatten_and_pad(F.transform("pieces", build_loss_mask), False).alias(
                "loss_mask"
            ),
            F.col("pieces.length").alias("segment_lengths"),
        )
    )


def packed_documents(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Pack all documents into 2,048-token sequences and return each piece with a checksum.

    Plain documents have no prompt, so all of their tokens contribute to the loss.
    """
    store_path = get_job_dir(spark, "packed_documents", out_dir)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    pack_documents(docs, store_path, tokenizer_path or default_tokenizer_path())
    checksum = crc32_of_ids(F.col("ids")).alias("ids_crc32")
    return read_pieces(spark, store_path).select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "loss_tokens",
    )
