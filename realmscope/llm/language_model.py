"""Document scoring with a hierarchical Pitman-Yor bigram language model of the whole corpus.

In the Chinese restaurant process representation, each context word has a restaurant. The words
that follow it are its customers, seated at tables labelled with their word. Each table adds one
customer to a shared parent restaurant, whose base distribution is uniform. A word's probability is

    (customers - discount * tables + (strength + discount * total tables) * parent probability)
    / (strength + total customers)

Table counts are inferred by blocked Gibbs sampling. Given a Gamma weight for each restaurant and a
draw of the parent's word distribution, the table counts of all bigrams are independent and are
sampled in parallel; given the table counts, so are the weights. Predictive probabilities are
averaged over several sweeps.

The model retains every word and bigram, so it is never broadcast. It is partitioned into document
blocks, word shards and bigram shards. To avoid skew from frequent words, blocks pre-aggregate their
counts and bigrams are hash-partitioned on both words. One row per bigram would be many times the
size of the corpus, so these groups exchange messages: compressed integer columns with a sender, a
receiver and a topic. Responses preserve request order, so they need not repeat the request keys.
"""

import functools
import itertools
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from realmscope.llm.arrays import (
    slice_by_bytes,
    hash_words,
    lengths_to_offsets,
    find_run_starts,
    split_words,
)
from realmscope.sources.storage import get_job_dir, materialize_bucketed

BLOCK_BYTES = 16 << 20
CHUNK_BYTES = 1 << 20
SHARD_ROWS = 1_200_000
MESSAGE_SCHEMA = (
    "sender bigint, receiver bigint, topic string, n_rows bigint, payload binary"
)
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Log weights are quantised to integer multiples of this step for serialisation.
LOG_WEIGHT_STEP = 1 / 64
MAX_EXACT_CUSTOMERS = 512
BASE_SMOOTHING = 0.1
SCORE_SCHEMA = """
    doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint,
    base_score double, score double, perplexity double
"""


class SamplerConfig(NamedTuple):
    """Pitman-Yor hyperparameters for both levels, and the number of burn-in and retained sweeps.

    Table counts are sampled exactly for groups of up to ``exact_customers``, and from a close
    approximation for larger groups. With ``math.inf`` every draw is exact, but the time per sweep
    is quadratic in the largest count.
    """

    discount: float = 0.8
    strength: float = 1.0
    burn_in: int = 1
    samples: int = 3
    seed: int = 0
    exact_customers: float = MAX_EXACT_CUSTOMERS


class _SweepState(NamedTuple):
    """The materialised shard state and parent restaurant totals after a Gibbs sweep."""

    pair_shards: DataFrame
    word_shards: DataFrame
    customers: int
    tables: int


def _encode_messages(
    topic: str, sender: int, receivers: np.ndarray | int, *columns: np.ndarray
) -> pa.Table:
    """Encode rows, which must be sorted by receiver, as one message per receiver.

    The payload header holds each column's width in bytes. The values follow, split into byte planes
    that are compressed separately. A topic ending in ``+`` has a mostly ascending first column,
    which is delta-encoded.
    """
    n_rows = len(columns[0])
    receivers = np.atleast_1d(receivers)[:n_rows]
    run_starts = find_run_starts(receivers)
    values = [np.asarray(column, "<i8") for column in columns]
    if topic.endswith("+"):
        deltas = np.ediff1d(values[0], to_begin=0)[:n_rows]
        deltas[run_starts], values[0] = values[0][run_starts], deltas
    widths = [
        (int(column.view("<u8").max(initial=0)).bit_length() + 7) // 8
        for column in values
    ]
    planes = [
        column.view(np.uint8)[n::8]
        for column, w in zip(values, widths)
        for n in range(w)
    ]

    offsets = np.append(run_starts, n_rows)
    compressor = zstandard.ZstdCompressor(1)
    payloads = []
    for start, end in itertools.pairwise(offsets.tolist()):
        stream = compressor.compressobj(len(planes) * (end - start))
        chunks = [bytes(widths)]
        for plane in planes:
            chunks.append(stream.compress(np.ascontiguousarray(plane[start:end])))
            chunks.append(stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK))
        payloads.append(b"".join([*chunks, stream.flush()]))
    return pa.table(
        {
            "sender": np.full(len(run_starts), sender, np.int64),
            "receiver": receivers[run_starts].astype(np.int64),
            "topic": pa.repeat(topic, len(run_starts)),
            "n_rows": np.diff(offsets),
            "payload": pa.array(payloads, pa.binary()),
        }
    )


def _decode_messages(
    messages: pa.Table, topic: str, n_columns: int, party: str = "sender"
) -> list[np.ndarray]:
    """Decode a topic into its ``party`` column and ``n_columns`` value columns, sorted by party."""
    messages = messages.filter(pc.equal(messages["topic"], topic)).sort_by(party)
    row_counts = messages["n_rows"].to_numpy()
    decompress = zstandard.ZstdDecompressor().decompress
    offsets = lengths_to_offsets(row_counts).tolist()
    values = np.zeros((n_columns, offsets[-1]), "<i8")
    for (start, end), payload in zip(
        itertools.pairwise(offsets), messages["payload"].to_pylist()
    ):
        decompressed = np.frombuffer(decompress(payload[n_columns:]), np.uint8)
        planes = iter(decompressed.reshape(-1, end - start))
        for column, width in zip(values[:, start:end], payload):
            for n in range(width):
                column.view(np.uint8)[n::8] = next(planes)
        if topic.endswith("+"):
            values[0, start:end].cumsum(out=values[0, start:end])
    party_ids = messages[party].to_numpy()
    party_ids = (
        np.broadcast_to(party_ids, row_counts)
        if len(row_counts) == 1
        else np.repeat(party_ids, row_counts)
    )
    return [party_ids, *values]


def _unique_with_inverse(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique values and their inverse indices. Values must be non-negative.

    When it fits, each value's index is packed into its low bits, because sorting the packed values
    is three times as fast as argsort.
    """
    index_bits = len(values).bit_length()
    if values.max(initial=0) >> 63 - index_bits:
        return np.unique(values, return_inverse=True)
    order = np.arange(len(values))
    packed = values << index_bits
    packed |= order
    packed.sort()
    np.bitwise_and(packed, 2**index_bits - 1, out=order)
    packed >>= index_bits
    is_run_start = np.ones(len(values), bool)
    inverse = np.empty(len(values), np.int32)
    is_run_start[1:] = packed[1:] != packed[:-1]
    inverse[order] = np.cumsum(is_run_start, dtype=np.int32) - 1
    return packed.compress(is_run_start), inverse


def _sum_by_key(
    keys: np.ndarray, values: np.ndarray, min_length: int = 0
) -> np.ndarray:
    """Sum ``values`` by key, returning an integer array indexed by key."""
    return np.bincount(keys, values, min_length).astype(np.int64)


def sample_table_counts(
    customers: np.ndarray,
    log_weights: np.ndarray,
    discount: float,
    rng: np.random.Generator,
    exact_customers: float = MAX_EXACT_CUSTOMERS,
) -> np.ndarray:
    """Sample the table count for each group of customers, given the log weight of a new table.

    The probability of t tables is proportional to weight^t times the generalised Stirling number
    that sums over all seating arrangements with t tables. Groups larger than ``exact_customers``
    use a saddle-point approximation of that distribution.
    """
    tables = np.minimum(customers, 1)
    exact_idx = np.flatnonzero((customers > 1) & (customers <= exact_customers))
    exact_idx = exact_idx[np.argsort(customers[exact_idx], kind="stable")]
    # Log Stirling numbers for 1, 2, ... tables, extended incrementally as the group size grows.
    log_stirling = np.zeros(1)
    for group in np.split(exact_idx, find_run_starts(customers[exact_idx]))[1:]:
        support = np.arange(1, customers[group[0]] + 1)
        for n_seated in range(len(log_stirling), len(support)):
            log_existing_table = log_stirling + np.log(
                n_seated - discount * support[:n_seated]
            )
            new_table_term = np.append(-np.inf, log_stirling)
            log_stirling = np.logaddexp(
                np.append(log_existing_table, -np.inf), new_table_term
            )
        logits = log_stirling[:, None] + support[:, None] * log_weights[group]
        cum_weights = np.exp(logits - logits.max(axis=0)).cumsum(axis=0)
        tables[group] += (cum_weights < cum_weights[-1] * rng.random(len(group))).sum(
            axis=0
        )

    # The saddle point y solves weight * (1 - y) * y^(discount - 1) = customers; bisect on log y.
    approx_idx = np.flatnonzero(customers > exact_customers)
    log_ratio = log_weights[approx_idx] - np.log(customers[approx_idx])
    log_y = np.full(len(approx_idx), -256.0)
    step = 128.0
    while step > 1e-9:
        too_low = log_ratio + np.log(-np.expm1(log_y)) + (discount - 1) * log_y > 0
        log_y = log_y + np.where(too_low, step, -step)
        step = step / 2
    new_table_term = np.exp(log_ratio) * -np.expm1(discount * log_y) / discount
    tables[approx_idx] += rng.binomial(
        customers[approx_idx] - 1, np.minimum(new_table_term, 1)
    )
    return tables


def _build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Tokenise documents into blocks, each with a hash-sorted vocabulary and indices into it."""
    for docs in (
        batch[s]
        for batch in batches
        for s in slice_by_bytes(batch["text"], BLOCK_BYTES)
    ):
        # The empty string is the end-of-document token and the context of the next first word.
        word_bytes = [pa.array([b""], pa.large_binary())]
        lengths = []
        for chunk in slice_by_bytes(docs["text"], CHUNK_BYTES):
            words = split_words(pc.ascii_lower(docs["text"][chunk]))
            word_bytes.append(words.spelt)
            lengths += np.diff(words.by_text).tolist()
        word_bytes = pa.concat_arrays(word_bytes)
        hashes, hash_indices = hash_words(word_bytes)
        hashes, inverse = np.unique(hashes, return_inverse=True)
        tokens = inverse[
            np.insert(hash_indices[1:], np.cumsum(lengths), hash_indices[0])
        ]

        block_id = docs["row_no"][0].as_py()
        n_tokens = np.array(lengths) + 1
        held_out = docs["held_out"].to_numpy(zero_copy_only=False)
        counts = np.bincount(
            tokens[np.repeat(~held_out, n_tokens)], minlength=len(hashes)
        )
        id_columns = np.asarray(docs["doc_id"].fill_null(0)), np.asarray(
            docs["doc_id"].is_null()
        )
        yield from _encode_messages(
            "documents", block_id, block_id, *id_columns, held_out, n_tokens
        ).to_batches()
        yield from _encode_messages("tokens", block_id, block_id, tokens).to_batches()
        yield from _encode_messages(
            "words+", block_id, block_id, hashes.view(np.int64), counts
        ).to_batches()


def _emit_word_counts(block: pa.Table, n_word_shards: int) -> pa.Table:
    """Send a block's word counts to the word shards, which own equal hash ranges."""
    senders, hashes, counts = _decode_messages(block, "words+", 2)
    shard_ids = (hashes.view(np.uint64) >> 32) * n_word_shards >> 32
    return _encode_messages("words+", senders[0], shard_ids, hashes, counts)


def _assign_word_ids(reports: pa.Table) -> pa.Table:
    """Aggregate a word shard's counts and reply with them and word IDs (shard << 32 | index)."""
    shard_id = reports["receiver"][0].as_py()
    block_ids, hashes, counts = _decode_messages(reports, "words+", 2)
    _, word_idx = np.unique(hashes.view(np.uint64), return_inverse=True)
    counts = _sum_by_key(word_idx, counts)
    return pa.concat_tables(
        [
            _encode_messages(
                "ids+", shard_id, block_ids, shard_id << 32 | word_idx, counts[word_idx]
            ),
            _encode_messages(
                "lone tables",
                shard_id,
                shard_id,
                np.zeros_like(counts),
                np.zeros_like(counts),
            ),
            _encode_messages(
                "totals", shard_id, shard_id, [counts.sum()], [np.count_nonzero(counts)]
            ),
        ]
    )


def _get_distinct_bigrams(
    tokens: np.ndarray, word_ids: np.ndarray, n_bigram_shards: int
) -> list[np.ndarray]:
    """Return a block's distinct bigrams, sorted by shard.

    The result holds each bigram's shard, context and word, followed by each token's bigram index.
    """
    word_bits = len(word_ids).bit_length()
    keys, token_to_bigram = _unique_with_inverse(
        np.roll(tokens, 1) << word_bits | tokens
    )
    contexts = (keys >> word_bits).astype(np.int32)
    words = keys.astype(np.int32) & 2**word_bits - 1
    id_hashes = (word_ids.view(np.uint64) * HASH_MULTIPLIER >> 32).astype(np.uint32)
    shard_ids = (
        id_hashes.take(contexts) >> 1 ^ id_hashes.take(words)
    ) % n_bigram_shards
    shard_ids = shard_ids.astype(np.min_scalar_type(n_bigram_shards))
    order = np.argsort(shard_ids, kind="stable")
    inverse_order = np.empty(len(keys), np.int32)
    inverse_order[order] = np.arange(len(keys), dtype=np.int32)
    return [
        shard_ids.take(order),
        contexts.take(order),
        words.take(order),
        inverse_order.take(token_to_bigram),
    ]


def _emit_bigram_counts(
    block: pa.Table, messages: pa.Table, n_bigram_shards: int
) -> pa.Table:
    """Send all of a block's bigrams to their shards, with their counts in training documents."""
    senders, _, _, held_out, n_tokens = _decode_messages(block, "documents", 4)
    _, word_ids, _ = _decode_messages(messages, "ids+", 2)
    _, tokens = _decode_messages(block, "tokens", 1)
    shard_ids, contexts, words, token_to_bigram = _get_distinct_bigrams(
        tokens, word_ids, n_bigram_shards
    )
    counts = np.bincount(
        token_to_bigram[np.repeat(held_out == 0, n_tokens)], minlength=len(shard_ids)
    )
    return _encode_messages(
        "pairs+", senders[0], shard_ids, word_ids[contexts], word_ids[words], counts
    )


def _emit_table_counts(
    topic: str,
    shard_id: int,
    contexts: np.ndarray,
    words: np.ndarray,
    tables: np.ndarray,
) -> pa.Table:
    """Send each word's table counts, as a context and as a predicted word, to its word shard."""
    word_ids, inverse = _unique_with_inverse(np.concatenate([contexts, words]))
    sums = [
        _sum_by_key(indices, tables, len(word_ids))
        for indices in inverse.reshape(2, -1)
    ]
    return _encode_messages(topic, shard_id, word_ids >> 32, word_ids, *sums)


def _init_restaurants(reports: pa.Table, discount: float) -> pa.Table:
    """Aggregate a bigram shard's customers, initialise table counts and record block requests.

    A singleton bigram always has exactly one table, so singletons are aggregated only once.
    """
    shard_id = reports["receiver"][0].as_py()
    block_ids, contexts, words, counts = _decode_messages(reports, "pairs+", 3)
    (context_ids, contexts), (word_ids, words) = _unique_with_inverse(
        contexts
    ), _unique_with_inverse(words)
    word_bits = len(word_ids).bit_length()
    keys, request_to_bigram = _unique_with_inverse(
        contexts.astype(np.int64) << word_bits | words
    )
    contexts = context_ids[keys >> word_bits]
    words = word_ids[keys & 2**word_bits - 1]
    customers = _sum_by_key(request_to_bigram, counts)
    is_singleton = customers == 1
    is_repeated = customers > 1
    # Encode each request as its customer count (0 or 1), or 2 + its index among repeated bigrams.
    request_codes = np.where(is_repeated, np.cumsum(is_repeated) + 1, customers)[
        request_to_bigram
    ]
    tables = np.floor(customers[is_repeated] ** discount)
    return pa.concat_tables(
        [
            _encode_messages("requests+", shard_id, shard_id, block_ids, request_codes),
            _encode_messages(
                "pairs+",
                shard_id,
                shard_id,
                contexts[is_repeated],
                words[is_repeated],
                customers[is_repeated],
            ),
            _emit_table_counts(
                "lone tally+",
                shard_id,
                contexts[is_singleton],
                words[is_singleton],
                customers[is_singleton],
            ),
            _emit_table_counts(
                "tally+", shard_id, contexts[is_repeated], words[is_repeated], tables
            ),
        ]
    )


def _sample_parent(
    state: pa.Table,
    messages: pa.Table,
    config: SamplerConfig,
    sweep: int,
    table_weight: float,
) -> pa.Table:
    """Resample a word shard's parent table counts and draw its weights for the next sweep."""
    senders, *totals = _decode_messages(state, "lone tables", 2)
    shard_id = senders[0]
    n_words = len(senders)
    discount = config.discount
    rng = np.random.default_rng([config.seed, sweep, shard_id, 1])
    _, word_ids, *sums = _decode_messages(messages, "lone tally+", 3)
    singleton_totals = [
        total + _sum_by_key(word_ids & 0xFFFFFFFF, part, n_words)
        for total, part in zip(totals, sums)
    ]
    bigram_shard_ids, word_ids, *sums = _decode_messages(messages, "tally+", 3)
    word_idx = word_ids & 0xFFFFFFFF
    context_tables, customers = (
        total + _sum_by_key(word_idx, part, n_words)
        for total, part in zip(singleton_totals, sums)
    )

    log_weights = np.full(n_words, math.log(table_weight))
    tables = sample_table_counts(
        customers, log_weights, discount, rng, config.exact_customers
    )
    # The mass of unoccupied tables is split among the words using its expected value.
    masses = rng.gamma(customers - discount * tables) + table_weight * (customers > 0)
    context_weights = discount * rng.gamma(config.strength / discount + context_tables)
    weights = [
        np.rint(np.log(weight[word_idx]) / LOG_WEIGHT_STEP)
        for weight in (context_weights, masses)
    ]
    weights = [weight * (part > 0) for weight, part in zip(weights, sums)]
    shard_mass = masses.sum(keepdims=True).view(np.int64)
    return pa.concat_tables(
        [
            _encode_messages("weights", shard_id, bigram_shard_ids, *weights),
            _encode_messages("lone tables", shard_id, shard_id, *singleton_totals),
            _encode_messages(
                f"seating {sweep}",
                shard_id,
                shard_id,
                context_tables,
                customers,
                tables,
            ),
            _encode_messages(
                "totals",
                shard_id,
                shard_id,
                [customers.sum()],
                [tables.sum()],
                shard_mass,
            ),
        ]
    )


def _sample_restaurants(
    state: pa.Table,
    messages: pa.Table,
    config: SamplerConfig,
    sweep: int,
    total_mass: float,
) -> pa.Table:
    """Resample a bigram shard's table counts and aggregate them by word."""
    senders, contexts, words, customers = _decode_messages(state, "pairs+", 3)
    _, log_context_weights, log_masses = _decode_messages(messages, "weights", 2)
    inverse = _unique_with_inverse(np.concatenate([contexts, words]))[1].reshape(2, -1)
    log_weights = (
        log_context_weights[inverse[0]] + log_masses[inverse[1]]
    ) * LOG_WEIGHT_STEP - math.log(total_mass)
    shard_id, discount = senders[0], config.discount
    rng = np.random.default_rng([config.seed, sweep, shard_id, 2])
    tables = sample_table_counts(
        customers, log_weights, discount, rng, config.exact_customers
    )
    seating = _encode_messages(f"seating {sweep}", shard_id, shard_id, tables)
    return pa.concat_tables(
        [seating, _emit_table_counts("tally+", shard_id, contexts, words, tables)]
    )


def _emit_bigram_stats(state: pa.Table, messages: pa.Table, sweeps: range) -> pa.Table:
    """Send each block its bigrams' customer counts, and their table counts summed over sweeps."""
    senders, block_ids, request_codes = _decode_messages(state, "requests+", 2)
    customers = np.append([0, 1], _decode_messages(state, "pairs+", 3)[3])
    tables = sum(
        np.append([0, 1], _decode_messages(messages, f"seating {sweep}", 1)[1])
        for sweep in sweeps
    )
    # Encode table counts as the number of customers at existing tables, which is usually zero.
    extra_customers = customers * len(sweeps) - tables
    return _encode_messages(
        "pair answers",
        senders[0],
        block_ids,
        customers[request_codes],
        extra_customers[request_codes],
    )


def _emit_word_stats(state: pa.Table, messages: pa.Table, sweeps: range) -> pa.Table:
    """Send each block its words' customer and table counts for each sweep."""
    block_ids, word_ids, _ = _decode_messages(state, "ids+", 2, party="receiver")
    responses = []
    for sweep in sweeps:
        _, *seating = _decode_messages(messages, f"seating {sweep}", 3)
        columns = (column[word_ids & 0xFFFFFFFF] for column in seating)
        responses.append(
            _encode_messages(f"seating {sweep}", word_ids[0] >> 32, block_ids, *columns)
        )
    return pa.concat_tables(responses)


def _score_block(
    block: pa.Table,
    messages: pa.Table,
    config: SamplerConfig,
    parent_totals: dict[int, tuple[int, int]],
    train_tokens: int,
    vocabulary: int,
    n_bigram_shards: int,
) -> pa.Table:
    """Average each bigram's probability over sweeps and sum the log probabilities by document."""
    _, doc_ids, is_null_id, held_out, n_tokens = _decode_messages(block, "documents", 4)
    _, word_ids, counts = _decode_messages(messages, "ids+", 2)
    _, contexts, words, token_to_bigram = _get_distinct_bigrams(
        _decode_messages(block, "tokens", 1)[1], word_ids, n_bigram_shards
    )
    discount = config.discount
    strength = config.strength
    n_samples = len(parent_totals)

    customers, extra_customers = _decode_messages(messages, "pair answers", 2)[1:]
    probability = customers - discount * (customers - extra_customers / n_samples)
    for sweep, (total_customers, total_tables) in parent_totals.items():
        _, context_tables, customers, tables = _decode_messages(
            messages, f"seating {sweep}", 3
        )
        backoff_mass = (strength + discount * total_tables) / (vocabulary + 1)
        parent_prob = (customers - discount * tables + backoff_mass) / (
            strength + total_customers
        )
        probability += ((strength + discount * context_tables) / n_samples)[
            contexts
        ] * parent_prob[words]
    # Every occurrence of a word has one successor, so its count is its restaurant's customer count.
    probability /= (strength + counts)[contexts]
    unigram_prob = (counts + BASE_SMOOTHING) / (
        train_tokens + BASE_SMOOTHING * (vocabulary + 1)
    )

    doc_starts = lengths_to_offsets(n_tokens)[:-1]
    scores = np.add.reduceat(np.log10(probability)[token_to_bigram], doc_starts)
    return pa.table(
        {
            "doc_id": pa.array(doc_ids, mask=is_null_id > 0),
            "held_out": held_out > 0,
            "n_tokens": n_tokens,
            "n_known": np.add.reduceat(
                (counts > 0)[words][token_to_bigram], doc_starts, dtype=np.int64
            ),
            "train_tokens": np.full(len(doc_starts), train_tokens),
            "base_score": np.add.reduceat(
                np.log10(unigram_prob)[words][token_to_bigram], doc_starts
            ),
            "score": scores,
            "perplexity": 10 ** (-scores / n_tokens),
        }
    )


def _run_gibbs_sampler(
    words_df: DataFrame,
    bigrams_df: DataFrame,
    vocabulary: int,
    config: SamplerConfig,
    work_dir: str,
) -> Iterator[_SweepState]:
    """Yield the initial state, then the state after each subsequent Gibbs sweep."""
    topic = F.col("topic")
    rng = np.random.default_rng(config.seed)
    seating_df, parent_tables = bigrams_df, vocabulary
    for sweep in itertools.count():
        gamma_shape = config.strength / config.discount + parent_tables
        table_weight = config.discount * rng.gamma(gamma_shape) / (vocabulary + 1)
        parent_df = (
            words_df.filter(topic == "lone tables")
            .groupBy("sender")
            .cogroup(seating_df.filter(topic.endswith("tally+")).groupBy("receiver"))
            .applyInArrow(
                lambda state, messages: _sample_parent(
                    state, messages, config, sweep, table_weight
                ),
                MESSAGE_SCHEMA,
            )
        )
        words_df = materialize_bucketed(
            parent_df, "sender", f"{work_dir}/parent-{sweep}"
        )
        _, customers, tables, masses = _decode_messages(
            words_df.filter(topic == "totals").toArrow(), "totals", 3
        )
        parent_tables, total_mass = (
            tables.sum(),
            masses.view(np.float64).sum() + table_weight,
        )
        yield _SweepState(seating_df, words_df, customers.sum(), parent_tables)

        restaurants_df = (
            bigrams_df.filter(topic == "pairs+")
            .groupBy("sender")
            .cogroup(words_df.filter(topic == "weights").groupBy("receiver"))
            .applyInArrow(
                lambda state, messages: _sample_restaurants(
                    state, messages, config, sweep + 1, total_mass
                ),
                MESSAGE_SCHEMA,
            )
        )
        seating_df = materialize_bucketed(
            restaurants_df, "sender", f"{work_dir}/restaurants-{sweep + 1}"
        )


def score_documents(
    docs: DataFrame,
    held_out: Column,
    config: SamplerConfig = SamplerConfig(),
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """Train on all documents that are not ``held_out``, then score every document.

    Text is split on ASCII whitespace, A to Z are lowercased, and an end token is appended. Words
    are identified by 64-bit hashes. Returns ``doc_id``, ``held_out``, ``n_tokens``, the number of
    in-vocabulary tokens (``n_known``), the total ``train_tokens``, the text's log10 probability
    under a smoothed unigram baseline (``base_score``) and under the model (``score``), and the
    model's ``perplexity``. Scores are deterministic for a given input, partitioning and seed.

    Each input row produces one output row, and rows with null or duplicate IDs still count in
    training. A null ``held_out`` is treated as false. Null or blank text consists of just the end
    token, and texts are never truncated. With no training rows, every token maps to the unknown
    word, with probability 1. Other columns are ignored, and empty input gives an empty result.
    """
    if not (0 < config.discount < 1 and config.strength > 0 and config.samples > 0):
        raise ValueError(
            "discount must lie between 0 and 1; strength and samples must be positive"
        )
    work_dir = get_job_dir(docs.sparkSession, "language_model")
    topic = F.col("topic")
    input_df = docs.select(
        F.col("doc_id").cast("long"),
        F.coalesce("text", F.lit("")).alias("text"),
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        F.monotonically_increasing_id().alias("row_no"),
    )
    blocks_df = materialize_bucketed(
        input_df.mapInArrow(_build_blocks, MESSAGE_SCHEMA),
        "sender",
        f"{work_dir}/blocks",
    )
    rows_by_topic = dict(blocks_df.groupBy("topic").sum("n_rows").collect())
    n_word_shards = rows_by_topic.get("words+", 0) // shard_rows + 1
    n_bigram_shards = rows_by_topic.get("tokens", 0) // shard_rows + 1

    words_df = (
        blocks_df.filter(topic == "words+")
        .groupBy("sender")
        .applyInArrow(
            lambda block: _emit_word_counts(block, n_word_shards), MESSAGE_SCHEMA
        )
        .groupBy("receiver")
        .applyInArrow(_assign_word_ids, MESSAGE_SCHEMA)
    )
    words_df = materialize_bucketed(words_df, "sender", f"{work_dir}/words")
    _, *totals = _decode_messages(
        words_df.filter(topic == "totals").toArrow(), "totals", 2
    )
    train_tokens, vocab_size = (int(column.sum()) for column in totals)
    word_ids_df = words_df.filter(topic == "ids+")

    bigrams_df = (
        blocks_df.groupBy("sender")
        .cogroup(word_ids_df.groupBy("receiver"))
        .applyInArrow(
            lambda block, messages: _emit_bigram_counts(
                block, messages, n_bigram_shards
            ),
            MESSAGE_SCHEMA,
        )
        .groupBy("receiver")
        .applyInArrow(
            lambda reports: _init_restaurants(reports, config.discount), MESSAGE_SCHEMA
        )
    )
    bigrams_df = materialize_bucketed(bigrams_df, "sender", f"{work_dir}/pairs")

    chain = enumerate(
        _run_gibbs_sampler(words_df, bigrams_df, vocab_size, config, work_dir)
    )
    sweeps = range(1 + config.burn_in, 1 + config.burn_in + config.samples)
    samples = dict(itertools.islice(chain, sweeps.start, sweeps.stop))
    parent_totals = {
        sweep: (sample.customers, sample.tables) for sweep, sample in samples.items()
    }
    bigram_samples_df = functools.reduce(
        DataFrame.union, (s.pair_shards for s in samples.values())
    )
    word_samples_df = functools.reduce(
        DataFrame.union, (s.word_shards for s in samples.values())
    )

    bigram_stats_df = (
        bigrams_df.filter(topic.isin("requests+", "pairs+"))
        .groupBy("sender")
        .cogroup(
            bigram_samples_df.filter(topic.startswith("seating")).groupBy("receiver")
        )
        .applyInArrow(
            lambda state, messages: _emit_bigram_stats(state, messages, sweeps),
            MESSAGE_SCHEMA,
        )
    )
    word_stats_df = (
        word_ids_df.groupBy("sender")
        .cogroup(
            word_samples_df.filter(topic.startswith("seating")).groupBy("receiver")
        )
        .applyInArrow(
            lambda state, messages: _emit_word_stats(state, messages, sweeps),
            MESSAGE_SCHEMA,
        )
    )
    model_args = (config, parent_totals, train_tokens, vocab_size, n_bigram_shards)
    return (
        blocks_df.groupBy("sender")
        .cogroup(
            word_ids_df.union(bigram_stats_df).union(word_stats_df).groupBy("receiver")
        )
        .applyInArrow(
            lambda block, messages: _score_block(block, messages, *model_args),
            SCORE_SCHEMA,
        )
    )


def document_perplexity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document, holding out a tenth of the documents for evaluation."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return score_documents(
        docs, held_out=F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    )
