"""Build a trie of conversation prefixes to measure savings from prefix caching or tree attention.

Identical conversations are deduplicated into one weighted sequence with a list of the conversation
ids that terminate there, and only those sequences are expanded into prefixes. A sequence that is
not a proper prefix of another is a leaf. Each node is a distinct prefix with its weights summed.

Text is never shuffled and no conversation is collected into a single task. A turn is identified by
a 128-bit hash of its role and text, and a prefix by the XOR of its turn hashes, each rehashed with
its depth. XOR is a running aggregate, so even a very long conversation is distributed across tasks.
"""

import hashlib
import itertools
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from realmscope.operators.timelines import with_running

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
HASH_COLUMNS = ["high", "low"]
# A node's terminal ids are stored in chunks, each covering a range of 2**CHUNK_BITS ids.
CHUNK_BITS = 12
DIGEST_BATCH_SIZE = 10_000


class PrefixTrie(NamedTuple):
    """A prefix trie stored as three DataFrames.

    Attributes:
        nodes: One row per ``node``, with its ``parent``, ``depth`` and last ``turn_id``; the count
            (``n_convs``) and minimum id (``conv_id``) of conversations sharing the prefix;
            ``parent_conv_id`` and ``n_children``; and the subtree totals ``n_leaves`` and
            ``saved_tokens``.
        ends: The sorted ``conv_ids`` that terminate at each ``node``, split by ascending ``chunk``.
        turns: The ``role`` and ``text`` of each ``turn_id``. Evaluated lazily.
    """

    nodes: DataFrame
    ends: DataFrame
    turns: DataFrame


def _to_binary_id(high: Column, low: Column) -> Column:
    """Concatenate two 64-bit values into a 16-byte id."""
    return F.unhex(F.concat(*(F.lpad(F.hex(half), 16, "0") for half in (high, low))))


def _build_prefix_steps(turns: DataFrame, conv_ids: DataFrame) -> DataFrame:
    """Return each conversation's root and turns by ``depth``, with their prefix hash terms."""
    word_count = F.regexp_count("text", F.lit(WORD_PATTERN)).alias("words")
    projected = turns.select("conv_id", "turn", "role", "turn_id", word_count)
    depth_agg = {"depth": (F.sum, F.lit(1))}
    numbered = with_running(
        projected, ["conv_id"], ["turn", "role", "turn_id"], depth_agg
    )
    hashes = [
        F.xxhash64(F.lit(half), "turn_id", "depth").alias(half) for half in HASH_COLUMNS
    ]
    return (
        numbered.select("conv_id", "depth", "turn_id", "words", *hashes)
        .unionByName(conv_ids.distinct(), allowMissingColumns=True)
        .fillna(0, ["depth", "words", *HASH_COLUMNS])
    )


def _add_parent_child_columns(nodes: DataFrame) -> DataFrame:
    """Add ``parent_conv_id`` and ``n_children``.

    The root or a common prefix may be the parent of most nodes, so the join key is salted to avoid
    skew. The ``brood`` column is the salt, with at most one value per shuffle partition.
    """
    num_partitions = int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    children = nodes.withColumn(
        "brood", F.pmod(F.xxhash64("node"), F.lit(num_partitions))
    )
    parents = nodes.select(
        F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id")
    )
    salted_parents = (
        children.groupBy("parent", "brood").count().join(parents, "parent").checkpoint()
    )
    child_counts = salted_parents.groupBy(F.col("parent").alias("node")).agg(
        F.sum("count").alias("n_children")
    )
    return (
        children.join(salted_parents.drop("count"), ["parent", "brood"], "left")
        .join(child_counts, "node", "left")
        .fillna(0, ["n_children"])
        .drop("brood")
    )


def build_prefix_trie(
    conversations: DataFrame, conv_ids: DataFrame | None = None
) -> PrefixTrie:
    """Build a prefix trie from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Each node is a distinct sequence of leading turns, and the root is the empty sequence. A node
    shared by n conversations saves n - 1 times the word count of its last turn. The optional
    ``conv_ids`` DataFrame can list additional conversations that have no turns.

    Turns are ordered by ``turn`` (nulls first), then role, then hash; duplicate rows count as
    separate turns. A null role or text is treated as empty, texts and conversations are never
    truncated, and rows with a null ``conv_id`` are dropped. Other columns are ignored. If there are
    no conversations, the trie has no nodes, not even a root.
    """
    conv_id = F.col("conv_id").cast("long")
    node = F.col("node")
    depth = F.col("depth")
    content_cols = [
        F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")
    ]
    turn_id = _to_binary_id(
        *(F.xxhash64(F.lit(half), "role", "text") for half in HASH_COLUMNS)
    )
    turns = conversations.filter(conv_id.isNotNull()).select(
        conv_id, "turn", *content_cols
    )
    turns = turns.withColumn("turn_id", turn_id)
    all_conv_ids = turns.select(conv_id)
    if conv_ids is not None:
        all_conv_ids = all_conv_ids.union(conv_ids.select(conv_id).dropna())
    steps = _build_prefix_steps(turns, all_conv_ids).checkpoint()

    terminal_ids = (
        steps.groupBy("conv_id")
        .agg(_to_binary_id(*map(F.bit_xor, HASH_COLUMNS)).alias("node"))
        .groupBy(node, F.shiftright("conv_id", CHUNK_BITS).alias("chunk"))
        .agg(F.sort_array(F.collect_list("conv_id")).alias("conv_ids"))
        .checkpoint()
    )
    # Deduplicate identical conversations, using the minimum conv_id as the representative.
    sequences = terminal_ids.groupBy(node).agg(
        F.min(F.col("conv_ids")[0]).alias("conv_id"),
        F.sum(F.size("conv_ids")).alias("weight"),
    )
    xor_aggs = {f"{half}_so_far": (F.bit_xor, F.col(half)) for half in HASH_COLUMNS}
    parent_hashes = (
        F.col(f"{half}_so_far").bitwiseXOR(F.col(half)) for half in HASH_COLUMNS
    )
    prefixes = (
        with_running(
            steps.join(sequences.drop("node"), "conv_id"),
            ["conv_id"],
            ["depth"],
            xor_aggs,
        )
        .withColumn("node", _to_binary_id(*map(F.col, xor_aggs)))
        .withColumn("parent", F.when(depth > 0, _to_binary_id(*parent_hashes)))
        .drop(*HASH_COLUMNS, *xor_aggs)
        .checkpoint()
    )
    proper_prefixes = prefixes.select(F.col("parent").alias("node")).dropna().distinct()
    leaves = sequences.join(proper_prefixes, "node", "left_anti")
    nodes = (
        prefixes.join(
            leaves.select("conv_id", F.lit(True).alias("to_leaf")), "conv_id", "left"
        )
        .groupBy(node, "parent", depth, "turn_id", "words")
        .agg(
            F.min("conv_id").alias("conv_id"),
            F.sum("weight").alias("n_convs"),
            F.count("to_leaf").alias("n_leaves"),
        )
        .checkpoint()
    )

    # Attribute each node's savings to the sequence with its minimum conv_id. A reverse running sum
    # per sequence then counts them once for each ancestor, avoiding a node-to-ancestor join.
    saved_tokens = ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens")
    node_savings = nodes.select("conv_id", depth, saved_tokens).filter(
        F.col("saved_tokens") > 0
    )
    prefix_savings = prefixes.select("conv_id", depth, node).join(
        node_savings, ["conv_id", "depth"], "left"
    )
    savings_agg = {"saved_tokens": (F.sum, F.col("saved_tokens"))}
    subtree_savings = (
        with_running(
            prefix_savings, ["conv_id"], ["depth"], savings_agg, descending=True
        )
        .filter(F.col("saved_tokens") > 0)
        .groupBy(node)
        .agg(F.sum("saved_tokens").alias("saved_tokens"))
    )
    return PrefixTrie(
        _add_parent_child_columns(nodes)
        .join(subtree_savings, "node", "left")
        .fillna(0, ["saved_tokens"]),
        terminal_ids,
        turns.select("turn_id", "role", "text").distinct(),
    )


def _hash_terminal_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute the SHA-256 of each node's terminal ids incrementally from its sorted chunks."""
    chunks = (row for batch in batches for row in zip(*batch.to_pydict().values()))

    def iter_digests() -> Iterator[dict]:
        for node, group in itertools.groupby(chunks, key=lambda chunk: chunk[0]):
            digest = hashlib.sha256(next(group)[1])
            for _, joined_ids in group:
                digest.update(b"," + joined_ids)
            yield {"node": node, "ends_sha256": digest.hexdigest()}

    digest_rows = iter_digests()
    while rows := list(itertools.islice(digest_rows, DIGEST_BATCH_SIZE)):
        yield pa.RecordBatch.from_pylist(rows)


def build_trie_report(trie: PrefixTrie) -> DataFrame:
    """Return each node's metrics and the SHA-256 of its sorted, comma-separated terminal ids."""
    joined_ids = F.array_join(F.col("conv_ids").cast("array<string>"), ",").cast(
        "binary"
    )
    digests = (
        trie.ends.repartition("node")
        .sortWithinPartitions("node", "chunk")
        .select("node", joined_ids.alias("listed"))
        .mapInArrow(_hash_terminal_ids, "node binary, ends_sha256 string")
    )
    return trie.nodes.join(digests, "node", "left").select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
