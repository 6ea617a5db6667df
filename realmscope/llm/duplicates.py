"""Exact and near-duplicate detection for documents.

Both operators read each text once, write a narrow table of digests to the shared checkpoint
directory, and run all their shuffles on that table. Duplicates are combined map-side before the
shuffle, so a text that makes up a third of the corpus costs no more than any other.
"""

import heapq
import itertools
import struct
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from realmscope.llm.arrays import (
    slice_by_bytes,
    to_byte_buffer,
    concat_ranges,
    find_run_starts,
    rebatch_by_key,
)
from realmscope.sources.storage import ensure_checkpoint_dir, get_job_dir

# A key with at least this many rows is a hot key, too large to join in a single task.
HOT_KEY_ROW_THRESHOLD = 100
MAX_HOT_KEYS = 100_000

MERGE_FAN_IN = 4
# Layout of a sorted-run entry: the text's digest, SHA-256 and length; the best row so far, as
# null-id flag, id and row number; and the row count. Entries sort by these fields in this order.
RUN_ENTRY_FORMAT = ">Q32sq?qqq"
RUN_SCHEMA = "run bigint, digest_range bigint, entries binary"
DIGEST_BITS = 63
# Texts are compared if they share a hash prefix with a duplicated text. The prefix length bounds
# the size of the broadcast.
CANDIDATE_BITS = 22

SHINGLE_SIZE = 3
SHINGLE_SEED = 42
MAX_HAMMING_DISTANCE = 3
RING_SEGMENTS = 8
KEY_CHAIN_LENGTH = 5
TILE_ROWS = 512
CHUNK_BYTES = 1 << 18
COMPARISON_BATCH_ROWS = 1 << 16


def _skew_join_groups(rows: DataFrame, groups: DataFrame, key: str) -> DataFrame:
    """Left-join ``rows`` (with a ``row_no``) to ``groups`` (with a ``group_size``) on ``key``.

    To avoid skew, hot keys are broadcast and their rows are salted in the join for the other keys.
    """
    group_struct = F.struct(*groups.drop(key).columns)
    hot_groups = (
        groups.filter(F.col("group_size") >= HOT_KEY_ROW_THRESHOLD)
        .orderBy(F.desc("group_size"), key)
        .limit(MAX_HOT_KEYS)
        .select(key, group_struct.alias("hot"))
    )
    all_groups = groups.select(
        key, F.lit(-1).cast("long").alias("salt"), group_struct.alias("other")
    )
    return (
        rows.join(F.broadcast(hot_groups), key, "left")
        .withColumn(
            "salt", F.when(F.col("hot").isNotNull(), F.col("row_no")).otherwise(-1)
        )
        .withColumn("salted", F.struct(key, "salt"))
        .join(
            all_groups.select(F.struct(key, "salt").alias("salted"), "other"),
            "salted",
            "left",
        )
        .withColumn("facts", F.coalesce("hot", "other"))
        .select(*rows.columns, "facts.*")
    )


def filter_kept_documents(docs: DataFrame, dedup_results: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` marked ``kept`` by exact or near deduplication, with all columns.

    The join key combines id and text hash, so ids may be null or duplicated. Rows with the same id
    and text are deduplicated to one.
    """
    text_sha256 = F.sha2(F.coalesce("text", F.lit("")), 256)
    kept_rows = dedup_results.filter(F.col("kept"))
    return (
        docs.groupBy(F.concat_ws(":", text_sha256, "doc_id").alias("identity"))
        .agg(F.first(F.struct("*")).alias("doc"))
        .join(
            kept_rows.select(
                F.concat_ws(":", "text_sha256", "doc_id").alias("identity")
            ),
            "identity",
            "left_semi",
        )
        .select("doc.*")
    )


def _deduplicate_run(
    entries: Iterable[tuple], run_id: int, range_count: int, digest_bits: int
) -> pa.Table:
    """Combine sorted entries for the same text, and range-partition the run by digest.

    Digests can collide, so entries are combined only if their SHA-256 and length also match.
    """
    buffers: dict[int, bytearray] = {}
    for (digest, _, _), duplicates in itertools.groupby(
        entries, key=lambda entry: entry[:3]
    ):
        *best_entry, count = next(duplicates)
        buffer = buffers.setdefault(digest * range_count >> digest_bits, bytearray())
        buffer += struct.pack(
            RUN_ENTRY_FORMAT, *best_entry, count + sum(dup[-1] for dup in duplicates)
        )
    return pa.table(
        {
            "run": pa.array([run_id] * len(buffers), pa.int64()),
            "digest_range": pa.array(buffers, pa.int64()),
            "entries": pa.array(buffers.values(), pa.binary()),
        }
    )


def _tree_merge_digests(digests: DataFrame, fan_in: int, digest_bits: int) -> DataFrame:
    """Tree-reduce the digests of all partitions to one entry per distinct text.

    Each round merges ``fan_in`` adjacent sorted runs, as in a binomial reduction. To avoid a
    single-task bottleneck at the root, each round also splits a run into ``fan_in`` times as many
    digest ranges. Every merge at every level is therefore about the size of one input partition.
    """

    def build_initial_runs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for partition_id, partition_rows in itertools.groupby(
            rows, key=lambda row: row[0]
        ):
            entries = ((*row[1:], 1) for row in partition_rows)
            yield from _deduplicate_run(
                entries, partition_id // fan_in, fan_in, digest_bits
            ).to_batches()

    def merge_round(runs: DataFrame, next_range_count: int) -> DataFrame:
        def merge_range(table: pa.Table) -> pa.Table:
            buffers = table["entries"].to_pylist()
            merged = heapq.merge(
                *(struct.iter_unpack(RUN_ENTRY_FORMAT, buffer) for buffer in buffers)
            )
            parent_run_id = table["run"][0].as_py() // fan_in
            return _deduplicate_run(
                merged, parent_run_id, next_range_count, digest_bits
            )

        return runs.groupBy("run", "digest_range").applyInArrow(merge_range, RUN_SCHEMA)

    def unpack_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for buffer in (buffer for batch in batches for buffer in batch["entries"]):
            entries = struct.iter_unpack(RUN_ENTRY_FORMAT, buffer.as_py())
            _, sha256, _, id_is_null, sort_key, row_no, count = zip(*entries)
            columns = [
                pa.array(column)
                for column in (sha256, id_is_null, sort_key, row_no, count)
            ]
            yield pa.record_batch(
                columns, ["sha256", "no_id", "order", "keep_row", "group_size"]
            )

    entry_columns = ["digest", "sha256", "n_bytes", "no_id", "order", "row_no"]
    runs = (
        digests.select(F.spark_partition_id().alias("partition"), *entry_columns)
        .sortWithinPartitions(*entry_columns)
        .mapInArrow(build_initial_runs, RUN_SCHEMA)
    )
    n_partitions = digests.rdd.getNumPartitions()
    merged_partitions = fan_in
    while merged_partitions < n_partitions:
        merged_partitions *= fan_in
        runs = merge_round(runs, merged_partitions)
    return merge_round(runs, merged_partitions).mapInArrow(
        unpack_entries,
        "sha256 binary, no_id boolean, order bigint, keep_row bigint, group_size bigint",
    )


def find_exact_duplicates(
    docs: DataFrame,
    keep_largest: bool = False,
    fan_in: int = MERGE_FAN_IN,
    digest_bits: int = DIGEST_BITS,
    compare_texts: bool = True,
) -> DataFrame:
    """Group identical texts by tree-merging sorted digest runs, and mark one row per group to keep.

    Returns one row per input row with ``doc_id``, ``keep_id`` (the group's smallest id, or largest
    with ``keep_largest``), ``group_size``, ``kept`` and ``text_sha256``. Every tree level verifies
    matching digests by SHA-256 and length. With ``compare_texts``, each group's texts are also
    compared byte by byte, and the job fails rather than drop a text on a hash collision.

    Null text is treated as empty, and texts are never truncated. Exactly one row per group is kept,
    even if entire rows are duplicated. A null id is chosen only if all ids in the group are null.
    Other columns are ignored, and empty input produces empty output.
    """
    if fan_in < 2 or not 0 < digest_bits <= DIGEST_BITS:
        raise ValueError(
            f"fan_in must be at least 2, and digest_bits from 1 to {DIGEST_BITS}"
        )
    ensure_checkpoint_dir(docs.sparkSession)
    text = F.coalesce("text", F.lit(""))
    doc_id = F.col("doc_id").cast("long")
    digest = F.shiftrightunsigned(F.xxhash64(text), 64 - digest_bits)
    # The merge keeps the smallest sort key. Bitwise NOT reverses the id order without overflow.
    sort_key = F.bitwise_not(doc_id) if keep_largest else doc_id
    digests = docs.select(
        doc_id,
        digest.alias("digest"),
        F.unhex(F.sha2(text, 256)).alias("sha256"),
        F.octet_length(text).alias("n_bytes"),
        doc_id.isNull().alias("no_id"),
        F.coalesce(sort_key, F.lit(0)).alias("order"),
        F.monotonically_increasing_id().alias("row_no"),
    ).checkpoint()
    keep_id = F.bitwise_not("order") if keep_largest else F.col("order")
    groups = (
        _tree_merge_digests(digests, fan_in, digest_bits)
        .withColumn("keep_id", F.when(~F.col("no_id"), keep_id))
        .select("sha256", "keep_id", "keep_row", "group_size")
        .checkpoint()
    )

    if compare_texts:
        prefix = F.shiftrightunsigned(F.xxhash64("sha256"), 64 - CANDIDATE_BITS).alias(
            "prefix"
        )
        duplicate_prefixes = (
            groups.filter(F.col("group_size") > 1).select(prefix).distinct()
        )
        collisions = (
            docs.select(F.unhex(F.sha2(text, 256)).alias("sha256"), text.alias("text"))
            .select("*", prefix)
            .join(F.broadcast(duplicate_prefixes), "prefix", "left_semi")
            .groupBy("sha256")
            .agg((F.min("text") == F.max("text")).alias("identical"))
            .filter(~F.col("identical"))
        )
        if not collisions.isEmpty():
            raise RuntimeError("different texts have the same SHA-256")

    return _skew_join_groups(
        digests.select("doc_id", "sha256", "row_no"), groups, "sha256"
    ).select(
        "doc_id",
        "keep_id",
        "group_size",
        (F.col("row_no") == F.col("keep_row")).alias("kept"),
        F.lower(F.hex("sha256")).alias("text_sha256"),
    )


def _compute_simhashes(texts: pa.Array, shingle_words: int) -> np.ndarray:
    """Compute each text's SimHash: the bitwise majority vote of its word-shingle hashes."""
    words = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(pc.ascii_lower(texts)))
    data, _ = to_byte_buffer(pc.binary_join(words, pa.scalar(" ", texts.type)))
    first_words = words.offsets.to_numpy()[:-1]
    word_counts = words.value_lengths().to_numpy()
    _, word_offsets = to_byte_buffer(words.values)
    spaces_before = np.arange(len(words.values)) - np.repeat(
        np.arange(len(texts)), word_counts
    )
    starts = word_offsets[:-1] + spaces_before
    ends = word_offsets[1:] + spaces_before

    # Splitting a blank text gives one empty word.
    has_words = ends[first_words] > starts[first_words]
    shingle_sizes = np.minimum(word_counts, shingle_words)
    shingle_counts = (word_counts - shingle_sizes + 1) * has_words
    shingle_first_words = concat_ranges(first_words, shingle_counts)
    shingle_last_words = (
        shingle_first_words + np.repeat(shingle_sizes, shingle_counts) - 1
    )
    buffer = data.tobytes()
    hash_fn = xxhash.xxh64_intdigest
    spans = zip(starts[shingle_first_words].tolist(), ends[shingle_last_words].tolist())
    hashes = np.array(
        [hash_fn(buffer[start:end], SHINGLE_SEED) for start, end in spans], "<u8"
    )

    # Building a histogram for each of the 8 bytes is much faster than counting each of 64 bits.
    byte_to_bits = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)
    bin_offsets = np.repeat(np.arange(len(texts)) * 256, shingle_counts)
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=len(texts) * 256).reshape(-1, 256)
        @ byte_to_bits
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority = 2 * np.hstack(bit_counts) > shingle_counts[:, None]
    return np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()


def _build_chain_masks(segments: int) -> np.ndarray:
    """Return the bit mask of each chain of consecutive segments, indexed by ``[length, start]``."""
    boundaries = [64 * segment // segments for segment in range(segments + 1)]
    masks = np.array(
        [2**end - 2**start for start, end in itertools.pairwise(boundaries)], np.uint64
    )
    rotations = [
        np.zeros_like(masks),
        *(np.roll(masks, -step) for step in range(segments)),
    ]
    return np.bitwise_or.accumulate(rotations)


def _build_pigeonring_keys(
    max_distance: int, segments: int, key_chain: int
) -> list[tuple[int, int]]:
    """Return (start segment, bit mask) pairs such that near duplicates match under some mask.

    A chain within its distance thresholds has a bounded number of differing segments. Each mask
    covers a chain of ``key_chain`` segments, minus one allowed combination of differing segments.
    """
    chain_masks = _build_chain_masks(segments).view(np.int64)
    keys = []
    lengths = range(1, key_chain + 1)
    for differing in itertools.combinations(
        lengths, key_chain * max_distance // segments
    ):
        if all(
            n <= length * max_distance // segments
            for n, length in enumerate(differing, 1)
        ):
            masks = chain_masks[key_chain].copy()
            for length in differing:
                masks ^= chain_masks[length] ^ chain_masks[length - 1]
            keys += enumerate(masks.tolist())
    return keys


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Apply union-find to index pairs. ``roots`` maps each index to the lowest one in its set."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots


def _find_near_duplicate_edges(
    fingerprints: DataFrame,
    max_distance: int,
    segments: int,
    key_chain: int,
    tile_rows: int,
) -> DataFrame:
    """Return edges (``src``, ``dst``) that connect all fingerprints within ``max_distance``.

    Uses the pigeonring principle: if the segments of two such fingerprints are arranged in a ring,
    there is a start from which every chain of n segments differs in at most
    n * max_distance / segments bits. Short chains bucket the candidates, longer chains prune them,
    and the remaining pairs get a full Hamming distance check. Each task emits a spanning forest
    rather than all matching pairs.
    """
    keys = _build_pigeonring_keys(max_distance, segments, key_chain)
    chain_masks = _build_chain_masks(segments)
    bucket_keys = [
        F.struct(
            F.lit(start).cast("tinyint").alias("start"),
            F.xxhash64(F.lit(key_index), F.col("fingerprint").bitwiseAND(mask)).alias(
                "bucket"
            ),
        )
        for key_index, (start, mask) in enumerate(keys)
    ]
    bucketed = fingerprints.select("fingerprint", F.inline(F.array(*bucket_keys)))

    # To limit skew, split hot buckets into tiles and compare each pair of tiles in its own cell.
    hot_buckets = (
        bucketed.groupBy("bucket")
        .agg(F.ceil(F.count("*") / tile_rows).alias("tiles"))
        .filter(F.col("tiles") > 1)
    )
    spark = fingerprints.sparkSession
    hot_buckets_path = f"{get_job_dir(spark, 'simhash_buckets')}/crowded"
    hot_buckets.hint("rebalance").write.parquet(hot_buckets_path)
    n_tiles = F.coalesce("tiles", F.lit(1))
    tile = F.pmod(F.xxhash64("fingerprint"), n_tiles)
    other_tile = F.col("other_tile")
    cells = (
        bucketed.join(
            spark.read.schema(hot_buckets.schema).parquet(hot_buckets_path),
            "bucket",
            "left",
        )
        .withColumn("other_tile", F.explode(F.sequence(F.lit(0), n_tiles - 1)))
        .select(
            F.xxhash64(
                "bucket", F.least(tile, other_tile), F.greatest(tile, other_tile)
            ).alias("cell"),
            "start",
            "fingerprint",
        )
    )

    def compare_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in rebatch_by_key(batches, "cell", COMPARISON_BATCH_ROWS):
            simhashes = table["fingerprint"].to_numpy().view(np.uint64)
            starts = table["start"].to_numpy()
            cell_sizes = np.diff(
                find_run_starts(table["cell"].to_numpy()), append=len(table)
            )
            cell_ends = np.repeat(np.cumsum(cell_sizes), cell_sizes)
            rows = np.arange(len(table))
            roots = np.arange(len(table))
            for offset in range(1, cell_sizes.max()):
                rows = rows[rows + offset < cell_ends[rows]]
                candidates = rows[roots[rows] != roots[rows + offset]]
                diff_bits = simhashes[candidates] ^ simhashes[candidates + offset]
                for length in range(1, segments):
                    chain_distance = np.bitwise_count(
                        diff_bits & chain_masks[length, starts[candidates]]
                    )
                    within_threshold = (
                        chain_distance <= length * max_distance // segments
                    )
                    candidates = candidates[within_threshold]
                    diff_bits = diff_bits[within_threshold]
                candidates = candidates[np.bitwise_count(diff_bits) <= max_distance]
                roots = _union_sets(roots, candidates, candidates + offset)
            nodes = table["node"].to_numpy()
            has_parent = roots != np.arange(len(table))
            yield pa.record_batch(
                {"src": nodes[has_parent], "dst": nodes[roots[has_parent]]}
            )

    return (
        cells.repartition("cell")
        .sortWithinPartitions("cell")
        .withColumn("node", F.xxhash64("fingerprint"))
        .mapInArrow(compare_candidates, "src bigint, dst bigint")
    )


def _find_connected_components(edges: DataFrame) -> DataFrame:
    """Return a connected-component ``label`` for every ``node`` that has an edge.

    Each iteration contracts every node into its smallest neighbour, until no edges remain. Node ids
    are hashes, so paths shrink by a constant factor. Before contraction, each batch rewrites its
    edges as star graphs, which resolves everything that is connected within the batch.
    """
    spark = edges.sparkSession
    work_dir = get_job_dir(spark, "simhash_components")

    def to_star_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            endpoints = np.concatenate(
                [batch["src"].to_numpy(), batch["dst"].to_numpy()]
            )
            nodes, node_indices = np.unique(endpoints, return_inverse=True)
            roots = nodes[
                _union_sets(np.arange(len(nodes)), *node_indices.reshape(2, -1))
            ]
            is_leaf = nodes != roots
            yield pa.record_batch({"src": nodes[is_leaf], "dst": roots[is_leaf]})

    src, dst = F.col("src"), F.col("dst")
    labels = None
    for iteration in itertools.count():
        observation = Observation()
        (
            edges.select(
                F.greatest(src, dst).alias("src"), F.least(src, dst).alias("dst")
            )
            .filter(src != dst)
            .distinct()
            .mapInArrow(to_star_edges, edges.schema)
            .observe(observation, F.count("*").alias("links"))
            .write.parquet(f"{work_dir}/links-{iteration}")
        )
        edges = spark.read.schema(edges.schema).parquet(f"{work_dir}/links-{iteration}")
        if not observation.get["links"]:
            return edges.toDF("node", "label") if labels is None else labels

        parents = (
            edges.select(F.explode(F.array(src, dst)).alias("child"), dst)
            .groupBy("child")
            .agg(F.min(dst).alias("parent"))
        )
        parents.write.parquet(f"{work_dir}/parents-{iteration}")
        parents = spark.read.schema(parents.schema).parquet(
            f"{work_dir}/parents-{iteration}"
        )
        edges = (
            edges.join(parents.toDF("src", "new_src"), "src")
            .join(parents.toDF("dst", "new_dst"), "dst")
            .select(F.col("new_src").alias("src"), F.col("new_dst").alias("dst"))
        )
        if labels is None:
            labels = parents.toDF("node", "label")
        else:
            labels = labels.join(
                parents.toDF("label", "parent"), "label", "left"
            ).select("node", F.coalesce("parent", "label").alias("label"))


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_SIZE,
    max_distance: int = MAX_HAMMING_DISTANCE,
    segments: int = RING_SEGMENTS,
    key_chain: int = KEY_CHAIN_LENGTH,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Group documents transitively by SimHash Hamming distance of at most ``max_distance``.

    Returns one row per input row with ``doc_id``, its 64-bit ``fingerprint``, ``component_id`` (the
    smallest id in its connected component), ``group_size``, ``kept`` and ``text_sha256``. The last
    three parameters only affect performance. The defaults index each fingerprint under 24 keys of
    32 bits; beyond ten billion texts, use ``key_chain=7`` for 56 keys of 40 bits.

    ASCII letters are lowercased and words are split on ASCII whitespace. A text shorter than a
    shingle is treated as one shingle. Null and blank texts have fingerprint 0 and are matched like
    any other, and texts are never truncated. Exactly one row per component is kept, even if entire
    rows are duplicated. A null id is chosen only if all ids in the component are null. Other
    columns are ignored, and empty input produces empty output.
    """
    if not (0 <= max_distance < segments <= 64 and 0 < key_chain <= segments):
        raise ValueError(
            "segments must exceed max_distance and be from key_chain to 64"
        )
    ensure_checkpoint_dir(docs.sparkSession)

    @F.arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        slices = slice_by_bytes(texts, CHUNK_BYTES)
        return pa.array(
            np.concatenate(
                [_compute_simhashes(texts[s], shingle_words) for s in slices]
            )
        )

    text = F.coalesce("text", F.lit(""))
    hashed_docs = docs.select(
        F.col("doc_id").cast("long"),
        simhash(text).alias("fingerprint"),
        F.unhex(F.sha2(text, 256)).alias("sha256"),
        F.monotonically_increasing_id().alias("row_no"),
    ).checkpoint()
    sort_key = F.struct(
        F.col("doc_id").isNull().alias("no_id"), "doc_id", "sha256", "row_no"
    )
    fingerprints = (
        hashed_docs.groupBy("fingerprint")
        .agg(F.min(sort_key).alias("best"), F.count("*").alias("group_size"))
        .checkpoint()
    )

    edges = _find_near_duplicate_edges(
        fingerprints, max_distance, segments, key_chain, tile_rows
    )
    # XXH64 of a single long is a bijection, so distinct fingerprints get distinct node ids.
    labelled = (
        fingerprints.withColumn("node", F.xxhash64("fingerprint"))
        .join(_find_connected_components(edges), "node", "left")
        .withColumn("label", F.coalesce("label", "node"))
        .checkpoint()
    )
    components = (
        labelled.groupBy("label")
        .agg(F.min("best").alias("best"), F.sum("group_size").alias("group_size"))
        .checkpoint()
    )
    members = labelled.select("fingerprint", "label", F.col("node").alias("row_no"))
    groups = (
        _skew_join_groups(members, components, "label")
        .drop("label", "row_no")
        .checkpoint()
    )
    return _skew_join_groups(hashed_docs, groups, "fingerprint").select(
        "doc_id",
        "fingerprint",
        F.col("best.doc_id").alias("component_id"),
        "group_size",
        (F.col("row_no") == F.col("best.row_no")).alias("kept"),
        F.lower(F.hex("sha256")).alias("text_sha256"),
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one to keep: the latest (largest id) with the same text."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return find_exact_duplicates(docs, keep_largest=True)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return find_near_duplicates(docs).select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
        "group_size",
        "kept",
    )
