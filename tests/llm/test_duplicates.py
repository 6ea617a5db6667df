"""Test exact and near-duplicate detection against brute-force reference implementations."""

import hashlib
import itertools
import random
from collections import Counter

import pyarrow.parquet as pq
import pytest
import xxhash
from pyspark.sql import functions as F

from realmscope.llm import duplicates
from tests.llm.corpora import documents, make_edge_case_rows, prose, sort_rows


def reference_exact_groups(rows: list[tuple], select_id) -> list[tuple]:
    ids_by_text = {}
    for doc_id, text in rows:
        ids_by_text.setdefault(text or "", []).append(doc_id)
    return [
        (
            doc_id,
            select_id(
                (other for other in ids_by_text[text or ""] if other is not None),
                default=None,
            ),
            len(ids_by_text[text or ""]),
            hashlib.sha256((text or "").encode()).hexdigest(),
        )
        for doc_id, text in rows
    ]


def reference_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[n : n + 3]) for n in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [f"{xxhash.xxh64_intdigest(shingle, 42):064b}" for shingle in shingles]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in zip(*hashes)),
        2,
    )


def reference_connected_components(
    fingerprints: set[int], max_distance: int = 3
) -> dict[int, frozenset]:
    components = {fingerprint: frozenset([fingerprint]) for fingerprint in fingerprints}
    for a, b in itertools.combinations(fingerprints, 2):
        if ((a ^ b) % 2**64).bit_count() <= max_distance and b not in components[a]:
            components.update(
                dict.fromkeys(
                    components[a] | components[b], components[a] | components[b]
                )
            )
    return components


def reference_near_duplicate_groups(rows: list[tuple]) -> list[tuple]:
    simhashes = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    components = reference_connected_components({simhash for _, simhash in simhashes})
    member_ids = {}
    for doc_id, simhash in simhashes:
        member_ids.setdefault(components[simhash], []).extend(
            [doc_id] * (doc_id is not None)
        )
    return [
        (doc_id, simhash, min(member_ids[components[simhash]], default=None))
        for doc_id, simhash in simhashes
    ]


@pytest.mark.parametrize(
    "keep_largest, fan_in, digest_bits", [(False, 2, 3), (True, 4, 63)]
)
def test_tree_aggregation_groups_identical_texts_despite_hash_collisions(
    spark, keep_largest, fan_in, digest_bits
):
    rows = [(n, "a third" if n % 3 == 0 else f"text {n % 140}") for n in range(600)]
    rows += [(700, "Text 1"), (701, "text 1 "), *make_edge_case_rows()]
    docs = documents(spark, rows).repartition(7)
    result = duplicates.find_exact_duplicates(
        docs, keep_largest, fan_in, digest_bits
    ).collect()
    groups = [
        (row.doc_id, row.keep_id, row.group_size, row.text_sha256) for row in result
    ]
    assert sort_rows(groups) == sort_rows(
        reference_exact_groups(rows, max if keep_largest else min)
    )
    kept_rows = [row for row in result if row.kept]
    assert sorted(row.text_sha256 for row in kept_rows) == sorted(
        {row.text_sha256 for row in result}
    )
    assert all(row.doc_id == row.keep_id for row in kept_rows)


def test_deduplication_keeps_one_row_per_text_and_preserves_schema(spark):
    rows = [
        (1, "a"),
        (2, "a"),
        (2, "a"),
        (2, "b"),
        (3, "b"),
        (None, "c"),
        (None, "c"),
        (4, None),
    ]
    docs = documents(spark, rows).withColumn("tags", F.create_map(F.lit("k"), "doc_id"))
    deduped_df = duplicates.filter_kept_documents(
        docs, duplicates.find_exact_duplicates(docs, True)
    )
    assert deduped_df.dtypes == docs.dtypes
    expected = [(2, "a"), (3, "b"), (None, "c"), (4, None)]
    assert sort_rows(deduped_df.select("doc_id", "text").collect()) == sort_rows(
        expected
    )


@pytest.mark.parametrize(
    "segments, key_chain", [(8, 5), (8, 7), (4, 1), (6, 5), (5, 3)]
)
def test_pigeonring_filter_has_no_false_negatives_at_hamming_distance_three(
    segments, key_chain
):
    keys = duplicates._build_pigeonring_keys(3, segments, key_chain)
    chain_masks = duplicates._build_chain_masks(segments).tolist()
    for flipped_segments in itertools.combinations_with_replacement(range(segments), 3):
        counts = Counter(flipped_segments).items()
        diff_bits = sum(
            2**count - 1 << 64 * segment // segments for segment, count in counts
        )
        assert any(
            not diff_bits & mask
            and all(
                (diff_bits & chain_masks[length][start]).bit_count() * segments
                <= 3 * length
                for length in range(segments)
            )
            for start, mask in keys
        )


@pytest.mark.parametrize("max_distance, tile_rows", [(3, 16), (5, 512)])
def test_edges_connect_paths_and_dense_clusters_only_within_max_distance(
    spark, max_distance, tile_rows
):
    rng = random.Random(max_distance)

    def flip_bits(value: int, num_bits: int, bit_width: int = 64) -> int:
        return value ^ sum(1 << bit for bit in rng.sample(range(bit_width), num_bits))

    path_start = rng.getrandbits(64)
    cluster_centre = rng.getrandbits(64)
    fingerprints = set(
        itertools.accumulate([max_distance] * 150, flip_bits, initial=path_start)
    )
    fingerprints |= {
        flip_bits(cluster_centre, rng.randrange(9), 24) for _ in range(300)
    }
    for distance in list(range(1, 9)) * 30:
        fingerprints |= {(value := rng.getrandbits(64)), flip_bits(value, distance)}
    signed_fingerprints = {(value + 2**63) % 2**64 - 2**63 for value in fingerprints}

    fingerprints_df = spark.createDataFrame(
        [(value,) for value in signed_fingerprints], "fingerprint bigint"
    )
    edges_df = duplicates._find_near_duplicate_edges(
        fingerprints_df, max_distance, 8, 5, tile_rows
    )
    components_df = (
        fingerprints_df.withColumn("node", F.xxhash64("fingerprint"))
        .join(duplicates._find_connected_components(edges_df), "node", "left")
        .groupBy(F.coalesce("label", "node"))
        .agg(F.collect_list("fingerprint").alias("members"))
    )
    expected = set(
        reference_connected_components(signed_fingerprints, max_distance).values()
    )
    assert {frozenset(row.members) for row in components_df.collect()} == expected


def test_connected_components_span_arrow_batches(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "25")
    node = F.col("id")
    two_paths_df = (
        session.range(400)
        .select(F.xxhash64(node), F.xxhash64(node + 2))
        .toDF("src", "dst")
    )
    sizes = (
        duplicates._find_connected_components(two_paths_df)
        .groupBy("label")
        .count()
        .collect()
    )
    assert [size for _, size in sizes] == [201, 201]


def test_near_duplicates_match_brute_force(spark):
    words = prose(1, 400).split()
    variants = [
        " ".join([*words[:n], "Edit", *words[n + 1 :]]) for n in range(0, 400, 3)
    ]
    rows = [
        *enumerate([*variants, *[prose(2, 9)] * 120, prose(2, 9).upper()]),
        *make_edge_case_rows(),
    ]
    result = duplicates.find_near_duplicates(documents(spark, rows)).collect()
    groups = [(row.doc_id, row.fingerprint % 2**64, row.component_id) for row in result]
    assert sort_rows(groups) == sort_rows(reference_near_duplicate_groups(rows))
    kept_rows = [row for row in result if row.kept]
    assert all(row.doc_id == row.component_id for row in kept_rows)
    assert sum(row.group_size for row in kept_rows) == len(rows)


def test_empty_input_has_no_duplicates(spark):
    docs = documents(spark, [])
    assert duplicates.find_exact_duplicates(docs).collect() == []
    assert duplicates.find_near_duplicates(docs).collect() == []


def test_deduplication_jobs_match_brute_force(spark, sample_dir):
    table = pq.read_table(f"{sample_dir}/documents.parquet")
    rows = list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
    exact_df = duplicates.exact_duplicates(spark, sample_dir).drop("kept")
    assert sort_rows(exact_df.collect()) == sort_rows(reference_exact_groups(rows, max))
    near_df = duplicates.near_duplicates(spark, sample_dir).drop("group_size", "kept")
    expected = [
        (doc_id, f"{simhash:016x}", min_id)
        for doc_id, simhash, min_id in reference_near_duplicate_groups(rows)
    ]
    assert sort_rows(near_df.collect()) == sort_rows(expected)
