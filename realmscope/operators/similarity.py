"""Find an earlier near-duplicate of each new text using a MinHash LSH index.

A text is represented as a set of shingles. Each band assigns it to a bucket by its MinHash values
under a few hash functions. Two texts with Jaccard similarity s share a bucket with probability
1 - (1 - s^4)^20: 0.996 at 0.7, and 1 if they are identical. Only texts that share one are compared.

Items have an ``id``, an ``owner`` (items with the same owner do not count as duplicates), an
``arrival`` of any type that orders them strictly, and their sorted ``shingles``.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from realmscope.operators.joins import lookup_by_keys, tiled_join

# Existing indexes were written with these values, so changing them invalidates those indexes.
NUM_BANDS = 20
HASHES_PER_BAND = 4


def build_lsh_entries(items: DataFrame) -> DataFrame:
    """Build one index entry per ``bucket`` for each item with shingles, omitting the shingles.

    The hash of the whole ``text`` is an additional bucket that contains only exact duplicates.
    """
    minhashes = [
        f"min(xxhash64(shingle, {seed}))" for seed in range(NUM_BANDS * HASHES_PER_BAND)
    ]
    buckets = [
        F.expr(f"xxhash64({', '.join(minhashes[band::NUM_BANDS])})")
        for band in range(NUM_BANDS)
    ]
    return (
        items.withColumn("text", F.xxhash64("shingles"))
        .select(
            "id", "owner", "arrival", "text", F.explode("shingles").alias("shingle")
        )
        .groupBy("id", "owner", "arrival", "text")
        .agg(F.array("text", *buckets).alias("buckets"))
        .select(F.explode("buckets").alias("bucket"), "id", "owner", "arrival", "text")
    )


def _get_earliest_per_owner(entries: DataFrame, group_cols: list[str]) -> DataFrame:
    """Return each owner's earliest entry in each group."""
    return entries.groupBy(*group_cols, "other_owner").agg(
        F.min("other").alias("other")
    )


def _get_first_two_owners(owner_entries: DataFrame, group_cols: list[str]) -> DataFrame:
    """Return the entries of the two earliest owners in each group.

    Two are enough: if an item is preceded by another owner's entry, one such entry is retained.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy("other"))
    return (
        owner_entries.withColumn("place", row_number)
        .filter(F.col("place") <= 2)
        .drop("place")
    )


def find_earlier_duplicates(
    items: DataFrame,
    entries: DataFrame,
    index: DataFrame,
    fetch_items: Callable[[DataFrame], DataFrame],
    min_jaccard: float,
) -> DataFrame:
    """Return ``id``, ``other_id`` and ``jaccard`` for each new item with an earlier near-duplicate.

    ``entries`` are the index entries of the new ``items``; ``index`` holds these and all earlier
    entries. ``fetch_items`` takes the ``id`` and ``arrival`` of candidates and returns at least
    those items.

    One match is enough, so an item is first compared only with the oldest members of its buckets.
    This resolves large duplicate clusters in one or two comparisons per item. Unmatched items are
    then compared with every other distinct text in their buckets, so no candidate is missed.
    """
    other = F.struct("arrival", "id").alias("other")
    indexed = lookup_by_keys(index, entries.select("bucket"))
    indexed = indexed.select(
        "bucket", "text", F.col("owner").alias("other_owner"), other
    )
    members = _get_first_two_owners(
        _get_earliest_per_owner(indexed, ["bucket", "text"]), ["bucket", "text"]
    ).checkpoint()
    owners = _get_earliest_per_owner(members, ["bucket"]).checkpoint()
    is_eligible = (F.col("other.arrival") < F.col("arrival")) & (
        F.col("other_owner") != F.col("owner")
    )

    def get_candidate_pairs(collisions: DataFrame) -> DataFrame:
        return collisions.filter(is_eligible).select("id", "other").distinct()

    def find_best_matches(pairs: DataFrame) -> DataFrame:
        other_items = (
            fetch_items(pairs.select("other.*"))
            .select("id", "shingles")
            .toDF("other_id", "theirs")
        )
        overlap = F.size(F.array_intersect("shingles", "theirs"))
        jaccard = overlap / (F.size("shingles") + F.size("theirs") - overlap)
        best_match = F.max(F.struct(jaccard.alias("jaccard"), "other_id"))
        return (
            pairs.select("id", F.col("other.id").alias("other_id"))
            .join(other_items, "other_id")
            .join(items, "id")
            .groupBy("id")
            .agg(best_match.alias("closest"))
            .select("id", "closest.other_id", "closest.jaccard")
            .filter(F.col("jaccard") >= min_jaccard)
        )

    # Rebalancing forces a new shuffle of the oldest members, so Spark can split a skewed bucket.
    oldest_members = _get_first_two_owners(owners, ["bucket"]).hint("rebalance")
    initial_pairs = get_candidate_pairs(
        entries.join(oldest_members, "bucket")
    ).checkpoint()
    matches = find_best_matches(initial_pairs).checkpoint()
    # Join owners before members so a heavily revised text is not paired with its own revisions.
    other_owners = tiled_join(
        entries.join(matches, "id", "left_anti"), owners, "bucket"
    ).filter(is_eligible)
    collisions = other_owners.drop("other").join(members, ["bucket", "other_owner"])
    remaining_pairs = (
        get_candidate_pairs(collisions)
        .join(initial_pairs, ["id", "other"], "left_anti")
        .checkpoint()
    )
    return (
        matches
        if remaining_pairs.isEmpty()
        else matches.union(find_best_matches(remaining_pairs))
    )
