"""Dominator edges between pairs of nodes in a directed graph.

Removing an edge disconnects a pair if it lies on every path, and increases their distance if it
lies only on every shortest path. A set of paths is therefore summarized by a label: the minimum
``hops`` and the edge sets ``on_shortest`` and ``on_all``. Paths in series union these sets and
paths in parallel intersect them, so one search finds all such edges without trial removals.

As in :func:`graphs.build_distance_index`, searches run forward and backward from each node and
never visit a node of higher rank. Every path has a highest-ranked node, where its two halves are
joined. A hub with n neighbours thus needs n labels, versus n squared for a search per neighbour.
"""

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from realmscope.operators.graphs import build_ranked_edges
from realmscope.sources.storage import materialize


def _make_label(hops: Column, on_shortest: Column, on_all: Column) -> Column:
    return F.struct(
        hops.alias("hops"), on_shortest.alias("on_shortest"), on_all.alias("on_all")
    )


def _combine_in_series(first: Column, second: Column) -> Column:
    """Return the label for any path in ``first`` followed by any path in ``second``."""
    edge_sets = (
        F.array_union(first[name], second[name]) for name in ("on_shortest", "on_all")
    )
    return _make_label(first.hops + second.hops, *edge_sets)


def _combine_in_parallel(one: Column, other: Column) -> Column:
    """Return the label for the union of two sets of paths."""
    on_shortest = (
        F.when(one.hops < other.hops, one.on_shortest)
        .when(one.hops > other.hops, other.on_shortest)
        .otherwise(F.array_intersect(one.on_shortest, other.on_shortest))
    )
    on_all = F.array_intersect(one.on_all, other.on_all)
    return _make_label(F.least(one.hops, other.hops), on_shortest, on_all)


def _aggregate_labels() -> Column:
    """Return an aggregate expression that merges a group's labels into one ``label``."""
    labels = F.collect_list("label")
    return F.aggregate(labels, labels[0], _combine_in_parallel).alias("label")


def _compute_pivot_labels(edges: DataFrame) -> DataFrame:
    """Compute the ``label`` for the paths between each ``pivot`` and each lower-ranked ``node``.

    Each iteration advances one hop. All shortest paths to a node are known in the iteration that
    first reaches it. Later ones can only shrink ``on_all``, so the search ends once that converges.
    """
    ranked_edges = build_ranked_edges(edges)
    label = F.col("label")
    num_partitions = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    search_keys = ["pivot", "rank"]
    empty_array = F.array().cast("array<bigint>")
    labels = (
        ranked_edges.select(F.col("src").alias("node"), F.col("ceiling").alias("rank"))
        .union(ranked_edges.select("dst", "toll"))
        .distinct()
        .withColumn("pivot", F.col("node.id"))
        .withColumns(
            {
                "label": _make_label(F.lit(0), empty_array, empty_array),
                "changed": F.lit(True),
            }
        )
    )
    edge_label = _make_label(F.lit(1), F.array("edge"), F.array("edge"))
    while True:
        # Pre-aggregate with a salt so a high in-degree node receives a bounded number of labels.
        messages = (
            labels.filter(F.col("changed"))
            .join(ranked_edges, F.col("node") == F.col("src"))
            .filter(F.col("toll") <= F.col("rank"))
            .withColumn("label", _combine_in_series(label, edge_label))
            .groupBy(
                *search_keys,
                F.col("dst").alias("node"),
                F.xxhash64("edge") % num_partitions
            )
            .agg(_aggregate_labels())
            .select(*search_keys, "node", label)
        )
        on_all_size = F.size(label.on_all)
        observation = Observation()
        labels = materialize(
            labels.select(*messages.columns, on_all_size.alias("size"))
            .unionByName(messages, allowMissingColumns=True)
            .groupBy(*search_keys, "node")
            .agg(_aggregate_labels(), F.max("size").alias("size"))
            .withColumn("changed", ~on_all_size.eqNullSafe(F.col("size")))
            .observe(observation, F.count_if("changed").alias("changed"))
        )
        if not observation.get["changed"]:
            return labels


def find_dominator_edges(pairs: DataFrame, edges: DataFrame) -> DataFrame:
    """Find the edges on every shortest path of each distinct ``source`` and ``target`` pair.

    Each edge is returned as ``src`` and ``dst``, with ``cuts`` true if removing it disconnects the
    pair. Unreachable pairs produce no rows. Edges are deduplicated, and cycles of any length are
    supported.
    """
    distinct_edges = edges.select("src", "dst").distinct()
    edges = materialize(
        distinct_edges.withColumn("edge", F.monotonically_increasing_id())
    )
    labels = _compute_pivot_labels(edges)
    is_outward = F.col("node.outward")
    inbound_labels = labels.filter(~is_outward).select("node.id", "pivot", "label")
    outbound_labels = labels.filter(is_outward).select("node.id", "pivot", "label")
    return (
        pairs.select("source", "target")
        .distinct()
        .join(inbound_labels.toDF("source", "pivot", "first"), "source")
        .join(outbound_labels.toDF("target", "pivot", "second"), ["target", "pivot"])
        .withColumn("label", _combine_in_series(F.col("first"), F.col("second")))
        .groupBy("source", "target")
        .agg(_aggregate_labels())
        .withColumn("edge", F.explode("label.on_shortest"))
        .withColumn("cuts", F.array_contains("label.on_all", F.col("edge")))
        .join(edges, "edge")
        .select("source", "target", "src", "dst", "cuts")
    )
