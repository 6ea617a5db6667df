"""Shortest paths in directed graphs with ``src``, ``dst`` and ``cost`` edge columns.

Every search runs to convergence, so results are never truncated by a hop limit. Each iteration
writes its output to the shared checkpoint directory, so losing an executor costs at most one
iteration. Parquet tables are used instead of ``checkpoint()``, whose size estimates would multiply
with every join.

Searches use sort-merge joins. Stored edges look small enough to broadcast, which would make Spark
collect them on the driver again in every iteration.
"""

import itertools

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from realmscope.sources.storage import ensure_checkpoint_dir, get_job_dir, materialize

# Each hop doubles the size of the query plan, so only a few run between writes.
HOPS_PER_ITERATION = 2
# Most graphs are shallow, so shortcuts are built only when a search exceeds this many iterations.
ITERATIONS_BEFORE_SHORTCUTS = 6

# Trimming stops after an iteration that retains more than this fraction of the edges.
SLOW_TRIM_RATIO = 0.95

RANDOM_RANK_BITS = 40


def shortest_paths(
    sources: DataFrame, edges: DataFrame, max_cost: int | None = None
) -> DataFrame:
    """Compute the minimum ``cost`` at which each search reaches each ``node``.

    ``sources`` holds a ``node``, its initial ``cost``, and any columns that identify the search.
    Two optional columns are special: ``via`` is propagated along each path, and the lowest value
    among the minimum-cost paths is kept; ``ceiling`` excludes edges with a greater ``toll``.
    ``edges`` is read in every iteration, so it should be checkpointed.

    Each iteration expands the nodes improved by the previous one and writes only its improvements.
    In a deep graph it also doubles the length of the shortcuts over nodes with out-degree 1
    (pointer jumping), so a chain of n nodes takes about log n iterations.
    """
    spark = sources.sparkSession
    work_dir = get_job_dir(spark, "shortest_paths")
    value_cols = [name for name in ("cost", "via") if name in sources.columns]
    key_cols = [name for name in sources.columns if name not in value_cols]
    adjacency = edges.select(
        F.col("src").alias("node"),
        F.col("dst").alias("next"),
        F.col("cost").cast("long").alias("step"),
        (F.col("toll") if "toll" in edges.columns else F.lit(0)).alias("toll"),
    )
    shortcuts = (
        adjacency.groupBy("node")
        .agg(
            F.count("*").alias("exits"),
            F.min(F.struct("next", "step", "toll")).alias("exit"),
        )
        .filter(F.col("exits") == 1)
        .select("node", "exit.*")
    )
    shortcut_length, should_double = 1, True
    within_limits = F.lit(True) if max_cost is None else F.col("cost") <= max_cost
    if "ceiling" in key_cols:
        within_limits &= F.col("toll") <= F.col("ceiling")

    def select_min_cost(paths: DataFrame) -> DataFrame:
        best = F.min(F.struct(*value_cols, "open")).alias("best")
        return paths.groupBy(*key_cols).agg(best).select(*key_cols, "best.*")

    # A path is open until its last node has been expanded.
    frontier = sources.withColumns(
        {"cost": F.col("cost").cast("long"), "open": F.lit(True)}
    )
    schema, output_dirs = frontier.schema, []
    keys_match = [F.col(f"new.{name}") == F.col(f"old.{name}") for name in key_cols]
    old, new = (
        F.struct(*(f"{side}.{name}" for name in value_cols)) for side in ("old", "new")
    )
    for iteration in itertools.count(1):
        found = frontier.limit(0) if output_dirs else frontier
        for _ in range(HOPS_PER_ITERATION):
            frontier = select_min_cost(
                frontier.join(adjacency.hint("merge"), "node")
                .withColumns(
                    {"node": F.col("next"), "cost": F.col("cost") + F.col("step")}
                )
                .filter(within_limits)
            )
            found = found.withColumn("open", F.lit(False)).unionByName(frontier)
        visited = spark.read.schema(schema).parquet(*output_dirs)
        observation = Observation()
        output_dirs.append(f"{work_dir}/found-{iteration}")
        (
            select_min_cost(found)
            .alias("new")
            .join(
                visited.alias("old").hint("merge"),
                [*keys_match, old <= new],
                "left_anti",
            )
            .observe(observation, F.count_if("open").alias("open"))
            .write.parquet(output_dirs[-1])
        )
        if not observation.get["open"]:
            return select_min_cost(
                spark.read.schema(schema).parquet(*output_dirs)
            ).drop("open")
        frontier = (
            spark.read.schema(schema).parquet(output_dirs[-1]).filter(F.col("open"))
        )

        if iteration >= ITERATIONS_BEFORE_SHORTCUTS and should_double:
            first = shortcuts.alias("a")
            second = shortcuts.alias("b")
            found = Observation()
            doubled = (
                first.join(second.hint("merge"), F.col("a.next") == F.col("b.node"))
                .select(
                    "a.node",
                    "b.next",
                    (F.col("a.step") + F.col("b.step")).alias("step"),
                    F.greatest("a.toll", "b.toll").alias("toll"),
                )
                .observe(found, F.count("*").alias("shortcuts"))
            )
            doubled.write.parquet(f"{work_dir}/shortcuts-{iteration}")
            shortcuts = spark.read.schema(doubled.schema).parquet(
                f"{work_dir}/shortcuts-{iteration}"
            )
            adjacency = adjacency.unionByName(shortcuts)
            shortcut_length = shortcut_length * 2
            # A chain of twice this length would alone yield more than shortcut_length shortcuts.
            should_double = found.get["shortcuts"] > shortcut_length


def shortest_paths_with_sink_pruning(sources: DataFrame, edges: DataFrame) -> DataFrame:
    """Run :func:`shortest_paths`, without ``toll`` support, on a graph made up mostly of sinks.

    Sinks are excluded from the search and reached in one final hop. Iterations then read only the
    edges between non-sink nodes, and a chain with sinks attached to it still gets shortcuts.
    """
    value_cols = [name for name in ("cost", "via") if name in sources.columns]
    key_cols = [name for name in sources.columns if name not in value_cols]
    non_sinks = edges.select(F.col("src").alias("dst")).distinct().hint("rebalance")
    pruned_edges = materialize(edges.join(non_sinks.hint("merge"), "dst", "left_semi"))
    distances = materialize(shortest_paths(sources, pruned_edges))
    adjacency = edges.select(
        F.col("src").alias("node"), "dst", F.col("cost").alias("step")
    )
    return (
        distances.join(adjacency.hint("merge"), "node")
        .withColumns({"node": F.col("dst"), "cost": F.col("cost") + F.col("step")})
        .select(distances.columns)
        .union(distances)
        .groupBy(*key_cols)
        .agg(F.min(F.struct(*value_cols)).alias("best"))
        .select(*key_cols, "best.*")
    )


def trim_to_cycles(edges: DataFrame) -> DataFrame:
    """Iteratively remove nodes with no incoming or no outgoing edges, which cannot be on a cycle.

    A shallow acyclic graph is removed entirely. A long chain loses only its endpoints in each
    iteration, so trimming stops when progress slows and leaves the rest to the searches, which use
    shortcuts.
    """
    spark = edges.sparkSession
    work_dir = get_job_dir(spark, "trim_to_cycles")
    edge_count = edges.count()
    for iteration in itertools.count(1):
        non_sources = (
            edges.select(F.col("dst").alias("src")).distinct().hint("rebalance")
        )
        non_sinks = edges.select(F.col("src").alias("dst")).distinct().hint("rebalance")
        observation = Observation()
        (
            edges.join(non_sources, "src", "left_semi")
            .join(non_sinks, "dst", "left_semi")
            .observe(observation, F.count("*").alias("edges"))
            .write.parquet(f"{work_dir}/edges-{iteration}")
        )
        edges = spark.read.schema(edges.schema).parquet(f"{work_dir}/edges-{iteration}")
        previous_count = edge_count
        edge_count = observation.get["edges"]
        if not 0 < edge_count <= SLOW_TRIM_RATIO * previous_count:
            return edges


def build_ranked_edges(edges: DataFrame) -> DataFrame:
    """Return every edge in both directions, with its endpoint ranks as ``ceiling`` and ``toll``.

    Nodes are ranked by degree, with ties broken by hash. Each endpoint becomes a struct of
    ``outward`` and ``id``.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    degree_rank = F.shiftleft(F.floor(F.log2("count")), RANDOM_RANK_BITS)
    tiebreaker = F.pmod(F.xxhash64("node"), F.lit(2**RANDOM_RANK_BITS))
    ranks = (
        edges.select(F.explode(F.array("src", "dst")).alias("node"))
        .groupBy("node")
        .count()
        .select("node", (degree_rank + tiebreaker).alias("rank"))
        .checkpoint()
    )
    src_ranks = ranks.withColumnsRenamed({"node": "src", "rank": "src_rank"})
    dst_ranks = ranks.withColumnsRenamed({"node": "dst", "rank": "dst_rank"})
    ranked_edges = edges.join(src_ranks, "src").join(dst_ranks, "dst")

    # Forward and backward searches run together, on two copies of the graph.
    edge_structs = [
        F.struct(
            F.struct(
                F.lit(outward).alias("outward"), F.col(from_col).alias("id")
            ).alias("src"),
            F.struct(F.lit(outward).alias("outward"), F.col(to_col).alias("id")).alias(
                "dst"
            ),
            *edges.drop("src", "dst").columns,
            F.col(f"{from_col}_rank").alias("ceiling"),
            F.col(f"{to_col}_rank").alias("toll"),
        )
        for outward, from_col, to_col in ((True, "src", "dst"), (False, "dst", "src"))
    ]
    return ranked_edges.select(F.inline(F.array(*edge_structs))).checkpoint()


def build_distance_index(edges: DataFrame) -> DataFrame:
    """Build an all-pairs index of the ``cost`` between each ``pivot`` and lower-ranked ``node``.

    Nodes get a ``rank`` by degree, with ties broken by hash. Every node is the pivot of a forward
    (``outward``) and a backward search, neither of which visits a node of higher rank. Every path
    has a highest-ranked node, so every distance is the cost to some pivot plus the cost from it.
    A hub with n neighbours thus needs n rows, versus n squared for the transitive closure.
    """
    ranked_edges = build_ranked_edges(edges)
    sources = ranked_edges.filter(F.col("toll") <= F.col("ceiling")).select(
        F.col("src.id").alias("pivot"), "ceiling", F.col("dst").alias("node"), "cost"
    )
    return shortest_paths(sources, ranked_edges).select(
        "pivot",
        F.col("ceiling").alias("rank"),
        "node.outward",
        F.col("node.id").alias("node"),
        "cost",
    )
