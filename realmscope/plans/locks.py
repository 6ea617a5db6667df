"""Table lock analysis: contention over time and the wait-for graph of open locks.

Two locks on a resource conflict when either is exclusive. On a hot resource nearly every holder
blocks nearly every waiter, so these jobs materialise holder-waiter pairs only when there are few.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from realmscope.constants import (
    EPOCH,
    SECONDS_DECIMAL_TYPE,
    RENEWABLE_LIFETIME,
    REPLY_TYPES,
    REPORT_TIME,
    MICROSECOND,
)
from realmscope.operators.dominance import count_double_overlaps, count_enclosed_spans
from realmscope.operators.graphs import (
    build_distance_index,
    shortest_paths,
    trim_to_cycles,
)
from realmscope.operators.timelines import merge_spans, points_within, with_running
from realmscope.sources.storage import ensure_checkpoint_dir, get_job_dir

# Each resource has two queues, and within a queue every waiter conflicts with every holder.
# Exclusive holders block all waiters; shared holders block only exclusive requests.
QUEUE_KEYS = ["resource", "held_exclusively"]

SMALL_WAIT_COUNT = 512
HOLDS_PER_SALT = 2_000
# Counting waiters across two queues costs about as much per span as enumerating this many pairs.
PAIRS_PER_SPAN = 32
NARROW_QUEUE_THRESHOLD = 4
HUB_DEGREE_THRESHOLD = 64


def _explode_by_queue(locks: DataFrame) -> DataFrame:
    """Explode each lock, ``holding`` or waiting, into one row per queue it belongs to."""
    is_exclusive = F.col("lock_mode") == "EXCLUSIVE"
    queues = (
        F.when(F.col("holding"), F.array(is_exclusive))
        .when(is_exclusive, F.lit([True, False]))
        .otherwise(F.lit([True]))
    )
    return locks.withColumn("held_exclusively", F.explode(queues))


def lock_peak_contention(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Compute the peak number of concurrent lock requests and waiters for each resource.

    Spans are half-open, so back-to-back requests do not overlap. Unreleased locks end at ``as_of``.
    """
    locks = spark.read.parquet(f"{data_dir}/lock_requests.parquet")

    start = F.col("requested_at")
    end = F.coalesce("released_at", F.lit(as_of.isoformat()).cast("timestamp_ntz"))
    wait_end = F.greatest(start, F.least("acquired_at", end))
    events = [
        F.struct(
            ts.alias("at"),
            F.lit(present).alias("present"),
            F.lit(waiting).alias("waiting"),
        )
        for ts, present, waiting in ((start, 1, 1), (wait_end, 0, -1), (end, -1, 0))
    ]
    deltas = (
        locks.filter(start < end)
        .select("resource", F.inline(F.array(*events)))
        .groupBy("resource", "at")
        .agg(
            F.count_if(F.col("present") > 0).alias("requests"),
            F.sum("present").alias("present"),
            F.sum("waiting").alias("waiting"),
        )
    )
    running_aggs = {
        "present": (F.sum, F.col("present")),
        "waiting": (F.sum, F.col("waiting")),
    }
    return (
        with_running(deltas, ["resource"], ["at"], running_aggs)
        .groupBy("resource")
        .agg(
            F.sum("requests").alias("requests"),
            F.max("present").alias("peak_present"),
            F.min_by("at", F.struct(-F.col("present"), "at")).alias("peak_at"),
            F.max("waiting").alias("peak_waiting"),
        )
    )


def lock_wait_blame(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = REPORT_TIME,
    few_waits: int = SMALL_WAIT_COUNT,
) -> DataFrame:
    """Attribute lock wait time to the runs that held the locks.

    Concurrent holders are each attributed the full wait, since any one alone would have caused it.
    In queues with at most ``few_waits`` waits, holds are joined directly to waits. Runs holding a
    lock in a larger queue use a sweep-line algorithm instead, which gives the same result.
    """
    ensure_checkpoint_dir(spark)
    locks = spark.read.parquet(f"{data_dir}/lock_requests.parquet")
    runs = spark.read.parquet(f"{data_dir}/job_runs.parquet")

    start = F.col("start")
    end = F.col("end")
    is_holding = F.col("holding")
    released_at = F.coalesce(
        "released_at", F.lit(as_of.isoformat()).cast("timestamp_ntz")
    )
    phases = (
        locks.withColumn("holding", F.explode(F.lit([False, True])))
        .withColumn(
            "start",
            F.when(is_holding, F.col("acquired_at")).otherwise(F.col("requested_at")),
        )
        .withColumn(
            "end",
            F.when(is_holding, released_at).otherwise(
                F.least("acquired_at", released_at)
            ),
        )
        .filter(start < end)
    )
    spans = _explode_by_queue(phases)
    span_aggs = (
        F.count("*").alias("spans"),
        F.min(start).alias("start"),
        F.max(end).alias("end"),
    )
    # Rebalancing adds a shuffle after the aggregate, so AQE can split a join skewed by a hot resource.
    queue_stats = (
        spans.groupBy(*QUEUE_KEYS, is_holding)
        .agg(F.struct(*span_aggs).alias("side"))
        .groupBy(*QUEUE_KEYS)
        .agg(
            F.map_from_entries(F.collect_list(F.struct(is_holding, "side"))).alias(
                "sides"
            )
        )
        .hint("rebalance")
    )
    other_side = F.col("sides")[~is_holding]
    contended_spans = (
        spans.join(queue_stats, QUEUE_KEYS)
        .filter((start < other_side.end) & (end > other_side.start))
        .withColumn("opponents", other_side.spans)
        .withColumn("salts", F.ceil(F.col("sides")[True].spans / HOLDS_PER_SALT))
        .select(
            "lock_id",
            "run_id",
            *QUEUE_KEYS,
            is_holding,
            start,
            end,
            "opponents",
            "salts",
        )
        .checkpoint()
    )
    holds = contended_spans.filter(is_holding)
    waits = contended_spans.filter(~is_holding)
    hot_queue_runs = (
        holds.filter(F.col("opponents") > few_waits)
        .select("run_id")
        .distinct()
        .checkpoint()
    )

    overlap_start = F.greatest(start, "wait.start")
    overlap_end = F.least(end, "wait.end")
    overlap_seconds = (overlap_end - overlap_start).cast(SECONDS_DECIMAL_TYPE)
    # A queue with few waits may still have many holds, so salt the holds and replicate the waits.
    exploded_salt = F.explode(F.sequence(F.lit(0), F.col("salts") - 1)).alias("salt")
    small_queues = (
        holds.filter(F.col("opponents") <= few_waits).select(*QUEUE_KEYS).distinct()
    )
    replicated_waits = waits.join(
        small_queues.hint("rebalance"), QUEUE_KEYS, "left_semi"
    ).select(*QUEUE_KEYS, F.struct("run_id", start, end).alias("wait"), exploded_salt)
    blocker_stats = (
        holds.join(hot_queue_runs, "run_id", "left_anti")
        .withColumn("salt", F.pmod(F.xxhash64("lock_id"), "salts"))
        .join(replicated_waits, [*QUEUE_KEYS, "salt"])
        .filter(
            (overlap_start < overlap_end) & (F.col("run_id") != F.col("wait.run_id"))
        )
        .groupBy("run_id")
        .agg(
            F.count_distinct("wait.run_id").alias("blocked_runs"),
            F.count_distinct("resource").alias("resources"),
            F.sum(overlap_seconds).cast("double").alias("blocked_seconds"),
        )
    )
    if not hot_queue_runs.isEmpty():
        sweep_spans = holds.join(hot_queue_runs, "run_id", "left_semi").unionByName(
            waits
        )
        blocker_stats = blocker_stats.unionByName(
            _sum_blocked_time(sweep_spans).join(
                _count_blocked_runs(sweep_spans), "run_id"
            )
        )
    return blocker_stats.join(runs, "run_id", "left").select(
        "run_id", "engine", "principal", "blocked_runs", "resources", "blocked_seconds"
    )


def _aggregate_overlapping_waits(
    holds: DataFrame, waits: DataFrame, keys: list[str]
) -> DataFrame:
    """Add the count (``overlaps``) and ``seconds`` of overlapping waits to each distinct hold.

    Cumulative wait time at time t is t * (started - ended) - sum(starts) + sum(ends), so only
    running totals are needed. ``bygone`` counts the waits that ended before the hold started.
    """
    sign = F.col("sign")
    epoch_seconds = (F.col("at") - EPOCH).cast(SECONDS_DECIMAL_TYPE)
    endpoints = F.explode(F.create_map(F.lit(-1), "start", F.lit(1), "end")).alias(
        "sign", "at"
    )
    # On ties, wait ends sort before hold events and wait starts after, so adjacent spans don't overlap.
    wait_events = (
        waits.select(*keys, endpoints)
        .groupBy(*keys, "at", (sign * -2).alias("turn"))
        .agg(
            F.count_if(sign < 0).alias("started"),
            F.count_if(sign > 0).alias("ended"),
            F.sum(sign * epoch_seconds).alias("offset"),
        )
    )
    hold_events = holds.select("*", endpoints).withColumn("turn", sign)
    events = hold_events.unionByName(wait_events, allowMissingColumns=True)
    running_aggs = {
        name: (F.sum, F.coalesce(name, F.lit(0)))
        for name in ("started", "ended", "offset")
    }
    started, ended = F.col("started"), F.col("ended")
    cumulative_wait = epoch_seconds * (started - ended) + F.col("offset")
    return (
        with_running(events, keys, ["at", "turn"], running_aggs)
        .filter(sign.isNotNull())
        .groupBy(*holds.columns)
        .agg(
            F.sum(F.when(sign > 0, started).otherwise(-ended)).alias("overlaps"),
            F.sum(sign * cumulative_wait).alias("seconds"),
            F.min(ended).alias("bygone"),
        )
    )


def _sum_blocked_time(spans: DataFrame) -> DataFrame:
    """Sum the wait time that overlaps each run's holds, excluding the run's own waits."""
    is_own = F.col("own")
    is_holding = F.col("holding")
    scoped_spans = spans.withColumn("own", F.explode(F.lit([False, True]))).withColumn(
        "owner", F.when(is_own, F.col("run_id")).otherwise(0)
    )
    return (
        _aggregate_overlapping_waits(
            scoped_spans.filter(is_holding),
            scoped_spans.filter(~is_holding),
            [*QUEUE_KEYS, "own", "owner"],
        )
        .groupBy("run_id", "resource")
        .agg(
            F.sum(F.when(is_own, -F.col("seconds")).otherwise(F.col("seconds"))).alias(
                "seconds"
            )
        )
        .filter(F.col("seconds") > 0)
        .groupBy("run_id")
        .agg(
            F.count("*").alias("resources"),
            F.sum("seconds").cast("double").alias("blocked_seconds"),
        )
    )


def _count_blocked_runs(spans: DataFrame) -> DataFrame:
    """Count the distinct other runs that waited during each run's holds.

    Waiters are split into disjoint buckets (``circle``) that are counted separately: one per queue
    for runs that wait only once, and one for all other runs. Holders that overlap the same waits in
    a bucket share a signature (``party``), and the count is computed for one representative of each.
    """
    is_holding = F.col("holding")
    queue_id = F.concat_ws(":", *QUEUE_KEYS)
    span_keys = [*QUEUE_KEYS, "run_id", "holding"]
    merged_spans = (
        merge_spans(spans, span_keys, touching=True).drop("merged").checkpoint()
    )
    holds = merged_spans.filter(is_holding)
    waits = merged_spans.filter(~is_holding)
    once_per_queue = (
        waits.groupBy(*span_keys)
        .agg((F.count("*") == 1).alias("once"))
        .hint("rebalance")
    )
    once_overall = (
        waits.groupBy("run_id").agg((F.count("*") == 1).alias("sole")).hint("rebalance")
    )
    bucketed_waits = (
        waits.join(once_per_queue, span_keys)
        .join(once_overall, "run_id")
        .select(
            *waits.columns,
            "once",
            F.when(F.col("sole"), queue_id).otherwise("").alias("circle"),
        )
        .checkpoint()
    )
    bucketed_holds = holds.withColumn("circle", F.explode(F.array(queue_id, F.lit(""))))
    hold_overlaps = _aggregate_overlapping_waits(
        bucketed_holds, bucketed_waits, [*QUEUE_KEYS, "circle"]
    )
    hold_overlaps = hold_overlaps.filter(F.col("overlaps") > 0).checkpoint()

    # The two counts identify a hold's waits. A single hash would collide across billions of signatures.
    hashes = (
        F.xxhash64(F.lit(seed), *QUEUE_KEYS, "bygone", "overlaps") for seed in (1, 2)
    )
    signature = F.array(
        *(F.sum(hash_col.cast("decimal(38, 0)")) for hash_col in hashes)
    )
    holder_keys = ["run_id", "circle"]
    has_single_hold = F.col("holds") == 1
    signatures = hold_overlaps.groupBy(*holder_keys).agg(
        signature.alias("party"), F.count("*").alias("holds")
    )
    signatures = signatures.checkpoint()
    representatives = signatures.groupBy("party", "circle", "holds").agg(
        F.min("run_id").alias("run_id")
    )
    single_holds = hold_overlaps.join(
        representatives.filter(has_single_hold), holder_keys, "left_semi"
    )
    multi_holds = hold_overlaps.join(
        representatives.filter(~has_single_hold), holder_keys, "left_semi"
    )
    counts_by_signature = (
        _count_distinct_waiters(
            multi_holds.select(*bucketed_holds.columns), bucketed_waits
        )
        .unionByName(_count_single_hold_waiters(single_holds, bucketed_waits))
        .join(representatives, holder_keys)
        .drop("run_id")
    )

    self_wait_corrections = (
        _aggregate_overlapping_waits(holds, waits, [*QUEUE_KEYS, "run_id"])
        .filter(F.col("overlaps") > 0)
        .select("run_id", F.lit(-1))
        .distinct()
    )
    return (
        signatures.join(counts_by_signature, ["party", "circle"])
        .select("run_id", "waiters")
        .union(self_wait_corrections)
        .groupBy("run_id")
        .agg(F.sum("waiters").alias("blocked_runs"))
    )


def _count_single_hold_waiters(holds: DataFrame, waits: DataFrame) -> DataFrame:
    """Count distinct ``waiters`` per holder and bucket (``circle``) for holders with a single hold.

    The waits of one run that overlap the hold are consecutive, so the hold encloses the gaps between
    them. Subtracting those gaps from ``overlaps`` counts each run once, however often it retried.
    """
    bucket_keys = [*QUEUE_KEYS, "circle"]
    running_aggs = {"since": (F.max, F.col("end"))}
    retried_waits = waits.filter(~F.col("once"))
    waiter_count = F.col("overlaps")
    if not retried_waits.isEmpty():
        gaps = (
            with_running(
                retried_waits,
                [*bucket_keys, "run_id"],
                ["start"],
                running_aggs,
                exclusive=True,
            )
            .dropna(subset=["since"])
            .select(
                *bucket_keys, F.col("since").alias("start"), F.col("start").alias("end")
            )
        )
        holds = count_enclosed_spans(holds, gaps, bucket_keys)
        waiter_count = waiter_count - F.col("enclosed")
    return holds.select("run_id", "circle", waiter_count.alias("waiters"))


def _select_holds_to_count(holds: DataFrame, waits: DataFrame) -> DataFrame:
    """Select up to two holds per holder and ``circle`` whose waiters are counted, not enumerated.

    ``waits`` must have at most one row per run and queue. The hold with the most ``overlaps`` is
    always selected. The second adds the waiters it does not share with the first, and is selected
    only if enumerating them for all holders of that pair of queues would cost more than counting.
    """
    bucket_keys = [*QUEUE_KEYS, "circle"]
    holder_keys = ["run_id", "circle"]
    overlaps = F.col("overlaps")
    hold = F.struct(overlaps, *QUEUE_KEYS, "start", "end")
    rank_window = Window.partitionBy(*holder_keys).orderBy(
        overlaps.desc(), *QUEUE_KEYS, "start"
    )
    top_holds = (
        _aggregate_overlapping_waits(holds, waits, bucket_keys)
        .withColumn("rank", F.row_number().over(rank_window))
        .filter(F.col("rank") <= 2)
        .groupBy(*holder_keys)
        .agg(
            F.max(hold).alias("first"),
            F.when(F.count("*") > 1, F.min(hold)).alias("second"),
        )
        .checkpoint()
    )
    first_holds = top_holds.select(*holder_keys, "first.*")

    def alias_waits(side: str) -> DataFrame:
        queue = F.struct(*QUEUE_KEYS).alias(f"{side}_queue")
        span = F.struct("start", "end").alias(side)
        return waits.select("run_id", "circle", queue, span)

    queue_columns = {
        f"{side}_queue": F.struct(*(f"{side}.{name}" for name in QUEUE_KEYS))
        for side in ("first", "second")
    }
    queue_pair_keys = ["circle", *queue_columns]
    second_queue_keys = ["circle", "second_queue"]
    hold_pairs = top_holds.filter(F.col("second.overlaps") > 0).withColumns(
        queue_columns
    )
    hot_queue_pairs = (
        hold_pairs.groupBy(*queue_pair_keys)
        .agg(F.sum("second.overlaps").alias("pairs"), F.count("*").alias("holders"))
        .join(
            alias_waits("second").groupBy(*second_queue_keys).count(), second_queue_keys
        )
        .filter(F.col("pairs") > PAIRS_PER_SPAN * (F.col("holders") + F.col("count")))
        .select(*queue_pair_keys)
        .checkpoint()
    )
    if hot_queue_pairs.isEmpty():
        return first_holds

    # Checkpoint to fix the join order: the second queue's waits, sized by the cost check, go first.
    second_queue_waits = (
        alias_waits("second").join(hot_queue_pairs, second_queue_keys).checkpoint()
    )
    wait_pairs = second_queue_waits.join(
        alias_waits("first"), ["run_id", "circle", "first_queue"]
    )
    hot_hold_pairs = hold_pairs.join(hot_queue_pairs, queue_pair_keys, "left_semi")
    return first_holds.unionByName(
        count_double_overlaps(hot_hold_pairs, wait_pairs, queue_pair_keys)
        .select(*holder_keys, "second.*", "both")
        .withColumn("overlaps", overlaps - F.col("both"))
        .drop("both")
    )


def _count_distinct_waiters(holds: DataFrame, waits: DataFrame) -> DataFrame:
    """Count distinct ``waiters`` across all holds for each holder and bucket (``circle``).

    For a run's most contended holds, runs that wait once in those queues are counted without being
    enumerated. The remaining waiters are enumerated and deduplicated against those already counted.
    """
    start = F.col("start")
    end = F.col("end")
    is_holding = F.col("holding")
    waits_once = F.col("once")
    bucket_keys = [*QUEUE_KEYS, "circle"]
    holder_keys = ["run_id", "circle"]
    top_holds = _select_holds_to_count(holds, waits.filter(waits_once)).checkpoint()

    # A hold and a wait overlap if and only if one of them starts inside the other.
    other_holds = holds.join(top_holds, ["run_id", *bucket_keys, "start"], "left_anti")
    candidate_spans = (
        holds.withColumn("once", F.lit(False))
        .unionByName(other_holds.withColumn("once", F.lit(True)))
        .unionByName(waits)
    )
    opposite_starts = candidate_spans.select(
        *bucket_keys,
        waits_once,
        (~is_holding).alias("holding"),
        F.col("run_id").alias("other"),
        start.alias("at"),
    )
    holder_waiter_pairs = points_within(
        candidate_spans.withColumn("end", end - MICROSECOND),
        opposite_starts,
        [*bucket_keys, "once", "holding"],
        "at",
    ).select(
        F.when(is_holding, F.col("run_id")).otherwise(F.col("other")).alias("run_id"),
        "circle",
        F.when(is_holding, F.col("other")).otherwise(F.col("run_id")).alias("waiter"),
    )

    single_waits = waits.filter(waits_once).select(
        *bucket_keys,
        F.col("run_id").alias("waiter"),
        F.struct("start", "end").alias("wait"),
    )
    is_counted = (
        F.col("wait").isNotNull()
        & (F.col("wait.start") < end)
        & (start < F.col("wait.end"))
    )
    return (
        holder_waiter_pairs.distinct()
        .join(top_holds, holder_keys)
        .join(single_waits, [*bucket_keys, "waiter"], "left")
        .groupBy(*holder_keys, "waiter")
        .agg(F.bool_or(is_counted).alias("counted"))
        .filter(~F.col("counted"))
        .select(*holder_keys, F.lit(1).alias("overlaps"))
        .union(top_holds.select(*holder_keys, "overlaps"))
        .groupBy(*holder_keys)
        .agg(F.sum("overlaps").alias("waiters"))
    )


def build_wait_for_graph(
    locks: DataFrame, narrow: int = NARROW_QUEUE_THRESHOLD
) -> DataFrame:
    """Build wait-for edges (``src``, ``dst``, ``cost``), linear in the number of open locks.

    Linking every waiter in a queue to every holder would be quadratic, so direct edges are used only
    when one side has at most ``narrow`` runs. A wider queue becomes an intermediate node, with
    cost-1 edges from its waiters and cost-0 edges to its holders. Node IDs are strings, and only
    those of runs are numeric.
    """
    ensure_checkpoint_dir(locks.sparkSession)
    is_holder = F.col("holds")
    is_waiter = F.col("waits")
    is_wide = F.col("wide")
    run_node = F.col("run_id").cast("string")
    queue_node = F.col("queue")
    open_locks = locks.filter(F.col("released_at").isNull())
    members = (
        _explode_by_queue(
            open_locks.withColumn("holding", F.col("acquired_at").isNotNull())
        )
        .groupBy(F.concat_ws(":", *QUEUE_KEYS).alias("queue"), "run_id")
        .agg(
            F.bool_or("holding").alias("holds"),
            F.bool_or(~F.col("holding")).alias("waits"),
        )
    )
    # A run that both holds and waits would form a false cycle through the queue node. One such
    # run per queue gets direct edges; any others really are deadlocked with that run.
    queue_stats = (
        members.groupBy("queue")
        .agg(
            F.least(F.count_if(is_holder), F.count_if(is_waiter)).alias("width"),
            F.min(F.when(is_holder & is_waiter, F.col("run_id"))).alias("upgrader"),
        )
        .filter(F.col("width") > 0)
        .withColumn("wide", F.col("width") > narrow)
        .hint("rebalance")
    )
    members = members.join(queue_stats, "queue").checkpoint()

    waiters = members.filter(is_waiter)
    holders = members.filter(is_holder)
    uses_queue_node = is_wide & ~F.col("run_id").eqNullSafe(F.col("upgrader"))
    direct_edges = (
        waiters.filter(~uses_queue_node)
        .select(queue_node, run_node.alias("src"))
        .join(holders.select(queue_node, run_node.alias("dst")), "queue")
        .filter(F.col("src") != F.col("dst"))
        .select("src", "dst", F.lit(1).alias("cost"))
        .distinct()
    )
    queue_in_edges = waiters.filter(uses_queue_node).select(
        run_node, queue_node, F.lit(1)
    )
    queue_out_edges = holders.filter(is_wide).select(queue_node, run_node, F.lit(0))
    return direct_edges.union(queue_in_edges).union(queue_out_edges).checkpoint()


def deadlock_cycles(
    spark: SparkSession, data_dir: str, narrow: int = NARROW_QUEUE_THRESHOLD
) -> DataFrame:
    """Find deadlocked runs and group those that block one another.

    A run is deadlocked if it lies on a cycle in the wait-for graph. Its shortest cycle passes through
    a pivot, and all runs in a deadlock share the highest-ranked pivot reachable in both directions.
    """
    locks = spark.read.parquet(f"{data_dir}/lock_requests.parquet")

    outbound_cost = F.min(F.when(F.col("outward"), F.col("cost")))
    inbound_cost = F.min(F.when(~F.col("outward"), F.col("cost")))
    cycle_cost = F.when(F.col("node") == F.col("pivot"), outbound_cost).otherwise(
        outbound_cost + inbound_cost
    )
    deadlocked_runs = (
        build_distance_index(trim_to_cycles(build_wait_for_graph(locks, narrow)))
        .groupBy("node", "pivot", "rank")
        .agg(cycle_cost.alias("cost"))
        .withColumn("run_id", F.col("node").try_cast("long"))
        .dropna(subset=["run_id", "cost"])
        .groupBy("run_id")
        .agg(
            F.greatest(F.min("cost"), F.lit(2)).cast("int").alias("cycle_length"),
            F.max(F.struct("rank", "pivot"))["pivot"].alias("top_pivot"),
        )
        .checkpoint()
    )
    deadlocks = deadlocked_runs.groupBy("top_pivot").agg(
        F.min("run_id").alias("deadlock_id"), F.count("*").alias("deadlock_size")
    )
    return deadlocked_runs.join(deadlocks.hint("rebalance"), "top_pivot").drop(
        "top_pivot"
    )


def _waiters_behind(
    runs: DataFrame,
    edges: DataFrame,
    hub_degree: int = HUB_DEGREE_THRESHOLD,
    max_waits: int | None = None,
) -> DataFrame:
    """Return direct waiters, total waiters and wait chain depth for each run that has waiters.

    Per-run searches stop at hubs (high-degree nodes) to avoid traversing the same subgraph for many
    runs. Runs that reach the same hubs at the same costs share a signature (``party``) and a single
    search from there. Each run then corrects the shared counts for the few nodes it reaches sooner.
    """
    is_run = F.col("node").try_cast("long").isNotNull()
    distance = F.col("cost")
    reversed_edges = edges.select(
        F.col("dst").alias("src"), F.col("src").alias("dst"), "cost"
    )
    sources = runs.select("run_id").withColumns(
        {"node": F.col("run_id").cast("string"), "cost": F.lit(0)}
    )
    hubs = (
        edges.select(F.explode(F.array("src", "dst")).alias("node"))
        .groupBy("node")
        .count()
        .filter(F.col("count") > hub_degree)
        .checkpoint()
    )
    if hubs.isEmpty():
        paths = shortest_paths(sources, reversed_edges, max_waits)
        waiter_counts = paths.filter(is_run).withColumn("waiters", F.lit(1))
    else:
        non_hub_edges = reversed_edges.join(
            hubs, F.col("src") == F.col("node"), "left_anti"
        ).checkpoint()
        local_paths = shortest_paths(sources, non_hub_edges, max_waits)
        reached_hubs = local_paths.join(hubs, "node", "left_semi")
        # Use two 64-bit hashes, since one would collide across billions of signatures.
        signature = F.array(
            *(F.bit_xor(F.xxhash64(F.lit(seed), "node", "cost")) for seed in (1, 2))
        )
        signatures = (
            reached_hubs.groupBy("run_id").agg(signature.alias("party")).checkpoint()
        )
        shared_sources = (
            reached_hubs.join(signatures, "run_id")
            .select("party", "node", "cost")
            .distinct()
        )
        shared_paths = shortest_paths(shared_sources, reversed_edges, max_waits).filter(
            is_run
        )

        counts_by_signature = shared_paths.groupBy("party", "cost").agg(
            F.count("*").alias("waiters")
        )
        shared_counts = signatures.join(counts_by_signature, "party").drop("party")
        count_deltas = F.array(
            F.struct(
                F.least("cost", "shared_cost").alias("cost"), F.lit(1).alias("waiters")
            ),
            F.struct(F.col("shared_cost").alias("cost"), F.lit(-1).alias("waiters")),
        )
        corrections = (
            local_paths.filter(is_run)
            .join(signatures, "run_id", "left")
            .join(
                shared_paths.withColumnRenamed("cost", "shared_cost"),
                ["party", "node"],
                "left",
            )
            .select("run_id", F.inline(count_deltas))
        )
        waiter_counts = shared_counts.unionByName(corrections)

    return (
        waiter_counts.filter(distance > 0)
        .groupBy("run_id", "cost")
        .agg(F.sum("waiters").alias("waiters"))
        .filter(F.col("waiters") > 0)
        .groupBy("run_id")
        .agg(
            F.sum(F.when(distance == 1, F.col("waiters")).otherwise(0)).alias(
                "direct_waiters"
            ),
            F.sum("waiters").alias("all_waiters"),
            F.max(distance).cast("int").alias("depth"),
        )
    )


def lock_root_blockers(
    spark: SparkSession,
    data_dir: str,
    narrow: int = NARROW_QUEUE_THRESHOLD,
    hub_degree: int = HUB_DEGREE_THRESHOLD,
) -> DataFrame:
    """Find the root blockers and count the runs each one blocks, directly or transitively.

    A root blocker blocks other runs but is not blocked itself, so it is the one to inspect or kill.
    """
    locks = spark.read.parquet(f"{data_dir}/lock_requests.parquet")

    edges = build_wait_for_graph(locks, narrow)
    blocking_runs = (
        edges.select(F.col("dst").try_cast("long").alias("run_id")).dropna().distinct()
    )
    waiting_runs = edges.select(
        F.col("src").try_cast("long").alias("run_id")
    ).distinct()
    return _waiters_behind(
        blocking_runs.join(waiting_runs, "run_id", "left_anti"), edges, hub_degree
    )


def hung_query_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime = REPORT_TIME,
    age_limit: timedelta = timedelta(hours=1),
    narrow: int = NARROW_QUEUE_THRESHOLD,
) -> DataFrame:
    """Report unfinished runs older than ``age_limit``, with the likely cause and blocked run count.

    The cause is a lock wait, an expired login with no keytab to renew it, or a failure of the latest
    authentication attempt. Writes ``hung_runs`` partitioned by ``reason``.
    """
    out_dir = get_job_dir(spark, "hung_query_report", out_dir)
    runs = spark.read.parquet(f"{data_dir}/job_runs.parquet")
    locks = spark.read.parquet(f"{data_dir}/lock_requests.parquet")
    messages = spark.read.parquet(f"{data_dir}/auth_messages.parquet")

    client_keys = ["principal", "host_id"]
    age = F.lit(as_of.isoformat()).cast("timestamp_ntz") - F.col("submitted_at")
    hung_runs = runs.filter(F.col("finished_at").isNull() & (age > age_limit))
    # Rebalancing adds a shuffle after the aggregate, so AQE can split a skewed join.
    latest_replies = (
        messages.filter(F.col("msg_type").isin(REPLY_TYPES))
        .groupBy(*client_keys)
        .agg(F.max_by("error_code", F.struct("ts", "message_id")).alias("last_error"))
        .hint("rebalance")
    )

    # Keep the two lowest holder IDs per queue, since the lowest may be the waiter itself.
    edges = build_wait_for_graph(locks, narrow)
    lowest_holders = (
        edges.filter(F.col("cost") == 0)
        .select(
            F.col("src").alias("dst"), F.col("dst").try_cast("long").alias("holder")
        )
        .withColumn(
            "place", F.row_number().over(Window.partitionBy("dst").orderBy("holder"))
        )
        .filter(F.col("place") <= 2)
        .hint("rebalance")
    )
    blockers = (
        edges.filter(F.col("cost") == 1)
        .join(lowest_holders, "dst", "left")
        .select(
            F.col("src").try_cast("long").alias("run_id"),
            F.coalesce("holder", F.col("dst").try_cast("long")).alias("holder"),
        )
        .filter(F.col("holder") != F.col("run_id"))
        .groupBy("run_id")
        .agg(F.min("holder").alias("blocker_run_id"))
    )

    reason = (
        F.when(F.col("blocker_run_id").isNotNull(), "lock_wait")
        .when(
            (age >= RENEWABLE_LIFETIME) & ~F.col("has_keytab").eqNullSafe(True),
            "login_lapsed",
        )
        .when(F.col("last_error").isNotNull(), "auth_refused")
        .otherwise("unexplained")
    )
    report = (
        hung_runs.join(latest_replies, client_keys, "left")
        .join(blockers, "run_id", "left")
        .join(_waiters_behind(hung_runs, edges, max_waits=1), "run_id", "left")
        .select(
            "run_id",
            age.cast("long").alias("age_seconds"),
            reason.alias("reason"),
            "blocker_run_id",
            F.coalesce("direct_waiters", F.lit(0)).alias("runs_blocked"),
        )
    )
    (
        report.hint("rebalance", "reason")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy("reason")
        .parquet(f"{out_dir}/hung_runs")
    )
    return (
        spark.read.schema(report.schema)
        .parquet(f"{out_dir}/hung_runs")
        .select(*report.columns)
    )
