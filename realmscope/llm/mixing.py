"""Mix data sources to target weights using proportionate-fair (Pfair) scheduling.

Each source is a stream of document blocks, and the mix is a sequence of slots holding one block
each. Block j of a stream with share w is released at slot floor(j / w) and is due before slot
ceil((j + 1) / w). Each slot is assigned to the released block with the earliest deadline. This
meets every deadline, so after any number of slots each stream is less than one block away from its
target share.

With integer weights the schedule repeats every ``sum(weights)`` slots. It is computed once for that
period, and each block's slot is derived arithmetically. The period can be as long as the mix, and
there can be as many sources as documents, so the schedule is computed by parallel interval
bisection (Dekel and Sahni, 1983), where every step is a ranking. Everything runs in the JVM.
"""

import math
from collections.abc import Callable, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from realmscope.operators.timelines import with_running
from realmscope.sources.storage import materialize

DOCS_PER_BLOCK = 4
# By default, a source is capped if it exceeds both this share and this multiple of a uniform share.
MAX_SOURCE_SHARE = 0.1
MAX_UNIFORM_SHARE_MULTIPLE = 2

# Bisection steps within a span of 2**SPAN_BITS slots do not require a shuffle.
SPAN_BITS = 12
MAX_BROADCAST_PERIOD = 20_000
# Rows are numbered in hash ranges of up to roughly this size, so large sources do not cause skew.
RANGE_ROWS = 256

SourceWeights = DataFrame | Mapping[str | None, int]
PRIORITY_COLUMNS = ["deadline", "stream"]


def compute_capped_weights(
    docs: DataFrame, max_share: float | None = None, block_docs: int = DOCS_PER_BLOCK
) -> DataFrame:
    """Return each ``source`` with its block count as ``weight``, capped at ``max_share`` of rows.

    One period of a schedule with these weights and the same ``block_docs`` covers every row of
    every source below the cap, so only oversized sources can have leftover rows. The default cap
    is the larger of 10% of the rows and twice a uniform share. Rows with a null source are grouped
    under the source ``""``.
    """
    source_counts = materialize(
        docs.groupBy(F.coalesce("source", F.lit("")).alias("source")).count()
    )
    total_rows, num_sources = source_counts.agg(F.sum("count"), F.count("*")).first()
    if max_share is None:
        max_share = max(
            MAX_SOURCE_SHARE, MAX_UNIFORM_SHARE_MULTIPLE / max(num_sources, 1)
        )
    capped_count = F.least("count", F.lit(math.ceil(max_share * (total_rows or 0))))
    return source_counts.select(
        "source", F.ceil(capped_count / block_docs).alias("weight")
    )


def _exact_mul_div(
    value: Column, multiplier: Column, divisor: Column, round_up: bool = False
) -> Column:
    """Compute integer ``value * multiplier / divisor`` without precision loss or long overflow."""
    product = value.cast("decimal(19, 0)") * multiplier
    return F.call_function(
        "div", product + divisor - 1 if round_up else product, divisor
    )


def _is_bit_set(name: str, bit: int) -> Column:
    return F.getbit(name, F.lit(bit)) == 1


def _rank_within_span(
    turns: DataFrame, interval: Column, contends: Column
) -> DataFrame:
    """Add ``place``, each candidate's priority rank in an ``interval`` within a single ``span``."""
    priority_window = Window.partitionBy("span", interval).orderBy(*PRIORITY_COLUMNS)
    return turns.withColumn("place", F.count_if(contends).over(priority_window))


def _rank_across_spans(
    turns: DataFrame, interval: Column, contends: Column
) -> DataFrame:
    """Add ``place`` for intervals of any length, where each row represents ``size`` turns."""
    rank_agg = {"place": (F.sum, F.when(contends, F.col("size")))}
    return with_running(
        turns.withColumn("interval", interval), ["interval"], PRIORITY_COLUMNS, rank_agg
    )


def _mark_feasible_intervals(
    turns: DataFrame, levels: range, rank_fn: Callable[..., DataFrame]
) -> DataFrame:
    """Set bit n of ``fits`` if a turn is schedulable in its own 2^n-slot interval in isolation.

    The second half of an interval schedules the highest-priority turns among those it would
    schedule in isolation and those left pending by the first half.
    """
    for level in levels:
        fits_half = _is_bit_set("fits", level)
        contends = fits_half == _is_bit_set("release", level)
        fits_interval = (
            F.when(contends, F.col("place") <= 2**level)
            .otherwise(fits_half)
            .cast("long")
        )
        turns = rank_fn(turns, F.shiftright("release", level + 1), contends)
        turns = turns.withColumn(
            "fits", F.col("fits") + F.shiftleft(fits_interval, level + 1)
        )
    return turns


def _assign_slots(
    turns: DataFrame, levels: range, rank_fn: Callable[..., DataFrame]
) -> DataFrame:
    """Refine ``phase`` one bit per level, from the start of the interval that schedules the turn.

    The first half of an interval schedules the highest-priority turns among those it would
    schedule in isolation and those already pending when it starts.
    """
    phase, release = F.col("phase"), F.col("release")
    for level in reversed(levels):
        contends = (release < phase) | (release < phase + 2**level) & _is_bit_set(
            "fits", level
        )
        delay = F.when(contends & (F.col("place") <= 2**level), 0).otherwise(2**level)
        turns = rank_fn(turns, phase, contends).withColumn("phase", phase + delay)
    return turns


def schedule_turns(streams: DataFrame, period: int, slots: int) -> DataFrame:
    """Compute the ``release``, ``deadline`` and ``phase`` of each ``turn`` due within ``slots``.

    ``streams`` has ``stream`` and ``weight`` columns, and the weights sum to ``period``. The phase
    is the slot that a sequential scheduler would assign to the turn.
    """
    span_slots = 2**SPAN_BITS
    num_levels = (slots - 1).bit_length()
    # Spans are small but compute-heavy, so Spark must not coalesce their partitions by size.
    shuffle_partitions = int(
        streams.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    num_partitions = min(shuffle_partitions, math.ceil(slots / span_slots))
    weight = F.col("weight")
    turn = F.col("turn")
    first_turn = F.col("first")
    zero = F.lit(0).cast("long")
    last_turn = _exact_mul_div(F.lit(slots), weight, F.lit(period)) - 1
    turns = (
        streams.filter(last_turn >= 0)
        .withColumn("first", F.explode(F.sequence(zero, last_turn, F.lit(span_slots))))
        .repartition(num_partitions, "stream", first_turn)
        .withColumn(
            "turn",
            F.explode(
                F.sequence(first_turn, F.least(first_turn + span_slots - 1, last_turn))
            ),
        )
        .select(
            "stream",
            turn,
            _exact_mul_div(turn, F.lit(period), weight).alias("release"),
            _exact_mul_div(turn + 1, F.lit(period), weight, round_up=True).alias(
                "deadline"
            ),
        )
        .withColumns({"span": F.shiftright("release", SPAN_BITS), "phase": zero})
        .repartition(num_partitions, "span")
    )
    inner_levels = range(min(num_levels, SPAN_BITS))
    outer_levels = range(SPAN_BITS, num_levels)
    turns = _rank_within_span(turns, F.col("release"), F.lit(True))
    turns = turns.withColumn("fits", (F.col("place") == 1).cast("long"))
    turns = _mark_feasible_intervals(turns, inner_levels, _rank_within_span)

    if outer_levels:
        # Turns due within their own span are scheduled there, so aggregate them into one
        # top-priority row per span.
        turns = materialize(turns)
        span_start = F.shiftleft("span", SPAN_BITS)
        due_in_span = F.col("deadline") <= span_start + span_slots
        in_span_turns = turns.filter(due_in_span).withColumn("phase", span_start)
        cross_span_turns = (
            in_span_turns.groupBy(span_start.alias("release"))
            .agg(F.count("*").alias("size"))
            .withColumns({"deadline": zero, "phase": zero, "fits": zero + span_slots})
            .unionByName(turns.filter(~due_in_span), allowMissingColumns=True)
            .fillna({"size": 1})
        )
        cross_span_turns = _mark_feasible_intervals(
            cross_span_turns, outer_levels, _rank_across_spans
        )
        turns = (
            _assign_slots(cross_span_turns, outer_levels, _rank_across_spans)
            .filter(turn.isNotNull())
            .select(in_span_turns.columns)
            .union(in_span_turns)
            .withColumn("span", F.shiftright("phase", SPAN_BITS))
            .repartition(num_partitions, "span")
        )
    return _assign_slots(turns, inner_levels, _rank_within_span).drop(
        "span", "place", "fits"
    )


def _weights_to_dataframe(spark: SparkSession, weights: SourceWeights) -> DataFrame:
    """Return a DataFrame with one validated ``weight`` per ``source``."""
    if not isinstance(weights, DataFrame):
        sources = F.lit(list(weights)).cast("array<string>").alias("source")
        weight_values = (
            F.lit(list(weights.values())).cast("array<decimal(38, 9)>").alias("weight")
        )
        weights = spark.range(1, numPartitions=1).select(
            F.inline(F.arrays_zip(sources, weight_values))
        )
    weight = F.sum("weight")
    validation_error = F.raise_error("weights must be whole numbers and not negative")
    validated_weight = F.when(
        (weight >= 0) & (weight % 1 == 0), weight.cast("long")
    ).otherwise(validation_error)
    return weights.groupBy("source").agg(validated_weight.alias("weight"))


def build_pfair_schedule(
    docs: DataFrame,
    weights: SourceWeights,
    block_docs: int = DOCS_PER_BLOCK,
    seed: int = 0,
) -> DataFrame:
    """Assign every row a position in a mix of sources with the given integer ``weights``.

    ``weights`` is a mapping, or a DataFrame of any size with ``source`` and ``weight`` columns.
    Returns the input row as the struct ``doc`` to avoid column name collisions, along with its
    stream's ``target_share``, its ``rank`` and ``block`` within the stream, the block's
    ``release``, ``deadline`` and ``slot``, and ``in_mix``. Deadline ties are broken by source name.
    The mix ends at the first slot whose stream is exhausted; later rows keep their slots but have
    ``in_mix`` set to false. No row is used twice, and each row is shuffled once.

    A null source is treated as ``""``. Sources not listed in ``weights`` form a single stream that
    sorts last and uses the weight for ``None``. Rows without a positive weight get no slot. Each
    stream is ordered by a hash of id, text and ``seed``, so null or duplicate ids and texts of any
    length need no special handling. A stream's last block may be partial. Empty input produces an
    empty schedule.
    """
    if block_docs < 1:
        raise ValueError("a block must hold a document")
    weights = _weights_to_dataframe(docs.sparkSession, weights)
    source = F.col("source")
    weight = F.col("weight")
    block = F.col("block")
    name = F.when(weight.isNotNull(), source)
    stream = F.struct(
        name.isNull().alias("unnamed"), F.coalesce(name, F.lit("")).alias("name")
    )

    range_bits = (docs.count() // RANGE_ROWS + 1).bit_length()
    range_keys = ["source", "lot_range"]
    hashed_docs = docs.select(
        F.struct("*").alias("doc"),
        F.coalesce(source, F.lit("")).alias("source"),
        F.xxhash64("doc_id", "text", F.lit(seed)).alias("lot"),
    ).withColumn("lot_range", F.shiftright("lot", 64 - range_bits))
    ranges = hashed_docs.groupBy(range_keys).count().join(weights, "source", "left")
    ranges = with_running(
        ranges.select(*range_keys, "count", stream.alias("stream")),
        keys=["stream"],
        order=["lot_range", "source"],
        aggregates={"through": (F.sum, F.col("count"))},
    ).withColumn("before", F.col("through") - F.col("count"))

    # Here ``block`` is the stream's block count, i.e. the index of the first block it has no rows for.
    block_counts = ranges.groupBy("stream").agg(
        F.ceil(F.sum("count") / block_docs).alias("block")
    )
    streams = weights.filter(weight > 0).select(stream.alias("stream"), weight)
    streams = materialize(
        streams.join(block_counts, "stream", "left").fillna({"block": 0})
    )
    period, periods_needed = (
        streams.agg(F.sum(weight), F.max((block + 2) / weight)).fillna(1).first()
    )
    slots = min(period, math.ceil(period * periods_needed))
    turns = materialize(schedule_turns(streams, period, slots))
    turns = turns.hint("broadcast" if slots <= MAX_BROADCAST_PERIOD else "merge")

    def join_schedule(blocks: DataFrame) -> DataFrame:
        period_start = F.call_function("div", block, weight) * period
        offset_columns = {"release": "release", "deadline": "deadline", "slot": "phase"}
        return (
            blocks.withColumn("turn", block % weight)
            .join(turns, ["stream", "turn"], "left")
            .withColumns(
                {
                    column: period_start + F.col(offset)
                    for column, offset in offset_columns.items()
                }
            )
        )

    [end_of_mix] = join_schedule(streams).agg(F.min("slot")).first()
    first_block = F.floor(F.col("before") / block_docs)
    range_blocks = F.sequence(first_block, F.floor((F.col("through") - 1) / block_docs))
    ranges = ranges.join(streams.drop("block"), "stream", "left")
    assignment = F.struct(block, "release", "deadline", "slot")
    range_assignments = (
        join_schedule(ranges.withColumn("block", F.explode(range_blocks)))
        .repartition(*range_keys)
        .groupBy(*range_keys, "before", weight)
        .agg(F.sort_array(F.collect_list(assignment)).alias("tickets"))
    )

    range_window = Window.partitionBy(range_keys).orderBy(
        "lot", "doc.doc_id", "doc.source"
    )
    assignment_index = (F.floor(F.col("rank") / block_docs) - first_block).cast("int")
    return (
        hashed_docs.withColumn("place", F.row_number().over(range_window))
        .join(range_assignments.hint("merge"), range_keys)
        .withColumn("rank", F.col("before") + F.col("place") - 1)
        .withColumn("ticket", F.get("tickets", assignment_index))
        .withColumn("target_share", F.coalesce(weight / period, F.lit(0.0)))
        .select("doc", "target_share", "rank", "ticket.*")
        .withColumn(
            "in_mix", F.coalesce(F.col("slot") < F.lit(end_of_mix), F.lit(False))
        )
    )


def restore_write_order(rows: DataFrame) -> DataFrame:
    """Return the rows of a Parquet table as the struct ``doc``, sorted by 0-based ``position``.

    Spark reads the largest files first, so the order of a mix has to be recovered from its file
    names. Rows that are not file-backed keep their current order and get increasing, but not
    necessarily consecutive, positions.
    """
    doc = F.struct("*").alias("doc")
    try:
        metadata = rows.metadataColumn("_metadata")
        indexed_rows = rows.select(
            doc, metadata.file_path.alias("file"), metadata.row_index.alias("row")
        )
    except AnalysisException:
        return rows.select(doc, F.monotonically_increasing_id().alias("position"))

    # One row per file, so this is no larger than the file listing the read already requires.
    cumulative_window = Window.orderBy(F.length("file"), "file")
    row_count = F.col("size")
    file_offsets = (
        indexed_rows.groupBy("file")
        .agg((F.max("row") + 1).alias("size"))
        .select(
            "file",
            (F.sum(row_count).over(cumulative_window) - row_count).alias("before"),
        )
    )
    position = (F.col("before") + F.col("row")).alias("position")
    return (
        indexed_rows.join(F.broadcast(file_offsets), "file")
        .select("doc", position)
        .orderBy("position")
    )


def source_mix(
    spark: SparkSession, data_dir: str, weights: SourceWeights | None = None
) -> DataFrame:
    """Schedule all documents by ``weights``, defaulting to capped weights so no source dominates."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    # The text is only used for random ordering, so shuffle its hash instead of the full text.
    doc_keys = materialize(
        docs.select("doc_id", "source", F.xxhash64("text").alias("text"))
    )
    schedule = build_pfair_schedule(
        doc_keys, compute_capped_weights(doc_keys) if weights is None else weights
    )
    return schedule.select("doc.doc_id", "doc.source", *schedule.drop("doc").columns)
