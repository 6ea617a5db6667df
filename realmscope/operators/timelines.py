"""Skew-resistant running aggregates, as-of joins and interval operations on time series.

A plain window sorts all rows of a key in a single task, which stalls a job once one principal or
one log file holds a large share of the table. These operators range-partition such hot keys into
slices of roughly equal size, regardless of how the rows are distributed over time. Rows are sorted
only within their slice, and slices are combined using one partial aggregate row per slice.
"""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from realmscope.sources.storage import ensure_checkpoint_dir

MIN_SLICE_ROWS = 200_000
# Limits the number of slice boundaries, since they are broadcast.
SLICES_PER_PARTITION = 16


def with_running(
    rows: DataFrame,
    keys: list[str],
    order: list[str],
    aggregates: dict[str, tuple[Callable[[str], Column], Column]],
    descending: bool = False,
    exclusive: bool = False,
) -> DataFrame:
    """Add running aggregates, equivalent to a window over ``keys`` ordered by ``order``.

    ``aggregates`` maps each output column to an aggregate function (``F.sum``, ``F.min`` or
    ``F.max``) and its input. The frame runs from the key's first row to the current row, or to the
    preceding row if ``exclusive`` is set.

    The input is checkpointed, so select only the required columns first. Slice boundaries are
    sampled from the rows, and only hot keys (those with more than one sampled row) are split.
    Slices are pre-aggregated map-side and the partial aggregates are accumulated per key. Each
    slice is then seeded with one carry-over row holding the aggregate of all preceding slices.
    """
    spark = rows.sparkSession
    observation = Observation()
    ensure_checkpoint_dir(spark)
    direction = F.desc if descending else F.asc
    agg_funcs = {name: agg_func for name, (agg_func, _) in aggregates.items()}
    rows = rows.withColumns({name: value for name, (_, value) in aggregates.items()})
    indexed = rows.withColumn("_row", F.monotonically_increasing_id())
    indexed = indexed.observe(observation, F.count("*").alias("rows")).checkpoint()

    def build_aggs(
        partition_by: list[str], order_by: list[Column]
    ) -> dict[str, Column]:
        frame_end = -1 if exclusive else Window.currentRow
        window = Window.partitionBy(*partition_by).orderBy(*order_by)
        window = window.rowsBetween(Window.unboundedPreceding, frame_end)
        return {
            name: agg_func(name).over(window) for name, agg_func in agg_funcs.items()
        }

    row_count = observation.get["rows"]
    max_slices = SLICES_PER_PARTITION * int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    slice_rows = max(MIN_SLICE_ROWS, row_count // max_slices)
    # The row ID breaks ties, so even rows with the same timestamp can be split across slices.
    key = F.struct(F.lit(0), *keys)
    sort_key = F.struct(*order, "_row")
    hot_keys = (
        indexed.filter(F.xxhash64("_row") % slice_rows == 0)
        .groupBy(key.alias("_key"))
        .agg(F.sort_array(F.collect_list(sort_key)).alias("_borders"))
        .filter(F.size("_borders") > 1)
    )
    if row_count <= slice_rows or (hot_keys := hot_keys.checkpoint()).isEmpty():
        return indexed.withColumns(build_aggs(keys, [*map(direction, order)])).drop(
            "_row"
        )

    # Binary search for the slice index: the number of boundaries at or before the row.
    def bisect(index: Column, step: Column) -> Column:
        return (
            F.when(F.get("_borders", index + step - 1) <= sort_key, step).otherwise(0)
            + index
        )

    steps = F.lit([2**power for power in range(max_slices.bit_length(), -1, -1)])
    slice_index = F.when(
        F.col("_borders").isNotNull(), F.aggregate(steps, F.lit(0), bisect)
    )
    sliced = indexed.join(F.broadcast(hot_keys), key == F.col("_key"), "left").select(
        *rows.columns, slice_index.alias("_slice"), F.lit(True).alias("_is_row")
    )
    preceding = (
        Window.partitionBy(*keys)
        .orderBy(direction("_slice"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry_over_rows = (
        sliced.filter(F.col("_slice").isNotNull())
        .groupBy(*keys, "_slice")
        .agg(*(agg_func(name).alias(name) for name, agg_func in agg_funcs.items()))
        .select(
            *keys,
            "_slice",
            F.lit(False).alias("_is_row"),
            *(
                agg_func(name).over(preceding).alias(name)
                for name, agg_func in agg_funcs.items()
            ),
        )
    )
    return (
        sliced.unionByName(carry_over_rows, allowMissingColumns=True)
        .repartition(*keys, "_slice")
        .withColumns(
            build_aggs([*keys, "_slice"], [F.col("_is_row"), *map(direction, order)])
        )
        .filter(F.col("_is_row"))
        .drop("_slice", "_is_row")
    )


def with_running_whole(
    rows: DataFrame,
    keys: list[str],
    order: list[str],
    aggregates: dict[str, tuple[Callable[[str], Column], Column]],
    exclusive: bool = False,
) -> DataFrame:
    """Add running aggregates with a plain window, for keys known to have few rows.

    Unlike :func:`with_running`, this does not checkpoint, and chained calls with the same keys and
    order share one sort.
    """
    frame_end = -1 if exclusive else Window.currentRow
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, frame_end)
    )
    return rows.withColumns(
        {
            name: agg_func(value).over(window)
            for name, (agg_func, value) in aggregates.items()
        }
    )


def asof_join(
    rows: DataFrame,
    events: DataFrame,
    on: list[str],
    time: str,
    event_time: str,
    forward: bool = False,
    within: timedelta | None = None,
) -> DataFrame:
    """Left join each row to the latest event with the same key at or before its ``time``.

    With ``forward``, match the earliest event at or after that time instead. Ties are broken by
    the remaining event columns, from left to right. ``within`` is an inclusive tolerance on the
    time difference. Unmatched rows get nulls, and null keys never match. Apart from ``on``, the
    two inputs must not share column names.

    The inputs are unioned and sorted, which avoids the pairwise comparisons of a range join.
    """
    payload_cols = [name for name in events.columns if name not in (*on, event_time)]
    # In either direction, _side sorts events ahead of rows with the same timestamp.
    candidates = events.dropna(subset=[*on, event_time]).select(
        *on,
        F.col(event_time).alias("_at"),
        F.lit(forward).alias("_side"),
        F.struct(event_time, *payload_cols).alias("_event"),
    )
    left_rows = rows.withColumns({"_at": F.col(time), "_side": F.lit(not forward)})
    timeline = left_rows.unionByName(candidates, allowMissingColumns=True)
    agg_func = F.min if forward else F.max
    event = F.col("_event")

    matched = with_running(
        timeline,
        on,
        ["_at", "_side"],
        {"_event": (agg_func, event)},
        descending=forward,
    )
    if within is not None:
        within_tolerance = F.abs(event[event_time] - F.col("_at")) <= within
        matched = matched.withColumn("_event", F.when(within_tolerance, event))
    return matched.filter(F.col("_side") != forward).select(*rows.columns, "_event.*")


def sum_over_windows(
    windows: DataFrame,
    events: DataFrame,
    on: list[str],
    time: str,
    measures: dict[str, Column],
) -> DataFrame:
    """Sum ``measures`` over the events with the same key in each distinct window.

    Both ``start`` and ``end`` are inclusive. Each sum is the difference of two prefix sums, so no
    range join is needed and overlapping windows add no extra cost.
    """
    event_totals = (
        events.dropna(subset=[*on, time])
        .groupBy(*on, F.col(time).alias("_at"))
        .agg(
            *(
                F.sum(measure.cast("long")).alias(name)
                for name, measure in measures.items()
            )
        )
        .withColumn("_sign", F.lit(0))
    )
    signed_bounds = F.create_map(F.lit(-1), "start", F.lit(1), "end")
    bounds = windows.select("*", F.explode(signed_bounds).alias("_sign", "_at"))
    timeline = bounds.unionByName(event_totals, allowMissingColumns=True)
    prefix_sums = {name: (F.sum, F.coalesce(name, F.lit(0))) for name in measures}
    return (
        with_running(timeline, on, ["_at", "_sign"], prefix_sums)
        .filter(F.col("_sign") != 0)
        .groupBy(*windows.columns)
        .agg(*(F.sum(F.col("_sign") * F.col(name)).alias(name) for name in measures))
    )


def merge_spans(spans: DataFrame, keys: list[str], touching: bool = False) -> DataFrame:
    """Merge overlapping intervals per key, and adjacent ones too if ``touching`` is set.

    Intervals are half-open, ``[start, end)``, and empty ones are ignored. The ``merged`` column
    counts the input intervals in each result.
    """
    start = F.col("start")
    end = F.col("end")
    prev_end = F.col("_reach")
    non_empty = spans.filter(start < end).select(*keys, start, end)
    with_prev_end = with_running(
        non_empty, keys, ["start", "end"], {"_reach": (F.max, end)}, exclusive=True
    )
    overlaps_prev = prev_end.isNotNull() & (
        start <= prev_end if touching else start < prev_end
    )
    flagged = with_prev_end.select(*keys, start, end, overlaps_prev.alias("_continues"))

    group_start_agg = {"_opened_at": (F.max, F.when(~F.col("_continues"), start))}
    return (
        with_running(flagged, keys, ["start", "_continues"], group_start_agg)
        .groupBy(*keys, F.col("_opened_at").alias("start"))
        .agg(F.max(end).alias("end"), F.count("*").alias("merged"))
    )


def points_within(
    windows: DataFrame, points: DataFrame, on: list[str], time: str, tile_rows: int = 64
) -> DataFrame:
    """Range join each distinct window to the points with the same key in ``[start, end]``.

    Points are numbered in time order, so each window maps to a range of row numbers and the range
    join becomes an equi-join on fixed-size tiles of that range. The cost scales with the output
    size, regardless of window length or point density. Apart from ``on``, the two inputs must not
    share column names.
    """
    spark = windows.sparkSession
    sign = F.col("_sign")
    row_num = F.col("_number")
    first = F.col("_first")
    last = F.col("_last")
    signed_bounds = F.create_map(F.lit(-1), "start", F.lit(1), "end")
    bounds = windows.select("*", F.explode(signed_bounds).alias("_sign", "_at"))
    events = points.dropna(subset=[*on, time]).withColumns(
        {"_sign": F.lit(0), "_at": F.col(time)}
    )
    numbered = with_running(
        bounds.unionByName(events, allowMissingColumns=True),
        on,
        ["_at", "_sign"],
        {"_number": (F.sum, (sign == 0).cast("long"))},
    ).checkpoint()

    tiles = F.sequence(F.floor(first / tile_rows), F.floor(last / tile_rows))
    tiled_windows = (
        numbered.filter(sign != 0)
        .groupBy(*windows.columns)
        .agg(
            F.min(F.when(sign < 0, row_num + 1)).alias("_first"),
            F.min(F.when(sign > 0, row_num)).alias("_last"),
        )
        .filter(first <= last)
        .withColumn("_tile", F.explode(tiles))
    )
    tiled_points = numbered.filter(sign == 0).select(
        *points.columns, row_num, F.floor(row_num / tile_rows).alias("_tile")
    )
    # Fix the partition count: AQE would size partitions for the small input, not the large output.
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (
        tiled_windows.repartition(num_partitions, *on, "_tile")
        .join(tiled_points, [*on, "_tile"])
        .filter(row_num.between(first, last))
        .drop("_tile", "_number", "_first", "_last")
    )
