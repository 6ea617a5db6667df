"""Theil-Sen trend estimation (median pairwise slope), robust to resets and jumps.

Only pairs of points in the same segment of a series and a bounded time apart are used. Each input
point has the series keys, a ``segment`` numbered from 1, a ``ts`` that is unique within the series,
and a ``value``. Both functions return one row per series with the counts of ``points``,
``segments`` and ``pairs``, and the median ``slope`` per hour (null if there are no pairs).
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from realmscope.constants import EPOCH, SECONDS_DECIMAL_TYPE, MICROSECOND
from realmscope.operators.quantiles import quantiles_by_rank
from realmscope.operators.timelines import points_within, sum_over_windows
from realmscope.sources.storage import materialize

MICROSECONDS_PER_HOUR = timedelta(hours=1) / MICROSECOND
TILE_POINTS = 1_024


def _to_microseconds(points: DataFrame) -> DataFrame:
    epoch_micros = ((F.col("ts") - EPOCH).cast(SECONDS_DECIMAL_TYPE) * 1_000_000).cast(
        "long"
    )
    return points.withColumn("tick", epoch_micros).drop("ts")


def _slope_per_hour(earlier_tick: Column, earlier_value: Column) -> Column:
    hours = (F.col("tick") - earlier_tick) / MICROSECONDS_PER_HOUR
    return F.try_divide(F.col("value") - earlier_value, hours)


def median_slopes(
    points: DataFrame, keys: list[str], min_gap: timedelta, max_gap: timedelta
) -> DataFrame:
    """Compute median slopes for series known to be short, pairing points within one task."""
    segment_window = Window.partitionBy(*keys, "segment").orderBy("tick")
    lookback = segment_window.rangeBetween(
        -(max_gap // MICROSECOND), -(min_gap // MICROSECOND)
    )
    point_slopes = F.transform(
        "partners", lambda point: _slope_per_hour(point.tick, point.value)
    )
    num_pairs = F.size("slopes")
    lower, upper = (
        F.get("slopes", F.shiftright(n, 1)) for n in (num_pairs - 1, num_pairs)
    )
    return (
        _to_microseconds(points)
        .withColumn(
            "partners", F.collect_list(F.struct("tick", "value")).over(lookback)
        )
        .groupBy(*keys)
        .agg(
            F.count("*").alias("points"),
            F.max("segment").alias("segments"),
            F.sort_array(F.flatten(F.collect_list(point_slopes))).alias("slopes"),
        )
        .withColumns({"pairs": num_pairs.cast("long"), "slope": (lower + upper) / 2})
        .drop("slopes")
    )


def median_slopes_by_tiles(
    points: DataFrame, keys: list[str], min_gap: timedelta, max_gap: timedelta
) -> DataFrame:
    """Compute median slopes for series of any length.

    Tiles of points are distributed across tasks, which aggregate their slopes into histogram bins
    map-side. Only the slopes in the bin containing the median are shuffled.
    """
    points = materialize(_to_microseconds(points))
    tick = F.col("tick")
    join_keys = [*keys, "segment"]
    windows = points.select(
        *join_keys,
        tick.alias("earlier_tick"),
        F.col("value").alias("earlier_value"),
        (tick + min_gap // MICROSECOND).alias("start"),
        (tick + max_gap // MICROSECOND).alias("end"),
    )
    slope = _slope_per_hour(F.col("earlier_tick"), F.col("earlier_value")).alias(
        "change"
    )
    pairs = points_within(windows, points, join_keys, "tick", TILE_POINTS)
    slopes = pairs.select(*keys, slope, F.lit(1).alias("count"))
    return (
        sum_over_windows(windows, points, join_keys, "tick", {"pairs": F.lit(1)})
        .groupBy(*keys)
        .agg(
            F.count("*").alias("points"),
            F.max("segment").alias("segments"),
            F.sum("pairs").alias("pairs"),
        )
        .join(quantiles_by_rank(slopes, keys, "change", {"slope": 0.5}), keys, "left")
    )
