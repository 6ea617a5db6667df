"""Process metrics: outages, scrape gaps, outliers, and thread and memory usage.

A process is identified by its host and component. Readings can be null, NaN or infinite; Spark
sorts NaN above infinity, so ``abs(reading) < inf`` filters out all three.
"""

import math
from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from realmscope.constants import SECONDS_DECIMAL_TYPE, MICROSECOND
from realmscope.functions.text import SERVICE_LOG_PATTERN, iso_time
from realmscope.operators.joins import split_hot_keys
from realmscope.operators.quantiles import MAX_GROUP_ROWS, quantiles_by_rank
from realmscope.operators.timelines import (
    sum_over_windows,
    with_running,
    with_running_whole,
)
from realmscope.operators.trends import median_slopes, median_slopes_by_tiles
from realmscope.sources.storage import ensure_checkpoint_dir

PROCESS_KEY = ["host_id", "component"]
SCRAPE_INTERVAL = timedelta(minutes=15)


def scrape_gaps(
    spark: SparkSession, data_dir: str, interval: timedelta = SCRAPE_INTERVAL
) -> DataFrame:
    """Find the time ranges in which a monitored process reported no samples.

    A process is expected to report in every time slot from its own first sample to the table's
    last. Gaps are derived from consecutive non-empty slots, so cost is independent of gap length.
    """
    samples = spark.read.parquet(f"{data_dir}/metric_samples.parquet")

    slot = F.window("ts", f"{interval.total_seconds()} seconds")
    last_slot_end = samples.agg(F.max("ts").alias("ts")).select(slot.end).scalar()
    # Slots per process are bounded by the time range, not the row count, so a plain window is safe.
    next_slot = F.lead("slot").over(Window.partitionBy(*PROCESS_KEY).orderBy("slot"))
    gap_duration = F.col("gap_end") - F.col("gap_start")
    return (
        samples.select(*PROCESS_KEY, slot.start.alias("slot"))
        .distinct()
        .withColumn("resumed_at", next_slot)
        .withColumn("gap_start", F.col("slot") + interval)
        .withColumn("gap_end", F.coalesce("resumed_at", last_slot_end))
        .withColumn(
            "slots", F.floor(gap_duration.cast("long") / interval.total_seconds())
        )
        .withColumn("ongoing", F.col("resumed_at").isNull())
        .filter(F.col("slots") > 0)
        .select(*PROCESS_KEY, "gap_start", "gap_end", "slots", "ongoing")
    )


def service_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each process's outages (consecutive failed probes) with the component's MTTR."""
    ensure_checkpoint_dir(spark)
    samples = spark.read.parquet(f"{data_dir}/metric_samples.parquet")

    probes = (
        samples.filter((F.col("metric") == "up") & F.col("reading").isin(0.0, 1.0))
        .groupBy(*PROCESS_KEY, "ts")
        .agg(F.bool_or(F.col("reading") == 0).alias("down"))
    )
    # Failed probes belong to the same outage if they share the same next successful probe.
    recovery_agg = {"recovered_at": (F.min, F.when(~F.col("down"), F.col("ts")))}
    duration = (
        (F.col("recovered_at") - F.col("started_at"))
        .cast(SECONDS_DECIMAL_TYPE)
        .cast("double")
    )
    outages = (
        with_running(probes, PROCESS_KEY, ["ts"], recovery_agg, descending=True)
        .filter(F.col("down"))
        .groupBy(*PROCESS_KEY, "recovered_at")
        .agg(F.min("ts").alias("started_at"), F.count("*").alias("down_probes"))
        .select(
            *PROCESS_KEY,
            "started_at",
            "down_probes",
            "recovered_at",
            duration.alias("duration_s"),
        )
        .checkpoint()
    )
    component_mttr = outages.groupBy("component").agg(
        F.avg("duration_s").alias("component_mttr_s")
    )
    return outages.join(component_mttr, "component").select(
        *outages.columns, "component_mttr_s"
    )


def thread_breach_runs(
    spark: SparkSession,
    data_dir: str,
    limit: int = 500,
    min_slots: int = 3,
    interval: timedelta = SCRAPE_INTERVAL,
) -> DataFrame:
    """Find runs of at least ``min_slots`` consecutive slots with a thread count above ``limit``."""
    samples = spark.read.parquet(f"{data_dir}/metric_samples.parquet")

    reading = F.col("reading")
    slot = F.window("ts", f"{interval.total_seconds()} seconds")
    # Readings within the limit cannot be a breach or a peak, so drop them before the shuffle.
    breaches = (
        samples.filter(
            (F.col("metric") == "threads") & (reading > limit) & (reading < math.inf)
        )
        .groupBy(*PROCESS_KEY, slot.start.alias("slot"))
        .agg(F.max(reading).alias("peak"))
    )
    # Gaps and islands: slot - interval * row number is constant across consecutive slots.
    row_num = F.row_number().over(Window.partitionBy(*PROCESS_KEY).orderBy("slot"))
    return (
        breaches.withColumn("run", F.col("slot") - F.lit(interval) * row_num)
        .groupBy(*PROCESS_KEY, "run")
        .agg(
            F.min("slot").alias("started_at"),
            (F.max("slot") + interval).alias("ended_at"),
            F.count("*").alias("slots"),
            F.max("peak").alias("peak"),
        )
        .filter(F.col("slots") >= min_slots)
        .drop("run")
    )


def metric_outliers(
    spark: SparkSession,
    data_dir: str,
    max_mads: float = 6,
    min_readings: int = 12,
    max_group_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Detect outliers in each process's metric series using the median absolute deviation (MAD).

    An outlier is more than ``max_mads`` MADs from the series median. Unlike the mean and standard
    deviation, both statistics are robust to outliers. A series of up to ``max_group_rows`` rows is
    processed in a single task; larger ones use distributed ranking.
    """
    ensure_checkpoint_dir(spark)
    samples = spark.read.parquet(f"{data_dir}/metric_samples.parquet")

    series_key = [*PROCESS_KEY, "metric"]
    valid_samples = samples.filter(
        (F.col("metric") != "up") & (F.abs("reading") < math.inf)
    )
    readings = valid_samples.groupBy(*series_key, "ts").agg(
        F.max("reading").alias("reading")
    )
    hot_keys = (
        valid_samples.groupBy(*series_key)
        .count()
        .filter(F.col("count") > max_group_rows)
        .checkpoint()
    )
    has_hot_keys = not hot_keys.isEmpty()

    deviation = F.col("reading") - F.col("series_median")
    mad = F.col("series_mad")
    series_window = Window.partitionBy(*series_key)
    normal_readings = (
        readings.join(hot_keys, series_key, "left_anti").checkpoint()
        if has_hot_keys
        else readings
    )
    with_stats = (
        normal_readings.withColumn("readings", F.count("*").over(series_window))
        .withColumn("series_median", F.median("reading").over(series_window))
        .withColumn("series_mad", F.median(F.abs(deviation)).over(series_window))
    )
    if has_hot_keys:
        hot_readings = readings.join(hot_keys, series_key, "left_semi").checkpoint()
        value_counts = hot_readings.groupBy(*series_key, "reading").count()
        medians = (
            quantiles_by_rank(
                value_counts, series_key, "reading", {"series_median": 0.5}
            )
            .join(
                hot_readings.groupBy(*series_key).agg(F.count("*").alias("readings")),
                series_key,
            )
            .checkpoint()
        )
        with_median = hot_readings.join(medians, series_key).checkpoint()
        deviation_counts = with_median.groupBy(
            *series_key, F.abs(deviation).alias("distance")
        ).count()
        mads = quantiles_by_rank(
            deviation_counts, series_key, "distance", {"series_mad": 0.5}
        ).checkpoint()
        with_stats = with_stats.unionByName(with_median.join(mads, series_key))

    return (
        with_stats.filter((F.col("readings") >= min_readings) & (mad > 0))
        .filter(F.abs(deviation) > max_mads * mad)
        .select(
            *readings.columns,
            "series_median",
            mad,
            (deviation / mad).alias("deviation"),
        )
    )


def offheap_leak_trend(
    spark: SparkSession, data_dir: str, min_slope: float = 5, min_r2: float = 0.8
) -> DataFrame:
    """Flag processes with steadily growing off-heap memory using linear regression.

    A leak requires a slope above ``min_slope`` MB per hour and an R-squared above ``min_r2``. Both
    are null with fewer than three points; a constant series has slope 0 and a null R-squared.
    """
    samples = spark.read.parquet(f"{data_dir}/metric_samples.parquet")

    metric = F.col("metric")
    reading = F.col("reading")
    rss = F.max(F.when(metric == "rss_mb", reading))
    heap = F.max(F.when(metric == "heap_mb", reading))
    # Use time relative to the latest sample to keep the regression numerically stable.
    offset_seconds = (F.col("ts") - samples.agg(F.max("ts")).scalar()).cast(
        SECONDS_DECIMAL_TYPE
    )
    points = (
        samples.filter(metric.isin("rss_mb", "heap_mb") & (F.abs(reading) < math.inf))
        .groupBy(*PROCESS_KEY, "ts")
        .agg((rss - heap).alias("off_heap"))
        .filter(F.col("off_heap").isNotNull())
        .withColumn("hour", offset_seconds.cast("double") / 3600)
    )

    has_min_points = F.count("*") >= 3
    is_constant = F.min("off_heap") == F.max("off_heap")
    slope = F.when(is_constant, 0.0).otherwise(F.regr_slope("off_heap", "hour"))
    return (
        points.groupBy(*PROCESS_KEY)
        .agg(
            F.count("*").alias("points"),
            F.when(has_min_points, slope).alias("slope_mb_per_hour"),
            F.when(has_min_points & ~is_constant, F.regr_r2("off_heap", "hour")).alias(
                "r2"
            ),
        )
        .withColumn(
            "leaking", (F.col("slope_mb_per_hour") > min_slope) & (F.col("r2") > min_r2)
        )
        .fillna({"leaking": False})
    )


def _segment_process_lifetimes(
    readings: DataFrame, max_drop: float, running_agg_fn: Callable[..., DataFrame]
) -> DataFrame:
    """Return each point's off-heap memory as ``value`` and its lifetime number as ``segment``."""
    metric = F.col("metric")
    reading = F.col("reading")
    value = F.col("value")
    rss, heap, up = (
        F.max(F.when(metric == m, reading)) for m in ("rss_mb", "heap_mb", "up")
    )
    points_and_crashes = (
        readings.groupBy(*PROCESS_KEY, "ts")
        .agg((rss - heap).alias("value"), ((up == 0) & rss.isNull()).alias("crashed"))
        .filter(value.isNotNull() | F.col("crashed"))
    )
    previous_agg = {"previous": (F.max, F.struct("ts", value))}
    points = running_agg_fn(
        points_and_crashes, PROCESS_KEY, ["ts"], previous_agg, exclusive=True
    )
    # The previous value is null at a process's first point and after a crash, starting a new segment.
    is_same_segment = F.col("previous.value") - value <= max_drop
    segment_agg = {"segment": (F.sum, F.when(is_same_segment, 0).otherwise(1))}
    segmented = running_agg_fn(
        points.filter(value.isNotNull()), PROCESS_KEY, ["ts"], segment_agg
    )
    return segmented.select(*PROCESS_KEY, "segment", "ts", value)


def leaks_across_restarts(
    spark: SparkSession,
    data_dir: str,
    min_growth: float = 5,
    min_pairs: int = 20,
    max_drop: float = 200,
    min_gap: timedelta = timedelta(hours=1),
    max_gap: timedelta = timedelta(hours=4),
    max_process_rows: int = 5_000,
) -> DataFrame:
    """Detect off-heap memory leaks even when restarts reset a process's memory usage.

    A crash, or a drop of more than ``max_drop`` MB, starts a new process lifetime. Growth is the
    median hourly slope over pairs of points in the same lifetime that are ``min_gap`` to
    ``max_gap`` apart. This captures the slope of a sawtooth pattern but ignores a single step
    change, which few pairs span. A process with more than roughly ``max_process_rows`` readings is
    split across tasks, with the same result.
    """
    samples = spark.read.parquet(f"{data_dir}/metric_samples.parquet")

    is_valid = F.col("metric").isin("rss_mb", "heap_mb", "up") & (
        F.abs("reading") < math.inf
    )
    readings = samples.filter(is_valid).select(*PROCESS_KEY, "ts", "metric", "reading")
    normal_readings, hot_readings = split_hot_keys(
        readings, PROCESS_KEY, max_process_rows
    )
    points = _segment_process_lifetimes(
        normal_readings.repartition(*PROCESS_KEY), max_drop, with_running_whole
    )
    trends = median_slopes(points, PROCESS_KEY, min_gap, max_gap)
    if hot_readings is not None:
        points = _segment_process_lifetimes(hot_readings, max_drop, with_running)
        trends = trends.unionByName(
            median_slopes_by_tiles(points, PROCESS_KEY, min_gap, max_gap)
        )

    is_leaking = (F.col("pairs") >= min_pairs) & (F.col("slope") > min_growth)
    return trends.select(
        *PROCESS_KEY,
        "points",
        F.col("segments").alias("lives"),
        "pairs",
        F.col("slope").alias("growth_mb_per_hour"),
        F.coalesce(is_leaking, F.lit(False)).alias("leaking"),
    )


def oom_hang_detection(
    spark: SparkSession,
    data_dir: str,
    observation_window: timedelta = timedelta(minutes=30),
) -> DataFrame:
    """Classify whether a process survived, exited or hung after each ``OutOfMemoryError``.

    ``hung`` is the dangerous case: the port is unresponsive but the process still holds memory,
    so it is not restarted automatically.
    """
    ensure_checkpoint_dir(spark)
    logs = spark.read.parquet(f"{data_dir}/raw_logs.parquet")
    samples = spark.read.parquet(f"{data_dir}/metric_samples.parquet")

    text = F.col("line_text")
    logged_at = F.col("logged_at")
    oom_errors = (
        logs.filter(text.contains("OutOfMemoryError"))
        .filter(
            F.regexp_extract(text, SERVICE_LOG_PATTERN, 5).contains("OutOfMemoryError")
        )
        .select(
            "line_id", *PROCESS_KEY, iso_time(text.substr(1, 23)).alias("logged_at")
        )
        .filter(logged_at.isNotNull())
        .distinct()
        .checkpoint()
    )
    # Rebalancing before and after the join lets AQE split a skewed process's partition.
    affected_processes = oom_errors.select(*PROCESS_KEY).distinct().hint("rebalance")
    metric = F.col("metric")
    reading = F.col("reading")
    scrapes = (
        samples.filter(metric.isin("up", "rss_mb") & (F.abs(reading) < math.inf))
        .groupBy(*PROCESS_KEY, "ts")
        .agg(
            F.bool_or((metric == "up") & (reading == 0)).alias("down"),
            F.bool_or((metric == "up") & (reading == 1)).alias("up"),
            F.bool_or(metric == "rss_mb").alias("resident"),
        )
        .join(affected_processes, PROCESS_KEY, "left_semi")
        .hint("rebalance")
    )
    windows = oom_errors.withColumns(
        {"start": logged_at + MICROSECOND, "end": logged_at + observation_window}
    )
    probe_conditions = {
        "down_probes": F.col("down"),
        "alive_probes": F.col("down") & F.col("resident"),
        "up_probes": F.col("up"),
    }
    verdict = (
        F.when(F.col("alive_probes") > 0, "hung")
        .when(F.col("down_probes") > 0, "exited")
        .when(F.col("up_probes") > 0, "survived")
        .otherwise("unobserved")
    )
    return sum_over_windows(
        windows, scrapes, PROCESS_KEY, "ts", probe_conditions
    ).select(
        *oom_errors.columns, "down_probes", "alive_probes", verdict.alias("verdict")
    )
