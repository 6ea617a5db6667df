"""Exact quantiles for groups of any size.

Spark's ``percentile`` holds all distinct values of a group in one task's memory, so it is used only
for groups measured to be small. Larger groups are binned by value, and only the few bins that
contain a target rank are sorted.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from realmscope.sources.storage import ensure_checkpoint_dir, materialize

MAX_GROUP_ROWS = 100_000

# Log-scale bins, each about 0.1 percent wide, work for any unit and value range.
BINS_PER_LOG_UNIT = 1024


def exact_quantiles(
    histogram: DataFrame,
    keys: list[str],
    value_col: str,
    probabilities: dict[str, float],
    max_group_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Compute linearly interpolated quantiles for each non-null key that has a non-null value.

    Returns one column per entry in ``probabilities``. ``histogram`` holds the ``count`` for each
    key and ``value_col`` value. It is read more than once, so it should be checkpointed.
    """
    ensure_checkpoint_dir(histogram.sparkSession)
    histogram = histogram.filter(F.col(value_col).isNotNull())
    large_groups = (
        histogram.groupBy(*keys)
        .agg(F.count("*").alias("values"))
        .filter(F.col("values") > max_group_rows)
        .checkpoint()
    )
    percentiles = F.percentile(value_col, list(probabilities.values()), F.col("count"))
    percentile_cols = [
        percentiles[i].alias(name) for i, name in enumerate(probabilities)
    ]
    if large_groups.isEmpty():
        return histogram.groupBy(*keys).agg(*percentile_cols)

    small_result = (
        histogram.join(large_groups, keys, "left_anti")
        .groupBy(*keys)
        .agg(*percentile_cols)
    )
    large_result = quantiles_by_rank(
        histogram.join(large_groups, keys, "left_semi"), keys, value_col, probabilities
    )
    return small_result.unionByName(large_result)


def quantiles_by_rank(
    histogram: DataFrame,
    keys: list[str],
    value_col: str,
    probabilities: dict[str, float],
) -> DataFrame:
    """Compute the same result as :func:`exact_quantiles` for groups known to be large."""
    value = F.col(value_col).cast("double")
    signed_log = F.signum(value) * F.log1p(F.abs(value))
    binned = histogram.withColumn("bin", F.floor(signed_log * BINS_PER_LOG_UNIT))

    group_window = Window.partitionBy(*keys)
    count_below = F.col("below")
    bin_count = F.col("in_bin")
    positions = {
        name: prob * (F.col("size") - 1) for name, prob in probabilities.items()
    }
    contains_target_rank = F.exists(
        F.array(*positions.values()),
        lambda position: (F.ceil(position) >= count_below)
        & (F.floor(position) < count_below + bin_count),
    )
    # Materialize so Spark sees how few bins remain and can join without shuffling the histogram.
    target_bins = materialize(
        binned.groupBy(*keys, "bin")
        .agg(F.sum("count").alias("in_bin"))
        .withColumn(
            "below", F.sum(bin_count).over(group_window.orderBy("bin")) - bin_count
        )
        .withColumn("size", F.sum(bin_count).over(group_window))
        .filter(contains_target_rank)
    )

    quantiles = []
    for name, position in positions.items():
        lower = F.min(F.when(F.col("through") > F.floor(position), value))
        upper = F.min(F.when(F.col("through") > F.ceil(position), value))
        weight = F.first(position - F.floor(position))
        interpolated = (1 - weight) * lower + weight * upper
        quantiles.append(
            F.when(lower == upper, lower).otherwise(interpolated).alias(name)
        )
    bin_window = Window.partitionBy(*keys, "bin").orderBy(value_col)
    return (
        binned.join(target_bins, [*keys, "bin"])
        .groupBy(*keys, "bin", count_below, "size", value_col)
        .agg(F.sum("count").alias("count"))
        .withColumn("through", count_below + F.sum("count").over(bin_window))
        .groupBy(*keys)
        .agg(*quantiles)
    )
