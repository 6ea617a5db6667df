"""Joins and splits for skewed keys. The thresholds affect only performance, never results."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from realmscope.sources.storage import ensure_checkpoint_dir, materialize

MAX_PUSHED_VALUES = 256
MAX_BROADCAST_BYTES = 8 << 20

# Expected number of sampled rows for a key right at the hot-key threshold.
SKEW_SAMPLE_ROWS = 50


def lookup_by_keys(table: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows of a large stored table that match a value in the single column of ``keys``.

    A small key set is pushed down to the Parquet reader, which skips most of a table sorted by that
    column. A larger set is broadcast if its measured size allows, and only otherwise is the table
    shuffled.
    """
    ensure_checkpoint_dir(table.sparkSession)
    [column], distinct_keys = keys.columns, keys.distinct().checkpoint()
    pushdown_values = [
        value for [value] in distinct_keys.limit(MAX_PUSHED_VALUES + 1).collect()
    ]
    if len(pushdown_values) <= MAX_PUSHED_VALUES:
        return table.filter(F.col(column).isin(pushdown_values))
    [size_bytes] = distinct_keys.agg(
        F.sum(F.octet_length(F.col(column).cast("string")))
    ).first()
    strategy = "broadcast" if size_bytes <= MAX_BROADCAST_BYTES else "merge"
    return table.join(distinct_keys.hint(strategy), column, "left_semi").select(
        table.columns
    )


def split_hot_keys(
    rows: DataFrame, keys: list[str], max_rows: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows with non-null keys into regular-key rows and hot-key rows (``None`` if none).

    A key is hot if it has more than ``max_rows`` rows, too many for one task. Counts are estimated
    from a sample, so keys near the threshold may fall on either side. Every row is on exactly one
    side, together with all other rows of its key.
    """
    fraction = min(SKEW_SAMPLE_ROWS / max_rows, 1.0)
    sample_counts = rows.select(keys).sample(fraction, seed=0).groupBy(keys).count()
    hot_keys = materialize(
        sample_counts.filter(F.col("count") > fraction * max_rows).select(keys)
    )
    if hot_keys.isEmpty():
        return rows, None
    # Materializing drops the join's partitioning by key, so Spark can split skewed partitions.
    regular_rows, hot_rows = (
        materialize(rows.join(hot_keys, keys, how))
        for how in ("left_anti", "left_semi")
    )
    return regular_rows, hot_rows


def tiled_join(
    left: DataFrame, right: DataFrame, on: str, tile_rows: int = 256
) -> DataFrame:
    """Run a salted many-to-many inner join that spreads each hot key's output across tasks.

    Adaptive query execution detects skew from a join's input size, so it misses keys with large
    output. Here a key's right rows are salted into tiles of about ``tile_rows``, and its left rows
    are replicated to every tile. ``right`` is read twice, so it should be checkpointed.
    """
    hot_keys = (
        right.groupBy(on)
        .agg(F.ceil(F.count("*") / tile_rows).alias("tiles"))
        .filter(F.col("tiles") > 1)
        .hint("rebalance")
    )
    num_tiles = F.coalesce("tiles", F.lit(1))
    salt = F.pmod(F.xxhash64(*right.columns), num_tiles)
    all_salts = F.explode(F.sequence(F.lit(0).cast("long"), num_tiles - 1))
    salted_right = (
        right.join(hot_keys, on, "left").withColumn("tile", salt).drop("tiles")
    )
    replicated_left = (
        left.join(hot_keys, on, "left").withColumn("tile", all_salts).drop("tiles")
    )
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        replicated_left.repartition(num_partitions, on, "tile")
        .join(salted_right, [on, "tile"])
        .drop("tile")
    )
