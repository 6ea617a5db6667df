"""Persisted hash (Merkle) trees for diffing large tables at a cost proportional to the differences.

Each row is assigned to a leaf by the hash of its key. A node's digest is the row count and the sums
of two row hashes over its subtree, so it is order-independent and can be computed from its
children's digests. Tree depth grows with the table to keep leaves small. With a fixed number of
buckets, all of them would eventually differ; here only about ``ROWS_PER_LEAF`` rows are compared
per difference, regardless of table size.
"""

import functools
import itertools
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from realmscope.operators.joins import lookup_by_keys
from realmscope.sources.storage import materialize

# Trees are comparable only if they were written with the same number of bits per level.
LEVEL_BITS = 4
ROWS_PER_LEAF = 16
DIGEST_COLUMNS = ["rows", "high", "low"]

# By default, timestamps lose their microseconds and are written in the session time zone.
LOSSLESS_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
}


class TreeDiff(NamedTuple):
    """Each side's rows in mismatched leaves, and per-level counts of compared and unequal nodes."""

    left: DataFrame
    right: DataFrame
    levels: DataFrame


def write_hash_tree(df: DataFrame, key_cols: list[str], path: str) -> None:
    """Write ``df`` sorted by leaf, plus one table of nodes for each level up to the root.

    Keys may be null or duplicated. Any existing tree at ``path`` is overwritten.
    """
    spark, row_count = df.sparkSession, df.count()
    depth = next(
        n for n in itertools.count(1) if row_count <= ROWS_PER_LEAF << LEVEL_BITS * n
    )

    def write_and_reload(table: DataFrame, name: str) -> DataFrame:
        table.orderBy("parent").write.mode("overwrite").parquet(f"{path}/{name}")
        return spark.read.schema(table.schema).parquet(f"{path}/{name}")

    leaf_id = F.shiftrightunsigned(F.xxhash64(*key_cols), 64 - LEVEL_BITS * depth)
    row_json = F.to_json("row", LOSSLESS_JSON_OPTIONS)
    hashes = {
        name: F.xxhash64(F.lit(name), row_json).cast("decimal(20)")
        for name in DIGEST_COLUMNS[1:]
    }
    nodes = write_and_reload(
        df.select(leaf_id.alias("parent"), F.struct("*").alias("row")), "rows"
    )
    nodes = nodes.withColumns({"rows": F.lit(1), **hashes})
    for level in range(depth, -1, -1):
        nodes = (
            nodes.groupBy(F.col("parent").alias("node"))
            .agg(
                *(
                    F.sum(column).cast("decimal(38)").alias(column)
                    for column in DIGEST_COLUMNS
                )
            )
            .withColumns(
                {"parent": F.shiftright("node", LEVEL_BITS), "depth": F.lit(depth)}
            )
        )
        nodes = write_and_reload(nodes, f"level-{level}")


def diff_hash_trees(spark: SparkSession, left_path: str, right_path: str) -> TreeDiff:
    """Compare two stored trees top-down, reading only the children of mismatched nodes.

    The result contains all rows of every key whose rows differ, so diffing its two sides is
    equivalent to diffing the full tables. The trees may have different depths and may be empty.
    """
    roots = {
        path: spark.read.parquet(f"{path}/level-0").first()
        for path in (left_path, right_path)
    }
    depths = {path: root.depth if root else 1 for path, root in roots.items()}

    def read_children(path: str, name: str, parents: DataFrame) -> DataFrame:
        return lookup_by_keys(
            spark.read.parquet(f"{path}/{name}"), parents.select("node").toDF("parent")
        )

    mismatched, level_stats = spark.range(1).toDF("node"), []
    for level in range(min(depths.values()) + 1):
        left_nodes, right_nodes = (
            read_children(path, f"level-{level}", mismatched).select(
                "node", F.struct(*DIGEST_COLUMNS).alias(side)
            )
            for side, path in (("left", left_path), ("right", right_path))
        )
        differs = (~F.equal_null("left", "right")).alias("differs")
        compared = materialize(
            left_nodes.join(right_nodes, "node", "full").select("node", differs)
        )
        mismatched = compared.filter(F.col("differs"))
        metrics = F.count("*").alias("compared"), F.count_if("differs").alias("unequal")
        level_stats.append(compared.select(F.lit(level).alias("level"), *metrics))

    def read_leaf_rows(path: str) -> DataFrame:
        nodes = mismatched
        for level in range(len(level_stats), depths[path] + 1):
            nodes = read_children(path, f"level-{level}", nodes)
        return read_children(path, "rows", nodes).select("row.*")

    return TreeDiff(
        read_leaf_rows(left_path),
        read_leaf_rows(right_path),
        functools.reduce(DataFrame.union, level_stats),
    )
