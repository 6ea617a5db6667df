"""Utilities for checkpoints and incremental Parquet tables on the cluster's shared file system.

A mutable table gets one ``batch=N`` directory per write, which becomes visible only once Spark has
written its ``_SUCCESS`` marker. Readers therefore see only complete batches, and an interrupted
batch can safely be retried. An append-only table has batch directories within each day partition.
Cleanup of superseded directories is left to the storage retention policy.
"""

import atexit
import math
import shutil
import tempfile
import time
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

COMPACTION_INTERVAL = 16
MIN_BACKFILL_BATCHES = 3
BACKFILL_ROWS_PER_FILE = 2_000_000
MAX_FILES_PER_TRIGGER = 1_000

FILE_SOURCE_OPTIONS = {
    "recursiveFileLookup": True,
    "maxFilesPerTrigger": MAX_FILES_PER_TRIGGER,
    # By default Spark ignores files more than a week older than the newest one.
    "maxFileAge": "36500d",
}


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Ensure that a checkpoint directory that survives executor loss is set, and return it.

    On a cluster, ``spark.checkpoint.dir`` is required. A local session falls back to a temporary
    directory that is removed on exit.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not checkpoint_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        if not checkpoint_dir:
            checkpoint_dir = tempfile.mkdtemp(prefix="realmscope-")
            atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
        sc.setCheckpointDir(checkpoint_dir)
    return sc.getCheckpointDir()


def get_job_dir(spark: SparkSession, job_name: str, out_dir: str | None = None) -> str:
    """Return a directory in which the job may write and overwrite tables.

    Without ``out_dir``, creates one under the checkpoint directory that is deleted when the
    application exits. An ``out_dir`` must be empty or contain the marker file from an earlier run
    of the same job, so that a mistyped path cannot overwrite unrelated data.
    """
    path = out_dir or f"{ensure_checkpoint_dir(spark)}/{job_name}-{uuid.uuid4().hex}"
    marker = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/_job.{job_name}")
    file_system = marker.getFileSystem(spark._jsc.hadoopConfiguration())
    if not file_system.exists(marker):
        if list_dir(spark, path):
            raise ValueError(f"{path} is not empty and was not written by {job_name}")
        file_system.createNewFile(marker)
    if not out_dir:
        file_system.deleteOnExit(marker.getParent())
    return path


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """List entry names in an HDFS, object store or mounted directory; empty if it is missing."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    file_system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not file_system.exists(hadoop_path):
        return []
    return [
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    ]


def materialize(rows: DataFrame) -> DataFrame:
    """Truncate lineage via a scratch table, which unlike a checkpoint has accurate size stats."""
    table = f"{get_job_dir(rows.sparkSession, 'scratch')}/rows"
    rows.write.parquet(table)
    return rows.sparkSession.read.schema(rows.schema).parquet(table)


@contextmanager
def set_aside(rows: DataFrame, out_dir: str) -> Iterator[DataFrame]:
    """Materialize ``rows`` as a scratch table under ``out_dir``, deleted when the context exits."""
    spark = rows.sparkSession
    table = f"{out_dir}/scratch-{uuid.uuid4().hex}"
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(table)
    rows.write.parquet(table)
    try:
        yield spark.read.schema(rows.schema).parquet(table)
    finally:
        hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
            hadoop_path, True
        )


def materialize_bucketed(rows: DataFrame, key: str, path: str) -> DataFrame:
    """Write a bucketed table so that later joins and aggregations on ``key`` avoid a shuffle.

    Each task writes one file per bucket it has rows for, so ``rows`` should be partitioned by
    ``key`` or have few keys per task. Individual rows may be several megabytes.
    """
    spark = rows.sparkSession
    table_name = f"realmscope_{uuid.uuid4().hex}"
    (
        rows.write.bucketBy(int(spark.conf.get("spark.sql.shuffle.partitions")), key)
        .option("compression", "zstd")
        .option("parquet.enable.dictionary", False)
        .option("parquet.block.size", 32 << 20)
        .option("parquet.page.size.row.check.min", 1)
        .saveAsTable(table_name, format="parquet", path=path)
    )
    bucketed_df = spark.table(table_name)
    # The catalog entry is only needed for bucket metadata. Dropping an external table keeps its files.
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed_df


def list_completed_batches(
    spark: SparkSession, table: str, before: float = math.inf
) -> list[int]:
    """Return the IDs of a table's completed batches below ``before``, in ascending order."""
    batch_dirs = [name for name in list_dir(spark, table) if name.startswith("batch=")]
    started_ids = sorted(int(name.removeprefix("batch=")) for name in batch_dirs)
    batch_ids = [batch_id for batch_id in started_ids if batch_id < before]
    # Batches are written sequentially, so only the last one can be incomplete.
    if batch_ids and "_SUCCESS" not in list_dir(
        spark, f"{table}/batch={batch_ids[-1]}"
    ):
        batch_ids.pop()
    return batch_ids


def _read_partition_dirs(
    spark: SparkSession,
    table: str,
    schema: str | StructType,
    partition_dirs: Iterable[str],
) -> DataFrame:
    """Read the ``schema`` columns, including partition columns, from the given directories."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    paths = [f"{table}/{partition_dir}" for partition_dir in partition_dirs]
    reader = spark.read.option("basePath", table) if paths else spark.read
    return reader.schema(struct_type).parquet(*paths).select(struct_type.names)


def _overwrite_partitions(rows: DataFrame, table: str, split_by: list[str]) -> None:
    """Overwrite only the partitions present in ``rows``.

    Dynamic overwrite gives each attempt its own staging directory. Append mode would share one
    with all earlier attempts, and so commit the output of finished tasks from a killed attempt.
    """
    writer = rows.hint("rebalance", split_by[0]).write.option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.parquet(table, mode="overwrite", partitionBy=split_by)


def build_append_stats(
    leading_key: Column, partition_col: Column, may_repeat: Column
) -> Column:
    """Build an aggregate of the statistics that :func:`append_new` needs before writing.

    The struct holds the distinct ``partition_col`` values of all rows, those of the potential
    duplicates (``may_repeat``), and the min and max ``leading_key`` among the potential duplicates.
    """
    return F.struct(
        F.collect_set(partition_col).cast("array<string>"),
        F.collect_set(F.when(may_repeat, partition_col)).cast("array<string>"),
        F.min(F.when(may_repeat, leading_key)).cast("string"),
        F.max(F.when(may_repeat, leading_key)).cast("string"),
    )


def append_new(
    rows: DataFrame,
    table: str,
    key: list[str],
    split_by: str,
    batch_id: int,
    keep_copies: bool = False,
    extent: Row | None = None,
) -> DataFrame:
    """Append and return the deduplicated rows whose non-null ``key`` is not in an earlier batch.

    Duplicate rows and out-of-order files are safe. A replayed batch overwrites the output of its
    first attempt and returns the same rows. Reads are pruned to the partitions in ``rows`` and to
    their range of the first key column, so the cost does not grow with the table's history.
    Duplicates must have the same value in the partition column ``split_by``. If a ``may_repeat``
    column exists, only rows where it is true determine which existing data is checked.

    ``keep_copies`` skips deduplication within ``rows``, which saves a shuffle when readers tolerate
    duplicates. Passing an ``extent`` from :func:`build_append_stats` saves a scan of ``rows``.
    """
    if extent is None:
        may_repeat = (
            F.col("may_repeat") if "may_repeat" in rows.columns else F.lit(True)
        )
        [extent] = rows.agg(
            build_append_stats(F.col(key[0]), F.col(split_by), may_repeat)
        ).first()
    partition_values, dedup_values, *key_bounds = extent
    partitions = [f"{split_by}={value}" for value in partition_values]
    dedup_partitions = [f"{split_by}={value}" for value in dedup_values]
    spark, rows = rows.sparkSession, rows.drop("may_repeat")

    def list_batches() -> list[tuple[str, int]]:
        entries = (
            (p, name) for p in partitions for name in list_dir(spark, f"{table}/{p}")
        )
        return [
            (p, int(name.removeprefix("batch="))) for p, name in entries if "=" in name
        ]

    def read_batches(batches: Iterable[tuple[str, int]]) -> DataFrame:
        return _read_partition_dirs(
            spark, table, rows.schema, (f"{p}/batch={n}" for p, n in batches)
        )

    stored_batches = list_batches()
    if any(n > batch_id for _, n in stored_batches):
        raise ValueError(
            f"{table} is ahead of batch {batch_id}; was its checkpoint lost?"
        )
    existing_df = read_batches(
        (p, n) for p, n in stored_batches if n < batch_id and p in dedup_partitions
    )
    incoming_df = rows if keep_copies else rows.distinct()
    new_df = incoming_df.join(
        existing_df.filter(F.col(key[0]).between(*key_bounds)), key, "left_anti"
    )
    _overwrite_partitions(
        new_df.withColumn("batch", F.lit(batch_id)), table, [split_by, "batch"]
    )
    return read_batches((p, n) for p, n in list_batches() if n == batch_id)


def replace_parts(rows: DataFrame, table: str, split_by: str, batch_id: int) -> None:
    """Overwrite partitions of a plain Parquet table with ``rows``, which may be derived from them.

    The rows are written to a staging table first. A batch interrupted during the overwrite resumes
    from the staged copy, never from a partially overwritten table.
    """
    spark = rows.sparkSession
    staging_path = f"{table}_staged"
    if not {f"batch={batch_id}", "_SUCCESS"}.issubset(list_dir(spark, staging_path)):
        writer = rows.withColumn("batch", F.lit(batch_id)).write.partitionBy("batch")
        writer.option("partitionOverwriteMode", "static").parquet(
            staging_path, mode="overwrite"
        )
    _overwrite_partitions(
        read_partitions(spark, staging_path, rows.schema), table, [split_by]
    )


def read_partitions(
    spark: SparkSession,
    table: str,
    schema: str | StructType,
    values: Iterable | None = None,
) -> DataFrame:
    """Read the partitions matching ``values`` (default: all); empty if the table does not exist."""
    dirs_by_value = {
        name.partition("=")[2]: name for name in list_dir(spark, table) if "=" in name
    }
    selected = (
        dirs_by_value if values is None else dirs_by_value.keys() & map(str, values)
    )
    return _read_partition_dirs(
        spark, table, schema, (dirs_by_value[value] for value in selected)
    )


def read_since(
    spark: SparkSession, table: str, schema: str, since: datetime
) -> DataFrame:
    """Read rows with ``ts >= since`` from a table partitioned by the ``day`` of ``ts``."""
    day_dirs = [
        name for name in list_dir(spark, table) if name >= f"day={since.date()}"
    ]
    return _read_partition_dirs(spark, table, schema, day_dirs).filter(
        F.col("ts") >= since.isoformat()
    )


def compute_changes(
    current_df: DataFrame, desired_df: DataFrame, key: list[str]
) -> DataFrame:
    """Diff the current and desired rows into upserts and deletes for :func:`merge_batch`."""
    row = F.struct(*current_df.columns)
    return (
        current_df.select(*key, row.alias("old"))
        .join(desired_df.select(*key, row.alias("new")), key, "full")
        .filter(~F.equal_null("old", "new"))
        .select(
            F.coalesce("new", "old").alias("row"), F.col("new").isNull().alias("remove")
        )
        .select("row.*", "remove")
    )


def merge_batch(
    changes: DataFrame,
    table: str,
    key: list[str],
    batch_id: int,
    compact_every: int = COMPACTION_INTERVAL,
    split_by: str | None = None,
) -> None:
    """Upsert rows by a non-null ``key``, or delete those whose optional column ``remove`` is true.

    Parquet has no merge, and rewriting a large table for every micro-batch is too expensive. Each
    batch writes only its changes, which are compacted into a snapshot every ``compact_every``
    batches to bound the merge-on-read cost of :func:`read_merged`. Replaying a batch is idempotent.

    If ``split_by`` is given, snapshots are partitioned by that non-null column to allow partition
    pruning. Each snapshot then contains only the partitions that changed since the previous one.
    """
    spark = changes.sparkSession
    if "remove" not in changes.columns:
        changes = changes.withColumn("remove", F.lit(False))
    snapshot_path = f"{table}/snapshots/batch={batch_id}"
    snapshot_ids = list_completed_batches(spark, f"{table}/snapshots")
    if not snapshot_ids:
        initial_df = changes.filter(~F.col("remove")).drop("remove")
        initial_df.write.parquet(snapshot_path, mode="overwrite", partitionBy=split_by)
    elif batch_id not in snapshot_ids:
        versioned_changes = changes.withColumn("batch_id", F.lit(batch_id).cast("long"))
        versioned_changes.write.mode("overwrite").parquet(
            f"{table}/changes/batch={batch_id}"
        )
        if batch_id - snapshot_ids[-1] >= compact_every:
            snapshot_df, delta_df = _read_snapshot_and_changes(
                spark, table, changes.drop("remove").schema.toDDL(), math.inf
            )
            merged_df = _apply_changes(snapshot_df, delta_df, key)
            if split_by:
                old_partitions = snapshot_df.join(delta_df, key, "left_semi").select(
                    split_by
                )
                [changed_partitions] = (
                    old_partitions.union(delta_df.select(split_by))
                    .agg(F.collect_set(split_by))
                    .first()
                )
                # A tombstone row gives an emptied partition a directory that shadows older versions.
                tombstones = spark.range(1).select(
                    F.explode(F.lit(changed_partitions)).alias(split_by)
                )
                merged_df = merged_df.filter(
                    F.col(split_by).isin(changed_partitions)
                ).unionByName(
                    tombstones.withColumn("remove", F.lit(True)),
                    allowMissingColumns=True,
                )
            merged_df.write.parquet(
                snapshot_path, mode="overwrite", partitionBy=split_by
            )


def _read_snapshot_and_changes(
    spark: SparkSession, table: str, schema: str, before: float
) -> tuple[DataFrame, DataFrame | None]:
    """Return the latest snapshot prior to batch ``before``, and the changes since it or ``None``."""
    snapshot_ids = list_completed_batches(spark, f"{table}/snapshots", before)
    snapshot_dirs = {}
    for snapshot_id in reversed(snapshot_ids):
        names = list_dir(spark, f"{table}/snapshots/batch={snapshot_id}")
        if any(name.startswith("part-") for name in names):
            snapshot_dirs = {"whole": f"batch={snapshot_id}"}
            break
        snapshot_dirs = {
            name: f"batch={snapshot_id}/{name}" for name in names if "=" in name
        } | snapshot_dirs
    snapshot_df = _read_partition_dirs(
        spark, f"{table}/snapshots", f"{schema}, remove boolean", snapshot_dirs.values()
    )
    snapshot_df = snapshot_df.filter(F.col("remove").isNull()).drop("remove")

    change_ids = list_completed_batches(spark, f"{table}/changes", before)
    change_paths = [
        f"{table}/changes/batch={n}" for n in change_ids if n > snapshot_ids[-1]
    ]
    reader = spark.read.schema(f"{schema}, remove boolean, batch_id bigint")
    return snapshot_df, reader.parquet(*change_paths) if change_paths else None


def _apply_changes(
    rows: DataFrame, changes: DataFrame | None, key: list[str]
) -> DataFrame:
    """Apply the latest upsert or delete for each key to ``rows``."""
    if changes is None:
        return rows
    upserts = (
        changes.groupBy(*key)
        .agg(F.max_by(F.struct("*"), "batch_id").alias("newest"))
        .filter(~F.col("newest.remove"))
        .select("newest.*")
        .drop("remove", "batch_id")
    )
    return upserts.unionByName(rows.join(changes, key, "left_anti"))


def read_merged(
    spark: SparkSession,
    table: str,
    schema: str,
    key: list[str],
    before: float = math.inf,
) -> DataFrame:
    """Read a :func:`merge_batch` table's latest state, or its state prior to batch ``before``."""
    return _apply_changes(
        *_read_snapshot_and_changes(spark, table, schema, before), key
    )


def stage_backfill(
    history_df: DataFrame, out_dir: str, file_rows: int = BACKFILL_ROWS_PER_FILE
) -> tuple[str, dict]:
    """Stage historical rows for a streaming job, and return the input directory and read options.

    Rows are range-partitioned into files by ``received_at``, which the job processes in order over
    several micro-batches. A rerun, after an interruption or with more history, stages only the rows
    missing from the input directory, regardless of their ``received_at``.
    """
    spark = history_df.sparkSession
    input_dir = f"{out_dir}/backfill"
    if list_dir(spark, input_dir):
        staged_df = spark.read.schema(history_df.schema).parquet(
            input_dir, recursiveFileLookup=True
        )
        history_df = history_df.exceptAll(staged_df)
    num_files = max(MIN_BACKFILL_BATCHES, math.ceil(history_df.count() / file_rows))
    staging_dir = f"{input_dir}/delivery-{uuid.uuid4().hex}"
    history_df.repartitionByRange(num_files, "received_at").write.parquet(staging_dir)

    # File names sort in range order, but the file source reads in order of modification time.
    file_names = sorted(
        name for name in list_dir(spark, staging_dir) if name.startswith("part-")
    )
    for mtime_ms, name in enumerate(file_names, time.time_ns() // 1_000_000):
        file_path = spark._jvm.org.apache.hadoop.fs.Path(f"{staging_dir}/{name}")
        file_path.getFileSystem(spark._jsc.hadoopConfiguration()).setTimes(
            file_path, mtime_ms, -1
        )
    files_per_trigger = min(MAX_FILES_PER_TRIGGER, num_files // MIN_BACKFILL_BATCHES)
    return input_dir, FILE_SOURCE_OPTIONS | {"maxFilesPerTrigger": files_per_trigger}
