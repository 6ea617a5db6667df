"""Streaming near-duplicate detection for incoming case revisions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from realmscope.functions.text import shingle_hashes, tokens
from realmscope.operators.joins import lookup_by_keys
from realmscope.operators.similarity import build_lsh_entries, find_earlier_duplicates
from realmscope.sources.schemas import CASE_REVISIONS_SCHEMA
from realmscope.sources.storage import (
    FILE_SOURCE_OPTIONS,
    append_new,
    stage_backfill,
    ensure_checkpoint_dir,
    list_completed_batches,
    get_job_dir,
    read_partitions,
)

SHINGLE_SIZE = 5

VERDICTS_SCHEMA = """
    revision_id bigint, case_path string, verdict string, matched_revision_id bigint, jaccard double
"""


def case_intake_screening(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    inbox: str | None = None,
    every: str | None = None,
    min_jaccard: float = 0.7,
) -> DataFrame:
    """Check each revision against all earlier ones and flag near-duplicates of other cases.

    A revision is a ``duplicate`` if its five-token shingles have a Jaccard similarity of at least
    ``min_jaccard`` with an earlier revision of another case, ``too_short`` if it has no shingles,
    and ``new`` otherwise. Every reported match is verified exactly. At the default threshold the
    false negative rate is below 1 in 200, and identical texts are never missed. Deletions are
    skipped, and late files are ordered by when they are processed, so a verdict never changes.

    Writes ``verdicts``, the duplicates among them to ``review``, and an LSH index of ``bands`` and
    hashed ``shingles``. A batch never reads earlier bodies and loads shingles only for candidates.
    """
    ensure_checkpoint_dir(spark)
    out_dir = get_job_dir(spark, "case_intake_screening", out_dir)
    shingles_path = f"{out_dir}/shingles"
    bands_path = f"{out_dir}/bands"
    verdicts_path = f"{out_dir}/verdicts"
    verdict = (
        F.when(F.col("too_short"), "too_short")
        .when(F.col("other_id").isNotNull(), "duplicate")
        .otherwise("new")
    )

    def screen_batch(batch: DataFrame, batch_id: int) -> None:
        def write_and_reload(df: DataFrame, table_path: str) -> DataFrame:
            df.write.mode("overwrite").parquet(f"{table_path}/batch={batch_id}")
            return read_partitions(spark, table_path, df.schema, [batch_id])

        def fetch_shingles(candidates: DataFrame) -> DataFrame:
            [days] = candidates.agg(
                F.collect_set(F.col("arrival.received_at").cast("date"))
            ).first()
            return lookup_by_keys(
                read_partitions(spark, shingles_path, revisions.schema, days),
                candidates.select("id"),
            )

        batch_id_col = F.lit(batch_id).cast("long").alias("batch_id")
        # Repartition because a single-file batch would otherwise be shingled by a single task.
        num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        batch = batch.repartition(num_partitions, "revision_id")
        revisions = batch.withColumn(
            "tokens", tokens(F.coalesce("body", F.lit("")))
        ).select(
            F.col("revision_id").alias("id"),
            F.col("case_path").alias("owner"),
            F.struct(batch_id_col, "received_at", "revision_id").alias("arrival"),
            shingle_hashes(F.col("tokens"), SHINGLE_SIZE).alias("shingles"),
            (F.size("tokens") < SHINGLE_SIZE).alias("too_short"),
            F.col("received_at").cast("date").alias("day"),
        )
        revisions = append_new(revisions, shingles_path, ["id"], "day", batch_id)
        lsh_entries = write_and_reload(
            build_lsh_entries(revisions).sortWithinPartitions("bucket"), bands_path
        )
        lsh_index = read_partitions(spark, bands_path, lsh_entries.schema)
        duplicates = find_earlier_duplicates(
            revisions, lsh_entries, lsh_index, fetch_shingles, min_jaccard
        )
        verdicts = revisions.join(duplicates, "id", "left").select(
            F.col("id").alias("revision_id"),
            F.col("owner").alias("case_path"),
            verdict.alias("verdict"),
            F.col("other_id").alias("matched_revision_id"),
            "jaccard",
        )
        write_and_reload(
            write_and_reload(verdicts, verdicts_path).filter(
                F.col("verdict") == "duplicate"
            ),
            f"{out_dir}/review",
        )

    options = FILE_SOURCE_OPTIONS
    if not inbox:
        archive = spark.read.parquet(f"{data_dir}/case_revisions.parquet")
        inbox, options = stage_backfill(archive, out_dir)
    query = (
        spark.readStream.schema(CASE_REVISIONS_SCHEMA)
        .options(**options)
        .parquet(inbox)
        .filter(~F.col("deleted"))
        .writeStream.foreachBatch(screen_batch)
        .trigger(processingTime=every, availableNow=None if every else True)
        .start(checkpointLocation=f"{out_dir}/checkpoint")
    )
    query.awaitTermination()

    return read_partitions(
        spark,
        verdicts_path,
        VERDICTS_SCHEMA,
        list_completed_batches(spark, verdicts_path),
    )
