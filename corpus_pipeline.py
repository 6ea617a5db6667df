"""Pipeline that turns raw documents into token ids for training.

The stages filter by language, remove exact and near duplicates, mix sources to target weights, and
tokenize. Each stage is written to Parquet and read back by the next, so losing an executor only
recomputes part of one stage, and every stage's output can be inspected. Clean documents that
exceed their source's quota are written to ``surplus`` for a later mix.

All stages except the last return input rows unchanged, including extra columns. Ids may be null or
duplicated, texts are never truncated, and empty input produces empty output.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_DIR OUT_DIR \\
        [--weights TABLE]
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from realmscope.llm.duplicates import (
    find_exact_duplicates,
    find_near_duplicates,
    filter_kept_documents,
)
from realmscope.llm.language import filter_by_language_score, train_tagger
from realmscope.llm.mixing import (
    SourceWeights,
    compute_capped_weights,
    restore_write_order,
    build_pfair_schedule,
)
from realmscope.llm.tokens import bpe_encode, default_tokenizer_path
from realmscope.sources.storage import get_job_dir

# Arrow batches are copied off-heap several times on their way to Python workers, so the stages
# that use Python lower Spark's 64 MB batch limit. Stages are evaluated lazily, so `run` restores
# the limit only after their results are written.
ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_MAX_BATCH_BYTES = "4m"


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents in which one trained language accounts for at least 40% of the words.

    Null texts and texts with no letters are dropped. A null ``lang`` only excludes a row from
    training the tagger.
    """
    spark.conf.set(ARROW_BATCH_BYTES_KEY, ARROW_MAX_BATCH_BYTES)
    return filter_by_language_score(docs, train_tagger(docs))


def drop_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest id. Null text is treated as empty."""
    return filter_kept_documents(docs, find_exact_duplicates(docs, keep_largest=True))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each group of near duplicates.

    Texts with no words form a single group.
    """
    spark.conf.set(ARROW_BATCH_BYTES_KEY, ARROW_MAX_BATCH_BYTES)
    return filter_kept_documents(
        docs, find_near_duplicates(docs, shingle_words=3, max_distance=3)
    )


def mix_sources(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    weights: SourceWeights | None = None,
    surplus_table: str | None = None,
) -> DataFrame:
    """Interleave sources according to ``weights`` and return the rows in training order.

    By default, sources are weighted by size and only an oversized source is capped. Rows beyond a
    source's quota are excluded, and written to ``surplus_table`` if given. Rows with a null source
    are treated as one source, and ties between scheduling deadlines are broken by source name.
    """
    schedule = build_pfair_schedule(
        docs, compute_capped_weights(docs) if weights is None else weights
    )
    if surplus_table:
        schedule.filter(~F.col("in_mix")).select("doc.*").write.parquet(surplus_table)
    return schedule.filter(F.col("in_mix")).orderBy("slot", "rank").select("doc.*")


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ``ids`` and the SHA-256 digest of the decoded text.

    Write order is preserved and recorded in ``position``. Null or empty text produces no token
    ids.
    """
    spark.conf.set(ARROW_BATCH_BYTES_KEY, ARROW_MAX_BATCH_BYTES)
    ordered = restore_write_order(docs.select("doc_id", "text")).select(
        "doc.*", "position"
    )
    encoded = bpe_encode(
        ordered, default_tokenizer_path(), round_trip=True, carry=["position"]
    )
    return encoded.select(
        "doc_id",
        "position",
        "ids",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("language_id", identify_language),
    ("exact_dedup", drop_exact_duplicates),
    ("simhash_near_dedup", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    out_dir: str | None = None,
    weights: SourceWeights | None = None,
) -> DataFrame:
    """Run all stages on ``documents``, writing each output to a directory named after its stage.

    Returns the encoded rows in training order. The last stage's files are written in that order.
    """
    out_dir = get_job_dir(spark, "corpus_pipeline", out_dir)
    stage_kwargs = {
        mix_sources: {"weights": weights, "surplus_table": f"{out_dir}/surplus"}
    }
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    original_batch_limit = spark.conf.get(ARROW_BATCH_BYTES_KEY)
    try:
        for name, stage in STAGES:
            result = stage(spark, docs, sf_dir, **stage_kwargs.get(stage, {}))
            result.write.parquet(f"{out_dir}/{name}")
            docs = spark.read.schema(result.schema).parquet(f"{out_dir}/{name}")
    finally:
        spark.conf.set(ARROW_BATCH_BYTES_KEY, original_batch_limit)
    return docs.orderBy("position")


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into token ids for training."
    )
    parser.add_argument("data_dir", help="folder that holds documents.parquet")
    parser.add_argument("out_dir", help="new folder for the output of every stage")
    parser.add_argument(
        "--weights", help="Parquet table of source and whole-number weight"
    )
    arguments = parser.parse_args()
    with SparkSession.builder.appName("corpus pipeline").getOrCreate() as session:
        targets = session.read.parquet(arguments.weights) if arguments.weights else None
        run(session, arguments.data_dir, arguments.out_dir, targets)
