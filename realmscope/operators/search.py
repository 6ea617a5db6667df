"""A persisted inverted index for exact top-k document similarity search.

Similarity is the cosine of TF-IDF vectors, where a token's weight is its count times
ln((N + 1) / (df + 1)) + 1. A search reads only the postings for its own tokens. Postings are
sharded by document, and each query token is routed to the shards that contain it. Each shard
accumulates a query's scores in memory and emits only its top documents, so query-posting pairs,
whose number is quadratic for a common token, are never shuffled or stored.

Documents with the same tokens are deduplicated and indexed under their lowest name, ``first``.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from realmscope.functions.text import tokens
from realmscope.operators.joins import lookup_by_keys, tiled_join
from realmscope.sources.storage import materialize

# Approximate upper bounds on the postings and query tokens held by one task.
POSTINGS_PER_SHARD = 1_000_000
BLOCK_TOKENS = 500_000
# Scores are split into this many lanes, whose maxima give a lower bound on the top-k scores.
NUM_LANES = 256
# Ranking uses rounded scores, so a document within the tolerance of the lower bound may still tie.
SCORE_DECIMALS = 6
SCORE_TOLERANCE = 2 * 10**-SCORE_DECIMALS


def _l2_normalised_weight(text: str) -> Column:
    """Return a token's L2-normalised TF-IDF weight.

    Each window partition was exploded from a single row, which bounds its size.
    """
    weight = F.col("count") * F.col("idf")
    return weight / F.sqrt(F.sum(weight**2).over(Window.partitionBy(text)))


def _top_n_per_group(rows: DataFrame, group_col: str, order: list, n: int) -> DataFrame:
    """Return each group's top ``n`` rows with their ``position``, pruning before the shuffle."""
    position = F.row_number().over(Window.partitionBy(group_col).orderBy(*order))
    return rows.withColumn("position", position).filter(F.col("position") <= n)


def write_index(documents: DataFrame, path: str) -> None:
    """Index documents with a unique ``name`` and a ``text``, overwriting any index at ``path``.

    Writes ``postings`` and ``terms``, both sorted by token, and the ``names`` of all documents
    with at least one token. The original text is not stored.
    """
    spark = documents.sparkSession

    def write_and_reload(table: DataFrame, name: str, *order: str) -> DataFrame:
        table.orderBy(*order).write.mode("overwrite").parquet(f"{path}/{name}")
        return spark.read.schema(table.schema).parquet(f"{path}/{name}")

    bag_of_words = F.array_join(F.sort_array(tokens(F.col("text"))), " ").alias("bag")
    tokenized = materialize(documents.select("name", bag_of_words)).filter(
        F.col("bag") != ""
    )
    tokenized = tokenized.withColumn("digest", F.unhex(F.sha2("bag", 256)))
    unique_docs = materialize(
        tokenized.groupBy("digest").agg(
            F.min("name").alias("first"),
            F.count("*").alias("copies"),
            F.first("bag").alias("bag"),
        )
    )
    names = write_and_reload(
        tokenized.join(unique_docs, "digest").select("first", "name"),
        "names",
        "first",
        "name",
    )

    term_counts = materialize(
        unique_docs.select(
            "first", "copies", F.explode(F.split("bag", " ")).alias("token")
        )
        .groupBy("first", "copies", "token")
        .count()
    )
    idf = F.log((names.count() + 1) / (F.sum("copies") + 1)) + 1
    terms = write_and_reload(
        materialize(term_counts.groupBy("token").agg(idf.alias("idf"))),
        "terms",
        "token",
    )
    postings = term_counts.join(terms, "token").withColumn(
        "weight", _l2_normalised_weight("first")
    )
    write_and_reload(
        postings.select("token", "first", "weight"), "postings", "token", "first"
    )


def _score_candidates(
    query_vectors: DataFrame, postings: DataFrame, top_k: int
) -> DataFrame:
    """Return a ``score`` for each query's candidates, a superset of its ``top_k`` documents."""

    def score_shard(query_table: pa.Table, posting_table: pa.Table) -> pa.Table:
        # Document IDs are assigned in name order, which is also the tie-breaking order.
        names = pc.unique(posting_table["first"]).sort()
        vocabulary = pc.unique(posting_table["token"])
        term_ids = pc.index_in(posting_table["token"], vocabulary).to_numpy()
        term_order = np.argsort(term_ids, kind="stable")
        offsets = np.cumsum(np.bincount(term_ids))[:-1]
        posting_lists = np.split(
            pc.index_in(posting_table["first"], names).to_numpy()[term_order], offsets
        )
        weights = np.split(posting_table["weight"].to_numpy()[term_order], offsets)
        padded_size = (len(names) // NUM_LANES + 1) * NUM_LANES
        # A common token's weights are faster to add as a dense vector over all documents.
        dense_weights = {
            term_id: np.bincount(doc_ids, weights[term_id], padded_size)
            for term_id, doc_ids in enumerate(posting_lists)
            if len(doc_ids) > padded_size // 8
        }

        query_table = query_table.sort_by(
            [("query", "ascending"), ("token", "ascending")]
        )
        query_ids, starts = np.unique(
            query_table["query"].to_numpy(), return_index=True
        )
        query_term_ids = pc.index_in(query_table["token"], vocabulary).to_pylist()
        query_weights = query_table["wanted"].to_pylist()
        result_docs = [np.empty(0, np.int64)]
        result_scores = [np.empty(0)]
        for start, end in zip(starts, [*starts[1:], len(query_table)]):
            scores = np.zeros(padded_size)
            for term_id, query_weight in zip(
                query_term_ids[start:end], query_weights[start:end]
            ):
                if term_id in dense_weights:
                    scores += query_weight * dense_weights[term_id]
                else:
                    np.add.at(
                        scores, posting_lists[term_id], query_weight * weights[term_id]
                    )
            lower_bound = (
                np.sort(scores.reshape(-1, NUM_LANES).max(axis=0))[-top_k]
                if top_k <= NUM_LANES
                else 0
            )
            candidates = np.flatnonzero(scores > max(lower_bound - SCORE_TOLERANCE, 0))
            candidates = candidates[np.argsort(-scores[candidates], kind="stable")]
            # Spark rounds later, so keep the first top_k names for every score that may tie.
            sorted_scores = scores[candidates]
            keep_mask = np.ones(len(candidates), bool)
            if len(candidates) > top_k:
                tail_scores = sorted_scores[top_k:]
                keep_mask[top_k:] = (
                    tail_scores >= sorted_scores[top_k - 1] - SCORE_TOLERANCE
                ) & (tail_scores < sorted_scores[:-top_k])
            result_docs.append(candidates[keep_mask])
            result_scores.append(sorted_scores[keep_mask])
        result_queries = np.repeat(
            query_ids, [len(doc_ids) for doc_ids in result_docs[1:]]
        )
        result_names = names.take(np.concatenate(result_docs))
        return pa.table(
            {
                "query": result_queries,
                "first": result_names,
                "score": np.concatenate(result_scores),
            }
        )

    parallelism = query_vectors.sparkSession.sparkContext.defaultParallelism
    num_shards = max(parallelism, math.ceil(postings.count() / POSTINGS_PER_SHARD))
    num_blocks = max(1, math.ceil(query_vectors.count() / BLOCK_TOKENS))
    sharded_postings = postings.withColumn(
        "shard", F.pmod(F.xxhash64("first"), F.lit(num_shards))
    )
    sharded_queries = tiled_join(
        query_vectors,
        materialize(sharded_postings.select("token", "shard").distinct()),
        "token",
    )
    sharded_queries = sharded_queries.withColumn(
        "block", F.pmod(F.xxhash64("query"), F.lit(num_blocks)).cast("int")
    )
    sharded_postings = sharded_postings.withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))
    )
    # Scoring costs far more than the input size suggests, so Spark must not coalesce partitions.
    sharded_queries, sharded_postings = (
        side.repartition(2 * num_shards * num_blocks, "shard", "block").groupBy(
            "shard", "block"
        )
        for side in (sharded_queries, sharded_postings)
    )
    name_type = postings.schema["first"].dataType.simpleString()
    schema = f"query bigint, first {name_type}, score double"
    return sharded_queries.cogroup(sharded_postings).applyInArrow(score_shard, schema)


def search(queries: DataFrame, text_col: str, path: str, top_k: int) -> DataFrame:
    """Search for each distinct text in ``text_col``, using only the index at ``path``.

    Returns the text with the ``position``, ``name`` and ``score`` of its ``top_k`` documents,
    ordered by score rounded to six decimals and then by name. Only documents that share a token
    with the text match, so it may have fewer results or none. Out-of-vocabulary tokens are ignored.
    """
    spark = queries.sparkSession
    distinct_texts = queries.select(F.col(text_col).alias("text")).distinct()
    queries_with_id = materialize(
        distinct_texts.withColumn("query", F.monotonically_increasing_id())
    )
    query_tokens = queries_with_id.select(
        "query", F.explode(tokens(F.col("text"))).alias("token")
    )
    terms = materialize(
        lookup_by_keys(
            spark.read.parquet(f"{path}/terms"), query_tokens.select("token")
        )
    )
    postings = materialize(
        lookup_by_keys(spark.read.parquet(f"{path}/postings"), terms.select("token"))
    )
    query_vectors = materialize(
        query_tokens.groupBy("query", "token")
        .count()
        .join(terms, "token")
        .select("query", "token", _l2_normalised_weight("query").alias("wanted"))
    )
    score_desc = F.round("score", SCORE_DECIMALS).desc()
    candidates = _score_candidates(query_vectors, postings, top_k)
    top_docs = materialize(
        _top_n_per_group(candidates, "query", [score_desc, "first"], top_k).drop(
            "position"
        )
    )

    names = lookup_by_keys(
        spark.read.parquet(f"{path}/names"), top_docs.select("first")
    )
    named_docs = top_docs.join(
        _top_n_per_group(names, "first", ["name"], top_k).drop("position"), "first"
    )
    return (
        _top_n_per_group(named_docs, "query", [score_desc, "name"], top_k)
        .join(queries_with_id, "query")
        .select(F.col("text").alias(text_col), "position", "name", "score")
    )
