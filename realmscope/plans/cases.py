"""Case library reports: duplicate detection, search, link audit, coverage and classification.

The input has one row per case revision. The current version of a case is its latest revision;
cases whose latest revision is a deletion have no current version.
"""

import logging
import math
from datetime import datetime
from string import ascii_lowercase, ascii_uppercase

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from realmscope.functions.text import shingle_hashes, tokens
from realmscope.operators.joins import tiled_join
from realmscope.sources.storage import ensure_checkpoint_dir, get_job_dir, materialize

log = logging.getLogger(__name__)

DOC_KINDS = ["incident", "runbook", "manual", "source_note", "drill"]

# Matches a Markdown link and captures its target.
MARKDOWN_LINK_PATTERN = r"\[[^\]]*+\]\(([^)\s]*+)\)"

# Floating-point tolerance, so that pairs exactly on the threshold are not filtered out.
EPSILON = 1e-9

# Limits on the number and length of common tokens that search broadcasts, for any library size.
MAX_COMMON_TOKENS = 100_000
MAX_COMMON_LENGTH = 32
# Approximate maximum number of case terms scored per task.
PARTITION_TERMS = 2_000_000

# Feature hashing dimension, which bounds the size of the model on each executor.
NUM_WORD_FEATURES = 1 << 16
# Most features never occur, so the default smoothing of 1 would dominate the observed counts.
SMOOTHING = 0.1


def get_current_cases(revisions: DataFrame, *columns: Column | str) -> DataFrame:
    """Return ``case_path`` and ``columns`` from each case's latest revision, unless deleted.

    Uses an aggregate rather than a window so superseded revisions are dropped before the shuffle.
    """
    latest = F.max_by(
        F.struct("deleted", *columns), F.struct("changed_at", "revision_id")
    )
    return (
        revisions.groupBy("case_path")
        .agg(latest.alias("newest"))
        .select("case_path", "newest.*")
        .filter(~F.col("deleted"))
        .drop("deleted")
    )


def case_change_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each case's latest change and revision count, to find stale and high-churn cases."""
    revisions = spark.read.parquet(f"{data_dir}/case_revisions.parquet")

    latest = F.max(F.struct("changed_at", "revision_id", "deleted"))
    return (
        revisions.select("case_path", "revision_id", "changed_at", "deleted")
        .distinct()
        .groupBy("case_path")
        .agg(
            F.count("*").alias("revisions"),
            F.min("changed_at").alias("created_at"),
            latest["changed_at"].alias("last_changed_at"),
            latest["revision_id"].alias("last_revision_id"),
            latest["deleted"].alias("deleted"),
        )
    )


def capability_matrix(
    spark: SparkSession, data_dir: str, target: float = 3
) -> DataFrame:
    """Score each component on five kinds of documentation and compute its gap to ``target``.

    Each score is the mean review score. A kind with no scores adds the full target to the gap.
    """
    revisions = spark.read.parquet(f"{data_dir}/case_revisions.parquet")

    means, num_met, gap = [], F.lit(0), F.lit(0.0)
    for kind in DOC_KINDS:
        means.append(
            F.avg(F.when(F.col("doc_kind") == kind, F.col("review_score"))).alias(kind)
        )
        num_met += F.when(F.col(kind) >= target, 1).otherwise(0)
        gap += F.greatest(F.lit(0.0), target - F.coalesce(kind, F.lit(0.0)))
    return (
        get_current_cases(revisions, "component", "doc_kind", "review_score")
        .filter(F.col("component").isNotNull())
        .groupBy("component")
        .agg(*means)
        .withColumns(
            {"dimensions_met": num_met, "gap": gap, "expert": num_met == len(DOC_KINDS)}
        )
    )


def case_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each problem class's share of failures with its share of documented cases.

    Classes with the largest ``shortfall`` should be documented next. Classes that appear only in
    the cases or only in the error dictionary are included. Failures whose code is missing from the
    dictionary are assigned to ``unknown``. Cases without a class are excluded.
    """
    revisions = spark.read.parquet(f"{data_dir}/case_revisions.parquet")
    messages = spark.read.parquet(f"{data_dir}/auth_messages.parquet")
    dictionary = spark.read.parquet(f"{data_dir}/error_dictionary.parquet")

    failures_by_code = (
        messages.filter(F.col("error_code").isNotNull())
        .groupBy(F.upper(F.trim("error_code")).alias("code"))
        .agg(F.count_distinct("message_id").alias("failures"))
    )
    cases_by_class = (
        get_current_cases(revisions, "problem_class", "doc_kind")
        .filter(F.col("problem_class").isNotNull())
        .groupBy("problem_class")
        .agg(
            F.count("*").alias("cases"),
            F.count_if(F.col("doc_kind") == "runbook").alias("runbooks"),
        )
    )
    # An unpartitioned window is safe because the classes are a small, manually defined set.
    all_classes = Window.partitionBy()
    return (
        dictionary.join(failures_by_code, "code", "full")
        .groupBy(F.coalesce("subtree", F.lit("unknown")).alias("problem_class"))
        .agg(F.sum("failures").alias("failures"))
        .join(cases_by_class, "problem_class", "full")
        .fillna(0, ["failures", "cases", "runbooks"])
        .withColumn(
            "failure_share",
            F.try_divide("failures", F.sum("failures").over(all_classes)),
        )
        .withColumn(
            "case_share", F.try_divide("cases", F.sum("cases").over(all_classes))
        )
        .withColumn(
            "shortfall", F.col("failure_share") - F.coalesce("case_share", F.lit(0))
        )
    )


def case_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cases with identical text and mark the one to keep in each duplicate group.

    Letter case and whitespace are normalized first. The copy whose current revision has the lowest
    ID is kept.
    """
    ensure_checkpoint_dir(spark)
    revisions = spark.read.parquet(f"{data_dir}/case_revisions.parquet")

    lowercased = F.translate("body", ascii_uppercase, ascii_lowercase)
    normalized = F.trim(F.regexp_replace(lowercased, r"[ \t\r\n]+", " "))
    digest = F.unhex(F.sha2(F.nullif(normalized, F.lit("")), 256)).alias("digest")
    cases = get_current_cases(revisions, "revision_id", digest).checkpoint()
    # Rebalancing adds a shuffle after the aggregate, which lets AQE split a skewed join key.
    duplicate_groups = (
        cases.groupBy("digest")
        .agg(
            F.min_by("case_path", "revision_id").alias("keep_path"),
            F.count("*").alias("copies"),
        )
        .filter(F.col("copies") > 1)
        .hint("rebalance")
    )
    is_kept = (F.col("case_path") == F.col("keep_path")).alias("is_kept")
    return cases.join(duplicate_groups, "digest").select(
        "case_path", "keep_path", "copies", is_kept
    )


def case_near_duplicates(
    spark: SparkSession, data_dir: str, min_jaccard: float = 0.7, shingle_size: int = 5
) -> DataFrame:
    """Find all pairs of cases with a Jaccard similarity of at least ``min_jaccard``.

    Each text is represented as a set of shingles of ``shingle_size`` consecutive tokens.
    Candidates come from prefix filtering (Bayardo, Ma and Srikant, 2007): under a global shingle
    order, similar texts must share a shingle in their prefixes. Ordering rare shingles first keeps
    boilerplate out of the join unless it alone makes the texts similar, with no false negatives.
    Candidates are then verified against their full shingle sets.

    Identical texts are deduplicated first, so copies add no comparisons. They are expanded back
    into case pairs only in the final step.
    """
    ensure_checkpoint_dir(spark)
    revisions = spark.read.parquet(f"{data_dir}/case_revisions.parquet")

    # Use two 64-bit hashes, since a single one would collide across billions of texts.
    text_id = F.array(
        F.xxhash64(F.lit(1), "shingles"), F.xxhash64(F.lit(2), "shingles")
    )
    cases = (
        get_current_cases(revisions, "body")
        .withColumn("tokens", tokens(F.col("body")))
        .select(
            "case_path", shingle_hashes(F.col("tokens"), shingle_size).alias("shingles")
        )
        .withColumn("text_id", text_id)
        .checkpoint()
        .filter(F.col("shingles").isNotNull())
    )
    texts = (
        cases.groupBy("text_id")
        .agg(F.first("shingles").alias("shingles"), F.count("*").alias("copies"))
        .checkpoint()
    )

    size, rank = F.col("size"), F.col("place")
    occurrences = texts.select(
        "text_id",
        F.size("shingles").alias("size"),
        F.explode("shingles").alias("shingle"),
    )
    frequencies = (
        occurrences.groupBy("shingle")
        .count()
        .filter(F.col("count") > 1)
        .hint("rebalance")
    )
    # Each window partition is bounded: it holds one text's shingles, which came from a single row.
    frequency_window = Window.partitionBy("text_id").orderBy(
        F.desc("count"), F.desc("shingle")
    )
    prefixes = (
        occurrences.join(frequencies, "shingle")
        .withColumn("place", F.row_number().over(frequency_window))
        .filter(rank >= min_jaccard * size - EPSILON)
        .checkpoint()
    )
    # The smaller text must share a larger fraction of its shingles, so a shorter prefix suffices.
    larger = prefixes.select("shingle", F.struct("size", "text_id").alias("a"))
    smaller = prefixes.filter(
        rank >= 2 * min_jaccard / (1 + min_jaccard) * size - EPSILON
    ).select("shingle", F.struct("size", "text_id").alias("b"))
    candidates = (
        tiled_join(larger, smaller, "shingle")
        .filter(F.col("b") < F.col("a"))
        .filter(F.col("b.size") >= min_jaccard * F.col("a.size") - EPSILON)
        .select(F.col("a.text_id").alias("text_a"), F.col("b.text_id").alias("text_b"))
        .distinct()
    )

    num_shared = F.size(F.array_intersect("a.shingles", "b.shingles"))
    jaccard = num_shared / (F.size("a.shingles") + F.size("b.shingles") - num_shared)
    exact_pairs = texts.filter(F.col("copies") > 1).select(
        "text_id", "text_id", F.lit(1.0)
    )
    similar_pairs = (
        candidates.join(texts.alias("a"), F.col("text_a") == F.col("a.text_id"))
        .join(texts.alias("b"), F.col("text_b") == F.col("b.text_id"))
        .select("text_a", "text_b", jaccard.alias("jaccard"))
        .filter(F.col("jaccard") >= min_jaccard)
        .union(exact_pairs)
    )

    paths_a = cases.select(
        F.col("text_id").alias("text_a"), F.col("case_path").alias("one")
    )
    paths_b = cases.select(
        F.col("text_id").alias("text_b"), F.col("case_path").alias("other")
    )
    return (
        tiled_join(tiled_join(similar_pairs, paths_a, "text_a"), paths_b, "text_b")
        .filter((F.col("text_a") != F.col("text_b")) | (F.col("one") < F.col("other")))
        .select(
            F.least("one", "other").alias("path_a"),
            F.greatest("one", "other").alias("path_b"),
            "jaccard",
        )
    )


def case_search(spark: SparkSession, data_dir: str, top: int = 5) -> DataFrame:
    """Return the ``top`` most relevant cases for each root cause in the error dictionary.

    Relevance is the cosine similarity of TF-IDF vectors, where a token's weight is
    tf * (ln((N + 1) / (df + 1)) + 1). Only cases that share a token with a cause are scored.

    Most case terms contribute only to the vector norm. Common terms are weighted with a broadcast
    join, so only rare terms and terms that occur in a cause are shuffled.
    """
    ensure_checkpoint_dir(spark)
    revisions = spark.read.parquet(f"{data_dir}/case_revisions.parquet")
    dictionary = spark.read.parquet(f"{data_dir}/error_dictionary.parquet")

    case_terms = (
        get_current_cases(revisions, "body")
        .select("case_path", F.explode(tokens(F.col("body"))).alias("token"))
        .groupBy("case_path", "token")
        .count()
        .checkpoint()
    )
    num_cases, num_terms = case_terms.agg(
        F.count_distinct("case_path"), F.count("*")
    ).first()
    idf = F.log((num_cases + 1) / (F.count("*") + 1)) + 1
    # Bounds the broadcast size: fewer than n tokens can each account for over 1/n of all terms.
    is_frequent = F.count("*") > num_terms / MAX_COMMON_TOKENS
    is_common = (is_frequent & (F.length("token") <= MAX_COMMON_LENGTH)).alias(
        "is_common"
    )
    token_idf = (
        case_terms.groupBy("token").agg(idf.alias("idf"), is_common).checkpoint()
    )

    weight = F.col("count") * F.col("idf")
    common_idf = F.broadcast(token_idf.filter("is_common"))
    case_norms = (
        case_terms.join(common_idf, "token")
        .unionByName(
            case_terms.join(common_idf, "token", "left_anti").join(token_idf, "token")
        )
        .groupBy("case_path")
        .agg(F.sqrt(F.sum(weight**2)).alias("case_length"))
    )
    # Each window partition is bounded: it holds the distinct tokens of a single row's text.
    cause_norm = F.sqrt(F.sum(weight**2).over(Window.partitionBy("cause")))
    cause_vectors = materialize(
        dictionary.select("cause")
        .distinct()
        .select("cause", F.explode(tokens(F.col("cause"))).alias("token"))
        .groupBy("cause", "token")
        .count()
        .join(token_idf, "token")
        .select("cause", "token", "idf", (weight / cause_norm).alias("cause_weight"))
    )

    # Each term fans out to every cause containing it, so AQE must not coalesce by input size.
    min_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    num_partitions = max(min_partitions, math.ceil(num_terms / PARTITION_TERMS))
    # Union each case's norm in as an extra row, then copy it to the case's terms with a window.
    matched_terms = (
        case_terms.join(cause_vectors, "token", "left_semi")
        .unionByName(case_norms, allowMissingColumns=True)
        .repartition(num_partitions, "case_path")
        .withColumn(
            "case_length", F.max("case_length").over(Window.partitionBy("case_path"))
        )
    )

    # Spark also applies the top-N limit before the shuffle, so causes with many cases do not skew.
    rank_window = Window.partitionBy("cause").orderBy(
        F.round("score", 6).desc(), "case_path"
    )
    return (
        matched_terms.join(cause_vectors, "token")
        .groupBy("cause", "case_path")
        .agg(
            F.sum(weight / F.col("case_length") * F.col("cause_weight")).alias("score")
        )
        .withColumn("position", F.row_number().over(rank_window))
        .filter(F.col("position") <= top)
        .select("cause", "position", "case_path", "score")
    )


def case_link_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve links between cases and count each case's dangling and incoming links.

    Links are resolved like file paths. A link is dangling if it goes above the root or does not
    point to a current case. Targets containing ``://`` are external and are not followed.
    """
    ensure_checkpoint_dir(spark)
    revisions = spark.read.parquet(f"{data_dir}/case_revisions.parquet")

    def apply_segment(parts: Column, segment: Column) -> Column:
        parent = F.when(F.size(parts) > 0, F.slice(parts, 1, F.size(parts) - 1))
        return (
            F.when(segment.isin("", "."), parts)
            .when(segment == "..", parent)
            .otherwise(F.array_append(parts, segment))
        )

    def resolve_link(target: Column) -> Column:
        path = F.substring_index(target, "#", 1)
        base_dir = F.regexp_extract("case_path", r"(?s)\A.*/", 0)
        full_path = F.when(path.startswith("/"), path).otherwise(
            F.concat(base_dir, path)
        )
        parts = F.aggregate(
            F.split(full_path, "/"), F.array().cast("array<string>"), apply_segment
        )
        return F.when(path == "", F.col("case_path")).otherwise(
            F.array_join(parts, "/")
        )

    targets = F.coalesce(
        F.regexp_extract_all("body", F.lit(MARKDOWN_LINK_PATTERN), 1), F.array()
    )
    internal_targets = F.filter("targets", lambda target: ~target.contains("://"))
    cases = (
        get_current_cases(revisions, targets.alias("targets"))
        .select(
            "case_path",
            F.size("targets").cast("long").alias("links"),
            F.transform(internal_targets, resolve_link).alias("paths"),
        )
        .checkpoint()
    )
    valid_links = (
        cases.select("case_path", F.explode("paths").alias("target"))
        .groupBy("case_path", "target")
        .count()
        .join(cases.select(F.col("case_path").alias("target")), "target", "left_semi")
        .checkpoint()
    )
    outgoing = valid_links.groupBy("case_path").agg(F.sum("count").alias("resolved"))
    incoming = (
        valid_links.filter(F.col("case_path") != F.col("target"))
        .groupBy(F.col("target").alias("case_path"))
        .agg(F.count("*").alias("linked_from"))
    )
    return (
        cases.join(outgoing, "case_path", "left")
        .join(incoming, "case_path", "left")
        .fillna(0, ["resolved", "linked_from"])
        .select(
            "case_path",
            "links",
            (F.col("links") - F.size("paths")).alias("external_links"),
            (F.size("paths") - F.col("resolved")).alias("dangling_links"),
            "linked_from",
        )
    )


def case_class_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: datetime = datetime(2026, 3, 8),
) -> DataFrame:
    """Train a classifier on labelled cases and predict the problem class of new or unlabelled ones.

    Fits complement naive Bayes on all words of the labelled cases last changed before ``cutoff``.
    It trains in a single aggregation and is robust to label noise and class imbalance. Writes
    ``model``, the saved model's predictions (``suggestions``), and their ``accuracy`` on the
    held-out labelled cases. Predictions are null if there is no training data.
    """
    ensure_checkpoint_dir(spark)
    out_dir = get_job_dir(spark, "case_class_model", out_dir)
    revisions = spark.read.parquet(f"{data_dir}/case_revisions.parquet")

    words = tokens(F.coalesce("body", F.lit("")))
    is_training = F.col("problem_class").isNotNull() & (
        F.col("changed_at") < cutoff.isoformat()
    )
    cases = (
        get_current_cases(revisions, "problem_class", "changed_at", "body")
        .select(
            "case_path",
            F.col("problem_class").alias("given_class"),
            words.alias("words"),
            is_training.alias("is_example"),
        )
        .checkpoint()
    )
    train_df = cases.filter(F.col("is_example"))
    inference_df = cases.filter(~F.col("is_example"))

    predicted_class = F.lit(None).cast("string")
    confidence = F.lit(None).cast("double")
    if not train_df.isEmpty():
        stages = [
            StringIndexer(
                inputCol="given_class", outputCol="label", stringOrderType="alphabetAsc"
            ),
            HashingTF(
                inputCol="words", outputCol="features", numFeatures=NUM_WORD_FEATURES
            ),
            NaiveBayes(modelType="complement", smoothing=SMOOTHING),
        ]
        Pipeline(stages=stages).fit(train_df).write().overwrite().save(
            f"{out_dir}/model"
        )
        indexer, vectorizer, classifier = PipelineModel.load(f"{out_dir}/model").stages
        inference_df = classifier.transform(vectorizer.transform(inference_df))
        predicted_class = F.get(
            F.lit(list(indexer.labels)), F.col("prediction").cast("int")
        )
        confidence = F.array_max(vector_to_array(F.col("probability")))
    suggestions = inference_df.select(
        "case_path",
        "given_class",
        predicted_class.alias("predicted_class"),
        confidence.alias("confidence"),
    )
    suggestions.write.mode("overwrite").parquet(f"{out_dir}/suggestions")

    suggestions = spark.read.parquet(f"{out_dir}/suggestions")
    correct = (F.col("given_class") == F.col("predicted_class")).cast("int")
    accuracy = suggestions.agg(
        F.count(correct).alias("held_out"), F.avg(correct).alias("accuracy")
    )
    accuracy.write.mode("overwrite").parquet(f"{out_dir}/accuracy")
    log.info("accuracy on %d held-out cases: %s", *accuracy.first())
    return suggestions
