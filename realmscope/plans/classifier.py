"""Rule-based classification of warning and error log lines, and reports for maintaining the rules.

The rules are maintained manually and do not grow with log volume. They are collected once and
inlined into the query, so Spark compiles each pattern only once and applies them without a join.
"""

from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from realmscope.functions.text import (
    ERROR_CODE_PATTERN,
    PROBLEM_LEVELS,
    SERVICE_LOG_PATTERN,
    mask_secrets,
)
from realmscope.sources.storage import ensure_checkpoint_dir, get_job_dir

WILDCARD = "<*>"
# In ``name=value``, the name is constant text and the value is always a variable. A word containing
# a digit, slash or at sign is also a variable: a number, ID, host, path or principal.
KEY_VALUE_PATTERN = r"(?<!\S)([A-Za-z_][A-Za-z_.-]*+=)\S++"
VARIABLE_WORD_PATTERN = r"(?<!\S)[^\s0-9/@]*+[0-9/@]\S*+"
# Regexes substituted for wildcards. A masked secret may have had spaces around its ":" or "=".
WORD_PATTERN = r"\S+"
WORD_OR_SECRET_PATTERN = r"\S+(?: *[=:] *\S+)?"


def match_rules(rules: DataFrame, message: Column) -> Column:
    """Return the IDs of the pattern rules that match ``message``, in order of precedence.

    The lowest priority value comes first, with ties broken by the lowest ID. Rules without a regex
    never match. An invalid regex raises ``ValueError`` before any log lines are read.
    """
    pattern_rules = (
        rules.filter((F.col("rule_kind") == "pattern") & F.col("regex").isNotNull())
        .orderBy("priority", "rule_id")
        .select("rule_id", "regex")
        .collect()
    )

    def are_valid(regexes: list[str]) -> bool:
        try:
            checks = F.array(*(F.lit("").rlike(regex) for regex in regexes))
            rules.sparkSession.range(1, numPartitions=1).select(checks).first()
        except PySparkException as error:
            if error.getCondition() != "INVALID_PARAMETER_VALUE.PATTERN":
                raise
            return False
        return True

    if not are_valid([rule.regex for rule in pattern_rules]):
        invalid_ids = [
            rule.rule_id for rule in pattern_rules if not are_valid([rule.regex])
        ]
        raise ValueError(f"invalid regex in rules {invalid_ids}")

    matches = [
        F.when(message.rlike(rule.regex), rule.rule_id) for rule in pattern_rules
    ]
    return F.array_compact(F.array(*matches).cast("array<bigint>"))


def error_classifier(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Classify warning and error lines by rule precedence and add each error code's cause and fix.

    Writes ``classified``, partitioned by problem class, and writes unmatched lines to ``review``
    with secrets masked. Raises ``ValueError`` for an invalid regex or a duplicate dictionary code.
    """
    logs = spark.read.parquet(f"{data_dir}/raw_logs.parquet")
    rules = spark.read.parquet(f"{data_dir}/triage_rules.parquet")
    dictionary = spark.read.parquet(f"{data_dir}/error_dictionary.parquet")
    duplicate = dictionary.groupBy("code").count().filter(F.col("count") > 1).first()
    if duplicate:
        raise ValueError(f"the error dictionary holds {duplicate.code} more than once")

    message = F.col("message")
    classified = (
        logs.filter(
            F.regexp_extract("line_text", SERVICE_LOG_PATTERN, 2).isin(PROBLEM_LEVELS)
        )
        .select(
            "line_id",
            F.regexp_extract("line_text", SERVICE_LOG_PATTERN, 5).alias("message"),
        )
        .distinct()
        .withColumn("matches", match_rules(rules, message))
        .withColumn("rule_id", F.get("matches", 0))
        .withColumn("code", F.regexp_substr(message, F.lit(ERROR_CODE_PATTERN)))
        .join(rules.select("rule_id", "problem_class"), "rule_id", "left")
        .join(dictionary, "code", "left")
        .select(
            "line_id",
            "rule_id",
            F.coalesce("problem_class", F.lit("unclassified")).alias("problem_class"),
            F.size("matches").cast("long").alias("rules_matched"),
            F.col("code").alias("error_code"),
            F.col("cause").isNotNull().alias("code_known"),
            "cause",
            "fix",
            F.when(F.col("rule_id").isNull(), mask_secrets(message)).alias("message"),
        )
    )
    out_dir = get_job_dir(spark, "error_classifier", out_dir)
    (
        classified.hint("rebalance", "problem_class")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy("problem_class")
        .parquet(f"{out_dir}/classified")
    )

    stored = spark.read.schema(classified.schema).parquet(f"{out_dir}/classified")
    to_review = stored.filter(F.col("rule_id").isNull()).select(
        "line_id", "error_code", "message"
    )
    to_review.write.mode("overwrite").parquet(f"{out_dir}/review")
    # Empty partition values are read back as null. No class is null, so restore the empty string.
    return (
        stored.fillna({"problem_class": ""}).select(*classified.columns).drop("message")
    )


def rule_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines each rule matches, matches exclusively and wins by precedence.

    A rule with no matches is unused; one that matches but never wins is shadowed. Unmatched lines
    are counted under a null ``rule_id``.
    """
    logs = spark.read.parquet(f"{data_dir}/raw_logs.parquet")
    rules = spark.read.parquet(f"{data_dir}/triage_rules.parquet")

    match_counts = (
        logs.filter(
            F.regexp_extract("line_text", SERVICE_LOG_PATTERN, 2).isin(PROBLEM_LEVELS)
        )
        .select(
            "line_id",
            F.regexp_extract("line_text", SERVICE_LOG_PATTERN, 5).alias("message"),
        )
        .distinct()
        .groupBy(match_rules(rules, F.col("message")).alias("matches"))
        .agg(F.count("*").alias("lines"))
        .select(
            "matches", "lines", F.posexplode_outer("matches").alias("place", "rule_id")
        )
    )
    rule_ids = rules.filter(F.col("rule_kind") == "pattern").select("rule_id")
    null_rule_id = spark.range(1, numPartitions=1).select(
        F.lit(None).cast("long").alias("rule_id")
    )
    lines = F.col("lines")
    return (
        match_counts.unionByName(rule_ids.union(null_rule_id), allowMissingColumns=True)
        .groupBy("rule_id")
        .agg(
            F.sum(lines).alias("matched"),
            F.sum(F.when(F.size("matches") <= 1, lines)).alias("sole"),
            F.sum(
                F.when(F.col("rule_id").isNull() | (F.col("place") == 0), lines)
            ).alias("won"),
        )
        .fillna(0, ["matched", "sole", "won"])
    )


def rule_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List pairs of rules that match the same lines, and whether they assign the same class.

    When overlapping rules assign different classes, precedence alone determines a line's class.
    """
    ensure_checkpoint_dir(spark)
    logs = spark.read.parquet(f"{data_dir}/raw_logs.parquet")
    rules = spark.read.parquet(f"{data_dir}/triage_rules.parquet")

    # Aggregate first so rule pairs are generated once per distinct match set, not once per line.
    match_sets = (
        logs.filter(
            F.regexp_extract("line_text", SERVICE_LOG_PATTERN, 2).isin(PROBLEM_LEVELS)
        )
        .select(
            "line_id",
            F.regexp_extract("line_text", SERVICE_LOG_PATTERN, 5).alias("message"),
        )
        .distinct()
        .groupBy(match_rules(rules, F.col("message")).alias("matches"))
        .count()
        .checkpoint()
    )
    pairs = (
        match_sets.withColumn("rule_a", F.explode("matches"))
        .withColumn("rule_b", F.explode("matches"))
        .filter(F.col("rule_a") <= F.col("rule_b"))
        .groupBy("rule_a", "rule_b")
        .agg(F.sum("count").alias("shared_lines"))
    )
    # A rule's self-pair has the most shared lines, so the maximum is its total match count.
    shared_lines = F.col("shared_lines")
    lines_a = F.max(shared_lines).over(Window.partitionBy("rule_a"))
    lines_b = F.max(shared_lines).over(Window.partitionBy("rule_b"))
    return (
        pairs.withColumn("overlap", shared_lines / (lines_a + lines_b - shared_lines))
        .filter(F.col("rule_a") < F.col("rule_b"))
        .join(rules.alias("a"), F.col("rule_a") == F.col("a.rule_id"))
        .join(rules.alias("b"), F.col("rule_b") == F.col("b.rule_id"))
        .withColumn("same_class", F.col("a.problem_class") == F.col("b.problem_class"))
        .select("rule_a", "rule_b", "shared_lines", "overlap", "same_class")
    )


def log_template_mining(
    spark: SparkSession, data_dir: str, rarity_factor: int = 3, min_variants: int = 5
) -> DataFrame:
    """Mine templates from log messages that no rule matches, and suggest a regex for each.

    Obvious variables are first replaced with wildcards, giving the message's ``shape``. Variables
    that look like ordinary words, such as user and pool names, are detected with two heuristics.
    A word is a variable if at least ``min_variants`` distinct words occur at its position in
    otherwise identical shapes of three or more words. It is also a variable if, at its position in
    shapes of the same length, it is at least ``rarity_factor`` times rarer than the median word of
    its shape; this handles messages with several variables. Both heuristics use aggregations,
    avoiding pairwise comparisons. Secrets are masked first and never appear in templates or
    examples.
    """
    ensure_checkpoint_dir(spark)
    logs = spark.read.parquet(f"{data_dir}/raw_logs.parquet")
    rules = spark.read.parquet(f"{data_dir}/triage_rules.parquet")

    message = F.col("message")
    is_unmatched = F.size(match_rules(rules, message)) == 0
    shape = F.trim(F.regexp_replace(message, r"\s+", " "))
    shape = F.regexp_replace(shape, r"\[(SECRET|EMAIL)\]", WILDCARD)
    shape = F.regexp_replace(shape, KEY_VALUE_PATTERN, f"$1{WILDCARD}")
    shape = F.regexp_replace(shape, VARIABLE_WORD_PATTERN, WILDCARD)
    # A filter on the rules would be pushed down to the scan and reparse the line for each rule,
    # so matched messages are set to null here and filtered out after the checkpoint.
    unmatched_lines = (
        logs.filter(
            F.regexp_extract("line_text", SERVICE_LOG_PATTERN, 2).isin(PROBLEM_LEVELS)
        )
        .withColumn("message", F.regexp_extract("line_text", SERVICE_LOG_PATTERN, 5))
        .select("line_id", "host_id", "component", "received_at", "message")
        .distinct()
        .withColumn("message", F.when(is_unmatched, mask_secrets(message)))
        .withColumn("shape", shape)
        .checkpoint()
        .filter(F.col("shape").isNotNull())
    )

    # A word's context hashes the rest of its shape: the XOR of all word hashes except its own.
    word_hashes = F.transform("words", lambda word, pos: F.xxhash64(pos, word))
    shape_hash = F.aggregate(
        word_hashes, F.lit(0).cast("long"), lambda acc, x: acc.bitwiseXOR(x)
    )
    words = (
        unmatched_lines.groupBy("shape")
        .agg(F.count("*").alias("lines"))
        .withColumns({"shape_id": F.md5("shape"), "words": F.split("shape", " ")})
        .withColumns({"length": F.size("words"), "shape_hash": shape_hash})
        .select("*", F.posexplode("words").alias("at", "word"))
        .select(
            "shape_id",
            "lines",
            "at",
            "word",
            F.xxhash64("length", "at", "word").alias("place"),
            F.col("shape_hash").bitwiseXOR(F.xxhash64("at", "word")).alias("context"),
        )
        .checkpoint()
    )
    # Rebalancing adds a shuffle after each aggregate, so AQE can split joins skewed by common words.
    support = (
        words.groupBy("place").agg(F.sum("lines").alias("support")).hint("rebalance")
    )
    variant_counts = (
        words.groupBy("context").agg(F.count("*").alias("rivals")).hint("rebalance")
    )

    def mask_variable(word: Column) -> Column:
        has_many_variants = (word["rivals"] >= min_variants) & (F.size("words") >= 3)
        is_rare = word["support"] * rarity_factor <= F.col("usual_support")
        return F.when(has_many_variants | is_rare, WILDCARD).otherwise(word["word"])

    templates = (
        words.join(support, "place")
        .join(variant_counts, "context")
        .groupBy("shape_id")
        .agg(
            F.collect_list(F.struct("at", "word", "support", "rivals")).alias("words"),
            F.median(F.when(F.col("word") != WILDCARD, F.col("support"))).alias(
                "usual_support"
            ),
        )
        .withColumn(
            "template",
            F.array_join(F.transform(F.sort_array("words"), mask_variable), " "),
        )
        .select("shape_id", "template")
        .hint("rebalance")
    )

    regex = F.regexp_replace("template", r"[\\.^$|?*+()\[\]{}]", r"\\$0")
    regex = F.replace(regex, F.lit(" "), F.lit(r"\s+"))
    wildcard_regex = F.when(F.col("has_secret"), WORD_OR_SECRET_PATTERN).otherwise(
        WORD_PATTERN
    )
    regex = F.replace(regex, F.lit(r"<\*>"), wildcard_regex)
    return (
        unmatched_lines.withColumn("shape_id", F.md5("shape"))
        .join(templates, "shape_id")
        .groupBy("template")
        .agg(
            F.count("*").alias("lines"),
            F.count_distinct("host_id").alias("hosts"),
            F.count_distinct("component").alias("components"),
            F.min("received_at").alias("first_received_at"),
            F.max("received_at").alias("last_received_at"),
            F.min("line_id").alias("example_line_id"),
            F.min_by("message", "line_id").alias("example"),
            F.bool_or(message.contains("[SECRET]")).alias("has_secret"),
        )
        .withColumn("suggested_regex", regex)
        .drop("has_secret")
    )
