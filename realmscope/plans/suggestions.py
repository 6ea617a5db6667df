"""Match log errors to the most relevant past cases."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from realmscope.functions.text import ERROR_LEVELS, SERVICE_LOG_PATTERN
from realmscope.operators.search import search, write_index
from realmscope.plans.cases import get_current_cases
from realmscope.sources.storage import get_job_dir, materialize

# Tokens with these characters are counts, timestamps, paths or principals, which vary between lines.
VARIABLE_TOKEN_PATTERN = "[0-9/@]"


def suggest_cases(errors: DataFrame, index_path: str, top_k: int = 5) -> DataFrame:
    """Return the ``top_k`` cases for each distinct ``error_text`` from the index at ``index_path``."""
    return search(errors, "error_text", index_path, top_k).withColumnRenamed(
        "name", "case_path"
    )


def log_case_suggestions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    top_k: int = 5,
    reindex: bool = True,
) -> DataFrame:
    """Suggest the most relevant cases for each error template in the logs.

    An error template is a message with its variable tokens removed. Writes a search ``index`` of
    the current cases if ``reindex`` is true, the ``suggestions``, and a ``review`` table of
    unmatched errors. Error text is not redacted, so apply the same access controls as for the logs.
    """
    out_dir = get_job_dir(spark, "log_case_suggestions", out_dir)
    logs = spark.read.parquet(f"{data_dir}/raw_logs.parquet")
    if reindex:
        revisions = spark.read.parquet(f"{data_dir}/case_revisions.parquet")
        write_index(
            get_current_cases(revisions, "body").toDF("name", "text"),
            f"{out_dir}/index",
        )

    tokens = F.split(F.regexp_extract("line_text", SERVICE_LOG_PATTERN, 5), " ")
    template_tokens = F.filter(
        tokens, lambda token: (token != "") & ~token.rlike(VARIABLE_TOKEN_PATTERN)
    )
    errors = materialize(
        logs.filter(
            F.regexp_extract("line_text", SERVICE_LOG_PATTERN, 2).isin(ERROR_LEVELS)
        )
        .select("line_id", F.array_join(template_tokens, " ").alias("error_text"))
        .groupBy("error_text")
        .agg(F.count_distinct("line_id").alias("lines"))
    )
    suggestions = suggest_cases(errors, f"{out_dir}/index", top_k).join(
        errors, "error_text"
    )
    suggestions = suggestions.select(
        "error_text", "position", "lines", "case_path", "score"
    )
    suggestions.write.mode("overwrite").parquet(f"{out_dir}/suggestions")

    suggestions = spark.read.schema(suggestions.schema).parquet(
        f"{out_dir}/suggestions"
    )
    unmatched_errors = errors.join(suggestions, "error_text", "left_anti")
    unmatched_errors.write.mode("overwrite").parquet(f"{out_dir}/review")
    return suggestions
