"""Test scoring and shuffle volume of the case search by root cause. All text is synthetic."""

import pytest

from realmscope.plans import cases
from tests.building import at, write_tables
from tests.comparing import assert_matches_sql, load_reference_sql

CAUSES = ["stale key", "stale key", "key key rare3", "时钟 skew", "nowhere", "?", None]
ERROR_DICTIONARY_ROWS = [
    {"code": f"KRB-{n}", "cause": cause} for n, cause in enumerate(CAUSES)
]
BOILERPLATE = " ".join(f"word{n}" for n in range(200))
LIBRARY_ROWS = [
    {
        "case_path": f"{n}.md",
        "body": f"{BOILERPLATE} {'key ' * (n % 7)} rare{n} {'x' * 50}",
    }
    for n in range(50)
]


def shuffled_rows(plan) -> int:
    """Return the total number of shuffle records written by an executed plan."""
    if plan.nodeName() == "AdaptiveSparkPlan":
        return shuffled_rows(plan.executedPlan())
    if plan.nodeName().endswith("QueryStage"):
        return shuffled_rows(plan.plan())
    metric = plan.metrics().get("shuffleRecordsWritten")
    children = plan.children()
    child_total = sum(shuffled_rows(children.apply(n)) for n in range(children.size()))
    return child_total + (metric.get().value() if metric.isDefined() else 0)


def test_common_terms_absent_from_causes_are_not_shuffled(spark, tmp_path, monkeypatch):
    session = spark.newSession()
    df_class = type(spark.range(0))
    checkpointed_dfs = []
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "4k")
    original_checkpoint = df_class.checkpoint
    monkeypatch.setattr(
        df_class,
        "checkpoint",
        lambda df: checkpointed_dfs.append(df) or original_checkpoint(df),
    )
    data_dir = write_tables(
        tmp_path, case_revisions=LIBRARY_ROWS, error_dictionary=ERROR_DICTIONARY_ROWS
    )
    result_df = cases.case_search(session, data_dir)
    assert_matches_sql(result_df, load_reference_sql(cases.case_search), data_dir)
    plans = [
        df._jdf.queryExecution().executedPlan() for df in [*checkpointed_dfs, result_df]
    ]
    assert (
        0
        < sum(map(shuffled_rows, plans))
        < len(LIBRARY_ROWS) * len(BOILERPLATE.split()) / 4
    )


@pytest.mark.parametrize("common_tokens", [1, 1_000, 1_000_000])
def test_scores_are_independent_of_common_token_limit(
    spark, tmp_path, monkeypatch, common_tokens
):
    monkeypatch.setattr(cases, "MAX_COMMON_TOKENS", common_tokens, raising=False)
    monkeypatch.setattr(cases, "PARTITION_TERMS", 1_000, raising=False)
    duplicate_row = {
        "revision_id": 900,
        "case_path": "twice.md",
        "body": "Stale KEY, 时钟 skew",
    }
    edge_case_rows = [
        duplicate_row,
        duplicate_row,
        {"case_path": "null.md", "body": None},
        {"case_path": "empty.md", "body": ""},
        {"case_path": "5.md", "body": "stale", "changed_at": at(days=1)},
        {"case_path": "6.md", "body": "key", "changed_at": at(days=1), "deleted": True},
    ]
    data_dir = write_tables(
        tmp_path,
        case_revisions=LIBRARY_ROWS + edge_case_rows,
        error_dictionary=ERROR_DICTIONARY_ROWS,
    )
    result_df = cases.case_search(spark, data_dir)
    assert (
        assert_matches_sql(result_df, load_reference_sql(cases.case_search), data_dir)
        == 11
    )


def test_finds_case_with_null_path(spark, tmp_path):
    revisions = [
        {"case_path": None, "body": "key"},
        {"case_path": "a.md", "body": "disk"},
    ]
    data_dir = write_tables(
        tmp_path, case_revisions=revisions, error_dictionary=ERROR_DICTIONARY_ROWS[:1]
    )
    assert cases.case_search(spark, data_dir).collect() == [("stale key", 1, None, 1.0)]
