"""Log formats, secret masking, link resolution, text similarity and template mining."""

import itertools
import random
import re
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from realmscope.functions.text import iso_time, mask_secrets, web_time
from realmscope.plans.cases import case_link_audit, case_near_duplicates
from realmscope.plans.classifier import log_template_mining, rule_coverage
from realmscope.plans.metrics import thread_breach_runs
from tests.building import create_df, write_tables
from tests.comparing import assert_same_rows


def apply(spark, column_fn, values) -> dict:
    df = create_df(spark, "value string", [(value,) for value in values])
    return dict(df.select("value", column_fn(F.col("value"))).collect())


def test_parses_only_valid_timestamps(spark):
    iso_cases = {
        "2024-02-29 23:59:59,999": datetime(2024, 2, 29, 23, 59, 59, 999_000),
        "2026-03-08T02:30:00": datetime(2026, 3, 8, 2, 30),
        "2026-02-29 10:00:00,000": None,
        "2026-03-01 24:00:00,000": None,
        "2026-03-01 10:00:60,000": None,
        "0000-01-01T00:00:00": None,
    }
    web_cases = {
        "01/Jan/2026:03:00:00 +0530": datetime(2025, 12, 31, 21, 30),
        "31/Dec/2025:23:45:00 -0030": datetime(2026, 1, 1, 0, 15),
        "31/Jun/2026:00:00:00 +0000": None,
        "01/Mai/2026:00:00:00 +0000": None,
        "01/May/2026:00:00:00 +0075": None,
    }
    assert apply(spark, iso_time, iso_cases) == iso_cases
    assert apply(spark, web_time, web_cases) == web_cases


def test_time_slots_handle_dst_and_pre_epoch_timestamps(spark, tmp_path):
    slots = {
        datetime(2026, 3, 8, 2, 44, 59, 999_999): datetime(2026, 3, 8, 2, 30),
        datetime(2025, 11, 2, 1, 45): datetime(2025, 11, 2, 1, 45),
        datetime(1969, 12, 31, 23, 59, 59, 500_000): datetime(1969, 12, 31, 23, 45),
    }
    samples = [{"metric": "threads", "reading": 900.0, "ts": ts} for ts in slots]
    data_dir = write_tables(tmp_path, metric_samples=samples)
    breaches = thread_breach_runs(spark, data_dir, min_slots=1)
    assert {row.started_at for row in breaches.collect()} == set(slots.values())


def test_tokenizer_lowercases_only_ascii(spark, tmp_path):
    bodies = {
        "mixed": "KDC-01时钟 \N{KELVIN SIGN}ey état",
        "same tokens": "kdc 01 时 钟 ey tat",
        "fully folded": "kdc 01 时 钟 key tat",
    }
    cases = [{"case_path": path, "body": body} for path, body in bodies.items()]
    pairs = case_near_duplicates(spark, write_tables(tmp_path, case_revisions=cases))
    assert_same_rows(pairs.collect(), [("mixed", "same tokens", 1.0)])


def test_links_resolve_like_file_paths(spark, tmp_path):
    targets = ["x.md#part", "#part", "../.././/x.md", "/c/../x.md", "../../../a/x.md"]
    cases = [{"case_path": path} for path in ("a/b/x.md", "a/x.md", "x.md")]
    cases.append(
        {
            "case_path": "a/b/case.md",
            "body": " ".join(f"[a]({href})" for href in targets),
        }
    )
    assert_same_rows(
        case_link_audit(spark, write_tables(tmp_path, case_revisions=cases)).collect(),
        [
            ("a/b/case.md", 5, 0, 1, 0),
            ("a/b/x.md", 0, 0, 0, 1),
            ("a/x.md", 0, 0, 0, 0),
            ("x.md", 0, 0, 0, 1),
        ],
    )


def test_masking_matches_reference_regexes_and_is_idempotent(spark):
    # The credentials and email addresses built from these fragments are fake test data.
    fragments = [*"aB0@@..-_ ", "x.y", "token", "Secret", *"=:é"]
    rng = random.Random(1)
    texts = {"".join(rng.choices(fragments, k=14)) for _ in range(4000)}

    def mask_with_regex(text: str) -> str:
        text = re.sub(r"(?i)(password|secret|token) *[=:] *[!-~]+", "[SECRET]", text)
        return re.sub(r"[A-Za-z0-9._-]+@[a-z0-9-]+(\.[a-z0-9-]+)+", "[EMAIL]", text)

    expected = {text: mask_with_regex(text) for text in texts}
    assert apply(spark, mask_secrets, texts) == expected
    assert (
        apply(spark, lambda text: mask_secrets(mask_secrets(text)), texts) == expected
    )


def test_masking_handles_very_long_lines(spark):
    long_word = "w" * 500_000
    long_domain = "a@b" + ".c" * 100_000
    result = apply(spark, mask_secrets, [f"{long_word} {long_domain}"])
    assert list(result.values()) == [f"{long_word} [EMAIL]"]


@pytest.mark.parametrize("threshold", [0.4, 0.7])
def test_near_duplicates_match_brute_force(spark, tmp_path, threshold):
    rng, token_sets = random.Random(2), {}
    for i in range(160):
        boilerplate = range(rng.choice([0, 7, 14]))
        content_tokens = rng.sample(range(100, 112), rng.randrange(1, 8))
        token_sets[f"{i:03d}.md"] = (
            {*boilerplate, *content_tokens} if i % 4 else set(range(10))
        )
    expected = [
        (a, b, jaccard)
        for a, b in itertools.combinations(token_sets, 2)
        if (
            jaccard := len(token_sets[a] & token_sets[b])
            / len(token_sets[a] | token_sets[b])
        )
        >= threshold
    ]
    cases = [
        {"case_path": path, "body": " ".join(map(str, tokens))}
        for path, tokens in token_sets.items()
    ]
    cases += [{"case_path": "blank.md"}, {"case_path": "empty.md"}]
    data_dir = write_tables(tmp_path, case_revisions=cases)
    result = case_near_duplicates(
        spark, data_dir, min_jaccard=threshold, shingle_size=1
    )
    assert_same_rows(result.collect(), expected)


def test_templates_replace_variable_tokens_with_wildcards(spark, tmp_path):
    words = ["alpha", "beta", "gamma", "delta", "omega", "sigma"]
    messages = [f"pool {word} rejected {n} calls" for n, word in enumerate(words * 30)]
    messages += [f"pool {word} is (almost) full" for word in words]
    messages += [f"disk /srv/{word}  slow tag={word}" for word in words]
    # The password is fake test data.
    messages += [
        "login with password=hunter2 failed",
        "clock is off",
        "keytab is known",
    ]
    lines = [
        {"line_text": f"2026-03-10 00:00:00,000 WARN [t] a.B: {text}"}
        for text in messages
    ]
    data_dir = write_tables(
        tmp_path, raw_logs=lines, triage_rules=[{"regex": "keytab"}]
    )

    templates = log_template_mining(spark, data_dir).collect()
    assert {row.template: row.lines for row in templates} == {
        "pool <*> rejected <*> calls": 180,
        "pool <*> is (almost) full": 6,
        "disk <*> slow tag=<*>": 6,
        "login with <*> failed": 1,
        "clock is off": 1,
    }
    for row in templates:
        assert (
            sum(bool(re.search(row.suggested_regex, text)) for text in messages)
            == row.lines
        )
    assert "hunter2" not in str(templates)


def test_suggested_regex_matches_secrets_containing_spaces(spark, tmp_path):
    # The credentials are fake test data.
    secrets = ["token: abc123", "secret = x", "password=y", "url=/a?token :z"]
    messages = [f"login with {secret} failed" for secret in secrets]
    lines = [
        {"line_text": f"2026-03-10 00:00:00,000 WARN [t] a.B: {text}"}
        for text in messages
    ]
    [row] = log_template_mining(spark, write_tables(tmp_path, raw_logs=lines)).collect()
    assert (row.template, row.lines) == ("login with <*> failed", 4)
    assert all(re.fullmatch(row.suggested_regex, text) for text in messages)


def test_rule_coverage_handles_large_rule_sets(spark, tmp_path):
    rules = [{"regex": f"fault {rule_id}$"} for rule_id in range(1, 1_501)]
    lines = [
        {"line_text": f"2026-03-10 00:00:00,000 WARN [t] a.B: fault {n}"}
        for n in (1, 1_500)
    ]
    coverage = rule_coverage(
        spark, write_tables(tmp_path, raw_logs=lines, triage_rules=rules)
    )
    assert sorted(row.rule_id for row in coverage.collect() if row.won) == [1, 1_500]


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir", "empty_dir"])
def test_templates_account_for_every_unclassified_line(spark, request, data):
    data_dir = request.getfixturevalue(data)
    unclassified = (
        rule_coverage(spark, data_dir).filter(F.col("rule_id").isNull()).first().matched
    )
    templates = log_template_mining(spark, data_dir).collect()
    assert sum(row.lines for row in templates) == unclassified
    assert len(templates) <= 12
