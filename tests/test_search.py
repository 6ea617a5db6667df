"""Tests for the persisted search index against brute-force scoring. All texts are synthetic."""

import math
import random
from collections import Counter

import pytest

from realmscope.operators import search
from realmscope.plans.suggestions import log_case_suggestions, suggest_cases
from tests.building import create_df, write_tables
from tests.comparing import assert_same_rows

WORDS = [f"w{rank}" for rank in range(1, 401)]


def words(rng: random.Random, count: int) -> str:
    """Generate Zipf-distributed text, so the top-ranked words appear in nearly every document."""
    return " ".join(rng.choices(WORDS, [1 / n for n in range(1, 401)], k=count))


@pytest.fixture(scope="module")
def library(spark, tmp_path_factory) -> tuple[dict[str, str], str]:
    """Return a corpus and its index path. A third of the texts are identical; some others tie on score."""
    rng = random.Random(0)
    index_path = str(tmp_path_factory.mktemp("index"))
    texts = [words(rng, rng.randint(1, 60)) for _ in range(600)]
    texts += (
        [f"{text} {text}" for text in texts[:40]] + ["w1 w2 w30"] * 300 + [None, "?"]
    )
    rng.shuffle(texts)
    documents = {f"{i}.md": text for i, text in enumerate(texts)}
    search.write_index(
        create_df(spark, "name string, text string", documents.items()), index_path
    )
    return {
        name: text for name, text in documents.items() if text and text != "?"
    }, index_path


@pytest.mark.parametrize("top", [5, 40])
def test_pruned_search_matches_brute_force_scoring(spark, monkeypatch, library, top):
    (documents, index_path), rng = library, random.Random(1)
    queries = [words(rng, rng.randint(1, 9)) for _ in range(80)] + [
        "w30 unheard",
        "unheard",
        "",
    ]
    doc_freq = Counter(
        word for text in documents.values() for word in set(text.split())
    )

    def compute_tfidf(text: str) -> dict[str, float]:
        term_counts = Counter(word for word in text.split() if word in doc_freq).items()
        weights = {
            w: n * (math.log((len(documents) + 1) / (doc_freq[w] + 1)) + 1)
            for w, n in term_counts
        }
        return {
            word: weight / math.hypot(*weights.values())
            for word, weight in weights.items()
        }

    doc_vectors = {name: compute_tfidf(text) for name, text in documents.items()}
    expected = []
    for query, query_vec in {query: compute_tfidf(query) for query in queries}.items():
        scores = {
            n: sum(query_vec[w] * doc_vec.get(w, 0) for w in query_vec)
            for n, doc_vec in doc_vectors.items()
        }
        ranked = sorted(
            filter(scores.get, scores), key=lambda n: (-round(scores[n], 6), n)
        )
        expected += [
            (query, rank, name, scores[name])
            for rank, name in enumerate(ranked[:top], 1)
        ]

    joined_dfs = []
    original_tiled_join = search.tiled_join

    def spy_tiled_join(*args):
        joined_dfs.append(original_tiled_join(*args))
        return joined_dfs[-1]

    monkeypatch.setattr(search, "tiled_join", spy_tiled_join)
    queries_df = create_df(
        spark, "asked string", [(query,) for query in [*queries, *queries, None]]
    )
    assert_same_rows(
        search.search(queries_df, "asked", index_path, top).collect(), expected
    )
    total_postings = sum(
        doc_freq[word] for query in set(queries) for word in set(query.split())
    )
    assert joined_dfs[0].count() < total_postings * (0.4 if top == 5 else 1)


def test_suggests_cases_for_new_errors_from_index_alone(spark, tmp_path, out_dir):
    def make_error_rows(*messages: str) -> list[dict]:
        return [
            {"line_text": f"2026-03-10 00:00:00,000 ERROR [t] a.B: {m}"}
            for m in messages
        ]

    cases = [
        {"case_path": name, "body": name} for name in ("clock skew", "keytab missing")
    ]
    lines = make_error_rows("Clock  off by 7s", "Clock off by 9s", "disk /a full", "42")
    data_dir = write_tables(tmp_path / "first", case_revisions=cases, raw_logs=lines)
    suggestions = log_case_suggestions(spark, data_dir, out_dir).collect()
    assert_same_rows(
        suggestions, [("Clock off by", 1, 2, "clock skew", math.sqrt(0.5))]
    )
    assert_same_rows(
        spark.read.parquet(f"{out_dir}/review").collect(), [("disk full", 1), ("", 1)]
    )

    errors_df = create_df(spark, "error_text string", [("missing KEYTAB!",)])
    suggestions = suggest_cases(errors_df, f"{out_dir}/index").collect()
    assert_same_rows(suggestions, [("missing KEYTAB!", 1, "keytab missing", 1.0)])


def test_search_prunes_postings_of_common_tokens(spark, monkeypatch, out_dir):
    documents = [(f"{i:04}.md", f"login refused own{i}") for i in range(2_000)]
    search.write_index(create_df(spark, "name string, text string", documents), out_dir)
    joined_dfs = []
    original_tiled_join = search.tiled_join

    def spy_tiled_join(*args):
        joined_dfs.append(original_tiled_join(*args))
        return joined_dfs[-1]

    monkeypatch.setattr(search, "tiled_join", spy_tiled_join)
    monkeypatch.setattr(search, "BLOCK_TOKENS", 20)
    queries = [(f"login refused unheard{i}",) for i in range(20)]
    results = search.search(
        create_df(spark, "asked string", queries), "asked", out_dir, 3
    ).collect()
    expected = [
        (query, i + 1, documents[i][0]) for [query] in queries for i in range(3)
    ]
    assert_same_rows([row[:3] for row in results], expected)
    assert (
        joined_dfs[0].count()
        <= 2 * len(queries) * spark.sparkContext.defaultParallelism
    )
