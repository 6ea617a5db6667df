"""Test the Pitman-Yor language model's sampler, token counts and probability normalisation."""

import math
import random
import zlib
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from realmscope.llm import language_model
from realmscope.llm.language_model import SamplerConfig, score_documents
from tests.llm.corpora import documents, make_edge_case_rows, prose

SHORT_CHAIN_SAMPLER = SamplerConfig(burn_in=0, samples=2)


def reference_table_count_distribution(
    customers: int, weight: float, discount: float
) -> np.ndarray:
    """Compute the exact Chinese restaurant process table-count distribution, one customer at a time."""
    pmf = np.array([0.0, 1.0])
    for num_seated in range(1, customers):
        existing_table_weights = pmf * (num_seated - discount * np.arange(len(pmf)))
        pmf = np.append(existing_table_weights, 0) + np.append(0, pmf * weight)
        pmf /= pmf.sum()
    return pmf


def reference_sequential_scores(
    train_texts: list[str], texts: list[str], sampler: SamplerConfig
) -> list[float]:
    """Score texts with the standard Gibbs sampler, which removes and reseats one customer at a time."""
    rng = random.Random(0)
    discount = sampler.discount
    strength = sampler.strength
    train_bigrams = [
        bigram for text in train_texts for bigram in pairwise(["", *text.split(), ""])
    ]
    eval_bigrams = [list(pairwise(["", *text.split(), ""])) for text in texts]
    uniform_prob = 1 / (len({word for _, word in train_bigrams}) + 1)
    # A context of None denotes the parent (unigram) distribution.
    tables = defaultdict(list)
    table_counts = Counter()
    customer_counts = Counter()

    def get_seating_weights(context: str | None, word: str) -> list[float]:
        base_prob = uniform_prob if context is None else get_probability(None, word)
        new_table_weight = (strength + discount * table_counts[context]) * base_prob
        return [*(size - discount for size in tables[context, word]), new_table_weight]

    def get_probability(context: str | None, word: str) -> float:
        return sum(get_seating_weights(context, word)) / (
            strength + customer_counts[context]
        )

    def update_seating(context: str | None, word: str, delta: int) -> None:
        sizes = [*tables[context, word], 0]
        weights = get_seating_weights(context, word) if delta > 0 else sizes
        sizes[rng.choices(range(len(sizes)), weights)[0]] += delta
        prev_num_tables, tables[context, word] = len(sizes) - 1, [
            size for size in sizes if size
        ]
        customer_counts[context] += delta
        if len(tables[context, word]) != prev_num_tables:
            table_counts[context] += delta
            if context is not None:
                update_seating(None, word, delta)

    mean_probs = dict.fromkeys(
        (bigram for bigrams in eval_bigrams for bigram in bigrams), 0.0
    )
    for sweep in range(40):
        for bigram in train_bigrams:
            for delta in (-1, 1) if sweep else (1,):
                update_seating(*bigram, delta)
        for bigram in mean_probs if sweep >= 10 else ():
            mean_probs[bigram] += get_probability(*bigram) / 30
    return [
        sum(math.log10(mean_probs[bigram]) for bigram in bigrams)
        for bigrams in eval_bigrams
    ]


def assert_counts_match(scored_rows: list, rows: list[tuple], is_held_out) -> None:
    docs = [
        (doc_id, [*(text or "").encode().lower().split(), b""]) for doc_id, text in rows
    ]
    counts = Counter(
        word for doc_id, words in docs if not is_held_out(doc_id) for word in words
    )
    total = counts.total()
    expected = [
        (
            (
                doc_id,
                is_held_out(doc_id),
                len(words),
                sum(w in counts for w in words),
                total,
            ),
            sum(
                math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1)))
                for w in words
            ),
        )
        for doc_id, words in docs
    ]
    actual = [(tuple(row[:5]), row.base_score) for row in scored_rows]
    for records in (actual, expected):
        records.sort(key=lambda row: (repr(row[0]), row[1]))
    assert [row[0] for row in actual] == [row[0] for row in expected]
    assert [row[1] for row in actual] == pytest.approx(
        [row[1] for row in expected], rel=1e-9
    )


@pytest.mark.parametrize("customers, weight", [(1, 5.0), (2, 0.3), (7, 2.0), (60, 4.0)])
def test_sampled_table_counts_match_exact_distribution(customers, weight):
    samples = language_model.sample_table_counts(
        np.full(40_000, customers),
        np.full(40_000, math.log(weight)),
        0.7,
        np.random.default_rng(0),
    )
    frequencies = np.bincount(samples, minlength=customers + 1) / len(samples)
    np.testing.assert_allclose(
        frequencies,
        reference_table_count_distribution(customers, weight, 0.7),
        atol=0.01,
    )


@pytest.mark.parametrize("weight", [0.01, 3.0, 300.0, 30_000.0])
def test_mean_table_count_matches_expectation_for_large_groups(weight):
    samples = language_model.sample_table_counts(
        np.full(5_000, 900),
        np.full(5_000, math.log(weight)),
        0.7,
        np.random.default_rng(0),
    )
    expected = reference_table_count_distribution(900, weight, 0.7) @ np.arange(901)
    assert samples.mean() == pytest.approx(expected, rel=0.05)


def test_exact_sampling_supports_large_groups():
    samples = language_model.sample_table_counts(
        np.full(20_000, 900),
        np.full(20_000, -4.0),
        0.7,
        np.random.default_rng(0),
        math.inf,
    )
    frequencies = np.bincount(samples, minlength=901) / len(samples)
    np.testing.assert_allclose(
        frequencies,
        reference_table_count_distribution(900, math.exp(-4), 0.7),
        atol=0.005,
    )


@pytest.mark.parametrize(
    "sampler", [SamplerConfig(), SamplerConfig(exact_customers=math.inf)]
)
def test_scores_match_sequential_sampler_within_two_percent(spark, sampler):
    texts = ["of the " * 7 + prose(n, 40) for n in range(120)]
    docs = documents(spark, list(enumerate(texts)))
    scored_df = score_documents(docs, F.col("doc_id") < 20, sampler)
    scores = [row.score for row in sorted(scored_df.collect())]
    assert scores == pytest.approx(
        reference_sequential_scores(texts[20:], texts, sampler), rel=0.02
    )


def test_counts_and_base_scores_match_brute_force_across_shards(spark):
    rows = [
        *((n, "the " * 30 + prose(n, 60)) for n in range(60)),
        *make_edge_case_rows(),
    ]
    scored_df = score_documents(
        documents(spark, rows), F.col("doc_id") % 7 == 0, SHORT_CHAIN_SAMPLER, 3_000
    )
    result = scored_df.collect()
    assert_counts_match(
        result, rows, lambda doc_id: doc_id is not None and doc_id % 7 == 0
    )
    for row in result:
        assert -math.inf < row.score < 0
        assert row.perplexity == pytest.approx(10 ** (-row.score / row.n_tokens))


def test_score_depends_on_word_order(spark):
    train_texts = ["a b c"] * 700 + ["a a b", "c", "", "b c a b c"] * 3
    rows = [*enumerate(train_texts), (-1, "a b c"), (-2, "c b a")]
    scored_df = score_documents(
        documents(spark, rows), F.col("doc_id") < 0, shard_rows=1_000
    )
    probabilities = {row.doc_id: 10**row.score for row in scored_df.collect()}
    assert probabilities[-1] > 0.9 and probabilities[-2] < 1e-6


def test_text_probabilities_sum_to_one(spark):
    train_texts = ["", "a", "", "a a", "", "", "a"] * 4
    texts = [""]
    for text in texts:
        if len(text) < 2 * 11:
            texts += [f"{text} a", f"{text} x"]
    rows = [*enumerate(train_texts), *((-1, text) for text in texts)]
    scored_df = score_documents(
        documents(spark, rows), F.col("doc_id") < 0, SHORT_CHAIN_SAMPLER, 20_000
    )
    total = (
        scored_df.filter(F.col("held_out"))
        .agg(F.sum(F.pow(F.lit(10), "score")))
        .first()[0]
    )
    assert total == pytest.approx(1, abs=2e-3) and total <= 1 + 1e-9


@pytest.mark.parametrize("rows", [[], [(1, "never seen")]])
def test_handles_empty_training_set(spark, rows):
    result = score_documents(
        documents(spark, rows), F.lit(True), SHORT_CHAIN_SAMPLER
    ).collect()
    assert result == [(1, True, 3, 0, 0, 0.0, 0.0, 1.0)] * len(rows)


def test_job_outperforms_unigram_baseline_on_held_out_documents(spark, sample_dir):
    table = pq.read_table(f"{sample_dir}/documents.parquet")
    rows = list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
    result = language_model.document_perplexity(spark, sample_dir).collect()
    assert_counts_match(
        result, rows, lambda doc_id: zlib.crc32(b"%d" % doc_id) % 10 == 0
    )
    gains = [
        (row.score - row.base_score) / row.n_tokens for row in result if row.held_out
    ]
    assert np.median(gains) > 0, np.quantile(gains, [0.1, 0.5, 0.9])
