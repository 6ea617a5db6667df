"""Test the CRF language tagger's inference against brute force and its held-out accuracy."""

import itertools
import re
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from realmscope.llm import language
from tests.llm.corpora import SYLLABLES, documents, make_edge_case_rows, prose


@pytest.fixture(scope="module")
def tagger(spark) -> language.CrfTagger:
    labels = ["north"] * 200 + ["south"] * 40 + ["east"]
    rows = [(n, prose(n, 120, lang), lang) for n, lang in enumerate(labels)]
    invalid_rows = [
        (500, prose(1, 50, "south"), None),
        (501, "123", "digits"),
        (502, None, "none"),
    ]
    return language.train_tagger(documents(spark, [*rows, *invalid_rows]))


def predict_languages(spark, tagger, texts: list) -> list:
    docs = documents(spark, list(enumerate(texts)))
    predictions_df = docs.select(
        language.predict_language(spark, tagger, F.col("text"))
    )
    return [row[0] for row in predictions_df.collect()]


def reference_language_shares(tagger: language.CrfTagger, text: str) -> np.ndarray:
    """Compute each language's expected share of a text with naive per-word, per-feature loops."""

    def hash_feature(ngram: str, *affix_marker: int) -> int:
        value = 0
        for code in (*map(ord, ngram), *affix_marker):
            value = (value + code) * int(language.HASH_MULTIPLIER) % 2**64
        return value >> 64 - language.FEATURE_BITS

    lexicons = [set(lexicon.to_pylist()) for lexicon in tagger.lexicons]
    potentials = []
    for word in re.findall(r"[^\W\d_]+", text.lower()):
        features = [
            2**language.FEATURE_BITS + n
            for n, lexicon in enumerate(lexicons)
            if word in lexicon
        ]
        for size in range(1, language.MAX_NGRAM_LENGTH + 1):
            features += [
                hash_feature(word[i : i + size]) for i in range(len(word) - size + 1)
            ]
        for size in range(1, min(len(word), language.MAX_AFFIX_LENGTH) + 1):
            features += [hash_feature(word[:size], 1), hash_feature(word[-size:], 2)]
        potentials.append(np.exp(tagger.weights[:, features].sum(axis=1, dtype=float)))

    def pass_messages(word_potentials: list, transitions: np.ndarray) -> list:
        messages = [np.ones(len(transitions))]
        for potential in word_potentials[:-1]:
            messages.append(
                messages[-1] * potential / (messages[-1] @ potential) @ transitions
            )
        return messages

    transitions = np.exp(tagger.transitions)
    beliefs = np.prod(
        [
            potentials,
            pass_messages(potentials, transitions),
            pass_messages(potentials[::-1], transitions.T)[::-1],
        ],
        axis=0,
    )
    return (beliefs / beliefs.sum(axis=1, keepdims=True)).mean(axis=0)


def test_document_predictions_match_reference_tagger(spark, tagger):
    texts = [
        ", 7 ".join(
            prose(n, (n * (3 + k)) ** 2 % 90, lang) for k, lang in enumerate(SYLLABLES)
        )
        + " Unheard of Words"
        for n in range(30)
    ]
    for text, prediction in zip(
        texts, predict_languages(spark, tagger, texts), strict=True
    ):
        shares = reference_language_shares(tagger, text)
        assert prediction.score == pytest.approx(shares.max(), abs=1e-5)
        assert prediction.score == pytest.approx(
            shares[tagger.languages.index(prediction.lang)], abs=1e-5
        )
    assert predict_languages(spark, tagger, []) == []


def test_training_includes_last_examples_of_large_sample(monkeypatch):
    monkeypatch.setattr(language, "SPANS_PER_STEP", 1)
    labels = ["north"] * (language.MIN_STEPS + 1) + ["south"] * 20
    spans = pa.array([prose(n, 20, lang) for n, lang in enumerate(labels)])
    model = language._fit_crf(
        spans, np.equal(labels, "south").astype(int), ["north", "south"]
    )
    assert reference_language_shares(model, prose(999, 50, "south"))[1] > 0.9


@pytest.mark.parametrize("lane_words, stickiness", [(128, 0), (2, 0), (3, 12)])
def test_forward_backward_matches_exhaustive_enumeration(
    monkeypatch, lane_words, stickiness
):
    monkeypatch.setattr(language, "LANE_WORDS", lane_words)
    rng = np.random.default_rng(0)
    potentials = rng.random((3, 12)).astype(np.float32)
    transitions = rng.normal(size=(3, 3)) + stickiness * np.eye(3)
    marginals = np.zeros((3, 12))
    transition_counts = np.zeros((3, 3))
    for positions in (np.arange(0, 7), np.arange(7, 8), np.arange(8, 12)):
        paths = np.array(list(itertools.product(range(3), repeat=len(positions))))
        path_weights = potentials[paths, positions].prod(axis=1, dtype=float)
        path_weights *= np.exp(transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1))
        for path, probability in zip(paths, path_weights / path_weights.sum()):
            marginals[path, positions] += probability
            np.add.at(transition_counts, (path[:-1], path[1:]), probability)
    result = language.forward_backward(
        potentials, np.isin(range(12), [0, 7, 8]), transitions
    )
    np.testing.assert_allclose(result[0], marginals, atol=1e-5)
    np.testing.assert_allclose(result[1], transition_counts, atol=1e-4)


def test_learns_rare_languages_and_favours_self_transitions(spark, tagger):
    assert tagger.languages == sorted(SYLLABLES)
    assert tagger.transitions.argmax(axis=1).tolist() == [0, 1, 2]
    predictions = predict_languages(
        spark, tagger, [prose(999, 20, lang).upper() for lang in SYLLABLES]
    )
    assert [row.lang for row in predictions] == list(SYLLABLES)
    assert all(0.9 < row.score <= 1 for row in predictions)


def test_detects_language_spans_and_predicts_dominant_language(spark, tagger):
    parts = [
        prose(700, 300, "south"),
        prose(701, 20_000, "north"),
        prose(702, 6, "east"),
    ]
    [prediction] = predict_languages(spark, tagger, [" ".join(parts)])
    assert prediction.lang == "north" and prediction.score == pytest.approx(
        20_000 / 20_306, abs=0.005
    )
    end_offsets = itertools.accumulate(len(part.encode()) + 1 for part in parts)
    assert [(span.lang, span.end + 1) for span in prediction.spans] == list(
        zip(["south", "north", "east"], end_offsets)
    )


def test_texts_without_letters_are_undetermined(spark, tagger):
    texts = [*(text for _, text in make_edge_case_rows()), "́"]
    for text, prediction in zip(
        texts, predict_languages(spark, tagger, texts), strict=True
    ):
        if any(map(str.isalpha, text or "")):
            assert prediction.lang in SYLLABLES and 0 < prediction.score <= 1
        else:
            assert prediction == ("und", 0.0, [])
    assert predict_languages(spark, tagger, [None]) == [("und", 0.0, [])]


def test_filter_drops_documents_without_majority_language(spark, tagger):
    multilingual = " ".join(prose(800, 30, lang) for lang in SYLLABLES)
    monolingual = prose(801, 30)
    rows = [
        (1, monolingual),
        (1, monolingual),
        (None, monolingual),
        (2, multilingual),
        (3, None),
        (4, "?"),
    ]
    docs = documents(spark, rows)
    filtered_df = language.filter_by_language_score(docs, tagger)
    assert filtered_df.columns == docs.columns
    assert [row.doc_id for row in filtered_df.collect()] == [1, 1, None]


def test_untrained_tagger_predicts_undetermined_and_only_drops_texts_without_letters(
    spark,
):
    untrained_tagger = language.train_tagger(documents(spark, []))
    assert predict_languages(spark, untrained_tagger, ["word"]) == [("und", 0.0, [])]
    filtered_df = language.filter_by_language_score(
        documents(spark, [(1, "word"), (2, "1")]), untrained_tagger
    )
    assert [row.doc_id for row in filtered_df.collect()] == [1]


def test_job_is_accurate_on_held_out_documents(spark, sample_dir):
    table = pq.read_table(f"{sample_dir}/documents.parquet")
    labels_by_id = dict(zip(table["doc_id"].to_pylist(), table["lang"].to_pylist()))
    result = language.document_languages(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in result) == sorted(labels_by_id)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in result
    )
    assert (
        np.mean(
            [
                row.lang_pred == labels_by_id[row.doc_id]
                for row in result
                if row.held_out
            ]
        )
        > 0.98
    )
