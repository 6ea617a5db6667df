"""Word-level language identification with a linear-chain conditional random field (CRF).

A word's emission score for each language is the sum of the weights of its affix, character n-gram
and lexicon features. Learned transition weights model dependencies between adjacent words, and the
forward-backward algorithm computes per-word language marginals. Text may switch language at any
word; a document's language is the one with the largest expected fraction of its words.
"""

import itertools
import unicodedata
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from realmscope.llm.arrays import (
    slice_by_bytes,
    lengths_to_offsets,
    find_run_starts,
    split_words,
)

UNDETERMINED_LANGUAGE = "und"
# Below 0.5 because short texts rarely score confidently and clean texts may contain long quotes.
MIN_LANGUAGE_SCORE = 0.4

MAX_SAMPLE_TEXTS = 1_000
MAX_SAMPLE_SPANS = 10_000
# Matches a span of at most 161 characters, ending on a word boundary where possible.
SPAN_PATTERN = r"(?s).{1,160}(?:\s|\z)|.{1,160}"
SPANS_PER_STEP = 400
# Train for at least MIN_EPOCHS epochs; small samples are repeated until MIN_STEPS is reached.
MIN_EPOCHS = 2
MIN_STEPS = 60
LEARNING_RATE = 0.1
LEXICON_MIN_COUNT = 3

FEATURE_BITS = 17
MAX_NGRAM_LENGTH = 3
MAX_AFFIX_LENGTH = 4
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

CHUNK_BYTES = 1 << 19
LANE_WORDS = 128
PREDICTION_SCHEMA = (
    "lang string, score double, spans array<struct<start: int, end: int, lang: string>>"
)


class CrfTagger(NamedTuple):
    """A trained CRF. ``weights`` holds the hashed features, then one feature per lexicon."""

    languages: list[str]
    lexicons: list[pa.Array]
    weights: np.ndarray  # shape: (language, feature)
    transitions: np.ndarray  # shape: (language, next language)


class _WordFeatures(NamedTuple):
    """Sparse features for a word sequence, stored once per distinct word."""

    distinct: np.ndarray  # dictionary index of each word in the sequence
    words: (
        np.ndarray
    )  # with ``features``, the (distinct word, feature) index pairs in COO format
    features: np.ndarray


def _is_word_character(character: str) -> bool:
    """Return whether the character is a Unicode letter or combining mark."""
    return unicodedata.category(character)[0] in "LM"


def _extract_features(tokens: pa.Array, lexicons: list[pa.Array]) -> _WordFeatures:
    """Extract hashed n-gram, prefix and suffix features and lexicon matches of lowercased words."""
    encoded = tokens.dictionary_encode()
    lowercased = pc.utf8_lower(encoded.dictionary.cast(pa.large_string()))
    lengths = pc.utf8_length(lowercased).to_numpy()
    joined = "".join(lowercased.to_numpy(zero_copy_only=False))
    code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
    offsets = lengths_to_offsets(lengths)
    char_to_word = np.repeat(np.arange(len(lowercased)), lengths)
    remaining = offsets[1:][char_to_word] - np.arange(len(code_points))

    word_indices = []
    hashes = []
    ngram_hashes = np.zeros(len(code_points), np.uint64)
    for size in range(1, max(MAX_NGRAM_LENGTH, MAX_AFFIX_LENGTH) + 1):
        ngram_hashes = (ngram_hashes + np.roll(code_points, 1 - size)) * HASH_MULTIPLIER
        if size <= MAX_NGRAM_LENGTH:
            word_indices.append(char_to_word[remaining >= size])
            hashes.append(ngram_hashes[remaining >= size])
        if size <= MAX_AFFIX_LENGTH:
            long_enough = np.flatnonzero(lengths >= size)
            for affix_type, starts in enumerate([offsets[:-1], offsets[1:] - size], 1):
                word_indices.append(long_enough)
                hashes.append(
                    (ngram_hashes[starts[long_enough]] + affix_type) * HASH_MULTIPLIER
                )
    features = [(hashed >> 64 - FEATURE_BITS).view(np.int64) for hashed in hashes]

    for lexicon_idx, lexicon in enumerate(lexicons):
        word_indices.append(np.flatnonzero(pc.is_in(lowercased, lexicon)))
        features.append(np.full(len(word_indices[-1]), 2**FEATURE_BITS + lexicon_idx))
    return _WordFeatures(
        encoded.indices.to_numpy(),
        np.concatenate(word_indices),
        np.concatenate(features),
    )


def _compute_potentials(
    word_features: _WordFeatures, weights: np.ndarray
) -> np.ndarray:
    """Return exp(score) for each language and word, scaled so that each word's maximum is 1."""
    scores = np.array(
        [
            np.bincount(word_features.words, row[word_features.features])
            for row in weights
        ]
    )
    return (
        np.exp(scores - scores.max(axis=0))
        .astype(np.float32)
        .take(word_features.distinct, axis=1)
    )


def _compute_forward_messages(
    potentials: np.ndarray, is_start: np.ndarray, transition_potentials: np.ndarray
) -> np.ndarray:
    """Return the normalised forward message into each word; ``is_start`` marks where texts begin.

    To vectorise the recursion regardless of text length, the sequence is split into fixed-length
    lanes. Each lane starts from an initial guess and then from the previous lane's output, until
    the messages converge. The result is equivalent to a single sequential forward pass.
    """
    n_languages, n_words = potentials.shape
    n_lanes = n_words // LANE_WORDS + 1
    padding = (0, n_lanes * LANE_WORDS - n_words)
    lane_potentials = np.pad(potentials, [(0, 0), padding], constant_values=1)
    lane_potentials = (
        lane_potentials.reshape(n_languages, n_lanes, LANE_WORDS)
        .transpose(2, 0, 1)
        .copy()
    )
    reset_mask = np.pad(is_start, padding).reshape(n_lanes, LANE_WORDS).T.copy()
    reset_mask[0, 0] = True

    incoming = np.zeros_like(lane_potentials)
    message = np.full((n_languages, n_lanes), 1 / n_languages, np.float32)
    for position in itertools.cycle(range(LANE_WORDS)):
        if position == 0:
            message = np.roll(message, 1, axis=1)
        message[:, reset_mask[position]] = 1 / n_languages
        if not (np.abs(message - incoming[position]) > 1e-6 * message).any():
            return incoming.transpose(1, 2, 0).reshape(n_languages, -1)[:, :n_words]
        incoming[position] = message
        message = transition_potentials.T @ (message * lane_potentials[position])
        message /= message.sum(axis=0)


def forward_backward(
    potentials: np.ndarray, is_start: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the per-word language marginals and the expected transition counts."""
    transition_potentials = np.exp(transitions - transitions.max()).astype(np.float32)
    forward = (
        _compute_forward_messages(potentials, is_start, transition_potentials)
        * potentials
    )
    backward = _compute_forward_messages(
        potentials[:, ::-1], np.roll(is_start, -1)[::-1], transition_potentials.T
    )[:, ::-1]
    marginals = forward * backward
    marginals /= marginals.sum(axis=0)

    left = forward[:, :-1]
    right = (backward * potentials)[:, 1:]
    right *= ~is_start[1:] / ((transition_potentials.T @ left) * right).sum(axis=0)
    return marginals, transition_potentials * (left @ right.T)


def _fit_crf(spans: pa.Array, labels: np.ndarray, languages: list[str]) -> CrfTagger:
    """Maximise the conditional likelihood of shuffled spans with AdaGrad.

    The spans of each mini-batch form a single sequence, so span boundaries provide examples of
    language switches.
    """
    words = split_words(spans, _is_word_character)
    n_languages = len(languages)
    word_labels = np.repeat(labels, np.diff(words.by_text))
    lowercased = pc.utf8_lower(words.spelt.cast(pa.large_string()))
    lexicons = []
    for label in range(n_languages):
        unique_words, counts = (
            lowercased.filter(word_labels == label).value_counts().flatten()
        )
        lexicons.append(
            unique_words.filter(pc.greater_equal(counts, LEXICON_MIN_COUNT))
        )

    batch_offsets = np.unique(
        np.append(words.by_text[::SPANS_PER_STEP], len(word_labels))
    )
    batches = [
        (_extract_features(words.spelt[start:end], lexicons), word_labels[start:end])
        for start, end in itertools.pairwise(batch_offsets)
    ]
    weights, transitions = np.zeros(
        (n_languages, 2**FEATURE_BITS + n_languages)
    ), np.zeros((n_languages, n_languages))
    weight_grad_sq = np.ones_like(weights)
    transition_grad_sq = np.ones_like(transitions)
    n_steps = max(MIN_STEPS, MIN_EPOCHS * len(batches))
    for word_features, targets in itertools.islice(itertools.cycle(batches), n_steps):
        is_start = np.arange(len(targets)) == 0
        marginals, expected = forward_backward(
            _compute_potentials(word_features, weights), is_start, transitions
        )
        observed = np.eye(n_languages)[:, targets]
        errors = (
            np.bincount(word_features.distinct, row)[word_features.words]
            for row in observed - marginals
        )
        gradient = np.array(
            [
                np.bincount(word_features.features, row, weights.shape[1])
                for row in errors
            ]
        )
        weight_grad_sq += gradient**2
        weights += LEARNING_RATE * gradient / np.sqrt(weight_grad_sq)
        # A word has dozens of features but one transition, so transitions use a higher learning rate.
        gradient = observed[:, :-1] @ observed[:, 1:].T - expected
        transition_grad_sq += gradient**2
        transitions += 10 * LEARNING_RATE * gradient / np.sqrt(transition_grad_sq)
    return CrfTagger(languages, lexicons, weights.astype(np.float32), transitions)


def train_tagger(
    docs: DataFrame,
    sample_texts: int = MAX_SAMPLE_TEXTS,
    sample_spans: int = MAX_SAMPLE_SPANS,
) -> CrfTagger:
    """Train a tagger on ``text`` and ``lang``, skipping rows with no label or no letters.

    Samples at most ``sample_spans`` spans, stratified evenly by language, from any position in
    about ``sample_texts`` distinct texts per language. Texts and spans are both sampled by hash,
    so the result is independent of partitioning and duplicate rows.
    """
    lang, sample_hash = F.col("lang"), F.col("lot")
    labelled_df = docs.filter(lang.isNotNull() & F.col("text").rlike(r"\p{L}")).select(
        lang, "text", F.xxhash64("text").alias("lot")
    )
    rank = F.row_number().over(Window.partitionBy(lang).orderBy(sample_hash))
    # Hashes are uniform, so a language's sampling fraction maps to a fraction of the hash range.
    fraction = sample_texts / F.approx_count_distinct(sample_hash)
    thresholds_df = labelled_df.groupBy(lang).agg(
        ((2 * fraction - 1) * 2.0**63).alias("highest_lot")
    )
    spans = F.regexp_extract_all(F.make_valid_utf8("text"), F.lit(SPAN_PATTERN), 0)
    sample = (
        labelled_df.join(
            F.broadcast(thresholds_df.orderBy(lang).limit(sample_spans)), "lang"
        )
        .filter(sample_hash <= F.col("highest_lot"))
        .select(lang, F.explode(spans).alias("span"))
        .filter(F.col("span").rlike(r"\p{L}"))
        .distinct()
        .withColumn("lot", F.xxhash64("span"))
        .withColumn("place", rank)
        .orderBy("place", lang)
        .limit(sample_spans)
        .collect()
    )
    sample.sort(key=lambda row: (row.lot, row.lang))
    languages, labels = np.unique([row.lang for row in sample], return_inverse=True)
    return _fit_crf(
        pa.array([row.span for row in sample], pa.string()), labels, languages.tolist()
    )


def _tag_texts(texts: pa.Array, tagger: CrfTagger) -> pa.StructArray:
    """Label every word and aggregate the labels into one ``PREDICTION_SCHEMA`` struct per text."""
    words = split_words(texts, _is_word_character)
    lang_names = pa.array([*tagger.languages, UNDETERMINED_LANGUAGE])
    word_counts = np.diff(words.by_text)
    word_to_text = np.repeat(np.arange(len(texts)), word_counts)
    potentials = _compute_potentials(
        _extract_features(words.spelt, tagger.lexicons), tagger.weights
    )
    is_start = np.diff(word_to_text, prepend=-1) > 0
    marginals, _ = forward_backward(potentials, is_start, tagger.transitions)

    expected_counts = np.array(
        [np.bincount(word_to_text, row, len(texts)) for row in marginals]
    )
    text_labels = np.where(
        word_counts > 0, expected_counts.argmax(axis=0), len(tagger.languages)
    )
    scores = np.minimum(expected_counts.max(axis=0) / np.maximum(word_counts, 1), 1.0)

    word_labels = marginals.argmax(axis=0)
    first_word_idx = find_run_starts(word_to_text * len(lang_names) + word_labels)
    last_word_idx = np.append(first_word_idx, len(word_labels))[1:] - 1
    starts = words.starts[first_word_idx].astype(np.int32)
    ends = words.ends[last_word_idx].astype(np.int32)
    spans = pa.StructArray.from_arrays(
        [starts, ends, lang_names.take(word_labels[first_word_idx])],
        ["start", "end", "lang"],
    )
    spans = pa.ListArray.from_arrays(
        np.searchsorted(first_word_idx, words.by_text), spans
    )
    return pa.StructArray.from_arrays(
        [lang_names.take(text_labels), scores, spans], ["lang", "score", "spans"]
    )


def predict_language(spark: SparkSession, tagger: CrfTagger, text: Column) -> Column:
    """Return a struct column with the text's ``lang``, ``score`` (0 to 1) and language ``spans``.

    The score is the language's expected fraction of the words. Spans are end-exclusive UTF-8 byte
    offsets. Texts are never truncated, and ties go to the first language in sort order. Text that
    is null or has no letters is labelled ``und`` with score 0, as is every text if the tagger had
    no training data. As a column expression, this preserves rows and other columns, and an empty
    DataFrame stays empty.
    """
    if not tagger.languages:
        return F.struct(F.lit(UNDETERMINED_LANGUAGE), F.lit(0.0), F.array()).cast(
            f"struct<{PREDICTION_SCHEMA}>"
        )
    broadcast_tagger = spark.sparkContext.broadcast(tuple(tagger))

    @F.arrow_udf(PREDICTION_SCHEMA)
    def tag_batch(texts: pa.Array) -> pa.Array:
        chunks = slice_by_bytes(texts, CHUNK_BYTES)
        return pa.concat_arrays(
            [
                _tag_texts(texts[chunk], CrfTagger(*broadcast_tagger.value))
                for chunk in chunks
            ]
        )

    return tag_batch(
        F.when(text.rlike(r"\p{L}"), F.make_valid_utf8(text)).otherwise("")
    )


def filter_by_language_score(
    docs: DataFrame, tagger: CrfTagger, min_score: float = MIN_LANGUAGE_SCORE
) -> DataFrame:
    """Keep, unchanged, the rows whose top language covers at least ``min_score`` of the words.

    Texts that are null or have no letters are dropped. A tagger with no languages drops only those.
    """
    if not tagger.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    prediction = predict_language(docs.sparkSession, tagger, F.col("text"))
    return docs.filter(
        (prediction.lang != UNDETERMINED_LANGUAGE) & (prediction.score >= min_score)
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding out a third of the documents for evaluation."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
    tagger = train_tagger(docs.filter(~held_out))
    prediction = predict_language(spark, tagger, F.col("text"))
    return docs.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("found")
    ).select(
        "doc_id",
        "held_out",
        F.col("found.lang").alias("lang_pred"),
        "found.score",
        F.size("found.spans").alias("n_spans"),
    )
