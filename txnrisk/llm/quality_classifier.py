"""Classify document quality using multiple-instance learning with gated attention (Ilse, Tomczak and Welling, 2018).

Each document is a bag of passages, labelled only at the bag level. The model encodes every passage, weights it
with gated attention, and computes the score from the attention-weighted mean of the encodings.
"""

import string
import zlib
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from txnrisk.llm.batches import (
    as_bytes,
    byte_view,
    map_texts,
    lengths_to_offsets,
    positions_within_runs,
    split_words,
    with_struct_fields,
)
from txnrisk.llm.fitting import (
    Parameters,
    join_sample_texts,
    minimise_by_averaging,
    stratified_sample,
    sum_over_chunks,
    training_chunks,
)
from txnrisk.llm.saved_models import Arrays

# ASCII character classes whose proportions are used as passage features. All other bytes count as lowercase letters.
CHARACTER_KINDS = (
    string.ascii_uppercase,
    string.digits,
    ".",
    ",;:",
    "!?",
    "|/\\<>",
    "#*$%&@^~=+_",
    "\"'`()[]{}-",
)
KIND_OF_BYTE = np.array(
    [
        next(
            (
                char_class
                for char_class, chars in enumerate(CHARACTER_KINDS, 1)
                if chr(byte) in chars
            ),
            0,
        )
        for byte in range(256)
    ]
)
N_KINDS = len(CHARACTER_KINDS) + 1

WORD_LENGTH_EDGES = (2, 3, 4, 6, 9, 13, 21)
WORD_BUCKETS = 64
N_REPETITION_FEATURES = 3
N_FEATURES = (
    N_KINDS + len(WORD_LENGTH_EDGES) + 1 + WORD_BUCKETS + N_REPETITION_FEATURES + 1
)

ENCODING_SIZE = 16
ATTENTION_SIZE = 8
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class QualityModel:
    parameters: Parameters
    feature_means: np.ndarray
    passage_words: int

    def score(self, texts: pa.Array) -> pa.StructArray:
        features, bag_sizes = passage_features(texts, self.passage_words)
        activations = _forward(
            self.parameters, features - self.feature_means, bag_sizes
        )
        attention = pa.ListArray.from_arrays(
            lengths_to_offsets(bag_sizes), activations.attention.astype(np.float32)
        )
        return pa.StructArray.from_arrays(
            [activations.scores.round(9), attention], ["score", "attention"]
        )

    def to_arrays(self) -> Arrays:
        return {
            **self.parameters,
            "feature_means": self.feature_means,
            "passage_words": np.array(self.passage_words),
        }

    @classmethod
    def from_arrays(cls, arrays: Arrays) -> Self:
        parameters = dict(arrays)
        means = parameters.pop("feature_means")
        passage_words = parameters.pop("passage_words")
        return cls(parameters, means, int(passage_words))


def score_quality(
    docs: DataFrame, model: QualityModel, text: str = "text"
) -> DataFrame:
    """Add ``score`` (the probability of good quality) and ``attention`` (the weight of each passage, in order).

    Scoring uses every passage of the text and no other columns. Null or empty text is treated as one empty passage.
    All rows are preserved, including duplicates, as are input columns whose names do not clash with the new ones.
    Empty input returns an empty DataFrame.
    """
    return with_struct_fields(
        docs, map_texts(text, model.score, "score double, attention array<float>")
    )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 4_000,
    passage_words: int = 64,
    steps: int = 200,
    weight_decay: float = 2e-3,
    seed: int = 0,
) -> QualityModel:
    """Fit a model on ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``label``: 1 for good, else 0).

    Training uses every passage of at most ``max_documents`` labelled documents. Null labels and ids are ignored.
    Rows are deduplicated, and a document with conflicting labels counts once per label. If there are no labels,
    the model scores every document 0.5.
    """
    valid_labels = (
        labels.select("doc_id", "label")
        .dropna()
        .join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    sample = join_sample_texts(
        docs, stratified_sample(valid_labels, "doc_id", max_documents)
    )
    initial_params = initial_parameters(seed)
    with training_chunks(
        sample, max_documents, partial(_Bags.of, passage_words=passage_words)
    ) as bags:
        if not (totals := sum_over_chunks(bags, _Bags.totals)):
            return QualityModel(initial_params, np.zeros(N_FEATURES), passage_words)
        means = totals["features"] / totals["n_passages"]
        n_bags = totals["n_bags"]

        def compute_gradients(chunk: _Bags, params: Parameters) -> Parameters:
            gradients = loss_gradient(
                params, chunk.features - means, chunk.sizes, chunk.labels
            )
            return gradients | {
                name: gradients[name] + weight_decay * params[name]
                for name in ("encoder", "output")
            }

        fitted_params = minimise_by_averaging(
            bags,
            compute_gradients,
            lambda chunk: len(chunk.sizes) / n_bags,
            initial_params,
            steps,
            rate=0.03,
        )
    return QualityModel(fitted_params, means, passage_words)


class _Bags(NamedTuple):
    """Passage features, bag sizes and labels for a chunk of training documents."""

    features: np.ndarray
    sizes: np.ndarray
    labels: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, labels: list[int], passage_words: int) -> Self:
        features, sizes = passage_features(texts, passage_words)
        return cls(features.astype(np.float32), sizes, np.array(labels, float))

    def totals(self) -> Parameters:
        feature_sums = self.features.sum(axis=0, dtype=float)
        return {
            "features": feature_sums,
            "n_passages": self.sizes.sum(),
            "n_bags": len(self.sizes),
        }


def passage_features(
    texts: pa.Array, passage_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split each text evenly into passages of at most ``passage_words`` words and extract their features.

    Returns the feature matrix (one row per passage) and the number of passages in each text.
    """
    vocabulary, word_ids, n_words = split_words(texts)
    bag_sizes = np.maximum(1, -(-n_words // passage_words))
    doc_indices = np.repeat(np.arange(len(texts)), n_words)
    passage_indices = (
        lengths_to_offsets(bag_sizes)[doc_indices]
        + positions_within_runs(n_words)
        * bag_sizes[doc_indices]
        // n_words[doc_indices]
    )
    n_passages = int(bag_sizes.sum())

    def count_by_passage(categories: np.ndarray, n_bins: int) -> np.ndarray:
        return np.bincount(
            passage_indices * n_bins + categories, minlength=n_passages * n_bins
        ).reshape(n_passages, n_bins)

    def sum_by_passage(columns) -> np.ndarray:
        return np.column_stack(
            [np.bincount(passage_indices, column, n_passages) for column in columns]
        )

    data, offsets = byte_view(vocabulary)
    lengths = np.diff(offsets)
    flat_indices = KIND_OF_BYTE[data] * len(lengths) + np.repeat(
        np.arange(len(lengths)), lengths
    )
    class_counts_by_word = (
        np.bincount(flat_indices, minlength=N_KINDS * len(lengths))
        .reshape(N_KINDS, -1)
        .astype(float)
    )
    char_counts = sum_by_passage(
        class_counts[word_ids] for class_counts in class_counts_by_word
    )

    hashes = np.fromiter(
        (zlib.crc32(word.lower()) for word in as_bytes(vocabulary)), np.int64
    )[word_ids]
    word_features = np.hstack(
        [
            count_by_passage(
                np.digitize(lengths, WORD_LENGTH_EDGES)[word_ids],
                len(WORD_LENGTH_EDGES) + 1,
            ),
            count_by_passage(hashes % WORD_BUCKETS, WORD_BUCKETS),
            sum_by_passage(
                _repeated_ngram_mask(hashes, group_ids, n)
                for group_ids, n in (
                    (passage_indices, 1),
                    (passage_indices, 2),
                    (doc_indices, 4),
                )
            ),
        ]
    )
    passage_lengths = np.bincount(passage_indices, minlength=n_passages)[:, None]
    char_ratios = char_counts / np.maximum(char_counts.sum(axis=1, keepdims=True), 1)
    return (
        np.hstack(
            [
                np.sqrt(char_ratios),
                word_features / np.maximum(passage_lengths, 1),
                passage_lengths / passage_words,
            ]
        ),
        bag_sizes,
    )


def _repeated_ngram_mask(
    hashes: np.ndarray, group_ids: np.ndarray, n: int
) -> np.ndarray:
    """Return a boolean mask of the words that end an ``n``-gram already seen in the same group."""
    ends = np.flatnonzero(positions_within_runs(np.bincount(group_ids)) >= n - 1)
    keys = group_ids[ends].astype(np.uint64)
    for lag in range(n):
        keys = keys * HASH_MULTIPLIER + hashes[ends - lag].astype(np.uint64)
    is_repeat = np.zeros(len(hashes), bool)
    # Dictionary codes are assigned in order of first appearance.
    codes = pa.array(keys).dictionary_encode().indices.to_numpy()
    is_repeat[ends[1:]] = codes[1:] <= np.maximum.accumulate(codes)[:-1]
    return is_repeat


def initial_parameters(seed: int) -> Parameters:
    rng = np.random.default_rng(seed)
    return {
        "encoder": rng.normal(0, 0.3, (N_FEATURES, ENCODING_SIZE)),
        "encoder_bias": np.zeros(ENCODING_SIZE),
        "content": rng.normal(0, 0.3, (ENCODING_SIZE, ATTENTION_SIZE)),
        "gate": rng.normal(0, 0.3, (ENCODING_SIZE, ATTENTION_SIZE)),
        "attention": np.zeros(ATTENTION_SIZE),
        "output": np.zeros(ENCODING_SIZE),
        "output_bias": np.zeros(1),
    }


class _Activations(NamedTuple):
    encodings: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2


def _forward(
    parameters: Parameters, features: np.ndarray, bag_sizes: np.ndarray
) -> _Activations:
    bag_starts = lengths_to_offsets(bag_sizes)[:-1]
    encodings = np.tanh(features @ parameters["encoder"] + parameters["encoder_bias"])
    content = np.tanh(encodings @ parameters["content"])
    gate = _sigmoid(encodings @ parameters["gate"])
    attention_logits = (content * gate) @ parameters["attention"]
    attention = np.exp(
        attention_logits
        - np.repeat(np.maximum.reduceat(attention_logits, bag_starts), bag_sizes)
    )
    attention /= np.repeat(np.add.reduceat(attention, bag_starts), bag_sizes)
    pooled = np.add.reduceat(attention[:, None] * encodings, bag_starts)
    scores = _sigmoid(pooled @ parameters["output"] + parameters["output_bias"])
    return _Activations(encodings, content, gate, attention, pooled, scores)


def loss_gradient(
    parameters: Parameters,
    features: np.ndarray,
    bag_sizes: np.ndarray,
    labels: np.ndarray,
) -> Parameters:
    """Return the gradient of the mean bag-level cross-entropy loss with respect to each parameter."""
    encodings, content, gate, attention, pooled, scores = _forward(
        parameters, features, bag_sizes
    )
    output_weights = parameters["output"]
    errors = (scores - labels) / len(labels)
    weighted_errors = attention * np.repeat(errors, bag_sizes)
    grad_attention_logits = weighted_errors * (
        encodings @ output_weights - np.repeat(pooled @ output_weights, bag_sizes)
    )
    gated_grad = np.outer(grad_attention_logits, parameters["attention"]) * gate
    grad_content = gated_grad * (1 - content**2)
    grad_gate = gated_grad * content * (1 - gate)
    grad_encoding = (
        np.outer(weighted_errors, output_weights)
        + grad_content @ parameters["content"].T
        + grad_gate @ parameters["gate"].T
    )
    grad_encoding *= 1 - encodings**2
    return {
        "encoder": features.T @ grad_encoding,
        "encoder_bias": grad_encoding.sum(axis=0),
        "content": encodings.T @ grad_content,
        "gate": encodings.T @ grad_gate,
        "attention": grad_attention_logits @ (content * gate),
        "output": errors @ pooled,
        "output_bias": errors.sum(keepdims=True),
    }
