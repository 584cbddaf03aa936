"""Word-level language identification with a linear-chain conditional random field (Lafferty et al., 2001).

Word features are prefixes, suffixes, character n-grams and entries in a lexicon of frequent words. Learned
transition weights let an ambiguous word take the language of its context while still detecting real
code-switching. Per-word marginal probabilities are computed with the forward-backward algorithm.
"""

from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.llm.batches import (
    byte_view,
    code_points,
    map_texts,
    lengths_to_offsets,
    positions_within_runs,
    split_words,
    with_struct_fields,
)
from txnrisk.llm.fitting import (
    Parameters,
    join_sample_texts,
    minimise,
    stratified_sample,
    sum_over_chunks,
    training_chunks,
)
from txnrisk.llm.saved_models import Arrays
from txnrisk.sources.scratch import stage

UNDETERMINED = "und"

HASH_BITS = 16
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
MAX_AFFIX = 4
MAX_NGRAM = 3

# Words per training chain, and the length range of the monolingual runs that chains are built from.
CHAIN_WORDS = 100
RUN_WORDS = (1, 40)

# Prediction holds several values per word and language, so the chunk size is this divided by the language count.
CHUNK_BYTES = 6 << 20

PREDICTION_SCHEMA = "lang_pred string, score double, spans array<struct<first_word: long, n_words: long, lang: string>>"


@dataclass(frozen=True)
class LanguageModel:
    """CRF model. ``emissions`` has one row of feature weights per language; ``transitions[a, b]`` scores b after a."""

    languages: list[str]
    lexicon: pa.Array
    emissions: np.ndarray
    transitions: np.ndarray

    def predict(self, texts: pa.Array) -> pa.StructArray:
        vocabulary, word_ids, lengths = split_words(texts)
        scores = _WordFeatures(_lowercase_letters(vocabulary), self.lexicon).scores(
            self.emissions
        )
        marginals = ChainBatch(lengths).marginals(
            _potentials(scores)[word_ids], np.exp(self.transitions)
        )

        doc_indices = np.repeat(np.arange(len(texts)), lengths)
        has_letter = np.array(pc.match_substring_regex(vocabulary, r"\pL"))[word_ids]
        votes = np.column_stack(
            [
                np.bincount(doc_indices, column * has_letter, len(texts))
                for column in marginals.T
            ]
        )
        totals = votes.sum(axis=1)
        language_names = pa.array(self.languages)
        predictions = pc.if_else(
            totals > 0, language_names.take(votes.argmax(axis=1)), UNDETERMINED
        )
        vote_shares = (votes.max(axis=1) / np.where(totals > 0, totals, 1)).round(9)
        spans = _build_spans(marginals.argmax(axis=1), lengths, language_names)
        return pa.StructArray.from_arrays(
            [predictions, vote_shares, spans], ["lang_pred", "score", "spans"]
        )

    def to_arrays(self) -> Arrays:
        return {
            "languages": np.array(self.languages, str),
            "lexicon": np.array(self.lexicon.to_pylist(), str),
            "emissions": self.emissions,
            "transitions": self.transitions,
        }

    @classmethod
    def from_arrays(cls, arrays: Arrays) -> Self:
        lexicon = pa.array(arrays["lexicon"].tolist(), pa.string())
        return cls(
            arrays["languages"].tolist(),
            lexicon,
            arrays["emissions"],
            arrays["transitions"],
        )


def identify_languages(
    docs: DataFrame, model: LanguageModel | None, text_col: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` (the dominant language), ``score`` (its expected share of the words) and ``spans``.

    ``spans`` lists monolingual runs, using zero-based indices of words split on ASCII whitespace. Only the text
    column is read, without truncation. Null texts and texts without letters get ``und`` with score 0, as do all
    texts if ``model`` is None. Ties are broken by language name. All rows are preserved, including duplicates,
    as are all columns whose names do not collide with the new ones. Empty input gives empty output.
    """
    if model is None:
        default_json = F.lit(
            f'{{"lang_pred": "{UNDETERMINED}", "score": 0, "spans": []}}'
        )
        return with_struct_fields(docs, F.from_json(default_json, PREDICTION_SCHEMA))
    return with_struct_fields(
        docs,
        map_texts(
            text_col,
            model.predict,
            PREDICTION_SCHEMA,
            CHUNK_BYTES // max(4, len(model.languages)),
        ),
    )


def fit_language_model(
    docs: DataFrame,
    max_documents: int = 1_000,
    lexicon_size: int = 2_000,
    steps: int = 40,
    l2_penalty: float = 10.0,
    seed: int = 0,
) -> LanguageModel | None:
    """Fit a model on ``docs`` (``doc_id``, ``text``, ``lang``), ignoring rows with a null in those columns.

    Trains on the full text of at most ``max_documents`` documents, sampled evenly across languages. Words inherit
    their document's label, and runs of words are shuffled into code-switched chains. Training maximises the
    chains' conditional likelihood with L2 regularisation. Returns None if no sampled text contains a letter.
    """
    labels = docs.select("doc_id", F.col("lang").alias("label")).dropna()
    sample = join_sample_texts(
        docs, stratified_sample(labels, "doc_id", max_documents, stratum="label")
    )
    sample = stage(sample.filter(F.col("text").rlike(r"\p{L}")))
    languages = sorted(row.label for row in sample.select("label").distinct().collect())
    if not languages:
        return None
    lexicon = _most_frequent_words(sample, lexicon_size)
    build_chains = partial(
        _LabelledChains.of, languages=languages, lexicon=lexicon, seed=seed
    )
    with training_chunks(sample, max_documents, build_chains) as chains:

        def compute_gradient(params: Parameters) -> Parameters:
            # The weights are sent to every task on each step, and half precision is enough for the gradient.
            task_params = params | {"emissions": params["emissions"].astype(np.float16)}
            gradients = sum_over_chunks(
                chains, lambda chunk: chunk.gradient(task_params)
            )
            return {
                name: gradients[name] + penalty * params[name]
                for name, penalty in (("emissions", l2_penalty), ("transitions", 1))
            }

        transition_counts = sum_over_chunks(
            chains, lambda chunk: {"moves": chunk.true_moves()}
        )["moves"]
        emissions = np.zeros((len(languages), 2**HASH_BITS + len(lexicon)))
        initial_params = {
            "emissions": emissions,
            "transitions": np.log(_normalise_rows(transition_counts + 1)),
        }
        return LanguageModel(
            languages,
            lexicon,
            **minimise(compute_gradient, initial_params, steps, rate=0.1),
        )


class ChainBatch:
    """Vectorised forward-backward over a batch of concatenated chains.

    Words are grouped by position, longest chain first, so each time step is a single matrix product
    across all chains and variable-length chains need no padding.
    """

    def __init__(self, lengths: np.ndarray):
        positions = positions_within_runs(lengths)
        step_offsets = lengths_to_offsets(np.bincount(positions))
        length_ranks = np.argsort(np.argsort(-lengths, kind="stable"))
        self._slots = step_offsets[positions] + np.repeat(length_ranks, lengths)
        self._steps = step_offsets
        self.followers = np.flatnonzero(positions)

    def marginals(
        self, potentials: np.ndarray, transition_potentials: np.ndarray
    ) -> np.ndarray:
        """Return each word's label probabilities, given exponentiated word scores and transition weights."""
        forward, backward = self._messages(potentials, transition_potentials)
        return _normalise_rows(forward * backward)

    def expectations(
        self, potentials: np.ndarray, transition_potentials: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ``marginals`` and the expected transition count for each pair of labels."""
        forward, backward = self._messages(potentials, transition_potentials)
        left = forward[self.followers - 1]
        right = (potentials * backward)[self.followers]
        left /= ((left @ transition_potentials) * right).sum(axis=1, keepdims=True)
        return _normalise_rows(forward * backward), transition_potentials * (
            left.T @ right
        )

    def _messages(
        self, potentials: np.ndarray, transition_potentials: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        evidence = np.empty_like(potentials)
        evidence[self._slots] = potentials
        forward = evidence.copy()
        backward = np.ones_like(evidence)
        step_offsets = self._steps.tolist()
        for (prev_start, _), (start, stop) in pairwise(pairwise(step_offsets)):
            forward[start:stop] *= _normalise_rows(
                forward[prev_start : prev_start + stop - start] @ transition_potentials
            )
        for (stop, start), (_, prev_start) in pairwise(
            pairwise(reversed(step_offsets))
        ):
            message = (
                evidence[start:stop] * backward[start:stop]
            ) @ transition_potentials.T
            backward[prev_start : prev_start + stop - start] = _normalise_rows(message)
        return forward.take(self._slots, axis=0), backward.take(self._slots, axis=0)


class _WordFeatures:
    """Sparse feature matrix with one row per distinct word: hashed n-grams and affixes, then lexicon entries."""

    def __init__(self, words: pa.Array, lexicon: pa.Array):
        codepoints = code_points(byte_view(words)[0])
        lengths = pc.utf8_length(words).to_numpy()
        word_ids = np.repeat(np.arange(len(words)), lengths)
        positions = positions_within_runs(lengths)
        remaining = lengths[word_ids] - positions
        lexicon_indices = pc.index_in(words, lexicon).fill_null(-1).to_numpy()
        rows = [np.flatnonzero(lexicon_indices >= 0)]
        columns = [lexicon_indices[lexicon_indices >= 0] + 2**HASH_BITS]
        ngram_hashes = np.zeros(len(codepoints), np.uint64)
        for n in range(1, MAX_AFFIX + 1):
            ngram_hashes = (ngram_hashes + np.roll(codepoints, 1 - n)) * HASH_MULTIPLIER
            in_bounds = remaining >= n
            is_prefix = in_bounds & (positions == 0)
            is_suffix = remaining == n
            is_ngram = in_bounds & (n <= MAX_NGRAM)
            for template, indices in enumerate(
                map(np.flatnonzero, (is_prefix, is_suffix, is_ngram))
            ):
                rows.append(word_ids[indices])
                columns.append(
                    (
                        ((ngram_hashes[indices] + template) * HASH_MULTIPLIER)
                        >> (64 - HASH_BITS)
                    ).astype(np.int64)
                )
        self._rows, self._columns = (
            np.concatenate(parts, dtype=np.int32) for parts in (rows, columns)
        )
        self.n_words = len(words)
        self.n_features = 2**HASH_BITS + len(lexicon)

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Sum each word's feature weights for each language."""
        return np.column_stack(
            [
                np.bincount(self._rows, row[self._columns], self.n_words)
                for row in weights
            ]
        )

    def totals(self, word_ids: np.ndarray, values: np.ndarray) -> np.ndarray:
        """For each language and feature, sum ``values`` over the word occurrences that have the feature."""
        word_totals = (
            np.bincount(word_ids, column, self.n_words) for column in values.T
        )
        return np.array(
            [
                np.bincount(self._columns, column[self._rows], self.n_features)
                for column in word_totals
            ]
        )


class _LabelledChains(NamedTuple):
    """Training chains built from a batch of documents. ``truth`` holds each word's one-hot language label."""

    features: _WordFeatures
    words: np.ndarray
    truth: np.ndarray
    chains: ChainBatch

    @classmethod
    def of(
        cls,
        texts: pa.Array,
        labels: list[str],
        languages: list[str],
        lexicon: pa.Array,
        seed: int,
    ) -> Self:
        vocabulary, word_ids, lengths = split_words(texts)
        order = _shuffled_runs(len(word_ids), np.random.default_rng(seed))
        one_hot_labels = np.eye(len(languages), dtype=np.int8)[
            np.repeat(list(map(languages.index, labels)), lengths)[order]
        ]
        chains = ChainBatch(np.bincount(np.arange(len(word_ids)) // CHAIN_WORDS))
        return cls(
            _WordFeatures(_lowercase_letters(vocabulary), lexicon),
            word_ids[order],
            one_hot_labels,
            chains,
        )

    def true_moves(self) -> np.ndarray:
        return (
            self.truth[self.chains.followers - 1].T.astype(float)
            @ self.truth[self.chains.followers]
        )

    def gradient(self, params: Parameters) -> Parameters:
        """Compute the gradient of the chains' negative log-likelihood."""
        potentials = _potentials(
            self.features.scores(params["emissions"].astype(float))
        )[self.words]
        marginals, expected_transitions = self.chains.expectations(
            potentials, np.exp(params["transitions"])
        )
        emission_gradient = self.features.totals(self.words, marginals - self.truth)
        return {
            "emissions": emission_gradient,
            "transitions": expected_transitions - self.true_moves(),
        }


def _lowercase_letters(words: pa.Array) -> pa.Array:
    return pc.utf8_lower(pc.replace_substring_regex(words, r"[^\pL\pM]+", ""))


def _potentials(scores: np.ndarray) -> np.ndarray:
    return np.exp(scores - scores.max(axis=1, keepdims=True))


def _normalise_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.einsum("ij->i", matrix)[:, None]


def _most_frequent_words(sample: DataFrame, top_n: int) -> pa.Array:
    def tokenise(texts: pa.Array) -> pa.Array:
        vocabulary, word_ids, lengths = split_words(texts)
        return pa.ListArray.from_arrays(
            lengths_to_offsets(lengths), _lowercase_letters(vocabulary).take(word_ids)
        )

    tokenised = sample.select(
        map_texts("text", tokenise, "array<string>").alias("words")
    )
    word_counts = (
        tokenised.select(F.explode("words").alias("word"))
        .filter("word != ''")
        .groupBy("word")
        .count()
    )
    return pa.array(
        [
            row.word
            for row in word_counts.orderBy(F.desc("count"), "word")
            .limit(top_n)
            .collect()
        ],
        pa.string(),
    )


def _shuffled_runs(n_words: int, rng: np.random.Generator) -> np.ndarray:
    """Return a permutation of word indices that shuffles contiguous runs of random length."""
    run_ids = np.repeat(
        rng.permutation(n_words), rng.integers(*RUN_WORDS, n_words, endpoint=True)
    )[:n_words]
    return np.argsort(run_ids, kind="stable")


def _build_spans(
    labels: np.ndarray, lengths: np.ndarray, language_names: pa.Array
) -> pa.ListArray:
    positions = positions_within_runs(lengths)
    starts = np.flatnonzero((positions == 0) | (labels != np.roll(labels, 1)))
    fields = [
        positions[starts],
        np.diff(starts, append=len(labels)),
        language_names.take(labels[starts]),
    ]
    spans = pa.StructArray.from_arrays(fields, ["first_word", "n_words", "lang"])
    return pa.ListArray.from_arrays(
        np.searchsorted(starts, lengths_to_offsets(lengths)), spans
    )
