"""Detect and collapse periodic runs (tandem repeats): spans where a word sequence repeats consecutively.

Runs are detected by ``suffix_automaton``. The first half of a run of length ``n`` recurs later in the run, so every
word in it belongs to an ``n / 2``-gram that occurs at least twice. A vectorised prefilter flags those words and
the automaton scans only the contiguous flagged spans, with no false negatives. No shuffle is required.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.llm.batches import (
    map_texts,
    lengths_to_offsets,
    split_words,
    with_struct_fields,
)
from txnrisk.llm.shingle_sets import splitmix64
from txnrisk.llm.suffix_automaton import maximal_runs

MIN_RUN_WORDS = 12

RUN_FIELDS = ("start", "length", "period")
RESULT_SCHEMA = "n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"


def find_periodic_runs(
    docs: DataFrame, min_words: int = MIN_RUN_WORDS, text: str = "text"
) -> DataFrame:
    """Add ``n_words``, ``runs`` (``start``, ``length``, ``period``; sorted by start, then period) and ``collapsed``.

    Words are split on ASCII whitespace, compared exactly and indexed from 0. A run spans at least ``min_words``
    words and at least twice its smallest period, and cannot be extended in either direction. Runs may overlap.
    ``collapsed`` drops every word that falls after the first period of a run and joins the rest with single spaces.

    Null or empty text has no runs and collapses to an empty string. Texts are never truncated and are processed in
    O(n log n) time. All rows are preserved, including duplicates, as are input columns whose names do not clash
    with the new ones. Empty input returns an empty DataFrame.
    """
    if min_words < 2:
        raise ValueError("a run has at least two words")
    return with_struct_fields(
        docs,
        map_texts(
            text, partial(_find_and_collapse_runs, min_words=min_words), RESULT_SCHEMA
        ),
    )


def longest_run(runs: str = "runs") -> Column:
    """Return the longest run with ``exponent_milli`` (1000 * length // period) added, or null if there are no runs.

    Ties are broken by smallest start, then smallest period.
    """
    run = F.get(
        runs,
        F.array_position(
            F.col(runs)["length"], F.array_max(F.col(runs)["length"])
        ).cast("int")
        - 1,
    )
    return run.withField(
        "exponent_milli", F.call_function("div", 1000 * run["length"], run["period"])
    )


def _find_and_collapse_runs(texts: pa.Array, min_words: int) -> pa.StructArray:
    vocabulary, word_ids, n_words = split_words(texts)
    offsets = lengths_to_offsets(n_words)
    batch_runs = [
        (span_start + start, length, period)
        for span_start, span_stop in _find_candidate_spans(word_ids, n_words, min_words)
        for start, length, period in maximal_runs(
            word_ids[span_start:span_stop].tolist()
        )
        if length >= min_words
    ]
    starts, lengths, periods = np.array(batch_runs, np.int64).reshape(-1, 3).T
    run_offsets = np.searchsorted(starts, offsets)
    relative_starts = starts - np.repeat(offsets[:-1], np.diff(run_offsets))
    runs = pa.ListArray.from_arrays(
        run_offsets,
        pa.StructArray.from_arrays([relative_starts, lengths, periods], RUN_FIELDS),
    )

    retained_indices = np.flatnonzero(
        ~_coverage_mask(starts + periods, starts + lengths, len(word_ids))
    )
    retained_words = pa.ListArray.from_arrays(
        np.searchsorted(retained_indices, offsets),
        vocabulary.take(word_ids[retained_indices]),
    )
    collapsed = pc.binary_join(retained_words, pa.scalar(" ", vocabulary.type))
    return pa.StructArray.from_arrays(
        [n_words, runs, collapsed], ["n_words", "runs", "collapsed"]
    )


def _find_candidate_spans(
    word_ids: np.ndarray, n_words: np.ndarray, min_words: int
) -> list[list[int]]:
    """Return the start and stop of each span that may contain a run. Hash collisions can only widen a span."""
    ngram_size = -(-min_words // 2)
    doc_indices = np.repeat(np.arange(len(n_words), dtype=np.uint64), n_words)
    n_ngrams = max(len(word_ids) - ngram_size + 1, 0)
    hashes = doc_indices[:n_ngrams]
    codes = word_ids.astype(np.uint64)
    for shift in range(ngram_size):
        hashes = splitmix64(hashes) + codes[shift : shift + n_ngrams]
    _, inverse, counts = np.unique(hashes, return_inverse=True, return_counts=True)
    repeat_starts = np.flatnonzero(
        (counts[inverse] > 1)
        & (doc_indices[:n_ngrams] == doc_indices[ngram_size - 1 :])
    )

    span_labels = np.where(
        _coverage_mask(repeat_starts, repeat_starts + ngram_size, len(word_ids)),
        doc_indices.view(np.int64) + 1,
        0,
    )
    boundaries = np.flatnonzero(np.diff(span_labels, prepend=0, append=0))
    spans = np.column_stack([boundaries[:-1], boundaries[1:]])
    return spans[
        (span_labels[boundaries[:-1]] > 0) & (np.diff(boundaries) >= min_words)
    ].tolist()


def _coverage_mask(starts: np.ndarray, stops: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length ``size`` marking the positions covered by any [start, stop) range."""
    return (
        np.cumsum(
            np.bincount(starts, minlength=size + 1)
            - np.bincount(stops, minlength=size + 1)
        )[:size]
        > 0
    )
