"""Build the set of distinct word shingles for each text in a batch, stored in one flat integer array.

Words are split on ASCII whitespace, and A-Z is lowercased. A text shorter than the shingle size yields a single
shingle, and a text with no words yields none.
"""

from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh64_intdigest

from txnrisk.llm.batches import (
    as_bytes,
    lengths_to_offsets,
    positions_within_runs,
    split_words,
)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash each uint64 value with SplitMix64 (Steele et al., 2014), a bijection with no collisions."""
    values = values + 0x9E3779B97F4A7C15
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


class ShingleSets(NamedTuple):
    """Shingle sets concatenated in ``members``, each sorted ascending, with their lengths in ``sizes``."""

    members: np.ndarray
    sizes: np.ndarray

    @classmethod
    def hashed(cls, texts: pa.Array, shingle_words: int) -> Self:
        """Encode shingles as 64-bit hashes that are stable across tasks."""
        vocabulary, columns, counts = _shingles(texts, shingle_words)
        word_hashes = np.array(
            [0, *map(xxh64_intdigest, as_bytes(vocabulary))], np.uint64
        )
        hashes = np.zeros(counts.sum(), np.uint64)
        for column in columns:
            hashes = splitmix64(hashes + word_hashes[column])
        return cls._distinct(hashes, counts)

    @classmethod
    def numbered(cls, texts: pa.Array, shingle_words: int) -> Self:
        """Encode shingles as collision-free, zero-based ids. The ids are only valid within this batch."""
        vocabulary, columns, counts = _shingles(texts, shingle_words)
        shingle_ids = columns[0]
        for column in columns[1:]:
            composite_keys = (
                shingle_ids.astype(np.int64) * (len(vocabulary) + 1) + column
            )
            shingle_ids = np.unique(composite_keys, return_inverse=True)[1]
        return cls._distinct(shingle_ids, counts)

    @classmethod
    def _distinct(cls, shingles: np.ndarray, counts: np.ndarray) -> Self:
        with_duplicates = cls(shingles, counts)
        for text_shingles in with_duplicates.split():
            text_shingles.sort()
        set_indices = with_duplicates.owners()
        is_first = np.ones(len(shingles), bool)
        is_first[1:] = (shingles[1:] != shingles[:-1]) | (
            set_indices[1:] != set_indices[:-1]
        )
        return cls(
            shingles[is_first],
            np.bincount(set_indices[is_first], minlength=len(counts)),
        )

    def owners(self) -> np.ndarray:
        """Return the index of the set that each member belongs to."""
        return np.repeat(np.arange(len(self.sizes)), self.sizes)

    def split(self) -> list[np.ndarray]:
        return [
            self.members[start:stop]
            for start, stop in pairwise(lengths_to_offsets(self.sizes).tolist())
        ]


def _shingles(
    texts: pa.Array, shingle_words: int
) -> tuple[pa.Array, list[np.ndarray], np.ndarray]:
    """Return the vocabulary, one array of word ids per shingle position, and each text's shingle count.

    Word ids start at 1, with 0 reserved for padding.
    """
    vocabulary, word_ids, n_words = split_words(pc.ascii_lower(texts))
    counts = np.where(n_words > 0, np.maximum(n_words - shingle_words + 1, 1), 0)
    starts = np.repeat(
        lengths_to_offsets(n_words)[:-1], counts
    ) + positions_within_runs(counts)
    columns = [
        np.where(
            np.repeat(n_words > shift, counts),
            word_ids.take(starts + shift, mode="clip") + 1,
            0,
        )
        for shift in range(shingle_words)
    ]
    return vocabulary, columns, counts
