"""Encode pre-tokenized texts, caching token ids so that repeated pieces are not re-encoded."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from txnrisk.llm.batches import binary_array

# About 800,000 words.
MAX_CACHE_BYTES = 32 << 20


class PieceCache:
    """Per-task cache mapping pieces to token ids. The cache is cleared when it exceeds ``max_bytes``.

    Pieces and ids are stored in two flat arrays, which use a fifth of the memory of a dict.
    """

    def __init__(self, max_bytes: int = MAX_CACHE_BYTES):
        self._max_bytes = max_bytes
        self._forget()

    def encode(
        self,
        data: np.ndarray,
        text_offsets: np.ndarray,
        piece_starts: np.ndarray,
        encode_pieces: Callable[[pa.Array], pa.ListArray],
    ) -> pa.ListArray:
        """Return each text's token ids. ``piece_starts`` must be ascending and include every text's start offset."""
        piece_offsets = np.append(piece_starts, len(data))
        pieces = binary_array(data, piece_offsets).dictionary_encode()
        cache_indices = self._entries_of(pieces.dictionary, encode_pieces)
        token_ids = self._ids.take(cache_indices).take(pieces.indices)
        return pa.ListArray.from_arrays(
            token_ids.offsets.take(np.searchsorted(piece_offsets, text_offsets)),
            token_ids.values,
        )

    def _entries_of(
        self, unique_pieces: pa.Array, encode_pieces: Callable[[pa.Array], pa.ListArray]
    ) -> np.ndarray:
        """Return the cache index of each piece, encoding and inserting any cache misses."""
        if self._pieces.nbytes + self._ids.nbytes > self._max_bytes:
            self._forget()
        matches = pc.index_in(self._pieces, unique_pieces)
        cache_indices = np.full(len(unique_pieces), -1)
        cache_indices[matches.drop_null().to_numpy()] = np.flatnonzero(
            matches.is_valid()
        )
        misses = unique_pieces.filter(cache_indices < 0)
        if len(misses):
            cache_indices[cache_indices < 0] = len(self._pieces) + np.arange(
                len(misses)
            )
            self._ids = pa.concat_arrays([self._ids, encode_pieces(misses)])
            self._pieces = pa.concat_arrays([self._pieces, misses])
        return cache_indices

    def _forget(self) -> None:
        self._pieces, self._ids = pa.array([], pa.large_binary()), pa.array(
            [], pa.list_(pa.int32())
        )
