"""Byte-pair encoding (BPE): merge the lowest-ranked adjacent pair, leftmost first, until no merges remain."""

from heapq import heapify, heappop, heappush

import numpy as np
import pandas as pd
import pyarrow as pa

from txnrisk.llm.batches import as_bytes, byte_view, lengths_to_offsets

# Pieces up to this length use the vectorised path, one merge each per pass. Longer ones would need too many passes.
MAX_SHORT_BYTES = 32

NO_RANK = 2**31 - 1


class PairMerger:
    """Encodes pre-tokenised pieces as token ids, where a token's id is its BPE rank."""

    def __init__(self, ranks: dict[bytes, int]):
        self._ranks = ranks
        self._byte_ids = np.array([ranks[bytes([value])] for value in range(256)])
        pairs = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self._pairs = pd.Index(list(pairs), np.int64)
        self._pair_ranks = np.array([*pairs.values(), NO_RANK])

    def encode(self, pieces: pa.Array) -> pa.ListArray:
        ranks = self._ranks
        use_scalar = np.array(
            [
                len(piece) > MAX_SHORT_BYTES or piece in ranks
                for piece in as_bytes(pieces)
            ],
            bool,
        )
        vectorised_ids = self._merge_side_by_side(pieces.filter(~use_scalar))
        scalar_ids = pa.array(
            [
                merge_pairs(piece, ranks)
                for piece in as_bytes(pieces.filter(use_scalar))
            ],
            vectorised_ids.type,
        )
        return pa.concat_arrays([vectorised_ids, scalar_ids]).take(
            np.argsort(np.argsort(use_scalar, kind="stable"))
        )

    def _merge_side_by_side(self, pieces: pa.Array) -> pa.ListArray:
        data, offsets = byte_view(pieces)
        # Append a sentinel to each piece to prevent merges across piece boundaries.
        ids = np.insert(self._byte_ids[data], offsets[1:], NO_RANK)
        sizes = np.diff(offsets) + 1
        pair_ranks = self._rank_of(ids, np.roll(ids, -1))
        while True:
            best_pairs = np.minimum.reduceat(
                pair_ranks << 32 | np.arange(len(ids)), lengths_to_offsets(sizes)[:-1]
            )
            can_merge = best_pairs >> 32 != NO_RANK
            if not can_merge.any():
                return pa.ListArray.from_arrays(
                    lengths_to_offsets(sizes - 1), ids[ids != NO_RANK].astype(np.int32)
                )
            positions = best_pairs[can_merge] & 0xFFFFFFFF
            ids[positions] = pair_ranks[positions]
            ids = np.delete(ids, positions + 1)
            pair_ranks = np.delete(pair_ranks, positions + 1)
            sizes = sizes - can_merge
            positions -= np.arange(len(positions))
            pair_ranks[positions - 1] = self._rank_of(
                ids[positions - 1], ids[positions]
            )
            pair_ranks[positions] = self._rank_of(ids[positions], ids[positions + 1])

    def _rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._pair_ranks[self._pairs.get_indexer(left << 32 | right)]


def merge_pairs(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Encode a single piece of any length as token ids, in O(n log n) steps for n bytes."""
    get_rank, size = ranks.get, len(piece)
    if piece in ranks:
        return [ranks[piece]]
    # Tokens are indexed by start offset. An end of 0 marks a token that has been merged into its predecessor.
    ends = list(range(1, size + 2))
    prev_starts = list(range(-1, size))
    heap = [
        (rank, offset, offset + 2)
        for offset in range(size - 1)
        if (rank := get_rank(piece[offset : offset + 2])) is not None
    ]
    heapify(heap)
    while heap:
        _, start, stop = heappop(heap)
        middle = ends[start]
        if not middle or ends[middle] != stop:
            continue
        ends[start], ends[middle], prev_starts[stop] = stop, 0, start
        if start and (rank := get_rank(piece[prev_starts[start] : stop])) is not None:
            heappush(heap, (rank, prev_starts[start], stop))
        if stop < size and (rank := get_rank(piece[start : ends[stop]])) is not None:
            heappush(heap, (rank, start, ends[stop]))
    return [ranks[piece[start:stop]] for start, stop in enumerate(ends[:size]) if stop]
