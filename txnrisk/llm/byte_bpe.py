"""Byte-level BPE from a ranks file: encode text to token IDs and byte offsets, and decode IDs back to bytes."""

import base64
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.llm.batches import (
    binary_array,
    byte_view,
    map_texts,
    lengths_to_offsets,
    with_struct_fields,
)
from txnrisk.llm.pair_merging import PairMerger
from txnrisk.llm.piece_cache import PieceCache
from txnrisk.llm.pretokenizer import Pretokenizer, build_pretokenizer

ENCODED_SCHEMA = "ids array<int>, offsets array<int>"


def encode_texts(
    docs_df: DataFrame, ranks_path: str, text_column: str = "text"
) -> DataFrame:
    """Add ``ids`` (token IDs for the full text) and ``offsets`` (each token's starting UTF-8 byte offset).

    No special tokens are used, and null or empty text produces no tokens. All rows are preserved, including
    duplicates. Existing columns are preserved unless named ``ids`` or ``offsets``. Empty input yields empty output.
    """
    return with_struct_fields(
        docs_df, map_texts(text_column, load_codec(ranks_path).encode, ENCODED_SCHEMA)
    )


def decode_ids(df: DataFrame, ranks_path: str, ids_column: str = "ids") -> DataFrame:
    """Decode token IDs into a binary ``decoded`` column, which is null if the list is null or has an unknown ID."""
    codec = load_codec(ranks_path)

    def decode(id_lists: pa.Array) -> pa.Array:
        return codec.decode(id_lists)

    return df.withColumn("decoded", F.arrow_udf(decode, "binary")(ids_column))


def encode_and_decode(
    docs_df: DataFrame, ranks_path: str, text_column: str = "text"
) -> DataFrame:
    """Combine ``encode_texts`` and ``decode_ids`` in one UDF to avoid serializing the IDs back to Python."""
    codec = load_codec(ranks_path)

    def round_trip(texts: pa.Array) -> pa.Array:
        ids, offsets = codec.encode(texts).flatten()
        return pa.StructArray.from_arrays(
            [ids, offsets, codec.decode(ids)], ["ids", "offsets", "decoded"]
        )

    return with_struct_fields(
        docs_df, map_texts(text_column, round_trip, f"{ENCODED_SCHEMA}, decoded binary")
    )


class BpeCodec:
    """BPE encoder and decoder for Arrow arrays. A token's ID is its rank, and lower ranks merge first."""

    def __init__(self, ranks: dict[bytes, int], pretokenizer: Pretokenizer):
        self._merger = PairMerger(ranks)
        self._merged = PieceCache()
        self._pretokenizer = pretokenizer
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            map(tokens_by_rank.get, range(max(tokens_by_rank) + 1)), pa.large_binary()
        )
        self._token_lengths = np.diff(byte_view(self._tokens)[1])

    def encode(self, texts: pa.Array) -> pa.StructArray:
        data, text_offsets = byte_view(texts)
        piece_starts = self._pretokenizer.piece_starts(data, text_offsets)
        ids = self._merged.encode(data, text_offsets, piece_starts, self._merger.encode)
        token_starts = lengths_to_offsets(
            self._token_lengths.take(ids.values.to_numpy())
        )[:-1]
        token_starts -= np.repeat(text_offsets[:-1], ids.value_lengths().to_numpy())
        offsets = pa.ListArray.from_arrays(ids.offsets, token_starts.astype(np.int32))
        return pa.StructArray.from_arrays([ids, offsets], ["ids", "offsets"])

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        tokens = self._tokens.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self._tokens)))
        )
        list_offsets = lengths_to_offsets(
            id_lists.value_lengths().fill_null(0).to_numpy()
        )
        data, token_offsets = byte_view(tokens)
        is_decodable = np.array(id_lists.is_valid())
        is_decodable[
            np.searchsorted(list_offsets, np.flatnonzero(tokens.is_null()), "right") - 1
        ] = False
        return pc.if_else(
            is_decodable,
            binary_array(data, token_offsets[list_offsets]).cast(pa.binary()),
            None,
        )


def load_codec(ranks_path: str) -> BpeCodec:
    """Load a codec from a file with one base64-encoded token and its rank per line."""
    fields = Path(ranks_path).read_bytes().split()
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in zip(fields[::2], fields[1::2], strict=True)
    }
    if any(bytes([value]) not in ranks for value in range(256)):
        raise ValueError(f"{ranks_path} does not rank every single byte")
    return BpeCodec(ranks, build_pretokenizer())
