"""Test byte-level BPE, token files and token counts against the reference tokenizer libraries."""

import base64
import hashlib
import json
import zlib
from functools import cache
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import regex
import sentencepiece
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.builders import write_tables
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted,
    generate_prose,
    table,
)
from txnrisk.llm import jobs
from txnrisk.llm.batches import byte_view, iter_chunks
from txnrisk.llm.byte_bpe import decode_ids, encode_texts, load_codec
from txnrisk.llm.elias_fano import EliasFano
from txnrisk.llm.piece_cache import PieceCache
from txnrisk.llm.pretokenizer import build_pretokenizer
from txnrisk.llm.token_counts import count_tokens
from txnrisk.llm.token_files import Shard, read_token_files, write_token_files
from txnrisk.llm.vocabularies import LibraryTokenizer, get_vocabulary_path
from txnrisk.sources.workspace import Table

PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
RANKS = "byte_bpe_50k.tiktoken"
BYTES = "byte_bpe_50k.json"
WORDS = "word_bpe_49k.json"
PIECES = "piece_bpe_32k.model"
TEXTS = [
    *EDGE_CASE_TEXTS,
    generate_prose(1, 300),
    generate_prose(1, 300),
    generate_prose(2, 60_000),
]

FRAGMENTS = [
    *"'''stmdrvelAé日1٣.,!   \n\t\u00a0\u2003\u0301🙂",
    "<|endoftext|>",
    " the",
    "ll",
]
spliced_text = st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join)
tricky_texts = st.lists(spliced_text | st.text(), max_size=5)


@cache
def rank_library(name: str) -> tiktoken.Encoding:
    lines = map(bytes.split, Path(get_vocabulary_path(name)).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        name, pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@cache
def loaded(load, name: str):
    return load(get_vocabulary_path(name))


def reference_token_ids(name: str, text: str | None) -> list[int]:
    if name.endswith(".tiktoken"):
        return rank_library(name).encode_ordinary(text or "")
    if name.endswith(".model"):
        return loaded(sentencepiece.SentencePieceProcessor, name).encode(text or "")
    return (
        loaded(Tokenizer.from_file, name)
        .encode(text or "", add_special_tokens=False)
        .ids
    )


@settings(deadline=None, max_examples=300)
@given(st.lists(spliced_text, max_size=5))
def test_pretokenizer_matches_split_regex(texts):
    data, offsets = byte_view(pa.array(texts, pa.string()))
    boundaries = [*build_pretokenizer().piece_starts(data, offsets), len(data)]
    pieces = [
        data[start:stop].tobytes().decode() for start, stop in pairwise(boundaries)
    ]
    assert pieces == [piece for text in texts for piece in regex.findall(PATTERN, text)]


@pytest.mark.parametrize("name", [RANKS, "byte_bpe_multi_50k.tiktoken"])
@settings(deadline=None, max_examples=200)
@given(tricky_texts)
def test_token_ids_match_tiktoken_and_round_trip(name, texts):
    codec = loaded(load_codec, name)
    ids = codec.encode(pa.array(texts, pa.string())).field("ids")
    assert ids.to_pylist() == [reference_token_ids(name, text) for text in texts]
    assert codec.decode(ids).to_pylist() == [text.encode() for text in texts]


@pytest.mark.parametrize("name", [BYTES, WORDS, PIECES])
@settings(deadline=None, max_examples=200)
@given(tricky_texts)
def test_per_word_encoding_matches_full_text_encoding(name, texts):
    ids = loaded(LibraryTokenizer, name).encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [reference_token_ids(name, text) for text in texts]


def test_context_dependent_tokenizer_falls_back_to_full_text_encoding(tmp_path):
    config = json.loads(Path(get_vocabulary_path(BYTES)).read_bytes())
    config["pre_tokenizer"]["add_prefix_space"] = True
    path = tmp_path / "prefixed.json"
    path.write_text(json.dumps(config))
    expected = Tokenizer.from_file(str(path)).encode("one, two.").ids
    assert LibraryTokenizer(path).encode(pa.array(["one, two."])).to_pylist() == [
        expected
    ]


def test_piece_cache_resets_when_full():
    cache_misses = []

    def encode(pieces):
        cache_misses.extend(pieces)
        return pa.array(
            [list(piece) for piece in pieces.to_pylist()], pa.list_(pa.int32())
        )

    data, offsets = byte_view(pa.array(["abab"]))
    for max_bytes, expected_misses in ((10_000, 1), (1, 3)):
        piece_cache = PieceCache(max_bytes)
        for _ in range(2):
            assert piece_cache.encode(
                data, offsets, np.array([0, 2]), encode
            ).to_pylist() == [list(b"abab")]
        assert len(cache_misses) == expected_misses


def test_chunks_are_size_limited_without_splitting_texts():
    texts = pa.array(["skipped", "aa", "", "bb", "c" * 9, "d"])[1:]
    assert [texts[rows].to_pylist() for rows in iter_chunks(texts, 4)] == [
        ["aa", "", "bb"],
        ["c" * 9],
        ["d"],
    ]


def test_round_trip_job(spark, tmp_path):
    rows = collect_sorted(
        jobs.bpe_round_trip(
            spark, write_tables(tmp_path, documents=documents(spark, TEXTS))
        )
    )
    for row, text in zip(rows, TEXTS, strict=True):
        ids = reference_token_ids(RANKS, text)
        assert row.n_tokens == len(ids)
        assert (
            row.ids_sha256
            == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        )
        assert row.decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()


def test_encode_texts_returns_token_offsets_and_overwrites_conflicting_columns(spark):
    rows = [(0, "other", "x"), (1, "naïve 🙂 text", "x"), (1, "naïve 🙂 text", "x")]
    docs = table(spark, rows, "doc_id long, text string, ids string")
    _, row, duplicate = collect_sorted(
        encode_texts(docs.coalesce(1), get_vocabulary_path(RANKS))
    )
    data = row.text.encode()
    tokens = [data[start:stop] for start, stop in pairwise([*row.offsets, len(data)])]
    assert row == duplicate and tokens == rank_library(RANKS).decode_tokens_bytes(
        row.ids
    )
    assert encode_texts(docs.limit(0), get_vocabulary_path(RANKS)).isEmpty()


def test_invalid_ids_decode_to_null(spark):
    ids = [[31373], None, [], [1, 99_999], [None], [-1], [995]]
    ids_df = table(spark, enumerate(ids), "doc_id long, ids array<int>")
    decoded = [
        row.decoded
        for row in collect_sorted(decode_ids(ids_df, get_vocabulary_path(RANKS)))
    ]
    assert decoded == [b"hello", None, b"", None, None, None, b" world"]


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 50), max_size=300) | st.lists(st.integers(0, 2**64 - 1)),
    st.randoms(),
)
def test_elias_fano_select_returns_encoded_values(values, rng):
    values = sorted(values)
    sequence = EliasFano.from_buffer(
        EliasFano.encode(np.array(values, np.uint64)).to_bytes()
    )
    positions = rng.sample(range(len(values)), len(values))
    assert sequence.select(positions).tolist() == [values[i] for i in positions]


def test_elias_fano_encodes_offsets_in_near_optimal_space():
    lengths = np.random.default_rng(0).integers(1, 2_000, 50_000)
    lengths[777] = 20_000_000
    offsets = np.cumsum(lengths)
    sequence = EliasFano.encode(offsets)
    assert 8 * len(sequence.to_bytes()) / len(offsets) < np.log2(lengths.mean()) + 2.6
    assert (sequence.select(np.arange(len(offsets))) == offsets).all()
    with pytest.raises(IndexError):
        sequence.select([len(offsets)])
    with pytest.raises(ValueError, match="ascending"):
        EliasFano.encode([2, 1])


def test_token_files_store_all_documents_in_id_order(spark, tmp_path):
    rows = [
        *((40 - 7 * i, text) for i, text in enumerate(TEXTS)),
        (2**63 - 1, "last"),
        (-(2**63), "first"),
    ]
    rows += [(1, "tie b"), (1, "tie a"), (1, "tie a")]
    docs = table(spark, [*rows, (None, "no id")]).withColumn("ids", F.lit("clash"))
    write_token_files(
        docs, str(tmp_path), get_vocabulary_path(BYTES), end_id=70_000, shard_tokens=30
    )

    expected = [
        (doc_id, [*reference_token_ids(BYTES, text), 70_000])
        for doc_id, text in sorted(rows)
    ]
    stored_rows = collect_sorted(read_token_files(spark, str(tmp_path)), "start")
    assert [(row.doc_id, row.ids) for row in stored_rows] == expected
    assert [row.start for row in stored_rows] == [
        0,
        *accumulate(len(ids) for _, ids in expected),
    ][:-1]

    manifest = collect_sorted(spark.read.parquet(str(tmp_path / "manifest")), "start")
    shards = [
        Shard.from_buffer(np.memmap(tmp_path / "shards" / entry.file, mode="r"))
        for entry in manifest
    ]
    memmap_ids = [
        shard.document(i).tolist() for shard in shards for i in range(shard.n_documents)
    ]
    assert len(shards) > 2 and memmap_ids == [ids for _, ids in expected]


def test_shard_supports_full_int64_id_range_and_detects_truncation():
    data = Shard.of(
        0, [-(2**63), 2**63 - 1], [np.array([5, 0]), np.array([0])]
    ).to_bytes()
    assert Shard.from_buffer(data).doc_ids([1, 0]).tolist() == [2**63 - 1, -(2**63)]
    assert Shard.from_buffer(data).ids.itemsize == 2
    with pytest.raises(ValueError, match="complete"):
        Shard.from_buffer(data[:-1])


@pytest.mark.parametrize(
    "texts", [EDGE_CASE_TEXTS, []], ids=["odd texts", "empty table"]
)
def test_token_file_job(spark, tmp_path, texts):
    rows = collect_sorted(
        jobs.token_file_index(
            spark, write_tables(tmp_path, documents=documents(spark, texts))
        )
    )
    expected = [
        np.array([*reference_token_ids(BYTES, text), 0], "<u4") for text in texts
    ]
    assert [(row.n_tokens, row.ids_crc32) for row in rows] == [
        (len(ids), zlib.crc32(ids)) for ids in expected
    ]


@pytest.mark.parametrize("texts", [TEXTS, []], ids=["odd texts", "empty table"])
def test_token_count_job(spark, tmp_path, texts):
    rows = collect_sorted(
        jobs.token_counts(
            spark, write_tables(tmp_path, documents=documents(spark, texts))
        )
    )
    counts = [len(reference_token_ids(WORDS, text)) for text in texts]
    assert [row[1:] for row in rows] == [
        (len((t or "").encode()), n, n > 2048) for t, n in zip(texts, counts)
    ]


def test_only_distinct_misses_are_added_to_cache(spark, tmp_path, tiny_slices):
    def count_and_get_cache_stats(rows, name):
        docs = table(spark, rows).withColumn("n_tokens", F.lit(-1))
        results = collect_sorted(
            count_tokens(docs, get_vocabulary_path(name), str(tmp_path))
        )
        assert [row.n_tokens for row in results] == [
            len(reference_token_ids(name, text)) for _, text in rows
        ]
        return [row.was_cached for row in results], Table(
            spark, str(tmp_path)
        ).read().count()

    duplicates = [
        (0, "one two"),
        *((doc_id, "one two") for doc_id in range(60)),
        (60, " one \n two\t"),
    ]
    next_batch = [(1, "one  two"), (2, "three")]
    assert count_and_get_cache_stats(duplicates, WORDS) == ([False] * 62, 1)
    assert count_and_get_cache_stats(next_batch, WORDS) == ([True, False], 2)
    assert count_and_get_cache_stats([(0, "one two"), *next_batch], BYTES) == (
        [False] * 3,
        5,
    )
    assert count_and_get_cache_stats(next_batch, WORDS) == ([True, True], 5)


def test_cache_compaction_preserves_counts_from_all_runs(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("txnrisk.sources.workspace.MAX_PARTS", 2)
    texts = ["one", "one two", "one two three"]
    for text in texts:
        count_tokens(
            documents(spark, [text]), get_vocabulary_path(PIECES), str(tmp_path)
        )
    assert (
        len(
            {
                Path(path).parent
                for path in Table(spark, str(tmp_path)).scan().inputFiles()
            }
        )
        <= 2
    )
    results = collect_sorted(
        count_tokens(
            documents(spark, texts), get_vocabulary_path(PIECES), str(tmp_path)
        )
    )
    assert [(row.n_tokens, row.was_cached) for row in results] == [
        (len(reference_token_ids(PIECES, t)), True) for t in texts
    ]


def test_counts_tokens_for_row_with_null_id(spark, tmp_path):
    counts_df = count_tokens(
        table(spark, [(None, "one two")]), get_vocabulary_path(PIECES), str(tmp_path)
    )
    assert counts_df.collect() == [
        (None, 7, len(reference_token_ids(PIECES, "one two")), False)
    ]
