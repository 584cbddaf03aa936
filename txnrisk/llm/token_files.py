"""Store a tokenised corpus as binary shards that a training data loader can memory-map.

``shards/`` holds the shard files. Each contains a header, the token ids of consecutive documents as one
little-endian array (uint16 if all ids fit, otherwise uint32), the document offsets into that array, the
``doc_id`` values, and a trailing newline. Offsets and ``doc_id`` values are Elias-Fano encoded to avoid a table
of 64-bit offsets. ``manifest/`` is written last and records the global token offset of each shard.
"""

import struct
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.llm.batches import (
    binary_array,
    iter_chunks,
    lengths_to_offsets,
    sanitize_text,
)
from txnrisk.llm.elias_fano import EliasFano
from txnrisk.llm.vocabularies import LibraryTokenizer
from txnrisk.operators.ordered import with_running_aggregates
from txnrisk.sources.scratch import stage

MAGIC = b"TOKENEF1"

# Magic, shard number, first doc_id, token count, document count, bytes per token, and the two index sizes in bytes.
HEADER = "<8sqqqIIII"

SHARD_TOKENS = 1 << 24
DOCUMENTS_PER_BATCH = 1_024

# Each broadcast manifest row is two longs, so this limit is about 64 MB.
MAX_BROADCAST_SHARDS = 4_000_000


class Shard(NamedTuple):
    """The contents of one shard file. Shard numbers increase with ``doc_id``."""

    number: int
    first_doc_id: int
    ids: np.ndarray
    boundaries: EliasFano
    id_distances: EliasFano

    @classmethod
    def of(
        cls, number: int, doc_ids: Sequence[int], documents: Sequence[np.ndarray]
    ) -> Self:
        fits_uint16 = all(document.max(initial=0) < 1 << 16 for document in documents)
        ids = np.concatenate(
            documents, dtype="<u2" if fits_uint16 else "<u4", casting="unsafe"
        )
        unsigned_doc_ids = np.array(doc_ids, np.int64).view(np.uint64)
        boundaries = EliasFano.encode(
            lengths_to_offsets([len(document) for document in documents])
        )
        return cls(
            number,
            doc_ids[0],
            ids,
            boundaries,
            EliasFano.encode(unsigned_doc_ids - unsigned_doc_ids[0]),
        )

    @classmethod
    def from_buffer(cls, buffer) -> Self:
        """Load a shard as a zero-copy view of a file's bytes or memory map."""
        magic, number, first_doc_id, n_tokens, _, itemsize, *index_sizes = (
            struct.unpack_from(HEADER, buffer)
        )
        section_ends = np.cumsum(
            [struct.calcsize(HEADER), n_tokens * itemsize, *index_sizes]
        )
        if magic != MAGIC or len(buffer) < section_ends[-1]:
            raise ValueError("not a complete token file")
        _, ids, *indexes, _ = np.split(np.frombuffer(buffer, np.uint8), section_ends)
        return cls(
            number,
            first_doc_id,
            ids.view(f"<u{itemsize}"),
            *map(EliasFano.from_buffer, indexes),
        )

    def to_bytes(self) -> bytes:
        indexes = [self.boundaries.to_bytes(), self.id_distances.to_bytes()]
        sizes = len(self.ids), self.n_documents, self.ids.itemsize, *map(len, indexes)
        return b"".join(
            [
                struct.pack(HEADER, MAGIC, self.number, self.first_doc_id, *sizes),
                self.ids,
                *indexes,
            ]
        )

    @property
    def n_documents(self) -> int:
        return self.id_distances.size

    def doc_ids(self, positions) -> np.ndarray:
        return self.id_distances.select(positions).view(np.int64) + self.first_doc_id

    def document(self, position: int) -> np.ndarray:
        """Return the token ids of the document at ``position`` in the shard."""
        start, stop = self.boundaries.select([position, position + 1])
        return self.ids[start:stop]


def write_token_files(
    docs: DataFrame,
    output_dir: str,
    tokenizer_path: str,
    end_id: int = 0,
    shard_tokens: int = SHARD_TOKENS,
) -> None:
    """Tokenise ``docs`` (``doc_id``, ``text``) and write them to a new ``output_dir`` in ascending ``doc_id`` order.

    ``end_id`` is appended to every document, so a null or empty text yields only that token. A shard rolls
    over after the document that brings it to ``shard_tokens``, so documents never span shards. Rows with
    duplicate ``doc_id`` values are all written, sorted by text. Rows with a null ``doc_id`` cannot be ordered
    and are dropped. Empty input produces an empty corpus, and other columns are ignored.
    """
    tokenizer = LibraryTokenizer(tokenizer_path)

    def serialize_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = _group_into_shards(
            _encode_documents(batches, tokenizer, end_id), shard_tokens
        )
        for shard_number, group in enumerate(
            groups, TaskContext.get().partitionId() << 32
        ):
            content = np.frombuffer(
                Shard.of(shard_number, *zip(*group)).to_bytes(), np.uint8
            )
            yield pa.record_batch(
                {
                    "content": binary_array(
                        content, lengths_to_offsets([len(content)])
                    ).cast(pa.binary())
                }
            )

    texts = docs.select(
        F.col("doc_id").cast("long"), sanitize_text("text").alias("text")
    ).dropna(subset="doc_id")
    sorted_texts = texts.repartitionByRange("doc_id").sortWithinPartitions(
        "doc_id", "text"
    )
    shards = sorted_texts.mapInArrow(serialize_shards, "content binary")
    # The text sink copies bytes unchanged, and its commit protocol discards the output of failed task attempts.
    writer = shards.select(F.col("content").cast("string")).write.option(
        "maxRecordsPerFile", 1
    )
    writer.text(f"{output_dir}/shards", compression="none", lineSep="\n")
    _build_manifest(_read_shard_files(docs.sparkSession, output_dir)).write.parquet(
        f"{output_dir}/manifest"
    )


def read_token_files(
    spark: SparkSession, corpus_dir: str, packed: bool = False
) -> DataFrame:
    """Read (``doc_id``, ``start``, ``n_tokens``, ``ids``) per document, where ``start`` is its global token offset.

    ``ids`` is an array, or a binary value of little-endian 32-bit integers if ``packed`` is true.
    """

    def deserialize_shards(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch["content"]:
                yield from _iter_document_batches(
                    Shard.from_buffer(content.as_buffer()), packed
                )

    schema = f"shard long, doc_id long, offset long, n_tokens long, ids {'binary' if packed else 'array<int>'}"
    manifest = spark.read.parquet(f"{corpus_dir}/manifest").select("shard", "start")
    if manifest.count() <= MAX_BROADCAST_SHARDS:
        manifest = F.broadcast(manifest)
    docs = (
        _read_shard_files(spark, corpus_dir)
        .select("content")
        .mapInArrow(deserialize_shards, schema)
        .join(manifest, "shard")
    )
    return docs.select(
        "doc_id", (F.col("start") + F.col("offset")).alias("start"), "n_tokens", "ids"
    )


def _encode_documents(
    batches: Iterable[pa.RecordBatch], tokenizer: LibraryTokenizer, end_id: int
) -> Iterator[tuple[int, np.ndarray]]:
    for batch in batches:
        for chunk in iter_chunks(batch["text"]):
            encoded = tokenizer.encode(batch["text"][chunk])
            lengths = encoded.value_lengths().to_numpy()
            ids = np.insert(encoded.flatten().to_numpy(), np.cumsum(lengths), end_id)
            ids = ids.astype(np.min_scalar_type(ids.max()))
            # Arrow's memory pool would otherwise retain the chunk's freed buffers, which the shard cannot reuse.
            pa.default_memory_pool().release_unused()
            yield from zip(
                batch["doc_id"][chunk].to_pylist(),
                np.split(ids, np.cumsum(lengths + 1)),
            )


def _group_into_shards(
    documents: Iterable[tuple[int, np.ndarray]], shard_tokens: int
) -> Iterator[list]:
    group, n_tokens = [], 0
    for doc_id, ids in documents:
        group.append((doc_id, ids))
        n_tokens += len(ids)
        if n_tokens >= shard_tokens:
            yield group
            group, n_tokens = [], 0
    if group:
        yield group


def _iter_document_batches(shard: Shard, packed: bool) -> Iterator[pa.RecordBatch]:
    for batch_start in range(0, shard.n_documents, DOCUMENTS_PER_BATCH):
        positions = np.arange(
            batch_start, min(batch_start + DOCUMENTS_PER_BATCH, shard.n_documents) + 1
        )
        offsets = shard.boundaries.select(positions).astype(np.int64)
        ids = shard.ids[offsets[0] : offsets[-1]].astype("<i4")
        bounds = offsets - offsets[0]
        ids_column = (
            binary_array(ids, 4 * bounds).cast(pa.binary())
            if packed
            else pa.ListArray.from_arrays(bounds, ids)
        )
        yield pa.record_batch(
            {
                "shard": np.full(len(ids_column), shard.number),
                "doc_id": shard.doc_ids(positions[:-1]),
                "offset": offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": ids_column,
            }
        )


def _read_shard_files(spark: SparkSession, corpus_dir: str) -> DataFrame:
    return (
        spark.read.format("binaryFile")
        .load(f"{corpus_dir}/shards")
        .filter("length > 0")
    )


def _build_manifest(files: DataFrame) -> DataFrame:
    """Build (``file``, ``shard``, ``first_doc_id``, ``n_tokens``, ``n_documents``, ``start``) from shard headers."""
    field_names = ["shard", "first_doc_id", "n_tokens", "n_documents"]

    def parse_headers(headers: pa.Array) -> pa.Array:
        return pa.array(
            [
                dict(zip(field_names, struct.unpack(HEADER, header)[1:]))
                for header in headers.to_pylist()
            ]
        )

    parse_headers_udf = F.arrow_udf(
        parse_headers, ", ".join(f"{name} long" for name in field_names)
    )
    header = parse_headers_udf(
        F.substring("content", 1, struct.calcsize(HEADER))
    ).alias("header")
    headers = files.select(
        F.substring_index("path", "/", -1).alias("file"), header
    ).select("file", "header.*")
    return with_running_aggregates(
        stage(headers), [], ["shard"], sums={"start": "n_tokens"}, inclusive=False
    )
