"""Count tokens per document, caching the results by content digest and tokenizer version."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.llm.batches import map_texts, sanitize_text
from txnrisk.llm.vocabularies import LibraryTokenizer
from txnrisk.operators.skew import lookup_join
from txnrisk.sources.scratch import stage
from txnrisk.sources.workspace import Table

CACHE_SCHEMA = "tokenizer_digest string, content_digest binary, n_tokens bigint"


def count_tokens(docs: DataFrame, tokenizer_path: str, cache_dir: str) -> DataFrame:
    """Return (``doc_id``, ``n_bytes``, ``n_tokens``, ``was_cached``) for each row of ``docs`` (``doc_id``, ``text``).

    Content digests are joined to the counts cached in ``cache_dir`` for this tokenizer file and library version.
    One document per uncached digest is tokenized, and the new counts are appended to the cache in a single commit.
    Texts are shuffled by id, never by digest alone, so heavily duplicated content does not cause partition skew.
    Appends from successive runs are compacted, so a run reads only a few directories regardless of the cache's age.

    Null text is treated as empty. All rows are returned, including duplicates and rows with a null id. Other
    columns are ignored. Texts are never truncated. Empty input returns an empty DataFrame.
    """
    tokenizer = LibraryTokenizer(tokenizer_path)
    cache = Table(
        docs.sparkSession, cache_dir, fold=lambda df: df.distinct(), schema=CACHE_SCHEMA
    )
    # Wrap the id in a struct to make the join key null-safe.
    texts = docs.select(
        F.struct("doc_id").alias("key"),
        "text",
        content_digest(tokenizer).alias("content_digest"),
    )
    digests = stage(
        texts.select(
            "key",
            "content_digest",
            F.octet_length(sanitize_text("text")).cast("long").alias("n_bytes"),
        )
    )
    cache_lookup = _with_stored_counts(digests, cache, tokenizer.version)

    cache_misses = stage(
        cache_lookup.filter("n_tokens is null").select("key", "content_digest")
    )
    counts = cache_lookup.filter("n_tokens is not null").selectExpr(
        "content_digest", "n_tokens", "true as was_cached"
    )
    if not cache_misses.isEmpty():
        token_count = map_texts(
            "text", lambda batch: tokenizer.encode(batch).value_lengths(), "int"
        )
        new_counts = texts.join(cache_misses, cache_misses.columns, "left_semi").select(
            F.lit(tokenizer.version).alias("tokenizer_digest"),
            "content_digest",
            token_count.cast("long").alias("n_tokens"),
        )
        appended_counts = cache.append(new_counts.distinct())
        counts = counts.union(
            appended_counts.selectExpr("content_digest", "n_tokens", "false")
        )
    return lookup_join(digests, counts, ["content_digest"]).select(
        "key.doc_id", "n_bytes", "n_tokens", "was_cached"
    )


def content_digest(tokenizer: LibraryTokenizer, text: str = "text") -> Column:
    """Return the SHA-256 digest of the text, normalised only in ways that cannot change this tokenizer's count."""
    content = sanitize_text(text)
    if tokenizer.ignores_spacing:
        content = F.trim(F.regexp_replace(content, r"[\t-\r ]{2,}|[\t-\r]", " "))
    return F.unhex(F.sha2(content, 256))


def _with_stored_counts(
    digests: DataFrame, cache: Table, tokenizer_version: str
) -> DataFrame:
    """Return one row per digest with the ``key`` of its lowest ``doc_id`` and cached ``n_tokens`` (null on a miss)."""
    unique_digests = digests.groupBy("content_digest").agg(
        F.struct(F.min("key.doc_id").alias("doc_id")).alias("key")
    )
    if not cache.exists():
        return unique_digests.withColumn("n_tokens", F.lit(None).cast("long"))
    cache_entries = cache.scan().filter(F.col("tokenizer_digest") == tokenizer_version)
    cached_counts = cache_entries.groupBy("content_digest").agg(
        F.min("n_tokens").alias("n_tokens")
    )
    return stage(unique_digests.join(cached_counts, "content_digest", "left"))
