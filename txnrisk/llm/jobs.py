"""Corpus jobs, each of which applies one operator to a whole table in a data directory.

The tables are ``documents`` (``doc_id``, ``text``, ``lang``), ``pages`` (``page_id``, ``url``, ``html``),
``labels`` (``doc_id``, ``quality``) and ``benchmark`` (``item_id``, ``text``), each stored as ``<table>.parquet``.

A job given a ``model_dir`` loads the model saved there, or fits and saves one if none exists.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.llm.byte_bpe import encode_and_decode
from txnrisk.llm.decontamination import MatchSettings, flag_contaminated
from txnrisk.llm.fitting import is_held_out
from txnrisk.llm.html_extraction import (
    ContentModel,
    extract_main_text,
    fit_content_model,
)
from txnrisk.llm.jaccard_join import JaccardJoin, SimilaritySettings
from txnrisk.llm.language_id import (
    LanguageModel,
    fit_language_model,
    identify_languages,
)
from txnrisk.llm.merkle_manifest import Manifest
from txnrisk.llm.near_duplicates import near_duplicate_groups
from txnrisk.llm.page_labels import PageLabeller, fit_page_labeller
from txnrisk.llm.periodic_runs import MIN_RUN_WORDS, find_periodic_runs
from txnrisk.llm.quality_classifier import (
    QualityModel,
    fit_quality_model,
    score_quality,
)
from txnrisk.llm.quality_rules import apply_quality_rules
from txnrisk.llm.saved_models import load_or_fit
from txnrisk.llm.token_counts import count_tokens
from txnrisk.llm.token_files import read_token_files, write_token_files
from txnrisk.llm.url_filter import UrlRule, filter_urls, is_low_quality_page
from txnrisk.llm.vocabularies import get_vocabulary_path
from txnrisk.sources import files
from txnrisk.sources.scratch import new_scratch_path

MIN_QUALITY_SCORE = 0.3
CONTEXT_TOKENS = 2_048

URL_RULES = (
    UrlRule("block", "net", "/"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
)


def main_texts(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Extract the main text of each web page, using weights learned from pages with explicit article markup."""
    pages = read_table(spark, data_dir, "pages")
    model = load_or_fit(
        spark, ContentModel, model_dir, lambda: fit_content_model(pages)
    )
    return extract_main_text(pages, model).select("page_id", "url", "text", "n_chars")


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the quality rules, line-level first, and report each document's cleaning metrics and whether it is kept."""
    return apply_quality_rules(_texts(spark, data_dir)).drop("text", "clean_text")


def languages(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Predict the primary language of each document. The 20% ``held_out`` split is excluded from training."""
    docs = read_table(spark, data_dir, "documents")
    model = load_or_fit(
        spark,
        LanguageModel,
        model_dir,
        lambda: fit_language_model(docs.filter(~is_held_out())),
    )
    predictions = identify_languages(docs, model)
    n_spans = F.size("spans").alias("n_spans")
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score", n_spans
    )


def token_file_index(
    spark: SparkSession,
    data_dir: str,
    files_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as binary token files, then read them back for each document's offset, length and checksum."""
    output_dir = files_dir or new_scratch_path(spark, "tokens")
    write_token_files(
        _texts(spark, data_dir),
        output_dir,
        get_vocabulary_path("byte_bpe_50k.json", tokenizer_dir),
    )
    stored_tokens = read_token_files(spark, output_dir, packed=True)
    return stored_tokens.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the first document in its near-duplicate group."""
    groups = near_duplicate_groups(_texts(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def quality_scores(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Score each document with the quality classifier. Labels in the 20% ``held_out`` split are not trained on."""
    docs = _texts(spark, data_dir)
    model = load_or_fit(
        spark,
        QualityModel,
        model_dir,
        lambda: train_quality_model(docs, read_table(spark, data_dir, "labels")),
    )
    scored = score_quality(docs, model)
    predicted = (F.col("score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted")
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", predicted)


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document with byte-level BPE, and return digests of the token ids and decoded text."""
    return tokenise_documents(_texts(spark, data_dir), tokenizer_dir).drop("ids")


def contamination(
    spark: SparkSession, data_dir: str, search: str = "windows"
) -> DataFrame:
    """Flag whether each document contains a benchmark item. ``search`` must be "windows" or "exact"."""
    if search not in ("windows", "exact"):
        raise ValueError(f"search is windows or exact, not {search!r}")
    benchmark = read_table(spark, data_dir, "benchmark")
    return flag_contaminated(
        _texts(spark, data_dir), benchmark, MatchSettings(exact=search == "exact")
    )


def url_verdicts(
    spark: SparkSession, data_dir: str, label_table: str | None = None
) -> DataFrame:
    """Allow or block each page's URL by rule, falling back to how many bad pages share its path template.

    ``label_table`` names a table of page labels (``page_id``, ``is_bad``); a page is bad if any of its rows is
    flagged. Without it, a page is bad if its text resembles the documents labelled as low quality. If the data
    directory has no good and bad documents to train on, the ``is_low_quality_page`` heuristic is used instead.
    """
    pages = read_table(spark, data_dir, "pages")
    if label_table is None:
        if labeller := _train_page_labeller(spark, data_dir):
            return filter_urls(labeller.label(pages), F.col("is_bad"), URL_RULES)
        return filter_urls(pages, is_low_quality_page(), URL_RULES)
    labels = (
        read_table(spark, data_dir, label_table)
        .groupBy("page_id")
        .agg(F.expr("any(boolean(is_bad)) as is_bad"))
    )
    return filter_urls(
        pages.select("page_id", "url").join(labels, "page_id", "left"),
        F.col("is_bad"),
        URL_RULES,
    )


def token_counts(
    spark: SparkSession,
    data_dir: str,
    cache_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Count the tokens in each document. With a ``cache_dir``, later runs encode only uncached texts."""
    tokenizer_path = get_vocabulary_path("word_bpe_49k.json", tokenizer_dir)
    counts = count_tokens(
        _texts(spark, data_dir),
        tokenizer_path,
        cache_dir or new_scratch_path(spark, "token-counts"),
    )
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def similar_documents(
    spark: SparkSession, data_dir: str, shingle_words: int = 3, min_percent: int = 90
) -> DataFrame:
    """Label each document with the minimum id in its connected component of the Jaccard similarity graph."""
    return JaccardJoin(
        _texts(spark, data_dir), SimilaritySettings(shingle_words, min_percent)
    ).components()


def check_manifest(
    spark: SparkSession, data_dir: str, manifest_dir: str | None = None
) -> DataFrame:
    """Verify the documents against the Merkle manifest in ``manifest_dir``, creating it on the first run."""
    docs = read_table(spark, data_dir, "documents")
    folder = manifest_dir or new_scratch_path(spark, "manifest")
    return (
        Manifest(spark, folder)
        if Manifest.exists(spark, folder)
        else Manifest.write(docs, folder)
    ).verify(docs)


def collapsed_loops(
    spark: SparkSession, data_dir: str, min_words: int = MIN_RUN_WORDS
) -> DataFrame:
    """Return each document's periodic runs and its text with each run collapsed to a single occurrence."""
    return find_periodic_runs(_texts(spark, data_dir), min_words).drop("text")


def table_path(folder: str, name: str) -> str:
    return f"{str(folder).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def train_quality_model(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit the classifier on the ``quality`` labels, excluding the 20% held-out split."""
    return fit_quality_model(
        docs,
        labels.filter(~is_held_out()).select("doc_id", F.col("quality").alias("label")),
    )


def tokenise_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each document's byte-level BPE ``ids``, token count, and SHA-256 digests of the ids and decoded text."""
    tokenised = encode_and_decode(
        docs, get_vocabulary_path("byte_bpe_50k.tiktoken", tokenizer_dir)
    )
    return tokenised.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
    )


def _train_page_labeller(spark: SparkSession, data_dir: str) -> PageLabeller | None:
    if not all(
        files.exists(spark, table_path(data_dir, name))
        for name in ("documents", "labels")
    ):
        return None
    labels = read_table(spark, data_dir, "labels").selectExpr(
        "doc_id", "quality as label"
    )
    return fit_page_labeller(_texts(spark, data_dir), labels)


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")
