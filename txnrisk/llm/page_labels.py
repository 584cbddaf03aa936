"""Pseudo-label unlabelled pages for the URL filter, using a classifier trained on labelled documents.

Features are the per-word rates of a few regex patterns, discretised into logarithmic bins. Naive Bayes converts
the bin counts of the labelled documents into log odds. Only built-in Spark functions are used.
"""

import math
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.llm.fitting import join_sample_texts, stratified_sample

# Counted per word: symbols, exclamation marks, sentence endings, uppercase runs, numbers and consecutive repeated words.
FEATURE_PATTERNS = (
    r"[|#*$%&<>^~=\\]",
    r"!",
    r"[.?](?!\S)",
    r"\p{Lu}{2,}+",
    r"[0-9]++",
    r"(?<!\S)(\S++)(?=\s++\1(?!\S))",
)

# Bin 0 holds rates below this value, and the upper bound doubles with each subsequent bin.
LOWEST_RATE = 1 / 32
N_BINS = 7

# Pseudo-count, in documents, for the prior that a bin is uninformative about the label.
SMOOTHING = 0.5

# Bins are ordinal, so a document also contributes this weight to adjacent bins. This helps when labels are scarce.
NEIGHBOUR_WEIGHT = 0.25


@dataclass(frozen=True)
class PageLabeller:
    """Naive Bayes model. A text's log odds of being bad are ``prior`` plus a bin weight per ``FEATURE_PATTERNS`` entry."""

    prior: float
    weights: Sequence[Sequence[float]]

    def label(self, pages: DataFrame, min_words: int = 10) -> DataFrame:
        """Return (``page_id``, ``url``, ``is_bad``) for each page, based on the full visible text of its ``html``.

        The label is null if the page is null or has fewer than ``min_words`` words. Log odds of zero count as good.
        Duplicate rows are preserved, other columns are ignored, and empty input gives empty output.
        """
        binned = _with_bins(
            pages.select("page_id", "url", visible_text("html").alias("text"))
        )
        log_odds = sum(
            (
                F.lit(list(bin_weights))[F.col("bins")[feature]]
                for feature, bin_weights in enumerate(self.weights)
            ),
            F.lit(self.prior),
        )
        return binned.select(
            "page_id",
            "url",
            F.when(F.col("n_words") >= min_words, log_odds > 0).alias("is_bad"),
        )


def fit_page_labeller(
    docs: DataFrame, labels: DataFrame, max_documents: int = 4_000
) -> PageLabeller | None:
    """Fit on the full text of at most ``max_documents`` documents in ``labels`` (``doc_id``, ``label``; 0 is bad).

    Documents are sampled by a hash of their id. Null labels and texts without words are ignored, and a document
    with both labels counts towards both classes. Returns None unless both classes remain.
    """
    valid_labels = labels.select(
        "doc_id", (F.col("label") != 0).alias("label")
    ).dropna()
    binned = _with_bins(
        join_sample_texts(
            docs, stratified_sample(valid_labels, "doc_id", max_documents)
        )
    ).filter("n_words > 0")
    histogram = (
        binned.selectExpr("label", "posexplode(bins) as (mark, bin)")
        .groupBy("label", "mark", "bin")
        .count()
    )
    counts = Counter(
        {
            (is_good, feature, bin_index): count
            for is_good, feature, bin_index, count in histogram.collect()
        }
    )
    n_bad, n_good = (
        sum(counts[is_good, 0, bin_index] for bin_index in range(N_BINS))
        for is_good in (False, True)
    )
    if not n_bad or not n_good:
        return None

    def get_smoothed_count(is_good: bool, feature: int, bin_index: int) -> float:
        return sum(
            counts[is_good, feature, bin_index + offset]
            * (NEIGHBOUR_WEIGHT if offset else 1)
            for offset in (-1, 0, 1)
        )

    def compute_weight(feature: int, bin_index: int) -> float:
        epsilon = SMOOTHING / (n_bad + n_good)
        return math.log(
            (get_smoothed_count(False, feature, bin_index) / n_bad + epsilon)
            / (get_smoothed_count(True, feature, bin_index) / n_good + epsilon)
        )

    weights = [
        [compute_weight(feature, bin_index) for bin_index in range(N_BINS)]
        for feature in range(len(FEATURE_PATTERNS))
    ]
    return PageLabeller(math.log(n_bad / n_good), weights)


def visible_text(html_col: str) -> Column:
    """Strip scripts, styles, tags and HTML entities. ``&amp;``, ``&lt;`` and ``&gt;`` are each replaced with ``&``."""
    text = F.regexp_replace(
        html_col, r"(?is)<(script|style)\b.*?(?:</\1\s*>|\z)|<[^<>]*>|&nbsp;", " "
    )
    return F.regexp_replace(text, r"(&)(?:amp|lt|gt);|&#?\w++;", "$1")


def _with_bins(df: DataFrame) -> DataFrame:
    """Add ``n_words``, the word count of ``text``, and ``bins``, the bin index for each of the ``FEATURE_PATTERNS``."""

    def compute_bin(pattern: str) -> Column:
        rate = F.regexp_count("text", F.lit(pattern)) / F.greatest("n_words", F.lit(1))
        return F.least(
            F.floor(F.log2(F.greatest(2 * rate / LOWEST_RATE, F.lit(1)))),
            F.lit(N_BINS - 1),
        ).cast("int")

    with_word_counts = df.withColumn("n_words", F.regexp_count("text", F.lit(r"\S+")))
    return with_word_counts.withColumn(
        "bins", F.array(*map(compute_bin, FEATURE_PATTERNS))
    )
