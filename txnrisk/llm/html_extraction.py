"""Extract a page's main text as its maximum-scoring subsequence (Pasternack and Roth, 2009).

Words score positive and tags negative, so the highest-scoring contiguous token span is the most text-dense region.
Weights are learned from labelled pages: the more often similar tokens appear inside the article, the higher a
word's score and the lower a tag's penalty. A token's features are its kind, its block element, and whether it is
in the page's core (the element with the most text), which excludes long, unmarked comment sections.
Within the best span, link lists and elements with boilerplate-like names are dropped if their own score is negative.
"""

from collections import Counter
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from itertools import accumulate, groupby
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from txnrisk.llm.batches import map_texts
from txnrisk.llm.fitting import stratified_sample
from txnrisk.llm.html_tokens import (
    CORE_WEIGHTS,
    LIST_TAGS,
    PROSE_TAGS,
    Page,
    Token,
    tokenize,
)
from txnrisk.llm.saved_models import Arrays

# Penalty for a tag that never appears inside an article, relative to a score of 1 for a word that always does.
FULL_TAG_COST = 6.5

# Strength of the prior, as a pseudocount of labelled tokens.
PRIOR_TOKENS = 20

WORD_KINDS = ("word", "link word", "hinted word")

# A token's kind, its block element (place), and whether it is in the page's core.
Feature = tuple[str, str, bool]

FEATURE_COUNTS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": "string",
            "place": "string",
            "in_core": "bool",
            "n_inside": "int64",
            "n_tokens": "int64",
        }
    )
)


@dataclass(frozen=True)
class ContentModel:
    """Per-feature probabilities that a token belongs to the article. Unseen features fall back to their prior."""

    inside_shares: Mapping[Feature, float] = field(default_factory=dict)

    def score(self, token: Token, in_core: bool) -> float:
        feature = token.kind, token.place, in_core
        probability = self.inside_shares.get(feature) or _prior(*feature)
        return (
            probability * token.n_words
            if token.kind in WORD_KINDS
            else (probability - 1) * FULL_TAG_COST
        )

    def main_text(self, html: str) -> str:
        page = tokenize(html).main_part()
        tokens = page.tokens
        top_container = page.wordiest_container()
        scores = list(
            map(
                self.score,
                tokens,
                page.core(page.article_around(top_container) or top_container),
            )
        )
        start, stop = find_best_region(scores)
        if start == stop:
            return ""
        tokens = _drop_negative_score_elements(page, scores, start, stop)
        while start > 0 and not tokens[start - 1].ends_block:
            start -= 1
        while stop < len(tokens) and not tokens[stop].ends_block:
            stop += 1
        groups = groupby(tokens[start:stop], lambda token: token.ends_block)
        blocks = (
            " ".join("".join(token.text for token in group).split())
            for _, group in groups
        )
        return "\n\n".join(filter(None, blocks))

    def to_arrays(self) -> Arrays:
        return {
            "tokens": np.array(
                [(kind, place) for kind, place, _ in self.inside_shares]
            ),
            "in_core": np.array([in_core for _, _, in_core in self.inside_shares]),
            "shares": np.array(list(self.inside_shares.values())),
        }

    @classmethod
    def from_arrays(cls, arrays: Arrays) -> Self:
        rows = zip(*(arrays[name].tolist() for name in ("tokens", "in_core", "shares")))
        return cls(
            {(*token, in_core): probability for token, in_core, probability in rows}
        )


def extract_main_text(
    pages: DataFrame, model: ContentModel, html_col: str = "html"
) -> DataFrame:
    """Add each page's main content as ``text`` and its length as ``n_chars``.

    The text consists of the blocks overlapping the highest-scoring region, joined by blank lines. Ties go to the first
    region. Character references are decoded and whitespace within a block is collapsed. Null pages and pages without
    words produce an empty string. All rows are preserved, including duplicates, as are all columns other than an
    existing ``text`` or ``n_chars``. Pages are never truncated, and empty input produces an empty result.
    """

    def extract_batch(documents: pa.Array) -> pa.Array:
        return pa.array(
            [model.main_text(page) for page in documents.to_pylist()], pa.string()
        )

    extracted = pages.withColumn("text", map_texts(html_col, extract_batch, "string"))
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def fit_content_model(pages: DataFrame, max_pages: int = 2_000) -> ContentModel:
    """Fit token weights on ``pages`` (``page_id``, ``html``), using their ``article`` elements as labels.

    Samples at most ``max_pages`` pages by ID hash and trains on those whose core is inside an ``article``
    element. To train on hand-labelled pages, wrap their content in such an element. The weights generalise
    to pages without one. If no pages are labelled, the model falls back to its prior.
    """

    def count_batch(documents: pa.Array) -> pa.Array:
        return pa.array(
            [_count_feature_tokens(tokenize(page)) for page in documents.to_pylist()],
            FEATURE_COUNTS_TYPE,
        )

    sample_ids = stratified_sample(
        pages.select("page_id").dropna(), "page_id", max_pages
    )
    sample = (
        pages.select("page_id", "html")
        .join(F.broadcast(sample_ids), "page_id", "left_semi")
        .distinct()
    )
    counts = sample.select(
        map_texts("html", count_batch, from_arrow_type(FEATURE_COUNTS_TYPE)).alias(
            "all"
        )
    ).select(F.inline("all"))
    totals = (
        counts.groupBy("kind", "place", "in_core").sum("n_inside", "n_tokens").collect()
    )
    return ContentModel(
        {
            tuple(feature): (n_inside + PRIOR_TOKENS * _prior(*feature))
            / (n_tokens + PRIOR_TOKENS)
            for *feature, n_inside, n_tokens in totals
        }
    )


def find_best_region(scores: Iterable[float]) -> tuple[int, int]:
    """Return (start, stop) of the first maximum-sum subarray (Kadane's algorithm); empty if no score is positive."""
    best_sum = 0.0
    best_region = (0, 0)
    current_sum = 0.0
    start = 0
    for position, score in enumerate(scores):
        if current_sum <= 0:
            current_sum, start = 0.0, position
        current_sum += score
        if current_sum > best_sum:
            best_sum = current_sum
            best_region = (start, position + 1)
    return best_region


def _drop_negative_score_elements(
    page: Page, scores: list[float], start: int, stop: int
) -> list[Token]:
    """Return the page's tokens, clearing the text of suspected boilerplate elements in the region that score below 0."""
    tokens = list(page.tokens)
    prefix_sums = [0, *accumulate(scores)]
    last_end = start
    for begin, end in sorted(page.doubtful):
        if last_end <= begin and end <= stop and prefix_sums[end] < prefix_sums[begin]:
            tokens[begin:end], last_end = [
                token._replace(text="") for token in tokens[begin:end]
            ], end
    return tokens


def _prior(kind: str, place: str, in_core: bool) -> float:
    """Return the prior probability that a token is inside the article."""
    if kind == "hinted word":
        return 0.6 if in_core and place in PROSE_TAGS else 0.1
    if kind == "hinted":
        return 0.1
    if kind == "link word":
        return 0.5 if in_core and place in PROSE_TAGS else 0.05
    if kind == "link":
        return 0.95 if place in PROSE_TAGS else 0.7
    if in_core and kind == "block" and place in LIST_TAGS:
        return 0.995
    if in_core or kind == "inline":
        return 0.97
    if kind == "word":
        return 0.15
    if kind == "furniture":
        return 0.5
    return 0.95 if place in PROSE_TAGS else 0.9 if place in LIST_TAGS else 0.5


def _count_feature_tokens(page: Page) -> list[tuple]:
    """Count in-article and total tokens per feature. The article's leading and trailing links count as outside."""
    top_container = page.wordiest_container()
    if not (article := page.article_around(top_container)):
        return []
    # Do not expand the core to the article here, as that would leak the label into the features.
    core_mask = page.core(top_container)
    article_containers = page.within(article)
    word_positions = (
        i
        for i, token in enumerate(page.tokens)
        if token.kind in CORE_WEIGHTS and token.n_words
    )
    article_positions = [
        i for i in word_positions if page.tokens[i].container in article_containers
    ]
    inside_counts, total_counts = Counter(), Counter()
    for position, token in enumerate(page.tokens):
        feature = token.kind, token.place, core_mask[position]
        count = token.n_words if token.kind in WORD_KINDS else 1
        is_edge_link = (
            token.kind in ("link", "link word")
            and not article_positions[0] <= position <= article_positions[-1]
        )
        total_counts[feature] += count
        inside_counts[feature] += count * (
            token.container in article_containers and not is_edge_link
        )
    return [
        (*feature, inside_counts[feature], count)
        for feature, count in total_counts.items()
    ]
