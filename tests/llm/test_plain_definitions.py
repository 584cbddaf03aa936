"""Compare the learned operators with naive per-word, per-passage and per-URL reference implementations."""

import math
import random
import re
import zlib
from bisect import bisect
from collections import Counter, defaultdict
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted,
    generate_low_quality_text,
    generate_prose,
    table,
)
from txnrisk.llm import language_id, quality_classifier
from txnrisk.llm.url_filter import TemplateSettings, filter_urls


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def passage_vectors(text: str | None, passage_words: int) -> list[list[float]]:
    words = [word.encode() for word in words_of(text)]
    lower_words = [word.lower() for word in words]
    n_passages = max(1, math.ceil(len(words) / passage_words))
    edges = quality_classifier.WORD_LENGTH_EDGES
    n_buckets = quality_classifier.WORD_BUCKETS

    def is_repeated_ngram(i: int, n: int, search_start: int) -> bool:
        previous_ngrams = (
            lower_words[start : start + n] for start in range(search_start, i - n + 1)
        )
        return lower_words[i - n + 1 : i + 1] in previous_ngrams

    def build_vector(indices: list[int]) -> list[float]:
        kinds = Counter(
            quality_classifier.KIND_OF_BYTE[byte] for i in indices for byte in words[i]
        )
        lengths = Counter(bisect(edges, len(words[i])) for i in indices)
        buckets = Counter(zlib.crc32(lower_words[i]) % n_buckets for i in indices)
        first = min(indices, default=0)
        repeats = [
            sum(is_repeated_ngram(i, n, start) for i in indices)
            for n, start in ((1, first), (2, first), (4, 0))
        ]
        counts = [
            *(lengths[n] for n in range(len(edges) + 1)),
            *(buckets[n] for n in range(n_buckets)),
            *repeats,
        ]
        byte_features = [
            math.sqrt(kinds[kind] / max(kinds.total(), 1))
            for kind in range(quality_classifier.N_KINDS)
        ]
        return [
            *byte_features,
            *(count / max(len(indices), 1) for count in counts),
            len(indices) / passage_words,
        ]

    return [
        build_vector(
            [i for i in range(len(words)) if i * n_passages // len(words) == n]
        )
        for n in range(n_passages)
    ]


def test_quality_scores_match_reference_attention_pooling(spark):
    rng = np.random.default_rng(0)
    weights = {
        name: rng.normal(0, 0.5, v.shape)
        for name, v in quality_classifier.initial_parameters(0).items()
    }
    model = quality_classifier.QualityModel(
        weights, rng.random(quality_classifier.N_FEATURES) / 9, passage_words=16
    )
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_prose(n, n) for n in (15, 16, 17, 300)),
        *(generate_low_quality_text(seed, 100) for seed in range(4)),
    ]
    rows = collect_sorted(
        quality_classifier.score_quality(documents(spark, texts), model)
    )
    for text, row in zip(texts, rows, strict=True):
        centred = (
            np.array(passage_vectors(text, model.passage_words)) - model.feature_means
        )
        encodings = [
            np.tanh(vector @ weights["encoder"] + weights["encoder_bias"])
            for vector in centred
        ]
        gated = [
            np.tanh(vector @ weights["content"])
            / (1 + np.exp(-vector @ weights["gate"]))
            for vector in encodings
        ]
        exp_scores = [math.exp(vector @ weights["attention"]) for vector in gated]
        attention = [exp_score / sum(exp_scores) for exp_score in exp_scores]
        logit = (
            sum(weight * vector for weight, vector in zip(attention, encodings))
            @ weights["output"]
        )
        assert row.attention == pytest.approx(attention, abs=1e-6)
        assert row.score == pytest.approx(
            1 / (1 + math.exp(-logit - weights["output_bias"][0])), abs=1e-6
        )


def word_features(word: str, lexicon: list[str]) -> list[int]:
    def hash_feature(ngram: str, template: int) -> int:
        hashed = 0
        for value in (*map(ord, ngram), template):
            hashed = (hashed + value) * int(language_id.HASH_MULTIPLIER) % 2**64
        return hashed >> (64 - language_id.HASH_BITS)

    letters = "".join(filter(str.isalpha, word)).lower()
    features = (
        [2**language_id.HASH_BITS + lexicon.index(letters)]
        if letters in lexicon
        else []
    )
    for n in range(1, min(language_id.MAX_AFFIX, len(letters)) + 1):
        features += [hash_feature(letters[:n], 0), hash_feature(letters[-n:], 1)]
    for n in range(1, language_id.MAX_NGRAM + 1):
        features += [
            hash_feature(letters[i : i + n], 2) for i in range(len(letters) - n + 1)
        ]
    return features


def test_language_predictions_match_brute_force_marginals(spark):
    rng = np.random.default_rng(1)
    languages = ["aa", "bb", "cc"]
    lexicon = ["ba", "мир"]
    emissions = rng.normal(
        0, 0.3, (len(languages), 2**language_id.HASH_BITS + len(lexicon))
    )
    model = language_id.LanguageModel(
        languages, pa.array(lexicon), emissions, rng.normal(0, 1, (3, 3))
    )
    texts = [
        "Привет, МИР 12 ba!",
        "a\t\n日本語 - École",
        *(generate_prose(seed, 1 + seed % 6) for seed in range(30)),
    ]
    rows = collect_sorted(
        language_id.identify_languages(documents(spark, texts), model)
    )
    for words, row in zip(map(words_of, texts), rows, strict=True):
        emission_scores = [
            emissions[:, word_features(word, lexicon)].sum(axis=1) for word in words
        ]
        marginals = np.zeros((len(words), len(languages)))
        for path in product(range(len(languages)), repeat=len(words)):
            transition_score = sum(
                model.transitions[transition] for transition in pairwise(path)
            )
            marginals[range(len(words)), path] += math.exp(
                transition_score + sum(map(np.take, emission_scores, path))
            )
        votes = marginals[[any(map(str.isalpha, word)) for word in words]].sum(axis=0)
        assert (row.lang_pred, row.score) == (
            languages[votes.argmax()],
            pytest.approx(votes.max() / votes.sum()),
        )
        labels = [span.lang for span in row.spans for _ in range(span.n_words)]
        assert labels == [languages[best] for best in marginals.argmax(axis=1)]


def path_templates(
    pages: list[tuple], settings: TemplateSettings, template: str = ""
) -> dict[int, str]:
    """Recursively map page IDs to path templates, given one host's (id, remaining segments, label) tuples."""
    descendants = [page for page in pages if page[1]]
    templates = {page_id: template + "/*" * bool(rest) for page_id, rest, _ in pages}
    if len(descendants) < settings.min_urls:
        return templates

    def should_keep_literal(segment: str) -> bool:
        n_urls = sum(rest[0] == segment for _, rest, _ in descendants)
        segment_labels = [
            is_bad
            for _, rest, is_bad in descendants
            if is_bad is not None and rest[0] == segment
        ]
        sibling_labels = [
            is_bad
            for _, rest, is_bad in descendants
            if is_bad is not None and rest[0] != segment
        ]
        if n_urls < settings.min_urls or not segment_labels or not sibling_labels:
            return n_urls == len(descendants)
        std_error = math.sqrt(
            np.var(segment_labels + sibling_labels)
            * (1 / len(segment_labels) + 1 / len(sibling_labels))
        )
        return (
            abs(np.mean(segment_labels) - np.mean(sibling_labels))
            > settings.min_z * std_error
        )

    branches = defaultdict(list)
    for page_id, (segment, *rest), is_bad in descendants:
        branches[segment if should_keep_literal(segment) else "*"].append(
            (page_id, rest, is_bad)
        )
    for branch, branch_pages in branches.items():
        templates |= path_templates(branch_pages, settings, f"{template}/{branch}")
    return templates


def test_url_verdicts_match_recursive_reference(spark):
    rng = random.Random(2)
    settings = TemplateSettings()
    pages = []
    # The hostnames are fictitious.
    for page_id in range(700):
        host = rng.choices(["big.test", "small.test", "tiny.test"], [80, 19, 1])[0]
        path = rng.choices(
            ["news", "shop", "spam", "x", "y"], [4, 4, 2, 1, 1], k=rng.randrange(4)
        )
        is_bad = rng.random() < (0.95 if "spam" in path else 0.1)
        pages.append((page_id, host, path, is_bad if rng.random() < 0.8 else None))
    templates = {}
    for hostname in {host for _, host, _, _ in pages}:
        templates |= path_templates(
            [(n, path, is_bad) for n, host, path, is_bad in pages if host == hostname],
            settings,
        )
    labels = defaultdict(list)
    for page_id, host, _, is_bad in pages:
        for group in ((), (host,), (host, templates[page_id])):
            labels[group] += [] if is_bad is None else [is_bad]

    def compute_bad_rate(*group: str) -> float:
        weight, prior = (
            (settings.smoothing, compute_bad_rate(*group[:-1])) if group else (0, 0)
        )
        return (sum(labels[group]) + weight * prior) / (len(labels[group]) + weight)

    urls = [
        (page_id, f"https://{host}/{'/'.join(path)}", is_bad)
        for page_id, host, path, is_bad in pages
    ]
    pages_df = table(spark, urls, "page_id long, url string, bad boolean")
    rows = collect_sorted(filter_urls(pages_df, pages_df["bad"]), "page_id")
    expected_rates = [
        compute_bad_rate(host, templates[page_id]) for page_id, host, _, _ in pages
    ]
    assert {row.page_id: row.template for row in rows} == templates and len(
        set(templates.values())
    ) > 9
    assert [row.bad_share for row in rows] == pytest.approx(expected_rates)
    assert [row.verdict == "block" for row in rows] == [
        rate > settings.max_bad_share for rate in expected_rates
    ]
