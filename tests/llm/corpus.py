"""Builders for small test corpora. All texts, including the corrupted ones, are synthetic."""

import random

from txnrisk.sources.scratch import stage

DOCS_SCHEMA = "doc_id long, text string"

SYLLABLES = "ba be bo da de du fi ga go ka ki la le lo ma mi mu na no pa pe ra ri sa so ta ti va vo za".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "word",
    "Two WORDS",
    "it's we'll they're I've 'd ''s  's 'S 'l 'r",
    "  leading, and trailing.  \n\n",
    "Ünïcödé ÉCOLE Straße 日本語のテキスト Привет мир 🙂🙂 ١٢٣ e\u0301 \u0301",
    "no-break\u00a0 space\u2003 \u3000 x\u0085 y\x1c z\u2028 \x00 end",
    "a  <|endoftext|> b<|startoftext|>. <|ENDOFTEXT|>",
    "1234567890 3.14 1,000 #*$%&|<>",
    "a" * 5_000,
]


def generate_prose(seed: int, n_words: int, syllables=SYLLABLES) -> str:
    """Generate sentences of synthetic words, with a few sentences per line."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    text = "".join(
        word + rng.choices([" ", ", ", ". ", ".\n"], [40, 3, 4, 1])[0] for word in words
    )
    return text.rstrip(" ,.\n") + "."


def generate_low_quality_text(seed: int, n_words: int) -> str:
    """Generate prose with one of four quality defects, selected by ``seed``."""
    words = generate_prose(seed, n_words).split()
    return [
        " | ".join(words),
        "$$$ ".join(words),
        "!! ".join(words).upper(),
        " ".join(word for word in words[: n_words // 25] for _ in range(25)),
    ][seed % 4]


def table(spark, rows, schema: str = DOCS_SCHEMA):
    """Create a file-backed DataFrame with multiple partitions."""
    return stage(
        spark.createDataFrame(spark.sparkContext.parallelize(list(rows), 2), schema)
    )


def documents(spark, texts):
    return table(spark, enumerate(texts))


def collect_sorted(df, key: str = "doc_id") -> list:
    return sorted(df.collect(), key=lambda row: row[key])
