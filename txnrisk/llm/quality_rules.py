"""Rule-based quality filtering: drop non-prose lines, then reject documents with too much content removed."""

import re
from collections import Counter
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_type

from txnrisk.llm.batches import as_bytes, map_texts, with_struct_fields

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8

# Sentence and clause terminators in Latin, CJK, Arabic and Indic scripts, and the closing marks that may follow.
SENTENCE_ENDS = tuple(".!?:…。！？؟।")
CLAUSE_MARK = re.compile(r"[.!?,;:](?:\s|$)|[。！？，、؟،।]")
CLOSING_PUNCTUATION = "\"')]”’»」"

# Delimiters between menu or breadcrumb items.
SEPARATORS = frozenset(
    sep.encode() for sep in ("|", ">", ">>", "/", "::", "›", "·", "•", "→")
)

# Link and button labels, matched against the entire line.
NAVIGATION = re.compile(
    r"(?:home|menu|search|(?:log|sign) ?(?:in|out|up)|(?:next|previous) (?:page|post)|page \d+ of \d+|back to top"
    r"|skip to (?:main )?content|(?:read|load|show) more|(?:about|contact) us|click here)\W*"
)

# Phrases found in legal, cookie, JavaScript and social sharing notices.
BOILERPLATE = (
    "all rights reserved",
    "alle rechte vorbehalten",
    "tous droits réservés",
    "todos los derechos reservados",
    "privacy policy",
    "terms of use",
    "terms of service",
    "cookie policy",
    "use cookies",
    "uses cookies",
    "enable javascript",
    "subscribe to our",
    "follow us on",
    "share this article",
    "lorem ipsum",
)

BASE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
LINE_DROP_REASONS = ("punctuation", "navigation", "boilerplate")
VERDICT_TYPE = pa.struct(
    [
        *((name, pa.int64()) for name in BASE_COUNTS),
        ("base_failed", pa.bool_()),
        ("kept", pa.bool_()),
        *((f"n_{reason}_lines", pa.int64()) for reason in LINE_DROP_REASONS),
        ("lost_share", pa.float64()),
        ("clean_text", pa.string()),
    ]
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the line-level and document-level quality filters."""

    min_words: int = 20
    max_repeat_percent: int = 30
    max_lost_share: float = 0.5
    max_marks_per_word: float = 0.5
    max_separator_share: float = 0.2
    min_unfinished_words: int = 8
    max_notice_words: int = 30

    def line_fault(self, line: bytes, words: list[bytes]) -> str | None:
        """Return the reason to drop a line, or ``None`` if it passes every rule.

        ``navigation``: the line has too many separators or is only a link label. ``boilerplate``: it is short and
        contains a boilerplate phrase. ``punctuation``: it has too many symbols and exclamation marks, or it lacks
        terminal punctuation and is either too short or has no clause punctuation.
        """
        text = line.decode().strip()
        n_separators = (
            0
            if SEPARATORS.isdisjoint(words)
            else sum(word in SEPARATORS for word in words)
        )
        if n_separators > max(1, self.max_separator_share * len(words)):
            return "navigation"
        if len(words) <= self.max_notice_words:
            lowered = text.lower()
            if NAVIGATION.fullmatch(lowered):
                return "navigation"
            if any(phrase in lowered for phrase in BOILERPLATE):
                return "boilerplate"
        if _count_chars(SYMBOLS + b"!", line) > max(
            1, self.max_marks_per_word * len(words)
        ):
            return "punctuation"
        if text.rstrip(CLOSING_PUNCTUATION).rstrip().endswith(SENTENCE_ENDS):
            return None
        return (
            None
            if len(words) >= self.min_unfinished_words and CLAUSE_MARK.search(text)
            else "punctuation"
        )

    def judge(self, data: bytes) -> dict:
        """Evaluate the rules on one UTF-8 text and return a dict matching ``VERDICT_TYPE``."""
        words = []
        clean_lines = []
        seen_lines = set()
        drop_counts = Counter()
        n_dup_lines = 0
        for line in data.split(b"\n"):
            drop_reason = None
            if line_words := line.split():
                words += line_words
                n_dup_lines += line in seen_lines
                drop_reason = (
                    "boilerplate"
                    if line in seen_lines
                    else self.line_fault(line, line_words)
                )
                seen_lines.add(line)
            if drop_reason:
                drop_counts[drop_reason] += 1
            else:
                clean_lines.append(line)

        clean_text = b"\n".join(clean_lines)
        word_chars = _count_word_chars(data)
        n_repeat_words = _find_repeated_words(words)
        dropped_ratio = (
            1 - _count_word_chars(clean_text) / word_chars if drop_counts else 0.0
        )
        base_failed = len(
            words
        ) < self.min_words or 100 * n_repeat_words > self.max_repeat_percent * len(
            words
        )
        return {
            "n_words": len(words),
            "word_chars": word_chars,
            "n_symbols": _count_chars(SYMBOLS, data),
            "n_dup_lines": n_dup_lines,
            "n_repeat_words": n_repeat_words,
            "base_failed": base_failed,
            "kept": not base_failed and dropped_ratio <= self.max_lost_share,
            **{
                f"n_{reason}_lines": drop_counts[reason] for reason in LINE_DROP_REASONS
            },
            "lost_share": dropped_ratio,
            "clean_text": clean_text,
        }


def apply_quality_rules(
    docs: DataFrame, rules: QualityRules = QualityRules(), text: str = "text"
) -> DataFrame:
    """Add quality metrics, ``clean_text`` and the ``kept`` flag to each document in one pass, without a shuffle.

    These counts describe the original text, with words split on ASCII whitespace: ``n_words``, ``word_chars``,
    ``n_symbols``, ``n_dup_lines`` (non-blank duplicates of an earlier line) and ``n_repeat_words`` (words covered
    by 8-grams that occur more than once). ``base_failed`` flags texts that are too short or too repetitive.
    Lines that fail a rule are dropped and counted by reason, with duplicates counted as boilerplate. ``kept`` is
    true if the document passes the base rules and ``lost_share``, the fraction of ``word_chars`` dropped, is at
    most ``rules.max_lost_share``.

    Null text is treated as empty: its counts are 0 and ``kept`` is false. All rows are preserved, including
    duplicates, as are input columns whose names do not clash with the new ones. Texts are never truncated.
    Empty input returns an empty DataFrame.
    """

    def evaluate_batch(texts: pa.Array) -> pa.Array:
        return pa.array([rules.judge(data) for data in as_bytes(texts)], VERDICT_TYPE)

    return with_struct_fields(
        docs, map_texts(text, evaluate_batch, from_arrow_type(VERDICT_TYPE))
    )


def _count_chars(characters: bytes, data: bytes) -> int:
    return len(data) - len(data.translate(None, characters))


def _count_word_chars(data: bytes) -> int:
    return len(data.translate(None, b" \t\n\v\f\r").decode())


def _find_repeated_words(words: list[bytes]) -> int:
    ngrams = list(zip(*(words[shift:] for shift in range(REPEAT_WINDOW))))
    ngram_counts = Counter(ngrams)
    if len(ngram_counts) == len(ngrams):
        return 0
    n_covered = covered_until = 0
    for start, ngram in enumerate(ngrams):
        if ngram_counts[ngram] > 1:
            n_covered += start + REPEAT_WINDOW - max(start, covered_until)
            covered_until = start + REPEAT_WINDOW
    return n_covered
