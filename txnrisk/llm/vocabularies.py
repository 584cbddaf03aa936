"""Pretrained tokenizers, read on the driver and shipped to the executors."""

import hashlib
import json
import os
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers

from txnrisk.llm.batches import binary_array, byte_view, lengths_to_offsets
from txnrisk.llm.piece_cache import PieceCache

# UTF-8 lead bytes of all non-ASCII whitespace: one value for two-byte characters and a range for three-byte ones.
TWO_BYTE_SPACE_LEAD = 0xC2
THREE_BYTE_SPACE_LEADS = (0xE1, 0xE3)

# A pre-tokenizer step that keeps words, digits and punctuation and drops the whitespace between them.
WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}

# Normalizer steps that never look across a word boundary.
WORD_LOCAL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)

# Punctuation that starts a new piece when it follows a lowercase letter.
CLAUSE_PUNCTUATION = ".,;:!?"

# The batch size for library calls, and the number of short words concatenated into one text.
TEXTS_PER_CALL = WORDS_PER_TEXT = 128


def get_vocabulary_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path to ``name`` in ``tokenizer_dir`` (default: the ``TOKENIZER_DIR`` environment variable)."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError("give the folder of the tokenizer files, or set TOKENIZER_DIR")
    return os.path.join(tokenizer_dir, name)


class LibraryTokenizer:
    """A tokenizer loaded from a Hugging Face tokenizers ``.json`` file or a SentencePiece ``.model`` file.

    It adds no BOS, EOS or other special tokens, and does not truncate or pad. Special token strings within
    a text get the library's default handling.
    """

    def __init__(self, path: str):
        suffix = Path(path).suffix
        if suffix not in (".json", ".model"):
            raise ValueError(f"a tokenizer file ends in .json or .model: {path}")
        self._content = Path(path).read_bytes()
        self._is_json = suffix == ".json"
        config = json.loads(self._content) if self._is_json else {}
        library_version = (tokenizers if self._is_json else sentencepiece).__version__
        self.version = hashlib.sha256(
            f"{suffix} {library_version} ".encode() + self._content
        ).hexdigest()
        self.encodes_words_alone = _supports_per_word_encoding(config)
        self.ignores_spacing = self.encodes_words_alone and WORD_SPLIT in _steps(
            config, "pre_tokenizer"
        )
        self._keeps_bytes = self.encodes_words_alone and _keeps_bytes(config)
        self._words = PieceCache()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text, encoding each distinct word only once if the config allows it."""
        if not self.encodes_words_alone:
            return self._encode_each(texts)
        data, offsets = byte_view(texts)
        return self._words.encode(
            data, offsets, _find_word_starts(data, offsets), self._encode_words
        )

    @cached_property
    def _library(self):
        if self._is_json:
            # Spark already runs one task per core.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            tokenizer = tokenizers.Tokenizer.from_buffer(self._content)
            tokenizer.no_truncation()
            tokenizer.no_padding()
            if hasattr(tokenizer.model, "_resize_cache"):
                # The library's word cache outlives its tokenizer, so workers would leak memory with every task.
                tokenizer.model._resize_cache(0)
            return tokenizer
        return sentencepiece.SentencePieceProcessor(model_proto=self._content)

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        lengths = {
            token_id: len(token)
            for token, token_id in self._library.get_vocab().items()
        }
        return np.array(
            [lengths.get(token_id, 0) for token_id in range(max(lengths) + 1)]
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words, concatenating them if token byte lengths are known, as long texts encode twice as fast."""
        if not self._keeps_bytes:
            return self._encode_each(words)
        data, offsets = byte_view(words)
        can_concat = np.isin(offsets, _find_word_starts(data, offsets[:1]))
        can_concat[::WORDS_PER_TEXT] = False
        ids = self._encode_each(binary_array(data, offsets[~can_concat])).flatten()
        return pa.ListArray.from_arrays(
            np.searchsorted(
                lengths_to_offsets(self._token_bytes[ids.to_numpy()]), offsets
            ),
            ids,
        )

    def _encode_each(self, texts: pa.Array) -> pa.ListArray:
        strings = texts.cast(pa.large_string())
        list_type = pa.list_(pa.int32())
        batches = (
            strings[start : start + TEXTS_PER_CALL]
            for start in range(0, len(texts), TEXTS_PER_CALL)
        )
        ids = [
            pa.array(self._call_library(batch.to_pylist()), list_type)
            for batch in batches
        ]
        return pa.chunked_array(ids, list_type).combine_chunks()

    def _call_library(self, texts: list[str]) -> list[list[int]]:
        if self._is_json:
            return [
                encoding.ids
                for encoding in self._library.encode_batch_fast(
                    texts, add_special_tokens=False
                )
            ]
        return self._library.encode(texts, num_threads=1)


def _find_word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return byte offsets of text starts, spaces after definite non-whitespace, and clause punctuation after a-z."""
    is_start = data == ord(" ")
    is_start[1:] &= data[:-1] > ord(" ")
    is_start[2:] &= data[:-2] != TWO_BYTE_SPACE_LEAD
    is_start[3:] &= (data[:-3] < THREE_BYTE_SPACE_LEADS[0]) | (
        data[:-3] > THREE_BYTE_SPACE_LEADS[1]
    )
    is_punctuation = np.logical_or.reduce(
        [data[1:] == byte for byte in CLAUSE_PUNCTUATION.encode()]
    )
    is_start[1:] |= is_punctuation & (data[:-1] >= ord("a")) & (data[:-1] <= ord("z"))
    is_start[offsets[offsets < len(data)]] = True
    return np.flatnonzero(is_start)


def _steps(config: dict, component: str) -> list[dict]:
    step = config.get(component)
    return step.get("normalizers", step.get("pretokenizers", [step])) if step else []


def _supports_per_word_encoding(config: dict) -> bool:
    """Return whether the config guarantees that splitting at ``_find_word_starts`` leaves token ids unchanged."""
    match _steps(config, "pre_tokenizer"):
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            splits_at_spaces = True
        case [first_step, {"type": "ByteLevel", "add_prefix_space": False}]:
            splits_at_spaces = first_step == WORD_SPLIT
        case _:
            splits_at_spaces = False
    added_tokens = config.get("added_tokens", [])
    return (
        splits_at_spaces
        and all(step in WORD_LOCAL_NORMALIZERS for step in _steps(config, "normalizer"))
        and not any(token["rstrip"] or token["single_word"] for token in added_tokens)
        and all(
            set(token["content"]).isdisjoint(" " + CLAUSE_PUNCTUATION)
            for token in added_tokens
        )
        and not config["model"].get("dropout")
    )


def _keeps_bytes(config: dict) -> bool:
    """Return whether each input byte maps to exactly one character of one token."""
    model = config["model"]
    return (
        config["pre_tokenizer"]["type"] == "ByteLevel"
        and not (
            config["normalizer"]
            or model.get("continuing_subword_prefix")
            or model.get("end_of_word_suffix")
        )
        and all(
            character in model["vocab"]
            for character in tokenizers.pre_tokenizers.ByteLevel.alphabet()
        )
        and all(
            token["content"].isascii() and not token["lstrip"]
            for token in config["added_tokens"]
        )
    )
