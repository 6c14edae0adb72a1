"""Run a ``tokenizers`` definition in two stages: pre-tokenization and subword tokenization."""

import json
import re
import string

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from shiftledger.llm.batches import (
    split_by_byte_class,
    get_bytes_and_offsets,
    offsets_to_text_indices,
)

# Normalizer and pre-tokenizer configuration of tokenizers that lowercase and drop whitespace.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_SPLITTERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    }
]

# Words of printable ASCII and Latin or Cyrillic letters can be split by byte class alone. The
# apostrophe, the dotted capital I and all other characters need the full pre-tokenizer.
UNUSUAL_CHARACTER_PATTERN = re.compile(r"[^\t\n\r -&(-~À-ÖØ-öø-įı-ɏЀ-џ]")

_SPACE, _DIGIT, _LETTER, _SYMBOL = 0, -1, 1, 2
_BYTE_CLASSES = np.full(256, _SYMBOL, np.int8)
_BYTE_CLASSES[list(string.whitespace.encode())] = _SPACE
_BYTE_CLASSES[list(string.digits.encode())] = _DIGIT
_BYTE_CLASSES[[*string.ascii_letters.encode(), *range(128, 256)]] = _LETTER


def _parse_pre_tokenizer_steps(definition: dict) -> tuple[list[dict], list[dict]]:
    """Return the splitting steps and any trailing ``ByteLevel`` step that only remaps bytes."""
    step = definition["pre_tokenizer"]
    steps = step.get("pretokenizers", [step]) if step else []
    if not steps or any(step.get("prepend_scheme") == "first" for step in steps):
        raise ValueError(
            "this tokenizer has no pre-tokens that can be counted on their own"
        )
    last_step = steps[-1]
    only_remaps_bytes = not (
        last_step.get("use_regex", True) or last_step.get("add_prefix_space")
    )
    if last_step["type"] == "ByteLevel" and only_remaps_bytes:
        return steps[:-1], [last_step]
    return steps, []


def _build_tokenizer(**components) -> Tokenizer:
    empty_model = {"type": "BPE", "vocab": {}, "merges": []}
    return Tokenizer.from_str(
        json.dumps({"version": "1.0", "model": empty_model, **components})
    )


class PreTokenSplitter:
    """Splits texts into a tokenizer's pre-tokens. It is lightweight, as it holds no vocabulary."""

    def __init__(self, definition: dict):
        added_tokens = definition["added_tokens"]
        unsupported_options = ["lstrip", "rstrip", "single_word"] + [
            "normalized"
        ] * bool(definition["normalizer"])
        if any(
            token[option] for token in added_tokens for option in unsupported_options
        ):
            raise ValueError("only added tokens that match literally are supported")
        longest_first = sorted(
            (token["content"] for token in added_tokens), key=len, reverse=True
        )
        self._added = re.compile("|".join(map(re.escape, longest_first)) or "(?!)")

        normalizer, (split_steps, _) = definition[
            "normalizer"
        ], _parse_pre_tokenizer_steps(definition)
        self._library = _build_tokenizer(
            normalizer=normalizer,
            pre_tokenizer={"type": "Sequence", "pretokenizers": split_steps},
        )
        normalizer_steps = (normalizer or {}).get("normalizers")
        self._by_words = (normalizer_steps, split_steps) == (
            _WORD_NORMALIZERS,
            _WORD_SPLITTERS,
        )

    def split(
        self, texts: pa.Array
    ) -> tuple[pa.DictionaryArray, np.ndarray, np.ndarray]:
        """Return the pre-tokens (unordered), their text indices and added-token counts per text."""
        fast_path_texts = []
        fallback_tokens = []
        fallback_indices = []
        added_counts = []
        for text_index, text in enumerate(texts.to_pylist()):
            parts = self._added.split(text)
            added_counts.append(len(parts) - 1)
            # ``tokenizers`` tracks every character's offset, so use it only as a fallback.
            fast_path_text, *parts = (
                _separate_unusual_words(" ".join(parts))
                if self._by_words
                else ("", *parts)
            )
            fast_path_texts.append(fast_path_text.lower())
            for part in filter(None, parts):
                fallback_tokens += self._cut_by_library(part)
            fallback_indices += [text_index] * (
                len(fallback_tokens) - len(fallback_indices)
            )

        data, offsets = get_bytes_and_offsets(
            pa.array(fast_path_texts, pa.large_string())
        )
        fast_path_tokens, starts, _ = split_by_byte_class(data, offsets, _BYTE_CLASSES)
        pre_tokens = pa.concat_arrays(
            [fast_path_tokens, pa.array(fallback_tokens, pa.large_string())]
        )
        text_indices = np.append(
            offsets_to_text_indices(starts, offsets),
            np.array(fallback_indices, np.int64),
        )
        return (
            pre_tokens.dictionary_encode(),
            text_indices,
            np.array(added_counts, np.int64),
        )

    def _cut_by_library(self, text: str) -> list[str]:
        if self._library.normalizer is not None:
            text = self._library.normalizer.normalize_str(text)
        return [
            pre_token
            for pre_token, _ in self._library.pre_tokenizer.pre_tokenize_str(text)
        ]


def _separate_unusual_words(text: str) -> tuple[str, str]:
    """Split a text into fast-path words and words containing ``UNUSUAL_CHARACTER_PATTERN``."""
    if not UNUSUAL_CHARACTER_PATTERN.search(text):
        return text, ""
    fast_path_words, fallback_words = [], []
    for word in text.split(" "):
        (
            fallback_words
            if UNUSUAL_CHARACTER_PATTERN.search(word)
            else fast_path_words
        ).append(word)
    return " ".join(fast_path_words), " ".join(fallback_words)


def build_subword_tokenizer(definition: dict) -> Tokenizer:
    """Build a tokenizer that splits one ``PreTokenSplitter`` pre-token into subwords."""
    _, byte_level_steps = _parse_pre_tokenizer_steps(definition)
    return _build_tokenizer(
        model=definition["model"], pre_tokenizer=next(iter(byte_level_steps), None)
    )


def count_pieces(tokenizer: Tokenizer, pre_tokens: list[str]) -> list[int]:
    """Count the subwords in each pre-token with a :func:`build_subword_tokenizer` tokenizer."""
    tokenize = tokenizer.model.tokenize
    byte_level = tokenizer.pre_tokenizer
    if byte_level is not None:
        pre_tokens = [byte_level.pre_tokenize_str(text)[0][0] for text in pre_tokens]
    return [len(tokenize(text)) for text in pre_tokens]
