"""SentencePiece tokenization in two stages: text to pre-tokens, then pre-tokens to pieces.

SentencePiece operates on whole texts, with each space replaced by a word boundary marker. If no
piece spans a word and the markers after it, the text can be split at those boundaries without
changing the tokenization.
"""

import re
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

_WORD_BOUNDARY_MARKER = "▁"
_PRE_TOKEN_PATTERN = re.compile(f"{_WORD_BOUNDARY_MARKER}+[^{_WORD_BOUNDARY_MARKER}]*")


class WordSplitter:
    """Splits texts into the pre-tokens of a ``model``: words with their leading markers."""

    def __init__(self, model_file: str | Path):
        self.model = SentencePieceProcessor(model_file=str(model_file))
        pieces = map(self.model.id_to_piece, range(len(self.model)))
        has_cross_word_pieces = any(
            _WORD_BOUNDARY_MARKER in piece.lstrip(_WORD_BOUNDARY_MARKER)
            for piece in pieces
        )
        if has_cross_word_pieces or not self.model.normalize("a").startswith(
            _WORD_BOUNDARY_MARKER
        ):
            raise ValueError(
                "this model has no pre-tokens that can be counted on their own"
            )

    def split(
        self, texts: pa.Array
    ) -> tuple[pa.DictionaryArray, np.ndarray, np.ndarray]:
        """Split texts into pre-tokens, with the same interface as ``PreTokenSplitter.split``.

        Special token strings are treated as plain text, so added-token counts are always zero.
        """
        words = [
            _PRE_TOKEN_PATTERN.findall(self.model.normalize(text))
            for text in texts.to_pylist()
        ]
        text_indices = np.repeat(np.arange(len(words)), list(map(len, words)))
        pre_tokens = pa.array(chain.from_iterable(words), pa.large_string())
        return (
            pre_tokens.dictionary_encode(),
            text_indices,
            np.zeros(len(words), np.int64),
        )


def count_word_pieces(
    model: SentencePieceProcessor, pre_tokens: list[str]
) -> list[int]:
    """Count the pieces in each pre-token.

    The first marker is stripped because the model adds it back. A lone marker would then encode to
    nothing, so it is counted as one piece.
    """
    return [len(model.encode(text[1:])) or 1 for text in pre_tokens]
