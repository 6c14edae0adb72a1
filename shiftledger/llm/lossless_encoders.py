"""Lossless tokenizers. Token ids decode to the exact input bytes, so segments can be encoded
independently.

Each encoder exposes ``spellings``, the bytes of every ordinary token id; ``controls``, the ids
reserved for control tokens; ``size``, the vocabulary size; and ``encode``, which returns ordinary
token ids only.
"""

import base64
from pathlib import Path

import tiktoken
from sentencepiece import SentencePieceProcessor

# Pre-tokenization pattern used by GPT-2-style byte-level BPE vocabularies.
BYTE_BPE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_SPACE_MARK = "▁"

# A SentencePiece model is a protobuf message, so appended fields override earlier ones. These bytes
# encode a ``normalizer_spec`` with ``add_dummy_prefix`` and ``remove_extra_whitespaces`` disabled.
_PRESERVE_WHITESPACE_PROTO = bytes.fromhex("1a04 1800 2000")

# Used to detect normalisation: every common normalisation rule alters this text.
_NORMALISATION_PROBE = " Aﬁ  Ａéé\t\n"


class ByteBpeEncoder:
    """Byte-level BPE encoder loaded from a file of tokens and ranks in ``tiktoken`` format."""

    def __init__(self, ranks_file: str | Path, pattern: str = BYTE_BPE_PATTERN):
        lines = map(bytes.split, Path(ranks_file).read_bytes().splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self.spellings = {rank: token for token, rank in ranks.items()}
        self.controls: dict[str, int] = {}
        self.size = max(self.spellings) + 1
        self._encoding = tiktoken.Encoding(
            "chat", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        )

    def encode(self, text: str) -> list[int]:
        """Encode ``text`` as token ids."""
        return self._encoding.encode_ordinary(text)


class SentencePieceEncoder:
    """SentencePiece encoder that preserves whitespace. The model must support byte fallback."""

    def __init__(self, model_file: str | Path):
        proto = Path(model_file).read_bytes() + _PRESERVE_WHITESPACE_PROTO
        self._model = model = SentencePieceProcessor(model_proto=proto)
        self.size = len(model)
        self.spellings: dict[int, bytes] = {}
        self.controls: dict[str, int] = {}
        byte_ids = {}
        for token_id in range(self.size):
            piece = model.id_to_piece(token_id)
            if model.is_control(token_id):
                self.controls[piece] = token_id
            elif model.is_byte(token_id):
                byte = int(piece.strip("<>"), 16)
                byte_ids[byte], self.spellings[token_id] = token_id, bytes([byte])
            elif not model.is_unknown(token_id):
                self.spellings[token_id] = piece.replace(_SPACE_MARK, " ").encode()

        normalised = model.normalize(_NORMALISATION_PROBE).replace(_SPACE_MARK, " ")
        if len(byte_ids) < 256 or normalised != _NORMALISATION_PROBE:
            raise ValueError(
                "this model normalises texts or lacks byte fallback, so it loses some"
            )
        self._mark_ids = [byte_ids[byte] for byte in _SPACE_MARK.encode()]

    def encode(self, text: str) -> list[int]:
        """Encode ``text`` as token ids.

        A literal space marker (U+2581) is encoded as byte tokens so it does not decode to a space.
        """
        ids, *remaining_segments = map(self._model.encode, text.split(_SPACE_MARK))
        for segment_ids in remaining_segments:
            ids += self._mark_ids + segment_ids
        return ids


def load_encoder(
    path: str | Path, pattern: str = BYTE_BPE_PATTERN
) -> ByteBpeEncoder | SentencePieceEncoder:
    """Load a ``.model`` file as SentencePiece, or any other file as BPE ranks using ``pattern``."""
    return (
        SentencePieceEncoder(path)
        if Path(path).suffix == ".model"
        else ByteBpeEncoder(path, pattern)
    )
