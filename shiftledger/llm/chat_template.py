"""Chat templates and a vocabulary that maps their control strings to reserved token ids."""

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from functools import cached_property
from itertools import count, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa

from shiftledger.llm.lossless_encoders import BYTE_BPE_PATTERN, load_encoder

# Start and end markers for turns of the standard roles.
ROLE_MARKERS = {
    "system": ("<<SYS>>", "<</SYS>>"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[REPLY]", "</s>"),
}

_ESCAPE = "\\"

# Much longer runs of whitespace or non-whitespace would overflow the pre-tokenizer's regex stack.
_MAX_RUN_LENGTH = 10_000


@dataclass(frozen=True)
class ChatTemplate:
    """The control strings that delimit turns, and the roles included in the loss.

    A conversation starts with ``begin``, and each turn is wrapped in the two ``markers`` of its
    role. Any other role is written as ``other[0]``, role name, ``other[1]``, text, ``other[2]``.
    The loss covers the texts of the ``trained`` roles and, if ``learn_to_stop`` is set, their end
    markers.
    """

    begin: str = "<s>"
    markers: Mapping[str, tuple[str, str]] = field(default_factory=ROLE_MARKERS.copy)
    other: tuple[str, str, str] = ("[ROLE]", "[SAYS]", "[/ROLE]")
    trained: frozenset[str] = frozenset({"assistant"})
    learn_to_stop: bool = True

    def __post_init__(self):
        if any(len(control) < 2 or _ESCAPE in control for control in self.controls):
            raise ValueError(
                "a control string has at least two characters, and no backslash"
            )
        start_markers = [
            self.begin,
            *self.other[:2],
            *(start for start, _ in self.markers.values()),
        ]
        end_markers = {self.other[2], *(end for _, end in self.markers.values())}
        if len(set(start_markers) - end_markers) < len(start_markers):
            raise ValueError(
                "only the strings that close a turn may be used more than once"
            )

    @cached_property
    def controls(self) -> list[str]:
        """All distinct control strings, in id assignment order."""
        role_markers = (marker for pair in self.markers.values() for marker in pair)
        return list(dict.fromkeys([self.begin, *role_markers, *self.other]))

    def escape(self, text: str) -> str:
        """Insert a backslash into each control string in ``text``, and double existing backslashes."""
        return self._needs_escape.sub(lambda match: match[0] + _ESCAPE, text)

    @staticmethod
    def unescape(text: str) -> str:
        """Reverse :meth:`escape`."""
        return re.sub(r"(?s)\\(.)", r"\1", text)

    @cached_property
    def _needs_escape(self) -> re.Pattern:
        first_char_patterns = (
            f"{re.escape(c[0])}(?={re.escape(c[1:])})" for c in self.controls
        )
        return re.compile("|".join([re.escape(_ESCAPE), *first_char_patterns]))


class ChatVocabulary:
    """A tokenizer's regular ids plus one ``reserved`` id for each control string of a template.

    Encoding text produces only regular ids, so content can never inject a control token.
    """

    def __init__(
        self,
        tokenizer_file: str | Path,
        template: ChatTemplate,
        pattern: str = BYTE_BPE_PATTERN,
        control_ids: Mapping[str, int] | None = None,
    ):
        """Load a SentencePiece ``.model`` file, or a ``tiktoken`` ranks file used with ``pattern``.

        Control string ids come from ``control_ids``, falling back to the tokenizer. Strings found
        in neither are assigned new ids after the highest existing id.
        """
        self.template = template
        self._encoder = encoder = load_encoder(tokenizer_file, pattern)
        known_ids = {**encoder.controls, **(control_ids or {})}
        unused_ids = count(max([encoder.size - 1, *known_ids.values()]) + 1)
        self.reserved = {
            text: known_ids[text] if text in known_ids else next(unused_ids)
            for text in template.controls
        }
        control_bytes = {
            token_id: text.encode() for text, token_id in self.reserved.items()
        }
        if (
            len(set(control_bytes) - set(encoder.spellings)) < len(self.reserved)
            or min(control_bytes) < 0
        ):
            raise ValueError(
                "each control string needs an id of its own, which no text can give"
            )

        token_bytes = encoder.spellings | control_bytes
        ids = range(next(unused_ids))
        self.spellings = pa.array(
            [token_bytes.get(token_id, b"") for token_id in ids], pa.large_binary()
        )
        self.is_reserved = np.isin(ids, list(control_bytes))

    def encode(self, text: str) -> Iterator[np.ndarray]:
        """Escape ``text`` and yield its token ids in one or more chunks."""
        text = self.template.escape(text)
        split_points = []
        if len(text) > _MAX_RUN_LENGTH:
            runs = re.finditer(
                rf"\s{{1,{_MAX_RUN_LENGTH}}}|\S{{1,{_MAX_RUN_LENGTH}}}", text
            )
            split_points = [
                run.end() for run in runs if run.end() - run.start() == _MAX_RUN_LENGTH
            ]
        for start, end in pairwise([0, *split_points, len(text)]):
            yield np.array(self._encoder.encode(text[start:end]), np.int32)
