"""Chat template with vectorized rendering of conversations into a single Arrow buffer."""

import re
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from txnlake.llm.arrays import bytes_and_offsets, from_bytes, lengths_to_offsets

_BACKSLASH = ord("\\")
_ESCAPE = re.compile(r"\\(.)", re.DOTALL)


class RenderedConversations(NamedTuple):
    """Rendered conversation ``texts`` and the code point offsets of each turn's content."""

    texts: pa.Array
    content_starts: np.ndarray
    content_ends: np.ndarray


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as ``opening``, role, ``separator``, content and ``closing``.

    Control strings are the markers stripped of surrounding whitespace. Within a role or content,
    they are escaped with a backslash after the first character, and backslashes are doubled. This
    prevents turn injection, even if the tokenizer treats the markers as special tokens.
    """

    opening: str = "<turn>"
    separator: str = "<says>\n"
    closing: str = "</turn>\n"

    def __post_init__(self) -> None:
        first_chars = {control[:1] for control in self.controls}
        other_chars = "".join(control[1:] for control in self.controls)
        has_valid_chars = "".join(self.markers).isascii() and "\\" not in "".join(
            self.markers
        )
        is_nested = sum(a in b for a in self.controls for b in self.controls) > len(
            self.controls
        )
        if (
            not has_valid_chars
            or is_nested
            or min(map(len, self.controls)) < 2
            or first_chars & set(other_chars)
        ):
            raise ValueError(
                "markers must be distinct ASCII strings of two or more characters without a "
                "backslash, whose first characters occur nowhere else in them"
            )

    @property
    def markers(self) -> tuple[str, str, str]:
        """The delimiters of a turn, in order."""
        return self.opening, self.separator, self.closing

    @property
    def controls(self) -> tuple[str, ...]:
        """The control strings, which are always escaped within a role or content."""
        return tuple(marker.strip() for marker in self.markers)

    def render(
        self, roles: pa.Array, contents: pa.Array, turn_counts: np.ndarray
    ) -> RenderedConversations:
        """Render consecutive conversations of ``turn_counts`` turns using vectorized operations.

        Computes output offsets from the segment lengths, then scatters the bytes to those offsets.
        """
        fields = {1: _Field(roles, self.controls), 3: _Field(contents, self.controls)}
        byte_lengths, char_lengths = np.empty((2, len(roles), 5), np.int64)
        byte_lengths[:, ::2] = char_lengths[:, ::2] = [*map(len, self.markers)]
        for segment, field in fields.items():
            byte_lengths[:, segment], char_lengths[:, segment] = (
                field.sizes,
                field.chars,
            )
        byte_offsets = lengths_to_offsets(byte_lengths.ravel())
        starts = byte_offsets[:-1].reshape(byte_lengths.shape)

        buffer = pa.allocate_buffer(byte_offsets[-1])
        output = np.frombuffer(buffer, np.uint8)
        for marker, marker_starts in zip(self.markers, starts[:, ::2].T):
            output[marker_starts[:, None] + np.arange(len(marker))] = np.frombuffer(
                marker.encode(), np.uint8
            )
        for segment, field in fields.items():
            field.scatter(output, starts[:, segment])

        first_segments = lengths_to_offsets(turn_counts) * 5
        char_offsets = lengths_to_offsets(char_lengths.ravel())
        content_starts = char_offsets[3::5] - np.repeat(
            char_offsets[first_segments[:-1]], turn_counts
        )
        texts = from_bytes(buffer, byte_offsets[first_segments], pa.string())
        return RenderedConversations(
            texts, content_starts, content_starts + char_lengths[:, 3]
        )

    def parse(self, text: str) -> list[tuple[str, str]]:
        """Parse formatted text into the original role and content of each turn."""
        *turns, trailing_text = text.split(self.closing)
        if trailing_text or not all(turn.startswith(self.opening) for turn in turns):
            raise ValueError("the text was not formatted with this template")
        fields = (
            turn.removeprefix(self.opening).split(self.separator) for turn in turns
        )
        return [
            (self.unescape(role), self.unescape(content)) for role, content in fields
        ]

    @staticmethod
    def unescape(text: str) -> str:
        """Remove the escape backslashes that formatting added to a role or content."""
        return _ESCAPE.sub(r"\1", text)


class _Field:
    """A column of turn roles or contents, with a mask of the bytes that need escaping."""

    def __init__(self, values: pa.Array, controls: tuple[str, ...]) -> None:
        self.data, self.offsets = bytes_and_offsets(values)
        self.is_escaped = self.data == _BACKSLASH
        for control in controls:
            self.is_escaped[self._find(control.encode()) + 1] = True
        self.escapes_before = lengths_to_offsets(self.is_escaped)
        escape_counts = np.diff(self.escapes_before[self.offsets])
        self.sizes = np.diff(self.offsets) + escape_counts
        self.chars = pc.utf8_length(values).to_numpy() + escape_counts

    def _find(self, control: bytes) -> np.ndarray:
        """Return the start offsets of ``control``, ignoring matches that span multiple values."""
        matches = np.flatnonzero(self.data == control[0])
        value_ends = self.offsets[np.searchsorted(self.offsets, matches, "right")]
        matches = matches[matches + len(control) <= value_ends]
        for i, byte in enumerate(control):
            matches = matches[self.data[matches + i] == byte]
        return matches

    def scatter(self, output: np.ndarray, starts: np.ndarray) -> None:
        """Write each escaped value to ``output`` at its offset in ``starts``."""
        shifts = np.repeat(
            starts - lengths_to_offsets(self.sizes)[:-1], np.diff(self.offsets)
        )
        target_indices = np.arange(len(self.data)) + self.escapes_before[1:] + shifts
        output[target_indices] = self.data
        output[target_indices[self.is_escaped] - 1] = _BACKSLASH
