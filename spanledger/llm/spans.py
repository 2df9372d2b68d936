"""Utilities for half-open ``[start, end)`` spans within a text."""

from __future__ import annotations

from collections.abc import Iterable

Span = tuple[int, int]

_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))


def merge_spans(spans: Iterable[Span]) -> list[Span]:
    """Merge overlapping or adjacent spans and return them in sorted order."""
    merged: list[Span] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def replace_spans(text: bytes, spans: Iterable[Span], replacement: bytes) -> str:
    """Merge the byte spans, replace each with ``replacement`` and return the decoded text."""
    segments, position = [], 0
    for start, end in merge_spans(spans):
        segments.append(text[position:start])
        position = end
    return replacement.join([*segments, text[position:]]).decode(errors="replace")


def code_point_offsets(text: bytes, byte_offsets: Iterable[int]) -> dict[int, int]:
    """Map each UTF-8 byte offset to its code point offset."""
    offsets, position, count = {}, 0, 0
    for offset in sorted(byte_offsets):
        count += len(text[position:offset].translate(None, _CONTINUATION_BYTES))
        offsets[offset], position = count, offset
    return offsets
