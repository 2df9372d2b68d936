"""Vectorized word tokenization and n-gram hashing for blocks of UTF-8 texts."""

from __future__ import annotations

import hashlib
import string
from collections.abc import Sequence

import numpy as np

_SPACE = ord(" ")
_LIMB_MASKS = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)
_LONG_WORD_BYTES = 32

# Odd multipliers for two independent rolling hashes.
FIRST_BASE = 0x9E3779B97F4A7C15
SECOND_BASE = 0xD1342543DE82EF95

# Byte translation tables that map every separator to a space.
SPLIT_ON_SPACE = bytes.maketrans(b"\t\n\x0b\x0c\r", b"     ")
SPLIT_ON_SPACE_LOWER = SPLIT_ON_SPACE.lower()
SPLIT_ON_SYMBOLS_LOWER = bytes(
    byte if byte > 0x7F or chr(byte) in string.ascii_letters + string.digits else _SPACE
    for byte in range(256)
).lower()


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on 64-bit integers."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def ragged_ranges(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return all pairs ``(i, j)`` with ``j < counts[i]``, in order, as two arrays."""
    group_idx = np.repeat(np.arange(len(counts)), counts)
    return group_idx, np.arange(len(group_idx)) - np.repeat(
        np.cumsum(counts) - counts, counts
    )


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row and every row that differs from the previous one."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return changed


class Words:
    """A tokenized block of texts, with words indexed consecutively across the block.

    Attributes:
        data: The translated texts, concatenated with spaces around each.
        starts, ends: Byte offsets of each word in ``data``.
        text_starts: Byte offset of each text in ``data``.
        firsts, counts: First word index and word count of each text.
    """

    def __init__(self, texts: Sequence[bytes], translation: bytes) -> None:
        self.data = b" ".join([b"", *texts, b" " * 8]).translate(translation)
        in_word = np.frombuffer(self.data, np.uint8) != _SPACE
        word_bounds = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        self.starts = word_bounds[::2].copy()
        self.ends = word_bounds[1::2].copy()
        self.text_starts = np.cumsum([1, *(len(text) + 1 for text in texts)])
        text_bounds = np.searchsorted(self.starts, self.text_starts)
        self.firsts = text_bounds[:-1]
        self.counts = np.diff(text_bounds)

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word, reading eight bytes at a time."""
        limbs = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        sizes = self.ends - self.starts
        first_limb = limbs[self.starts] & _LIMB_MASKS[np.minimum(sizes, 8)]
        hashes = mix64(first_limb + sizes.view(np.uint64) * FIRST_BASE)
        pending = np.flatnonzero(sizes > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining = sizes[pending] - offset
            limb = (
                limbs[self.starts[pending] + offset]
                & _LIMB_MASKS[np.minimum(remaining, 8)]
            )
            hashes[pending] = mix64(hashes[pending] ^ limb)
            pending = pending[remaining > 8]
        for i in pending:
            digest = hashlib.blake2b(
                self.data[self.starts[i] : self.ends[i]], digest_size=8
            )
            hashes[i] = int.from_bytes(digest.digest())
        return hashes

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and text-relative word offset of each ``length``-word window."""
        return ragged_ranges(np.maximum(self.counts - length + 1, 0))

    def shingles(self, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, first word index and size of each ``length``-word shingle.

        A shorter text produces a single shingle, provided it has at least one word.
        """
        text_idx, offsets = ragged_ranges(
            np.maximum(self.counts - length + 1, self.counts > 0)
        )
        return (
            text_idx,
            self.firsts[text_idx] + offsets,
            np.minimum(self.counts, length)[text_idx],
        )

    def byte_span(self, text_idx: int, start: int, end: int) -> tuple[int, int]:
        """Convert a text's word range ``[start, end)`` to byte offsets within that text."""
        first = self.firsts[text_idx]
        offset = self.text_starts[text_idx]
        return int(self.starts[first + start] - offset), int(
            self.ends[first + end - 1] - offset
        )


class RollingHash:
    """Rabin-Karp hashes: a word n-gram hashes to the sum of ``word[i] * base**i``, modulo 2**64.

    The computation is vectorized over all positions: each hash is a difference of prefix sums,
    divided by the power of the base at the n-gram's start.
    """

    def __init__(self, word_hashes: np.ndarray, base: int = FIRST_BASE) -> None:
        count = len(word_hashes)
        self._sums = np.zeros(count + 1, np.uint64)
        np.cumsum(
            word_hashes * np.cumprod(np.full(count, base, np.uint64)),
            out=self._sums[1:],
        )
        self._inverses = np.cumprod(np.full(count, pow(base, -1, 1 << 64), np.uint64))

    def at(self, starts: np.ndarray, sizes: np.ndarray | int) -> np.ndarray:
        """Return the hashes of the n-grams with the given start indices and sizes."""
        return (self._sums[starts + sizes] - self._sums[starts]) * self._inverses[
            starts
        ]

    def everywhere(self, size: int) -> np.ndarray:
        """Return the hash of every ``size``-word n-gram, including those crossing text boundaries."""
        sums = self._sums[size:] - self._sums[:-size]
        return sums * self._inverses[: len(sums)]


class HashSet:
    """A sorted hash array for batch lookups, with a prefilter that rejects most non-members."""

    def __init__(self, sorted_hashes: np.ndarray) -> None:
        self._hashes = sorted_hashes
        bits = min(len(sorted_hashes).bit_length() + 5, 26)
        self._shift = 64 - bits
        self._filter = np.zeros(1 << bits, bool)
        self._filter[sorted_hashes >> self._shift] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return all matching pairs as indices into ``hashes`` and indices into the set."""
        candidates = np.flatnonzero(
            self._filter[(hashes >> self._shift).view(np.int64)]
        )
        starts = np.searchsorted(self._hashes, hashes[candidates])
        idx, offsets = ragged_ranges(
            np.searchsorted(self._hashes, hashes[candidates], "right") - starts
        )
        return candidates[idx], starts[idx] + offsets
