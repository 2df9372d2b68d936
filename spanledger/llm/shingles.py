"""Shingle sets, bitmap signatures, and candidate pair generation within a tile."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from fractions import Fraction

import numpy as np

from spanledger.llm.tokens import (
    SPLIT_ON_SPACE_LOWER,
    RollingHash,
    Words,
    run_starts,
    mix64,
)

_MIN_BITMAP_BITS = 128
_BITS_PER_SHINGLE = 2


def shingle_sets(texts: Sequence[bytes], length: int) -> list[np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct ``length``-word shingles."""
    words = Words(texts, SPLIT_ON_SPACE_LOWER)
    text_idx, starts, sizes = words.shingles(length)
    hashes = mix64(RollingHash(words.hashes()).at(starts, sizes))
    split_keys = np.arange(1, len(texts))
    for text_hashes in np.split(hashes, text_idx.searchsorted(split_keys)):
        text_hashes.sort()
    is_run_start = run_starts(hashes, text_idx)
    return np.split(
        hashes[is_run_start], text_idx[is_run_start].searchsorted(split_keys)
    )


def bitmap(shingles: np.ndarray) -> bytes:
    """Build a bitmap signature in which each shingle flips one bit. Its width is a power of two.

    Shared shingles flip the same bits, so the Hamming distance between two signatures is at most
    the size of the sets' symmetric difference (the bitmap filter of Sandes, Teodoro and Melo,
    Information Systems 2020).
    """
    num_bits = (
        1 << (max(_BITS_PER_SHINGLE * len(shingles), _MIN_BITMAP_BITS) - 1).bit_length()
    )
    flip_counts = np.bincount(
        (shingles & (num_bits - 1)).view(np.int64), minlength=num_bits
    )
    return np.packbits(flip_counts.astype(np.uint8) & 1).tobytes()


def intersection_size(left: np.ndarray, right: np.ndarray) -> int:
    """Return the size of the intersection of two sorted, non-empty sets."""
    return int(
        np.count_nonzero(right.take(right.searchsorted(left), mode="clip") == left)
    )


def meets_jaccard_threshold(
    overlap: np.ndarray | int, total_size: np.ndarray | int, threshold: Fraction
):
    """Check the Jaccard threshold from two sets' overlap and summed sizes, without rounding."""
    return threshold.denominator * overlap >= threshold.numerator * (
        total_size - overlap
    )


class Tile:
    """Similarly sized documents, sorted by size. Each probe is compared with the partners after it."""

    def __init__(
        self,
        sizes: np.ndarray,
        bitmaps: Sequence[bytes],
        is_probe: np.ndarray,
        is_partner: np.ndarray,
    ) -> None:
        self._sizes = sizes
        self._is_probe = is_probe
        self._is_partner = is_partner
        num_limbs = min(map(len, bitmaps)) // 8
        chunked_bitmaps = (
            np.frombuffer(signature, np.uint64).reshape(-1, num_limbs)
            for signature in bitmaps
        )
        self._bitmaps = np.array(
            [np.bitwise_xor.reduce(chunks) for chunks in chunked_bitmaps]
        )

    def candidates(
        self, threshold: Fraction, labels: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each probe with the partners whose bitmap overlap bound meets the threshold.

        Documents with equal labels are not compared. The caller may change labels between probes.
        """
        for probe in np.flatnonzero(self._is_probe):
            partners = np.flatnonzero(self._is_partner & (labels != labels[probe]))
            partners = partners[partners > probe]
            differing_bits = np.bitwise_count(
                self._bitmaps[partners] ^ self._bitmaps[probe]
            )
            total_sizes = self._sizes[partners] + self._sizes[probe]
            max_overlap = (
                total_sizes - differing_bits.sum(axis=1, dtype=np.int64)
            ) // 2
            partners = partners[
                meets_jaccard_threshold(
                    np.minimum(max_overlap, self._sizes[probe]), total_sizes, threshold
                )
            ]
            if len(partners):
                yield probe, partners
