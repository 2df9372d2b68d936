"""Tokenize text and normalize words obfuscated with symbols, leetspeak or letter spacing."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from spanledger.llm.tokens import SPLIT_ON_SPACE_LOWER, Words, ragged_ranges, run_starts

# Maps leetspeak digits and symbols to the letters they replace.
_LEETSPEAK_TABLE = bytes.maketrans(b"013457@$", b"oieastas")
_ASCII_SYMBOLS = bytes(
    byte for byte in range(128) if not chr(byte).isalnum() and chr(byte) not in " @$"
)
_NON_WORD_PATTERN = re.compile(r"[^\w ]+")
_SENTENCE_ENDS = list(b".!?")
_PIECE_BYTES, _PIECE_STRIDE = 28, 14
_TEXTS_PER_BATCH = 250


@dataclass(frozen=True)
class Tokens:
    """Tokens from a collection of texts, lowercased and stripped of symbols.

    Attributes:
        spellings: The vocabulary of normalized words.
        word, text: For each token, its index in ``spellings`` and the index of its text.
        ends_sentence: For each token, whether it is the last in its sentence.
    """

    spellings: list[str]
    word: np.ndarray
    text: np.ndarray
    ends_sentence: np.ndarray
    text_count: int

    def texts_per_word(self, selection: np.ndarray) -> np.ndarray:
        """Return the document frequency of each spelling, counting only the selected tokens."""
        pair_keys = np.sort(
            self.word[selection] * np.int64(self.text_count) + self.text[selection]
        )
        return np.bincount(
            pair_keys[run_starts(pair_keys)] // self.text_count,
            None,
            len(self.spellings),
        )


def tokenize_block(texts: Sequence[bytes]) -> Tokens:
    """Tokenize a block of texts. A normalized spelling may be listed once per raw variant.

    Three or more consecutive single letters are merged into one word. Very long words, such as text
    without spaces, are split into overlapping pieces.
    """
    words = Words(texts, SPLIT_ON_SPACE_LOWER)
    data = np.frombuffer(words.data, np.uint8)
    text_idx = np.repeat(np.arange(len(texts), dtype=np.int32), words.counts)
    is_continuation = _continues_spaced_word(words, data, text_idx)
    starts = words.starts[~is_continuation]
    ends = words.ends[~np.roll(is_continuation, -1)]
    word_idx, piece_idx = ragged_ranges(
        np.maximum((ends - starts - 1) // _PIECE_STRIDE, 1)
    )
    words.starts = starts[word_idx] + piece_idx * _PIECE_STRIDE
    words.ends = np.minimum(ends[word_idx], words.starts + _PIECE_BYTES)

    hashes = words.hashes()
    order = np.argsort(hashes)
    is_run_start = run_starts(hashes[order])
    vocab_ids = np.empty(len(order), np.int32)
    vocab_ids[order] = np.cumsum(is_run_start) - 1
    spellings = _normalize_spellings(
        data, words.starts[order[is_run_start]], words.ends[order[is_run_start]]
    )
    raw = np.frombuffer(b"\n".join([b"", *texts, b""]), np.uint8)
    ends_sentence = np.isin(raw[words.ends - 1], _SENTENCE_ENDS) | (
        raw[words.ends] == ord("\n")
    )
    return Tokens(
        spellings,
        vocab_ids,
        text_idx[~is_continuation][word_idx],
        ends_sentence,
        len(texts),
    )


def tokenize_all(texts: Sequence[bytes]) -> Tokens:
    """Tokenize any number of texts in batches, building a single deduplicated vocabulary."""
    vocab: dict[str, int] = {}
    batches = []
    for batch_start in range(0, max(len(texts), 1), _TEXTS_PER_BATCH):
        batch = tokenize_block(texts[batch_start : batch_start + _TEXTS_PER_BATCH])
        vocab_ids = np.int32(
            [vocab.setdefault(spelling, len(vocab)) for spelling in batch.spellings]
        )
        batches.append(
            (vocab_ids[batch.word], batch.text + batch_start, batch.ends_sentence)
        )
    return Tokens(list(vocab), *map(np.concatenate, zip(*batches)), len(texts))


def _continues_spaced_word(
    words: Words, data: np.ndarray, text_idx: np.ndarray
) -> np.ndarray:
    """Return a mask of the words after the first in each run of three or more single letters."""
    sizes = words.ends - words.starts
    last_bytes = data[words.ends - 1]
    is_letter = (sizes == 1) | (sizes == 2) & (
        (last_bytes > 0x7F) | np.isin(last_bytes, list(_ASCII_SYMBOLS))
    )
    continues_run = is_letter & np.roll(is_letter, 1) & ~run_starts(text_idx)
    return continues_run & (np.roll(continues_run, 1) | np.roll(continues_run, -1))


def _normalize_spellings(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> list[str]:
    """Return the normalized spelling of each byte range, processing all ranges as one string."""
    range_idx, offsets = ragged_ranges(ends - starts + 1)
    joined = data[starts[range_idx] + offsets]
    joined[joined == ord(" ")] = ord(".")
    joined[np.cumsum(ends - starts + 1) - 1] = ord(" ")
    normalized = (
        joined.tobytes()
        .translate(_LEETSPEAK_TABLE, _ASCII_SYMBOLS)
        .decode(errors="ignore")
    )
    return _NON_WORD_PATTERN.sub("", normalized.lower()).split(" ")[:-1]
