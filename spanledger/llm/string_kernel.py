"""A gap-weighted subsequence kernel on words, and an SVM trained on its Nyström feature map.

Word similarity is measured by shared character subsequences, each down-weighted by the number of
characters it skips (Lodhi et al., JMLR 2002). This keeps "idiot" close to "idxiot" and "idiiot".
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np

from spanledger.llm.tokens import HashSet, ragged_ranges, mix64

_FEATURE_BITS = 22
_WORDS_AT_ONCE, _ROWS_AT_ONCE = 2048, 256
_WORD_BOUNDARY = " "


@dataclass(frozen=True)
class SubsequenceKernel:
    """A string kernel defined as the inner product of hashed, gap-weighted subsequence features.

    Attributes:
        orders: Subsequence lengths. The two word boundaries count as characters.
        max_skips: Maximum characters skipped per subsequence. This bound keeps the cost linear.
        decay: Weight multiplier applied for each skipped character.
    """

    orders: tuple[int, ...] = (3, 4)
    max_skips: int = 2
    decay: float = 0.6

    def weights_of(self, words: Sequence[str], coefficients: np.ndarray) -> np.ndarray:
        """Return the weighted sum of the words' feature vectors as a dense weight vector."""
        word_idx, features, values = self._features(words)
        weights = np.bincount(
            features, values * coefficients[word_idx], 1 << _FEATURE_BITS
        )
        return weights.astype(np.float32)

    def products(self, words: Sequence[str], weights: np.ndarray) -> np.ndarray:
        """Return each word's inner product with a weight vector from :meth:`weights_of`.

        The cost is independent of the number of words used to build ``weights``.
        """
        results = [np.zeros(0)]
        for start in range(0, len(words), _WORDS_AT_ONCE):
            batch = words[start : start + _WORDS_AT_ONCE]
            word_idx, scales, subsequences = self._walk(batch)
            sums = sum(
                weights.take(features) * values for features, values in subsequences
            )
            results.append(np.bincount(word_idx, sums) * scales)
        return np.concatenate(results)

    def matrix(self, words: Sequence[str], landmarks: Sequence[str]) -> np.ndarray:
        """Compute the kernel matrix, with one row per word and one column per landmark."""
        columns, landmark_features, landmark_values = self._features(landmarks)
        order = np.argsort(landmark_features, kind="stable")
        feature_index = HashSet(
            landmark_features[order].view(np.uint64) << 64 - _FEATURE_BITS
        )
        blocks = []
        for start in range(0, len(words), _ROWS_AT_ONCE):
            batch = words[start : start + _ROWS_AT_ONCE]
            rows, features, values = self._features(batch)
            left, positions = feature_index.find(
                features.view(np.uint64) << 64 - _FEATURE_BITS
            )
            right = order[positions]
            cells = rows[left] * len(landmarks) + columns[right]
            sums = np.bincount(
                cells,
                values[left] * landmark_values[right],
                len(batch) * len(landmarks),
            )
            blocks.append(sums.reshape(len(batch), -1).astype(np.float32))
        return np.concatenate(blocks)

    def _features(
        self, words: Sequence[str]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the word index, feature index and value of each word's distinct subsequences."""
        word_idx, scales, subsequences = self._walk(words)
        features, values = map(np.array, zip(*subsequences))
        keys, inverse = np.unique(
            (word_idx << _FEATURE_BITS | features)[values > 0], False, True
        )
        word_idx, features = np.divmod(keys, 1 << _FEATURE_BITS)
        return (
            word_idx,
            features,
            np.bincount(inverse, values[values > 0]) * scales[word_idx],
        )

    def _walk(
        self, words: Sequence[str]
    ) -> tuple[np.ndarray, np.ndarray, Iterator[tuple]]:
        """Return each character's word index, each word's scale and a subsequence iterator.

        For each skip pattern, the iterator yields the feature and value at every character.
        The scale normalizes a word without repeated subsequences to unit norm.
        """
        joined = _WORD_BOUNDARY + (2 * _WORD_BOUNDARY).join(words) + _WORD_BOUNDARY
        max_span = max(self.orders) + self.max_skips
        chars = np.frombuffer(
            (joined + _WORD_BOUNDARY * max_span).encode("utf-32-le"), np.uint32
        )
        sizes = np.fromiter(map(len, words), np.int64) + 2
        word_idx, positions = ragged_ranges(sizes)
        remaining = sizes[word_idx] - positions
        char_hashes = [
            (
                mix64(chars.astype(np.uint64) * max_span + slot) >> 64 - _FEATURE_BITS
            ).view(np.int64)
            for slot in range(max(self.orders))
        ]
        patterns = [
            ((0, *offsets), self.decay ** (offsets[-1] + 1 - order))
            for order in self.orders
            for offsets in combinations(range(1, order + self.max_skips), order - 1)
        ]

        def iter_subsequences() -> Iterator[tuple[np.ndarray, np.ndarray]]:
            for offsets, value in patterns:
                features = char_hashes[0][: len(word_idx)].copy()
                for slot, offset in enumerate(offsets[1:], 1):
                    features ^= char_hashes[slot][offset : offset + len(word_idx)]
                yield features, (remaining > offsets[-1]) * np.float32(value)

        sq_norms = sum(
            np.maximum(sizes - offsets[-1], 0) * value**2 for offsets, value in patterns
        )
        return word_idx, 1 / np.sqrt(np.maximum(sq_norms, 1)), iter_subsequences()


def fit_nystrom_svm(
    kernel: SubsequenceKernel,
    landmarks: Sequence[str],
    words: Sequence[str],
    signed_labels: np.ndarray,
    sample_weights: np.ndarray,
) -> tuple[np.ndarray, float]:
    """Fit a squared-hinge SVM and return its landmark coefficients and bias.

    Words are projected onto the span of the landmarks (Williams and Seeger, NIPS 2000). The SVM is
    linear in that space, and Newton's method converges in a few iterations.
    """
    eigenvalues, eigenvectors = np.linalg.eigh(
        kernel.matrix(landmarks, landmarks).astype(float)
    )
    above_tolerance = eigenvalues > 1e-5 * max(eigenvalues[-1], 1)
    whitening = eigenvectors[:, above_tolerance] / np.sqrt(eigenvalues[above_tolerance])
    features = np.ones((len(words), above_tolerance.sum() + 1), np.float32)
    np.matmul(
        kernel.matrix(words, landmarks), np.float32(whitening), out=features[:, :-1]
    )
    features *= signed_labels[:, None]

    def slack(coef: np.ndarray) -> np.ndarray:
        return np.maximum(1 - features @ np.float32(coef), 0)

    def loss(coef: np.ndarray) -> float:
        return coef @ coef + sample_weights @ slack(coef) ** 2

    coef, sqrt_weights = np.zeros(features.shape[1]), np.float32(
        np.sqrt(sample_weights)
    )
    while True:
        is_support = slack(coef) > 0
        weighted = features[is_support]
        weighted *= sqrt_weights[is_support, None]
        hessian = weighted.T @ weighted + np.eye(len(coef))
        step = np.linalg.solve(hessian, sqrt_weights[is_support] @ weighted) - coef
        next_coef = min((coef + step / 2**halvings for halvings in range(8)), key=loss)
        if loss(next_coef) > loss(coef) * (1 - 1e-3):
            return whitening @ next_coef[:-1], float(next_coef[-1])
        coef = next_coef
