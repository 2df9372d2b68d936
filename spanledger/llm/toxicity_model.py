"""A toxicity model trained on sentence-level or document-level labels.

A sentence's toxicity is that of its highest-scoring word. All sentences in a clean text are
labelled clean. Sentences in a toxic text are pseudo-labelled by the model, with the highest-scoring
one always labelled toxic, and the SVM is refitted to these labels for a few iterations
(multiple-instance learning; Andrews et al., NIPS 2002).
"""

from __future__ import annotations

import random
import string
from collections.abc import Sequence
from dataclasses import dataclass, field, replace
from functools import cached_property

import numpy as np

from spanledger.llm.spellings import Tokens, tokenize_all, tokenize_block
from spanledger.llm.string_kernel import SubsequenceKernel, fit_nystrom_svm
from spanledger.llm.tokens import FIRST_BASE, run_starts

_REFITS = 4
_WORDS_PER_REFIT = 3000
_SVM_COST = 1.0
_PHRASE_WORDS = 4
_DISGUISED_INSULTS = 50
_DISGUISES = 40
_DISGUISE_WEIGHT = 0.5
# Assumed fraction of a toxic word's occurrences that are in toxic texts.
_INSULT_PURITY = 0.95


@dataclass
class ToxicityModel:
    """A word-level SVM, with a logistic regression that maps its margins to a text-level score."""

    kernel: SubsequenceKernel
    landmarks: list[str] = field(default_factory=lambda: [""])
    coefficients: np.ndarray = field(default_factory=lambda: np.zeros(1))
    bias: float = -1.0
    curve: np.ndarray = field(default_factory=lambda: np.zeros(4))

    @cached_property
    def _weights(self) -> np.ndarray:
        return self.kernel.weights_of(self.landmarks, self.coefficients)

    def margins(self, words: Sequence[str]) -> np.ndarray:
        """Return the SVM decision value for each word; positive values indicate toxic words."""
        return self.kernel.products(words, self._weights) + self.bias

    def scores(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return the probability that each text is toxic, or 0 for texts with no words."""
        tokens = tokenize_block(texts)
        features = _build_text_features(tokens, self.margins(tokens.spellings))
        return _sigmoid(features @ self.curve) * (
            np.bincount(tokens.text, None, len(texts)) > 0
        )


def fit_toxicity_model(
    texts: Sequence[bytes],
    is_toxic: np.ndarray,
    kernel: SubsequenceKernel,
    n_landmarks: int,
) -> ToxicityModel:
    """Fit the model. If either class has no words, all texts with words get the same score."""
    tokens = tokenize_all(texts)
    words = np.array(tokens.spellings, object)
    in_toxic = is_toxic[tokens.text]
    if in_toxic.all() or not in_toxic.any():
        odds = (in_toxic.sum() + 0.5) / ((~in_toxic).sum() + 1)
        return ToxicityModel(kernel, curve=np.array([np.log(odds), 0, 0, 0]))

    clean_freq = tokens.texts_per_word(~in_toxic)
    association = _toxic_association_scores(tokens, in_toxic)
    toxic_freq = tokens.texts_per_word(
        _select_witness_tokens(tokens, in_toxic, association)
    )
    seed_idx = _top_indices(toxic_freq, toxic_freq > 0)
    margins = kernel.products(
        words, kernel.weights_of(words[seed_idx], np.ones(len(seed_idx)))
    )
    negatives = _top_indices(clean_freq, clean_freq > 0)[:n_landmarks]
    for _ in range(_REFITS):
        # Mine hard negatives: only clean words near the decision boundary can be support vectors.
        positives = _top_indices(toxic_freq, toxic_freq > 0)
        hard_negatives = _top_indices(margins, clean_freq > 0)
        negatives = np.union1d(negatives, hard_negatives)
        landmarks = list(
            dict.fromkeys(words[[*positives[: n_landmarks // 2], *hard_negatives]])
        )[:n_landmarks]
        # Add obfuscated variants of the most frequent toxic words for robustness to inserted letters.
        augment_idx = np.repeat(positives[:_DISGUISED_INSULTS], _DISGUISES)
        augment_weights = toxic_freq[augment_idx] * _DISGUISE_WEIGHT / _DISGUISES
        coefficients, bias = fit_nystrom_svm(
            kernel,
            landmarks,
            [
                *_obfuscate_words(words[augment_idx]),
                *words[positives],
                *words[negatives],
            ],
            np.repeat([1, -1], [len(augment_idx) + len(positives), len(negatives)]),
            _SVM_COST
            * np.concatenate(
                [augment_weights, toxic_freq[positives], clean_freq[negatives]]
            ),
        )
        model = ToxicityModel(kernel, landmarks, coefficients, bias)
        margins = model.margins(words)
        word_scores = np.where(association > 0, np.maximum(margins, 0.5), margins)
        toxic_freq = tokens.texts_per_word(
            _select_witness_tokens(tokens, in_toxic, word_scores)
        )
    return replace(
        model,
        curve=_fit_logistic_regression(_build_text_features(tokens, margins), is_toxic),
    )


def _top_indices(values: np.ndarray, mask: np.ndarray) -> np.ndarray:
    indices = np.flatnonzero(mask)
    return indices[np.argsort(-values[indices], kind="stable")[:_WORDS_PER_REFIT]]


def _obfuscate_words(words: Sequence[str]) -> list[str]:
    """Insert one random letter into each word."""
    rng = random.Random(0)
    positions = (rng.randint(1, max(len(word) - 1, 1)) for word in words)
    return [
        word[:position] + rng.choice(string.ascii_lowercase) + word[position:]
        for word, position in zip(words, positions)
    ]


def _toxic_association_scores(tokens: Tokens, in_toxic: np.ndarray) -> np.ndarray:
    """Score how strongly each word, or one of its prefixes, is associated with toxic texts.

    Positive scores indicate a stronger association than expected by chance.
    """
    is_original = _non_duplicate_mask(tokens)
    doc_freqs = [
        tokens.texts_per_word(is_original & mask) for mask in (in_toxic, ~in_toxic)
    ]
    base_rate = np.clip(doc_freqs[0].sum() / (sum(doc_freqs).sum() + 1), 1e-3, 0.9)
    log_ratios = doc_freqs[0] * np.log(_INSULT_PURITY / base_rate)
    log_ratios += doc_freqs[1] * np.log((1 - _INSULT_PURITY) / (1 - base_rate))
    max_log_ratios = log_ratios
    for prefix_len in (4, 5, 6, 7):
        vocab: dict[str, int] = {}
        prefix_ids = [
            vocab.setdefault(word[:prefix_len], len(vocab)) for word in tokens.spellings
        ]
        max_log_ratios = np.maximum(
            max_log_ratios, np.bincount(prefix_ids, log_ratios)[prefix_ids]
        )
    return max_log_ratios - np.log(len(log_ratios))


def _non_duplicate_mask(tokens: Tokens) -> np.ndarray:
    """Return a token mask excluding near-duplicates of earlier texts, which inflate word counts."""
    ngram_hashes = np.zeros(len(tokens.word), np.uint64)
    for lag in range(_PHRASE_WORDS):
        ngram_hashes *= FIRST_BASE
        ngram_hashes += np.roll(tokens.word, lag).view(np.uint32)
    order = np.argsort(ngram_hashes, kind="stable")
    ngram_hashes.sort()
    n_new_ngrams = np.bincount(
        tokens.text[order][run_starts(ngram_hashes)], None, tokens.text_count
    )
    is_original = n_new_ngrams >= 0.4 * np.bincount(
        tokens.text, None, tokens.text_count
    )
    return is_original[tokens.text]


def _select_witness_tokens(
    tokens: Tokens, in_toxic: np.ndarray, word_scores: np.ndarray
) -> np.ndarray:
    """Return a mask of the highest-scoring tokens in each toxic sentence.

    Within a toxic text, a sentence is toxic if it has the highest score or a score above 0.
    """
    scores = word_scores.astype(np.float32)[tokens.word]

    def is_group_max(is_group_start: np.ndarray) -> np.ndarray:
        starts = np.flatnonzero(is_group_start)
        return scores == np.repeat(
            np.maximum.reduceat(scores, starts), np.diff(starts, append=len(scores))
        )

    is_text_start = run_starts(tokens.text)
    is_sentence_start = is_text_start | np.roll(tokens.ends_sentence, 1)
    return in_toxic & (
        is_group_max(is_text_start) | is_group_max(is_sentence_start) & (scores > 0)
    )


def _build_text_features(tokens: Tokens, margins: np.ndarray) -> np.ndarray:
    """Build per-text features: intercept, max word score, log total score and log length.

    Consecutive repeats of a word count once.
    """
    is_new = run_starts(tokens.word, tokens.text)
    text_idx = tokens.text[is_new]
    scores = np.clip(margins + 0.5, 0, 1)[tokens.word[is_new]] ** 2
    max_scores = np.zeros(tokens.text_count)
    np.maximum.at(max_scores, text_idx, scores)
    totals, n_words = (
        np.bincount(text_idx, weights, len(max_scores)) for weights in (scores, None)
    )
    return np.column_stack(
        [
            np.ones(len(max_scores)),
            max_scores,
            np.log1p(totals),
            np.log1p(n_words / 100),
        ]
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def _fit_logistic_regression(features: np.ndarray, is_toxic: np.ndarray) -> np.ndarray:
    """Fit an L2-regularized logistic regression using Newton's method."""
    ridge = np.diag([0.01, 0.1, 0.1, 1.0])
    coef = np.zeros(len(ridge))
    for _ in range(30):
        probs = _sigmoid(features @ coef)
        hessian = (features.T * probs * (1 - probs)) @ features + ridge
        coef -= np.linalg.solve(hessian, features.T @ (probs - is_toxic) + ridge @ coef)
    return coef
