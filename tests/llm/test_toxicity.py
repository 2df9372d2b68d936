"""Test the subsequence kernel against its definition and the classifier on obfuscated insults."""

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from spanledger.llm.sampling import sample_per_class
from spanledger.llm.string_kernel import SubsequenceKernel
from spanledger.llm.toxicity import ToxicityClassifier
from tests.llm.made_up import (
    TOXIC_WORDS,
    collect_by_id,
    generate_text,
    table,
    insert_words,
)
from tests.support import collect_multiset, create_df

LABELS_SCHEMA = "doc_id bigint, toxic int"


def compute_subsequence_features(kernel, word):
    padded, weights, sum_squares = f" {word} ", Counter(), 0
    for order in kernel.orders:
        for indices in combinations(range(len(padded)), order):
            if (skips := indices[-1] - indices[0] + 1 - order) <= kernel.max_skips:
                weights["".join(padded[i] for i in indices)] += kernel.decay**skips
                sum_squares += kernel.decay ** (2 * skips)
    return Counter(
        {
            subsequence: weight / math.sqrt(max(sum_squares, 1))
            for subsequence, weight in weights.items()
        }
    )


def test_kernel_matrix_and_weight_table_match_explicit_features():
    kernel = SubsequenceKernel()
    words = ["dimwit", "dimxwit", "timid", "aaaaa", "", "é", "größe"]
    features = [compute_subsequence_features(kernel, word) for word in words]
    expected = np.array(
        [[sum(a[s] * b[s] for s in a) for b in features] for a in features]
    )
    assert kernel.matrix(words, words) == pytest.approx(expected, abs=1e-5)
    coefficients = np.linspace(-1, 1, len(words))
    dot_products = kernel.products(words, kernel.weights_of(words, coefficients))
    assert dot_products == pytest.approx(expected @ coefficients, abs=1e-5)


@pytest.mark.parametrize("length", [10, 80], ids=["sentences", "documents"])
def test_detects_obfuscated_insults_and_keeps_clean_texts(spark, length):
    rng = random.Random(length)
    texts = [generate_text(rng, length) for _ in range(600)]
    texts[:150] = [
        insert_words(rng, text, [rng.choice(TOXIC_WORDS)]) for text in texts[:150]
    ]
    labels = [
        *((doc_id, int(doc_id < 150)) for doc_id in range(590)),
        (590, None),
        (None, 1),
        (0, 1),
        (999, 1),
    ]
    classifier = ToxicityClassifier(
        table(spark, texts), create_df(spark, labels, LABELS_SCHEMA)
    )

    obfuscated_words = [
        "DIMWIT!",
        "d.i.m.w.i.t",
        "d i m w i t",
        "d1mw1t",
        "block-head",
        "blockxhead",
    ]
    obfuscated_words += ["scouundrel", "nincomqpoop", "scoundrels", "dim\u200bwit"]
    toxic_texts = [
        insert_words(rng, generate_text(rng, length), [word])
        for word in obfuscated_words
    ]
    toxic_texts.append(f"{generate_text(rng, 50_000)} {' '.join(TOXIC_WORDS * 5)}")
    clean_texts = [
        None,
        "",
        *(generate_text(rng, length) for _ in range(200)),
        generate_text(rng, 50_000),
    ]
    docs = table(spark, clean_texts + toxic_texts)
    assert collect_by_id(classifier.drop_toxic(docs), "text") == dict(
        enumerate(clean_texts)
    )
    scores = collect_by_id(classifier.score(docs), "toxicity")
    assert scores[0] == scores[1] == 0 and all(
        0 <= score <= 1 for score in scores.values()
    )


@pytest.mark.parametrize("labels", [[], [(0, 0), (1, 0)], [(0, 0), (2, 1)]])
def test_drops_nothing_without_toxic_training_words(spark, labels):
    docs = table(spark, ["some words", "you dimwit", " "])
    assert (
        ToxicityClassifier(docs, create_df(spark, labels, LABELS_SCHEMA))
        .drop_toxic(docs)
        .count()
        == 3
    )


def test_sample_is_capped_per_class_and_independent_of_partitioning(spark):
    docs = table(spark, [f"text {doc_id}" for doc_id in range(2000)])
    labels_df = create_df(
        spark, [(doc_id, int(doc_id < 7)) for doc_id in range(3000)], LABELS_SCHEMA
    )
    sample_a, sample_b = (
        collect_multiset(
            sample_per_class(
                docs, labels_df.repartition(partitions), "toxic", (0, 1), 50
            )
        )
        for partitions in (1, 5)
    )
    assert sample_a == sample_b and Counter(label for _, label in sample_a) == {
        0: 50,
        1: 7,
    }
