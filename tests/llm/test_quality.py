"""Test the text quality metrics and the label model's unsupervised accuracy estimates."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import array

from spanledger.llm.label_model import POOR, fit_label_model
from spanledger.llm.quality import score_quality
from tests.llm import brute_force
from tests.llm.made_up import collect_by_id, generate_text, table
from tests.support import create_df

BASE_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def test_metrics_match_brute_force(spark):
    rng, fragments = random.Random(0), [
        *["a ", "b ", "a\n"] * 9,
        "🚲# ",
        " \n",
        "\r\n",
        "\u00a0",
        "<|",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(150))) for _ in range(400)]
    texts += [
        None,
        "a " * 8,
        "a " * 9,
        "a " * 100_000,
        " ".join(map(str, range(50_000))) * 2,
    ]
    scored_df, _ = score_quality(table(spark, texts))
    assert collect_by_id(scored_df, *BASE_METRIC_COLUMNS) == dict(
        enumerate(map(brute_force.text_counts, texts))
    )


def test_label_model_recovers_accuracies_without_labels(spark):
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.9, 0.8, 0.7, 0.6])
    true_labels = np.where(rng.random((20_000, 1)) < 0.7, 1, -1)
    votes = true_labels * np.where(rng.random((20_000, 5)) < accuracies, 1, -1)
    votes *= rng.random(votes.shape) < 0.8
    votes_df = create_df(
        spark, votes.tolist(), ", ".join(f"v{i} int" for i in range(5))
    )
    model = fit_label_model(votes_df, array(*votes_df.columns), 5, tolerance=1e-3)
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert model.accuracy_on_good == pytest.approx(tuple(accuracies), abs=0.03)
    assert model.accuracy_on_poor == pytest.approx(tuple(accuracies), abs=0.03)


@pytest.mark.parametrize("junk_of_each_kind", [0, 15])
def test_rejects_junk_and_keeps_good_text_that_fails_one_rule(spark, junk_of_each_kind):
    rng = random.Random(0)
    good_texts = [
        generate_text(rng, 80).removesuffix("."),
        *(generate_text(rng, 30 + i) for i in range(300)),
    ]
    corruptions = (
        lambda words: " | ".join(word for word in words if len(word) > 4) + " |",
        lambda words: " ".join(f"{word.upper()}!!" for word in words),
        lambda words: " ".join(f"{word}$$$" for word in words),
        lambda words: " ".join(word for word in words[:6] for _ in range(20)),
    )
    junk_texts = [
        corrupt(generate_text(rng, 120).split())
        for corrupt in corruptions * junk_of_each_kind
    ]
    scored_df, _ = score_quality(table(spark, [*good_texts, *junk_texts, None, " "]))
    assert POOR in collect_by_id(scored_df, "votes")[0]
    assert set(collect_by_id(scored_df.filter("quality >= 0.5"), "quality")) == set(
        range(len(good_texts))
    )
