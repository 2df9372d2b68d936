"""Tests that fitted sampling rates produce the target shares or the closest feasible mixture."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from spanledger.llm.domains import DomainClassifier
from spanledger.llm.mixing import sample_mixture, fit_sampling_rates, plan_mixture
from tests.llm.made_up import TEXTS_SCHEMA, collect_by_id, table, generate_words
from tests.support import collect_multiset, create_df

LABELLED_TEXT_SCHEMA = "text string, label string"


def text(rng, lang, count=30):
    return " ".join(generate_words(rng, count, lang))


@pytest.fixture(scope="module")
def classifier(spark):
    rng = random.Random(0)
    rows = [
        (text(rng, lang), lang) for lang in ["en"] * 300 + ["de"] * 40 + ["fr"] * 40
    ]
    labelled = create_df(
        spark,
        [*rows, (None, "de"), ("word", None), ("word", "other")],
        LABELLED_TEXT_SCHEMA,
    )
    return DomainClassifier(labelled, ["en", "de", "fr", "unseen"])


def fitted(spark, token_counts, posteriors, shares, **options):
    rows = [
        (1, int(count), posterior.tolist())
        for count, posterior in zip(token_counts, posteriors)
    ]
    memberships = spark.createDataFrame(
        rows, "rows int, n_tokens int, posterior array<double>"
    )
    rates = fit_sampling_rates(
        memberships := memberships.coalesce(1).cache(), shares, **options
    )
    return np.array(
        [rate for (rate,) in memberships.select(rates.of(col("posterior"))).collect()]
    )


def test_soft_memberships_reach_targets_with_non_negative_rates(spark):
    rng = np.random.default_rng(0)
    shares = np.array([0.25, 0.35, 0.4])
    token_counts = rng.integers(1, 500, 600)
    posteriors = rng.dirichlet([1.5, 0.5, 0.4], 600)
    rates = fitted(
        spark, token_counts, posteriors, shares.tolist(), token_budget=100_000
    )
    assert rates.min() == 0
    assert (rates * token_counts) @ posteriors == pytest.approx(
        100_000 * shares, rel=1e-3
    )


def test_infeasible_targets_yield_least_squares_optimum(spark):
    posteriors = np.array([[0.9, 0.1], [0.6, 0.4]])
    rates = fitted(spark, [50, 50], posteriors, [0.0, 1.0])
    assert rates == pytest.approx([0, 0.4 / (0.6**2 + 0.4**2) / 0.5], abs=1e-3)


def test_classifier_labels_held_out_texts_and_gives_unknown_texts_uniform_posteriors(
    spark, classifier, any_size
):
    rng = random.Random(1)
    langs = ["en", "de", "fr"] * 20
    docs = table(spark, [*(text(rng, lang) for lang in langs), "0123456789", None])
    posteriors = collect_by_id(
        classifier.memberships(docs).select("key.id", "posterior"), "posterior"
    )
    assert [classifier.domains[np.argmax(posteriors[n])] for n in range(60)] == langs
    assert posteriors[60] == posteriors[61] == pytest.approx([1 / 3, 1 / 3, 1 / 3, 0])


def test_sampled_mixture_matches_target_shares_and_is_deterministic(spark, classifier):
    rng = random.Random(2)
    langs = ["en"] * 1400 + ["de"] * 400 + ["fr"] * 200
    rows = [(n, text(rng, lang), lang) for n, lang in enumerate(langs)]
    docs = create_df(
        spark, [*rows, *rows[:100], (None, None, "en")], f"{TEXTS_SCHEMA}, lang string"
    )
    sample, repartitioned_sample = (
        sample_mixture(plan_mixture(df, classifier, {"en": 2, "de": 1, "fr": 1})[0])
        for df in (docs, docs.repartition(7))
    )
    assert collect_multiset(sample["doc_id", "copy"]) == collect_multiset(
        repartitioned_sample["doc_id", "copy"]
    )
    token_counts = collect_by_id(
        sample.groupBy("lang").agg(F.sum("n_tokens").alias("tokens")), "tokens"
    )
    assert token_counts == pytest.approx(
        {"en": 31_500, "de": 15_750, "fr": 15_750}, rel=0.05
    )
    assert sample.filter("text IS NULL").isEmpty()


@pytest.mark.parametrize(
    "targets", [{"en": -1, "de": 2}, {"en": 0}, {"en": 1, "latin": 1}]
)
def test_rejects_invalid_targets(spark, classifier, targets):
    with pytest.raises(ValueError, match="targets"):
        plan_mixture(table(spark, []), classifier, targets)
