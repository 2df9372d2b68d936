"""Estimate the accuracy of several voters (labeling functions) without ground-truth labels."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, array, col, lit, when, zeroifnull, zip_with

from spanledger.llm.columns import nested_literal, sigmoid
from spanledger.session import materialize_as_table

GOOD, ABSTAIN, POOR = 1, 0, -1

# Parameter priors, and their strength as a pseudo-count of rows.
_PRIOR_GOOD_SHARE = 0.8
_PRIOR_ACCURACY_ON_GOOD = 0.99
_PRIOR_ACCURACY_ON_POOR = 0.3
_PRIOR_ROWS = 5


@dataclass(frozen=True)
class LabelModel:
    """Dawid-Skene model: votes are conditionally independent given a row's latent class.

    Attributes:
        good_share: Fraction of rows that are good.
        accuracy_on_good: Per-voter accuracy on good rows.
        accuracy_on_poor: Per-voter accuracy on poor rows. Abstentions are uninformative.
    """

    good_share: float
    accuracy_on_good: tuple[float, ...]
    accuracy_on_poor: tuple[float, ...]

    def probability(self, votes: Column) -> Column:
        """Return the posterior probability that a row is good, given its array of votes."""
        weights = [
            # Clamp the weights so that a worse-than-chance voter is ignored rather than inverted.
            [
                min(0, math.log((1 - sensitivity) / specificity)),
                0,
                max(0, math.log(sensitivity / (1 - specificity))),
            ]
            for sensitivity, specificity in zip(
                self.accuracy_on_good, self.accuracy_on_poor
            )
        ]
        log_likelihood_ratios = zip_with(
            votes,
            nested_literal(weights, "array<array<double>>"),
            lambda vote, voter_weights: voter_weights[vote - POOR],
        )
        prior_logit = math.log(self.good_share / (1 - self.good_share))
        return sigmoid(
            aggregate(
                log_likelihood_ratios,
                lit(prior_logit),
                lambda logit, term: logit + term,
            )
        )

    def distance(self, other: LabelModel) -> float:
        """Return the maximum absolute difference between the two models' parameters."""
        params, other_params = (
            (model.good_share, *model.accuracy_on_good, *model.accuracy_on_poor)
            for model in (self, other)
        )
        return max(abs(left - right) for left, right in zip(params, other_params))


def fit_label_model(
    df: DataFrame,
    votes: Column,
    num_voters: int,
    tolerance: float = 1e-4,
    max_iterations: int = 100,
) -> LabelModel:
    """Fit the model on all rows using expectation-maximization (EM).

    The input is scanned once to count each vote pattern, and each iteration aggregates only those
    counts. Stops when every parameter changes by less than ``tolerance``, or after ``max_iterations``.
    """
    pattern_counts = materialize_as_table(df.groupBy(votes.alias("votes")).count())
    good_weight = col("count") * col("p")
    poor_weight = col("count") * (1 - col("p"))

    def estimate_accuracy(
        weight: Column, is_correct: Column, has_voted: Column, prior: float
    ) -> Column:
        correct, total = (
            F.sum(when(condition, weight)) for condition in (is_correct, has_voted)
        )
        return (zeroifnull(correct) + prior * _PRIOR_ROWS) / (
            zeroifnull(total) + _PRIOR_ROWS
        )

    vote_cols = [col("votes")[voter] for voter in range(num_voters)]
    estimates = (
        (zeroifnull(F.sum(good_weight)) + _PRIOR_GOOD_SHARE * _PRIOR_ROWS)
        / (zeroifnull(F.sum("count")) + _PRIOR_ROWS),
        array(
            *(
                estimate_accuracy(
                    good_weight, vote == GOOD, vote != ABSTAIN, _PRIOR_ACCURACY_ON_GOOD
                )
                for vote in vote_cols
            )
        ),
        array(
            *(
                estimate_accuracy(
                    poor_weight, vote == POOR, vote != ABSTAIN, _PRIOR_ACCURACY_ON_POOR
                )
                for vote in vote_cols
            )
        ),
    )
    model = LabelModel(
        _PRIOR_GOOD_SHARE,
        (_PRIOR_ACCURACY_ON_GOOD,) * num_voters,
        (_PRIOR_ACCURACY_ON_POOR,) * num_voters,
    )
    for _ in range(max_iterations):
        posteriors = pattern_counts.withColumn("p", model.probability(col("votes")))
        good_share, accuracy_on_good, accuracy_on_poor = posteriors.agg(
            *estimates
        ).first()
        previous_model = model
        model = LabelModel(good_share, tuple(accuracy_on_good), tuple(accuracy_on_poor))
        if model.distance(previous_model) < tolerance:
            break
    return model
