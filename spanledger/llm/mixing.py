"""Resample a corpus so that each domain has a target share of the tokens.

Domain membership is soft: a document's tokens count towards each domain in proportion to its
posterior. Per-domain sampling rates therefore cannot be computed directly, so per-document rates
are fitted by least squares instead.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    when,
)

from spanledger.llm.columns import (
    nested_literal,
    content_key,
    dot,
    join_fields,
    unit_hash,
)
from spanledger.llm.domains import DomainClassifier
from spanledger.session import materialize_as_table

_MAX_STEP = 1e4


@dataclass(frozen=True)
class SamplingRates:
    """Per-document sampling rates, stored as projected gradient descent steps from ``start``.

    A document's gradient depends only on its posterior and the domain residuals. Each step is
    therefore one number per domain, and the rates never have to be materialized between passes.

    Attributes:
        residuals: Expected minus target tokens for each domain, as a fraction of the corpus.
    """

    start: float
    max_rate: float
    steps: tuple[tuple[float, ...], ...]
    residuals: tuple[float, ...]

    def of(self, posterior: Column) -> Column:
        """Return the sampling rate (expected copies) for a document with this posterior."""

        def apply_step(rate: Column, step: Column) -> Column:
            updated_rate = rate - dot(posterior, step, len(self.residuals))
            return least(greatest(updated_rate, lit(0.0)), lit(self.max_rate))

        return aggregate(
            nested_literal(self.steps, "array<array<double>>"),
            lit(self.start),
            apply_step,
        )

    @property
    def loss(self) -> float:
        """The sum of the squared residuals."""
        return sum(residual**2 for residual in self.residuals)


def fit_sampling_rates(
    memberships: DataFrame,
    target_shares: Sequence[float],
    token_budget: int | None = None,
    max_rate: float = 8.0,
    tolerance: float = 1e-4,
    max_passes: int = 100,
) -> SamplingRates:
    """Fit rates in ``[0, max_rate]`` so that expected tokens per domain best match the targets.

    Each pass is one aggregation over ``memberships``. Gradients are normalized by token count, so
    document length does not affect the rate, and step sizes use the Barzilai-Borwein method.
    Fitting stops when every residual is within ``tolerance`` or, if the targets are infeasible,
    when the loss plateaus or ``max_passes`` is reached. Check ``SamplingRates.residuals`` to see
    whether the targets were met.
    """
    tokens = col("rows") * col("n_tokens")
    corpus_tokens = memberships.agg(F.sum(tokens)).first()[0]
    if not corpus_tokens:
        return SamplingRates(
            1.0, max_rate, (), tuple(-share for share in target_shares)
        )
    budget_ratio = 1.0 if token_budget is None else token_budget / corpus_tokens
    weight = tokens / corpus_tokens
    posterior = col("posterior")
    rate = col("rate")
    agg_exprs = [
        F.sum(weight * (rate - col("before")) ** 2),
        *(
            F.sum(weight * rate * posterior[k]) - budget_ratio * share
            for k, share in enumerate(target_shares)
        ),
    ]

    def evaluate(
        rates: SamplingRates, previous_rates: SamplingRates
    ) -> tuple[SamplingRates, float]:
        rate_cols = {
            "rate": rates.of(posterior),
            "before": previous_rates.of(posterior),
        }
        rate_delta_sq, *residuals = (
            memberships.withColumns(rate_cols).agg(*agg_exprs).first()
        )
        return replace(rates, residuals=tuple(residuals)), rate_delta_sq

    rates = SamplingRates(
        float(min(budget_ratio, max_rate)), max_rate, (), tuple(target_shares)
    )
    (rates, _), step_size = evaluate(rates, rates), 1.0
    for _ in range(max_passes):
        if max(map(abs, rates.residuals)) <= tolerance * budget_ratio:
            break
        step = tuple(step_size * residual for residual in rates.residuals)
        candidate, rate_delta_sq = evaluate(
            replace(rates, steps=(*rates.steps, step)), rates
        )
        if candidate.loss > rates.loss and step_size > 1:
            # A step size of 1 guarantees descent, because weights and posteriors both sum to 1.
            step_size = max(step_size / 4, 1.0)
            continue
        residual_delta_sq = sum(
            (new - old) ** 2 for new, old in zip(candidate.residuals, rates.residuals)
        )
        improvement, rates = rates.loss - candidate.loss, candidate
        if improvement <= tolerance**2 * rates.loss:
            break
        step_size = min(max(rate_delta_sq / residual_delta_sq, 1.0), _MAX_STEP)
    return rates


def plan_mixture(
    docs: DataFrame,
    classifier: DomainClassifier,
    targets: Mapping[object, float],
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    **fit_kwargs: float,
) -> tuple[DataFrame, SamplingRates]:
    """Add ``n_tokens``, the domain ``posterior``, the fitted ``rate`` and the sampled ``copies``.

    ``targets`` maps the classifier's domains to weights. ``fit_kwargs`` is passed to
    :func:`fit_sampling_rates`; without a ``token_budget``, the mixture is the size of the corpus.
    ``copies`` is the rate rounded up or down using a hash of the id, text and seed, so retries are
    deterministic. Null or blank text gets rate 0. Ids may be null. Duplicate rows each count
    towards the fit and get the same number of copies.
    """
    weights = [targets.get(domain, 0.0) for domain in classifier.domains]
    if min(weights) < 0 or not sum(weights) or targets.keys() - set(classifier.domains):
        raise ValueError(
            "targets must weigh the classifier's domains, none below 0 and not all 0"
        )
    memberships = materialize_as_table(classifier.memberships(docs, id_col, text_col))
    rates = fit_sampling_rates(
        memberships, [weight / sum(weights) for weight in weights], **fit_kwargs
    )
    rate = when(col("n_tokens") > 0, rates.of(col("posterior"))).otherwise(0.0)
    copies = floor(col("rate") + unit_hash("key", lit(seed)))
    sampling_plan = (
        memberships.withColumn("rate", rate).withColumn("copies", copies).drop("rows")
    )
    return join_fields(docs, content_key(id_col, text_col), sampling_plan), rates


def sample_mixture(sampling_plan: DataFrame) -> DataFrame:
    """Explode each row of the plan into ``copies`` rows, with a zero-based index in ``copy``."""
    copy_index = explode(sequence(lit(0), col("copies") - 1))
    return sampling_plan.filter(col("copies") > 0).withColumn("copy", copy_index)
