"""Score document quality by combining weighted votes from heuristic rules.

Requiring every rule to pass would drop good documents on each rule's false positives. Instead,
rules vote, their accuracies are estimated from their agreement, and each document gets a
probability of being good.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, expr, inline, when

from spanledger.llm.columns import content_key, join_fields
from spanledger.llm.label_model import ABSTAIN, GOOD, POOR, LabelModel, fit_label_model
from spanledger.llm.text_measures import text_metrics
from spanledger.session import materialize_as_table


@dataclass(frozen=True)
class QualityRule:
    """A pair of SQL predicates over :func:`text_metrics`. The rule abstains if neither is true."""

    name: str
    good_if: str
    poor_if: str

    def vote(self) -> Column:
        """Return the rule's vote for a row of text metrics."""
        return (
            when(expr(self.poor_if), POOR)
            .when(expr(self.good_if), GOOD)
            .otherwise(ABSTAIN)
        )


RULES = (
    QualityRule("length", "n_words >= 50", "n_words < 10"),
    QualityRule(
        "word_length",
        "word_chars > 3 * n_words AND word_chars < 8 * n_words",
        "word_chars < 2.5 * n_words OR word_chars > 10 * n_words",
    ),
    QualityRule(
        "symbols", "n_symbols < 0.02 * n_words", "n_symbols > 2 + 0.1 * n_words"
    ),
    QualityRule(
        "letters",
        "n_non_letters < 0.1 * word_chars",
        "n_non_letters > 40 + 0.12 * word_chars",
    ),
    QualityRule(
        "capitals",
        "n_capitals < 0.1 * word_chars",
        "n_capitals > 20 + 0.3 * word_chars",
    ),
    QualityRule(
        "exclamations",
        "n_exclamations < 0.05 * n_words",
        "n_exclamations > 2 + 0.2 * n_words",
    ),
    QualityRule(
        "stop_words", "n_stop_words >= 6", "n_stop_words < 2 AND n_words >= 50"
    ),
    QualityRule(
        "line_ends", "n_ended_lines > 0.8 * n_lines", "n_ended_lines < 0.4 * n_lines"
    ),
    QualityRule(
        "repeated_lines",
        "n_dup_lines < 0.1 * n_lines",
        "n_dup_lines > 1 + 0.3 * n_lines",
    ),
    QualityRule(
        "repeated_passages",
        "n_repeat_words < 0.1 * n_words",
        "n_repeat_words > 0.3 * n_words",
    ),
    QualityRule(
        "stutters", "n_stutters < 0.05 * n_words", "n_stutters > 2 + 0.2 * n_words"
    ),
    QualityRule(
        "variety",
        "n_distinct_words > 4 * sqrt(n_words)",
        "n_distinct_words < 3 * sqrt(n_words) - 9",
    ),
)


def score_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> tuple[DataFrame, LabelModel]:
    """Add the :func:`text_metrics` columns, the rules' ``votes`` and a ``quality`` probability.

    Metrics are computed once, and the label model is fitted on all rows after deduplication. Null
    or blank text gets quality 0. Ids may be null or duplicated.

    Returns:
        All input rows with the added columns, and the model of estimated rule accuracies.
    """
    join_key = content_key(id_col, text_col)
    metrics = materialize_as_table(
        docs.select(
            join_key.alias("key"), inline(array(text_metrics(col(text_col))))
        ).distinct()
    )
    with_votes = metrics.withColumn("votes", array(*(rule.vote() for rule in rules)))
    model = fit_label_model(with_votes, col("votes"), len(rules))
    quality = when(col("n_words") > 0, model.probability(col("votes"))).otherwise(0.0)
    return join_fields(docs, join_key, with_votes.withColumn("quality", quality)), model
