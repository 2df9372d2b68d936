"""A classifier that gives each document a probability of belonging to each domain."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    col,
    count,
    count_if,
    exp,
    explode,
    greatest,
    lit,
    log,
    pmod,
    posexplode_outer,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from spanledger.llm.columns import content_key, let, total, split_words
from spanledger.operators.skew import join_lookup
from spanledger.session import materialize_as_table

_SMOOTHING = 0.1


class DomainClassifier:
    """Multinomial naive Bayes on hashed words, with even priors, in SQL functions alone.

    Args:
        labelled: ``text`` and ``label``. Rows whose label is null or no domain are left out.
        domains: The labels to tell apart, such as sources, languages or topics. A domain without
            any labelled word gets no probability, unless that is true of all.
        buckets: How many hash values words are folded into, which bounds the model's size.
    """

    def __init__(
        self, labelled: DataFrame, domains: Sequence, buckets: int = 1 << 18
    ) -> None:
        self.domains = tuple(domains)
        self._buckets = buckets
        names = [f"domain_{number}" for number in range(len(self.domains))]
        counts = materialize_as_table(
            labelled.filter(col("label").isin(*self.domains))
            .select("label", explode(split_words(col("text"))).alias("word"))
            .groupBy(self._bucket("word"))
            .agg(
                *(
                    count_if(col("label") == d).alias(n)
                    for d, n in zip(self.domains, names)
                )
            )
        )
        self._rows, *totals = counts.agg(count("*"), *map(F.sum, names)).first()
        shares = {
            name: col(name) / words for name, words in zip(names, totals) if words
        }
        self._names, self._trained = names, list(shares)
        # Each domain is smoothed towards their mean, so that none gains from having few examples.
        mean = total([lit(0.0), *shares.values()]) / max(len(shares), 1)
        self._weights = counts.select(
            "bucket",
            *(log(share / mean + _SMOOTHING).alias(n) for n, share in shares.items()),
        )

    def memberships(
        self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """For each :func:`content_key` ``key``: its ``rows``, ``n_tokens`` and ``posterior``.

        Tokens are words, and all of them count. Since they are far from independent, their evidence
        is divided by the root of their number. A text with no known word has an even posterior.
        """
        words = docs.select(
            content_key(id_col, text_col).alias("key"), col(text_col).alias("text")
        )
        words = words.select("key.*", "text").select(
            "id",
            "digest",
            posexplode_outer(split_words(col("text"))).alias("place", "word"),
        )
        bucketed = words.select("id", "digest", "place", self._bucket("word"))
        sums = (
            join_lookup(bucketed, self._weights, ["bucket"], "left", self._rows)
            .groupBy("id", "digest")
            .agg(
                count_if(zeroifnull("place") == 0).alias("rows"),
                zeroifnull(F.max("place") + 1).cast("bigint").alias("n_tokens"),
                *(zeroifnull(F.sum(name)).alias(name) for name in self._trained),
            )
        )
        scale = col("rows") * sqrt(greatest("n_tokens", lit(1)))
        untrained = lit(float("-inf") if self._trained else 0.0)
        logits = [
            col(n) / scale if n in self._trained else untrained for n in self._names
        ]
        return sums.select(
            struct("id", "digest").alias("key"),
            "rows",
            "n_tokens",
            let(array(*logits), _softmax).alias("posterior"),
        )

    def _bucket(self, word: str) -> Column:
        bucket = pmod(xxhash64(word), lit(self._buckets))
        return when(col(word).isNotNull(), bucket).alias("bucket")


def _softmax(logits: Column) -> Column:
    def normalised(odds: Column) -> Column:
        all_odds = aggregate(odds, lit(0.0), lambda so_far, own: so_far + own)
        return transform(odds, lambda own: own / all_odds)

    return let(transform(logits, lambda own: exp(own - array_max(logits))), normalised)
