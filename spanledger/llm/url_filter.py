"""Allow or block URLs using explicit rules, falling back to a classifier on lexical features."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_remove,
    arrays_overlap,
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    least,
    length,
    lit,
    log1p,
    log2,
    regexp_count,
    regexp_extract,
    replace,
    split,
    sqrt,
    struct,
    substring_index,
    when,
    xxhash64,
)

from spanledger.llm.boosted_trees import BINS, fit_boosted_trees
from spanledger.llm.columns import let, unique_column_name, with_fields
from spanledger.llm.urls import (
    longest_matching_rule,
    extract_host,
    path_of,
    extract_query,
)
from spanledger.operators.skew import join_lookup
from spanledger.session import materialize_as_table

ALLOW, BLOCK = "allow", "block"

# Hostname keywords that indicate gambling, adult, drug-selling, advertising and spam sites.
UNWANTED_HOST_WORDS = (
    "ads",
    "adult",
    "bets",
    "betting",
    "casino",
    "escort",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
    "warez",
    "xxx",
)

_SMOOTHING_URLS = 20


def label_by_host_words(
    urls: DataFrame, keywords: Sequence[str] = UNWANTED_HOST_WORDS, url_col: str = "url"
) -> DataFrame:
    """Weakly label a crawl: a ``url`` is ``unwanted`` if any word in its host is in ``keywords``."""
    host_words = split(extract_host(col(url_col)), "[^a-z]+")
    is_unwanted = arrays_overlap(host_words, lit(list(keywords)))
    return urls.select(col(url_col).alias("url"), is_unwanted.alias("unwanted"))


class UrlFilter:
    """A boosted-tree classifier on URL lengths, depth, digits, entropy, parameters and suffixes.

    The trees and suffix statistics are fitted on all distinct ``labelled`` rows, which must have a
    ``url`` and a boolean ``unwanted``. Rows with a null in either column are dropped. With no
    training rows, the model blocks nothing. ``boosting_params`` are forwarded to
    :func:`fit_boosted_trees`.
    """

    def __init__(self, labelled: DataFrame, **boosting_params: float) -> None:
        train_df = materialize_as_table(
            labelled.select("url", "unwanted").dropna().distinct()
        )
        prior = train_df.agg(avg(col("unwanted").cast("int"))).first()[0] or 0.0
        self._unseen = struct(
            lit(prior).alias("rate"), lit(0).cast("bigint").alias("urls")
        )
        n_urls = count("*")
        rate = (count_if("unwanted") + prior * _SMOOTHING_URLS) / (
            n_urls + _SMOOTHING_URLS
        )
        # Drop rare suffixes to avoid target leakage: their rates would reveal individual labels.
        self._suffixes = materialize_as_table(
            train_df.select(
                "unwanted", explode(array(*_suffix_keys("url"))).alias("suffix")
            )
            .groupBy("suffix")
            .agg(struct(rate.alias("rate"), n_urls.alias("urls")).alias("statistics"))
            .filter(col("statistics.urls") >= _SMOOTHING_URLS)
        )
        self._suffix_count = self._suffixes.count()
        binned, bins_col = self._with_bins(train_df, "url")
        examples = binned.select(
            col(bins_col).alias("bins"), col("unwanted").alias("label")
        )
        self.trees = fit_boosted_trees(examples, **boosting_params)

    def judge(
        self,
        df: DataFrame,
        rules: Mapping[str, str],
        url_col: str = "url",
        threshold: float = 0.5,
    ) -> DataFrame:
        """Add ``host``, ``path``, the matching ``rule``, the model's ``risk`` and the ``verdict``.

        A matching rule determines the verdict (see :func:`longest_matching_rule`). Otherwise, the
        URL is blocked if its risk exceeds ``threshold``. A URL that is null or lacks ``://`` has an
        empty host and path, matches no rule and is scored normally. Each verdict depends only on
        the row's URL, so duplicate rows are allowed.
        """
        if not set(rules.values()) <= {ALLOW, BLOCK}:
            raise ValueError(f"a rule's verdict must be {ALLOW!r} or {BLOCK!r}")
        binned, bins_col = self._with_bins(df, url_col)
        scored_url = struct(
            extract_host(col(url_col)).alias("host"),
            path_of(col(url_col)).alias("path"),
            self.trees.probability(col(bins_col)).alias("risk"),
        )

        def add_verdict(scored: Column) -> Column:
            rule = longest_matching_rule(scored["host"], scored["path"], rules)
            model_verdict = when(scored["risk"] > threshold, BLOCK).otherwise(ALLOW)
            verdict = coalesce(rule["verdict"], model_verdict)
            return scored.withField("rule", rule["rule"]).withField("verdict", verdict)

        return with_fields(binned, let(scored_url, add_verdict)).drop(bins_col)

    def _with_bins(self, df: DataFrame, url_col: str) -> tuple[DataFrame, str]:
        """Add a column of binned features and return the DataFrame and the new column's name."""
        features, temp_cols = _lexical_features(col(url_col)), []
        for suffix in _suffix_keys(url_col):
            join_key = unique_column_name(df, "suffix")
            stats_col = unique_column_name(df, "statistics")
            keyed = df.withColumn(join_key, suffix)
            lookup = self._suffixes.toDF(join_key, stats_col)
            df = join_lookup(
                keyed, lookup, [join_key], "left", self._suffix_count
            ).drop(join_key)
            statistics = coalesce(stats_col, self._unseen)
            features += [BINS * sqrt(statistics["rate"]), 2 * log1p(statistics["urls"])]
            temp_cols.append(stats_col)
        bins = array(
            *(least(feature, lit(BINS - 1)).cast("int") for feature in features)
        )
        bins_col = unique_column_name(df, "bins")
        return (
            df.select("*", explode(array(bins)).alias(bins_col)).drop(*temp_cols),
            bins_col,
        )


def _suffix_keys(url_col: str) -> list[Column]:
    """Return hashed join keys for the TLD, the last two host labels and the file extension."""
    host = extract_host(col(url_col))
    path = path_of(col(url_col))
    suffixes = (
        substring_index(host, ".", -1),
        substring_index(host, ".", -2),
        regexp_extract(path, r"\.\w{1,8}\z", 0),
    )
    return [xxhash64(lit(kind), suffix) for kind, suffix in enumerate(suffixes)]


def _lexical_features(url: Column) -> list[Column]:
    """Return lexical features, each scaled so that its integer part is the bin index."""
    host = extract_host(url)
    path = path_of(url)
    query = extract_query(url)
    url = coalesce(url, lit(""))

    def count_matches(text: Column, pattern: str) -> Column:
        return regexp_count(text, lit(pattern))

    return [
        *(8 * log1p(length(part)) for part in (url, path, query)),
        length(host),
        count_matches(path, "[^/]+"),
        count_matches(host, "[^.]+"),
        count_matches(host, "-"),
        count_matches(query, "[^&;]+"),
        *(
            BINS * count_matches(part, "[0-9]") / (length(part) + 1)
            for part in (url, host)
        ),
        *(10 * let(part, _entropy) for part in (url, host)),
    ]


def _entropy(text: Column) -> Column:
    """Compute the Shannon entropy in bits per character."""

    def add_entropy_term(acc: Column, character: Column) -> Column:
        probability = 1 - length(replace(text, character)) / length(text)
        return acc - probability * log2(probability)

    return aggregate(
        array_remove(array_distinct(split(text, "")), ""), lit(0.0), add_entropy_term
    )
