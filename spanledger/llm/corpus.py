"""Table loading, classifier training and settings for a corpus directory.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` for a subset
of them (doc_id, quality, toxic), ``benchmark`` (item_id, text) and ``pages`` (page_id, url, html).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from spanledger.llm.domains import DomainClassifier
from spanledger.llm.sampling import sample_per_class
from spanledger.llm.toxicity import ToxicityClassifier
from spanledger.llm.url_filter import ALLOW, BLOCK

# Target fraction of training tokens for each language.
LANGUAGE_TARGETS = {"en": 0.4, "de": 0.2, "fr": 0.2, "es": 0.2}

# Static allow and block rules by domain and path.
URL_RULES = {
    "org/": ALLOW,
    "example.org/es/": BLOCK,
    "example.org/en/1": BLOCK,
    "com/fr/": ALLOW,
    "com/de/": BLOCK,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 20% holdout set used for toxicity evaluation."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def train_toxicity_classifier(docs: DataFrame, labels: DataFrame) -> ToxicityClassifier:
    """Train a toxicity classifier, excluding the holdout labels."""
    return ToxicityClassifier(docs, labels.filter(~is_held_out()))


def train_language_classifier(
    docs: DataFrame, labels: DataFrame, texts_per_language: int = 2000
) -> DomainClassifier:
    """Train a classifier for the target languages on a sample of documents labelled high quality."""
    high_quality_ids = labels.filter(col("quality") == 1).select("doc_id")
    lang_labels = docs.select("doc_id", "lang").join(high_quality_ids, "doc_id", "semi")
    sample = sample_per_class(
        docs, lang_labels, "lang", list(LANGUAGE_TARGETS), texts_per_language
    )
    return DomainClassifier(sample, list(LANGUAGE_TARGETS))
