"""Five-stage pipeline that turns raw documents into a training mixture.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory
described in :mod:`spanledger.llm.corpus`. Every stage except the last preserves its input columns.

Null or empty text is never flagged, deduplicated or redacted, so it passes through until the mixing
stage drops it. Rows with a null id are never treated as duplicates. Rows that share an id are
deduplicated to one row. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spanledger.llm.corpus import (
    LANGUAGE_TARGETS,
    train_language_classifier,
    read_table,
    train_toxicity_classifier,
)
from spanledger.llm.decontamination import BenchmarkScanner
from spanledger.llm.jaccard_join import JaccardJoin
from spanledger.llm.mixing import sample_mixture, plan_mixture
from spanledger.llm.secret_scan import SecretScanner
from spanledger.session import materialize_as_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the corpus's labelled documents."""
    labelled_docs, labels = (
        read_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    return train_toxicity_classifier(labelled_docs, labels).drop_toxic(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the smallest id in each cluster."""
    return JaccardJoin(docs).drop_duplicates()


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the content overlaps the benchmark."""
    return BenchmarkScanner(read_table(spark, sf_dir, "benchmark")).drop_documents(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact all secrets and update ``n_chars`` for the affected documents."""
    return SecretScanner().redact(docs, length_col="n_chars")


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample and upsample documents to match each language's target token share.

    Adds or overwrites ``n_tokens``, ``posterior``, ``rate``, ``copies`` and ``copy``.
    """
    labelled_docs, labels = (
        read_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    mixture_plan, _ = plan_mixture(
        docs, train_language_classifier(labelled_docs, labels), LANGUAGE_TARGETS
    )
    return sample_mixture(mixture_plan)


STAGES = [
    ("toxicity", drop_toxic),
    ("jaccard_join", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("secret_scan", redact_secrets),
    ("domain_mixing", mix_languages),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus, materializing each result in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_as_table(stage(spark, docs, sf_dir))
    return docs
