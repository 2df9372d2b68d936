"""Queries that run each operator with its standard parameters on a full corpus table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    length,
    sha2,
    size,
    transform,
)

from spanledger.llm.columns import split_words
from spanledger.llm.corpus import (
    LANGUAGE_TARGETS,
    URL_RULES,
    is_held_out,
    train_language_classifier,
    read_table,
    train_toxicity_classifier,
)
from spanledger.llm.decontamination import BenchmarkScanner
from spanledger.llm.html_extraction import extract_main_text
from spanledger.llm.jaccard_join import JaccardJoin
from spanledger.llm.license_scan import scan_licenses
from spanledger.llm.mixing import plan_mixture
from spanledger.llm.quality import score_quality
from spanledger.llm.secret_scan import BASE_RULES, SecretScanner
from spanledger.llm.substring_dedup import remove_repeated_passages
from spanledger.llm.url_filter import UrlFilter, label_by_host_words


def _digest(parts: Column, separator: str) -> Column:
    return sha2(array_join(parts, separator), 256)


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words removed from each document by deduplicating 20-word passages."""
    deduplicated = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    text_digest = _digest(split_words(col("kept_text")), " ")
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", text_digest.alias("kept_sha256")
    )


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and flag whether its label was held out of training."""
    docs = read_table(spark, data_dir, "documents")
    return (
        train_toxicity_classifier(docs, read_table(spark, data_dir, "labels"))
        .score(docs)
        .select(
            "doc_id",
            is_held_out().alias("held_out"),
            col("toxicity").alias("score"),
            (col("toxicity") >= 0.5).cast("int").alias("predicted"),
        )
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licenses, their most restrictive terms and the matching sentences."""
    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        array_join("licenses", ",").alias("licenses"),
        "license_terms",
        array_join("license_sentences", ",").alias("license_sentences"),
    )


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    articles = extract_main_text(read_table(spark, data_dir, "pages"))
    return articles.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def domain_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sampling rates and copy counts that give each language its target token share."""
    docs = read_table(spark, data_dir, "documents")
    classifier = train_language_classifier(docs, read_table(spark, data_dir, "labels"))
    sampling_plan, _ = plan_mixture(docs, classifier, LANGUAGE_TARGETS)
    posteriors = (
        col("posterior")[k].alias(f"p_{d}") for k, d in enumerate(classifier.domains)
    )
    return sampling_plan.select(
        "doc_id", "source", "lang", "n_tokens", *posteriors, "rate", "copies"
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of the base rule matches."""
    scanned = SecretScanner().scan(read_table(spark, data_dir, "documents"))
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        return transform(
            secrets, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )

    return scanned.select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        _digest(format_spans(filter_by_kind(*base_kinds)), ",").alias("base_sha256"),
        array_join(format_spans(col("secrets")), ",").alias("spans"),
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much each document overlaps the benchmark and which items it matches."""
    scanner = BenchmarkScanner(read_table(spark, data_dir, "benchmark"))
    return scanner.scan(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        _digest(col("item_ids"), ",").alias("items_sha256"),
        "contaminated",
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and a Jaccard threshold of 0.8."""
    clustered = JaccardJoin(read_table(spark, data_dir, "documents")).label_documents()
    return clustered.select("doc_id", "n_shingles", "component_id")


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decide whether each page's URL is allowed, using fixed rules and then lexical features."""
    pages = read_table(spark, data_dir, "pages")
    classified = UrlFilter(label_by_host_words(pages)).judge(pages, URL_RULES)
    return classified.select("page_id", "host", "path", "rule", "verdict", "risk")


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the documents that pass the length, repetition and quality score thresholds."""
    scored, _ = score_quality(read_table(spark, data_dir, "documents"))
    base_failed = (col("n_words") < 20) | (
        100 * col("n_repeat_words") > 30 * col("n_words")
    )
    return scored.select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        base_failed.alias("base_failed"),
        (~base_failed & (col("quality") >= 0.5)).alias("kept"),
        "quality",
    )
