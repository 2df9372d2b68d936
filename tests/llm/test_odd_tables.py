"""Test all operators and stages on nulls, duplicates, long texts, name collisions and empty input."""

import random
import re
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql.functions import col, lit

import corpus_pipeline
from spanledger.llm.corpus import LANGUAGE_TARGETS, URL_RULES, read_table
from spanledger.llm.decontamination import BenchmarkScanner
from spanledger.llm.domains import DomainClassifier
from spanledger.llm.html_extraction import extract_main_text
from spanledger.llm.jaccard_join import JaccardJoin
from spanledger.llm.license_scan import scan_licenses
from spanledger.llm.mixing import plan_mixture
from spanledger.llm.quality import score_quality
from spanledger.llm.secret_scan import SecretScanner
from spanledger.llm.substring_dedup import remove_repeated_passages
from spanledger.llm.toxicity import ToxicityClassifier
from spanledger.llm.url_filter import UrlFilter, label_by_host_words
from tests.llm.made_up import DOCUMENTS_SCHEMA, generate_text
from tests.support import collect_multiset, write_rows

TEXT, LONG_TEXT = (
    generate_text(random.Random(n_words), n_words) for n_words in (50, 60_000)
)
EDGE_CASE_ROWS = [
    (None, None, None, None, None),
    (None, TEXT, "en", "a", 1),
    (1, TEXT, "en", None, 1),
    (1, TEXT, "en", None, 1),
    (2, "", None, "a", 0),
    (3, None, "de", "a", None),
    (4, " \n", "xx", "a", 2),
    (5, LONG_TEXT, "en", "a", 7),
]
# Names that collide with the operators' intermediate columns or require quoting.
PASSTHROUGH_COLUMNS = (
    "_key _KEY_ _facts _fields _found _host _paths _bins _suffix _statistics _salt key id label "
    "size digest count rows start end p bins place word"
).split() + ["a.b", "with space"]


def mixture(docs, _):
    labelled_df = docs.select("text", col("lang").alias("label"))
    return plan_mixture(
        docs, DomainClassifier(labelled_df, list(LANGUAGE_TARGETS)), LANGUAGE_TARGETS
    )[0]


# Operators keyed by one of the columns they add.
OPERATORS = {
    "n_removed": lambda docs, _: remove_repeated_passages(docs),
    "toxicity": lambda docs, read: ToxicityClassifier(docs, read("labels")).score(docs),
    "license_terms": lambda docs, _: scan_licenses(docs),
    "container": lambda docs, _: extract_main_text(docs, "source", "text"),
    "rate": mixture,
    "secrets": lambda docs, _: SecretScanner().scan(docs),
    "n_hit": lambda docs, read: BenchmarkScanner(read("benchmark")).scan(docs),
    "n_shingles": lambda docs, _: JaccardJoin(docs).label_documents(),
    "verdict": lambda docs, _: UrlFilter(
        label_by_host_words(docs, url_col="text")
    ).judge(docs, URL_RULES, "text"),
    "quality": lambda docs, _: score_quality(docs)[0],
}
NATIVE_OPERATORS = ("license_terms", "rate", "verdict", "quality")


@pytest.fixture(scope="module", params=[EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def corpus(request, spark, tmp_path_factory):
    """Return the input rows, their data directory and a DataFrame with passthrough columns added."""
    rows = request.param
    corpus_dir = tmp_path_factory.mktemp("corpus")
    labels = rows and [(1, 1, 0), (1, 1, 0), (None, 1, 1), (3, None, 1), (5, 1, None)]
    benchmark_items = rows and [
        (None, None),
        (1, ""),
        (2, "nowhere found"),
        (2, "nowhere found"),
    ]
    write_rows(corpus_dir / "documents.parquet", DOCUMENTS_SCHEMA, rows)
    write_rows(
        corpus_dir / "labels.parquet", "doc_id bigint, quality int, toxic int", labels
    )
    write_rows(
        corpus_dir / "benchmark.parquet", "item_id bigint, text string", benchmark_items
    )
    docs = read_table(spark, str(corpus_dir), "documents")
    return (
        rows,
        str(corpus_dir),
        docs.withColumns({name: lit(name) for name in PASSTHROUGH_COLUMNS}),
    )


def assert_passthrough_columns_preserved(df):
    assert set(
        collect_multiset(df.select(*(f"`{name}`" for name in PASSTHROUGH_COLUMNS)))
    ) <= {tuple(PASSTHROUGH_COLUMNS)}


def test_operators_preserve_input_and_overwrite_output_columns(spark, corpus):
    rows, corpus_dir, docs = corpus

    def check_operator(output_col):
        stale_df = docs.withColumn(output_col.upper(), lit("stale"))
        result = OPERATORS[output_col](
            stale_df, lambda name: read_table(spark, corpus_dir, name)
        )
        assert result.columns[: len(docs.columns)] == docs.columns
        assert collect_multiset(result["doc_id", "lang"]) == Counter(
            (row[0], row[2]) for row in rows
        ), output_col
        assert not {(None,), ("stale",)} & set(
            collect_multiset(result.select(col(output_col).cast("string")))
        )
        assert_passthrough_columns_preserved(result)
        forbidden_nodes = "Cartesian|NestedLoop" + "|Python|Arrow|Pandas" * (
            output_col in NATIVE_OPERATORS
        )
        assert not re.search(
            forbidden_nodes, result._jdf.queryExecution().executedPlan().toString()
        )

    with ThreadPoolExecutor(4) as pool:
        list(pool.map(check_operator, OPERATORS))


def test_stages_preserve_clean_rows_and_input_columns(spark, corpus):
    rows, corpus_dir, docs = corpus
    id_counts = Counter(row[:1] for row in rows)
    expected = {"jaccard_join": id_counts - Counter([(1,)])}

    def check_stage(name, stage):
        result = stage(spark, docs, corpus_dir)
        assert_passthrough_columns_preserved(result)
        if name == "domain_mixing":
            assert set(collect_multiset(result.select("text"))) <= {
                (TEXT,),
                (LONG_TEXT,),
            }
        else:
            assert result.dtypes == docs.dtypes
            assert collect_multiset(result.select("doc_id")) == expected.get(
                name, id_counts
            ), name

    with ThreadPoolExecutor(4) as pool:
        list(pool.map(check_stage, *zip(*corpus_pipeline.STAGES)))
