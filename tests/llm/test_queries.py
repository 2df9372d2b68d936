"""Test the built-in queries on the sample corpus against reference SQL, plain Python and labels."""

import html
import re
import zlib
from collections import Counter

import duckdb
import pyarrow.parquet as pq
import pytest

from spanledger.llm import queries, queries_sql
from spanledger.llm.__main__ import main
from spanledger.llm.corpus import LANGUAGE_TARGETS
from tests.llm import brute_force
from tests.llm.brute_force import sha256
from tests.llm.made_up import collect_by_id, read_sample_rows
from tests.support import assert_same_rows

REFERENCE_SQL = {
    queries.substring_dedup: queries_sql.WORDS_KEPT_AFTER_SUBSTRING_DEDUP,
    queries.benchmark_decontamination: queries_sql.BENCHMARK_HITS,
    queries.jaccard_join: queries_sql.JACCARD_COMPONENTS,
}


@pytest.fixture(scope="module")
def texts(data_dir):
    return {
        row["doc_id"]: row["text"] for row in read_sample_rows(data_dir, "documents")
    }


@pytest.fixture(scope="module")
def labels(data_dir):
    return {row["doc_id"]: row for row in read_sample_rows(data_dir, "labels")}


@pytest.fixture
def answer(spark, data_dir):
    def run_query(query, *columns):
        result = query(spark, data_dir)
        return collect_by_id(result, *columns or result.columns[1:])

    return run_query


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_cli_output_matches_reference_sql(spark, data_dir, tmp_path, query):
    conn = duckdb.connect()
    for name in ("documents", "benchmark"):
        conn.register(name, pq.read_table(f"{data_dir}/{name}.parquet"))
    main([query.__name__, f"--data={data_dir}", f"--output={tmp_path}/result"])
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/result"), conn, REFERENCE_SQL[query]
    )


def test_substring_dedup(answer, texts):
    word_counts = {
        doc_id: len(brute_force.split_words(text)) for doc_id, text in texts.items()
    }
    assert answer(queries.substring_dedup) == {
        doc_id: (
            word_counts[doc_id],
            word_counts[doc_id] - len(kept_words),
            sha256(" ".join(kept_words)),
        )
        for doc_id, kept_words in brute_force.kept_words(texts, 20).items()
    }


def test_toxicity_is_accurate_on_held_out_labels(answer, labels):
    results = answer(queries.toxicity)
    for doc_id, (held_out, score, predicted) in results.items():
        assert (held_out, predicted) == (
            zlib.crc32(b"%d" % doc_id) % 5 == 0,
            score >= 0.5,
        )
    confusion = Counter(
        (row["toxic"], results[doc_id][2])
        for doc_id, row in labels.items()
        if results[doc_id][0]
    )
    assert (
        confusion[1, 1] >= 3 * confusion[1, 0]
        and confusion[0, 0] >= 30 * confusion[0, 1]
    )


def test_license_scan(answer, texts):
    license_by_phrase = {
        "MIT License": "MIT",
        "Apache License": "Apache-2.0",
        "General Public License": "GPL-3.0",
        "CC BY-NC": "CC-BY-NC",
        "All rights reserved": "All-Rights-Reserved",
    }
    assert answer(queries.license_scan, "licenses") == {
        doc_id: ",".join(
            name for phrase, name in license_by_phrase.items() if phrase in text
        )
        for doc_id, text in texts.items()
    }


def test_html_extraction(answer, data_dir):
    def extract_article_text(markup):
        blocks = re.split(
            "</?(?:p|br|h1)>", re.search("(?s)<article>(.*)</article>", markup)[1]
        )
        lines = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in blocks
        )
        return "\n".join(filter(None, lines))

    pages = read_sample_rows(data_dir, "pages")
    assert answer(queries.html_extraction) == {
        page["page_id"]: (
            page["url"],
            text := extract_article_text(page["html"]),
            len(text),
        )
        for page in pages
    }


def test_domain_mixing(answer):
    plan_rows = answer(queries.domain_mixing, "lang", "n_tokens", "rate").values()
    total_tokens = sum(tokens for _, tokens, _ in plan_rows)
    for target_lang, target_share in LANGUAGE_TARGETS.items():
        expected_tokens = sum(
            tokens * rate for lang, tokens, rate in plan_rows if lang == target_lang
        )
        assert expected_tokens / total_tokens == pytest.approx(target_share, abs=0.02)


def test_secret_scan(answer, texts):
    for doc_id, (*counts, digest, spans) in answer(queries.secret_scan).items():
        expected_secrets = brute_force.find_base_secrets(texts[doc_id])
        expected_spans = [":".join(map(str, secret)) for secret in expected_secrets]
        kind_counts = Counter(kind for kind, _, _ in expected_secrets)
        assert counts == [
            kind_counts["assign"],
            kind_counts["access"],
            kind_counts["hex"],
        ]
        assert digest == sha256(",".join(expected_spans)) and set(
            expected_spans
        ) <= set(spans.split(","))


def test_benchmark_decontamination(answer, texts, data_dir):
    items = [
        (row["item_id"], row["text"]) for row in read_sample_rows(data_dir, "benchmark")
    ]
    assert answer(queries.benchmark_decontamination) == {
        doc_id: (
            count,
            n_hit,
            len(item_ids),
            sha256(",".join(item_ids)),
            n_hit > 0 and 20 * n_hit >= count,
        )
        for doc_id, (count, n_hit, item_ids) in brute_force.measure_contamination(
            texts, items, 13
        ).items()
    }


def test_jaccard_join(answer, texts):
    shingle_sets = brute_force.build_shingle_sets(texts, 5)
    components = brute_force.components(
        texts, brute_force.find_similar_pairs(shingle_sets, 80)
    )
    assert answer(queries.jaccard_join) == {
        doc_id: (len(shingle_sets[doc_id]), components[doc_id]) for doc_id in texts
    }


def test_url_filter_blocks_unwanted_hosts_without_matching_rule(answer):
    results = answer(queries.url_filter, "host", "rule", "verdict").values()
    verdicts = {
        ("-" in host, verdict) for host, rule, verdict in results if rule is None
    }
    assert verdicts == {(True, "block"), (False, "allow")}


def test_quality_rules_agree_with_unseen_labels(answer, texts, labels):
    results = answer(queries.quality_rules)
    assert {doc_id: row[:5] for doc_id, row in results.items()} == {
        doc_id: brute_force.text_counts(text) for doc_id, text in texts.items()
    }
    confusion = Counter(
        (row["quality"], results[doc_id][6])
        for doc_id, row in labels.items()
        if not results[doc_id][5]
    )
    assert confusion[1, False] == 0 and confusion[0, False] >= 9 * confusion[0, True]
