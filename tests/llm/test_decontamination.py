"""Tests that benchmark n-gram matching agrees with a brute-force search."""

import random

import numpy as np
import pytest

from spanledger.llm.decontamination import BenchmarkScanner
from spanledger.llm.tokens import Words
from tests.llm import brute_force
from tests.llm.made_up import collect_by_id, table
from tests.support import create_df


def make_scanner(spark, items, **options):
    return BenchmarkScanner(
        create_df(spark, items, "item_id bigint, text string"), **options
    )


def generate_text_with_mixed_separators(rng, count):
    words = rng.choices(["a", "A", "b", "c7", "É", "é", "d"], k=count)
    return "".join(word + rng.choice([" ", ", ", "_", "\n"]) for word in words)


@pytest.mark.parametrize("shard_bytes", [1 << 20, 300])
def test_scan_matches_brute_force_regardless_of_shard_size(spark, shard_bytes):
    rng = random.Random(0)
    items = [
        (n % 35, generate_text_with_mixed_separators(rng, rng.choice([3, 4, 5, 9, 20])))
        for n in range(40)
    ]
    items += [(None, "d d d d"), (50, None), (51, " !"), items[0]]
    texts = dict(
        enumerate(
            [
                None,
                "",
                *(generate_text_with_mixed_separators(rng, n % 60) for n in range(300)),
            ]
        )
    )
    scanned = make_scanner(spark, items, window=5, shard_bytes=shard_bytes).scan(
        table(spark, texts)
    )
    assert collect_by_id(
        scanned, "n_words", "n_hit", "item_ids"
    ) == brute_force.measure_contamination(texts, items, 5)


def test_hash_collisions_do_not_cause_false_positives(spark, monkeypatch):
    monkeypatch.setattr(
        Words, "hashes", lambda words: np.zeros(len(words.starts), np.uint64)
    )
    scanned = make_scanner(spark, [(1, "a b"), (2, "c d")]).scan(
        table(spark, ["x y", "x c d", "a", "b"])
    )
    assert collect_by_id(scanned, "item_ids") == {0: [], 1: ["2"], 2: [], 3: []}


def test_drops_documents_at_five_percent_overlap_and_removes_matched_spans(spark):
    texts = [
        "x " * 38 + "Théé-Answer!",
        "x " * 39 + "théé answer",
        None,
        "x " * 500_000 + "théé answer",
    ]
    docs = table(spark, texts)
    scanner = make_scanner(spark, [(1, "théé answer")])
    assert collect_by_id(scanner.drop_documents(docs), "text") == dict(
        list(enumerate(texts))[1:]
    )
    cleaned = ["x " * 38 + "!", "x " * 39, None, "x " * 500_000]
    assert collect_by_id(scanner.remove_spans(docs), "text") == dict(enumerate(cleaned))


def test_empty_benchmark_has_no_matches(spark):
    assert collect_by_id(
        make_scanner(spark, []).scan(table(spark, ["a b"])), "n_words", "n_hit"
    ) == {0: (2, 0)}
