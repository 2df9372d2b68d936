"""Test that substring deduplication removes the same windows as a brute-force search."""

import random
from unittest.mock import patch

import pytest

from spanledger.llm.columns import join_struct
from spanledger.llm.substring_dedup import (
    find_removal_intervals,
    remove_repeated_passages,
)
from spanledger.llm.tokens import SPLIT_ON_SPACE, Words
from tests.llm import brute_force
from tests.llm.made_up import TEXTS_SCHEMA, collect_by_id, table, generate_words
from tests.support import collect_multiset, create_df, rows_of


@pytest.mark.parametrize(("window", "partitions"), [(1, 3), (4, 1), (4, 11)])
def test_dedup_matches_brute_force(spark, window, partitions):
    rng = random.Random(window)
    vocabulary = ["a", "A", "é", "b\u00a0c", "x" * 40, "x" * 39 + "y", "\x00"]
    doc_ids = [*range(-20, 150), 1 << 40, -(1 << 63), (1 << 63) - 1]
    texts = {
        doc_id: rng.choice([" ", "\t\n", "\x0b"]).join(
            rng.choices(vocabulary, k=rng.choice([0, 3, 4, 30, 200]))
        )
        for doc_id in doc_ids
    }
    deduped_df = remove_repeated_passages(
        table(spark, texts).repartition(partitions), window
    )
    expected = brute_force.kept_words(texts, window)
    for doc_id, (n_words, n_removed, kept_text) in collect_by_id(
        deduped_df, "n_words", "n_removed", "kept_text"
    ).items():
        assert brute_force.split_words(kept_text) == expected.pop(doc_id)
        assert (
            n_words
            == len(brute_force.split_words(texts[doc_id]))
            == n_removed + len(brute_force.split_words(kept_text))
        )
    assert not expected


def test_removal_intervals_are_maximal_and_whitespace_is_preserved(spark):
    docs = table(spark, ["a b c x d e f", "1\n2  a b c d e f\t3 a b c"])
    assert sorted(rows_of(find_removal_intervals(docs, window=3))) == [
        (1, 2, 8),
        (1, 9, 12),
    ]
    assert (
        collect_by_id(remove_repeated_passages(docs, window=3), "kept_text")[1]
        == "1\n2  \t3 "
    )


def test_keeps_only_first_occurrence_of_shared_passage(spark):
    rng = random.Random(0)
    passage = " ".join(generate_words(rng, 60))
    long_text = " ".join(map(str, range(700_000)))
    texts = [f"{i} {passage}" for i in range(3000)] + [f"{long_text} {passage}"]
    removed_counts = collect_by_id(
        remove_repeated_passages(table(spark, texts).repartition(5)), "n_removed"
    )
    assert removed_counts == {0: 0} | dict.fromkeys(range(1, 3001), 60)


def test_unchanged_texts_bypass_join(spark):
    texts = [f"first{i} second{i}" for i in range(1000)]
    with patch(
        "spanledger.llm.substring_dedup.join_struct", wraps=join_struct
    ) as join_spy:
        deduped_df = remove_repeated_passages(
            table(spark, texts + texts[:50]), window=2
        )
    assert collect_by_id(deduped_df, "kept_text") == dict(enumerate(texts + [""] * 50))
    assert join_spy.call_args.args[0].count() < 100


def test_null_ids_pass_through_and_duplicate_rows_count_as_one_document(spark):
    rows = [
        (None, "a b c"),
        (1, "a b c"),
        (1, "a b c"),
        (2, "a b z"),
        (2, "a b z"),
        (3, None),
    ]
    deduped_df = remove_repeated_passages(
        create_df(spark, rows, TEXTS_SCHEMA).repartition(4), window=2
    )
    assert collect_multiset(deduped_df.select("doc_id", "n_words", "kept_text")) == {
        (None, 3, "a b c"): 1,
        (1, 3, "a b c"): 2,
        (2, 3, " z"): 2,
        (3, 0, ""): 1,
    }


def test_words_differing_by_one_byte_or_length_have_distinct_hashes():
    words = {
        b"a" * prefix_len + b"b" + b"a" * suffix_len
        for prefix_len in range(50)
        for suffix_len in range(50)
    }
    words |= {b"\x00" * length for length in range(1, 50)}
    hashes = Words([b" ".join(words)] * 2, SPLIT_ON_SPACE).hashes()
    assert len(set(hashes.tolist())) == len(words)
