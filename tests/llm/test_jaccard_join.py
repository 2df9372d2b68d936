"""Tests that the Jaccard similarity join matches a brute-force all-pairs comparison."""

import random
from fractions import Fraction

import numpy as np
import pytest

from spanledger.llm.jaccard_join import JaccardJoin
from spanledger.llm.shingles import Tile, bitmap, shingle_sets
from tests.llm import brute_force
from tests.llm.made_up import TEXTS_SCHEMA, collect_by_id, table, generate_words
from tests.support import collect_multiset, create_df, rows_of


def generate_near_duplicates(seed):
    """Generate near-duplicate texts of various lengths, using small edits or a shared passage."""
    rng, texts = random.Random(seed), []
    passage = generate_words(rng, 30)
    for length in (1, 4, 6, 9, 14, 30, 60, 120, 400):
        variants = [generate_words(rng, length)]
        for _ in range(24):
            words = list(rng.choice(variants))
            position = rng.choice([len(words), rng.randrange(len(words) + 1)])
            words[position : position + rng.randrange(3)] = generate_words(
                rng, rng.randrange(length // 9 + 2)
            )
            variants.append(words)
        texts += [
            *variants,
            *(passage + generate_words(rng, rng.randrange(12)) for _ in range(8)),
        ]
    rng.shuffle(texts)
    formatted = [
        rng.choice([" ".join(words), "\n".join(words).upper()]) for words in texts
    ]
    return dict(enumerate([*formatted, None, "", " "], -50))


@pytest.mark.parametrize(
    ("percent", "cell_bytes"), [(80, 4 << 20), (80, 2000), (50, 4000)]
)
def test_pairs_and_components_match_brute_force(spark, percent, cell_bytes):
    texts = generate_near_duplicates(percent + cell_bytes)
    sets = brute_force.build_shingle_sets(texts, 5)
    similar_pairs = brute_force.find_similar_pairs(sets, percent)
    join = JaccardJoin(
        table(spark, texts).repartition(5), percent / 100, cell_bytes=cell_bytes
    )

    classes = brute_force.components(
        texts, [pair for pair, similarity in similar_pairs.items() if similarity == 1]
    )
    assert collect_by_id(join.classes(), "class_id") == classes
    assert sorted(rows_of(join.pairs())) == [
        (*pair, similarity)
        for pair, similarity in similar_pairs.items()
        if all(classes[doc_id] == doc_id for doc_id in pair)
    ]
    components = brute_force.components(texts, similar_pairs)
    assert collect_by_id(join.label_documents(), "n_shingles", "component_id") == {
        doc_id: (len(sets[doc_id]), components[doc_id]) for doc_id in texts
    }


def test_large_near_duplicate_cluster_forms_one_component_without_broadcasts(
    spark, as_if_huge
):
    rng = random.Random(0)
    base = " ".join(generate_words(rng, 100))
    texts = [
        " ".join(generate_words(rng, 100)),
        *(f"{base} copy{number}" for number in range(1500)),
    ]
    components = collect_by_id(
        JaccardJoin(table(spark, texts).repartition(4)).components(), "component_id"
    )
    assert components == {0: 0} | dict.fromkeys(range(1, 1501), 1)


def test_drop_duplicates_uses_inclusive_threshold_and_keeps_one_row_per_group(spark):
    five_shingles = "a b c d e f g h i"
    four_shingles = "a b c d e f g h"
    below_threshold = "a b c d e f g x"
    rows = [
        (2, five_shingles),
        (1, four_shingles),
        (1, four_shingles),
        (3, below_threshold),
        (None, five_shingles),
        (4, None),
        (5, None),
    ]
    deduplicated = JaccardJoin(
        create_df(spark, [*rows, (6, "z"), (6, "y")], TEXTS_SCHEMA)
    ).drop_duplicates()
    assert collect_multiset(deduplicated) == dict.fromkeys([*rows[2:], (6, "y")], 1)


def test_bitmap_filter_has_no_false_negatives_and_few_false_positives():
    texts = [
        text
        for text in generate_near_duplicates(1).values()
        if brute_force.split_words(text)
    ]
    sets = sorted(shingle_sets([text.encode() for text in texts], 5), key=len)
    full_mask = np.ones(len(sets), bool)
    tile = Tile(
        np.array(list(map(len, sets))), list(map(bitmap, sets)), full_mask, full_mask
    )
    candidate_pairs = {
        (probe, candidate)
        for probe, candidates in tile.candidates(Fraction(4, 5), np.arange(len(sets)))
        for candidate in candidates
    }
    similar_pairs = brute_force.find_similar_pairs(
        {n: set(shingles.tolist()) for n, shingles in enumerate(sets)}, 80
    )
    assert similar_pairs.keys() <= candidate_pairs and len(candidate_pairs) < 2 * len(
        similar_pairs
    )
