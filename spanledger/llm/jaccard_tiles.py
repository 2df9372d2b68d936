"""Assign documents to size-banded tiles so that every similar pair shares a tile.

Blocking on size alone would put a fixed fraction of the corpus in each band, making the number of
comparisons quadratic. Bands are therefore subdivided by prefix filtering: under a global shingle
ordering, two similar sets must have overlapping prefixes. A shingle's leader is the minimum id of
the documents whose prefix contains it, and a tile groups documents by leader and band.
Near-duplicates share hundreds of shingles but have few leaders, so each is in only a few tiles.

Unrelated documents also share shingles by chance, increasingly so as the corpus grows. Prefixes are
therefore extended slightly beyond the minimum length. Similar sets then share many prefix shingles
(Wang, Li and Feng, SIGMOD 2012), so documents with too little prefix overlap can be pruned.
"""

from __future__ import annotations

import hashlib
import math
from fractions import Fraction
from functools import partial

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, floor, lit, log, log2

from spanledger.llm.blocks import map_blocks
from spanledger.llm.repeats import Hashes, find_duplicate_occurrences
from spanledger.llm.shingles import bitmap, shingle_sets
from spanledger.llm.tokens import HashSet, ragged_ranges
from spanledger.session import materialize_as_table

_MAX_COMMON_SHINGLES = 1 << 19
_MIN_BLOCK_COUNT = 3
_SHINGLES_PER_EXTRA = 20


def profile_sets(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Return ``doc_id``, ``text_bytes`` and each shingle set's ``size``, ``digest`` and ``bitmap``."""
    schema = (
        "doc_id bigint, text_bytes bigint, size bigint, digest binary, bitmap binary"
    )
    return map_blocks(
        texts.select("text", "doc_id"), partial(_profile_block, shingle_words), schema
    )


def assign_tiles(
    texts: DataFrame,
    profiles: DataFrame,
    shingle_words: int,
    threshold: Fraction,
    shingle_count: int,
) -> DataFrame:
    """Return one row per document and tile (``leader``, ``band``) for documents in ``profiles``.

    For each similar pair, the smaller document (by size, then id) has ``is_probe`` set in a tile
    that contains both. The output also includes ``size`` and ``text_bytes``.
    """
    common = _broadcast_common_shingles(texts, shingle_words)
    hash_prefixes = partial(_prefix_hashes, shingle_words, threshold, common)
    expected_hashes = int(shingle_count * (1 - threshold + 1 / _SHINGLES_PER_EXTRA))
    overlaps = materialize_as_table(
        find_duplicate_occurrences(texts, hash_prefixes, expected_hashes)
        .groupBy("doc_id", col("first_doc_id").alias("leader"), "settled")
        .agg(F.min("start").alias("rank"), F.sum("count").alias("count"))
    )
    eligible = materialize_as_table(
        _filter_by_prefix_overlap(profiles, overlaps, threshold)
    )
    edges = overlaps.drop("count")
    next_hops = edges.filter(~col("settled")).select(
        col("doc_id").alias("via"), "leader"
    )
    two_hop_edges = (
        edges.filter("settled")
        .withColumnRenamed("leader", "via")
        .join(next_hops, "via")
    )
    self_edges = edges.withColumns({"doc_id": col("leader"), "rank": lit(0)})
    members = (
        edges.unionByName(two_hop_edges.drop("via"))
        .unionByName(self_edges)
        .groupBy("doc_id", "leader")
        .agg(F.min("rank").alias("rank"))
        .join(eligible, "doc_id")
    )
    # Similar sets fall in the same or adjacent bands, so replicate each to the band below.
    size_band = floor(log("size") / math.log(1.001 / threshold))

    def is_within_prefix(min_overlap: Fraction) -> Column:
        suffix_length = col("size") - col("rank")
        return (
            suffix_length * min_overlap.denominator
            >= col("size") * min_overlap.numerator
        )

    # The overlap covers a larger fraction of the smaller set, so a shorter prefix suffices for it.
    is_in_probe_prefix = is_within_prefix(2 * threshold / (1 + threshold))
    return (
        members.filter(is_within_prefix(threshold))
        .withColumn("band", explode(array(size_band, size_band - 1)))
        .withColumn("is_probe", is_in_probe_prefix & (col("band") == size_band))
        .drop("rank")
    )


def _filter_by_prefix_overlap(
    profiles: DataFrame, overlaps: DataFrame, threshold: Fraction
) -> DataFrame:
    """Keep documents whose prefix overlap exceeds their smallest possible match's prefix extension."""
    min_match_size = floor(col("size") * threshold.numerator / threshold.denominator)
    doc_overlaps = overlaps.select(
        explode(array("doc_id", "leader")).alias("doc_id"), "count"
    )
    return (
        profiles.join(
            doc_overlaps.groupBy("doc_id").agg(F.sum("count").alias("count")), "doc_id"
        )
        .filter(col("count") > floor(min_match_size / _SHINGLES_PER_EXTRA))
        .select("doc_id", "size", "text_bytes")
    )


def _broadcast_common_shingles(texts: DataFrame, shingle_words: int) -> Broadcast:
    """Broadcast a bounded set of the most frequent shingles with their approximate log2 counts.

    These sort last in the global ordering, which keeps boilerplate out of the prefixes. The ordering
    affects only tile sizes, not which pairs are found.
    """
    count_shingles = partial(_count_block_shingles, shingle_words)
    log_counts = materialize_as_table(
        map_blocks(texts.select("text"), count_shingles, "shingle bigint, count bigint")
        .groupBy("shingle")
        .agg(log2(F.sum("count")).cast("tinyint").alias("level"))
    )
    capacity, min_log_count = _MAX_COMMON_SHINGLES, 64
    for log_count, shingles in sorted(
        log_counts.groupBy("level").count().collect(), reverse=True
    ):
        if (capacity := capacity - shingles) >= 0:
            min_log_count = log_count
    common = log_counts.filter(col("level") >= min_log_count).toArrow()
    shingles = common["shingle"].to_numpy().view(np.uint64)
    order = np.argsort(shingles)
    sc = texts.sparkSession.sparkContext
    return sc.broadcast((shingles[order], common["level"].to_numpy()[order]))


def _profile_block(
    shingle_words: int, texts: list[bytes], ids: list[int]
) -> list[list]:
    sets = shingle_sets(texts, shingle_words)
    digests = [hashlib.sha256(shingles).digest()[:16] for shingles in sets]
    return [
        ids,
        list(map(len, texts)),
        list(map(len, sets)),
        digests,
        list(map(bitmap, sets)),
    ]


def _count_block_shingles(shingle_words: int, texts: list[bytes]) -> list[np.ndarray]:
    sets = shingle_sets(list(set(texts)), shingle_words)
    shingles, counts = np.unique(
        np.concatenate(sets).view(np.int64), return_counts=True
    )
    return [shingles[counts >= _MIN_BLOCK_COUNT], counts[counts >= _MIN_BLOCK_COUNT]]


def _prefix_hashes(
    shingle_words: int, threshold: Fraction, common: Broadcast, texts: list[bytes]
) -> Hashes:
    sets = shingle_sets(texts, shingle_words)
    sizes = np.array([len(shingles) for shingles in sets])
    common_shingles, common_log_counts = common.value
    positions, common_indices = HashSet(common_shingles).find(np.concatenate(sets))
    log_counts = np.zeros(sizes.sum(), np.int8)
    log_counts[positions] = common_log_counts[common_indices]
    max_distance = 1 - threshold
    min_lengths = sizes * max_distance.numerator // max_distance.denominator + 1
    lengths = np.minimum(min_lengths + sizes // _SHINGLES_PER_EXTRA, sizes)
    prefixes = np.concatenate(
        [
            shingles[np.argsort(doc_log_counts, kind="stable")[:length]]
            for shingles, doc_log_counts, length in zip(
                sets, np.split(log_counts, np.cumsum(sizes)), lengths
            )
        ]
    )
    return Hashes(*ragged_ranges(lengths), prefixes, prefixes)
