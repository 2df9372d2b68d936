"""Detect benchmark contamination in training data and remove the matching spans or documents."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import partial, reduce
from itertools import pairwise

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_list, flatten, lit, sha2, when

from spanledger.llm.blocks import block_udf
from spanledger.llm.columns import join_struct, unique_column_name, with_fields
from spanledger.llm.spans import merge_spans, replace_spans
from spanledger.llm.tokens import SPLIT_ON_SYMBOLS_LOWER, HashSet, RollingHash, Words
from spanledger.session import materialize_as_table

_SPANS_SCHEMA = "array<struct<start: bigint, end: bigint>>"
_PRIOR_HITS_SCHEMA = f"struct<hits: {_SPANS_SCHEMA}, item_ids: array<string>>"
_SCAN_RESULT_SCHEMA = f"n_words bigint, n_hit bigint, hits {_SPANS_SCHEMA}, item_ids array<string>, clean_text string"


class BenchmarkScanner:
    """Scans documents for word n-grams that appear in a benchmark.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. An item
    with fewer than ``window`` words produces one shorter n-gram, or none if it has no words. Items
    with a null id still match but are not listed, and rows sharing an id count as one item.

    The n-gram hashes are broadcast, so the documents are read once and not shuffled. Every hash
    match is verified against the words to rule out collisions. A benchmark with more than
    ``shard_bytes`` of text is broadcast in shards of that size, with one pass over the documents
    per shard. A shard's index is about eight times the size of its text.

    Results depend only on each row's text, so ids may be null or duplicated. Null text has no words.

    Args:
        benchmark: Benchmark items with ``item_id`` and ``text`` columns.
        window: The n-gram size in words.
        min_percent: The minimum percentage of matched words for a document to be contaminated. At
            least one word must match.
        shard_bytes: The maximum bytes of text per broadcast, unless a single item is larger.
    """

    def __init__(
        self,
        benchmark: DataFrame,
        window: int = 13,
        min_percent: int = 5,
        shard_bytes: int = 4 << 20,
    ) -> None:
        if window < 1:
            raise ValueError("a window needs at least one word")
        sc = benchmark.sparkSession.sparkContext
        self._min_percent = min_percent
        self._shards = [
            _Shard(sc.broadcast(_index(item_ids, texts, window)))
            for item_ids, texts in _iter_shards(benchmark, shard_bytes)
        ]

    def scan(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Annotate each document with its benchmark overlap.

        Adds ``n_words``, ``n_hit`` (words covered by a matching n-gram), ``hits`` (the merged
        spans, as zero-based word offsets), the sorted ``item_ids`` as strings, ``clean_text``
        (the text with those spans removed) and ``contaminated``.
        """
        scanned, result_col = self._scanned(docs, text_col)
        result = col(result_col)
        flagged = result.withField("contaminated", self._is_contaminated(result))
        return with_fields(scanned, flagged).drop(result_col)

    def drop_documents(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Filter out contaminated documents, leaving the other rows unchanged."""
        scanned, result_col = self._scanned(docs, text_col)
        return scanned.filter(~self._is_contaminated(col(result_col))).drop(result_col)

    def remove_spans(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Remove every matching span from the text, keeping all rows. Null text stays null."""
        scanned, result_col = self._scanned(docs, text_col)
        result = col(result_col)
        clean_text = when(result["n_hit"] > 0, result["clean_text"]).otherwise(
            col(text_col)
        )
        return scanned.withColumn(text_col, clean_text).drop(result_col)

    def _is_contaminated(self, result: Column) -> Column:
        return (result["n_hit"] > 0) & (
            100 * result["n_hit"] >= self._min_percent * result["n_words"]
        )

    def _scanned(self, docs: DataFrame, text_col: str) -> tuple[DataFrame, str]:
        """Return the documents with a struct column of scan results, and that column's name."""
        *prior_udfs, final_udf = [
            block_udf(partial(_scan_block, shard), _SCAN_RESULT_SCHEMA)
            for shard in self._shards
        ]
        no_prior_hits = lit(None).cast(_PRIOR_HITS_SCHEMA)
        if not prior_udfs:
            result_col = unique_column_name(docs, "found")
            return (
                docs.withColumn(result_col, final_udf(text_col, no_prior_hits)),
                result_col,
            )
        digest = sha2(text_col, 256)
        shard_hits = (
            docs.select(
                digest.alias("digest"), scan_udf(text_col, no_prior_hits).alias("found")
            )
            .filter(col("found.n_hit") > 0)
            .select("digest", "found.hits", "found.item_ids")
            .distinct()
            for scan_udf in prior_udfs
        )
        prior_hits = (
            reduce(DataFrame.unionByName, map(materialize_as_table, shard_hits))
            .groupBy("digest")
            .agg(
                *(
                    flatten(collect_list(name)).alias(name)
                    for name in ("hits", "item_ids")
                )
            )
        )
        joined, result_col = join_struct(docs, digest, materialize_as_table(prior_hits))
        return (
            joined.withColumn(result_col, final_udf(text_col, result_col)),
            result_col,
        )


def _iter_shards(
    benchmark: DataFrame, shard_bytes: int
) -> Iterator[tuple[list, list[bytes]]]:
    """Yield the item ids and texts of each shard. Always yields at least one shard."""
    items = benchmark.filter(col("text") != "").select(
        col("item_id").cast("string"), col("text").cast("binary")
    )
    item_ids, texts, size_bytes = [], [], 0
    for item_id, text in items.toLocalIterator():
        if texts and size_bytes + len(text) > shard_bytes:
            yield item_ids, texts
            item_ids, texts, size_bytes = [], [], 0
        item_ids.append(item_id)
        texts.append(bytes(text))
        size_bytes += len(text)
    yield item_ids, texts


def _index(item_ids: list[str | None], texts: list[bytes], window: int) -> dict:
    """Build a hash-sorted index of distinct n-grams, with their byte spans and source items."""
    words = Words(texts, SPLIT_ON_SYMBOLS_LOWER)
    item_indices, first_words, sizes = words.shingles(window)
    hashes = RollingHash(words.hashes()).at(first_words, sizes)
    order = np.argsort(hashes)
    hashes = hashes[order]
    first_words = first_words[order]
    sizes = sizes[order]
    byte_spans = np.column_stack(
        [words.starts[first_words], words.ends[first_words + sizes - 1]]
    )
    is_new = np.ones(len(hashes), bool)
    for i in np.flatnonzero(hashes[1:] == hashes[:-1]):
        ngram, next_ngram = (
            words.data[start:end].split() for start, end in byte_spans[i : i + 2]
        )
        is_new[i + 1] = ngram != next_ngram
    return {
        "hashes": hashes[is_new],
        "places": byte_spans[is_new],
        "item_bounds": np.append(np.flatnonzero(is_new), len(hashes)),
        "items": item_indices[order].astype(np.int32),
        "item_ids": item_ids,
        "sizes": np.unique(sizes).tolist(),
        "data": words.data,
    }


class _Shard:
    """Executor-side lookups against one broadcast shard of the n-gram index."""

    def __init__(self, index: Broadcast) -> None:
        self._index = index
        self._known: HashSet | None = None

    def occurrences(self, words: Words) -> Iterator[tuple[int, int, int, int]]:
        """Yield the row index, start and end word offsets, and n-gram id of each verified match."""
        index = self._index.value
        self._known = self._known or HashSet(index["hashes"])
        rolling_hash = RollingHash(words.hashes())
        for size in index["sizes"]:
            first_words, ngram_ids = self._known.find(rolling_hash.everywhere(size))
            row_indices = np.searchsorted(words.firsts, first_words, "right") - 1
            starts = first_words - words.firsts[row_indices]
            doc_spans = words.starts[first_words], words.ends[first_words + size - 1]
            candidates = np.column_stack(
                [row_indices, starts, ngram_ids, *doc_spans, index["places"][ngram_ids]]
            )
            for candidate in candidates[starts + size <= words.counts[row_indices]]:
                row, start, ngram_id, doc_start, doc_end, item_start, item_end = (
                    candidate.tolist()
                )
                if (
                    words.data[doc_start:doc_end].split()
                    == index["data"][item_start:item_end].split()
                ):
                    yield row, start, start + size, ngram_id

    def item_ids(self, ngram_ids: set[int]) -> set[str]:
        """Return the non-null ids of the items that contain any of the given n-grams."""
        index = self._index.value
        return {
            index["item_ids"][item_index]
            for ngram_id in ngram_ids
            for start, end in pairwise(index["item_bounds"][ngram_id : ngram_id + 2])
            for item_index in index["items"][start:end].tolist()
        } - {None}


def _scan_block(
    shard: _Shard, texts: list[bytes], earlier: list[dict | None]
) -> list[tuple]:
    words = Words(texts, SPLIT_ON_SYMBOLS_LOWER)
    spans = defaultdict(list)
    ngram_ids = defaultdict(set)
    for row, start, end, ngram_id in shard.occurrences(words):
        spans[row].append((start, end))
        ngram_ids[row].add(ngram_id)
    results = []
    for row, n_words in enumerate(words.counts.tolist()):
        prior = earlier[row] or {"hits": [], "item_ids": []}
        hits = merge_spans(
            [*spans[row], *((hit["start"], hit["end"]) for hit in prior["hits"])]
        )
        item_ids = sorted(shard.item_ids(ngram_ids[row]).union(prior["item_ids"]))
        clean_text = replace_spans(
            texts[row], (words.byte_span(row, *hit) for hit in hits), b""
        )
        results.append(
            (
                n_words,
                sum(end - start for start, end in hits),
                hits,
                item_ids,
                clean_text,
            )
        )
    return results
