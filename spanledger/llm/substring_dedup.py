"""Exact substring deduplication: remove passages that occur earlier in the corpus."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count_if,
    lit,
    octet_length,
    sort_array,
)

from spanledger.llm.blocks import block_udf
from spanledger.llm.columns import select_texts_with_id, join_struct, with_fields
from spanledger.llm.repeats import Hashes, find_duplicate_occurrences
from spanledger.llm.spans import replace_spans
from spanledger.llm.tokens import SECOND_BASE, SPLIT_ON_SPACE, RollingHash, Words
from spanledger.operators.skew import KeyBloomFilter
from spanledger.session import materialize_as_table

_BYTES_PER_WORD = 6


def find_removal_intervals(
    docs: DataFrame, window: int = 20, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Merge duplicate windows into maximal word intervals: ``doc_id``, ``start`` and ``end``.

    A window of ``window`` words is a duplicate if the same sequence starts in a document with a
    smaller id, or earlier in the same document. Word offsets are 0-based and ``end`` is exclusive.

    Windows are identified by two Rabin-Karp hashes: one selects a bucket of bounded size, and the
    other is a 64-bit key within it. The collision probability per window is about 1e-14,
    regardless of corpus size.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    texts = select_texts_with_id(docs, id_col, text_col)
    n_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    runs = find_duplicate_occurrences(
        texts, partial(_window_hashes, window), n_bytes // _BYTES_PER_WORD
    )
    intervals = runs.select(
        "doc_id", "start", (col("start") + col("count") + (window - 1)).alias("end")
    )
    doc_window = Window.partitionBy("doc_id").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap_count = count_if("after_gap").over(
        doc_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        intervals.withColumn("after_gap", col("start") > prev_max_end)
        .withColumn("gaps", gap_count)
        .groupBy("doc_id", "gaps")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .drop("gaps")
    )


def remove_repeated_passages(
    docs: DataFrame, window: int = 20, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Remove the passages found by :func:`find_removal_intervals`, preserving every row.

    Adds ``n_words``, ``n_removed``, the sorted ``removed`` intervals, and ``kept_text``, in which
    the remaining words and surrounding whitespace are unchanged. Null or empty texts have no
    words, and texts shorter than the window are unchanged. Rows with a null id are excluded from
    deduplication and keep their full text. Rows sharing an id are treated as one document: none
    precedes another, and the document's intervals apply to each.
    """
    intervals = find_removal_intervals(docs, window, id_col, text_col)
    doc_intervals = intervals.groupBy("doc_id").agg(
        sort_array(collect_list(array("start", "end"))).alias("intervals")
    )
    joined, struct_col = _join_intervals(
        docs, id_col, materialize_as_table(doc_intervals)
    )
    remove_udf = block_udf(
        _remove_intervals,
        "n_words bigint, n_removed bigint, "
        "removed array<struct<start: bigint, end: bigint>>, kept_text string",
    )
    return with_fields(joined, remove_udf(text_col, col(struct_col)["intervals"])).drop(
        struct_col
    )


def _join_intervals(
    docs: DataFrame, id_col: str, intervals: DataFrame
) -> tuple[DataFrame, str]:
    """Join like :func:`join_struct`, but avoid shuffling documents with nothing to remove.

    Interval arrays are unbounded in length, so they are never broadcast, even if they compress well.
    """
    affected, unaffected = KeyBloomFilter(
        intervals.select("doc_id"), intervals.count()
    ).split(docs, [id_col])
    joined, struct_col = join_struct(affected, col(id_col), intervals.hint("merge"))
    return joined.union(unaffected.withColumn(struct_col, lit(None))), struct_col


def _window_hashes(window: int, texts: list[bytes]) -> Hashes:
    words = Words(texts, SPLIT_ON_SPACE)
    text_idx, offsets = words.windows(window)
    starts = words.firsts[text_idx] + offsets
    hashes = words.hashes()
    primary_hashes = RollingHash(hashes).at(starts, window)
    return Hashes(
        text_idx,
        offsets,
        primary_hashes,
        RollingHash(hashes, SECOND_BASE).at(starts, window),
    )


def _remove_intervals(
    texts: list[bytes], intervals: list[list[list[int]] | None]
) -> list[tuple]:
    words = Words(texts, SPLIT_ON_SPACE)
    results = []
    for row, count in enumerate(words.counts.tolist()):
        removed = [
            (start, min(end, count))
            for start, end in intervals[row] or ()
            if start < count
        ]
        kept_text = replace_spans(
            texts[row], (words.byte_span(row, *span) for span in removed), b""
        )
        results.append(
            (count, sum(end - start for start, end in removed), removed, kept_text)
        )
    return results
