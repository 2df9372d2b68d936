"""Count hashes across a corpus and find every occurrence of a hash after the first.

A corpus has about as many windows as words, so one row per window is too expensive. Instead, each
task buckets the hashes of a block of texts, and Spark shuffles one packed row per block and bucket,
at about ten bytes per hash. Duplicates within a block are resolved before the shuffle, so even a
passage that appears in every document shuffles only one hash per block.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from spanledger.llm.blocks import map_blocks
from spanledger.llm.tokens import run_starts, mix64

_HASHES_PER_BUCKET = 500_000
_BUCKETS_PER_PARTITION = 4
_PACKED_SCHEMA = (
    "bucket bigint, settled boolean, payload binary, doc_steps binary, starts binary"
)
_RUNS_SCHEMA = (
    "doc_id bigint, start bigint, count bigint, first_doc_id bigint, settled boolean"
)


class Hashes(NamedTuple):
    """Hashes computed from a block of texts, ordered by text and then by start position.

    Two hashes match if they have the same ``value`` and bucket. The bucket is derived from
    ``route``, so an independent routing key increases the effective hash width as the number of
    buckets grows with the corpus.
    """

    text: np.ndarray
    start: np.ndarray
    value: np.ndarray
    route: np.ndarray


def find_duplicate_occurrences(
    texts: DataFrame, hashes_of: Callable[[list[bytes]], Hashes], expected_hashes: int
) -> DataFrame:
    """Find occurrences of hashes that also occur at a smaller ``(doc_id, start)``.

    Args:
        texts: DataFrame with a non-null ``doc_id`` column and a ``text`` column.
        hashes_of: Function that computes the hashes for a block of texts.
        expected_hashes: Estimated total number of hashes, used to size the buckets.

    Returns:
        Runs of ``count`` consecutive occurrences in ``doc_id``, beginning at ``start``, whose
        hashes first occur in ``first_doc_id``. For a ``settled`` run (resolved before the shuffle),
        this refers to the first occurrence within the block, which is itself reported as a
        duplicate if another block has an earlier one.
    """
    num_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_partitions = max(
        num_partitions, expected_hashes // (_HASHES_PER_BUCKET * _BUCKETS_PER_PARTITION)
    )
    pack = partial(_pack_block, hashes_of, num_partitions * _BUCKETS_PER_PARTITION)
    packed = map_blocks(texts.select("text", "doc_id"), pack, _PACKED_SCHEMA)
    return (
        packed.repartition(num_partitions, col("bucket"))
        .groupBy("bucket", "settled")
        .applyInArrow(_find_duplicate_runs, _RUNS_SCHEMA)
    )


def _find_duplicate_indices(
    values: np.ndarray, doc_ids: np.ndarray, starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each duplicate and the index of its value's first occurrence."""
    order = np.argsort(values)
    is_run_start = run_starts(values[order])
    repeated_idx = order[~(is_run_start & np.roll(is_run_start, -1))]
    repeated_idx = repeated_idx[
        np.lexsort((starts[repeated_idx], doc_ids[repeated_idx], values[repeated_idx]))
    ]
    is_run_start = run_starts(values[repeated_idx])
    return (
        repeated_idx[~is_run_start],
        repeated_idx[is_run_start][np.cumsum(is_run_start) - 1][~is_run_start],
    )


def _pack_block(
    hashes_of: Callable[[list[bytes]], Hashes],
    buckets: int,
    texts: list[bytes],
    ids: list[int],
) -> list[pa.Array]:
    ids, texts = zip(*sorted(set(zip(ids, texts))))
    hashes = hashes_of(list(texts))
    doc_ids = np.array(ids, np.int64)[hashes.text]
    dup_idx, first_idx = _find_duplicate_indices(hashes.value, doc_ids, hashes.start)

    # Bucket in-block duplicates by document id, with the first occurrence's document id as payload.
    payload = hashes.value.copy()
    routing_keys = hashes.route.copy()
    payload[dup_idx] = doc_ids[first_idx].view(np.uint64)
    routing_keys[dup_idx] = doc_ids[dup_idx].view(np.uint64)
    groups = (mix64(routing_keys) % buckets).view(np.int64) * 2
    groups[dup_idx] += 1
    same_position = (doc_ids[dup_idx] == doc_ids[first_idx]) & (
        hashes.start[dup_idx] == hashes.start[first_idx]
    )
    sort_keys = np.sort(
        np.delete(groups << 32 | np.arange(len(groups)), dup_idx[same_position])
    )
    order = sort_keys & 0xFFFFFFFF
    groups = sort_keys >> 32

    group_starts = np.flatnonzero(run_starts(groups))
    row_offsets = np.append(group_starts, len(order))
    doc_ids = doc_ids[order]
    doc_id_deltas = np.diff(doc_ids, prepend=0)
    doc_id_deltas[group_starts] = doc_ids[group_starts]
    return [
        pa.array(groups[group_starts] // 2),
        pa.array(groups[group_starts] % 2 == 1),
        _to_binary_array(payload[order], row_offsets * 8),
        _to_varints(doc_id_deltas, row_offsets),
        _to_varints(hashes.start[order], row_offsets),
    ]


def _find_duplicate_runs(rows: pa.Table) -> pa.Table:
    payload_bytes, byte_offsets = _from_binary_array(rows["payload"])
    payload = payload_bytes.view(np.int64)
    row_offsets = byte_offsets // 8
    starts = _from_varints(rows["starts"])
    doc_id_deltas = _from_varints(rows["doc_steps"])
    prefix_sums = np.cumsum(doc_id_deltas)
    doc_ids = prefix_sums - np.repeat(
        (prefix_sums - doc_id_deltas)[row_offsets[:-1]], np.diff(row_offsets)
    )
    resolved_in_block = rows["settled"][0].as_py()
    if resolved_in_block:
        first_doc_ids = payload
    else:
        dup_idx, first_idx = _find_duplicate_indices(payload, doc_ids, starts)
        position_differs = (doc_ids[dup_idx] != doc_ids[first_idx]) | (
            starts[dup_idx] != starts[first_idx]
        )
        dup_idx = dup_idx[position_differs]
        first_idx = first_idx[position_differs]
        doc_ids, starts, first_doc_ids = (
            doc_ids[dup_idx],
            starts[dup_idx],
            doc_ids[first_idx],
        )
    run_offsets = np.flatnonzero(
        run_starts(doc_ids, first_doc_ids, starts - np.arange(len(starts)))
    )
    return pa.table(
        {
            "doc_id": doc_ids[run_offsets],
            "start": starts[run_offsets],
            "count": np.diff(run_offsets, append=len(starts)),
            "first_doc_id": first_doc_ids[run_offsets],
            "settled": np.full(len(run_offsets), resolved_in_block),
        }
    )


def _to_binary_array(data: np.ndarray, byte_offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(byte_offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(byte_offsets) - 1, buffers)


def _from_binary_array(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a binary column and the byte offsets of its values."""
    values = pa.concat_arrays(column.chunks)
    _, offsets_buffer, data_buffer = values.buffers()
    byte_offsets = np.frombuffer(offsets_buffer, np.int32, len(values) + 1)
    return np.frombuffer(data_buffer, np.uint8, byte_offsets[-1]), byte_offsets


def _to_varints(values: np.ndarray, row_offsets: np.ndarray) -> pa.Array:
    """Encode values as varints: seven bits per byte, low bits first, high bit for continuation."""
    remaining = values.view(np.uint64)
    sizes = np.ones(len(remaining), np.int64)
    for bits in range(7, int(remaining.max(initial=0)).bit_length(), 7):
        sizes += remaining >= 1 << bits
    byte_offsets = np.append(0, np.cumsum(sizes))
    encoded = np.empty(byte_offsets[-1], np.uint8)
    positions = byte_offsets[:-1]
    while len(remaining):
        has_more = remaining > 0x7F
        encoded[positions] = (
            remaining.astype(np.uint8) & 0x7F | has_more.view(np.uint8) << 7
        )
        remaining = remaining[has_more] >> 7
        positions = positions[has_more] + 1
    return _to_binary_array(encoded, byte_offsets[row_offsets])


def _from_varints(column: pa.ChunkedArray) -> np.ndarray:
    encoded, _ = _from_binary_array(column)
    last_byte_idx = np.flatnonzero(encoded < 0x80)
    sizes = np.diff(last_byte_idx, prepend=-1)
    values = encoded[last_byte_idx].astype(np.uint64)
    for offset in range(1, sizes.max()):
        pending_idx = np.flatnonzero(sizes > offset)
        values[pending_idx] = (
            values[pending_idx] << 7
            | encoded[last_byte_idx[pending_idx] - offset] & 0x7F
        )
    return values.view(np.int64)
