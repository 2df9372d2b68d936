"""Detect hot keys that have too many rows for one task, and perform skew-aware joins."""

from __future__ import annotations

import math
import uuid
from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    concat,
    desc,
    explode,
    lit,
    pmod,
    rand,
    sequence,
    shiftright,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    NumericType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from spanledger.session import materialize, materialize_counted

MIN_SLICE_ROWS = "spark.spanledger.minSliceRows"
MAX_BROADCAST_BYTES = "spark.spanledger.maxBroadcastBytes"
_DEFAULTS = {MIN_SLICE_ROWS: 25_000, MAX_BROADCAST_BYTES: 64 << 20}

_SLICES_PER_PARTITION = 4
_MAX_SLICES = 1 << 16
_SAMPLES_PER_SLICE = 32
_KEYS_PER_WORD = 4
_WORD_ROW_BYTES = 32


def _get_int_conf(rows: DataFrame, name: str) -> int:
    return int(rows.sparkSession.conf.get(name, str(_DEFAULTS[name])))


def key_hash(key: Sequence[str]) -> Column:
    """Hash the key columns, including null keys. Colliding keys are simply split together."""
    return xxhash64(*key) if key else lit(0)


def _target_slice_rows(rows: DataFrame, row_count: int) -> float:
    """Return the target rows per task for one key, or infinity if the input fits in one task."""
    min_slice_rows = _get_int_conf(rows, MIN_SLICE_ROWS)
    if row_count <= min_slice_rows * _SLICES_PER_PARTITION:
        return math.inf
    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(
        min_slice_rows,
        row_count // min(partitions * _SLICES_PER_PARTITION, _MAX_SLICES),
    )


def has_enough_rows_for_tasks(rows: DataFrame, row_count: int, task_count: int) -> bool:
    """Return whether each task would receive more rows than the minimum slice size."""
    return row_count > task_count * _get_int_conf(rows, MIN_SLICE_ROWS)


def find_split_points(
    rows: DataFrame, key: Sequence[str], position: Column, row_count: int
) -> list[tuple[int, float]]:
    """Find split points that divide each hot key's rows into task-sized slices.

    Like Spark's range partitioning, this picks split points from a fixed-size sample. The sample
    affects only how work is distributed, never the results. A slice is a fraction of a shuffle
    partition, so there are at most about 65,000 split points regardless of input size.

    Returns:
        A key hash and a position for each split point. There are none for keys that fit in one
        slice, or if the whole input fits in a single task.
    """
    if (slice_rows := _target_slice_rows(rows, row_count)) == math.inf:
        return []
    stride = min(_SAMPLES_PER_SLICE, slice_rows)
    sampled = rows.sample(stride / slice_rows, seed=0).select(
        key_hash(key).alias("key"), position.cast("double").alias("position")
    )
    index = F.row_number().over(Window.partitionBy("key").orderBy("position")) - 1
    splits = sampled.withColumn("is_cut", (index > 0) & (index % stride == 0)).filter(
        "is_cut"
    )
    return [(split.key, split.position) for split in splits.collect()]


def _max_byte_width(data_type: DataType) -> float:
    """Return the maximum bytes a value occupies in a row, or infinity for variable-length types."""
    if isinstance(data_type, StructType):
        return 16 + sum(_max_byte_width(field.dataType) for field in data_type)
    if isinstance(data_type, DecimalType):
        return 24
    fixed_width_types = (
        NumericType,
        BooleanType,
        DateType,
        TimestampNTZType,
        TimestampType,
    )
    return 8 if isinstance(data_type, fixed_width_types) else float("inf")


def fits_broadcast(rows: DataFrame, max_rows: int) -> bool:
    """Return whether ``rows``, bounded by ``max_rows``, is guaranteed to fit the broadcast limit."""
    return max(max_rows, 1) * _max_byte_width(rows.schema) <= _get_int_conf(
        rows, MAX_BROADCAST_BYTES
    )


def profile_keys(
    rows: DataFrame, hashes: Column, group: Column | None = None, **aggs: Column
) -> tuple[Counter, list[Row]]:
    """Detect hot keys and compute per-group aggregates in a single pass.

    Args:
        hashes: An array of each row's key hashes, evaluated only for a small sample of the rows.
        group: A low-cardinality grouping expression.

    Returns:
        The split count for each of a bounded number of hot keys, and one row per ``group``.
    """
    min_slice_rows = _get_int_conf(rows, MIN_SLICE_ROWS)
    sample_rate = min(_SAMPLES_PER_SLICE / min_slice_rows, 1.0)
    null_sentinel = array(lit(None))
    keys = when(col("_is_probe"), concat(null_sentinel, hashes)).otherwise(
        null_sentinel
    )
    group = when(col("_key").isNull(), lit(0) if group is None else group)
    stats = (
        rows.withColumn("_is_probe", rand(0) < sample_rate)
        .withColumn("_key", explode(keys))
        .groupBy(col("_key"), group.alias("group"))
        .agg(
            F.count("*").alias("rows"), *(agg.alias(name) for name, agg in aggs.items())
        )
        .filter(col("_key").isNull() | (col("rows") > min_slice_rows * sample_rate))
        .orderBy(col("_key").isNotNull(), desc("rows"))
        .take(_MAX_SLICES)
    )
    groups = [row for row in stats if row["_key"] is None]
    samples_per_slice = (
        _target_slice_rows(rows, sum(row.rows for row in groups)) * sample_rate
    )
    split_counts = {
        row["_key"]: int((row.rows - 1) / samples_per_slice)
        for row in stats[len(groups) :]
    }
    return +Counter(split_counts), groups


def compute_salt_counts(rows: DataFrame, key: Sequence[str]) -> Column | None:
    """Return the salt count for each row's key (1 unless it is hot), or None if no key is hot."""
    split_counts, _ = profile_keys(rows.select(*key), array(key_hash(key)))
    return salt_counts_from_splits(split_counts, key)


def salt_counts_from_splits(
    split_counts: Mapping[int, int], key: Sequence[str]
) -> Column | None:
    """Like :func:`compute_salt_counts`, but use precomputed split counts per hot key hash."""
    if not split_counts:
        return None
    # Rounding up to powers of two limits this to a few set lookups per row, however many keys are hot.
    tiers = defaultdict(list)
    for hashed, count in split_counts.items():
        tiers[1 << count.bit_length()].append(hashed)
    return coalesce(
        *(when(key_hash(key).isin(keys), n) for n, keys in tiers.items()), lit(1)
    )


def row_salt(rows: DataFrame, salt_count: Column) -> Column:
    """Derive a salt from the row's timestamps and its input partition id.

    Unlike a hash of the row alone, this also distributes exact duplicates. Unlike a random salt,
    it is stable across task retries.
    """
    time_cols = [
        field.name
        for field in rows.schema
        if isinstance(field.dataType, TimestampNTZType)
    ]
    return pmod(
        pmod(key_hash(time_cols), salt_count) + spark_partition_id(), salt_count
    ).cast("int")


def explode_salts(salt_count: Column) -> Column:
    """Return a generator that replicates a row per salt value, so it joins to all salted matches."""
    return explode(sequence(lit(0), salt_count - 1))


class KeyBloomFilter:
    """A Bloom filter that separates out rows that cannot match a set of keys, without a shuffle.

    It is stored as a table of 64-bit words, capped at the broadcast limit. The false positive rate
    rises as the filter fills up, so it must be followed by an exact join.

    Args:
        keys: A DataFrame containing only the key columns.
        key_count: The approximate number of keys, used to size the filter.
    """

    def __init__(self, keys: DataFrame, key_count: int) -> None:
        max_words = _get_int_conf(keys, MAX_BROADCAST_BYTES) // _WORD_ROW_BYTES
        self._word_count = max(min(key_count // _KEYS_PER_WORD, max_words), 1)
        self._schema = keys.schema
        word_index, bitmask = self._place(keys.columns)
        self._words = materialize(keys.groupBy(word_index).agg(bit_or(bitmask)))

    def split(
        self, rows: DataFrame, *keys: Sequence[str]
    ) -> tuple[DataFrame, DataFrame]:
        """Split rows into possible matches on any column list in ``keys``, and definite non-matches."""
        temp_cols, might_match = [], lit(False)
        for key in keys:
            word_index, bitmask = self._place(key)
            temp_cols += (
                index_col := f"_word_{uuid.uuid4().hex}",
                bits_col := f"{index_col}_bits",
            )
            words = broadcast(self._words.toDF(index_col, bits_col))
            rows = rows.join(words, word_index == col(index_col), "left")
            might_match |= coalesce(bits_col, lit(0)).bitwiseAND(bitmask) == bitmask
        return rows.filter(might_match).drop(*temp_cols), rows.filter(
            ~might_match
        ).drop(*temp_cols)

    def _place(self, key: Sequence[str]) -> tuple[Column, Column]:
        """Return a key's word index and the mask of its three bits within that word."""
        cast_cols = (
            col(name).cast(field.dataType)
            for name, field in zip(key, self._schema, strict=True)
        )
        hashed = xxhash64(*cast_cols)
        one = lit(1).cast("bigint")
        bit1, bit2, bit3 = (
            call_function(
                "shiftleft", one, shiftright(hashed, shift).bitwiseAND(63).cast("int")
            )
            for shift in (46, 52, 58)
        )
        return pmod(hashed, lit(self._word_count)), bit1.bitwiseOR(bit2).bitwiseOR(bit3)


class LookupJoin:
    """Joins a possibly skewed DataFrame to lookup tables that have few rows per key.

    A lookup is broadcast if its row count bound guarantees that it fits. Otherwise hot keys,
    including a hot null key, are salted. Salt counts are computed lazily and cached.
    """

    def __init__(self, rows: DataFrame, on: Sequence[str]) -> None:
        self._rows = rows
        self._on = list(on)

    @cached_property
    def _salts(self) -> Column | None:
        return compute_salt_counts(self._rows, self._on)

    def __call__(
        self, lookup: DataFrame, how: str = "inner", max_lookup_rows: int | None = None
    ) -> DataFrame:
        if how not in ("inner", "left", "left_semi", "left_anti"):
            raise ValueError(f"a lookup join cannot be {how!r}")
        if max_lookup_rows is not None and fits_broadcast(lookup, max_lookup_rows):
            return self._rows.join(broadcast(lookup), self._on, how)
        if self._salts is None:
            return self._rows.join(lookup, self._on, how)
        salted = self._rows.withColumn("_salt", row_salt(self._rows, self._salts))
        replicated = lookup.withColumn("_salt", explode_salts(self._salts))
        return salted.join(replicated, [*self._on, "_salt"], how).drop("_salt")


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    max_lookup_rows: int | None = None,
) -> DataFrame:
    """Join ``rows`` to ``lookup`` with a one-off :class:`LookupJoin`."""
    return LookupJoin(rows, on)(lookup, how, max_lookup_rows)


def join_summary(
    rows: DataFrame, summary: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join to a likely small aggregate, materializing it first to check if it can be broadcast."""
    summary, summary_count = materialize_counted(summary)
    return join_lookup(rows, summary, on, how, summary_count)


def join_salted(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    salt_counts: tuple[Column | None, Column | None] | None = None,
) -> DataFrame:
    """Perform an inner join, salting hot keys on either or both sides.

    Args:
        salt_counts: The :func:`compute_salt_counts` results for both sides, if already computed.
    """
    left_salts, right_salts = salt_counts or (
        compute_salt_counts(side, on) for side in (left, right)
    )
    salt_cols = []
    if left_salts is not None:
        left = left.withColumn("_left_salt", row_salt(left, left_salts))
        right = right.withColumn("_left_salt", explode_salts(left_salts))
        salt_cols.append("_left_salt")
    if right_salts is not None:
        right = right.withColumn("_right_salt", row_salt(right, right_salts))
        left = left.withColumn("_right_salt", explode_salts(right_salts))
        salt_cols.append("_right_salt")
    return left.join(right, [*on, *salt_cols]).drop(*salt_cols)


def keep_first_per_group(
    rows: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group according to ``order_by``.

    Spark plans this as a window group limit that runs both before and after the shuffle, so even a
    very large group shuffles only one row per input task.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return (
        rows.withColumn("_place", row_number).filter(col("_place") == 1).drop("_place")
    )
