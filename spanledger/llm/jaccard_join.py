"""An exact self-join of documents on the Jaccard similarity of their word shingles."""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    ceil,
    coalesce,
    col,
    concat,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from spanledger.llm.blocks import block_udf
from spanledger.llm.columns import select_texts_with_id, join_fields, join_struct
from spanledger.llm.jaccard_tiles import assign_tiles, profile_sets
from spanledger.llm.shingles import (
    Tile,
    bitmap,
    intersection_size,
    meets_jaccard_threshold,
    shingle_sets,
)
from spanledger.operators.graph import connected_components, distinct_nodes
from spanledger.operators.skew import join_lookup, join_summary
from spanledger.session import materialize_as_table

_TILE_KEYS = ["leader", "band"]
_CELL_KEYS = [*_TILE_KEYS, "cell"]
_CELL_ASSIGNMENT_COLUMNS = [*_CELL_KEYS, "doc_id", "label", "is_probe", "is_partner"]
_PAIRS_SCHEMA = "left_id bigint, right_id bigint, jaccard double"
_MAX_CELL_DOCUMENTS = 256


class JaccardJoin:
    """Matches documents whose word shingle sets meet a Jaccard similarity threshold.

    Text is tokenized on ASCII whitespace, with A-Z lowercased. A text shorter than the shingle size
    yields a single shingle. A null or blank text has an empty set and never matches. The threshold
    is inclusive. Rows with a null id are excluded. Rows that share an id are treated as one
    document; if their texts differ, the lexicographically smallest is used.

    Documents with identical sets form an equivalence class, represented by its minimum id. Only the
    representatives are compared, in size-banded tiles (see :mod:`spanledger.llm.jaccard_tiles`).
    Within a tile, popcounts of bitmap signatures give an upper bound on each pair's overlap. Text is
    fetched only for documents in a candidate pair, which is verified by exact intersection of the
    sorted shingle hashes. A tile with more than ``cell_bytes`` of text is split into cells of about
    that size. Neither candidates nor results are capped.
    """

    def __init__(
        self,
        docs: DataFrame,
        threshold: float = 0.8,
        shingle_words: int = 5,
        id_col: str = "doc_id",
        text_col: str = "text",
        cell_bytes: int = 4 << 20,
    ) -> None:
        if not 0 < threshold <= 1 or shingle_words < 1:
            raise ValueError(
                "the threshold must be in (0, 1], and a shingle needs a word"
            )
        self._docs = docs
        self._id_col = id_col
        self._text_col = text_col
        self._threshold = Fraction(threshold).limit_denominator(1_000_000)
        self._shingle_words = shingle_words
        self._load = greatest(
            col("text_bytes") / cell_bytes, lit(1 / _MAX_CELL_DOCUMENTS)
        )

        texts, profiles = _deduplicate_and_profile(
            select_texts_with_id(docs, id_col, text_col), shingle_words
        )
        non_empty = profiles.filter(col("size") > 0)
        class_ids = non_empty.groupBy("digest").agg(F.min("doc_id").alias("class_id"))
        class_ids = materialize_as_table(class_ids)
        self._classes = profiles.join(class_ids, "digest", "left").select(
            "doc_id",
            col("size").alias("n_shingles"),
            coalesce("class_id", "doc_id").alias("class_id"),
        )
        representatives = non_empty.join(
            class_ids.select(col("class_id").alias("doc_id")), "doc_id", "semi"
        )
        shingle_count = non_empty.agg(F.sum("size")).first()[0] or 0
        members = materialize_as_table(
            assign_tiles(
                texts, representatives, shingle_words, self._threshold, shingle_count
            )
        )
        members = members.withColumns({"label": col("doc_id"), "is_partner": lit(True)})
        tiles = (
            members.groupBy(*_TILE_KEYS)
            .agg(
                ceil(F.sum(least(self._load, lit(0.5)))).alias("parts"),
                ((count("*") > 1) & bool_or("is_probe")).alias("has_pair"),
            )
            .filter("has_pair")
        )
        members = join_summary(members, tiles.drop("has_pair"), _TILE_KEYS)
        self._large = materialize_as_table(members.filter(col("parts") > 1))
        self._small = materialize_as_table(
            self._screen(members.filter(col("parts") == 1), profiles)
        )
        candidate_ids = (
            self._small.select("doc_id").union(self._large.select("doc_id")).distinct()
        )
        self._texts = materialize_as_table(
            join_summary(texts, candidate_ids, ["doc_id"], "left_semi")
        )

    def classes(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``class_id`` (the minimum id with the same set)."""
        return self._classes

    def pairs(self) -> DataFrame:
        """Return all similar pairs of classes as ``left_id`` < ``right_id`` and ``jaccard``."""
        threshold = self._threshold
        shingle_words = self._shingle_words

        def find_cell_pairs(cell: pa.Table) -> pa.Table:
            return _find_similar_pairs(cell, threshold, shingle_words)

        assignments = self._small.unionByName(self._grids(self._large))
        return (
            self._cells(assignments)
            .applyInArrow(find_cell_pairs, _PAIRS_SCHEMA)
            .distinct()
        )

    def components(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``component_id`` (the component's minimum id).

        Matches are followed transitively. Documents already known to be connected are never
        compared, so a large cluster of near-duplicates costs about one comparison per member.
        """
        # First pass: hash each member of a large tile into two small cells to connect near-duplicates.
        cells = array_distinct(
            array(*(_hash_bucket(10 * col("parts"), seed) for seed in (0, 1)))
        )
        first_pass = self._large.withColumn("cell", explode(cells)).select(
            *_CELL_ASSIGNMENT_COLUMNS
        )
        edges = self._spanning_edges(self._small.unionByName(first_pass))
        labels = _label_components(edges)
        if not self._large.isEmpty():
            new_edges = self._spanning_edges(
                self._grids(_relabel(self._large, "label", labels))
            )
            if not new_edges.isEmpty():
                labels = _label_components(new_edges.union(labels))
        components = _relabel(self._classes, "class_id", labels)
        return components.select(
            "doc_id", "n_shingles", col("class_id").alias("component_id")
        )

    def label_documents(self) -> DataFrame:
        """Add ``n_shingles`` and ``component_id`` (null for a null id) to every input row."""
        shingle_words = self._shingle_words
        doc_id = col(self._id_col)

        def count_shingles(texts: list[bytes]) -> list[int]:
            return [len(shingles) for shingles in shingle_sets(texts, shingle_words)]

        components = materialize_as_table(self.components())
        null_id_docs = self._docs.filter(doc_id.isNull()).withColumns(
            {
                "n_shingles": block_udf(count_shingles, "bigint")(self._text_col),
                "component_id": lit(None).cast("bigint"),
            }
        )
        return join_fields(
            self._docs.filter(doc_id.isNotNull()), doc_id, components
        ).union(null_id_docs)

    def drop_duplicates(self) -> DataFrame:
        """Return one row for each component's minimum id, plus all null-id rows, unchanged."""
        doc_id = col(self._id_col)
        components = materialize_as_table(self.components().drop("n_shingles"))
        joined, temp_col = join_struct(
            self._docs.filter(doc_id.isNotNull()), doc_id, components
        )
        row_number = F.row_number().over(
            Window.partitionBy(doc_id).orderBy(self._text_col)
        )
        ranked = joined.filter(col(temp_col)["component_id"] == doc_id).withColumn(
            temp_col, row_number
        )
        return (
            ranked.filter(col(temp_col) == 1)
            .drop(temp_col)
            .union(self._docs.filter(doc_id.isNull()))
        )

    def _screen(self, members: DataFrame, profiles: DataFrame) -> DataFrame:
        """Keep members with a pair that passes the bitmap filter, treating each tile as one cell."""
        threshold = self._threshold

        def filter_tile(tile: pa.Table) -> pa.Table:
            return _filter_with_candidates(tile, threshold).select(
                _CELL_ASSIGNMENT_COLUMNS
            )

        assignments = members.withColumn("cell", lit(0).cast("bigint")).select(
            *_CELL_ASSIGNMENT_COLUMNS
        )
        with_bitmaps = assignments.join(
            profiles.select("doc_id", "size", "bitmap"), "doc_id"
        )
        return with_bitmaps.groupBy(*_TILE_KEYS).applyInArrow(
            filter_tile, assignments.schema
        )

    def _grids(self, members: DataFrame) -> DataFrame:
        """Assign grid cells so each probe shares one with every tile member of a different label.

        Members with the tile's most frequent label are never paired with each other.
        """
        label_counts = members.groupBy(*_TILE_KEYS, "label").count()
        top_labels = label_counts.groupBy(*_TILE_KEYS).agg(
            F.max(struct("count", "label")).alias("top")
        )
        members = materialize_as_table(join_summary(members, top_labels, _TILE_KEYS))
        is_probe = col("is_probe")
        has_top_label = col("label") == col("top.label")
        sides = [
            is_probe & ~has_top_label,
            lit(True),
            is_probe & has_top_label,
            ~has_top_label,
        ]
        load = least(self._load, lit(1))
        bucket_counts = members.groupBy(*_TILE_KEYS).agg(
            *(
                ceil(F.sum(when(side, load))).alias(f"parts_{n}")
                for n, side in enumerate(sides)
            )
        )

        def assign_cells(side: int) -> Column:
            grid, is_partner = divmod(side, 2)
            bucket = _hash_bucket(col(f"parts_{side}"), side)

            def build_assignment(other_bucket: Column) -> Column:
                row, column = (
                    (other_bucket, bucket) if is_partner else (bucket, other_bucket)
                )
                cell = (row * col(f"parts_{side | 1}") + column) * 2 + grid
                return struct(
                    cell.alias("cell"), lit(bool(is_partner)).alias("is_partner")
                )

            other_buckets = sequence(lit(0), col(f"parts_{side ^ 1}") - 1)
            return coalesce(
                when(sides[side], transform(other_buckets, build_assignment)), array()
            )

        return (
            join_summary(members, bucket_counts, _TILE_KEYS)
            .select(
                *_TILE_KEYS,
                "doc_id",
                "label",
                inline(concat(*map(assign_cells, range(len(sides))))),
            )
            .withColumn("is_probe", ~col("is_partner"))
            .select(*_CELL_ASSIGNMENT_COLUMNS)
        )

    def _cells(self, assignments: DataFrame):
        return assignments.join(self._texts, "doc_id").groupBy(*_CELL_KEYS)

    def _spanning_edges(self, assignments: DataFrame) -> DataFrame:
        threshold = self._threshold
        shingle_words = self._shingle_words

        def find_cell_edges(cell: pa.Table) -> pa.Table:
            return _find_spanning_edges(cell, threshold, shingle_words)

        edges = self._cells(assignments).applyInArrow(
            find_cell_edges, "source bigint, target bigint"
        )
        return materialize_as_table(edges)


def _deduplicate_and_profile(
    texts: DataFrame, shingle_words: int
) -> tuple[DataFrame, DataFrame]:
    """Return the texts deduplicated by id, and their materialized shingle set profiles."""
    if not texts.groupBy("doc_id").count().filter(col("count") > 1).isEmpty():
        texts = materialize_as_table(
            texts.groupBy("doc_id").agg(F.min("text").alias("text"))
        )
    return texts, materialize_as_table(profile_sets(texts, shingle_words))


def _hash_bucket(num_buckets: Column, seed: int) -> Column:
    return pmod(xxhash64("doc_id", *_TILE_KEYS, lit(seed)), num_buckets)


def _label_components(edges: DataFrame) -> DataFrame:
    components = connected_components(distinct_nodes(edges), edges)
    return materialize_as_table(components.select("node", "component"))


def _relabel(rows: DataFrame, label_col: str, labels: DataFrame) -> DataFrame:
    lookup = labels.withColumnRenamed("node", label_col)
    joined = join_lookup(rows, lookup, [label_col], "left", labels.count())
    return joined.withColumn(label_col, coalesce("component", label_col)).drop(
        "component"
    )


def _tile(rows: pa.Table, sizes: np.ndarray, bitmaps: list[bytes]) -> Tile:
    return Tile(
        sizes, bitmaps, rows["is_probe"].to_numpy(), rows["is_partner"].to_numpy()
    )


def _filter_with_candidates(rows: pa.Table, threshold: Fraction) -> pa.Table:
    rows = rows.sort_by([("size", "ascending"), ("doc_id", "ascending")])
    tile = _tile(rows, rows["size"].to_numpy(), rows["bitmap"].to_pylist())
    has_candidate = np.zeros(len(rows), bool)
    for probe, candidates in tile.candidates(threshold, rows["label"].to_numpy()):
        has_candidate[probe] = has_candidate[candidates] = True
    return rows.filter(has_candidate)


class _Cell:
    """A batch of documents for exact comparison, sorted by set size and id."""

    def __init__(self, rows: pa.Table, shingle_words: int) -> None:
        sets = shingle_sets(
            rows["text"].cast(pa.large_binary()).to_pylist(), shingle_words
        )
        sizes = np.array([len(shingles) for shingles in sets])
        order = np.lexsort((rows["doc_id"].to_numpy(), sizes))
        rows = rows.select(_CELL_ASSIGNMENT_COLUMNS).take(order)
        self.doc_ids = rows["doc_id"].to_numpy()
        self.labels = rows["label"].to_numpy().copy()
        self._sets = [sets[index] for index in order]
        self._tile = _tile(
            rows, sizes[order], [bitmap(shingles) for shingles in self._sets]
        )

    def links(self, threshold: Fraction) -> Iterator[tuple[int, int, float]]:
        """Yield similar pairs, skipping any that share a label at the time they are visited."""
        for probe, candidates in self._tile.candidates(threshold, self.labels):
            for candidate in candidates:
                if self.labels[candidate] != self.labels[probe]:
                    overlap = intersection_size(
                        self._sets[probe], self._sets[candidate]
                    )
                    total_size = len(self._sets[probe]) + len(self._sets[candidate])
                    if meets_jaccard_threshold(overlap, total_size, threshold):
                        yield probe, candidate, overlap / (total_size - overlap)


def _find_similar_pairs(
    rows: pa.Table, threshold: Fraction, shingle_words: int
) -> pa.Table:
    cell = _Cell(rows, shingle_words)
    matches = np.array(list(cell.links(threshold))).reshape(-1, 3)
    id_pairs = np.sort(cell.doc_ids[matches[:, :2].astype(np.int64)], axis=1)
    return pa.table(
        {
            "left_id": id_pairs[:, 0],
            "right_id": id_pairs[:, 1],
            "jaccard": matches[:, 2],
        }
    )


def _find_spanning_edges(
    rows: pa.Table, threshold: Fraction, shingle_words: int
) -> pa.Table:
    """Return edges from each merged label to the minimum label of its component in the cell."""
    cell = _Cell(rows, shingle_words)
    original_labels = cell.labels.copy()
    for probe, candidate, _ in cell.links(threshold):
        min_label, max_label = sorted(cell.labels[[probe, candidate]])
        cell.labels[cell.labels == max_label] = min_label
    is_relabeled = original_labels != cell.labels
    return pa.table(
        {"source": original_labels[is_relabeled], "target": cell.labels[is_relabeled]}
    )
