"""Score documents for toxicity with a string-kernel support vector machine."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_contains, col, octet_length, xxhash64

from spanledger.llm.blocks import block_udf
from spanledger.llm.columns import nested_literal
from spanledger.llm.sampling import sample_per_class
from spanledger.llm.string_kernel import SubsequenceKernel
from spanledger.llm.toxicity_model import fit_toxicity_model
from spanledger.session import materialize


class ToxicityClassifier:
    """Learns toxic words from labelled texts and detects them even when obfuscated.

    Texts may be single sentences or whole documents; see :mod:`spanledger.llm.toxicity_model`.
    The model is trained on a bounded sample. Scoring covers every word of every row, requires no
    shuffle and depends only on the text. Null or blank texts score 0. If there are no toxic
    training examples, all scores are below 0.5.

    Args:
        docs: Training texts, keyed by id.
        labels: Ids with ``label_col`` set to 1 for toxic or 0 for clean. Nulls are ignored.
        texts_per_label: Maximum number of training texts per label.
        bytes_per_label: Maximum bytes of training text per label. Texts are never truncated.
        n_landmarks: Number of Nyström landmarks, half toxic words and half hard negatives.
    """

    def __init__(
        self,
        docs: DataFrame,
        labels: DataFrame,
        label_col: str = "toxic",
        texts_per_label: int = 3000,
        bytes_per_label: int = 8 << 20,
        n_landmarks: int = 512,
        kernel: SubsequenceKernel = SubsequenceKernel(),
        id_col: str = "doc_id",
        text_col: str = "text",
    ) -> None:
        sample = sample_per_class(
            docs, labels, label_col, (0, 1), texts_per_label, id_col, text_col
        )
        texts, is_toxic = _collect_within_budget(materialize(sample), bytes_per_label)
        self.model = fit_toxicity_model(texts, is_toxic, kernel, n_landmarks)

    def score(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add a ``toxicity`` column with the probability that each text is toxic."""
        return docs.withColumn("toxicity", self._toxicity(text_col))

    def drop_toxic(
        self, docs: DataFrame, text_col: str = "text", threshold: float = 0.5
    ) -> DataFrame:
        """Return the rows with toxicity below ``threshold``, unchanged."""
        return docs.filter(self._toxicity(text_col) < threshold)

    def _toxicity(self, text_col: str) -> Column:
        return block_udf(self.model.scores, "double")(text_col)


def _collect_within_budget(
    sample: DataFrame, bytes_per_label: int
) -> tuple[list[bytes], np.ndarray]:
    """Collect texts and their toxicity labels in hash order, within the per-label byte budget."""
    key = xxhash64("text", "label")
    remaining_bytes = [bytes_per_label] * 2
    selected_hashes = []
    for row_hash, label, size in sorted(
        sample.select(key, "label", octet_length("text")).collect()
    ):
        if size <= remaining_bytes[label]:
            remaining_bytes[label] -= size
            selected_hashes.append(row_hash)
    selected = sample.filter(
        array_contains(nested_literal(selected_hashes, "array<bigint>"), key)
    )
    rows = sorted(selected.select(key, col("text").cast("binary"), "label").collect())
    return [row.text for row in rows], np.array([row.label == 1 for row in rows], bool)
