"""Size-limited stratified sampling of labelled documents for classifier training."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, broadcast, col, count_if

from spanledger.llm.columns import select_texts_with_id, unit_hash
from spanledger.session import materialize_observed


def sample_per_class(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    classes: Sequence,
    max_per_class: int,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``text`` and ``label`` for at most ``max_per_class`` labelled ids in each class.

    The ids with the smallest hashes are selected, so the sample does not depend on partitioning.
    The selection is small enough to broadcast, which avoids shuffling the documents. Null ids,
    labels outside ``classes`` and empty texts are excluded, and the result is deduplicated.
    """
    label = col("label")
    labelled_ids, metrics = materialize_observed(
        labels.select(col(id_col).alias("doc_id"), col(label_col).alias("label"))
        .filter(label.isin(*classes))
        .join(docs.select(col(id_col).alias("doc_id")), "doc_id", "semi")
        .distinct()
        .withColumn("draw", unit_hash("doc_id")),
        sizes=array(*(count_if(label == class_label) for class_label in classes)),
    )
    sampled_ids = labelled_ids.limit(0)
    for class_label, size in zip(classes, metrics["sizes"]):
        # Pre-filter with a safety margin so the sort stays small regardless of the number of tasks.
        candidates = labelled_ids.filter(
            (label == class_label) & (col("draw") * size < 2 * max_per_class + 100)
        )
        sampled_ids = sampled_ids.union(
            candidates.orderBy("draw", "doc_id").limit(max_per_class)
        )
    texts = select_texts_with_id(docs, id_col, text_col).filter(col("text") != "")
    return (
        texts.join(broadcast(sampled_ids), "doc_id").select("text", "label").distinct()
    )
