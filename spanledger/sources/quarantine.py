"""A single quarantine table for all rejected input, with its source, content and reject reason."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, to_json, when, xxhash64

from spanledger.functions.text import all_not_null
from spanledger.operators.ingest import filter_accepted_rows, filter_rejected
from spanledger.operators.records import JSON_OPTIONS
from spanledger.schemas import REJECT, REJECT_REASON
from spanledger.session import materialize_observed
from spanledger.sources.tables import AppendTable


def _checksum(*columns: str) -> Column:
    """Return an order-independent checksum of the rejected rows, or null if there are none."""
    return F.sum(
        when(all_not_null(REJECT_REASON), xxhash64(*columns)).cast("decimal(38,0)")
    )


class Quarantine(AppendTable):
    """A table of rejected rows. Batches are labelled by checksum, so reruns are idempotent."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root, REJECT)

    def sift(
        self,
        df: DataFrame,
        source_col: str,
        position_col: str,
        text_col: str,
        pass_text: bool = False,
    ) -> tuple[DataFrame, int]:
        """Quarantine the raw text of rejected rows verbatim and return the accepted rows.

        ``df`` must already have been through validation. It is computed only once.

        Returns:
            The accepted rows and their count. ``text_col`` is null unless ``pass_text`` is set.
        """
        df, metrics = materialize_observed(
            df.withColumn(
                text_col, when(all_not_null(REJECT_REASON) | pass_text, col(text_col))
            ),
            checksum=_checksum(source_col, position_col, text_col),
            accepted=count("*") - count(REJECT_REASON),
        )
        self._keep(
            filter_rejected(df).select(
                source_col, position_col, text_col, REJECT_REASON
            ),
            metrics["checksum"],
        )
        return filter_accepted_rows(df), metrics["accepted"]

    def keep_rows(
        self, rejects: DataFrame, table: str, position_col: str | None = None
    ) -> None:
        """Quarantine typed rows from ``table`` as JSON. ``position_col`` names their ID column."""
        data_cols = [name for name in rejects.columns if name != REJECT_REASON]
        rejects, metrics = materialize_observed(rejects, checksum=_checksum(*data_cols))
        position = col(position_col) if position_col else lit(None).cast("bigint")
        content = to_json(struct(*data_cols), JSON_OPTIONS)
        self._keep(
            rejects.select(lit(table), position, content, REJECT_REASON),
            metrics["checksum"],
        )

    def _keep(self, rows: DataFrame, checksum: Decimal | None) -> None:
        if checksum is not None:
            self.append(
                rows.toDF(*self.schema.names).hint("rebalance"), f"checksum_{checksum}"
            )
