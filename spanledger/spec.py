"""Column mapping from an event table to an SCD Type 2 history."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import Column
from pyspark.sql.functions import col

START = "eff_timestamp"
END = "end_timestamp"


@dataclass(frozen=True)
class HistorySpec:
    """Specifies the event columns used to build a history, so operators work for any entity.

    A history has the key columns, then ``START`` and ``END``, then the attributes. A version is
    effective from its start (inclusive) to its end (exclusive).

    Attributes:
        key: Columns that identify the entity.
        time: The event time column, a ``timestamp_ntz`` in UTC.
        attributes: Event columns tracked in each version.
        filled: Attributes whose nulls are backfilled from the next event.
        precedence: Tie-breaker columns for events with the same key and time; the highest values
            win. If empty, the attributes are used so that the result is still deterministic.
        renamed: Mapping from event attribute names to history column names, where they differ.
    """

    key: tuple[str, ...]
    time: str
    attributes: tuple[str, ...]
    filled: tuple[str, ...] = ()
    precedence: tuple[str, ...] = ()
    renamed: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if not self.key:
            raise ValueError("a history needs at least one key column")
        unknown = {*self.filled, *self.renamed} - set(self.attributes)
        if unknown:
            raise ValueError(f"not among the attributes: {sorted(unknown)}")

    def stored_name(self, attribute: str) -> str:
        """Return the history column name for an event attribute."""
        return self.renamed.get(attribute, attribute)

    @property
    def stored_attributes(self) -> list[str]:
        """The attribute columns of the history."""
        return [self.stored_name(name) for name in self.attributes]

    @property
    def version_key(self) -> list[str]:
        """The columns that identify a version."""
        return [*self.key, START]

    @property
    def history_columns(self) -> list[str]:
        """All columns of the history, in order."""
        return [*self.key, START, END, *self.stored_attributes]

    @property
    def winner_first(self) -> list[Column]:
        """The sort order for events with the same key and time, highest precedence first."""
        return [
            col(name).desc_nulls_last() for name in self.precedence or self.attributes
        ]

    def decided_by(self, *precedence: str) -> HistorySpec:
        """Return a copy of this spec for a source with different arrival order columns."""
        return replace(self, precedence=precedence)
