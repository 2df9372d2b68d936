"""Build and query SCD Type 2 history tables from streams of entity events."""

from spanledger.spec import END, START, HistorySpec

__all__ = ["END", "START", "HistorySpec"]
