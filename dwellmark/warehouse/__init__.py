"""Parquet tables with atomic multi-table commits."""

from dwellmark.warehouse.store import Change, ConcurrentChange, Snapshot, Warehouse
from dwellmark.warehouse.table import Grain, Table, newest_per

__all__ = [
    "Change",
    "ConcurrentChange",
    "Grain",
    "Snapshot",
    "Table",
    "Warehouse",
    "newest_per",
]
