"""Compaction of tables fragmented by many small batch writes."""

from collections import Counter
from collections.abc import Iterable

from dwellmark.warehouse import Table, Warehouse
from dwellmark.warehouse.table import UNPARTITIONED


def compact_partitions(
    warehouse: Warehouse, tables: Iterable[Table], max_folders: int = 1
) -> None:
    """Rewrite the current rows of each partition that has more than ``max_folders`` folders."""
    for table in tables:
        with warehouse.change() as change:
            folder_counts = Counter(partition for partition, _ in change.folders(table))
            if fragmented := [
                partition
                for partition, count in folder_counts.items()
                if count > max_folders
            ]:
                days = (
                    None
                    if UNPARTITIONED in folder_counts
                    else set().union(*map(table.grain.days_in, fragmented))
                )
                change.rewrite(table, change.read(table, days), days)
