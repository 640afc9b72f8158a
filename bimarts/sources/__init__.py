"""Scans, sinks and the versioned Parquet store."""

from bimarts.sources.tables import broadcast_if_small, read_table
from bimarts.sources.store import Store, VersionedTable, scratch_root

__all__ = ["Store", "VersionedTable", "broadcast_if_small", "read_table", "scratch_root"]
