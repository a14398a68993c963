"""Storage layer: the warehouse's Parquet tables and shared scratch space."""

from tantiem.storage.scratch import materialize, scratch_folder
from tantiem.storage.warehouse import MissingTableError, StoredTable, Warehouse

__all__ = [
    "MissingTableError",
    "StoredTable",
    "Warehouse",
    "materialize",
    "scratch_folder",
]
