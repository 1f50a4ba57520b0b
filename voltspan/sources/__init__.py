"""Readers for the tables the engine starts from."""

from voltspan.sources.exports import (append_exports, check_export_layout, current_export_rows,
                                      read_export_folder)
from voltspan.sources.portal import available_days
from voltspan.sources.tables import read_table

__all__ = ["append_exports", "check_export_layout", "current_export_rows", "read_export_folder",
            "available_days", "read_table"]
