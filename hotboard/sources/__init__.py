"""Readers for heat lines, the landing listing and room documents."""

from hotboard.sources.tables import (
    load_room_docs, read_heat_lines, read_landing_files, read_live_files, read_live_reports,
    read_room_docs,
)

__all__ = [
    "read_heat_lines", "read_landing_files", "read_live_files", "read_live_reports",
    "read_room_docs", "load_room_docs",
    
]
