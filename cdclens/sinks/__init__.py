"""Writers: cell stores, versioned tables, topics, text and bulk documents."""

from cdclens.sinks.cells import (
    CELL_KEY,
    compact,
    compact_rows,
    one_write_per_cell,
    read_cells,
    read_latest,
    to_cells,
    upsert_cells,
    upsert_rows,
)
from cdclens.sinks.outputs import (
    read_current,
    read_day_text,
    to_console,
    to_topic,
    write_bulk,
    write_current,
    write_day_text,
    write_ranges,
)

__all__ = [
    "CELL_KEY", "compact", "compact_rows", "one_write_per_cell", "read_cells", "read_current", "read_day_text", "read_latest",
    "to_cells", "to_console", "to_topic", "upsert_cells", "upsert_rows", "write_bulk",
    "write_current", "write_day_text", "write_ranges",
]
