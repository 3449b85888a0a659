"""Column expressions shared by the jobs.  None of them needs a Python UDF."""

from cdclens.functions.keys import (
    cell_key,
    op_label,
    percent_text,
    salted_key,
)
from cdclens.functions.text import hex_text, utf8_has_bad_bytes, utf8_text
from cdclens.functions.time import (
    DEFAULT_ZONE,
    epoch_ms,
    local_label,
    local_time,
    window_end,
    zone_offset_hours,
)
from cdclens.functions.tokens import split_line, token_map

__all__ = [
    "DEFAULT_ZONE", "cell_key", "epoch_ms", "hex_text", "local_label",
    "local_time", "op_label", "percent_text", "salted_key", "split_line",
    "token_map", "utf8_has_bad_bytes", "utf8_text", "window_end",
    "zone_offset_hours",
]
