"""Event-time labels and epoch-aligned tumbling windows."""

from __future__ import annotations

import datetime as _dt
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

# Labels are written in the local time of the order system's data centre.
DEFAULT_ZONE = "Asia/Shanghai"

# Label formats used by the counters.
DAY = "yyyyMMdd"
HOUR = "yyyyMMddHH"
MINUTE = "yyyyMMddHHmm"
DASHED_DAY = "yyyy-MM-dd"
READABLE = "yyyy-MM-dd HH:mm:ss"


def local_time(ts: Column, zone: str = DEFAULT_ZONE) -> Column:
    """The wall-clock time of instant ``ts`` in ``zone`` as TIMESTAMP_NTZ.

    The cast to NTZ renders the instant in the session zone and
    ``convert_timezone`` moves that wall clock to ``zone``, so the result does
    not depend on the session's time zone setting.
    """
    return F.convert_timezone(None, F.lit(zone), ts.cast("timestamp_ntz"))


def local_label(ts: Column, pattern: str, zone: str = DEFAULT_ZONE) -> Column:
    """Format instant ``ts`` in ``zone`` with a datetime pattern."""
    return F.date_format(local_time(ts, zone), pattern)


def epoch_ms(ts: Column) -> Column:
    """Milliseconds since the epoch of instant ``ts``."""
    return F.unix_millis(ts)


def window_end(ts: Column, minutes: int) -> Column:
    """Exclusive end of the epoch-aligned window of ``minutes`` holding ``ts``.

    Integer arithmetic on microseconds; ``pmod`` keeps instants before the
    epoch in the right window.
    """
    if minutes <= 0:
        raise ValueError("window size must be positive")
    size = minutes * 60 * 1_000_000
    us = F.unix_micros(ts)
    return F.timestamp_micros(us - F.pmod(us, F.lit(size)) + F.lit(size))


def zone_offset_hours(zone: str, at: _dt.datetime | None = None) -> float:
    """UTC offset of ``zone`` in hours at instant ``at`` (default now)."""
    at = at or _dt.datetime.now(_dt.timezone.utc)
    return ZoneInfo(zone).utcoffset(at.replace(tzinfo=None)).total_seconds() / 3600.0


def zone_has_fixed_offset(zone: str, years: range = range(1992, 2040)) -> bool:
    """True when ``zone`` kept one UTC offset over ``years`` (no daylight saving)."""
    tz = ZoneInfo(zone)
    offsets = {tz.utcoffset(_dt.datetime(y, m, 15)) for y in years for m in (1, 7)}
    return len(offsets) == 1
