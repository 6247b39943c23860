"""ISO-8601 timestamp text to UTC wall-clock time.

Accepted form: ``YYYY-MM-DD``, ``T`` or one space, ``hh:mm:ss``, an optional
fraction, then optionally ``Z`` or an offset ``+hh:mm`` / ``-hh:mm``.  Text
with no zone is taken as UTC.  The offset is subtracted explicitly, so the
result never depends on the session time zone and never keeps the local
clock time of an offset value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_TIMESTAMP = (
    r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d+)?(Z|[+-]\d{2}:\d{2})?\z"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def iso_shape_ok(text: Column | str) -> Column:
    """True when the text has the accepted ISO-8601 shape (not yet a real date)."""
    return _col(text).rlike(ISO_TIMESTAMP)


def iso_to_utc(text: Column | str) -> Column:
    """Parse ISO-8601 text to ``timestamp_ntz`` in UTC; NULL when it does not parse.

    Impossible dates and times (month 13, Feb 30, hour 24) give NULL, as do
    malformed offsets.  Fractions keep microseconds.  The shape is checked
    with one regular expression; once it matches, every part sits at a known
    position, so the parts are sliced rather than extracted by more regex.
    """
    t = _col(text)
    date_part = F.substring(t, 1, 10)
    time_part = F.substring(t, 12, 8)
    # What follows the seconds: an optional fraction, then an optional zone.
    rest = F.substr(t, F.lit(20))
    is_utc = rest.endswith("Z")
    has_offset = F.substring(rest, -6, 1).isin("+", "-")
    zone_len = F.when(is_utc, F.lit(1)).when(has_offset, F.lit(6)).otherwise(F.lit(0))
    frac = F.substr(rest, F.lit(1), F.length(rest) - zone_len)
    # Keep at most microseconds of the fraction ('.' plus six digits).
    local_text = F.concat(date_part, F.lit(" "), time_part, F.substring(frac, 1, 7))
    local_ts = local_text.try_cast("timestamp_ntz")
    # Reject hour 24 / minute or second 60, which a cast may roll over.
    hh = F.substring(time_part, 1, 2).try_cast("int")
    mi = F.substring(time_part, 4, 2).try_cast("int")
    ss = F.substring(time_part, 7, 2).try_cast("int")
    clock_ok = (hh <= 23) & (mi <= 59) & (ss <= 59)
    off_sign = F.when(F.substring(rest, -6, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    off_h = F.substring(rest, -5, 2).try_cast("int")
    off_m = F.substring(rest, -2, 2).try_cast("int")
    offset_ok = ~has_offset | ((off_h <= 23) & (off_m <= 59))
    offset_seconds = F.when(has_offset, off_sign * (off_h * 3600 + off_m * 60)).otherwise(F.lit(0))
    utc = local_ts - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), offset_seconds.cast("decimal(18,6)"))
    ok = iso_shape_ok(t) & clock_ok & offset_ok & local_ts.isNotNull()
    return F.when(ok, utc)
