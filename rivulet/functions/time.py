"""Time columns derived from epoch milliseconds.

Calendar days are computed arithmetically from the epoch so that they do not
depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_SECOND = 1000
MS_PER_MINUTE = 60_000
MS_PER_HOUR = 3_600_000
MS_PER_DAY = 86_400_000
# Offset of UTC+8 (China Standard Time) from UTC.
UTC8_OFFSET_MS = 8 * MS_PER_HOUR


def instant(ms: Column) -> Column:
    """Epoch milliseconds as a timestamp (an instant)."""
    return F.timestamp_millis(ms)


def floor_ms(ms: Column, width_ms: int) -> Column:
    """Start of the ``width_ms`` bucket holding ``ms``, aligned to the epoch."""
    return F.floor(ms / F.lit(width_ms)).cast("bigint") * F.lit(width_ms)


def utc_day(ms: Column) -> Column:
    """UTC calendar date of epoch milliseconds."""
    return F.date_from_unix_date(F.floor(ms / F.lit(MS_PER_DAY)).cast("int"))


def utc8_day_key(ms: Column) -> Column:
    """Calendar day of ``ms`` in UTC+8 as ``yyyyMMdd``."""
    return F.replace(utc_day(ms + F.lit(UTC8_OFFSET_MS)).cast("string"), F.lit("-"), F.lit(""))


def wall_clock(ms: Column, offset_ms: int) -> Column:
    """Wall clock at a fixed UTC offset, as a timestamp without time zone.

    Built by adding milliseconds to the epoch, so the result does not depend
    on the session time zone.
    """
    epoch = F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")
    return F.timestamp_add("MILLISECOND", ms + F.lit(offset_ms), epoch)


def utc8_wall_time(ms: Column, separator: str = " ", millis: bool = False) -> Column:
    """Wall clock of ``ms`` in UTC+8 as ``yyyy-MM-dd HH:mm:ss``; finer units are cut off unless ``millis``."""
    text = F.substring(wall_clock(ms, UTC8_OFFSET_MS).cast("string"), 1, 19)
    text = text if separator == " " else F.replace(text, F.lit(" "), F.lit(separator))
    fraction = F.lpad(F.pmod(ms, F.lit(MS_PER_SECOND)).cast("string"), 3, "0")
    return F.concat(text, F.lit("."), fraction) if millis else text
