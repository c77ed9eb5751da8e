"""Time helpers for zone-less timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def epoch_micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 00:00 of a ``timestamp_ntz`` column.

    Built from the date and clock fields, which zone-less timestamps carry
    as they are, so the result never depends on the session time zone (a
    zone with daylight saving would otherwise shift some differences by an
    hour).
    """
    days = F.unix_date(ts.cast("date")).cast("bigint")
    seconds_of_day = F.hour(ts) * 3600 + F.minute(ts) * 60
    micros_of_second = (F.date_part(F.lit("SECOND"), ts) * F.lit(MICROS_PER_SECOND)).cast("bigint")
    return (days * F.lit(MICROS_PER_DAY) + seconds_of_day.cast("bigint") * F.lit(MICROS_PER_SECOND)
            + micros_of_second)
