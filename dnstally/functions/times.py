"""Column functions for the query-time field (yyyyMMddHHmmss text).

The counts group on text cut from the field, never on parsed times, so impossible dates still
count. Parsing is only used where a real instant is needed (lateness), and always as UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_SLOT = 5 * 60 * 1_000_000


def five_minute_slot(time_text: Column) -> Column:
    """Five-minute slot of the hour, '01' to '12', from characters 11-12 (the minute).

    Null unless those are two ASCII digits from 00 to 59.
    """
    minute = F.substring(time_text, 11, 2)
    slot = F.floor(minute.try_cast("int") / 5) + 1
    return F.when(minute.rlike(r"\A[0-5][0-9]\z"), F.lpad(slot.cast("string"), 2, "0"))


def hour_text(time_text: Column) -> Column:
    """First 10 characters (yyyyMMddHH); null if the text is shorter."""
    return F.when(F.length(time_text) >= 10, F.substring(time_text, 1, 10))


def day_text(time_text: Column) -> Column:
    """First 8 characters (yyyyMMdd); null if the text is shorter."""
    return F.when(F.length(time_text) >= 8, F.substring(time_text, 1, 8))


def query_instant(time_text: Column) -> Column:
    """The query time as a UTC instant, or null when it is not a real date and time."""
    digits = F.substring(time_text, 1, 14)
    parsed = F.try_to_timestamp(F.concat(digits, F.lit("+0000")), F.lit("yyyyMMddHHmmssZ"))
    return F.when(digits.rlike(r"\A[0-9]{14}\z"), parsed)


def slot_end(time_text: Column, slot: Column) -> Column:
    """End of a query's five-minute slot, as a UTC instant: its hour's start plus slot x 5 minutes.

    The hour is read from the text (first 10 characters) as UTC, whatever the session's zone.
    """
    hour = F.substring(time_text, 1, 10)
    hour_start = F.try_to_timestamp(F.concat(hour, F.lit("+0000")), F.lit("yyyyMMddHHZ"))
    return F.timestamp_micros(F.unix_micros(hour_start) + slot.cast("bigint") * _MICROS_PER_SLOT)


def seconds_between(later: Column, earlier: Column) -> Column:
    """Signed difference of two instants in seconds, with microsecond fractions."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)
