"""Time expressions.  All arithmetic is on epoch values, so results do not
depend on the session time zone; text times are read as UTC."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000
MS_PER_HOUR = 3_600_000


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def ms_to_ts(col) -> Column:
    """Epoch milliseconds to a timestamp."""
    return F.timestamp_millis(_c(col))


def sec_to_ts(col) -> Column:
    """Epoch seconds to a timestamp."""
    return F.timestamp_seconds(_c(col))


def ms_to_utc_date(col) -> Column:
    """UTC calendar date of epoch milliseconds."""
    return F.date_from_unix_date(F.floor(_c(col) / F.lit(MS_PER_DAY)).cast("int"))


def ms_to_utc_hour(col) -> Column:
    """Two-digit UTC hour ('00'..'23') of epoch milliseconds."""
    h = F.pmod(F.floor(_c(col) / F.lit(MS_PER_HOUR)), F.lit(24)).cast("int")
    return F.lpad(h.cast("string"), 2, "0")


def ts_to_ms(col) -> Column:
    """Timestamp to epoch milliseconds."""
    return F.unix_millis(_c(col))


def ts_to_utc_date(col) -> Column:
    return ms_to_utc_date(ts_to_ms(col))


def ts_to_utc_hour(col) -> Column:
    return ms_to_utc_hour(ts_to_ms(col))


def parse_utc_text(col) -> Column:
    """'yyyy-MM-dd HH:mm:ss' text read as UTC; malformed text gives null.

    The text is parsed without a zone and then placed at UTC explicitly, so
    the answer does not move with the session zone.
    """
    ntz = F.try_to_timestamp(_c(col), F.lit("yyyy-MM-dd HH:mm:ss")).cast("timestamp_ntz")
    return F.to_utc_timestamp(ntz.cast("timestamp"), F.current_timezone())


def whole_years_between(birthday_text, as_of: str) -> Column:
    """Age as whole 365-day years from a 'yyyy-MM-dd' birthday to ``as_of``."""
    bday = F.try_to_date(_c(birthday_text), "yyyy-MM-dd")
    return F.floor(F.datediff(F.lit(as_of).cast("date"), bday) / F.lit(365)).cast("int")


def day_bounds_ts(day: str) -> tuple[Column, Column]:
    """[start, end) timestamps of a UTC day given as 'yyyy-MM-dd'."""
    start = F.to_utc_timestamp(F.lit(day).cast("timestamp_ntz").cast("timestamp"), F.current_timezone())
    return start, start + F.expr("INTERVAL 1 DAY")


def day_bounds_ms(day: str) -> tuple[int, int]:
    """[start, end) epoch milliseconds of a UTC day given as 'yyyy-MM-dd'."""
    start = (date.fromisoformat(day) - date(1970, 1, 1)).days * MS_PER_DAY
    return start, start + MS_PER_DAY
