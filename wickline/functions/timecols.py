"""UTC calendar helpers that do not depend on the session time zone.

Candle and trade times are instants. Days, hours and weeks are taken in UTC by
integer arithmetic on epoch microseconds, so a session in any time zone gets
the same buckets, and every expression stays inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND

# The last epoch second of the year 9999; later instants can't be written as dates.
MAX_EPOCH_SECONDS = 253_402_300_799
# Digits from which a number counts as epoch milliseconds.
MILLISECOND_DIGITS = 12


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def epoch_micros(ts) -> Column:
    return F.unix_micros(_c(ts).cast("timestamp"))


def utc_floor(ts, seconds: int) -> Column:
    """Start of the UTC-aligned bucket of ``seconds`` length holding ``ts`` (a timestamp)."""
    width = seconds * MICROS_PER_SECOND
    micros = epoch_micros(ts)
    return F.timestamp_micros(F.floor(micros / F.lit(width)).cast("long") * F.lit(width))


def utc_day(ts) -> Column:
    """The UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(epoch_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_hour_of_day(ts) -> Column:
    """Hour of the UTC day, 0 to 23."""
    micros = epoch_micros(ts)
    return F.pmod(F.floor(micros / F.lit(MICROS_PER_HOUR)), F.lit(24)).cast("int")


def utc_midnight(day) -> Column:
    """The instant at UTC midnight starting a date."""
    return F.timestamp_seconds(F.unix_date(_c(day)).cast("long") * F.lit(86_400))


def week_start(day) -> Column:
    """Monday of the ISO week holding a date (1970-01-01 was a Thursday)."""
    d = F.unix_date(_c(day))
    return F.date_from_unix_date(d - F.pmod(d + F.lit(3), F.lit(7)))


def iso_weekday(day) -> Column:
    """Day of week of a date, 1 = Monday to 7 = Sunday."""
    d = F.unix_date(_c(day))
    return (F.pmod(d + F.lit(3), F.lit(7)) + F.lit(1)).cast("int")


def days_between(later, earlier) -> Column:
    """Whole days between two instants (later - earlier), truncated toward zero."""
    diff = epoch_micros(later) - epoch_micros(earlier)
    return (diff / F.lit(MICROS_PER_DAY)).cast("long").cast("int")


def day_literal(day: str) -> Column:
    """UTC midnight of an ISO date string, as a timestamp literal."""
    return utc_midnight(F.lit(day).cast("date"))


# A candle time as written in vendor files: a date, a date and time with
# optional fractional seconds and an optional ' UTC' after it, or all digits
# (epoch seconds, or milliseconds from twelve digits on).
_DATE_TIME = r"^(\d{4})-(\d{2})-(\d{2})(?: (\d{2}):(\d{2}):(\d{2}(?:\.\d{1,9})?)(?: UTC)?)?$"
_DIGITS = r"^\d+$"


def epoch_time(number, is_millis) -> Column:
    """An instant from epoch seconds or, where ``is_millis``, milliseconds; NULL after the year 9999."""
    millis = F.when(is_millis, _c(number)).when(_c(number) <= MAX_EPOCH_SECONDS, _c(number) * 1000)
    return F.when(millis < (MAX_EPOCH_SECONDS + 1) * 1000, F.timestamp_millis(millis))


def parse_candle_time(text) -> Column:
    """Parse a vendor candle time as UTC; anything unparseable or after the year 9999 gives NULL."""
    s = _c(text)
    is_dt = s.rlike(_DATE_TIME)

    def part(i: int) -> Column:
        return F.regexp_extract(s, _DATE_TIME, i)

    hour = F.when(part(4) == "", F.lit("0")).otherwise(part(4))
    minute = F.when(part(5) == "", F.lit("0")).otherwise(part(5))
    sec = F.when(part(6) == "", F.lit("0")).otherwise(part(6))
    from_text = F.try_make_timestamp(
        part(1).cast("int"),
        part(2).cast("int"),
        part(3).cast("int"),
        hour.cast("int"),
        minute.cast("int"),
        sec.cast("decimal(16,6)"),
        F.lit("UTC"),
    )
    from_epoch = epoch_time(s.try_cast("long"), F.length(s) >= MILLISECOND_DIGITS)
    return (
        F.when(s.isNull(), F.lit(None).cast("timestamp"))
        .when(is_dt, from_text)
        .when(s.rlike(_DIGITS), from_epoch)
        .otherwise(F.lit(None).cast("timestamp"))
    )
