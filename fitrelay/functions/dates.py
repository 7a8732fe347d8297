"""Date-text and wall-time column expressions.

The source keeps three examination dates as text because MySQL zero dates
(``0000-00-00``) cannot be represented as dates.  Everything here is a plain
Column expression evaluated inside whole-stage codegen; none of it depends on
the session time zone, because visit times are ``timestamp_ntz`` wall times.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# MySQL's zero date and zero datetime, stored as text by the source.
ZERO_DATES = ["0000-00-00", "0000-00-00 00:00:00"]

_DATE_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_DATETIME_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing_date(c: Column | str) -> Column:
    """True for NULL and the two zero dates; the empty string is a value."""
    c = _col(c)
    return c.isNull() | c.isin(*ZERO_DATES)


def zero_date_to_null(c: Column | str) -> Column:
    """The stored text, or NULL when it is NULL or a zero date."""
    c = _col(c)
    return F.when(~is_missing_date(c), c)


def _valid_date(text: Column) -> Column:
    return F.try_to_date(text, "yyyy-MM-dd")


def _valid_datetime(text: Column) -> Column:
    return F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss"))


def date_text_kind(c: Column | str) -> Column:
    """Classify date text: null, zero, empty, date, datetime or invalid.

    ``date`` and ``datetime`` require the exact shapes ``yyyy-MM-dd`` and
    ``yyyy-MM-dd HH:mm:ss`` and a real calendar value (no 30 February); a time may
    end in a point and digits.
    """
    c = _col(c)
    return (
        F.when(c.isNull(), F.lit("null"))
        .when(c.isin(*ZERO_DATES), F.lit("zero"))
        .when(c == "", F.lit("empty"))
        .when(c.rlike(_DATE_RE) & _valid_date(c).isNotNull(), F.lit("date"))
        .when(c.rlike(_DATETIME_RE) & _valid_datetime(F.substring(c, 1, 19)).isNotNull(),
              F.lit("datetime"))
        .otherwise(F.lit("invalid"))
    )


def text_to_date(c: Column | str) -> Column:
    """Calendar date of ``yyyy-MM-dd`` or ``yyyy-MM-dd HH:mm:ss[.digits]`` text, else NULL."""
    c = _col(c)
    return (
        F.when(c.rlike(_DATE_RE), _valid_date(c))
        .when(c.rlike(_DATETIME_RE) & _valid_datetime(F.substring(c, 1, 19)).isNotNull(),
              _valid_date(F.substring(c, 1, 10)))
    )


def date_only(c: Column | str) -> Column:
    """Plain ``yyyy-MM-dd`` text for the receiver, NULL when unreadable.

    Accepts a DATE column directly, or text in either accepted shape.
    """
    c = _col(c)
    return F.date_format(text_to_date(c.cast("string")), "yyyy-MM-dd")


def utc_to_zone(c: Column | str, zone: str = "Europe/Rome") -> Column:
    """Wall time in ``zone`` of a UTC wall time, following daylight saving."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), _col(c).cast("timestamp_ntz"))


def iso_millis(c: Column | str) -> Column:
    """``yyyy-MM-ddTHH:mm:ss.SSS`` text of a wall time, without any zone step.

    Built from the canonical string form of ``timestamp_ntz`` so that the
    result never depends on the session time zone (no DST gap shifting).
    """
    s = _col(c).cast("timestamp_ntz").cast("string")
    frac = F.regexp_extract(s, r"\.([0-9]+)$", 1)
    millis = F.rpad(F.substring(frac, 1, 3), 3, "0")
    return F.when(
        s.isNotNull(),
        F.concat(F.substring(s, 1, 10), F.lit("T"), F.substring(s, 12, 8), F.lit("."), millis),
    )


def shifted_iso_timestamp(c: Column | str, hours: int = 2) -> Column:
    """Wall time minus a fixed number of hours, as ISO text with a literal Z.

    The receiver expects UTC; subtracting a fixed two hours from Rome wall
    time is exact in summer and one hour behind in winter.  The offset is a
    parameter so a corrected deployment can pass the real zone offset.
    """
    shifted = _col(c).cast("timestamp_ntz") - F.make_dt_interval(F.lit(0), F.lit(hours))
    return F.concat(iso_millis(shifted), F.lit("Z"))
