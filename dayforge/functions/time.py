"""Time columns. All results are computed from epoch arithmetic or text, so the session
time zone never changes them."""

from __future__ import annotations

import datetime as dt
import functools
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

_SECONDS_PER_DAY = 86400


def day_epoch_bounds(day: str) -> tuple[int, int]:
    """Epoch seconds of a UTC day's midnight and of the next midnight."""
    start = dt.datetime.strptime(day, "%Y-%m-%d").replace(tzinfo=dt.timezone.utc)
    lo = int(start.timestamp())
    return lo, lo + _SECONDS_PER_DAY


def day_parts(day: str) -> tuple[str, str, str]:
    """Zero-padded year, month and day strings of a 'YYYY-MM-DD' day."""
    parsed = dt.date.fromisoformat(day)
    return f"{parsed.year:04d}", f"{parsed.month:02d}", f"{parsed.day:02d}"


def day_range(start: str, end: str) -> list[str]:
    """Every 'YYYY-MM-DD' day from start to end inclusive."""
    first, last = dt.date.fromisoformat(start), dt.date.fromisoformat(end)
    return [(first + dt.timedelta(days=i)).isoformat() for i in range((last - first).days + 1)]


def next_day(day: str) -> str:
    """The 'YYYY-MM-DD' day after ``day``."""
    return (dt.date.fromisoformat(day) + dt.timedelta(days=1)).isoformat()


def _pad2(col: Column) -> Column:
    return F.lpad(col.cast("string"), 2, "0")


def epoch_to_date(epoch: Column) -> Column:
    """UTC day 'YYYY-MM-DD' of epoch seconds."""
    return F.date_from_unix_date(F.floor(epoch / _SECONDS_PER_DAY).cast("int")).cast("string")


def epoch_to_iso(epoch: Column) -> Column:
    """Epoch seconds as the UTC text 'YYYY-MM-DDTHH:MM:SSZ'."""
    second_of_day = F.pmod(epoch, F.lit(_SECONDS_PER_DAY))
    return F.concat(
        epoch_to_date(epoch),
        F.lit("T"),
        _pad2(F.floor(second_of_day / 3600)),
        F.lit(":"),
        _pad2(F.floor(second_of_day / 60) % 60),
        F.lit(":"),
        _pad2(second_of_day % 60),
        F.lit("Z"),
    )


def date_parts(day: Column) -> tuple[Column, Column, Column]:
    """Year, month and day strings of a 'YYYY-MM-DD' column (kept as text, so '01' stays '01')."""
    return F.substring(day, 1, 4), F.substring(day, 6, 2), F.substring(day, 9, 2)


@functools.cache
def _decimal_digit_table() -> tuple[str, str]:
    """Every Unicode decimal digit outside ASCII and its ASCII value, built from the
    Unicode database, so non-ASCII digits parse the way Python's int() reads them."""
    src, dst = [], []
    for code in range(0x80, 0x110000):
        ch = chr(code)
        value = unicodedata.decimal(ch, None)
        if value is not None:
            src.append(ch)
            dst.append(str(value))
    return "".join(src), "".join(dst)


def ascii_digits(col: Column) -> Column:
    """Replace non-ASCII decimal digits by their ASCII equivalents."""
    digits_from, digits_to = _decimal_digit_table()
    return F.translate(col, digits_from, digits_to)


# 'Y-m-d H:M:S' with the field shapes of C-style strptime: a four-digit year, one- or
# two-digit month, day (or a space and one digit), hour, minute and second, and any
# white space between date and time.
_DATETIME_PATTERN = (
    r"(?U)^(\d\d\d\d)-(1[0-2]|0[1-9]|[1-9])-(3[0-1]|[1-2]\d|0[1-9]|[1-9]| [1-9])"
    r"[\s\x1c-\x1f]+(2[0-3]|[0-1]\d|\d):([0-5]\d|\d):(6[0-1]|[0-5]\d|\d)\z"
)
_EDGE_SPACE = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$"


_FIXED_FIELDS = r"^([0-9]{4})\|([0-9]{2})\|([0-9]{2})\|([0-9]{2})\|([0-9]{2})\|([0-9]{2})$"


def parse_datetime(col: Column) -> Column:
    """Parse 'YYYY-MM-DD HH:MM:SS' text (trimmed, unpadded fields allowed) to
    'YYYY-MM-DDTHH:MM:SSZ' with the same wall time; anything invalid gives null.

    A matching value is rewritten to 'Y|m|d|H|M|S', its digits made ASCII, single digits
    padded, and the result rewritten straight into ISO form; a strict parse of that text
    then rejects impossible dates and seconds. The chain is referenced only a few times,
    so each value is scanned by a handful of regex passes.
    """
    text = F.regexp_replace(col, _EDGE_SPACE, "")
    fields = ascii_digits(F.regexp_replace(text, _DATETIME_PATTERN, "$1|$2|$3|$4|$5|$6"))
    padded = F.regexp_replace(F.regexp_replace(fields, " ", ""), r"(?<![0-9])([0-9])(?![0-9])", "0$1")
    iso = F.regexp_replace(padded, _FIXED_FIELDS, "$1-$2-$3T$4:$5:$6Z")
    valid = (
        text.rlike(_DATETIME_PATTERN)
        & F.try_to_timestamp(iso, F.lit("yyyy-MM-dd'T'HH:mm:ss'Z'")).isNotNull()
        & ~iso.startswith("0000")
    )
    return F.when(col.isNotNull() & valid, iso).otherwise(F.lit(None).cast("string"))
