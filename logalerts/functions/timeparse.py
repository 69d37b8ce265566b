"""Event-time texts: rendering the wire form and reading mixed formats back.

Every accepted form is guarded by an anchored pattern before it is converted,
so partial matches (a bare year, a time of day) never turn into a timestamp,
and impossible calendar dates give NULL through ``try_make_timestamp``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The wire form agents write: UTC, whole seconds.
WIRE_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss'Z'"

_SEC = r"([0-5][0-9])"
# yyyy-MM-dd, T or space, HH:mm:ss, optional fraction, optional Z or +hh:mm / -hh:mm
_ISO = (r"^([0-9]{4})-([0-9]{2})-([0-9]{2})[T ]([0-9]{2}):([0-9]{2}):" + _SEC
        + r"(?:\.[0-9]+)?(Z|[+-](?:0[0-9]|1[0-8]):[0-5][0-9])?\z")
_DATE = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})\z"
_EPOCH = r"^[0-9]{9,10}\z"
_COMPACT = r"^([0-9]{4})([0-9]{2})([0-9]{2})([0-9]{2})([0-9]{2})" + _SEC + r"\z"
_DMY = r"^([0-9]{2})/([0-9]{2})/([0-9]{4}) ([0-9]{2}):([0-9]{2}):" + _SEC + r"\z"
_HTTP = (r"^(?:Mon|Tue|Wed|Thu|Fri|Sat|Sun), ([0-9]{2}) "
         r"(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) ([0-9]{4}) "
         r"([0-9]{2}):([0-9]{2}):" + _SEC + r" GMT\z")
# Month abbreviations in calendar order; position / 3 + 1 is the month number.
_MONTHS = "JanFebMarAprMayJunJulAugSepOctNovDec"


def format_wire_time(ts: Column) -> Column:
    """A timestamp as the agents' wire text, truncated to the second (UTC session)."""
    return F.date_format(ts, WIRE_TIME_FORMAT)


def _num(text: Column, pattern: str, group: int) -> Column:
    return F.regexp_extract(text, pattern, group).cast("int")


def _make(text: Column, pattern: str, groups: tuple[int, ...], tz: Column | None = None) -> Column:
    y, mo, d, h, mi, s = (_num(text, pattern, g) for g in groups)
    return F.try_make_timestamp(y, mo, d, h, mi, s, tz if tz is not None else F.lit("UTC"))


def parse_event_time(text: Column) -> Column:
    """Read a mixed-format event time as a UTC timestamp in whole seconds.

    Accepted: ISO date-times (T or space, optional fraction, optional Z or
    numeric offset), a date alone (midnight), 9 or 10 digit epoch seconds,
    ``yyyyMMddHHmmss``, ``dd/MM/yyyy HH:mm:ss`` and
    ``Sun, 01 Mar 2026 12:00:00 GMT``.  Anything else is NULL.
    """
    offset = F.regexp_extract(text, _ISO, 7)
    iso_tz = F.when((offset == "") | (offset == "Z"), F.lit("UTC")).otherwise(offset)
    month = (F.instr(F.lit(_MONTHS), F.regexp_extract(text, _HTTP, 2)) + 2) / 3
    http = F.try_make_timestamp(
        _num(text, _HTTP, 3), month.cast("int"), _num(text, _HTTP, 1),
        _num(text, _HTTP, 4), _num(text, _HTTP, 5), _num(text, _HTTP, 6), F.lit("UTC"))
    return (
        F.when(text.rlike(_ISO), _make(text, _ISO, (1, 2, 3, 4, 5, 6), iso_tz))
        .when(text.rlike(_DATE), F.try_make_timestamp(
            _num(text, _DATE, 1), _num(text, _DATE, 2), _num(text, _DATE, 3),
            F.lit(0), F.lit(0), F.lit(0), F.lit("UTC")))
        .when(text.rlike(_EPOCH), F.timestamp_seconds(text.cast("bigint")))
        .when(text.rlike(_COMPACT), _make(text, _COMPACT, (1, 2, 3, 4, 5, 6)))
        .when(text.rlike(_DMY), _make(text, _DMY, (3, 2, 1, 4, 5, 6)))
        .when(text.rlike(_HTTP), http)
    )
