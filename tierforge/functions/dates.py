"""Date and time parsing and parts.

Parsing is regex-gated and built with ``try_make_timestamp_ntz``: it never raises under
ANSI mode, rejects trailing text, and does not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_TS = r"^(\d{4})-(\d{2})-(\d{2})[T ](\d{2}):(\d{2})(?::(\d{2})(\.\d+)?)?(Z)?$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _ymd(y, m, d) -> Column:
    return F.try_make_timestamp_ntz(
        y.cast("int"), m.cast("int"), d.cast("int"), F.lit(0), F.lit(0), F.lit(0)
    ).cast("date")


def parse_iso_ts(c, allow_space: bool = True, require_seconds: bool = False) -> Column:
    """ISO-8601 timestamp text ``yyyy-MM-ddTHH:mm[:ss[.fff]][Z]`` → timestamp_ntz (UTC wall time).

    One pattern gate and one split give the parts; fractions beyond microseconds are cut.
    """
    s = _col(c)
    pattern = ISO_TS if allow_space else ISO_TS.replace("[T ]", "T")
    if require_seconds:
        pattern = pattern.replace("(?::(\\d{2})(\\.\\d+)?)?", ":(\\d{2})(\\.\\d+)?")
    # The gate sits inside the split's input, so the split stays one shared subexpression.
    parts = F.split(F.regexp_replace(F.when(s.rlike(pattern), s), "Z$", ""), r"[-T :.]")
    secs = F.coalesce(F.get(parts, 5), F.lit("0"))
    frac = F.substring(F.concat(F.coalesce(F.get(parts, 6), F.lit("")), F.lit("000000")), 1, 6)
    sec_dec = F.concat(secs, F.lit("."), frac).cast("decimal(16,6)")
    ts = F.try_make_timestamp_ntz(
        parts[0].cast("int"), parts[1].cast("int"), parts[2].cast("int"), parts[3].cast("int"), parts[4].cast("int"), sec_dec)
    return ts


def parse_iso_ts_strict(c) -> Column:
    """``yyyy-MM-ddTHH:mm:ss[.fff][Z]`` only (T separator, seconds required)."""
    return parse_iso_ts(c, allow_space=False, require_seconds=True)


def parse_minute_ts(c) -> Column:
    """``yyyy-MM-ddTHH:mm`` exactly, read as UTC."""
    s = _col(c)
    p = r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2})$"
    def g(i):
        return F.regexp_extract(s, p, i).cast("int")

    return F.when(s.rlike(p), F.try_make_timestamp_ntz(g(1), g(2), g(3), g(4), g(5), F.lit(0)))


def parse_iso_date(c) -> Column:
    """``yyyy-MM-dd`` exactly → date."""
    s = _col(c)
    p = r"^(\d{4})-(\d{2})-(\d{2})$"
    return F.when(s.rlike(p), _ymd(F.regexp_extract(s, p, 1), F.regexp_extract(s, p, 2), F.regexp_extract(s, p, 3)))


def parse_flexible_date(c, order=("iso", "mdy", "dmy")) -> Column:
    """Mixed-format dates: ``yyyy-m-d``, ``m/d/yyyy``, ``d/m/yyyy``, tried in ``order``.

    A text that matches a pattern but names an impossible date falls through to the next one.
    """
    s = _col(c)
    iso = r"^(\d{4})-(\d{1,2})-(\d{1,2})$"
    slash = r"^(\d{1,2})/(\d{1,2})/(\d{4})$"
    tries = {
        "iso": F.when(s.rlike(iso), _ymd(F.regexp_extract(s, iso, 1), F.regexp_extract(s, iso, 2), F.regexp_extract(s, iso, 3))),
        "mdy": F.when(s.rlike(slash), _ymd(F.regexp_extract(s, slash, 3), F.regexp_extract(s, slash, 1), F.regexp_extract(s, slash, 2))),
        "dmy": F.when(s.rlike(slash), _ymd(F.regexp_extract(s, slash, 3), F.regexp_extract(s, slash, 2), F.regexp_extract(s, slash, 1))),
    }
    return F.coalesce(*[tries[o] for o in order])


def date_key(c) -> Column:
    """Integer ``yyyymmdd`` key of a date or timestamp."""
    x = _col(c)
    return (F.year(x) * 10000 + F.month(x) * 100 + F.dayofmonth(x)).cast("int")


def hour_key(c) -> Column:
    """Integer ``yyyymmddHH`` key of a timestamp."""
    x = _col(c)
    return (date_key(x).cast("bigint") * 100 + F.hour(x)).cast("bigint")


def iso_weekday(c) -> Column:
    """1 = Monday … 7 = Sunday."""
    return (F.weekday(_col(c)) + 1).cast("int")


def is_weekend(c) -> Column:
    return F.weekday(_col(c)) >= 5


def utc_instant(c) -> Column:
    """timestamp_ntz read as UTC wall time → TIMESTAMP instant (event-time columns need one)."""
    x = _col(c)
    sec = F.date_format(x, "ss.SSSSSS").cast("decimal(16,6)")
    return F.make_timestamp(F.year(x), F.month(x), F.dayofmonth(x), F.hour(x), F.minute(x), sec, F.lit("UTC"))


def ntz_lit(value) -> Column:
    """A timestamp_ntz literal built from ISO text, so no session or process time zone shifts it.

    (A Python ``datetime`` literal is a zoned timestamp; casting it to timestamp_ntz would move
    it by the session offset.) Columns pass through unchanged.
    """
    import datetime as _dt

    if isinstance(value, Column):
        return value
    if value is None:
        return F.lit(None).cast("timestamp_ntz")
    if isinstance(value, _dt.datetime):
        text = value.replace(tzinfo=None).isoformat(sep=" ")
    elif isinstance(value, _dt.date):
        text = value.isoformat() + " 00:00:00"
    else:
        text = str(value)
    return F.lit(text).cast("timestamp_ntz")


def hours_between(start, end) -> Column:
    """Hours from ``start`` to ``end`` (timestamp_ntz, UTC wall time), fractional."""
    return (F.unix_micros(utc_instant(end)) - F.unix_micros(utc_instant(start))) / 3_600_000_000
