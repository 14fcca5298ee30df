"""Time conversions.

Text renderings are computed from epoch arithmetic, so they are the same in
every session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lodestar.functions.text import col_

_MS_PER_DAY = 86_400_000

# Common Log Format time stamp: dd/Mon/yyyy:HH:mm:ss +hhmm.
CLF_TIME_PATTERN = r"^\d{2}/[A-Z][a-z]{2}/\d{4}:\d{2}:\d{2}:\d{2} [+-]\d{4}$"

# ISO-8601 date-time with optional fraction and a Z or +hh:mm offset.
ISO_DATETIME_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})$"


def utc_text_from_millis(ms: str | Column, millis: bool = False, sep: str = "T",
                         suffix: str = "") -> Column:
    """Render epoch milliseconds as ``yyyy-MM-dd<sep>HH:mm:ss[.SSS]<suffix>`` in UTC."""
    ms = col_(ms).cast("long")
    day = F.floor(ms / F.lit(_MS_PER_DAY))
    in_day = ms - day * F.lit(_MS_PER_DAY)
    date_text = F.date_from_unix_date(day.cast("int")).cast("string")
    h = F.floor(in_day / 3_600_000)
    m = F.floor(in_day / 60_000) % 60
    s = F.floor(in_day / 1000) % 60
    if millis:
        clock = F.format_string(f"%02d:%02d:%02d.%03d{suffix}", h, m, s, in_day % 1000)
    else:
        clock = F.format_string(f"%02d:%02d:%02d{suffix}", h, m, s)
    return F.when(ms.isNotNull(), F.concat(date_text, F.lit(sep), clock))


def utc_date_from_seconds(sec: str | Column) -> Column:
    """``yyyy-MM-dd`` (UTC) of epoch seconds; references its input once."""
    return F.date_from_unix_date(F.floor(col_(sec) / F.lit(86400)).cast("int")).cast("string")


def utc_text_from_seconds(sec: str | Column, sep: str = "T") -> Column:
    """Render epoch seconds as ``yyyy-MM-dd<sep>HH:mm:ss`` in UTC."""
    return utc_text_from_millis(col_(sec).cast("long") * 1000, sep=sep)


def iso_millis_text(ms: str | Column) -> Column:
    """Epoch millis as ``yyyy-MM-ddTHH:mm:ss.SSSZ`` in UTC."""
    return utc_text_from_millis(ms, millis=True, suffix="Z")


def clf_clock_seconds(time: str | Column) -> Column:
    """The wall-clock part of a CLF time stamp read as if it were UTC, in epoch
    seconds; null when the text does not fit ``dd/Mon/yyyy:HH:mm:ss +hhmm``."""
    t = col_(time)
    parsed = F.try_to_timestamp(F.concat(F.substring(t, 1, 20), F.lit(" +0000")),
                                F.lit("dd/MMM/yyyy:HH:mm:ss Z"))
    return F.when(t.rlike(CLF_TIME_PATTERN), F.unix_timestamp(parsed))


def clf_offset_seconds(time: str | Column) -> Column:
    """The signed ``+hhmm`` offset of a CLF time stamp, in seconds."""
    t = col_(time)
    sign = F.when(F.substring(t, 22, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    hours = F.substring(t, 23, 2).try_cast("int")
    minutes = F.substring(t, 25, 2).try_cast("int")
    return F.when(t.rlike(CLF_TIME_PATTERN), sign * (hours * 3600 + minutes * 60))


def clf_utc_seconds(time: str | Column) -> Column:
    """True UTC instant of a CLF time stamp (clock time minus offset), epoch seconds."""
    return clf_clock_seconds(time) - clf_offset_seconds(time)


def clf_shifted_seconds(time: str | Column) -> Column:
    """Clock time plus its offset, epoch seconds.

    This is how the daily traffic report has always dated requests: the offset
    is added rather than subtracted, so ``01/Jul/1995:00:00:01 -0400`` falls on
    1995-06-30 at 20:00:01.
    """
    return clf_clock_seconds(time) + clf_offset_seconds(time)


def clf_to_iso(time: str | Column, offset: str = "shifted") -> Column:
    """CLF time stamp to ``yyyy-MM-ddTHH:mm:ss``.

    ``offset='shifted'`` adds the offset to the clock time (the report's dating);
    ``offset='utc'`` subtracts it, giving true UTC.  The rendering refers to the
    parsed seconds several times, so over large tables parse into a column first
    and render from that column (see ``with_clf_seconds``).
    """
    if offset == "shifted":
        return utc_text_from_seconds(clf_shifted_seconds(time))
    if offset == "utc":
        return utc_text_from_seconds(clf_utc_seconds(time))
    raise ValueError(f"unknown offset mode {offset!r}")


def iso_to_millis(text: str | Column) -> Column:
    """ISO-8601 date-time text to epoch millis; null when null or unreadable."""
    t = col_(text)
    return F.when(t.rlike(ISO_DATETIME_PATTERN),
                  F.unix_millis(t.try_cast("timestamp")))


def compact_search_time_seconds(ts: str | Column) -> Column:
    """``yyMMddHHmmss`` (12 digits, year 20yy) to epoch seconds; null if invalid."""
    t = col_(ts)
    parsed = F.try_to_timestamp(F.concat(F.lit("20"), t, F.lit("+0000")),
                                F.lit("yyyyMMddHHmmssZ"))
    return F.when(t.rlike(r"^\d{12}$"), F.unix_timestamp(parsed))


def with_clf_seconds(df, time: str = "time", shifted: str | None = None, utc: str | None = None):
    """Add the parsed CLF instant as epoch-second columns, parsing each time once.

    ``shifted`` names the clock-plus-offset column, ``utc`` the true UTC one.
    Rendering text from these columns keeps the parse out of every reference.
    """
    out = df.withColumn("_clock_s", clf_clock_seconds(time)).withColumn("_off_s", clf_offset_seconds(time))
    if shifted:
        out = out.withColumn(shifted, F.col("_clock_s") + F.col("_off_s"))
    if utc:
        out = out.withColumn(utc, F.col("_clock_s") - F.col("_off_s"))
    return out.drop("_clock_s", "_off_s")
