"""Scalar Column helpers: decimal rounding, ratios, UTC text and sizes.

Every helper is a built-in expression, so none leaves the JVM and none
depends on the session time zone unless it says so.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def round_decimal(x: Column, places: int) -> Column:
    """Round through an exact decimal, halves away from zero, back to double.

    Rounding the double directly would round its binary value (1.0005 is
    stored just below 1.0005); going through ``decimal(38, 12)`` rounds the
    value as written, which is what reports show.
    """
    return F.round(x.cast("decimal(38,12)"), places).cast("double")


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator``, null when the denominator is 0 or null."""
    return F.when(denominator == 0, F.lit(None)).otherwise(numerator / denominator)


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_year(ts: Column) -> Column:
    return F.year(utc_date(ts))


def utc_month(ts: Column) -> Column:
    return F.month(utc_date(ts))


def utc_text(ts: Column) -> Column:
    """'YYYY-MM-DD HH:MM:SS+00' wall-clock text of an instant in UTC."""
    micros = F.unix_micros(ts)
    secs_of_day = F.pmod(F.floor(micros / F.lit(1_000_000)), F.lit(86_400))
    return F.format_string(
        "%s %02d:%02d:%02d+00",
        utc_date(ts).cast("string"),
        F.floor(secs_of_day / 3600).cast("int"),
        F.floor(F.pmod(secs_of_day, F.lit(3600)) / 60).cast("int"),
        F.pmod(secs_of_day, F.lit(60)).cast("int"),
    )


def parse_utc_text(text: Column) -> Column:
    """Instant from 'YYYY-MM-DD HH:MM:SS+00' text, independent of the session zone."""
    return F.make_timestamp(
        F.substring(text, 1, 4).cast("int"),
        F.substring(text, 6, 2).cast("int"),
        F.substring(text, 9, 2).cast("int"),
        F.substring(text, 12, 2).cast("int"),
        F.substring(text, 15, 2).cast("int"),
        F.substring(text, 18, 2).cast("decimal(16,6)"),
        F.lit("UTC"),
    )


def utc_instant(text: str) -> Column:
    """A timestamp literal for an ISO instant; text without an offset is UTC.

    The literal is built from epoch microseconds, so it does not depend on
    the session time zone and still folds to a constant that filters push
    down.
    """
    t = dt.datetime.fromisoformat(text)
    if t.tzinfo is None:
        t = t.replace(tzinfo=dt.timezone.utc)
    delta = t - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    micros = (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds
    return F.timestamp_micros(F.lit(micros))


def elapsed_ms(t0: Column, t1: Column) -> Column:
    """Milliseconds from ``t0`` to ``t1`` as a double keeping microseconds."""
    return (F.unix_micros(t1) - F.unix_micros(t0)).cast("double") / 1000.0


def pretty_size(n_bytes: Column) -> Column:
    """Readable byte count: 'N bytes' below 10240, else kB, MB, GB or TB.

    Each unit value is the byte count divided by 1024 per step, rounding
    half up; the first unit whose value is below 10240 is used.
    """
    b = n_bytes.cast("long")

    def unit_value(k: int) -> Column:
        # keep one extra bit, then round half up
        return F.shiftright(F.shiftright(b, 10 * k - 1) + 1, 1)

    def fits(k: int) -> Column:
        return F.shiftright(b, 10 * k - 1) < F.lit(2 * 10240 - 1)

    return (
        F.when(b < 10240, F.format_string("%d bytes", b))
        .when(fits(1), F.format_string("%d kB", unit_value(1)))
        .when(fits(2), F.format_string("%d MB", unit_value(2)))
        .when(fits(3), F.format_string("%d GB", unit_value(3)))
        .otherwise(F.format_string("%d TB", unit_value(4)))
    )


def double_text(x: Column) -> Column:
    """Plain decimal text of a double that reads back as the same double.

    Spark prints doubles with the shortest round-tripping digits; where it
    uses scientific notation, the decimal point is moved within those digits.
    """
    s = x.cast("string")
    sign = F.regexp_extract(s, "^-", 0)
    digits = F.regexp_replace(F.regexp_extract(s, r"^-?([\d.]+)E", 1), r"\.0$|\.", "")
    power = F.regexp_extract(s, r"E(-?\d+)$", 1).try_cast("int")
    small = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -power - 1), digits)
    whole = F.rpad(digits, F.greatest(power + 1, F.length(digits)), F.lit("0"))
    rest = F.substring(whole, power + 2, F.length(whole))
    large = F.concat(sign, F.substring(whole, F.lit(1), power + 1), F.lit("."), F.when(rest == "", "0").otherwise(rest))
    return F.when(~s.contains("E"), s).when(power < 0, small).otherwise(large)
