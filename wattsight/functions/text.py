"""Parsing of the text columns of the QoS log: numbers, bandwidth units, time of day."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits with an optional fraction (or a bare
# fraction), optional exponent. Anything else, 'NaN' and 'inf' included, is not a number.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Time of day: three groups of one or two ASCII digits separated by ':'.
TIME_OF_DAY_PATTERN = r"^([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})$"

# Unit suffixes of the bandwidth text and how many of the unit make one Mbps. Case-sensitive,
# with exactly one space before the unit.
BANDWIDTH_UNITS = (("Kbps", 1000.0), ("Mbps", 1.0))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_outer_space(c: Column | str) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def nan_to_null(c: Column | str) -> Column:
    """A double column with NaN turned into NULL; Spark orders NaN above every number."""
    return F.nanvl(_col(c), F.lit(None).cast("double"))


def decimal_or_null(c: Column | str) -> Column:
    """The decimal number written in a text column, or NULL when it is not one.

    The pattern guard matters: ``try_cast`` alone accepts forms such as '1d' or
    'NaN' that are not decimal numbers.
    """
    s = _col(c)
    return F.when(s.rlike(DECIMAL_PATTERN), s.try_cast("double"))


def lenient_number(c: Column | str) -> Column:
    """Lenient numeric coercion: outer space trimmed, then a decimal number or NULL."""
    return decimal_or_null(strip_outer_space(c))


def bandwidth_mbps(c: Column | str) -> Column:
    """Bandwidth text such as '500 Kbps' or '2.5 Mbps' converted to Mbps.

    Outer white space is trimmed. Text containing 'Kbps' loses every ' Kbps'
    and the rest must be a decimal number, divided by 1000; otherwise text
    containing 'Mbps' loses every ' Mbps' and the rest must be a decimal
    number. Anything else ('5 mbps', '500Kbps', '1.2 Gbps', a bare number,
    empty text) and NULL give NULL.
    """
    s = strip_outer_space(c)
    out = None
    for unit, per_mbps in BANDWIDTH_UNITS:
        value = decimal_or_null(F.replace(s, F.lit(" " + unit), F.lit(""))) / F.lit(per_mbps)
        cond = s.contains(unit)
        out = F.when(cond, value) if out is None else out.when(cond, value)
    return out


def bandwidth_status(c: Column | str) -> Column:
    """'missing' for NULL, 'malformed' when :func:`bandwidth_mbps` fails, else 'ok'."""
    raw = _col(c)
    return (
        F.when(raw.isNull(), F.lit("missing"))
        .when(bandwidth_mbps(raw).isNull(), F.lit("malformed"))
        .otherwise(F.lit("ok"))
    )


def _time_parts(c: Column | str) -> tuple[Column, Column, Column, Column]:
    s = _col(c)
    h = F.regexp_extract(s, TIME_OF_DAY_PATTERN, 1)
    m = F.regexp_extract(s, TIME_OF_DAY_PATTERN, 2)
    sec = F.regexp_extract(s, TIME_OF_DAY_PATTERN, 3)
    hi, mi, si = h.try_cast("int"), m.try_cast("int"), sec.try_cast("int")
    ok = s.rlike(TIME_OF_DAY_PATTERN) & (hi < 24) & (mi < 60) & (si < 60)
    return ok, hi, mi, si


def time_of_day_valid(c: Column | str) -> Column:
    """NULL for NULL input, else whether the text is a valid H:M:S time of day."""
    ok, _, _, _ = _time_parts(c)
    return ok


def time_of_day_seconds(c: Column | str) -> Column:
    """Seconds since midnight of an H:M:S time of day; NULL when NULL or invalid."""
    ok, h, m, s = _time_parts(c)
    return F.when(ok, h * 3600 + m * 60 + s).cast("int")


def time_of_day_hour(c: Column | str) -> Column:
    """Hour (0-23) of an H:M:S time of day; NULL when NULL or invalid."""
    ok, h, _, _ = _time_parts(c)
    return F.when(ok, h).cast("int")


def format_time_of_day(c: Column | str) -> Column:
    """An H:M:S time of day rewritten as zero-padded HH:MM:SS; NULL when invalid."""
    ok, h, m, s = _time_parts(c)
    return F.when(ok, F.format_string("%02d:%02d:%02d", h, m, s))


def strict_time_of_day_seconds(c: Column | str) -> Column:
    """Like :func:`time_of_day_seconds`, but an invalid non-NULL value fails the job."""
    raw = _col(c)
    value = time_of_day_seconds(raw)
    message = F.concat(F.lit("invalid time of day: '"), raw, F.lit("'"))
    return F.when(raw.isNotNull() & value.isNull(), F.raise_error(message).cast("int")).otherwise(value)


def strict_bandwidth_mbps(c: Column | str) -> Column:
    """Like :func:`bandwidth_mbps`, but a malformed non-NULL value fails the job."""
    raw = _col(c)
    value = bandwidth_mbps(raw)
    message = F.concat(F.lit("malformed bandwidth: '"), raw, F.lit("'"))
    return F.when(raw.isNotNull() & value.isNull(), F.raise_error(message).cast("double")).otherwise(value)
