"""Lenient and strict text parsers built from native Spark expressions.

Raw exports arrive as text.  Each parser here returns a ``Column`` so that a
cleaning job is one ``select`` that stays inside whole-stage code generation;
nothing is parsed row by row in Python.  Lenient parsers fall back to a
default (0, 0.0 or the 1970 epoch) instead of failing, whatever the session's
ANSI setting is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# All white space that may surround a field of a text export.
_SPACES = " \t\n\r\f\v"
_WHOLE_INT = r"^[+-]?[0-9]+\z"
_ISO_SPACE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
_ISO_TZ = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z\z"
_US_MINUTE = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{1,2})\z"
_US_DATE = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\z"
_HEX_WEI = r"^0x[0-9a-fA-F]+\z"


def trimmed(column: Column | str) -> Column:
    """``column`` without surrounding white space, tabs and line ends included."""
    return F.trim(column, F.lit(_SPACES))


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_ntz() -> Column:
    """The 1970-01-01 00:00:00 wall-clock timestamp, the fallback for bad times.

    Built from text so that neither the Python nor the session time zone applies.
    """
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def whole_int(c) -> Column:
    """Text holding a whole 32-bit integer (optional sign), else NULL.

    Decimals such as ``3.0``, grouped digits such as ``1,024``, ``NaN`` and
    values beyond 32 bits all give NULL.
    """
    c = _col(c)
    return F.when(c.rlike(_WHOLE_INT), c.try_cast("int"))


def int_or_zero(c) -> Column:
    """Whole 32-bit integer, or 0 for anything else (NULL included)."""
    return F.coalesce(whole_int(c), F.lit(0))


def double_or_zero(c) -> Column:
    """Text read as a double, or 0.0 when it does not parse."""
    return F.coalesce(_col(c).try_cast("double"), F.lit(0.0))


def cast_or_default(c, type_name: str) -> Column:
    """Text to ``int``, ``double`` or ``timestamp``; failures give 0, 0.0 or the epoch."""
    if type_name == "int":
        return int_or_zero(c)
    if type_name == "double":
        return double_or_zero(c)
    if type_name in ("timestamp", "timestamp_ntz"):
        return F.coalesce(_col(c).try_cast("timestamp_ntz"), epoch_ntz())
    raise ValueError(f"unsupported type {type_name!r}")


def ts_zone_suffix(c) -> Column:
    """First two space-separated tokens as ``YYYY-MM-DD HH:MM:SS`` wall-clock time.

    A trailing zone token such as ``UTC`` is ignored, not applied.  NULL,
    junk, invalid calendar values or fewer than two tokens give the epoch.
    """
    head = F.substring_index(_col(c), " ", 2)
    parsed = F.when(head.rlike(_ISO_SPACE), head.try_cast("timestamp_ntz"))
    return F.coalesce(parsed, epoch_ntz())


def ts_iso_strict(c) -> Column:
    """``YYYY-MM-DDTHH:MM:SSZ`` as wall-clock time; NULL when it does not parse.

    Callers that must fail on bad input pair this with :func:`require`.
    """
    c = _col(c)
    return F.when(c.rlike(_ISO_TZ), F.translate(c, "TZ", " ").try_cast("timestamp_ntz"))


def _us_to_iso(c: Column, with_time: bool) -> Column:
    pattern = _US_MINUTE if with_time else _US_DATE
    month = F.lpad(F.regexp_extract(c, pattern, 1), 2, "0")
    day = F.lpad(F.regexp_extract(c, pattern, 2), 2, "0")
    year = F.regexp_extract(c, pattern, 3)
    if with_time:
        hour = F.lpad(F.regexp_extract(c, pattern, 4), 2, "0")
        minute = F.lpad(F.regexp_extract(c, pattern, 5), 2, "0")
        text = F.concat(year, F.lit("-"), month, F.lit("-"), day, F.lit(" "),
                        hour, F.lit(":"), minute, F.lit(":00"))
    else:
        text = F.concat(year, F.lit("-"), month, F.lit("-"), day, F.lit(" 00:00:00"))
    return F.when(c.rlike(pattern), text.try_cast("timestamp_ntz"))


def ts_us_minute(c) -> Column:
    """Unpadded ``M/d/yyyy H:mm`` to wall-clock time; failures give the epoch."""
    return F.coalesce(_us_to_iso(_col(c), True), epoch_ntz())


def date_us(c) -> Column:
    """Unpadded ``M/d/yyyy`` to midnight of that day; failures give the epoch."""
    return F.coalesce(_us_to_iso(_col(c), False), epoch_ntz())


def epoch_seconds_to_date(c) -> Column:
    """UTC calendar date of epoch seconds, independent of the session zone."""
    return F.date_from_unix_date(F.floor(_col(c) / F.lit(86400)).cast("int"))


def _hex_digits(c: Column) -> tuple[Column, Column]:
    """(is well-formed lowercase-prefixed hex, significant digits without leading zeros)."""
    valid = c.rlike(_HEX_WEI)
    digits = F.regexp_replace(F.substring(c, 3, 1 << 30), "^0+", "")
    return valid, digits


def hex_to_wei(c) -> Column:
    """Exact integer of ``0x``-prefixed hex text as ``decimal(38,0)``.

    Text without the lowercase ``0x`` prefix (NULL included) gives 0; a bare
    ``0x``, a non-hex digit, or an integer wider than 38 decimal digits gives
    NULL.  The digits are split into a high and a low 64-bit half, each read
    with ``conv``, and combined with overflow-checked decimal arithmetic.
    """
    c = _col(c)
    valid, digits = _hex_digits(c)
    n = F.length(digits)
    low_hex = F.when(n > 16, F.substring(digits, -16, 16)).otherwise(digits)
    high_hex = F.when(n > 16, F.substring(digits, 1, n - 16))
    low = F.coalesce(F.conv(F.when(n > 0, low_hex), 16, 10), F.lit("0")).cast("decimal(38,0)")
    high = F.conv(high_hex, 16, 10).cast("decimal(38,0)")
    two64 = F.lit("18446744073709551616").cast("decimal(20,0)")
    wide = F.try_add(F.try_multiply(high, two64), low).cast("decimal(38,0)")
    combined = F.when(n > 32, F.lit(None).cast("decimal(38,0)")) \
        .when(n > 16, wide).otherwise(low)
    return (F.when(c.startswith("0x") & valid, combined)
            .when(c.startswith("0x"), F.lit(None).cast("decimal(38,0)"))
            .otherwise(F.lit(0).cast("decimal(38,0)")))


def hex_to_double(c) -> Column:
    """Integer of ``0x``-prefixed hex text as a double, for any number of digits.

    Digits are folded 13 at a time (52 bits, exact in a double) from the left.
    """
    c = _col(c)
    _, digits = _hex_digits(c)
    width = F.greatest(F.lit(13), ((F.length(digits) + 12) / 13).cast("int") * 13)
    padded = F.lpad(digits, width, "0")
    chunks = F.regexp_extract_all(padded, F.lit("([0-9a-fA-F]{13})"), 1)
    return F.aggregate(
        chunks, F.lit(0.0).cast("double"),
        lambda acc, h: acc * F.lit(4503599627370496.0) + F.conv(h, 16, 10).cast("double"))


def hex_to_amount(c, decimals: int = 18, float32: bool = False) -> Column:
    """Hex wei text to a currency amount: the integer divided by ``10**decimals``.

    Text starting with lowercase ``0x`` and one or more hex digits (either
    case) gives the amount; ``0x`` alone or a non-hex digit gives NULL; any
    other text, NULL included, gives 0.0.  Integers that fit 38 decimal
    digits are converted exactly and rounded once to double; wider ones are
    folded in double precision.  ``float32=True`` rounds the integer through
    a 32-bit float first, as single-precision readers of such exports do.
    """
    c = _col(c)
    valid, _ = _hex_digits(c)
    exact = hex_to_wei(c)
    as_double = F.coalesce(exact.cast("double"), hex_to_double(c))
    if float32:
        as_double = as_double.cast("float").cast("double")
    scaled = as_double / F.lit(float(10 ** decimals))
    return (F.when(c.startswith("0x") & valid, scaled)
            .when(c.startswith("0x"), F.lit(None).cast("double"))
            .otherwise(F.lit(0.0)))


def require(ok: Column, message: str) -> Column:
    """Predicate that is TRUE when ``ok`` holds and fails the job otherwise.

    Used as a ``filter`` so that strict loaders fail even when a later
    projection prunes the checked column.
    """
    return F.when(ok, F.lit(True)).otherwise(F.raise_error(F.lit(message)).cast("boolean"))
