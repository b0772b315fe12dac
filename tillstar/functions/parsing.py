"""Column expressions that split and parse raw CSV text.

Every function returns a ``Column`` built from Spark's own functions, so the
parsing runs inside whole-stage code generation on the executors.  A value
that does not parse becomes NULL; callers turn NULLs into reject reasons.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign followed by ASCII digits, nothing else (no padding).
INTEGER_TEXT = r"^[+-]?[0-9]+\z"

# A field of the quoted dialect: a double-quoted run (where "" stands for one
# quote) or an unquoted run that does not start with a quote.
_QUOTED_FIELD = r'"(?:[^"]++|"")*+"'
_BARE_FIELD = r'[^",][^,]*+'
_FIELD = f"(?:{_QUOTED_FIELD}|{_BARE_FIELD}|)"
QUOTED_LINE = f"^{_FIELD}(?:,{_FIELD})*+$"
_FIELD_TOKEN = f",({_QUOTED_FIELD}|{_BARE_FIELD}|)"

# A finite decimal number, optionally in exponent notation.
DECIMAL_TEXT = r"^[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"

# Lenient date: digit runs Y-M-D h:m:s at the start; anything after is ignored.
LENIENT_TIMESTAMP = r"^([0-9]+)-([0-9]+)-([0-9]+) ([0-9]+):([0-9]+):([0-9]+)"
# Strict date: exactly yyyy-MM-dd HH:mm:ss.
STRICT_TIMESTAMP = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})\z"


def drop_trailing_empty(fields: Column) -> Column:
    """Remove empty strings from the end of an array of fields.

    This mirrors the usual ``String.split`` behaviour of CSV readers that
    discard trailing empty fields, so ``a,b,,`` has two fields.
    """
    first_filled_from_end = F.array_position(
        F.transform(F.reverse(fields), lambda x: x != F.lit("")), True
    )
    keep = F.when(first_filled_from_end == 0, F.lit(0)).otherwise(
        F.size(fields) - first_filled_from_end + 1
    )
    return F.when(keep == 0, F.array().cast("array<string>")).otherwise(
        F.slice(fields, F.lit(1), keep)
    )


def split_plain(line: Column) -> Column:
    """Split at every comma (quotes are ordinary characters), then drop
    trailing empty fields."""
    return drop_trailing_empty(F.split(line, ",", -1))


def split_quoted(line: Column) -> Column:
    """Split a line of the quoted dialect.

    A field that starts with a double quote runs to its closing quote and may
    hold commas; ``""`` inside it stands for one quote and the surrounding
    quotes are removed.  A line that is not well formed (for example with an
    unclosed quote) gives NULL.  Trailing empty fields are dropped.
    """
    tokens = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD_TOKEN), 1)
    unquoted = F.transform(
        tokens,
        lambda x: F.when(
            x.startswith('"'),
            F.replace(x.substr(F.lit(2), F.length(x) - 2), F.lit('""'), F.lit('"')),
        ).otherwise(x),
    )
    return F.when(line.rlike(QUOTED_LINE), drop_trailing_empty(unquoted))


def field_count(fields: Column) -> Column:
    """Number of fields; a blank line counts as one field."""
    return F.greatest(F.size(fields), F.lit(1))


def field(fields: Column, position: int) -> Column:
    """The field at a 1-based position, NULL when absent."""
    return F.get(fields, position - 1)


def parse_long(text: Column) -> Column:
    """A signed 64-bit integer written as an optional sign and ASCII digits."""
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("bigint"))


def parse_int(text: Column) -> Column:
    """A signed 32-bit integer written as an optional sign and ASCII digits."""
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("int"))


def parse_price(text: Column) -> Column:
    """A price as sent by the product feed.

    Every ``$`` is removed and outer white space trimmed; the rest must read
    as a finite decimal number (exponent notation allowed).  It is rounded
    half away from zero to two places and must fit ``DECIMAL(10,2)``.
    """
    bare = F.regexp_replace(F.replace(text, F.lit("$"), F.lit("")), r"^\s+|\s+$", "")
    return F.when(bare.rlike(DECIMAL_TEXT), bare.try_cast("decimal(10,2)"))


def _timestamp_from_parts(text: Column, pattern: str, lenient: bool) -> Column:
    parts = [F.regexp_extract(text, pattern, i) for i in range(1, 7)]
    year, month, day, hour, minute, second = (p.try_cast("int") for p in parts)
    matched = text.rlike(pattern)
    if lenient:
        start = F.try_make_timestamp_ntz(year, F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
        shift = F.try_make_interval(
            F.lit(0), month - 1, F.lit(0), day - 1, hour, minute, second.cast("decimal(18,6)")
        )
        value = F.try_add(start, shift)
    else:
        value = F.when(
            (second < 60),
            F.try_make_timestamp_ntz(year, month, day, hour, minute, second),
        )
    return F.when(matched, value)


def parse_timestamp_lenient(text: Column) -> Column:
    """Lenient ``yyyy-MM-dd HH:mm:ss``.

    The text must begin with digit runs ``Y-M-D h:m:s``; anything after the
    seconds is ignored.  The value is Y-01-01 00:00:00 plus M-1 months, D-1
    days, h hours, m minutes and s seconds, so ``2019-02-30 12:00:00`` rolls
    over to 2 March.
    """
    return _timestamp_from_parts(text, LENIENT_TIMESTAMP, lenient=True)


def parse_timestamp_strict(text: Column) -> Column:
    """Exactly ``yyyy-MM-dd HH:mm:ss`` naming a real date and time of day."""
    return _timestamp_from_parts(text, STRICT_TIMESTAMP, lenient=False)
