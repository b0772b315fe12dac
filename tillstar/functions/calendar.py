"""Calendar attributes of order timestamps, as column expressions.

The warehouse keys dates and times by computed integers instead of lookup
joins: ``date_id = year*10000 + month*100 + day`` and
``time_id = hour*10000 + minute*100 + second``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Season of a month number, as the seasonal report names them.
SEASON_MONTHS = {
    "Spring": (3, 4, 5),
    "Summer": (6, 7, 8),
    "Fall": (9, 10, 11),
    "Winter": (12, 1, 2),
}
# Display order of seasons.
SEASON_ORDER = ("Spring", "Summer", "Fall", "Winter")


def date_key(ts: Column) -> Column:
    """``year*10000 + month*100 + day`` of a timestamp or date."""
    return (F.year(ts) * 10000 + F.month(ts) * 100 + F.dayofmonth(ts)).cast("int")


def time_key(ts: Column) -> Column:
    """``hour*10000 + minute*100 + second`` of a timestamp."""
    return (F.hour(ts) * 10000 + F.minute(ts) * 100 + F.second(ts)).cast("int")


def date_of_key(date_id: Column) -> Column:
    """The calendar date a ``date_id`` stands for."""
    return F.make_date(
        F.floor(date_id / 10000).cast("int"),
        F.pmod(F.floor(date_id / 100), F.lit(100)).cast("int"),
        F.pmod(date_id, F.lit(100)).cast("int"),
    )


def timestamp_of_keys(date_id: Column, time_id: Column) -> Column:
    """The wall-clock time that a date key and a time key stand for."""
    def part(key: Column, unit: int, size: int = 100) -> Column:
        return F.pmod(F.floor(key / unit), F.lit(size)).cast("int")

    return F.make_timestamp_ntz(F.floor(date_id / 10000).cast("int"), part(date_id, 100), part(date_id, 1),
                                part(time_id, 10000), part(time_id, 100), part(time_id, 1))


def weekday_name(d: Column) -> Column:
    """Full English weekday name, ``Monday`` to ``Sunday``."""
    return F.date_format(d, "EEEE")


def is_weekend(d: Column) -> Column:
    """True on Saturday and Sunday."""
    return F.dayofweek(d).isin(1, 7)


def day_type(d: Column) -> Column:
    """``Weekend`` on Saturday and Sunday, else ``Weekday``."""
    return F.when(is_weekend(d), F.lit("Weekend")).otherwise(F.lit("Weekday"))


def quarter_of(d: Column) -> Column:
    """Quarter 1 to 4."""
    return F.quarter(d)


def season(month: Column) -> Column:
    """Season of a month number; ``Unknown`` outside 1 to 12."""
    expr = None
    for name, months in SEASON_MONTHS.items():
        cond = month.isin(*months)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit("Unknown"))


def season_rank(season_name: Column) -> Column:
    """Position of a season in display order; 0 for an unlisted value."""
    return F.coalesce(
        F.array_position(F.array(*[F.lit(s) for s in SEASON_ORDER]), season_name).cast("int"),
        F.lit(0),
    )


def is_first_half(d: Column) -> Column:
    """Months 1 to 6."""
    return F.month(d) <= 6
