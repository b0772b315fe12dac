"""Money arithmetic used by the reports.

Money stays decimal until a ratio is needed; ratios are doubles made from
exact decimal sums and differences.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(10,2)"
MONEY_SUM = "decimal(20,2)"


def line_total(quantity: Column, price: Column) -> Column:
    """``quantity * price`` exactly, NULL when it does not fit DECIMAL(10,2)."""
    return (quantity.cast("decimal(10,0)") * price).try_cast(MONEY)


def percent_change(current: Column, previous: Column) -> Column:
    """``(current - previous) / previous * 100`` as a double.

    NULL when ``previous`` is NULL or zero.  The difference is exact; only the
    division is done in floating point.
    """
    return F.when(
        previous.isNotNull() & (previous != 0),
        (current - previous).cast("double") / previous.cast("double") * F.lit(100.0),
    )


def spike_status(daily: Column, days: Column, total: Column, factor: int = 2) -> Column:
    """``Outlier`` when a day's sales exceed ``factor`` times the mean.

    The mean is ``total / days``; the test is done exactly as
    ``daily * days > factor * total`` so no rounding decides a label.
    A NULL daily sum is ``Normal``.
    """
    over = daily.cast(MONEY_SUM) * days.cast("decimal(18,0)") > total.cast(MONEY_SUM) * F.lit(factor).cast(
        "decimal(4,0)"
    )
    return F.when(over, F.lit("Outlier")).otherwise(F.lit("Normal"))
