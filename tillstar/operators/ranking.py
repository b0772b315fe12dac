"""Rating rows by how many others lie below them, without sorting them in one task."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.session import materialize


def rating(rows: DataFrame, column: str, grades: int = 5) -> Column:
    """``column`` rated from 1 to ``grades``: 1 + floor(grades * share of rows with a smaller value).

    Equal values get equal grades.  The distinct values are sorted over all tasks; only
    the lowest value of each grade reaches the driver.  ``column`` must not be NULL.
    """
    values = rows.groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    # Ranges depend on a sample, so they are fixed before anything is counted on them.
    ranges = materialize(values.repartitionByRange(column).withColumn("range", F.spark_partition_id()))
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)  # a row per range
    totals = ranges.groupBy("range").agg(F.sum("n").alias("own")).select(
        "range", F.coalesce(F.sum("own").over(before), F.lit(0)).alias("below"), F.sum("own").over(Window.partitionBy()).alias("rows"))
    within = Window.partitionBy("range").orderBy(column).rowsBetween(Window.unboundedPreceding, -1)
    smaller = F.col("below") + F.coalesce(F.col("inside"), F.lit(0))
    graded = ranges.withColumn("inside", F.sum("n").over(within)).join(totals, "range").groupBy(
        F.floor(smaller * grades / F.col("rows")).alias("grade")).agg(F.min(column).alias("least"))
    steps = sorted((r.grade, r.least) for r in graded.collect())
    return reduce(lambda grade, step: F.when(F.col(column) >= F.lit(step[1]), step[0] + 1).otherwise(grade), steps, F.lit(1)).cast("int")
