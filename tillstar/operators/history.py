"""Every version of a product, where the products dimension keeps only the first."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstar.operators.dimensions import PRODUCT_COLUMNS, product_records

#: Arrival numbers per part of a product's records.
SPAN = 1 << 16


def product_history(catalog_feed: DataFrame, span: int = SPAN) -> DataFrame:
    """One row per version of every product, with the arrival numbers between which it held.

    A valid record opens a version when it is the first of its product or differs from
    the valid record just before it; going back to earlier values opens a version too.
    ``valid_to`` is NULL for the current version.

    Records are compared within stretches of ``span`` arrival numbers, and the first
    one of a stretch with the last one before it.  A product that is sent over and over
    is thus compared by many tasks; only its versions come together.
    """
    values = F.struct(*[c for c in PRODUCT_COLUMNS if c != "product_id"])
    records = product_records(catalog_feed).where("valid").select(
        "product_id", "feed_seq", values.alias("_values"), F.floor(F.col("feed_seq") / span).alias("_part"))
    part = ["product_id", "_part"]
    last = records.groupBy(*part).agg(F.max_by("_values", "feed_seq").alias("_last"))
    earlier = last.select(*part, F.lag("_last").over(Window.partitionBy("product_id").orderBy("_part")).alias("_earlier"))
    before = F.lag("_values").over(Window.partitionBy(*part).orderBy("feed_seq"))
    opened = (
        records.withColumn("_before", before).join(earlier, part)
        .withColumn("_before", F.coalesce("_before", "_earlier"))
        .where(~F.col("_before").eqNullSafe(F.col("_values")))
    )
    versions = Window.partitionBy("product_id").orderBy("feed_seq")
    return opened.select(
        "product_id", F.row_number().over(versions).alias("version"), F.col("feed_seq").alias("valid_from"),
        F.lead("feed_seq").over(versions).alias("valid_to"), "_values.*")
