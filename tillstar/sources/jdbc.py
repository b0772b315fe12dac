"""Copy the warehouse into a relational database and read queries back.

Writes go through Spark's JDBC data source (one connection per task, rows in
batches).  The copy appends only keys the database does not hold yet, so a
second run changes nothing; dimensions are written before facts so foreign
keys in the database are always satisfied.  Reads of a large table can be
split into parallel range reads on a numeric column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillstar.plans.warehouse import KEYS, Warehouse
from tillstar.session import materialize

COPY_ORDER = ("customers", "products", "dates", "times", "sales")


def read_jdbc(spark: SparkSession, url: str, properties: dict[str, str], table: str | None = None,
              query: str | None = None, partition_column: str | None = None, lower_bound: int | None = None,
              upper_bound: int | None = None, num_partitions: int | None = None) -> DataFrame:
    """A table or a query result from the database.

    With ``partition_column`` and bounds, the read is split into
    ``num_partitions`` parallel range queries.
    """
    reader = spark.read.format("jdbc").option("url", url)
    for k, v in properties.items():
        reader = reader.option(k, v)
    if query is not None:
        reader = reader.option("query", query)
    else:
        reader = reader.option("dbtable", table)
        if partition_column:
            reader = (
                reader.option("partitionColumn", partition_column)
                .option("lowerBound", lower_bound)
                .option("upperBound", upper_bound)
                .option("numPartitions", num_partitions or 8)
            )
    return reader.load()


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str], batch_size: int = 10000) -> None:
    """Append the rows of ``df`` to a database table."""
    writer = df.write.format("jdbc").mode("append").option("url", url).option("dbtable", table)
    for k, v in properties.items():
        writer = writer.option(k, v)
    writer.option("batchsize", batch_size).save()


def copy_star(wh: Warehouse, url: str, properties: dict[str, str]) -> dict[str, int]:
    """Append the warehouse's rows whose keys the database lacks, dimensions
    first; returns rows appended per table."""
    spark = wh.spark
    counts = {}
    for name in COPY_ORDER:
        keys = KEYS[name]
        rows = wh.table(name)
        try:
            present = read_jdbc(spark, url, properties, query=f"SELECT {', '.join(keys)} FROM {name}")
            rows = rows.join(present, keys, "left_anti")
        except Exception:  # the table does not exist yet: everything is new
            pass
        rows = materialize(rows)
        counts[name] = rows.count()
        if counts[name]:
            write_jdbc(rows, url, name, properties)
    return counts


STORE_QUARTERLY_QUERY = """
SELECT p.store_name, d.quarter, SUM(s.total_sale) AS total_sales
FROM sales s
JOIN products p ON s.product_id = p.product_id
JOIN dates d ON s.date_id = d.date_id
GROUP BY p.store_name, d.quarter
"""


def store_quarterly_from_database(spark: SparkSession, url: str, properties: dict[str, str]) -> DataFrame:
    """The quarterly store report evaluated by the database and read back."""
    return read_jdbc(spark, url, properties, query=STORE_QUARTERLY_QUERY)
