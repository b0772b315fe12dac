"""Tab-separated export of report results.

A report is normally small (it is an aggregate), so it is written as one
text file: a header line with the column names, then one line per row in the
report's display order, values joined by tabs and NULL printed as ``null``.
Large results can be written as ordered part files instead.  Values
are rendered by Spark's own casts to string: integers in plain digits,
decimals in plain notation with their scale, dates as ``yyyy-MM-dd``.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.session import materialize
from tillstar.sources.landing import number_lines


def to_tsv_lines(df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One ``line`` per row: the values joined by tabs, NULL as ``null``.
    Columns named in ``keep`` are passed through and not rendered."""
    keep = keep or []
    cells = [F.coalesce(F.col(f"`{c}`").cast("string"), F.lit("null")) for c in df.columns if c not in keep]
    return df.select(*keep, F.concat_ws("\t", *cells).alias("line"))


def single_file_lines(df: DataFrame) -> DataFrame:
    """The header and the lines of ``df``, in order, in one partition.

    All tasks render the lines.  The one that writes them reads them in order and
    holds none, so the file may be larger than its memory.
    """
    header = "\t".join(df.columns)

    def headed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch([pa.array([header])], ["line"])
        for batch in batches:
            yield pa.record_batch(batch.columns, ["line"])

    return materialize(to_tsv_lines(df)).coalesce(1).mapInArrow(headed, "line string")


def export_tsv(df: DataFrame, path: str, single_file: bool = True, replace: bool = False) -> None:
    """Write ``df`` to ``path`` as tab-separated text with a header line.

    An existing ``path`` is refused unless ``replace`` is set, in which case
    the earlier output there is replaced.

    Rows keep the display order of a sorted ``df``.  With ``single_file``
    everything goes to one file (see :func:`single_file_lines`).  Without it,
    the rows are numbered right after the sort (ids grow with the sorted
    partitions) and range-partitioned by that number into ordered part files
    (the header opens the first), so a large result is written by many tasks.
    """
    if single_file:
        rows = single_file_lines(df)
    else:
        header = df.sparkSession.createDataFrame([(-1, "\t".join(df.columns))], "_pos long, line string")
        body = to_tsv_lines(df.withColumn("_pos", F.monotonically_increasing_id()), keep=["_pos"])
        rows = header.unionByName(body).repartitionByRange("_pos").sortWithinPartitions("_pos").select("line")
    (
        rows.write.mode("overwrite" if replace else "errorifexists")
        .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
        .text(path)
    )


def read_tsv_lines(spark: SparkSession, path: str) -> DataFrame:
    """An exported file read back as ``(line_no, line)``, 1-based."""
    raw = (
        spark.read.text(path)
        .select(
            F.col("value").alias("line"),
            F.col("_metadata.file_path").alias("_path"),
            F.col("_metadata.file_block_start").alias("_start"),
        )
        .withColumn("_row", F.monotonically_increasing_id())
    )
    return number_lines(raw).select("line_no", "line")
