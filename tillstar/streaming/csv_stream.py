"""Transaction CSV files read as a stream as they land in an inbox folder.

The file source picks up new files; each micro-batch numbers the lines of
its files (see :func:`tillstar.sources.landing.number_lines`) and parses them
with the same column expressions as the batch reader.  Accepted records and
rejects are written as the micro-batch's partition of two tables, so a
micro-batch that is replayed after a failure rewrites the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstar.plans.warehouse import Warehouse
from tillstar.session import materialize
from tillstar.sources import landing
from tillstar.sources.feeds import LANDING_LINES


def transaction_file_stream(spark: SparkSession, inbox: str, pattern: str = "transactions_*.csv",
                            files_per_trigger: int | None = None) -> DataFrame:
    """Raw lines of transaction files arriving in ``inbox``, with the file
    path and split offset of every line."""
    reader = spark.readStream.format("text").option("pathGlobFilter", pattern)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.load(inbox).select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_start"),
    )


def parse_transaction_batch(batch: DataFrame, dates: str = "lenient") -> DataFrame:
    """Number and parse the lines of one micro-batch; ``reason`` is NULL for
    accepted lines."""
    numbered = landing.number_lines(batch.withColumn("_row", F.monotonically_increasing_id()))
    lines = numbered.select(*[F.col(f.name).cast(f.dataType) for f in LANDING_LINES.fields])
    return landing.parse_kind(lines, "transactions", "plain", dates)


def start_transaction_csv_stream(spark: SparkSession, inbox: str, out: Warehouse, checkpoint: str,
                                 dates: str = "lenient", files_per_trigger: int | None = 1,
                                 available_now: bool = True) -> StreamingQuery:
    """Parse transaction files as they land.

    Accepted lines go to table ``transactions`` and rejects (with the reasons
    of the batch reader) to ``transaction_csv_rejects`` of ``out``.  Progress
    is kept in ``checkpoint``, so a restart neither skips nor repeats files.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = materialize(parse_transaction_batch(batch, dates))
        number = out.stream_batch(checkpoint, batch_id)
        out.write_batch(
            "transactions",
            parsed.where(F.col("reason").isNull()).select("file_name", "line_no", *landing.TRANSACTION_COLUMNS),
            number,
        )
        out.write_batch(
            "transaction_csv_rejects",
            parsed.where(F.col("reason").isNotNull()).select(
                "file_name", "line_no", F.lit("transactions").alias("kind"), "line", "reason"
            ),
            number,
        )

    writer = (
        transaction_file_stream(spark, inbox, files_per_trigger=files_per_trigger)
        .writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()
