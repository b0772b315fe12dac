"""A star-schema warehouse stored as Parquet tables in one folder.

Tables: ``customers``, ``products``, ``dates``, ``times``, ``sales`` (order
grain) and ``sales_lines`` (line grain), plus quarantine tables.  Parquet
enforces no keys, so every load appends only rows whose key is not yet
stored: loading the same input twice adds nothing.

Each write is tagged with a *load batch* number, the table's partition
column.  A load batch writes only its own partition, once, and compares keys
against the other partitions only.  A batch replayed after a failure (for
example a streaming micro-batch) finds its partition committed and adds
nothing, and re-evaluating a comparison after its own write gives the same
answer.  Nothing is ever deleted.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillstar.plans.merging import Span
from tillstar.session import work_dir

BATCH = "load_batch"
#: Batch loads have smaller numbers; each stream has a range of this size.
STREAM_BATCHES = 1 << 32

_L, _I, _S = T.LongType(), T.IntegerType(), T.StringType()
_MONEY = T.DecimalType(10, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "streams": _schema(("stream_id", _S), ("first_batch", _L)),
    "customers": _schema(("customer_id", _L), ("customer_name", _S), ("gender", _S)),
    "products": _schema(
        ("product_id", _L), ("product_name", _S), ("product_price", _MONEY), ("supplier_id", _L),
        ("supplier_name", _S), ("store_id", _L), ("store_name", _S),
    ),
    "dates": _schema(
        ("date_id", _I), ("date", T.DateType()), ("day_of_week", _S), ("is_weekend", T.BooleanType()),
        ("month", _I), ("year", _I), ("quarter", _I),
    ),
    "times": _schema(("time_id", _I), ("hour", _I), ("minute", _I), ("second", _I)),
    "sales": _schema(
        ("order_id", _L), ("date_id", _I), ("time_id", _I), ("product_id", _L), ("customer_id", _L),
        ("quantity_ordered", _I), ("total_sale", _MONEY),
    ),
    "sales_lines": _schema(
        ("order_id", _L), ("product_id", _L), ("date_id", _I), ("time_id", _I), ("customer_id", _L),
        ("quantity_ordered", _I), ("total_sale", _MONEY),
    ),
    # What became of every transaction line: a sale (no reason) or a reject.
    "line_outcomes": _schema(
        ("file_name", _S), ("line_no", _L), ("line_hash", _L), ("order_id", _L), ("reason", _S), ("date_id", _I),
        ("time_id", _I), ("product_id", _L), ("customer_id", _L), ("quantity_ordered", _I), ("total_sale", _MONEY),
        ("retried", T.BooleanType()),
    ),
    # Rows that each batch load wrote per table.
    "load_counts": _schema(("table_name", _S), ("rows_loaded", _L)),
    # Quarantine tables.
    "rejected_lines": _schema(
        ("file_name", _S), ("line_no", _L), ("kind", _S), ("line", _S), ("reason", _S),
    ),
    "drop_transaction_rejects": _schema(("file_name", _S), ("line_no", _L), ("order_id", _L), ("reason", _S)),
    "transaction_rejects": _schema(("line_seq", _L), ("order_id", _L), ("reason", _S)),
    "transaction_csv_rejects": _schema(
        ("file_name", _S), ("line_no", _L), ("kind", _S), ("line", _S), ("reason", _S),
    ),
    # Parsed transaction lines of streamed CSV files.
    "transactions": _schema(
        ("file_name", _S), ("line_no", _L), ("order_id", _L), ("order_date", T.TimestampNTZType()),
        ("product_id", _L), ("quantity_ordered", _I), ("customer_id", _L), ("time_id", _I),
    ),
    # What each micro-batch of the sales stream adds per product and day.
    "product_day_delta": _schema(
        ("product_id", _L), ("store_id", _L), ("store_name", _S), ("date", T.DateType()),
        ("daily_sales", T.DecimalType(20, 2)), ("sales", _L), ("filled", _L),
    ),
    # Products that each micro-batch adds to orders, and what they add to the pair counts.
    "baskets": _schema(("order_id", _L), ("product_id", _L)),
    "pair_delta": _schema(("product_a", _L), ("product_b", _L), ("orders", _L)),
    # Every version of a product, beside the first one in ``products``.
    "product_history": _schema(
        ("product_id", _L), ("version", _I), ("valid_from", _L), ("valid_to", _L), ("product_name", _S),
        ("product_price", _MONEY), ("supplier_id", _L), ("supplier_name", _S), ("store_id", _L), ("store_name", _S),
    ),
    # The same as product_day_delta per store name and quarter.
    "store_quarter_delta": _schema(("store_name", _S), ("quarter", _I), ("total_sales", T.DecimalType(20, 2))),
}

KEYS: dict[str, list[str]] = {
    "customers": ["customer_id"],
    "products": ["product_id"],
    "dates": ["date_id"],
    "times": ["time_id"],
    "sales": ["order_id"],
    "sales_lines": ["order_id", "product_id"],
    "rejected_lines": ["file_name", "line_no", "line"],
}

STAR_TABLES = ("customers", "products", "dates", "times", "sales")

# Columns each file of a table is sorted by when written.
CLUSTER_BY: dict[str, list[str]] = {"sales": ["date_id"], "sales_lines": ["date_id"], "line_outcomes": ["line_no"],
                                    "baskets": ["order_id"]}


class Warehouse:
    """Parquet tables below ``root``, appended idempotently by load batch.

    A batch lies in ``<table>/load_batch=<number>/attempt=<n>``.  Only an attempt with
    Spark's success mark counts, so a half-written batch is neither read nor taken for
    a finished one; the next attempt gets a folder of its own.  Older batches may have
    been merged (see :mod:`tillstar.plans.merging`).
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._states: dict[str, list[Span]] = {}
        self._committed: dict[tuple[str, int], str] = {}

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    # -- metadata ---------------------------------------------------------
    def _fs_path(self, name: str):
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        p = jvm.org.apache.hadoop.fs.Path(self.path(name))
        return p.getFileSystem(conf), p

    def exists(self, name: str) -> bool:
        fs, p = self._fs_path(name)
        return bool(fs.exists(p))

    def _folders(self, name: str) -> list[str]:
        fs, p = self._fs_path(name)
        return sorted(f.getPath().getName() for f in fs.listStatus(p) if f.isDirectory()) if fs.exists(p) else []

    def bytes_of(self, name: str) -> int:
        fs, p = self._fs_path(name)
        return fs.getContentSummary(p).getLength()

    def tables(self) -> list[str]:
        """The tables written so far."""
        return [name for name in self._folders("") if name in SCHEMAS]

    def _started(self, name: str) -> list[int]:
        """Load batches that a write was started for."""
        return sorted(int(n.split("=", 1)[1]) for n in self._folders(name) if n.startswith(f"{BATCH}="))

    def committed(self, name: str, batch: int) -> str | None:
        """The folder of a batch's finished write."""
        if (name, batch) not in self._committed:
            folder = f"{name}/{BATCH}={batch}"
            done = [f"{folder}/{n}" for n in self._folders(folder) if self.exists(f"{folder}/{n}/_SUCCESS")]
            if not done:
                return None
            self._committed[name, batch] = done[0]  # finished writes never change
        return self._committed[name, batch]

    def merged(self, name: str) -> list[Span]:
        """The chunks of the table's latest finished merge and the batches they hold."""
        for state in reversed([n for n in self._folders(f"{name}.merged") if n.startswith("state-")]):
            folder = f"{name}.merged/{state}"
            if folder not in self._states and self.exists(f"{folder}/_SUCCESS"):
                self._states[folder] = [Span(*row) for row in self.spark.read.parquet(self.path(folder)).collect()]
            if folder in self._states:
                return self._states[folder]
        return []

    def write_state(self, name: str, state: DataFrame) -> None:
        """Store what a finished merge has made of the table."""
        number = sum(n.startswith("state-") for n in self._folders(f"{name}.merged"))
        state.write.parquet(self.path(f"{name}.merged/state-{number:09d}-{uuid.uuid4().hex[:12]}"))

    def loose_batches(self, name: str) -> list[int]:
        """Finished load batches that no merge holds."""
        merged = self.merged(name)
        rest = [b for b in self._started(name) if not any(s.first <= b <= s.last for s in merged)]
        return [b for b in rest if self.committed(name, b)]

    def batches(self, name: str) -> list[int]:
        """Finished load batches of a table."""
        held = [batch for span in self.merged(name) for batch in range(span.first, span.last + 1)]
        return sorted({*held, *self.loose_batches(name)})

    def _numbers(self) -> list[int]:
        """The load batches started in any table, quarantine tables included."""
        return [batch for table in self._folders("") for batch in self._started(table)]

    def next_batch(self) -> int:
        """A number that no batch load has used in any table."""
        return max((b for b in self._numbers() if b < STREAM_BATCHES), default=-1) + 1

    def stream_batch(self, checkpoint: str, batch_id: int) -> int:
        """The load batch of a stream's micro-batch.

        Every stream numbers its micro-batches from 0, so each gets a range of
        its own, above those of batch loads and earlier streams.  The range
        belongs to the id that the stream keeps in its checkpoint: a replayed
        micro-batch gets its old number, a new checkpoint gets new ones.
        """
        stream = json.loads(self.spark.read.text(f"{checkpoint}/metadata").first()[0])["id"]
        known = self.table("streams").where(F.col("stream_id") == stream).first()
        if known:
            return known["first_batch"] + batch_id
        first = (max(self._numbers(), default=0) // STREAM_BATCHES + 1) * STREAM_BATCHES
        self.write_batch("streams", self.spark.createDataFrame([(stream, first)], SCHEMAS["streams"]), first)
        return first + batch_id

    # -- reads ------------------------------------------------------------
    def table(self, name: str, schema: T.StructType | None = None, exclude_batch: int | None = None,
              only_batch: int | None = None, with_batch: bool = False) -> DataFrame:
        """A stored table, without its batch column unless ``with_batch``;
        empty if never written."""
        schema = schema or SCHEMAS[name]
        if only_batch is not None and self.committed(name, only_batch):
            chunks, loose = [], [only_batch]
        else:
            chunks = sorted({span.chunk for span in self.merged(name)})
            loose = [batch for batch in self.loose_batches(name) if batch != exclude_batch]
        df = self.read_parts(name, chunks, loose, schema)
        if only_batch is not None:
            df = df.where(F.col(BATCH) == only_batch)
        elif chunks and exclude_batch is not None:
            df = df.where(F.col(BATCH) != exclude_batch)
        return df if with_batch else df.select(*schema.fieldNames())

    def read_parts(self, name: str, chunks: list[str], batches: list[int], schema: T.StructType | None = None) -> DataFrame:
        """The rows of some merged chunks and load batches, with their batch number."""
        schema = schema or SCHEMAS[name]
        full = T.StructType(list(schema.fields) + [T.StructField(BATCH, T.LongType())])
        reader, parts = self.spark.read.schema(full), []
        if chunks:
            parts.append(reader.parquet(*[self.path(f"{name}.merged/{chunk}") for chunk in chunks]))
        if batches:
            parts.append(reader.option("basePath", self.path(name)).parquet(*[self.path(self.committed(name, b)) for b in batches]))
        if not parts:
            return self.spark.createDataFrame([], full)
        return reduce(DataFrame.unionByName, [part.select(*full.fieldNames()) for part in parts])

    # -- writes -----------------------------------------------------------
    def has_batch(self, name: str, batch: int) -> bool:
        return bool(self.committed(name, batch)) or any(s.first <= batch <= s.last for s in self.merged(name))

    def write_batch(self, name: str, df: DataFrame, batch: int) -> bool:
        """Write ``df`` as load batch ``batch`` of a table, once.

        A batch already present was written completely by an earlier attempt of the
        same (deterministic) load and is left as it is: a replay neither duplicates nor
        deletes anything.  Returns whether it wrote.

        Tables with a clustering column (``date_id`` for sales) are sorted by
        it within each file, so Parquet statistics let date filters skip
        row groups.
        """
        if self.has_batch(name, batch):
            return False
        if name in CLUSTER_BY:
            df = df.sortWithinPartitions(*CLUSTER_BY[name])
        folder = f"{name}/{BATCH}={batch}"
        df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true").parquet(
            self.path(f"{folder}/attempt={len(self._folders(folder))}"))
        return True

    def append_new(self, name: str, df: DataFrame, batch: int, keys: Sequence[str] | None = None,
                   schema: T.StructType | None = None, count: bool = True) -> int | None:
        """Append the rows of ``df`` whose key is not stored by another batch.

        Returns the number of rows written (``None`` without ``count``).
        ``df`` must hold at most one row per key.
        """
        keys = list(keys or KEYS[name])
        schema = schema or SCHEMAS[name]
        existing = self.table(name, schema=schema, exclude_batch=batch).select(*keys)
        new = df.select(*schema.fieldNames()).join(existing, keys, "left_anti")
        self.write_batch(name, new, batch)
        return self.table(name, schema=schema, only_batch=batch).count() if count else None

    def files(self, name: str) -> str:
        """A table for use in SQL.  Its files are listed when a query is
        analysed, so views over it see later loads."""
        return f"parquet.`{self.path(name)}`"

    def register(self, prefix: str = "") -> None:
        """Register the star tables as temporary views (``prefix`` + name)."""
        for name in (*STAR_TABLES, "sales_lines"):
            self.table(name).createOrReplaceTempView(f"{prefix}{name}")


def create_star_schema(wh: Warehouse, database: str, reset: bool = False) -> list[str]:
    """Publish the star as tables ``database.name`` that the session catalog owns.

    Creates the database if absent, and the five tables; with ``reset`` existing ones
    are dropped with their rows first.  Then appends the warehouse's rows whose key a
    table lacks, dimensions before sales, so without ``reset`` only what was loaded
    since is added.  Readers see appended rows at once.
    """
    spark = wh.spark
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{work_dir(spark, 'catalog')}'")
    for name in STAR_TABLES:
        table = f"`{database}`.`{name}`"
        if reset:
            spark.sql(f"DROP TABLE IF EXISTS {table}")
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in SCHEMAS[name].fields)
        spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({columns}) USING parquet")
        published = spark.table(table).select(*KEYS[name])
        wh.table(name).join(published, KEYS[name], "left_anti").select(*SCHEMAS[name].fieldNames()).write.insertInto(table)
    return [f"{database}.{name}" for name in STAR_TABLES]


def describe_star_schema(spark: SparkSession, database: str) -> DataFrame:
    """The star's tables as the catalog holds them: one row per column, with the table's row count."""
    rows = []
    for name in STAR_TABLES:
        table = spark.table(f"`{database}`.`{name}`")
        count = table.count()
        rows += [(name, f.name, i, f.dataType.simpleString(), count) for i, f in enumerate(table.schema.fields, 1)]
    return spark.createDataFrame(rows, "table_name string, column_name string, position int, data_type string, table_rows bigint")


def constraint_audit(wh: Warehouse) -> DataFrame:
    """Audit the stored star against the constraints Parquet cannot enforce.

    One ``(table_name, rule, violations)`` row per check: duplicate primary
    keys, NULLs in required columns, genders over 10 characters and names
    over 255, totals outside ``DECIMAL(10,2)``, and sales whose date, time,
    product or customer key has no dimension row.  A correctly loaded
    warehouse has only zeros.
    """
    customers, products = wh.table("customers"), wh.table("products")
    dates, times, sales = wh.table("dates"), wh.table("times"), wh.table("sales")

    def count_if(cond):
        return F.count(F.when(cond, F.lit(1)))

    def any_null(df):
        cond = F.lit(False)
        for c in df.columns:
            if c != "total_sale":
                cond = cond | F.col(c).isNull()
        return cond

    def table_checks(name, df, extra=None):
        rules = {
            "duplicate_key": F.count(F.lit(1)) - F.count_distinct(*KEYS[name]),
            "null_field": count_if(any_null(df)),
            **(extra or {}),
        }
        stacked = ", ".join(f"'{r}', `{r}`" for r in rules)
        return (
            df.agg(*[c.alias(r) for r, c in rules.items()])
            .selectExpr(f"stack({len(rules)}, {stacked}) AS (rule, violations)")
            .select(F.lit(name).alias("table_name"), "rule", F.col("violations").cast("bigint"))
        )

    def orphans(key, dim, rule):
        return (
            sales.join(dim.select(key), key, "left_anti")
            .agg(F.count(F.lit(1)).alias("violations"))
            .select(F.lit("sales").alias("table_name"), F.lit(rule).alias("rule"), "violations")
        )

    too_long = (F.char_length("gender") > 10) | (F.char_length("customer_name") > 255)
    out = table_checks("customers", customers, {"too_long": count_if(too_long)})
    out = out.unionByName(table_checks("products", products))
    out = out.unionByName(table_checks("dates", dates)).unionByName(table_checks("times", times))
    money_range = F.abs(F.col("total_sale")) > 99999999.99
    out = out.unionByName(table_checks("sales", sales, {"total_out_of_range": count_if(money_range)}))
    for key, dim, rule in (("date_id", dates, "unknown_date"), ("time_id", times, "unknown_time"),
                           ("product_id", products, "unknown_product"),
                           ("customer_id", customers, "unknown_customer")):
        out = out.unionByName(orphans(key, dim, rule))
    return out
