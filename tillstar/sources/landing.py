"""The CSV drop: customer, product and transaction files as raw lines.

A drop is a set of comma-separated files named ``.../customers_N.csv``,
``.../products_N.csv`` and ``.../transactions_N.csv``.  Line 1 of every file
is a header and is skipped unread; fields bind by position.  Every data line
either parses into a typed record or becomes a reject with a reason, so the
two add up to the data lines of each file.

Two dialects are supported:

* ``plain`` splits at every comma (quotes are ordinary characters), so a
  quoted name that holds a comma gives too many fields and is rejected;
* ``quoted`` treats a field that starts with a double quote as running to
  its closing quote.

Dates are ``lenient`` (calendar overflow rolls over, unpadded fields and
trailing text pass) or ``strict`` (exactly ``yyyy-MM-dd HH:mm:ss``).

The drop's lines are a DataFrame ``(file_name, line_no, line)``: either the
``landing_lines`` feed or files read by :func:`read_drop_files`.  All parsing
runs as Spark column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions import parsing as P

KIND_MARKERS = {"customers": "/customers_", "products": "/products_", "transactions": "/transactions_"}
FIELD_COUNTS = {"customers": 3, "products": 7, "transactions": 6}
KEY_COLUMNS = {"customers": "customer_id", "products": "product_id", "transactions": "order_id"}

CUSTOMER_COLUMNS = ["customer_id", "customer_name", "gender"]
PRODUCT_COLUMNS = ["product_id", "product_name", "product_price", "supplier_id", "supplier_name", "store_id",
                   "store_name"]
TRANSACTION_COLUMNS = ["order_id", "order_date", "product_id", "quantity_ordered", "customer_id", "time_id"]
RECORD_COLUMNS = {"customers": CUSTOMER_COLUMNS, "products": PRODUCT_COLUMNS, "transactions": TRANSACTION_COLUMNS}


def file_kind(file_name: Column) -> Column:
    """``customers``, ``products`` or ``transactions`` from a file name."""
    expr = None
    for kind, marker in KIND_MARKERS.items():
        cond = file_name.contains(marker)
        expr = F.when(cond, F.lit(kind)) if expr is None else expr.when(cond, F.lit(kind))
    return expr


def _split(line: Column, dialect: str) -> Column:
    if dialect == "plain":
        return P.split_plain(line)
    if dialect == "quoted":
        return P.split_quoted(line)
    raise ValueError(f"unknown dialect {dialect!r}")


def _parsed_values(kind: str, f: Column, dates: str) -> dict[str, Column]:
    def at(i: int) -> Column:
        return P.field(f, i)

    if kind == "customers":
        return {"customer_id": P.parse_long(at(1)), "customer_name": at(2), "gender": at(3)}
    if kind == "products":
        return {
            "product_id": P.parse_long(at(1)),
            "product_name": at(2),
            "product_price": P.parse_price(at(3)),
            "supplier_id": P.parse_long(at(4)),
            "supplier_name": at(5),
            "store_id": P.parse_long(at(6)),
            "store_name": at(7),
        }
    if kind == "transactions":
        parse_ts = {"lenient": P.parse_timestamp_lenient, "strict": P.parse_timestamp_strict}[dates]
        return {
            "order_id": P.parse_long(at(1)),
            "order_date": parse_ts(at(2)),
            "product_id": P.parse_long(at(3)),
            "quantity_ordered": P.parse_int(at(4)),
            "customer_id": P.parse_long(at(5)),
            "time_id": P.parse_int(at(6)),
        }
    raise ValueError(f"unknown kind {kind!r}")


def parse_kind(lines: DataFrame, kind: str, dialect: str = "plain", dates: str = "lenient") -> DataFrame:
    """Parse the data lines of one kind of file.

    Returns ``file_name, line_no, line``, the typed record columns and
    ``reason``: NULL for an accepted line, ``field_count`` when the number of
    fields is wrong, ``bad_quote`` for a malformed quoted line, else
    ``bad_value``.
    """
    data = lines.where(F.col("file_name").contains(KIND_MARKERS[kind]) & (F.col("line_no") > 1))
    fields = _split(F.col("line"), dialect)
    staged = data.select("file_name", "line_no", "line", fields.alias("_f"))
    values = _parsed_values(kind, F.col("_f"), dates)
    ok_values = F.lit(True)
    for c in values.values():
        ok_values = ok_values & c.isNotNull()
    reason = (
        F.when(F.col("_f").isNull(), F.lit("bad_quote"))
        .when(P.field_count(F.col("_f")) != FIELD_COUNTS[kind], F.lit("field_count"))
        .when(~ok_values, F.lit("bad_value"))
    )
    return staged.select(
        "file_name", "line_no", "line", *[c.alias(n) for n, c in values.items()], reason.alias("reason")
    )


def ingest(lines: DataFrame, kind: str, dialect: str = "plain", dates: str = "lenient") -> DataFrame:
    """Accepted records of one kind: ``file_name, line_no`` and the record."""
    return parse_kind(lines, kind, dialect, dates).where(F.col("reason").isNull()).select(
        "file_name", "line_no", *RECORD_COLUMNS[kind]
    )


def rejected_lines(lines: DataFrame, dialect: str = "plain", dates: str = "lenient",
                   transaction_dialect: str | None = None) -> DataFrame:
    """Every data line the readers refuse: ``file_name, line_no, kind, line,
    reason``.  Lines of files of no known kind are refused as
    ``unknown_kind``.  ``transaction_dialect`` reads transaction files with
    another dialect than the master files."""
    tx_dialect = transaction_dialect or dialect
    parts = [
        parse_kind(lines, kind, tx_dialect if kind == "transactions" else dialect, dates)
        .where(F.col("reason").isNotNull())
        .select("file_name", "line_no", F.lit(kind).alias("kind"), "line", "reason")
        for kind in KIND_MARKERS
    ]
    unknown = lines.where(file_kind(F.col("file_name")).isNull() & (F.col("line_no") > 1)).select(
        "file_name", "line_no", F.lit(None).cast("string").alias("kind"), "line", F.lit("unknown_kind").alias("reason")
    )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.unionByName(unknown)


def file_accounting(lines: DataFrame, dialect: str = "plain", dates: str = "lenient") -> DataFrame:
    """One row per file: data lines, lines parsed, lines rejected and distinct
    keys among the parsed lines; ``parsed + rejected = data_lines``.

    The lines of all kinds are parsed and counted in one aggregation over the
    drop, so every file (header-only files included) is read once.
    """
    per_kind = []
    for kind, key in KEY_COLUMNS.items():
        per_kind.append(
            parse_kind(lines, kind, dialect, dates).select(
                "file_name", F.col(key).alias("_key"), F.col("reason").isNull().alias("_ok")
            )
        )
    parsed = per_kind[0]
    for p in per_kind[1:]:
        parsed = parsed.unionByName(p)
    headers = lines.where(F.col("line_no") <= 1).select(
        "file_name", F.lit(None).cast("bigint").alias("_key"), F.lit(None).cast("boolean").alias("_ok")
    )
    unknown = lines.where(file_kind(F.col("file_name")).isNull() & (F.col("line_no") > 1)).select(
        "file_name", F.lit(None).cast("bigint").alias("_key"), F.lit(False).alias("_ok")
    )
    rows = parsed.unionByName(headers).unionByName(unknown)
    return rows.groupBy("file_name").agg(
        F.count("_ok").alias("data_lines"),
        F.count(F.when(F.col("_ok"), F.lit(1))).alias("parsed"),
        F.count(F.when(~F.col("_ok"), F.lit(1))).alias("rejected"),
        F.count_distinct(F.when(F.col("_ok"), F.col("_key"))).alias("distinct_keys"),
    ).select("file_name", file_kind(F.col("file_name")).alias("kind"), "data_lines", "parsed", "rejected",
             "distinct_keys")


def number_lines(raw: DataFrame) -> DataFrame:
    """Give text lines read from files their 1-based line numbers.

    ``raw`` holds ``line``, ``_path``, ``_start`` (the byte offset of the
    file split the line was read from) and ``_row`` (a
    ``monotonically_increasing_id`` taken right at the scan).  Within one
    split the ids are consecutive in line order, so a line's number is the
    count of lines in the file's earlier splits plus its position in its own
    split.  Only per-split counts are shuffled; no file is gathered into one
    task.
    """
    splits = raw.groupBy("_path", "_start").agg(F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first"))
    from pyspark.sql import Window

    w = Window.partitionBy("_path").orderBy("_start").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.withColumn("_before", F.coalesce(F.sum("_n").over(w), F.lit(0)))
    return raw.join(offsets.select("_path", "_start", "_before", "_first"), ["_path", "_start"]).select(
        F.regexp_extract("_path", r"([^/]+/[^/]+)$", 1).alias("file_name"),
        (F.col("_before") + F.col("_row") - F.col("_first") + 1).alias("line_no"),
        "line",
    )


def read_drop_files(spark: SparkSession, path: str, pattern: str = "*.csv") -> DataFrame:
    """Read the CSV files of a drop folder as ``(file_name, line_no, line)``.

    ``file_name`` is the file's folder and base name (``inbox/x.csv``).
    """
    raw = (
        spark.read.option("pathGlobFilter", pattern)
        .text(path)
        .select(
            "value",
            F.col("_metadata.file_path").alias("_path"),
            F.col("_metadata.file_block_start").alias("_start"),
        )
        .withColumn("_row", F.monotonically_increasing_id())
        .withColumnRenamed("value", "line")
    )
    return number_lines(raw)


def read_customers(spark: SparkSession, path: str, dialect: str = "plain") -> DataFrame:
    """Customer records of the ``customers_*.csv`` files in a folder."""
    return ingest(read_drop_files(spark, path, "customers_*.csv"), "customers", dialect)


def read_products(spark: SparkSession, path: str, dialect: str = "plain") -> DataFrame:
    """Product records of the ``products_*.csv`` files in a folder."""
    return ingest(read_drop_files(spark, path, "products_*.csv"), "products", dialect)


def read_transactions(spark: SparkSession, path: str, dates: str = "lenient") -> DataFrame:
    """Transaction records of the ``transactions_*.csv`` files in a folder."""
    return ingest(read_drop_files(spark, path, "transactions_*.csv"), "transactions", "plain", dates)
