"""Run user-supplied SELECT statements over registered warehouse tables."""

from __future__ import annotations

import re
from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import ParseException

T = TypeVar("T")


#: What may follow the semicolon that ends a statement.
_NOTHING = re.compile(r"(?:[\s;]|--[^\n]*(?:\n|$)|/\*.*?\*/)*", re.DOTALL)


def _as_subquery(statement: str, run: Callable[[str], T]) -> T:
    """``run`` the statement in brackets, where Spark's grammar allows nothing but a query.

    A semicolon cannot stand there, so the text before each one that may end the
    statement is tried too; Spark's parser tells whether it is one.
    """
    ends = [i for i, c in enumerate(statement) if c == ";" and _NOTHING.fullmatch(statement, i + 1)]
    for end in (len(statement), *reversed(ends)):
        try:
            return run(f"(\n{statement[:end]}\n)")
        except ParseException as error:
            refused = error
    raise ValueError("only a single SELECT statement is accepted") from refused


def run_select(spark: SparkSession, statement: str) -> DataFrame:
    """Run one read-only query and return its result as a DataFrame.

    A report string cannot create, drop or insert: anything but a single query is a
    ``ValueError``.
    """
    return _as_subquery(statement, lambda query: spark.sql(f"SELECT * FROM {query}"))


def create_view(spark: SparkSession, name: str, query: str) -> DataFrame:
    """Name a SELECT so it can be selected from, replacing any view of that
    name; the view is evaluated on every read."""
    _as_subquery(query, lambda text: spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW `{name}` AS SELECT * FROM {text}"))
    return spark.table(name)
