"""Column-level helpers: CSV parsing, calendar attributes and money arithmetic."""

from tillstar.functions import calendar, measures, parsing

__all__ = ["calendar", "measures", "parsing"]
