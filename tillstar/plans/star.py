"""The star schema as DataFrames: dimensions, facts and enriched sales.

``Star.from_feeds`` stores the two dimensions and derives the sales lazily from
the feeds, which is what one-off reports over raw feeds use.  ``Star.from_tables`` wraps tables
already stored by :mod:`tillstar.plans.warehouse`, so reports read the
loaded warehouse instead of recomputing it.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace
from functools import cached_property

from pyspark.sql import DataFrame

from tillstar.operators import dimensions
from tillstar.operators.facts import SalesLoad, enrich_sales_from_star
from tillstar.session import stored
from tillstar.sources.feeds import Feeds


@dataclass
class Star:
    customers: DataFrame
    products: DataFrame
    sales: DataFrame
    enriched: DataFrame
    load: SalesLoad | None = field(default=None, repr=False)

    @classmethod
    def from_feeds(cls, feeds: Feeds, grain: str = "order") -> "Star":
        customers = stored(dimensions.customer_dim(feeds.shoppers), "customers")
        products = stored(dimensions.product_dim(feeds.catalog_feed), "products")
        return cls._of(SalesLoad(feeds.purchase_lines, products, customers, grain=grain))

    @classmethod
    def _of(cls, load: SalesLoad) -> "Star":
        return cls(load.customers, load.products, load.facts, load.enriched, load)

    def at_grain(self, grain: str) -> "Star":
        """The star of the same feeds with one sale per order, or per order and product."""
        return self._of(replace(self.load, grain=grain))

    @classmethod
    def from_tables(cls, customers: DataFrame, products: DataFrame, sales: DataFrame) -> "Star":
        return cls(customers, products, sales, enrich_sales_from_star(sales, products))

    @cached_property
    def dates(self) -> DataFrame:
        return dimensions.date_dimension(self.sales)

    @cached_property
    def times(self) -> DataFrame:
        return dimensions.time_dimension(self.sales)
