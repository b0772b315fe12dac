"""Customer ratings and the demand forecast, on hand-worked and on sample rows."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from tillstar.operators.ranking import rating
from tillstar.plans import jobs
from tillstar.plans.profiles import customer_value_scores, product_demand_forecast

SALES = "customer_id bigint, product_id bigint, date date, total_sale decimal(10,2)"


def test_customer_ratings(spark):
    day = dt.date(2019, 5, 1)
    sales = spark.createDataFrame([(1, 1, day, None), (2, 1, day, Decimal("-3.00")), (3, 1, dt.date(1900, 1, 1), Decimal("5.00")),
                                   (3, 1, day, Decimal("1.00")), (4, 1, dt.date(2020, 1, 1), Decimal("6.00"))], SALES)
    found = sorted(tuple(r)[:1] + tuple(r)[3:] for r in customer_value_scores(sales).collect())
    assert found == [(1, Decimal("0.00"), 1, 1, 2), (2, Decimal("-3.00"), 1, 1, 1), (3, Decimal("6.00"), 1, 4, 3), (4, Decimal("6.00"), 4, 1, 3)]
    assert customer_value_scores(sales.limit(0)).count() == 0


def test_rating_counts_smaller_values(spark):
    rng = random.Random(3)
    values = [rng.choice([7, rng.randrange(1000)]) for _ in range(3000)]  # one value holds half of the rows
    rows = spark.createDataFrame([(v,) for v in values], "v int").repartition(7)
    for r in rows.withColumn("grade", rating(rows, "v")).distinct().collect():
        assert r.grade == 1 + 5 * sum(v < r.v for v in values) // len(values)


def test_forecast_of_few_sales(spark):
    sales = spark.createDataFrame([(1, 1, dt.date(2018, 3, 1), None), (1, 1, dt.date(2019, 3, 9), None), (1, 1, dt.date(2019, 6, 9), None),
                                   (1, 2, dt.date(2017, 6, 1), None), (1, 1, dt.date(2020, 3, 1), None), (1, 3, dt.date(2020, 3, 1), None)], SALES)
    found = {(r.product_id, r.month.month): tuple(r)[2:] for r in product_demand_forecast(sales, 2020, shared=1.0).collect()}
    assert len(found) == 24  # the third product has no history
    assert found[1, 3] == (3, 1, 1, (2 + 0.5) / 4) and found[1, 6] == (3, 1, 0, (1 + 0.5) / 4)
    assert found[2, 3] == (1, 0, 0, 0.5 / 2 / 3) and found[2, 1] == (1, 0, 0, 0.0)


def test_forecast_beats_last_year_and_ignores_other_years(spark, data_root):
    rows = jobs.product_demand_forecast(spark, f"{data_root}/sf0.01").collect()
    error = lambda of: sum((getattr(r, of) - r.actual) ** 2 / r.history for r in rows)
    assert error("forecast") <= 0.6 * error("last_year") and min(r.forecast for r in rows) >= 0
    sales = spark.createDataFrame([(1, 1, dt.date(y, 1 + y % 12, 2), None) for y in range(2015, 2023)], SALES)
    pick = lambda frame: sorted((r.month, r.forecast) for r in product_demand_forecast(frame, 2020).collect())
    assert pick(sales) == pick(sales.where("year(date) BETWEEN 2017 AND 2019"))
