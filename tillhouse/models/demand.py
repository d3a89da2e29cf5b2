"""Forecast one week of demand and suggest restock quantities."""

from __future__ import annotations

import math
import statistics
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, ceil, col, count, floor, greatest, lit, when

from tillhouse.functions.arithmetic import coalesce_zero
from tillhouse.functions.dates import moment
from tillhouse.models.training import publish_with_metrics
from tillhouse.operators.joins import lookup_join
from tillhouse.schema import LONG, PURCHASED
from tillhouse.session import materialize
from tillhouse.sources.shop import Shop, Source
from tillhouse.sources.store import Store

FORECAST = "demand_forecast"
FORECAST_START = "2024-12-25"
WEEK_SECONDS = 7 * 24 * 3600
# Candidate half-lives for exponential smoothing, in weeks.
HALF_LIVES = (2, 4, 8, 16)
# Number of weeks before the cutoff to backtest when selecting the half-life.
BACKTEST_WEEKS = 4
# Number of recent weeks used to estimate the shop-wide demand level.
LEVEL_WEEKS = 5


def _weekly_sales(shop: Shop, cutoff: str) -> DataFrame:
    """Count ``units`` sold per product and ``age``: 0 is the forecast week and 1 is the week before the cutoff."""
    seconds_to_cutoff = (moment(cutoff) - col(PURCHASED)).cast("decimal(18,6)")
    orders = shop["shop_orders"].select(
        "order_id", ceil(seconds_to_cutoff / WEEK_SECONDS).cast(LONG).alias("age")
    )
    items = lookup_join(shop["order_items"], orders.filter(col("age") >= 0), "order_id")
    return materialize(
        items.groupBy("product_id", "age").agg(count("*").alias("units"))
    )


def _units_at(age: int) -> Column:
    return coalesce_zero(F.sum(when(col("age") == age, col("units"))))


def _forecast(age: int, half_life: float, weekly_totals: Mapping[int, int]) -> Column:
    """Build an aggregate expression that forecasts a product's units in week ``age`` from earlier weeks.

    The forecast is the product's exponentially weighted share of the shop's ``weekly_totals`` times the recent
    shop-wide demand level. The level is a median, so a one-day spike doesn't inflate later forecasts.
    """
    history = {week: units for week, units in weekly_totals.items() if week > age}
    if not history:
        return lit(0.0)
    decay = 0.5 ** (1 / half_life)
    latest_week = min(history)
    level = statistics.median(
        history.get(week, 0)
        for week in range(age + 1, min(age + LEVEL_WEEKS, max(history)) + 1)
    )
    shop_units = math.fsum(
        units * decay ** (week - latest_week) for week, units in history.items()
    )
    product_units = F.sum(
        when(col("age") > age, col("units") * F.pow(decay, col("age") - latest_week))
    )
    return coalesce_zero(product_units) * (level / shop_units)


def _best_half_life(sales: DataFrame, weekly_totals: Mapping[int, int]) -> float:
    backtest_ages = range(1, BACKTEST_WEEKS + 1)
    abs_errors = [
        sum(
            F.abs(_forecast(age, half_life, weekly_totals) - _units_at(age))
            for age in backtest_ages
        )
        for half_life in HALF_LIVES
    ]
    product_errors = (
        sales.filter(col("age") > 0)
        .groupBy("product_id")
        .agg(array(*abs_errors).alias("misses"))
    )
    total_errors = product_errors.agg(
        *[
            F.round(coalesce_zero(F.sum(col("misses")[i])), 3)
            for i in range(len(HALF_LIVES))
        ]
    )
    return min(zip(total_errors.first(), HALF_LIVES))[1]


def demand_forecast_week(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    cutoff: str = FORECAST_START,
) -> DataFrame:
    """Forecast demand for the seven days starting at ``cutoff`` using exponential smoothing.

    Covers inventory products with sales before the cutoff. ``suggested_restock`` is the minimum quantity that keeps
    the product above its safety stock through the forecast week. Actual units for that week and the previous week
    are included for comparison.
    """
    shop = Shop.open(spark, source)
    store = Store.for_job(spark, output_dir, "demand-forecast")
    sales = _weekly_sales(shop, cutoff)
    weekly_totals = dict(sales.groupBy("age").sum("units").collect())
    half_life = _best_half_life(sales, weekly_totals)
    products = (
        sales.groupBy("product_id")
        .agg(
            F.round(_forecast(0, half_life, weekly_totals), 4).alias("forecast_units"),
            _units_at(0).alias("actual_units"),
            _units_at(1).alias("previous_units"),
            F.max("age").alias("first_sold"),
        )
        .filter(col("first_sold") > 0)
        .drop("first_sold")
    )
    shortfall = floor("forecast_units") + 1 + col("safety_stock") - col("stock_qty")
    restock = greatest(shortfall, lit(0)).cast(LONG).alias("suggested_restock")
    forecast_part = store.write(
        FORECAST,
        products.join(shop["inventory"], "product_id").select(
            *products.columns, restock
        ),
    )
    metrics = forecast_part.read(spark).agg(
        F.sum("forecast_units").alias("forecast_units"),
        F.sum("actual_units").alias("actual_units"),
        F.sum(F.abs(col("forecast_units") - col("actual_units"))).alias(
            "absolute_error"
        ),
        F.sum(F.abs(col("previous_units") - col("actual_units"))).alias(
            "previous_week_error"
        ),
    )
    publish_with_metrics(
        store,
        FORECAST,
        forecast_part,
        {**metrics.first().asDict(), "half_life_weeks": half_life},
    )
    return store.read(FORECAST)
