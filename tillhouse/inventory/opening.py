"""Generate opening stock for a shop that has no inventory data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, when, xxhash64

from tillhouse.functions.dates import moment
from tillhouse.inventory.alerts import STOCK_ALERTS
from tillhouse.inventory.book import STOCK, build_initial_ledger_changes
from tillhouse.schema import INT
from tillhouse.sources.shop import Shop, Source
from tillhouse.sources.store import Store

# Percentage of products that start nearly sold out, and the inclusive ranges of the generated quantities.
SCARCE_PERCENT = 5
SCARCE_STOCK_RANGE = (1, 8)
NORMAL_STOCK_RANGE = (50, 499)
SAFETY_STOCK_RANGE = (10, 49)


def generate_random_inventory(
    products: DataFrame, seed: int = 0, as_of: str | None = None
) -> DataFrame:
    """Generate random stock and safety stock levels, dated ``as_of``. Values depend only on product ID and ``seed``."""

    def random_int(salt: str, min_value: int, max_value: int) -> Column:
        hash_value = xxhash64(lit(seed), lit(salt), "product_id")
        return (min_value + pmod(hash_value, lit(max_value - min_value + 1))).cast(INT)

    is_scarce = random_int("scarce", 1, 100) <= SCARCE_PERCENT
    return products.select(
        "product_id",
        when(is_scarce, random_int("stock", *SCARCE_STOCK_RANGE))
        .otherwise(random_int("stock", *NORMAL_STOCK_RANGE))
        .alias("stock_qty"),
        random_int("safety", *SAFETY_STOCK_RANGE).alias("safety_stock"),
        moment(as_of).alias("last_updated"),
    )


def inventory_initialize(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    seed: int = 0,
    as_of: str | None = None,
) -> DataFrame:
    """Initialize a stock ledger with random inventory, overwriting any existing ledger in ``output_dir``.

    Returns each product's stock, and its alert if the opening stock is low. Raises ``ValueError`` if ``output_dir``
    is a warehouse, whose stock is initialized by the warehouse build.
    """
    store = Store.for_job(spark, output_dir, "stock-book")
    if "products" in store:
        raise ValueError(
            f"{output_dir} holds a shop's tables, which a new stock book would replace"
        )
    store.start_over()
    store.publish(
        *build_initial_ledger_changes(
            generate_random_inventory(Shop.open(spark, source)["products"], seed, as_of)
        )
    )
    stock = store.read(STOCK).join(store.read(STOCK_ALERTS), "product_id", "left")
    return stock.select(
        "product_id", col("stock_qty").cast(INT), "safety_stock", "alert_msg"
    )
