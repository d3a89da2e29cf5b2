"""A single access point for the marketplace tables and the row filters shared by all reports."""

from __future__ import annotations

import logging
import threading
from collections.abc import Callable, Hashable, Iterable, Mapping
from datetime import datetime
from typing import TypeVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.functions.dates import moment
from tillhouse.operators.fingerprints import fingerprint, fingerprints_are_unique
from tillhouse.operators.frames import union_all
from tillhouse.operators.joins import lookup_join
from tillhouse.schema import TABLES
from tillhouse.session import materialize
from tillhouse.sources.files import StorageDirectory
from tillhouse.sources.store import VERSIONS_DIR, ParquetPart, Store

logger = logging.getLogger(__name__)

Shared = TypeVar("Shared")

# ID columns that ``Shop.short`` can replace with fingerprints, mapped to the affected tables.
FINGERPRINT_TABLES_BY_ID = {
    "order_id": ("shop_orders", "order_items", "order_reviews"),
    "customer_id": ("customers", "shop_orders", "stock_requests"),
    "product_id": ("products", "order_items"),
}


def has_valid_amounts() -> Column:
    """Check that price and freight are both non-null and non-negative."""
    return (col("price") >= 0) & (col("freight_value") >= 0)


class Shop:
    """Provides access to each table in ``schema.TABLES`` by name: ``shop["order_items"]``.

    Tables are resolved from ``tables``, falling back to ``<folder>/<name>.parquet`` read with the declared schema.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        tables: Mapping[str, DataFrame] | Store | None = None,
    ):
        self.spark = spark
        self._folder = folder and StorageDirectory(spark, folder)
        self._store, self._given = (
            (tables, {}) if isinstance(tables, Store) else (None, dict(tables or {}))
        )
        self._shared: dict[Hashable, object] = {}
        self._locks: dict[Hashable, threading.Lock] = {}
        self._reused: set[Callable] = set()
        self._shortens_ids = False

    @classmethod
    def open(cls, spark: SparkSession, source: Source) -> Shop:
        """Open a directory of Parquet tables or a published store. A ``Shop`` is returned unchanged."""
        if isinstance(source, Shop):
            return source
        if not StorageDirectory(spark, source).exists(VERSIONS_DIR):
            return cls(spark, str(source))
        return cls(spark, tables=Store(spark, source))

    def with_tables(self, **tables: DataFrame) -> Shop:
        """Return a copy of this shop with the given tables overridden."""
        new_shop = Shop(self.spark, self._folder and self._folder.path, self._store)
        new_shop._given = {**self._given, **tables}
        return new_shop

    def __contains__(self, name: str) -> bool:
        if name in self._given or self._is_stored(name):
            return True
        return (
            self._folder is not None
            and name in TABLES
            and self._folder.exists(f"{name}.parquet")
        )

    def __getitem__(self, name: str) -> DataFrame:
        if name in self._given:
            return self._given[name]
        return (
            self._store.read(name)
            if self._is_stored(name)
            else self.files(name).read(self.spark)
        )

    def _is_stored(self, name: str) -> bool:
        return (
            self._store is not None and name in self._store and name not in self._given
        )

    @property
    def tables(self) -> list[str]:
        names = {*TABLES, *self._given, *(self._store.tables if self._store else [])}
        return sorted(name for name in names if name in self)

    @property
    def version(self) -> int | None:
        """The store version this shop was opened at, or None if it is not backed by a store."""
        return self._store and self._store.version

    def is_stored_in(self, store: Store) -> bool:
        return self._store is not None and self._store.path == store.path

    def files(self, name: str) -> ParquetPart:
        """Return the Parquet location and schema of a directory-backed table."""
        if self._folder is None:
            raise KeyError(f"this shop has no table {name}")
        return ParquetPart(
            (f"{self._folder.path}/{name}.parquet",), TABLES[name].schema
        )

    def between(
        self, name: str, time_col: str, start: datetime, end: datetime
    ) -> DataFrame:
        """Return rows with ``time_col`` in ``[start, end)``, pruning month partitions where possible."""
        df = (
            self._store.read_between(name, time_col, start, end)
            if self._is_stored(name)
            else self[name]
        )
        return df.filter(
            (col(time_col) >= moment(start.isoformat()))
            & (col(time_col) < moment(end.isoformat()))
        )

    def stamp(self, name: str) -> str | None:
        """Return the table's version token for cache invalidation, or None if it is missing or a supplied DataFrame."""
        if self._is_stored(name):
            return f"{self._store.path} {self._store.changed_in(name)}"
        return (
            None
            if name in self._given or name not in self
            else self._folder.stamp(f"{name}.parquet")
        )

    def shared(self, builder: Callable[..., Shared], *args: Hashable) -> Shared:
        """Return ``builder(shop, *args)``, memoized across all reports that run on this shop."""
        cache_key = (builder, args)
        with self._locks.setdefault(cache_key, threading.Lock()):
            if cache_key not in self._shared:
                result = builder(self, *args)
                self._shared[cache_key] = (
                    materialize(result) if builder in self._reused else result
                )
            return self._shared[cache_key]

    def expect_reuse(self, *builders: Callable[[Shop], DataFrame]) -> None:
        """Make ``shared`` materialize these builders' results. Only worthwhile if several reports will read them."""
        self._reused.update(builders)

    def expect_many_joins(self) -> None:
        """Enable fingerprints in ``short``. Only worthwhile for several reports, as collision checks scan the IDs."""
        self._shortens_ids = True

    def short(self, *ids: str) -> Shop:
        """Return a shop with these ID columns replaced by fingerprints, where enabled and collision-free.

        Use this only for reports that just join and count by these IDs, within ``FINGERPRINT_TABLES_BY_ID``.
        """
        return (
            self.shared(_with_fingerprints, *safe_ids)
            if (safe_ids := self._safe_to_shorten(ids))
            else self
        )

    def shorten(self, df: DataFrame, *ids: str) -> DataFrame:
        """Rows from this shop's tables, with these ids as ``short`` has them."""
        return df.withColumns(
            {name: fingerprint(name) for name in self._safe_to_shorten(ids)}
        )

    def _safe_to_shorten(self, ids: Iterable[str]) -> list[str]:
        return [
            name
            for name in ids
            if self._shortens_ids and self.shared(_has_unique_fingerprints, name)
        ]

    @property
    def items(self) -> DataFrame:
        """The order items that count towards revenue."""
        return self["order_items"].filter(has_valid_amounts())

    @property
    def delivered_orders(self) -> DataFrame:
        return self["shop_orders"].filter(col("order_status") == "delivered")

    def reviews(self, *columns: str) -> DataFrame:
        """Return distinct reviews with a valid score: ``order_id``, ``review_id``, ``review_score`` and ``columns``."""
        valid_df = self["order_reviews"].filter(col("review_score").between(1, 5))
        return valid_df.select(
            "order_id", "review_id", "review_score", *columns
        ).distinct()

    @property
    def catalog(self) -> DataFrame:
        """Every product with the English name of its ``category``, null if it has none."""
        products_df = self["products"].join(
            self["category_translation"], "product_category_name", "left"
        )
        return products_df.select(
            "product_id", col("product_category_name_english").alias("category")
        )

    def with_customers(self, orders_df: DataFrame, how: str = "inner") -> DataFrame:
        """Join to the customers table on ``customer_id``."""
        return lookup_join(orders_df, self["customers"], "customer_id", how)


def _has_unique_fingerprints(shop: Shop, name: str) -> bool:
    """Return whether the ID column's fingerprints are collision-free.

    Errors are logged and return False, so that an unreadable table fails only the reports that read it.
    """
    try:
        ids = union_all(
            shop[table].select(name)
            for table in FINGERPRINT_TABLES_BY_ID[name]
            if table in shop
        )
        return fingerprints_are_unique(ids, name)
    except Exception as error:
        logger.warning(
            "joining by the full %s, since it couldn't be checked: %s", name, error
        )
        return False


def _with_fingerprints(shop: Shop, *ids: str) -> Shop:
    for name in ids:
        tables = [table for table in FINGERPRINT_TABLES_BY_ID[name] if table in shop]
        shop = shop.with_tables(
            **{
                table: shop[table].withColumn(name, fingerprint(name))
                for table in tables
            }
        )
    return shop


Source = str | Shop
