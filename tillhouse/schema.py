"""Marketplace table schemas: columns, types, keys and load constraints."""

from __future__ import annotations

from dataclasses import dataclass
from enum import Enum, auto

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
TIME = TimestampNTZType()
MONEY = DecimalType(10, 2)
MONEY_TOTAL = DecimalType(18, 2)
DEGREES = DecimalType(12, 8)

# Column names for the unique customer ID and an order's purchase and delivery timestamps.
PERSON = "customer_unique_id"
PURCHASED = "order_purchase_timestamp"
DELIVERED = "order_delivered_customer_date"

# Order lifecycle statuses.
ORDER_STATUSES = (
    "created",
    "approved",
    "invoiced",
    "processing",
    "shipped",
    "delivered",
    "canceled",
    "unavailable",
)
# Inventory log change types and product alert types.
CHANGE_TYPES = ("ORDER", "RESTOCK", "ADJUST", "RETURN", "INIT")
ALERT_TYPES = ("LOW_STOCK", "NEGATIVE_REVIEW")


class OnDelete(Enum):
    """The ``ON DELETE`` action of a foreign key: block the delete, delete the child rows or null the reference."""

    RESTRICT = auto()
    CASCADE = auto()
    SET_NULL = auto()


@dataclass(frozen=True)
class ColumnSpec:
    """A column definition and the constraints enforced on load.

    For a foreign key, ``parent`` is the referenced table and ``on_delete`` is the action when the referenced row
    is deleted. ``trimmed`` strips leading and trailing spaces on load, and ``default`` replaces nulls.
    """

    name: str
    type: DataType
    required: bool = True
    max_length: int | None = None
    minimum: int | None = None
    maximum: int | None = None
    allowed: tuple[str, ...] = ()
    default: str | int | None = None
    trimmed: bool = False
    parent: str | None = None
    on_delete: OnDelete = OnDelete.RESTRICT


@dataclass(frozen=True)
class TableSpec:
    """A table's columns in file order, and its primary key if it has one."""

    name: str
    key: tuple[str, ...]
    fields: tuple[ColumnSpec, ...]

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(field.name, field.type) for field in self.fields]
        )

    @property
    def links(self) -> list[ColumnSpec]:
        """The foreign key columns."""
        return [field for field in self.fields if field.parent]


def _id(
    name: str, parent: str | None = None, on_delete: OnDelete = OnDelete.RESTRICT
) -> ColumnSpec:
    return ColumnSpec(name, TEXT, max_length=32, parent=parent, on_delete=on_delete)


def _optional_field(name: str, data_type: DataType) -> ColumnSpec:
    return ColumnSpec(name, data_type, required=False)


def _zip_code_field(entity: str) -> ColumnSpec:
    return ColumnSpec(f"{entity}_zip_code_prefix", TEXT, max_length=10)


def _city_and_state_fields(entity: str) -> tuple[ColumnSpec, ColumnSpec]:
    return ColumnSpec(f"{entity}_city", TEXT, max_length=50), ColumnSpec(
        f"{entity}_state", TEXT, max_length=2
    )


CATEGORY_TRANSLATION = TableSpec(
    "category_translation",
    key=("product_category_name",),
    fields=(
        ColumnSpec("product_category_name", TEXT, max_length=50),
        ColumnSpec("product_category_name_english", TEXT, max_length=50),
    ),
)

CUSTOMERS = TableSpec(
    "customers",
    key=("customer_id",),
    fields=(
        _id("customer_id"),
        _id("customer_unique_id"),
        _zip_code_field("customer"),
        *_city_and_state_fields("customer"),
    ),
)

SELLERS = TableSpec(
    "sellers",
    key=("seller_id",),
    fields=(
        _id("seller_id"),
        _zip_code_field("seller"),
        *_city_and_state_fields("seller"),
    ),
)

GEOLOCATION = TableSpec(
    "geolocation",
    key=(),
    fields=(
        _zip_code_field("geolocation"),
        ColumnSpec("geolocation_lat", DEGREES),
        ColumnSpec("geolocation_lng", DEGREES),
        *_city_and_state_fields("geolocation"),
    ),
)

PRODUCTS = TableSpec(
    "products",
    key=("product_id",),
    fields=(
        _id("product_id"),
        ColumnSpec(
            "product_category_name",
            TEXT,
            required=False,
            max_length=50,
            trimmed=True,
            parent="category_translation",
            on_delete=OnDelete.SET_NULL,
        ),
        _optional_field("product_name_lenght", INT),
        _optional_field("product_description_lenght", INT),
        _optional_field("product_photos_qty", INT),
        _optional_field("product_weight_g", INT),
        _optional_field("product_length_cm", INT),
        _optional_field("product_height_cm", INT),
        _optional_field("product_width_cm", INT),
    ),
)

SHOP_ORDERS = TableSpec(
    "shop_orders",
    key=("order_id",),
    fields=(
        _id("order_id"),
        _id("customer_id", parent="customers"),
        ColumnSpec("order_status", TEXT, allowed=ORDER_STATUSES, default="created"),
        ColumnSpec("order_purchase_timestamp", TIME),
        _optional_field("order_approved_at", TIME),
        _optional_field("order_delivered_carrier_date", TIME),
        _optional_field("order_delivered_customer_date", TIME),
        ColumnSpec("order_estimated_delivery_date", TIME),
    ),
)

ORDER_ITEMS = TableSpec(
    "order_items",
    key=("order_id", "order_item_id"),
    fields=(
        _id("order_id", parent="shop_orders", on_delete=OnDelete.CASCADE),
        ColumnSpec("order_item_id", INT),
        _id("product_id", parent="products"),
        _id("seller_id", parent="sellers"),
        ColumnSpec("shipping_limit_date", TIME),
        ColumnSpec("price", MONEY, minimum=0),
        ColumnSpec("freight_value", MONEY, minimum=0),
    ),
)

# Payments are retained even when their order is unknown or deleted, so they have no foreign key constraint.
ORDER_PAYMENTS = TableSpec(
    "order_payments",
    key=("order_id", "payment_sequential"),
    fields=(
        _id("order_id"),
        ColumnSpec("payment_sequential", INT),
        ColumnSpec("payment_type", TEXT, max_length=20),
        ColumnSpec("payment_installments", INT, minimum=1, default=1),
        ColumnSpec("payment_value", MONEY, minimum=0),
    ),
)

ORDER_REVIEWS = TableSpec(
    "order_reviews",
    key=("review_id",),
    fields=(
        _id("review_id"),
        _id("order_id", parent="shop_orders", on_delete=OnDelete.CASCADE),
        ColumnSpec("review_score", INT, minimum=1, maximum=5),
        ColumnSpec(
            "review_comment_title", TEXT, required=False, max_length=255, trimmed=True
        ),
        ColumnSpec("review_comment_message", TEXT, required=False, trimmed=True),
        ColumnSpec("review_creation_date", TIME),
        _optional_field("review_answer_timestamp", TIME),
    ),
)

INVENTORY = TableSpec(
    "inventory",
    key=("product_id",),
    fields=(
        _id("product_id", parent="products", on_delete=OnDelete.CASCADE),
        ColumnSpec("stock_qty", INT, minimum=0, default=100),
        ColumnSpec("safety_stock", INT, minimum=0, default=20),
        _optional_field("last_updated", TIME),
    ),
)

STOCK_REQUESTS = TableSpec(
    "stock_requests",
    key=("request_id",),
    fields=(
        ColumnSpec("request_id", LONG),
        ColumnSpec("requested_at", TIME),
        ColumnSpec("received_at", TIME),
        ColumnSpec("request_type", TEXT),
        _optional_field("product_id", TEXT),
        _optional_field("product_id_list", TEXT),
        _optional_field("quantity", INT),
        _optional_field("customer_id", TEXT),
        _optional_field("seller_id", TEXT),
        _optional_field("price", MONEY),
        _optional_field("freight_value", MONEY),
        _optional_field("reason", TEXT),
    ),
)

CSV_RECORDS = TableSpec(
    "csv_records",
    key=("record_id",),
    fields=(
        ColumnSpec("record_id", LONG),
        ColumnSpec("file_name", TEXT),
        ColumnSpec("target_table", TEXT),
        ColumnSpec("received_at", TIME),
        ColumnSpec("record_no", INT),
        _optional_field("record_text", TEXT),
    ),
)

STOCK_COUNTS = TableSpec(
    "stock_counts",
    key=("count_id",),
    fields=(
        ColumnSpec("count_id", LONG),
        _optional_field("product_id", TEXT),
        ColumnSpec("counted_at", TIME),
        _optional_field("counted_qty", INT),
    ),
)

DEPOTS = TableSpec(
    "depots",
    key=("depot_id",),
    fields=(
        ColumnSpec("depot_id", LONG),
        _optional_field("depot_state", TEXT),
        _optional_field("capacity", INT),
    ),
)

CARRIER_LEGS = TableSpec(
    "carrier_legs",
    key=("leg_id",),
    fields=(
        ColumnSpec("leg_id", LONG),
        _optional_field("carrier", TEXT),
        ColumnSpec("from_depot_id", LONG),
        ColumnSpec("to_depot_id", LONG),
        _optional_field("transit_days", INT),
        _optional_field("capacity", INT),
    ),
)

# The next two tables are written by the inventory ledger. Only columns with constraints are declared.
INVENTORY_LOG = TableSpec(
    "inventory_log",
    key=("product_id", "entry_no"),
    fields=(
        _id("product_id", parent="products", on_delete=OnDelete.CASCADE),
        ColumnSpec("entry_no", LONG),
        ColumnSpec("change_type", TEXT, allowed=CHANGE_TYPES),
        ColumnSpec("change_qty", LONG),
        ColumnSpec("old_stock", LONG),
        ColumnSpec("new_stock", LONG),
    ),
)

PRODUCT_ALERTS = TableSpec(
    "product_alerts",
    key=("alert_id",),
    fields=(
        ColumnSpec("alert_id", LONG),
        _id("product_id", parent="products", on_delete=OnDelete.CASCADE),
        ColumnSpec("alert_type", TEXT, allowed=ALERT_TYPES),
        ColumnSpec("alert_msg", TEXT),
        ColumnSpec("is_resolved", BooleanType()),
    ),
)

# Foreign keys only reference earlier tiers, so the tables within a tier can be loaded in parallel.
LOAD_TIERS = (
    (CATEGORY_TRANSLATION, CUSTOMERS, SELLERS, GEOLOCATION, ORDER_PAYMENTS),
    (PRODUCTS, SHOP_ORDERS),
    (ORDER_ITEMS, ORDER_REVIEWS),
)
SOURCE_TABLES = tuple(table for tier in LOAD_TIERS for table in tier)
TABLES = {
    table.name: table
    for table in (
        *SOURCE_TABLES,
        INVENTORY,
        STOCK_REQUESTS,
        CSV_RECORDS,
        STOCK_COUNTS,
        DEPOTS,
        CARRIER_LEGS,
    )
}
LEDGER_TABLES = (INVENTORY_LOG, PRODUCT_ALERTS)
