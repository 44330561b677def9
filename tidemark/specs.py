"""Table specifications: schema, key, required columns, lengths, checks, parents.

A :class:`TableSpec` is the declarative contract of one source table.  The
operators take a spec instead of hard-coding the marketplace model, so the
nine tables below are just one configuration of them.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (DecimalType, DoubleType, IntegerType, LongType, ShortType,
                               StringType, StructField, StructType,
                               TimestampNTZType)

MONEY = DecimalType(10, 2)
TS = TimestampNTZType()
STR = StringType()
INT = IntegerType()


@dataclass(frozen=True)
class ForeignKey:
    """``columns`` of the child refer to ``parent_columns`` of ``parent``."""
    columns: tuple[str, ...]
    parent: str
    parent_columns: tuple[str, ...]

    @property
    def name(self) -> str:
        return ",".join(self.columns)


@dataclass(frozen=True)
class TableSpec:
    name: str
    schema: StructType
    key: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    lengths: dict[str, int] = field(default_factory=dict)
    checks: dict[str, str] = field(default_factory=dict)  # rule name -> SQL predicate
    foreign_keys: tuple[ForeignKey, ...] = ()
    cursor: str | None = "updated_at"

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    def type_of(self, column: str):
        return self.schema[column].dataType

    def check_columns(self) -> dict[str, Column]:
        return {name: F.expr(sql) for name, sql in self.checks.items()}


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


ORDER_COLUMNS = (
    "order_id", "customer_id", "order_status", "order_purchase_timestamp",
    "order_approved_at", "order_delivered_carrier_date",
    "order_delivered_customer_date", "order_estimated_delivery_date", "updated_at",
)

# Local business times of an order (the cursor is stamped by the database).
ORDER_BUSINESS_TIMES = (
    "order_purchase_timestamp", "order_approved_at", "order_delivered_carrier_date",
    "order_delivered_customer_date", "order_estimated_delivery_date",
)

HISTORY_COLUMNS = ("_load_id", "_load_time", "_row_id")

CUSTOMERS = TableSpec(
    name="customers",
    schema=_schema(("customer_id", STR), ("customer_unique_id", STR),
                   ("customer_zip_code_prefix", INT), ("customer_city", STR),
                   ("customer_state", STR), ("updated_at", TS)),
    key=("customer_id",),
    required=("customer_id", "customer_unique_id", "customer_zip_code_prefix",
              "customer_city", "customer_state", "updated_at"),
    lengths={"customer_state": 2},
)

SELLERS = TableSpec(
    name="sellers",
    schema=_schema(("seller_id", STR), ("seller_zip_code_prefix", INT),
                   ("seller_city", STR), ("seller_state", STR), ("updated_at", TS)),
    key=("seller_id",),
    required=("seller_id", "seller_zip_code_prefix", "seller_city", "seller_state",
              "updated_at"),
    lengths={"seller_state": 2},
)

PRODUCTS = TableSpec(
    name="products",
    schema=_schema(("product_id", STR), ("product_category_name", STR),
                   ("product_name_lenght", INT), ("product_description_lenght", INT),
                   ("product_photos_qty", INT), ("product_weight_g", INT),
                   ("product_length_cm", INT), ("product_height_cm", INT),
                   ("product_width_cm", INT), ("updated_at", TS)),
    key=("product_id",),
    required=("product_id", "updated_at"),
)

GEOLOCATION = TableSpec(
    name="geolocation",
    schema=_schema(("geolocation_zip_code_prefix", INT), ("geolocation_lat", DoubleType()),
                   ("geolocation_lng", DoubleType()), ("geolocation_city", STR),
                   ("geolocation_state", STR)),
    key=(),
    required=("geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng",
              "geolocation_city", "geolocation_state"),
    lengths={"geolocation_state": 2},
    cursor=None,
)

CATEGORY_TRANSLATION = TableSpec(
    name="category_translation",
    schema=_schema(("product_category_name", STR), ("product_category_name_english", STR),
                   ("updated_at", TS)),
    key=("product_category_name",),
    required=("product_category_name", "product_category_name_english", "updated_at"),
)

SHOP_ORDERS = TableSpec(
    name="shop_orders",
    schema=_schema(("order_id", STR), ("customer_id", STR), ("order_status", STR),
                   ("order_purchase_timestamp", TS), ("order_approved_at", TS),
                   ("order_delivered_carrier_date", TS),
                   ("order_delivered_customer_date", TS),
                   ("order_estimated_delivery_date", TS), ("updated_at", TS)),
    key=("order_id",),
    required=("order_id", "customer_id", "order_status", "order_purchase_timestamp",
              "updated_at"),
    lengths={"order_status": 20},
    foreign_keys=(ForeignKey(("customer_id",), "customers", ("customer_id",)),),
)

ORDER_ITEMS = TableSpec(
    name="order_items",
    schema=_schema(("order_id", STR), ("order_item_id", INT), ("product_id", STR),
                   ("seller_id", STR), ("shipping_limit_date", TS), ("price", MONEY),
                   ("freight_value", MONEY), ("updated_at", TS)),
    key=("order_id", "order_item_id"),
    required=("order_id", "order_item_id", "shipping_limit_date", "price",
              "freight_value", "updated_at"),
    foreign_keys=(ForeignKey(("order_id",), "shop_orders", ("order_id",)),
                  ForeignKey(("product_id",), "products", ("product_id",)),
                  ForeignKey(("seller_id",), "sellers", ("seller_id",))),
)

ORDER_PAYMENTS = TableSpec(
    name="order_payments",
    schema=_schema(("order_id", STR), ("payment_sequential", INT), ("payment_type", STR),
                   ("payment_installments", INT), ("payment_value", MONEY),
                   ("updated_at", TS)),
    key=("order_id", "payment_sequential"),
    required=("order_id", "payment_sequential", "payment_type", "payment_installments",
              "payment_value", "updated_at"),
    lengths={"payment_type": 20},
    foreign_keys=(ForeignKey(("order_id",), "shop_orders", ("order_id",)),),
)

ORDER_REVIEWS = TableSpec(
    name="order_reviews",
    schema=_schema(("review_id", STR), ("order_id", STR), ("review_score", ShortType()),
                   ("review_comment_title", STR), ("review_comment_message", STR),
                   ("review_creation_date", TS), ("review_answer_timestamp", TS),
                   ("updated_at", TS)),
    key=("review_id", "order_id"),
    required=("review_id", "order_id", "updated_at"),
    checks={"review_score": "review_score BETWEEN 1 AND 5"},
    foreign_keys=(ForeignKey(("order_id",), "shop_orders", ("order_id",)),),
)

ORDER_HISTORY = TableSpec(
    name="order_history",
    schema=_schema(*[(c, SHOP_ORDERS.type_of(c)) for c in ORDER_COLUMNS],
                   ("_load_id", STR), ("_load_time", TS), ("_row_id", STR)),
    key=(),
)

# The source's log of committed changes to shop_orders, deletions included.
ORDER_CHANGES = TableSpec(
    name="order_changes",
    schema=_schema(("change_seq", LongType()), ("change_type", STR), ("committed_at", TS),
                   *[(c, SHOP_ORDERS.type_of(c)) for c in ORDER_COLUMNS]),
    key=("change_seq",),
)

ORDER_STATUS_UPDATES = TableSpec(
    name="order_status_updates",
    schema=_schema(("order_id", STR), ("order_status", STR),
                   ("order_delivered_customer_date", TS), ("requested_at", TS)),
    cursor=None,
)

# The nine tables of the source system, parents before children.
SOURCE_TABLES: dict[str, TableSpec] = {s.name: s for s in (
    CUSTOMERS, SELLERS, PRODUCTS, GEOLOCATION, CATEGORY_TRANSLATION,
    SHOP_ORDERS, ORDER_ITEMS, ORDER_PAYMENTS, ORDER_REVIEWS)}

ALL_TABLES: dict[str, TableSpec] = {**SOURCE_TABLES, ORDER_HISTORY.name: ORDER_HISTORY,
                                    ORDER_CHANGES.name: ORDER_CHANGES,
                                    ORDER_STATUS_UPDATES.name: ORDER_STATUS_UPDATES}
