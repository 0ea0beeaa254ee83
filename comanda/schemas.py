"""Declared schemas, enums, length limits and defaults of the point-of-sale tables.

Every table is read under an explicit schema so that a file with drifting
types fails loudly instead of being inferred differently from run to run.
Money is ``decimal(10,2)``; timestamps are instants (``timestamp``) and all
jobs run with the session time zone set to UTC.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)
SUM_MONEY = T.DecimalType(20, 2)


_SIMPLE = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "string": T.StringType(),
    "boolean": T.BooleanType(),
    "timestamp": T.TimestampType(),
    "date": T.DateType(),
    "decimal(10,2)": MONEY,
    "decimal(20,2)": SUM_MONEY,
    "map<string,string>": T.MapType(T.StringType(), T.StringType()),
    "array<struct<product_id:bigint,quantity:int,notes:string>>": T.ArrayType(
        T.StructType(
            [
                T.StructField("product_id", T.LongType()),
                T.StructField("quantity", T.IntegerType()),
                T.StructField("notes", T.StringType()),
            ]
        )
    ),
}


def _schema(columns: str) -> T.StructType:
    """A schema from ``"name type, name type, ..."`` using the types above."""
    fields = []
    for part in columns.replace("decimal(10,2)", "decimal(10;2)").replace("decimal(20,2)", "decimal(20;2)").split(", "):
        name, type_name = part.strip().split(" ", 1)
        fields.append(T.StructField(name, _SIMPLE[type_name.replace(";", ",")], True))
    return T.StructType(fields)


CATEGORIES = _schema(
    "id bigint, name string, display_name string, description string, color string, "
    "icon string, is_active boolean, sort_order int, created_at timestamp, updated_at timestamp"
)

PRODUCTS = _schema(
    "id bigint, id_key string, name string, description string, price decimal(10,2), "
    "cost decimal(10,2), image_url string, sku string, category_id bigint, is_available boolean, "
    "is_active boolean, preparation_time int, sort_order int, stock int, min_stock int, "
    "created_at timestamp, updated_at timestamp"
)

TABLES = _schema(
    "id bigint, number string, name string, capacity int, status string, section string, "
    "is_active boolean, created_at timestamp, updated_at timestamp"
)

# The raw staff export carries a credential hash; it is dropped on ingest and
# never written anywhere.
STAFF_RAW = _schema(
    "id bigint, name string, pin_hash string, role string, is_active boolean, "
    "created_at timestamp, updated_at timestamp"
)
STAFF = _schema(
    "id bigint, name string, role string, is_active boolean, created_at timestamp, updated_at timestamp"
)

ORDERS = _schema(
    "id bigint, order_number string, table_id bigint, customer_name string, customer_count int, "
    "type string, status string, notes string, subtotal decimal(10,2), tax_amount decimal(10,2), "
    "discount_amount decimal(10,2), total decimal(10,2), opened_at timestamp, closed_at timestamp, "
    "created_at timestamp, updated_at timestamp"
)

LINES = _schema(
    "id bigint, order_id bigint, product_id bigint, product_name string, unit_price decimal(10,2), "
    "quantity int, subtotal decimal(10,2), notes string, status string, discount_amount decimal(10,2), "
    "created_at timestamp, updated_at timestamp"
)

PAYMENTS = _schema(
    "id bigint, order_id bigint, payment_number string, method string, amount_paid decimal(10,2), "
    "change_given decimal(10,2), tip_amount decimal(10,2), cash_amount decimal(10,2), "
    "card_amount decimal(10,2), transfer_amount decimal(10,2), status string, reference string, "
    "notes string, paid_at timestamp, created_at timestamp, updated_at timestamp"
)

DAILY_SUMMARIES = _schema(
    "date date, total_revenue decimal(20,2), total_transactions bigint, avg_ticket decimal(10,2), "
    "cash_total decimal(20,2), card_total decimal(20,2), transfer_total decimal(20,2), notes string"
)

ORDER_REQUESTS = _schema(
    "seq bigint, ts timestamp, table_id bigint, customer_name string, customer_count int, "
    "type string, notes string, items array<struct<product_id:bigint,quantity:int,notes:string>>"
)
LINE_REQUESTS = _schema(
    "seq bigint, ts timestamp, kind string, order_id bigint, item_id bigint, product_id bigint, "
    "quantity int, notes string, status string"
)
STATUS_REQUESTS = _schema(
    "seq bigint, ts timestamp, target string, target_id bigint, status string"
)
PAYMENT_REQUESTS = _schema(
    "seq bigint, ts timestamp, kind string, order_id bigint, payment_id bigint, method string, "
    "amount_paid decimal(10,2), tip_amount decimal(10,2), cash_amount decimal(10,2), "
    "card_amount decimal(10,2), transfer_amount decimal(10,2), reference string, notes string"
)
PATCH_REQUESTS = _schema(
    "seq bigint, ts timestamp, target string, kind string, target_id bigint, "
    "changes map<string,string>"
)

LINE_STATUS_CHANGES = _schema("id bigint, line_id bigint, status string, changed_at timestamp")
OPENING_HOURS = _schema("id bigint, opens_at timestamp, closes_at timestamp")
STAFF_SHIFTS = _schema("id bigint, staff_id bigint, starts_at timestamp, ends_at timestamp")
CREATED_BY = _schema("id bigint, order_id bigint, payment_id bigint, staff_id bigint")

# Physical table name -> declared schema.
RAW_SCHEMAS: dict[str, T.StructType] = {
    "menu_categories": CATEGORIES,
    "menu_products": PRODUCTS,
    "dining_tables": TABLES,
    "staff_members": STAFF_RAW,
    "pos_orders": ORDERS,
    "order_lines": LINES,
    "pos_payments": PAYMENTS,
    "order_requests": ORDER_REQUESTS,
    "line_requests": LINE_REQUESTS,
    "status_requests": STATUS_REQUESTS,
    "payment_requests": PAYMENT_REQUESTS,
    "patch_requests": PATCH_REQUESTS,
    "line_status_changes": LINE_STATUS_CHANGES,
    "opening_hours": OPENING_HOURS,
    "staff_shifts": STAFF_SHIFTS,
    "created_by": CREATED_BY,
}

# Exports that hold several versions of a row: the current row of an id is the
# one with the greatest updated_at.
VERSIONED = frozenset({"pos_orders", "order_lines", "pos_payments"})

# Allowed values of the enum-like columns, in declared order.
TABLE_STATUSES = ("available", "occupied", "reserved", "cleaning")
ORDER_TYPES = ("dine_in", "takeout", "delivery")
ORDER_STATUSES = ("open", "in_progress", "ready", "delivered", "paid", "cancelled")
LIVE_ORDER_STATUSES = ("open", "in_progress", "ready", "delivered")
CLOSING_ORDER_STATUSES = ("paid", "cancelled")
LINE_STATUSES = ("pending", "preparing", "ready", "served", "cancelled")
PAYMENT_METHODS = ("cash", "card", "transfer", "mixed")
PAYMENT_STATUSES = ("pending", "completed", "refunded", "cancelled")
STAFF_ROLES = ("supervisor", "empleado")

# Maximum lengths, in characters, of the bounded text columns.
MAX_LENGTHS: dict[str, dict[str, int]] = {
    "menu_categories": {"name": 50, "display_name": 100, "color": 7, "icon": 50},
    "menu_products": {"name": 150, "id_key": 50, "sku": 50, "image_url": 500},
    "dining_tables": {"number": 10, "name": 50, "section": 50},
    "pos_orders": {"order_number": 20, "customer_name": 100},
    "order_lines": {"product_name": 150, "notes": 300},
    "pos_payments": {"payment_number": 20, "reference": 100},
    "staff_members": {"name": 100},
}

# Columns that must not be null.
NOT_NULL: dict[str, tuple[str, ...]] = {
    "menu_categories": ("name",),
    "menu_products": ("name", "price", "category_id"),
    "dining_tables": ("number",),
    "pos_orders": ("order_number",),
    "order_lines": ("order_id", "product_id", "product_name", "unit_price", "quantity", "subtotal"),
    "pos_payments": ("order_id", "payment_number", "method", "amount_paid"),
    "staff_members": ("name", "role"),
}

# Enum columns per table.
ENUMS: dict[str, dict[str, tuple[str, ...]]] = {
    "dining_tables": {"status": TABLE_STATUSES},
    "pos_orders": {"type": ORDER_TYPES, "status": ORDER_STATUSES},
    "order_lines": {"status": LINE_STATUSES},
    "pos_payments": {"method": PAYMENT_METHODS, "status": PAYMENT_STATUSES},
    "staff_members": {"role": STAFF_ROLES},
}

# Column defaults applied when a new row is created from a request.
DEFAULT_CATEGORY_COLOR = "#6366f1"
DEFAULT_TABLE_CAPACITY = 4
DEFAULT_TAX_RATE = "0.12"

# Column defaults of the declared model, used when an export lacks a column.
DEFAULTS: dict[str, dict[str, object]] = {
    "menu_categories": {"color": "#6366f1", "is_active": True, "sort_order": 0},
    "menu_products": {
        "cost": "0.00", "is_available": True, "is_active": True, "preparation_time": 0, "sort_order": 0,
    },
    "dining_tables": {"capacity": 4, "status": "available", "is_active": True},
    "staff_members": {"role": "empleado", "is_active": True},
    "pos_orders": {
        "customer_count": 1, "type": "dine_in", "status": "open", "subtotal": "0.00", "tax_amount": "0.00",
        "discount_amount": "0.00", "total": "0.00",
    },
    "order_lines": {"quantity": 1, "status": "pending", "discount_amount": "0.00"},
    "pos_payments": {
        "method": "cash", "change_given": "0.00", "tip_amount": "0.00", "cash_amount": "0.00",
        "card_amount": "0.00", "transfer_amount": "0.00", "status": "completed",
    },
}
