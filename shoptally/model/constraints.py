"""Data model constraints, declared once. Loaders enforce them and quality checks report on them."""

from collections.abc import Container, Iterable
from dataclasses import dataclass
from typing import TypeVar

from pyspark.sql import Column
from pyspark.sql.functions import expr, isnotnull

from shoptally.functions.json_text import is_json_document
from shoptally.model.tables import TABLES
from shoptally.model.vocabulary import (
    MOVEMENT_TYPES,
    ORDER_STATUSES,
    PAYMENT_METHODS,
    PENDING,
    PLAN_CODES,
    WRITE_ACTIONS,
)

# Rules involving these tables apply only when the tables exist.
OPTIONAL_TABLES = (
    "category",
    "order_status_history",
    "audit_event",
    "daily_sales_snapshot",
)


@dataclass(frozen=True)
class Rule:
    table: str

    @property
    def tables(self) -> tuple[str, ...]:
        return (self.table,)


AnyRule = TypeVar("AnyRule", bound=Rule)


@dataclass(frozen=True)
class ColumnRule(Rule):
    column: str

    @property
    def name(self) -> str:
        return f"{self.table}.{self.column}"


@dataclass(frozen=True)
class Check(ColumnRule):
    """A CHECK constraint. `condition` is the SQL that follows the column name. Nulls pass."""

    condition: str

    def is_broken(self) -> Column:
        return expr(f"NOT ({self.column} {self.condition})")


@dataclass(frozen=True)
class JsonCheck(ColumnRule):
    """Requires a text column's non-null values to be JSON objects or arrays."""

    def is_broken(self) -> Column:
        return isnotnull(self.column) & ~is_json_document(self.column)


@dataclass(frozen=True)
class TextLimit(ColumnRule):
    """The maximum length of a text column, in code points."""

    max_length: int

    def is_exceeded(self) -> Column:
        return expr(f"(length({self.column}) > {self.max_length}) IS TRUE")


@dataclass(frozen=True)
class ForeignKey(ColumnRule):
    """Requires a column's non-null values to exist in the column of the same name in `parent`."""

    parent: str

    @property
    def tables(self) -> tuple[str, ...]:
        return (self.table, self.parent)


@dataclass(frozen=True)
class UniqueKey(Rule):
    label: str
    columns: tuple[str, ...]

    @property
    def name(self) -> str:
        return f"{self.table}.{self.label}"


def should_validate(table: str, existing_tables: Container[str]) -> bool:
    return table not in OPTIONAL_TABLES or table in existing_tables


def get_applicable_rules(
    rules: Iterable[AnyRule], existing_tables: Container[str]
) -> list[AnyRule]:
    """Return the rules that don't involve an optional table missing from `existing_tables`."""
    return [
        rule
        for rule in rules
        if all(should_validate(table, existing_tables) for table in rule.tables)
    ]


def required_columns(table: str) -> list[str]:
    return [
        column
        for column in TABLES[table].columns
        if column not in OPTIONAL_COLUMNS[table]
    ]


def _sql_in_clause(values: tuple[str, ...]) -> str:
    return "IN ({})".format(", ".join(f"'{value}'" for value in values))


# Nullable columns of every stored table in the model.
OPTIONAL_COLUMNS = {
    "tenant": (),
    "shop_customer": ("document_number",),
    "category": (),
    "product": (),
    "sales_order": ("notes",),
    "order_item": (),
    "payment": ("external_reference",),
    "stock_movement": ("order_id", "reason"),
    "outbox_event": ("processed_at", "last_error"),
    "idempotency_ledger": ("resource_id",),
    "order_status_history": ("from_status", "change_id", "correlation_id", "reason"),
    "audit_event": (
        "tenant_id",
        "change_id",
        "correlation_id",
        "before_json",
        "after_json",
    ),
    "daily_sales_snapshot": (),
}
STORED_TABLES = tuple(OPTIONAL_COLUMNS)

CHECKS = (
    Check("tenant", "plan_code", _sql_in_clause(PLAN_CODES)),
    Check("product", "unit_price", "> 0"),
    Check("product", "stock_quantity", ">= 0"),
    Check("product", "reorder_level", ">= 0"),
    Check("sales_order", "status", _sql_in_clause(ORDER_STATUSES)),
    Check("sales_order", "discount_amount", ">= 0"),
    Check("order_item", "quantity", "> 0"),
    Check("order_item", "unit_price", "> 0"),
    Check("payment", "amount", "> 0"),
    Check("payment", "method", _sql_in_clause(PAYMENT_METHODS)),
    Check("stock_movement", "movement_type", _sql_in_clause(MOVEMENT_TYPES)),
    Check("stock_movement", "quantity", "> 0"),
    Check("price_change", "price", "> 0"),
    Check("outbox_event", "retry_count", ">= 0"),
    Check("idempotency_ledger", "expires_at", "> created_at"),
    Check("order_status_history", "to_status", _sql_in_clause(ORDER_STATUSES)),
    Check("audit_event", "action_type", _sql_in_clause(WRITE_ACTIONS)),
)

AUDIT_IMAGE_CHECKS = (
    JsonCheck("audit_event", "before_json"),
    JsonCheck("audit_event", "after_json"),
)
JSON_CHECKS = (JsonCheck("outbox_event", "payload"), *AUDIT_IMAGE_CHECKS)

AUDIT_ENTITY_LIMIT = TextLimit("audit_event", "entity_id", 100)
TEXT_LIMITS = (
    TextLimit("tenant", "legal_name", 160),
    TextLimit("shop_customer", "full_name", 150),
    TextLimit("shop_customer", "email", 254),
    TextLimit("shop_customer", "document_number", 20),
    TextLimit("category", "name", 100),
    TextLimit("product", "sku", 40),
    TextLimit("product", "name", 160),
    TextLimit("sales_order", "notes", 500),
    TextLimit("payment", "external_reference", 100),
    TextLimit("stock_movement", "reason", 200),
    TextLimit("outbox_event", "aggregate_type", 60),
    TextLimit("outbox_event", "aggregate_id", 100),
    TextLimit("outbox_event", "event_type", 120),
    TextLimit("outbox_event", "last_error", 1000),
    TextLimit("order_status_history", "changed_by", 128),
    TextLimit("order_status_history", "reason", 300),
    AUDIT_ENTITY_LIMIT,
    TextLimit("audit_event", "changed_by", 128),
)

# Also enforced on load, but text column profiling excludes the short-lived ledger.
LEDGER_TEXT_LIMITS = (
    TextLimit("idempotency_ledger", "operation", 80),
    TextLimit("idempotency_ledger", "resource_id", 100),
)

FOREIGN_KEYS = (
    ForeignKey("shop_customer", "tenant_id", "tenant"),
    ForeignKey("product", "tenant_id", "tenant"),
    ForeignKey("product", "category_id", "category"),
    ForeignKey("sales_order", "tenant_id", "tenant"),
    ForeignKey("sales_order", "customer_id", "shop_customer"),
    ForeignKey("order_item", "order_id", "sales_order"),
    ForeignKey("order_item", "product_id", "product"),
    ForeignKey("payment", "order_id", "sales_order"),
    ForeignKey("stock_movement", "order_id", "sales_order"),
    ForeignKey("stock_movement", "product_id", "product"),
    ForeignKey("price_change", "product_id", "product"),
    ForeignKey("outbox_event", "tenant_id", "tenant"),
    ForeignKey("idempotency_ledger", "tenant_id", "tenant"),
    ForeignKey("order_status_history", "order_id", "sales_order"),
)

# Unique constraints in addition to the primary key; at most one per table.
UNIQUE_KEYS = (
    UniqueKey("tenant", "tenant_key", ("tenant_key",)),
    UniqueKey("shop_customer", "email", ("email",)),
    UniqueKey("category", "name", ("name",)),
    UniqueKey("product", "sku", ("sku",)),
    UniqueKey("order_item", "order_product", ("order_id", "product_id")),
)

# The tenant that owns all rows written before multi-tenancy was introduced.
FIRST_TENANT_ID = 1

# Defaults for missing or null values.
DEFAULTS = {
    "tenant": {"is_active": True},
    "shop_customer": {"tenant_id": FIRST_TENANT_ID, "is_active": True},
    "product": {"tenant_id": FIRST_TENANT_ID, "stock_quantity": 0, "reorder_level": 5},
    "sales_order": {
        "tenant_id": FIRST_TENANT_ID,
        "status": PENDING,
        "discount_amount": 0,
    },
    "outbox_event": {"retry_count": 0},
}

# The column of each table that defaults to the load timestamp.
LOAD_TIME_DEFAULTS = {
    "tenant": "created_at",
    "shop_customer": "created_at",
    "sales_order": "order_date",
    "payment": "paid_at",
    "stock_movement": "occurred_at",
    "outbox_event": "occurred_at",
    "idempotency_ledger": "created_at",
}
