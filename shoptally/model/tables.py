"""Schemas and primary keys of the shop's tables and feeds."""

from dataclasses import dataclass

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BIGINT = LongType()
INT = IntegerType()
TEXT = StringType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampType()
MONEY = DecimalType(19, 4)


@dataclass(frozen=True)
class Table:
    """A table's schema and primary key. Feeds may repeat a key only in exact duplicate rows."""

    key: tuple[str, ...]
    schema: StructType

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def id_column(self) -> str:
        (column,) = self.key
        return column


def _struct_type(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def _table(*key: str, **columns: DataType) -> Table:
    """Declare a table. The primary key defaults to the first column if `key` is omitted."""
    return Table(key or (next(iter(columns)),), _struct_type(**columns))


_ORDER_FIELDS = {
    "tenant_id": BIGINT,
    "customer_id": BIGINT,
    "order_date": TIMESTAMP,
    "status": TEXT,
    "discount_amount": MONEY,
    "notes": TEXT,
}

# All order columns except the id.
ORDER_FIELDS = tuple(_ORDER_FIELDS)

TABLES = {
    "tenant": _table(
        tenant_id=BIGINT,
        tenant_key=TEXT,
        legal_name=TEXT,
        plan_code=TEXT,
        created_at=TIMESTAMP,
        is_active=BOOLEAN,
    ),
    "shop_customer": _table(
        customer_id=BIGINT,
        tenant_id=BIGINT,
        full_name=TEXT,
        email=TEXT,
        document_number=TEXT,
        created_at=TIMESTAMP,
        is_active=BOOLEAN,
    ),
    "category": _table(category_id=BIGINT, name=TEXT),
    "product": _table(
        product_id=BIGINT,
        tenant_id=BIGINT,
        category_id=BIGINT,
        sku=TEXT,
        name=TEXT,
        unit_price=MONEY,
        stock_quantity=INT,
        reorder_level=INT,
    ),
    "sales_order": _table(order_id=BIGINT, **_ORDER_FIELDS),
    "order_item": _table(
        order_item_id=BIGINT,
        order_id=BIGINT,
        product_id=BIGINT,
        quantity=INT,
        unit_price=MONEY,
    ),
    "payment": _table(
        payment_id=BIGINT,
        order_id=BIGINT,
        paid_at=TIMESTAMP,
        amount=MONEY,
        method=TEXT,
        external_reference=TEXT,
    ),
    "stock_movement": _table(
        movement_id=BIGINT,
        product_id=BIGINT,
        order_id=BIGINT,
        movement_type=TEXT,
        quantity=INT,
        occurred_at=TIMESTAMP,
        reason=TEXT,
    ),
    "idempotency_ledger": _table(
        "tenant_id",
        "idempotency_key",
        tenant_id=BIGINT,
        idempotency_key=TEXT,
        operation=TEXT,
        resource_id=TEXT,
        request_hash=TEXT,
        created_at=TIMESTAMP,
        expires_at=TIMESTAMP,
    ),
    "price_change": _table(
        change_id=BIGINT, product_id=BIGINT, price=MONEY, changed_at=TIMESTAMP
    ),
    "outbox_event": _table(
        event_id=TEXT,
        tenant_id=BIGINT,
        aggregate_type=TEXT,
        aggregate_id=TEXT,
        event_type=TEXT,
        payload=TEXT,
        occurred_at=TIMESTAMP,
        processed_at=TIMESTAMP,
        retry_count=INT,
        last_error=TEXT,
    ),
    "order_command": _table(
        command_id=BIGINT,
        requested_at=TIMESTAMP,
        operation=TEXT,
        session_tenant_id=BIGINT,
        tenant_id=BIGINT,
        customer_id=BIGINT,
        order_lines=ArrayType(_struct_type(product_id=BIGINT, quantity=INT)),
        discount_amount=MONEY,
        idempotency_key=TEXT,
        request_hash=TEXT,
        order_id=BIGINT,
        amount=MONEY,
        method=TEXT,
        external_reference=TEXT,
        reason=TEXT,
    ),
    "order_change": _table(
        change_id=BIGINT,
        order_id=BIGINT,
        changed_at=TIMESTAMP,
        is_deleted=BOOLEAN,
        **_ORDER_FIELDS,
        actor=TEXT,
        login_name=TEXT,
    ),
    # The tables below are maintained by the jobs. History and audit rows have a change_id if
    # they come from the change feed, and a correlation_id if they come from a command.
    "order_status_history": _table(
        history_id=BIGINT,
        order_id=BIGINT,
        from_status=TEXT,
        to_status=TEXT,
        changed_at=TIMESTAMP,
        changed_by=TEXT,
        change_id=BIGINT,
        correlation_id=TEXT,
        reason=TEXT,
    ),
    "audit_event": _table(
        audit_id=BIGINT,
        tenant_id=BIGINT,
        entity_name=TEXT,
        entity_id=TEXT,
        action_type=TEXT,
        changed_at=TIMESTAMP,
        changed_by=TEXT,
        change_id=BIGINT,
        correlation_id=TEXT,
        before_json=TEXT,
        after_json=TEXT,
    ),
    "command_log": _table(
        command_id=BIGINT,
        requested_at=TIMESTAMP,
        operation=TEXT,
        tenant_id=BIGINT,
        customer_id=BIGINT,
        order_id=BIGINT,
        outcome=TEXT,
        accepted=BOOLEAN,
        order_total=MONEY,
        due=MONEY,
        paid_after=MONEY,
        from_status=TEXT,
        units_returned=BIGINT,
    ),
    "daily_sales_snapshot": _table(
        "snapshot_date",
        "tenant_id",
        snapshot_date=DATE,
        tenant_id=BIGINT,
        gross_revenue=MONEY,
        discount_amount=MONEY,
        net_revenue=MONEY,
        orders=BIGINT,
        customers=BIGINT,
        units=BIGINT,
        loaded_at=TIMESTAMP,
    ),
}

# Table of archived stock movement totals per product.
ARCHIVED_STOCK = "archived_stock"


def archive_table_name(table: str) -> str:
    """Return the name of the table that archives rows of `table` after their retention period."""
    return f"{table}_archive"
