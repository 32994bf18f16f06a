"""Write and read exports without Spark. All rows written by the tests are synthetic."""

import os
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from shoptally.model.tables import TABLES

EXPORT_TIME = datetime(2026, 8, 31, tzinfo=UTC)

_ORDER_DEFAULTS = {
    "tenant_id": 1,
    "customer_id": 1,
    "order_date": EXPORT_TIME - timedelta(days=10),
    "status": "PAID",
    "discount_amount": 0,
}

# Defaults for each export table, used when a test omits a required column.
DEFAULT_VALUES = {
    "tenant": {
        "tenant_key": "key",
        "legal_name": "Shop",
        "plan_code": "PRO",
        "created_at": EXPORT_TIME,
        "is_active": True,
    },
    "shop_customer": {
        "tenant_id": 1,
        "full_name": "Customer",
        "created_at": EXPORT_TIME,
        "is_active": True,
    },
    "category": {},
    "product": {
        "tenant_id": 1,
        "category_id": 1,
        "sku": "SKU",
        "name": "Product",
        "unit_price": 10,
        "stock_quantity": 10,
        "reorder_level": 2,
    },
    "sales_order": _ORDER_DEFAULTS,
    "order_item": {"order_id": 1, "product_id": 1, "quantity": 1, "unit_price": 100},
    "payment": {"order_id": 1, "paid_at": EXPORT_TIME, "amount": 100, "method": "PIX"},
    "stock_movement": {
        "product_id": 1,
        "movement_type": "IN",
        "quantity": 1,
        "occurred_at": EXPORT_TIME,
    },
    "idempotency_ledger": {
        "tenant_id": 1,
        "operation": "CREATE_ORDER",
        "request_hash": "hash",
        "created_at": EXPORT_TIME,
        "expires_at": EXPORT_TIME + timedelta(days=1),
    },
    "price_change": {"product_id": 1, "changed_at": EXPORT_TIME},
    "outbox_event": {
        "tenant_id": 1,
        "aggregate_type": "Order",
        "aggregate_id": "1",
        "event_type": "OrderCreated",
        "payload": "{}",
        "occurred_at": EXPORT_TIME,
        "retry_count": 0,
    },
    "order_command": {
        "requested_at": EXPORT_TIME,
        "session_tenant_id": 1,
        "tenant_id": 1,
    },
    "order_change": _ORDER_DEFAULTS
    | {
        "order_id": 1,
        "changed_at": EXPORT_TIME,
        "is_deleted": False,
        "login_name": "app",
    },
}
REQUIRED_TABLES = DEFAULT_VALUES.keys() - {"category"}


def after_export(**delay: float) -> datetime:
    return EXPORT_TIME + timedelta(**delay)


def make_order_request(
    key: str | None, *lines: tuple[int | None, int | None], **columns
) -> dict:
    return {
        "operation": "CREATE_ORDER",
        "customer_id": 1,
        "idempotency_key": key,
        "request_hash": "hash",
        "order_lines": [
            {"product_id": product_id, "quantity": quantity}
            for product_id, quantity in lines
        ],
    } | columns


def make_payment_request(order_id: int | None, amount: float | None, **columns) -> dict:
    request = {"operation": "REGISTER_PAYMENT", "order_id": order_id, "amount": amount}
    return request | {"method": "CARD"} | columns


def make_cancel_request(order_id: int | None, **columns) -> dict:
    return {"operation": "CANCEL_ORDER", "order_id": order_id} | columns


def add_file(export_dir: Path | str, table: str, rows: list[dict]) -> None:
    """Append a Parquet part file to a table. A missing id defaults to the row number in the file."""
    schema = to_arrow_schema(TABLES[table].schema)
    id_field = schema.field(0)
    id_type = str if pa.types.is_string(id_field.type) else int
    decimal_columns = [
        field.name for field in schema if pa.types.is_decimal(field.type)
    ]
    records = []
    for row_number, row in enumerate(rows, 1):
        row = {id_field.name: id_type(row_number)} | DEFAULT_VALUES[table] | row
        decimal_values = {
            name: Decimal(str(row[name]))
            for name in decimal_columns
            if row.get(name) is not None
        }
        records.append(row | decimal_values)
    table_dir = Path(export_dir) / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_number = len(list(table_dir.iterdir()))
    path = table_dir / f"part-{part_number}.parquet"
    # Write to a hidden temp file, which running streams ignore, so they never read a partial file.
    temp_path = table_dir / ".draft"
    pq.write_table(pa.Table.from_pylist(records, schema), temp_path)
    os.utime(temp_path, (after_export(seconds=part_number).timestamp(),) * 2)
    temp_path.rename(path)


def write_export(export_dir: Path, **tables: list[dict]) -> str:
    """Write a complete export. Required tables that aren't provided are written empty."""
    for table in {*REQUIRED_TABLES, *tables}:
        add_file(export_dir, table, tables.get(table, []))
    return str(export_dir)


def read_rows(export_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{export_dir}/{table}.parquet").to_pylist()


def copy_export(source_dir: str, target_dir: Path, **overrides: list[dict]) -> str:
    tables = {table: read_rows(source_dir, table) for table in REQUIRED_TABLES}
    return write_export(target_dir, **tables | overrides)
