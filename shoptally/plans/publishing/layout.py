"""Cluster tables by their common filter columns, using data skipping in place of indexes.

Parquet stores min/max statistics for each row group. Once a table is sorted, a filter on a date
range, a tenant or undelivered events skips most of its files. The rewrite also compacts the many
small directories created by appends and upserts, so run it regularly on streaming targets.
"""

from pyspark.sql import DataFrame, SparkSession

from shoptally.operators.groups import rebalance_for_write, union_all
from shoptally.sources.changes import Replace
from shoptally.sources.shop import Shop

# Each sort order ends with the table's key, so that even skewed values span multiple files.
SORT_ORDERS = {
    "shop_customer": ("tenant_id", "customer_id"),
    "product": ("tenant_id", "sku", "product_id"),
    "sales_order": ("tenant_id", "order_date", "order_id"),
    "order_item": ("order_id", "order_item_id"),
    "payment": ("order_id", "payment_id"),
    "stock_movement": ("occurred_at", "movement_id"),
    "outbox_event": ("processed_at", "occurred_at", "event_id"),
    "order_status_history": ("order_id", "changed_at", "history_id"),
    "audit_event": ("entity_name", "entity_id", "changed_at", "audit_id"),
    "daily_sales_snapshot": ("snapshot_date", "tenant_id"),
}


def cluster_rows(df: DataFrame, table: str) -> DataFrame:
    """Range-partition and sort by the table's sort order, or just rebalance if it has none."""
    if sort_cols := SORT_ORDERS.get(table):
        return df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    return rebalance_for_write(df)


def run_cluster_tables(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Cluster the large tables for data skipping, compact small files, and return row counts."""
    shop = Shop(spark, data_dir).branch(target)
    tables = sorted(
        {*shop.scattered_tables, *(table for table in SORT_ORDERS if table in shop)}
    )
    shop.publish({table: Replace(cluster_rows(shop[table], table)) for table in tables})
    return union_all(
        shop[table].selectExpr(f"'{table}' AS table_name", "count(*) AS row_count")
        for table in tables
    )
