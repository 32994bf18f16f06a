"""Daily sales from a stream of orders."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from shoptally.functions.commerce import is_finalised
from shoptally.plans.publishing.snapshot import (
    SNAPSHOT,
    SNAPSHOT_KEY,
    filter_orders_by_snapshot_keys,
    get_snapshot_keys,
    build_snapshot_rows,
)
from shoptally.plans.reports.sales import daily_sales, order_totals, order_totals_of_few
from shoptally.sources.changes import Append, Upsert
from shoptally.sources.scratch import materialize
from shoptally.sources.shop import Shop
from shoptally.streaming.runner import DEFAULT_TRIGGER, TriggerConfig, StreamJob

COUNTED_SALES = "counted_sale"


def count_sales(shop: Shop, orders: DataFrame) -> None:
    """Add a batch's sales to the snapshot.

    Distinct buyer counts are not additive, so each counted sale is stored as one narrow row, and
    the days affected by the batch are re-aggregated from those rows.
    """
    is_first_batch = COUNTED_SALES not in shop
    items = shop.with_archive("order_item")
    if is_first_batch:
        sales = order_totals(orders, items)
    else:
        new_orders = materialize(
            shop.unseen(orders, ["order_id"], COUNTED_SALES, dated_by="order_date")
        )
        sales = order_totals_of_few(new_orders, items)
    with shop.one_edition():
        shop.publish({COUNTED_SALES: Append(sales)})
        affected_sales = shop[COUNTED_SALES]
        if not is_first_batch:
            affected_sales = filter_orders_by_snapshot_keys(
                affected_sales, get_snapshot_keys(shop.last_written(COUNTED_SALES))
            )
        snapshot_rows = build_snapshot_rows(
            daily_sales(affected_sales), datetime.now(UTC)
        )
        shop.publish({SNAPSHOT: Upsert(snapshot_rows, SNAPSHOT_KEY)})


def run_stream_daily_sales(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    pace: TriggerConfig = DEFAULT_TRIGGER,
) -> DataFrame:
    """Maintain the daily sales snapshot from a stream of orders, including backdated ones."""
    job = StreamJob(spark, data_dir, target, pace)
    finalised = job.feed("sales_order").filter(is_finalised()).drop("notes")
    return (
        job.start("daily_sales", finalised, count_sales)
        .finish()[SNAPSHOT]
        .drop("loaded_at")
    )
