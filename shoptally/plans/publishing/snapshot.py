"""Load and incrementally refresh the daily sales snapshot, writing only the affected rows."""

from collections.abc import Callable
from datetime import UTC, date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit, struct, unix_date

from shoptally.errors import ErrorCode, ShopError
from shoptally.functions.commerce import is_finalised, write_action
from shoptally.functions.dates import timestamp_literal, is_within, utc_date
from shoptally.model.tables import TABLES, archive_table_name
from shoptally.model.vocabulary import DELETE
from shoptally.operators.groups import lookup_join, union_all
from shoptally.operators.narrowing import covering_ranges
from shoptally.plans.history.orders import get_latest_changes, merge_changes
from shoptally.plans.reports.sales import daily_sales, order_totals, order_totals_of_few
from shoptally.settings import DEFAULT_AS_OF
from shoptally.sources.changes import Replace, Upsert
from shoptally.sources.scratch import materialize
from shoptally.sources.shop import Shop, ShopWithArchive, conform_to_schema

SNAPSHOT = "daily_sales_snapshot"
SNAPSHOT_KEY = list(TABLES[SNAPSHOT].key)
MEASURES = [
    "gross_revenue",
    "discount_amount",
    "net_revenue",
    "orders",
    "customers",
    "units",
]

# Computes `order_totals` for a materialized DataFrame of finalised orders.
OrderTotalsFn = Callable[[DataFrame], DataFrame]

# By default, a refresh covers the two months before DEFAULT_AS_OF and runs a week later.
DEFAULT_FIRST_DATE = date(2026, 7, 1)
DEFAULT_LAST_DATE = date(2026, 8, 30)
DEFAULT_REFRESH_TIME = datetime(2026, 9, 7, tzinfo=UTC)


def build_snapshot_rows(days: DataFrame, loaded_at: datetime) -> DataFrame:
    return conform_to_schema(
        days.withColumn("loaded_at", timestamp_literal(loaded_at)), SNAPSHOT
    )


def ensure_snapshot(
    shop: Shop, loaded_at: datetime, live_daily_sales: DataFrame | None = None
) -> None:
    """Run a full load of the snapshot from the shop's orders if it does not exist yet.

    `live_daily_sales` is the optional precomputed `daily_sales` of the non-archived orders.
    If there is no archive, it is reused to avoid aggregating all order lines again.
    """
    if SNAPSHOT in shop:
        return
    daily_totals = live_daily_sales
    if daily_totals is None or archive_table_name("sales_order") in shop:
        sales = order_totals(
            shop.with_archive("sales_order"), shop.with_archive("order_item")
        )
        daily_totals = daily_sales(sales)
    shop.publish({SNAPSHOT: Replace(build_snapshot_rows(daily_totals, loaded_at))})


def check_date_range(first_date: date, last_date: date) -> None:
    if first_date > last_date:
        raise ShopError(ErrorCode.BAD_DATE_RANGE, f"{first_date} is after {last_date}")


def refresh_date_range(
    shop: Shop,
    orders: DataFrame,
    first_date: date,
    last_date: date,
    loaded_at: datetime,
    tenant_id: int | None = None,
) -> None:
    """Reload an inclusive date range from `orders` in a single upsert, for one or all tenants."""
    check_date_range(first_date, last_date)
    in_scope = lit(True) if tenant_id is None else col("tenant_id") == tenant_id
    in_range = is_within("order_date", first_date, last_date + timedelta(days=1))
    recomputed = materialize(
        _compute_daily_sales(
            orders.filter(in_scope & in_range), _make_order_totals_fn(shop)
        )
    )
    existing = shop[SNAPSHOT].filter(
        in_scope & col("snapshot_date").between(first_date, last_date)
    )
    to_delete = existing.join(recomputed, SNAPSHOT_KEY, "left_anti")
    shop.publish(
        {
            SNAPSHOT: Upsert(
                build_snapshot_rows(recomputed, loaded_at), SNAPSHOT_KEY, to_delete
            )
        }
    )


def get_snapshot_keys(orders: DataFrame) -> DataFrame:
    """Return the distinct (date, tenant) keys of `orders` as a materialized DataFrame."""
    dated_orders = orders.withColumn("snapshot_date", utc_date("order_date"))
    return materialize(dated_orders.select(SNAPSHOT_KEY).distinct())


def filter_orders_by_snapshot_keys(orders: DataFrame, days: DataFrame) -> DataFrame:
    """Filter orders to the snapshot keys in `days`. Date predicates enable file skipping."""
    date_filter = lit(False)
    for first, last in covering_ranges(days, unix_date("snapshot_date")):
        start, end = (
            date(1970, 1, 1) + timedelta(days=day) for day in (first, last + 1)
        )
        date_filter |= is_within("order_date", start, end)
    dated_orders = orders.filter(date_filter).withColumn(
        "snapshot_date", utc_date("order_date")
    )
    return lookup_join(dated_orders, days, SNAPSHOT_KEY, "left_semi").select(
        orders.columns
    )


def find_changed_days(
    snapshot: DataFrame,
    versions: DataFrame,
    orders: DataFrame,
    totals_fn: OrderTotalsFn,
) -> DataFrame:
    """Return the changed snapshot rows with their `action` and new measures.

    Only the days in `versions` (the before and after images of changed orders) are recomputed.
    """
    affected_keys = get_snapshot_keys(versions.filter(is_finalised()))
    existing = lookup_join(snapshot, affected_keys, SNAPSHOT_KEY, "left_semi")
    recomputed = _compute_daily_sales(
        filter_orders_by_snapshot_keys(orders, affected_keys), totals_fn
    )
    joined = existing.select(*SNAPSHOT_KEY, struct(MEASURES).alias("old")).join(
        recomputed.select(*SNAPSHOT_KEY, struct(MEASURES).alias("new")),
        SNAPSHOT_KEY,
        "full",
    )
    action = write_action(isnotnull("old"), isnotnull("new")).alias("action")
    return materialize(
        joined.filter("NOT (old <=> new)").select(*SNAPSHOT_KEY, action, "new.*")
    )


def build_snapshot_upsert(changed_days: DataFrame, loaded_at: datetime) -> Upsert:
    """Build the upsert that applies the result of `find_changed_days` to the snapshot."""
    is_delete = col("action") == DELETE
    rows = build_snapshot_rows(changed_days.filter(~is_delete), loaded_at)
    return Upsert(rows, SNAPSHOT_KEY, deleted=changed_days.filter(is_delete))


def _compute_daily_sales(orders: DataFrame, totals_fn: OrderTotalsFn) -> DataFrame:
    return daily_sales(
        totals_fn(materialize(orders.filter(is_finalised()).drop("notes")))
    )


def _make_order_totals_fn(shop: Shop) -> OrderTotalsFn:
    return partial(order_totals_of_few, items=shop.with_archive("order_item"))


def run_refresh_daily_sales(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    first_date: date = DEFAULT_FIRST_DATE,
    last_date: date = DEFAULT_LAST_DATE,
    tenant_id: int | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    refreshed_at: datetime = DEFAULT_REFRESH_TIME,
) -> DataFrame:
    """Reload only the given date range of the snapshot from the orders and their change feed.

    If the target has no snapshot, run a full load of the stored orders first, timestamped `as_of`.
    """
    check_date_range(first_date, last_date)
    shop = ShopWithArchive(spark, data_dir).branch(target)
    ensure_snapshot(shop, as_of)
    orders = shop["sales_order"]
    if "order_change" in shop:
        orders = merge_changes(orders, get_latest_changes(shop["order_change"]))
    refresh_date_range(shop, orders, first_date, last_date, refreshed_at, tenant_id)
    return shop[SNAPSHOT]


def run_refresh_changed_days(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    refreshed_at: datetime = DEFAULT_REFRESH_TIME,
) -> DataFrame:
    """Upsert and return only the snapshot rows affected by the change feed."""
    shop = ShopWithArchive(spark, data_dir).branch(target)
    ensure_snapshot(shop, as_of)
    orders = shop["sales_order"]
    changes = shop["order_change"]
    latest_changes = materialize(get_latest_changes(changes))
    # Include every version: an earlier run may have loaded the date of one that is now superseded.
    versions = union_all(
        [
            orders.join(latest_changes, "order_id", "left_semi"),
            changes.filter("!is_deleted"),
        ]
    )
    merged_orders = merge_changes(orders, latest_changes)
    changed_days = find_changed_days(
        shop[SNAPSHOT], versions, merged_orders, _make_order_totals_fn(shop)
    )
    shop.publish({SNAPSHOT: build_snapshot_upsert(changed_days, refreshed_at)})
    return changed_days
