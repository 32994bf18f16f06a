"""Product streams: stock levels from stock movements, and price history from price changes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull, lit

from shoptally.functions.commerce import first_matching_result, signed_quantity
from shoptally.model.vocabulary import MOVEMENT_TYPES
from shoptally.operators.groups import rebalance_for_write, lookup_join
from shoptally.plans.history.prices import (
    PRICE_QUARANTINE,
    deduplicate_price_changes,
    build_price_versions,
    validate_price_changes,
)
from shoptally.sources.changes import Append, Upsert
from shoptally.sources.scratch import materialize
from shoptally.sources.shop import Shop
from shoptally.streaming.runner import DEFAULT_TRIGGER, TriggerConfig, StreamJob

STOCK_LEVELS = "stock_level"
MOVEMENT_QUARANTINE = "stock_level_quarantine"
PRICE_HISTORY = "price_history"
ACCEPTED_PRICE_CHANGES = "accepted_price_change"

_VERSION_KEY = ["product_id", "valid_from"]


def validate_movements(movements: DataFrame, products: DataFrame) -> DataFrame:
    """Add a `verdict` column with each movement's rejection reason, or null if it is valid."""
    known_products = products.select("product_id", lit(True).alias("is_known"))
    rejection_reason = first_matching_result(
        (~col("movement_type").isin(*MOVEMENT_TYPES), "BAD_VALUE"),
        (isnull("is_known"), "NO_PARENT"),
    )
    joined = movements.join(known_products, "product_id", "left")
    return joined.select(*movements.columns, rejection_reason.alias("verdict"))


def aggregate_stock_movements(movements: DataFrame) -> DataFrame:
    """Aggregate IN and OUT movements into a balance, count and latest timestamp per product."""
    return (
        movements.filter(col("movement_type").isin(*MOVEMENT_TYPES))
        .groupBy("product_id")
        .agg(
            F.sum(signed_quantity()).alias("balance"),
            count("*").alias("movements"),
            F.max("occurred_at").alias("last_movement_at"),
        )
    )


def upsert_levels(shop: Shop, totals: DataFrame) -> None:
    # Materialize first: joining an empty product table would skip the batch and its state update.
    totals = materialize(totals)
    levels = totals.join(shop["product"], "product_id").selectExpr(
        "product_id",
        "tenant_id",
        *totals.columns[1:],
        "balance <= reorder_level AS needs_reorder"
    )
    shop.publish({STOCK_LEVELS: Upsert(levels, ["product_id"])})


def quarantine_movements(shop: Shop, movements: DataFrame) -> None:
    rejected = validate_movements(movements, shop["product"]).filter(
        isnotnull("verdict")
    )
    newly_rejected = shop.unseen(rejected, ["movement_id"], MOVEMENT_QUARANTINE)
    shop.publish({MOVEMENT_QUARANTINE: Append(rebalance_for_write(newly_rejected))})


def repair_price_history(shop: Shop, changes: DataFrame) -> None:
    """Rebuild each product's price versions from its earliest new change, keeping older versions.

    All accepted changes are retained, because a late change can make a redundant one effective.
    """
    processed_tables = (ACCEPTED_PRICE_CHANGES, PRICE_QUARANTINE)
    new_changes = shop.unseen(
        changes.distinct(), ["change_id"], *processed_tables, dated_by="changed_at"
    )
    validated = materialize(validate_price_changes(new_changes, shop["product"]))
    accepted = validated.filter(isnull("verdict")).drop("verdict")
    if PRICE_HISTORY in shop:
        history_upsert = _build_price_history_upsert(
            shop[PRICE_HISTORY], shop[ACCEPTED_PRICE_CHANGES], accepted
        )
    else:
        history_upsert = Upsert(
            build_price_versions(deduplicate_price_changes(accepted)), _VERSION_KEY
        )
    shop.publish(
        {
            PRICE_HISTORY: history_upsert,
            ACCEPTED_PRICE_CHANGES: Append(accepted),
            PRICE_QUARANTINE: Append(validated.filter(isnotnull("verdict"))),
        }
    )


def _build_price_history_upsert(
    history: DataFrame, stored_changes: DataFrame, new_changes: DataFrame
) -> Upsert:
    start_times = materialize(
        new_changes.groupBy("product_id").agg(F.min("changed_at").alias("start"))
    )
    affected = history.join(start_times, "product_id").filter(
        "valid_to IS NULL OR valid_to >= start"
    )
    # Use the version in effect just before `start` instead of replaying all earlier changes.
    baseline = affected.filter("valid_from < start").select(*_VERSION_KEY, "price")
    replayed = lookup_join(stored_changes, start_times, ["product_id"], "inner").filter(
        "changed_at >= start"
    )
    price_points = deduplicate_price_changes(
        replayed.drop("start").unionByName(new_changes)
    ).unionByName(baseline)
    versions = materialize(build_price_versions(price_points))
    return Upsert(
        versions, _VERSION_KEY, affected.join(versions, _VERSION_KEY, "left_anti")
    )


def run_stream_stock_levels(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    pace: TriggerConfig = DEFAULT_TRIGGER,
) -> DataFrame:
    """Maintain stock levels from a stream of movements, and flag products that need reordering."""
    job = StreamJob(spark, data_dir, target, pace)
    movements = job.feed("stock_movement")
    job.start(
        "stock_levels", aggregate_stock_movements(movements), upsert_levels, "update"
    )
    job.start("uncounted_movements", movements, quarantine_movements)
    return job.finish()[STOCK_LEVELS]


def run_stream_price_history(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    pace: TriggerConfig = DEFAULT_TRIGGER,
) -> DataFrame:
    """Maintain the SCD Type 2 price history, rebuilding versions when a change arrives late."""
    job = StreamJob(spark, data_dir, target, pace)
    job.start("price_history", job.feed("price_change"), repair_price_history)
    return job.finish()[PRICE_HISTORY]
