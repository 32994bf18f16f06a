"""End-to-end event relay: order jobs append to the same outbox that the delivery stream reads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnull, when

from shoptally.model.vocabulary import CANCEL_ORDER, CREATE_ORDER
from shoptally.plans.commands.calls import correlation_id
from shoptally.plans.commands.processing import COMMAND_LOG, apply_commands_by_operation
from shoptally.plans.integration.events import event_id_of
from shoptally.sources.scratch import new_output_folder
from shoptally.sources.shop import Shop
from shoptally.streaming.outbox import DELIVERED_EVENTS, drain_outbox
from shoptally.streaming.runner import TriggerConfig


def get_deliveries_with_origin(shop: Shop) -> DataFrame:
    """Return delivered events with an `origin`: NEW if from a logged command, otherwise STORED.

    `source_id` is the command ID, or the event ID for events that were already in the outbox.
    """
    accepted = shop[COMMAND_LOG].filter("accepted")
    command_event_ids = accepted.select(
        col("command_id").cast("string"),
        event_id_of(correlation_id()).alias("event_id"),
    )
    deliveries = shop[DELIVERED_EVENTS].join(command_event_ids, "event_id", "left")
    return deliveries.select(
        when(isnull("command_id"), "STORED").otherwise("NEW").alias("origin"),
        coalesce("command_id", "event_id").alias("source_id"),
        "tenant_id",
        "event_type",
        "retry_count",
        "event_id",
        "aggregate_id",
        "payload",
    )


def run_relay_order_events(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    files_per_batch: int | None = None,
    audited: bool = False,
) -> DataFrame:
    """Drain the outbox, create and cancel orders, drain it again, and return all deliveries."""
    target = target or new_output_folder(spark)
    trigger_config = TriggerConfig(files_per_batch)
    shop = drain_outbox(spark, data_dir, target, trigger_config)
    apply_commands_by_operation(shop, [CREATE_ORDER, CANCEL_ORDER], audited)
    return get_deliveries_with_origin(
        drain_outbox(spark, data_dir, target, trigger_config)
    )
