"""Entry points for processing the stored command feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shoptally.functions.json_text import parse_json
from shoptally.model.vocabulary import CANCEL_ORDER, CREATE_ORDER, REGISTER_PAYMENT
from shoptally.plans.commands.calls import correlation_id
from shoptally.plans.commands.cancellation import (
    cancellation_restock,
    find_orders_to_cancel,
)
from shoptally.plans.commands.creation import check_request_lines, stock_after_orders
from shoptally.plans.commands.processing import (
    COMMAND_LOG,
    ProcessingRules,
    apply_commands,
    apply_commands_by_operation,
    get_pending_commands,
)
from shoptally.plans.commands.stock import advance_stock, revert_stock_advances
from shoptally.plans.history.audit import AUDIT
from shoptally.sources.scratch import materialize
from shoptally.sources.shop import Shop


def _process_command_feed(
    spark: SparkSession, data_dir: str, target: str | None, rules: ProcessingRules
) -> DataFrame:
    """Apply the feed and return the log for the selected operations, including earlier runs."""
    shop = Shop(spark, data_dir).branch(target)
    apply_commands(shop, shop["order_command"], rules)
    log = shop[COMMAND_LOG]
    return log.filter(col("operation") == rules.operation) if rules.operation else log


def run_create_orders(
    spark: SparkSession, data_dir: str, target: str | None = None, audited: bool = False
) -> DataFrame:
    """Process create-order commands with tenant checks, idempotency keys, history and events."""
    log = _process_command_feed(
        spark, data_dir, target, ProcessingRules(CREATE_ORDER, audited=audited)
    )
    return log.select("command_id", "outcome", "order_id")


def run_create_orders_basic(
    spark: SparkSession, data_dir: str, target: str | None = None, audited: bool = False
) -> DataFrame:
    """Process create-order commands against stock, ignoring tenants and idempotency keys."""
    log = _process_command_feed(
        spark,
        data_dir,
        target,
        ProcessingRules(CREATE_ORDER, basic=True, audited=audited),
    )
    return log.select("command_id", "outcome", "order_total")


def run_register_payments(
    spark: SparkSession, data_dir: str, target: str | None = None, audited: bool = False
) -> DataFrame:
    """Record payments up to each order's outstanding balance, and mark settled orders as PAID."""
    log = _process_command_feed(
        spark, data_dir, target, ProcessingRules(REGISTER_PAYMENT, audited=audited)
    )
    return log.select("command_id", "order_id", "outcome", "paid_after")


def run_cancel_orders(
    spark: SparkSession, data_dir: str, target: str | None = None, audited: bool = False
) -> DataFrame:
    """Process cancel commands: restock items, record the status transition and emit an event."""
    log = _process_command_feed(
        spark, data_dir, target, ProcessingRules(CANCEL_ORDER, audited=audited)
    )
    return log.select(
        "command_id", "order_id", "outcome", "from_status", "units_returned"
    )


def run_replay_order_commands(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    guarded: bool = False,
    audited: bool = False,
) -> DataFrame:
    """Replay all commands in arrival order, accounting for interactions between command types.

    `guarded` restricts each command to its session's tenant. `audited` also writes the audit trail.
    """
    log = _process_command_feed(
        spark, data_dir, target, ProcessingRules(guarded=guarded, audited=audited)
    )
    return log.select("command_id", "operation", "accepted")


def run_audit_order_commands(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Apply create, payment and cancel commands in that order, and return their audit records."""
    shop = Shop(spark, data_dir).branch(target)
    apply_commands_by_operation(
        shop, [CREATE_ORDER, REGISTER_PAYMENT, CANCEL_ORDER], audited=True
    )
    accepted = shop[COMMAND_LOG].filter("accepted")
    correlation_ids = accepted.select(
        "command_id", correlation_id().alias("correlation_id")
    )
    return correlation_ids.join(shop[AUDIT], "correlation_id").select(
        "command_id",
        "tenant_id",
        "entity_id",
        "action_type",
        "changed_at",
        parse_json("after_json", "status string")["status"].alias("after_status"),
        "before_json",
        "after_json",
    )


def run_check_request_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price and validate each requested order line without reserving stock."""
    shop = Shop(spark, data_dir)
    return check_request_lines(shop["order_command"], shop["product"])


def run_stock_after_orders(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish each product's stock after evaluating all create-order commands in arrival order."""
    shop = Shop(spark, data_dir).branch(target)
    with shop.one_edition():
        revert_stock_advances(shop, [CREATE_ORDER])
        commands = get_pending_commands(
            shop, shop["order_command"], ProcessingRules(CREATE_ORDER)
        )
        stock = materialize(stock_after_orders(commands, shop))
        advance_stock(
            shop, CREATE_ORDER, stock.selectExpr("product_id", "-units_reserved units")
        )
    return stock


def run_cancellation_restock(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish each product's stock after restocking the units from all eligible cancellations."""
    shop = Shop(spark, data_dir).branch(target)
    with shop.one_edition():
        revert_stock_advances(shop, [CANCEL_ORDER])
        cancelled = find_orders_to_cancel(shop["order_command"], shop["sales_order"])
        stock = materialize(
            cancellation_restock(cancelled, shop["order_item"], shop["product"])
        )
        advance_stock(
            shop, CANCEL_ORDER, stock.selectExpr("product_id", "units_returned units")
        )
    return stock
