"""End-to-end test of the order jobs on each tenant's real data: create, replay and cancel."""

from datetime import datetime
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    lit,
    sha2,
    struct,
    when,
    xxhash64,
)

from shoptally.errors import ErrorCode
from shoptally.functions.dates import timestamp_literal
from shoptally.functions.text import stable_uuid
from shoptally.model.vocabulary import CANCEL_ORDER, CREATE_ORDER
from shoptally.plans.commands.processing import (
    COMMAND_LOG,
    ProcessingRules,
    apply_commands,
)
from shoptally.plans.integration.events import get_order_events
from shoptally.plans.quality.suites import Suite
from shoptally.settings import DEFAULT_AS_OF
from shoptally.sources.scratch import materialize, new_scratch_folder
from shoptally.sources.shop import Shop, conform_to_schema

# Conditions that each tenant's report row must satisfy, keyed by the error code for a failure.
EXPECTATIONS = {
    ErrorCode.STOCK_NOT_RESERVED: "stock_after_create = stock_before - 1",
    ErrorCode.REPLAY_GAVE_OTHER_ORDER: "same_order",
    ErrorCode.REPLAY_CHANGED_STOCK: "stock_after_replay = stock_before - 1",
    ErrorCode.STOCK_NOT_RESTORED: "stock_after_cancel = stock_before",
    ErrorCode.LIFECYCLE_EVENTS_MISSING: "events = 2",
}
ROUND_TRIP = Suite("round_trip_test", tuple(EXPECTATIONS))

_REQUIRED_TABLES = (
    "shop_customer",
    "product",
    "sales_order",
    "order_item",
    "idempotency_ledger",
)


def select_test_inputs(
    tenants: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Select the lowest active customer id and sellable product id for each active tenant."""
    active_customers = customers.filter("is_active").groupBy("tenant_id")
    sellable_products = products.filter(
        "stock_quantity > 0 AND unit_price > 0"
    ).groupBy("tenant_id")
    return (
        tenants.filter("is_active")
        .select("tenant_id")
        .join(
            active_customers.agg(F.min("customer_id").alias("customer_id")), "tenant_id"
        )
        .join(
            sellable_products.agg(F.min("product_id").alias("product_id")), "tenant_id"
        )
    )


def execute_order_round_trip(shop: Shop, as_of: datetime) -> DataFrame:
    """Run the production order jobs in an isolated branch and report the results per tenant."""
    test_inputs = materialize(
        select_test_inputs(shop["tenant"], shop["shop_customer"], shop["product"])
    )
    sandbox = shop.branch(new_scratch_folder(shop.spark), inherit=_REQUIRED_TABLES)
    idempotency_key = stable_uuid(uuid4().hex, col("tenant_id"))
    request = {
        "order_lines": array(struct("product_id", lit(1).alias("quantity"))),
        "idempotency_key": idempotency_key,
        "request_hash": sha2(idempotency_key, 256),
    }

    def submit_commands(step: str, operation: str, payloads: DataFrame) -> DataFrame:
        """Apply one command per tenant and return the resulting order ids."""
        command_id = xxhash64("tenant_id", lit(step))
        envelope = {
            "command_id": command_id,
            "requested_at": timestamp_literal(as_of),
            "operation": lit(operation),
        }
        commands = conform_to_schema(payloads.withColumns(envelope), "order_command")
        apply_commands(sandbox, commands, ProcessingRules(operation))
        results = sandbox[COMMAND_LOG].filter(col("command_id") == command_id)
        return results.select("tenant_id", "order_id")

    def add_stock_column(report: DataFrame, column_name: str) -> DataFrame:
        stock = sandbox["product"].selectExpr(
            "product_id", f"bigint(stock_quantity) AS {column_name}"
        )
        return report.join(stock, "product_id", "left")

    report = add_stock_column(test_inputs, "stock_before")
    created = submit_commands("create", CREATE_ORDER, test_inputs.withColumns(request))
    report = add_stock_column(report, "stock_after_create")
    replayed = submit_commands("replay", CREATE_ORDER, test_inputs.withColumns(request))
    report = add_stock_column(report, "stock_after_replay")
    submit_commands(
        "cancel", CANCEL_ORDER, created.withColumn("reason", lit("Self-test"))
    )
    report = add_stock_column(report, "stock_after_cancel")

    event_counts = get_order_events(sandbox["outbox_event"]).groupBy("order_id").count()
    return (
        report.join(created, "tenant_id", "left")
        .join(
            replayed.withColumnRenamed("order_id", "replayed_id"), "tenant_id", "left"
        )
        .join(event_counts, "order_id", "left")
        .join(sandbox["sales_order"].select("order_id", "status"), "order_id", "left")
        .selectExpr(
            *test_inputs.columns,
            *report.drop(*test_inputs.columns).columns,
            "(order_id = replayed_id) IS TRUE AS same_order",
            "zeroifnull(count) AS events",
            "status AS final_status",
        )
    )


def find_round_trip_failures(report: DataFrame) -> DataFrame:
    """Return one row per tenant and failed expectation."""
    failure_codes = (
        when(expr(f"({expectation}) IS NOT TRUE"), code.value)
        for code, expectation in EXPECTATIONS.items()
    )
    return report.select(
        explode(array(*failure_codes)).alias("code"), "tenant_id"
    ).dropna()


def run_order_round_trip_test(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    strict: bool = False,
) -> DataFrame:
    """Verify per tenant that an order reserves stock once, releases it and emits two events."""
    shop = Shop(spark, data_dir).branch(target)
    report = materialize(execute_order_round_trip(shop, as_of))
    ROUND_TRIP.record(shop, find_round_trip_failures(report), strict)
    return report
