"""Integrity tests, identified by error code, that can gate a deployment or a nightly load."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    inline,
    lit,
    struct,
    when,
)

from shoptally.errors import ErrorCode, ShopError
from shoptally.functions.commerce import is_finalised
from shoptally.functions.json_text import is_json_document
from shoptally.operators.groups import lookup_join, union_all
from shoptally.plans.quality.constraints import find_duplicate_key_values
from shoptally.plans.reports.finance import read_order_balances
from shoptally.sources.changes import Replace
from shoptally.sources.shop import Shop, ShopWithArchive


@dataclass(frozen=True)
class Suite:
    """A named set of tests. Every test runs even if others fail."""

    name: str
    codes: Sequence[ErrorCode]

    @property
    def summary_table(self) -> str:
        return f"{self.name}_summary"

    def record(
        self, shop: Shop, failures: DataFrame, strict: bool = False
    ) -> DataFrame:
        """Publish `failures`, which must have a `code` column, and a summary.

        If `strict` is set and any test failed, raise `ShopError` with the lowest failing code.
        """
        table = f"{self.name}_failure"
        with shop.one_edition():
            shop.publish({table: Replace(failures)})
            shop.publish(
                {self.summary_table: Replace(summarise(shop[table], self.codes))}
            )
        if strict:
            raise_lowest_failure(shop[self.summary_table])
        return shop[table]


def code_column(code: ErrorCode) -> Column:
    return lit(code.value).alias("code")


def summarise(failures: DataFrame, codes: Sequence[ErrorCode]) -> DataFrame:
    """Return one row per test with its failure count, including tests that passed."""
    test_results = (
        struct(
            code_column(code),
            lit(code.name).alias("test"),
            count_if(col("code") == code.value).alias("failures"),
        )
        for code in codes
    )
    summary = failures.agg(array(*test_results).alias("tests")).select(inline("tests"))
    return summary.withColumn("passed", col("failures") == 0)


def raise_lowest_failure(summary: DataFrame) -> None:
    if failed := summary.filter(~col("passed")).orderBy("code").first():
        raise ShopError(
            ErrorCode(failed.code), f"{failed.test} was found {failed.failures} times"
        )


def find_data_quality_failures(shop: Shop) -> DataFrame:
    """Find the customers, products and orders that violate a basic business rule."""
    customers = shop["shop_customer"]
    shared_emails = lookup_join(
        customers,
        find_duplicate_key_values(customers, ["email"]),
        ["email"],
        "left_semi",
    )
    invalid_products = shop["product"].filter("stock_quantity < 0 OR unit_price <= 0")
    duplicate_items = find_duplicate_key_values(
        shop["order_item"], ["order_id", "product_id"]
    )
    payment_error_codes = array(
        when(col("paid") > col("due"), ErrorCode.OVERPAID_ORDER.value),
        when(
            is_finalised() & (col("payments") == 0),
            ErrorCode.FINALISED_WITHOUT_PAYMENT.value,
        ),
    )
    failures = [
        shared_emails.select(code_column(ErrorCode.SHARED_EMAIL), "customer_id"),
        invalid_products.select(
            code_column(ErrorCode.BAD_STOCK_OR_PRICE), "product_id"
        ),
        duplicate_items.select(
            code_column(ErrorCode.REPEATED_PRODUCT), "order_id"
        ).distinct(),
        read_order_balances(shop)
        .select(explode(payment_error_codes), "order_id")
        .dropna(),
    ]
    return union_all(df.toDF("code", "entity_id") for df in failures)


def find_integration_failures(shop: Shop) -> DataFrame:
    """Find cross-tenant orders, duplicate idempotency keys and invalid outbox events."""
    customer_tenants = shop["shop_customer"].select(
        "customer_id", col("tenant_id").alias("home_tenant")
    )
    cross_tenant_orders = (
        shop["sales_order"]
        .join(customer_tenants, "customer_id")
        .filter("tenant_id != home_tenant")
    )
    duplicate_keys = find_duplicate_key_values(
        shop["idempotency_ledger"], ["tenant_id", "idempotency_key"]
    )
    invalid_events = shop["outbox_event"].filter(
        (col("retry_count") < 0) | ~is_json_document("payload")
    )

    def build_failure_rows(
        code: ErrorCode, df: DataFrame, entity_column: str
    ) -> DataFrame:
        entity_text = col(entity_column).cast("string").alias("entity")
        return df.select(code_column(code), "tenant_id", entity_text)

    return union_all(
        [
            build_failure_rows(
                ErrorCode.CUSTOMER_OF_OTHER_TENANT, cross_tenant_orders, "order_id"
            ),
            build_failure_rows(
                ErrorCode.REPEATED_REQUEST_KEY, duplicate_keys, "idempotency_key"
            ),
            build_failure_rows(
                ErrorCode.BAD_OUTBOX_EVENT, invalid_events, "event_id"
            ).distinct(),
        ]
    )


DATA_QUALITY = Suite(
    "data_quality",
    (
        ErrorCode.SHARED_EMAIL,
        ErrorCode.BAD_STOCK_OR_PRICE,
        ErrorCode.OVERPAID_ORDER,
        ErrorCode.REPEATED_PRODUCT,
        ErrorCode.FINALISED_WITHOUT_PAYMENT,
    ),
)
INTEGRATION = Suite(
    "integration_test",
    (
        ErrorCode.CUSTOMER_OF_OTHER_TENANT,
        ErrorCode.REPEATED_REQUEST_KEY,
        ErrorCode.BAD_OUTBOX_EVENT,
    ),
)


def run_data_quality_suite(
    spark: SparkSession, data_dir: str, target: str | None = None, strict: bool = False
) -> DataFrame:
    """Run the basic integrity tests and list failures; `strict` raises the lowest failing code."""
    shop = ShopWithArchive(spark, data_dir).branch(target)
    return DATA_QUALITY.record(shop, find_data_quality_failures(shop), strict)


def run_integration_test_suite(
    spark: SparkSession, data_dir: str, target: str | None = None, strict: bool = False
) -> DataFrame:
    """Run the tenant, idempotency and outbox tests; `strict` raises the lowest failing code."""
    shop = ShopWithArchive(spark, data_dir).branch(target)
    return INTEGRATION.record(shop, find_integration_failures(shop), strict)
