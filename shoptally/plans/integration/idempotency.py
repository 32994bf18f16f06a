"""Detect duplicate create-order commands by idempotency key or content hash."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    isnotnull,
    isnull,
    lit,
    sha2,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

from shoptally.functions.commerce import first_matching_result
from shoptally.functions.dates import timestamp_literal, add_duration
from shoptally.model.vocabulary import CREATE_ORDER, IDEMPOTENCY_KEY_TTL
from shoptally.operators.groups import lookup_join
from shoptally.settings import DEFAULT_AS_OF
from shoptally.sources.changes import Replace
from shoptally.sources.shop import Shop

REQUEST_KEY = ["tenant_id", "idempotency_key"]


def select_create_commands(commands: DataFrame, *columns: str) -> DataFrame:
    """Select `command_id` and the given columns from create-order commands, dropping duplicates."""
    create_commands = commands.filter(col("operation") == CREATE_ORDER)
    return create_commands.select("command_id", *columns).distinct()


def resolve_idempotency(commands: DataFrame, ledger: DataFrame) -> DataFrame:
    """Classify commands against their idempotency key's ledger row, falling back to its first use.

    Assumes that the first use of a key always succeeds. Expired keys aren't renewed.
    """
    create_commands = select_create_commands(
        commands, "requested_at", *REQUEST_KEY, "request_hash"
    )
    first_commands = (
        create_commands.dropna()
        .groupBy(REQUEST_KEY)
        .agg(F.min(struct("requested_at", "command_id", "request_hash")).alias("first"))
    )
    key_records = first_commands.join(ledger.distinct(), REQUEST_KEY, "left").select(
        *REQUEST_KEY,
        when(isnull("expires_at"), col("first.command_id")).alias("first_command_id"),
        "resource_id",
        coalesce("request_hash", "first.request_hash").alias("held_hash"),
        coalesce(
            "expires_at", add_duration("first.requested_at", IDEMPOTENCY_KEY_TTL)
        ).alias("held_until"),
    )
    has_key = isnotnull("held_until") & isnotnull("request_hash")
    outcome = first_matching_result(
        (~has_key, "NO_KEY"),
        (col("command_id") == col("first_command_id"), "FIRST"),
        (col("requested_at") >= col("held_until"), "EXPIRED"),
        (col("request_hash") == col("held_hash"), "REPLAYED"),
        otherwise="CONFLICT",
    )
    return lookup_join(create_commands, key_records, REQUEST_KEY).select(
        "command_id",
        outcome.alias("outcome"),
        *(
            when(has_key, col(name)).alias(name)
            for name in ("first_command_id", "resource_id")
        ),
    )


def request_fingerprints(commands: DataFrame) -> DataFrame:
    """Hash each command's `tenant|customer|discount|product:quantity,...`, with its lines sorted."""

    def to_string_or_empty(column):
        return coalesce(column.cast("string"), lit(""))

    lines = transform(
        sort_array("order_lines"),
        lambda line: concat(
            to_string_or_empty(line["product_id"]),
            lit(":"),
            to_string_or_empty(line["quantity"]),
        ),
    )
    fields = (
        col("tenant_id"),
        col("customer_id"),
        zeroifnull("discount_amount"),
        array_join(lines, ","),
    )
    canonical = commands.withColumn(
        "canonical_text", concat_ws("|", *map(to_string_or_empty, fields))
    )
    fingerprints = select_create_commands(canonical, "canonical_text").withColumn(
        "fingerprint", sha2("canonical_text", 256)
    )
    fingerprint_counts = fingerprints.groupBy("fingerprint").agg(
        count("*").alias("same_content")
    )
    return lookup_join(fingerprints, fingerprint_counts, ["fingerprint"]).select(
        *fingerprints.columns, "same_content"
    )


def purge_expired_keys(ledger: DataFrame, as_of: datetime) -> DataFrame:
    return ledger.filter(col("expires_at") > timestamp_literal(as_of)).distinct()


def run_resolve_idempotency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each create-order command as a first use, replay or misuse of its idempotency key."""
    shop = Shop(spark, data_dir)
    return resolve_idempotency(shop["order_command"], shop["idempotency_ledger"])


def run_request_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash each create-order command's content to find duplicates without relying on client keys."""
    return request_fingerprints(Shop(spark, data_dir)["order_command"])


def run_purge_expired_keys(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Remove expired keys from the idempotency ledger so that they can be reused."""
    shop = Shop(spark, data_dir).branch(target)
    ledger_table = "idempotency_ledger"
    shop.publish({ledger_table: Replace(purge_expired_keys(shop[ledger_table], as_of))})
    return shop[ledger_table]
