"""Process create-order commands. Each command is atomic, and stock is never oversold."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    inline,
    isnull,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from shoptally.errors import ErrorCode
from shoptally.functions.commerce import first_matching_result, line_total
from shoptally.functions.dates import add_duration
from shoptally.functions.money import to_money
from shoptally.model.vocabulary import CREATE_ORDER, IDEMPOTENCY_KEY_TTL
from shoptally.operators.groups import lookup_join, filter_by_keys, union_all
from shoptally.operators.ordering import Ordering
from shoptally.plans.commands.calls import (
    ARRIVAL_ORDER,
    REQUEST_ALIASES,
    select_admitted_commands,
    arrival_order,
    with_accepted_flag,
)
from shoptally.plans.integration.idempotency import REQUEST_KEY, select_create_commands
from shoptally.sources.scratch import materialize
from shoptally.sources.shop import Shop

CREATED = "CREATED"
REPLAYED = "REPLAYED"

# Up to this many claims per tenant, a sequential scan is faster than detecting contention.
SMALL_TENANT_CLAIMS = 25_000

_HAS_BAD_LINE = """(
    exists(order_lines, line -> line.product_id IS NULL OR (line.quantity > 0) IS NOT TRUE)
    OR array_size(array_distinct(order_lines.product_id)) < array_size(order_lines)
) IS TRUE"""
_IS_MISSING_KEY = "tenant_id IS NULL OR idempotency_key IS NULL OR request_hash IS NULL"


def explode_request_lines(commands: DataFrame, *columns: str) -> DataFrame:
    """Explode `order_lines` into one row per line, numbered from 1 within each command."""
    return commands.select(
        "*", posexplode("order_lines").alias("index", "line")
    ).select("command_id", *columns, (col("index") + 1).alias("line_number"), "line.*")


def check_request_lines(commands: DataFrame, products: DataFrame) -> DataFrame:
    """Price and validate each requested line independently against stored stock levels."""
    duplicate_ids = expr("array_distinct(filter(ids, (id, i) -> id = get(ids, i - 1)))")
    create_commands = (
        select_create_commands(commands, "tenant_id", "order_lines")
        .withColumn("ids", sort_array("order_lines.product_id"))
        .withColumn("repeated", duplicate_ids)
    )
    catalogue = products.withColumnRenamed("tenant_id", "owner_id")
    validation_result = first_matching_result(
        ("product_id IS NULL OR (quantity > 0) IS NOT TRUE", "MALFORMED"),
        ("is_repeated", "REPEATED"),
        ("owner_id IS NULL", "UNKNOWN"),
        ("owner_id IS DISTINCT FROM tenant_id", "OTHER_TENANT"),
        ("quantity > stock_quantity", "SHORT"),
        otherwise="OK",
    )
    is_priced = col("verdict").isin("OK", "SHORT")
    return (
        explode_request_lines(create_commands, "tenant_id", "repeated")
        .withColumn("is_repeated", array_contains("repeated", col("product_id")))
        .join(catalogue, "product_id", "left")
        .withColumn("verdict", validation_result)
        .withColumn("unit_price", when(is_priced, col("unit_price")))
        .select(
            "command_id",
            "line_number",
            "product_id",
            "quantity",
            "verdict",
            "unit_price",
        )
        .withColumn("line_total", line_total())
    )


def decide_creations(
    commands: DataFrame,
    shop: Shop,
    basic: bool = False,
    restocks: DataFrame | None = None,
) -> DataFrame:
    """Add `accepted`, the priced `lines`, `order_id` and `order_total` to deduplicated commands.

    `basic` mode ignores tenants and idempotency keys. `restocks` are units returned during the
    batch: `product_id`, `quantity`, and the arrival order of the command that returns them.
    """
    validated = materialize(
        _validate_creations(commands.drop("order_id"), shop, basic, restocks)
    )
    orders = shop.ids.assign(
        _admit_creations(validated, basic), "sales_order", ["command_id"]
    )
    total = when(col("accepted"), col("gross_amount") - zeroifnull("discount_amount"))
    return materialize(
        with_accepted_flag(validated, orders).withColumn("order_total", to_money(total))
    )


def with_creation_outcomes(decisions: DataFrame, basic: bool = False) -> DataFrame:
    """Add each command's `outcome`, and set the original `order_id` on idempotent replays."""
    if basic:
        return decisions.withColumn("outcome", _basic_outcome())
    return _with_idempotent_outcome(decisions)


def stock_after_orders(commands: DataFrame, shop: Shop) -> DataFrame:
    """Return each product's stock before and after the accepted commands reserve their units.

    `commands` must be deduplicated.
    """
    validated = materialize(
        _validate_creations(commands, shop, basic=False, restocks=None)
    )
    reserved = (
        validated.join(_admit_creations(validated, basic=False), "command_id")
        .select(inline("lines"))
        .groupBy("product_id")
        .agg(count("*").alias("orders"), F.sum("quantity").alias("units_reserved"))
    )
    return (
        shop["product"]
        .selectExpr("product_id", "bigint(stock_quantity) AS stock_before")
        .join(reserved, "product_id", "left")
        .fillna(0)
        .withColumn("stock_after", col("stock_before") - col("units_reserved"))
    )


def _validate_creations(
    commands: DataFrame, shop: Shop, basic: bool, restocks: DataFrame | None
) -> DataFrame:
    """Run the validations that don't depend on the outcomes of other commands.

    `home` is the tenant of the command's active customer, which would own the new order.
    """
    active_customers = filter_by_keys(
        shop["shop_customer"].filter("is_active"), commands, ["customer_id"]
    )
    enriched = commands.join(
        _price_lines(commands, shop["product"], basic, restocks), "command_id", "left"
    )
    enriched = lookup_join(
        enriched,
        active_customers.selectExpr("customer_id", "tenant_id AS home"),
        ["customer_id"],
    )
    if basic:
        is_malformed = _HAS_BAD_LINE
        has_customer = "home IS NOT NULL"
        is_key_unused = "true"
    else:
        ledger = filter_by_keys(
            shop["idempotency_ledger"].distinct(), commands, REQUEST_KEY
        )
        enriched = lookup_join(enriched, _get_ledger_key_owners(ledger), REQUEST_KEY)
        is_malformed = f"{_HAS_BAD_LINE} OR {_IS_MISSING_KEY}"
        has_customer = "(home = tenant_id) IS TRUE"
        is_key_unused = "holder IS NULL"
    return enriched.selectExpr(
        "*",
        f"{is_malformed} AS is_malformed",
        f"{has_customer} AS has_customer",
        "(array_size(order_lines) > 0) IS TRUE AS has_lines",
        "(array_size(lines) = array_size(order_lines)) IS TRUE AS has_products",
    ).selectExpr(
        "*",
        "NOT is_malformed AND has_customer AND has_products AND zeroifnull(discount_amount) >= 0"
        f" AND {is_key_unused} AS is_eligible",
    )


def _admit_creations(validated: DataFrame, basic: bool) -> DataFrame:
    """Return the ids of eligible commands whose stock and idempotency key are still available."""
    eligible = validated.filter("is_eligible")
    request_exprs = ("0 AS scope" if basic else "tenant_id AS scope", *REQUEST_ALIASES)
    stock_exprs = (
        "string(product_id) AS resource",
        "quantity AS amount",
        "stock AS capacity",
    )
    claims = eligible.select("*", inline("lines")).selectExpr(
        *request_exprs, *stock_exprs
    )
    if not basic:
        # Model each idempotency key as a resource of capacity 1, consumed by the first success.
        key_exprs = (
            "'key ' || idempotency_key AS resource",
            "1 AS amount",
            "1 AS capacity",
        )
        claims = claims.unionByName(eligible.selectExpr(*request_exprs, *key_exprs))
    return select_admitted_commands(
        eligible, claims, split_above=0 if basic else SMALL_TENANT_CLAIMS
    )


def _price_lines(
    commands: DataFrame, products: DataFrame, basic: bool, restocks: DataFrame | None
) -> DataFrame:
    """Collect each command's orderable lines, with prices and stock including earlier restocks."""
    lines = explode_request_lines(commands, "requested_at", "tenant_id")
    if restocks is None:
        lines = lines.withColumn("restocked", lit(0))
    else:
        returns = restocks.groupBy("product_id", *ARRIVAL_ORDER).agg(
            F.sum("quantity").alias("returned")
        )
        timeline = union_all([lines, returns])
        lines = (
            Ordering.of(timeline, ["product_id"], ARRIVAL_ORDER)
            .running_sums(timeline, {"restocked": zeroifnull("returned")})
            .filter(isnull("returned"))
        )
    stock = col("stock_quantity").cast("bigint") + col("restocked")
    line = struct(
        "line_number", "product_id", "quantity", "unit_price", stock.alias("stock")
    )
    gross_amount = F.sum(col("quantity") * col("unit_price"))
    # collect_list is bounded here because each command's lines came from a single input row.
    return (
        lines.join(products, ["product_id"] if basic else ["product_id", "tenant_id"])
        .groupBy("command_id")
        .agg(collect_list(line).alias("lines"), gross_amount.alias("gross_amount"))
    )


def _holder(order_id: Column, expires_at: Column) -> Column:
    return struct(
        order_id.alias("order_id"), "request_hash", expires_at.alias("expires_at")
    )


def _get_ledger_key_owners(ledger: DataFrame) -> DataFrame:
    """Return each stored idempotency key's owner. `order_id` is null if there is none to replay."""
    order_id = when(
        col("operation") == CREATE_ORDER, col("resource_id").try_cast("bigint")
    )
    key_owner = _holder(order_id, col("expires_at"))
    return ledger.select(*REQUEST_KEY, key_owner.alias("holder"))


def _basic_outcome() -> Column:
    return first_matching_result(
        ("accepted", CREATED),
        ("is_malformed", "MALFORMED"),
        ("NOT has_customer", ErrorCode.CUSTOMER_NOT_ACTIVE),
        ("NOT has_lines", ErrorCode.NO_LINES),
        ("discount_amount < 0", ErrorCode.NEGATIVE_DISCOUNT),
        otherwise=ErrorCode.PRODUCT_UNAVAILABLE,
    )


def _with_idempotent_outcome(decisions: DataFrame) -> DataFrame:
    """Add `outcome`, reporting each rejected command's first failed check as of its arrival."""
    accepted = decisions.filter("accepted")
    rejected = decisions.filter("NOT accepted")
    new_key_owners = filter_by_keys(accepted, rejected, REQUEST_KEY).select(
        *REQUEST_KEY,
        arrival_order().alias("held_since"),
        _holder(
            col("order_id"), add_duration("requested_at", IDEMPOTENCY_KEY_TTL)
        ).alias("new_holder"),
    )
    key_owner = coalesce(
        "holder", when(col("held_since") < arrival_order(), col("new_holder"))
    )
    is_retry = "holder.order_id IS NOT NULL AND holder.expires_at > requested_at"
    outcome = first_matching_result(
        ("is_malformed", "MALFORMED"),
        (f"{is_retry} AND holder.request_hash = request_hash", REPLAYED),
        (is_retry, ErrorCode.KEY_REUSED),
        ("NOT has_customer", ErrorCode.CUSTOMER_NOT_ACTIVE_IN_TENANT),
        ("NOT has_lines", ErrorCode.NO_LINES_IN_TENANT_ORDER),
        ("NOT has_products OR is_short", ErrorCode.PRODUCT_UNAVAILABLE_IN_TENANT),
        ("discount_amount < 0", ErrorCode.NEGATIVE_DISCOUNT),
        otherwise="KEY_TAKEN",
    )
    rejected_outcomes = materialize(
        lookup_join(rejected, new_key_owners, REQUEST_KEY)
        .join(_find_insufficient_stock_commands(decisions), "command_id", "left")
        .withColumn("holder", key_owner)
        .withColumn("outcome", outcome)
        .withColumn(
            "order_id", when(col("outcome") == REPLAYED, col("holder.order_id"))
        )
        .select(*decisions.columns, "outcome")
    )
    return accepted.withColumn("outcome", lit(CREATED)).unionByName(rejected_outcomes)


def _find_insufficient_stock_commands(decisions: DataFrame) -> DataFrame:
    """Return rejected commands that requested more of a product than was in stock on arrival."""
    lines = decisions.filter("has_products AND NOT is_malformed").select(
        *ARRIVAL_ORDER, "accepted", inline("lines")
    )
    reserved_quantity = when(col("accepted"), col("quantity")).otherwise(0)
    affected_lines = filter_by_keys(lines, lines.filter("NOT accepted"), ["product_id"])
    return (
        Ordering.of(lines, ["product_id"], ARRIVAL_ORDER)
        .running_sums(affected_lines, {"taken": reserved_quantity})
        .filter("NOT accepted AND quantity > stock - taken")
        .selectExpr("command_id", "true AS is_short")
        .distinct()
    )
