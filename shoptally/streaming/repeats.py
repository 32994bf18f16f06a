"""Deduplicate create-order requests within the TTL of their idempotency key."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    col,
    collect_list,
    concat,
    count,
    element_at,
    explode,
    sort_array,
    struct,
    when,
)

from shoptally.errors import ErrorCode
from shoptally.functions.commerce import first_matching_result
from shoptally.functions.dates import add_duration
from shoptally.model.vocabulary import CREATE_ORDER, IDEMPOTENCY_KEY_TTL
from shoptally.operators.groups import lookup_join, filter_by_keys, union_all
from shoptally.operators.narrowing import near_in_time
from shoptally.plans.commands.calls import ARRIVAL_ORDER
from shoptally.plans.integration.idempotency import REQUEST_KEY
from shoptally.settings import max_task_rows
from shoptally.sources.scratch import materialize
from shoptally.sources.shop import Shop
from shoptally.streaming.runner import (
    DEFAULT_TRIGGER,
    TriggerConfig,
    QueueSpec,
    StreamJob,
)

ACCEPTED_REQUESTS = "passed_request"
REPLAYED_REQUESTS = "replayed_request"
CONFLICTING_REQUESTS = "conflicting_request"

# Maximum number of requests per key to collect into an array (about 10 MB).
MAX_FOLDED_REQUESTS = 100_000

_REQUEST_QUEUE = QueueSpec(
    *ARRIVAL_ORDER,
    decided_in=[ACCEPTED_REQUESTS, REPLAYED_REQUESTS, CONFLICTING_REQUESTS],
)


def _request_struct() -> Column:
    return struct(*ARRIVAL_ORDER, "request_hash")


def _expires_at(request: Column) -> Column:
    return add_duration(request["requested_at"], IDEMPOTENCY_KEY_TTL)


def select_accepted_requests(calls: DataFrame) -> DataFrame:
    """Select the first request per key, then the first one after its TTL expires, and so on.

    Keys with at most MAX_FOLDED_REQUESTS requests are folded as a sorted array. Hot keys are
    processed one TTL window per iteration, using a min aggregate, until the rest fits the limit.
    """

    def accept_if_key_expired(acc: Column, request: Column) -> Column:
        is_key_expired = request["requested_at"] >= _expires_at(element_at(acc, -1))
        return when(is_key_expired, concat(acc, array(request))).otherwise(acc)

    def fold_requests(requests: DataFrame) -> DataFrame:
        sorted_requests = requests.groupBy(REQUEST_KEY).agg(
            sort_array(collect_list("call")).alias("all")
        )
        accepted = aggregate("all", F.slice("all", 1, 1), accept_if_key_expired)
        return sorted_requests.select(*REQUEST_KEY, explode(accepted).alias("call"))

    limit = min(MAX_FOLDED_REQUESTS, max_task_rows(calls.sparkSession))
    accepted_dfs = []
    while True:
        hot_keys = (
            calls.groupBy(REQUEST_KEY)
            .agg(count("*").alias("size"), F.min("call").alias("first"))
            .filter(col("size") > limit)
        )
        if hot_keys.isEmpty():
            return union_all([*accepted_dfs, fold_requests(calls)])
        hot_keys = materialize(hot_keys)
        accepted_dfs.append(
            fold_requests(lookup_join(calls, hot_keys, REQUEST_KEY, "left_anti"))
        )
        accepted_dfs.append(hot_keys.select(*REQUEST_KEY, col("first").alias("call")))
        is_after_expiry = col("call.requested_at") >= _expires_at(col("first"))
        calls = materialize(
            calls.join(hot_keys, REQUEST_KEY)
            .filter(is_after_expiry)
            .select(calls.columns)
        )


def _collect_key_holders(shop: Shop, calls: DataFrame) -> DataFrame:
    """Collect the holders of each key in a batch: its previously and newly accepted requests.

    A key has about one holder per TTL window, so these arrays grow only with the number of days
    the batch spans.
    """

    def collect_by_key(holders: DataFrame) -> DataFrame:
        return holders.groupBy(REQUEST_KEY).agg(collect_list("call").alias("holders"))

    if ACCEPTED_REQUESTS not in shop:
        return collect_by_key(select_accepted_requests(calls))
    stored_holders = materialize(
        filter_by_keys(
            filter_active_key_holders(shop[ACCEPTED_REQUESTS], calls),
            calls,
            REQUEST_KEY,
        )
    )
    unmatched = lookup_join(calls, collect_by_key(stored_holders), REQUEST_KEY).filter(
        _find_key_holder(col("call")).isNull()
    )
    return collect_by_key(
        union_all(
            [
                stored_holders,
                select_accepted_requests(materialize(unmatched.select(calls.columns))),
            ]
        )
    )


def filter_active_key_holders(accepted: DataFrame, calls: DataFrame) -> DataFrame:
    """Return the accepted requests whose key may be active at the time of any of `calls`."""
    recent = near_in_time(
        accepted, calls.select("call.*"), "requested_at", IDEMPOTENCY_KEY_TTL
    )
    return recent.select(*REQUEST_KEY, _request_struct().alias("call"))


def _find_key_holder(request: Column) -> Column:
    """Return the latest unexpired entry in `holders` as of `request`, or null if there is none."""
    return array_max(
        F.filter(
            "holders",
            lambda holder: (holder <= request)
            & (request["requested_at"] < _expires_at(holder)),
        )
    )


def suppress_repeats(shop: Shop, calls: DataFrame) -> None:
    """Route a batch of keyed requests to the accepted, replayed and conflicting tables."""
    new_requests = materialize(
        shop.unseen(
            calls.distinct(),
            ["command_id"],
            *_REQUEST_QUEUE.decided_in,
            dated_by="requested_at",
        )
    )
    holders_by_key = _collect_key_holders(
        shop, new_requests.select(*REQUEST_KEY, _request_struct().alias("call"))
    )
    holder = _find_key_holder(_request_struct())
    is_conflict = holder["request_hash"] != col("request_hash")
    classified = lookup_join(new_requests, holders_by_key, REQUEST_KEY).select(
        *new_requests.columns,
        holder["command_id"].alias("holder_id"),
        when(is_conflict, ErrorCode.KEY_REUSED.value).alias("error"),
    )
    destination = first_matching_result(
        ("holder_id = command_id", ACCEPTED_REQUESTS),
        ("error IS NULL", REPLAYED_REQUESTS),
        otherwise=CONFLICTING_REQUESTS,
    )
    columns_by_table = {
        ACCEPTED_REQUESTS: new_requests.columns,
        REPLAYED_REQUESTS: classified.columns[:-1],
        CONFLICTING_REQUESTS: classified.columns,
    }
    shop.publish_routed(
        classified, destination, columns_by_table, append_to=columns_by_table
    )


def run_stream_idempotent_requests(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    pace: TriggerConfig = DEFAULT_TRIGGER,
) -> DataFrame:
    """Accept one create-order request per key per 24 hours, and count its replays and conflicts."""
    job = StreamJob(spark, data_dir, target, pace)
    requests = job.feed("order_command").filter(col("operation") == CREATE_ORDER)
    keyed_requests = requests.dropna(subset=[*REQUEST_KEY, "request_hash"])
    job.start_in_order(
        "idempotent_requests", keyed_requests, _REQUEST_QUEUE, suppress_repeats
    )
    shop = job.finish()
    report = shop[ACCEPTED_REQUESTS].select("command_id", *REQUEST_KEY)
    for table, count_column in (
        (REPLAYED_REQUESTS, "replays"),
        (CONFLICTING_REQUESTS, "conflicts"),
    ):
        suppressed = shop[table].groupBy(col("holder_id").alias("command_id"))
        report = report.join(
            suppressed.agg(count("*").alias(count_column)), "command_id", "left"
        )
    return report.fillna(0)
