"""FIFO admission control: grant all-or-nothing requests against limited resources.

The result is identical to processing the requests sequentially. A request is granted if each of its
claims fits in the capacity left by earlier granted requests; a rejected request consumes nothing.
Resources include stock for orders, the outstanding balance for payments and single-use request keys.

The work is reduced in three steps:

1. Uncontended resources, which can satisfy all their claims, cause no rejections and are dropped.
2. A scope with at most `max_task_rows` remaining claims is processed sequentially in one task.
3. Larger scopes are pruned in parallel until they fit. A request is rejected if it doesn't fit
   even when no earlier pending request is granted, and granted if it fits even when all of them
   are. If pruning stalls on a long chain of dependent requests, the scope's earliest
   `max_task_rows` claims are processed sequentially, so every other pass makes that much progress.
"""

import math
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    concat_ws,
    lit,
    when,
    xxhash64,
)

from shoptally.operators.components import connected_components
from shoptally.operators.groups import lookup_join, union_all
from shoptally.operators.ordering import Ordering
from shoptally.settings import max_task_rows
from shoptally.sources.scratch import materialize

_RESOURCE_KEY = ["scope", "resource"]
_ARRIVAL_ORDER = ["arrived_at", "request_id"]
_CLAIM_COLUMNS = [*_RESOURCE_KEY, *_ARRIVAL_ORDER, "amount", "capacity"]


def find_rejected_requests(
    claims: DataFrame, split_above: float = math.inf
) -> DataFrame:
    """Return the `request_id` of every rejected request.

    `claims` is read several times. It has one row per request and resource, without nulls:

    - `request_id` (bigint) and `arrived_at`: requests are ordered by `(arrived_at, request_id)`.
    - `scope`: the same for all claims of a request. Scopes share no resources.
    - `resource` and the positive `amount` requested.
    - `capacity`: the cumulative supply of the resource at the time of this request.

    If any scope has more than `split_above` claims, all scopes are first split with
    `partition_by_contention`.
    """
    limit = max_task_rows(claims.sparkSession)
    pending = claims.select(_CLAIM_COLUMNS)
    max_scope_size = (
        pending.groupBy("scope").count().agg(F.max("count")).first()[0] or 0
    )
    if max_scope_size > split_above:
        return find_rejected_requests(partition_by_contention(pending))
    if max_scope_size <= limit:
        return _reject_sequentially(_filter_contended_claims(pending))
    rejected_dfs, backlog = [], math.inf
    while True:
        over_capacity = (
            pending.filter("amount > capacity").select("request_id").distinct()
        )
        rejected_dfs.append(over_capacity)
        pending = materialize(
            _filter_contended_claims(
                pending.join(over_capacity, "request_id", "left_anti")
            )
        )
        large_scopes = materialize(_find_large_scopes(pending, limit))
        previous_backlog = backlog
        backlog = _total_claim_count(large_scopes)
        rejected_dfs.append(
            _reject_sequentially(
                lookup_join(pending, large_scopes, ["scope"], "left_anti")
            )
        )
        if not backlog:
            return union_all(rejected_dfs)
        pending = lookup_join(pending, large_scopes, ["scope"], "left_semi")
        ordering = Ordering.of(pending, _RESOURCE_KEY, _ARRIVAL_ORDER)
        is_stalled = previous_backlog - backlog < limit
        decisions = (
            _decide_earliest(pending, limit)
            if is_stalled
            else _grant_guaranteed_requests(pending, ordering)
        )
        decisions = materialize(decisions)
        rejected_dfs.append(decisions.filter("NOT granted").select("request_id"))
        pending = materialize(_drop_decided_claims(pending, decisions, ordering))


def partition_by_contention(claims: DataFrame) -> DataFrame:
    """Return the claims on contended resources, regrouped into the smallest independent scopes.

    Two contended resources share a scope only if a chain of requests connects them.
    """
    resource = concat_ws(" ", *_RESOURCE_KEY)
    contended = _filter_contended_claims(claims).withColumns(
        {"resource": resource, "node": xxhash64(resource)}
    )
    contended = materialize(contended)
    min_nodes = contended.groupBy("request_id").agg(F.min("node").alias("a"))
    edges = (
        contended.join(min_nodes, "request_id")
        .selectExpr("scope", "a", "node AS b")
        .filter("a != b")
    )
    with_components = lookup_join(
        contended, connected_components(edges.distinct()), ["node"]
    )
    return materialize(
        with_components.withColumn("scope", coalesce("component", "node")).select(
            _CLAIM_COLUMNS
        )
    )


def _find_large_scopes(claims: DataFrame, limit: int) -> DataFrame:
    return claims.groupBy("scope").count().filter(col("count") > limit)


def _total_claim_count(scopes: DataFrame) -> int:
    return scopes.agg(F.sum("count")).first()[0] or 0


def _filter_contended_claims(claims: DataFrame) -> DataFrame:
    demand = claims.groupBy(_RESOURCE_KEY).agg(
        (F.sum("amount") > F.min("capacity")).alias("scarce")
    )
    return lookup_join(claims, demand.filter("scarce"), _RESOURCE_KEY, "left_semi")


def _grant_guaranteed_requests(claims: DataFrame, ordering: Ordering) -> DataFrame:
    """Grant the requests that fit even if all earlier pending requests are granted."""
    return (
        ordering.running_sums(claims, {"wanted": col("amount")})
        .groupBy("request_id")
        .agg(bool_and(col("wanted") <= col("capacity")).alias("granted"))
        .filter("granted")
    )


def _decide_earliest(claims: DataFrame, limit: int) -> DataFrame:
    """Return decisions for the requests that own each scope's first `limit` claims."""
    requests = materialize(claims.groupBy("scope", *_ARRIVAL_ORDER).count())
    earliest = materialize(
        Ordering.of(requests, ["scope"], _ARRIVAL_ORDER)
        .running_sums(requests, {"reached": col("count")})
        .filter(col("reached") - col("count") < limit)
        .select("request_id")
    )
    rejected = _reject_sequentially(claims.join(earliest, "request_id", "left_semi"))
    decisions = earliest.join(
        rejected.withColumn("granted", lit(False)), "request_id", "left"
    )
    return decisions.fillna({"granted": True})


def _drop_decided_claims(
    claims: DataFrame, decisions: DataFrame, ordering: Ordering
) -> DataFrame:
    """Return the pending claims, with earlier granted amounts deducted from their capacity."""
    with_decisions = claims.join(decisions, "request_id", "left")
    granted_amount = when(col("granted"), col("amount")).otherwise(0)
    return (
        ordering.running_sums(with_decisions, {"taken": granted_amount})
        .filter(col("granted").isNull())
        .withColumn("capacity", col("capacity") - col("taken"))
        .select(_CLAIM_COLUMNS)
    )


def _reject_sequentially(claims: DataFrame) -> DataFrame:
    """Process each scope in order and return rejected ids. The caller must bound scope sizes."""
    columns = ["scope", "request_id", "resource", "amount", "capacity"]

    # Nested so that it is serialized with the task and executors don't need this package installed.
    def process_partition(batches):
        rows = chain.from_iterable(
            zip(
                *(
                    batch[column].to_numpy(zero_copy_only=False).tolist()
                    for column in columns
                )
            )
            for batch in batches
        )
        rejected_ids = []
        for _, scope_claims in groupby(rows, itemgetter(0)):
            usage = {}
            for request_id, request_claims in groupby(scope_claims, itemgetter(1)):
                new_usage = {}
                for _, _, resource, amount, capacity in request_claims:
                    new_usage[resource] = usage.get(resource, 0) + amount
                    if new_usage[resource] > capacity:
                        rejected_ids.append(request_id)
                        break
                else:
                    usage.update(new_usage)
        yield pa.record_batch([pa.array(rejected_ids, pa.int64())], ["request_id"])

    sorted_claims = claims.repartition("scope").sortWithinPartitions(
        "scope", *_ARRIVAL_ORDER
    )
    return sorted_claims.select(columns).mapInArrow(
        process_partition, "request_id bigint"
    )
