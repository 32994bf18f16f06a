"""Tests that distributed operators match simple single-task reference implementations."""

from random import Random

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    dense_rank,
    desc,
    lag,
    last,
    lead,
    ntile,
    percent_rank,
    sort_array,
)

from shoptally.operators.admission import (
    partition_by_contention,
    find_rejected_requests,
)
from shoptally.operators.as_of import as_of_join
from shoptally.operators.components import connected_components
from shoptally.operators.ordering import Ordering
from shoptally.operators.ranking import add_row_numbers, rank_values, add_ntile_scores
from tests.support.results import collect_rows, collect_values

CLAIMS_SCHEMA = "scope int, arrived_at int, request_id bigint, resource int, amount int, capacity int"


@pytest.fixture(autouse=True)
def generated_code(setting):
    """Enable whole-stage codegen, as in production. Job tests run the operators interpreted."""
    with setting("spark.sql.codegen.wholeStage", True):
        yield


@pytest.fixture(scope="module")
def skewed(spark) -> DataFrame:
    """Return rows with two hot keys (one null), many small groups, many ties and long null runs."""
    return spark.range(600).selectExpr(
        "id",
        "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN NULL ELSE string(id % 50) END AS key",
        "timestamp_micros(pmod(hash(id), 4)) AS at",
        "pmod(hash(id, 1), 7) - 3 AS amount",
        "IF(id % 101 = 7, id, NULL) AS rare",
    )


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_range_partitioned_windows_match_native_windows(skewed, keys, tiny_tasks):
    ordering = Ordering.of(skewed, keys, ["at", "id"])
    window = Window.partitionBy(*keys).orderBy("at", "id")
    amount = col("amount")
    cases = [
        (ordering.running_sums(skewed, {"x": amount}), F.sum(amount).over(window)),
        (
            ordering.running_sums(skewed, {}, {"x": amount}),
            F.sum(amount).over(Window.partitionBy(*keys)),
        ),
        (ordering.previous(skewed, "x", amount), lag(amount).over(window)),
        (ordering.following(skewed, "x", amount), lead(amount).over(window)),
        (ordering.latest(skewed, "x", col("rare")), last("rare", True).over(window)),
    ]
    assert ordering.cuts
    for actual_df, expected_col in cases:
        assert collect_rows(actual_df) == collect_rows(
            skewed.withColumn("x", expected_col)
        )


def test_rows_are_numbered_in_byte_order_without_gaps(spark):
    prefixes = ("", "Z", "a", "é", "\uffee", "😀", '"')
    texts = [f"{prefix}{number}" for prefix in prefixes for number in range(20)]
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    assert collect_rows(
        add_row_numbers(df, "n", ["text"], after=10), "n", "text"
    ) == list(enumerate(sorted(texts, key=str.encode), 11))


@pytest.mark.parametrize("size", [0, 3, 7, 123])
def test_ntile_scores_match_native_ntile(skewed, size):
    df = skewed.filter(col("id") < size)
    scores = {"varied": col("amount"), "tied": col("amount") * 0}
    expected_cols = {
        name: ntile(5).over(Window.orderBy(value, "id"))
        for name, value in scores.items()
    }
    assert collect_rows(add_ntile_scores(df, "id", scores, 5)) == collect_rows(
        df.withColumns(expected_cols)
    )


def test_rank_values_matches_native_rank_functions(skewed, tiny_tasks):
    df = skewed.dropna(subset="key")
    window = Window.partitionBy("key").orderBy(desc("amount"))
    ranked_df = rank_values(df, "amount", ["key"], descending=True)
    assert collect_rows(ranked_df, "id", "dense_rank", "percent_rank") == collect_rows(
        df.select("id", dense_rank().over(window), percent_rank().over(window))
    )


def test_as_of_join_matches_linear_search(spark, tiny_tasks):
    rng = Random(1)
    lookups = [
        (rng.choice("aaab?"), rng.randrange(40), row_id) for row_id in range(300)
    ]
    history = [(rng.choice("aab"), rng.randrange(5, 40), n, -n) for n in range(30)]
    joined_df = as_of_join(
        spark.createDataFrame(lookups, "key string, at int, id int"),
        ("at", "id"),
        spark.createDataFrame(history, "key string, since int, version int, value int"),
        ("since", "version"),
        keys=["key"],
        value="value",
    )

    def get_value_as_of(key: str, ts: int) -> int | None:
        return max(
            (row for row in history if row[0] == key and row[1] <= ts), default=[None]
        )[-1]

    assert collect_rows(joined_df) == [
        (key, ts, n, get_value_as_of(key, ts)) for key, ts, n in sorted(lookups)
    ]


def assert_matches_sequential_allocation(spark, claims: list[tuple], **options) -> None:
    allocated, rejected_ids = {}, []
    for request in sorted({claim[:3] for claim in claims}):
        request_claims = [claim for claim in claims if claim[:3] == request]
        new_totals = {
            (c[0], c[3]): allocated.get((c[0], c[3]), 0) + c[4] for c in request_claims
        }
        if all(new_totals[c[0], c[3]] <= c[5] for c in request_claims):
            allocated |= new_totals
        else:
            rejected_ids.append(request[2])
    rejected_df = find_rejected_requests(
        spark.createDataFrame(claims, CLAIMS_SCHEMA), **options
    )
    assert collect_values(rejected_df, "request_id") == sorted(rejected_ids)


def test_admission_with_time_varying_capacity(spark, tiny_tasks):
    rng = Random(2)
    claims = []
    for request_id in rng.sample(range(1000), 120):
        scope = rng.choice([0, 0, 0, 0, 1, 2])
        arrived_at = rng.randrange(30)
        for resource in rng.sample(range(8), rng.randint(1, 3)):
            capacity = resource * 6 + (arrived_at > 10) * 9 - (arrived_at > 20) * 12
            claims.append(
                (scope, arrived_at, request_id, resource, rng.randint(1, 4), capacity)
            )
    assert_matches_sequential_allocation(spark, claims)


def test_admission_with_chained_request_dependencies(spark, tiny_tasks):
    assert_matches_sequential_allocation(
        spark, [(0, n, n, n + offset, 1, 1) for n in range(50) for offset in (0, 1)]
    )


def test_only_contending_requests_share_a_scope(spark):
    uncontended_resource = 99
    resources_by_request = {1: [1], 2: [1, 2], 3: [2], 4: [3], 5: [3], 6: [4]}
    claims = [
        (
            0,
            request_id,
            request_id,
            resource,
            1,
            50 if resource == uncontended_resource else 1,
        )
        for request_id, resources in resources_by_request.items()
        for resource in (*resources, uncontended_resource)
    ]
    contended_df = partition_by_contention(spark.createDataFrame(claims, CLAIMS_SCHEMA))
    scopes_df = contended_df.groupBy("scope").agg(
        sort_array(collect_set("request_id")).alias("ids")
    )
    assert collect_values(scopes_df, "ids") == [[1, 2, 3], [4, 5]]
    assert_matches_sequential_allocation(spark, claims, split_above=0)


def test_connected_components_of_long_chain_star_and_pair(spark, tiny_tasks):
    chain = Random(3).sample(range(300), 300)
    edges = [(1, a, b) for a, b in zip(chain, chain[1:])]
    edges += [(1, 1000, leaf) for leaf in range(1001, 1060)] + [(2, 2000, 2001)]
    components_df = connected_components(
        spark.createDataFrame(edges, "scope int, a bigint, b bigint")
    )
    members_df = components_df.groupBy("component").agg(
        sort_array(collect_list("node")).alias("nodes")
    )
    assert collect_values(members_df, "nodes") == [
        [*range(300)],
        [*range(1000, 1060)],
        [2000, 2001],
    ]
