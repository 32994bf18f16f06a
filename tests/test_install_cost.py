"""Installation steps avoid reprocessing the full set of order lines."""

import re

from shoptally import Shop
from shoptally.model.tables import archive_table_name
from shoptally.operators.ranking import rank_values
from shoptally.plans.loading import posting
from shoptally.plans.publishing import snapshot
from shoptally.plans.reports.sales import daily_sales, order_totals, read_sales
from shoptally.settings import DEFAULT_AS_OF
from shoptally.sources.changes import Replace
from tests.support.results import collect_rows

TWO_SALES = {
    "sales_order": [{"status": "PAID"}, {"status": "PAID"}],
    "order_item": [{"order_id": 1}, {"order_id": 2}],
}


def test_posting_aggregates_only_unpaid_order_lines(spark, export, target, monkeypatch):
    aggregated_rows = []

    def spy_order_totals(orders_df, items_df):
        aggregated_rows.extend(collect_rows(items_df, "order_id"))
        return order_totals(orders_df, items_df)

    monkeypatch.setattr(posting, "order_totals", spy_order_totals)
    tables = TWO_SALES | {"sales_order": [{"status": "PAID"}] * 3}
    shop = Shop(
        spark, export(**tables, product=[{}], payment=[{"order_id": 1}])
    ).branch(target)
    posting.post_finalised_orders(shop)
    assert aggregated_rows == [(2,)]
    assert collect_rows(shop["payment"], "order_id") == [(1,), (2,)]
    assert collect_rows(shop["order_without_payment"], "order_id") == [(3,)]


def test_snapshot_reuses_precomputed_daily_sales(spark, export, target, monkeypatch):
    shop = Shop(spark, export(**TWO_SALES)).branch(target)
    daily_sales_df = daily_sales(read_sales(shop))
    monkeypatch.delattr(snapshot, "order_totals")
    snapshot.ensure_snapshot(shop, DEFAULT_AS_OF, daily_sales_df)
    assert collect_rows(shop[snapshot.SNAPSHOT].drop("loaded_at")) == collect_rows(
        daily_sales_df
    )


def test_snapshot_includes_archived_orders(spark, export, target):
    shop = Shop(spark, export(**TWO_SALES)).branch(target)
    for table in TWO_SALES:
        archived, live = (
            Replace(shop[table].filter(f"order_id = {order_id}")) for order_id in (1, 2)
        )
        shop.publish({archive_table_name(table): archived, table: live})
    snapshot.ensure_snapshot(shop, DEFAULT_AS_OF, daily_sales(read_sales(shop)))
    assert collect_rows(shop[snapshot.SNAPSHOT].selectExpr("sum(orders)")) == [(2,)]


def test_ranking_uses_value_as_first_join_key(spark, no_broadcasts, capsys):
    df = spark.range(4).selectExpr("id % 2 AS month", "id AS revenue")
    ranked_df = rank_values(df, "revenue", ["month"])
    ranked_df.explain()
    assert re.search(r"Join \[revenue#\w+, month#", capsys.readouterr().out)
    assert ranked_df.columns == [
        "month",
        "revenue",
        "dense_rank",
        "total",
        "percent_rank",
    ]
    assert collect_rows(ranked_df, "revenue", "dense_rank") == [
        (0, 1),
        (1, 1),
        (2, 2),
        (3, 2),
    ]
