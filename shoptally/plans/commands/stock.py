"""Update stored stock using deltas only, so that multiple jobs can share a target.

Two jobs apply the stock changes of commands provisionally, without finalizing the commands, and
record these *advances* per product. The next job to apply such commands, provisionally or not,
reverts the advances first.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from shoptally.sources.changes import Append, Replace, Upsert
from shoptally.sources.shop import Shop

ADVANCES = "stock_advance"
OVERFLOWS = "stock_overflow"

_LEAST, _MOST = -(2**31), 2**31 - 1


def move_stock(shop: Shop, movements: DataFrame) -> None:
    """Add the `units` in `movements` to each product's stock. Call this within an open edition.

    Stock is clamped to the 32-bit integer range so that one extreme quantity can't fail the whole
    batch. The excess units are recorded in `stock_overflow`.
    """
    products = shop["product"]
    deltas = (
        movements.groupBy("product_id")
        .agg(F.sum("units").alias("units"))
        .filter("units != 0")
    )
    unclamped_stock = expr("stock_quantity + units")
    clamped_stock = expr(
        f"int(greatest(least(stock_quantity + units, {_MOST}), {_LEAST}))"
    )
    updated = products.join(deltas, "product_id").withColumns(
        {"stock_quantity": clamped_stock, "units": unclamped_stock - clamped_stock}
    )
    shop.publish({"product": Upsert(updated.drop("units"), ["product_id"])})
    if (
        not shop.last_written("product")
        .filter(f"stock_quantity IN ({_LEAST}, {_MOST})")
        .isEmpty()
    ):
        shop.publish(
            {
                OVERFLOWS: Append(
                    updated.filter("units != 0").select("product_id", "units")
                )
            }
        )


def advance_stock(shop: Shop, operation: str, movements: DataFrame) -> None:
    """Provisionally apply the stock `movements` expected from one operation's pending commands."""
    move_stock(shop, movements)
    advances = movements.filter("units != 0").withColumn("operation", lit(operation))
    shop.publish({ADVANCES: Append(advances)})


def revert_stock_advances(shop: Shop, operations: Sequence[str]) -> None:
    should_revert = col("operation").isin(*operations)
    if (
        ADVANCES in shop
        and not (to_revert := shop[ADVANCES].filter(should_revert)).isEmpty()
    ):
        move_stock(shop, to_revert.selectExpr("product_id", "-units AS units"))
        shop.publish({ADVANCES: Replace(shop[ADVANCES].filter(~should_revert))})
