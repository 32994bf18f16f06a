"""Shared business logic expressions based on the data model's column names."""

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, when

from shoptally.functions.money import to_money
from shoptally.model.vocabulary import (
    CANCELLED,
    DELETE,
    FINALISED_STATUSES,
    INSERT,
    STOCK_IN,
    STOCK_OUT,
    UPDATE,
)


def is_finalised() -> Column:
    return col("status").isin(*FINALISED_STATUSES)


def is_cancelled() -> Column:
    return col("status") == CANCELLED


def line_total() -> Column:
    return to_money(col("quantity") * col("unit_price"))


def quantity_moved(movement_type: str) -> Column:
    """Return the quantity for stock movements of the given type, otherwise 0."""
    matches_type = col("movement_type") == movement_type
    return when(matches_type, col("quantity").cast("bigint")).otherwise(0)


def signed_quantity() -> Column:
    """Return a movement's net stock change, or 0 for types other than IN and OUT."""
    return quantity_moved(STOCK_IN) - quantity_moved(STOCK_OUT)


def write_action(exists_before: Column, exists_after: Column) -> Column:
    """Classify a write as an insert, update or delete from the row's existence before and after."""
    return when(~exists_before, INSERT).when(~exists_after, DELETE).otherwise(UPDATE)


def first_matching_result(
    *rules: tuple[Column | str, str | int], otherwise: str | int | None = None
) -> Column:
    """Return the result of the first matching `(condition, result)` rule as a string.

    Each condition is a Column or a SQL expression string.
    """
    first_rule, *remaining_rules = (
        (expr(condition) if isinstance(condition, str) else condition, str(result))
        for condition, result in rules
    )
    case_expr = when(*first_rule)
    for rule in remaining_rules:
        case_expr = case_expr.when(*rule)
    return case_expr if otherwise is None else case_expr.otherwise(str(otherwise))
