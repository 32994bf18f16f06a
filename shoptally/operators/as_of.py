"""As-of join for point-in-time lookups."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shoptally.operators.groups import union_all
from shoptally.operators.ordering import Ordering


def as_of_join(
    df: DataFrame,
    row_order: tuple[str, str],
    history: DataFrame,
    history_order: tuple[str, str],
    keys: Sequence[str],
    value: str,
) -> DataFrame:
    """Add `value` from the latest matching `history` row at or before each row's timestamp.

    `row_order` and `history_order` each name a timestamp column and a tiebreaker id column. Both
    sides are unioned into one timeline and the value is forward-filled, so the cost per key is the
    sum of its rows and versions rather than their product, as it would be in a range join.
    """

    def to_timeline(
        source_df: DataFrame, order_by: tuple[str, str], is_probe: bool, *columns: str
    ) -> DataFrame:
        time_column, tiebreaker = order_by
        return source_df.selectExpr(
            *columns,
            f"{time_column} AS _at",
            f"{is_probe} AS _asks",
            f"{tiebreaker} AS _tie",
        )

    probes = to_timeline(df, row_order, True, "*")
    versions = to_timeline(history, history_order, False, *keys, value)
    ordering = Ordering.of(
        union_all([probes, versions]), keys, ["_at", "_asks", "_tie"]
    )
    filled = ordering.latest(
        union_all([probes, versions.distinct()]), "_answer", col(value)
    )
    return filled.filter("_asks").select(*df.columns, col("_answer").alias(value))
