"""Exact ranks, ntiles and cumulative shares that avoid sorting a whole table in one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr, lit, posexplode, when

from shoptally.operators.groups import lookup_join
from shoptally.operators.ordering import Ordering
from shoptally.sources.scratch import materialize


def add_row_numbers(
    df: DataFrame, name: str, order: Sequence[Column | str], after: int = 0
) -> DataFrame:
    """Add deterministic, consecutive row numbers sorted by `order`, starting at `after + 1`."""
    numbered = Ordering.of(df, [], order).running_sums(df, {name: lit(1)})
    return numbered.withColumn(name, col(name) + after)


def add_descending_cumulative_sum(
    df: DataFrame, amount_column: str, id_column: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Add `cumulative` and `total` sums of an amount, ordered by amount descending, id ascending."""
    amount = col(amount_column)
    ordering = Ordering.of(df, partition_by, [-amount, id_column])
    return ordering.running_sums(df, {"cumulative": amount}, {"total": amount})


def rank_values(
    df: DataFrame,
    value_column: str,
    partition_by: Sequence[str] = (),
    descending: bool = False,
) -> DataFrame:
    """Add `dense_rank`, `percent_rank` and the group's `total` for `value_column`.

    Ranks are computed over distinct values, so any number of tied rows is ranked as a single row.
    """
    group_keys = [*partition_by, value_column]
    value_stats = df.groupBy(*group_keys).agg(
        count("*").alias("_ties"), F.sum(value_column).alias("_sum")
    )
    ordering = Ordering.of(
        df, partition_by, [-col(value_column) if descending else col(value_column)]
    )
    ranked = ordering.running_sums(
        materialize(value_stats),
        {"dense_rank": lit(1), "_reached": col("_ties")},
        {"_size": col("_ties"), "total": col("_sum")},
    )
    percent_rank = expr("zeroifnull(try_divide(_reached - _ties, _size - 1))")
    ranks = ranked.select(
        *group_keys, "dense_rank", "total", percent_rank.alias("percent_rank")
    )
    # Put the value before the group in the join key: a high-cardinality leading key sorts faster.
    joined = lookup_join(df, ranks, [value_column, *partition_by], "inner")
    return joined.select(*group_keys, *joined.drop(*group_keys).columns)


def add_ntile_scores(
    df: DataFrame,
    id_column: str,
    scores: Mapping[str, Column],
    num_buckets: int,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Add SQL's `ntile(num_buckets)` for each numeric sort expression in `scores`.

    Ties are broken by ascending id. All scores are ranked in one pass, as separate groups of an
    unpivoted table.
    """
    measures = posexplode(array(*scores.values())).alias("measure", "value")
    unpivoted = df.select(id_column, *partition_by, measures)
    ordering = Ordering.of(unpivoted, [*partition_by, "measure"], ["value", id_column])
    ranked = ordering.running_sums(unpivoted, {"place": lit(1)}, {"size": lit(1)})
    # The first `size % num_buckets` buckets each get one extra row.
    base_size = f"(size DIV {num_buckets})"
    remainder = f"(size % {num_buckets})"
    bucket = expr(
        f"1 + CAST(IF(place <= {remainder} * ({base_size} + 1),"
        f" (place - 1) DIV ({base_size} + 1), (place - 1 - {remainder}) DIV {base_size}) AS INT)"
    )
    scored = ranked.groupBy(id_column).agg(
        *(
            F.max(when(col("measure") == index, bucket)).alias(name)
            for index, name in enumerate(scores)
        )
    )
    return df.join(scored, id_column)
