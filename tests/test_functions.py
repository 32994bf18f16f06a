import json
from datetime import UTC, date, datetime
from decimal import Decimal
from itertools import product
from uuid import UUID

from pyspark.sql.functions import col, lit

from shoptally.functions.dates import (
    days_between,
    timestamp_literal,
    month_start,
    utc_date,
)
from shoptally.functions.json_text import is_json_document, is_json_object
from shoptally.functions.money import compare_ratio
from shoptally.functions.text import normalise_text, stable_uuid
from tests.support.messy import PAYLOADS
from tests.support.results import collect_rows, collect_values

# Synthetic JSON edge cases, including injection attempts that escape an enclosing document.
JSON_EDGE_CASES = [
    '{},"marker":true}',
    '[]],"marker":true}',
    '{},"other":1',
    '{"a":1,"a":2}',
    '{"a":1,}',
    '{"a":1}\n}',
    '{"a":-}',
    '{"a":"b"c"}',
    "{" + '"a":"b",' * 20_000 + '"a":0}',
    '{"a":NaN}',
    '{"a":01}',
    '{"a":1.}',
    '{"a":1e999}',
    '{"a":"\t"}',
    '{"a":"\\x"}',
    '{"a":"\\ud800"}',
    "{a:1}",
    "[tru]",
    "[] // note",
    "\ufeff{}",
    "{}\u00a0",
    "{}\x00",
    "[" * 300 + "]" * 300,
    "[" + "9" * 2000 + "]",
]


def get_strict_json_type(text: str) -> type | None:
    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        return type(json.loads(text, parse_constant=reject_constant))
    except ValueError:
        return None


def test_json_validation_matches_strict_parser(spark):
    tokens = ["{", "}", "[", "]", ",", '"a":', "1", " "]
    generated = [
        "".join(parts)
        for length in (2, 3, 4)
        for parts in product(tokens, repeat=length)
    ]
    inputs = sorted({*PAYLOADS, *JSON_EDGE_CASES, *generated})
    result_df = spark.createDataFrame(
        [(text,) for text in inputs], "text string"
    ).select(
        "text",
        is_json_object("text").alias("object"),
        is_json_document("text").alias("document"),
    )
    assert collect_rows(result_df) == [
        (
            text,
            get_strict_json_type(text) is dict,
            get_strict_json_type(text) in (dict, list),
        )
        for text in inputs
    ]


def test_date_functions_use_utc(spark):
    before = timestamp_literal(datetime(2026, 2, 28, 23, 59))
    after = timestamp_literal(datetime(2026, 3, 1, 0, 1))
    columns = {
        "day": utc_date(after),
        "month": month_start(before),
        "midnights": days_between(before, after),
        "before_1970": utc_date(
            timestamp_literal(datetime(1969, 12, 31, 23, 59, 59, 999_999, UTC))
        ),
    }
    assert collect_rows(spark.range(1).withColumns(columns), *columns) == [
        (date(2026, 3, 1), date(2026, 2, 1), 1, date(1969, 12, 31))
    ]


def test_compare_ratio_exceeds_double_precision(spark):
    total = Decimal(10**14)
    epsilon = Decimal("0.0001")
    cases = [(total * 4 / 5 + sign * epsilon, total, sign) for sign in (-1, 0, 1)]
    cases += [(Decimal(-9), Decimal(-10), 1), (epsilon, Decimal(0), None)]
    df = spark.createDataFrame(
        cases, "part decimal(19,4), whole decimal(19,4), sign int"
    )
    result_df = df.withColumn("sign", compare_ratio("part", "whole", 0.8))
    assert collect_rows(result_df) == sorted(cases)


def test_normalise_text_only_trims_spaces_and_lowercases_ascii(spark):
    result_df = spark.range(1).select(normalise_text(lit("  ÀB c\t ")).alias("text"))
    assert collect_values(result_df, "text") == ["Àb c\t"]


def test_stable_uuids_are_valid_unique_and_deterministic(spark):
    df = spark.range(1000).select(stable_uuid("test", col("id")).alias("uuid"))
    uuids = collect_values(df, "uuid")
    assert len(set(uuids)) == 1000
    assert all(
        str(UUID(value)) == value and UUID(value).version == 8 for value in uuids
    )
    assert collect_values(df, "uuid") == uuids
