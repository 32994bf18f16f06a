"""Small test corpora. All texts and credentials are synthetic."""

import random
import re
from importlib import resources

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

Rows = list[tuple[int | None, str | None]]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "key",
    "row",
    "count",
    "stays",
    "score",
    "block",
    "size",
    "length",
    "_bucket",
)

_SYLLABLES = "ba de fi go hu ka lé mi no pü ra se ti vo wu".split()
VOCABULARY = [
    a + b + c for a in _SYLLABLES for b in _SYLLABLES for c in ("", *_SYLLABLES)
]


def generate_text(seed: int, n_words: int) -> str:
    """Generate sentences of synthetic words."""
    rng = random.Random(seed)
    pools = (VOCABULARY if rng.random() < 0.7 else _SYLLABLES for _ in range(n_words))
    words = [rng.choice(pool) for pool in pools]
    sentences = (" ".join(words[start : start + 11]) for start in range(0, n_words, 11))
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Replace `n_edits` randomly chosen words in the text."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = rng.choice(VOCABULARY)
    return " ".join(words)


def make_edge_case_rows() -> Rows:
    """Return rows covering nulls, blank and very long texts, and duplicate texts, rows and IDs."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b"),
        (4, "One"),
        (5, "oNE"),
        (6, "É é\xa0x \x00 日本語 😀 İ"),
        (None, generate_text(1, 90)),
        (None, None),
        (7, generate_text(1, 90)),
        (8, generate_text(2, 90)),
        (8, generate_text(2, 90)),
        (9, generate_text(3, 90)),
        (9, generate_text(4, 90)),
        (-(2**62), generate_text(5, 120_000)),
        (2**62, "z" * 3000),
    ]


def documents(spark: SparkSession, rows: Rows, id_column: str = "doc_id") -> DataFrame:
    """Build a three-partition DataFrame with extra columns that collide with internal names."""
    schema = pa.schema({id_column: pa.int64(), "text": pa.string()})
    table = pa.table(
        [[row[0] for row in rows], [row[1] for row in rows]], schema=schema
    )
    extra_columns = {name: lit("extra") for name in CONFLICTING_COLUMNS}
    return spark.createDataFrame(table).repartition(3).withColumns(extra_columns)


def stored(folder: str, table: str, *columns: str) -> list[tuple]:
    rows = pq.read_table(f"{folder}/{table}.parquet", columns=list(columns)).to_pylist()
    return [tuple(row.values()) for row in rows]


def extract_words(
    text: str | None, pattern: bytes = rb"[^\x20\x09-\x0D]+"
) -> list[bytes]:
    return re.findall(pattern, (text or "").encode().lower())


def sort_rows(rows) -> list[tuple]:
    """Sort rows with nulls first, matching the order of `collect_rows`."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def read_sql(name: str) -> str:
    return (resources.files("shoptally.llm") / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )
