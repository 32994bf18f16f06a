"""Surrogate key generation. New ids exceed all ids in use and are stable across task retries."""

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from threading import Lock

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, pmod, xxhash64

from shoptally.model.tables import TABLES, archive_table_name
from shoptally.operators.groups import union_all
from shoptally.sources.changes import StoredTable, is_exported
from shoptally.sources.files import HadoopFileSystem

# Number of hash buckets. Bucket n allocates the id offsets n, n + LANES, n + 2 * LANES, ...
LANES = 10_000

# Allocation never reaches this bound, so mistyped ids at or above it don't need to be reserved.
_ID_UPPER_BOUND = 2**62

# Other tables can reference an order before its header arrives. Allocating that id to a new order
# would link it to another order's lines and payments.
_ID_REFERENCES = {
    "sales_order": {
        "order_item": "order_id",
        "payment": "order_id",
        "stock_movement": "order_id",
        "order_change": "order_id",
        "idempotency_ledger": "try_cast(resource_id AS BIGINT)",
    }
}


class IdAllocator:
    """Allocates surrogate ids for a shop's tables.

    `notes` holds each table's high-water mark and the folders already scanned. This state is
    persisted in the shop's editions, so a job scans only data added since the previous job.
    """

    def __init__(
        self,
        spark: SparkSession,
        locate: Callable[[str], StoredTable | None],
        notes: dict,
    ):
        self._spark = spark
        self._files = HadoopFileSystem(spark)
        self._locate = locate
        self._reading = Lock()
        self._highest: dict[str, int] = dict(notes.get("highest", {}))
        self._searched: dict[str, list[str]] = dict(notes.get("searched", {}))

    @property
    def notes(self) -> dict:
        with self._reading:
            return {"highest": dict(self._highest), "searched": dict(self._searched)}

    def last(self, *tables: str) -> dict[str, int]:
        """Return the maximum id in use for each table, or 0 if there is none.

        A folder containing ids for several of the `tables` is scanned once for all of them.
        """
        with self._reading:
            versions, scans = {}, defaultdict(dict)
            for table in tables:
                versions[table], pending_scans = self._unsearched(table)
                for source_table, folders, id_expr in pending_scans:
                    scans[source_table, folders][table] = id_expr
            if scans:
                ids_df = union_all(
                    self._candidates(*source, ids) for source, ids in scans.items()
                )
                max_ids = ids_df.agg(
                    *(F.max(table) for table in ids_df.columns)
                ).first()
                for table, max_id in zip(ids_df.columns, max_ids):
                    if max_id is not None:
                        self._highest[table] = max(
                            max_id, self._highest.get(table, max_id)
                        )
            self._searched |= versions
            return {table: self._highest.get(table, 0) for table in tables}

    def keep_clear_of(self, rows: DataFrame, table: str) -> None:
        """Reserve the ids of `table` referenced in `rows` so that they are never allocated."""
        id_col = col(TABLES[table].id_column)
        (max_id,) = rows.filter(id_col < _ID_UPPER_BOUND).agg(F.max(id_col)).first()
        with self._reading:
            self._highest[table] = max(max_id or 0, self._highest.get(table, 0))

    def assign(
        self,
        rows: DataFrame,
        table: str,
        key: Sequence[str],
        order_by: Sequence[str] = (),
    ) -> DataFrame:
        """Add the id column of `table` to rows uniquely identified by `key` and `order_by`.

        The few rows that may share a `key` get ids that increase with `order_by`. Ids have gaps,
        which avoids a global sort and count; use `add_row_numbers` for consecutive ids.
        """
        start_id = self.last(table)[table] + 1
        row_number = F.row_number().over(
            Window.partitionBy("_lane").orderBy(*key, *order_by)
        )
        new_id = expr(f"{start_id} + _lane + (bigint(_turn) - 1) * {LANES}")
        return (
            rows.withColumn("_lane", pmod(xxhash64(*key), LANES))
            .withColumn("_turn", row_number)
            .withColumn(TABLES[table].id_column, new_id)
            .drop("_lane", "_turn")
        )

    def _unsearched(
        self, table: str
    ) -> tuple[list[str], list[tuple[str, tuple[str, ...], str]]]:
        """Return the versions of all folders that may contain ids of `table`, and pending scans.

        Each pending scan is a tuple of (source table name, unscanned folders, id expression).
        """
        scanned = set(self._searched.get(table, ()))
        versions = []
        pending_scans = []
        id_columns = dict.fromkeys(
            [table, archive_table_name(table)], TABLES[table].id_column
        )
        for source_table, id_expr in (
            id_columns | _ID_REFERENCES.get(table, {})
        ).items():
            if not (stored_table := self._locate(source_table)):
                continue
            folder_versions = {
                folder: self._version(folder) for folder in stored_table.folders
            }
            versions += folder_versions.values()
            if unscanned := [
                folder
                for folder, version in folder_versions.items()
                if version not in scanned
            ]:
                pending_scans.append((source_table, tuple(unscanned), id_expr))
        return versions, pending_scans

    def _candidates(
        self, source_table: str, folders: Sequence[str], ids: Mapping[str, str]
    ) -> DataFrame:
        """Read candidate maximum ids from `folders`, with one column per table in `ids`."""
        df = self._spark.read.schema(self._locate(source_table).schema).parquet(
            *folders
        )
        if all(table in self._highest for table in ids):
            # Predicate pushdown lets the scan skip files with no ids above the high-water marks.
            df = df.filter(
                " OR ".join(f"{ids[name]} > {self._highest[name]}" for name in ids)
            )
        return df.selectExpr(*(f"{ids[table]} AS {table}" for table in ids))

    def _version(self, folder: str) -> str:
        """Return a folder's version key. Job outputs are immutable, but exports can gain files."""
        return f"{folder} {self._files.size(folder)}" if is_exported(folder) else folder
