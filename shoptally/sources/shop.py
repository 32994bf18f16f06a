"""Consistent snapshot reads and atomic multi-table commits for the shop's tables."""

import json
import logging
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial
from threading import Lock
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, explode
from pyspark.sql.types import StructType

from shoptally.errors import ConcurrentPublishError, InputError
from shoptally.model.tables import TABLES, archive_table_name
from shoptally.operators.groups import lookup_join, filter_by_keys, union_all
from shoptally.session import default_settings, run_concurrently
from shoptally.sources.changes import Change, StoredTable, is_exported
from shoptally.sources.files import HadoopFileSystem
from shoptally.sources.footers import read_common_columns
from shoptally.sources.identity import IdAllocator
from shoptally.sources.scratch import new_output_folder

log = logging.getLogger(__name__)

# With the default maxFileAge, a stream ignores files over a week older than the latest file seen.
_UNLIMITED_AGE = "36500d"

# Concurrent writers keep a file open per output partition, so tasks don't have to buffer and sort
# their rows. A task that reaches this limit falls back to sorting its remaining rows.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "8"}


def conform_to_schema(df: DataFrame, table: str) -> DataFrame:
    """Project and cast `df` to the declared schema of `table`; missing columns become null."""
    input_cols = set(df.columns)
    return df.selectExpr(
        *(
            f"CAST({field.name if field.name in input_cols else 'NULL'}"
            f" AS {field.dataType.simpleString()}) AS {field.name}"
            for field in TABLES[table].schema
        )
    )


class Shop:
    """A snapshot of the tables under one folder, as of when it was opened or last published to.

    The folder is either an export, with one `<table>.parquet` file or folder per table, or the
    target of earlier jobs. A target has numbered snapshots called editions, each a small manifest
    listing every table's Parquet folders. A job writes its data first and commits the manifest
    last, so its outputs become visible atomically and a failed job leaves the previous edition
    intact. Pass `edition` to read an earlier snapshot.
    """

    def __init__(self, spark: SparkSession, folder: str, edition: int | None = None):
        self.spark = spark
        self._files = HadoopFileSystem(spark)
        self.folder = self._files.absolute(str(folder))
        self._publishing = Lock()
        self._edition_is_open = False
        self.edition = 0
        self._own: dict[str, StoredTable] = {}
        manifest = {}
        latest_path = self._files.last_match(self._editions)
        if path := self._edition_path(edition) if edition else latest_path:
            manifest = json.loads(self._files.read_text(path))
            self.edition = manifest["edition"]
            self._own = _tables_from_json(manifest["own"])
            self._inherited = _tables_from_json(manifest["inherited"])
        else:
            exported = self._files.existing(
                self.folder, [f"{name}.parquet" for name in TABLES]
            )
            self._inherited = {
                name: StoredTable(table.schema, [f"{self.folder}/{name}.parquet"])
                for name, table in TABLES.items()
                if f"{name}.parquet" in exported
            }
        self.ids = IdAllocator(spark, self._stored, manifest.get("ids", {}))

    def branch(
        self, target: str | None, inherit: Collection[str] | None = None
    ) -> "Shop":
        """Open `target` for writing, or a new folder if it is None.

        Tables that the target hasn't written are inherited from this shop without copying data;
        `inherit` restricts which ones. This shop's files are never modified.
        """
        branch = type(self)(self.spark, target or new_output_folder(self.spark))
        branch._inherited |= {
            name: table
            for name, table in (self._inherited | self._own).items()
            if inherit is None or name in inherit
        }
        return branch

    @property
    def written_tables(self) -> list[str]:
        return sorted(self._own)

    @property
    def scattered_tables(self) -> list[str]:
        """Names of tables fragmented across multiple folders by appends or upserts."""
        return sorted(
            name for name, table in self._own.items() if len(table.folders) > 1
        )

    def _stored(self, name: str) -> StoredTable | None:
        return self._own.get(name) or self._inherited.get(name)

    def _required(self, name: str) -> StoredTable:
        if name not in self:
            raise InputError(f"there is no table {name} in {self.folder} or its input")
        return self._stored(name)

    def __contains__(self, name: str) -> bool:
        return self._stored(name) is not None

    def __getitem__(self, name: str) -> DataFrame:
        """Read a table using its declared or recorded schema."""
        return self._required(name).read(self.spark)

    def get(self, name: str) -> DataFrame | None:
        """Read a table, or return None if it doesn't exist."""
        return self[name] if name in self else None

    def with_archive(self, name: str) -> DataFrame:
        """Read a table, including its archived rows."""
        live_df = self._required(name).read(self.spark)
        if archive_table_name(name) not in self:
            return live_df
        return union_all([live_df, self[archive_table_name(name)]]).select(
            live_df.columns
        )

    def checked(self, name: str, optional_cols: Collection[str] = ()) -> DataFrame:
        """Read a table, raising on missing required columns that Spark would silently null-fill."""
        table = self._required(name)
        available_cols = set(table.schema.names)
        for part in filter(is_exported, table.parts):
            available_cols &= read_common_columns(
                self.spark.read.schema(table.schema).parquet(part)
            )
        available_cols.update(optional_cols)
        if missing := [
            column for column in TABLES[name].columns if column not in available_cols
        ]:
            raise InputError(f"{name} lacks the columns {', '.join(missing)}")
        return table.read(self.spark)

    def is_untouched(self, name: str) -> bool:
        """Return whether a table consists only of export data, unmodified by jobs."""
        return all(map(is_exported, self._required(name).folders))

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read an export's feed as a file stream, oldest files first."""
        if len(self._required(name).folders) != 1:
            raise InputError(
                f"{name} has been changed by jobs and is no longer a plain feed"
            )
        return self.stream_origin(name, files_per_batch)

    def stream_origin(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Stream a table's first base folder, ignoring later appends and upserts."""
        table = self._required(name)
        reader = self.spark.readStream.schema(table.schema).option(
            "maxFileAge", _UNLIMITED_AGE
        )
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # Spark can stream from a single file only if the path is a glob.
        parent, _, basename = table.parts[0].rpartition("/")
        return reader.parquet(f"{parent}/{{{basename}}}")

    def stream_new_folders(self, name: str) -> DataFrame:
        """Stream the path of each `folder` added to a table in this shop, once it is published."""
        entry_schema = "struct<parts array<string>, patches array<string>>"
        schema = f"edition bigint, own struct<{name} {entry_schema}>"
        reader = self.spark.readStream.schema(schema).option(
            "maxFileAge", _UNLIMITED_AGE
        )
        folder_col = explode(concat(f"own.{name}.parts", f"own.{name}.patches")).alias(
            "folder"
        )
        folders_df = reader.json(self._editions).select("edition", folder_col)
        return folders_df.filter(
            "contains(folder, format_string('/%010d-', edition))"
        ).select("folder")

    def last_written(self, name: str) -> DataFrame:
        """Return the rows inserted or updated by the latest write to a table."""
        return self._own[name].read_last_change(self.spark)

    def unseen(
        self,
        df: DataFrame,
        key: Sequence[str],
        *tables: str,
        dated_by: str | None = None,
    ) -> DataFrame:
        """Return the rows whose key is not yet in any of `tables`, to keep reruns idempotent.

        `dated_by` names a time column that has the same value across duplicates. Files older than
        the earliest row in `df` are then skipped, so micro-batches don't slow down as tables grow.
        """
        existing_dfs = [self[name] for name in tables if name in self]
        if not existing_dfs:
            return df
        if dated_by:
            min_time = df.agg(F.min(dated_by)).scalar()
            existing_dfs = [
                table.filter(col(dated_by) >= min_time) for table in existing_dfs
            ]
        keys_df = union_all(table.select(*key) for table in existing_dfs).distinct()
        return lookup_join(
            df, filter_by_keys(keys_df, df, key), key, "left_anti"
        ).select(df.columns)

    def publish(self, changes: Mapping[str, Change | Callable[[], Change]]) -> None:
        """Commit changes to multiple tables as one edition and advance this shop to it.

        Tables are written concurrently. A change that is expensive to prepare can be passed as a
        callable, which then runs in parallel with the other writes.
        """

        def write_table(name: str) -> StoredTable:
            change = changes[name]() if callable(changes[name]) else changes[name]
            return change.write(self._stored(name), self._new_folder(name))

        self._adopt(
            run_concurrently({name: partial(write_table, name) for name in changes})
        )

    def publish_routed(
        self,
        df: DataFrame,
        destination: Column,
        columns_by_table: Mapping[str, Sequence[str]],
        append_to: Collection[str] = (),
        subfolder: Column | None = None,
    ) -> DataFrame:
        """Publish each row to the table named by `destination`, in a single pass over `df`.

        `columns_by_table` lists each table's output columns. Tables in `append_to` are appended
        to; the rest are overwritten. `subfolder` is an optional low-cardinality subpartition key.
        Returns all written rows, including those without a destination.
        """
        folder = self._new_folder("-and-".join(columns_by_table))
        partition_cols = {"routed_to": destination} | (
            {} if subfolder is None else {"part": subfolder}
        )
        with default_settings(df.sparkSession, _CONCURRENT_WRITER_SETTINGS):
            df.withColumns(partition_cols).write.parquet(
                folder, partitionBy=list(partition_cols)
            )
        updated_tables = {}
        for name, columns in columns_by_table.items():
            schema = StructType([df.schema[column] for column in columns])
            existing = self._stored(name) if name in append_to else None
            table_folder = self._files.create_folder(f"{folder}/routed_to={name}")
            parts = [] if subfolder is None else self._files.subfolders(table_folder)
            updated_tables[name] = (existing or StoredTable(schema)).with_parts(
                schema, parts or [table_folder]
            )
        self._adopt(updated_tables)
        return self.spark.read.schema(df.schema).parquet(folder).drop(*partition_cols)

    def _new_folder(self, name: str) -> str:
        return f"{self.folder}/{name}/{self.edition + 1:010d}-{uuid4().hex}"

    def _adopt(self, updated_tables: Mapping[str, StoredTable]) -> None:
        with self._publishing, self.one_edition():
            self._own = self._own | updated_tables

    @contextmanager
    def one_edition(self) -> Iterator[None]:
        """Group multiple `publish` calls into one atomic commit.

        Each call sees the writes of earlier ones. If the block raises, all are rolled back.
        """
        if self._edition_is_open:
            yield
            return
        previous_tables, self._edition_is_open = self._own, True
        try:
            yield
            self._create_edition(self.edition + 1)
        except BaseException:
            self._own = previous_tables
            raise
        finally:
            self._edition_is_open = False

    @property
    def _editions(self) -> str:
        return f"{self.folder}/_editions/*.json"

    def _edition_path(self, edition: int) -> str:
        return f"{self.folder}/_editions/{edition:010d}.json"

    def _create_edition(self, edition: int) -> None:
        manifest = {
            "edition": edition,
            "own": _tables_to_json(self._own),
            "inherited": _tables_to_json(self._inherited),
            "ids": self.ids.notes,
        }
        path = self._edition_path(edition)
        try:
            self._files.create_text(path, json.dumps(manifest))
        except FileExistsError as error:
            raise ConcurrentPublishError(
                f"{path} was published by another job"
            ) from error
        self.edition = edition
        log.info("published edition %d of %s", edition, self.folder)


class ShopWithArchive(Shop):
    """A shop whose table reads include archived rows, for reports and data quality checks.

    Jobs that rewrite orders or ledgers must use a plain `Shop` to avoid restoring archived rows.
    """

    def __getitem__(self, name: str) -> DataFrame:
        return self.with_archive(name)


def _tables_to_json(tables: Mapping[str, StoredTable]) -> dict:
    return {name: table.to_json() for name, table in tables.items()}


def _tables_from_json(entries: dict) -> dict[str, StoredTable]:
    return {name: StoredTable.from_json(entry) for name, entry in entries.items()}
