"""Table write operations (replace, append, upsert) and the resulting Parquet folder layout.

Folders are immutable. An upsert writes only the changed rows as a patch that is merged on read,
so its cost scales with the size of the change rather than the size of the table.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from shoptally.operators.groups import last_per_key, replace_by_key, union_all

# Once a table has this many patches, the next upsert first compacts them into one.
MAX_PATCHES = 16


def is_exported(folder: str) -> bool:
    """Return whether a table folder comes from an export rather than a job's output."""
    return folder.endswith(".parquet")


@dataclass(frozen=True)
class StoredTable:
    """A table's schema and data folders. Columns missing from older folders are read as null."""

    schema: StructType
    parts: Sequence[str] = ()
    patches: Sequence[str] = ()
    key: Sequence[str] = ()

    @property
    def folders(self) -> list[str]:
        return [*self.parts, *self.patches]

    def read(self, spark: SparkSession) -> DataFrame:
        base_df = spark.read.schema(self.schema).parquet(*self.parts)
        if not self.patches:
            return base_df
        patch_df = self.read_patches(spark)
        latest_df = (
            last_per_key(patch_df, self.key, ["_patch"])
            if self.patches[1:]
            else patch_df
        )
        upserts_df = latest_df.filter("NOT _deleted").select(self.schema.names)
        return replace_by_key(base_df, patch_df, upserts_df, self.key)

    def read_patches(self, spark: SparkSession) -> DataFrame:
        schema = (
            StructType([*self.schema])
            .add("_deleted", "boolean")
            .add("_patch", "integer")
        )
        return spark.read.schema(schema).parquet(*self.patches)

    def read_last_change(self, spark: SparkSession) -> DataFrame:
        if not self.patches:
            return spark.read.schema(self.schema).parquet(self.parts[-1])
        patch_df = replace(self, patches=self.patches[-1:]).read_patches(spark)
        return patch_df.filter("NOT _deleted").select(self.schema.names)

    def with_parts(self, schema: StructType, folders: Sequence[str]) -> "StoredTable":
        return replace(self.widened(schema), parts=[*self.parts, *folders])

    def widened(self, schema: StructType) -> "StoredTable":
        fields = {field.name: field for field in [*self.schema, *schema]}
        return replace(self, schema=StructType([*fields.values()]))

    def to_json(self) -> dict:
        return asdict(self) | {"schema": self.schema.jsonValue()}

    @classmethod
    def from_json(cls, entry: dict) -> "StoredTable":
        return cls(**entry | {"schema": StructType.fromJson(entry["schema"])})


@dataclass(frozen=True)
class Replace:
    """Overwrite the table with `rows`, optionally partitioned by `partition_by`."""

    rows: DataFrame
    partition_by: str | None = None

    def write(self, table: StoredTable | None, folder: str) -> StoredTable:
        # Rebalance to write one file per small partition while splitting large ones across tasks.
        df = (
            self.rows.hint("rebalance", self.partition_by)
            if self.partition_by
            else self.rows
        )
        df.write.parquet(folder, partitionBy=self.partition_by)
        return StoredTable(self.rows.schema, [folder])


@dataclass(frozen=True)
class Append:
    """Append `rows` to the table."""

    rows: DataFrame

    def write(self, table: StoredTable | None, folder: str) -> StoredTable:
        if table is None:
            return Replace(self.rows).write(table, folder)
        if table.patches:
            # Write a patch, since an earlier tombstone would mask a base row with the same key.
            return Upsert(self.rows, table.key).write(table, folder)
        self.rows.write.parquet(folder)
        return table.with_parts(self.rows.schema, [folder])


@dataclass(frozen=True)
class Upsert:
    """Upsert `rows` by `key` and delete the keys in `deleted`.

    Keys must be unique across both DataFrames.
    """

    rows: DataFrame
    key: Sequence[str]
    deleted: DataFrame | None = None

    def write(self, table: StoredTable | None, folder: str) -> StoredTable:
        if table is None:
            return Replace(self.rows).write(table, folder)
        prior_patches = table.patches
        if len(prior_patches) >= MAX_PATCHES:
            prior_patches = [f"{folder}-folded"]
            compacted_df = last_per_key(
                table.read_patches(self.rows.sparkSession), self.key, ["_patch"]
            )
            compacted_df.withColumn("_patch", lit(0)).write.parquet(prior_patches[0])
        patch_df = self.rows.selectExpr("*", "false AS _deleted")
        if self.deleted is not None:
            patch_df = union_all(
                [patch_df, self.deleted.selectExpr(*self.key, "true AS _deleted")]
            )
        patch_df.withColumn("_patch", lit(len(prior_patches))).write.parquet(folder)
        evolved_table = table.widened(self.rows.schema)
        return replace(
            evolved_table, patches=[*prior_patches, folder], key=list(self.key)
        )


Change = Replace | Append | Upsert
