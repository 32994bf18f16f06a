"""Read column names from every Parquet footer, since Spark infers the schema from a single file."""

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf


def read_common_columns(df: DataFrame) -> set[str]:
    """Return the columns of `df` present in every input file, including partition columns.

    Footers are read on the executors. Files that PyArrow cannot open are read sequentially through
    Spark instead.
    """
    spark = df.sparkSession
    files = df.inputFiles()
    common_cols = set(df.columns)

    # Nested so that it is pickled by value and executors don't need this package installed.
    def read_column_names(uri: str) -> list[str] | None:
        try:
            fs, path = FileSystem.from_uri(uri)
            return pq.read_schema(path, filesystem=fs).names
        except (OSError, pa.ArrowException):
            return None

    @arrow_udf("array<string>")
    def read_footers(uris: pa.Array) -> pa.Array:
        return pa.array(map(read_column_names, uris.to_pylist()), pa.list_(pa.string()))

    file_schemas = [(None, file) for file in files]
    if len(files) > 1:
        footers_df = spark.createDataFrame(pa.table({"file": files})).withColumn(
            "names", read_footers("file")
        )
        file_schemas = (
            footers_df.selectExpr("names", "IF(names IS NULL, file, NULL)")
            .distinct()
            .collect()
        )
    for names, unread_file in file_schemas:
        common_cols.intersection_update(
            spark.read.parquet(unread_file).columns if unread_file else names
        )
    partition_cols = {
        name for name in df.columns if all(f"/{name}=" in file for file in files)
    }
    return common_cols | partition_cols
