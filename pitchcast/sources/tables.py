"""Read and write input tables, each a Parquet file or directory named ``<table>.parquet``."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pitchcast.errors import MissingInputError, UnusableDataError
from pitchcast.operators.joins import filter_by_ids
from pitchcast.schema import TABLE_SCHEMAS
from pitchcast.session import limit
from pitchcast.sources import files

MAX_CONFIG_ROWS = 10_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(
        require_table_path(spark, data_dir, name)
    )


def read_required(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table, raising ``MissingInputError`` if it is missing or empty."""
    df = read_table(spark, data_dir, name)
    if df.isEmpty():
        raise MissingInputError(f"Input table '{name}' in {data_dir} is empty.")
    return df


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a file stream with bounded micro-batch sizes."""
    require_table_path(spark, data_dir, name)
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    reader = reader.option("maxBytesPerTrigger", limit(spark, "batchBytes"))
    # The file source rejects a path to a single file, but accepts a glob that matches one.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


def read_optional(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table, or return an empty DataFrame if it does not exist."""
    if files.exists(spark, f"{data_dir}/{name}.parquet"):
        return read_table(spark, data_dir, name)
    return create_local_df(spark, [], TABLE_SCHEMAS[name])


def append_missing_rows(
    df: DataFrame, data_dir: str, name: str, key_columns: Sequence[str]
) -> None:
    """Append rows whose key is not already in an input table, creating the table if needed.

    The first key column must be an ID. Only existing rows whose ID appears in ``df`` are compared.
    """
    existing_keys = filter_by_ids(
        read_optional(df.sparkSession, data_dir, name).select(*key_columns),
        df,
        key_columns[0],
    )
    new_df = df.join(existing_keys, list(key_columns), "anti").to(
        StructType.fromDDL(TABLE_SCHEMAS[name])
    )
    new_df.write.parquet(f"{data_dir}/{name}.parquet", mode="append")


def require_table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return an input table's path, raising ``MissingInputError`` if it does not exist."""
    path = f"{data_dir}/{name}.parquet"
    if not files.exists(spark, path):
        raise MissingInputError(
            f"Input table '{name}' is absent: {path} was not found."
        )
    return path


def collect_config_rows(df: DataFrame, name: str) -> list[Row]:
    """Collect a config table, such as the form fields. Raise if it exceeds ``MAX_CONFIG_ROWS``."""
    rows = df.take(MAX_CONFIG_ROWS + 1)
    if len(rows) > MAX_CONFIG_ROWS:
        raise UnusableDataError(f"'{name}' has more than {MAX_CONFIG_ROWS} rows.")
    return rows


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame. Arrow makes it a local relation, which avoids a Python task."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    arrow_table = pa.Table.from_pylist(records, to_arrow_schema(spark_schema))
    return spark.createDataFrame(arrow_table, spark_schema).coalesce(1)
