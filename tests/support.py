"""Helpers for building small input tables and for comparing results."""

import math
import os
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from pitchcast.models.grid import boosting, forest
from pitchcast.schema import TABLE_SCHEMAS

# Thresholds low enough to force every operator onto its large-data plan.
LARGE_DATA_CONF = {
    "spark.pitchcast.broadcastBytes": 0,
    "spark.pitchcast.broadcastNodes": 3_000,
    "spark.pitchcast.collectRows": 3,
    "spark.pitchcast.taskRows": 3,
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": -1,
}
ONE_FILE_PER_BATCH_CONF = {"spark.pitchcast.batchBytes": 1}
SMALL_GRID = (forest(3, 2), forest(6, 4, 5), boosting(2, 3), boosting(4, 3))


def sample_dir(scale: str = "sf0.001") -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01.",
            returncode=4,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def read_sample_rows(table: str, scale: str = "sf0.001") -> list[dict]:
    return pq.read_table(f"{sample_dir(scale)}/{table}.parquet").to_pylist()


def append_table_file(
    data_dir: Path | str, table: str, rows: Iterable[Mapping]
) -> None:
    """Append a Parquet part file to a table. Columns missing from the rows are null."""
    table_dir = Path(data_dir) / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_index = len(list(table_dir.iterdir()))
    schema = pq.read_schema(f"{sample_dir()}/{table}.parquet")
    temp_file = table_dir / "_draft"
    pq.write_table(pa.Table.from_pylist(list(rows), schema), temp_file)
    # A file stream orders files by modification time and sees them as soon as they are renamed.
    mtime = datetime(2025, 4, 1, tzinfo=UTC).timestamp() + part_index
    os.utime(temp_file, (mtime, mtime))
    temp_file.rename(table_dir / f"part-{part_index}.parquet")


def make_tables(base_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Create a data directory from the given rows, using sample rows for all other tables."""
    for table in TABLE_SCHEMAS:
        append_table_file(
            base_dir / "tables",
            table,
            tables[table] if table in tables else read_sample_rows(table),
        )
    return str(base_dir / "tables")


def make_upload_lines(lines_by_upload: Mapping[int, Sequence[str]]) -> list[dict]:
    """Build ``upload_lines`` rows from each upload's text lines."""
    return [
        {"upload_id": upload_id, "line_no": line_no, "line_text": text}
        for upload_id, lines in lines_by_upload.items()
        for line_no, text in enumerate(lines)
    ]


def at(day: int, hour: int = 0) -> datetime:
    """Return a UTC timestamp in March 2025."""
    return datetime(2025, 3, day, hour, tzinfo=UTC)


@contextmanager
def settings(spark: SparkSession, changes: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override the Spark session configuration."""
    original_conf = {key: spark.conf.get(key, None) for key in changes}
    for key, value in changes.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def held_out(pdf: pd.DataFrame) -> pd.DataFrame:
    return pdf[pdf.split == "test"]


def compute_f1(pdf: pd.DataFrame, prediction_col: str = "prediction") -> float:
    true_positives = (pdf[prediction_col] * pdf.prod_taken).sum()
    return 2 * true_positives / (pdf[prediction_col].sum() + pdf.prod_taken.sum())


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a DuckDB statement against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).to_view(path.stem)
        return connection.sql(statement).to_arrow_table()


def assert_matches_sql(result_df: DataFrame, data_dir: str, statement: str) -> None:
    assert_same_rows(result_df.toArrow(), run_sql(data_dir, statement))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns and rows match, ignoring row order and floating-point rounding."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _sorted_rows(table: pa.Table) -> list[tuple]:
    columns = [
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    ]
    is_double = [pa.types.is_floating(column.type) for column in columns]
    doubles_last = sorted(range(len(columns)), key=is_double.__getitem__)
    rows = zip(*(column.to_pylist() for column in columns))
    return sorted(rows, key=lambda row: [repr(row[i]) for i in doubles_last])


def _is_close(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return found == wanted
