"""CSV readers for training data, uploads and exported datasets."""

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pitchcast.errors import MissingInputError
from pitchcast.functions.cells import split_cells
from pitchcast.functions.common import collection_literal
from pitchcast.operators.joins import lookup_join
from pitchcast.operators.records import RECORD_COLUMNS
from pitchcast.operators.windows import with_running_totals
from pitchcast.session import checkpoint, materialize_as_parquet
from pitchcast.sources import files
from pitchcast.sources.tables import create_local_df

# Index columns left by an export; '_c0' is Spark's default name for a column with an empty header.
_UNNAMED_COLUMN_PATTERN = re.compile(r"Unnamed|_c\d+$")
_URL = "_metadata.file_path"
_CHANGED_AT = "_metadata.file_modification_time"


def read_export(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV files with a common header, drop unnamed columns and cast the rest to ``schema``."""
    raw_df = spark.read.csv(path, header=True, enforceSchema=False)
    named_columns = [
        name for name in raw_df.columns if not _UNNAMED_COLUMN_PATTERN.match(name)
    ]
    return raw_df.select(
        *(raw_df[name].cast(schema[name].dataType) for name in named_columns)
    )


def read_as_uploads(
    existing_uploads_df: DataFrame,
    path: str,
    commit_message: str,
    pattern: str = "*.csv",
) -> tuple[DataFrame, DataFrame]:
    """Read a file, or a directory recursively, into rows for ``uploads`` and ``upload_lines``.

    Files whose names match ``pattern`` are included, even if empty; names starting with a dot or
    an underscore are ignored. Each file is identified by its relative path and modification time,
    and is skipped if already in ``existing_uploads_df``. Files older than every new file are never
    opened. LF, CRLF and CR are all line terminators, and a leading byte order mark is dropped.
    Large files are split into blocks and read by multiple tasks.
    """
    spark = existing_uploads_df.sparkSession
    if not files.exists(spark, path):
        raise MissingInputError(f"No CSV files at {path}: the path was not found.")
    reader = spark.read.options(recursiveFileLookup=True, pathGlobFilter=pattern)
    root = files.absolute_path(spark, path).rstrip("/")
    uploads_df = _build_upload_metadata(
        reader.load(files.escape_glob(path), "binaryFile"), root, commit_message
    )
    uploads_df = checkpoint(uploads_df.join(existing_uploads_df, "upload_id", "anti"))
    min_mtime_micros = uploads_df.agg(F.min(F.unix_micros("uploaded_at"))).first()[0]
    text_df = reader.text(files.escape_glob(path)).filter(
        F.unix_micros(_CHANGED_AT) >= min_mtime_micros
    )
    return uploads_df, _number_upload_lines(text_df, uploads_df, root)


def normalize_headers(lines_df: DataFrame) -> DataFrame:
    """Map headers such as 'CityTier' to canonical column names, ignoring case and underscores."""
    line_text = F.when(F.col("line_no") == 0, _normalize_header_line()).otherwise(
        F.col("line_text")
    )
    return lines_df.withColumn("line_text", line_text)


def _build_upload_metadata(
    files_df: DataFrame, root: str, commit_message: str
) -> DataFrame:
    """Return one metadata row per file of a ``binaryFile`` source without reading its content."""
    file_path = _relative_path(F.col("url"), root).alias("file_path")
    mtimes_df = files_df.select(
        F.col(_URL).alias("url"), F.col(_CHANGED_AT).alias("uploaded_at")
    )
    mtimes_df = mtimes_df.select(file_path, "uploaded_at")
    # Spark lists empty files but does not scan them, so their upload time defaults to now.
    urls_df = create_local_df(
        files_df.sparkSession, zip(files_df.inputFiles()), "url string"
    )
    metadata_df = urls_df.select(file_path).join(mtimes_df, "file_path", "left")
    return metadata_df.select(
        F.xxhash64("file_path", "uploaded_at").alias("upload_id"),
        "file_path",
        F.lit(commit_message).alias("commit_message"),
        F.coalesce("uploaded_at", F.now()).alias("uploaded_at"),
    )


def _number_upload_lines(
    text_df: DataFrame, uploads_df: DataFrame, root: str
) -> DataFrame:
    """Return the lines of the files in ``uploads_df``, numbered within each file."""
    lines_df = text_df.select(
        F.col(_URL).alias("url"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"),
        F.col("value").alias("line_text"),
    )
    lines_df = materialize_as_parquet(lines_df, "csv-lines")
    blocks_df = lines_df.groupBy("url", "block").agg(
        F.min("place").alias("first"), F.count("*").alias("n_lines")
    )
    blocks_df = with_running_totals(blocks_df, ["url"], ["block"], F.col("n_lines"))
    blocks_df = blocks_df.join(
        uploads_df, _relative_path(F.col("url"), root) == F.col("file_path")
    )

    # One task reads each block sequentially, so a line number is the row id plus a block offset.
    offset = (F.col("before") - F.col("first")).alias("shift")
    offsets_df = blocks_df.select("url", "block", "upload_id", offset)
    line_no = (F.col("place") + F.col("shift")).cast("int").alias("line_no")
    return lookup_join(lines_df, offsets_df, ["url", "block"]).select(
        "upload_id", line_no, "line_text"
    )


def _relative_path(url: Column, root: str) -> Column:
    """Return the URL's path relative to ``root``, or the file name if ``root`` is the file."""
    encoded_path = F.regexp_replace(url, "^[^:/]+:(//[^/]*)?", "")
    path = F.url_decode(F.replace(encoded_path, F.lit("+"), F.lit("%2B")))
    relative_path = F.substr(path, F.lit(len(root) + 2))
    return F.when(path == root, F.substring_index(path, "/", -1)).otherwise(
        relative_path
    )


def _normalize_header_line() -> Column:
    canonical_names = {name.replace("_", ""): name for name in RECORD_COLUMNS}
    name_lookup = collection_literal(canonical_names, "map<string, string>")

    def normalize_name(name: Column) -> Column:
        lookup_key = F.lower(F.replace(name, F.lit("_")))
        quoted_name = F.concat(
            F.lit('"'), F.replace(name, F.lit('"'), F.lit('""')), F.lit('"')
        )
        return F.coalesce(F.try_element_at(name_lookup, lookup_key), quoted_name)

    return F.array_join(
        F.transform(split_cells(F.col("line_text")), normalize_name), ","
    )
