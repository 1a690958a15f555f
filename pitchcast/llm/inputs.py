"""Locate the input tables and tokenizer files for the corpus jobs."""

import os

from pyspark.sql import DataFrame, SparkSession

from pitchcast.errors import MissingInputError
from pitchcast.sources.tables import require_table_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``data_dir`` without enforcing a schema."""
    return spark.read.parquet(require_table_path(spark, data_dir, name))


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file. The directory defaults to ``$TOKENIZER_DIR``."""
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise MissingInputError(f"Set TOKENIZER_DIR to the folder that holds {name}.")
    return os.path.join(directory, name)
