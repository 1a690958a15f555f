"""Document keys for joining results computed on narrow projections back to the full rows.

The composite key is the document ID and a hash of its text. Rows that match on both are the same
document, while rows that share only an ID are distinct. Documents are ordered by ID, nulls last.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DOCUMENT_KEY_COLUMNS = ["doc_order", "text_hash"]
_MAX_DOC_ID = 2**63 - 1


def document_key() -> list[Column]:
    """Build the expressions for ``DOCUMENT_KEY_COLUMNS``. They are never null."""
    doc_order = F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_DOC_ID))
    return [doc_order.alias("doc_order"), F.xxhash64("text").alias("text_hash")]


def with_document_key(docs: DataFrame) -> DataFrame:
    """Return ``DOCUMENT_KEY_COLUMNS`` and a ``document`` struct containing the input columns.

    Nesting the input columns prevents name collisions.
    """
    return docs.select(*document_key(), F.struct("*").alias("document"))
