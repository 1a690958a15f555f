"""Near-duplicate detection using SimHash fingerprints of word shingles."""

from functools import partial
from itertools import batched, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from pitchcast.llm.batches import map_texts
from pitchcast.llm.components import find_connected_components
from pitchcast.llm.documents import (
    DOCUMENT_KEY_COLUMNS,
    document_key,
    with_document_key,
)
from pitchcast.llm.hamming import find_hamming_edges
from pitchcast.operators.joins import lookup_join
from pitchcast.session import materialize_as_parquet

SHINGLE_WORDS = 3
HAMMING_RADIUS = 2
HASH_SEED = 42
_SHINGLES_PER_STEP = 1 << 15


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return a text's 64-bit SimHash fingerprint as a long.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. Words are split on
    ASCII whitespace, and only A to Z are lowercased. A text with fewer than ``shingle_words`` words
    forms one shingle; a null text or one with no words returns 0.
    """
    return map_texts(
        text, partial(_compute_fingerprints, shingle_words=shingle_words), "long"
    )


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = HAMMING_RADIUS
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row, including duplicates.

    Fingerprints within Hamming distance ``radius`` are connected. ``component_id`` is the smallest
    id in the connected component, and is null only if all its ids are null. Null and blank texts
    share a fingerprint and therefore a component. Empty input returns no rows. Texts are hashed
    without truncation, and other columns are ignored.
    """
    members = _with_canonical_documents(docs, shingle_words, radius)
    return members.select(
        "doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = HAMMING_RADIUS
) -> DataFrame:
    """Keep exactly one row per near-duplicate group: the one with the smallest id.

    Groups are defined by ``find_near_duplicate_groups``. Null ids sort last. All input columns are
    preserved, regardless of their names.
    """
    is_canonical = F.struct(*DOCUMENT_KEY_COLUMNS, "doc_id") == F.col("leader")
    canonical_counts = _with_canonical_documents(docs, shingle_words, radius).groupBy(
        DOCUMENT_KEY_COLUMNS
    )
    canonical_counts = canonical_counts.agg(F.count_if(is_canonical).alias("n_leading"))
    duplicate_keys = materialize_as_parquet(
        canonical_counts.filter("n_leading != 1"), "surplus"
    )
    deduplicated = lookup_join(
        with_document_key(docs),
        duplicate_keys.select(DOCUMENT_KEY_COLUMNS),
        DOCUMENT_KEY_COLUMNS,
        "anti",
    )
    repeated_canonical_keys = duplicate_keys.filter("n_leading > 1").select(
        DOCUMENT_KEY_COLUMNS
    )
    if not repeated_canonical_keys.isEmpty():
        deduplicated = deduplicated.unionByName(
            lookup_join(
                with_document_key(docs),
                repeated_canonical_keys,
                DOCUMENT_KEY_COLUMNS,
                "semi",
            ).dropDuplicates(DOCUMENT_KEY_COLUMNS)
        )
    return deduplicated.select("document.*")


def _with_canonical_documents(
    docs: DataFrame, shingle_words: int, radius: int
) -> DataFrame:
    """Return each row's fingerprint and ``leader``, its component's canonical (first) document."""
    fingerprint_col = fingerprint("text", shingle_words).alias("fingerprint")
    members = materialize_as_parquet(
        docs.select("doc_id", *document_key(), fingerprint_col), "fingerprints"
    )
    distinct_fingerprints = materialize_as_parquet(
        members.select("fingerprint").distinct(), "distinct"
    )
    roots = find_connected_components(
        find_hamming_edges(distinct_fingerprints, radius)
    ).withColumnRenamed("node", "fingerprint")
    members = lookup_join(members, roots, ["fingerprint"], "left")
    members = members.withColumn("root", F.coalesce("root", "fingerprint"))

    member_key = F.struct(*DOCUMENT_KEY_COLUMNS, "doc_id")
    groups = members.groupBy("root").agg(
        F.min(member_key).alias("leader"), F.count("*").alias("size")
    )
    joined = lookup_join(members, groups.filter("size > 1"), ["root"], "left")
    return joined.withColumn("leader", F.coalesce("leader", member_key))


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    fingerprint_bits = np.zeros((len(texts), 64), bool)
    for row, text in enumerate(texts.to_pylist()):
        words = text.lower().split()
        shingle_size = min(shingle_words, len(words))
        shingles = map(
            b" ".join,
            zip(*(islice(words, offset, None) for offset in range(shingle_size))),
        )
        bit_counts = np.zeros(64, np.int64)
        for hashes in batched(
            map(xxh64_digest, shingles, repeat(HASH_SEED)), _SHINGLES_PER_STEP
        ):
            bits = np.unpackbits(np.frombuffer(b"".join(hashes), np.uint8))
            bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
        fingerprint_bits[row] = 2 * bit_counts > len(words) - shingle_size + 1
    return pa.array(np.packbits(fingerprint_bits).view(">i8").astype(np.int64))
