"""Jobs that run the corpus operators on the tables in a data directory."""

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchcast.llm.batches import Batches, map_batches
from pitchcast.llm.chat import format_turns
from pitchcast.llm.decontamination import build_contamination_report, find_leaks
from pitchcast.llm.inputs import (
    BYTE_TOKENIZER,
    PIECE_MODEL,
    read_corpus_table,
    resolve_tokenizer_path,
)
from pitchcast.llm.language import fit_language_model
from pitchcast.llm.licenses import scan_licenses
from pitchcast.llm.line_dedup import remove_repeated_runs
from pitchcast.llm.quality import fit_quality_classifier, score_quality, parse_url_site
from pitchcast.llm.segmentation import sample_segmentations
from pitchcast.llm.simhash import find_near_duplicate_groups
from pitchcast.llm.token_shards import read_token_shards, write_token_shards
from pitchcast.llm.top_k import top_inner_products
from pitchcast.session import new_scratch_path

END_ID = 2
QUANTISATION_STEPS = 256
QUERY_EVERY = 50
N_NEIGHBOURS = 5
MIN_QUALITY = 0.5


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five neighbours by inner product for every fiftieth embedding.

    Components are rounded down to multiples of 1/256, which makes the scores exact integers.
    """

    def quantise(component: Column) -> Column:
        scaled = component.cast("double") * QUANTISATION_STEPS
        return F.when(F.abs(scaled) < float("inf"), F.floor(scaled))

    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", F.transform("embedding", quantise).alias("vector")
    )
    queries = vectors.filter(F.col("vec_id") % QUERY_EVERY == 0)
    return top_inner_products(queries, vectors, N_NEIGHBOURS)


def deduplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated line runs from each document and report the removed line ranges."""
    docs = read_corpus_table(spark, data_dir, "documents")
    cleaned = remove_repeated_runs(
        docs.select("doc_id", "text", F.length("text").alias("before"))
    )
    n_removed = F.zeroifnull(F.col("before") - F.length("text")).alias(
        "n_chars_removed"
    )
    return cleaned.select("doc_id", "text", n_removed, "removed_runs")


def export_token_ids(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the token ids of all documents as ORC, then read them back and summarise them.

    Returns ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``, the checksum of the document's
    ids as little-endian 32-bit integers.
    """
    shard_dir = output_dir or new_scratch_path(spark, "token-ids")
    docs = read_corpus_table(spark, data_dir, "documents")
    write_token_shards(
        docs, shard_dir, resolve_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir), END_ID
    )
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long"
    return map_batches(read_token_shards(spark, shard_dir), _with_checksums, schema)


def _with_checksums(batches: Batches) -> Batches:
    for batch in batches:
        ids = batch["ids"].flatten().to_numpy().astype("<i4", copy=False)
        end_offsets = batch["ids"].value_lengths().to_numpy().cumsum()
        checksums = pa.array(
            map(zlib.crc32, np.split(ids, end_offsets[:-1])), pa.int64()
        )
        yield batch.drop_columns("ids").append_column("ids_crc32", checksums)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash fingerprint and near-duplicate group."""
    groups = find_near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the labelled documents, score each document's quality and flag those to keep.

    If ``source`` is a URL, the host and path are parsed from it. Otherwise ``source`` is used as
    the host and ``lang`` as the path, as on a site with one directory per language.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    classifier = fit_quality_classifier(
        docs, read_corpus_table(spark, data_dir, "labels")
    )
    host, path = parse_url_site(F.col("source"))
    scored = score_quality(
        docs, classifier, F.coalesce(host, "source"), F.coalesce(path, "lang")
    )
    return scored.withColumn("keep", F.col("quality") >= MIN_QUALITY)


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
    model = fit_language_model(docs.filter(~is_held_out))
    predictions = docs.select(
        "doc_id", is_held_out.alias("held_out"), model.predict("text").alias("found")
    )
    return predictions.select("doc_id", "held_out", "found.*")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses that each document names or quotes."""
    return scan_licenses(read_corpus_table(spark, data_dir, "documents"))


def sample_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Sample distinct SentencePiece segmentations per document and verify them by decoding."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return sample_segmentations(
        docs, resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir)
    )


def format_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each turn as ChatML segments with loss flags, and report any turn-order errors."""
    return format_turns(read_corpus_table(spark, data_dir, "conversations"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which benchmark items, if any, each document contains."""
    docs = read_corpus_table(spark, data_dir, "documents")
    leaks = find_leaks(docs, read_corpus_table(spark, data_dir, "benchmark"))
    return build_contamination_report(docs, leaks)
