"""Corpus pipeline that filters, deduplicates, decontaminates and tokenizes raw documents.

Each stage consumes the previous stage's output. All but the last preserve the input columns,
regardless of their names, and every stage returns an empty DataFrame for empty input.
Texts are never truncated, and a null ``doc_id`` sorts last.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchcast.llm.decontamination import drop_contaminated, find_leaks
from pitchcast.llm.inputs import PIECE_MODEL, read_corpus_table, resolve_tokenizer_path
from pitchcast.llm.language import fit_language_model
from pitchcast.llm.line_dedup import remove_repeated_runs
from pitchcast.llm.segmentation import sample_segmentations
from pitchcast.llm.simhash import drop_near_duplicates
from pitchcast.session import materialize_as_parquet


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language classifier on ``lang`` and drop documents that match no known language.

    Texts that are null, empty or have no letters are dropped. Documents with a null ``lang`` are
    still classified, and duplicate rows get the same result. If no document has a language label,
    all are rejected.
    """
    return docs.filter(~fit_language_model(docs).predict("text")["rejected"])


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate runs of lines, keeping the first occurrence, and drop documents left blank.

    ``n_chars`` is recomputed for modified texts. Other rows, including null and empty texts, pass
    through unchanged. Duplicate rows get the same result.
    """
    deduped_df = remove_repeated_runs(
        docs.select("doc_id", "text", F.struct("*").alias("document"))
    )
    is_unchanged = F.size("removed_runs") == 0
    document = F.col("document").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        n_chars = F.when(is_unchanged, F.col("document.n_chars")).otherwise(
            F.length("text")
        )
        document = document.withField("n_chars", n_chars)
    filtered_df = deduped_df.filter(is_unchanged | F.col("text").rlike(r"\S"))
    return filtered_df.select(document.alias("document")).select("document.*")


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest ID in each SimHash cluster.

    Exact duplicates share a cluster, as do all texts that are null or contain no words.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table in ``sf_dir``.

    Null and empty texts are kept, and duplicate rows get the same result.
    """
    return drop_contaminated(
        docs, find_leaks(docs, read_corpus_table(spark, sf_dir, "benchmark"))
    )


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per sampled segmentation of each input row.

    A null or empty text produces a single row with no token IDs.
    """
    return sample_segmentations(docs, resolve_tokenizer_path(PIECE_MODEL))


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("sentencepiece_encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each stage's output is materialized as Parquet in the shared directory.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_as_parquet(stage(spark, docs, sf_dir), name)
    return docs
