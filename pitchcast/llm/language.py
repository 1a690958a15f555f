"""Nearest-centroid language identification with multiple centroids per language.

Each text is represented as an L2-normalized TF-IDF vector over the hashed character 1-, 2- and
3-grams of its words. Each language's examples are clustered with spherical k-means to support
multiple scripts or styles. A text is assigned the language of the centroid with the highest cosine
similarity, and is rejected if that similarity is far below the expected value for texts of the
same language and length.
"""

from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchcast.errors import UnusableDataError
from pitchcast.llm import batches
from pitchcast.llm.batches import Batches
from pitchcast.operators.windows import get_top_n_per_group
from pitchcast.sources.tables import create_local_df

UNDETERMINED = "und"
CENTROIDS_PER_LANGUAGE = 4
EXAMPLES_PER_LANGUAGE = 1_000
MIN_SIMILARITY = 0.4
# At 2**16 float32 weights per centroid, this keeps the broadcast centroids within 256 MiB.
MAX_CENTROIDS = 1024
_BUCKET_BITS = 16
_N_BUCKETS = 1 << _BUCKET_BITS
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Distinct n-gram count at which the expected cosine similarity is 1 / sqrt(2) of a long text's.
_HALF_SHAPE_NGRAMS = 400
_EXAMPLES_PER_CENTROID = 20
_SEED_CANDIDATES = 32
_KMEANS_STEPS = 10
_OVERSAMPLING_FACTOR = 2
_PREDICTION_SCHEMA = "struct<lang_pred string, score double, rejected boolean>"


@dataclass(frozen=True)
class _SparseRows:
    offsets: np.ndarray
    buckets: np.ndarray
    values: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def unit_tf_idf(self, idf: np.ndarray) -> "_SparseRows":
        weights = (1 + np.log(self.values, dtype=np.float32)) * idf[self.buckets]
        rows = np.repeat(np.arange(len(self.sizes)), self.sizes)
        norms = np.sqrt(np.bincount(rows, weights * weights), dtype=np.float32)
        return _SparseRows(self.offsets, self.buckets, weights / norms[rows])

    def times(self, matrix: np.ndarray) -> np.ndarray:
        """Multiply by a dense matrix that has one row per hash bucket."""
        spans = map(slice, self.offsets[:-1], self.offsets[1:])
        return np.array(
            [self.values[span] @ matrix.take(self.buckets[span], 0) for span in spans]
        )

    def unit_sums(self, labels: np.ndarray) -> np.ndarray:
        """Sum the rows by label and return the L2-normalized sums as matrix columns."""
        unique_labels, column_idx = np.unique(labels, return_inverse=True)
        flat_idx = self.buckets * len(unique_labels) + np.repeat(column_idx, self.sizes)
        sums = np.bincount(
            flat_idx, self.values, _N_BUCKETS * len(unique_labels)
        ).reshape(_N_BUCKETS, -1)
        return (sums / np.linalg.norm(sums, axis=0)).astype(np.float32)


@dataclass(frozen=True)
class LanguageModel:
    """Centroids stored as columns, each with its language and that language's mean similarity."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    cohesion: np.ndarray

    def predict(
        self, text: Column | str, min_similarity: float = MIN_SIMILARITY
    ) -> Column:
        """Return a struct of ``lang_pred``, ``score`` (cosine similarity, 0 to 1) and ``rejected``.

        A text is rejected if its score is below ``min_similarity`` times the expected score; the
        nearest language is still reported. Ties go to the language that sorts first. Null texts and
        texts without letters are labeled ``und``, scored 0 and rejected, as are all texts if the
        model has no languages. Texts are never truncated, and predictions are deterministic.
        """
        broadcast_model = SparkSession.active().sparkContext.broadcast(self)
        return batches.map_texts(
            text,
            lambda texts: broadcast_model.value.classify(texts, min_similarity),
            _PREDICTION_SCHEMA,
        )

    def classify(self, texts: pa.Array, min_similarity: float) -> pa.StructArray:
        """Classify an Arrow array of texts as described in ``predict``."""
        vectors = _count_ngrams(texts).unit_tf_idf(self.idf)
        # Append a column of zeros for the undetermined language.
        similarities = np.c_[vectors.times(self.centroids), np.zeros(len(texts))].clip(
            0, 1
        )
        nearest = np.where(
            vectors.sizes > 0, similarities.argmax(axis=1), len(self.languages)
        )
        length_factor = np.sqrt(vectors.sizes / (vectors.sizes + _HALF_SHAPE_NGRAMS))
        score = similarities.max(axis=1)
        expected_score = np.r_[self.cohesion, 0][nearest] * length_factor
        rejected = (nearest == len(self.languages)) | (
            score < min_similarity * expected_score
        )
        language = pa.array([*self.languages, UNDETERMINED]).take(nearest)
        fields = {"lang_pred": language, "score": score, "rejected": rejected}
        return pa.record_batch(fields).to_struct_array()


def fit_language_model(
    examples: DataFrame,
    centroids_per_language: int = CENTROIDS_PER_LANGUAGE,
    examples_per_language: int = EXAMPLES_PER_LANGUAGE,
) -> LanguageModel:
    """Fit a model on ``text`` and ``lang``, skipping rows with a null language or no letters.

    Document frequencies are computed over all remaining rows. Each language's centroids are fitted
    on at most ``examples_per_language`` distinct texts, sampled by hash. Empty input produces a
    model with no languages. Other columns are ignored.
    """
    is_valid = F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    examples = examples.select("lang", "text").filter(is_valid)
    lang_counts = (
        examples.groupBy("lang")
        .agg(F.approx_count_distinct("text"))
        .take(MAX_CENTROIDS + 1)
    )
    if len(lang_counts) * centroids_per_language > MAX_CENTROIDS:
        raise UnusableDataError(
            f"The languages need more than {MAX_CENTROIDS} centroids."
        )
    idf = _compute_idf(examples)

    fractions = [
        (lang, _OVERSAMPLING_FACTOR * examples_per_language / count)
        for lang, count in lang_counts
    ]
    fractions = create_local_df(
        examples.sparkSession, fractions, "lang string, share double"
    )
    sample_key = F.xxhash64("text") / 2.0**64 + 0.5
    candidates = (
        examples.join(F.broadcast(fractions), "lang")
        .filter(sample_key < F.col("share"))
        .distinct()
    )
    sample = get_top_n_per_group(
        candidates, ["lang"], [sample_key, "text"], examples_per_language
    )
    centroids_df = sample.groupBy("lang").applyInArrow(
        lambda table: _fit_centroids(table, idf, centroids_per_language),
        "lang string, centroid array<float>, cohesion double",
    )
    table = centroids_df.toArrow().sort_by("lang")
    centroids = (
        table["centroid"].combine_chunks().flatten().to_numpy().reshape(-1, _N_BUCKETS)
    )
    languages = table["lang"].to_pylist()
    cohesion = table["cohesion"].to_numpy()
    return LanguageModel(idf, np.ascontiguousarray(centroids.T), languages, cohesion)


def _compute_idf(examples: DataFrame) -> np.ndarray:
    def count_doc_frequencies(partition: Batches) -> Batches:
        # The extra slot after the last bucket holds the document count.
        counts = np.zeros(_N_BUCKETS + 1, np.int64)
        for batch in partition:
            texts = batches.as_bytes(batch["text"])
            counts[-1] += len(texts)
            for chunk in batches.iter_slices(texts):
                counts += np.bincount(
                    _count_ngrams(texts[chunk]).buckets, minlength=len(counts)
                )
        yield pa.record_batch(
            {"bucket": np.flatnonzero(counts), "n": counts[counts > 0]}
        )

    partial_counts = batches.map_batches(
        examples.select("text"), count_doc_frequencies, "bucket long, n long"
    )
    totals = partial_counts.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(_N_BUCKETS + 1)
    counts[totals["bucket"].to_numpy()] = totals["n"].to_numpy()
    return (1 + np.log((1 + counts[-1]) / (1 + counts[:-1]))).astype(np.float32)


def _fit_centroids(examples: pa.Table, idf: np.ndarray, n_centroids: int) -> pa.Table:
    """Run spherical k-means on one language's examples."""
    texts = batches.as_bytes(examples.sort_by("place")["text"].combine_chunks())
    chunk_counts = [_count_ngrams(texts[chunk]) for chunk in batches.iter_slices(texts)]
    vectors = _SparseRows(
        batches.lengths_to_offsets(
            np.concatenate([counts.sizes for counts in chunk_counts])
        ),
        np.concatenate([counts.buckets for counts in chunk_counts]),
        np.concatenate([counts.values for counts in chunk_counts]),
    ).unit_tf_idf(idf)
    labels = _init_clusters(
        vectors, np.clip(len(texts) // _EXAMPLES_PER_CENTROID, 1, n_centroids)
    )
    for _ in range(_KMEANS_STEPS):
        centroids = vectors.unit_sums(labels)
        similarities = vectors.times(centroids)
        labels = similarities.argmax(axis=1)
    n_clusters = centroids.shape[1]
    cohesion = float(similarities.max(axis=1).mean())
    return pa.table(
        {
            "lang": examples["lang"][:n_clusters],
            "centroid": list(centroids.T),
            "cohesion": [cohesion] * n_clusters,
        }
    )


def _init_clusters(vectors: _SparseRows, n_seeds: int) -> np.ndarray:
    """Return initial labels, greedily seeding from the first rows to maximize total similarity."""
    rows = np.arange(len(vectors.sizes))
    similarities = vectors.times(vectors.unit_sums(np.minimum(rows, _SEED_CANDIDATES)))
    similarities = similarities[:, :_SEED_CANDIDATES]
    best_similarity = np.zeros((len(rows), 1))
    seeds = []
    for _ in range(n_seeds):
        seeds.append(np.maximum(similarities, best_similarity).sum(axis=0).argmax())
        best_similarity = similarities[:, seeds].max(axis=1, keepdims=True)
    return similarities[:, seeds].argmax(axis=1)


@cache
def _build_letter_table() -> np.ndarray:
    """Build a lookup table mapping letters to non-zero hashes and all other characters to 0."""
    codes = np.arange(batches.N_CODE_POINTS, dtype=np.uint32) * _HASH_MULTIPLIER
    return (codes ^ codes >> 15) * batches.character_table(r"\p{L}")


def _count_ngrams(texts: pa.Array) -> _SparseRows:
    """Count hashed n-grams: each letter's unigram, forward bigram and centered trigram."""
    padded = [f" {text.lower()} " for text in batches.as_strings(texts)]
    codes = _build_letter_table().take(batches.to_code_points("".join(padded)))
    row_keys = np.arange(len(padded) + 1, dtype=np.uint32) << _BUCKET_BITS
    char_row_keys = np.repeat(row_keys[:-1], [len(text) for text in padded])[1:-1]
    letter_idx = np.flatnonzero(codes[1:-1])
    hashes, keys = np.uint32(0), []
    for shifted_codes in (codes[1:-1], codes[2:], codes[:-2]):
        hashes = ((hashes ^ hashes >> 15) + shifted_codes) * _HASH_MULTIPLIER
        keys.append((char_row_keys | hashes >> (32 - _BUCKET_BITS)).take(letter_idx))
    unique_keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    return _SparseRows(
        np.searchsorted(unique_keys, row_keys), unique_keys % _N_BUCKETS, counts
    )
