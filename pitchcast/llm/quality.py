"""Document quality scoring with a text classifier and site-level priors.

A logistic regression scores each text from its surface features. Scores are then pooled over a
corpus, host and path hierarchy using empirical Bayes. The variances between hosts and between paths
within a host are estimated from all documents by the method of moments, and sites with fewer
documents are shrunk more strongly toward their parent. All site statistics are grouped sums.
"""

import zlib
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchcast.llm import batches
from pitchcast.operators.joins import lookup_join
from pitchcast.session import materialize_as_parquet

MAX_LABELLED = 20_000
# Character classes for the bigram features; any other character is treated as a symbol.
CHARACTER_CLASSES = (
    r"[\p{L}\p{M}]",
    r"\p{Lu}",
    r"\p{N}",
    r"\s",
    r"\n",
    r"[.,;:'\"()\-]",
    r"[!?]",
)
_N_CHARACTER_CLASSES = len(CHARACTER_CLASSES) + 1
_N_FEATURES = _N_CHARACTER_CLASSES**2 + 4
_SHORT_WORD_LENGTH = 3
_RIDGE = 3.0
_NEWTON_STEPS = 25
_LEAST_SCALE = 0.05
_LEAST_VARIANCE, _LEAST_RATE = 1e-6, 1e-3


@dataclass(frozen=True)
class QualityClassifier:
    """A logistic regression model over the surface features of a text."""

    weights: np.ndarray
    intercept: float

    def log_odds(self, text: Column | str) -> Column:
        """Return the log odds that a text is high quality."""

        def score_batch(texts: pa.Array) -> pa.Array:
            return pa.array(_extract_features(texts) @ self.weights + self.intercept)

        return batches.map_texts(text, score_batch, "double")


def fit_quality_classifier(
    docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED
) -> QualityClassifier:
    """Fit a classifier on up to ``max_labelled`` documents, sampled from ``labels`` by id hash.

    ``labels`` has ``doc_id`` and ``quality`` (1 for good, 0 for bad). Other rows are ignored, and
    duplicates count once. With no labelled documents, every text gets log odds of 0.
    """
    valid_labels = labels.filter(
        F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1)
    )
    sampled_labels = valid_labels.select("doc_id", "quality").distinct()
    sampled_labels = sampled_labels.orderBy(F.xxhash64("doc_id"), "quality").limit(
        max_labelled
    )
    labelled_docs = docs.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    features = batches.map_texts("text", _extract_feature_lists, "array<double>").alias(
        "features"
    )
    examples = (
        labelled_docs.filter(_has_content())
        .select("doc_id", "quality", features)
        .distinct()
    )
    sample = (
        examples.orderBy("doc_id", "quality", "features").limit(max_labelled).toArrow()
    )
    if not sample.num_rows:
        return QualityClassifier(np.zeros(_N_FEATURES), 0.0)
    feature_matrix = (
        sample["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, _N_FEATURES)
    )
    return _fit_logistic_regression(feature_matrix, sample["quality"].to_numpy())


def parse_url_site(url: Column) -> tuple[Column, Column]:
    """Return a URL's host (without ``www.``) and first directory, or nulls for an invalid URL."""
    host = F.regexp_replace(F.lower(F.try_parse_url(url, F.lit("HOST"))), r"^www\.", "")
    directory = F.regexp_extract(F.try_parse_url(url, F.lit("PATH")), "^/([^/]*)/", 1)
    return host, F.when(host.isNotNull(), directory)


def score_quality(
    docs: DataFrame, classifier: QualityClassifier, host: Column, path: Column
) -> DataFrame:
    """Score every row, including duplicates, and adjust the scores with ``apply_site_shrinkage``.

    Null, empty or blank texts get quality 0 and are excluded from site statistics. Other texts are
    scored without truncation. Only ``doc_id``, ``text`` and the columns referenced by ``host`` and
    ``path`` are used. Empty input returns no rows.
    """
    log_odds = F.when(_has_content(), classifier.log_odds("text")).alias("log_odds")
    predictions = docs.select(
        "doc_id", host.alias("host"), path.alias("path"), log_odds
    )
    return apply_site_shrinkage(materialize_as_parquet(predictions, "evidence"))


def apply_site_shrinkage(predictions: DataFrame) -> DataFrame:
    """Adjust each document's ``log_odds`` using priors for its ``host`` and ``path``.

    Returns ``doc_id``, ``host``, ``path`` and four probabilities: ``text_score`` from the text
    alone, ``host_prior`` and ``path_prior`` from the site's other documents (leave-one-out), and
    ``quality``, which replaces the corpus prior with the path prior. A null host or path is treated
    as a regular site named ''. Null log odds give quality 0. Empty input returns no rows.
    """
    site_cols = {
        name: F.coalesce(F.col(name).cast("string"), F.lit(""))
        for name in ("host", "path")
    }
    scored = predictions.withColumns(
        {**site_cols, "score": _sigmoid(F.col("log_odds"))}
    )
    path_stats = scored.filter("score IS NOT NULL").groupBy("host", "path")
    path_stats = path_stats.agg(
        F.count("*").alias("n"),
        F.avg("score").alias("mean"),
        F.var_pop("score").alias("spread"),
    )
    path_stats = materialize_as_parquet(path_stats, "paths")
    n, mean = F.col("n"), F.col("mean")
    pooled_var = path_stats.agg(
        F.try_divide(F.sum(n * F.col("spread")), F.sum(n - 1))
    ).first()[0]
    if pooled_var is None:
        pooled_var = path_stats.agg(F.var_samp("mean")).first()[0] or 0.0
    within_path_var = max(pooled_var, _LEAST_VARIANCE)
    between_path_var = _estimate_between_site_variance(
        path_stats.withColumn("weight", n / within_path_var), ["host"]
    )

    def precision(n_docs: Column) -> Column:
        """Return the inverse variance of a path's mean as an estimate of its host's mean."""
        return n_docs / (within_path_var + n_docs * between_path_var)

    host_stats = path_stats.groupBy("host").agg(
        F.sum(precision(n)).alias("weight"),
        (F.sum(precision(n) * mean) / F.sum(precision(n))).alias("mean"),
    )
    between_host_var = _estimate_between_site_variance(host_stats, [])
    host_precision = 1 / (between_host_var + 1 / F.col("weight"))
    corpus_mean = (
        host_stats.agg(F.sum(host_precision * mean) / F.sum(host_precision)).first()[0]
        or 0.0
    )

    host_stats = host_stats.toDF("host", "host_weight", "host_mean")
    joined = lookup_join(
        scored, lookup_join(path_stats, host_stats, ["host"]), ["host", "path"], "left"
    )
    loo_count = n - 1
    loo_mean = (n * mean - F.col("score")) / F.greatest(n - 1, F.lit(1))
    host_weight = F.col("host_weight") - precision(n) + precision(loo_count)
    host_residual = (
        F.col("host_weight") * (F.col("host_mean") - corpus_mean)
        - precision(n) * (mean - corpus_mean)
        + precision(loo_count) * (loo_mean - corpus_mean)
    )
    host_prior = corpus_mean + between_host_var * host_residual / (
        1 + between_host_var * host_weight
    )
    path_prior = host_prior + between_path_var * precision(loo_count) * (
        loo_mean - host_prior
    )
    quality = _sigmoid(
        F.col("log_odds") + _logit(path_prior) - _logit(F.lit(corpus_mean))
    )
    return joined.select(
        "doc_id",
        "host",
        "path",
        F.zeroifnull("score").alias("text_score"),
        host_prior.alias("host_prior"),
        path_prior.alias("path_prior"),
        F.zeroifnull(quality).alias("quality"),
    )


def _estimate_between_site_variance(sites: DataFrame, parent_cols: list[str]) -> float:
    """Estimate the variance of true means between sibling sites (DerSimonian and Laird, 1986).

    Each site has an observed ``mean`` and its precision as ``weight``.
    """
    weight = F.col("weight")
    mean = F.col("mean")
    total_weight = F.sum("weight")
    cochran_q = F.sum(weight * mean * mean) - F.sum(weight * mean) ** 2 / total_weight
    parent_stats = sites.groupBy(parent_cols).agg(
        F.count("*").alias("size"),
        (cochran_q - (F.count("*") - 1)).alias("excess"),
        (total_weight - F.sum(weight * weight) / total_weight).alias("scale"),
    )
    estimate = parent_stats.filter("size > 1").agg(
        F.try_divide(F.sum("excess"), F.sum("scale"))
    )
    return max(estimate.first()[0] or 0.0, 0.0)


def _has_content() -> Column:
    return F.col("text").rlike(r"\S")


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def _logit(prob: Column) -> Column:
    clipped = F.least(F.greatest(prob, F.lit(_LEAST_RATE)), F.lit(1 - _LEAST_RATE))
    return -F.log(1 / clipped - 1)


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray
) -> QualityClassifier:
    """Fit an L2-regularised logistic regression on standardised features with Newton's method."""
    mean = features.mean(axis=0)
    scale = np.maximum(features.std(axis=0), _LEAST_SCALE)
    design = np.c_[np.ones(len(features)), (features - mean) / scale]
    coefs = np.zeros(design.shape[1])
    for _ in range(_NEWTON_STEPS):
        probs = (1 + np.tanh(design @ coefs / 2)) / 2
        hessian = design.T * (probs * (1 - probs)) @ design + _RIDGE * np.eye(
            len(coefs)
        )
        coefs += np.linalg.solve(hessian, design.T @ (labels - probs) - _RIDGE * coefs)
    weights = coefs[1:] / scale
    return QualityClassifier(weights, float(coefs[0] - mean @ weights))


@cache
def _build_character_class_table() -> np.ndarray:
    table = np.zeros(batches.N_CODE_POINTS, np.uint8)
    for class_id, character_class in enumerate(CHARACTER_CLASSES, 1):
        table[batches.character_table(character_class)] = class_id
    return table


def _extract_feature_lists(texts: pa.Array) -> pa.Array:
    return pa.array(list(_extract_features(texts)))


def _extract_features(texts: pa.Array) -> np.ndarray:
    """Extract character-class bigram, length, repetition and short-word features for each text."""
    rows = []
    for text in batches.as_strings(texts):
        code_points = batches.to_code_points(f" {text} ")
        encoded = text.encode()
        lines = text.split("\n")
        class_ids = _build_character_class_table().take(code_points)
        bigram_counts = np.bincount(
            class_ids[:-1] * _N_CHARACTER_CLASSES + class_ids[1:],
            minlength=_N_CHARACTER_CLASSES**2,
        )
        word_lengths = np.diff(np.flatnonzero(code_points <= batches.SPACE)) - 1
        n_words = np.count_nonzero(word_lengths)
        n_long = np.sum(word_lengths > _SHORT_WORD_LENGTH)
        summary_features = [
            np.log1p(len(text)),
            len(zlib.compress(encoded, 1)) / (len(encoded) + len(zlib.compress(b""))),
            1 - len(set(lines)) / len(lines),
            np.sqrt((n_words - n_long + 1) / (n_words + 2)),
        ]
        rows.append(
            np.concatenate(
                [np.sqrt(bigram_counts / (len(class_ids) - 1)), summary_features]
            )
        )
    return np.array(rows)
