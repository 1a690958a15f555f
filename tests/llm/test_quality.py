"""Tests for the quality classifier on held-out labels and for site-level shrinkage."""

import math
import random
from statistics import fmean, variance

import pytest
from pyspark.sql import functions as F

from pitchcast.llm.quality import (
    fit_quality_classifier,
    score_quality,
    apply_site_shrinkage,
    parse_url_site,
)
from pitchcast.llm.queries import document_quality
from pitchcast.sources.tables import create_local_df
from tests.llm.corpus import documents, to_sorted_tuples, make_edge_case_rows
from tests.support import append_table_file, read_sample_rows


def run_shrinkage(spark, scores):
    """Apply shrinkage to per-(host, path) probabilities; return rows keyed by (host, path, index)."""
    doc_keys = [
        (*site, i)
        for site, site_scores in scores.items()
        for i in range(len(site_scores))
    ]
    rows = [
        (doc_id, host, path, -math.log(1 / scores[host, path][i] - 1))
        for doc_id, (host, path, i) in enumerate(doc_keys)
    ]
    log_odds_df = create_local_df(
        spark, rows, "doc_id long, host string, path string, log_odds double"
    )
    return {
        doc_keys[row.doc_id]: row for row in apply_site_shrinkage(log_odds_df).collect()
    }


def test_classifier_meets_per_class_recall_on_held_out_documents(spark, tmp_path):
    labels = read_sample_rows("labels", "sf0.01")
    append_table_file(tmp_path, "documents", read_sample_rows("documents", "sf0.01"))
    append_table_file(tmp_path, "labels", labels[::2])
    keep_by_doc_id = dict(
        document_quality(spark, str(tmp_path)).select("doc_id", "keep").collect()
    )
    assert len(keep_by_doc_id) == 1000
    for quality, min_recall in {1: 0.98, 0: 0.9}.items():
        predictions = [
            keep_by_doc_id[row["doc_id"]]
            for row in labels[1::2]
            if row["quality"] == quality
        ]
        assert predictions.count(bool(quality)) >= min_recall * len(predictions)


def test_shrinkage_matches_anova_on_balanced_corpus(spark):
    hosts = {"a": 0.3, "b": 0.5, "c": 0.7}
    paths = {"x": -0.1, "y": 0.1}
    rng, n = random.Random(1), 5
    scores = {
        (host, path): [
            host_mean + path_effect + rng.uniform(-0.15, 0.15) for _ in range(n)
        ]
        for host, host_mean in hosts.items()
        for path, path_effect in paths.items()
    }
    path_means = {host: [fmean(scores[host, path]) for path in paths] for host in hosts}
    within_path_var = fmean(map(variance, scores.values()))
    path_mean_var = fmean(map(variance, path_means.values()))
    between_path_var = path_mean_var - within_path_var / n
    between_host_var = variance(map(fmean, path_means.values())) - path_mean_var / len(
        paths
    )
    global_mean, (doc_score, *other_scores) = (
        fmean(map(fmean, path_means.values())),
        scores["a", "x"],
    )
    host_prior = fmean(
        [global_mean, fmean(other_scores), path_means["a"][1]],
        [
            1 / between_host_var,
            1 / (between_path_var + within_path_var / (n - 1)),
            1 / path_mean_var,
        ],
    )
    path_prior = fmean(
        [host_prior, fmean(other_scores)],
        [1 / between_path_var, (n - 1) / within_path_var],
    )
    odds = math.prod(p / (1 - p) for p in (doc_score, path_prior, 1 - global_mean))
    actual = run_shrinkage(spark, scores)["a", "x", 0]
    assert actual[3:] == pytest.approx(
        (doc_score, host_prior, path_prior, odds / (1 + odds))
    )


def test_site_prior_is_weighted_by_sample_size(spark):
    scores = {
        ("good", "news"): [0.5, *[0.8, 0.95] * 30],
        ("good", "forum"): [0.5, *[0.3, 0.7] * 30],
        ("spam", "deals"): [0.5, *[0.05, 0.2] * 30],
        ("small", "deals"): [0.5, 0.125],
        (None, None): [0.5],
    }
    results = run_shrinkage(spark, scores)
    spam, small, unknown, forum, news = (
        results[*site, 0].quality
        for site in [*list(scores)[2:], ("good", "forum"), ("good", "news")]
    )
    assert spam < small < unknown < news and forum < news
    assert unknown == pytest.approx(0.5)


def test_parses_host_and_directory_from_url(spark):
    urls = [
        "https://WWW.Example.com/de/1.html?x",
        "http://m.example.org/top",
        "src 7",
        None,
    ]
    sites_df = create_local_df(spark, zip(urls), "url string").select(
        *parse_url_site(F.col("url"))
    )
    assert sites_df.collect() == [
        ("example.com", "de"),
        ("m.example.org", ""),
        *[(None, None)] * 2,
    ]


def test_scoring_handles_edge_case_rows_and_labels(spark):
    docs = documents(spark, make_edge_case_rows())
    labels = [
        (9005, 1),
        (9005, 1),
        (9004, 1),
        (-7, 0),
        (9001, 1),
        (None, 0),
        (9002, None),
    ]
    classifier = fit_quality_classifier(
        docs, documents(spark, labels, "doc_id long, quality int")
    )
    scored = score_quality(docs, classifier, F.col("host"), F.lit(None)).collect()
    assert to_sorted_tuples(
        (row.doc_id, 0 < row.quality < 1) for row in scored
    ) == to_sorted_tuples(
        (doc_id, bool((text or "").strip())) for doc_id, text in make_edge_case_rows()
    )


def test_empty_inputs_return_zero_coefficients_and_no_rows(spark):
    docs = documents(spark, [])
    classifier = fit_quality_classifier(
        docs, create_local_df(spark, [], "doc_id long, quality int")
    )
    assert classifier.intercept == 0 and not classifier.weights.any()
    assert score_quality(docs, classifier, F.lit("a"), F.lit("b")).collect() == []
