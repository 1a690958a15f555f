"""Tests for language identification on held-out documents, unknown languages and edge cases."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pitchcast.errors import UnusableDataError
from pitchcast.llm.inputs import read_corpus_table
from pitchcast.llm.language import MIN_SIMILARITY, fit_language_model
from pitchcast.llm.queries import identify_languages
from tests.llm.corpus import documents, make_edge_case_rows, make_random_text
from tests.support import append_table_file, sample_dir, read_sample_rows

LABELLED_SCHEMA = "text string, lang string"
LATIN = "abcdefgh"
CYRILLIC = "абвгдежз"
GREEK = "αβγδεζηθ"


def classify(model, texts):
    return model.classify(pa.array(texts, pa.binary()), MIN_SIMILARITY).to_pylist()


def is_held_out(row):
    return zlib.crc32(str(row["doc_id"]).encode()) % 3 == 1


def test_classifies_held_out_documents_without_label_leakage(spark, tmp_path):
    docs = read_sample_rows("documents", "sf0.01")
    mislabelled = [row | {"lang": "xx"} if is_held_out(row) else row for row in docs]
    append_table_file(tmp_path, "documents", mislabelled)
    predictions = {
        row.doc_id: row for row in identify_languages(spark, str(tmp_path)).collect()
    }
    assert all(predictions[row["doc_id"]].held_out == is_held_out(row) for row in docs)
    assert all(
        0 <= row.score <= 1 and row.lang_pred != "xx" for row in predictions.values()
    )
    held_out = [
        (predictions[row["doc_id"]], row["lang"]) for row in docs if is_held_out(row)
    ]
    assert np.mean([row.lang_pred == lang for row, lang in held_out]) >= 0.98
    assert np.mean([row.rejected for row, _ in held_out]) <= 0.01


def test_rejects_texts_in_unknown_languages(spark):
    model = fit_language_model(read_corpus_table(spark, sample_dir(), "documents"))
    unknown_texts = [
        make_random_text(1, 300, CYRILLIC),
        make_random_text(2, 300),
        make_random_text(3, 20),
        make_random_text(4, 300, "kuyjavpm"),
    ]
    predictions = classify(model, unknown_texts)
    assert all(
        row["rejected"] and row["lang_pred"] in model.languages for row in predictions
    )


def test_multi_script_language_gets_centroid_per_script(spark):
    scripts = [(LATIN, "both"), (CYRILLIC, "both"), (GREEK, "el")]
    rows = [
        (make_random_text(i, 80, alphabet), lang)
        for i, (alphabet, lang) in enumerate(scripts * 60)
    ]
    train_df = documents(spark, rows, LABELLED_SCHEMA)
    model = fit_language_model(
        train_df, centroids_per_language=2, examples_per_language=50
    )
    predictions = classify(
        model, [make_random_text(999, 2000, alphabet) for alphabet, _ in scripts]
    )
    assert [row["lang_pred"] for row in predictions] == ["both", "both", "el"]
    # The scripts share no n-grams, so a single centroid could not be this similar to both.
    assert all(row["score"] > 0.5**0.5 and not row["rejected"] for row in predictions)
    refitted_model = fit_language_model(train_df.repartition(2, "text"), 2, 50)
    assert np.array_equal(model.centroids, refitted_model.centroids)


def test_handles_edge_case_rows_and_ties(spark):
    texts = [text for _, text in make_edge_case_rows()] + ["12 + 3!"]
    rows = [(text, lang) for text in texts for lang in ("b", "a", None)] + [
        ("7", "digits")
    ]
    docs = documents(spark, rows, LABELLED_SCHEMA)
    model = fit_language_model(docs)
    assert model.languages == ["a", "b"]
    predictions = docs.select("text", model.predict("text")).collect()
    assert len(predictions) == len(rows)
    for text, prediction in predictions:
        if any(map(str.isalpha, text or "")):
            assert prediction.lang_pred == "a" and prediction.score > 0
        else:
            assert prediction == ("und", 0, True)


def test_predicts_undetermined_without_training_data(spark):
    empty_df = documents(spark, [], LABELLED_SCHEMA)
    model = fit_language_model(empty_df)
    assert classify(model, ["words"]) == [
        {"lang_pred": "und", "score": 0, "rejected": True}
    ]
    assert empty_df.select(model.predict("text")).collect() == []


def test_rejects_model_too_large_to_broadcast(spark):
    train_df = spark.range(300).select(F.col("id").cast("string").alias("lang"))
    with pytest.raises(UnusableDataError, match="centroids"):
        fit_language_model(train_df.withColumn("text", F.lit("word")))
