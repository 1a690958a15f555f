"""Integration tests checking that each corpus pipeline stage's output propagates to the next."""

import pytest

import corpus_pipeline
from pitchcast.session import materialize_as_parquet
from tests.llm.corpus import documents, make_random_text
from tests.support import append_table_file

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def make_target_language_text(seed, n_words=100):
    return make_random_text(seed, n_words, "aeiost")


@pytest.fixture
def data_dir(tmp_path):
    append_table_file(
        tmp_path,
        "benchmark",
        [{"item_id": 1, "text": make_target_language_text(500, 25)}],
    )
    return str(tmp_path)


def test_each_stage_produces_expected_output(spark, data_dir):
    texts = {doc_id: make_target_language_text(doc_id) for doc_id in range(30)} | {
        30: make_target_language_text(30, 60_000),
        40: None,
        41: "",
        42: make_random_text(42, 100, "абвгде"),
        50: make_target_language_text(0),
        51: f"{make_target_language_text(51)}\n{make_target_language_text(1)}",
        60: f"{make_target_language_text(30, 60_000)} site",
        70: f"{make_target_language_text(70)} {make_target_language_text(500, 25)}",
        None: make_target_language_text(80),
    }
    rows = [
        (doc_id, text, None if doc_id == 42 else "xx", None, len(text or ""))
        for doc_id, text in texts.items()
    ]
    docs = documents(spark, [*rows, rows[2]], SCHEMA)
    input_dtypes, remaining_ids, dropped_ids_by_stage = docs.dtypes, set(texts), {}
    *filter_stages, (_, encode) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        docs = materialize_as_parquet(stage(spark, docs, data_dir), name)
        assert docs.dtypes == input_dtypes
        output_rows = docs.collect()
        dropped_ids_by_stage[name] = remaining_ids - {row.doc_id for row in output_rows}
        remaining_ids -= dropped_ids_by_stage[name]
    assert dropped_ids_by_stage == {
        "language_id": {40, 41, 42},
        "line_dedup": {50},
        "simhash_near_dedup": {60},
        "benchmark_decontamination": {70},
    }
    texts[51] = make_target_language_text(51)
    assert len(output_rows) == len(remaining_ids)
    assert all(
        (row.text, row.n_chars) == (texts[row.doc_id], len(row.text))
        for row in output_rows
    )
    encoded = (
        encode(spark, docs, data_dir).select("doc_id", "decodes_to_text").collect()
    )
    assert set(encoded) == {(doc_id, True) for doc_id in remaining_ids}


def test_pipeline_handles_empty_input(spark, data_dir):
    append_table_file(data_dir, "documents", [])
    assert corpus_pipeline.run(spark, data_dir).collect() == []
