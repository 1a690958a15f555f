"""Tests for segmentation sampling, against exhaustive enumeration and the SentencePiece decoder."""

import math
from collections import Counter, defaultdict
from itertools import permutations
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from pitchcast.llm.inputs import PIECE_MODEL, resolve_tokenizer_path
from pitchcast.llm.lattice import Vocabulary
from pitchcast.llm.queries import sample_pieces
from pitchcast.llm.segmentation import decode, sample_batch, sample_segmentations
from pitchcast.sources.tables import create_local_df
from tests.llm.corpus import documents, to_sorted_tuples, make_edge_case_rows
from tests.support import sample_dir, read_sample_rows


@pytest.fixture(scope="module")
def model_path():
    return resolve_tokenizer_path(PIECE_MODEL)


@pytest.fixture(scope="module")
def processor(model_path):
    return SentencePieceProcessor(model_file=model_path)


@pytest.fixture(scope="module")
def vocabulary(model_path):
    return Vocabulary(Path(model_path).read_bytes())


def enumerate_segmentations(processor, escaped_text):
    if not escaped_text:
        yield ()
    for length in range(1, len(escaped_text) + 1):
        if (
            piece_id := processor.piece_to_id(escaped_text[:length])
        ) != processor.unk_id():
            yield from (
                (piece_id, *rest)
                for rest in enumerate_segmentations(processor, escaped_text[length:])
            )


def compute_segmentation_probabilities(processor, vocabulary, text, alpha):
    paths = enumerate_segmentations(processor, f" {text}".replace(" ", "▁"))
    weights = {
        path: math.exp(alpha * vocabulary.log_probs[list(path)].sum()) for path in paths
    }
    total = sum(weights.values())
    return {path: weight / total for path, weight in weights.items()}


def draw_segmentation_samples(vocabulary, text, n_docs, n_samples, alpha):
    doc_ids = np.arange(n_docs)
    batch = pa.record_batch(
        {"doc_id": doc_ids, "text": [text] * n_docs, "seed": doc_ids}
    )
    return sample_batch(vocabulary, batch, n_samples, alpha).to_pylist()


@pytest.mark.parametrize("text", ["the the", "été  là", "7"])
def test_large_sample_size_returns_each_segmentation_once(processor, vocabulary, text):
    expected = compute_segmentation_probabilities(processor, vocabulary, text, 0.5)
    samples = draw_segmentation_samples(vocabulary, text, 1, len(expected) + 3, 0.5)
    assert len(samples) == len(expected)
    path_probs = {tuple(row["ids"]): math.exp(row["log_prob"]) for row in samples}
    assert path_probs == pytest.approx(expected)
    assert {row["log_inclusion"] for row in samples} == {0}


def test_samples_without_replacement_with_unbiased_importance_weights(
    processor, vocabulary
):
    n_docs = 8000
    path_probs = compute_segmentation_probabilities(processor, vocabulary, "of a", 0.1)
    samples = draw_segmentation_samples(vocabulary, "of a", n_docs, 3, 0.1)
    expected = Counter()
    for permutation in permutations(path_probs, 3):
        probs = [path_probs[path] for path in permutation]
        likelihood = math.prod(
            prob / (1 - sum(probs[:i])) for i, prob in enumerate(probs)
        )
        expected.update(dict.fromkeys(enumerate(permutation), likelihood))
    observed = Counter((row["sample_no"], tuple(row["ids"])) for row in samples)
    assert {key: n / n_docs for key, n in observed.items()} == pytest.approx(
        expected, abs=0.015
    )

    estimated_probs = defaultdict(float)
    for row in samples:
        estimated_probs[tuple(row["ids"])] += (
            math.exp(row["log_prob"] - row["log_inclusion"]) / n_docs
        )
    assert estimated_probs == pytest.approx(path_probs, abs=0.015)


def test_edge_case_rows_round_trip_regardless_of_partitioning(spark, model_path):
    rows = [*make_edge_case_rows(), (1, "a" * 3000), (2, "梦想" * 500 + " dreams")]
    docs = documents(spark, rows)
    segmentation_counts = {None: 1, "": 1, " \t\n ": 2}
    samples_df = sample_segmentations(docs, model_path, n_samples=3)
    decoded_rows = samples_df.withColumn("text", decode("ids", model_path)).collect()
    assert to_sorted_tuples(
        (row.doc_id, row.sample_no, row.text) for row in decoded_rows
    ) == to_sorted_tuples(
        (doc_id, i, text or "")
        for doc_id, text in rows
        for i in range(segmentation_counts.get(text, 3))
    )
    assert all(row.decodes_to_text and row.log_inclusion <= 0 for row in decoded_rows)
    same_seed_rows, other_seed_rows = (
        to_sorted_tuples(
            sample_segmentations(docs.coalesce(1), model_path, 3, seed=seed).collect()
        )
        for seed in (0, 1)
    )
    assert (
        to_sorted_tuples(row[:-1] for row in decoded_rows)
        == same_seed_rows
        != other_seed_rows
    )
    assert sample_segmentations(documents(spark, []), model_path).collect() == []


def test_decode_handles_edge_case_ids(spark, model_path, processor):
    piece_ids = processor.encode(" Grüße 🙂")
    id_lists = [
        None,
        [],
        [processor.bos_id(), *piece_ids, None],
        [processor.piece_to_id("<0xFF>")],
    ]
    decoded_df = create_local_df(spark, zip(id_lists), "ids array<int>").select(
        decode("ids", model_path)
    )
    assert [row[0] for row in decoded_df.collect()] == ["", "", " Grüße 🙂", "\ufffd"]


def test_decode_ignores_out_of_range_ids(spark, model_path, processor):
    ids = [-100, *processor.encode("padded"), len(processor), 2**40]
    ids_df = create_local_df(spark, [(ids,)], "ids array<long>")
    assert ids_df.select(decode("ids", model_path)).first()[0] == "padded"


def test_job_returns_distinct_samples_that_decode_to_original_text(spark, processor):
    samples_by_doc = defaultdict(set)
    for row in sample_pieces(spark, sample_dir()).toArrow().to_pylist():
        samples_by_doc[row["doc_id"]].add(tuple(row["ids"]))
    for row in read_sample_rows("documents"):
        assert [
            processor.decode(list(ids)) for ids in samples_by_doc[row["doc_id"]]
        ] == [row["text"]] * 2
