"""Tests for the suffix array and line deduplication, against brute-force references."""

import random
from collections import Counter
from os.path import commonprefix

import pytest

from pitchcast.llm.line_dedup import MIN_DOCUMENTS, remove_repeated_runs
from pitchcast.llm.queries import deduplicate_lines
from pitchcast.llm.suffix_array import find_longest_earlier_repeats, suffix_array
from pitchcast.session import checkpoint
from pitchcast.sources.tables import create_local_df
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    documents,
    to_sorted_tuples,
    make_edge_case_rows,
    make_random_text,
)
from tests.support import append_table_file, settings

MANY_BLOCKS_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": 3,
    "spark.sql.execution.arrow.maxRecordsPerBatch": 7,
}


def shared(left, right):
    return len(commonprefix([left, right]))


def test_suffix_array_lcp_and_repeats_match_brute_force_across_blocks(spark):
    rng = random.Random(1)
    sequences = [
        rng.choices([0, 5, -3], [6, 3, 1], k=rng.randrange(15)) for _ in range(40)
    ]
    sequences += [[0] * 16, [0] * 15 + [5], sequences[3]]
    sequences_df = create_local_df(
        spark, enumerate(sequences), "seq_id long, symbols array<long>"
    )
    with settings(spark, MANY_BLOCKS_CONF):
        suffix_array_df = checkpoint(suffix_array(sequences_df))
        repeats = find_longest_earlier_repeats(suffix_array_df).collect()

    suffixes = [
        (seq[pos:], seq_id, pos)
        for seq_id, seq in enumerate(sequences)
        for pos in range(len(seq))
    ]
    sorted_suffixes = sorted(suffixes)
    assert sorted(suffix_array_df.collect()) == [
        (
            rank,
            seq_id,
            pos,
            suffix[0],
            shared(suffix, sorted_suffixes[rank - 1][0]) if rank else 0,
        )
        for rank, (suffix, seq_id, pos) in enumerate(sorted_suffixes)
    ]
    longest_repeats = [
        (
            seq_id,
            pos,
            max((shared(suffix, earlier[0]) for earlier in suffixes[:i]), default=0),
        )
        for i, (suffix, seq_id, pos) in enumerate(suffixes)
    ]
    assert sorted(repeats) == [repeat for repeat in longest_repeats if repeat[2]]


def brute_force_line_dedup(texts, min_chars, min_documents):
    seen, doc_freq = set(), Counter()
    for text in texts:
        doc_freq.update({line.strip(" \t\r") for line in text.split("\n")})
    for text in texts:
        lines, removed_indices = text.split("\n"), set()
        for start in range(len(lines)):
            for stop in range(start + 1, len(lines) + 1):
                run = tuple(line.strip(" \t\r") for line in lines[start:stop])
                min_doc_freq = min((doc_freq[line] for line in run if line), default=0)
                if run in seen and (
                    sum(map(len, run)) >= min_chars or min_doc_freq >= min_documents
                ):
                    removed_indices.update(range(start, stop))
                seen.add(run)
        yield "\n".join(
            line for i, line in enumerate(lines) if i not in removed_indices
        )


# These thresholds classify all, some and none of the short lines as boilerplate, respectively.
@pytest.mark.parametrize("min_documents", [MIN_DOCUMENTS, 45, 100])
def test_removes_later_duplicates_and_preserves_edge_case_rows(spark, min_documents):
    rng = random.Random(2)
    lines = ["", "ab", " ab\r", "cdé", "fghi", "a long enough line"]
    texts = [
        "\n".join(rng.choices([*lines, f"only in {doc_id}"], k=rng.randrange(1, 9)))
        for doc_id in range(80)
    ]
    docs = documents(spark, [*enumerate(texts), *make_edge_case_rows()])
    deduped_df = remove_repeated_runs(docs, min_chars=8, min_documents=min_documents)
    assert deduped_df.columns == [*docs.columns, "removed_runs"]
    expected = [
        *enumerate(brute_force_line_dedup(texts, 8, min_documents)),
        *make_edge_case_rows(),
    ]
    actual = to_sorted_tuples(row[:-1] for row in deduped_df.collect())
    assert actual == to_sorted_tuples(row + CONFLICTING_COLUMNS for row in expected)


def test_job_reports_maximal_runs(spark, tmp_path):
    passage = make_random_text(5, 60)
    texts = [
        f"Menu\n{passage}\nfirst",
        f"second\nMenu\n{passage}",
        "Menu\nthird",
        passage,
        None,
    ]
    append_table_file(
        tmp_path,
        "documents",
        [{"doc_id": i, "text": text} for i, text in enumerate(texts)],
    )
    assert sorted(deduplicate_lines(spark, str(tmp_path)).collect()) == [
        (0, texts[0], 0, []),
        (1, "second", len(passage) + 6, [(1, 3)]),
        (2, texts[2], 0, []),
        (3, "", len(passage), [(0, 1)]),
        (4, None, 0, []),
    ]


def test_removes_short_boilerplate_and_preserves_incidental_repeats(spark):
    passage = make_random_text(8, 20)
    pages = [(i, f"Home\npage {i}\n\nContact us") for i in range(20)]
    mixed_frequency_docs = [
        (20, f"{passage}\nHome"),
        (21, "Home\nYes"),
        (22, f"{passage}\nHome\nYes"),
    ]
    repetitive_doc = (23, "\n".join(f"La la\nverse {i}" for i in range(30)))
    deduped_df = remove_repeated_runs(
        documents(spark, [*pages, *mixed_frequency_docs, *[repetitive_doc] * 30])
    )
    assert sorted(deduped_df.select("doc_id", "text", "removed_runs").collect()) == [
        (*pages[0], []),
        *((i, f"page {i}", [(0, 1), (2, 4)]) for i in range(1, 20)),
        (20, passage, [(1, 2)]),
        (21, "Yes", [(0, 1)]),
        (22, "Yes", [(0, 2)]),
        *[(*repetitive_doc, [])] * 30,
    ]


def test_deduplicates_sequences_before_building_suffix_array(spark, monkeypatch):
    sequence_lengths = []

    def suffix_array_spy(sequences_df):
        sequence_lengths.extend(len(row.symbols) for row in sequences_df.collect())
        return suffix_array(sequences_df)

    monkeypatch.setattr("pitchcast.llm.line_dedup.suffix_array", suffix_array_spy)
    first_line = make_random_text(6, 20)
    second_line = make_random_text(7, 20)
    texts = [*[f"{first_line}\n{second_line}"] * 50, f"own\n{second_line}"]
    deduped_df = remove_repeated_runs(documents(spark, enumerate(texts))).orderBy(
        "doc_id"
    )
    assert [row.text for row in deduped_df.collect()] == [texts[0], *[""] * 49, "own"]
    assert sorted(sequence_lengths) == [1, 2]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_runs(documents(spark, [])).collect() == []
