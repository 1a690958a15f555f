"""Tests for pigeonhole matching against a full edit-distance matrix, using synthetic edits."""

import random
import re

from pitchcast.llm.decontamination import (
    build_contamination_report,
    drop_contaminated,
    iter_edit_distances,
    find_leaks,
    tokenize_words,
)
from pitchcast.llm.queries import benchmark_leaks
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    documents,
    to_sorted_tuples,
    make_edge_case_rows,
    make_random_text,
)
from tests.support import sample_dir, read_sample_rows

ITEMS_SCHEMA = "item_id long, text string"


def reference_edit_distances(pattern, words):
    column = list(range(len(pattern) + 1))
    for word in words:
        prev_column, column = column, [0]
        for i, pattern_word in enumerate(pattern):
            column.append(
                min(
                    prev_column[i] + (word != pattern_word),
                    prev_column[i + 1] + 1,
                    column[-1] + 1,
                )
            )
        yield column[-1]


def test_bit_parallel_edit_distances_match_reference():
    rng = random.Random(1)
    for size in [1, 2, 5, 63, 64, 65, 200] * 5:
        pattern = rng.choices("abc", k=size)
        words = rng.choices("abcd", k=250)
        assert list(iter_edit_distances(pattern, words)) == list(
            reference_edit_distances(pattern, words)
        )


def test_tokenization_ignores_case_unicode_form_and_punctuation():
    assert (
        tokenize_words("STRASSE, Straße! ﬁn_é 梦想x")
        == "strasse strasse fin é 梦 想 x".split()
    )


def test_finds_all_matches_within_max_edit_distance_across_blocks(spark):
    rng = random.Random(2)
    vocabulary = make_random_text(2, 12).split()
    items = [rng.choices(vocabulary, k=size) for size in (5, 9, 10, 15, 30, 70)]
    rows, expected = [], []
    for doc_id, item in enumerate(items * 30):
        words = list(item)
        for _ in range(rng.randrange(len(item) // 2 + 1)):
            pos = rng.randrange(len(words))
            words[pos : pos + rng.randrange(2)] = rng.choices(
                vocabulary, k=rng.randrange(2)
            )
        words = (
            rng.choices(vocabulary, k=rng.randrange(30))
            + words
            + vocabulary[: doc_id % 4]
        )
        best_matches = [
            min(zip(reference_edit_distances(pattern, words), range(len(words))))
            for pattern in items
        ]
        leaks = [
            (i, *match)
            for i, match in enumerate(best_matches)
            if match[0] <= len(items[i]) // 5
        ]
        rows.append((doc_id, " ".join(words)))
        expected.append((doc_id, bool(leaks), leaks))
    docs = documents(spark, rows)
    benchmark_df = documents(spark, enumerate(map(" ".join, items)), ITEMS_SCHEMA)
    report_df = build_contamination_report(
        docs, find_leaks(docs, benchmark_df, block_bytes=300)
    )
    assert sorted(report_df.collect()) == expected
    assert len({row[1] for row in expected}) == 2


def test_handles_edge_case_rows_in_corpus_and_benchmark(spark):
    item = make_random_text(50, 20)
    items = [
        (1, item),
        (1, item),
        (None, item),
        (2, None),
        (3, ""),
        (4, make_random_text(2, 4)),
    ]
    contaminated_rows = [
        (1, item.upper()),
        (1, item.upper()),
        (None, f"{make_random_text(1, 60_000)}\n{item}"),
    ]
    docs = documents(spark, [*make_edge_case_rows(), *contaminated_rows])
    leaks = find_leaks(docs, documents(spark, items, ITEMS_SCHEMA))
    assert to_sorted_tuples(
        build_contamination_report(docs, leaks).filter("contaminated").collect()
    ) == [
        (doc_id, True, [(None, 0, end_pos), (1, 0, end_pos)])
        for doc_id, end_pos in [(1, 19), (1, 19), (None, 60_019)]
    ]
    clean_rows = drop_contaminated(docs, leaks).collect()
    assert to_sorted_tuples(clean_rows) == to_sorted_tuples(
        row + CONFLICTING_COLUMNS for row in make_edge_case_rows()
    )


def test_empty_inputs_return_no_leaks(spark):
    rows = [(1, make_random_text(1, 20))]
    for docs, items in ((rows, []), ([], rows)):
        assert (
            find_leaks(
                documents(spark, docs), documents(spark, items, ITEMS_SCHEMA)
            ).collect()
            == []
        )


def test_job_flags_documents_containing_benchmark_items(spark):
    def normalize_text(row):
        return " ".join(re.findall(r"\w+", row["text"].upper()))

    items = list(map(normalize_text, read_sample_rows("benchmark", "sf0.01")))
    texts = {
        row["doc_id"]: normalize_text(row)
        for row in read_sample_rows("documents", "sf0.01")
    }
    actual = dict(benchmark_leaks(spark, sample_dir("sf0.01")).drop("leaks").collect())
    assert actual == {
        doc_id: any(item in text for item in items) for doc_id, text in texts.items()
    }
    assert any(actual.values())
