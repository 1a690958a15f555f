"""Tests for detecting injected license texts, against a brute-force sliding-window reference."""

import random
import re

import pytest

from pitchcast.llm.license_templates import GRANTS, TEMPLATES, LicenseTemplate
from pitchcast.llm.licenses import (
    choose_banding,
    similarity_lower_bounds,
    scan_licenses,
)
from pitchcast.llm.queries import document_licenses
from tests.llm.corpus import (
    documents,
    to_sorted_tuples,
    make_edge_case_rows,
    make_random_text,
)
from tests.support import sample_dir, read_sample_rows


def shingles(text):
    words = re.findall(r"[^\W_]+", text.lower())
    return list(zip(words, words[1:], words[2:]))


def best_containment(text, template):
    doc_shingles = shingles(text)
    template_shingles = shingles(template.text)
    windows = (
        doc_shingles[start : start + len(template_shingles) * 5 // 4]
        for start in range(len(doc_shingles))
    )
    return max(
        (len(set(template_shingles) & set(window)) for window in windows), default=0
    ) / len(set(template_shingles))


@pytest.mark.parametrize("containment", [0.3, 0.6, 0.8, 1.0])
def test_lsh_banding_meets_target_collision_probability(containment):
    for similarity in similarity_lower_bounds(containment):
        assert (
            choose_banding(similarity, 1e-3).collision_probability(similarity) >= 0.999
        )


def test_each_template_matches_its_license_at_every_alignment(spark):
    cases = list(
        enumerate((template, shift) for template in TEMPLATES for shift in range(5))
    )
    rows = [
        (
            doc_id,
            f"{make_random_text(doc_id, shift * 5)}\n{template.text.upper()} {make_random_text(-doc_id, shift)}",
        )
        for doc_id, (template, shift) in cases
    ]
    assert sorted(scan_licenses(documents(spark, rows)).collect()) == [
        (doc_id, template.license, 1.0, shift * 5, len(shingles(template.text)) + 2)
        for doc_id, (template, shift) in cases
    ]


def test_multi_pass_scan_matches_brute_force_on_edited_templates(spark):
    rng = random.Random(1)
    templates = [
        LicenseTemplate(str(size), make_random_text(size, size))
        for size in (12, 30, 34, 60, 200)
    ]
    rows, expected = [], []
    for doc_id, template in enumerate(templates * 30):
        words = template.text.split()
        for _ in range(rng.randrange(len(words) // 8 + 2)):
            pos = rng.randrange(len(words))
            words[pos : pos + rng.randrange(2)] = ["changed"] * rng.randrange(2)
        rows.append(
            (
                doc_id,
                " ".join(
                    [
                        make_random_text(doc_id + 1000, rng.randrange(50)),
                        *words,
                        "the end",
                    ]
                ),
            )
        )
        if (containment := best_containment(rows[-1][1], template)) >= 0.8:
            expected.append((doc_id, template.license, containment))
    matches_df = scan_licenses(documents(spark, rows), templates, pass_chars=500)
    assert sorted(row[:3] for row in matches_df.collect()) == expected
    assert 0 < len(expected) < len(rows)


def test_license_suppressed_in_one_passage_is_detected_in_another(spark):
    bsd2, bsd3, gpl2, gpl3 = GRANTS[:4]
    sequences = [
        (bsd3, bsd2),
        (bsd2, bsd3),
        (bsd3, bsd2, bsd3),
        (gpl3, gpl2),
        [bsd3] * 3,
        [gpl3] * 3,
    ]
    rows, expected = [], {}
    for doc_id, (templates, gap) in enumerate(
        (seq, gap) for seq in sequences for gap in (0, 3, 14, 200)
    ):
        text = "Third party notices"
        for template in templates:
            span = (len(shingles(text)) + 2, len(shingles(template.text)) + 2)
            expected.setdefault(
                (doc_id, template.license), (doc_id, template.license, 1.0, *span)
            )
            text += f"\n{template.text}\n{make_random_text(doc_id, gap)}"
        rows.append((doc_id, text))
    assert sorted(scan_licenses(documents(spark, rows)).collect()) == sorted(
        expected.values()
    )


def test_handles_edge_case_rows_ties_and_empty_inputs(spark):
    templates = [LicenseTemplate(name, "free for all") for name in "ab"] + [
        LicenseTemplate("short", "for all")
    ]
    licensed_rows = [
        (1, "Free for all"),
        (1, "Free for all"),
        (None, f"{make_random_text(1, 60_000)} free-for-all"),
    ]
    matches = scan_licenses(
        documents(spark, [*make_edge_case_rows(), *licensed_rows]), templates
    ).collect()
    assert to_sorted_tuples(matches) == to_sorted_tuples(
        (doc_id, name, 1.0, pos, 3)
        for doc_id, pos in [(1, 0), (None, 60_000)]
        for name in "ab"
    )
    assert scan_licenses(documents(spark, [])).collect() == []
    assert scan_licenses(documents(spark, licensed_rows), []).collect() == []


def test_job_finds_all_notices_without_python_udfs(spark, capsys):
    matches_df = document_licenses(spark, sample_dir("sf0.01"))
    docs = read_sample_rows("documents", "sf0.01")
    shingles_by_doc = {row["doc_id"]: set(shingles(row["text"])) for row in docs}
    assert sorted(row[:2] for row in matches_df.collect()) == sorted(
        (doc_id, template.license)
        for template in TEMPLATES
        for doc_id, doc_shingles in shingles_by_doc.items()
        if doc_shingles.issuperset(shingles(template.text))
    )
    matches_df.explain()
    plan = capsys.readouterr().out
    assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", plan)
    codegen_stage = re.search(r"(\*\(\d+\)) BroadcastHashJoin \[key", plan)[1]
    assert plan.count(f"{codegen_stage} Generate") == 2
