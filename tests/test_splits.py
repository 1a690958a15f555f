"""Tests for splits and folds: exact sizes, random assignment and independence from data layout."""

import math
from collections import Counter

import pytest

from pitchcast.errors import UnusableDataError
from pitchcast.operators.splitting import Strata, random_folds
from pitchcast.plans.splits import approx_stable_split, split_shapes, stratified_split
from pitchcast.sources.tables import read_table
from tests.support import (
    LARGE_DATA_CONF,
    append_table_file,
    sample_dir,
    read_sample_rows,
    settings,
)


def test_known_sizes_and_weights():
    assert Strata({0: 3331, 1: 797}).split_sizes() == {0: (2664, 667), 1: (638, 159)}
    train = Strata({0: 2664, 1: 638})
    assert train.fold_sizes() == {0: (888, 888, 888), 1: (213, 213, 212)}
    assert train.balanced_weights() == {0: 3302 / 5328, 1: 3302 / 1276}


def test_remainder_tie_break_favors_label_zero():
    assert Strata({0: 6, 1: 6}).split_sizes() == {0: (5, 1), 1: (4, 2)}


def test_fold_sizes_match_round_robin_assignment():
    for n_negative in range(1, 9):
        for n_positive in range(1, 9):
            labels = [0] * n_negative + [1] * n_positive
            expected = {
                y: tuple(labels[fold::3].count(y) for fold in range(3)) for y in (0, 1)
            }
            assert Strata({0: n_negative, 1: n_positive}).fold_sizes() == expected


@pytest.mark.parametrize(
    "labels, message",
    [
        ([0] * 9 + [1], "only one row"),
        ([0, 0, 1, 1], "too few"),
        ([0, 2], "must be 0, 1 or null"),
    ],
)
def test_split_rejects_unusable_data(spark, tmp_path, labels, message):
    append_table_file(
        tmp_path,
        "leads",
        [{"lead_id": i, "prod_taken": y} for i, y in enumerate(labels)],
    )
    with pytest.raises(UnusableDataError, match=message):
        stratified_split(spark, str(tmp_path))


def test_seeds_produce_independent_splits_with_expected_sizes(spark):
    leads = stratified_split(spark, sample_dir("sf0.01")).toPandas()
    shapes = split_shapes(spark, sample_dir("sf0.01")).collect()
    expected_sizes = {(shape.split, shape.prod_taken): shape.n_rows for shape in shapes}
    for split in (leads.split_42, leads.split_442):
        assert Counter(zip(split, leads.prod_taken)) == expected_sizes
        assert abs((split == "test").corr(leads.lead_id.rank())) < 0.05
    assert 0.15 < (leads.split_442[leads.split_42 == "test"] == "test").mean() < 0.25


def test_split_is_independent_of_row_order_file_layout_and_query_plan(spark, tmp_path):
    for part in range(3):
        append_table_file(tmp_path, "leads", read_sample_rows("leads")[::-1][part::3])
    with settings(spark, LARGE_DATA_CONF):
        reordered_split = set(stratified_split(spark, str(tmp_path)).collect())
    assert reordered_split == set(stratified_split(spark, sample_dir()).collect())


def test_random_folds_have_expected_sizes(spark):
    leads = read_table(spark, sample_dir(), "leads")
    strata = Strata.of(leads)
    counts = leads.groupBy(
        strata.label, random_folds(leads, strata, ["lead_id"], 1)
    ).count()
    for label, fold, size in counts.collect():
        assert size == strata.fold_sizes()[label][fold]


def test_stable_split_preserves_assignments_when_leads_are_removed(spark, tmp_path):
    full_split = approx_stable_split(spark, sample_dir()).collect()
    append_table_file(tmp_path, "leads", read_sample_rows("leads")[::7])
    assert set(approx_stable_split(spark, str(tmp_path)).collect()) < set(full_split)
    n_test = sum(row.split == "test" for row in full_split)
    assert abs(n_test - len(full_split) / 5) < 1.5 * math.sqrt(len(full_split))
