"""Tests that approximate aggregations stay within their error bounds."""

import math
import random

import pandas as pd
import pytest

from pitchcast.plans.monitoring import QUANTILES, approx_probability_quantiles
from pitchcast.plans.profiles import (
    approx_distinct_classes,
    approx_frequent_values,
    approx_medians,
)
from pitchcast.plans.scoring import best_product_per_request
from pitchcast.schema import NUMERIC_FEATURES, TEXT_FEATURES
from tests.support import append_table_file, sample_dir


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    """Write leads with occupation cardinality above sketch capacity and some all-null features."""
    rng = random.Random(4)
    base_dir = tmp_path_factory.mktemp("long_tail")
    weights = {"": 9, "Salaried": 60, "Cook": 2.4, "Pilot": 0.6, None: 9}
    for part in range(4):
        common = rng.choices(list(weights), weights.values(), k=10_000)
        occupations = common + [f"trade {part} {i}" for i in range(10_000)]
        leads = [
            {
                "lead_id": part * len(occupations) + i,
                "occupation": occupation,
                "gender": "" if i == 0 else None,
                "age": rng.choice([math.nan, None, 30.0, 40.0, 50.0]),
                "monthly_income": rng.lognormvariate(part, 1),
            }
            for i, occupation in enumerate(occupations)
        ]
        append_table_file(base_dir, "leads", leads)
    return str(base_dir)


@pytest.fixture(scope="module")
def leads(data_dir):
    return pd.read_parquet(f"{data_dir}/leads.parquet")


def test_medians(spark, data_dir, leads):
    result = approx_medians(spark, data_dir).collect()
    assert {row.feature for row in result} == set(NUMERIC_FEATURES)
    for feature, n_values, median in result:
        values = leads[feature].dropna()
        assert n_values == len(values)
        assert (median is None) == values.empty
        assert (
            max((values < median).sum(), (values > median).sum())
            <= 0.501 * n_values + 1
        )


def test_distinct_classes(spark, data_dir, leads):
    result = approx_distinct_classes(spark, data_dir).collect()
    assert {row.feature for row in result} == set(TEXT_FEATURES)
    for feature, n_values, n_classes in result:
        assert n_values == leads[feature].count()
        assert n_classes == pytest.approx(leads[feature].nunique(), rel=0.05)


def test_frequent_values(spark, data_dir, leads):
    result = approx_frequent_values(spark, data_dir).collect()
    assert {(row.feature, row.class_value, row.is_mode) for row in result} == {
        ("occupation", "Salaried", True),
        ("occupation", "", False),
        ("occupation", "Cook", False),
        ("gender", "", True),
    }
    for row in result:
        assert row.n_values == leads[row.feature].count()
        n_rows = (leads[row.feature] == row.class_value).sum()
        assert abs(row.approx_rows - n_rows) <= 0.005 * row.n_values


def test_probability_quantiles(spark):
    by_product = (
        best_product_per_request(spark, sample_dir())
        .toPandas()
        .groupby("product_pitched")
    )
    result = approx_probability_quantiles(spark, sample_dir()).collect()
    assert {
        row.product_pitched: row.n_requests for row in result
    } == by_product.size().to_dict()
    for row in result:
        values = by_product.get_group(row.product_pitched).probability
        for name, quantile in QUANTILES.items():
            assert (values < row[name]).sum() <= (quantile + 0.005) * len(values) + 1
            assert (values > row[name]).sum() <= (1 - quantile + 0.005) * len(
                values
            ) + 1
