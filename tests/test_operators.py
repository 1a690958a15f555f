"""Skew-resistant operators, checked against brute force under small- and large-data plans."""

import math
import random
import statistics
from collections import Counter

import pytest
from pyspark.sql import functions as F

from pitchcast.errors import UnusableDataError
from pitchcast.operators.encoding import N_COMMON_VALUES, Encoders
from pitchcast.operators.imputation import (
    impute_columns,
    compute_grouped_medians,
    compute_medians,
)
from pitchcast.operators.joins import lookup_join
from pitchcast.operators.messages import parse_messages
from pitchcast.operators.windows import with_lag, with_running_totals
from pitchcast.sources.tables import create_local_df
from tests.awkward_rows import EDGE_CASE_TEXTS
from tests.support import LARGE_DATA_CONF, settings


@pytest.fixture(params=[{}, LARGE_DATA_CONF], ids=["small data", "large data"])
def either_plan(request, spark):
    with settings(spark, request.param):
        yield


def make_skewed_rows(n_rows=300):
    """Generate (grp, place, value) rows, with at least half of them in group 0."""
    rng = random.Random(2)
    return [
        (i % 2 * rng.randrange(9), i, rng.choice([1, 2, 5, None]))
        for i in range(n_rows)
    ]


def make_skewed_df(spark):
    return create_local_df(
        spark, make_skewed_rows(), "grp int, place int, value int"
    ).repartition(4)


def largest_partition_share(df):
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_medians_are_exact(spark, either_plan):
    rng = random.Random(3)
    columns = {
        "age": [1.0, 2.0, 4.0, 10.0, math.nan] + [None] * 995,
        "monthly_income": [rng.lognormvariate(10, 0.01) for _ in range(1000)],
        "city_tier": [1 + rng.randrange(50) * math.ulp(1) for _ in range(1000)],
        "passport": [
            rng.choice([-math.inf, -1e308, -0.0, 0.0, 1e308]) for _ in range(1000)
        ],
        "own_car": [rng.gauss(0, 1e-200) for _ in range(1000)],
        "number_of_trips": [None] * 1000,
    }
    df = create_local_df(
        spark, zip(*columns.values()), ", ".join(f"{c} double" for c in columns)
    )
    actual = compute_medians(df.repartition(3), list(columns))
    for name, values in columns.items():
        non_missing = [
            value for value in values if value is not None and not math.isnan(value)
        ]
        assert actual[name] == (
            len(non_missing),
            statistics.median(non_missing) if non_missing else None,
        )


def test_imputing_all_null_column_raises(spark):
    with pytest.raises(UnusableDataError, match="gender"):
        impute_columns({"age": 30.0, "gender": None})


def test_grouped_medians_are_exact(spark, either_plan):
    counts_df = (
        make_skewed_df(spark).groupBy("grp", "value").agg(F.count("*").alias("n_rows"))
    )
    for group, median in compute_grouped_medians(counts_df, ["grp"], "value").collect():
        values = [
            value for grp, _, value in make_skewed_rows() if grp == group and value
        ]
        assert median == statistics.median(values)


def test_running_totals_and_lag_match_brute_force(spark, either_plan):
    totals_df = with_running_totals(
        make_skewed_df(spark), ["grp"], ["place"], F.zeroifnull("value")
    )
    actual = with_lag(totals_df, ["grp"], ["place"], "value", "previous").collect()
    assert len(actual) == len(make_skewed_rows())
    for row in actual:
        group = [
            (position, value)
            for grp, position, value in make_skewed_rows()
            if grp == row.grp
        ]
        preceding = [value for position, value in group if position < row.place]
        assert row.before == sum(filter(None, preceding))
        assert row.total == sum(value or 0 for _, value in group)
        assert row.previous == (preceding[-1] if preceding else None)


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_lookup_join_matches_plain_join(spark, either_plan, how):
    df = make_skewed_df(spark).withColumn("grp", F.nullif("grp", F.lit(8)))
    lookup_df = create_local_df(
        spark, [(0, "hot"), (3, "cold"), (99, "unused")], "grp int, name string"
    )
    actual = lookup_join(df, lookup_df, ["grp"], how).collect()
    assert Counter(actual) == Counter(df.join(lookup_df, "grp", how).collect())


def test_hot_key_is_spread_across_partitions(spark):
    with settings(spark, LARGE_DATA_CONF):
        lookup_df = spark.range(9).select(F.col("id").cast("int").alias("grp"))
        assert (
            largest_partition_share(
                lookup_join(make_skewed_df(spark), lookup_df, ["grp"])
            )
            < 0.3
        )
        totals_df = with_running_totals(
            make_skewed_df(spark), ["grp"], ["place"], F.lit(1)
        )
        assert largest_partition_share(totals_df.filter("before >= 0")) < 0.45


def test_encoders_order_by_code_point_and_map_unseen_values_to_zero(spark, either_plan):
    categories = EDGE_CASE_TEXTS + [f"trade {i}" for i in range(2 * N_COMMON_VALUES)]
    train_rows = [(text, text[:1]) for text in [*categories, "a", "B"]] + [
        (None, None)
    ] * 9
    schema = "occupation string, gender string"
    encoders = Encoders.fit(
        create_local_df(spark, train_rows, schema), ["occupation", "gender"]
    )
    assert encoders.long_tailed == ("occupation",)
    assert encoders.modes() == {"occupation": "B", "gender": "t"}

    requests_df = create_local_df(
        spark, [(text, "t") for text in [*categories, "new", None]], schema
    )
    encoded_df = encoders.encode(requests_df.withColumn("text", F.col("occupation")))
    expected = {text: (code, []) for code, text in enumerate(sorted(categories))}
    expected |= dict.fromkeys(["new", None], (0, ["occupation"]))
    assert {
        row.text: (row.occupation, row.unseen) for row in encoded_df.collect()
    } == expected


def test_from_classes_preserves_codes_at_high_cardinality(spark, either_plan):
    classes = [f"trade {i:03d}" for i in range(2 * N_COMMON_VALUES)]
    df = create_local_df(spark, enumerate(classes), "place int, occupation string")
    encoded_rows = (
        Encoders.from_classes(spark, {"occupation": classes}).encode(df).collect()
    )
    assert sorted(encoded_rows) == [(i, i, []) for i in range(len(classes))]


def test_payloads_must_be_standard_json(spark):
    # Synthetic payloads; all but the last are deliberately invalid JSON.
    payloads = [
        '{"age": NaN}',
        '{"age": 1,}',
        '{"gender": "a\nb"}',
        "{age: 1}",
        '{"age": 1}',
    ]
    messages_df = create_local_df(
        spark, [(payload,) for payload in payloads], "payload string"
    )
    parsed = parse_messages(messages_df).select("is_object", "age").collect()
    assert parsed == [(False, None)] * 4 + [(True, 1.0)]
