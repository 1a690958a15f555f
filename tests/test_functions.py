"""Tests for column expressions against known expected values."""

import csv
import io
import math
import random

import pytest
from pyspark.sql import functions as F

from pitchcast.functions.cells import (
    MISSING_MARKERS,
    split_cells,
    to_number,
    unless_marker,
)
from pitchcast.functions.common import content_hash, format_fixed_point
from pitchcast.functions.metrics import log_loss, report_text, scores
from pitchcast.functions.wording import percent_text
from pitchcast.sources.tables import create_local_df

COUNTS_SCHEMA = "tp bigint, fp bigint, fn bigint, tn bigint"


def evaluate_column_function(spark, function, values, data_type):
    df = create_local_df(spark, [(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(function(F.col("value"))).collect()]


def test_split_cells_round_trips_csv_writer_output(spark):
    rng = random.Random(1)
    records = [
        [
            "".join(rng.choices('a,"\\ é', k=rng.randrange(5)))
            for _ in range(rng.randrange(1, 6))
        ]
        for _ in range(500)
    ]
    buffer = io.StringIO()
    for record in records:
        csv.writer(
            buffer, quoting=rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        ).writerow(record)
    assert (
        evaluate_column_function(
            spark, split_cells, buffer.getvalue().splitlines(), "string"
        )
        == records
    )


def test_only_exact_missing_markers_become_null(spark):
    near_misses = [" NA", "none", "Nan", " "]
    actual = evaluate_column_function(
        spark, unless_marker, [*MISSING_MARKERS, *near_misses], "string"
    )
    assert actual == [None] * 19 + near_misses


def test_to_number_parses_only_decimal_numbers(spark):
    valid_cases = {" 1 ": 1.0, "+.5": 0.5, "5.": 5.0, "-1E-2": -0.01}
    invalid_cases = dict.fromkeys(
        ["", ".", "1e", "1d", "0x1", "inf", "NaN", "1\n", "\t1", "1,5"]
    )
    expected = valid_cases | invalid_cases
    assert evaluate_column_function(spark, to_number, expected, "string") == list(
        expected.values()
    )


def test_format_fixed_point_rounds_half_to_even(spark):
    expected = {0.125: "0.12", 0.135: "0.14", 0.145: "0.14", 0.995: "1.00", 0.0: "0.00"}
    expected |= {0.125 + 5e-13: "0.12", 0.125 + 1e-9: "0.13"}
    actual = evaluate_column_function(
        spark, lambda number: format_fixed_point(number, 2), expected, "double"
    )
    assert actual == list(expected.values())


def test_percent_text(spark):
    actual = evaluate_column_function(
        spark, percent_text, [0.80142, 0.0, 0.99999, None], "double"
    )
    assert actual == ["80.1%", "0.0%", "100.0%", None]


def test_metrics_and_report_for_known_confusion_matrix(spark):
    counts_df = create_local_df(spark, [(113, 10, 46, 657)], COUNTS_SCHEMA)
    *metrics, report = counts_df.select(*scores(), report_text()).first()
    assert metrics == [770 / 826, 113 / 123, 113 / 159, 226 / 282]
    assert report.split("\n") == [
        "              precision    recall  f1-score   support",
        "",
        "           0       0.93      0.99      0.96       667",
        "           1       0.92      0.71      0.80       159",
        "",
        "    accuracy                           0.93       826",
        "   macro avg       0.93      0.85      0.88       826",
        "weighted avg       0.93      0.93      0.93       826",
        "",
    ]


def test_undefined_metrics_are_zero(spark):
    counts_df = create_local_df(
        spark, [(0, 0, 1, 1), (0, 0, 0, 1), (0, 0, 0, 0)], COUNTS_SCHEMA
    )
    assert counts_df.select(*scores()).collect() == [
        (0.5, 0, 0, 0),
        (1, 0, 0, 0),
        (0, 0, 0, 0),
    ]


def test_log_loss_stays_finite(spark):
    actual = evaluate_column_function(
        spark, lambda logit: log_loss(F.lit(1), logit), [0.0, 900.0, -900.0], "double"
    )
    assert actual == pytest.approx([math.log(2), 0, 900])


def test_content_hash_depends_on_lines_but_not_row_order(spark):
    def hash_lines(*lines):
        df = create_local_df(spark, lines, "no int, text string")
        return df.agg(content_hash("no", "text")).first()[0]

    assert hash_lines((0, "a"), (1, "b")) == hash_lines((1, "b"), (0, "a"))
    assert hash_lines((0, "a"), (1, "b")) != hash_lines((0, "b"), (1, "a"))
    assert hash_lines((0, "a")) != hash_lines((0, "a"), (1, ""))
