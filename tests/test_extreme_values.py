"""Tests for very long values and payloads that mimic parser sentinels. All data is synthetic."""

import json
import math

import pytest
from py4j.protocol import Py4JJavaError

from pitchcast.functions.common import collection_literal
from pitchcast.operators.messages import MAX_KEY_CHARS
from pitchcast.plans.messages import align_message_features, feature_order_check
from tests.support import make_tables


def test_collection_literal_raises_on_type_mismatch(spark):
    with pytest.raises(Py4JJavaError, match="MALFORMED_RECORD"):
        spark.range(1).select(
            collection_literal({"a": "text"}, "map<string, int>")
        ).collect()


def test_adversarial_payloads_are_not_misparsed(spark, tmp_path):
    long_text = 'é\\":' * 20_000
    payloads = [
        '{"age":30},{"pitchcast_end_of_payload":1}] junk',
        json.dumps({"age": '"Infinity"'}),
        '{"age": -1e999}',
        json.dumps({"gender": long_text, long_text: [1], "age": 31}),
        json.dumps({long_text: 1})[:-1],
    ]
    messages = [
        {"message_id": message_id, "payload": text}
        for message_id, text in enumerate(payloads)
    ]
    data_dir = make_tables(tmp_path, request_messages=messages)
    aligned_df = align_message_features(spark, data_dir).select(
        "message_id", "age", "gender"
    )
    assert sorted(aligned_df.collect()) == [
        (1, None, None),
        (2, -math.inf, None),
        (3, 31, long_text),
    ]
    report_df = feature_order_check(spark, data_dir).filter("message_id = 3")
    assert report_df.first().extra_keys == [long_text]


def test_long_keys_are_reported_without_truncation_or_collision(spark, tmp_path):
    prefix = "k" * MAX_KEY_CHARS
    extra_key_pairs = [
        [f"{prefix}a", f"{prefix}b"],
        [prefix, prefix * 5],
        ["", '{梦"}:,[🙂\n\\' * 9_000],
    ]
    values = [None, 1.5, '}:{"\\', {"inner": [{prefix * 5: {}}, True], "other": None}]
    cases = list(
        enumerate((keys, value) for keys in extra_key_pairs for value in values)
    )
    messages = []
    for message_id, (keys, value) in cases:
        fields = {keys[0]: value, "age": 30, keys[1]: value}
        payload = json.dumps(
            fields, ensure_ascii=message_id % 2, indent=message_id % 3 or None
        )
        messages.append({"message_id": message_id, "payload": payload})
    report_rows = feature_order_check(
        spark, make_tables(tmp_path, request_messages=messages)
    ).collect()
    assert {row.message_id: row.extra_keys for row in report_rows} == {
        message_id: keys for message_id, (keys, _) in cases
    }
    assert all("age" not in row.missing_features for row in report_rows)
