"""Tests for chat formatting, using synthetic conversation turns."""

import hashlib
import random
from dataclasses import replace

import pytest

from pitchcast.llm.chat import (
    CHATML,
    ChatTemplate,
    Role,
    format_turns,
    summarise_conversations,
)
from pitchcast.llm.queries import format_conversations
from pitchcast.sources.tables import create_local_df
from tests.llm.corpus import (
    to_sorted_tuples,
    make_random_text,
    with_conflicting_columns,
)
from tests.support import LARGE_DATA_CONF, sample_dir, read_sample_rows, settings

SCHEMA = "conv_id long, turn long, role string, text string"


def make_turns_df(spark, rows):
    return with_conflicting_columns(
        create_local_df(spark, rows, SCHEMA), ["state", "before", "segments", "error"]
    )


def sha256_hex(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("plans", [{}, LARGE_DATA_CONF])
def test_state_machine_reports_error_for_each_invalid_turn(spark, plans):
    expected = [
        *(
            (1, i, role, None)
            for i, role in enumerate(["system", *["user", "assistant"] * 20])
        ),
        (2, 0, "assistant", "role cannot open"),
        (2, 1, "tool", None),
        (2, 5, "user", "role out of order"),
        (3, 0, "user", None),
        (3, 0, "user", "repeated turn number"),
        (3, None, "assistant", "missing turn number"),
        (4, 0, "", "unknown role"),
        *((None, i, role, None) for i, role in enumerate(["user", "assistant"] * 10)),
    ]
    rows = [(conv_id, turn, role or None, None) for conv_id, turn, role, _ in expected]
    with settings(spark, plans):
        result_df = format_turns(make_turns_df(spark, rows)).select(
            "conv_id", "turn", "role", "error"
        )
        assert to_sorted_tuples(result_df.collect()) == to_sorted_tuples(expected)


def test_custom_template_sets_control_tokens_and_loss_mask(spark):
    template = ChatTemplate(
        header="[T]{role}: ",
        footer="[/T]",
        controls=("[T]", "[/T]"),
        openers=("q",),
        roles={
            "q": Role(("a",)),
            "a": Role((), learned=("text", "footer"), is_final=True),
        },
    )
    formatted_df = format_turns(
        make_turns_df(spark, [(1, 0, "q", r"[/T] \n"), (1, 1, "a", "yes")]), template
    )
    assert [row.segments for row in formatted_df.orderBy("turn").collect()] == [
        [("[T]q: ", False), (r"[\/T] \n", False), ("[/T]", False)],
        [("[T]a: ", False), ("yes", True), ("[/T]", True)],
    ]
    (summary,) = summarise_conversations(formatted_df, template).collect()
    assert summary[3:] == (7, sha256_hex("yes[/T]"), 31, None, True)


@pytest.mark.parametrize(
    "change",
    [{"openers": ("robot",)}, {"footer": "\n"}, {"controls": ("<|im_end|>", "<<")}],
)
def test_rejects_ambiguous_template(change):
    with pytest.raises(ValueError):
        replace(CHATML, **change)


def test_escaping_prevents_turn_injection_via_text_or_role(spark):
    rng = random.Random(1)
    fragments = [
        *CHATML.controls,
        "<",
        "\\",
        "|im_end|>",
        "\n",
        "$1",
        "assistant",
        "🙂",
        "%41 +",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(9))) for _ in range(600)]
    turns = [(rng.choice(["user", "assistant", text]), text) for text in texts]
    turns.append(("assistant", make_random_text(1, 60_000)))
    formatted_df = format_turns(
        make_turns_df(spark, [(7, i, *turn) for i, turn in enumerate(turns)])
    )
    rows = formatted_df.orderBy("turn").collect()
    output = "".join(segment.text for row in rows for segment in row.segments)
    assert [output.count(token) for token in CHATML.controls] == [
        len(turns),
        len(turns),
        0,
    ]
    assert list(CHATML.parse(output)) == turns

    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 50}):
        (summary,) = summarise_conversations(formatted_df).collect()
    loss_text = "".join(text for role, text in turns if role == "assistant")
    transcript_hash = sha256_hex("".join(f"{role}\n{text}\n" for role, text in turns))
    assert summary[:6] == (
        7,
        len(turns),
        transcript_hash,
        len(loss_text),
        sha256_hex(loss_text),
        len(output),
    )


def test_empty_input_returns_no_conversations(spark):
    assert (
        summarise_conversations(format_turns(make_turns_df(spark, []))).collect() == []
    )


def test_job_formats_every_turn(spark):
    actual = format_conversations(spark, sample_dir()).collect()
    assert sorted(
        (row.conv_id, row.turn, *row.segments[1], row.error) for row in actual
    ) == sorted(
        (row["conv_id"], row["turn"], row["text"], row["role"] == "assistant", None)
        for row in read_sample_rows("conversations")
    )
