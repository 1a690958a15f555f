"""Format conversations for training using a declarative chat template.

The template is a finite-state machine whose state is the previous turn's role. Each turn is a
transition: it is validated against the allowed next roles and emits the role's segments, each
with a loss mask flag. Turns remain separate rows and very long conversations are formatted in
slices, so a conversation never has to fit in a single task's memory.
"""

import hashlib
import re
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import batched, groupby
from operator import itemgetter
from urllib.parse import unquote_plus

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from pitchcast.functions.common import any_of
from pitchcast.llm.batches import SLICE_ROWS, Batches, map_batches
from pitchcast.operators.windows import with_lag

_SUMMARY_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
        "first_error": pa.string(),
        "is_complete": pa.bool_(),
    }
)


@dataclass(frozen=True)
class Role:
    """A template state: allowed next roles, segments included in the loss, and a final-state flag.

    The segments of a turn are named ``header``, ``text`` and ``footer``.
    """

    followers: tuple[str, ...]
    learned: tuple[str, ...] = ()
    is_final: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """A template that renders a turn as ``header`` (with ``{role}`` filled in), text, ``footer``.

    Control tokens (``controls``) in the text are escaped by inserting a backslash after their
    first character, even if backslashes are already there. The rest of the text is unchanged.
    Roles are URL-encoded.
    """

    header: str
    footer: str
    controls: tuple[str, ...]
    openers: tuple[str, ...]
    roles: Mapping[str, Role]

    def __post_init__(self):
        referenced_roles = {
            *self.openers,
            *(name for role in self.roles.values() for name in role.followers),
        }
        if referenced_roles - self.roles.keys():
            raise ValueError(
                f"Undefined roles: {sorted(referenced_roles - self.roles.keys())}"
            )
        if self.header.count("{role}") != 1 or not self.footer.startswith(
            self.controls
        ):
            raise ValueError(
                "The header needs {role} once, and the footer a control string first."
            )
        reserved_chars = {"\\", *(control[0] for control in self.controls)}
        if any(
            len(control) < 2 or reserved_chars & set(control[1:])
            for control in self.controls
        ):
            raise ValueError(
                "Control strings must not be able to overlap, nor hold backslashes."
            )

    def escape(self, text: Column) -> Column:
        """Escape the control tokens in ``text``."""
        return F.regexp_replace(text, self._control_start, r"$0\\")

    def unescape(self, text: str) -> str:
        """Restore the original text. Inverse of ``escape``."""
        return (
            re.sub(rf"({self._control_start})\\", r"\1", text) if "\\" in text else text
        )

    def parse(self, formatted_text: str) -> Iterator[tuple[str, str]]:
        """Yield the role and original text of each turn in ``formatted_text``."""
        for role, text in self._turn.findall(formatted_text):
            yield unquote_plus(role), self.unescape(text)

    @cached_property
    def _control_start(self) -> str:
        return "|".join(
            rf"{re.escape(control[0])}(?=\\*{re.escape(control[1:])})"
            for control in self.controls
        )

    @cached_property
    def _turn(self) -> re.Pattern:
        prefix, suffix = map(re.escape, self.header.split("{role}"))
        return re.compile(
            f"{prefix}(.*?){suffix}(.*?){re.escape(self.footer)}", re.DOTALL
        )


CHATML = ChatTemplate(
    header="<|im_start|>{role}\n",
    footer="<|im_end|>\n",
    controls=("<|im_start|>", "<|im_end|>", "<|endoftext|>"),
    openers=("system", "user"),
    roles={
        "system": Role(followers=("user",)),
        "user": Role(followers=("assistant",)),
        "assistant": Role(followers=("user", "tool"), learned=("text",), is_final=True),
        "tool": Role(followers=("tool", "assistant")),
    },
)


def format_turns(turns_df: DataFrame, template: ChatTemplate = CHATML) -> DataFrame:
    """Validate and format turns with the columns ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns those columns, with null roles and texts replaced by empty strings, plus ``segments``
    (an array of ``text`` and ``loss`` structs) and ``error`` (null for a valid turn). No rows are
    dropped: duplicates are formatted too and flagged with an error. Turns are ordered by number
    (nulls last), then by role and text. Rows with a null ``conv_id`` form one conversation. Empty
    input returns no rows. Texts are never truncated, and other columns are ignored.
    """
    role = F.col("role")
    turn = F.col("turn")
    prev_state = F.col("before")
    filled_cols = [F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")]
    df = turns_df.select(F.col("conv_id").cast("long"), "turn", *filled_cols)
    df = df.withColumn("state", F.struct(turn.isNull(), "turn", "role"))
    df = with_lag(df, ["conv_id"], ["state", "text"], "state", "before")

    is_valid_transition = any_of(
        (prev_state["role"] == name) & role.isin(*state.followers)
        for name, state in template.roles.items()
    )
    error = (
        F.when(~role.isin(*template.roles), "unknown role")
        .when(turn.isNull(), "missing turn number")
        .when(turn == prev_state["turn"], "repeated turn number")
        .when(prev_state.isNull() & ~role.isin(*template.openers), "role cannot open")
        .when(prev_state.isNotNull() & ~is_valid_transition, "role out of order")
    )
    prefix, suffix = map(F.lit, template.header.split("{role}"))
    segment_texts = {
        "header": F.concat(prefix, F.url_encode(role), suffix),
        "text": template.escape(F.col("text")),
        "footer": F.lit(template.footer),
    }

    def build_segment(segment_name: str) -> Column:
        loss_roles = [
            name
            for name, state in template.roles.items()
            if segment_name in state.learned
        ]
        return F.struct(
            segment_texts[segment_name].alias("text"),
            role.isin(loss_roles).alias("loss"),
        )

    segments = F.array(*map(build_segment, segment_texts)).alias("segments")
    return df.select("conv_id", "turn", "role", "text", segments, error.alias("error"))


def summarise_conversations(
    formatted_df: DataFrame, template: ChatTemplate = CHATML
) -> DataFrame:
    """Parse the output of ``format_turns`` and return one summary row per conversation.

    ``turns_sha256`` hashes role, LF, text, LF for each of the ``n_turns`` parsed turns, and
    ``loss_sha256`` hashes the ``loss_chars`` unescaped characters included in the loss.
    ``is_complete`` is true if the conversation has no errors and ends in a final state. Hashing is
    order-dependent, so each conversation is streamed through a single task.
    """
    sorted_df = formatted_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", F.asc_nulls_last("turn"), "role", "text"
    )
    summarise = partial(_summarise_partition, template=template)
    schema = from_arrow_schema(_SUMMARY_SCHEMA).toDDL()
    return map_batches(
        sorted_df.select("conv_id", "segments", "error"), summarise, schema
    )


def _summarise_partition(batches: Batches, template: ChatTemplate) -> Batches:
    rows = (row for batch in batches for row in batch.to_pylist())
    summaries = (
        {"conv_id": conv_id, **_summarise_conversation(turns, template)}
        for conv_id, turns in groupby(rows, itemgetter("conv_id"))
    )
    for summary_batch in batched(summaries, SLICE_ROWS):
        yield pa.RecordBatch.from_pylist(summary_batch, _SUMMARY_SCHEMA)


def _summarise_conversation(turns: Iterable[dict], template: ChatTemplate) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    first_error = role = None
    for turn in turns:
        formatted_text = "".join(segment["text"] for segment in turn["segments"])
        formatted_chars += len(formatted_text)
        first_error = first_error or turn["error"]
        for role, text in template.parse(formatted_text):
            turns_hash.update(f"{role}\n{text}\n".encode())
            n_turns += 1
        for segment in filter(itemgetter("loss"), turn["segments"]):
            text = template.unescape(segment["text"])
            loss_hash.update(text.encode())
            loss_chars += len(text)
    return {
        "n_turns": n_turns,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_chars": loss_chars,
        "loss_sha256": loss_hash.hexdigest(),
        "formatted_chars": formatted_chars,
        "first_error": first_error,
        "is_complete": first_error is None and template.roles[role].is_final,
    }
