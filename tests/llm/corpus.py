"""Helpers for building small synthetic test corpora."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchcast.sources.tables import create_local_df

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "doc_order",
    "text_hash",
    "document",
    "runs",
    "fingerprint",
    "seed",
    "shard",
    "key",
    "score",
    "host",
    "leaks",
    "place",
    "a.b",
)


def make_random_text(
    seed: int, n_words: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> str:
    """Generate space-separated random words, deterministically for the given arguments."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(n_words)
    )


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return null, empty, blank and very long texts, a duplicate row, and duplicate and null IDs."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\n "),
        (9004, make_random_text(1, 60_000)),
        (9005, make_random_text(2, 40)),
        (9005, make_random_text(2, 40)),
        (9005, make_random_text(3, 40)),
        (None, make_random_text(4, 40)),
        (-7, "Ünï 梦 🙂 ▁ İ\u00a0 x\u2028 y\x00 <|endoftext|> end. "),
    ]


def with_conflicting_columns(
    df: DataFrame, names: Iterable[str] = CONFLICTING_COLUMNS
) -> DataFrame:
    return df.select("*", *(F.lit(name).alias(name) for name in names))


def documents(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = "doc_id long, text string",
) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns to expose name collisions."""
    return with_conflicting_columns(create_local_df(spark, rows, schema).repartition(3))


def to_sorted_tuples(rows: Iterable[Sequence]) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)
