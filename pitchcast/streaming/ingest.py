"""Streaming ingestion of training data: raw CSV lines and labelled leads."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchcast.functions.common import count_true
from pitchcast.operators.encoding import assign_codes, value_counts
from pitchcast.operators.imputation import most_frequent
from pitchcast.operators.joins import lookup_join, filter_by_ids
from pitchcast.operators.records import (
    headers_of,
    parse_records,
    record_lines,
    records_and_quarantine,
)
from pitchcast.operators.windows import sum_per_group
from pitchcast.schema import FEATURES, LABEL, TEXT_FEATURES
from pitchcast.session import checkpoint
from pitchcast.sources.keyed_table import KeyedTable
from pitchcast.sources.store import Commit, Store, Tables, Workspace, concatenated
from pitchcast.sources.tables import stream_table
from pitchcast.streaming.runner import StreamJob

_CLASS_KEY = ["feature", "class_value"]


def stream_upload_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse a stream of CSV lines and return summary counts for each upload.

    Writes ``records``, ``quarantine`` and ``headers`` to the ``arrivals`` store. Lines that arrive
    before their header are buffered in ``waiting`` and carried forward until the header arrives.
    """
    workspace = Workspace.open(spark, output_dir)
    store = workspace.store("arrivals")

    def ingest_batch(lines: DataFrame, token: str) -> None:
        headers = new_headers = checkpoint(headers_of(lines))
        if store.exists():
            ids_without_header = (
                lines.select("upload_id")
                .distinct()
                .join(new_headers, "upload_id", "anti")
            )
            stored_headers = filter_by_ids(
                store.read("headers"), ids_without_header, "upload_id"
            )
            headers = checkpoint(new_headers.unionByName(stored_headers))
            lines = lines.unionByName(store.latest().read("waiting"))
        pending_lines = lookup_join(
            record_lines(lines), headers.drop("names"), ["upload_id"], "anti"
        )
        parsed = records_and_quarantine(parse_records(lines, headers))
        store.append(
            parsed,
            {"headers": new_headers, "waiting": pending_lines},
            token=token,
            fold=_fold,
        )

    StreamJob(workspace, "arrivals").run(
        stream_table(spark, data_dir, "upload_lines"), ingest_batch
    )
    return _summarize_upload_counts(store)


def stream_encoder_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the encoders and imputation modes without rereading old leads.

    Each micro-batch is upserted into ``class_counts``. After all available input is processed, the
    codes and modes are computed from those counts and published to ``encoders``.
    """
    workspace = Workspace.open(spark, output_dir)
    table = KeyedTable(
        workspace.store("class_counts"), lambda df: sum_per_group(df, _CLASS_KEY)
    )

    def upsert_counts(leads: DataFrame, token: str) -> None:
        table.upsert(
            value_counts(leads, TEXT_FEATURES).filter(F.isnotnull("class_value")), token
        )

    StreamJob(workspace, "class_counts").run(
        stream_table(spark, data_dir, "leads"), upsert_counts
    )
    counts = table.read()
    modes = counts.groupBy("feature").agg(most_frequent("class_value").alias("mode"))
    is_mode = (F.col("class_value") == F.col("mode")).alias("is_mode")
    # There is one mode per text feature, so the broadcast size is independent of the lead count.
    encoders = assign_codes(counts).join(F.broadcast(modes), "feature")
    commit = workspace.store("encoders").replace(
        {"encoders": encoders.select(*_CLASS_KEY, "n_rows", "code", is_mode)},
        token=table.store.latest().name,
    )
    return commit.read("encoders")


def _fold(commits: Sequence[Commit]) -> Tables:
    """Compact commits by concatenating their tables, taking ``waiting`` from the latest only."""
    return concatenated(commits) | {"waiting": commits[-1].read("waiting")}


def _summarize_upload_counts(store: Store) -> DataFrame:
    """Compute summary counts for each upload from the stored tables."""
    valid_counts = store.read("records").groupBy("upload_id")
    valid_counts = valid_counts.agg(
        F.count("*").alias("n_sound"),
        F.count_if(F.col(LABEL) == 1).alias("n_buyers"),
        F.count_if(F.isnull(LABEL)).alias("n_unlabelled"),
        F.sum(count_true(map(F.isnull, FEATURES))).alias("n_missing_cells"),
    )
    malformed_counts = (
        store.read("quarantine")
        .groupBy("upload_id")
        .agg(F.count("*").alias("n_malformed"))
    )
    return (
        store.read("headers")
        .join(valid_counts, "upload_id", "left")
        .join(malformed_counts, "upload_id", "left")
        .select("upload_id", "n_sound", "n_malformed", *valid_counts.columns[2:])
        .fillna(0)
    )
