"""Streams end with the batch answer, whatever the order of arrival and wherever they stop."""

import random

import pytest
from pyspark.errors import StreamingQueryException

from pitchcast.errors import MissingInputError
from pitchcast.models.catalog import Catalog
from pitchcast.models.model import Model
from pitchcast.models.registry import Registry
from pitchcast.operators.form import Form
from pitchcast.sources import files
from pitchcast.sources.store import Store, Workspace
from pitchcast.sources.tables import create_local_df, stream_table
from pitchcast.streaming import (
    ingest,
    ingest_sql,
    reports,
    reports_sql,
    serving,
    serving_sql,
)
from pitchcast.streaming.seen_keys import SeenKeyStore
from tests.support import (
    ONE_FILE_PER_BATCH_CONF,
    append_table_file,
    assert_matches_sql,
    at,
    make_tables,
    sample_dir,
    read_sample_rows,
    settings,
)

STREAMS = [
    (serving.score_messages_stream, "request_messages", serving_sql),
    (serving.stream_latest_customer_score, "score_requests", serving_sql),
    (reports.stream_violation_counts, "score_requests", reports_sql),
    (reports.stream_hourly_verdicts, "score_requests", reports_sql),
    (reports.stream_unseen_values, "request_messages", reports_sql),
    (reports.stream_holdout_metrics, "trial_predictions", reports_sql),
    (ingest.stream_upload_ingest, "upload_lines", ingest_sql),
    (ingest.stream_encoder_refresh, "leads", ingest_sql),
]


def make_shuffled_batches(table, n_parts):
    """The sample rows in random order, so that copies, headers and periods get separated."""
    rows = read_sample_rows(table)
    random.Random(7).shuffle(rows)
    return [rows[part::n_parts] for part in range(n_parts)]


def run_until_simulated_crash(monkeypatch, run, after_commit):
    """Stop a job just before or just after its next commit becomes visible."""
    write_marker = files.write_text

    def stop(*marker):
        if after_commit:
            write_marker(*marker)
        raise InterruptedError("stopped by the test")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped by"
    ):
        patch.setattr(files, "write_text", stop)
        run()


@pytest.mark.parametrize("job, table, statements", STREAMS)
def test_late_rows_and_stops_change_nothing(
    spark, tmp_path, output_dir, monkeypatch, job, table, statements
):
    first, second, third = make_shuffled_batches(table, 3)
    data_dir = make_tables(tmp_path, **{table: first})

    def run():
        return job(spark, data_dir, output_dir)

    with settings(spark, ONE_FILE_PER_BATCH_CONF | {"spark.pitchcast.foldWidth": 3}):
        run_until_simulated_crash(monkeypatch, run, after_commit=True)
        append_table_file(data_dir, table, second)
        append_table_file(data_dir, table, third)
        run_until_simulated_crash(monkeypatch, run, after_commit=False)
        result = run()
    assert_matches_sql(result, data_dir, getattr(statements, job.__name__.upper()))


def test_an_empty_file_and_a_very_late_copy_change_nothing(spark, tmp_path, output_dir):
    requests = sorted(
        read_sample_rows("score_requests"), key=lambda row: row["requested_at"]
    )
    data_dir = make_tables(tmp_path, score_requests=[])
    for part in (requests[:900], requests[900:], requests[:1]):
        append_table_file(data_dir, "score_requests", part)
    with settings(spark, ONE_FILE_PER_BATCH_CONF):
        result = reports.stream_violation_counts(spark, data_dir, output_dir)
    assert len(Store(spark, f"{output_dir}/violation_counts").current()) == 4
    assert_matches_sql(result, sample_dir(), reports_sql.STREAM_VIOLATION_COUNTS)


def test_a_late_row_reads_only_the_keys_of_its_own_day(spark, output_dir):
    def rows(*days):
        return create_local_df(
            spark, [(day, at(day, 23)) for day in days], "id long, sent timestamp"
        )

    seen = SeenKeyStore(spark, output_dir, "id", "sent")
    seen.add(0, rows(*range(1, 9)))
    seen.add(1, rows(9))
    earlier = seen.before(1, rows(1, 8, 9, 10))
    assert {path.split("/")[-3][-2:] for path in earlier.inputFiles()} == {
        "01",
        "08",
        "09",
    }
    assert sorted(row.id for row in earlier.collect()) == [1, 8]
    assert seen.before(2, rows(20)) is None


def test_a_run_folds_the_keys_that_it_wrote_itself(spark, output_dir):
    def row(no):
        return create_local_df(spark, [(no, at(1))], "id long, sent timestamp")

    SeenKeyStore(spark, output_dir, "id", "sent").add(0, row(0))
    seen = SeenKeyStore(spark, output_dir, "id", "sent")
    (found,) = seen.before(1, row(1)).inputFiles()
    with settings(spark, {"spark.pitchcast.foldWidth": 2}):
        for no in range(1, 5):
            seen.add(no, row(no))
    earlier = seen.before(4, row(4))
    assert sorted(each.id for each in earlier.collect()) == [0, 1, 2, 3]
    assert len(earlier.inputFiles()) == 2 and found in earlier.inputFiles()


def test_serving_stays_running_takes_up_new_versions_and_resumes(
    spark, tmp_path, monkeypatch
):
    workspace = Workspace.open(spark)
    catalog = Catalog.load(spark, sample_dir())
    registry = Registry(workspace.store("registry"))
    data_dir = str(tmp_path)
    first, second, third = make_shuffled_batches("score_requests", 3)
    loaded, load = [], Model.load
    monkeypatch.setattr(
        Model, "load", lambda commit: loaded.append(commit) or load(commit)
    )

    def start():
        requests = stream_table(spark, data_dir, "score_requests")
        return serving.start_serving(
            workspace, requests, Form.load(spark, sample_dir()), 0.1
        )

    def deliver(query, rows):
        append_table_file(data_dir, "score_requests", rows)
        # The first wait may end on a look at the folder that began before the file was there.
        query.processAllAvailable()
        query.processAllAvailable()

    append_table_file(data_dir, "score_requests", [])
    with pytest.raises(MissingInputError, match="registry"):
        start()
    catalog.copy_to(registry, 1)
    query = start()
    try:
        deliver(query, first)
        catalog.copy_to(registry, 4)
        deliver(query, second[:300])
        deliver(query, second[300:])
        assert query.isActive and len(loaded) == 2
        query.stop()
        catalog.copy_to(registry, 5)
        deliver(query := start(), first + third)
    finally:
        query.stop()
    arrivals = [(third, 5), (second, 4), (first, 1)]
    expected = {
        row["request_id"]: version for rows, version in arrivals for row in rows
    }
    answers = serving.read_served_responses(workspace).select(
        "request_id", "model_version"
    )
    assert sorted(answers.collect()) == sorted(expected.items())
