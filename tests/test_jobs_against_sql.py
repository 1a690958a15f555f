"""Tests that every job with an exact result matches its DuckDB reference SQL."""

import importlib.util

import pytest

from pitchcast.cli import discover_jobs
from tests.awkward_rows import make_edge_case_tables
from tests.support import LARGE_DATA_CONF, assert_matches_sql, make_tables, settings

JOBS = discover_jobs()
# An optional suffix on a statement's name identifies the column it omits.
EXCLUDED_COLUMN_BY_SUFFIX = {
    "": "",
    "_WITHOUT_HASH": "content_hash",
    "_WITHOUT_SPLIT": "split",
}


def find_statements() -> dict[str, tuple[str, str]]:
    statements = {}
    for name, job in JOBS.items():
        if importlib.util.find_spec(f"{job.__module__}_sql"):
            module = importlib.import_module(f"{job.__module__}_sql")
            for suffix, excluded_column in EXCLUDED_COLUMN_BY_SUFFIX.items():
                if statement := getattr(module, name.upper() + suffix, None):
                    statements[name] = statement, excluded_column
    return statements


STATEMENTS = find_statements()


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return make_tables(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    return make_tables(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(make_edge_case_tables(), ())
    )


def assert_job_matches_sql(spark, data_dir, name):
    statement, excluded_column = STATEMENTS[name]
    assert_matches_sql(
        JOBS[name](spark, data_dir).drop(excluded_column), data_dir, statement
    )


@pytest.mark.parametrize("name", STATEMENTS)
def test_job_matches_reference_sql(spark, data_dir, name):
    assert_job_matches_sql(spark, data_dir, name)


@pytest.mark.parametrize(
    "name",
    [
        "prepare_by_inferred_types",
        "stratified_folds",
        "register_winners",
        "score_requests_batch",
        "tree_count_effect",
        "stream_upload_ingest",
    ],
)
def test_large_data_plan_matches_reference_sql(spark, data_dir, name):
    with settings(spark, LARGE_DATA_CONF):
        assert_job_matches_sql(spark, data_dir, name)
