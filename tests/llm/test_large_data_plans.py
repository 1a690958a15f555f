"""Tests that filters return the same rows with broadcasts disabled and skewed keys salted."""

import pytest
from pyspark.sql import functions as F

from pitchcast.llm.decontamination import drop_contaminated, find_leaks
from pitchcast.llm.line_dedup import remove_repeated_runs
from pitchcast.llm.quality import apply_site_shrinkage
from pitchcast.llm.simhash import drop_near_duplicates
from tests.llm.corpus import documents, make_random_text
from tests.support import LARGE_DATA_CONF, assert_same_rows, settings

DUPLICATE_TEXT = make_random_text(0, 30)
FIRST_OCCURRENCE_IDS = [0, *(i for i in range(60) if i % 3)]


@pytest.fixture
def docs(spark):
    """Yield a skewed corpus in which a third of the rows have the same text."""
    rows = [
        (i, make_random_text(i, 30) if i % 3 else DUPLICATE_TEXT) for i in range(60)
    ]
    with settings(spark, LARGE_DATA_CONF | {"spark.sql.shuffle.partitions": 3}):
        yield documents(spark, rows).withColumn(
            "tags", F.create_map(F.lit("id"), "doc_id")
        )


def ids(df):
    return sorted(row.tags["id"] for row in df.collect())


def test_line_dedup(docs):
    assert ids(remove_repeated_runs(docs).filter("text != ''")) == FIRST_OCCURRENCE_IDS


def test_near_dedup(docs):
    assert ids(drop_near_duplicates(docs)) == FIRST_OCCURRENCE_IDS


def test_decontamination(spark, docs):
    leaks = find_leaks(
        docs, documents(spark, [(1, DUPLICATE_TEXT)], "item_id long, text string")
    )
    assert ids(drop_contaminated(docs, leaks)) == FIRST_OCCURRENCE_IDS[1:]


def test_site_priors(spark, docs):
    doc_id = F.col("doc_id")
    site_columns = {
        "host": doc_id % 3,
        "path": doc_id % 2,
        "log_odds": doc_id % 3 + F.sin(doc_id),
    }
    log_odds_df = docs.select(doc_id).withColumns(site_columns)
    salted_result = apply_site_shrinkage(log_odds_df).toArrow()
    with settings(spark, {"spark.pitchcast.broadcastBytes": 1 << 20}):
        assert_same_rows(salted_result, apply_site_shrinkage(log_odds_df).toArrow())
