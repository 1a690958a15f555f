"""Tests that retraining materializes leads only in columnar tables."""

from pitchcast.models.grid import boosting
from pitchcast.plans.promotion import retrain_against_live
from pitchcast.schema import LABEL
from tests.support import sample_dir, read_sample_rows, settings


def test_large_data_retraining_does_not_checkpoint_leads(spark, monkeypatch):
    df_class = type(spark.range(0))
    original_checkpoint = df_class.checkpoint
    checkpointed_columns = set()

    def record_checkpoint(df):
        checkpointed_columns.update(df.columns)
        return original_checkpoint(df)

    monkeypatch.setattr(df_class, "checkpoint", record_checkpoint)
    with settings(spark, {"spark.pitchcast.smallFitRows": 0}):
        scored_rows = retrain_against_live(
            spark, sample_dir(), setting=boosting(2, 2)
        ).collect()
    labelled_ids = [
        lead["lead_id"] for lead in read_sample_rows("leads") if lead[LABEL] is not None
    ]
    assert sorted(row.lead_id for row in scored_rows) == sorted(labelled_ids)
    assert "lead_id" not in checkpointed_columns
