"""Tests for column pruning on the prepared leads used to score registered model versions."""

import re

from pitchcast.plans.promotion import registry_lifecycle
from tests.support import sample_dir


def test_version_scoring_prunes_encoded_columns(spark, capsys):
    registry_lifecycle(spark, sample_dir(), candidates=[]).explain("formatted")
    read_schemas = re.findall(
        r"ReadSchema: struct<(.*?),given:", capsys.readouterr().out
    )
    assert set(read_schemas) == {"lead_id:bigint,split:string,prod_taken:int"}
