"""Tests that join and cell-count parallelism scales with row count, regardless of byte size."""

from pyspark.sql import functions as F

from pitchcast.operators.joins import lookup_join
from pitchcast.plans.inference import prepare_by_inferred_types
from pitchcast.plans.inference_sql import PREPARE_BY_INFERRED_TYPES
from tests.support import (
    append_table_file,
    assert_matches_sql,
    make_upload_lines,
    settings,
)


def test_shuffle_join_limits_rows_per_partition(spark):
    n_rows = 4_000 * spark.sparkContext.defaultParallelism
    df = spark.range(n_rows).withColumn("key", F.floor(F.col("id") / 2))
    lookup = spark.range(n_rows // 2).toDF("key")
    with settings(
        spark, {"spark.pitchcast.broadcastBytes": 0, "spark.pitchcast.sortRows": 1_000}
    ):
        joined = lookup_join(df, lookup, ["key"]).select(
            F.spark_partition_id().alias("task")
        )
        partition_sizes = dict(joined.groupBy("task").count().collect()).values()
    assert sum(partition_sizes) == n_rows and max(partition_sizes) <= 1_000


def test_single_upload_is_encoded_consistently_across_partitions(spark, tmp_path):
    # Synthetic CSV data for this test.
    records = [f"{i % 17 or 'NA'},w{i % 1_500},{i % 2 == 0}" for i in range(20_000)]
    append_table_file(
        tmp_path, "upload_lines", make_upload_lines({1: ["number,word,flag", *records]})
    )
    # The header is within this broadcast threshold, but the encoders exceed it.
    conf = {"spark.pitchcast.broadcastBytes": 10_000, "spark.pitchcast.sortRows": 900}
    with settings(spark, conf):
        encoded = prepare_by_inferred_types(spark, str(tmp_path))
        encoded = encoded.withColumn("task", F.spark_partition_id()).checkpoint()
    assert encoded.groupBy("task").count().agg(F.max("count")).first()[0] <= 10_000
    assert_matches_sql(encoded.drop("task"), str(tmp_path), PREPARE_BY_INFERRED_TYPES)
