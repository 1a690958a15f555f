"""Validate JSON request messages and align them with the feature schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchcast.functions.common import collection_literal
from pitchcast.models.catalog import Catalog
from pitchcast.operators.messages import extract_json_keys, parse_messages
from pitchcast.schema import FEATURES
from pitchcast.sources.tables import read_table


def align_message_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each JSON object into the feature columns, with null for missing or invalid values."""
    messages_df = parse_messages(read_table(spark, data_dir, "request_messages"))
    return messages_df.filter("is_object").select("message_id", *FEATURES).distinct()


def feature_order_check(
    spark: SparkSession, data_dir: str, registry_dir: str | None = None
) -> DataFrame:
    """Check whether each JSON object's keys match the latest model's feature names and order."""
    catalog = Catalog.load(spark, data_dir, registry_dir)
    expected_keys = collection_literal(
        catalog.feature_names(catalog.newest), "array<string>"
    )
    payload_keys = extract_json_keys(F.col("payload"))
    in_order = F.array_intersect("keys", expected_keys) == F.array_intersect(
        expected_keys, "keys"
    )
    has_exact_keys = (F.size("missing_features") == 0) & (F.size("extra_keys") == 0)
    return (
        parse_messages(read_table(spark, data_dir, "request_messages"), features=())
        .filter("is_object")
        .withColumn("keys", F.array_remove(payload_keys, "customer_id"))
        .select(
            "message_id",
            F.array_except(expected_keys, "keys").alias("missing_features"),
            F.sort_array(F.array_except("keys", expected_keys)).alias("extra_keys"),
            in_order.alias("in_order"),
        )
        .distinct()
        .withColumn("is_match", F.col("in_order") & has_exact_keys)
    )
