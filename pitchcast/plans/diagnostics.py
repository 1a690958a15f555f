"""Feature importance and input drift diagnostics for the served model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchcast.functions.common import collection_literal, stack_rows
from pitchcast.functions.metrics import confusion_aggregates, f1_score, safe_divide
from pitchcast.functions.times import to_utc_date
from pitchcast.models.scorer import Scorer
from pitchcast.operators.imputation import missing_to_null
from pitchcast.operators.windows import sum_per_group, with_rank, with_running_totals
from pitchcast.schema import FEATURES, LABEL, TEXT_FEATURES
from pitchcast.session import checkpoint
from pitchcast.sources.tables import collect_config_rows, read_table, create_local_df

SHUFFLE_SEED = 42
_SERIES_KEY = ["month_start", "feature"]
_VALUE_COLUMNS = ["number", "text"]


def feature_importance(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compute each feature's permutation importance as the drop in the served model's F1.

    The leads are ranked in two random orders and self-joined on rank. All features share this
    permutation, so the leads are redistributed only once.
    """
    scorer = Scorer.load(spark, data_dir, model_dir)
    ensemble = scorer.model.ensemble
    leads_df = read_table(spark, data_dir, "leads")
    scored_df = scorer.score_leads(leads_df.filter(F.isnotnull(LABEL)))
    baseline_df = checkpoint(
        scored_df.select("lead_id", LABEL, "model_inputs", "prediction")
    )
    count_aggs = confusion_aggregates(F.col(LABEL), F.col("prediction"))
    baseline_f1 = baseline_df.agg(*count_aggs).select(f1_score()).first()[0]

    original_df = _assign_random_positions(
        baseline_df.withColumnRenamed("prediction", "unshuffled"), "own"
    )
    permuted_df = _assign_random_positions(
        baseline_df.select("lead_id", F.col("model_inputs").alias("lent")), "lent"
    )
    exploded_df = original_df.join(permuted_df, "place").select(
        "*", F.posexplode("lent").alias("feature_no", "value")
    )
    permuted_inputs = F.transform(
        "model_inputs",
        lambda x, i: F.when(i == F.col("feature_no"), F.col("value")).otherwise(x),
    )
    change_rate = safe_divide(
        F.count_if(F.col("prediction") != F.col("unshuffled")), F.count("*")
    )
    by_feature = ensemble.score(exploded_df, permuted_inputs).groupBy("feature_no")
    metrics_df = by_feature.agg(*count_aggs, change_rate.alias("share"))
    indexed_features = enumerate(ensemble.feature_names)
    features_df = create_local_df(
        spark, indexed_features, "feature_no int, feature string"
    )
    return features_df.join(metrics_df, "feature_no", "left").select(
        "feature",
        F.lit(baseline_f1).alias("base_f1"),
        f1_score().alias("shuffled_f1"),
        (baseline_f1 - f1_score()).alias("importance"),
        F.zeroifnull("share").alias("changed_share"),
    )


def input_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per-feature drift between each UTC month's requests and the leads.

    ``distance`` is the Kolmogorov-Smirnov distance for numeric features and the total variation
    distance for text features. Both are computed exactly from value counts. Missing values are
    ignored, and the distance is null if either sample has no values left.
    """
    requests_df = read_table(spark, data_dir, "score_requests")
    month = F.trunc(to_utc_date("requested_at"), "month").alias("month_start")
    requests_df = requests_df.select("request_id", month, *FEATURES).distinct()
    request_counts_df = checkpoint(
        _count_feature_values(requests_df, ["month_start"], "n_requests")
    )
    months = collect_config_rows(
        request_counts_df.select("month_start").distinct(), "the list of months"
    )
    exploded_months = F.explode(
        collection_literal(
            [str(month_start) for (month_start,) in months], "array<date>"
        )
    )
    lead_counts_df = _count_feature_values(
        read_table(spark, data_dir, "leads"), [], "n_leads"
    )
    combined_df = request_counts_df.unionByName(
        lead_counts_df.withColumn("month_start", exploded_months),
        allowMissingColumns=True,
    )

    count_cols = ["n_leads", "n_requests"]
    proportions = []
    counts_df = sum_per_group(
        combined_df.fillna(0, count_cols), _SERIES_KEY + _VALUE_COLUMNS
    )
    for count_col in count_cols:
        counts_df = with_running_totals(
            counts_df, _SERIES_KEY, _VALUE_COLUMNS, F.col(count_col)
        )
        counts_df = counts_df.withColumnsRenamed(
            {"before": f"{count_col}_below", "total": f"{count_col}_total"}
        )
        n_below = F.when(F.isnull("text"), F.col(f"{count_col}_below")).otherwise(0)
        proportions.append(
            F.try_divide(n_below + F.col(count_col), f"{count_col}_total")
        )
    abs_diff = F.abs(proportions[0] - proportions[1])
    # Clamp to 1: for disjoint distributions, rounding error can push the sum just above 2.
    total_variation = F.when(F.sum(abs_diff) > 2, 1.0).otherwise(F.sum(abs_diff) / 2)
    distance = F.when(F.col("feature").isin(*TEXT_FEATURES), total_variation).otherwise(
        F.max(abs_diff)
    )
    totals = (F.sum(count_col).alias(count_col) for count_col in count_cols)
    return counts_df.groupBy(_SERIES_KEY).agg(*totals, distance.alias("distance"))


def _assign_random_positions(leads_df: DataFrame, salt: str) -> DataFrame:
    """Replace ``lead_id`` with ``place``, a deterministic zero-based rank by salted ID hash."""
    hashed_df = leads_df.withColumn(
        "draw", F.xxhash64(F.lit(SHUFFLE_SEED), F.lit(salt), "lead_id")
    )
    return with_rank(hashed_df, [], ["draw", "lead_id"], "place").drop(
        "draw", "lead_id"
    )


def _count_feature_values(
    df: DataFrame, group_cols: list[str], output_col: str
) -> DataFrame:
    """Count occurrences of each ``number`` or ``text`` value per group and ``feature``.

    Missing values get a count of 0, so their group and feature still appear in the output.
    """
    stacked_features = stack_rows(
        {
            "feature": feature,
            "number": None if feature in TEXT_FEATURES else missing_to_null(feature),
            "text": F.col(feature) if feature in TEXT_FEATURES else None,
        }
        for feature in FEATURES
    )
    has_value = F.isnotnull("number") | F.isnotnull("text")
    by_value = df.select(*group_cols, stacked_features).groupBy(
        *group_cols, "feature", *_VALUE_COLUMNS
    )
    return by_value.agg(F.count_if(has_value).alias(output_col))
