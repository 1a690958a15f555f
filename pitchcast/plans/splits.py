"""Train/test splits, cross-validation folds and class weights for the training table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchcast.operators.splitting import (
    EXPERIMENT_SEED,
    N_FOLDS,
    RELEASE_SEED,
    SPLITS,
    Strata,
    ordered_folds,
    random_split,
    stable_split,
)
from pitchcast.schema import FEATURES, LABEL, LEAD_KEY
from pitchcast.session import map_concurrently
from pitchcast.sources.tables import read_table, create_local_df


def split_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the size and class balance of a stratified 80/20 split from the label counts."""
    sizes_by_label = Strata.of(read_table(spark, data_dir, "leads")).split_sizes()
    rows = [
        (
            split,
            label,
            split_sizes[split_index],
            sum(sizes[split_index] for sizes in sizes_by_label.values()),
        )
        for split_index, split in enumerate(SPLITS)
        for label, split_sizes in sizes_by_label.items()
    ]
    schema = f"split string, {LABEL} int, n_rows bigint, split_rows bigint"
    return create_local_df(spark, rows, schema).withColumns(
        {
            "label_share": F.col("n_rows") / F.col("split_rows"),
            "n_features": F.lit(len(FEATURES)),
        }
    )


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every lead to train or test with exact per-label counts, once for each seed."""
    leads_df = read_table(spark, data_dir, "leads")
    strata = Strata.of(leads_df)
    split_columns = map_concurrently(
        spark,
        lambda seed: random_split(leads_df, strata, LEAD_KEY, seed).alias(
            f"split_{seed}"
        ),
        [EXPERIMENT_SEED, RELEASE_SEED],
    )
    return leads_df.select("lead_id", strata.label.alias(LABEL), *split_columns)


def approx_stable_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split roughly 80/20 by hashing the lead id, so assignments stay stable as the table grows."""
    split = stable_split(LEAD_KEY, EXPERIMENT_SEED).alias("split")
    return read_table(spark, data_dir, "leads").select("lead_id", LABEL, split)


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each label's leads, in ascending id order, into three folds of nearly equal size."""
    leads_df = read_table(spark, data_dir, "leads")
    strata = Strata.of(leads_df)
    fold = ordered_folds(leads_df, strata, "lead_id")
    return leads_df.select("lead_id", strata.label.alias(LABEL), fold.alias("fold"))


def fold_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute balanced class weights for the final fit and for each cross-validation fit."""
    strata = Strata.of(read_table(spark, data_dir, "leads"))
    cv_strata = {
        f"without_fold{fold}": strata.without_fold(fold) for fold in range(N_FOLDS)
    }
    rows = [
        (fit_name, label, fit_strata.sizes[label], weight)
        for fit_name, fit_strata in {"all": strata, **cv_strata}.items()
        for label, weight in fit_strata.balanced_weights().items()
    ]
    schema = f"fit_name string, {LABEL} int, n_rows bigint, class_weight double"
    return create_local_df(spark, rows, schema)
