"""Schema inference, missing-value profiling, preprocessing and training for raw CSV uploads."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchcast.errors import MissingInputError
from pitchcast.functions.cells import (
    FALSE_VALUES,
    TRUE_VALUES,
    is_decimal,
    is_integer,
    is_missing_marker,
    to_number,
    unless_marker,
)
from pitchcast.functions.common import collection_literal
from pitchcast.models.fitting import Examples, fit
from pitchcast.models.grid import Hyperparameters
from pitchcast.models.model import Model
from pitchcast.operators.encoding import assign_codes
from pitchcast.operators.imputation import compute_grouped_medians, most_frequent
from pitchcast.operators.inferred import InferredFeatures, TypedRecords, is_dropped
from pitchcast.operators.joins import repartition_by_row_count, lookup_join
from pitchcast.operators.records import (
    RECORD_KEY,
    cells_of,
    headers_of,
    is_sound,
    parse_records,
)
from pitchcast.operators.splitting import EXPERIMENT_SEED, SPLITS, Strata, random_split
from pitchcast.plans.training import BEST_BOOSTING
from pitchcast.schema import LABEL
from pitchcast.session import checkpoint, materialize_as_parquet
from pitchcast.sources.datasets import latest_lines
from pitchcast.sources.store import Commit, RoutedRows, Workspace
from pitchcast.sources.tables import read_table

_COLUMN_KEY = ("upload_id", "column_name")
# Keep adjacent lines in one partition so that equal cells can be pre-aggregated before a shuffle.
_LINES_PER_CHUNK = 1_000


def infer_csv_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type and preprocessing step of each upload's columns from all their cells."""
    cells_df = cells_of(read_table(spark, data_dir, "upload_lines"))
    inferred_type = F.col("inferred_type")
    treatment = (
        F.when(is_dropped(F.col("column_name")), "drop")
        .when(F.col("column_name") == LABEL, "label")
        .when(inferred_type == "boolean", "keep")
        .when(inferred_type == "text", "encode")
        .otherwise("median")
    )
    return (
        cells_df.withColumn("cell", unless_marker(F.col("cell")))
        .groupBy("upload_id", "column_no", "column_name")
        .agg(_inferred_type(), F.count_if(F.isnull("cell")).alias("n_missing"))
        .withColumn("treatment", treatment)
    )


def missing_marker_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each missing-value marker per column across all uploads."""
    cells_df = cells_of(read_table(spark, data_dir, "upload_lines"))
    return (
        cells_df.filter(is_missing_marker(F.col("cell")))
        .groupBy("column_name", F.col("cell").alias("marker"))
        .agg(
            F.count("*").alias("n_cells"),
            F.count_distinct("upload_id").alias("n_uploads"),
        )
    )


def prepare_by_inferred_types(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Encode every cell as a number, using the column types inferred for its upload.

    Numeric columns are imputed with the median and text columns with the mode. Text is
    ordinal-encoded, and booleans become 0 or 1. All encoders are written to ``upload_encoders``.
    """
    lines_df = read_table(spark, data_dir, "upload_lines")
    headers_df = headers_of(lines_df)
    lines_df = _repartition_by_cell_count(lines_df)
    cells_df = _extract_retained_cells(lines_df, headers_df)
    counts_df = cells_df.groupBy(*_COLUMN_KEY, "cell").agg(F.count("*").alias("n_rows"))
    counts_df = checkpoint(counts_df.withColumn("number", to_number(F.col("cell"))))
    mode = most_frequent("cell").alias("mode")
    column_stats_df = checkpoint(
        compute_grouped_medians(
            counts_df, _COLUMN_KEY, "number", _inferred_type(), mode
        )
    )

    text_columns_df = column_stats_df.filter(F.col("inferred_type") == "text").select(
        *_COLUMN_KEY
    )
    categories_df = lookup_join(
        counts_df, text_columns_df, _COLUMN_KEY
    ).withColumnRenamed("cell", "class_value")
    store = Workspace.open(spark, output_dir).store("upload_encoders")
    encoders_df = store.replace(
        {"encoders": assign_codes(categories_df, _COLUMN_KEY)}
    ).read("encoders")
    return _encode_cells(lines_df, headers_df, column_stats_df, encoders_df)


def train_on_inferred_columns(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    setting: Hyperparameters = BEST_BOOSTING,
) -> DataFrame:
    """Train on all columns of the latest labelled files and score their records.

    The train and test sets and the encoders are written to ``processed``. The model is written to
    ``model`` with its feature list, types and fill values, then reloaded from there for scoring.
    """
    workspace = Workspace.open(spark, output_dir)
    uploads_df = read_table(spark, data_dir, "uploads")
    lines_df = latest_lines(uploads_df, read_table(spark, data_dir, "upload_lines"))
    headers_df = checkpoint(
        headers_of(lines_df).filter(F.array_contains("names", LABEL))
    )
    records_df = parse_records(lines_df, headers_df).filter(is_sound())
    records_df = materialize_as_parquet(
        records_df.select(*RECORD_KEY, "line_text", LABEL), "records"
    )
    strata = Strata.of(records_df)
    if not strata.total:
        raise MissingInputError(
            f"No current file has a {LABEL} column and a sound record."
        )
    split = random_split(records_df, strata, RECORD_KEY, EXPERIMENT_SEED)
    records_df = records_df.withColumns({"split": split, LABEL: strata.label})

    typed_records = TypedRecords.infer(records_df, headers_df)
    features = InferredFeatures.fit(typed_records)
    metadata = {"kinds": features.kinds, "fills": features.fills}
    columns_by_split = dict.fromkeys(SPLITS, [*RECORD_KEY, LABEL, "inputs"])
    splits = RoutedRows(
        features.with_inputs(typed_records), F.col("split"), columns_by_split
    )
    encoder_tables = {"encoders": features.encoders.table}
    train_df = (
        workspace.store("processed")
        .replace(splits, encoder_tables, details=metadata)
        .read("train")
    )
    inputs = {name: F.col("inputs")[i] for i, name in enumerate(features.kinds)}
    model = Model(
        fit(Examples.of(train_df, RECORD_KEY, inputs=inputs), setting),
        features.encoders,
    )
    model_commit = workspace.store("model").replace(
        model.tables, details=model.details | metadata
    )
    return score_records(model_commit, typed_records, headers_df).select(
        *RECORD_KEY,
        LABEL,
        "feature_names",
        "inputs",
        "split",
        "probability",
        "prediction",
    )


def score_records(
    model_commit: Commit, records: DataFrame | TypedRecords, headers_df: DataFrame
) -> DataFrame:
    """Score records from any file with a model saved by ``train_on_inferred_columns``.

    ``TypedRecords`` are assumed to match the model's feature types and are not parsed again.
    """
    if not isinstance(records, TypedRecords):
        records = TypedRecords.parse(records, headers_df, model_commit.details["kinds"])
    model = Model.load(model_commit)
    features = InferredFeatures(
        model_commit.details["kinds"], model_commit.details["fills"], model.encoders
    )
    feature_names = collection_literal(model.ensemble.feature_names, "array<string>")
    aligned_df = features.with_inputs(records).withColumn(
        "feature_names", feature_names
    )
    return model.ensemble.score(aligned_df, F.col("inputs"))


def _repartition_by_cell_count(lines_df: DataFrame) -> DataFrame:
    """Repartition by estimated cell count, so parallelism does not depend on file compression."""
    text = F.col("line_text")
    n_commas = F.octet_length(text) - F.octet_length(F.replace(text, F.lit(",")))
    n_cells = lines_df.agg(F.sum(n_commas + 1)).first()[0] or 0
    chunk_id = F.floor(F.col("line_no") / _LINES_PER_CHUNK)
    return repartition_by_row_count(lines_df, n_cells, "upload_id", chunk_id)


def _encode_cells(
    lines_df: DataFrame,
    headers_df: DataFrame,
    column_stats_df: DataFrame,
    encoders_df: DataFrame,
) -> DataFrame:
    """Impute missing cells and encode every cell as a number.

    Types and fill values are attached to the headers, so only text cells need a lookup join.
    """
    stats_entry = F.struct("column_name", F.struct("inferred_type", "median", "mode"))
    stats_by_name = F.map_from_entries(F.collect_list(stats_entry)).alias("by_name")
    headers_df = headers_df.join(
        column_stats_df.groupBy("upload_id").agg(stats_by_name), "upload_id"
    )
    cells_df = _extract_retained_cells(lines_df, headers_df).withColumn(
        "fitted", F.col("by_name")[F.col("column_name")]
    )
    common_cols = [*RECORD_KEY, "column_name", F.isnull("cell").alias("was_missing")]
    inferred_type = F.col("fitted.inferred_type")

    boolean_code = F.when(
        inferred_type == "boolean", F.col("cell").isin(*TRUE_VALUES).cast("double")
    )
    numeric_value = F.coalesce(
        boolean_code, F.col("cell").try_cast("double"), "fitted.median"
    )
    numeric_df = cells_df.filter(inferred_type != "text").select(
        *common_cols, numeric_value.alias("code")
    )
    class_value = F.coalesce("cell", "fitted.mode").alias("class_value")
    text_df = cells_df.filter(inferred_type == "text").select(*common_cols, class_value)
    encoded_text_df = lookup_join(
        text_df, encoders_df.drop("n_rows"), [*_COLUMN_KEY, "class_value"]
    )
    return numeric_df.unionByName(encoded_text_df.drop("class_value")).select(
        *RECORD_KEY, "column_name", F.col("code").alias("coded_value"), "was_missing"
    )


def _extract_retained_cells(lines_df: DataFrame, headers_df: DataFrame) -> DataFrame:
    """Return the cells of all retained columns, with missing values as null."""
    cells_df = cells_of(lines_df, headers_df).filter(~is_dropped(F.col("column_name")))
    return cells_df.withColumn("cell", unless_marker(F.col("cell")))


def _inferred_type() -> Column:
    """Return an aggregate that infers a column's type. Missing cells must already be null."""
    cell = F.col("cell")
    has_no_nulls = F.every(cell.isNotNull())
    return (
        F.when(has_no_nulls & F.every(is_integer(cell)), "integer")
        .when(F.every(cell.isNull() | is_decimal(cell)), "double")
        .when(has_no_nulls & F.every(cell.isin(*TRUE_VALUES, *FALSE_VALUES)), "boolean")
        .otherwise("text")
        .alias("inferred_type")
    )
