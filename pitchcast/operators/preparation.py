"""Build imputed and encoded train and test sets from labelled rows."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchcast.functions.wording import format_publication_message
from pitchcast.operators.encoding import Encoders
from pitchcast.operators.imputation import impute_columns, compute_medians
from pitchcast.operators.splitting import SPLITS, Strata, random_split
from pitchcast.schema import FEATURES, LABEL, NUMERIC_FEATURES, TEXT_FEATURES
from pitchcast.session import run_concurrently
from pitchcast.sources.store import Commit, RoutedRows, Store
from pitchcast.sources.tables import create_local_df

_FILL_SCHEMA = "feature string, fill_number double, fill_text string"
_MANIFEST_SCHEMA = "artifact string, n_rows bigint, n_features int"

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Preprocessor:
    """Fitted preprocessing state: a fill value per feature and the text encoders."""

    fills: dict[str, float | str | None]
    encoders: Encoders

    @classmethod
    def fit(cls, df: DataFrame) -> "Preprocessor":
        medians, encoders = run_concurrently(
            df.sparkSession,
            lambda: compute_medians(df, NUMERIC_FEATURES),
            lambda: Encoders.fit(df, TEXT_FEATURES),
        )
        numeric_fills = {name: median.value for name, median in medians.items()}
        return cls({**numeric_fills, **encoders.modes()}, encoders)

    def apply(self, df: DataFrame) -> DataFrame:
        """Impute missing values and encode text. ``unseen`` lists features that fell back to 0."""
        return self.encoders.encode(df.withColumns(impute_columns(self.fills)))

    def tables(self) -> dict[str, DataFrame]:
        """Return the encoders and fill values as DataFrames, keyed by table name."""
        fill_rows = [
            (name, None, value) if name in TEXT_FEATURES else (name, value, None)
            for name, value in self.fills.items()
        ]
        fill_values_df = create_local_df(
            self.encoders.table.sparkSession, fill_rows, _FILL_SCHEMA
        )
        return {"encoders": self.encoders.table, "fill_values": fill_values_df}


@dataclass(frozen=True)
class Prepared:
    """A dataset with the ``key`` columns, ``split``, the label, encoded features and ``n_unseen``.

    Features and label are stored in the same row, so nothing depends on row or file order.
    """

    rows: DataFrame
    key: Sequence[str]
    preprocessor: Preprocessor
    sizes: dict[str, int]

    def part(self, split: str) -> DataFrame:
        """Return the rows of the 'train' or 'test' split."""
        return self.rows.filter(F.col("split") == split)

    def save(self, store: Store, token: str | None = None) -> "Prepared":
        """Overwrite the contents of ``store`` and return a dataset backed by the saved splits."""
        columns = [name for name in self.rows.columns if name != "split"]
        splits = RoutedRows(self.rows, F.col("split"), dict.fromkeys(SPLITS, columns))
        fitted_tables = self.preprocessor.tables()
        shapes = [(split, size, len(FEATURES)) for split, size in self.sizes.items()]
        manifest_rows = [*shapes, *((name, None, None) for name in fitted_tables)]
        manifest_df = create_local_df(
            store.spark, manifest_rows, _MANIFEST_SCHEMA
        ).withColumns(
            {
                "commit_message": format_publication_message(F.col("artifact")),
                "published_at": F.now(),
            }
        )
        details = {
            "key": list(self.key),
            "fills": self.preprocessor.fills,
            "sizes": self.sizes,
        }
        commit = store.replace(
            splits,
            fitted_tables,
            {"manifest": manifest_df},
            token=token,
            details=details,
        )
        for shape in shapes:
            _log.info("%s: %d rows of %d features in %s", *shape, commit.path)
        return Prepared(
            _read_splits(commit, self.key), self.key, self.preprocessor, self.sizes
        )

    @classmethod
    def load(cls, commit: Commit) -> "Prepared":
        """Load a dataset written by ``save``."""
        key, fills, sizes = (commit.details[name] for name in ("key", "fills", "sizes"))
        encoders = Encoders.from_table(commit.read("encoders"), TEXT_FEATURES)
        return cls(_read_splits(commit, key), key, Preprocessor(fills, encoders), sizes)


def prepare(df: DataFrame, key: Sequence[str], seed: int) -> Prepared:
    """Impute, encode and split ``df``, fitting on all rows. Null labels get the majority class."""
    preprocessor, (strata, split) = run_concurrently(
        df.sparkSession,
        lambda: Preprocessor.fit(df),
        lambda: _build_stratified_split(df, key, seed),
    )
    split_df = df.select(
        *key, split.alias("split"), strata.label.alias(LABEL), *FEATURES
    )
    return _apply_preprocessor(preprocessor, split_df, key, strata)


def prepare_from_train_rows(
    df: DataFrame, key: Sequence[str], seed: int, passthrough_cols: Sequence[str] = ()
) -> Prepared:
    """Split the labelled rows, then impute and encode them, fitting on the train split only.

    Columns in ``passthrough_cols`` are carried through to the output.
    """
    labelled_df = df.filter(F.isnotnull(LABEL))
    strata, split = _build_stratified_split(labelled_df, key, seed)
    preprocessor = Preprocessor.fit(labelled_df.filter(split == "train"))
    split_df = labelled_df.select(
        *key, split.alias("split"), LABEL, *FEATURES, *passthrough_cols
    )
    return _apply_preprocessor(preprocessor, split_df, key, strata)


def _build_stratified_split(
    df: DataFrame, key: Sequence[str], seed: int
) -> tuple[Strata, Column]:
    """Return the label counts of ``df`` and its stratified split expression."""
    strata = Strata.of(df)
    return strata, random_split(df, strata, key, seed)


def _apply_preprocessor(
    preprocessor: Preprocessor, split_df: DataFrame, key: Sequence[str], strata: Strata
) -> Prepared:
    encoded_df = (
        preprocessor.apply(split_df)
        .withColumn("n_unseen", F.size("unseen"))
        .drop("unseen")
    )
    label_counts = strata.split_sizes().values()
    sizes = {
        split: sum(counts[i] for counts in label_counts)
        for i, split in enumerate(SPLITS)
    }
    return Prepared(encoded_df, key, preprocessor, sizes)


def _read_splits(commit: Commit, key: Sequence[str]) -> DataFrame:
    train_df, test_df = (
        commit.read(split).withColumn("split", F.lit(split)) for split in SPLITS
    )
    return train_df.unionByName(test_df).select(
        *key, "split", LABEL, *FEATURES, "n_unseen"
    )
