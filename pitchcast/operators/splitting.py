"""Exact stratified train/test splits, folds and class weights.

Sizes depend only on the label counts. Rows are assigned by ordering them within each label and
dividing that order into contiguous blocks. Only the block boundaries are computed, so an
assignment is a plain column expression: the table is neither sorted nor shuffled, and its
partitioning does not affect the result.
"""

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchcast.errors import UnusableDataError
from pitchcast.functions.common import count_true
from pitchcast.operators.order_statistics import OrderStatistics
from pitchcast.schema import LABEL

SPLITS = ("train", "test")
ROWS_PER_TEST_ROW = 5
N_FOLDS = 3
# Split seeds for standalone experiments and for the release pipeline.
EXPERIMENT_SEED = 42
RELEASE_SEED = 442


@dataclass(frozen=True)
class Strata:
    """Row counts per label, in label order, with null labels counted as the majority class."""

    sizes: dict[int, int]
    majority: int = 0
    n_unlabelled: int = 0

    @classmethod
    def of(cls, df: DataFrame) -> "Strata":
        """Count the labels of ``rows``, which must be 0, 1 or null."""
        label = F.col(LABEL)
        counts_df = df.groupBy(F.when(~label.isin(0, 1), -1).otherwise(label)).count()
        sizes = Counter(dict(counts_df.collect()))
        if sizes[-1]:
            raise UnusableDataError(
                f"{LABEL} must be 0, 1 or null; {sizes[-1]} rows are not."
            )
        n_unlabelled = sizes.pop(None, 0)
        majority = int(sizes[1] > sizes[0])
        sizes += Counter({majority: n_unlabelled})
        return cls(dict(sorted(sizes.items())), majority, n_unlabelled)

    @property
    def total(self) -> int:
        return sum(self.sizes.values())

    @property
    def label(self) -> Column:
        """The label column with nulls replaced by the majority class."""
        return F.coalesce(LABEL, F.lit(self.majority))

    def split_sizes(self) -> dict[int, tuple[int, int]]:
        """Return (train, test) counts per label, allocating train rows by largest remainder."""
        n_test = -(-self.total // ROWS_PER_TEST_ROW)
        n_train = self.total - n_test
        for label, size in self.sizes.items():
            if size == 1:
                raise UnusableDataError(
                    f"Cannot split: {LABEL} = {label} has only one row."
                )
        if min(n_train, n_test) < len(self.sizes):
            raise UnusableDataError(
                f"Cannot split: {n_train} train and {n_test} test rows are too few "
                f"for {len(self.sizes)} labels."
            )
        train_sizes = {
            label: n_train * size // self.total for label, size in self.sizes.items()
        }
        by_remainder = sorted(
            train_sizes, key=lambda label: -(n_train * self.sizes[label] % self.total)
        )
        for label in by_remainder[: n_train - sum(train_sizes.values())]:
            train_sizes[label] += 1
        return {
            label: (train_sizes[label], size - train_sizes[label])
            for label, size in self.sizes.items()
        }

    def fold_sizes(self) -> dict[int, tuple[int, ...]]:
        """Return counts per label and fold, as if label-sorted rows were assigned round-robin."""
        sizes, offset = {}, 0
        for label, size in self.sizes.items():
            start_indices = [(fold - offset) % N_FOLDS for fold in range(N_FOLDS)]
            sizes[label] = tuple(
                len(range(start, size, N_FOLDS)) for start in start_indices
            )
            offset += size
        return sizes

    def without_fold(self, fold: int) -> "Strata":
        """Return the label counts of the training rows when ``fold`` is held out."""
        train_sizes = {
            label: sum(sizes) - sizes[fold]
            for label, sizes in self.fold_sizes().items()
        }
        return Strata(
            {label: size for label, size in train_sizes.items() if size}, self.majority
        )

    def at_most(self, max_rows: int) -> "Strata":
        """Scale counts down proportionally to fit ``max_rows``, keeping at least one per label."""
        if self.total <= max_rows:
            return self
        n_remaining = max(max_rows - len(self.sizes), 0)
        sizes = {
            label: 1 + n_remaining * size // self.total
            for label, size in self.sizes.items()
        }
        return Strata(sizes, self.majority)

    def balanced_weights(self) -> dict[int, float]:
        """Return class weights that give every label the same total weight."""
        return {
            label: self.total / (len(self.sizes) * size)
            for label, size in self.sizes.items()
        }


def random_split(
    df: DataFrame, strata: Strata, key: Sequence[str], seed: int
) -> Column:
    """Assign 'train' or 'test' by a seeded hash of the unique key, with exact counts per label."""
    block = _assign_blocks(
        df, strata, strata.split_sizes(), _seeded_hash(key, seed), key
    )
    return F.when(block == 0, "train").otherwise("test")


def random_sample(
    df: DataFrame, strata: Strata, target: Strata, key: Sequence[str], seed: int
) -> Column:
    """Flag exactly the ``target`` row count per label, using a seeded hash of the unique key."""
    sizes = {
        label: (size, strata.sizes[label] - size)
        for label, size in target.sizes.items()
    }
    return _assign_blocks(df, strata, sizes, _seeded_hash(key, seed), key) == 0


def stable_split(key: Sequence[str], seed: int) -> Column:
    """Assign 'train' or 'test' by key hash: sizes are approximate, but rows never change split."""
    return F.when(
        F.pmod(_seeded_hash(key, seed), ROWS_PER_TEST_ROW) == 0, "test"
    ).otherwise("train")


def random_folds(
    df: DataFrame, strata: Strata, key: Sequence[str], seed: int
) -> Column:
    """Assign stratified fold indices using a seeded hash of the unique key."""
    return _assign_blocks(df, strata, strata.fold_sizes(), _seeded_hash(key, seed), key)


def ordered_folds(df: DataFrame, strata: Strata, key: str) -> Column:
    """Assign stratified fold indices in ascending order of a unique numeric key, per label."""
    return _assign_blocks(df, strata, strata.fold_sizes(), F.col(key), ())


def _seeded_hash(key: Sequence[str], seed: int) -> Column:
    return F.xxhash64(F.lit(seed), *key)


def _assign_blocks(
    df: DataFrame,
    strata: Strata,
    block_sizes: Mapping[int, Sequence[int]],
    sort_key: Column,
    tiebreakers: Sequence[str],
) -> Column:
    """Assign block indices by dividing each label's rows, in sort order, into ``block_sizes``."""
    if not block_sizes:
        return F.lit(0)
    series = {label: F.when(strata.label == label, sort_key) for label in block_sizes}
    boundary_ranks = [
        (label, rank)
        for label, sizes in block_sizes.items()
        for rank in accumulate(sizes)
        if rank < strata.sizes[label]
    ]
    boundaries = OrderStatistics(df, series, tiebreakers).at(boundary_ranks)
    order_cols = [sort_key, *map(F.col, tiebreakers)]
    return count_true(
        (strata.label == label)
        & _lexicographic_gte(order_cols, boundaries[label, rank])
        for label, rank in boundary_ranks
    )


def _lexicographic_gte(columns: Sequence[Column], bound: Sequence) -> Column:
    if len(columns) == 1:
        return columns[0] >= bound[0]
    return (columns[0] > bound[0]) | (columns[0] == bound[0]) & _lexicographic_gte(
        columns[1:], bound[1:]
    )
