"""Score encoded rows with a tree ensemble stored as a DataFrame."""

import pickle
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

import pitchcast.models.trees
from pitchcast.errors import MissingInputError
from pitchcast.functions.common import pushdown_barrier, collection_literal
from pitchcast.functions.metrics import confusion_aggregates, predict
from pitchcast.models.trees import Cut, Tree, sum_leaves
from pitchcast.schema import FOREST
from pitchcast.session import limit
from pitchcast.sources.tables import collect_config_rows

# Pickle the trees module by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(pitchcast.models.trees)

_SUMMARY_SCHEMA = "n_rows bigint, n_buyers array<bigint>, losses array<double>"


class Ensemble:
    """A tree ensemble over ``feature_names``, with one row (``tree_no``, ``nodes``) per tree.

    A row's score is ``base_score + tree_weight * (sum of its leaf values)``: a probability for a
    forest, log odds for a boosted model. Trees are collected and broadcast once, in chunks of
    ``broadcastNodes`` nodes, and rows are scored in one pass without a shuffle. If ``packed``
    provides the same trees in serialized form, scoring uses it instead of reading ``nodes``.
    """

    def __init__(
        self,
        family: str,
        base_score: float,
        tree_weight: float,
        feature_names: Sequence[str],
        trees: DataFrame,
        packed: DataFrame | None = None,
    ):
        self.family = family
        self.base_score = base_score
        self.tree_weight = tree_weight
        self.feature_names = feature_names
        self.trees = trees
        self._packed = packed
        sizes_df = (
            trees.withColumn("n_nodes", F.size("nodes")) if packed is None else packed
        )
        sizes = collect_config_rows(sizes_df.select("tree_no", "n_nodes"), "trees")
        if not sizes:
            raise MissingInputError(f"The trees of the {family} model are absent.")
        self._tree_sizes = dict(sorted(sizes))

    @property
    def n_trees(self) -> int:
        return len(self._tree_sizes)

    def score(
        self, df: DataFrame, inputs: Column | Sequence[Column] | None = None
    ) -> DataFrame:
        """Add ``probability`` and ``prediction`` columns.

        ``inputs`` are the feature columns in ``feature_names`` order, defaulting to the columns
        with those names. A single array column is also accepted. It is slower to serialize, but
        rows where it is null skip scoring and get null outputs.
        """
        if isinstance(inputs, Column) or not self.feature_names:
            sums_df = self._with_sums(df, inputs, [Cut()])
            total = F.get("_sums", 0)
        else:
            columns = map(F.col, self.feature_names) if inputs is None else inputs
            sums_df = df.withColumn("_sums", _leaf_sum(self._parts, columns))
            total = F.col("_sums")
        score = self.base_score + self.tree_weight * total
        scored = sums_df.withColumn("probability", self._probability(score))
        return scored.withColumn("prediction", predict(F.col("probability"))).drop(
            "_sums"
        )

    def score_cuts(
        self, df: DataFrame, cuts: Sequence[Cut], inputs: Column | None = None
    ) -> DataFrame:
        """Return one row per input row and cut, with ``cut_no``, ``score`` and ``prediction``."""
        sums_df = self._with_sums(df, inputs, cuts)
        exploded = sums_df.select(
            *df.columns, F.posexplode("_sums").alias("cut_no", "score")
        )
        weight = collection_literal(self._weights(cuts), "array<double>")[
            F.col("cut_no")
        ]
        scored = exploded.withColumn("score", self.base_score + weight * F.col("score"))
        return scored.withColumn(
            "prediction", (F.col("score") > self._even_chance).cast("int")
        )

    def score_by_size(
        self,
        df: DataFrame,
        label: Column,
        inputs: Column | None = None,
        by: Sequence[str] = (),
    ) -> DataFrame:
        """Compute confusion counts and mean ``log_loss`` for every ensemble size.

        Each size uses the first ``n_trees`` trees. ``by`` lists low-cardinality grouping columns.
        Each batch is pre-aggregated as it is scored, which avoids a row per input row and tree.
        """
        cuts = [Cut(n_trees) for n_trees in range(1, self.n_trees + 1)]
        broadcasts = self._parts
        weights = self._weights(cuts)
        base_score = self.base_score
        threshold = self._even_chance
        keys = [*by, "actual"]

        def aggregate_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            trees = [Tree(**fields) for bc in broadcasts for fields in bc.value]
            for batch in batches:
                matrix = batch["inputs"].flatten().to_numpy(zero_copy_only=False)
                sums = sum_leaves(trees, matrix.reshape(len(batch), -1), cuts).T
                indexed = pa.table(
                    batch.select(keys).append_column("place", np.arange(len(batch)))
                )
                groups = indexed.group_by(keys, use_threads=False).aggregate(
                    [("place", "list")]
                )
                for i, group_rows in enumerate(groups["place_list"]):
                    sign = -1.0 if groups["actual"][i].as_py() == 1 else 1.0
                    row_idx = group_rows.values.to_numpy()
                    n_buyers = []
                    losses = []
                    for weight, total in zip(weights, sums):
                        score = base_score + weight * total.take(row_idx)
                        loss = np.maximum(sign * score, 0) + np.log1p(
                            np.exp(-np.abs(score))
                        )
                        n_buyers.append(
                            len(row_idx) - np.count_nonzero(score <= threshold)
                        )
                        losses.append(loss.sum())
                    metrics = {
                        "n_rows": [len(row_idx)],
                        "n_buyers": [n_buyers],
                        "losses": [losses],
                    }
                    group_key = {
                        key: groups[key].take([i]).combine_chunks() for key in keys
                    }
                    yield pa.record_batch(group_key | metrics)

        labeled = df.select(
            *by, label.alias("actual"), pushdown_barrier(self._inputs(inputs))
        )
        labeled = labeled.toDF(*keys, "inputs").filter(F.size("inputs") > 0)
        schema = [*map(" ".join, labeled.select(keys).dtypes), _SUMMARY_SCHEMA]
        summaries = labeled.mapInArrow(aggregate_batches, ", ".join(schema))
        exploded = summaries.select("*", F.posexplode("losses").alias("cut_no", "loss"))
        n_buyers = F.col("n_buyers")[F.col("cut_no")]
        label = F.col("actual")
        tp, fp, _, _ = confusion_aggregates(label, F.lit(1), n_buyers)
        _, _, fn, tn = confusion_aggregates(label, F.lit(0), F.col("n_rows") - n_buyers)
        return exploded.groupBy(*by, (F.col("cut_no") + 1).alias("n_trees")).agg(
            tp, fp, fn, tn, (F.sum("loss") / F.sum("n_rows")).alias("log_loss")
        )

    def release(self) -> None:
        """Destroy the tree broadcasts. Previously scored DataFrames can no longer be computed."""
        for bc in vars(self).pop("_parts", ()):
            bc.destroy()

    @property
    def _even_chance(self) -> float:
        return 0.5 if self.family == FOREST else 0.0

    def _weights(self, cuts: Sequence[Cut]) -> list[float]:
        if self.family == FOREST:
            # A forest averages its trees, so using fewer trees gives each a higher weight.
            return [1 / min(cut.n_trees, self.n_trees) for cut in cuts]
        return [self.tree_weight] * len(cuts)

    def _inputs(self, inputs: Column | None) -> Column:
        return (F.array(*self.feature_names) if inputs is None else inputs).cast(
            "array<double>"
        )

    def _probability(self, score: Column) -> Column:
        if self.family == FOREST:
            # Rounding error can push the mean just above 1 when every tree predicts 1.
            return F.when(score > 1, 1.0).otherwise(score)
        return 1 / (1 + F.exp(-score))

    def _with_sums(
        self, df: DataFrame, inputs: Column | None, cuts: Sequence[Cut]
    ) -> DataFrame:
        return df.withColumn(
            "_sums", _leaf_sums(self._parts, self._inputs(inputs), cuts)
        )

    @cached_property
    def _parts(self) -> list[Broadcast]:
        """Broadcast chunks of consecutive trees, at most ``broadcastNodes`` nodes plus one tree."""
        max_nodes = limit(self.trees.sparkSession, "broadcastNodes")
        chunks, n_nodes = defaultdict(list), 0
        for tree_no, size in self._tree_sizes.items():
            chunks[n_nodes // max_nodes].append(tree_no)
            n_nodes += size
        return [self._broadcast(chunk) for chunk in chunks.values()]

    def _broadcast(self, chunk: Sequence[int]) -> Broadcast:
        in_chunk = F.col("tree_no").between(chunk[0], chunk[-1])
        if self._packed is None:
            table = self.trees.filter(in_chunk).toArrow()
            nodes = dict(zip(table["tree_no"].to_pylist(), table["nodes"]))
            trees = [
                vars(Tree.from_nodes(tree_no, nodes[tree_no].values))
                for tree_no in chunk
            ]
        else:
            table = self._packed.filter(in_chunk).toArrow().sort_by("tree_no")
            trees = [pickle.loads(fields.as_buffer()) for fields in table["fields"]]
        return self.trees.sparkSession.sparkContext.broadcast(trees)


def _leaf_sum(broadcasts: Sequence[Broadcast], inputs: Iterable[Column]) -> Column:
    """Sum leaf values over all trees, passing the inputs in the columnar layout the trees read."""

    @F.arrow_udf("double")
    def leaf_sum(*batch: pa.Array) -> pa.Array:
        columns = np.stack([column.to_numpy(zero_copy_only=False) for column in batch])
        trees = [Tree(**fields) for bc in broadcasts for fields in bc.value]
        return pa.array(sum_leaves(trees, columns.T, [Cut()]).ravel())

    return leaf_sum(*(column.cast("double") for column in inputs))


def _leaf_sums(
    broadcasts: Sequence[Broadcast], inputs: Column, cuts: Sequence[Cut]
) -> Column:
    """Return an array with one leaf-value sum per cut, empty where ``inputs`` is null."""

    @F.arrow_udf("array<double>")
    def leaf_sums(batch: pa.Array) -> pa.Array:
        has_inputs = batch.value_lengths().to_numpy() > 0
        offsets = np.cumsum(np.append(0, has_inputs) * len(cuts), dtype=np.int32)
        if not has_inputs.any():
            return pa.ListArray.from_arrays(offsets, np.empty(0))
        matrix = (
            batch.flatten().to_numpy(zero_copy_only=False).reshape(has_inputs.sum(), -1)
        )
        sums = sum_leaves(
            [Tree(**fields) for bc in broadcasts for fields in bc.value], matrix, cuts
        )
        return pa.ListArray.from_arrays(offsets, sums.ravel())

    # Use empty arrays because Spark takes quadratic time to write consecutive null arrays to Arrow.
    return leaf_sums(F.coalesce(inputs, F.array()))
