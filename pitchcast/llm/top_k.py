"""Exact top-k inner-product search over vectors sorted by norm.

Vectors are rotated onto the items' singular vectors, which preserves inner products and puts most
of the energy in the leading components. Two Cauchy-Schwarz bounds then prune the search:

* ``q.p <= |q| |p|`` ends a query's scan early, because no later vector has a larger norm;
* ``q.p <= head(q).head(p) + |tail(q)| |tail(p)|`` skips a pair after a partial inner product.

Items are range-partitioned by norm into buckets. An initial search of the highest-norm items gives
each query a score threshold, and the query is sent only to the buckets that could meet it.
A task processes one bucket and one block of queries, both of bounded size. See Teflioudi et al.,
"LEMP" (SIGMOD 2015), and Li et al., "FEXIPRO" (SIGMOD 2017).
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from pitchcast.errors import UnusableDataError
from pitchcast.functions.common import collection_literal
from pitchcast.llm.batches import Batches, map_batches
from pitchcast.operators.windows import get_top_n_per_group
from pitchcast.session import materialize_as_parquet

BLOCK_VALUES = 1 << 22
HEAD_ENERGY = 0.8
N_LONGEST = 1024
# Bounds are relaxed by this fraction of |q| |p|, far more than any floating-point rounding error.
_SLACK = 1e-9
_QUERY_STEP = 1024
_ITEM_STEP = 512
_PAIR_STEP = 4096


def top_inner_products(
    queries: DataFrame, items: DataFrame, k: int, block_values: int = BLOCK_VALUES
) -> DataFrame:
    """Return each query's top ``k`` items as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs have ``vec_id`` and ``vector``. Ranks start at 1, items with the query's own id are
    excluded, and ties go to the smaller id. Scores are exact longs if both inputs hold integers,
    and doubles otherwise. ``block_values`` is the number of vector components per bucket or block;
    it does not affect results.

    Rows with a null id, a null vector or a null or non-finite component are dropped. Vectors with
    fewer dimensions are zero-padded. Identical query rows are deduplicated, different queries with
    the same id share a ranking, and duplicate item rows are ranked separately. The result is empty
    if either input is empty. Other columns are ignored.
    """
    element_types = [
        df.schema["vector"].dataType.elementType for df in (queries, items)
    ]
    number = (
        "long"
        if all(isinstance(dtype, IntegralType) for dtype in element_types)
        else "double"
    )
    queries = materialize_as_parquet(
        _filter_valid_vectors(queries, number).distinct(), "queries"
    )
    items = _filter_valid_vectors(items, number)
    (n_queries, query_dim, max_query_norm), (n_items, item_dim, max_item_norm) = (
        df.agg(F.count("*"), F.max(F.size("vector")), F.max("norm")).first()
        for df in (queries, items)
    )
    if not n_queries or not n_items:
        schema = f"query_id long, rank int, vec_id long, score {number}"
        return items.sparkSession.createDataFrame([], schema)
    if number == "long" and max_query_norm * max_item_norm >= 2**63:
        raise UnusableDataError(
            "Inner products of these vectors may not fit 64-bit integers."
        )

    dim = max(query_dim, item_dim, 1)
    block_rows = max(block_values // dim, 1)
    n_tasks = items.sparkSession.sparkContext.defaultParallelism
    n_buckets = max(math.ceil(n_items / block_rows), n_tasks)
    by_norm = items.repartitionByRange(n_buckets, F.desc("norm"), "vec_id")
    items = materialize_as_parquet(
        by_norm.withColumn("bucket", F.spark_partition_id()), "buckets"
    )
    search = _TopKSearch(k, *_compute_principal_axes(items, dim))
    candidates = _search_buckets(
        queries, items, search, math.ceil(n_queries / block_rows), number
    )
    top_k = get_top_n_per_group(
        candidates, ["query_id"], [F.desc("score"), "vec_id"], k
    )
    return top_k.select("query_id", F.col("place").alias("rank"), "vec_id", "score")


def _filter_valid_vectors(df: DataFrame, number: str) -> DataFrame:
    vector = F.col("vector").cast(f"array<{number}>")
    squared_norm = F.aggregate(
        vector.cast("array<double>"), F.lit(0.0), lambda acc, x: acc + x * x
    )
    with_norm = df.select(
        F.col("vec_id").cast("long"), vector, F.sqrt(squared_norm).alias("norm")
    )
    return with_norm.filter(F.col("vec_id").isNotNull() & (F.col("norm") < math.inf))


def _to_matrix(vectors: pa.Array, dim: int) -> np.ndarray:
    values = vectors.flatten().to_numpy()
    matrix = np.zeros((len(vectors), dim), values.dtype)
    matrix[np.arange(dim) < vectors.value_lengths().to_numpy()[:, None]] = values
    return matrix


def _compute_principal_axes(items: DataFrame, dim: int) -> tuple[np.ndarray, int]:
    """Return the items' right singular vectors and the number needed to capture ``HEAD_ENERGY``."""

    def compute_partial_gram(batches: Batches) -> Batches:
        gram = np.zeros((dim, dim))
        for batch in batches:
            matrix = _to_matrix(batch["vector"], dim).astype(float)
            gram += matrix.T @ matrix
        yield pa.record_batch({"cell": np.arange(gram.size), "part": gram.ravel()})

    partials = map_batches(
        items.select("vector"), compute_partial_gram, "cell long, part double"
    )
    cells = (
        partials.groupBy("cell")
        .agg(F.sum("part").alias("sum"))
        .toArrow()
        .sort_by("cell")
    )
    axes, energy, _ = np.linalg.svd(cells["sum"].to_numpy().reshape(dim, dim))
    return axes, int(np.searchsorted(energy.cumsum(), HEAD_ENERGY * energy.sum())) + 1


@dataclass(frozen=True)
class _Vectors:
    ids: np.ndarray
    exact: np.ndarray
    norm: np.ndarray
    head: np.ndarray
    tail_norm: np.ndarray

    def __len__(self) -> int:
        return len(self.ids)

    def __getitem__(self, rows: slice | np.ndarray) -> "_Vectors":
        return _Vectors(*(values[rows] for values in vars(self).values()))


@dataclass(frozen=True)
class _TopKSearch:
    k: int
    axes: np.ndarray
    n_head: int

    def best(self, queries: pa.Table, items: pa.Table) -> pa.Table:
        """Return each query's top-k items, using its ``floor`` as the initial pruning threshold."""
        return self._run(queries, items, queries["floor"].to_numpy().copy())

    def floors(self, queries: pa.Table, items: pa.Table) -> np.ndarray:
        """Return each query's k-th best score, or negative infinity if there are too few items."""
        thresholds = np.full(queries.num_rows, -np.inf)
        self._run(queries, items, thresholds)
        return thresholds

    def _run(
        self, queries: pa.Table, items: pa.Table, thresholds: np.ndarray
    ) -> pa.Table:
        query_vecs = self._rotate(queries)
        item_vecs = self._rotate(
            items.sort_by([("norm", "descending"), ("vec_id", "ascending")])
        )
        item_vecs = item_vecs[self._could_rank(item_vecs)]
        slices = [
            slice(i, i + _QUERY_STEP) for i in range(0, len(query_vecs), _QUERY_STEP)
        ]
        return pa.concat_tables(
            self._scan(query_vecs[s], item_vecs, thresholds[s]) for s in slices
        )

    def _rotate(self, table: pa.Table) -> _Vectors:
        matrix = _to_matrix(table["vector"].combine_chunks(), len(self.axes))
        head, tail = np.hsplit(matrix @ self.axes, [self.n_head])
        ids = table["vec_id"].to_numpy()
        norm = table["norm"].to_numpy()
        return _Vectors(ids, matrix, norm, head, np.linalg.norm(tail, axis=1))

    def _could_rank(self, items: _Vectors) -> np.ndarray:
        """Return a mask selecting the k + 1 smallest ids in each group of identical vectors.

        Identical vectors tie on score, so the remaining ids can never appear in a result.
        """
        group_ids = np.unique(items.exact, axis=0, return_inverse=True)[1].ravel()
        pairs, pair_idx = np.unique(
            np.c_[group_ids, items.ids], axis=0, return_inverse=True
        )
        return pair_idx.ravel() - np.searchsorted(pairs[:, 0], group_ids) <= self.k

    def _scan(
        self, queries: _Vectors, items: _Vectors, thresholds: np.ndarray
    ) -> pa.Table:
        """Scan items by descending norm, updating ``thresholds`` in place as the top k improves."""
        query_idx = np.empty(0, int)
        vec_id = items.ids[:0]
        score = np.empty(0, items.exact.dtype)
        for start in range(0, len(items), _ITEM_STEP):
            chunk = items[start : start + _ITEM_STEP]
            norm_bound = queries.norm * chunk.norm[0]
            cutoff = thresholds - _SLACK * norm_bound
            active = np.flatnonzero(norm_bound >= cutoff)
            if not len(active):
                break
            pair_bound = queries.head[active] @ chunk.head.T
            pair_bound += np.outer(queries.tail_norm[active], chunk.tail_norm)
            is_not_self = queries.ids[active, None] != chunk.ids
            rows, columns = np.nonzero(
                (pair_bound >= cutoff[active, None]) & is_not_self
            )

            query_idx = np.r_[query_idx, active[rows]]
            vec_id = np.r_[vec_id, chunk.ids[columns]]
            score = np.r_[
                score, _products(queries.exact, active[rows], chunk.exact, columns)
            ]
            order = np.lexsort((vec_id, -score, query_idx))
            rank = np.arange(len(order)) - np.searchsorted(
                query_idx[order], query_idx[order]
            )
            kth = order[rank == self.k - 1]
            top_k = order[rank < self.k]
            thresholds[query_idx[kth]] = np.maximum(
                thresholds[query_idx[kth]], score[kth]
            )
            query_idx = query_idx[top_k]
            vec_id = vec_id[top_k]
            score = score[top_k]
        return pa.table(
            {"query_id": queries.ids[query_idx], "vec_id": vec_id, "score": score}
        )


def _products(
    left: np.ndarray, left_rows: np.ndarray, right: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    products = np.empty(len(left_rows), left.dtype)
    for start in range(0, len(products), _PAIR_STEP):
        chunk = slice(start, start + _PAIR_STEP)
        products[chunk] = (left[left_rows[chunk]] * right[right_rows[chunk]]).sum(
            axis=1
        )
    return products


def _search_buckets(
    queries: DataFrame,
    items: DataFrame,
    search: _TopKSearch,
    n_blocks: int,
    number: str,
) -> DataFrame:
    """Return each query's top-k candidates from every bucket that cannot be pruned."""
    seeds = (
        items.orderBy(F.desc("norm"), "vec_id")
        .limit(max(N_LONGEST, search.k + 1))
        .toArrow()
    )

    def add_thresholds(batches: Batches) -> Batches:
        for batch in batches:
            yield batch.append_column(
                "floor", pa.array(search.floors(pa.table(batch), seeds))
            )

    def search_tile(tile_queries: pa.Table, tile_items: pa.Table) -> pa.Table:
        if tile_queries.num_rows:
            return search.best(tile_queries, tile_items)
        ids = pa.array([], pa.int64())
        scores = pa.array([], tile_items["vector"].type.value_type)
        return pa.table({"query_id": ids, "vec_id": ids, "score": scores})

    max_norms = (
        items.groupBy("bucket").agg(F.max("norm").alias("top")).toArrow().to_pylist()
    )
    candidate_buckets = F.filter(
        collection_literal(max_norms, "array<struct<bucket int, top double>>"),
        lambda bucket: F.col("norm") * bucket["top"] * (1 + _SLACK) >= F.col("floor"),
    )
    probes = map_batches(
        queries, add_thresholds, f"{queries.schema.toDDL()}, floor double"
    ).select(
        "*",
        F.pmod(F.hash("vec_id"), F.lit(n_blocks)).alias("block"),
        F.explode(candidate_buckets["bucket"]).alias("bucket"),
    )
    replicated = items.withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))
    )
    tiles = probes.groupBy("bucket", "block").cogroup(
        replicated.groupBy("bucket", "block")
    )
    return tiles.applyInArrow(
        search_tile, f"query_id long, vec_id long, score {number}"
    )
