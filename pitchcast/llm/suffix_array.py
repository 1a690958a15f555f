"""A distributed suffix array and longest common prefix (LCP) array over integer sequences.

Prefix doubling assigns each suffix one prefix id per level, stored in ``names``: the id at level j
orders and identifies its first 2**j symbols. A sequence is finished once the prefix length covers
it, so a sequence of length n takes O(n log n) work. Only distinct pairs of prefix ids are sorted,
so a frequent prefix costs no more than a rare one.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchcast.llm.batches import Batches, map_batches
from pitchcast.session import materialize_as_parquet

_END_SENTINEL = -(2**63)
_UNKNOWN_LCP = 2**31 - 1
_POSITION_COLUMNS = ["seq_id", "offset"]
_REPEAT_SCHEMA = "seq_id long, offset int, length int"


def with_ascending_ids(df: DataFrame, sort_cols: list[str], id_col: str) -> DataFrame:
    """Add non-consecutive ids that increase with ``sort_cols``, which must form a unique key.

    The ids can differ between evaluations, so materialize the result before reusing it.
    """
    sorted_df = df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    return sorted_df.withColumn(id_col, F.monotonically_increasing_id())


def suffix_array(sequences: DataFrame) -> DataFrame:
    """Sort all suffixes of ``sequences`` (a unique ``seq_id`` and ``symbols``, an array of longs).

    Returns a zero-based ``rank``, ``seq_id``, ``offset``, the first ``symbol``, and ``lcp``, the
    length of the prefix shared with the previous suffix. Ties are broken by position.
    """
    suffixes = _rank_suffixes(_build_prefix_ids(sequences))
    predecessors = suffixes.select(
        (F.col("rank") + 1).alias("rank"),
        *(
            F.col(name).alias(f"other_{name}")
            for name in (*_POSITION_COLUMNS, "length", "names")
        ),
    )
    neighbours = suffixes.join(predecessors, "rank", "left").withColumn(
        "most", F.least("length", F.zeroifnull("other_length"))
    )
    initial_lcp = F.least(
        "most", _lcp_lower_bound(F.col("names"), F.col("other_names"))
    ).alias("lcp")
    columns = [
        "rank",
        *_POSITION_COLUMNS,
        F.col("names")[0].alias("symbol"),
        initial_lcp,
    ]
    pairs = neighbours.select(*columns, "other_seq_id", "other_offset", "most")
    pairs_with_lcp = _extend_lcp(materialize_as_parquet(pairs, "neighbours"), suffixes)
    return pairs_with_lcp.select("rank", *_POSITION_COLUMNS, "symbol", "lcp")


def _build_prefix_ids(sequences: DataFrame) -> DataFrame:
    """Return each suffix with its prefix ids (``names``), up to the first level that covers it."""
    max_length = sequences.agg(F.max(F.size("symbols"))).first()[0] or 0
    active = sequences.select(
        "seq_id",
        F.size("symbols").alias("size"),
        F.posexplode("symbols").alias("offset", "name"),
    ).withColumn("names", F.array("name"))
    length = F.col("size") - F.col("offset")
    seq_window = Window.partitionBy("seq_id").orderBy("offset")
    finished, prefix_len = [], 1
    while prefix_len < max_length:
        finished.append(active.filter(F.col("size") <= prefix_len))
        next_id = F.coalesce(
            F.lead("name", prefix_len).over(seq_window), F.lit(_END_SENTINEL)
        )
        id_pairs = active.filter(F.col("size") > prefix_len).withColumn("next", next_id)
        pair_cols = ["name", "next"]
        doubled = id_pairs.join(
            with_ascending_ids(id_pairs.select(pair_cols).distinct(), pair_cols, "new"),
            pair_cols,
        )
        prefix_ids = F.when(length > prefix_len, F.array_append("names", F.col("new")))
        prefix_ids = prefix_ids.otherwise(F.col("names")).alias("names")
        next_level = doubled.select(
            *_POSITION_COLUMNS, "size", F.col("new").alias("name"), prefix_ids
        )
        active = materialize_as_parquet(next_level, "doubling")
        prefix_len = 2 * prefix_len
    suffixes = reduce(DataFrame.unionByName, finished, active)
    return suffixes.select(*_POSITION_COLUMNS, length.alias("length"), "names")


def _rank_suffixes(suffixes: DataFrame) -> DataFrame:
    """Add a global ``rank``. Prefix id arrays sort in the same order as their suffixes."""
    ordered = with_ascending_ids(suffixes, ["names", *_POSITION_COLUMNS], "id")
    ordered = materialize_as_parquet(
        ordered.withColumn("range", F.spark_partition_id()), "suffixes"
    )
    partition_stats = ordered.groupBy("range").agg(
        F.min("id").alias("first"), F.count("*").alias("size")
    )
    start_rank = F.sum("size").over(Window.orderBy("range")) - F.col("size")
    partition_offsets = partition_stats.select(
        "range", (start_rank - F.col("first")).alias("shift")
    )
    rank = (F.col("id") + F.col("shift")).alias("rank")
    return ordered.join(F.broadcast(partition_offsets), "range").select(
        rank, *suffixes.columns
    )


def _lcp_lower_bound(prefix_ids: Column, other_prefix_ids: Column) -> Column:
    """Return 2**j for the highest level j at which the prefix ids match, or 0 if none match."""
    is_equal = F.zip_with(
        prefix_ids, other_prefix_ids, lambda left, right: left.eqNullSafe(right)
    )
    n_equal = F.size(F.array_remove(is_equal, False))
    return F.floor(F.pow(F.lit(2), n_equal - 1)).cast("int")


def _extend_lcp(pairs: DataFrame, suffixes: DataFrame) -> DataFrame:
    """Resolve ``lcp`` from its highest bit down by comparing prefix ids past the known match."""
    is_unresolved = F.col("lcp").between(2, F.col("most") - 1)
    unresolved = pairs.filter(is_unresolved)
    max_lcp = unresolved.agg(F.max("lcp")).first()[0] or 1
    for _ in range(max_lcp.bit_length() - 1):
        for side in ("", "other_"):
            join_keys = [f"{side}seq_id", "ahead"]
            next_offset = F.col(f"{side}offset") + F.least("lcp", F.col("most") - 1)
            prefix_ids = suffixes.select(*_POSITION_COLUMNS, "names").toDF(
                *join_keys, f"{side}names"
            )
            unresolved = unresolved.withColumn("ahead", next_offset).join(
                prefix_ids, join_keys
            )
        extended_lcp = F.least(
            "most",
            F.col("lcp") + _lcp_lower_bound(F.col("names"), F.col("other_names")),
        )
        unresolved = unresolved.withColumn("lcp", extended_lcp).select(pairs.columns)
    return pairs.filter(~is_unresolved).unionByName(unresolved)


def find_longest_earlier_repeats(suffixes: DataFrame) -> DataFrame:
    """Given a suffix array, find each suffix's longest prefix that also starts earlier.

    This longest previous factor is the depth of the deepest LCP interval in which the suffix is not
    the earliest. Returns ``seq_id``, ``offset`` and ``length``, for lengths above 0.

    The array is searched in blocks that need not align with LCP intervals. A suffix needs a
    cross-block search only if it is the block's earliest in an interval that is open at a boundary.
    These few suffixes, one per depth and boundary, form a sparse suffix array for a second pass.
    """
    blocks = materialize_as_parquet(suffixes, "lcp").repartitionByRange("rank")
    schema = f"{blocks.schema.toDDL()}, length int, at_edge boolean"
    block_results = map_batches(
        blocks.sortWithinPartitions("rank"), _search_blocks, schema
    )
    block_results = materialize_as_parquet(
        block_results.filter("at_edge OR length > 0"), "repeats"
    )
    boundary_repeats = (
        block_results.filter("at_edge")
        .groupBy("symbol")
        .applyInArrow(_search_block_boundaries, _REPEAT_SCHEMA)
    )
    local_repeats = block_results.filter("NOT at_edge").select(boundary_repeats.columns)
    return local_repeats.unionByName(boundary_repeats.filter("length > 0"))


def _search_blocks(batches: Batches) -> Batches:
    for block in batches:
        length, at_boundary = _find_repeats_in_block(block)
        boundary_rows = np.flatnonzero(at_boundary)
        lcp = block["lcp"].to_numpy().copy()
        lcp[boundary_rows] = np.minimum.reduceat(lcp, np.r_[0, boundary_rows[:-1] + 1])
        columns = dict(zip(block.column_names, block.columns))
        yield pa.record_batch(
            columns | {"lcp": lcp, "length": length, "at_edge": at_boundary}
        )


def _search_block_boundaries(edges: pa.Table) -> pa.Table:
    edges = edges.sort_by("rank")
    length = np.maximum(edges["length"].to_numpy(), _find_repeats_in_block(edges)[0])
    return edges.select(_POSITION_COLUMNS).append_column("length", pa.array(length))


def _find_repeats_in_block(
    block: pa.RecordBatch | pa.Table,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each suffix's longest earlier repeat in a block and whether others may exceed it."""
    positions = list(zip(*(block[name].to_pylist() for name in _POSITION_COLUMNS)))
    lcp = block["lcp"].to_pylist()
    forward_lcp = _lcp_with_nearest_earlier(positions, lcp)
    backward_lcp = _lcp_with_nearest_earlier(
        positions[::-1], [_UNKNOWN_LCP, *lcp[:0:-1]]
    )
    local_lcp, boundary_lcp = np.maximum(forward_lcp, backward_lcp[:, ::-1])
    return local_lcp, boundary_lcp > local_lcp


def _lcp_with_nearest_earlier(positions: list[tuple], lcp: list[int]) -> np.ndarray:
    """Return each suffix's LCP with the nearest preceding suffix that has an earlier position.

    Row 0 holds that LCP. If there is no such suffix, row 1 holds the LCP up to the block boundary.
    """
    local_lcp, boundary_lcp = lengths = np.zeros((2, len(positions)), np.int32)
    stack = []
    for row, (position, min_lcp) in enumerate(zip(positions, lcp)):
        while stack and stack[-1][0] > position:
            min_lcp = min(min_lcp, stack.pop()[1])
        (local_lcp if stack else boundary_lcp)[row] = min_lcp
        stack.append((position, min_lcp))
    return lengths
