"""Link all 64-bit fingerprints within a Hamming radius using bit-sliced comparison.

When split into ``radius + 2`` blocks, two fingerprints within the radius match in at least two.
Each fingerprint is therefore assigned to one bucket per pair of blocks, where only the remaining
*free* bits are compared. Oversized buckets are split recursively on their free bits in the same
way, without losing any edges.
"""

from functools import partial, reduce
from itertools import batched, combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchcast.functions.common import collection_literal
from pitchcast.llm.batches import Batches, map_batches
from pitchcast.llm.components import union_components
from pitchcast.operators.joins import LookupTable
from pitchcast.session import materialize_as_parquet

MAX_BUCKET_SIZE = 4096
_BITS = _LANES = 64
_ALL_LANES_MASK = np.uint64(2**_LANES - 1)
_ALL_FREE_MASK = -1
_BUCKET_KEY = ["free", "fixed"]
_ROWS_PER_PASS = 1 << 16


def find_hamming_edges(
    fingerprints: DataFrame, radius: int, max_bucket: int = MAX_BUCKET_SIZE
) -> DataFrame:
    """Return edges (``node``, ``peer``) that connect fingerprints within ``radius``.

    The edges form the same connected components as the full set of matching pairs, but each bucket
    emits fewer edges than it has members. The ``fingerprint`` column must contain distinct longs.
    ``max_bucket`` limits the size of the buckets compared and does not affect the components.
    """
    if not 0 <= radius < max_bucket.bit_length():
        raise ValueError("The radius must be between 0 and log2(max_bucket).")
    entries = fingerprints.withColumn("free", F.lit(_ALL_FREE_MASK))
    masks = [_ALL_FREE_MASK]
    small_bucket_dfs = []
    while masks:
        entries = _split_buckets(entries, masks, radius)
        bucket_sizes = entries.groupBy(_BUCKET_KEY).count()
        oversized_buckets = materialize_as_parquet(
            bucket_sizes.filter(F.col("count") > max_bucket), "crowded"
        )
        masks = [
            row.free for row in oversized_buckets.select("free").distinct().collect()
        ]
        if masks:
            lookup = LookupTable(oversized_buckets, _BUCKET_KEY)
            small_bucket_dfs.append(lookup.join(entries, "anti"))
            entries = materialize_as_parquet(lookup.join(entries, "semi"), "crowd")
    buckets = reduce(DataFrame.unionByName, small_bucket_dfs, entries).groupBy(
        _BUCKET_KEY
    )
    buckets = buckets.agg(F.collect_set("fingerprint").alias("members")).filter(
        "size(members) > 1"
    )
    return map_batches(
        buckets, partial(_link_buckets, radius=radius), "node long, peer long"
    )


def _split_buckets(entries: DataFrame, masks: list[int], radius: int) -> DataFrame:
    """Explode each entry into one row per submask of its free bits."""
    submasks_by_mask = {mask: _narrow_free_mask(mask, radius) for mask in masks}
    submask_map = collection_literal(submasks_by_mask, "map<string, array<long>>")
    free_mask = F.explode(submask_map[F.col("free").cast("string")]).alias("free")
    fixed_bits = F.col("fingerprint").bitwiseAND(F.bitwise_not("free"))
    return entries.select("fingerprint", free_mask).withColumn("fixed", fixed_bits)


def _narrow_free_mask(free_mask: int, radius: int) -> list[int]:
    """Return proper submasks such that any ``radius`` free bits fall within one of them."""
    bits = _set_bit_positions(free_mask)
    blocks = np.array_split(np.int64(1) << np.array(bits), min(radius + 2, len(bits)))
    return [
        sum(int(block.sum()) for block in subset)
        for subset in combinations(blocks, radius)
    ]


def _set_bit_positions(mask: int) -> list[int]:
    return [bit for bit in range(_BITS) if mask >> bit & 1]


def _link_buckets(batches: Batches, radius: int) -> Batches:
    for batch in batches:
        bucket_sizes = batch["members"].value_lengths().to_numpy()
        pass_keys = np.c_[
            batch["free"].to_numpy(), bucket_sizes.cumsum() // _ROWS_PER_PASS
        ]
        for pass_key in np.unique(pass_keys, axis=0):
            buckets = batch["members"].filter((pass_keys == pass_key).all(axis=1))
            values = buckets.flatten().to_numpy()
            roots = compare_buckets(
                values, buckets.value_lengths().to_numpy(), int(pass_key[0]), radius
            )
            non_root_rows = np.flatnonzero(roots != np.arange(len(roots)))
            yield pa.record_batch(
                {"node": values[non_root_rows], "peer": values[roots[non_root_rows]]}
            )


def compare_buckets(
    values: np.ndarray, bucket_sizes: np.ndarray, free_mask: int, radius: int
) -> np.ndarray:
    """Return the lowest row index in each row's connected component.

    ``values`` holds consecutive buckets of ``bucket_sizes``. It is transposed into bit planes: one
    machine word holds the same bit of 64 rows, called its *lanes*. Each row is compared with the
    blocks of lanes that follow it in its bucket.
    """
    unsigned = values.view(np.uint64)
    padded = np.pad(unsigned, (0, -len(values) % _LANES))
    bit_planes = {
        bit: np.packbits((padded >> bit & 1).astype(bool), bitorder="little").view(
            "<u8"
        )
        for bit in _set_bit_positions(free_mask)
    }
    roots = np.arange(len(values))
    rows = np.arange(len(values))
    start = rows + 1
    bucket_end = np.repeat(bucket_sizes.cumsum(), bucket_sizes)
    while (is_active := start < bucket_end).any():
        rows = rows[is_active]
        start = start[is_active]
        bucket_end = bucket_end[is_active]
        block = start // _LANES
        block_end = np.minimum(bucket_end, (block + 1) * _LANES)
        n_unused = (_LANES - block_end + start).astype("u8")
        first_lane = (start % _LANES).astype("u8")
        lane_masks = _ALL_LANES_MASK >> n_unused << first_lane
        matches, lane_masks = _find_lanes_within_radius(
            bit_planes, unsigned[rows], block, lane_masks, radius
        )
        match_idx, lane = np.nonzero(
            lane_masks[:, None] >> np.arange(_LANES, dtype="u8") & 1
        )
        union_components(
            rows[matches[match_idx]], block[matches[match_idx]] * _LANES + lane, roots
        )
        start = block_end
    return roots


def _find_lanes_within_radius(
    bit_planes: dict[int, np.ndarray],
    query: np.ndarray,
    block: np.ndarray,
    lane_masks: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of queries with a match within the radius, and their matching lane masks.

    The distance counters are also bit-sliced. They are biased so that a lane overflows exactly when
    its distance exceeds the radius. A comparison exits early once all its lanes have overflowed.
    """
    width = max(radius.bit_length(), 1)
    bias = 2**width - 1 - radius
    counters = [
        np.full(len(query), _ALL_LANES_MASK * (bias >> digit & 1))
        for digit in range(width)
    ]
    query_idx = np.arange(len(query))
    for bits in batched(bit_planes, 2):
        first_diff, *rest = (
            bit_planes[bit][block] ^ -(query >> bit & 1) for bit in bits
        )
        second_diff = rest[0] if rest else np.zeros_like(first_diff)
        # Add two bit planes at a time with a carry-save adder, producing a single carry.
        partial_sum = first_diff ^ second_diff
        carry = first_diff & second_diff | partial_sum & counters[0]
        counters[0] ^= partial_sum
        for digit in range(1, width):
            counters[digit], carry = counters[digit] ^ carry, counters[digit] & carry
        lane_masks = lane_masks & ~carry
        if len(active := np.flatnonzero(lane_masks)) < len(lane_masks):
            query_idx, query, block, lane_masks = (
                query_idx[active],
                query[active],
                block[active],
                lane_masks[active],
            )
            counters = [counter[active] for counter in counters]
        if not len(query_idx):
            break
    return query_idx, lane_masks
