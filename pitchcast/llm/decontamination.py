"""Detect benchmark contamination in documents using approximate word-level matching.

An item that allows e word edits is split into e + 1 pieces. By the pigeonhole principle, any
match contains at least one exact piece, so a single Aho-Corasick scan finds all candidates.
Myers' bit-parallel algorithm (JACM 1999) then computes the exact edit distance for each one.
The benchmark is broadcast in bounded-size blocks, so the scan does not shuffle documents.
"""

import math
import re
import unicodedata
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from itertools import pairwise

import pyarrow as pa
from ahocorasick import Automaton
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from pitchcast.llm import batches
from pitchcast.llm.batches import Batches
from pitchcast.llm.documents import (
    DOCUMENT_KEY_COLUMNS,
    document_key,
    with_document_key,
)
from pitchcast.operators.joins import lookup_join
from pitchcast.operators.windows import with_running_totals
from pitchcast.session import materialize_as_parquet

ERROR_RATE = 0.2
MIN_WORDS = 5
BLOCK_BYTES = 4 << 20
# Kana and ideographs are written without spaces, so each character counts as a word.
_CJK_RANGES = "\u3040-\u30ff\u3400-\u9fff"
_WORD_PATTERN = re.compile(rf"[^\W_{_CJK_RANGES}]+|[{_CJK_RANGES}]")
_LEAK_SCHEMA = pa.schema(
    {
        **dict.fromkeys(DOCUMENT_KEY_COLUMNS, pa.int64()),
        "item_id": pa.int64(),
        "distance": pa.int32(),
        "last_word": pa.int32(),
    }
)


def tokenize_words(text: str) -> list[str]:
    """Split text into alphanumeric tokens after NFKC normalization and case folding."""
    return _WORD_PATTERN.findall(unicodedata.normalize("NFKC", text).casefold())


def find_leaks(
    docs: DataFrame,
    benchmark_df: DataFrame,
    error_rate: float = ERROR_RATE,
    min_words: int = MIN_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Find documents that contain an item from ``benchmark_df`` (``item_id``, ``text``).

    A passage matches an n-word item if their word-level edit distance is at most
    ``floor(error_rate * n)``. The result is keyed by ``DOCUMENT_KEY_COLUMNS``. For each matching
    item, ``leaks`` lists its ``item_id``, the minimum ``distance``, and the zero-based
    ``last_word`` index of the first passage at that distance.

    Null items are skipped, as are items shorter than ``min_words``, which would match ordinary
    prose. Null and empty documents never match, and an empty benchmark produces no matches.
    Duplicate documents and items count once, and null IDs are kept. ``block_bytes`` sets the amount
    of benchmark text per scan and does not affect the result. Texts are never truncated, and other
    columns are ignored.
    """
    if not 0 <= error_rate < 1:
        raise ValueError("The error rate must be at least 0 and below 1.")
    items_df = benchmark_df.select(F.col("item_id").cast("long"), "text").where(
        "text IS NOT NULL"
    )
    texts_df = docs.select(*document_key(), "text")
    match_dfs = [
        _scan(texts_df, _PieceIndex(block_df.collect(), error_rate, min_words))
        for block_df in _split_benchmark(items_df.distinct(), block_bytes)
    ]
    leak = F.struct("item_id", "distance", "last_word")
    grouped_leaks = reduce(DataFrame.unionByName, match_dfs).groupBy(
        DOCUMENT_KEY_COLUMNS
    )
    return grouped_leaks.agg(F.sort_array(F.collect_set(leak)).alias("leaks"))


def build_contamination_report(docs: DataFrame, leaks_df: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``contaminated`` and the ``leaks`` from ``find_leaks`` for every row.

    Uncontaminated rows get an empty array, and duplicate rows are preserved.
    """
    joined_df = lookup_join(
        docs.select("doc_id", *document_key()), leaks_df, DOCUMENT_KEY_COLUMNS, "left"
    )
    return joined_df.select(
        "doc_id",
        F.col("leaks").isNotNull().alias("contaminated"),
        F.coalesce("leaks", F.array()).alias("leaks"),
    )


def drop_contaminated(docs: DataFrame, leaks_df: DataFrame) -> DataFrame:
    """Drop the documents flagged by ``find_leaks``, leaving other rows unchanged."""
    return lookup_join(
        with_document_key(docs),
        leaks_df.select(DOCUMENT_KEY_COLUMNS),
        DOCUMENT_KEY_COLUMNS,
        "anti",
    ).select("document.*")


def _split_benchmark(items_df: DataFrame, block_bytes: int) -> list[DataFrame]:
    """Split the benchmark into blocks that exceed ``block_bytes`` by at most one item."""
    item_bytes = F.octet_length("text") + 8
    total_bytes = items_df.agg(F.sum(item_bytes)).first()[0] or 0
    if total_bytes <= block_bytes:
        return [items_df]
    offsets_df = materialize_as_parquet(
        with_running_totals(items_df, [], ["item_id", "text"], item_bytes), "benchmark"
    )
    block_starts = range(0, total_bytes, block_bytes)
    block_filters = (
        F.col("before").between(start, start + block_bytes - 1)
        for start in block_starts
    )
    return [
        offsets_df.where(condition).select(items_df.columns)
        for condition in block_filters
    ]


def _scan(texts_df: DataFrame, index: "_PieceIndex") -> DataFrame:
    broadcast_index = texts_df.sparkSession.sparkContext.broadcast(index)

    def scan_partition(record_batches: Batches) -> Batches:
        for batch in record_batches:
            text_bytes = batches.as_bytes(batch["text"])
            for row_slice in batches.iter_slices(text_bytes):
                keys, texts = batch.select(DOCUMENT_KEY_COLUMNS)[
                    row_slice
                ], batches.as_strings(text_bytes[row_slice])
                leaks = [
                    key | leak
                    for key, text in zip(keys.to_pylist(), texts)
                    for leak in broadcast_index.value.search(tokenize_words(text))
                ]
                yield pa.RecordBatch.from_pylist(leaks, _LEAK_SCHEMA)

    leaks_df = batches.map_batches(
        texts_df, scan_partition, from_arrow_schema(_LEAK_SCHEMA).toDDL()
    )
    materialized_df = materialize_as_parquet(leaks_df, "leaks")
    broadcast_index.destroy()
    return materialized_df


class _PieceIndex:
    """An Aho-Corasick index mapping each piece to its benchmark items and offsets within them."""

    def __init__(
        self, items: Iterable[tuple[int, str]], error_rate: float, min_words: int
    ):
        self._items: list[tuple[int, list[str], int]] = []
        postings_by_piece = defaultdict(list)
        for item_id, text in items:
            words = tokenize_words(text)
            if len(words) < max(min_words, 1):
                continue
            max_edits = math.floor(round(error_rate * len(words), 9))
            boundaries = [
                len(words) * i // (max_edits + 1) for i in range(max_edits + 2)
            ]
            for start, stop in pairwise(boundaries):
                postings_by_piece[_join_with_padding(words[start:stop])].append(
                    (len(self._items), stop)
                )
            self._items.append((item_id, words, max_edits))
        self._pieces = Automaton()
        for piece, postings in postings_by_piece.items():
            self._pieces.add_word(piece, postings)
        self._pieces.make_automaton()

    def search(self, words: list[str]) -> Iterator[dict]:
        """Yield each item's best match in ``words``, if within its maximum edit distance."""
        for item_idx, starts in self._aligned_starts(words).items():
            item_id, pattern, max_edits = self._items[item_idx]
            spans = _merge_overlapping_spans(
                (pos - max_edits, pos + len(pattern) + max_edits)
                for pos in sorted(starts)
            )
            distance, last_word = min(
                (distance, start + offset)
                for start, stop in spans
                for offset, distance in enumerate(
                    iter_edit_distances(pattern, words[start:stop])
                )
            )
            if distance <= max_edits:
                yield {"item_id": item_id, "distance": distance, "last_word": last_word}

    def _aligned_starts(self, words: list[str]) -> dict[int, set[int]]:
        """Return each item's candidate start positions, based on exact matches of its pieces."""
        starts = defaultdict(set)
        padded_text = _join_with_padding(words)
        n_words = prev_end = 0
        for end, postings in self._pieces.iter(padded_text) if self._items else ():
            n_words = n_words + padded_text.count(" ", prev_end, end)
            prev_end = end
            for item_idx, stop in postings:
                starts[item_idx].add(n_words - stop)
        return starts


def _join_with_padding(words: Sequence[str]) -> str:
    return f" {' '.join(words)} "


def _merge_overlapping_spans(spans: Iterable[tuple[int, int]]) -> list[list[int]]:
    """Merge sorted, overlapping spans so that no word is checked twice for the same item."""
    merged = []
    for start, stop in spans:
        if merged and start <= merged[-1][1]:
            merged[-1][1] = stop
        else:
            merged.append([max(start, 0), stop])
    return merged


def iter_edit_distances(pattern: Sequence[str], words: Iterable[str]) -> Iterator[int]:
    """Yield the minimum edit distance between ``pattern`` and any passage ending at each word.

    Each distance matrix column is encoded as two bit vectors: positive and negative vertical
    deltas (``vp`` and ``vn``). ``hp`` and ``hn`` are the corresponding horizontal deltas.
    """
    match_masks = defaultdict(int)
    for position, word in enumerate(pattern):
        match_masks[word] |= 1 << position
    full_mask = (1 << len(pattern)) - 1
    last_bit = len(pattern) - 1
    vp, vn, distance = full_mask, 0, len(pattern)
    for word in words:
        match_mask = match_masks.get(word, 0)
        diagonal_zero = ((match_mask & vp) + vp ^ vp) | match_mask | vn
        hp = vn | ~(diagonal_zero | vp)
        hn = diagonal_zero & vp
        distance += (hp >> last_bit & 1) - (hn >> last_bit & 1)
        vp = (hn << 1 | ~(diagonal_zero | hp << 1)) & full_mask
        vn = diagonal_zero & hp << 1 & full_mask
        yield distance
