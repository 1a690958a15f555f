"""Utilities for processing Arrow text batches with NumPy in bounded-size slices."""

from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchcast.session import distribute_package

SLICE_BYTES = 1 << 19
SLICE_ROWS = 4096
SPACE = ord(" ")
N_CODE_POINTS = 0x110000

type Batches = Iterator[pa.RecordBatch]


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition, making this package importable on the executors."""
    distribute_package(df.sparkSession)

    def iter_with_memory_release(batches: Batches) -> Batches:
        for batch in batches:
            _release_memory()
            yield batch

    return df.mapInArrow(
        lambda batches: func(iter_with_memory_release(batches)), schema
    )


def map_texts(
    text: Column | str, func: Callable[[pa.Array], pa.Array], data_type: str
) -> Column:
    """Apply ``func`` to slices of a text column as bytes, treating nulls as empty."""
    distribute_package(SparkSession.active())

    @F.arrow_udf(data_type)
    def transform_texts(texts: pa.Array) -> pa.Array:
        _release_memory()
        texts = as_bytes(texts)
        return pa.concat_arrays(
            [func(texts[row_slice]) for row_slice in iter_slices(texts)]
        )

    return transform_texts(text)


def _release_memory() -> None:
    """Release unused Arrow memory so that reused workers do not retain their peak allocation."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def as_bytes(texts: pa.Array) -> pa.Array:
    """Cast texts to UTF-8 bytes, replacing nulls with empty bytes."""
    texts = texts.cast(pa.binary())
    return texts.fill_null(b"") if texts.null_count else texts


def as_strings(texts: pa.Array) -> list[str]:
    """Decode the output of ``as_bytes``, replacing invalid UTF-8 with U+FFFD."""
    return [text.decode(errors="replace") for text in texts.to_pylist()]


def unpack_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their boundary offsets."""
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int32)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def pack_texts(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. Inverse of ``unpack_texts``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def iter_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive row slices of at most ``max_bytes``. A longer text gets its own slice."""
    offsets = unpack_texts(texts)[1].astype(np.int64)
    start = 0
    while start < len(texts):
        byte_limit_stop = (
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1
        )
        stop = min(max(byte_limit_stop, start + 1), start + SLICE_ROWS)
        yield slice(start, stop)
        start = stop


def to_code_points(text: str) -> np.ndarray:
    """Convert a string to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


@cache
def character_table(character_class: str) -> np.ndarray:
    """Build a boolean lookup table of the code points that match a regex character class."""
    all_chars = (
        np.arange(N_CODE_POINTS, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )
    table = np.zeros(N_CODE_POINTS, bool)
    for match in regex.finditer(f"{character_class}+", all_chars):
        table[match.start() : match.end()] = True
    return table


def find_word_boundaries(data: np.ndarray, delimiters: bytes = b"") -> np.ndarray:
    """Return a mask of word starts in UTF-8 bytes, with an extra entry for the end position.

    A word starts at a space after non-whitespace, or at one of ``delimiters`` after a-z.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    space_indices = np.flatnonzero(data[1:] == SPACE) + 1
    prev_byte_pairs = data.take(space_indices - 2, mode="clip").astype(
        np.intp
    ) << 8 | data.take(space_indices - 1)
    is_boundary[space_indices] = ~_build_whitespace_end_table().take(prev_byte_pairs)
    follows_letter = (data[:-1] >= ord("a")) & (data[:-1] <= ord("z"))
    for delimiter in delimiters:
        is_boundary[1:-1] |= follows_letter & (data[1:] == delimiter)
    return is_boundary


def split_words(
    texts: pa.Array, delimiters: bytes = b""
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts using ``find_word_boundaries`` and return all words and per-text word offsets.

    The split is lossless: each word keeps its leading whitespace.
    """
    data, offsets = unpack_texts(texts)
    is_boundary = find_word_boundaries(data, delimiters)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return pack_texts(data, boundaries).dictionary_encode(), np.searchsorted(
        boundaries, offsets
    )


@cache
def _build_whitespace_end_table() -> np.ndarray:
    """Build a boolean lookup table of the byte pairs that can end a UTF-8 whitespace character."""
    table = np.zeros(1 << 16, bool)
    for code_point in np.flatnonzero(character_table(r"\s")):
        suffix = chr(code_point).encode()[-2:]
        table[int.from_bytes(suffix) :: 256 ** len(suffix)] = True
    return table
