"""Store token ids in ORC files, one row per document, in ascending ``doc_id`` order.

ORC stores the ids with integer run-length encoding. Each stripe can be read by a separate task,
and a filter on ``doc_id`` prunes files, stripes and row groups using their statistics and Bloom
filters. The output folder contains ``tokens/``, with one file per shard, and ``shards/``, with
each shard's global token offset. ``shards/`` is written last.
"""

import json
from collections.abc import Mapping
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pitchcast.llm import batches
from pitchcast.llm.batches import Batches
from pitchcast.llm.documents import DOCUMENT_KEY_COLUMNS, document_key

ORC_OPTIONS = {
    "compression": "zstd",
    "orc.write.format": "0.12",
    "orc.stripe.size": str(32 << 20),
    "orc.create.index": "true",
    "orc.row.index.stride": "1000",
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
}
WORD_CACHE_BYTES = 48 << 20
_TOKENS_SCHEMA = "doc_id long, shard int, offset long, n_tokens long, ids array<int>"
_SHARDS_SCHEMA = "shard int, shard_start long"
_WORD_BOUNDARY_MARKS = b".,"
_SLICE_BYTES = 8 << 20
_WORDS_PER_TEXT, _BYTES_PER_CALL = 64, 1 << 18


def write_token_shards(
    docs: DataFrame,
    output_dir: str,
    tokenizer_path: str,
    end_id: int,
    orc_options: Mapping[str, str] = ORC_OPTIONS,
) -> None:
    """Tokenize each text, append ``end_id``, and write to ``output_dir``, which must be new.

    ``tokenizer_path`` is a ``tokenizers`` JSON file; no special tokens are added. A null or empty
    text produces only ``end_id``. All rows are written, including duplicates. Rows with the same
    id are ordered by a hash of their text, and null ids sort last. Empty input produces output
    that reads back as empty. Texts are never truncated, and other columns are ignored.
    """
    spark = docs.sparkSession
    definition = spark.sparkContext.broadcast(Path(tokenizer_path).read_text("utf-8"))

    def encode_shard(input_batches: Batches) -> Batches:
        encoder = _get_encoder(definition.value)
        shard_offset = 0
        for batch in input_batches:
            texts = batches.as_bytes(batch["text"])
            for chunk in batches.iter_slices(texts, _SLICE_BYTES):
                ids, offsets = encoder.encode(texts[chunk])
                ids = np.insert(ids, offsets[1:], end_id)
                offsets = offsets + np.arange(len(offsets))
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][chunk],
                        "shard": batch["shard"][chunk],
                        "offset": shard_offset + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "ids": pa.ListArray.from_arrays(offsets, ids),
                    }
                )
                shard_offset += len(ids)

    # Sort before encoding, or range partition sampling would encode the texts twice.
    sorted_docs = (
        docs.select(F.col("doc_id").cast("long"), "text", *document_key())
        .repartitionByRange(*DOCUMENT_KEY_COLUMNS)
        .sortWithinPartitions(*DOCUMENT_KEY_COLUMNS)
        .select("doc_id", F.spark_partition_id().alias("shard"), "text")
    )
    encoded = batches.map_batches(sorted_docs, encode_shard, _TOKENS_SCHEMA)
    encoded.write.options(**orc_options).orc(f"{output_dir}/tokens")

    sizes = (
        _read_tokens(spark, output_dir)
        .groupBy("shard")
        .agg(F.sum("n_tokens").alias("size"))
    )
    start = F.sum("size").over(Window.orderBy("shard")) - F.col("size")
    sizes.select("shard", start.alias("shard_start")).write.orc(f"{output_dir}/shards")


def read_token_shards(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read ``doc_id``, ``start`` (the global token offset), ``n_tokens`` and ``ids``."""
    shards = spark.read.schema(_SHARDS_SCHEMA).orc(f"{input_dir}/shards")
    joined = _read_tokens(spark, input_dir).join(F.broadcast(shards), "shard")
    start = (F.col("shard_start") + F.col("offset")).alias("start")
    return joined.select("doc_id", start, "n_tokens", "ids")


def _read_tokens(spark: SparkSession, input_dir: str) -> DataFrame:
    return spark.read.schema(_TOKENS_SCHEMA).orc(f"{input_dir}/tokens")


class TextEncoder:
    """Encodes whole texts with a tokenizer."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset into them."""
        ids = [
            np.array(encoding.ids, np.int32)
            for chunk in batches.iter_slices(texts, _BYTES_PER_CALL)
            for encoding in self.tokenizer.encode_batch_fast(
                batches.as_strings(texts[chunk]), add_special_tokens=False
            )
        ]
        return np.concatenate(ids), batches.lengths_to_offsets(
            [len(text_ids) for text_ids in ids]
        )


class CachedWordEncoder(TextEncoder):
    """Caches token ids per word, matching ``TextEncoder`` output but several times faster.

    Only valid for byte-level tokenizers, whose tokens never cross the boundaries returned by
    ``find_word_boundaries``.
    """

    def __init__(self, definition: str, memo_bytes: int = WORD_CACHE_BYTES):
        super().__init__(definition)
        vocabulary = self.tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        self._memo_bytes = memo_bytes
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.int32()))

    @staticmethod
    def suits(definition: str) -> bool:
        """Return whether the tokenizer is plain byte-level BPE."""
        config = json.loads(definition)
        required_options = {
            "type": "ByteLevel",
            "add_prefix_space": False,
            "use_regex": True,
        }
        return (
            config["normalizer"] is None
            and required_options.items() <= (config["pre_tokenizer"] or {}).items()
            and not any(
                config["model"].get(option)
                for option in (
                    "dropout",
                    "continuing_subword_prefix",
                    "end_of_word_suffix",
                )
            )
            and all(
                set(token["content"].encode())
                <= set(range(ord("!"), 0x7F)) - set(_WORD_BOUNDARY_MARKS)
                and not (token["lstrip"] or token["rstrip"] or token["single_word"])
                for token in config["added_tokens"]
            )
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words, word_offsets = batches.split_words(texts, _WORD_BOUNDARY_MARKS)
        cache_idx = (
            pc.index_in(words.dictionary, self._words).fill_null(-1).to_numpy().copy()
        )
        is_miss = cache_idx < 0
        if is_miss.any():
            cache_idx[is_miss] = len(self._words) + np.arange(is_miss.sum())
            new_words = words.dictionary.filter(is_miss)
            self._words = pa.concat_arrays([self._words, new_words])
            self._ids = pa.concat_arrays([self._ids, self._encode_words(new_words)])
        ids = self._ids.take(cache_idx).take(words.indices)
        while self._words.nbytes + self._ids.nbytes > self._memo_bytes:
            # Evict the newer half of the cache, since frequent words tend to be seen first.
            half = len(self._words) // 2
            self._words, self._ids = self._words[:half], self._ids[:half]
        return ids.values.to_numpy(), ids.offsets.to_numpy()[word_offsets]

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Concatenate words where boundaries are preserved, encode, and split the ids by word."""
        data, offsets = batches.unpack_texts(
            pa.array(batches.as_strings(words), pa.binary())
        )
        is_joined = batches.find_word_boundaries(data, _WORD_BOUNDARY_MARKS)[offsets]
        is_joined[::_WORDS_PER_TEXT] = False
        ids, _ = super().encode(batches.pack_texts(data, offsets[~is_joined]))
        token_starts = batches.lengths_to_offsets(self._token_bytes[ids])
        return pa.ListArray.from_arrays(np.searchsorted(token_starts, offsets), ids)


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> TextEncoder:
    """Return one encoder per Python worker, so that its word cache is reused across tasks."""
    return (
        CachedWordEncoder(definition)
        if CachedWordEncoder.suits(definition)
        else TextEncoder(definition)
    )
