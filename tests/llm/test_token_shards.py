"""Tests for token ids against the reference tokenizer, and for the ORC shard layout."""

import json
import random
import struct
import zlib
from pathlib import Path

import pyarrow as pa
import pytest
from pyarrow import orc
from tokenizers import Tokenizer

from pitchcast.llm.inputs import BYTE_TOKENIZER, resolve_tokenizer_path
from pitchcast.llm.queries import export_token_ids
from pitchcast.llm.token_shards import (
    ORC_OPTIONS,
    CachedWordEncoder,
    read_token_shards,
    write_token_shards,
)
from tests.llm.corpus import (
    documents,
    to_sorted_tuples,
    make_edge_case_rows,
    make_random_text,
)
from tests.support import sample_dir, read_sample_rows, settings

MULTI_SHARD_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def make_encoder(name):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def test_cached_word_encoder_matches_full_text_tokenization():
    tokenizer_json = Path(resolve_tokenizer_path(BYTE_TOKENIZER)).read_text("utf-8")
    encoder = CachedWordEncoder(tokenizer_json, memo_bytes=4000)
    encode = make_encoder(BYTE_TOKENIZER)
    fragments = [
        *"  \n\t.,'sé梦🙂7A\u00a0\u0085\u2028\u3000\x1c",
        "the",
        "'ll",
        "<|endoftext|>",
    ]
    rng = random.Random(1)
    for _ in range(20):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(200)
        ]
        ids, offsets = encoder.encode(pa.array(texts, pa.binary()))
        assert pa.ListArray.from_arrays(offsets, ids).to_pylist() == list(
            map(encode, texts)
        )
    assert CachedWordEncoder.suits(tokenizer_json)
    assert not CachedWordEncoder.suits(
        json.dumps(json.loads(tokenizer_json) | {"normalizer": {}})
    )


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, "word_bpe_49k.json"])
def test_edge_case_rows_round_trip_in_order(spark, output_dir, name):
    rows = [*make_edge_case_rows(), *((i, make_random_text(i, 9)) for i in range(30))]
    encode = make_encoder(name)
    with settings(spark, MULTI_SHARD_CONF):
        write_token_shards(
            documents(spark, rows), output_dir, resolve_tokenizer_path(name), end_id=7
        )
    actual = read_token_shards(spark, output_dir).orderBy("start").collect()
    assert to_sorted_tuples(
        (row.doc_id, row.ids) for row in actual
    ) == to_sorted_tuples((doc_id, [*encode(text), 7]) for doc_id, text in rows)
    assert [row.start for row in actual] == [
        0,
        *(row.start + len(row.ids) for row in actual[:-1]),
    ]
    files = sorted(Path(output_dir).glob("tokens/*.orc"))
    stored_doc_ids = [
        doc_id
        for file in files
        for doc_id in orc.read_table(file)["doc_id"].to_pylist()
    ]
    assert len(files) > 1
    assert (
        stored_doc_ids
        == [row.doc_id for row in actual]
        == [*sorted(stored_doc_ids[:-1]), None]
    )


def test_stripes_have_rle_row_indexes_and_bloom_filters(spark, output_dir, capsys):
    docs_df = spark.range(12_000).selectExpr(
        "id AS doc_id", "sha2(string(id), 256) AS text"
    )
    options = ORC_OPTIONS | {"orc.stripe.size": "65536"}
    with settings(spark, {"spark.sql.shuffle.partitions": 1}):
        write_token_shards(
            docs_df, output_dir, resolve_tokenizer_path(BYTE_TOKENIZER), 2, options
        )
    (file,) = Path(output_dir).glob("tokens/*.orc")
    apache = spark._jvm.org.apache
    reader_options = apache.orc.OrcFile.readerOptions(spark._jsc.hadoopConfiguration())
    reader = apache.orc.OrcFile.createReader(
        apache.hadoop.fs.Path(str(file)), reader_options
    )
    footer = reader.rows().readStripeFooter(reader.getStripes()[0])
    streams = {
        (stream.getColumn(), stream.getKind().name())
        for stream in footer.getStreamsList()
    }
    assert {(1, "ROW_INDEX"), (1, "BLOOM_FILTER_UTF8")} <= streams
    assert list(footer.getColumnsList())[-1].getKind().name() == "DIRECT_V2"

    with settings(spark, {"spark.sql.files.maxPartitionBytes": 100_000}):
        partition_ids_df = read_token_shards(spark, output_dir).selectExpr(
            "spark_partition_id()"
        )
        assert partition_ids_df.distinct().count() == len(reader.getStripes()) > 1
    filtered_df = read_token_shards(spark, output_dir).filter("doc_id = 11000")
    filtered_df.explain("formatted")
    assert (
        "EqualTo(doc_id,11000)" in capsys.readouterr().out and filtered_df.count() == 1
    )


def test_empty_table_round_trips(spark, output_dir):
    write_token_shards(
        documents(spark, []), output_dir, resolve_tokenizer_path(BYTE_TOKENIZER), 2
    )
    assert read_token_shards(spark, output_dir).collect() == []


def test_export_token_ids_returns_offsets_and_checksums(spark):
    encode = make_encoder(BYTE_TOKENIZER)
    expected = []
    start = 0
    for row in sorted(read_sample_rows("documents"), key=lambda row: row["doc_id"]):
        ids = [*encode(row["text"]), 2]
        checksum = zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))
        expected.append((row["doc_id"], start, len(ids), checksum))
        start += len(ids)
    with settings(spark, MULTI_SHARD_CONF):
        assert sorted(export_token_ids(spark, sample_dir()).collect()) == expected
