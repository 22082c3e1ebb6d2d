import numpy as np
import pyarrow as pa
import pytest

from salesmart.llm.patched_blocks import IDS_PER_BLOCK, decode_blocks, encode_blocks
from salesmart.llm.token_files import (
    ShardReader,
    ShardWriter,
    read_token_files,
    write_token_files,
)
from tests.llm.corpus import documents, make_edge_case_rows, prose
from tests.support import ordered

EOS_TOKEN_ID = 2


@pytest.mark.parametrize("percentile", [0.1, 50, 95, 100])
def test_blocks_round_trip_at_every_bit_width(percentile):
    rng = np.random.default_rng(0)
    ids = np.concatenate(
        [rng.integers(1 << n, size=600, dtype=np.uint32) for n in range(33)]
    )
    ids[rng.integers(900, len(ids), 150)] = 2**32 - 1
    for count in (0, 1, IDS_PER_BLOCK, len(ids)):
        data, offsets = encode_blocks(ids[:count], percentile)
        assert (
            decode_blocks(data, offsets[:-1])[:count].tolist() == ids[:count].tolist()
        )


def test_block_with_high_minimum_and_few_outliers_encodes_compactly():
    ids = 40_000 + np.arange(IDS_PER_BLOCK, dtype=np.uint32) % 8
    ids[[5, 200]] = 49_000
    header_bytes = 7
    three_bit_packed_bytes = 96
    patch_bytes = 6
    assert (
        len(encode_blocks(ids)[0])
        == header_bytes + three_bit_packed_bytes + patch_bytes
    )


def test_shard_reader_supports_range_reads_and_rejects_truncated_shard():
    ids = np.random.default_rng(0).zipf(1.3, 3000).astype(np.uint32)
    sink = pa.BufferOutputStream()
    writer = ShardWriter(sink)
    for chunk in np.split(ids, [3, 700]):
        writer.add(pa.array([1]), chunk, np.array([0, len(chunk)]))
    writer.finish()
    shard_bytes = sink.getvalue()
    reader = ShardReader(pa.BufferReader(shard_bytes))
    for start, count in [
        (0, 3000),
        (255, 2),
        (256, 256),
        (2999, 1),
        (512, 0),
        (3000, 0),
    ]:
        assert reader.read(start, count).tolist() == ids[start : start + count].tolist()
    with pytest.raises(IndexError):
        reader.read(2999, 2)
    with pytest.raises(ValueError, match="complete"):
        ShardReader(pa.BufferReader(shard_bytes[:-1]))


def test_corpus_round_trips_in_doc_id_order(
    spark, word_tokenizer, tmp_path, many_partitions
):
    rows = [*((n * 7 % 90, prose(n, n)) for n in range(90)), *make_edge_case_rows()]
    hf_tokenizer, _ = word_tokenizer.load()
    docs = documents(spark, rows)
    output_dir = f"file://{tmp_path}/the corpus"
    manifest = write_token_files(
        docs, output_dir, word_tokenizer, EOS_TOKEN_ID, shard_tokens=1000
    )
    # An orphaned shard from a failed task is not in the manifest, so it is never read.
    (tmp_path / "the corpus" / "shards" / "lost.tokens").write_bytes(b"half a shard")
    actual = read_token_files(spark, output_dir).toArrow().sort_by("start").to_pydict()

    assert manifest.count() > 8
    assert actual["doc_id"] == [row[0] for row in ordered(rows)]
    assert actual["start"] == np.cumsum([0, *actual["n_tokens"][:-1]]).tolist()
    ids = [np.frombuffer(id_bytes, "<u4").tolist() for id_bytes in actual["ids"]]
    assert actual["n_tokens"] == list(map(len, ids))
    expected = [
        (doc_id, [*hf_tokenizer.encode(text or "").ids, EOS_TOKEN_ID])
        for doc_id, text in rows
    ]
    assert ordered(zip(actual["doc_id"], ids)) == ordered(expected)
    with pytest.raises(FileExistsError):
        write_token_files(docs, output_dir, word_tokenizer, EOS_TOKEN_ID)


def test_empty_input_writes_no_shards(spark, word_tokenizer, tmp_path):
    assert write_token_files(
        documents(spark, []), str(tmp_path), word_tokenizer, EOS_TOKEN_ID
    ).isEmpty()
    assert read_token_files(spark, str(tmp_path)).isEmpty()
