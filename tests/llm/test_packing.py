import numpy as np
import pytest

from salesmart.llm.packing import assemble_sequences, pack_documents
from tests.llm.corpus import documents, make_edge_case_rows, prose
from tests.support import ordered

END, PAD = 1, 0


@pytest.mark.parametrize("length", [7, 2048])
def test_sequences_are_contiguous_and_contain_every_token_once(
    spark, byte_tokenizer, length
):
    rows = [*((n, prose(n, n)) for n in range(60)), *make_edge_case_rows()]
    hf_tokenizer = byte_tokenizer.load()[0]
    segments = pack_documents(documents(spark, rows, 5), byte_tokenizer, END, length)
    rebuilt_docs, token_stream = [], []
    for segment in segments.orderBy("sequence_id", "offset").collect():
        assert (segment.sequence_id, segment.offset) == divmod(
            len(token_stream), length
        )
        if segment.start == 0:
            rebuilt_docs.append((segment.doc_id, segment.doc_tokens, []))
        ids = np.frombuffer(segment.ids, "<u4").tolist()
        assert (segment.doc_id, segment.start) == (
            rebuilt_docs[-1][0],
            len(rebuilt_docs[-1][2]),
        )
        assert 0 < segment.length == len(ids) <= length - segment.offset
        rebuilt_docs[-1][2].extend(ids)
        token_stream.extend(ids)
    encoded = [
        (doc_id, [*hf_tokenizer.encode(text or "").ids, END]) for doc_id, text in rows
    ]
    assert ordered(rebuilt_docs) == ordered(
        (doc_id, len(ids), ids) for doc_id, ids in encoded
    )

    sequences = (
        assemble_sequences(segments, PAD, length)
        .toArrow()
        .sort_by("sequence_id")
        .to_pylist()
    )
    assert [
        token_id
        for row in sequences
        for token_id in row["input_ids"][: row["n_tokens"]]
    ] == token_stream
    assert all(
        sum(b["length"] for b in row["boundaries"]) == row["n_tokens"]
        for row in sequences
    )


@pytest.mark.parametrize(
    ("count", "last"), [(11, [END] * 3 + [PAD] * 5), (12, [END] * 4)]
)
def test_last_sequence_is_padded_unless_length_is_power_of_two(
    spark, byte_tokenizer, count, last
):
    segments = pack_documents(
        documents(spark, [(1, None)] * count), byte_tokenizer, END, 8
    )
    sequences = assemble_sequences(segments, PAD, 8).orderBy("sequence_id").collect()
    assert [row.input_ids for row in sequences] == [[END] * 8, last]


def test_empty_input_returns_no_sequences(spark, byte_tokenizer):
    segments = pack_documents(documents(spark, []), byte_tokenizer, END)
    assert assemble_sequences(segments, PAD).isEmpty()
