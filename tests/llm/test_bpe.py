import json
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from salesmart.llm.arrays import pack_lists, unpack
from salesmart.llm.bpe import BytePairCodec, Vocabulary
from salesmart.llm.tokenizing import Encoder
from salesmart.llm.transducer import Lexicon, compile_lexicon
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, make_edge_case_rows, prose
from tests.support import ordered, rows_of

CHARACTERS = sorted(set("".join(EDGE_CASE_TEXTS[1:])))
PARTS = st.sampled_from([*CHARACTERS, "<|endoftext|>", "'re", "ab" * 40, " The"])
TEXTS = st.lists(
    st.lists(PARTS | st.text(max_size=3)).map("".join), min_size=1, max_size=4
)


@pytest.fixture(scope="module")
def mapped(tmp_path_factory):
    def build_lexicon(entries):
        path = tmp_path_factory.mktemp("lexicon") / "words"
        path.write_bytes(compile_lexicon(entries))
        return Lexicon(str(path))

    return build_lexicon


@pytest.fixture(scope="module")
def coders(tokenizer, mapped):
    vocabulary = Vocabulary(tokenizer)
    words = pa.array([b"the", b" The", b"a", b"it"])
    ids = map(tuple, pack_lists(*vocabulary.merges.encode(words)).to_pylist())
    lexicon = mapped(dict(zip(words.to_pylist(), ids)) | vocabulary.added_words)
    return tokenizer.load()[0], Encoder(tokenizer, memo_bits=4), vocabulary, lexicon


@settings(deadline=None)
@given(
    st.dictionaries(
        st.text("abc", max_size=4), st.lists(st.integers(0, 2), max_size=4).map(tuple)
    ),
    st.lists(st.text("abcd", max_size=5)),
)
def test_lexicon_lookup_returns_ids_for_known_words_only(mapped, entries, extra_words):
    words = [*extra_words, *entries]
    lexicon = mapped({word.encode(): ids for word, ids in entries.items()})
    is_known, *id_arrays = lexicon.look_up(pa.array(words, pa.string()))
    assert is_known.tolist() == [word in entries for word in words]
    assert pack_lists(*id_arrays).to_pylist() == [
        list(entries[w]) for w in words if w in entries
    ]


def test_lexicon_shares_states_for_suffixes_with_equal_ids(mapped):
    stems = {b"walk": 1, b"talk": 2, b"balk": 3}
    suffixes = {b"": (), b"ed": (8,), b"ing": (9,)}
    entries = {
        stem + suffix: (stem_id, *suffix_ids)
        for stem, stem_id in stems.items()
        for suffix, suffix_ids in suffixes.items()
    }
    assert mapped(entries).n_states == len(
        ["", "w", "wa", "wal", "walk", "e", "i", "in", "end"]
    )


@settings(deadline=None, max_examples=300)
@given(TEXTS)
def test_encode_and_decode_match_reference_tokenizer(coders, texts):
    reference, encoder, vocabulary, lexicon = coders
    expected_ids = [
        reference.encode(text, add_special_tokens=False).ids for text in texts
    ]
    column = pa.array(texts).cast(pa.binary())
    assert pack_lists(*encoder.encode(column, 7)).to_pylist() == [
        [*ids, 7] for ids in expected_ids
    ]
    encoded = vocabulary.encode(column, lexicon)
    assert pack_lists(*unpack(encoded, np.uint32)).to_pylist() == expected_ids
    expected_texts = [
        reference.decode(ids, skip_special_tokens=False).encode()
        for ids in expected_ids
    ]
    assert vocabulary.decode(encoded).to_pylist() == expected_texts


def test_unsupported_tokenizer_falls_back_to_whole_text_or_raises(byte_tokenizer):
    spec = json.loads(byte_tokenizer.content)
    spec["pre_tokenizer"]["add_prefix_space"] = True
    unsupported_tokenizer = replace(byte_tokenizer, content=json.dumps(spec))
    text = "one,\ntwo."
    ids, _ = Encoder(unsupported_tokenizer).encode(pa.array([text.encode()]), 0)
    assert ids[:-1].tolist() == unsupported_tokenizer.load()[0].encode(text).ids
    with pytest.raises(ValueError, match="unsupported"):
        Vocabulary(unsupported_tokenizer)


def test_corpus_round_trip_matches_reference_tokenizer_with_any_lexicon(
    spark, tokenizer
):
    rows = [*((n, prose(n, 50).title()) for n in range(40)), *make_edge_case_rows()]
    reference, _ = tokenizer.load()
    expected = [
        (
            doc_id,
            np.array(ids, "<u4").tobytes(),
            reference.decode(ids, skip_special_tokens=False),
        )
        for doc_id, text in rows
        for ids in [reference.encode(text or "", add_special_tokens=False).ids]
    ]
    docs = documents(spark, rows)
    codec = BytePairCodec.compile(docs, tokenizer, lexicon_words=300)
    assert rows_of(codec.round_trip(docs)) == ordered(expected)
    empty_corpus_codec = BytePairCodec.compile(documents(spark, []), tokenizer)
    assert rows_of(
        empty_corpus_codec.decode(empty_corpus_codec.encode(docs))
    ) == ordered(row[::2] for row in expected)
    assert empty_corpus_codec.round_trip(documents(spark, [])).isEmpty()
